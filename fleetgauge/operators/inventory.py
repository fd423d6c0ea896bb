"""Join views, a combined snapshot and data quality checks for the VM lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, collect_list, sort_array, when

from fleetgauge.functions.numbers import null_to_zero
from fleetgauge.sources.tables import Inventory

OWNER_COLUMNS = ("project", "user_name", "hostname")


def vm_attributes(vm_info: DataFrame, *columns: str) -> DataFrame:
    """Return one row per rid with the given columns. The inventory may contain duplicate rows."""
    return vm_info.select("rid", *columns).distinct()


def attached_macs(mac_to_rid: DataFrame, mac_column: str = "mac") -> DataFrame:
    """Return the MAC (aliased as `mac_column`) and rid of each interface attached to a VM."""
    return mac_to_rid.filter(col("rid").isNotNull()).select(
        col("mac").alias(mac_column), "rid"
    )


def mac_ids(mac_to_rid: DataFrame, rid_to_id: DataFrame) -> DataFrame:
    """Map each MAC to every id of every VM it is attached to."""
    return mac_to_rid.join(rid_to_id, "rid").select("mac", "id")


def snapshot(inventory: Inventory) -> DataFrame:
    """Return one row per rid found in any lookup table, with its owner, minimum id and MACs."""
    return _join_lookups_by_rid(inventory).select(
        "rid",
        (col("info_count") > 0).alias("has_info"),
        *OWNER_COLUMNS,
        "id",
        "id_count",
        "macs",
    )


def audit(inventory: Inventory) -> DataFrame:
    """Report lookup issues that drop a VM from the connection graph or overcount its traffic."""
    info_count = col("info_count")
    id_count = col("id_count")
    mac_count = col("mac_count")
    vm_findings = _unpivot_findings(
        _join_lookups_by_rid(inventory),
        "rid",
        no_info=when(info_count == 0, info_count),
        no_id=when(id_count == 0, id_count),
        no_mac=when(mac_count == 0, mac_count),
        repeated_info=when(info_count > 1, info_count),
        several_ids=when(id_count > 1, id_count),
    )
    rid_count = col("rid_count")
    mac_findings = _unpivot_findings(
        inventory.mac_to_rid.groupBy("mac").agg(F.count("rid").alias("rid_count")),
        "mac",
        shared_mac=when(rid_count > 1, rid_count),
        unattached_mac=when(rid_count == 0, rid_count),
    )
    return vm_findings.unionByName(mac_findings)


def _join_lookups_by_rid(inventory: Inventory) -> DataFrame:
    info = inventory.vm_info.groupBy("rid", *OWNER_COLUMNS).agg(
        F.count("*").alias("info_count")
    )
    ids = inventory.rid_to_id.groupBy("rid").agg(
        F.min("id").alias("id"), F.count("*").alias("id_count")
    )
    macs = (
        attached_macs(inventory.mac_to_rid)
        .groupBy("rid")
        .agg(
            array_join(sort_array(collect_list("mac")), ",").alias("macs"),
            F.count("*").alias("mac_count"),
        )
    )
    counts = {
        name: null_to_zero(name) for name in ("info_count", "id_count", "mac_count")
    }
    return info.join(ids, "rid", "full").join(macs, "rid", "full").withColumns(counts)


def _unpivot_findings(
    df: DataFrame, subject_column: str, **row_counts: Column
) -> DataFrame:
    """Unpivot `row_counts` to one row per subject and finding, dropping null counts."""
    wide_df = df.select(
        col(subject_column).alias("subject"),
        *(count.alias(name) for name, count in row_counts.items()),
    )
    findings = wide_df.unpivot("subject", list(row_counts), "finding", "row_count")
    return findings.filter(col("row_count").isNotNull()).select(
        "finding", "subject", "row_count"
    )
