"""Apply the built-in firewall rules to a packet log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, concat_ws, lit, when

from fleetgauge.security.content import forbidden_content
from fleetgauge.security.rates import flood_alerts
from fleetgauge.security.rules import CONTENT_RULES, FLOOD_RULE

# In order of precedence: the first matching rule determines the verdict.
RULES = (FLOOD_RULE, *CONTENT_RULES)

_LOG_COLUMNS = ("packet_id", "ts", "src_ip", "src_port", "dst_ip", "dst_port", "sid")


def alerts(packets: DataFrame) -> DataFrame:
    """Return one alert per packet and matching rule: time, addresses, sid, rule_action and msg."""
    flood_matches = flood_alerts(packets, "src_port", "dst_ip", "dst_port")
    flood_matches = flood_matches.withColumn(
        "sid", lit(FLOOD_RULE.sid).cast("long")
    ).select(*_LOG_COLUMNS)
    content_matches = forbidden_content(packets).select(*_LOG_COLUMNS).distinct()
    return flood_matches.union(content_matches).withColumns(
        {
            "rule_action": _lookup_by_sid({rule.sid: rule.action for rule in RULES}),
            "msg": _lookup_by_sid({rule.sid: rule.message for rule in RULES}),
        }
    )


def _lookup_by_sid(values: dict[int, str]) -> Column:
    return coalesce(*(when(col("sid") == sid, value) for sid, value in values.items()))


def verdicts(packets: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Return the verdict ('drop', 'reject' or 'pass') and matching sids for each packet_id."""
    matched = {rule: bool_or(col("sid") == rule.sid) for rule in RULES}
    verdict = coalesce(
        *(when(matched[rule], rule.action) for rule in RULES), lit("pass")
    )
    sids = concat_ws(",", *(when(matched[rule], str(rule.sid)) for rule in RULES))
    return (
        packets.select("packet_id")
        .unionByName(alert_log.select("packet_id", "sid"), allowMissingColumns=True)
        .groupBy("packet_id")
        .agg(verdict.alias("verdict"), sids.alias("sids"))
    )
