"""Check a packet log against the firewall and the security groups, and store the findings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from fleetgauge.security import firewall, policy
from fleetgauge.sinks.datasets import write_dataset

log = logging.getLogger(__name__)


def run_firewall(packets: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the `firewall_alerts` log and return the verdict for each packet."""
    alert_log = write_dataset(firewall.alerts(packets), f"{out_dir}/firewall_alerts")
    return firewall.verdicts(packets, alert_log)


def check_policy(
    packets: DataFrame,
    mac_to_rid: DataFrame,
    vm_groups: DataFrame,
    allow_rules: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write and return `policy_violations`; write unparseable rules to `malformed_rules`."""
    report_path = f"{out_dir}/malformed_rules"
    if malformed_count := write_dataset(
        policy.malformed_rules(allow_rules), report_path
    ).count():
        log.warning(
            "%d allow rules have a malformed prefix, see %s",
            malformed_count,
            report_path,
        )
    violations = policy.violations(packets, mac_to_rid, vm_groups, allow_rules)
    return write_dataset(violations, f"{out_dir}/policy_violations")
