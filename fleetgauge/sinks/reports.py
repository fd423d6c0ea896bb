"""Small, human-readable report files."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import SparkSession

from fleetgauge.storage import Storage

log = logging.getLogger(__name__)


def vm_file_path(out_dir: str, template: str, vmid: str) -> str:
    """Return the path of a per-VM file, escaping the id to prevent path traversal."""
    return f"{out_dir}/{template.format(vmid=quote(vmid, safe=''))}"


def write_report(spark: SparkSession, path: str, metrics: Mapping[str, object]) -> None:
    """Log a job's metrics and write them as JSON, overwriting any existing file."""
    text = json.dumps(metrics)
    log.info("%s: %s", path, text)
    Storage(spark).write_text(path, text)
