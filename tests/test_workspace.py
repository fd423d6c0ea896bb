"""Tests for DataFrame checkpoints in the shared directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.session import session_setting
from fleetgauge.storage import Storage
from fleetgauge.workspace import CHECKPOINT_DIR_KEY, checkpoint, shared_folder
from tests.compare import assert_rows


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_shared_folder_is_read_from_session_config():
    assert (
        shared_folder(fake_cluster_session({CHECKPOINT_DIR_KEY: "/shared/"}))
        == "/shared"
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(fake_cluster_session({}))


def test_checkpoint_is_read_from_shared_folder_and_records_metrics(spark):
    result = checkpoint(spark.range(5), total=F.sum("id"))
    assert (result.count, result.figures) == (5, {"total": 10})
    assert result.folder.path.startswith(shared_folder(spark))
    assert result.rows.inputFiles()


def test_advance_keeps_only_latest_checkpoint(spark):
    first = checkpoint(spark.range(2))
    with first.advance(first.rows.withColumn("id", col("id") + 1)) as second:
        assert not Storage(spark).exists(first.folder.path)
        assert_rows(second.rows, [(1,), (2,)])
    assert not Storage(spark).exists(second.folder.path)


@pytest.mark.parametrize(
    ("limit", "fits"), [("10MB", True), ("100", False), ("-1", False)]
)
def test_fits_broadcast_compares_stored_size_to_threshold(spark, limit, fits):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", limit):
        assert checkpoint(spark.range(1000)).fits_broadcast() == fits
