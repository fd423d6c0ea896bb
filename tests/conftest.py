"""Fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os

import pytest

from fleetgauge import workspace
from fleetgauge.operators import skew
from fleetgauge.plans.catalog import all_plans
from fleetgauge.session import build_session, session_setting
from tests import odd_cloud
from tests.builders import arrow_table, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must be in UTC regardless of the session time zone, so use an unusual offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def tables_at_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return tables_at_scale("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return tables_at_scale("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_cloud.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table(spark):
    """Build an input table from dicts, or from tuples of its leading columns."""
    return lambda name, rows: spark.createDataFrame(arrow_table(name, rows))


@pytest.fixture
def run_plan(spark, tmp_path):
    """Run a plan by name on the given rows; the other tables are empty."""
    return lambda name, **tables: all_plans()[name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate lookup tables too large to broadcast."""
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture(params=["ordinary", "crowded"])
def either_key_size(request, monkeypatch):
    """Run a test twice: with the default skew threshold, and with every key treated as skewed."""
    if request.param == "crowded":
        monkeypatch.setattr(skew, "CROWDED_ROWS", 0)


@pytest.fixture
def loop_plans(monkeypatch, capsys):
    """Capture each iteration's physical plan, with the loop broadcast threshold set to zero."""
    plans = []
    original_advance = workspace.Checkpoint.advance

    def capture_plan_and_advance(state, df, **metrics):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_advance(state, df, **metrics)

    monkeypatch.setattr(workspace.Checkpoint, "advance", capture_plan_and_advance)
    monkeypatch.setattr(workspace, "LOOP_BROADCAST_BYTES", 0)
    return plans
