"""Tests that compare each plan with its equivalent SQL and check its Spark physical plan."""

from __future__ import annotations

from pathlib import Path

import pytest

from fleetgauge.operators import skew
from fleetgauge.plans.catalog import all_plans, equivalent_sql
from tests.compare import assert_matches_sql

PLANS = all_plans()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if equivalent_sql(plan)]


def physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_test_tables(spark, data_dir, name):
    assert_matches_sql(
        PLANS[name](spark, data_dir), equivalent_sql(PLANS[name]), data_dir
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_skewed_keys_and_no_auto_broadcast(
    spark, odd_dir, name, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 100)
    result = PLANS[name](spark, odd_dir)
    plan_text = physical_plan(result, capsys)
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert forbidden_operator not in plan_text
    row_count = assert_matches_sql(result, equivalent_sql(PLANS[name]), odd_dir)
    assert row_count, "the odd rows should give this plan something to find"


@pytest.mark.parametrize("name", PLANS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []


def test_every_plan_is_documented():
    docs = (Path(__file__).parents[1] / "docs/plans.md").read_text(encoding="utf-8")
    assert [name for name in PLANS if f"`{name}`" not in docs] == []


def test_vm_and_time_filters_are_pushed_down(spark, data_dir, capsys):
    plan_text = physical_plan(PLANS["cpu_avg_for_vm"](spark, data_dir), capsys)
    (pushed_filters,) = (
        line for line in plan_text.splitlines() if line.startswith("PushedFilters")
    )
    for predicate in (
        "EqualTo(resource_id",
        "EqualTo(counter_name",
        "GreaterThanOrEqual(ts",
    ):
        assert predicate in pushed_filters
    assert "recorded_at" not in plan_text


@pytest.mark.parametrize(
    "name", ["rate_alerts", "allow_rule_usage", "half_open_connections"]
)
def test_header_checks_prune_payload_column(spark, data_dir, name, capsys):
    assert "payload" not in physical_plan(PLANS[name](spark, data_dir), capsys)


def test_large_tables_are_scanned_once_with_skewed_keys(
    spark, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 100)
    plan_text = physical_plan(PLANS["flow_receiver_cpu"](spark, odd_dir), capsys)
    assert plan_text.count("flows.parquet") == plan_text.count("samples.parquet") == 1


def test_trailing_average_uses_only_cumulative_range_frames(spark, data_dir, capsys):
    plan_text = physical_plan(PLANS["cpu_trailing_hour"](spark, data_dir), capsys)
    assert (
        plan_text.count("RangeFrame")
        == plan_text.count("RangeFrame, unboundedpreceding")
        > 0
    )
