"""Compare Spark results with expected rows or DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.functions.times import as_utc
from fleetgauge.sources.schemas import SCHEMAS
from fleetgauge.sources.tables import table_path


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [
            as_utc(value) if isinstance(value, datetime) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    )
    return list(zip(*columns))


def assert_rows(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""
    actual_rows = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            parquet_scan = (
                f"read_parquet('{table_path(data_dir, name)}', can_have_nan = true)"
            )
            conn.execute(f"CREATE VIEW {name} AS FROM {parquet_scan}")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query's result, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_rows(collect_rows(actual), collect_rows(expected))
    return actual.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sort_key(row: Sequence) -> tuple:
    exact_keys = [
        "double" if isinstance(value, float) else repr(value) for value in row
    ]
    float_keys = [
        (1, 0.0) if math.isnan(value) else (0, float(f"{value:.9g}"))
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
