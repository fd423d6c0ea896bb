"""Document keys and helpers for joining per-document results back to the source rows.

IDs may be null or duplicated, so the join key combines the document ID with a hash of its text.
Unlike a row number, this key is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

KEY_COLUMNS = ["doc_id", "text_hash"]
_SMALL_BYTES_PER_CORE = 4 << 20


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id, text_hash and text, replacing null text with an empty string."""
    return docs.select(*_key_expressions(), coalesce("text", lit("")).alias("text"))


def _key_expressions() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input across all cores, since it may be stored in a single row group."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )
    return (
        df.repartition(cores, *partition_cols)
        if input_bytes <= cores * _SMALL_BYTES_PER_CORE
        else df
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is in `keys`, preserving all columns."""
    return _join_on_key(docs, keys.select(KEY_COLUMNS), "left_semi")[0]


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key is not in `keys`, preserving all columns."""
    return _join_on_key(docs, keys.select(KEY_COLUMNS), "left_anti")[0]


def apply_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join `findings` to `docs` and add or replace the columns returned by `build_columns`.

    `build_columns` receives the matching `findings` row as a struct column, null if unmatched.
    """
    joined, struct_name = _join_on_key(docs, findings, how)
    return joined.withColumns(dict(build_columns(col(struct_name)))).drop(struct_name)


def _join_on_key(
    docs: DataFrame, findings: DataFrame, how: str
) -> tuple[DataFrame, str]:
    struct_name = unique_column_name(docs, "finding")
    doc_id, text_hash = _key_expressions()
    join_condition = doc_id.eqNullSafe(col(struct_name)["doc_id"]) & (
        text_hash == col(struct_name)["text_hash"]
    )
    return (
        docs.join(findings.select(struct("*").alias(struct_name)), join_condition, how),
        struct_name,
    )
