"""Exact top-k inner-product search by columnar branch-and-bound (de Vries et al., 2002).

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is one task. Within
a task, candidates are stored transposed, with one row per dimension. A query's scores are
accumulated one block of dimensions at a time. The norms of both vectors over the remaining
dimensions bound how much a score can still increase, so candidates that cannot reach the k-th best
score are pruned, and the remaining columns are compacted.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from fleetgauge.llm.tasks import save, ship_library
from fleetgauge.workspace import Checkpoint

# Below this squared norm, no full or partial inner product can overflow a long.
_MAX_SQUARED_NORM = 2.0**62
_SCORES_PER_TASK = 1 << 21


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component to floor(scale * x), or to null if it is null, non-finite or too large."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return transform(vector, quantise_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 16_384,
    block_dimensions: int = 16,
) -> DataFrame:
    """Return query_id, rank (1-based), vec_id and score for each query's top k candidates.

    Both inputs have vec_id and `vector`, an array of integers. Candidates with the query's own id
    are excluded, and ties are broken by ascending vec_id. If there are fewer than k candidates, all
    are returned.

    A row is dropped if its id, its vector or any component is null, or if its norm is so large that
    a score could overflow. Shorter vectors, including empty ones, are zero-padded. Duplicate
    candidates are ranked separately, and duplicate queries each get their own results. Empty input
    produces an empty result, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_library(spark)
    valid_queries = _checkpoint_valid_vectors(queries)
    valid_candidates = _checkpoint_valid_vectors(candidates)
    dimensions = max(
        valid_queries.figures["dimensions"] or 1,
        valid_candidates.figures["dimensions"] or 1,
    )
    rows_per_block = max(1, min(block_rows, block_rows * 256 // dimensions))
    target_tasks = min(
        spark.sparkContext.defaultParallelism,
        valid_queries.count * valid_candidates.count // _SCORES_PER_TASK,
    )
    num_candidate_blocks = max(1, -(-valid_candidates.count // rows_per_block))
    num_query_blocks = max(
        1,
        -(-valid_queries.count // rows_per_block),
        -(-target_tasks // num_candidate_blocks),
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_top_k(queries, candidates, k, dimensions, block_dimensions)

    block_counts = {
        "query_block": num_query_blocks,
        "candidate_block": num_candidate_blocks,
    }
    tile_top_k_df = (
        _group_into_tiles(valid_queries.rows, block_counts, "query_block")
        .cogroup(
            _group_into_tiles(valid_candidates.rows, block_counts, "candidate_block")
        )
        .applyInArrow(search_tile, "row long, query_id long, vec_id long, score long")
    )
    rank = row_number().over(Window.partitionBy("row").orderBy(desc("score"), "vec_id"))
    return tile_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _checkpoint_valid_vectors(vectors_df: DataFrame) -> Checkpoint:
    df = vectors_df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.filter(isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM))
    indexed_df = df.withColumn("row", monotonically_increasing_id())
    return save(indexed_df, dimensions=F.max(size("vector")))


def _group_into_tiles(
    df: DataFrame, block_counts: dict[str, int], partition_column: str
):
    """Hash rows into blocks, replicate them for each block of the other side, and group by tile."""
    for column, num_blocks in block_counts.items():
        if column == partition_column:
            block_id = pmod(F.hash("row"), lit(num_blocks))
        else:
            block_id = explode(sequence(lit(0), lit(num_blocks - 1)))
        df = df.withColumn(column, block_id)
    return df.groupBy(*block_counts)


def _to_transposed_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), dimensions), np.int64)
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix.T


def _suffix_norm_bounds(matrix: np.ndarray, block_dimensions: int) -> np.ndarray:
    """Return an upper bound on each vector's suffix norm, starting at each block of dimensions."""
    squared_norms = np.add.reduceat(
        matrix * matrix, np.arange(0, len(matrix), block_dimensions)
    )
    return np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1]) * (1 + 1e-12)


def _search_top_k(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    dimensions: int,
    block_dimensions: int,
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = (
        _to_transposed_matrix(table["vector"], dimensions)
        for table in (queries, candidates)
    )
    # Process the highest-magnitude dimensions first so that the bounds tighten early.
    dimension_order = np.argsort(
        -np.linalg.norm(query_matrix, axis=1) * np.linalg.norm(candidate_matrix, axis=1)
    )
    query_matrix = query_matrix[dimension_order]
    candidate_matrix = candidate_matrix[dimension_order]
    query_bounds = _suffix_norm_bounds(query_matrix, block_dimensions)
    candidate_bounds = _suffix_norm_bounds(candidate_matrix, block_dimensions)
    # Doubles multiply much faster than longs, and are exact up to 2 ** 53.
    fits_float64 = max(
        query_bounds.max(initial=0), candidate_bounds.max(initial=0)
    ) < isqrt(1 << 53)
    dtype = np.float64 if fits_float64 else np.int64
    query_matrix = np.array(query_matrix.T, dtype, order="C")
    candidate_matrix = np.array(candidate_matrix, dtype, order="C")

    candidate_indices = [np.empty(0, np.int64)]
    scores = [np.empty(0, dtype)]
    for query_id, query, bounds in zip(
        queries["vec_id"].to_numpy(), query_matrix, query_bounds.T
    ):
        top_indices, top_scores = _top_k_for_query(
            query,
            bounds,
            candidate_matrix,
            candidate_bounds,
            candidate_ids != query_id,
            k,
            block_dimensions,
        )
        candidate_indices.append(top_indices)
        scores.append(top_scores)
    query_indices = np.repeat(
        np.arange(queries.num_rows), [len(indices) for indices in candidate_indices[1:]]
    )
    return pa.table(
        {
            "row": queries["row"].take(query_indices),
            "query_id": queries["vec_id"].take(query_indices),
            "vec_id": candidate_ids[np.concatenate(candidate_indices)],
            "score": np.concatenate(scores).astype(np.int64),
        }
    )


def _top_k_for_query(
    query: np.ndarray,
    query_bounds: np.ndarray,
    candidates: np.ndarray,
    candidate_bounds: np.ndarray,
    is_active: np.ndarray,
    k: int,
    block_dimensions: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of one query's top k among the active candidates."""
    indices = np.arange(len(is_active))
    scores = query[:block_dimensions] @ candidates[:block_dimensions]
    threshold = None
    while len(query) > block_dimensions:
        query = query[block_dimensions:]
        query_bounds = query_bounds[1:]
        candidates = candidates[block_dimensions:]
        candidate_bounds = candidate_bounds[1:]
        # Fully scoring the best candidates so far gives a lower bound on the k-th best score.
        shortlist = np.flatnonzero(is_active)
        if len(shortlist) > 4 * k:
            shortlist = shortlist[np.argpartition(scores[shortlist], -4 * k)[-4 * k :]]
            kth_score = np.sort(scores[shortlist] + query @ candidates[:, shortlist])[
                -k
            ]
            threshold = kth_score if threshold is None else max(threshold, kth_score)
            is_active = is_active & (
                query_bounds[0] * candidate_bounds[0] >= threshold - scores
            )
        active_indices = np.flatnonzero(is_active)
        if 4 * len(active_indices) <= len(is_active):
            indices = indices[active_indices]
            scores = scores[active_indices]
            is_active = is_active[active_indices]
            candidates = candidates[:, active_indices]
            candidate_bounds = candidate_bounds[:, active_indices]
        scores += query[:block_dimensions] @ candidates[:block_dimensions]
    if np.count_nonzero(is_active) > k:
        is_active = is_active & (scores >= np.partition(scores[is_active], -k)[-k])
    indices = indices[is_active]
    scores = scores[is_active]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return indices[top_k], scores[top_k]
