"""Exact top-k inner product search, using global score histograms for selection instead of a sort.

Queries are scored against candidates block by block, and scores are recomputed in each pass rather than stored.
Each pass aggregates a per-query histogram over the range known to contain the k-th score, then narrows that range
to one bin. Once the range is a single score, a final pass keeps the candidates that meet this threshold.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.llm.batches import offsets_of
from marketmill.sources.scratch import materialize

BIN_BITS = 8
BINS = 1 << BIN_BITS
QUERY_BATCH_SIZE = 64
MAX_SQUARED_NORM = 2.0**61
EXACT_IN_DOUBLE = 2**52


def quantised(vector_col: str, scale: int) -> Column:
    """Quantise each component x to the integer floor(scale * x), or null if x is null, non-finite or too large."""
    scaled = f"double(x) * {int(scale)}"
    return F.expr(
        f"transform(`{vector_col}`, x -> if(abs({scaled}) < 4e18, floor({scaled}), NULL))"
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `vector`; other columns are ignored. Ranks start at 1, ties
    go to the smaller id, and a query never matches its own id. Shorter vectors are zero-padded. Rows are dropped
    if their id, vector or any component is null, or if their norm is so large that a score might overflow 64
    bits. Duplicate candidates are kept; queries are deduplicated by id, keeping the minimum vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = (
        _filter_valid_vectors(queries)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
    )
    query_df = materialize(query_df.withColumn("lot", F.xxhash64("query_id")))
    candidate_df = materialize(
        _filter_valid_vectors(candidates).withColumn(
            "lot", F.xxhash64(F.monotonically_increasing_id())
        )
    )
    (query_count, query_norm), (candidate_count, candidate_norm) = _vector_stats(
        query_df
    ), _vector_stats(candidate_df)
    score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    grid_shape = query_count // block_rows + 1, candidate_count // block_rows + 1
    dtype = np.float64 if score_bound < EXACT_IN_DOUBLE else np.int64

    # Per-query invariant: all scores above `top` are in the top k, and `lacking` more are needed at or below it.
    state_df = query_df.withColumns(
        {"top": F.lit(score_bound).cast("long"), "lacking": F.lit(k).cast("long")}
    )
    range_bits = (2 * score_bound).bit_length()
    while range_bits:
        range_bits = max(range_bits - BIN_BITS, 0)
        histogram_fn = partial(_tile_histograms, shift=range_bits, number=dtype)
        histograms_df = _map_tiles(
            state_df,
            candidate_df,
            grid_shape,
            histogram_fn,
            "query_id bigint, bin bigint, count bigint",
        )
        state_df = materialize(_narrow_score_range(state_df, histograms_df, range_bits))
    select_fn = partial(_tile_top_candidates, number=dtype)
    matches_df = _map_tiles(
        state_df,
        candidate_df,
        grid_shape,
        select_fn,
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _squared_norm() -> Column:
    return F.expr("aggregate(vector, 0D, (total, x) -> total + double(x) * x)")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & (_squared_norm() < MAX_SQUARED_NORM)
    )


def _vector_stats(df: DataFrame) -> tuple[int, float]:
    count, max_norm = df.agg(F.count("*"), F.sqrt(F.max(_squared_norm()))).first()
    return count, max_norm or 0.0


def _map_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    grid_shape: tuple[int, int],
    tile_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply `tile_fn` to every (query block, candidate block) pair."""

    def assign_block(num_blocks: int) -> Column:
        return F.pmod("lot", F.lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    query_df = queries.withColumn("row", assign_block(grid_shape[0])).withColumn(
        "column", explode_blocks(grid_shape[1])
    )
    candidate_df = candidates.withColumn(
        "row", explode_blocks(grid_shape[0])
    ).withColumn("column", assign_block(grid_shape[1]))
    tiles = (
        query_df.drop("lot")
        .groupBy("row", "column")
        .cogroup(candidate_df.drop("lot").groupBy("row", "column"))
    )
    return tiles.applyInArrow(lambda left, right: tile_fn(left, right), schema)


def _narrow_score_range(
    state_df: DataFrame, histograms_df: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's range to the last bin it needs. Bin 0 is the highest; each bin spans 2**shift scores."""
    totals_df = histograms_df.groupBy("query_id", "bin").agg(
        F.sum("count").alias("count")
    )
    count_above = F.sum("count").over(
        Window.partitionBy("query_id").orderBy("bin")
    ) - F.col("count")
    cumulative_df = totals_df.select(
        "query_id", F.struct("bin", count_above.alias("above")).alias("step")
    )
    joined_df = state_df.join(
        cumulative_df.groupBy("query_id").agg(F.collect_list("step").alias("steps")),
        "query_id",
    )
    cutoff_df = joined_df.withColumn(
        "step", F.expr("array_max(filter(steps, step -> step.above < lacking))")
    )
    return cutoff_df.selectExpr(
        "query_id",
        "vector",
        "lot",
        f"top - shiftleft(step.bin, {shift}) AS top",
        "lacking - step.above AS lacking",
    )


def _vector_matrix(table: pa.Table, number: type) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(offsets_of(vectors))
    matrix = np.zeros((len(lengths), lengths.max()), number)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _score_gaps(
    queries: pa.Table, candidates: pa.Table, number: type
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield query batches with their `top - score` gaps. Self-matches get the maximum gap to exclude them."""
    if not queries.num_rows or not candidates.num_rows:
        return
    left = _vector_matrix(queries, number)
    right = _vector_matrix(candidates, number)
    common_dims = min(left.shape[1], right.shape[1])
    left = left[:, :common_dims]
    right = right[:, :common_dims].T.copy()
    candidate_ids = candidates["vec_id"].to_numpy()
    for start in range(0, len(left), QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        gaps = batch["top"].to_numpy()[:, None] - (
            left[start : start + QUERY_BATCH_SIZE] @ right
        ).astype(np.int64)
        gaps[batch["query_id"].to_numpy()[:, None] == candidate_ids] = np.iinfo(
            np.int64
        ).max
        yield batch, gaps


def _table(column_names: list[str], chunks: list[tuple[np.ndarray, ...]]) -> pa.Table:
    return pa.table(
        list(np.hstack([np.empty((len(column_names), 0), np.int64), *chunks])),
        column_names,
    )


def _tile_histograms(
    queries: pa.Table, candidates: pa.Table, shift: int, number: type
) -> pa.Table:
    """Return a tile's non-empty bins per query, stopping at the bin where the cumulative count reaches `lacking`."""
    chunks = []
    for batch, gaps in _score_gaps(queries, candidates, number):
        gap_limit = min(BINS << shift, np.iinfo(np.int64).max)
        bin_ids = np.where((gaps >= 0) & (gaps < gap_limit), gaps >> shift, BINS)
        bin_ids += (BINS + 1) * np.arange(len(bin_ids))[:, None]
        counts = np.bincount(
            bin_ids.ravel(), minlength=len(bin_ids) * (BINS + 1)
        ).reshape(len(bin_ids), -1)[:, :BINS]
        is_needed = (
            np.cumsum(counts, axis=1) - counts < batch["lacking"].to_numpy()[:, None]
        )
        rows, bins = np.nonzero(is_needed & (counts > 0))
        chunks.append((batch["query_id"].to_numpy()[rows], bins, counts[rows, bins]))
    return _table(["query_id", "bin", "count"], chunks)


def _tile_top_candidates(
    queries: pa.Table, candidates: pa.Table, number: type
) -> pa.Table:
    """Return the candidates above the k-th score, plus up to `lacking` ties per query, smallest ids first."""
    candidates = candidates.sort_by("vec_id")
    chunks = []
    for batch, gaps in _score_gaps(queries, candidates, number):
        rows, columns = np.nonzero(gaps <= 0)
        match_gaps = gaps[rows, columns]
        ties_before = np.cumsum(match_gaps == 0) - (match_gaps == 0)
        ties_before -= ties_before[np.searchsorted(rows, rows)]
        is_selected = (match_gaps < 0) | (
            ties_before < batch["lacking"].to_numpy()[rows]
        )
        match_ids = (
            batch["query_id"].to_numpy()[rows],
            candidates["vec_id"].to_numpy()[columns],
        )
        chunks.append(
            tuple(
                values[is_selected]
                for values in (*match_ids, batch["top"].to_numpy()[rows] - match_gaps)
            )
        )
    return _table(["query_id", "vec_id", "score"], chunks)
