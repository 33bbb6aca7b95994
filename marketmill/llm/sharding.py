"""Shuffle a table uniformly at random and split it into evenly sized shards.

Each partition permutes its own rows. A communication matrix then specifies how many of them go to each shard;
it is sampled from the hypergeometric distribution that these counts follow under a global permutation. After
one exchange, each shard is permuted again. Rows are processed with DataFrame functions only.
"""

import json
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.llm.frames import (
    broadcast_if_small,
    pack_columns,
    shuffle_partitions,
    unpack_columns,
)
from marketmill.operators.ordering import POSITION_BITS
from marketmill.sources.scratch import materialize

MAX_MATRIX_CELLS = 10_000_000
LOOKUP_ROW_BYTES = 48


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, seed: int = 0, max_cells: int = MAX_MATRIX_CELLS
) -> DataFrame:
    """Add or replace the columns `shard` (zero-based) and `slot` (zero-based and contiguous within each shard).

    Shard sizes differ by at most one row. Assignment is independent of column values, so nulls, duplicates and
    hot keys cause no skew. With fewer rows than shards, the trailing shards are empty. The result is
    deterministic for a given seed as long as the input has the same partitions in the same order.

    The communication matrix has one cell per (partition, shard) pair. If that would exceed `max_cells`,
    partitions are coalesced first, at the cost of an extra pass.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    permuted_df = _permute_within_partitions(rows, seed)
    sizes = _partition_sizes(permuted_df)
    buckets_per_shard = ceil(max(len(sizes), shuffle_partitions(rows)) / num_shards)
    if len(sizes) > (max_partitions := max(max_cells // num_shards, 1)):
        permuted_df = _permute_within_partitions(
            unpack_columns(permuted_df).coalesce(max_partitions), seed
        )
        sizes = _partition_sizes(permuted_df)
    matrix = communication_matrix(
        np.array(list(sizes.values()), np.int64),
        num_shards,
        np.random.default_rng(seed),
    )
    sharded_df = _assign_shards(permuted_df, sizes, matrix)
    return unpack_columns(
        _permute_within_shards(sharded_df, num_shards, buckets_per_shard, seed),
        "shard",
        "slot",
    )


def write_shards(rows: DataFrame, path: str, num_shards: int, seed: int = 0) -> None:
    """Write Parquet partitioned by shard (`shard=N`) to a new path. Each file holds a sorted range of slots."""
    shuffled_df = shuffle_into_shards(rows, num_shards, seed)
    shuffled_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def communication_matrix(
    sizes: np.ndarray, num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each partition (row) sends to each shard (column). Row and column sums are exact."""
    base_size, remainder = divmod(int(sizes.sum()), num_shards)
    matrix = np.zeros((len(sizes), num_shards), np.int64)
    remaining = sizes.copy()
    for shard in range(num_shards):
        matrix[:, shard] = hypergeometric(
            remaining, base_size + (shard < remainder), rng
        )
        remaining -= matrix[:, shard]
    return matrix


def hypergeometric(
    group_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `sample_size` items without replacement and return the count per group. Exact for any 64-bit counts.

    Bernoulli sampling gives a uniform subset of approximately the right size. A much smaller recursive
    sample then removes the surplus or fills the shortfall.
    """
    if sample_size == 0:
        return np.zeros_like(group_sizes)
    sampled = rng.binomial(group_sizes, sample_size / group_sizes.sum())
    surplus = int(sampled.sum()) - sample_size
    if surplus > 0:
        return sampled - hypergeometric(sampled, surplus, rng)
    return sampled + hypergeometric(group_sizes - sampled, -surplus, rng)


def _permute_within_partitions(rows: DataFrame, seed: int) -> DataFrame:
    """Tag each row with its partition id and a random position in it, materialized so retries cannot change them."""
    packed_df = pack_columns(
        rows, lot=F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    )
    position = F.monotonically_increasing_id() % (1 << POSITION_BITS)
    permuted_df = packed_df.sortWithinPartitions("lot")
    return materialize(
        permuted_df.select(
            "row", F.spark_partition_id().alias("part"), position.alias("place")
        )
    )


def _partition_sizes(df: DataFrame) -> dict[int, int]:
    return dict(sorted(df.groupBy("part").count().collect()))


def _assign_shards(
    df: DataFrame, sizes: dict[int, int], matrix: np.ndarray
) -> DataFrame:
    """Add `shard` using a binned range join on position. Each bin (`page`) is as wide as the average range."""
    bin_size = int(matrix.sum()) // max(matrix.size, 1) + 1
    ranges_df = _build_shard_ranges(df.sparkSession, list(sizes), matrix)
    ranges_df = ranges_df.withColumn(
        "page", F.explode(F.expr(f"sequence(low DIV {bin_size}, high DIV {bin_size})"))
    )
    binned_df = df.withColumn("page", F.expr(f"place DIV {bin_size}"))
    joined_df = binned_df.join(
        broadcast_if_small(ranges_df, 2 * matrix.size * LOOKUP_ROW_BYTES),
        ["part", "page"],
    )
    return joined_df.filter("place BETWEEN low AND high").select(
        "row", "part", "place", "shard"
    )


def _build_shard_ranges(
    spark: SparkSession, parts: list[int], matrix: np.ndarray
) -> DataFrame:
    """Convert the matrix to a lookup table that maps positions `low` to `high` of partition `part` to `shard`."""
    records = [
        {"part": part, "ends": ends}
        for part, ends in zip(parts, np.cumsum(matrix, axis=1).tolist())
    ]
    parsed = F.from_json(
        F.lit(json.dumps(records)), "array<struct<part int, ends array<bigint>>>"
    )
    cells_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(parsed))
        .selectExpr("*", "posexplode(ends) AS (shard, end)")
    )
    ranges_df = cells_df.selectExpr(
        "part", "shard", "coalesce(get(ends, shard - 1), 0) AS low", "end - 1 AS high"
    )
    return ranges_df.filter("low <= high")


def _permute_within_shards(
    df: DataFrame, num_shards: int, buckets_per_shard: int, seed: int
) -> DataFrame:
    """Add `slot`. A shard is too large for one task, so it is split into random buckets (`lane`), one per task."""
    salted_df = df.withColumn("lot", F.xxhash64(F.lit(seed), "part", "place"))
    salted_df = salted_df.withColumn(
        "lane",
        F.expr(f"int(shard * {buckets_per_shard} + pmod(lot, {buckets_per_shard}))"),
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    offsets_df = (
        salted_df.groupBy("shard", "lane").count().select("lane", offset.alias("start"))
    )
    joined_df = salted_df.join(
        broadcast_if_small(
            offsets_df, num_shards * buckets_per_shard * LOOKUP_ROW_BYTES
        ),
        "lane",
    )
    repartitioned_df = joined_df.repartitionById(num_shards * buckets_per_shard, "lane")
    bucket_window = Window.partitionBy("lane").orderBy("lot", "part", "place")
    return repartitioned_df.withColumn(
        "slot", F.col("start") + F.row_number().over(bucket_window) - 1
    )
