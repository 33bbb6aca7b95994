"""Range partitioning of skewed groups to distribute ordered computations across tasks.

A window function sorts each group in a single task. That is the cheapest plan for typical groups, but it
does not scale when one group holds a large share of the table. Groups are therefore counted first, and
skewed groups are range-partitioned into consecutive slices. Each slice is sorted independently, and the
sum over preceding slices comes from a subtotals table with one row per group and slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketmill.operators.joins import null_safe_join
from marketmill.sources.scratch import materialize

SLICE, GROUP_SIZE = "_slice", "_rows"

# Groups with more rows than this limit are treated as skewed.
GROUP_LIMIT_SETTING = "spark.marketmill.groupRowsPerTask"
DEFAULT_GROUP_LIMIT = 250_000

# Slices are hash-partitioned across tasks. Many small slices balance the load, whereas a few large ones would collide.
SLICES_PER_TASK = 4


@dataclass(frozen=True)
class SkewedGroups:
    """The rows of all skewed groups, and the number of slices to partition them into."""

    rows: DataFrame
    slices: int


def get_group_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def may_be_skewed(
    df: DataFrame, group_cols: Sequence[str], limit: int | None = None
) -> bool:
    """Return False only if no group exceeds `limit` (default: the session limit). Only key hashes are shuffled."""
    group_sizes = df.groupBy(F.xxhash64(*group_cols)).count()
    return (group_sizes.agg(F.max("count")).first()[0] or 0) > (
        limit or get_group_row_limit(df.sparkSession)
    )


def split_skewed_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    limit: int | None = None,
    group_sizes: DataFrame | None = None,
) -> tuple[DataFrame, SkewedGroups | None]:
    """Split `df` into non-skewed rows and the groups, if any, that exceed `limit` (default: the session limit).

    `df` is scanned several times, so materialize it if it is expensive to compute. To skip counting,
    pass `group_sizes` with the GROUP_SIZE of every group.
    """
    spark = df.sparkSession
    limit = limit or get_group_row_limit(spark)
    if group_sizes is None:
        group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias(GROUP_SIZE))
    group_sizes = group_sizes.filter(f"{GROUP_SIZE} > {limit}")
    skewed_row_count = group_sizes.agg(F.sum(GROUP_SIZE)).first()[0]
    if not skewed_row_count:
        return df, None
    skewed_keys = materialize(group_sizes.select(*group_cols))
    num_tasks = min(
        ceil(skewed_row_count / limit),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    skewed_groups = SkewedGroups(
        null_safe_join(df, skewed_keys, group_cols, "left_semi"),
        num_tasks * SLICES_PER_TASK,
    )
    return null_safe_join(df, skewed_keys, group_cols, "left_anti"), skewed_groups


def assign_range_slices(
    skewed_groups: SkewedGroups,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add a `_slice` ID that increases with `order_by` within each group, and three sums for each x in `sum_cols`.

    `_within_x` sums the group's rows in the current slice, `_before_x` in preceding slices and `_total_x`
    in all slices. Range boundaries are sampled, so the slices are materialized to keep them consistent
    for downstream readers and for tasks retried after executor loss.
    """
    partitioned_df = skewed_groups.rows.repartitionByRange(
        skewed_groups.slices, *group_cols, *order_by
    )
    sliced_df = materialize(partitioned_df.withColumn(SLICE, F.spark_partition_id()))
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = (
        sliced_df.groupBy(*group_cols, SLICE)
        .agg(*[F.sum(name).alias(f"_within_{name}") for name in sum_cols])
        .withColumns(
            {
                f"_before_{name}": F.sum(f"_within_{name}").over(preceding_window)
                for name in sum_cols
            }
        )
        .withColumns(
            {
                f"_total_{name}": F.sum(f"_within_{name}").over(group_window)
                for name in sum_cols
            }
        )
    )
    return null_safe_join(
        sliced_df, materialize(subtotals), [*group_cols, SLICE], "inner"
    )
