"""Row numbers and running sums that avoid sorting a whole table or skewed group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketmill.functions.sql import Sql, with_named
from marketmill.operators.slices import SLICE, assign_range_slices, split_skewed_groups
from marketmill.sources.scratch import materialize

# Number of low-order bits that monotonically_increasing_id uses for the row position within a partition.
POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, as `output_col`. `order_by` must have no ties.

    Each range partition is numbered independently, and only partition sizes are collected. The partitions
    are materialized first because range boundaries are sampled and would change on recomputation.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position = f"monotonically_increasing_id() & {2**POSITION_BITS - 1}"
    sliced_df = materialize(
        with_named(
            partitioned_df, **{SLICE: "spark_partition_id()", output_col: position}
        )
    )
    partition_sizes = dict(sliced_df.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{SLICE}]"
    return with_named(sliced_df, **{output_col: f"{offset_expr} + {output_col}"}).drop(
        SLICE
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows with a 1-based `position` column. Each task emits at most `n` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, Sql],
) -> DataFrame:
    """Add running sums within each group, sorted ascending by `order_by` (nulls first, no ties allowed).

    Null values leave the sum unchanged, and the sum is null until the first non-null value. A running
    sum of 1 gives the row number within the group. Materialize `df` if it is expensive to compute.
    """

    def sum_over_window(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: F.sum(name).over(running_window) for name in sum_exprs}
        )

    non_skewed_df, skewed_groups = split_skewed_groups(
        with_named(df, **sum_exprs), group_cols
    )
    result = sum_over_window(non_skewed_df, group_cols)
    if skewed_groups is None:
        return result
    slice_sums = sum_over_window(
        assign_range_slices(skewed_groups, group_cols, order_by, list(sum_exprs)),
        [*group_cols, SLICE],
    )
    cumulative_exprs = {
        name: f"coalesce(_before_{name} + {name}, _before_{name}, {name})"
        for name in sum_exprs
    }
    return result.unionByName(
        with_named(slice_sums, **cumulative_exprs).select(*result.columns)
    )
