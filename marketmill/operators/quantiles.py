"""Exact quantiles and summary statistics per group, for groups of any size.

Most operators here take weighted values: one row per group and `value`, with its frequency in `weight`.
`value_counts` aggregates raw values into that form, so repeated values add no sorting cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketmill.functions.numbers import count_sum
from marketmill.functions.sql import Sql, any_of, explode_records, identifier, named
from marketmill.operators.joins import null_safe_join
from marketmill.operators.slices import (
    SLICE,
    SkewedGroups,
    assign_range_slices,
    get_group_row_limit,
    split_skewed_groups,
)
from marketmill.sources.scratch import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
STATISTICS = ("mean", "std_dev", "min_value", *QUARTILES, "max_value")

# Unlike windows, arrays cannot spill to disk, so they need a lower size limit.
MAX_ARRAY_VALUES = 100_000


def value_counts(
    df: DataFrame, group_cols: Sequence[str], value: Sql = "value"
) -> DataFrame:
    """Return each group's distinct non-null, non-NaN values as doubles with their weights, materialized for reuse."""
    values_df = df.select(*group_cols, *named(value=f"CAST({value} AS double)"))
    counts = values_df.groupBy(*group_cols, "value").agg(
        *named(weight="count(nanvl(value, NULL))")
    )
    return materialize(counts.filter("weight > 0"))


def exact_quantiles(
    weighted_df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a column for each named quantile of its weighted, non-null values.

    Quantile p is the linearly interpolated value at zero-based position p * (n - 1) of the n sorted
    values. Spark's built-in `percentile` would hold each entire group in a single task's memory.
    """
    positions = {name: f"({p}D * (_total_weight - 1))" for name, p in quantiles.items()}
    target_positions = [
        f"{round_fn}({position})"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]

    non_skewed_df, skewed_groups = split_skewed_groups(
        weighted_df.select(*group_cols, "value", "weight"), group_cols
    )
    ranked_df = non_skewed_df.withColumns(
        {
            "_start": _preceding_weight(group_cols),
            "_total_weight": F.sum("weight").over(
                _value_window(group_cols, whole=True)
            ),
        }
    )
    if skewed_groups is not None:
        ranked_df = ranked_df.unionByName(
            _rank_skewed_groups(skewed_groups, group_cols, target_positions).select(
                *ranked_df.columns
            )
        )
    bounds_df = ranked_df.filter(
        any_of(
            _contains_position("_start", "weight", position)
            for position in target_positions
        )
    )
    return bounds_df.groupBy(*group_cols).agg(
        *named(
            **{name: _interpolate_at(position) for name, position in positions.items()}
        )
    )


def exact_medians(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with the median of each of `value_cols`, which must be unweighted and non-null.

    Groups known to be small are sorted as arrays, which is several times faster than using a window.
    Skewed groups use `exact_quantiles`. Materialize `df` if it is expensive to compute.
    `sizes` optionally supplies precomputed group sizes, as in `split_skewed_groups`.
    """
    limit = min(get_group_row_limit(df.sparkSession), MAX_ARRAY_VALUES)
    non_skewed_df, skewed_groups = split_skewed_groups(
        df.select(*group_cols, *value_cols), group_cols, limit, sizes
    )
    quoted_cols = {name: identifier(name) for name in value_cols}
    sorted_arrays = non_skewed_df.groupBy(*group_cols).agg(
        *named(
            **{
                name: f"sort_array(collect_list(double({col})))"
                for name, col in quoted_cols.items()
            }
        )
    )
    median_exprs = {
        name: f"({col}[(size({col}) - 1) div 2] + {col}[size({col}) div 2]) / 2"
        for name, col in quoted_cols.items()
    }
    medians = sorted_arrays.select(*group_cols, *named(**median_exprs))
    if skewed_groups is None:
        return medians

    unpivot_expr = explode_records(
        {"_column": str(i), "value": col} for i, col in enumerate(quoted_cols.values())
    )
    unpivot_keys = [*group_cols, "_column"]
    skewed_medians = exact_quantiles(
        value_counts(
            skewed_groups.rows.select(*group_cols, F.expr(unpivot_expr)), unpivot_keys
        ),
        unpivot_keys,
        MEDIAN,
    )
    pivot_exprs = {
        name: f"max(IF(_column = {i}, median, NULL))"
        for i, name in enumerate(value_cols)
    }
    return medians.unionByName(
        skewed_medians.groupBy(*group_cols).agg(*named(**pivot_exprs))
    )


def describe(weighted_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `value_count`, `negative_count` and the `STATISTICS` per group, using the sample standard deviation.

    Deviations are measured from the median, which is never far from the mean. This keeps the one-pass
    variance numerically stable for values that are large and close together.
    """
    with_quartiles = null_safe_join(
        weighted_df,
        materialize(exact_quantiles(weighted_df, group_cols, QUARTILES)),
        group_cols,
        "inner",
    )
    sum_deviations = "sum(weight * (value - median))"
    sum_squares = "sum(weight * pow(value - median, 2))"
    return with_quartiles.groupBy(*group_cols, *QUARTILES).agg(
        *named(
            value_count="sum(weight)",
            negative_count=count_sum("IF(value < 0, weight, 0)"),
            mean="sum(weight * value) / sum(weight)",
            std_dev=f"sqrt(try_divide({sum_squares} - pow({sum_deviations}, 2) / sum(weight), sum(weight) - 1))",
            min_value="min(value)",
            max_value="max(value)",
        )
    )


def _rank_skewed_groups(
    skewed_groups: SkewedGroups,
    group_cols: Sequence[str],
    target_positions: Sequence[Sql],
) -> DataFrame:
    """Add each value's `_start` position in its group, keeping and sorting only slices with a target position."""
    sliced_df = assign_range_slices(skewed_groups, group_cols, ["value"], ["weight"])
    target_slices = sliced_df.filter(
        any_of(
            _contains_position(
                "coalesce(_before_weight, 0)", "_within_weight", position
            )
            for position in target_positions
        )
    )
    return target_slices.withColumn(
        "_start",
        F.expr("coalesce(_before_weight, 0)") + _preceding_weight([*group_cols, SLICE]),
    )


def _value_window(partition_cols: Sequence[str], whole: bool = False) -> WindowSpec:
    frame_end = Window.unboundedFollowing if whole else Window.currentRow
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _preceding_weight(partition_cols: Sequence[str]) -> Column:
    return F.sum("weight").over(_value_window(partition_cols)) - F.col("weight")


def _contains_position(start: Sql, size: Sql, position: Sql) -> Sql:
    return f"({position} - {start} BETWEEN 0 AND {size} - 1)"


def _interpolate_at(position: Sql) -> Sql:
    lower, upper = (
        f"max(IF({_contains_position('_start', 'weight', f'{round_fn}({position})')}, value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    fraction = f"max({position} - floor({position}))"
    return f"IF({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"
