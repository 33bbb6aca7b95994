"""Exact column profiling, with a cheaper approximate variant for tables too large to shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, NumericType, StringType, StructField

from marketmill.functions.numbers import is_floating, nan_to_null, null_count
from marketmill.functions.sql import (
    Sql,
    explode_records,
    identifier,
    literal,
    named,
    with_named,
)
from marketmill.model import source_name
from marketmill.operators.frames import fill_null_counts, create_empty_df, union_all
from marketmill.operators.grouping import most_frequent
from marketmill.operators.quantiles import STATISTICS, describe
from marketmill.quality.columns import COLUMN_ID, ColumnSet
from marketmill.quality.findings import count_violations
from marketmill.quality.rules import no_duplicate_rows
from marketmill.sources.scratch import materialize
from marketmill.sources.tables import Tables

# A HyperLogLog sketch of 2**14 buckets has a standard error of 0.8%.
SKETCH_BITS = 14

_COUNTS = {
    "row_count": "sum(weight)",
    "null_count": "sum(IF(known, 0, weight))",
    "distinct_count": "count_if(known)",
}


def profile(tables: Tables) -> DataFrame:
    """Return one row per column with exact counts, numeric statistics and the most frequent string value.

    Every metric except the duplicate row count is derived from a single value frequency table.
    """
    columns = ColumnSet(tables)
    frequencies = materialize(_count_values(columns))
    counts = materialize(
        columns.with_all_columns(
            frequencies.groupBy(COLUMN_ID).agg(*named(**_COUNTS)), _COUNTS
        )
    )
    text_groups = frequencies.filter("text IS NOT NULL").groupBy(COLUMN_ID)
    top_values = text_groups.agg(
        *named(top_value=most_frequent("text", "weight"), top_count="max(weight)")
    )
    statistics = describe(frequencies.filter("value IS NOT NULL"), [COLUMN_ID])
    column_stats = columns.with_names(
        counts.join(top_values, COLUMN_ID, "left").join(statistics, COLUMN_ID, "left")
    )
    profile_df = column_stats.join(
        _copies(tables, columns.with_names(counts)), "table_name", "left"
    )
    count_columns = ("row_count", "duplicate_rows", "null_count", "distinct_count")
    return fill_null_counts(profile_df, ["duplicate_rows"]).select(
        "table_name",
        "column_name",
        *count_columns,
        *STATISTICS,
        "top_value",
        "top_count",
    )


def column_totals(tables: Tables) -> DataFrame:
    """Return exact control totals per column, for reconciling a copy of the tables with its source."""
    columns = ColumnSet(tables)
    aggs = {**_COUNTS, "text_length": "sum(weight * length(text))"}
    totals = columns.with_all_columns(
        _count_values(columns).groupBy(COLUMN_ID).agg(*named(**aggs)), aggs
    )
    is_text = columns.per_column(
        lambda field: str(isinstance(field.dataType, StringType))
    )
    return columns.with_names(
        with_named(totals, text_length=f"IF({is_text}, text_length, NULL)")
    )


def approximate_profile(tables: Tables) -> DataFrame:
    """Return exact null and approximate distinct counts per column, using one scan and no shuffle of the values."""

    def build_summary_exprs(table: str, field: StructField) -> dict[str, Sql]:
        column = identifier(field.name)
        return {
            "table_name": literal(source_name(table)),
            "column_name": literal(field.name),
            "row_count": "count(*)",
            "null_count": null_count(column),
            "approx_distinct": f"least({_distinct_estimate(field)}, count({column}))",
        }

    return union_all(
        nan_to_null(df).selectExpr(
            explode_records(build_summary_exprs(name, field) for field in df.schema)
        )
        for name, df in tables.items()
    )


def _copies(tables: Tables, counts: DataFrame) -> DataFrame:
    """Count duplicate rows per table. Tables with a unique column have none and are skipped to avoid a shuffle."""
    unique_tables = {
        name
        for (name,) in counts.filter("distinct_count = row_count")
        .select("table_name")
        .collect()
    }
    rules = [
        no_duplicate_rows(name, df.columns)
        for name, df in tables.items()
        if source_name(name) not in unique_tables
    ]
    if not rules:
        return create_empty_df(
            counts.sparkSession, "table_name string, duplicate_rows bigint"
        )
    return count_violations(tables, rules).selectExpr(
        "table_name", "finding_count AS duplicate_rows"
    )


def _count_values(columns: ColumnSet) -> DataFrame:
    """Return one row per column and distinct value, with `weight`, `known`, and the `text` or numeric `value`.

    Each data type gets its own grouping column, because casting to a common type could merge distinct values.
    """
    dtypes = dict.fromkeys(
        [StringType(), DoubleType(), *(field.dataType for _, field in columns.fields)]
    )
    slots = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}

    def build_slot_exprs(field: StructField) -> dict[str, Sql]:
        null_exprs = {
            slot: f"CAST(NULL AS {dtype.simpleString()})"
            for dtype, slot in slots.items()
        }
        return {**null_exprs, slots[field.dataType]: identifier(field.name)}

    numeric_exprs = [
        f"CAST({slot} AS double)"
        for dtype, slot in slots.items()
        if isinstance(dtype, NumericType)
    ]
    aggs = named(
        weight="count(*)",
        known=" OR ".join(f"{slot} IS NOT NULL" for slot in slots.values()),
        text=slots[StringType()],
        value=f"coalesce({', '.join(numeric_exprs)})",
    )
    return (
        columns.cells(build_slot_exprs)
        .groupBy(COLUMN_ID, *slots.values())
        .agg(*aggs)
        .drop(*slots.values())
    )


def _distinct_estimate(field: StructField) -> Sql:
    """Build a HyperLogLog distinct count expression.

    `approx_count_distinct` would need thousands of buffer columns per input column at this precision.
    An unmerged sketch's estimate depends on update order; a self-union makes it depend only on the set of values.
    """
    column = identifier(field.name)
    normalized = f"{column} + 0" if is_floating(field) else column
    sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({normalized})), {SKETCH_BITS})"
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"
