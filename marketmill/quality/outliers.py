"""Outlier detection using interquartile range (IQR) fences, with exact or approximate quartiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from marketmill.functions.numbers import count_sum
from marketmill.functions.sql import Sql, identifier, literal, named, with_named
from marketmill.operators.quantiles import exact_quantiles
from marketmill.quality.columns import COLUMN_ID, ColumnSet
from marketmill.quality.findings import as_findings
from marketmill.quality.rules import WARNING
from marketmill.sources.scratch import materialize

FENCE_COLUMNS = ("q1", "q3", "lower_fence", "upper_fence")

# Distance from each quartile to its fence, as a multiple of the IQR.
IQR_MULTIPLIER = 1.5

# Approximate quartiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def outlier_findings(columns: ColumnSet, factor: float = IQR_MULTIPLIER) -> DataFrame:
    """Return one finding, including `FENCE_COLUMNS`, per column with values outside its exact IQR fences."""
    value_counts = materialize(
        _to_minor_units(columns)
        .groupBy(COLUMN_ID, "value")
        .agg(*named(weight="count(*)"))
    )
    quartiles = exact_quantiles(
        value_counts.filter("value IS NOT NULL"), [COLUMN_ID], {"q1": 0.25, "q3": 0.75}
    )
    findings = with_named(
        _count_outliers(columns, value_counts, quartiles, factor).filter(
            "outlier_count > 0"
        ),
        finding_count="outlier_count",
        check_name="'outliers'",
        severity=literal(WARNING),
        problem="format_string('have a value < %s or > %s', lower_fence, upper_fence)",
    )
    return as_findings(columns.with_names(findings), *FENCE_COLUMNS)


def approximate_fences(columns: ColumnSet, factor: float = IQR_MULTIPLIER) -> DataFrame:
    """Return approximate fences and exact counts per column, using two scans and no shuffle of the values."""
    values = with_named(_to_minor_units(columns), weight="1")
    quartiles_expr = f"approx_percentile(value, array(0.25, 0.75), {SKETCH_ACCURACY})"
    quartiles = values.groupBy(COLUMN_ID).agg(
        *named(q1=f"{quartiles_expr}[0]", q3=f"{quartiles_expr}[1]")
    )
    outlier_counts = _count_outliers(columns, values, quartiles, factor)
    all_columns_df = columns.with_all_columns(
        outlier_counts, ["value_count", "outlier_count"]
    )
    return columns.with_names(
        all_columns_df.select(COLUMN_ID, "value_count", *FENCE_COLUMNS, "outlier_count")
    )


def _scale_factor(field: StructField) -> Sql:
    return str(
        10 ** field.dataType.scale if isinstance(field.dataType, DecimalType) else 1
    )


def _to_minor_units(columns: ColumnSet) -> DataFrame:
    """Scale amounts to cents. Doubles represent whole cents and their fences exactly, so boundary checks are exact."""
    return columns.cells(
        lambda field: {
            "value": f"CAST({identifier(field.name)} * {_scale_factor(field)} AS double)"
        }
    )


def _count_outliers(
    columns: ColumnSet, weighted_values: DataFrame, quartiles: DataFrame, factor: float
) -> DataFrame:
    margin = f"{float(factor)}D * (q3 - q1)"
    fences = with_named(
        quartiles, lower_fence=f"q1 - {margin}", upper_fence=f"q3 + {margin}"
    )
    aggs = named(
        row_count="sum(weight)",
        value_count=count_sum("IF(value IS NOT NULL, weight, 0)"),
        outlier_count=count_sum(
            "IF(value < lower_fence OR value > upper_fence, weight, 0)"
        ),
        **{
            name: f"max({name}) / {columns.per_column(_scale_factor)}"
            for name in FENCE_COLUMNS
        },
    )
    # Safe to broadcast: `fences` has one row per checked column, regardless of table size.
    return (
        weighted_values.join(F.broadcast(fences), COLUMN_ID)
        .groupBy(COLUMN_ID)
        .agg(*aggs)
    )
