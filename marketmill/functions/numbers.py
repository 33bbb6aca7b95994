"""Numeric expressions for sums, means and ratios that never coerce null amounts to zero."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField

from marketmill.functions.sql import Sql, identifier, with_named

EARTH_RADIUS_KM = 6371


def as_money(amount: Sql) -> Sql:
    return f"CAST({amount} AS decimal(18,2))"


def money_sum(amount: Sql) -> Sql:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return as_money(f"sum({amount})")


def money_mean(amount: Sql) -> Sql:
    """Return the mean of the non-null amounts. `avg` would limit a decimal mean to six decimal places."""
    return ratio(f"sum({amount})", f"count({amount})")


def count_sum(count: Sql) -> Sql:
    """Sum partial counts. Unlike `money_sum`, return 0 for empty or all-null input."""
    return f"coalesce(sum({count}), 0)"


def ratio(numerator: Sql, denominator: Sql) -> Sql:
    """Return the quotient as a double, or null if the denominator is zero or either operand is null."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def true_rate(flag: Sql) -> Sql:
    """Return the fraction of non-null flag values that are true."""
    return f"avg(CAST({flag} AS int))"


def null_count(value: Sql) -> Sql:
    return f"count_if({value} IS NULL)"


def percent(count: Sql, total: Sql) -> Sql:
    """Return `count` as a percentage of `total`, rounded half to even to two decimal places.

    Integer arithmetic detects ties exactly at any row count.
    """
    quotient = f"({count} * 10000 div {total})"
    remainder = f"({count} * 10000 % {total})"
    round_up = f"CAST(2 * {remainder} + {quotient} % 2 > {total} AS int)"
    return f"CAST(CASE WHEN {total} > 0 THEN ({quotient} + {round_up}) * 0.01 ELSE 0 END AS decimal(5,2))"


def great_circle_km(lat_a: Sql, lng_a: Sql, lat_b: Sql, lng_b: Sql) -> Sql:
    """Return the haversine distance in kilometres between two points given in degrees."""
    half_chord_squared = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_KM} * asin(sqrt({half_chord_squared})))"


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, since Spark orders NaN above every number."""
    replacements = {
        field.name: f"nanvl({identifier(field.name)}, NULL)"
        for field in df.schema
        if is_floating(field)
    }
    return with_named(df, **replacements) if replacements else df
