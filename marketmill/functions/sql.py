"""Helpers for converting SQL expression strings to columns, and Python values to SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Sql = str


def named(**expressions: Sql) -> list[Column]:
    """Build one aliased column per keyword argument, for use in `select` and `agg`."""
    return [
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]


def with_named(df: DataFrame, /, **expressions: Sql) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def literal(text: str | None) -> Sql:
    """Quote `text` as a SQL string literal. `${name}` is escaped because Spark substitutes variables even in quotes."""
    if text is None:
        return "CAST(NULL AS string)"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def identifier(name: str) -> Sql:
    """Quote `name` as a column identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_one_of(value: Sql, allowed: Iterable[str]) -> Sql:
    """Check whether `value` exactly matches one of the allowed strings. Return null for null input."""
    return f"array_contains(CAST(array({', '.join(map(literal, allowed))}) AS array<string>), {value})"


def any_of(conditions: Iterable[Sql]) -> Sql:
    """Combine the conditions with OR. Return false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def explode_records(records: Iterable[Mapping[str, Sql]]) -> Sql:
    """Build a SQL generator that explodes each input row into one row per record, with the record keys as columns."""
    structs = (
        ", ".join(f"{value} AS {identifier(name)}" for name, value in record.items())
        for record in records
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def with_pushdown_barrier(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Block predicate pushdown so expensive columns are evaluated once. They move to the end of the schema.

    Spark pushes a filter through a projection by inlining the projected expressions, once per
    reference. It cannot do this for the output of a generator, even one that yields a single row.
    """
    barrier_columns = {name: identifier(name) for name in columns}
    return df.selectExpr(
        *[identifier(name) for name in df.columns if name not in barrier_columns],
        explode_records([barrier_columns]),
    )
