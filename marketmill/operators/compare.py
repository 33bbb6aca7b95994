"""Key-based comparison of two versions of a table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from marketmill.errors import SourceError
from marketmill.functions.numbers import is_floating
from marketmill.functions.sql import Sql, any_of, identifier, literal, named, with_named


@dataclass(frozen=True)
class Tolerance:
    """Allowed difference between floating-point values. Other types are always compared exactly."""

    absolute: float = 0.0
    relative: float = 0.0


EXACT = Tolerance()


def compare_by_key(
    before: DataFrame,
    after: DataFrame,
    key_cols: Sequence[str],
    tolerance: Tolerance = EXACT,
) -> DataFrame:
    """Return one row per key in either table, with `outcome`, `before_rows`, `after_rows` and `changed_columns`.

    The outcome is the first match among 'null_key', 'repeated_key', 'removed', 'added', 'changed'
    and 'equal'. The columns of `before` are compared using null-safe equality. Both sides are partially
    aggregated to one row per key before the shuffle, so duplicate and null keys do not cause skew.
    """
    missing_cols = sorted(set(before.columns) - set(after.columns))
    if missing_cols:
        raise SourceError(
            f"Cannot compare: the second table lacks the columns {missing_cols}"
        )
    fields = sorted(
        (field for field in before.schema if field.name not in key_cols),
        key=lambda field: field.name,
    )
    row_struct = f"struct({', '.join(identifier(field.name) for field in fields) or 'true AS present'})"
    combined_df = before.select(*key_cols, *named(_before=row_struct)).unionByName(
        after.select(*key_cols, *named(_after=row_struct)), allowMissingColumns=True
    )
    paired_df = combined_df.groupBy(*key_cols).agg(
        *named(
            before_rows="count(_before)",
            after_rows="count(_after)",
            _before="any_value(_before, true)",
            _after="any_value(_after, true)",
        )
    )

    has_null_key = any_of(f"{identifier(name)} IS NULL" for name in key_cols)
    diff_exprs = ", ".join(
        f"IF({_values_match(field, tolerance)}, NULL, {literal(field.name)})"
        for field in fields
    )
    changed_cols_expr = f"""IF(before_rows = 1 AND after_rows = 1 AND NOT {has_null_key},
                     array_compact(CAST(array({diff_exprs}) AS array<string>)), array())"""
    outcome = f"""CASE WHEN {has_null_key} THEN 'null_key'
                       WHEN before_rows > 1 OR after_rows > 1 THEN 'repeated_key'
                       WHEN after_rows < before_rows THEN 'removed'
                       WHEN after_rows > before_rows THEN 'added'
                       WHEN size(changed_columns) > 0 THEN 'changed'
                       ELSE 'equal' END"""
    return with_named(paired_df, changed_columns=changed_cols_expr).select(
        *key_cols,
        *named(outcome=outcome),
        "before_rows",
        "after_rows",
        "changed_columns",
    )


def find_unmatched_keys(
    left: DataFrame, right: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the keys that occur in only one of the two tables."""
    combined_df = left.select(*key_cols, *named(side="1")).unionByName(
        right.select(*key_cols, *named(side="2"))
    )
    return (
        combined_df.groupBy(*key_cols)
        .agg(*named(matched="min(side) < max(side)"))
        .filter("NOT matched")
        .select(*key_cols)
    )


def _values_match(field: StructField, tolerance: Tolerance) -> Sql:
    before, after = (
        f"{side}.{identifier(field.name)}" for side in ("_before", "_after")
    )
    condition = f"{before} <=> {after}"
    if is_floating(field):
        max_diff = f"{tolerance.absolute}D + {tolerance.relative}D * least(abs({before}), abs({after}))"
        condition += f" OR coalesce(abs({after} - {before}) <= {max_diff}, false)"
    return condition
