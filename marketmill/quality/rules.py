"""Data quality rule types and factory functions. Rules are evaluated by `findings.count_violations`."""

from collections.abc import Sequence
from dataclasses import dataclass

from marketmill.functions.sql import Sql, any_of, identifier
from marketmill.functions.text import ZIP_DIGITS, full_match
from marketmill.functions.times import is_unparsable_time, parse_time
from marketmill.model import source_name

ERROR, WARNING = "error", "warning"
DUPLICATES = "duplicates"
UNIQUE_VALUES = "unique_values"


@dataclass(frozen=True)
class Rule:
    """Rule metadata reported with each finding. `problem` completes the message "N rows ..."."""

    table: str
    check: str
    column: str
    severity: str
    problem: str


@dataclass(frozen=True)
class RowRule(Rule):
    """A row-level rule. A row violates it when the `broken` predicate is true; a null result passes."""

    broken: Sql


@dataclass(frozen=True)
class Key:
    table: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class KeyRule(Rule):
    """A key constraint. If `parent` is set, every non-null key must exist there; otherwise keys must be unique."""

    key: Key
    parent: Key | None = None


def not_null(
    table: str, column: str, check: str = "missing_values", severity: str = WARNING
) -> RowRule:
    return RowRule(
        table, check, column, severity, "have no value", f"{identifier(column)} IS NULL"
    )


def no_duplicate_rows(table: str, columns: Sequence[str]) -> KeyRule:
    """Require rows to be unique across `columns`. Nulls compare equal, and first occurrences are not counted."""
    return KeyRule(
        table,
        DUPLICATES,
        "all",
        WARNING,
        "are copies of another row",
        Key(table, tuple(columns)),
    )


def primary_key(table: str, *columns: str) -> list[Rule]:
    """Return two rules: every key column must be non-null, and the key must be unique."""
    label = ",".join(columns)
    has_null_key = any_of(f"{identifier(column)} IS NULL" for column in columns)
    return [
        RowRule(
            table, "null_key", label, ERROR, "lack part of their key", has_null_key
        ),
        KeyRule(
            table,
            UNIQUE_VALUES,
            label,
            ERROR,
            "repeat the key of another row",
            Key(table, columns),
        ),
    ]


def references(
    table: str,
    column: str,
    parent: str,
    parent_column: str | None = None,
    check: str = "referential_integrity",
) -> KeyRule:
    """Require every non-null value to exist in the parent table. Counts orphan rows, not distinct values."""
    problem = f"name a row that {source_name(parent)} lacks"
    return KeyRule(
        table,
        check,
        column,
        ERROR,
        problem,
        Key(table, (column,)),
        Key(parent, (parent_column or column,)),
    )


def foreign_key(table: str, column: str, parent: str) -> list[Rule]:
    """Return the not-null and referential integrity rules for a foreign key."""
    return [
        not_null(table, column, "null_foreign_key", ERROR),
        references(table, column, parent),
    ]


def in_range(
    table: str, column: str, low: float | None = None, high: float | None = None
) -> RowRule:
    """Require non-null values to fall within the inclusive bounds. Either bound may be omitted."""
    bounds = {op: bound for op, bound in (("<", low), (">", high)) if bound is not None}
    is_out_of_range = any_of(
        f"{identifier(column)} {op} {bound}" for op, bound in bounds.items()
    )
    problem = "have a value " + " or ".join(
        f"{op} {bound}" for op, bound in bounds.items()
    )
    return RowRule(table, "invalid_range", column, ERROR, problem, is_out_of_range)


def in_time_order(
    table: str, earlier: str, later: str, severity: str = ERROR, typed: bool = False
) -> RowRule:
    """Require `earlier` <= `later`. Unless `typed` is set, both columns are strings and unparsable values are skipped."""
    earlier_expr = identifier(earlier)
    later_expr = identifier(later)
    is_reversed = f"{later_expr} < {earlier_expr}"
    if not typed:
        # Valid timestamp strings sort chronologically, so only the few rows that appear out of order need parsing.
        is_reversed += f" AND {parse_time(later_expr)} < {parse_time(earlier_expr)}"
    return RowRule(
        table,
        "date_order",
        f"{earlier}, {later}",
        severity,
        "have the two times reversed",
        is_reversed,
    )


def parsable_timestamps(table: str, *columns: str) -> RowRule:
    """Require strings in `columns` to parse as timestamps. A row with several invalid values counts once."""
    is_unparsable = any_of(is_unparsable_time(identifier(column)) for column in columns)
    return RowRule(
        table,
        "unparsable_time",
        ",".join(columns),
        ERROR,
        "hold text that is no time",
        is_unparsable,
    )


def zip_format(table: str, column: str, required: bool = True) -> RowRule:
    """Require the cleaned ZIP prefix to be exactly five digits. Null is a violation only if `required` is set."""
    is_malformed = f"coalesce(NOT {full_match(identifier(column), f'[0-9]{{{ZIP_DIGITS}}}')}, {required})"
    return RowRule(
        table,
        "zip_format",
        column,
        ERROR,
        f"have no ZIP prefix of {ZIP_DIGITS} digits",
        is_malformed,
    )
