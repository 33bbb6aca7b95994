"""Validate stored column types against their expected logical types."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame

from marketmill.functions.sql import (
    Sql,
    explode_records,
    identifier,
    literal,
    with_named,
)
from marketmill.functions.times import is_unparsable_time
from marketmill.model import source_name
from marketmill.operators.frames import union_all
from marketmill.quality.findings import as_findings
from marketmill.quality.rules import ERROR
from marketmill.sources.tables import Tables

ExpectedTypes = Mapping[tuple[str, str], str]


def check_types(tables: Tables, expected_types: ExpectedTypes) -> DataFrame:
    """Return one row per expected column of the given tables, with its `outcome` and `bad_rows` count.

    The outcome is 'missing_column', 'data_type' or 'ok'. `bad_rows` counts all rows if the column is
    missing, or the unparsable rows if it should be a timestamp.
    """
    checks_by_table = defaultdict(list)
    for (table, column), expected_type in expected_types.items():
        if table in tables:
            checks_by_table[table].append(
                _type_check_exprs(
                    table, column, dict(tables[table].dtypes).get(column), expected_type
                )
            )
    return union_all(
        tables[table].selectExpr(explode_records(checks))
        for table, checks in checks_by_table.items()
    )


def type_findings(tables: Tables, expected_types: ExpectedTypes) -> DataFrame:
    """Return one finding per missing column or type mismatch. Each finding counts all rows of the table."""
    problem = """IF(stored_type IS NULL, 'lack the column',
                    concat('hold ', stored_type, ', not ', expected_type, '; ', bad_rows, ' would not convert'))"""
    mismatches = check_types(tables, expected_types).filter("outcome != 'ok'")
    return as_findings(
        with_named(
            mismatches,
            check_name="outcome",
            finding_count="row_count",
            severity=literal(ERROR),
            problem=problem,
        )
    )


def _type_check_exprs(
    table: str, column: str, stored_type: str | None, expected_type: str
) -> dict[str, Sql]:
    if stored_type is None:
        outcome, bad_rows = "missing_column", "count(*)"
    elif expected_type in (stored_type, stored_type.removesuffix("_ntz")):
        outcome, bad_rows = "ok", "0L"
    elif expected_type == "timestamp":
        outcome = "data_type"
        bad_rows = (
            f"count_if({is_unparsable_time(f'CAST({identifier(column)} AS string)')})"
        )
    else:
        outcome, bad_rows = "data_type", "0L"
    return {
        "table_name": literal(source_name(table)),
        "column_name": literal(column),
        "expected_type": literal(expected_type),
        "outcome": literal(outcome),
        "bad_rows": bad_rows,
        "stored_type": literal(stored_type),
        "row_count": "count(*)",
    }
