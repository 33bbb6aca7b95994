"""Unpivot columns from multiple tables into one long-format table so they can share shuffles."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from marketmill.functions.numbers import nan_to_null
from marketmill.functions.sql import Sql, explode_records, literal, named
from marketmill.model import source_name
from marketmill.operators.frames import union_all, add_missing_groups
from marketmill.sources.tables import Tables

COLUMN_ID = "column_id"


class ColumnSet:
    """Selected columns from multiple tables. Each gets an integer id, which is cheaper to shuffle than names."""

    def __init__(
        self, tables: Tables, columns: Mapping[str, Sequence[str]] | None = None
    ):
        columns = columns or {name: df.columns for name, df in tables.items()}
        self._tables = {
            name: nan_to_null(tables[name]) for name in columns if name in tables
        }
        self.fields = [
            (name, tables[name].schema[column])
            for name in self._tables
            for column in columns[name]
        ]

    def cells(
        self, build_exprs: Callable[[StructField], Mapping[str, Sql]]
    ) -> DataFrame:
        """Unpivot to one row per cell, with `column_id` and the expressions from `build_exprs`. NaN is treated as null."""
        return union_all(
            df.selectExpr(
                explode_records(
                    {COLUMN_ID: str(column_id), **build_exprs(field)}
                    for column_id, (table, field) in enumerate(self.fields)
                    if table == name
                )
            )
            for name, df in self._tables.items()
        )

    def per_column(self, get_constant: Callable[[StructField], Sql]) -> Sql:
        """Build an expression that looks up a per-column constant by `column_id`."""
        return f"array({', '.join(get_constant(field) for _, field in self.fields)})[{COLUMN_ID}]"

    def with_all_columns(
        self, df: DataFrame, count_columns: Iterable[str]
    ) -> DataFrame:
        """Add a row for each missing `column_id`, such as the columns of an empty table."""
        return add_missing_groups(
            df,
            [COLUMN_ID],
            [(column_id,) for column_id in range(len(self.fields))],
            count_columns,
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Replace `column_id` with `table_name` and `column_name`."""
        table_name_expr = f"array({', '.join(literal(source_name(table)) for table, _ in self.fields)})[{COLUMN_ID}]"
        name_columns = named(
            table_name=table_name_expr,
            column_name=self.per_column(lambda field: literal(field.name)),
        )
        return df.select(*name_columns, "*").drop(COLUMN_ID)
