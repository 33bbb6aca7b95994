"""Publish cleaned tables and report how they differ from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning.tables import cleaned_tables
from marketmill.functions.numbers import as_money, money_sum, nan_to_null, null_count
from marketmill.functions.sql import (
    Sql,
    explode_records,
    identifier,
    literal,
    named,
    with_named,
)
from marketmill.model import CUSTOMER_UNIQUE_ID, source_name
from marketmill.operators.frames import union_all
from marketmill.operators.reconcile import Check, Reconciliation, Total, reconcile
from marketmill.quality import rulebook
from marketmill.quality.findings import enforce_rules
from marketmill.sources.store import Store
from marketmill.sources.tables import Tables

# The monetary column that cleaning must leave unchanged, by table.
AMOUNT_COLUMNS = {"items": "price", "payments": "payment_value"}

# Control totals that must match before and after cleaning: check name -> (table, aggregate expression).
RECONCILED_TOTALS = {
    "orders": ("orders", "count(*)"),
    "persons": ("customers", f"count(DISTINCT {CUSTOMER_UNIQUE_ID})"),
    "customer ZIP prefixes": ("customers", "count(DISTINCT customer_zip_code_prefix)"),
    "item value": ("items", "sum(price)"),
    "freight": ("items", "sum(freight_value)"),
    "payments": ("payments", "sum(payment_value)"),
    "reviewed orders": ("reviews", "count(DISTINCT order_id)"),
    "products": ("products", "count(*)"),
    "seller ZIP prefixes": ("sellers", "count(DISTINCT seller_zip_code_prefix)"),
}


def store_cleaned(raw: Tables, store: Store) -> Tables:
    """Clean the given tables and publish them together. Raise before writing if a timestamp is unparsable."""
    enforce_rules(raw, rulebook.timestamp_format_rules(raw))
    return store.replace(cleaned_tables(raw))


def reconcile_cleaning(
    spark: SparkSession, raw: Tables, clean: Tables
) -> Reconciliation:
    """Check that cleaning preserves order and customer counts, monetary totals and distinct ZIP prefix counts."""
    checks = [
        Check(name, Total(table, aggregate), Total(source_name(table), aggregate))
        for name, (table, aggregate) in RECONCILED_TOTALS.items()
    ]
    table_names = {table for table, _ in RECONCILED_TOTALS.values()}
    tables = {name: clean[name] for name in table_names} | {
        source_name(name): raw[name] for name in table_names
    }
    return reconcile(spark, tables, checks)


def compare_tables(raw: Tables, clean: Tables) -> DataFrame:
    """Compare row counts, columns and monetary totals before and after cleaning, with one row per table."""

    def summarize_table(
        name: str, suffix: str, tables: Tables, other_tables: Tables, diff_column: str
    ) -> DataFrame:
        exclusive_columns = sorted(
            set(tables[name].columns) - set(other_tables[name].columns)
        )
        measures = {
            f"rows_{suffix}": "count(*)",
            f"amount_{suffix}": (
                money_sum(AMOUNT_COLUMNS[name])
                if name in AMOUNT_COLUMNS
                else as_money("NULL")
            ),
            diff_column: f"CAST(array({', '.join(map(literal, exclusive_columns))}) AS array<string>)",
        }
        return tables[name].agg(
            *named(table_name=literal(source_name(name)), **measures)
        )

    before_df = union_all(
        summarize_table(name, "raw", raw, clean, "columns_removed") for name in raw
    )
    after_df = union_all(
        summarize_table(name, "clean", clean, raw, "columns_added") for name in raw
    )
    return before_df.join(after_df, "table_name").select(
        "table_name",
        "rows_raw",
        "rows_clean",
        "columns_added",
        "columns_removed",
        "amount_raw",
        "amount_clean",
    )


def compare_nulls(raw: Tables, clean: Tables) -> DataFrame:
    """Count null or NaN values before and after cleaning, with one row per column present in both schemas."""

    def count_nulls(name: str, tables: Tables, count_column: str) -> DataFrame:
        def build_record(column: str) -> dict[str, Sql]:
            labels = {
                "table_name": literal(source_name(name)),
                "column_name": literal(column),
            }
            return {**labels, count_column: null_count(identifier(column))}

        common_columns = [
            column for column in raw[name].columns if column in clean[name].columns
        ]
        return nan_to_null(tables[name]).selectExpr(
            explode_records(map(build_record, common_columns))
        )

    before_df = union_all(count_nulls(name, raw, "nulls_raw") for name in raw)
    after_df = union_all(count_nulls(name, clean, "nulls_clean") for name in raw)
    return with_named(
        before_df.join(after_df, ["table_name", "column_name"]),
        null_change="nulls_clean - nulls_raw",
    )
