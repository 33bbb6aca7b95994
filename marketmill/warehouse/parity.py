"""Parity checks of the relational tables and their SQL views against independently computed results."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from marketmill.features.orders import order_metrics
from marketmill.features.products import catalogue
from marketmill.functions.sql import literal, named
from marketmill.model import BOOLEAN, LONG, TABLES, TEXT, schema
from marketmill.operators.compare import Tolerance, compare_by_key
from marketmill.operators.frames import create_literal_df
from marketmill.reports.export import REPORT_KEYS, ReportData, build_business_reports
from marketmill.session import run_concurrently
from marketmill.sources.scratch import materialize
from marketmill.sources.tables import LazyTables, Tables
from marketmill.warehouse.relational import ORDER_VIEW, REPORT_VIEWS, with_views
from marketmill.warehouse.schemas import RELATIONAL_SOURCES

# Floating-point averages vary in their last digits with summation order.
SUMMATION_TOLERANCE = Tolerance(absolute=1e-8, relative=1e-12)

_PARITY_METRICS = {
    "expected_rows": "coalesce(sum(before_rows), 0)",
    "actual_rows": "coalesce(sum(after_rows), 0)",
    "missing_keys": "count_if(outcome = 'removed')",
    "extra_keys": "count_if(outcome = 'added')",
    "ambiguous_keys": "count_if(outcome IN ('null_key', 'repeated_key'))",
    "changed_rows": "count_if(outcome = 'changed')",
}
PARITY_SCHEMA = schema(
    check_name=TEXT, kind=TEXT, **dict.fromkeys(_PARITY_METRICS, LONG), passed=BOOLEAN
)


def check_parity(spark: SparkSession, clean: Tables, loaded: Tables) -> DataFrame:
    """Return one row per table, view and SQL report with counts of missing, extra, ambiguous and changed keys.

    Tables are compared with the cleaned input. Views, which run on the loaded tables, are compared with
    the DataFrame reports on that input; the two implementations share no code.
    """
    orders = LazyTables.of(
        sql=lambda: materialize(with_views(spark, loaded)[ORDER_VIEW]),
        frames=lambda: materialize(order_metrics(clean)),
    )

    def check_table(name: str) -> Row:
        source = RELATIONAL_SOURCES[name]
        return _summarize_differences(
            "table", clean[source], loaded[name], TABLES[source].key
        )

    def check_report(name: str) -> Row:
        expected = build_business_reports(
            ReportData(
                orders["frames"], clean["items"], catalogue(clean), clean["sellers"]
            )
        )
        actual = with_views(spark, {**loaded, ORDER_VIEW: orders["sql"]})
        return _summarize_differences(
            "report", expected[name], actual[name], REPORT_KEYS[name]
        )

    checks = {
        **{name: partial(check_table, name) for name in RELATIONAL_SOURCES},
        ORDER_VIEW: lambda: _summarize_differences(
            "view", orders["frames"], orders["sql"], ["order_id"]
        ),
        **{name: partial(check_report, name) for name in REPORT_VIEWS},
    }
    return create_literal_df(
        spark,
        [(name, *row) for name, row in run_concurrently(spark, checks).items()],
        PARITY_SCHEMA,
    )


def _summarize_differences(
    kind: str, expected: DataFrame, actual: DataFrame, key_columns: Sequence[str]
) -> Row:
    summary = named(
        kind=literal(kind), **_PARITY_METRICS, passed="count_if(outcome != 'equal') = 0"
    )
    return (
        compare_by_key(expected, actual, key_columns, SUMMATION_TOLERANCE)
        .agg(*summary)
        .first()
    )
