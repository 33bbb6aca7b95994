"""Build business reports from a raw export in standalone steps, without publishing a snapshot.

Each step reads the export or the output of upstream steps and overwrites its own output. It raises if its
input is missing or fails validation; quality gates persist their findings before raising.
"""

import logging
from functools import cache

from pyspark.sql import DataFrame

from marketmill.cleaning.jobs import store_cleaned
from marketmill.errors import MarketmillError
from marketmill.features.jobs import FEATURE_KEYS, store_features
from marketmill.functions.numbers import as_money, money_sum
from marketmill.functions.sql import literal, named
from marketmill.model import source_name
from marketmill.operators.frames import create_empty_df, union_all
from marketmill.quality.gates import run_quality_gate
from marketmill.reports.export import ReportData, export_reports
from marketmill.reports.population import ALL_ORDERS, Selection
from marketmill.sources.exports import Source
from marketmill.sources.store import Store
from marketmill.sources.tables import Tables

log = logging.getLogger(__name__)

STEPS = ("raw_gate", "clean", "clean_gate", "features", "reports")
SUMMARY_SCHEMA = (
    "step string, table_name string, row_count bigint, item_revenue decimal(18,2)"
)

# Column names used for item revenue across tables.
_REVENUE_COLUMNS = ("price", "total_item_value", "revenue", "item_revenue")


def run_steps(
    source: Source, output_store: Store, order_filter: Selection = ALL_ORDERS
) -> DataFrame:
    """Run the STEPS into child stores of `output_store` until one fails, and summarize the tables this run wrote.

    The raw gate and cleaning share a single read of the export, so cleaning gets exactly the validated rows.
    """
    spark = output_store.spark
    stores = {step: output_store.child(step) for step in STEPS}
    read_raw = cache(lambda: source.open(spark))
    read_clean = stores["clean"].published
    read_features = stores["features"].published
    actions = {
        "raw_gate": lambda store: run_quality_gate(
            read_raw(), store, cleaned=False
        ).enforce(),
        "clean": lambda store: store_cleaned(read_raw(), store),
        "clean_gate": lambda store: run_quality_gate(
            read_clean(), store, cleaned=True
        ).enforce(),
        "features": lambda store: store_features(read_clean(), store, gated=True),
        "reports": lambda store: export_reports(
            ReportData.of_steps(read_clean(), read_features()), order_filter, store
        ),
    }
    base_versions = {step: store.current().number for step, store in stores.items()}
    for step in STEPS:
        try:
            actions[step](stores[step])
        except MarketmillError as error:
            log.error("Step %s has failed: %s", step, error)
            break
    updated_steps = [
        step for step in STEPS if stores[step].current().number > base_versions[step]
    ]
    summaries = [
        _summarize_table(step, *table)
        for step in updated_steps
        for table in _with_display_names(step, stores[step].published()).items()
    ]
    return union_all([create_empty_df(spark, SUMMARY_SCHEMA), *summaries])


def _with_display_names(step: str, tables: Tables) -> Tables:
    if step == "features":
        return {
            f"{name.removesuffix('s')}_features": tables[name] for name in FEATURE_KEYS
        }
    return {source_name(name): df for name, df in tables.items()}


def _summarize_table(step: str, name: str, df: DataFrame) -> DataFrame:
    revenue = next(
        (money_sum(column) for column in _REVENUE_COLUMNS if column in df.columns),
        as_money("NULL"),
    )
    return df.agg(
        *named(
            step=literal(step),
            table_name=literal(name),
            row_count="count(*)",
            item_revenue=revenue,
        )
    )
