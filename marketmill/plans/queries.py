"""End-to-end pipelines, from a directory of raw tables to a published snapshot."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.errors import DataError
from marketmill.features.jobs import FEATURE_KEYS
from marketmill.functions.sql import literal, named
from marketmill.model import DELIVERED_FILES, RESENT_ORDERS, TABLES
from marketmill.operators.frames import create_empty_df, union_all
from marketmill.plans.delivery_load import summarize_deliveries, load_deliveries
from marketmill.plans.order_refresh import refresh_orders
from marketmill.plans.snapshot import SnapshotRun, new_run_id
from marketmill.quality.gates import FINDINGS
from marketmill.sources.store import Store
from marketmill.sources.tables import read_raw_tables, read_table

log = logging.getLogger(__name__)


def batch_snapshot_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    with_warehouse: bool = True,
    pause_after: str | None = "clean",
) -> DataFrame:
    """Run all stages on the raw tables and return row counts for the published clean and analytical tables.

    The run is paused once and resumed from its persisted state alone, as in crash recovery. If validation
    fails, nothing is published and the result is empty.
    """
    snapshots = Store.at(spark, output_dir, "snapshots")
    run_id = run_id or new_run_id()
    try:
        if pause_after:
            SnapshotRun(snapshots, data_dir, run_id, with_warehouse).run(
                stop_after=pause_after
            )
        SnapshotRun(snapshots, data_dir, run_id, with_warehouse).run()
    except DataError as error:
        log.error("Run %s was not published: %s", run_id, error)
        return create_empty_df(
            spark, "layer string, table_name string, row_count bigint"
        )
    tables = snapshots.published()
    return union_all(
        tables[f"{layer}/{name}"].agg(
            *named(layer=literal(layer), table_name=literal(name), row_count="count(*)")
        )
        for layer, names in (("clean", TABLES), ("analytical", FEATURE_KEYS))
        for name in names
    )


def failed_refresh_keeps_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the orders and attempt a refresh. Return violation counts and the current snapshot's version and row count."""
    raw = read_raw_tables(spark, data_dir)
    store = Store.at(spark, output_dir, "order-snapshots")
    store.replace({"orders": raw["orders"]})
    try:
        refresh_orders(read_table(spark, data_dir, RESENT_ORDERS), raw, store)
    except DataError as error:
        log.error("The later export was not published: %s", error)
    findings = store.child(FINDINGS).published()[FINDINGS]
    return findings.select(
        "check_name",
        "finding_count",
        F.lit(store.current().number).alias("current_snapshot"),
        store.published()["orders"].select(F.count("*")).scalar().alias("current_rows"),
    )


def load_csv_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate, clean and store every CSV delivery, and return the outcome and totals for each."""
    store = Store.at(spark, output_dir, "delivered-tables")
    return summarize_deliveries(
        load_deliveries(read_table(spark, data_dir, DELIVERED_FILES), store)
    )
