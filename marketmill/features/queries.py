"""Queries that build feature tables and their summaries from a directory of raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning.tables import cleaned_tables, open_cleaned
from marketmill.errors import DataError
from marketmill.features import customers, orders, products, summaries
from marketmill.features.jobs import (
    RECONCILIATION,
    SOURCES,
    store_features,
    store_order_sequence,
)
from marketmill.functions.sql import with_named
from marketmill.operators.frames import create_empty_df
from marketmill.operators.joins import lookup_join
from marketmill.operators.reconcile import REPORT_SCHEMA
from marketmill.sources.store import Store
from marketmill.sources.tables import read_validated_raw_tables

log = logging.getLogger(__name__)


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per order with customer, basket, payment, review, duration and calendar features."""
    return orders.order_features(open_cleaned(spark, data_dir))


def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, review and delivery outcome per order, and register them as the temp view `order_metrics`."""
    metrics = orders.order_metrics(open_cleaned(spark, data_dir))
    metrics.createOrReplaceTempView("order_metrics")
    return metrics


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, ratings and active period per unique customer, including customers without orders."""
    tables = open_cleaned(spark, data_dir)
    return customers.customer_features(
        orders.order_metrics(tables), tables["customers"]
    )


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributes, sales and ratings per catalogue product, including unsold products."""
    tables = open_cleaned(spark, data_dir)
    enriched_orders = lookup_join(
        orders.enrich_orders(tables, "reviews"), tables["customers"], "customer_id"
    )
    return products.product_features(
        products.catalogue(tables), tables["items"], enriched_orders
    )


def build_analytical_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the three feature tables and return their reconciliation report.

    If the build fails with a DataError, no tables are stored and the report is empty.
    """
    tables = cleaned_tables(read_validated_raw_tables(spark, data_dir, SOURCES))
    try:
        return store_features(tables, Store.at(spark, output_dir, "features"))[
            RECONCILIATION
        ]
    except DataError as error:
        log.error("No feature table was stored: %s", error)
        return create_empty_df(spark, REPORT_SCHEMA)


def customer_order_sequence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every order with its sequence number and running payment total per unique customer.

    The result is written only if the source tables pass key and referential integrity checks.
    """
    tables = open_cleaned(spark, data_dir)
    try:
        return store_order_sequence(
            tables, Store.at(spark, output_dir, "order-sequence")
        )
    except DataError as error:
        log.error("The order sequence was not stored: %s", error)
        return customers.order_sequence(tables)


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders, unique customers and products that have no matching rows in related tables."""
    return summaries.coverage(open_cleaned(spark, data_dir))


def order_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for order durations and amounts. Negative durations are included and counted."""
    totals = orders.enrich_orders(open_cleaned(spark, data_dir), "items", "payments")
    return summaries.measure_summary(with_named(totals, **orders.DURATIONS))


def order_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables of review scores, items per order and orders per unique customer."""
    return summaries.distributions(open_cleaned(spark, data_dir))


def payment_mismatch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payments differ from item value plus freight by more than a cent."""
    return summaries.payment_mismatches(
        orders.enrich_orders(open_cleaned(spark, data_dir), "items", "payments")
    )
