"""Cleaning jobs that run on a directory of raw tables.

Each `clean_` job writes its result as verified Parquet to `output_dir`, or to scratch storage if none is
given, and returns the stored copy.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning import geolocation
from marketmill.cleaning.jobs import (
    compare_nulls,
    compare_tables,
    reconcile_cleaning,
    store_cleaned,
)
from marketmill.cleaning.tables import cleaned_tables
from marketmill.errors import DataError
from marketmill.sources.store import Store
from marketmill.sources.tables import (
    read_validated_raw_tables,
    read_raw_tables,
    read_table,
)

log = logging.getLogger(__name__)


def clean_all_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and store all nine tables. Return a before/after comparison, or no rows if a timestamp is unparsable."""
    raw = read_validated_raw_tables(spark, data_dir)
    try:
        return compare_tables(
            raw, store_cleaned(raw, Store.at(spark, output_dir, "clean"))
        )
    except DataError as error:
        log.error("No table was cleaned: %s", error)
        return compare_tables(raw, raw).limit(0)


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse order timestamps and flag those that are out of sequence or missing."""
    return _clean_and_store_table(spark, data_dir, output_dir, "orders")


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the leading zeros of customer ZIP prefixes."""
    return _clean_and_store_table(spark, data_dir, output_dir, "customers")


def clean_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the shipping deadline of each order item, leaving amounts unchanged."""
    return _clean_and_store_table(spark, data_dir, output_dir, "items")


def clean_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag payments that have zero installments or whose order is missing its first payment."""
    return _clean_and_store_table(spark, data_dir, output_dir, "payments")


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest review for each order and flag whether it has a comment."""
    return _clean_and_store_table(spark, data_dir, output_dir, "reviews")


def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rename misspelled product columns, label missing categories, and flag zero weights and set them to null."""
    return _clean_and_store_table(spark, data_dir, output_dir, "products")


def clean_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the leading zeros of seller ZIP prefixes and normalise city names to lowercase ASCII."""
    return _clean_and_store_table(spark, data_dir, output_dir, "sellers")


def clean_geolocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one representative point, city and state per ZIP prefix."""
    return _clean_and_store_table(spark, data_dir, output_dir, "geolocation")


def clean_category_translation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fill in missing category translations from the manual entries."""
    return _clean_and_store_table(spark, data_dir, output_dir, "translation")


def _clean_and_store_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table_name: str
) -> DataFrame:
    """Clean and store one table. On unparsable timestamps, skip the write and return rows with nulls for inspection."""
    raw = read_validated_raw_tables(spark, data_dir, [table_name])
    try:
        return store_cleaned(raw, Store.at(spark, output_dir, f"clean-{table_name}"))[
            table_name
        ]
    except DataError as error:
        log.error("The cleaned %s were not stored: %s", table_name, error)
        return cleaned_tables(raw)[table_name]


def cleaning_null_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's null count before and after cleaning."""
    raw = read_raw_tables(spark, data_dir)
    return compare_nulls(raw, cleaned_tables(raw))


def cleaning_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile control totals (counts and amounts) between the cleaned and raw tables."""
    raw = read_raw_tables(spark, data_dir)
    return reconcile_cleaning(spark, raw, cleaned_tables(raw)).report


def approx_zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median coordinates and the exact point count per ZIP prefix."""
    return geolocation.approximate_centres(read_table(spark, data_dir, "geolocation"))


def discarded_zip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ZIP prefixes with points that cleaning discards, flagging those left without coordinates."""
    return geolocation.count_discarded_points(
        read_table(spark, data_dir, "geolocation")
    )
