"""Entry points that build and load warehouse tables from a folder of raw tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning.geolocation import get_geolocated_zips
from marketmill.cleaning.tables import cleaned_tables, open_cleaned
from marketmill.errors import DataError, StoreError
from marketmill.features.products import catalogue
from marketmill.functions.sql import literal, named
from marketmill.operators.frames import create_literal_df, create_empty_df, union_all
from marketmill.operators.ordering import add_row_numbers
from marketmill.quality import rulebook
from marketmill.quality.findings import enforce_rules
from marketmill.session import run_concurrently
from marketmill.sources.scratch import materialize
from marketmill.sources.store import Store
from marketmill.sources.tables import (
    Tables,
    read_validated_raw_tables,
    layer,
    read_table,
)
from marketmill.warehouse import dimensions, facts
from marketmill.warehouse.expiry_drill import REPORT_SCHEMA, expiry_drill
from marketmill.warehouse.parity import check_parity
from marketmill.warehouse.relational import (
    ORDER_VIEW,
    to_relational_tables,
    load_relational,
    register_views,
    with_views,
)
from marketmill.warehouse.star import VALIDATION, refresh_star

log = logging.getLogger(__name__)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with dense surrogate keys."""
    return dimensions.dim_customer(open_cleaned(spark, data_dir)["customers"])


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension from all known ZIP prefixes, including those without coordinates."""
    clean = open_cleaned(spark, data_dir)
    builders = {
        "keys": lambda: _build_geography_keys(spark, data_dir, clean),
        "geolocation": lambda: clean["geolocation"],
    }
    return dimensions.dim_geography(**run_concurrently(spark, builders))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with English category, measurements and dense surrogate keys."""
    return dimensions.dim_product(catalogue(open_cleaned(spark, data_dir)))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension with a foreign key to the geography dimension."""
    clean = open_cleaned(spark, data_dir)
    return dimensions.dim_seller(
        clean["sellers"], _build_geography_keys(spark, data_dir, clean)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension, covering all five order times without gaps."""
    return dimensions.dim_date(open_cleaned(spark, data_dir)["orders"])


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table with dimension keys, five date roles, totals, and review and delivery measures."""
    clean = open_cleaned(spark, data_dir)
    builders = {
        "dim_customer": lambda: dimensions.dim_customer(clean["customers"]),
        "geography": lambda: _build_geography_keys(spark, data_dir, clean),
    }
    return facts.fact_orders(clean, **run_concurrently(spark, builders))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order item fact table with customer, product, seller and purchase date keys."""
    clean = open_cleaned(spark, data_dir)
    return facts.fact_order_items(
        clean["items"], **_build_unit_key_lookups(spark, clean)
    )


def star_month_category(
    spark: SparkSession, data_dir: str, star_dir: str | None = None
) -> DataFrame:
    """Query the star schema for units and revenue by year, month and English category.

    `star_dir` points to a published star schema or snapshot. If omitted, only the parts the query needs are built.
    """
    if star_dir:
        published = Store(spark, star_dir).published()
        star = layer(published, "warehouse") or published
        return facts.sales_by_month_and_category(
            star["fact_order_items"], star["dim_date"], star["dim_product"]
        )
    clean = open_cleaned(spark, data_dir)
    products = dimensions.dim_product(catalogue(clean))
    dates = dimensions.dim_date(clean["orders"])
    return facts.sales_by_month_and_category(
        facts.build_product_day_facts(clean, products), dates, products
    )


def refresh_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the star schema twice to verify idempotency, and return the reconciliation report.

    If a reconciliation check fails, the report records it and the previous star schema stays current.
    """
    clean = _clean_and_materialize(spark, read_validated_raw_tables(spark, data_dir))
    store = Store.at(spark, output_dir, "star")
    try:
        refresh_star(clean, store)
        first_digests = store.current().digests()
        refresh_star(clean, store)
        if store.current().digests() != first_digests:
            raise StoreError(
                "Two refreshes from the same sources gave different tables"
            )
    except DataError as error:
        log.error("The star schema was not replaced: %s", error)
    return store.child(VALIDATION).published()[VALIDATION]


def load_relational_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Load the nine cleaned tables, overwrite them with a second load, and return the stored row counts.

    Also registers the `order_metrics` SQL view over them. On a constraint violation, nothing is loaded and
    the result is empty.
    """
    raw = read_validated_raw_tables(spark, data_dir)
    store = Store.at(spark, output_dir, "relational")
    try:
        enforce_rules(raw, rulebook.timestamp_format_rules())
        clean = _clean_and_materialize(spark, raw)
        load_relational(clean, store, replace)
        load_relational(clean, store, replace=True)
    except DataError as error:
        log.error("Nothing was loaded: %s", error)
        return create_empty_df(spark, "table_name string, row_count bigint")
    loaded = store.published()
    register_views({ORDER_VIEW: with_views(spark, loaded)[ORDER_VIEW]})
    return union_all(
        df.agg(*named(table_name=literal(name), row_count="count(*)"))
        for name, df in loaded.items()
    )


def relational_parity_check(
    spark: SparkSession, data_dir: str, relational_dir: str | None = None
) -> DataFrame:
    """Compare the nine loaded tables, the order view and five SQL reports with independent results.

    `relational_dir` points to an existing load to verify. If omitted, the tables are written to a new store
    without constraint checks, so the comparison also covers exports that a load would reject.
    """
    clean = _clean_and_materialize(spark, read_validated_raw_tables(spark, data_dir))
    store = Store.at(spark, relational_dir, "relational")
    return check_parity(
        spark,
        clean,
        (
            store.published()
            if relational_dir
            else store.replace(to_relational_tables(clean))
        ),
    )


def expire_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the expiry drill on the relational tables and the star schema, and report readable and retained counts.

    Returns an empty result if the relational load rejects the export.
    """
    raw = read_validated_raw_tables(spark, data_dir)
    root_store = Store.at(spark, None, "expiry-drill")
    clean = _clean_and_materialize(spark, raw)
    layers = {
        "relational": partial(load_relational, clean, replace=True),
        "warehouse": partial(refresh_star, clean),
    }
    try:
        enforce_rules(raw, rulebook.timestamp_format_rules())
        drills = {
            name: partial(expiry_drill, refresh, root_store.child(name))
            for name, refresh in layers.items()
        }
        rows = [
            (name, *row)
            for name, report in run_concurrently(spark, drills).items()
            for row in report
        ]
    except DataError as error:
        log.error("Nothing was loaded: %s", error)
        rows = []
    return create_literal_df(spark, rows, f"layer string, {REPORT_SCHEMA}")


def _build_geography_keys(
    spark: SparkSession, data_dir: str, clean: Tables
) -> DataFrame:
    geolocated_zips = get_geolocated_zips(read_table(spark, data_dir, "geolocation"))
    return dimensions.build_geography_keys(
        geolocated_zips, clean["customers"], clean["sellers"]
    )


def _build_unit_key_lookups(spark: SparkSession, clean: Tables) -> Tables:
    """Build the key lookup tables for the item facts. Seller keys do not depend on geography."""
    builders = {
        "orders": lambda: facts.build_order_keys(
            clean, dimensions.dim_customer(clean["customers"])
        ),
        "dim_product": lambda: dimensions.dim_product(catalogue(clean)),
        "dim_seller": lambda: add_row_numbers(
            clean["sellers"].select("seller_id"), ["seller_id"], "seller_key"
        ),
    }
    return run_concurrently(spark, builders)


def _clean_and_materialize(spark: SparkSession, raw: Tables) -> Tables:
    """Clean the tables for repeated reads, materializing the two whose cleaning requires a shuffle."""
    clean = cleaned_tables(raw)

    def materialize_table(name: str) -> DataFrame:
        return materialize(clean[name])

    materialized = run_concurrently(
        spark,
        {name: partial(materialize_table, name) for name in ("geolocation", "reviews")},
    )
    return {**clean, **materialized}
