"""Cleaning transformations, one function per raw table.

For tables that contain multiple exports, `within` lists the key columns that identify an export.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning.geolocation import clean_geolocation
from marketmill.functions.numbers import nan_to_null
from marketmill.functions.sql import any_of, explode_records, literal, named, with_named
from marketmill.functions.text import normalise_text, pad_zip
from marketmill.functions.times import is_strictly_before, parse_time
from marketmill.model import (
    APPROVAL_TS,
    CARRIER_TS,
    CATEGORY,
    DELIVERY_TS,
    ENGLISH_CATEGORY,
    ORDER_TIMESTAMP_COLUMNS,
    RAW_SCHEMAS,
    COLUMN_RENAMES,
    REVIEW_ANSWER_TS,
    REVIEW_CREATION_TS,
)
from marketmill.operators.frames import create_literal_df
from marketmill.operators.grouping import top_n_per_key
from marketmill.sources.tables import LazyTables, Tables, read_raw_tables

UNKNOWN_CATEGORY = "unknown"

# English names for categories missing from the export's translation table.
MANUAL_TRANSLATIONS = {
    "pc_gamer": "pc_gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "portable_kitchen_and_food_preparers",
    UNKNOWN_CATEGORY: UNKNOWN_CATEGORY,
}


def clean_orders(raw: DataFrame) -> DataFrame:
    """Parse the five timestamp columns and flag out-of-sequence or missing values without correcting them."""
    has_missing_timestamp = any_of(
        f"{column} IS NULL" for column in (APPROVAL_TS, CARRIER_TS, DELIVERY_TS)
    )
    return with_named(
        _parse_timestamp_columns(raw, ORDER_TIMESTAMP_COLUMNS),
        flag_carrier_before_approval=is_strictly_before(CARRIER_TS, APPROVAL_TS),
        flag_delivery_before_carrier=is_strictly_before(DELIVERY_TS, CARRIER_TS),
        flag_delivered_missing_date=f"order_status <=> 'delivered' AND {has_missing_timestamp}",
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Restore the leading zeros of the ZIP prefix."""
    return with_named(raw, customer_zip_code_prefix=pad_zip("customer_zip_code_prefix"))


def clean_items(raw: DataFrame) -> DataFrame:
    """Parse the shipping deadline. Amounts are unchanged because free shipping and extreme prices are valid."""
    return _parse_timestamp_columns(raw, ["shipping_limit_date"])


def clean_payments(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Flag payments with zero installments, and all payments of an order whose first payment is missing."""
    min_sequence_df = raw.groupBy(*within, "order_id").agg(
        *named(first_number="min(payment_sequential)")
    )
    # A window would send all rows of a hot order to one task. The rebalance hint lets Spark split the skewed
    # join and, unlike with `lookup_join`, Spark can still prune the join when the flag is not selected.
    missing_first_payment_df = min_sequence_df.filter("first_number > 1").hint(
        "rebalance"
    )
    flags = named(
        flag_zero_installments="coalesce(payment_installments < 1, false)",
        flag_missing_first_payment="first_number IS NOT NULL",
    )
    return raw.join(missing_first_payment_df, [*within, "order_id"], "left").select(
        *raw.columns, *flags
    )


def clean_reviews(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate reviews, keeping the latest per order by answer timestamp. Null timestamps rank as latest."""
    parsed_df = with_named(
        _parse_timestamp_columns(raw, [REVIEW_CREATION_TS, REVIEW_ANSWER_TS]),
        has_comment="review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL",
    )
    return top_n_per_key(
        parsed_df,
        [*within, "order_id"],
        f"{REVIEW_ANSWER_TS} DESC NULLS FIRST, review_id DESC",
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Rename two misspelled columns, label missing categories, and flag zero weights and set them to null."""
    return with_named(
        nan_to_null(raw).withColumnsRenamed(COLUMN_RENAMES),
        product_category_name=f"coalesce({CATEGORY}, '{UNKNOWN_CATEGORY}')",
        product_weight_g="nullif(product_weight_g, 0)",
        flag_zero_weight="product_weight_g <=> 0",
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Restore the leading zeros of the ZIP prefix and normalise city names."""
    return with_named(
        raw,
        seller_zip_code_prefix=pad_zip("seller_zip_code_prefix"),
        seller_city=normalise_text("seller_city"),
    )


def clean_translation(raw: DataFrame) -> DataFrame:
    """Add manual translations for categories that are not already listed."""
    manual_df = create_literal_df(
        raw.sparkSession, MANUAL_TRANSLATIONS.items(), RAW_SCHEMAS["translation"]
    )
    return raw.unionByName(manual_df.join(raw, CATEGORY, "left_anti"))


CLEANERS = {
    "orders": clean_orders,
    "customers": clean_customers,
    "items": clean_items,
    "payments": clean_payments,
    "reviews": clean_reviews,
    "products": clean_products,
    "sellers": clean_sellers,
    "geolocation": clean_geolocation,
    "translation": clean_translation,
}


def cleaned_tables(raw: Tables) -> Tables:
    """Return the cleaned tables, each built lazily on first access. Unparsable timestamps become null."""
    return LazyTables(raw, lambda name: CLEANERS[name](raw[name]))


def cleaned_tables_by_export(raw: Tables, export_keys_df: DataFrame) -> Tables:
    """Like `cleaned_tables`, for tables that contain multiple exports. `export_keys_df` has one row per export."""
    within = export_keys_df.columns

    def clean_table(name: str) -> DataFrame:
        if name == "translation":
            records = (
                {CATEGORY: literal(pt), ENGLISH_CATEGORY: literal(en)}
                for pt, en in MANUAL_TRANSLATIONS.items()
            )
            manual_df = export_keys_df.selectExpr("*", explode_records(records))
            return raw[name].unionByName(
                manual_df.join(raw[name], [*within, CATEGORY], "left_anti")
            )
        needs_export_keys = name in ("payments", "reviews", "geolocation")
        return (
            CLEANERS[name](raw[name], within)
            if needs_export_keys
            else CLEANERS[name](raw[name])
        )

    return LazyTables(raw, clean_table)


def open_cleaned(spark: SparkSession, data_dir: str) -> Tables:
    """Read the raw tables in `data_dir`, cleaning them on read."""
    return cleaned_tables(read_raw_tables(spark, data_dir))


def _parse_timestamp_columns(raw: DataFrame, columns: Iterable[str]) -> DataFrame:
    return with_named(raw, **{column: parse_time(column) for column in columns})
