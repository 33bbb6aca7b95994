"""The five dimensions of the star schema.

Surrogate keys are assigned from 1 in ascending natural key order. They are deterministic for a given
input, but are not stable across refreshes.
"""

from pyspark.sql import DataFrame

from marketmill.cleaning.geolocation import CITY, LAT, LNG, STATE, ZIP
from marketmill.functions.sql import named
from marketmill.functions.times import date_key, day_of
from marketmill.model import (
    CATEGORY,
    ENGLISH_CATEGORY,
    ORDER_TIMESTAMP_COLUMNS,
    CUSTOMER_UNIQUE_ID,
)
from marketmill.operators.frames import union_all
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import add_row_numbers

PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
    "product_photos_qty",
)


def dim_customer(customers: DataFrame) -> DataFrame:
    """Return one row per unique customer, including those without orders."""
    return add_row_numbers(
        customers.select(CUSTOMER_UNIQUE_ID).distinct(),
        [CUSTOMER_UNIQUE_ID],
        "customer_key",
    )


def build_geography_keys(
    geolocation: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Assign a surrogate key to each distinct ZIP prefix across the three tables."""
    zip_sources = (
        (geolocation, ZIP),
        (customers, "customer_zip_code_prefix"),
        (sellers, "seller_zip_code_prefix"),
    )
    prefixes = union_all(
        df.select(*named(zip_code_prefix=column)) for df, column in zip_sources
    )
    return add_row_numbers(
        prefixes.dropna().distinct(), ["zip_code_prefix"], "geography_key"
    )


def with_geography_key(
    df: DataFrame, zip_column: str, geography: DataFrame
) -> DataFrame:
    """Add `geography_key` by joining `zip_column` to the output of `build_geography_keys` or the full dimension."""
    return lookup_join(
        df,
        geography.select(*named(**{zip_column: "zip_code_prefix"}), "geography_key"),
        zip_column,
    )


def dim_geography(keys: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Return one row per ZIP prefix. Prefixes without coordinates are kept, but not backfilled from addresses."""
    locations = geolocation.select(
        *named(zip_code_prefix=ZIP, city=CITY, state=STATE, latitude=LAT, longitude=LNG)
    )
    return keys.join(locations, "zip_code_prefix", "left").select(
        "*", *named(has_coordinates="latitude IS NOT NULL")
    )


def dim_product(catalogue: DataFrame) -> DataFrame:
    """Return one row per product, including those without sales."""
    categories = named(category=CATEGORY, category_english=ENGLISH_CATEGORY)
    products = catalogue.select(
        "product_id", *categories, *PRODUCT_MEASURES, "flag_zero_weight"
    )
    return _with_surrogate_key(products, "product_key")


def dim_seller(sellers: DataFrame, geography: DataFrame) -> DataFrame:
    """Return one row per seller, including those without sales."""
    enriched_sellers = with_geography_key(sellers, "seller_zip_code_prefix", geography)
    address = named(city="seller_city", state="seller_state")
    return _with_surrogate_key(
        enriched_sellers.select("seller_id", *address, "geography_key"), "seller_key"
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest order timestamp, without gaps."""
    ts_columns = ", ".join(ORDER_TIMESTAMP_COLUMNS)
    date_range = orders.agg(
        *named(
            first_day=day_of(f"min(least({ts_columns}))"),
            last_day=day_of(f"max(greatest({ts_columns}))"),
        )
    )
    days = date_range.selectExpr("explode(sequence(first_day, last_day)) AS day")
    return days.select(
        *named(
            date_key=date_key("day"),
            full_date="day",
            year="year(day)",
            quarter="quarter(day)",
            month="month(day)",
            day="day(day)",
            iso_week="weekofyear(day)",
            iso_weekday="weekday(day) + 1",
        )
    )


def _with_surrogate_key(df: DataFrame, key_column: str) -> DataFrame:
    """Add a surrogate key as the second column, ordered by the natural key in the first."""
    natural_key, *attributes = df.columns
    return add_row_numbers(df, [natural_key], key_column).select(
        natural_key, key_column, *attributes
    )
