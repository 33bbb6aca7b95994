"""Delivery reports: durations, late deliveries by location, and review scores by delivery outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.cleaning.geolocation import LAT, LNG, ZIP
from marketmill.functions.numbers import (
    great_circle_km,
    money_mean,
    money_sum,
    true_rate,
)
from marketmill.functions.sql import named, with_named
from marketmill.functions.times import SECONDS_PER_DAY, elapsed_seconds
from marketmill.model import DELIVERY_TS, CUSTOMER_UNIQUE_ID, PURCHASE_TS
from marketmill.operators.histogram import histogram
from marketmill.operators.joins import lookup_join
from marketmill.operators.ordering import top_n_rows
from marketmill.reports.population import filter_dated_orders
from marketmill.reports.sales import FREIGHT, ITEM_REVENUE
from marketmill.sources.scratch import materialize

DELIVERY_OUTCOME = "CASE WHEN is_late IS NULL THEN 'unknown' WHEN is_late THEN 'late' ELSE 'on_time' END"
DURATION_BINS = 60
DISTANCE_BAND_KM = 250


def state_performance(orders: DataFrame) -> DataFrame:
    """Return order, delivery, rating and revenue metrics per customer state. Null states form their own group."""
    return orders.groupBy("customer_state").agg(
        *named(
            order_count="count(*)",
            customer_count=f"count(DISTINCT {CUSTOMER_UNIQUE_ID})",
            average_delivery_days="avg(delivery_duration_days)",
            late_delivery_rate=true_rate("is_late"),
            known_delivery_outcomes="count(is_late)",
            average_review_score="avg(review_score)",
            item_revenue=ITEM_REVENUE,
            freight=FREIGHT,
        )
    )


def review_by_delivery(orders: DataFrame) -> DataFrame:
    """Summarize review scores and comment counts by delivery outcome (late, on time or unknown)."""
    return orders.groupBy(*named(delivery_outcome=DELIVERY_OUTCOME)).agg(
        *named(
            order_count="count(*)",
            reviewed_orders="count(review_score)",
            average_review_score="avg(review_score)",
            commented_reviews="count_if(has_comment)",
            known_comment_indicators="count(has_comment)",
        )
    )


def latest_orders(orders: DataFrame, payments: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most recent orders with their delivery outcome. Payments are summed only for those orders."""
    candidates = filter_dated_orders(orders).select(
        "order_id", PURCHASE_TS, *named(outcome=DELIVERY_OUTCOME)
    )
    recent_orders = materialize(
        top_n_rows(candidates, [F.desc(PURCHASE_TS), "order_id"], limit)
    )
    payments_by_order = payments.join(recent_orders, "order_id", "left_semi").groupBy(
        "order_id"
    )
    totals = payments_by_order.agg(*named(total_payment=money_sum("payment_value")))
    return recent_orders.join(totals, "order_id", "left").select(
        "position", "order_id", "total_payment", "outcome"
    )


def duration_histogram(orders: DataFrame, bins: int = DURATION_BINS) -> DataFrame:
    """Count orders by purchase-to-delivery duration in equal-width bins. Negative durations are included."""
    return histogram(orders, elapsed_seconds(PURCHASE_TS, DELIVERY_TS), bins).select(
        "bin_number",
        *named(
            lower_days=f"lower_edge / {SECONDS_PER_DAY}",
            upper_days=f"upper_edge / {SECONDS_PER_DAY}",
            order_count="frequency",
        ),
    )


def distance_bands(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
    band_km: int = DISTANCE_BAND_KM,
) -> DataFrame:
    """Summarize freight, delivery time and late delivery rate by seller-to-customer distance band.

    A shipment is one seller's items in one order. Shipments missing either location fall into the null band.
    """
    zip_coordinates = materialize(geolocation.select(ZIP, LAT, LNG))

    def add_coordinates(df: DataFrame, prefix: str) -> DataFrame:
        zip_column = f"{prefix}_zip_code_prefix"
        return lookup_join(
            df,
            zip_coordinates.toDF(zip_column, f"{prefix}_lat", f"{prefix}_lng"),
            zip_column,
        )

    shipments = items.groupBy("order_id", "seller_id").agg(
        *named(freight=money_sum("freight_value"))
    )
    shipments_with_origin = lookup_join(
        shipments, add_coordinates(sellers, "seller"), "seller_id"
    )
    routes = with_named(
        lookup_join(
            shipments_with_origin,
            add_coordinates(orders, "customer"),
            "order_id",
            "inner",
        ),
        km=great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
    )
    return routes.groupBy(
        *named(band_km=f"int(floor(km / {band_km}) * {band_km})")
    ).agg(
        *named(
            shipments="count(*)",
            average_distance_km="avg(km)",
            average_freight=money_mean("freight"),
            average_delivery_days="avg(delivery_duration_days)",
            late_delivery_rate=true_rate("is_late"),
        )
    )
