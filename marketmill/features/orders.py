"""Order-level feature tables (one row per order).

Items, payments and reviews are each reduced to one row per order before joining. This prevents
join fan-out and shrinks an order with millions of items before the shuffle. An order with no
related rows has a count of 0 and null amounts.
"""

from pyspark.sql import DataFrame

from marketmill.cleaning.tables import UNKNOWN_CATEGORY
from marketmill.functions.numbers import as_money, money_mean, money_sum, null_count
from marketmill.functions.sql import identifier, named, with_named
from marketmill.functions.times import calendar_days, day_of, elapsed_days
from marketmill.model import (
    APPROVAL_TS,
    CARRIER_TS,
    CATEGORY,
    DELIVERY_TS,
    ESTIMATED_DELIVERY_TS,
    PURCHASE_TS,
)
from marketmill.operators.cardinality import validate_lookup_keys
from marketmill.operators.frames import fill_null_counts
from marketmill.operators.joins import lookup_join
from marketmill.operators.quantiles import MAX_ARRAY_VALUES
from marketmill.operators.slices import get_group_row_limit, may_be_skewed
from marketmill.sources.tables import Tables

ITEM_TOTALS = {
    "total_item_value": money_sum("price"),
    "total_freight": money_sum("freight_value"),
    "item_count": "count(*)",
}
PAYMENT_TOTALS = {
    "total_payment": money_sum("payment_value"),
    "payment_count": "count(*)",
}
PAYMENT_DIFFERENCE = as_money("total_payment - total_item_value - total_freight")

# Durations are signed: out-of-order timestamps are flagged during cleaning, not masked here.
DURATIONS = {
    "approval_delay_days": elapsed_days(PURCHASE_TS, APPROVAL_TS),
    "shipping_delay_days": elapsed_days(APPROVAL_TS, CARRIER_TS),
    "delivery_duration_days": elapsed_days(PURCHASE_TS, DELIVERY_TS),
    "carrier_delivery_days": elapsed_days(CARRIER_TS, DELIVERY_TS),
    "delivery_delay_days": calendar_days(ESTIMATED_DELIVERY_TS, DELIVERY_TS),
}

# The estimate has day granularity, so a delivery at any time on that date is on time.
DELIVERY_OUTCOME = {
    "delivery_duration_days": DURATIONS["delivery_duration_days"],
    "delivery_delay_days": DURATIONS["delivery_delay_days"],
    "is_late": f"{DURATIONS['delivery_delay_days']} > 0",
}

PURCHASE_CALENDAR = {
    "purchase_year": f"year({PURCHASE_TS})",
    "purchase_month": f"left(CAST({day_of(PURCHASE_TS)} AS string), {len('YYYY-MM')})",
    "purchase_day_of_week": f"weekday({PURCHASE_TS})",
    "purchase_hour": f"hour({PURCHASE_TS})",
}


def enrich_orders(tables: Tables, *table_names: str) -> DataFrame:
    """Enrich orders with their delivery outcome and columns from the named tables.

    'customers' adds the customer record and drops unmatched orders. 'items' and 'payments' add
    their totals and counts, and 'reviews' adds `review_score` and `has_comment`.
    """
    orders = tables["orders"]
    for name in table_names:
        orders = _ORDER_ENRICHERS[name](orders, tables[name])
    return with_named(orders, **DELIVERY_OUTCOME)


def order_metrics(tables: Tables) -> DataFrame:
    """Return the totals, review and delivery outcome for each order that has a customer record."""
    return enrich_orders(tables, "customers", "items", "payments", "reviews")


def order_features(tables: Tables, guarded: bool = False) -> DataFrame:
    """Build customer, basket, payment, review, duration and calendar features for every order.

    If `guarded`, validate the lookup tables first and raise DataError on a null or duplicate join key.
    """
    if guarded:
        join_keys = {
            "customers": "customer_id",
            "products": "product_id",
            "reviews": "order_id",
        }
        validate_lookup_keys(
            **{name: (tables[name], key) for name, key in join_keys.items()}
        )
    baskets = _aggregate_baskets(tables["items"], tables["products"])
    payments = _aggregate_payments(tables["payments"])
    reviews = tables["reviews"].selectExpr(
        "order_id", "review_score", "has_comment", "true AS reviewed"
    )
    joined_df = lookup_join(tables["orders"], tables["customers"], "customer_id")
    for summary_df in (baskets, payments, reviews):
        joined_df = joined_df.join(summary_df, "order_id", "left")
    count_columns = [
        name
        for name in (*baskets.columns, *payments.columns)
        if name.endswith("_count")
    ]
    return with_named(
        fill_null_counts(joined_df, count_columns),
        has_items="item_count > 0",
        has_payments="payment_count > 0",
        has_review="reviewed IS NOT NULL",
        **{**DURATIONS, **DELIVERY_OUTCOME, **PURCHASE_CALENDAR},
        payment_item_difference=PAYMENT_DIFFERENCE,
    ).drop("reviewed")


def _with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup_join(orders, customers, "customer_id", "inner")


def _with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    totals = items.groupBy("order_id").agg(*named(**ITEM_TOTALS))
    return fill_null_counts(orders.join(totals, "order_id", "left"), ["item_count"])


def _with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    totals = payments.groupBy("order_id").agg(*named(**PAYMENT_TOTALS))
    return fill_null_counts(orders.join(totals, "order_id", "left"), ["payment_count"])


def _with_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    return orders.join(
        reviews.select("order_id", "review_score", "has_comment"), "order_id", "left"
    )


_ORDER_ENRICHERS = {
    "customers": _with_customer,
    "items": _with_item_totals,
    "payments": _with_payment_totals,
    "reviews": _with_review,
}


def _aggregate_baskets(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate items per order, using `collect_set` for distinct counts unless `order_id` may be skewed.

    Three `count(DISTINCT)` aggregates send four rows per item through two shuffles, while sets send one row
    through one shuffle. However, a set cannot spill to disk or be split across tasks.
    """
    maybe_skewed = may_be_skewed(
        items,
        ["order_id"],
        min(get_group_row_limit(items.sparkSession), MAX_ARRAY_VALUES),
    )
    distinct_count = (
        "count(DISTINCT {})" if maybe_skewed else "bigint(size(collect_set({})))"
    ).format
    aggregations = named(
        **ITEM_TOTALS,
        average_item_price=money_mean("price"),
        product_count=distinct_count("product_id"),
        seller_count=distinct_count("seller_id"),
        category_count=distinct_count(f"coalesce({CATEGORY}, '{UNKNOWN_CATEGORY}')"),
        missing_item_price_count=null_count("price"),
        missing_freight_count=null_count("freight_value"),
    )
    return (
        lookup_join(items, products.select("product_id", CATEGORY), "product_id")
        .groupBy("order_id")
        .agg(*aggregations)
    )


def _aggregate_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments per order. Each `flag_` column is true if it is set on any of the order's payments."""
    flags = {
        name: f"bool_or({identifier(name)} <=> true)"
        for name in payments.columns
        if name.startswith("flag_")
    }
    # Equivalent to aggregating the payment-level flag, but avoids the join that cleaning needs to compute it.
    flags["flag_missing_first_payment"] = "min(payment_sequential) > 1"
    aggregations = named(
        **PAYMENT_TOTALS,
        missing_payment_value_count=null_count("payment_value"),
        **flags,
    )
    return payments.groupBy("order_id").agg(*aggregations)
