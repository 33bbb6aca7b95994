"""Order features and training for the late-delivery and negative-review risk models."""

from datetime import date

from pyspark.sql import DataFrame

from marketmill.features.orders import DURATIONS, enrich_orders
from marketmill.functions.sql import Sql, named
from marketmill.functions.times import elapsed_days
from marketmill.model import CATEGORY, ESTIMATED_DELIVERY_TS, PURCHASE_TS
from marketmill.models.classifier import (
    FeatureSpec,
    PredictionResult,
    train_and_predict,
)
from marketmill.operators.joins import lookup_join
from marketmill.sources.tables import Tables

MAX_NEGATIVE_REVIEW_SCORE = 2


def _log_transform(value: Sql) -> Sql:
    """Apply log1p, since amounts, sizes and durations matter by order of magnitude. Negative values become null."""
    return f"IF({value} >= 0, log1p({value}), NULL)"


_BASKET_FEATURES = {
    "log_units": _log_transform("units"),
    "log_goods": _log_transform("goods"),
    "log_mean_freight": _log_transform("mean_freight"),
    "log_top_freight": _log_transform("top_freight"),
    "several_sellers": "several_sellers",
}

# Use only features available at purchase time. Freight, controlling for weight, is a proxy for distance.
LATE_DELIVERY_FEATURES = FeatureSpec(
    numeric={
        **_BASKET_FEATURES,
        "log_promised_days": _log_transform(
            elapsed_days(PURCHASE_TS, ESTIMATED_DELIVERY_TS)
        ),
        "log_top_weight": _log_transform("top_weight"),
        "root_top_weight": "sqrt(top_weight)",
        "stays_in_state": "NOT several_states AND main.seller_state = customer_state",
    },
    categorical={
        "month": f"month({PURCHASE_TS})",
        "destination": "customer_state",
        "origin": "main.seller_state",
        "route": "concat(main.seller_state, '>', customer_state)",
        "seller": "main.seller_id",
    },
)

# Include fulfilment outcomes, but exclude review data to avoid target leakage.
NEGATIVE_REVIEW_FEATURES = FeatureSpec(
    numeric={
        **_BASKET_FEATURES,
        "was_late": "is_late",
        "log_days_late": "IF(is_late, ln(delivery_delay_days), 0)",
        "log_delivery_days": _log_transform("delivery_duration_days"),
        "log_handling_days": _log_transform(DURATIONS["shipping_delay_days"]),
        "freight_share": "try_divide(mean_freight * units, goods + mean_freight * units)",
        "log_paid": _log_transform("total_payment"),
        "log_payments": _log_transform("payment_count"),
    },
    categorical={
        "status": "order_status",
        "category": f"main.{CATEGORY}",
        "seller": "main.seller_id",
    },
)


def predict_late_delivery_risk(
    cleaned_tables: Tables, first_test_day: date
) -> PredictionResult:
    """Predict the probability that an order arrives after its estimated delivery date."""
    units = lookup_join(
        lookup_join(cleaned_tables["items"], cleaned_tables["products"], "product_id"),
        cleaned_tables["sellers"],
        "seller_id",
    )
    shipping_aggs = {
        "top_weight": "max(product_weight_g)",
        "several_states": _has_multiple_values("seller_state"),
    }
    baskets = _aggregate_baskets(units, "seller_state", **shipping_aggs)
    orders = lookup_join(
        enrich_orders(cleaned_tables), cleaned_tables["customers"], "customer_id"
    ).join(baskets, "order_id", "left")
    return train_and_predict(orders, "is_late", LATE_DELIVERY_FEATURES, first_test_day)


def predict_negative_review_risk(
    cleaned_tables: Tables, first_test_day: date
) -> PredictionResult:
    """Predict the probability that an order receives a review score of 1 or 2."""
    baskets = _aggregate_baskets(
        lookup_join(cleaned_tables["items"], cleaned_tables["products"], "product_id"),
        CATEGORY,
    )
    orders = enrich_orders(cleaned_tables, "payments", "reviews").join(
        baskets, "order_id", "left"
    )
    return train_and_predict(
        orders,
        f"review_score <= {MAX_NEGATIVE_REVIEW_SCORE}",
        NEGATIVE_REVIEW_FEATURES,
        first_test_day,
    )


def _aggregate_baskets(
    units: DataFrame, attribute_col: str, **extra_aggs: Sql
) -> DataFrame:
    """Aggregate order items into one fixed-size row per order.

    The `main` struct holds the seller and `attribute_col` of the item with the highest freight value.
    """
    aggs = named(
        units="count(*)",
        goods="double(sum(price))",
        mean_freight="double(avg(freight_value))",
        top_freight="double(max(freight_value))",
        several_sellers=_has_multiple_values("seller_id"),
        main=f"max(struct(freight_value, seller_id, {attribute_col}))",
        **extra_aggs,
    )
    return units.groupBy("order_id").agg(*aggs)


def _has_multiple_values(value: Sql) -> Sql:
    return f"min(xxhash64({value})) != max(xxhash64({value}))"
