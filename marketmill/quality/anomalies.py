"""Diagnostic reports for interpreting the anomalies that cleaning flags or retains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.numbers import null_count
from marketmill.functions.sql import explode_records, literal, named, with_named
from marketmill.functions.times import elapsed_days
from marketmill.model import APPROVAL_TS, CARRIER_TS, DELIVERY_TS
from marketmill.operators.frames import fill_null_counts
from marketmill.operators.joins import null_safe_join, lookup_join
from marketmill.operators.quantiles import (
    MEDIAN,
    exact_medians,
    exact_quantiles,
    value_counts,
)
from marketmill.sources.scratch import materialize

# Anomaly name -> (expected later timestamp, expected earlier timestamp).
TIMESTAMP_ANOMALIES = {
    "carrier_before_approval": (CARRIER_TS, APPROVAL_TS),
    "delivery_before_carrier": (DELIVERY_TS, CARRIER_TS),
}

# Bucket label -> inclusive upper bound of the gap, in days.
GAP_BUCKETS = {"under 1 day": 1, "1-7 days": 7, "7-30 days": 30}
OVERFLOW_GAP_BUCKET = "over 30 days"


def bucket_timestamp_anomalies(orders: DataFrame) -> DataFrame:
    """Summarize cleaned orders with out-of-order timestamps by anomaly, gap bucket and status."""
    anomaly_exprs = (
        {"anomaly": literal(name), "gap": elapsed_days(*columns)}
        for name, columns in TIMESTAMP_ANOMALIES.items()
    )
    gaps = orders.selectExpr("order_status", explode_records(anomaly_exprs)).filter(
        "gap > 0"
    )
    when_clauses = " ".join(
        f"WHEN gap <= {days} THEN {literal(bucket)}"
        for bucket, days in GAP_BUCKETS.items()
    )
    group_keys = ["anomaly", "bucket", "order_status"]
    counts = value_counts(
        with_named(
            gaps, bucket=f"CASE {when_clauses} ELSE {literal(OVERFLOW_GAP_BUCKET)} END"
        ),
        group_keys,
        "gap",
    )
    totals = counts.groupBy(*group_keys).agg(
        *named(
            order_count="sum(weight)",
            mean_gap_days="sum(weight * value) / sum(weight)",
            max_gap_days="max(value)",
        )
    )
    return null_safe_join(
        totals, exact_quantiles(counts, group_keys, MEDIAN), group_keys
    ).selectExpr(
        *group_keys,
        "order_count",
        "mean_gap_days",
        "median AS median_gap_days",
        "max_gap_days",
    )


def count_missing_timestamps_by_status(orders: DataFrame) -> DataFrame:
    """Count null approval, carrier and delivery timestamps in cleaned orders, per status and overall."""
    timestamp_columns = (APPROVAL_TS, CARRIER_TS, DELIVERY_TS)
    per_status = orders.groupBy("order_status").agg(
        *named(
            is_total="false",
            orders="count(*)",
            **{column: null_count(column) for column in timestamp_columns},
        )
    )
    # Unlike a rollup, summing over the statuses produces a totals row even when there are no orders.
    overall = per_status.agg(
        *named(
            is_total="true",
            **{name: f"nvl(sum({name}), 0)" for name in ("orders", *timestamp_columns)},
        )
    )
    unpivot_exprs = (
        {"column_name": literal(column), "missing_count": column}
        for column in timestamp_columns
    )
    counts = per_status.unionByName(overall, allowMissingColumns=True).selectExpr(
        "*", explode_records(unpivot_exprs)
    )
    return with_named(
        counts, present_count="orders - missing_count", order_count="orders"
    ).select(
        "column_name",
        "order_status",
        "is_total",
        "present_count",
        "missing_count",
        "order_count",
    )


def find_payment_sequence_gaps(payments: DataFrame) -> DataFrame:
    """Return orders whose payments are not numbered consecutively from 1."""
    sequences = payments.groupBy("order_id").agg(
        *named(
            first_sequential="min(payment_sequential)",
            last_sequential="max(payment_sequential)",
            payment_count="count(*)",
        )
    )
    return with_named(
        sequences.filter("first_sequential != 1 OR last_sequential != payment_count"),
        missing_first="first_sequential > 1",
        has_inner_gap="last_sequential - first_sequential >= payment_count",
    )


def find_duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Find duplicate order ids and review ids in the raw reviews, and flag conflicting scores."""
    pair_counts = reviews.groupBy("order_id", "review_id").agg(
        *named(copies="count(*)", score="max(review_score)")
    )
    key_exprs = (
        {"kind": literal(entity), "repeated_id": f"{entity}_id"}
        for entity in ("order", "review")
    )
    key_counts = (
        pair_counts.selectExpr(explode_records(key_exprs), "copies", "score")
        .groupBy("kind", "repeated_id")
        .agg(
            *named(
                row_count="sum(copies)",
                partner_count="count(*)",
                score_count="count(DISTINCT score)",
            )
        )
    )
    return with_named(
        key_counts.filter("row_count > 1"), scores_disagree="score_count > 1"
    )


def summarize_free_shipping(items: DataFrame) -> DataFrame:
    """Return one row per seller with free-shipping units. Many such units at typical prices suggest a policy."""
    free_items = materialize(
        items.filter("freight_value = 0").select("seller_id", "order_id", "price")
    )
    seller_counts = items.groupBy("seller_id").agg(
        *named(free_units="count_if(freight_value = 0)", units="count(*)")
    )
    prices = free_items.filter("price IS NOT NULL").select(
        "seller_id", *named(median_free_price="price")
    )
    medians = exact_medians(prices, ["seller_id"], ["median_free_price"])
    paid_freight_orders = (
        items.filter("freight_value > 0").select("order_id").distinct()
    )
    mixed_order_counts = (
        lookup_join(
            free_items.select("seller_id", "order_id"),
            paid_freight_orders,
            "order_id",
            "left_semi",
        )
        .groupBy("seller_id")
        .agg(*named(mixed_orders="count(DISTINCT order_id)"))
    )
    report = (
        seller_counts.filter("free_units > 0")
        .withColumn(
            "share_of_all_free",
            F.try_divide("free_units", free_items.select(F.count("*")).scalar()),
        )
        .join(medians, "seller_id", "left")
        .join(mixed_order_counts, "seller_id", "left")
    )
    return fill_null_counts(report, ["mixed_orders"])


def doubtful_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return payments with no installments, a non-positive value or a placeholder type, with their order status."""
    conditions = {
        "no_installments": "payment_installments < 1",
        "no_value": "payment_value <= 0",
        "placeholder_type": "payment_type = 'not_defined'",
    }
    flagged = with_named(
        payments,
        **{
            name: f"coalesce({condition}, false)"
            for name, condition in conditions.items()
        },
    )
    return lookup_join(
        flagged.filter(" OR ".join(conditions.values())),
        orders.select("order_id", "order_status"),
        "order_id",
    )
