"""Entry points for training models on a directory of raw tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning.tables import open_cleaned
from marketmill.features.orders import enrich_orders
from marketmill.model import CUSTOMER_UNIQUE_ID
from marketmill.models.classifier import PredictionResult, evaluate_predictions
from marketmill.models.risks import (
    predict_late_delivery_risk,
    predict_negative_review_risk,
)
from marketmill.models.segments import assign_segments, summarize_segments
from marketmill.reports.retention import customer_rfm
from marketmill.sources.store import Store

log = logging.getLogger(__name__)

TEST_START_DATE = date(2024, 1, 1)


def segment_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's RFM metrics and segment, and store the segment centroids and sizes."""
    rfm = customer_rfm(
        enrich_orders(open_cleaned(spark, data_dir), "customers", "payments")
    )
    segmentation = assign_segments(
        rfm.select(CUSTOMER_UNIQUE_ID, "recency_days", "frequency", "monetary")
    )
    profiles = {"segments": summarize_segments(segmentation.rows)}
    Store.at(spark, output_dir, "segments").replace(
        profiles, iterations=segmentation.iterations
    )
    return segmentation.rows


def predict_late_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = TEST_START_DATE,
) -> DataFrame:
    """Return the late-delivery label and purchase-time probability for each order from `first_test_day` onward."""
    result = predict_late_delivery_risk(open_cleaned(spark, data_dir), first_test_day)
    predictions = _publish_with_metrics(
        result, Store.at(spark, output_dir, "late-delivery")
    )
    return predictions.toDF("order_id", "is_late", "late_probability")


def predict_unhappy_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_day: date = TEST_START_DATE,
) -> DataFrame:
    """Return the negative-review label (score 1 or 2) and probability for each order from `first_test_day` onward."""
    result = predict_negative_review_risk(open_cleaned(spark, data_dir), first_test_day)
    predictions = _publish_with_metrics(
        result, Store.at(spark, output_dir, "unhappy-review")
    )
    return predictions.toDF("order_id", "is_unhappy", "unhappy_probability")


def _publish_with_metrics(result: PredictionResult, store: Store) -> DataFrame:
    """Publish `predictions` with a `quality` table: one metrics row each for the model and a constant baseline."""
    with store.replacing() as draft:
        draft.notes["iterations"] = result.iterations
        predictions = draft.write_one("predictions", result.rows)
        metrics = draft.write_one(
            "quality", evaluate_predictions(predictions, result.base_rate)
        )
    for row in metrics.collect():
        log.info("Held-out quality: %s", row.asDict())
    return predictions
