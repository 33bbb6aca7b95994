from datetime import date

import numpy as np
import pytest

from marketmill.cleaning.tables import open_cleaned
from marketmill.functions.sql import with_named
from marketmill.model import APPROVAL_TS, CARRIER_TS, DELIVERY_TS, PURCHASE_TS
from marketmill.models import classifier, queries, risks
from marketmill.models.segments import MAX_ITERATIONS, assign_segments
from marketmill.operators.frames import create_literal_df
from tests.support import collect_by_key, rows

HOLDOUT_FILTER = f"{PURCHASE_TS} >= TIMESTAMP_NTZ '{queries.TEST_START_DATE}'"


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_segments_converge_to_compact_clusters_ordered_by_spend(
    spark, sample_data, store, sample
):
    customers = queries.segment_customers(
        spark, str(sample_data / sample), store.folder.path
    ).toPandas()
    assert 0 < store.current().notes["iterations"] < MAX_ITERATIONS
    assert (customers.segment.isna() == customers.monetary.isna()).all()
    customers = customers.dropna().astype({"monetary": float, "segment": int})
    points = np.column_stack(
        [
            customers.recency_days,
            np.log(customers.frequency),
            np.log1p(customers.monetary),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = customers.segment.to_numpy() - 1
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert customers.groupby("segment").monetary.mean().is_monotonic_increasing
    segment_sizes_df = store.published()["segments"].select("segment", "customers")
    assert dict(rows(segment_sizes_df)) == dict(customers.segment.value_counts())


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_segment_count_matches_distinct_rfm_values_up_to_five(spark, distinct):
    records = [
        (3, 1, float(2**power))
        for power in range(distinct)
        for _ in range(1 + 20 * (power == 0))
    ]
    records += [(1, 1, None), (1, 1, -1.0)]
    rfm_df = create_literal_df(
        spark, records, "recency_days int, frequency long, monetary double"
    )
    segments = dict(
        rows(assign_segments(rfm_df).rows.select("monetary", "segment").distinct())
    )
    assert (segments.pop(None), segments.pop(-1.0)) == (None, None)
    assert set(segments.values()) == set(range(1, min(distinct, 5) + 1))


@pytest.mark.parametrize(
    ("query", "least"),
    [(queries.predict_late_delivery, 0.70), (queries.predict_unhappy_review, 0.78)],
)
def test_holdout_predictions_meet_auc_and_calibration_thresholds(
    spark, sample_data, store, query, least
):
    scored = (
        query(spark, str(sample_data / "sf0.1"), store.folder.path)
        .toDF("order_id", "label", "p")
        .toPandas()
    )
    assert scored.order_id.is_unique and scored.p.between(0, 1).all()
    labelled = scored.dropna().astype({"label": bool})
    n_pos = labelled.label.sum()
    n_neg = (~labelled.label).sum()
    auc = (labelled.p.rank()[labelled.label].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )
    assert auc >= least
    assert labelled.p.mean() == pytest.approx(labelled.label.mean(), abs=0.05)

    metrics = collect_by_key(store.published()["quality"], "predictor")
    assert (
        metrics["model"].area_under_roc,
        metrics["constant"].area_under_roc,
    ) == pytest.approx((auc, 0.5), abs=1e-3)
    assert metrics["model"].log_loss < metrics["constant"].log_loss
    assert 0 < store.current().notes["iterations"] < classifier.MAX_ITERATIONS


def test_late_delivery_risk_has_no_leakage_from_post_purchase_columns(
    spark, sample_data
):
    clean = dict(open_cleaned(spark, str(sample_data / "sf0.01")))
    mask_exprs = {
        name: f"IF({HOLDOUT_FILTER}, NULL, {name})"
        for name in ("order_status", APPROVAL_TS, CARRIER_TS, DELIVERY_TS)
    }
    baseline_scores, masked_scores = (
        rows(
            risks.predict_late_delivery_risk(tables, queries.TEST_START_DATE).rows.drop(
                "label"
            )
        )
        for tables in (
            clean,
            {**clean, "orders": with_named(clean["orders"], **mask_exprs)},
        )
    )
    assert baseline_scores == masked_scores != []


def test_negative_review_risk_has_no_leakage_from_own_review(spark, sample_data):
    clean = dict(open_cleaned(spark, str(sample_data / "sf0.01")))
    train_reviews_df = clean["reviews"].join(
        clean["orders"].where(HOLDOUT_FILTER), "order_id", "left_anti"
    )
    baseline_scores, masked_scores = (
        rows(
            risks.predict_negative_review_risk(
                tables, queries.TEST_START_DATE
            ).rows.drop("label")
        )
        for tables in (clean, {**clean, "reviews": train_reviews_df})
    )
    assert baseline_scores == masked_scores != []


def test_insufficient_training_data_falls_back_to_smoothed_base_rate(clean):
    prediction = risks.predict_late_delivery_risk(clean, date(2023, 2, 1))
    assert rows(prediction.rows) == [("bare", None, 1 / 3), ("slow", True, 1 / 3)]
