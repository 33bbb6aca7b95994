"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from marketmill.functions.numbers import money_mean
from marketmill.functions.sql import Sql, named, with_named
from marketmill.models.scaling import fit_standardisation
from marketmill.session import run_concurrently
from marketmill.sources.scratch import materialize

log = logging.getLogger(__name__)

NUM_SEGMENTS = 5
FEATURES = {
    "recency": "recency_days",
    "frequency": "ln(frequency)",
    "spend": "ln(1 + monetary)",
}

# K-means converges to a local optimum, so run several initializations and keep the lowest-cost model.
NUM_INITIALIZATIONS = 3

# A run has converged when no centroid moves by more than this many standard deviations.
TOLERANCE = 2e-3
MAX_ITERATIONS = 300

_ELIGIBLE = "monetary >= 0"


@dataclass(frozen=True)
class SegmentationResult:
    """Customer rows with their assigned `segment`, and the iteration count of the best k-means run."""

    rows: DataFrame
    iterations: int


def assign_segments(
    rfm: DataFrame, num_segments: int = NUM_SEGMENTS
) -> SegmentationResult:
    """Add a `segment` column, numbered from 1 by ascending mean spend, or null if spend is null or negative.

    `rfm` is scanned several times, so it should be materialized.
    """
    eligible_df = rfm.filter(_ELIGIBLE)
    feature_exprs = list(fit_standardisation(eligible_df, FEATURES).values())
    centroids, iterations = _fit_centres(eligible_df, feature_exprs, num_segments)
    if not centroids:
        return SegmentationResult(
            with_named(rfm, segment="CAST(NULL AS int)"), iterations
        )
    cluster_expr = _nearest_centre(feature_exprs, centroids)
    mean_spend = (
        eligible_df.groupBy(*named(centre=cluster_expr))
        .agg(*named(mean=money_mean("monetary")))
        .collect()
    )
    ids_by_spend = ", ".join(
        str(row.centre)
        for row in sorted(mean_spend, key=lambda row: (row.mean, centroids[row.centre]))
    )
    segment_expr = f"IF({_ELIGIBLE}, int(array_position(array({ids_by_spend}), {cluster_expr})), NULL)"
    return SegmentationResult(with_named(rfm, segment=segment_expr), iterations)


def summarize_segments(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's size, centroid in feature space, and means in the original units."""
    aggs = named(
        customers="count(*)",
        **{f"centre_{name}": f"avg({feature})" for name, feature in FEATURES.items()},
        mean_frequency="avg(frequency)",
        mean_monetary=money_mean("monetary"),
    )
    return segmented_df.filter("segment IS NOT NULL").groupBy("segment").agg(*aggs)


def _fit_centres(
    customers: DataFrame, feature_exprs: list[Sql], num_segments: int
) -> tuple[list[list[float]], int]:
    """Fit k-means on all distinct points, weighted by customer count, and return the centroids and iteration count.

    With at most `num_segments` distinct points, skip fitting and use the points as centroids.
    """
    distinct_points = customers.groupBy(
        *named(point=f"array({', '.join(feature_exprs)})")
    ).agg(*named(weight="count(*)"))
    # Sort so that random initialization does not depend on input row order.
    points = materialize(distinct_points.sortWithinPartitions("point"))
    if len(first_rows := points.take(num_segments + 1)) <= num_segments:
        return [row.point for row in first_rows], 0
    return _fit_best_kmeans(
        points.select(array_to_vector("point").alias("features"), "weight"),
        num_segments,
    )


def _fit_best_kmeans(
    points: DataFrame, num_segments: int
) -> tuple[list[list[float]], int]:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=num_segments,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
        )
        return kmeans.setWeightCol("weight").fit(points)

    models = run_concurrently(
        points.sparkSession,
        {str(seed): partial(fit, seed) for seed in range(NUM_INITIALIZATIONS)},
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "The segments had not converged after %d iterations", MAX_ITERATIONS
        )
    return [
        centroid.tolist() for centroid in best_model.clusterCenters()
    ], best_model.summary.numIter


def _nearest_centre(feature_exprs: list[Sql], centroids: list[list[float]]) -> Sql:
    def squared_distance(centroid: list[float]) -> Sql:
        return " + ".join(
            f"pow({expr} - ({coord}D), 2)"
            for expr, coord in zip(feature_exprs, centroid, strict=True)
        )

    candidates = (
        f"struct({squared_distance(centroid)} AS distance, {i} AS id)"
        for i, centroid in enumerate(centroids)
    )
    return f"array_min(array({', '.join(candidates)})).id"
