"""Minimum covariance determinant (MCD) estimation for many strata at once, without sampling.

A concentration step (C-step) refits each stratum on the fraction of its points nearest to the current fit,
which never increases the determinant. Each step is one aggregation: points are binned by distance, moments are
summed per bin, and the nearest bins form the new subset. No task has to hold a stratum's points in memory.
"""

import logging
import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import broadcast_if_small
from marketmill.sources.scratch import materialize

log = logging.getLogger(__name__)

BINS_PER_DOUBLING = 16
LOG_DETERMINANT_TOLERANCE = 0.02
FIT_SCHEMA = "stratum bigint, centre array<double>, whitening array<double>, log_det double, gain double"


def fit_strata(
    points: DataFrame,
    floors: Sequence[float],
    min_points: Column,
    support: float = 0.6,
    max_steps: int = 20,
) -> DataFrame:
    """Estimate a robust `centre` and `whitening` matrix for each `stratum` with at least `min_points` points.

    `points` has the columns `stratum` and `point`, and is scanned once per step. `floors` are standard deviations
    whose squares are added to the diagonal, keeping the covariance non-singular when most points are equal in one
    or more dimensions. Fits start from the medians and use the nearest `support` fraction of the points.
    The result has a broadcast hint if it is small.
    """
    n_dims = len(floors)
    fits = materialize(_initial_estimates(points, floors, min_points))
    size_bytes = fits.count() * 8 * (n_dims + 3) ** 2
    refit = partial(
        _refit,
        floors=np.array(floors),
        support=support,
        factor=consistency_factor(support, n_dims),
    )
    for _ in range(max_steps):
        bins = _binned_moments(
            points.join(broadcast_if_small(fits, size_bytes), "stratum"), n_dims
        )
        fits = materialize(
            bins.groupBy("stratum").applyInArrow(lambda table: refit(table), FIT_SCHEMA)
        )
        if (fits.agg(F.max("gain")).first()[0] or 0) < LOG_DETERMINANT_TOLERANCE:
            break
    else:
        log.warning("Robust covariances were still shrinking after %d steps", max_steps)
    return broadcast_if_small(fits.select("stratum", "centre", "whitening"), size_bytes)


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `point`, given the row's `centre` and lower-triangular `whitening`."""
    offsets = [f"(point[{axis}] - centre[{axis}])" for axis in range(n_dims)]
    whitened = (
        " + ".join(f"whitening[{i * n_dims + j}] * {offsets[j]}" for j in range(i + 1))
        for i in range(n_dims)
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in whitened))


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the power series of the regularised incomplete gamma function."""
    half, shape = value / 2, dof / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp((shape + term) * math.log(half) - half - math.lgamma(shape + term + 1))
        for term in terms
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def consistency_factor(support: float, n_dims: int) -> float:
    """Return the bias correction for a covariance fitted on the central `support` fraction of a normal distribution."""
    return support / chi_square_cdf(chi_square_quantile(support, n_dims), n_dims + 2)


def _initial_estimates(
    points: DataFrame, floors: Sequence[float], min_points: Column
) -> DataFrame:
    """Initialise fits at the medians. Rounding to a tenth of the floor limits the distinct values held per median."""
    steps = [floor / 10 for floor in floors]
    medians = [
        F.median(F.rint(F.col("point")[axis] / step)) * step
        for axis, step in enumerate(steps)
    ]
    centres = points.groupBy("stratum").agg(
        F.array(*medians).alias("centre"), F.count("*").alias("points")
    )
    whitening = F.lit(np.diag(1 / np.array(floors)).ravel().tolist())
    return centres.filter(F.col("points") >= min_points).select(
        "stratum",
        "centre",
        whitening.alias("whitening"),
        F.lit(math.inf).alias("log_det"),
    )


def _binned_moments(points_with_fits: DataFrame, n_dims: int) -> DataFrame:
    distance_bin = F.floor(F.log2(squared_distance(n_dims) + 1e-3) * BINS_PER_DOUBLING)
    sums = ", ".join(f"sum(point[{axis}])" for axis in range(n_dims))
    products = ", ".join(
        f"sum(point[{a}] * point[{b}])"
        for a, b in combinations_with_replacement(range(n_dims), 2)
    )
    return points_with_fits.groupBy(
        "stratum", "log_det", distance_bin.alias("ring")
    ).agg(
        F.count("*").alias("points"),
        F.expr(f"array({sums}, {products})").alias("moments"),
    )


def _refit(
    bins: pa.Table, floors: np.ndarray, support: float, factor: float
) -> pa.Table:
    """Refit one stratum on its nearest points. The bin at the subset boundary gets a fractional weight."""
    bins, n_dims = bins.sort_by("ring"), len(floors)
    counts = bins["points"].to_numpy()
    subset_size = math.ceil(support * counts.sum())
    bin_weights = np.clip((subset_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
    means = bin_weights @ np.stack(bins["moments"].to_numpy()) / subset_size
    centre = means[:n_dims]
    products = np.zeros((n_dims, n_dims))
    upper = np.triu_indices(n_dims)
    products[upper] = products.T[upper] = means[n_dims:]
    cholesky_factor = np.linalg.cholesky(
        factor * (products - np.outer(centre, centre)) + np.diag(floors**2)
    )
    log_det = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "stratum": bins["stratum"][:1],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_det": [log_det],
            "gain": [bins["log_det"][0].as_py() - log_det],
        }
    )
