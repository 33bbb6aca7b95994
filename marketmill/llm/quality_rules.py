"""Filter out texts whose statistics are multivariate outliers for their language and source."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.frames import pack_columns, unpack_columns
from marketmill.llm.robust_covariance import (
    chi_square_quantile,
    fit_strata,
    squared_distance,
)
from marketmill.llm.text_stats import COUNTS, text_counts
from marketmill.sources.scratch import materialize

GLOBAL_STRATUM = 0


def _arcsine_sqrt_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for the arcsine square root transform, which stabilises a proportion's variance near 0 and 1."""
    return f"asin(sqrt(({numerator}) / greatest({denominator}, 1)))"


# Maps each transformed statistic to its minimum standard deviation. Most texts have no digits, symbols or
# repetition at all; without these floors, a single phone number would make a text an outlier.
STATISTICS = {
    "ln(greatest(word_chars, 1) / greatest(n_words, 1))": 0.06,
    _arcsine_sqrt_ratio("n_symbols", "word_chars"): 0.04,
    _arcsine_sqrt_ratio("n_upper", "n_letters"): 0.05,
    _arcsine_sqrt_ratio("n_digits", "word_chars"): 0.08,
    _arcsine_sqrt_ratio("n_stops", "word_chars"): 0.04,
    _arcsine_sqrt_ratio(
        "word_chars - n_letters - n_digits - n_symbols - n_stops", "word_chars"
    ): 0.05,
    _arcsine_sqrt_ratio("n_dup_lines", "n_lines"): 0.2,
    _arcsine_sqrt_ratio("n_repeat_words", "n_words"): 0.2,
    _arcsine_sqrt_ratio("n_top_word", "n_words"): 0.05,
}


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. `tail` is the probability of exceeding the cutoff under a normal distribution."""

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    min_stratum: int = 100


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the `keep` columns, followed by the `text_stats` counts, `base_failed`, `distance` and `kept`.

    Texts that are too short (including null or empty) or too repetitive fail the base rules and get a null
    distance. The rest are fitted per `lang` and `source`, treating null as a value, and are kept if their
    Mahalanobis distance is within the cutoff. Strata with fewer than `min_stratum` texts fall back to the
    language-level fit, then to the global fit. Texts with identical statistics are deduplicated before fitting,
    so duplicates cannot skew the estimate. All rows are returned, including duplicates, and the new columns
    replace any existing columns of the same name.
    """
    with_counts = docs.select(
        F.struct(*keep).alias("row"),
        _strata().alias("strata"),
        text_counts().alias("counts"),
    )
    stats = materialize(with_counts.select("row", "strata", "counts.*"))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    with_features = stats.withColumns(
        {
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
            "point": F.array(*map(F.expr, STATISTICS)),
        }
    )
    points = (
        with_features.filter("NOT base_failed").select("strata", "point").distinct()
    )
    fits = fit_strata(
        materialize(points).select(F.explode("strata").alias("stratum"), "point"),
        floors=list(STATISTICS.values()),
        min_points=F.when(F.col("stratum") == GLOBAL_STRATUM, 1).otherwise(
            rules.min_stratum
        ),
    )
    scored = with_features.withColumn("distance", F.lit(None).cast("double"))
    for level in range(3):
        stratum_key = F.when(
            F.col("distance").isNull() & ~F.col("base_failed"), F.col("strata")[level]
        )
        with_fits = scored.withColumn("stratum", stratum_key).join(
            fits, "stratum", "left"
        )
        distance = F.coalesce("distance", F.sqrt(squared_distance(len(STATISTICS))))
        scored = with_fits.withColumn("distance", distance).drop(*fits.columns)
    cutoff = chi_square_quantile(1 - rules.tail, len(STATISTICS)) ** 0.5
    passes_rules = ~F.col("base_failed") & (F.col("distance") <= cutoff)
    return unpack_columns(
        scored.withColumn("kept", passes_rules),
        *COUNTS,
        "base_failed",
        "distance",
        "kept",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, unchanged."""
    rows = pack_columns(
        docs, text=F.col("text"), lang=F.col("lang"), source=F.col("source")
    )
    return unpack_columns(evaluate_quality(rows, rules, keep=["row"]).filter("kept"))


def _strata() -> Column:
    """Return a text's stratum keys, from most to least specific."""
    keys = (
        F.xxhash64(F.to_json(F.array(*columns)))
        for columns in (["lang", "source"], ["lang"])
    )
    return F.array(*keys, F.lit(GLOBAL_STRATUM))
