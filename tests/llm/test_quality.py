from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmill.llm.additive_model import BoostingConfig, fit_additive_model
from marketmill.llm.quality_classifier import score_quality, train_quality_model
from marketmill.llm.quality_rules import (
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from marketmill.llm.robust_covariance import chi_square_quantile, fit_strata
from marketmill.llm.text_stats import count_texts
from marketmill.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, rows

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " 1234567 "),
    lambda text: text.replace(" ", "-", 300),
]


def counted_by_hand(text: str) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_letters": sum(map(str.isalpha, text)),
        "n_upper": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdigit, text)),
        "n_stops": sum(map(text.count, ".?!")),
        "n_short_words": sum(len(word) <= 3 for word in words),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
    }


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aÉ7#.\0😀 \x1c \n\r", "a ", "a ", "b\n"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_text_stats_match_python_reference(texts):
    assert count_texts(pa.array(["sliced away", *texts])[1:]).to_pylist() == list(
        map(counted_by_hand, texts)
    )


def test_chi_square_quantiles_match_reference_values():
    assert (
        chi_square_quantile(0.975, 9),
        chi_square_quantile(0.5, 2),
    ) == pytest.approx((19.0228, 1.3863), abs=1e-3)


def test_robust_fit_tolerates_one_third_outliers_and_skips_small_strata(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([1, -1], covariance, 6000)
    contaminated = np.vstack([inliers[:4000], rng.normal([1, 6], 0.5, (2000, 2))])
    points = [
        (stratum, point.tolist())
        for stratum, sample in enumerate([inliers, contaminated, inliers[:9]])
        for point in sample
    ]
    points_df = create_literal_df(spark, points, "stratum long, point array<double>")
    fits = collect_by_key(fit_strata(points_df, [0.01, 0.01], F.lit(10)), "stratum")
    assert set(fits) == {0, 1} and all(
        fit.centre == pytest.approx([1, -1], abs=0.15) for fit in fits.values()
    )
    whitening = np.reshape(fits[0].whitening, (2, 2))
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(covariance, rel=0.2)
    distances = np.linalg.norm(
        (contaminated - fits[1].centre) @ np.reshape(fits[1].whitening, (2, 2)).T,
        axis=1,
    )
    assert distances[:4000].max() < distances[4000:].min()


def test_rejects_outliers_relative_to_their_source(spark):
    tabular_texts = [TEXT_CORRUPTIONS[0](prose(seed)) for seed in range(40)]
    cases = [
        (True, "web", [prose(seed, 60 + 7 * seed) for seed in range(150)]),
        (True, "tables", tabular_texts),
        (True, None, [prose(200), prose(201, 200_000)]),
        (
            False,
            "web",
            [corrupt(prose(300, 400)) for corrupt in TEXT_CORRUPTIONS]
            + tabular_texts[:1] * 300,
        ),
        (False, "tiny", tabular_texts[:2]),
    ]
    records = [
        (should_keep, text, "aa", source)
        for should_keep, source, texts in cases
        for text in texts
    ]
    docs = create_literal_df(
        spark, records, DOCUMENT_SCHEMA.replace("doc_id bigint", "expected boolean")
    )
    evaluated_df = evaluate_quality(docs, QualityRules(min_stratum=30))
    outcome_counts = rows(
        evaluated_df.groupBy("expected", "kept", "base_failed").count()
    )
    assert outcome_counts == [(False, False, False, 307), (True, True, False, 192)]


def test_base_rules_have_inclusive_thresholds_and_reject_edge_case_rows(spark):
    unique_words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(50)]
    half_repeated = " ".join(["same"] * 25 + unique_words[:25])
    texts = [
        " ".join(unique_words),
        half_repeated,
        " ".join(unique_words[:49]),
        f"same {half_repeated}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, lang=None, source=None),
        "point",
        "stratum",
        "centre",
        "kept",
    )
    evaluated_df = evaluate_quality(docs)
    actual = rows(
        evaluated_df.select("doc_id", "base_failed", "kept", F.isnull("distance"))
    )
    assert [failed for _, failed, _, _ in actual[:2]] == [False, False]
    assert {row[1:] for row in actual[2:]} == {(True, False, True)}
    assert_columns_unchanged(evaluated_df, "point", "stratum", "centre")


def test_quality_filter_leaves_passing_rows_unchanged(spark):
    docs = with_conflicting_columns(documents(spark, [prose(1), "short"]), "kept")
    filtered_df = filter_by_quality(docs.union(docs))
    assert (
        filtered_df.columns == docs.columns
        and rows(filtered_df) == rows(docs.filter("doc_id = 0")) * 2
    )
    assert filter_by_quality(docs.limit(0)).count() == 0


def test_learning_xor_requires_pairwise_interaction_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) != (features[:, 3] > 0)).astype(float)

    def compute_accuracy(pairs: int) -> float:
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(pairs=pairs)
        )
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)] * pairs
        return np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.95


def test_classifier_predicts_held_out_labels(spark):
    texts = [
        TEXT_CORRUPTIONS[seed % 5](prose(seed)) if seed % 3 == 0 else prose(seed)
        for seed in range(400)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, *EDGE_CASE_TEXTS, prose(1, 200_000)]),
        "label",
        "Score",
    )
    labels = [
        *((seed, int(seed % 3 > 0)) for seed in range(300)),
        (1, 1),
        (None, 0),
        (301, None),
        (302, 7),
        (999, 0),
    ]
    model = train_quality_model(
        docs, create_literal_df(spark, labels, "doc_id long, quality int"), max_rows=250
    )
    scored_df = score_quality(docs, model)
    scores = [score for _, score in rows(scored_df.select("doc_id", "score"))]
    assert [score > 0.5 for score in scores[300:400]] == [
        seed % 3 > 0 for seed in range(300, 400)
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[400] == scores[401]
    assert_columns_unchanged(scored_df, "label")


def test_score_defaults_to_one_half_without_labels(spark):
    docs = documents(spark, ["text"])
    empty_labels_df = create_literal_df(spark, [], "doc_id long, quality int")
    model = train_quality_model(docs.limit(0), empty_labels_df)
    assert rows(score_quality(docs, model).select("score")) == [(0.5,)]
    assert score_quality(docs.limit(0), model).count() == 0
