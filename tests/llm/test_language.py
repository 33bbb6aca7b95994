import numpy as np
import pytest

from marketmill.errors import DataError
from marketmill.llm import language
from marketmill.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from marketmill.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    assert_columns_unchanged,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (0, prose(seed, lang=lang), lang, None)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    training_rows += [(1, None, "xx", None), (2, "qq", None, None)]
    return train_language_model(
        create_literal_df(spark, training_rows, DOCUMENT_SCHEMA)
    )


def test_identifies_held_out_documents_from_full_text(spark, model):
    texts = [
        prose(seed, 6, lang).upper() for lang in SYLLABLES for seed in range(100, 120)
    ]
    texts.append(prose(1, 2000, "aa") + prose(2, 300_000, "ee"))
    predictions = rows(
        identify_language(documents(spark, texts, lang="ii"), model).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert model.languages == ("aa", "ee", "ii")
    assert [lang for _, lang, _ in predictions] == [
        *(lang for lang in SYLLABLES for _ in range(20)),
        "ee",
    ]
    assert all(0.7 < score <= 1 for _, _, score in predictions)


def test_score_matches_naive_bayes_posterior(spark):
    train_df = create_literal_df(
        spark,
        [(0, "a", "x", None), (1, "b", "y", None), (2, "B!", "y", None)],
        DOCUMENT_SCHEMA,
    )
    # A one-letter word has four n-grams, so x has four training n-grams and y has eight.
    likelihood_x = (1 + 0.1) / (4 + 0.9)
    likelihood_y = 0.1 / (8 + 0.9)
    expected = likelihood_x**4 / (likelihood_x**4 + 2 * likelihood_y**4)
    (prediction,) = identify_language(
        documents(spark, ["12, A."]), train_language_model(train_df)
    ).collect()
    assert (prediction.lang_pred, 1 - prediction.score) == (
        "x",
        pytest.approx(1 - expected, rel=1e-4),
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    texts = [None, "", " 12 # 😀", "漢字漢字", prose(7), prose(7)]
    docs = with_conflicting_columns(
        documents(spark, texts, lang=None), "found", "score"
    )
    predictions_df = identify_language(docs, model)
    assert (
        rows(predictions_df.filter("doc_id < 3").select("lang_pred", "score"))
        == [("und", 0)] * 3
    )
    assert_columns_unchanged(predictions_df, "found")
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns and rows(
        filtered_df.select("doc_id", "lang")
    ) == [(4, "aa"), (5, "aa")]
    assert_columns_unchanged(filtered_df, "found", "score")


def test_ties_are_broken_alphabetically(spark):
    docs = create_literal_df(
        spark, [(0, "same", "zz", None), (1, "same", "yy", None)], DOCUMENT_SCHEMA
    )
    assert (
        rows(
            identify_language(docs, train_language_model(docs)).select(
                "lang_pred", "score"
            )
        )
        == [("yy", 0.5)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    assert np.size(empty_model.log_likelihood) == 0
    assert rows(
        identify_language(documents(spark, ["text"]), empty_model).select(
            "lang_pred", "score"
        )
    ) == [("und", 0)]
    assert identify_language(documents(spark, []), model).count() == 0


def test_language_limit_bounds_broadcast_matrix_size(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(DataError, match="at most 2"):
        train_language_model(
            create_literal_df(
                spark, [(0, "a", lang, None) for lang in "xyz"], DOCUMENT_SCHEMA
            )
        )
