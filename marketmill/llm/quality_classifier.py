"""Train and apply a document quality classifier: an additive model over surface text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from marketmill.llm.batches import vectorised_udf
from marketmill.llm.frames import (
    broadcast_if_small,
    pack_columns,
    text_of,
    unpack_columns,
)
from marketmill.llm.text_stats import COUNTS, count_texts
from marketmill.sources.scratch import materialize

LABEL_ROW_BYTES = 32
SAMPLING_BUCKETS = 1 << 40

# Each feature is the ratio of two counts; `texts` is always 1.
FEATURES = (
    ("n_words", "texts"),
    ("n_lines", "texts"),
    ("word_chars", "n_words"),
    ("n_words", "n_lines"),
    ("n_letters", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_upper", "n_letters"),
    ("n_stops", "n_words"),
    ("n_short_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_top_word", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 200_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model on the `text` of the `docs` whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    At most `max_rows` labelled documents are sampled by a hash of their ids, and only their features are
    collected to the driver. Other labels and null ids are ignored. An id with conflicting labels counts as 0.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLING_BUCKETS))
    sampled_labels = valid_labels.filter(
        hash_bucket < SAMPLING_BUCKETS * max_rows / max(valid_labels.count(), 1)
    )
    doc_labels = materialize(
        sampled_labels.groupBy("doc_id").agg(
            F.min("quality").cast("double").alias("label")
        )
    )
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels, doc_labels.count() * LABEL_ROW_BYTES), "doc_id"
    )
    features = vectorised_udf(_feature_lists, "array<double>")(text_of("text"))
    examples = texts.select(
        hash_bucket.alias("lot"), "label", features.alias("features")
    )
    sample = examples.orderBy("lot", "features").limit(max_rows).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, sample["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace `score`, the predicted probability that the full `text` is high quality.

    Null text is scored as empty text, whose features are all 0. Identical texts get the same score, and all rows
    are preserved.
    """
    score_udf = vectorised_udf(
        lambda texts: pa.array(model.probability(_features(texts))), "double"
    )
    return unpack_columns(pack_columns(docs, score=score_udf(text_of("text"))), "score")


def _features(texts: pa.Array) -> np.ndarray:
    stats = count_texts(texts)
    counts = {"texts": 1, **{name: stats.field(name).to_numpy() for name in COUNTS}}
    return np.column_stack(
        [counts[num] / np.maximum(counts[denom], 1) for num, denom in FEATURES]
    )


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    return pa.FixedSizeListArray.from_arrays(
        _features(texts).ravel(), len(FEATURES)
    ).cast(pa.list_(pa.float64()))
