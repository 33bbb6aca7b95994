"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.errors import DataError
from marketmill.llm.batches import (
    SLICE_SIZE,
    segment_ids,
    run_starts,
    slices,
    struct_of,
    use_small_batches,
    vectorised_udf,
)
from marketmill.llm.frames import pack_columns, text_of, unpack_columns
from marketmill.llm.words import map_characters
from marketmill.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# At this limit, the broadcast log-likelihood matrix takes 100 MB.
MAX_LANGUAGES = 200
SMOOTHING = 0.1
SEPARATOR_CODE = ord(" ")
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. `log_likelihood` has shape (languages, buckets) and is 0 for unseen buckets."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on the n-gram counts of the full `text` per `lang`, skipping rows where either is null.

    Counts are pre-aggregated in each task, so a language that dominates the corpus causes no skew.
    Rows are not deduplicated. Raises DataError if there are more than MAX_LANGUAGES labels.
    """
    use_small_batches(docs.sparkSession)
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        text_of("lang"), text_of("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, bucket int, count bigint"
    )
    totals = materialize(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    doc_counts_df = totals.filter(F.col("bucket") == BUCKETS).drop("bucket")
    doc_counts = dict(sorted(doc_counts_df.take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise DataError(f"A language model takes at most {MAX_LANGUAGES} languages")
    counts = np.zeros((len(doc_counts), BUCKETS), np.float32)
    ngram_counts = totals.filter(F.col("bucket") < BUCKETS).toArrow()
    lang_indices = pc.index_in(
        ngram_counts["lang"], pa.array(list(doc_counts), ngram_counts["lang"].type)
    )
    counts[lang_indices.to_numpy(), ngram_counts["bucket"].to_numpy()] = ngram_counts[
        "count"
    ].to_numpy()
    is_seen = counts.any(axis=0)
    smoothed = counts[:, is_seen] + SMOOTHING
    counts[:, is_seen] = np.log(
        smoothed / (smoothed.sum(axis=1, keepdims=True) + SMOOTHING)
    )
    priors = np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1)
    return LanguageModel(tuple(doc_counts), np.log(priors), counts)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred` and `score`, using the full `text` as the only input.

    `score` is the language's posterior probability times the fraction of the text's n-grams seen in training,
    so text in an unseen script scores low. Ties are broken by language name. Returns 'und' and 0 if the text
    is null or has no letters, or if the model has no languages. No rows are dropped.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_likelihood)
    languages = model.languages
    log_prior = model.log_prior
    predict_udf = vectorised_udf(
        lambda texts: _predict(
            texts, LanguageModel(languages, log_prior, broadcast_matrix.value)
        ),
        "lang_pred string, score double",
    )
    return unpack_columns(
        pack_columns(docs, found=predict_udf(text_of("text"))).select("row", "found.*"),
        "lang_pred",
        "score",
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows with an identified language scoring at least `min_score`, and set `lang` to that language."""
    predictions = identify_language(pack_columns(docs, text=F.col("text")), model)
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return unpack_columns(
        accepted.select(F.col("row").withField("lang", F.col("lang_pred")).alias("row"))
    )


def _normalised_char_code(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else SEPARATOR_CODE


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (text indices, hash buckets) for all n-grams that contain a letter.

    Consecutive non-letters are collapsed into a single separator.
    """
    codes, offsets = map_characters(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " "),
        _normalised_char_code,
    )
    keep_mask = np.append(
        True, (codes[1:] != SEPARATOR_CODE) | (codes[:-1] != SEPARATOR_CODE)
    )
    keep_mask[offsets[:-1]] = True
    codes = codes[keep_mask]
    text_ids = segment_ids(offsets)[keep_mask].astype(np.uint32)
    for start in range(0, len(codes), SLICE_SIZE):
        hashes = np.zeros(SLICE_SIZE, np.uint32)
        for step in range(MAX_NGRAM_LENGTH):
            window = slice(start + step, start + step + SLICE_SIZE)
            length = len(codes[window])
            hashes = hashes[:length]
            hashes = ((hashes ^ (hashes >> 15)) + codes[window]) * HASH_MULTIPLIER
            is_valid = (
                text_ids[start : start + length] == text_ids[window]
                if step
                else codes[window] != SEPARATOR_CODE
            )
            yield text_ids[window][is_valid], hashes[is_valid] >> (32 - BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and bucket. The extra bucket at BUCKETS holds the document count."""
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))
    for batch in batches:
        labels, all_texts = batch.columns
        for language in labels.unique().to_pylist():
            for texts in slices(
                all_texts.filter(pc.equal(labels, language)), SLICE_SIZE
            ):
                counts[language][BUCKETS] += len(texts)
                for _, buckets in _hash_ngrams(texts):
                    counts[language] += np.bincount(buckets, minlength=BUCKETS + 1)
    for language, bucket_counts in counts.items():
        used_buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(used_buckets)),
                "bucket": used_buckets,
                "count": bucket_counts[used_buckets],
            }
        )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    """Predict languages by multiplying the sparse text-by-bucket count matrix by the log-likelihoods."""
    if not model.languages:
        return struct_of(
            {
                "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
                "score": np.zeros(len(texts)),
            }
        )
    text_log_likelihoods = np.zeros((len(model.languages), len(texts)))
    total_ngrams, known_ngrams = np.zeros((2, len(texts)))
    for text_ids, buckets in _hash_ngrams(texts):
        keys = np.sort((text_ids << BUCKET_BITS) | buckets)
        key_starts = np.flatnonzero(run_starts(keys))
        counts = np.diff(key_starts, append=len(keys)).astype(np.float64)
        keys = keys[key_starts].astype(np.intp)
        rows = keys >> BUCKET_BITS
        columns = keys & (BUCKETS - 1)
        row_starts = np.flatnonzero(run_starts(rows))
        nonempty_rows = rows[row_starts]
        for sums, log_likelihood in zip(text_log_likelihoods, model.log_likelihood):
            sums[nonempty_rows] += np.add.reduceat(
                counts * log_likelihood[columns], row_starts
            )
        total_ngrams[nonempty_rows] += np.add.reduceat(counts, row_starts)
        known_ngrams[nonempty_rows] += np.add.reduceat(
            counts * (model.log_likelihood[0][columns] < 0), row_starts
        )
    log_joint = text_log_likelihoods + model.log_prior[:, None]
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    lang_indices = np.where(
        total_ngrams > 0, log_joint.argmax(axis=0), len(model.languages)
    )
    labels = pa.array([*model.languages, UNDETERMINED]).take(lang_indices)
    return struct_of(
        {
            "lang_pred": labels,
            "score": posterior * known_ngrams / np.maximum(total_ngrams, 1),
        }
    )
