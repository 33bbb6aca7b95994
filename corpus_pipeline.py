"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. All stages except the last preserve their input columns.
Every stage accepts an empty DataFrame. See the individual operators for null and duplicate handling.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketmill.llm.frames import open_table, pack_columns, unpack_columns
from marketmill.llm.language import filter_by_language_score, train_language_model
from marketmill.llm.mixing import mix_sources, word_count
from marketmill.llm.near_duplicates import drop_near_duplicates
from marketmill.llm.quality_rules import filter_by_quality
from marketmill.llm.queries import PIECE_MODEL, STANDARD_MIX
from marketmill.llm.sentence_pieces import encode_pieces
from marketmill.llm.word_cache import read_tokenizer
from marketmill.sources.scratch import materialize_with_cleanup


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the documents' own labels and keep the confidently classified documents.

    Overwrites `lang` with the detected language, even where it was null. Drops texts that are null or have no letters.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or outliers in their language and source."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Upsampling produces identical rows."""
    packed_df = pack_columns(
        docs, doc_id=docs["doc_id"], source=docs["source"], size=word_count()
    )
    return unpack_columns(mix_sources(packed_df, STANDARD_MIX, size=packed_df["size"]))


def encode_sentence_pieces(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace each text with its token `ids`. `round_trip` flags whether they decode to the original text."""
    return encode_pieces(docs, read_tokenizer(PIECE_MODEL))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_to_target_weights),
    ("sentence_pieces", encode_sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = open_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
    return docs
