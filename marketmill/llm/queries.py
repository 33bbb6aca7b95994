"""Queries that apply each corpus operator to a full table in a data directory and return compact per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.llm.frames import open_table
from marketmill.llm.language import identify_language, train_language_model
from marketmill.llm.main_text import extract_main_text
from marketmill.llm.minhash import MinHashConfig
from marketmill.llm.mixing import MixConfig, mix_sources, word_count
from marketmill.llm.near_duplicates import find_near_duplicates
from marketmill.llm.quality_classifier import score_quality, train_quality_model
from marketmill.llm.quality_rules import evaluate_quality
from marketmill.llm.sentence_pieces import encode_pieces
from marketmill.llm.sharding import shuffle_into_shards
from marketmill.llm.token_files import ids_checksum, read_token_files, write_token_files
from marketmill.llm.top_k import quantised, top_k
from marketmill.llm.word_cache import read_tokenizer
from marketmill.sources.scratch import materialize, create_scratch_dir

STANDARD_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def source_mix(
    spark: SparkSession, data_dir: str, recipe: MixConfig = STANDARD_MIX
) -> DataFrame:
    """Return how many words each document contributes to the mix, with its size and its source's size and target.

    Each input row produces one output row, including duplicates and rows with a null id.
    """
    docs = open_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size")
    )
    keyed = materialize(docs.withColumn("serial", F.monotonically_increasing_id()))
    mixed = mix_sources(keyed, recipe, size=F.col("size"), keep_unused=True)
    counts = mixed.groupBy(*keyed.columns, "source_size", "target").agg(
        F.count("copy").alias("copies")
    )
    return counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted = extract_main_text(open_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, read_tokenizer(PIECE_MODEL, tokenizer_dir))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "round_trip"
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Return each document's shard, slot, text size and text checksum after a uniform shuffle.

    Shards are balanced by row count. Adding a shard redistributes all rows, so `grown_shard` is null.
    """
    shuffled = shuffle_into_shards(
        open_table(spark, data_dir, "documents").select("doc_id", "text"), shards, seed
    )
    return shuffled.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = open_table(spark, data_dir, "documents")
    held_out = _fold(4) == 2
    predictions = identify_language(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    similarity: MinHashConfig = MinHashConfig(words=3, percent=85),
) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicates(open_table(spark, data_dir, "documents"), similarity)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the quality rules."""
    evaluated = evaluate_quality(
        open_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top `k` other embeddings by quantised inner product for each id divisible by `query_every`."""
    vectors = open_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised("embedding", 64).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % query_every == 0), vectors, k)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's quality score and predicted label. A fifth of the labels are held out from training."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    scored = score_quality(
        docs,
        train_quality_model(
            docs, open_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to ORC token files and read back each document's start offset, length and checksum."""
    path = output_dir or create_scratch_dir(spark, "tokens")
    docs = open_table(spark, data_dir, "documents")
    write_token_files(
        docs, path, read_tokenizer(BYTE_TOKENIZER, tokenizer_dir), end_id=0
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def _fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
