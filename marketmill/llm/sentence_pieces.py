"""SentencePiece encoding and decoding, with large documents distributed across the cluster by a max-plus scan.

A large text is split into chunks at fixed offsets, regardless of token boundaries. Each chunk is summarised as
a transfer matrix between the candidate pieces at its two boundaries. Combining a document's matrices determines
the actual boundary pieces, and each chunk then backtraces its own part of the path. A text that fits in one
chunk is encoded directly, without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.batches import WorkerSingleton, struct_of, vectorised_udf
from marketmill.llm.frames import pack_columns, text_of, unpack_columns
from marketmill.llm.max_plus import viterbi_path
from marketmill.llm.piece_model import PieceModel
from marketmill.llm.word_cache import TOKENIZER_SLICE
from marketmill.sources.scratch import materialize

CHUNKS = "array<struct<text string, begin bigint, end bigint>>"
TRANSFER = "entries array<bigint>, exits array<bigint>, scores array<array<double>>"
SPANS = "array<struct<start bigint, stop bigint>>"


def encode_pieces(
    docs: DataFrame, model_proto: bytes, chunk_chars: int = 32_768
) -> DataFrame:
    """Replace `text` with `ids` and `round_trip`, overwriting any existing columns of those names.

    `model_proto` is a serialised BPE or unigram model. The ids match the sentencepiece library's output for
    the full text regardless of `chunk_chars`, except that ties between unigram paths may be broken differently.
    `round_trip` indicates whether the ids decode to exactly the original text. It is false if normalisation
    changed the text or the text contains the space marker U+2581. Null or empty text produces no ids and counts
    as a successful round trip. All rows are preserved, including duplicates, and other columns pass through.
    """
    model = WorkerSingleton(docs.sparkSession, PieceModel, model_proto)
    # Blank the text rather than dropping it, so the struct is not empty when there are no other columns.
    rows = pack_columns(docs, text=text_of("text")).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    is_large = F.octet_length("text") > chunk_chars

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = model().encode(texts)
        return struct_of(
            {"ids": ids, "round_trip": pc.equal(model().decode(ids), texts)}
        )

    encode_udf = vectorised_udf(
        encode_and_verify, "ids array<int>, round_trip boolean", TOKENIZER_SLICE
    )
    small_encoded = (
        rows.filter(~is_large)
        .select("row", encode_udf("text").alias("encoded"))
        .select("row", "encoded.*")
    )
    encoded = small_encoded.unionByName(
        _encode_large_documents(rows.filter(is_large), model, chunk_chars)
    )
    return unpack_columns(encoded, "ids", "round_trip").drop("text")


def decode_pieces(df: DataFrame, model_proto: bytes) -> DataFrame:
    """Decode `ids` into `text`, replacing any existing column of that name.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown piece.
    """
    model = WorkerSingleton(df.sparkSession, PieceModel, model_proto)
    return unpack_columns(pack_columns(df, text=_decode_ids(model)), "text")


def _decode_ids(model: WorkerSingleton[PieceModel]) -> Column:
    return vectorised_udf(lambda ids: model().decode(ids), "string")(F.col("ids"))


def _encode_large_documents(
    large_docs: DataFrame, model: WorkerSingleton[PieceModel], chunk_chars: int
) -> DataFrame:
    stored_chunks = _materialise_chunks(large_docs, model, chunk_chars)
    chunks = stored_chunks.select("key", "number", "chunk").repartition("key", "number")

    transfer_udf = vectorised_udf(
        lambda batch: pa.array(
            [model().transfer(**chunk) for chunk in batch.to_pylist()]
        ),
        TRANSFER,
    )
    matrices = chunks.select("key", "number", transfer_udf("chunk").alias("transfer"))
    chains = matrices.groupBy("key").agg(
        _collect_in_chunk_order("transfer").alias("chain")
    )
    best_path_udf = vectorised_udf(
        lambda batch: pa.array(map(_spans_on_best_path, batch.to_pylist())), SPANS
    )
    spans = chains.select("key", best_path_udf("chain").alias("spans")).select(
        "key", F.posexplode("spans")
    )

    span_text = F.expr(
        "substring(chunk.text, int(span.start + 1), int(span.stop - span.start))"
    )
    encode_udf = vectorised_udf(
        lambda texts: model().encode_normalised(texts), "array<int>", TOKENIZER_SLICE
    )
    encoded = chunks.join(
        spans.toDF("key", "number", "span"), ["key", "number"]
    ).withColumn("ids", encode_udf(span_text))
    documents = encoded.groupBy("key").agg(
        F.flatten(_collect_in_chunk_order("ids")).alias("ids")
    )
    doc_metadata = stored_chunks.filter("number = 0").select("key", "head.*")
    decoded = documents.join(doc_metadata, "key").withColumn("text", _decode_ids(model))
    return decoded.select(
        "row", "ids", (F.md5("text") == F.col("digest")).alias("round_trip")
    )


def _materialise_chunks(
    large_docs: DataFrame, model: WorkerSingleton[PieceModel], chunk_chars: int
) -> DataFrame:
    """Split each row into chunks that share a surrogate `key`, materialising them so the key stays stable.

    Only the first chunk carries the row's other columns.
    """

    def split_into_chunks(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(model().chunks(text, chunk_chars)) for text in texts.to_pylist()]
        )

    keyed = large_docs.select(
        F.monotonically_increasing_id().alias("key"),
        F.struct("row", F.md5("text").alias("digest")).alias("head"),
        vectorised_udf(split_into_chunks, CHUNKS)("text").alias("chunks"),
    )
    chunks = keyed.select(
        "key", "head", F.posexplode("chunks").alias("number", "chunk")
    )
    return materialize(
        chunks.withColumn("head", F.when(F.col("number") == 0, F.col("head")))
    )


def _collect_in_chunk_order(column: str) -> Column:
    """Collect a document's values of `column` into an array ordered by chunk number."""
    return F.sort_array(F.collect_list(F.struct("number", column)))[column]


def _spans_on_best_path(chain: list[dict]) -> list[dict]:
    """Return each chunk's span on the best path, from the start of its entry piece to the start of its exit piece."""
    states = viterbi_path([np.array(transfer["scores"]) for transfer in chain])
    return [
        {"start": transfer["entries"][entry], "stop": transfer["exits"][exit]}
        for transfer, entry, exit in zip(chain, states, states[1:])
    ]
