"""Store token ids as ORC: run-length encoded integers in stripes, with row indexes and Bloom filters on `doc_id`.

A token directory contains `tokens`, whose files cover ascending ranges of `doc_id`, and `index`, which records
each file's start offset in the token stream. The index is written last, so it marks the write as complete. Spark
reads stripes in parallel, and uses metadata to skip files, stripes and row groups when filtering on `doc_id`.
"""

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from marketmill.llm.batches import (
    WorkerSingleton,
    bytes_of,
    offsets_of,
    slices,
    use_small_batches,
    vectorised_udf,
)
from marketmill.llm.frames import broadcast_if_small, text_of
from marketmill.llm.word_cache import ID_LISTS, TOKENIZER_SLICE, WordCache
from marketmill.llm.words import is_blank

TOKENS_SCHEMA = "doc_id bigint, start_in_file bigint, n_tokens bigint, ids array<int>"
INDEX_SCHEMA = "file int, file_start bigint"
INDEX_ROW_BYTES = 32
AT_ONCE = 200


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Stripes are the unit of read parallelism, and row groups the unit of data skipping."""

    stripe_bytes: int = 16 << 20
    row_group_rows: int = 1000
    bloom_error_rate: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.row_group_rows),
            "orc.row.index.stride": str(self.row_group_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_error_rate),
            "orc.write.format": "0.12",
            "compression": "zstd",
        }


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_json: bytes,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each full `text`, append `end_id`, and write the ids to a new directory in ascending `doc_id` order.

    `tokenizer_json` is the content of a `tokenizers` JSON file; the tokenizer adds no special tokens itself.
    Null or empty text encodes to just `end_id`. Null `doc_id`s sort first, duplicate `doc_id`s are all written,
    and other columns are ignored. Empty input produces a directory that reads back as an empty DataFrame.
    """
    spark = docs_df.sparkSession
    use_small_batches(spark)
    encoder = WorkerSingleton(spark, TextEncoder, tokenizer_json)
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), text_of("text").alias("text")
    )
    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded_df = sorted_df.mapInArrow(
        partial(_encode_file, encoder=encoder, end_id=end_id), TOKENS_SCHEMA
    )
    encoded_df.withColumn("file", F.spark_partition_id()).write.options(
        **layout.options()
    ).orc(f"{path}/tokens")
    # One row per file, so the unpartitioned window stays small.
    sizes_df = (
        _read_tokens(spark, path).groupBy("file").agg(F.sum("n_tokens").alias("size"))
    )
    file_start = F.sum("size").over(Window.orderBy("file")) - F.col("size")
    sizes_df.select("file", file_start.alias("file_start")).write.orc(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (offset in the token stream), `n_tokens` and `ids`."""
    index_df = spark.read.schema(INDEX_SCHEMA).orc(f"{path}/index")
    joined_df = _read_tokens(spark, path).join(
        broadcast_if_small(index_df, index_df.count() * INDEX_ROW_BYTES), "file"
    )
    return joined_df.selectExpr(
        "doc_id", "file_start + start_in_file AS start", "n_tokens", "ids"
    )


def ids_checksum(ids_col: str) -> Column:
    """Return the CRC-32 of an id array serialized as little-endian unsigned 32-bit integers, or 0 for null."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        offsets = offsets_of(id_lists)
        values = id_lists.values.to_numpy()
        spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return pa.array(
            [zlib.crc32(values[start:stop].astype("<u4")) for start, stop in spans],
            pa.int64(),
        )

    return vectorised_udf(compute_checksums, "bigint")(F.col(ids_col))


class TextEncoder:
    """Tokenizer wrapper that returns the same ids as `tokenizers`, caching them per word where that is safe."""

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        data, offsets = bytes_of(texts)
        return self._cache.encode(data, offsets, _word_ends(data))

    def _encode_each(self, texts: Iterable[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [
                encoding.ids
                for batch in batched(texts, AT_ONCE)
                for encoding in encode(batch)
            ],
            ID_LISTS,
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words, concatenating those whose boundaries are preserved, which halves tokenizer time."""
        can_join = np.array(
            [word[0] == " " and not word[-1].isspace() for word in words]
        )
        joinable = list(compress(words, can_join))
        ids = self._encode_each(map("".join, batched(joinable, AT_ONCE))).values
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        offsets = np.searchsorted(
            token_ends, offsets_of(pa.array(joinable, pa.string())), side="right"
        )
        parts = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            self._encode_each(compress(words, ~can_join)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~can_join, kind="stable"))
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a plain byte-level tokenizer: tokens have one character per byte and never cross `_word_ends`."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search("[^!-~]|[.,]", token["content"])
            for token in added_tokens
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return byte offsets where ASCII whitespace follows definite non-whitespace, or `.` or `,` follows a-z."""
    spaces = np.flatnonzero(is_blank(data[3:])) + 3
    last = data[spaces - 1]
    second_last = data[spaces - 2]
    third_last = data[spaces - 3]
    # In UTF-8, all non-ASCII whitespace has the lead byte C2 or E1 to E3.
    after_word = (
        ((last > 0x20) & (last < 0x80))
        | (second_last > 0xC2)
        | (third_last == 0xE0)
        | (third_last > 0xE3)
    )
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    after_letter = (data[punctuation - 1] >= ord("a")) & (
        data[punctuation - 1] <= ord("z")
    )
    return np.concatenate([spaces[after_word], punctuation[after_letter]])


def _encode_file(
    batches: Iterator[pa.RecordBatch],
    encoder: WorkerSingleton[TextEncoder],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in slices(batch["text"], TOKENIZER_SLICE):
            ids = encoder().encode(texts)
            offsets = offsets_of(ids)
            terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_offset : row_offset + len(texts)],
                    "start_in_file": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), terminated_ids
                    ),
                }
            )
            token_offset = token_offset + len(terminated_ids)
            row_offset = row_offset + len(texts)


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{TOKENS_SCHEMA}, file int").orc(f"{path}/tokens")
