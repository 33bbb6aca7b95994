import random
import struct
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketmill.llm import word_cache
from marketmill.llm.max_plus import viterbi_path
from marketmill.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from marketmill.llm.sentence_pieces import decode_pieces, encode_pieces
from marketmill.llm.token_files import (
    OrcLayout,
    TextEncoder,
    ids_checksum,
    read_token_files,
    write_token_files,
)
from marketmill.llm.word_cache import read_tokenizer
from marketmill.operators.frames import create_literal_df
from marketmill.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows

TEXT_FRAGMENTS = [
    *"ab7'.é漢ก\0😀▁ \u0085 　\x1c \n\t",
    " ",
    "  ",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
    "<s>",
]


def make_random_text(seed: int, fragments: list[str], count: int = 400) -> str:
    return "".join(random.Random(seed).choices(fragments, k=count))


def make_unigram_model() -> bytes:
    """Build a synthetic unigram model with random scores and no byte pieces, manually serialized as protobuf."""
    rng = random.Random(0)
    pieces = [
        "".join(letters)
        for length in (1, 2, 3, 4)
        for letters in product("ab▁", repeat=length)
    ]
    entries = [
        ("<unk>", 0.0, 2),
        *((piece, -rng.randint(1 << 10, 1 << 13) / (1 << 10), 1) for piece in pieces),
    ]
    fields = [
        b"\x0a%c%b\x15%b\x18%c"
        % (len(piece.encode()), piece.encode(), struct.pack("<f", score), piece_type)
        for piece, score, piece_type in entries
    ]
    return b"".join(b"\x0a%c%b" % (len(field), field) for field in fields)


@pytest.mark.parametrize("links", range(1, 7))
def test_viterbi_path_matches_brute_force(links):
    rng = np.random.default_rng(links)
    state_counts = rng.integers(1, 4, links + 1)
    transitions = [
        rng.normal(size=shape) for shape in zip(state_counts, state_counts[1:])
    ]
    paths = product(*map(range, state_counts))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[step] for matrix, step in zip(transitions, zip(path, path[1:]))
        ),
    )
    assert tuple(viterbi_path(transitions)) == best_path


@pytest.mark.parametrize("chunk_chars", [33, 32_768])
def test_encoding_matches_sentencepiece_regardless_of_chunk_size(spark, chunk_chars):
    proto = read_tokenizer(PIECE_MODEL)
    reference = SentencePieceProcessor(model_proto=proto)
    long_texts = [
        "a" * 301,
        " " * 200,
        "=" * 150 + "ab" * 99,
        "-" * 77,
        prose(1, 300).replace(" ", ""),
        prose(2, 7000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        *(make_random_text(seed, TEXT_FRAGMENTS) for seed in range(20)),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "key", "chunk", "IDS")
    encoded_df = encode_pieces(
        docs.union(docs.filter("doc_id = 7")), proto, chunk_chars
    ).cache()
    token_ids = [reference.encode(text or "") for text in texts]
    expected = [
        (doc_id, token_ids[doc_id], reference.decode(token_ids[doc_id]) == (text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(encoded_df.select("doc_id", "ids", "round_trip")) == sorted(
        [*expected, expected[7]]
    )
    assert "text" not in encoded_df.columns and [
        round_trip for _, _, round_trip in expected
    ] == ["▁" not in (t or "") for t in texts]
    assert_columns_unchanged(encoded_df, "key", "chunk")
    decoded = dict(rows(decode_pieces(encoded_df, proto).select("doc_id", "text")))
    assert list(decoded.values()) == [(text or "").replace("▁", " ") for text in texts]


def test_unigram_encoding_finds_viterbi_path(spark):
    reference = SentencePieceProcessor(model_proto=make_unigram_model())
    texts = [
        make_random_text(seed, [*"aaabbb ", "??"], 10 + 15 * seed) for seed in range(20)
    ]
    actual = rows(
        encode_pieces(documents(spark, texts), make_unigram_model(), 11).select(
            "doc_id", "ids"
        )
    )
    for (_, ids), expected_ids in zip(actual, reference.encode(texts), strict=True):
        assert sum(reference.get_score(ids)) == sum(reference.get_score(expected_ids))
        assert reference.decode(ids) == reference.decode(expected_ids)


def test_decodes_edge_case_ids_and_encodes_empty_input(spark):
    proto = read_tokenizer(PIECE_MODEL)
    ids_df = create_literal_df(
        spark,
        enumerate([None, [], [1, 272, 2], [None], [-5], [10**6]]),
        "n int, ids array<int>",
    )
    assert [text for _, text in rows(decode_pieces(ids_df, proto).drop("ids"))] == [
        "",
        "",
        "the",
        *[" ⁇ "] * 3,
    ]
    assert encode_pieces(documents(spark, []).select("text"), proto).count() == 0


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(request.param)
    return TextEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_cached_encoding_matches_reference_even_when_cache_is_full(encoders, texts):
    cached_encoder, reference = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(word_cache, "CACHE_BYTES", 200)
        actual = cached_encoder.encode(pa.array(texts)).to_pylist()
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_token_files_contain_all_documents_ordered_by_id(spark, tmp_path):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000), *map(prose, range(60))]
    records = [(None, "no id"), *enumerate(texts, -5), (99, "twice"), (99, "twice")]
    docs = with_conflicting_columns(
        create_literal_df(spark, records[::-1], "doc_id long, text string"),
        "ids",
        "file",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, str(tmp_path), tokenizer_json, end_id=0)
    reference = Tokenizer.from_buffer(tokenizer_json)
    token_ids = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in records
    ]
    expected = [
        (doc_id, start, len(ids), ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(
            records, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    tokens_df = read_token_files(spark, str(tmp_path))
    assert (
        list(
            map(
                tuple,
                tokens_df.select("*", ids_checksum("ids")).orderBy("start").collect(),
            )
        )
        == expected
    )
    assert len(list((tmp_path / "tokens").glob("*.orc"))) > 1


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    docs = spark.range(0, 16_000, 2, 1).selectExpr(
        "id AS doc_id", "repeat(concat(' ', id), 40) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs,
            str(tmp_path),
            read_tokenizer(BYTE_TOKENIZER),
            0,
            OrcLayout(stripe_bytes=1 << 12),
        )
    (orc_path,) = (tmp_path / "tokens").glob("*.orc")
    assert (
        orc.ORCFile(orc_path).nstripes > 3
        and orc.ORCFile(orc_path).row_index_stride == 1000
    )

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = spark.read.orc(str(orc_path)).filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        return (
            filtered_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    # An odd ID falls within a row group's min/max range, so only a Bloom filter can rule it out.
    assert 0 < count_scanned_rows(5000) <= 1000 and count_scanned_rows(5001) == 0
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(orc_path.stat().st_size // 4)}
    ):
        assert (
            read_token_files(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )


def test_token_files_round_trip_empty_input(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), read_tokenizer(BYTE_TOKENIZER), end_id=0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
