from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketmill.llm import frames
from marketmill.llm.mixing import MixConfig, mix_sources, word_count
from marketmill.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_final_plan, rows


def make_documents_by_source(spark, **counts_by_source):
    sources = [
        None if name == "null" else name
        for name, count in counts_by_source.items()
        for _ in range(count)
    ]
    records = [(doc_id, source, "two words") for doc_id, source in enumerate(sources)]
    return create_literal_df(spark, records, "doc_id long, source string, text string")


def test_word_count_splits_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    expected = [(doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)]
    assert rows(documents(spark, texts).select("doc_id", word_count())) == expected


def test_weights_cycle_over_sorted_sources_and_excess_is_redistributed(spark):
    docs = make_documents_by_source(spark, Z=10, a=1000, é=300, null=690)
    mixed_df = mix_sources(docs, MixConfig((3, 1, 2), volume=1.5, max_epochs=2))
    # Of 6,000 words, Z is capped at 40 and é at 1,200; the excess takes the null source to its cap of 2,760 too.
    assert dict(rows(mixed_df.select("source", "target").distinct())) == {
        "Z": 40,
        "a": 2000,
        "é": 1200,
        None: 2760,
    }
    assert Counter(row.source for row in mixed_df.collect()) == {
        "Z": 20,
        "a": 1000,
        "é": 600,
        None: 1380,
    }


def test_fractional_sampling_is_independent_of_partitioning_and_join_strategy(
    spark, monkeypatch
):
    docs = make_documents_by_source(spark, big=4000, small=1000, unwanted=5)
    config = MixConfig({"big": 1, "small": 2}, volume=0.75)
    mixed_df = mix_sources(docs, config)
    assert "Python" not in get_final_plan(mixed_df) and "Arrow" not in get_final_plan(
        mixed_df
    )
    copy_counts = Counter((row.source, row.doc_id) for row in mixed_df.collect())
    assert {(source, count) for (source, _), count in copy_counts.items()} == {
        ("big", 1),
        ("small", 2),
        ("small", 3),
    }
    assert Counter(source for source, _ in copy_counts.elements()) == pytest.approx(
        {"big": 1251, "small": 2502}, rel=0.07
    )
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert rows(mix_sources(docs.repartition(7), config)) == rows(mixed_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    duplicate_df = documents(spark, ["a b"])
    docs = (
        documents(spark, [None, ""], source="hollow")
        .union(duplicate_df)
        .union(duplicate_df)
    )
    docs = with_conflicting_columns(docs, "rate", "draw", "Target")
    mixed_df = mix_sources(docs, MixConfig([1], volume=2), keep_unused=True)
    assert Counter(
        rows(mixed_df.select("source", "source_size", "target", "copy"))
    ) == {
        ("hollow", 0, 0, None): 2,
        ("web", 4, 8, 0): 2,
        ("web", 4, 8, 1): 2,
    }
    assert_columns_unchanged(mixed_df, "rate", "draw")
    assert (
        mix_sources(
            docs.withColumn("doc_id", F.lit(None).cast("long")), MixConfig([1])
        ).count()
        == 2
    )
    assert mix_sources(docs.limit(0), MixConfig([1])).count() == 0


@pytest.mark.parametrize("weights", [[], [-1], {"a": -1}])
def test_mix_config_rejects_empty_or_negative_weights(weights):
    with pytest.raises(ValueError):
        MixConfig(weights)
