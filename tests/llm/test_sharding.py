from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark import TaskContext

from marketmill.llm import sharding
from marketmill.llm.sharding import (
    communication_matrix,
    hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    with_conflicting_columns,
)
from tests.support import get_final_plan, rows


def assert_shards_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    base_size, remainder = divmod(len(assignments), num_shards)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    observed = Counter(
        int(hypergeometric(np.array([4, 6]), 5, rng)[0]) for _ in range(8000)
    )
    expected = {k: 8000 * comb(4, k) * comb(6, 5 - k) / comb(10, 5) for k in range(5)}
    assert observed == pytest.approx(expected, abs=130)


def test_communication_matrix_has_exact_marginals_beyond_32_bits():
    partition_sizes = np.array([7 * 10**11, 0, 5, 3 * 10**10])
    matrix = communication_matrix(partition_sizes, 8, np.random.default_rng(0))
    assert (
        matrix.min() >= 0
        and (matrix.sum(axis=1) == partition_sizes).all()
        and np.ptp(matrix.sum(axis=0)) == 1
    )


def test_shuffle_is_uniform_with_skewed_partitions(spark):
    skewed_df = spark.range(0, 3000, 1, 1).union(spark.range(3000, 4003, 1, 9))
    shuffled_df = shuffle_into_shards(skewed_df, 8)
    actual = np.array(rows(shuffled_df))
    assert (actual[:, 0] == np.arange(4003)).all()
    assert_shards_balanced_and_contiguous(
        [(shard, slot) for _, shard, slot in actual.tolist()], 8
    )
    assert np.abs(np.corrcoef(actual.T) - np.eye(3)).max() < 0.06
    assert np.mean(actual[1:, 1] == actual[:-1, 1]) == pytest.approx(1 / 8, abs=0.025)
    assert not any(
        keyword in get_final_plan(shuffled_df)
        for keyword in ("Python", "Arrow", "RDD", "SinglePartition")
    )
    assert (
        rows(shuffle_into_shards(skewed_df, 8))
        == rows(shuffled_df)
        != rows(shuffle_into_shards(skewed_df, 8, seed=1))
    )


def test_merges_partitions_to_limit_matrix_size(spark, monkeypatch):
    matrices = []

    def record_matrix(*args):
        matrices.append(communication_matrix(*args))
        return matrices[-1]

    monkeypatch.setattr(sharding, "communication_matrix", record_matrix)
    actual = np.array(
        rows(shuffle_into_shards(spark.range(0, 4003, 1, 12), 8, max_cells=30))
    )
    assert [matrix.shape for matrix in matrices] == [(3, 8)] and (
        actual[:, 0] == np.arange(4003)
    ).all()
    assert_shards_balanced_and_contiguous(
        [(shard, slot) for _, shard, slot in actual.tolist()], 8
    )
    assert np.abs(np.corrcoef(actual.T) - np.eye(3)).max() < 0.06


def test_shuffle_preserves_edge_case_and_duplicate_rows(spark):
    docs = documents(spark, [*EDGE_CASE_TEXTS, "long " * 400_000], lang=None)
    docs = with_conflicting_columns(docs.union(docs), "part", "lane", "Shard")
    shuffled_df = shuffle_into_shards(docs, 20)
    assert rows(shuffled_df.select("doc_id", "text")) == rows(
        docs.select("doc_id", "text")
    )
    assert_shards_balanced_and_contiguous(rows(shuffled_df.select("shard", "slot")), 20)
    assert_columns_unchanged(shuffled_df, "part", "lane")
    assert shuffle_into_shards(docs.limit(0), 3).count() == 0


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(spark.range(10), str(tmp_path / "out"), 3)
    assert [
        spark.read.parquet(str(tmp_path / "out" / f"shard={shard}")).count()
        for shard in range(3)
    ] == [4, 3, 3]


def test_task_retry_preserves_all_rows_and_slots(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This loss of an executor is made up for the test")

    df = spark.range(0, 30_000, 1, 2)
    actual = rows(
        shuffle_into_shards(df.mapInArrow(fail_on_first_attempt, df.schema), 7)
    )
    assert [row_id for row_id, _, _ in actual] == list(range(30_000))
    assert_shards_balanced_and_contiguous([row[1:] for row in actual], 7)
