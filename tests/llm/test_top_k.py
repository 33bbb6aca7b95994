import random

import pytest

from marketmill.llm.top_k import quantised, top_k
from marketmill.operators.frames import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query_vector in sorted(queries):
        scores = sorted(
            (-sum(x * y for x, y in zip(query_vector, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("largest", "block_rows"), [(1, 4096), (40, 70), (2**28, 4096)]
)
def test_top_k_matches_brute_force_with_ties_multiple_blocks_and_large_scores(
    spark, largest, block_rows
):
    rng = random.Random(largest)
    max_vector = [largest] * 4
    vectors = [
        (
            vec_id,
            (
                max_vector
                if vec_id % 3 == 0
                else [rng.randint(-largest, largest) for _ in max_vector]
            ),
        )
        for vec_id in range(-50, 250)
    ]
    vectors_df = create_literal_df(spark, vectors, VECTOR_SCHEMA)
    actual_df = top_k(vectors_df.filter("vec_id % 4 = 0"), vectors_df, 7, block_rows)
    assert rows(actual_df) == brute_force_top_k(
        [row for row in vectors if row[0] % 4 == 0], vectors, 7
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [-5]), (2, [-5]), (3, []), (4, [0, 0, 0, 9])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [1]), (7, [2**62])]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA),
        "score",
        "top",
        "query_id",
    )
    assert rows(top_k(vectors_df, vectors_df, 20)) == brute_force_top_k(
        valid_rows[:2] + valid_rows[3:], valid_rows, 20
    )
    assert (
        top_k(vectors_df, vectors_df.limit(0), 3).count()
        == top_k(vectors_df.limit(0), vectors_df, 3).count()
        == 0
    )


def test_quantisation_rounds_down_and_nulls_non_finite_or_overflowing_values(spark):
    values = [0.5, -0.001, 0.0156, None, float("nan"), float("-inf"), 3e38]
    embeddings_df = create_literal_df(spark, [(values,)], "embedding array<float>")
    assert embeddings_df.select(quantised("embedding", 64)).first()[0] == [
        32,
        -1,
        0,
        None,
        None,
        None,
        None,
    ]
