import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketmill.llm import minhash
from marketmill.llm.components import component_roots
from marketmill.llm.linking import spanning_edges
from marketmill.llm.minhash import MinHashConfig
from marketmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from marketmill.llm.rare_shingles import candidate_edges
from marketmill.operators.frames import create_literal_df
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(
    texts: list[str | None], similarity: MinHashConfig
) -> list[tuple]:
    sets = [shingles(text, similarity.words) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def mutate_words(text: str, num_changes: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("similarity", "tile_rows"),
    [(MinHashConfig(3, 85), 2), (MinHashConfig(3, 85), 12), (MinHashConfig(), 512)],
)
def test_clusters_match_brute_force(spark, similarity, tile_rows):
    rng = random.Random(0)
    chain = [prose(1)]
    for _ in range(40):
        chain.append(mutate_words(chain[-1], 2, rng))
    variants = [mutate_words(prose(2), rng.randint(0, 4), rng) for _ in range(120)]
    boilerplate = [f"{prose(3, 60)} {prose(seed, 25)}" for seed in range(10, 50)]
    words = [f"n{i}" for i in range(102)]
    at_threshold = [
        " ".join(words),
        " ".join(words[:87]),
        " ".join(words[::-1]),
        " ".join(words[:15:-1]),
    ]
    short_texts = [
        "One",
        " one\n",
        "É",
        "é",
        "a b",
        "A  B",
        "b a",
        "a b a b a b a b",
        "b a b a b a b a b",
    ]
    long_texts = [prose(4, 30_000), prose(4, 29_000)]
    texts = [
        *chain,
        *variants,
        *boilerplate,
        *at_threshold,
        *short_texts,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    assert rows(
        find_near_duplicates(documents(spark, texts), similarity, tile_rows)
    ) == brute_force_near_duplicates(texts, similarity)


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    texts = {
        7: prose(1),
        3: prose(1) + " more",
        5: prose(2),
        None: prose(2),
        8: None,
        9: None,
    }
    records = [
        (doc_id, text, None, None)
        for doc_id, text in [*texts.items(), (5, prose(2)), (7, prose(1))]
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, records, DOCUMENT_SCHEMA), "kept", "component_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (doc_id, texts[doc_id]) for doc_id in (3, 5, 8, 9, None)
    ]
    assert_columns_unchanged(deduplicated_df, "kept", "component_id")
    assert find_near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "similarity", [MinHashConfig(3, 85), MinHashConfig(), MinHashConfig(percent=100)]
)
def test_signatures_within_hamming_radius_always_share_a_bucket(similarity):
    rng = np.random.default_rng(0)
    chunks = similarity.chunks()
    for _ in range(50):
        left = rng.integers(0, 1 << 16, similarity.symbols).astype("<u2")
        # The worst case spreads the differences evenly over the chunks.
        shuffled_chunks = [rng.permutation(chunk) for chunk in chunks]
        positions = [chunk[i] for i in range(2) for chunk in shuffled_chunks][
            : similarity.radius
        ]
        right = left.copy()
        right[positions] ^= 1
        left_keys, right_keys = minhash.bucket_keys(
            pa.array([left.tobytes(), right.tobytes()]), similarity
        ).to_pylist()
        assert set(left_keys) & set(right_keys)


def test_signature_distances_are_consistent_with_independent_minhashes():
    texts = [
        " ".join(f"{pair}w{start + word}" for word in range(90))
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = (
        minhash.sketches(pa.array(texts), MinHashConfig(words=1))
        .field("signature")
        .to_pylist()
    )
    symbols = np.frombuffer(b"".join(signatures), "<u2").reshape(400, 2, 96)
    distances = (symbols[:, 0] != symbols[:, 1]).sum(axis=1)
    assert distances.mean() == pytest.approx(96 * 0.2, rel=0.03)
    assert distances.var() == pytest.approx(96 * 0.2 * 0.8, rel=0.25)


def test_comparison_count_is_linear_in_duplicate_cluster_size(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def make_equality_predicate(items):
        def is_match(left, right):
            comparisons.add(len(left))
            return items.to_numpy()[left] == items.to_numpy()[right]

        return is_match

    members_df = spark.range(5000).selectExpr(
        "0L AS group",
        "id",
        "IF(id < 4998, 0, 1) AS item",
        "1 AS weight",
        "5000 AS group_weight",
        "17L AS anchor",
    )
    roots = reference_connected_components(
        range(5000),
        rows(component_roots(spanning_edges(members_df, make_equality_predicate, 100))),
    )
    # About one comparison per member within its tile, plus one against each of the two non-matching rows.
    assert set(roots.values()) == {0, 4998} and comparisons.value == pytest.approx(
        3 * 5000, rel=0.05
    )


def make_word_sets(spark, texts: list[str]):
    return create_literal_df(
        spark,
        enumerate(minhash.packed_sets(pa.array(texts), 1).to_pylist()),
        "id long, item binary",
    )


def test_shared_template_yields_no_candidate_edges_below_threshold(spark):
    template = [f"t{word}" for word in range(85)]
    texts = [
        " ".join([*template, *(f"{doc_id}w{word}" for word in range(8))])
        for doc_id in range(300)
    ]
    assert rows(
        candidate_edges(
            make_word_sets(spark, [*texts, f"{texts[7]} more"]), 85
        ).distinct()
    ) == [(300, 7)]
    # With one word fewer, a text has a Jaccard similarity of exactly 85/100 with each of the others.
    shorter_text = " ".join([*template, *"abcdefg"])
    assert rows(
        candidate_edges(make_word_sets(spark, [*texts, shorter_text]), 85).distinct()
    ) == [(doc_id, 300) for doc_id in range(300)]


@pytest.mark.parametrize("percent", [60, 85, 100])
def test_rare_shingle_filter_keeps_near_duplicates_connected(spark, percent):
    rng = random.Random(percent)
    sets = [
        {f"{group_id}w{word}" for word in rng.sample(range(24), rng.randint(14, 24))}
        for group_id in [*range(150)] * 3
    ]
    edges = rows(
        candidate_edges(
            make_word_sets(spark, [" ".join(words) for words in sets]), percent
        )
    )
    roots = reference_connected_components(range(len(sets)), edges)
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 100 * len(left & right) >= percent * len(left | right)
    ]
    assert similar_pairs and all(roots[a] == roots[b] for a, b in similar_pairs)


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(400, 500)),
        (600, 600),
        (-1, 700),
        (700, -1),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = component_roots(create_literal_df(spark, edges, "a long, b long"))
    assert dict(rows(roots_df)) == {
        node: root for node, root in expected.items() if node != root
    }
    assert component_roots(roots_df.filter(F.lit(False))).count() == 0
