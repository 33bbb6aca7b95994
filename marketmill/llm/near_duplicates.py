"""Near-duplicate detection using a multi-index Hamming join of MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping the smallest id.
2. Bucket the signatures with a pigeonhole index, which guarantees that every pair within the Hamming radius
   shares a bucket. The connected components of these pairs form candidate clusters.
3. Within each candidate cluster, verify edges by Jaccard similarity of the full shingle sets.

Only ids, signatures and the shingle sets of candidate documents are shuffled. Buckets and clusters of any size
are searched in bounded tiles; see `linking`. When a shared template fills a bucket with texts that are not
near-duplicates, the whole bucket becomes a candidate, and `rare_shingles` splits the cluster by prefix filtering
before verification. This avoids an all-pairs comparison without losing any matches.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm import minhash
from marketmill.llm.batches import vectorised_udf
from marketmill.llm.components import component_roots
from marketmill.llm.frames import (
    broadcast_if_small,
    pack_columns,
    shuffle_partitions,
    text_of,
    unpack_columns,
)
from marketmill.llm.linking import link_all, random_anchor, spanning_edges
from marketmill.llm.minhash import MinHashConfig
from marketmill.llm.rare_shingles import candidate_edges
from marketmill.operators.joins import lookup_join
from marketmill.sources.scratch import materialize, materialize_with_cleanup

TILE_ROWS = 512
# Each multiple of this many shingles in a set counts as one extra row towards the tile size.
SHINGLES_PER_ROW = 4096
ID_ROW_BYTES = 64


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row. Only `doc_id` and `text` are read.

    `component_id` is the smallest id in a connected component of near-duplicates, and only that document is
    kept. The similarity threshold is inclusive. Texts that are null or contain no words never match. Rows with
    a null id never match either: they are kept, with a null component. Rows that share an id are treated as
    the same document. `tile_rows` limits how many rows a task compares at once and does not affect the result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), text_of("text").alias("text")
    )
    sketch_udf = vectorised_udf(
        partial(minhash.sketches, similarity=similarity),
        "n_shingles bigint, fingerprint binary, signature binary",
    )
    sketches = materialize(
        texts.select("id", sketch_udf("text").alias("sketch")).select("id", "sketch.*")
    )
    eligible = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    deduplicated = materialize(
        eligible.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("id").alias("id")
        )
    )

    candidates = materialize_with_cleanup(
        lambda: component_roots(_hamming_edges(deduplicated, similarity, tile_rows))
    )
    roots = materialize_with_cleanup(
        lambda: component_roots(
            _jaccard_verified_edges(texts, candidates, similarity, tile_rows)
        )
    )

    component_lookup = deduplicated.join(roots, "id", "left").selectExpr(
        "fingerprint", "coalesce(root, id) AS component_id"
    )
    assignments = lookup_join(
        sketches.drop("signature"), component_lookup, "fingerprint"
    ).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "if(id IS NULL, NULL, coalesce(component_id, id)) AS component_id",
    )
    return assignments.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged. Repeated ids are deduplicated."""
    assignments = find_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    id_status = assignments.groupBy(F.col("doc_id").alias("id")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected = materialize(id_status.filter("NOT kept OR rows > 1").drop("rows"))
    n_affected, n_repeated = affected.agg(F.count("*"), F.count_if("kept")).first()
    rows = pack_columns(docs, id=F.col("doc_id").cast("long"))
    retained = rows.join(
        broadcast_if_small(affected, n_affected * ID_ROW_BYTES), "id", "anti"
    )
    if n_repeated:
        repeated_rows = rows.join(
            broadcast_if_small(affected.filter("kept"), n_repeated * ID_ROW_BYTES),
            "id",
            "semi",
        )
        retained = retained.unionByName(repeated_rows.dropDuplicates(["id"]))
    return unpack_columns(retained)


def _hamming_edges(
    sketches: DataFrame, similarity: MinHashConfig, tile_rows: int
) -> DataFrame:
    """Return spanning edges that connect all signatures within the Hamming radius of each other."""
    # Each signature explodes into about a hundred rows, so repartition before the explode.
    signatures = sketches.selectExpr("id", "signature AS item").repartition(
        shuffle_partitions(sketches), "id"
    )
    keys_udf = vectorised_udf(
        partial(minhash.bucket_keys, similarity=similarity), "array<bigint>"
    )
    entries = signatures.select("id", keys_udf("item").alias("keys")).select(
        "id", F.explode("keys").alias("group")
    )
    buckets = entries.groupBy("group").agg(
        F.count("*").alias("group_weight"), random_anchor().alias("anchor")
    )
    shared_buckets = materialize(buckets.filter("group_weight > 1"))
    members = (
        entries.join(shared_buckets.hint("shuffle_hash"), "group")
        .join(signatures, "id")
        .withColumn("weight", F.lit(1))
    )
    return spanning_edges(
        members,
        partial(minhash.hamming_test, similarity=similarity),
        tile_rows,
        link_all,
    )


def _jaccard_verified_edges(
    texts: DataFrame, candidates: DataFrame, similarity: MinHashConfig, tile_rows: int
) -> DataFrame:
    """Return spanning edges that connect all shingle sets in a candidate cluster that meet the Jaccard threshold."""
    candidate_texts = texts.join(
        broadcast_if_small(
            _component_members(candidates), 2 * candidates.count() * ID_ROW_BYTES
        ),
        "id",
    )
    shingles_udf = vectorised_udf(
        partial(minhash.packed_sets, width=similarity.words), "binary"
    )
    shingle_sets = candidate_texts.select(
        "group", "id", shingles_udf("text").alias("item")
    )
    weighted = materialize(
        shingle_sets.withColumn(
            "weight", F.expr(f"1 + length(item) DIV {8 * SHINGLES_PER_ROW}")
        )
    )
    predicate = partial(minhash.jaccard_test, similarity=similarity)

    def split_and_link(members: DataFrame) -> DataFrame:
        subgroups = _component_members(
            component_roots(candidate_edges(members, similarity.percent))
        )
        return spanning_edges(
            _with_anchors(members.drop("group").join(subgroups, "id")),
            predicate,
            tile_rows,
        )

    return spanning_edges(_with_anchors(weighted), predicate, tile_rows, split_and_link)


def _component_members(roots: DataFrame) -> DataFrame:
    """Return every `id` in each component, including the root, with the root as its `group`."""
    return roots.selectExpr(
        "explode(array(id, root)) AS id", "root AS group"
    ).distinct()


def _with_anchors(shingle_sets: DataFrame) -> DataFrame:
    groups = shingle_sets.groupBy("group").agg(
        F.sum("weight").alias("group_weight"), random_anchor().alias("anchor")
    )
    return lookup_join(
        shingle_sets.filter("length(item) > 0"), groups, "group", "inner"
    )
