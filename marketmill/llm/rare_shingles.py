"""Exact prefix filtering that separates texts sharing only a template, without pairwise comparisons.

Shingles are sorted in one global order, rarest first. The first shingle that two sets share bounds their
Jaccard similarity: every earlier shingle in either set is in their union but not their intersection. Unique
shingles sort first and template shingles last, so a text with too much unique content is pruned immediately.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.llm.batches import bytes_of, vectorised_udf
from marketmill.operators.joins import lookup_join
from marketmill.sources.scratch import materialize


def candidate_edges(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return edges (`id`, `root`) that transitively connect all sets with at least `min_percent` Jaccard similarity.

    The result may include a few false positives. `sets` has the columns `id` and `item`, a packed shingle set.
    The cost is linear in the number of shingles.
    """
    prefixes = materialize(_prefix_shingles(sets, min_percent))
    # The set in which a shingle ranks earliest gives the loosest bound: a set that fails it fails all the others.
    earliest = prefixes.groupBy("shingle").agg(
        F.min(F.struct("passed", "id")).alias("earliest")
    )
    joined = lookup_join(prefixes, earliest, "shingle", "inner")
    candidates = joined.filter(
        f"id != earliest.id AND 100 * (size - passed) >= {min_percent} * (size + earliest.passed)"
    )
    return candidates.selectExpr("id", "earliest.id AS root")


def _prefix_shingles(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each `shingle` that could be a set's first match with a near-duplicate; `passed` is its 0-based rank."""
    unpack_udf = vectorised_udf(_shingle_lists, "array<bigint>")
    unpacked = sets.select(
        "id",
        F.expr("length(item) DIV 8").alias("size"),
        unpack_udf("item").alias("shingles"),
    )
    entries = unpacked.select("id", "size", F.explode("shingles").alias("shingle"))
    shared = lookup_join(
        entries,
        entries.groupBy("shingle").count().filter("count > 1"),
        "shingle",
        "inner",
    )
    rarest_first = F.sort_array(F.collect_set(F.struct("count", "shingle")))["shingle"]
    ordered = shared.groupBy("id", "size").agg(rarest_first.alias("shared"))
    exploded = ordered.selectExpr(
        "id",
        "size",
        "size - size(shared) AS own",
        "posexplode(shared) AS (place, shingle)",
    )
    ranked = exploded.selectExpr("id", "size", "shingle", "own + place AS passed")
    return ranked.filter(f"100 * (size - passed) >= {min_percent} * size")


def _shingle_lists(sets: pa.Array) -> pa.ListArray:
    data, offsets = bytes_of(sets)
    return pa.ListArray.from_arrays(
        (offsets // 8).astype(np.int32), data.copy().view(np.int64)
    )
