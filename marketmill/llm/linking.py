"""Connected components within groups under a pairwise predicate, without enumerating all pairs.

Each group is partitioned into tiles of bounded weight. A task runs a breadth-first search on its tile, compares
each member only with unvisited members, and emits one edge per member. One member, the anchor, is replicated to
every tile of its group. Members connected to the anchor are transitively connected to each other, so even a
large group of duplicates takes linear time. Only the remaining, unmatched members are then compared with the
rest of their group. That would be quadratic in a sparse group, one with many unmatched members, so the caller
can supply a fallback for those groups.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketmill.llm.batches import run_starts
from marketmill.operators.joins import lookup_join
from marketmill.sources.scratch import materialize

# Takes the items of a batch and returns a vectorised predicate over pairs of row indices.
PairPredicate = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# A group is considered sparse if its unmatched members need more tiles than this.
MAX_UNMATCHED_TILES = 8


def random_anchor() -> Column:
    """Return an aggregate that samples one `id` per `group` by hash, most likely from its largest cluster."""
    return F.min_by("id", F.xxhash64("group", "id"))


def spanning_edges(
    members: DataFrame,
    test: PairPredicate,
    tile_weight: int,
    fallback_linker: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`id`, `root`) connecting exactly the group members that match transitively under `test`.

    `members` has the columns `group`, `id`, `item` (the value to compare), `weight` (its memory cost in a task),
    `group_weight` (the group's total weight) and `anchor` (one member's id, constant within the group).
    If given, `fallback_linker` receives `group`, `id`, `item` and `weight` for all members of sparse groups,
    and its edges replace the cross-tile search for those groups.
    """
    tile_components = materialize(
        _find_tile_components(_assign_initial_tiles(members, tile_weight), test)
    )
    edges = tile_components.select("id", "root")
    multi_tile_members = tile_components.filter("item IS NOT NULL")
    tile_counts = _count_tiles_per_group(multi_tile_members, tile_weight)
    is_sparse = F.col("strays") > MAX_UNMATCHED_TILES
    if fallback_linker and not tile_counts.filter(is_sparse).isEmpty():
        sparse_members = lookup_join(
            multi_tile_members, tile_counts.filter(is_sparse), "group", "inner"
        ).select("group", "id", "item", "weight")
        edges = edges.unionByName(fallback_linker(sparse_members))
        tile_counts = tile_counts.filter(~is_sparse)
    cross_tile_components = _find_tile_components(
        _assign_unmatched_tiles(multi_tile_members, tile_counts), test
    )
    return edges.union(cross_tile_components.select("id", "root")).filter("id != root")


def link_all(members: DataFrame) -> DataFrame:
    """Return edges (`id`, `root`) connecting all members of each `group` without comparing them."""
    return lookup_join(
        members, members.groupBy("group").agg(F.min("id").alias("root")), "group"
    ).select("id", "root")


def _tile_count(weight_col: str, tile_weight: int) -> Column:
    return F.ceil(F.col(weight_col) / tile_weight)


def _assign_initial_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    with_tile_count = members.withColumn(
        "tiles", _tile_count("group_weight", tile_weight)
    )
    tile_expr = "explode(if(id = anchor, sequence(0, tiles - 1), array(pmod(xxhash64(id), tiles)))) AS tile"
    carry_condition = "tiles > 1 AND (id != anchor OR tile = 0)"
    return with_tile_count.selectExpr("*", tile_expr).selectExpr(
        "group",
        "tile",
        "id",
        "id AS side",
        "item",
        "weight",
        "anchor",
        f"{carry_condition} AS carry",
    )


def _count_tiles_per_group(
    multi_tile_members: DataFrame, tile_weight: int
) -> DataFrame:
    """Count tiles for each group's unmatched (`strays`) and anchored (`cores`) members, if any are unmatched."""
    weights = multi_tile_members.groupBy("group").agg(
        F.expr("sum(if(anchored, 0, weight)) AS stray_weight"),
        F.expr("sum(if(anchored, weight, 0)) AS core_weight"),
    )
    return weights.filter("stray_weight > 0").select(
        "group",
        _tile_count("stray_weight", tile_weight).alias("strays"),
        _tile_count("core_weight", tile_weight).alias("cores"),
    )


def _assign_unmatched_tiles(
    multi_tile_members: DataFrame, tile_counts: DataFrame
) -> DataFrame:
    """Assign one tile to each pair of shards that includes a shard of unmatched members.

    Unmatched and anchored members are hashed into separate shards (`hand`). Ids are replaced by their roots
    so that members that are already connected are not compared again.
    """
    sharded = lookup_join(multi_tile_members, tile_counts, "group", "inner").selectExpr(
        "*",
        "if(anchored, strays + pmod(xxhash64(id), cores), pmod(xxhash64(id), strays)) AS hand",
    )
    return sharded.selectExpr(
        "*", "explode(sequence(0, strays + if(anchored, 0, cores) - 1)) AS other"
    ).selectExpr(
        "group",
        "least(hand, other) * (strays + cores) + greatest(hand, other) AS tile",
        "root AS id",
        "if(hand = other, id, hand) AS side",
        "item",
        "weight",
        "root AS anchor",
        "false AS carry",
    )


def _find_tile_components(tiles: DataFrame, test: PairPredicate) -> DataFrame:
    """Find each member's `root` in its tile. `carry` rows keep their item; others are emitted only if not roots."""
    item_type = tiles.schema["item"].dataType.simpleString()
    schema = f"group bigint, id bigint, root bigint, anchored boolean, weight bigint, item {item_type}"
    sorted_tiles = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "id"
    )
    return sorted_tiles.mapInArrow(
        lambda batches: map(
            partial(_find_batch_components, test=test), _align_batches_to_tiles(batches)
        ),
        schema,
    )


def _tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    return run_starts(rows["group"].to_numpy(), rows["tile"].to_numpy())


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_tile_start = int(np.flatnonzero(_tile_starts(rows)).max(initial=0))
        buffered = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from buffered


def _find_batch_components(rows: pa.RecordBatch, test: PairPredicate) -> pa.RecordBatch:
    ids = rows["id"].to_numpy()
    tiles = np.cumsum(_tile_starts(rows)) - 1
    roots = _bfs_component_roots(
        tiles,
        np.cumsum(run_starts(tiles, ids)) - 1,
        rows["side"].to_numpy(),
        test(rows["item"]),
    )
    keep_item = rows["carry"].to_numpy(zero_copy_only=False)
    columns = {
        "group": rows["group"],
        "id": ids,
        "root": ids[roots],
        "anchored": np.isin(roots, roots[ids == rows["anchor"].to_numpy()]),
        "weight": rows["weight"].cast(pa.int64()),
        "item": rows["item"].take(pa.array(np.arange(len(ids)), mask=~keep_item)),
    }
    return pa.record_batch(columns).filter(keep_item | (ids != ids[roots]))


def _bfs_component_roots(
    tiles: np.ndarray, nodes: np.ndarray, sides: np.ndarray, is_match: Callable
) -> np.ndarray:
    """Map each row to the first row of its component, using a BFS that expands one row per tile at each step.

    Rows with the same node start out connected, and rows with the same side are never compared.
    """
    root_by_node, probe_by_tile = np.full((2, len(tiles)), -1)
    pending = np.arange(len(tiles))
    while len(pending):
        frontier = pending[root_by_node[nodes[pending]] >= 0]
        first_pending = pending[run_starts(tiles[pending])]
        for probe_rows in (first_pending, frontier[run_starts(tiles[frontier])]):
            probe_by_tile[tiles[probe_rows]] = probe_rows
        probes = probe_by_tile[tiles[first_pending]]
        new_roots = probes[root_by_node[nodes[probes]] < 0]
        root_by_node[nodes[new_roots]] = new_roots

        unvisited = pending[root_by_node[nodes[pending]] < 0]
        candidates = unvisited[
            sides[unvisited] != sides[probe_by_tile[tiles[unvisited]]]
        ]
        matched = candidates[is_match(probe_by_tile[tiles[candidates]], candidates)]
        root_by_node[nodes[matched]] = root_by_node[
            nodes[probe_by_tile[tiles[matched]]]
        ]

        has_unvisited = np.zeros(len(tiles), bool)
        has_unvisited[tiles[unvisited[root_by_node[nodes[unvisited]] < 0]]] = True
        pending = pending[
            has_unvisited[tiles[pending]] & (pending != probe_by_tile[tiles[pending]])
        ]
    return root_by_node[nodes]
