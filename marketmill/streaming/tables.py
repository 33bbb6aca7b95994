"""Stored tables that a stream updates incrementally, one micro-batch at a time.

A batch never rewrites a large table. It appends one part containing either new rows or partial rows that are
merged with earlier ones on read. The newest parts are periodically compacted to limit the number of parts
that readers must scan.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketmill.functions.sql import Sql, named, with_named
from marketmill.operators.frames import create_empty_df
from marketmill.sources.store import Draft, Part, Store, Version
from marketmill.sources.verified import PARTITION_COLUMN

MAX_PARTS = 24


@dataclass(frozen=True)
class StreamTable:
    """A table with one row per key.

    Files are sorted by `sorted_by` so that lookups read few pages. `shelf` is an optional partition expression.
    Files within each partition hold disjoint sort key ranges, so lookups also open few files. `fold` maps each
    non-key column to an associative aggregate.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    sorted_by: tuple[str, ...] = ()
    shelf: Sql | None = None
    fold: Mapping[str, Sql] = field(default_factory=dict)

    def read(self, store: Store, version: Version | None = None) -> DataFrame:
        """Read the table as of `version`, by default the last committed batch. Safe to call while the stream runs."""
        tables = (version or store.current()).tables
        if self.name in tables:
            return store.read(tables)[self.name]
        return create_empty_df(
            store.spark,
            StructType([column for column in self.schema if column.name[0] != "_"]),
        )


@dataclass(frozen=True)
class WriteResult:
    """The rows written by an operation, and their count."""

    rows: DataFrame
    count: int


class BatchTransaction:
    """One batch's changes to the tables of a store. They become visible to readers atomically."""

    def __init__(self, store: Store, base_version: Version, draft: Draft):
        self._store, self._draft = store, draft
        self.tables = {name: list(parts) for name, parts in base_version.tables.items()}
        self.notes = dict(base_version.notes)

    def insert_absent(
        self,
        table: StreamTable,
        rows: DataFrame,
        scan_filter: Sql = "true",
        shelves: Collection[str] | None = None,
    ) -> WriteResult:
        """Deduplicate `rows` by key and insert those not already in the table. `rows` is read twice.

        The scan of existing rows is pruned to `scan_filter` and the partitions in `shelves`, so both must cover
        every stored row with an incoming key.
        """
        key = list(table.key)
        new_rows = rows.select(*table.schema.names).dropDuplicates(key)
        if parts := self.tables.get(table.name):
            # Only this join order lets Spark broadcast a small batch instead of shuffling the whole table.
            existing_keys = (
                self._store.read_parts(parts, shelves).filter(scan_filter).select(*key)
            )
            new_rows = new_rows.join(
                existing_keys.join(rows.select(*key).distinct(), key, "left_semi"),
                key,
                "left_anti",
            )
        return self.append(table, new_rows)

    def append(self, table: StreamTable, rows: DataFrame) -> WriteResult:
        """Append `rows` without checking for existing keys. `rows` must have at most one row per key."""
        new_part = self._write(table, table.name, rows)
        parts = [
            part for part in (*self.tables.get(table.name, ()), new_part) if part.rows
        ] or [new_part]
        if len(parts) > MAX_PARTS:
            start = _find_compaction_start(parts)
            parts[start:] = [
                self._write(
                    table, f"{table.name}-merged", self._store.read_parts(parts[start:])
                )
            ]
        self.tables[table.name] = parts
        return WriteResult(self._store.read_parts([new_part]), new_part.rows)

    def fold_in(self, table: StreamTable, rows: DataFrame) -> None:
        """Merge `rows` into a small table and rewrite it in full, so its files contain only fully aggregated rows."""
        if parts := self.tables.get(table.name):
            rows = (
                rows.unionByName(self._store.read_parts(parts))
                .groupBy(*table.key)
                .agg(*named(**table.fold))
            )
        self.tables[table.name] = [self._write(table, table.name, rows)]

    def _write(self, table: StreamTable, name: str, rows: DataFrame) -> Part:
        rows = rows.select(*table.schema.names)
        sort_columns = list(table.sorted_by)
        if table.shelf:
            rows = with_named(rows, **{PARTITION_COLUMN: table.shelf})
            sort_columns = [PARTITION_COLUMN, *sort_columns]
            rows = rows.repartitionByRange(*sort_columns)
        self._draft.write_one(
            name,
            rows.sortWithinPartitions(*sort_columns) if sort_columns else rows,
            verify=False,
        )
        return replace(self._draft.parts[name][0], fold=table.fold)


@contextmanager
def changing(store: Store) -> Iterator[BatchTransaction]:
    """Open a transaction that commits atomically when the block exits without an error."""
    base_version = store.current()
    with store.draft() as draft:
        changes = BatchTransaction(store, base_version, draft)
        yield changes
    store.publish(changes.tables, base_version, changes.notes)


def _find_compaction_start(parts: Sequence[Part]) -> int:
    """Return the index of the first part to compact, falling back to the last two parts.

    To limit write amplification, a part qualifies only once the newer parts combined have at least as many rows.
    """
    candidates = (
        index
        for index, part in enumerate(parts)
        if part.rows <= sum(p.rows for p in parts[index + 1 :])
    )
    return next(candidates, len(parts) - 2)
