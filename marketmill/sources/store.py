"""Publish multiple tables atomically.

Tables are staged in a new folder that is not yet visible to readers, then committed by writing one small
pointer record that lists them. Readers resolve the highest-numbered pointer, so they see either all
of the old tables or all of the new ones. Published data is never overwritten, so a reader that resolved
an older pointer can still finish; `expiry` cleans up old versions after a grace period.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from operator import getitem

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketmill.errors import StoreError
from marketmill.functions.sql import Sql, named
from marketmill.operators.fingerprint import Fingerprint
from marketmill.operators.reconcile import Check, Totals, TotalsObserver
from marketmill.session import run_concurrently
from marketmill.sources.files import Folder
from marketmill.sources.scratch import create_scratch_dir
from marketmill.sources.tables import LazyTables, Tables
from marketmill.sources.verified import (
    PARTITION_COLUMN,
    read_with_schema_check,
    read_files,
    verify_fingerprints,
    write_files,
    write_verified,
)

POINTERS, DRAFTS = "pointers", "data"


@dataclass(frozen=True)
class Part:
    """A fully written folder of data files, with a path relative to its store.

    `shelves` lists its partition values, if any. If `fold` is set, the table's parts hold partial aggregates:
    its expressions merge them, with the remaining columns as the grouping key.
    """

    folder: str
    file_format: str
    schema: dict
    rows: int
    digest: str
    shelves: Sequence[str] = ()
    fold: Mapping[str, Sql] = field(default_factory=dict)

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        """Return the fewest folders that cover `partitions`, or the whole part if `partitions` is None."""
        selected = [
            partition
            for partition in self.shelves
            if partitions is None or partition in partitions
        ]
        if len(selected) == len(self.shelves):
            return [self.folder]
        return [
            f"{self.folder}/{PARTITION_COLUMN}={partition}" for partition in selected
        ]


Parts = Mapping[str, Sequence[Part]]


@dataclass(frozen=True)
class Version:
    """The tables and metadata recorded in a pointer. Version 0 means nothing has been published yet."""

    number: int = 0
    tables: Parts = field(default_factory=dict)
    notes: Mapping = field(default_factory=dict)

    def row_count(self, table: str) -> int:
        return sum(part.rows for part in self.tables.get(table, ()))

    def digests(self) -> dict[str, list[str]]:
        """Return each table's part digests, which match for versions with the same rows in the same parts."""
        return {
            name: [part.digest for part in parts] for name, parts in self.tables.items()
        }


class Store:
    """A versioned table store: a folder of table data and the pointers that identify the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._last_seen = 0

    @classmethod
    def at(cls, spark: SparkSession, path: str | None, scratch_prefix: str) -> "Store":
        """Open the store at `path` or, if no path is given, a temporary one that lasts until the application exits."""
        return cls(spark, path or create_scratch_dir(spark, scratch_prefix))

    def child(self, name: str) -> "Store":
        """Return an independently versioned store in a subfolder."""
        return Store(self.spark, self.folder / name)

    @contextmanager
    def draft(self) -> Iterator["Draft"]:
        """Yield a draft for staging and validating tables. Its folder is deleted if the block raises."""
        with self.folder.attempt(DRAFTS) as name:
            yield Draft(self, name)

    def publish(
        self, tables: Parts, base_version: Version, metadata: Mapping | None = None
    ) -> Version:
        """Commit `tables` as the current version. Fails if another writer has published since `base_version`."""
        version = Version(base_version.number + 1, dict(tables), dict(metadata or {}))
        self.folder.create_record(pointer_name(version.number), asdict(version))
        return version

    @contextmanager
    def replacing(self) -> Iterator["Draft"]:
        """Yield a draft whose tables replace all existing tables once the block succeeds."""
        base_version = self.current()
        with self.draft() as draft:
            yield draft
        self.publish(draft.parts, base_version, draft.notes)

    def replace(self, tables: Tables, **metadata) -> Tables:
        """Publish `tables` in place of all existing tables, and return the stored copies."""
        with self.replacing() as draft:
            draft.notes.update(metadata)
            return draft.write(tables)

    def current(self) -> Version:
        """Return the latest version. Pointers are listed once; later calls only check for newer ones."""
        if not self.folder.exists(pointer_name(self._last_seen)):
            self._last_seen = max(self.version_numbers(), default=0)
        latest = self._last_seen
        while self.folder.exists(pointer_name(latest + 1)):
            latest += 1
        self._last_seen = latest
        return self.version(latest) if latest else Version()

    def version_numbers(self) -> list[int]:
        """Return the version numbers that still have a pointer, in ascending order."""
        return [int(name.removesuffix(".json")) for name in self.folder.names(POINTERS)]

    def version(self, number: int) -> Version:
        record = self.folder.read_record(pointer_name(number))
        if record is None:
            raise StoreError(f"{self.folder.path} has no version {number}")
        tables = {
            name: [Part(**part) for part in parts]
            for name, parts in record["tables"].items()
        }
        return Version(number, tables, record["notes"])

    def published(self) -> Tables:
        """Return a consistent snapshot of the current tables. Raise `StoreError` if any part is incomplete."""
        version = self.current()
        if not version.number:
            raise StoreError(f"Nothing is published in {self.folder.path}")
        for part in (part for parts in version.tables.values() for part in parts):
            if ".." in part.folder.split("/") or not self.folder.exists(
                f"{part.folder}/_SUCCESS"
            ):
                raise StoreError(
                    f"Version {version.number} of {self.folder.path} is incomplete: {part.folder}"
                )
        return self.read(version.tables)

    def locations(self) -> list[str]:
        """Return the folders of the current tables, for tools that read the files directly."""
        return sorted(
            self.folder / part.folder
            for parts in self.current().tables.values()
            for part in parts
        )

    def read(self, tables: Parts) -> Tables:
        """Read staged or published tables, dropping the internal columns used to merge partial aggregates."""

        def load_table(name: str) -> DataFrame:
            parts = tables[name]
            return self.read_parts(parts).drop(
                *(column for column in parts[0].fold if column.startswith("_"))
            )

        return LazyTables(tables, load_table)

    def read_parts(
        self, parts: Sequence[Part], partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table's parts, optionally pruned to `partitions`, and merge any partial aggregates."""
        paths = [
            self.folder / folder
            for part in parts
            for folder in part.folders_of(partitions)
        ]
        first_part = parts[0]
        df = read_files(
            self.spark,
            paths,
            StructType.fromJson(first_part.schema),
            first_part.file_format,
        )
        if not first_part.fold or len(parts) == 1:
            return df
        key_columns = [name for name in df.columns if name not in first_part.fold]
        return (
            df.groupBy(*key_columns).agg(*named(**first_part.fold)).select(*df.columns)
        )


class Draft:
    """Staged tables that are written but not yet visible to readers."""

    def __init__(self, store: Store, folder: str):
        self._store, self._folder = store, folder
        self.parts: dict[str, list[Part]] = {}
        self.notes: dict = {}
        self.totals: Totals = {}

    def write(
        self, tables: Tables, file_format: str = "parquet", checks: Sequence[Check] = ()
    ) -> Tables:
        """Write the tables concurrently, read each back to verify it, and return the stored copies.

        The verification scan also collects the `totals` that `checks` require from these tables.
        """
        staged_tables = LazyTables(
            tables, lambda name: self._write_typed(name, tables[name], file_format)
        )
        return self._all_at_once(staged_tables, checks)

    def build(
        self, checks: Sequence[Check] = (), /, **builders: Callable[[Tables], DataFrame]
    ) -> Tables:
        """Like `write`, but for tables that depend on each other.

        Each builder receives the staged tables and blocks only on those it accesses.
        """
        staged_tables = LazyTables(
            builders,
            lambda name: self._write_typed(
                name, builders[name](staged_tables), "parquet"
            ),
        )
        return self._all_at_once(staged_tables, checks)

    def write_one(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        verify: bool = True,
    ) -> DataFrame:
        """Write one table. PARTITION_COLUMN, if present, partitions the output and is not stored as a column."""
        store_root = self._store.folder
        folder = f"{self._folder}/{name}"
        fingerprint = (write_verified if verify else write_files)(
            df, store_root / folder, file_format
        )
        store_root.note_as_own(folder)
        partitions = (
            [
                entry.removeprefix(f"{PARTITION_COLUMN}=")
                for entry in store_root.names(folder)
            ]
            if PARTITION_COLUMN in df.columns
            else []
        )
        schema = df.drop(PARTITION_COLUMN).schema.jsonValue()
        self.parts[name] = [
            Part(
                folder,
                file_format,
                schema,
                fingerprint.rows,
                fingerprint.digest,
                partitions,
            )
        ]
        return self._store.read_parts(self.parts[name])

    def _write_typed(self, name: str, df: DataFrame, file_format: str) -> DataFrame:
        """Write one table and check its schema, deferring fingerprint verification."""
        self.write_one(name, df, file_format, verify=False)
        return read_with_schema_check(
            self._store.spark,
            self._store.folder / self.parts[name][0].folder,
            df.schema,
            file_format,
        )

    def _all_at_once(self, tables: LazyTables, checks: Sequence[Check]) -> Tables:
        """Write the tables concurrently, then verify their fingerprints together."""
        staged_tables = run_concurrently(
            self._store.spark, {name: partial(getitem, tables, name) for name in tables}
        )
        expected_fingerprints = {
            name: Fingerprint(part.rows, part.digest)
            for name, (part,) in self.parts.items()
        }
        observer = TotalsObserver(staged_tables, checks)
        verify_fingerprints(observer.tables, expected_fingerprints)
        self.totals = {**self.totals, **observer.result()}
        return staged_tables


def pointer_name(number: int) -> str:
    return f"{POINTERS}/{number:012d}.json"
