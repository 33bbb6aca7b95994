"""Ingest a batch export as a raw snapshot, with a manifest of its source fingerprints."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import SparkSession

from marketmill.errors import RunConflict, SourceError
from marketmill.model import RAW_SCHEMAS, TABLES
from marketmill.operators.fingerprint import (
    Fingerprint,
    fingerprint,
    compute_fingerprints,
)
from marketmill.session import run_concurrently, parquet_options
from marketmill.sources.csv_tables import CsvTable, read_csv
from marketmill.sources.files import Folder
from marketmill.sources.scratch import create_scratch_dir
from marketmill.sources.store import Store
from marketmill.sources.tables import Tables, read_validated_raw_tables, table_path

MANIFEST = "source_fingerprints"


class ParquetExport:
    """An export of the nine source tables, each stored as `raw_NAME.parquet`."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = read_validated_raw_tables(spark, path)
        self.paths = [table_path(path, name) for name in TABLES]

    def require_sound(self) -> None:
        """Do nothing: a corrupt Parquet file already fails the action that reads it."""


class CsvExport:
    """An export of the nine source tables as CSV files or folders.

    Any other CSV file in the folder must also be readable. `files` maps table names to file names,
    overriding the default `NAME.csv`.
    """

    def __init__(
        self, spark: SparkSession, path: str, files: Mapping[str, str] | None = None
    ):
        folder, files = Folder(spark, path), {
            name: f"{name}.csv" for name in TABLES
        } | dict(files or {})
        if not folder.exists():
            raise SourceError(f"There is no folder {path}")
        if unknown_tables := files.keys() - TABLES.keys():
            raise SourceError(
                f"There is no table {', '.join(sorted(unknown_tables))}; choose from {', '.join(TABLES)}"
            )
        schemas = {file: None for file in folder.names() if file.endswith(".csv")}
        schemas |= {
            file: RAW_SCHEMAS[name]
            for name, file in files.items()
            if folder.exists(file)
        }
        self.paths = [folder / file for file in schemas]
        self._faults = [
            f"{file} is missing" for file in files.values() if file not in schemas
        ]
        self._faults += [
            f"{file} is named twice"
            for file, count in Counter(files.values()).items()
            if count > 1
        ]

        def try_read_csv(file: str) -> CsvTable | None:
            try:
                return read_csv(spark, folder / file, schemas[file])
            except SourceError as error:
                self._faults.append(f"{file} {error}")
                return None

        csv_tables = run_concurrently(
            spark, {file: partial(try_read_csv, file) for file in schemas}
        )
        self._opened = {file: table for file, table in csv_tables.items() if table}
        self._handed_out = {} if self._faults else files
        self.tables = {
            name: self._opened[file].rows for name, file in self._handed_out.items()
        }
        if self._faults:
            self.require_sound()

    def require_sound(self) -> None:
        """Raise a single error listing any missing or unreadable files. `tables` must already have been scanned."""
        for file, table in self._opened.items():
            if file not in self._handed_out.values():
                fingerprint(table.rows)
        record_errors = [
            f"{file}: {error}"
            for file, table in self._opened.items()
            for error in table.faults()
        ]
        if self._faults or record_errors:
            raise SourceError("; ".join(sorted([*self._faults, *record_errors])))


EXPORT_FORMATS = ("parquet", "csv")


@dataclass(frozen=True)
class Source:
    """Location and format (one of EXPORT_FORMATS) of a raw export. `files` maps table names to CSV file names."""

    path: str
    file_format: str = "parquet"
    files: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if self.file_format not in EXPORT_FORMATS:
            raise ValueError(
                f"There is no format {self.file_format!r}; choose from {', '.join(EXPORT_FORMATS)}"
            )

    def export(self, spark: SparkSession) -> ParquetExport | CsvExport:
        return (
            CsvExport(spark, self.path, self.files)
            if self.file_format == "csv"
            else ParquetExport(spark, self.path)
        )

    def as_parquet(self, spark: SparkSession) -> str:
        """Return a folder with the tables as Parquet. CSV is parsed and validated once, into a scratch directory."""
        if self.file_format == "parquet":
            return self.path
        export = self.export(spark)
        scratch_dir = create_scratch_dir(spark, "parsed")
        write_tasks = {
            name: partial(
                df.write.options(**parquet_options(spark)).parquet,
                table_path(scratch_dir, name),
            )
            for name, df in export.tables.items()
        }
        run_concurrently(spark, write_tasks)
        export.require_sound()
        return scratch_dir

    def open(self, spark: SparkSession) -> Tables:
        """Return the nine source tables, backed by Parquet so that they can be read repeatedly."""
        return read_validated_raw_tables(spark, self.as_parquet(spark))


def ingest(source: Source, store: Store) -> Tables:
    """Copy the nine source tables into `store`, verify them and record their fingerprints in a manifest.

    If the store already has a snapshot, nothing is written: the snapshot is reused if the source rows
    are unchanged, and `RunConflict` is raised otherwise.
    """
    spark = store.spark
    export = source.export(spark)
    if store.current().number:
        fingerprints = compute_fingerprints(export.tables)
        export.require_sound()
        verify_sources_unchanged(store, fingerprints)
        return store.published()

    initial_fingerprint = _fingerprint_file_metadata(spark, export.paths)
    with store.replacing() as draft:
        snapshot = draft.write(export.tables)
        export.require_sound()
        if _fingerprint_file_metadata(spark, export.paths) != initial_fingerprint:
            raise RunConflict(
                f"The files in {source.path} changed while they were being read"
            )
        draft.notes[MANIFEST] = {
            name: part.digest for name, (part,) in draft.parts.items()
        }
    return snapshot


def write_manifest(store: Store, fingerprints: Mapping[str, Fingerprint]) -> None:
    """Record the fingerprints of a run's sources without taking a snapshot."""
    base_version = store.current()
    store.publish(
        base_version.tables,
        base_version,
        {MANIFEST: {name: fp.digest for name, fp in fingerprints.items()}},
    )


def verify_sources_unchanged(
    store: Store, fingerprints: Mapping[str, Fingerprint]
) -> None:
    """Raise `RunConflict` if any source fingerprint differs from the one in the store's manifest."""
    manifest = store.current().notes.get(MANIFEST, {})
    if changed_tables := [
        name for name, fp in fingerprints.items() if manifest.get(name) != fp.digest
    ]:
        raise RunConflict(
            f"The sources of {store.folder.path} have changed: {', '.join(changed_tables)}. Use a new run id"
        )


def _fingerprint_file_metadata(spark: SparkSession, paths: list[str]) -> Fingerprint:
    """Fingerprint the files' paths, sizes and modification times without reading their contents."""
    files = spark.read.option("recursiveFileLookup", True).load(paths, "binaryFile")
    return fingerprint(files.select("path", "length", "modificationTime"))
