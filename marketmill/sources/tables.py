"""Collections of named tables, and readers for the Parquet tables in a data directory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketmill.errors import SourceError
from marketmill.model import RAW_SCHEMAS, SOURCE_SCHEMAS, TABLES, source_name
from marketmill.session import run_concurrently
from marketmill.sources.files import Folder

Tables = Mapping[str, DataFrame]


class LazyTables(Mapping):
    """A mapping of names to DataFrames built on first access, so a job builds only the tables it reads."""

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]):
        self._build = build
        self._locks = {name: Lock() for name in names}
        self._outcomes: dict[str, DataFrame | Exception] = {}

    @classmethod
    def of(cls, **builders: Callable[[], DataFrame]) -> "LazyTables":
        """Create a mapping from one builder function per table."""
        return cls(builders, lambda name: builders[name]())

    def __getitem__(self, name: str) -> DataFrame:
        """Build the table at most once across threads, caching the result or the exception."""
        with self._locks[name]:
            if name not in self._outcomes:
                try:
                    self._outcomes[name] = self._build(name)
                except Exception as error:
                    self._outcomes[name] = error
        if isinstance(result := self._outcomes[name], Exception):
            raise result
        return result

    def __contains__(self, name: object) -> bool:
        return name in self._locks

    def __iter__(self) -> Iterator[str]:
        return iter(self._locks)

    def __len__(self) -> int:
        return len(self._locks)


def layer(tables: Tables, name: str) -> Tables:
    """Return the tables prefixed with `name/`, keyed by their names without the prefix."""
    prefix = f"{name}/"
    names = [
        full_name.removeprefix(prefix)
        for full_name in tables
        if full_name.startswith(prefix)
    ]
    return LazyTables(names, lambda short_name: tables[prefix + short_name])


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{source_name(name)}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema. Does not trigger a Spark job."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = TABLES
) -> Tables:
    """Lazily read source tables with their declared schemas. Defaults to the nine export tables."""
    return LazyTables(names, partial(read_table, spark, data_dir))


def read_tables_with_inferred_schema(
    spark: SparkSession, data_dir: str, names: Iterable[str] = TABLES
) -> Tables:
    """Read tables with schemas inferred from their files. Raise a single error listing any missing tables."""
    names, entries = list(names), Folder(spark, data_dir).names()
    missing_tables = [
        source_name(name)
        for name in names
        if f"{source_name(name)}.parquet" not in entries
    ]
    if missing_tables:
        raise SourceError(f"Missing tables in {data_dir}: {', '.join(missing_tables)}")
    return run_concurrently(
        spark,
        {
            name: partial(spark.read.parquet, table_path(data_dir, name))
            for name in names
        },
    )


def read_validated_raw_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = TABLES
) -> Tables:
    """Like `read_raw_tables`, but raise on missing tables or columns.

    With a declared schema alone, missing columns would silently be read as null.
    """
    schemas = {name: RAW_SCHEMAS[name] for name in names}
    validate_schemas(
        read_tables_with_inferred_schema(spark, data_dir, schemas), schemas
    )
    return read_raw_tables(spark, data_dir, schemas)


def validate_schemas(
    tables: Tables, schemas: Mapping[str, StructType], typed: bool = False
) -> None:
    """Raise a single error listing any missing tables, missing columns and, if `typed`, type mismatches."""
    errors = []
    for name, schema in schemas.items():
        if name not in tables:
            errors.append(f"table {name} is missing")
            continue
        actual_types = {field.name: field.dataType for field in tables[name].schema}
        for field in schema:
            if field.name not in actual_types:
                errors.append(f"{name}.{field.name} is missing")
            elif typed and actual_types[field.name] != field.dataType:
                actual = actual_types[field.name].simpleString()
                expected = field.dataType.simpleString()
                errors.append(f"{name}.{field.name} is {actual}, not {expected}")
    if errors:
        raise SourceError("; ".join(errors))
