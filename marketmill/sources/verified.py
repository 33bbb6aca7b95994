"""Write Parquet and CSV output with read-after-write verification."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketmill.errors import StoreError
from marketmill.operators.fingerprint import (
    Fingerprint,
    FingerprintObserver,
    compute_fingerprints,
)
from marketmill.session import parquet_options

# Output is partitioned by this column when present, so that readers can skip most files.
PARTITION_COLUMN = "stored_on_shelf"

# RFC 4180 CSV. Spark's defaults would escape with backslashes, trim values and drop quoted NUL characters.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Null is written as an empty field and an empty string as a pair of quotes. The CSV reader distinguishes
# them only if `nullValue` is not the empty string.
_READ_OPTIONS = {
    "parquet": {"recursiveFileLookup": "true"},
    "csv": {**CSV_DIALECT, "nullValue": "\uffff"},
}


def write_verified(
    frame: DataFrame, path: str, file_format: str = "parquet"
) -> Fingerprint:
    """Write `frame` to a new folder and verify that its values, nulls and types round-trip.

    The DataFrame is computed only once, as it is fingerprinted during the write. Verification costs one scan.
    """
    fingerprint = write_files(frame, path, file_format)
    verify_files(frame.sparkSession, path, frame.schema, fingerprint, file_format)
    return fingerprint


def write_files(
    frame: DataFrame, path: str, file_format: str = "parquet"
) -> Fingerprint:
    """Write `frame` to a new folder and return the fingerprint of the rows written by committed tasks."""
    observer = FingerprintObserver(frame)
    writer = observer.frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    if PARTITION_COLUMN in frame.columns:
        writer = writer.partitionBy(PARTITION_COLUMN)
    options_by_format = {
        "parquet": parquet_options(frame.sparkSession),
        "csv": CSV_DIALECT,
    }
    writer.save(path, file_format, "errorifexists", **options_by_format[file_format])
    return observer.result()


def verify_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    expected: Fingerprint,
    file_format: str = "parquet",
) -> None:
    """Raise `StoreError` unless the files at `path` match the expected schema and fingerprint."""
    verify_fingerprints(
        {path: read_with_schema_check(spark, path, schema, file_format)},
        {path: expected},
    )


def read_with_schema_check(
    spark: SparkSession, path: str, schema: StructType, file_format: str
) -> DataFrame:
    """Read the files at `path`, raising `StoreError` if their schema differs from `schema`."""
    df = (
        spark.read.parquet(path)
        if file_format == "parquet"
        else read_files(spark, [path], schema, file_format)
    )
    if df.schema.simpleString() != schema.simpleString():
        raise StoreError(
            f"{path} holds {df.schema.simpleString()}, not {schema.simpleString()}"
        )
    return df


def verify_fingerprints(
    tables: Mapping[str, DataFrame], expected_fingerprints: Mapping[str, Fingerprint]
) -> None:
    """Raise `StoreError` unless each stored table matches the fingerprint computed when it was written."""
    for name, actual in compute_fingerprints(tables).items():
        if actual != (expected := expected_fingerprints[name]):
            raise StoreError(
                f"{name} differs from what was written: {actual.rows} rows read, {expected.rows} written"
            )


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType, file_format: str
) -> DataFrame:
    """Read folders written by `write_files` into a single DataFrame."""
    return spark.read.load(
        list(paths), file_format, schema, **_READ_OPTIONS[file_format]
    )
