"""DataFrame helpers for reading tables, preserving pass-through columns and size-based broadcast joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmill.sources.files import Folder

BROADCAST_BYTES = 32 << 20
ROW_GROUP_BYTES = 128 << 20


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. A single file that may have only one row group is repartitioned across all cores."""
    table = Folder(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(table.path)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if table.is_file() and table.size() <= ROW_GROUP_BYTES
        else df
    )


def text_of(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and malformed UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def pack_columns(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with the working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_columns(rows: DataFrame, *added_columns: str) -> DataFrame:
    """Unpack the `row` struct and append `added_columns`, replacing input columns of the same name."""
    input_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in added_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *added_columns
    )


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within BROADCAST_BYTES. Otherwise the join shuffles."""
    return F.broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
