"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marketmill.errors import MarketmillError
from marketmill.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The (DataFrame, folder) pairs materialized within the innermost `materialize_with_cleanup` call.
_INTERMEDIATE_TABLES: ContextVar[list[tuple[DataFrame, str]]] = ContextVar("steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise MarketmillError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketmill-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory in shared scratch storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).create_temporary(prefix)


def materialize(frame: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Write `frame` to scratch storage and read it back, so it is computed once and all consumers see the same rows.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate size statistics.
    The `partition_by` columns also enable partition pruning. `options` are passed to the Parquet writer.
    """
    folder = create_scratch_dir(frame.sparkSession, "step")
    materialized_df = _write_and_reload(folder, frame, *partition_by, **options)
    _INTERMEDIATE_TABLES.get([]).append((materialized_df, folder))
    return materialized_df


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` for the duration of a `with` block, then delete its files."""
    folder = create_scratch_dir(frame.sparkSession, "step")
    try:
        yield _write_and_reload(folder, frame)
    finally:
        Folder(frame.sparkSession, folder).remove_own("")


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate tables that it materialized."""
    intermediates = []
    outer_intermediates = _INTERMEDIATE_TABLES.get([])
    token = _INTERMEDIATE_TABLES.set(intermediates)
    try:
        result_df = build()
        if not any(df is result_df for df, _ in intermediates):
            result_df = materialize(result_df)
    finally:
        _INTERMEDIATE_TABLES.reset(token)
    for df, folder in intermediates:
        if df is result_df:
            outer_intermediates.append((df, folder))
        else:
            Folder(df.sparkSession, folder).remove_own("")
    return result_df


def _write_and_reload(
    folder: str, frame: DataFrame, *partition_by: str, **options: str
) -> DataFrame:
    frame.write.options(**options).partitionBy(*partition_by).parquet(f"{folder}/rows")
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/rows")
