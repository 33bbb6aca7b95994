"""Helpers for comparing results."""

import csv
import io
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples in a stable order."""
    return sort_rows(df.collect())


def sort_rows(records) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        return [
            (value is None, value if value is not None else 0)
            for value in record
            if not _is_inexact(value)
        ]

    normalized = [
        tuple(
            bytes(value) if isinstance(value, bytearray) else value for value in record
        )
        for record in records
    ]
    inexact_indices = {
        i
        for record in normalized
        for i, value in enumerate(record)
        if _is_inexact(value)
    }
    return sorted(
        normalized,
        key=lambda record: sort_key(
            [v for i, v in enumerate(record) if i not in inexact_indices]
        ),
    )


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect the rows into a dict keyed by one column, or by a tuple of several. The key must be unique."""
    records = df.collect()
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in records
    }
    assert len(rows_by_key) == len(records)
    return rows_by_key


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def executions(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with Spark's record of every SQL execution in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    sql_executions = []

    def count_executions() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsCount()

    initial_count = count_executions()
    yield sql_executions
    jvm_executions = status_store.executionsList(
        initial_count, count_executions() - initial_count
    )
    sql_executions += [jvm_executions.apply(i) for i in range(jvm_executions.size())]


def rows_scanned(spark: SparkSession, sql_executions: list, folder: str) -> int:
    """Return the number of rows the given SQL executions read from files under `folder`."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    total = 0
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for execution in sql_executions:
        metric_values = str(
            status_store.executionMetrics(execution.executionId()).mkString(
                ";", ";", ";"
            )
        )
        for node in as_list(status_store.planGraph(execution.executionId()).allNodes()):
            if node.name().startswith("Scan") and folder in node.desc():
                (metric,) = (
                    metric
                    for metric in as_list(node.metrics())
                    if metric.name() == "number of output rows"
                )
                value = metric_values.partition(f";{metric.accumulatorId()} -> ")[
                    2
                ].partition(";")[0]
                total += int(value.replace(",", "") or 0)
    return total


def bytes_shuffled(spark: SparkSession, sql_executions: list) -> int:
    """Return the total shuffle write bytes of the given SQL executions."""
    return sum(
        stage.shuffleWriteBytes() for stage in _get_stages(spark, sql_executions)
    )


def records_read(spark: SparkSession, sql_executions: list) -> int:
    """Return the total input records of the given SQL executions, counting rows for files and blocks for caches."""
    return sum(stage.inputRecords() for stage in _get_stages(spark, sql_executions))


def to_csv_bytes(records, line_end="\n", **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, **dialect).writerows(records)
    return buffer.getvalue().encode()


def get_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of every file under `folder`."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _get_stages(spark: SparkSession, sql_executions: list) -> list:
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        int(stage_id)
        for execution in sql_executions
        for stage_id in execution.stages().mkString(" ").split()
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def _is_inexact(value) -> bool:
    return isinstance(value, (float, list))


def _is_close(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
