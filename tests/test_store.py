from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext

from marketmill.errors import SourceError, StoreError
from marketmill.operators.fingerprint import fingerprint
from marketmill.operators.frames import create_literal_df
from marketmill.sources.tables import read_validated_raw_tables
from marketmill.sources.verified import verify_files, write_verified
from tests import market
from tests.support import get_file_mtimes, rows

RECORD_SCHEMA = "id int, text string, amount decimal(18,2), share double, day date, at timestamp_ntz, flag boolean"
EDGE_CASE_TEXTS = ["", " a ", 'b,"\\"\r\n\n😀', "#", '"', '""', "\r", "a\0,\0"]
RECORDS = [
    (
        1,
        "00123",
        Decimal("0.10"),
        1 / 3,
        date(2023, 3, 12),
        datetime(2023, 3, 12, 2, 30),
        True,
    ),
    (2, None, None, None, None, None, None),
    *(
        (3 + n, text, None, 1e-9, None, None, False)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
]


@pytest.fixture
def table(spark):
    return create_literal_df(spark, RECORDS, RECORD_SCHEMA)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_round_trip_preserves_values_nulls_and_types(store, table, file_format):
    with store.replacing() as draft:
        draft.write({"t": table}, file_format)
    assert rows(store.published()["t"]) == RECORDS
    assert store.published()["t"].schema == table.schema


def test_verify_files_detects_value_and_schema_mismatches(spark, table, tmp_path):
    path = str(tmp_path / "t")
    written_fingerprint = write_verified(table, path)
    with pytest.raises(StoreError, match="differs"):
        verify_files(spark, path, table.schema, fingerprint(table.fillna("", "text")))
    with pytest.raises(StoreError, match="holds"):
        verify_files(
            spark,
            path,
            table.withColumn("id", table.id.cast("bigint")).schema,
            written_fingerprint,
        )


def test_retried_task_output_is_written_and_counted_once(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This loss of an executor is made up for the test")

    df = spark.range(0, 50_000, 1, 2)
    store.replace({"t": df.mapInArrow(fail_on_first_attempt, df.schema)})
    assert store.current().digests() == {"t": [fingerprint(df).digest]}


def test_failed_replacement_is_rolled_back(store, table):
    store.replace({"t": table})
    mtimes_before = get_file_mtimes(store.folder.path)
    with pytest.raises(ZeroDivisionError), store.replacing() as draft:
        draft.write({"t": table.limit(1), "other": table})
        assert list(store.published()) == ["t"]
        raise ZeroDivisionError
    assert get_file_mtimes(store.folder.path) == mtimes_before


def test_previous_version_remains_readable_after_replacement(store, table):
    store.replace({"t": table})
    previous_tables = store.published()
    store.replace({"t": table.limit(1)})
    assert (previous_tables["t"].count(), store.published()["t"].count()) == (
        len(RECORDS),
        1,
    )


def test_current_returns_latest_version_and_stale_publish_is_rejected(store):
    for version_number in range(1, 11):
        base_version = store.current()
        store.publish({}, base_version, {"n": version_number})
        assert (store.current().number, store.current().notes) == (
            version_number,
            {"n": version_number},
        )
    with pytest.raises(StoreError, match="another writer"):
        store.publish({}, base_version)


@pytest.mark.parametrize("folder", ["data/never-written", "../store/{}"])
def test_readers_reject_pointer_to_incomplete_or_external_directory(
    store, table, folder
):
    with pytest.raises(StoreError, match="Nothing is published"):
        store.published()
    store.replace({"t": table})
    (part,) = store.current().tables["t"]
    store.publish(
        {"t": [replace(part, folder=folder.format(part.folder))]}, store.current()
    )
    with pytest.raises(StoreError, match="incomplete"):
        store.published()


def test_source_errors_list_all_missing_tables_and_columns(spark, tmp_path):
    data_dir = market.write({"orders": market.sound()["orders"]}, tmp_path)
    with pytest.raises(SourceError, match="raw_customers, raw_items.*raw_translation"):
        read_validated_raw_tables(spark, data_dir)
    create_literal_df(
        spark, [("a", 1)], "seller_id string, seller_zip_code_prefix bigint"
    ).write.parquet(f"{data_dir}/raw_sellers.parquet")
    with pytest.raises(
        SourceError, match="seller_city is missing; sellers.seller_state is missing"
    ):
        read_validated_raw_tables(spark, data_dir, ["orders", "sellers"])
