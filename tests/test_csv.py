"""Test both CSV readers against the standard library's parser. The malformed files are synthetic."""

import csv
import io
import random
import re
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketmill.errors import RunConflict, SourceError
from marketmill.model import DELIVERED_FILES, INT, MONEY, RAW_SCHEMAS, TEXT, schema
from marketmill.session import session_settings
from marketmill.sources import exports
from marketmill.sources.csv_tables import read_csv
from marketmill.sources.deliveries import (
    lenient_value,
    read_records,
    split_into_records,
)
from marketmill.sources.exports import Source, ingest
from marketmill.sources.queries import (
    DELIVERED_REVIEWS_SCHEMA,
    csv_delivery_check,
    csv_reviews_read,
)
from marketmill.sources.tables import table_path
from tests import market
from tests.support import to_csv_bytes, collect_by_key, get_file_mtimes, sort_rows, rows

THREE_STRING_SCHEMA = schema(a=TEXT, b=TEXT, c=TEXT)


def make_edge_case_records(count: int) -> list[tuple]:
    rng = random.Random(3)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        '"',
        "\\",
        "\n",
        "\r\n",
        "é😀",
        "#",
        "\t",
        "NaN",
        "\rx",
        "\0",
        "\u2028",
    ]
    return [
        tuple("".join(rng.choices(tokens, k=rng.randrange(5))) or None for _ in "abc")
        for _ in range(count)
    ]


def delivered(spark, *contents: bytes):
    files = [
        (delivery_id, "reviews.csv", content, datetime.min)
        for delivery_id, content in enumerate(contents)
    ]
    return split_into_records(
        market.frames(spark, {DELIVERED_FILES: files})[DELIVERED_FILES]
    )


@pytest.fixture
def csv_dir(tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for name, records in market.sound().items():
        (export_dir / f"{name}.csv").write_bytes(
            to_csv_bytes([RAW_SCHEMAS[name].names, *records])
        )
    return export_dir


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_edge_case_strings_round_trip_through_both_readers(
    spark, tmp_path, line_end, quoting
):
    records = [
        *make_edge_case_records(400),
        ("x" * 100_000, '""' * 50_000, "\n" * 5000),
    ]
    reordered = [("c", "b", "a"), (), *(record[::-1] for record in records), ()]
    content = "\ufeff".encode() + to_csv_bytes(reordered, line_end, quoting=quoting)
    (tmp_path / "odd.csv").write_bytes(content)
    table = read_csv(spark, str(tmp_path / "odd.csv"), THREE_STRING_SCHEMA)
    assert rows(table.rows) == sort_rows(records)
    assert table.faults() == []
    expected = [
        (0, record_number, *record, False)
        for record_number, record in enumerate(records, 1)
    ]
    assert (
        rows(
            read_records(delivered(spark, content), THREE_STRING_SCHEMA, lenient_value)
        )
        == expected
    )


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (b"", "has no header"),
        (b"\r\n\n", "has no header"),
        (b"a,b,c\n1,2,\xe9\n", "is not valid UTF-8"),
        (b'a,b,c\n1,2,"cut\noff', "ends inside a quoted field"),
        (b'a,b,c\n5" disk,2,3\n1,2,"cut ""', "ends inside a quoted field"),
        (b"a,b,c\n1,2,3,\n", "more fields than the header"),
        (b'a,b,c\n5" disk,"x\ny"\n1', None),
        (b"a,b,c", None),
    ],
)
def test_both_readers_report_same_errors(spark, tmp_path, content, fault):
    (tmp_path / "t.csv").write_bytes(content)
    try:
        table = read_csv(spark, str(tmp_path / "t.csv"), THREE_STRING_SCHEMA)
        table.rows.collect()
        read_error = "".join(table.faults())
    except SourceError as error:
        read_error = str(error)
    for error_message in (read_error, delivered(spark, content).first().fault):
        assert fault in error_message if fault else not error_message


def test_read_csv_reports_type_mismatch(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b"n,unused\n1,x\nfive,x\n")
    table = read_csv(spark, str(tmp_path / "t.csv"), schema(n=INT))
    assert rows(table.rows) == [(1,), (None,)]
    assert table.faults() == ["1 records hold a value that does not fit its column"]


def test_money_is_never_rounded(spark, tmp_path):
    exact = [
        "1.5",
        "1.500",
        "+.5",
        "-7.",
        "125e-2",
        "1200E-4",
        "0e-999999999999",
        "9999999999999999.99",
    ]
    lossy = [
        "1.005",
        "0.004",
        "125e-3",
        "1e16",
        "1e999999999999",
        "1." + "0" * 50 + "1",
        ".",
        "1e",
        "١",
    ]
    (tmp_path / "t.csv").write_bytes(
        to_csv_bytes([("n", "amount"), *enumerate(exact + lossy)])
    )
    table = read_csv(spark, str(tmp_path / "t.csv"), schema(n=INT, amount=MONEY))
    assert [amount for _, amount in rows(table.rows)] == [
        *map(Decimal, exact),
        *[None] * len(lossy),
    ]
    assert table.faults() == [
        f"{len(lossy)} records hold a value that does not fit its column"
    ]


def test_ingestion_is_lossless_idempotent_and_rejects_changed_sources(csv_dir, store):
    source_mtimes = get_file_mtimes(csv_dir)
    snapshot = ingest(Source(str(csv_dir), "csv"), store)
    for name, records in market.sound().items():
        assert rows(snapshot[name]) == sort_rows(
            [None if v is market.NAN else v for v in record] for record in records
        )
    store_mtimes = get_file_mtimes(store.folder.path)
    ingest(Source(str(csv_dir), "csv"), store)
    assert (get_file_mtimes(csv_dir), get_file_mtimes(store.folder.path)) == (
        source_mtimes,
        store_mtimes,
    )

    with open(csv_dir / "translation.csv", "a") as translation_file:
        translation_file.write("luzes,lights\n")
    with pytest.raises(RunConflict, match="changed: translation"):
        ingest(Source(str(csv_dir), "csv"), store)


def test_all_export_errors_are_reported_together(csv_dir, store):
    with pytest.raises(SourceError, match="no folder"):
        ingest(Source(str(csv_dir / "absent"), "csv"), store)
    (csv_dir / "orders.csv").rename(csv_dir / "orders.txt")
    (csv_dir / "items.csv").write_bytes(b"order_id\n1\n")
    (csv_dir / "leftover.csv").write_bytes(b"")
    (csv_dir / "translation.csv").write_bytes(
        to_csv_bytes([RAW_SCHEMAS["translation"].names, "abc"])
    )
    error_pattern = "items.csv lacks.*leftover.csv has no header; orders.csv is missing; translation.csv: 1 records"
    with pytest.raises(SourceError, match=error_pattern):
        ingest(Source(str(csv_dir), "csv"), store)
    assert not get_file_mtimes(store.folder.path)


def test_rejects_sources_modified_during_ingestion(tmp_path, store, monkeypatch):
    raw_dir = market.write(market.sound(), tmp_path / "raw")
    monkeypatch.setattr(
        exports.ParquetExport,
        "require_sound",
        lambda _: market.write({"items": []}, tmp_path / "raw"),
    )
    with pytest.raises(RunConflict, match="while they were being read"):
        ingest(Source(raw_dir), store)
    assert not get_file_mtimes(store.folder.path)


def test_all_delivery_errors_are_stored_together(spark, tmp_path, store):
    csv_delivery_check(
        spark, market.write(market.awkward(), tmp_path), store.folder.path
    )
    invalid_deliveries = collect_by_key(
        store.published()["faulty_deliveries"], "delivery_id"
    )
    assert {
        delivery_id: (len(row.faults), row.other_unreadable_files)
        for delivery_id, row in invalid_deliveries.items()
    } == {
        2: (0, 1),
        3: (8, 0),
        4: (9, 0),
    }
    assert {"orders.csv ends inside a quoted field", "payments.csv is missing"} < set(
        invalid_deliveries[3].faults
    )


def test_delivered_reviews_match_stdlib_parser(spark, sample_data, store):
    def parse_value(name: str, text: str | None):
        if (
            text is None
            or name in DELIVERED_REVIEWS_SCHEMA.names[:2]
            or "comment" in name
        ):
            return text
        if name == "review_score":
            return int(text) if re.fullmatch("[0-9]{1,9}", text) else None
        try:
            return (
                datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
                if len(text) == 19
                else None
            )
        except ValueError:
            return None

    data_dir = str(sample_data / "sf0.1")
    expected = []
    unreadable_ids = set()
    files = pq.read_table(
        table_path(data_dir, DELIVERED_FILES),
        filters=[("file_name", "=", "reviews.csv")],
    )
    for file in files.to_pylist():
        try:
            text = io.StringIO(file["content"].decode("utf-8-sig"), newline="")
            header, *records = filter(None, csv.reader(text, strict=True))
            records = [
                dict(zip(header[: len(record)], record, strict=True))
                for record in records
            ]
        except (ValueError, csv.Error):
            unreadable_ids.add(file["delivery_id"])
            continue
        for record_number, record in enumerate(records, 1):
            raw_fields = {
                name: record.get(name) or None
                for name in DELIVERED_REVIEWS_SCHEMA.names
            }
            values = [parse_value(name, text) for name, text in raw_fields.items()]
            has_parse_error = values.count(None) > list(raw_fields.values()).count(None)
            expected.append(
                (file["delivery_id"], record_number, *values, has_parse_error)
            )

    assert rows(csv_reviews_read(spark, data_dir, store.folder.path)) == sort_rows(
        expected
    )
    assert (
        {row.delivery_id for row in store.published()["unreadable_files"].collect()}
        == unreadable_ids
        != set()
    )


def test_large_file_is_split_into_partitions_even_with_multiline_fields(
    spark, tmp_path
):
    def write_and_read(name: str, content: bytes):
        (tmp_path / name).write_bytes(content)
        return read_csv(spark, str(tmp_path / name), THREE_STRING_SCHEMA).rows

    single_line_csv = to_csv_bytes(
        ["abc", *((i, 'a,"b"', "x\ry") for i in range(2000))]
    )
    multiline_csv = single_line_csv + to_csv_bytes([(1, 2, 'a,""\n' * 3000)])
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        grouped = (
            write_and_read("flat.csv", single_line_csv)
            .selectExpr("c", "spark_partition_id() AS task")
            .groupBy("c")
        )
        ((text, count, max_partition_id),) = grouped.agg(
            F.count("*"), F.max("task")
        ).collect()
        assert (text, count) == ("x\ry", 2000) and max_partition_id > 5
        parsed_df = write_and_read(
            "spanning.csv", multiline_csv + to_csv_bytes(make_edge_case_records(3000))
        )
        expected = [
            *((str(n), 'a,"b"', "x\ry") for n in range(2000)),
            ("1", "2", 'a,""\n' * 3000),
            *make_edge_case_records(3000),
        ]
        assert rows(parsed_df) == sort_rows(expected)
        assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 3
        with pytest.raises(SourceError, match="ends inside"):
            write_and_read("cut.csv", multiline_csv[:-2])
