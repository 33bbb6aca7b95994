"""End-to-end tests for jobs with CSV input. The invalid files are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from marketmill.cleaning.tables import cleaned_tables
from marketmill.cli import main
from marketmill.model import DELIVERED_FILES, RAW_SCHEMAS, TABLES
from marketmill.plans.delivery_load import summarize_deliveries, load_deliveries
from marketmill.plans.steps import STEPS, run_steps
from marketmill.sources.exports import Source
from tests import market
from tests.support import (
    to_csv_bytes,
    collect_by_key,
    executions,
    get_file_mtimes,
    rows,
    rows_scanned,
)

FILE_NAMES = {name: f"shop {name.upper()}.txt" for name in TABLES}


def make_csv_contents(**replacements: tuple[bytes, bytes]) -> dict[str, bytes]:
    """Serialize the valid export as CSV, applying each table's (old, new) byte replacement to the first match."""
    files = {
        name: to_csv_bytes([RAW_SCHEMAS[name].names, *records])
        for name, records in market.sound().items()
    }
    assert all(old in files[name] for name, (old, _) in replacements.items())
    files |= {
        name: files[name].replace(old, new, 1)
        for name, (old, new) in replacements.items()
    }
    return {name: content.replace(b",nan,", b",,") for name, content in files.items()}


def export(export_dir, **replacements) -> Source:
    export_dir.mkdir()
    for name, content in make_csv_contents(**replacements).items():
        (export_dir / FILE_NAMES[name]).write_bytes(content)
    return Source(str(export_dir), "csv", FILE_NAMES)


def test_each_delivery_is_loaded_atomically_or_rejected_on_first_error(
    spark, store, clean
):
    orphan_key = (b"north", b"nomad")
    invalid_date = (b"2023-01-21", b"2023-02-30")
    long_zip = (b"99999", b"123456")
    deliveries = [
        ("loaded", make_csv_contents()),
        (
            "loaded",
            make_csv_contents(
                items=(b"15.00", b"+1.7e1"),
                reviews=(b",5,", b",4.0,"),
                payments=(b"slow,2", b"slow,1"),
            ),
        ),
        ("files", {**make_csv_contents(items=orphan_key), "extra": b"\xff"}),
        ("files", {"orders": make_csv_contents()["orders"]}),
        ("schema", make_csv_contents(items=(b"15.00", b"15.005"), sellers=orphan_key)),
        ("schema", make_csv_contents(sellers=(b"seller_city", b"city"))),
        ("schema", make_csv_contents(products=(b"300.0", b"NaN"))),
        ("raw_gate", make_csv_contents(sellers=orphan_key, reviews=invalid_date)),
        ("time", make_csv_contents(reviews=invalid_date, sellers=long_zip)),
        ("clean_gate", make_csv_contents(sellers=long_zip)),
    ]
    records = [
        (delivery_id, f"{name}.csv", content, datetime.min)
        for delivery_id, (_, delivery) in enumerate(deliveries)
        for name, content in delivery.items()
    ]
    files_df = market.frames(spark, {DELIVERED_FILES: records})[DELIVERED_FILES]
    load_deliveries(files_df.filter("delivery_id < 9"), store)
    snapshot = load_deliveries(files_df, store)

    loaded = [
        (n, "loaded", 3, 4, 2, 2, revenue, Decimal("107.50"))
        for n, revenue in enumerate([98, 100])
    ]
    rejected = [
        (n, outcome, 0, 0, 0, 0, None, None)
        for n, (outcome, _) in enumerate(deliveries)
    ][2:]
    assert rows(summarize_deliveries(snapshot)) == loaded + rejected
    assert rows(snapshot["refusals"].select("delivery_id", "outcome").distinct()) == [
        row[:2] for row in rejected
    ]
    for name in TABLES:
        assert rows(
            snapshot[name].filter("delivery_id != 1").drop("delivery_id")
        ) == rows(clean[name])
    mtimes_before = get_file_mtimes(store.folder.path)
    load_deliveries(files_df, store)
    assert get_file_mtimes(store.folder.path) == mtimes_before


def test_run_steps_builds_reports_from_custom_file_names(tmp_path, store):
    summary = collect_by_key(
        run_steps(export(tmp_path / "csv"), store), "step", "table_name"
    )
    steps = [step for step, _ in summary]
    assert [steps.count(step) for step in STEPS] == [1, 9, 1, 3, 10]
    assert tuple(summary["clean", "raw_reviews"])[2:] == (2, None)
    assert [
        row.item_revenue for row in summary.values() if row.item_revenue is not None
    ] == [98] * 9


def test_run_steps_scans_files_once_and_rescans_on_next_run(spark, tmp_path, store):
    source = export(tmp_path / "csv", items=(b"15.00", b""))
    geo_path = tmp_path / "csv" / FILE_NAMES["geolocation"]
    geo_path.write_bytes(
        geo_path.read_bytes() + geo_path.read_bytes().partition(b"\n")[2] + b"\n,,,,\n"
    )
    with executions(spark) as open_executions:
        raw_tables = source.open(spark)
    with executions(spark) as run_executions:
        run_steps(source, store)
    assert (
        rows_scanned(spark, run_executions, source.path)
        == rows_scanned(spark, open_executions, source.path)
        > 0
    )
    for name, expected_df in cleaned_tables(raw_tables).items():
        assert rows(store.child("clean").published()[name]) == rows(expected_df)

    (tmp_path / "csv" / FILE_NAMES["sellers"]).write_bytes(
        to_csv_bytes([RAW_SCHEMAS["sellers"].names])
    )
    assert [row.step for row in run_steps(source, store).collect()] == ["raw_gate"]


@pytest.mark.parametrize(
    ("fault", "steps"),
    [
        ((b"15.00", b"15.005"), []),
        ((b"north", b"nomad"), ["raw_gate"]),
        ((b"2023-01-20", b"soon"), ["raw_gate"]),
    ],
)
def test_failed_step_aborts_run(tmp_path, store, fault, steps):
    assert [
        row.step
        for row in run_steps(export(tmp_path / "csv", items=fault), store).collect()
    ] == steps


def test_each_step_runs_as_cli_command(spark, tmp_path, caplog):
    def run_cli(*args) -> int:
        return main(list(map(str, args)), spark)

    source_dir = export(tmp_path / "csv").path
    clean_dir = tmp_path / "clean"
    features_dir = tmp_path / "features"
    options = [
        "--format",
        "csv",
        *(arg for pair in FILE_NAMES.items() for arg in ("--file", *pair)),
    ]
    assert (
        run_cli("gate", source_dir, tmp_path / "gate", *options[:-3]) == 1
        and "translation.csv is missing" in caplog.text
    )
    assert (
        run_cli("clean", source_dir, clean_dir, *options)
        == run_cli("clean-gate", clean_dir, tmp_path / "clean-gate")
        == 0
    )
    assert (
        run_cli("reports", clean_dir, tmp_path / "out", "--features", features_dir) == 1
        and str(features_dir) in caplog.text
    )
    assert (
        run_cli("features", clean_dir, features_dir)
        == run_cli("query", "monthly_sales", source_dir, *options)
        == 0
    )
    assert (
        run_cli("reports", clean_dir, tmp_path / "out", "--features", features_dir) == 0
    )
