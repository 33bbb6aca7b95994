import pytest

from marketmill.cli import main
from marketmill.sources.store import Store
from tests import market


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command, asserts that it exits with `status` and returns its stdout."""

    def run(*args, status: int = 0) -> str:
        assert main(list(map(str, args)), spark) == status
        return capsys.readouterr().out

    return run


def test_queries_are_listed_run_and_saved(spark, command, sound_dir, tmp_path):
    assert "dim_date: The calendar dimension" in command("queries")
    assert "20230402" in command("query", "dim_date", sound_dir, "--save", tmp_path)
    assert Store(spark, tmp_path).published()["result"].count() == 83


def test_run_stops_after_requested_stage(command, sound_dir, tmp_path):
    stdout = command(
        "run", sound_dir, tmp_path, "--run-id", "nightly", "--stop-after", "raw"
    )
    assert stdout == "Run nightly has finished the stages raw\n"


def test_failed_quality_gate_exits_nonzero(command, tmp_path):
    invalid_dir = market.write(market.awkward(), tmp_path / "raw")
    assert "referential_integrity" in command(
        "gate", invalid_dir, tmp_path / "gate", status=1
    )
    for gate in ("raw_quality_gate", "clean_quality_gate"):
        assert "referential_integrity" in command("query", gate, invalid_dir, status=1)


def test_loaded_tables_and_views_are_queryable_with_sql(command, clean_store, tmp_path):
    command("load", clean_store.folder.path, tmp_path)
    command("load", clean_store.folder.path, tmp_path, status=1)
    assert "|98.00" in command(
        "sql", tmp_path, "SELECT max(running_item_revenue) FROM monthly_sales"
    )


def test_reports_require_published_snapshot(command, tmp_path):
    command(
        "reports",
        tmp_path / "snapshots",
        tmp_path / "reports",
        "--status",
        "delivered",
        status=1,
    )


def test_produced_events_can_be_consumed(command, clean_store, tmp_path):
    assert "5 messages" in command(
        "produce", clean_store.folder.path, tmp_path / "topic", "--limit", 1
    )
    assert "11 messages" in command(
        "produce", clean_store.folder.path, tmp_path / "topic"
    )
    assert "{'inserted': 1}" in command(
        "consume", tmp_path / "topic", tmp_path / "events", "--max-messages", 1
    )
    assert "'inserted': 10, 'duplicate': 5" in command(
        "consume", tmp_path / "topic", tmp_path / "events"
    )
    assert "|11 " in command(
        "sql", tmp_path / "events", "SELECT sum(event_count) FROM event_counts"
    )
    assert command("expired", tmp_path / "events", "--grace-hours", 0).endswith(
        "pointers/000000000001.json\n"
    )
