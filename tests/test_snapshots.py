import pytest

from marketmill.errors import DataError, RunConflict
from marketmill.plans.order_refresh import refresh_orders
from marketmill.plans.snapshot import STAGES, SnapshotRun
from marketmill.reports.export import ReportData
from marketmill.sources.store import Store
from tests import market
from tests.support import collect_by_key, get_file_mtimes


@pytest.fixture(scope="module")
def snapshots(spark, sound_dir, tmp_path_factory) -> Store:
    """Return a store with three runs: 'straight' then 'resumed' are published; 'overtaken' is built but unpublished."""
    store = Store(spark, tmp_path_factory.mktemp("snapshots"))
    SnapshotRun(store, sound_dir, "straight").run()
    SnapshotRun(store, sound_dir, "overtaken", with_warehouse=False).run(
        stop_after="reports"
    )

    paused_run = SnapshotRun(store, sound_dir, "resumed")
    paused_run.run(stop_after="clean")
    assert paused_run.finished_stages() == ["raw", "raw_gate", "clean"]
    assert store.current().notes["run_id"] == "straight"
    mtimes_before = get_file_mtimes(store.folder.path)
    SnapshotRun(store, sound_dir, "resumed").run()
    assert mtimes_before.items() <= get_file_mtimes(store.folder.path).items()
    assert [paused_run.store(stage).current().number for stage in STAGES] == [1] * len(
        STAGES
    )
    return store


def test_snapshot_contains_all_layers(snapshots):
    layers = [name.partition("/")[0] for name in snapshots.published()]
    table_counts = {
        "raw": 9,
        "raw_gate": 1,
        "clean": 9,
        "clean_gate": 1,
        "analytical": 4,
        "relational": 9,
        "warehouse": 7,
    }
    assert {layer: layers.count(layer) for layer in layers} == {
        **table_counts,
        "reports": 10,
    }
    assert ReportData.published_in(snapshots).orders.count() == 3


def test_resumed_run_matches_uninterrupted_run(snapshots, sound_dir):
    uninterrupted_run, resumed_run = (
        SnapshotRun(snapshots, sound_dir, run_id) for run_id in ("straight", "resumed")
    )
    for stage in STAGES:
        assert (
            resumed_run.store(stage).current().digests()
            == uninterrupted_run.store(stage).current().digests()
        )


@pytest.mark.parametrize("run_id", ["straight", "resumed"])
def test_rerunning_published_run_is_idempotent(snapshots, sound_dir, run_id):
    mtimes_before = get_file_mtimes(snapshots.folder.path)
    SnapshotRun(snapshots, sound_dir, run_id).run()
    assert get_file_mtimes(snapshots.folder.path) == mtimes_before


def test_older_run_cannot_replace_newer_snapshot(snapshots, sound_dir):
    with pytest.raises(RunConflict, match="older than run resumed"):
        SnapshotRun(snapshots, sound_dir, "overtaken", with_warehouse=False).run()


def test_run_id_cannot_be_reused_with_different_settings_or_sources(
    snapshots, sound_dir, tmp_path
):
    with pytest.raises(RunConflict, match="was started with"):
        SnapshotRun(snapshots, sound_dir, "resumed", with_warehouse=False).run()
    with pytest.raises(RunConflict, match="changed: reviews"):
        SnapshotRun(
            snapshots,
            market.write({**market.sound(), "reviews": []}, tmp_path),
            "resumed",
        ).run()


def test_failed_quality_gate_keeps_previous_snapshot_and_records_findings(
    snapshots, tmp_path
):
    failing_run = SnapshotRun(
        snapshots, market.write({**market.sound(), "sellers": []}, tmp_path), "faulty"
    )
    for _ in range(2):
        with pytest.raises(DataError, match="seller_id"):
            failing_run.run()
    assert failing_run.finished_stages() == ["raw"]
    assert (
        failing_run.store("raw_gate")
        .published()["findings"]
        .filter("severity = 'error'")
        .count()
        == 1
    )
    assert snapshots.current().notes["run_id"] == "resumed"


@pytest.mark.parametrize(
    ("unit", "fault", "stage"),
    [
        (
            market.item("slow", 2, "kite", "north", None, None, deadline="soon"),
            "unparsable_time",
            "clean",
        ),
        (
            market.item("slow", 0, "kite", "north", None, None),
            "order_item_id",
            "warehouse",
        ),
    ],
)
def test_rules_sharing_quality_gate_scan_fail_at_their_own_stage(
    store, tmp_path, unit, fault, stage
):
    run = SnapshotRun(
        store,
        market.write({**market.sound(), "items": [unit]}, tmp_path / "raw"),
        "faulty",
    )
    with pytest.raises(DataError, match=fault):
        run.run()
    assert run.finished_stages() == list(STAGES[: STAGES.index(stage)])


@pytest.mark.parametrize("run_id", ["", "..", "../elsewhere", "a/b", "_hidden", "a*"])
def test_run_id_must_be_safe_directory_name(store, sound_dir, run_id):
    with pytest.raises(ValueError):
        SnapshotRun(store, sound_dir, run_id)


def test_refresh_orders_publishes_only_valid_exports(spark, store):
    raw_tables = market.frames(spark, market.sound())
    refresh_orders(raw_tables["orders"], raw_tables, store)
    with pytest.raises(DataError, match="orphaned_items"):
        refresh_orders(
            raw_tables["orders"].filter("order_id != 'slow'"), raw_tables, store
        )
    assert (store.current().number, store.published()["orders"].count()) == (1, 3)
    assert (
        collect_by_key(store.child("findings").published()["findings"], "check_name")[
            "orphaned_items"
        ].finding_count
        == 1
    )
    refresh_orders(raw_tables["orders"].filter("order_id != 'bare'"), raw_tables, store)
    assert (store.current().number, store.published()["orders"].count()) == (2, 2)
