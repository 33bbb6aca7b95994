import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from marketmill.sources.expiry import expire_versions, list_expired_entries
from marketmill.sources.store import Store
from marketmill.warehouse.queries import expire_superseded_versions
from tests.support import collect_by_key, get_file_mtimes, rows

NO_GRACE_PERIOD = timedelta(0)


@pytest.fixture
def replaced(spark, store) -> Store:
    for row_count in (1, 2, 3):
        store.replace({"t": spark.range(row_count)})
    return store


def test_old_versions_expire_only_after_grace_period(spark, replaced):
    store_dir = Path(replaced.folder.path)
    (store_dir / "data" / "someone-elses").mkdir()
    assert expire_versions(replaced, timedelta(hours=1)).removed == []
    assert replaced.read(replaced.version(1).tables)["t"].count() == 1

    assert (
        expire_versions(replaced, NO_GRACE_PERIOD).left == []
        and len(list((store_dir / "data").iterdir())) == 2
    )
    reopened_store = Store(spark, store_dir)
    mtimes_before = get_file_mtimes(store_dir)
    assert (
        reopened_store.version_numbers(),
        reopened_store.published()["t"].count(),
    ) == ([3], 3)
    assert (
        expire_versions(replaced, NO_GRACE_PERIOD).removed == []
        and get_file_mtimes(store_dir) == mtimes_before
    )
    reopened_store.replace({"t": spark.range(4)})
    assert (replaced.current().number, replaced.published()["t"].count()) == (4, 4)


def test_expiry_preserves_open_drafts_and_referenced_parts(spark, store):
    store.replace({"kept": spark.range(1), "dropped": spark.range(2)})
    with store.draft() as draft:
        pending_df = draft.write_one("t", spark.range(3))
        store.publish({"kept": store.current().tables["kept"]}, store.current())
        assert [
            Path(path).name for path in expire_versions(store, NO_GRACE_PERIOD).removed
        ] == ["dropped", "000000000001.json"]
        assert (pending_df.count(), rows(store.published()["kept"])) == (3, [(0,)])


def test_interrupted_expiry_can_be_retried(spark, replaced):
    entries = list_expired_entries(replaced, NO_GRACE_PERIOD)
    for name in entries[:-1]:
        replaced.folder.remove_own(name)
        assert Store(spark, replaced.folder.path).current().number == 3
    assert expire_versions(replaced, NO_GRACE_PERIOD).removed == [
        replaced.folder / entries[-1]
    ]


def test_files_from_another_process_are_reported_but_not_deleted(
    spark, replaced, tmp_path
):
    external_store = Store(
        spark, shutil.copytree(replaced.folder.path, tmp_path / "copy")
    )
    mtimes_before = get_file_mtimes(external_store.folder.path)
    result = expire_versions(external_store, NO_GRACE_PERIOD)
    assert (
        result.removed,
        len(result.left),
        get_file_mtimes(external_store.folder.path),
    ) == ([], 6, mtimes_before)


def test_expire_superseded_versions_leaves_one_version_per_table(spark, sound_dir):
    actual = collect_by_key(
        expire_superseded_versions(spark, sound_dir), "layer", "table_name"
    )
    assert len(actual) == 16 and tuple(actual["warehouse", "fact_order_items"])[2:] == (
        4,
        4,
        4,
        1,
    )
    assert all(
        tuple(row)[2:] == (*[row.current_rows] * 3, 1) for row in actual.values()
    )
