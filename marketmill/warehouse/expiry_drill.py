"""A drill that verifies, on real storage, that expiry removes old versions without affecting readers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import timedelta

from marketmill.session import run_concurrently
from marketmill.sources.expiry import expire_versions
from marketmill.sources.store import DRAFTS, Draft, Store

REPORT_SCHEMA = "table_name string, rows_in_grace bigint, current_rows bigint, stored_rows bigint, versions_kept int"
GRACE_PERIOD = timedelta(days=1)


class FailingStore(Store):
    """A store that injects a failure after a draft is fully written but before it is published."""

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        with super().draft() as draft:
            yield draft
            raise InterruptedError("This failure is part of the expiry drill")


def expiry_drill(refresh: Callable[[Store], object], store: Store) -> list[tuple]:
    """Refresh a new store twice, fail a third refresh, then expire versions with and without a grace period.

    Returns one REPORT_SCHEMA row per table: the first version's row count after the first expiry, then the
    current row count and the number of rows and versions left in storage after the second.
    """
    refresh(store)
    initial_tables = dict(store.published())
    refresh(store)
    with suppress(InterruptedError):
        refresh(FailingStore(store.spark, store.folder.path))

    expire_versions(store, GRACE_PERIOD)
    grace_counts = run_concurrently(
        store.spark, {name: df.count for name, df in initial_tables.items()}
    )
    expire_versions(store, timedelta(0))
    current_counts = run_concurrently(
        store.spark, {name: df.count for name, df in store.published().items()}
    )

    def get_storage_counts(table: str) -> tuple[int, int]:
        version_dirs = [
            f"{DRAFTS}/{draft}/{table}" for draft in store.folder.names(DRAFTS)
        ]
        paths = [
            store.folder / version_dir
            for version_dir in version_dirs
            if store.folder.exists(version_dir)
        ]
        return store.spark.read.schema(initial_tables[table].schema).parquet(
            *paths
        ).count(), len(paths)

    return [
        (table, grace_counts[table], current_counts[table], *get_storage_counts(table))
        for table in current_counts
    ]
