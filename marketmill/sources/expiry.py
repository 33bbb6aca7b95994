"""Clean up files left in a store by superseded versions and failed refreshes.

A process deletes only what it wrote itself. Expired paths from earlier runs or other writers are
reported instead, so that they can be passed to a tool that is authorized to delete them.
"""

import time
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise, takewhile

from marketmill.sources.files import is_generated_name
from marketmill.sources.store import DRAFTS, Store, pointer_name


@dataclass(frozen=True)
class ExpiryResult:
    """Full paths of the expired entries, split into those `removed` and those `left` in place."""

    removed: list[str]
    left: list[str]


def expire_versions(store: Store, grace_period: timedelta) -> ExpiryResult:
    """Expire versions superseded more than `grace_period` ago, and abandoned drafts of at least that age.

    The current version and drafts that could still be published never expire. Data is deleted before
    pointers, and pointers are deleted oldest first, so an interrupted run is safe to retry.
    """
    result = ExpiryResult([], [])
    for name in list_expired_entries(store, grace_period):
        (result.removed if store.folder.remove_own(name) else result.left).append(
            store.folder / name
        )
    return result


def list_expired_entries(store: Store, grace_period: timedelta) -> list[str]:
    """Return the store-relative paths that readers no longer need, in a safe deletion order."""
    folder = store.folder
    versions = store.version_numbers()
    if not versions:
        return []
    cutoff_ms = 1000 * (time.time() - grace_period.total_seconds())
    expired_pairs = takewhile(
        lambda pair: folder.modified_at(pointer_name(pair[1])) <= cutoff_ms,
        pairwise(versions),
    )
    expired_versions = [version for version, _ in expired_pairs]
    retained, superseded = (
        _referenced_part_folders(store, group)
        for group in (versions[len(expired_versions) :], expired_versions)
    )

    # A draft last modified before the latest version was published can no longer be published itself.
    draft_cutoff_ms = min(cutoff_ms, folder.modified_at(pointer_name(versions[-1])))
    in_use = {
        "/".join(name.split("/")[:depth]) for name in retained for depth in (2, 3)
    }
    orphan_candidates = []
    for draft in (
        f"{DRAFTS}/{name}" for name in folder.names(DRAFTS) if is_generated_name(name)
    ):
        if (
            not folder.is_under_way(draft)
            and folder.modified_at(draft) <= draft_cutoff_ms
        ):
            orphan_candidates += (
                [f"{draft}/{name}" for name in folder.names(draft)]
                if draft in in_use
                else [draft]
            )
    expired_parts = [
        name
        for name in sorted(superseded - retained)
        if ".." not in name.split("/") and folder.exists(name)
    ]
    return [
        *dict.fromkeys(
            expired_parts + [name for name in orphan_candidates if name not in in_use]
        ),
        *map(pointer_name, expired_versions),
    ]


def _referenced_part_folders(store: Store, versions: list[int]) -> set[str]:
    return {
        part.folder
        for version in versions
        for parts in store.version(version).tables.values()
        for part in parts
    }
