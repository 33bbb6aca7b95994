"""All order event tables, maintained by a single stream and queryable with SQL."""

from collections import Counter

from pyspark.sql import DataFrame

from marketmill.session import cached, run_concurrently
from marketmill.sources.store import Store, Version
from marketmill.sources.tables import Tables
from marketmill.streaming.consumer import (
    EVENTS,
    QUARANTINE,
    event_counts,
    judged_messages,
    store_messages,
)
from marketmill.streaming.counts import (
    DAILY_COUNTS,
    TYPE_COUNTS,
    arrivals,
    count_new_arrivals,
)
from marketmill.streaming.runner import StreamJob
from marketmill.streaming.tables import BatchTransaction
from marketmill.streaming.timeline import TIMELINES, merge_new_events

EVENT_STORE_TABLES = (EVENTS, QUARANTINE, TYPE_COUNTS, DAILY_COUNTS, TIMELINES)


def read_event_tables(store: Store, version: Version) -> Tables:
    """Read the `EVENT_STORE_TABLES` as of `version`. Tables with no stored data are returned empty.

    If the store has no running counts, `event_counts` is a view over the stored events.
    """
    tables = {table.name: table.read(store, version) for table in EVENT_STORE_TABLES}
    if TYPE_COUNTS.name not in version.tables:
        tables[TYPE_COUNTS.name] = event_counts(tables[EVENTS.name])
    return tables


def _update_event_store(batch: DataFrame, changes: BatchTransaction) -> Counter:
    with cached(batch):
        new_events, outcomes = store_messages(batch, changes)
        derived_writes = {
            "timelines": lambda: merge_new_events(new_events, changes),
            "days": lambda: count_new_arrivals(
                arrivals(batch.filter("reason IS NULL")), changes
            ),
        }
        run_concurrently(batch.sparkSession, derived_writes)
    return outcomes


# Validates each message once and updates all tables atomically.
EVENT_STORE_JOB = StreamJob(judged_messages, _update_event_store)
