"""Consume the order topic into a durable event table and a quarantine table.

Writes to both tables are idempotent. Neither a retried batch nor a full replay from a new checkpoint
adds duplicate rows, so there is no need for a watermark, which would drop late events.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame

from marketmill.functions.sql import Sql, any_of, literal, named, with_named
from marketmill.functions.times import day_of
from marketmill.model import (
    BYTES,
    DATE,
    TIMESTAMP_LTZ,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    schema,
)
from marketmill.session import cached, run_concurrently
from marketmill.streaming.events import validate_messages
from marketmill.streaming.positions import POSITION_COLUMNS
from marketmill.streaming.runner import MAX_IN_FILTER_KEYS, StreamJob
from marketmill.streaming.tables import BatchTransaction, StreamTable, WriteResult

OUTCOMES = ("inserted", "duplicate", "rejected")

# Storage layout for event tables: partitioned by month, with files sorted by day and event ID.
EVENT_DATE_LAYOUT = {
    "shelf": "left(string(event_day), 7)",
    "sorted_by": ("event_day", "event_id"),
}

EVENTS = StreamTable(
    "order_events",
    schema(
        event_id=TEXT,
        schema_version=INT,
        event_type=TEXT,
        order_id=TEXT,
        customer_id=TEXT,
        occurred_at=TIMESTAMP_NTZ,
        event_day=DATE,
        payload=TEXT,
        received_at=TIMESTAMP_LTZ,
    ),
    key=("event_id",),
    **EVENT_DATE_LAYOUT,
)
QUARANTINE = StreamTable(
    "rejected_messages",
    schema(
        topic=TEXT,
        partition_id=INT,
        offset_id=LONG,
        payload=BYTES,
        reason=TEXT,
        received_at=TIMESTAMP_LTZ,
    ),
    key=POSITION_COLUMNS,
    sorted_by=POSITION_COLUMNS,
)


def event_counts(events: DataFrame) -> DataFrame:
    """Count events and distinct orders per event type in the event table."""
    return events.groupBy("event_type").agg(
        *named(event_count="count(*)", orders="count(DISTINCT order_id)")
    )


def count_events_by_day(events: DataFrame) -> list[tuple[int, str]]:
    """Return an (event count, ISO date) pair for each day, sorted by ascending count."""
    return sorted(
        (count, day.isoformat())
        for day, count in events.groupBy("event_day").count().collect()
    )


def insert_new_events(
    changes: BatchTransaction,
    table: StreamTable,
    events: DataFrame,
    day_counts: list | None = None,
) -> WriteResult:
    """Insert events missing from a table that uses `EVENT_DATE_LAYOUT`. Cache `events`, as it is read repeatedly.

    An event's ID determines its day, so only the days in the batch are scanned for duplicates. Days with
    just a few late events are also filtered by ID, which reads one page per ID instead of the whole day.
    Pass the result of `count_events_by_day` as `day_counts` to avoid recomputing it.
    """
    day_counts = count_events_by_day(events) if day_counts is None else day_counts
    num_sparse = bisect_right(
        list(accumulate(count for count, _ in day_counts)), MAX_IN_FILTER_KEYS
    )
    sparse_filter, dense_filter = (
        _is_in("event_day", (f"DATE '{day}'" for _, day in group))
        for group in (day_counts[:num_sparse], day_counts[num_sparse:])
    )
    id_rows = (
        events.filter(sparse_filter).select("event_id").collect()
        if table.name in changes.tables
        else []
    )
    scan_filter = f"{dense_filter} OR {sparse_filter} AND {_is_in('event_id', (literal(row.event_id) for row in id_rows))}"
    return changes.insert_absent(
        table,
        events,
        scan_filter,
        shelves={day[: len("YYYY-MM")] for _, day in day_counts},
    )


def judged_messages(messages: DataFrame) -> DataFrame:
    """Validate messages and select the event and quarantine table columns, plus `broker_time`."""
    validated = with_named(
        validate_messages(messages),
        event_day=day_of("occurred_at"),
        received_at="current_timestamp()",
    )
    return validated.select(
        *dict.fromkeys([*EVENTS.schema.names, *QUARANTINE.schema.names]), "broker_time"
    )


def store_messages(
    validated: DataFrame, changes: BatchTransaction
) -> tuple[DataFrame, Counter]:
    """Write a cached batch to the event and quarantine tables. Return the new events and counts per outcome."""
    events = with_named(validated.filter("reason IS NULL"), payload="string(payload)")
    day_counts = count_events_by_day(events)
    valid_count = sum(count for count, _ in day_counts)
    writes = {
        "events": lambda: insert_new_events(changes, EVENTS, events, day_counts),
        "rejected": lambda: _quarantine(
            changes, validated.filter("reason IS NOT NULL")
        ),
    }
    inserted, rejected_count = run_concurrently(validated.sparkSession, writes).values()
    return inserted.rows, Counter(
        inserted=inserted.count,
        duplicate=valid_count - inserted.count,
        rejected=rejected_count,
    )


def _is_in(column: str, values: Iterable[Sql]) -> Sql:
    in_list = ", ".join(values)
    return f"{column} IN ({in_list})" if in_list else "false"


def _store_events_and_rejects(batch: DataFrame, changes: BatchTransaction) -> Counter:
    with cached(batch):
        return store_messages(batch, changes)[1]


def _store_rejects(batch: DataFrame, changes: BatchTransaction) -> Counter:
    with cached(batch):
        return Counter(rejected=_quarantine(changes, batch))


def _quarantine(changes: BatchTransaction, rejects: DataFrame) -> int:
    """Quarantine messages, deduplicated by position. Return the rejected count, including redeliveries."""
    aggregates = named(n="count(*)", low="min(offset_id)", high="max(offset_id)")
    offset_ranges = rejects.groupBy("topic", "partition_id").agg(*aggregates).collect()
    scan_filter = any_of(
        f"topic = {literal(topic)} AND partition_id = {partition} AND offset_id BETWEEN {low} AND {high}"
        for topic, partition, _, low, high in offset_ranges
    )
    if offset_ranges:
        changes.insert_absent(QUARANTINE, rejects, scan_filter)
    return sum(offset_range.n for offset_range in offset_ranges)


CONSUMER_JOB = StreamJob(judged_messages, _store_events_and_rejects)

# Writes only the quarantine table, to monitor a topic's health without storing its events.
QUARANTINE_JOB = StreamJob(
    lambda messages: judged_messages(messages).filter("reason IS NOT NULL"),
    _store_rejects,
)
