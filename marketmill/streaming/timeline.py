"""One current lifecycle row per order: the batch orders snapshot with accepted events merged in.

Each micro-batch appends one partial row per affected order and never reads the timelines table. The merge
is associative, so the partial rows are aggregated when the table is read or compacted.
"""

from pyspark.sql import DataFrame

from marketmill.functions.sql import named, with_named
from marketmill.functions.times import day_of
from marketmill.model import DATE, BOOLEAN, LONG, TEXT, TIMESTAMP_NTZ, schema
from marketmill.session import cached
from marketmill.sources.store import Store
from marketmill.streaming.consumer import EVENT_DATE_LAYOUT, insert_new_events
from marketmill.streaming.events import EVENT_TYPES, accepted
from marketmill.streaming.runner import StreamJob
from marketmill.streaming.tables import BatchTransaction, StreamTable, changing

# Maps each timeline column to the event type that sets it.
LIFECYCLE_STEPS = dict(
    zip(
        ("created_at", "approved_at", "shipped_at", "delivered_at", "reviewed_at"),
        EVENT_TYPES,
        strict=True,
    )
)

# An event always overrides the snapshot, even with an earlier timestamp; among events, the latest wins.
# Each row therefore tracks which of its timestamps came from an event.
_FROM_EVENT_COLUMNS = {step: f"_{step}_from_event" for step in LIFECYCLE_STEPS}

TIMELINES = StreamTable(
    "order_timelines",
    schema(
        order_id=TEXT,
        in_snapshot=BOOLEAN,
        **dict.fromkeys(LIFECYCLE_STEPS, TIMESTAMP_NTZ),
        event_count=LONG,
        **dict.fromkeys(_FROM_EVENT_COLUMNS.values(), BOOLEAN),
    ),
    key=("order_id",),
    fold={
        "in_snapshot": "bool_or(in_snapshot)",
        **{
            step: f"max(struct({flag}, {step})).{step}"
            for step, flag in _FROM_EVENT_COLUMNS.items()
        },
        "event_count": "sum(event_count)",
        **{flag: f"bool_or({flag})" for flag in _FROM_EVENT_COLUMNS.values()},
    },
)
MERGED_EVENTS = StreamTable(
    "merged_events",
    schema(
        event_id=TEXT,
        event_day=DATE,
        order_id=TEXT,
        event_type=TEXT,
        occurred_at=TIMESTAMP_NTZ,
    ),
    key=("event_id",),
    **EVENT_DATE_LAYOUT,
)


def bootstrap_from_snapshot(orders: DataFrame, store: Store) -> None:
    """Seed a new store with the cleaned orders. Does nothing if the store is already initialized."""
    if store.current().number:
        return
    source_columns = {
        step: EVENT_TYPES[event_type] for step, event_type in LIFECYCLE_STEPS.items()
    }
    snapshot_df = with_named(
        orders,
        in_snapshot="true",
        **{
            step: column if column in orders.columns else "CAST(NULL AS timestamp_ntz)"
            for step, column in source_columns.items()
        },
        event_count="0L",
        **dict.fromkeys(_FROM_EVENT_COLUMNS.values(), "false"),
    )
    with changing(store) as changes:
        changes.append(TIMELINES, snapshot_df)


def merge_new_events(events: DataFrame, changes: BatchTransaction) -> int:
    """Merge previously unseen events into the timelines and return the number of affected orders."""
    latest = {
        step: f"max(IF(event_type = '{event_type}', occurred_at, NULL))"
        for step, event_type in LIFECYCLE_STEPS.items()
    }
    flags = {
        flag: f"{latest[step]} IS NOT NULL"
        for step, flag in _FROM_EVENT_COLUMNS.items()
    }
    updates_df = events.groupBy("order_id").agg(
        *named(in_snapshot="false", **latest, event_count="count(*)", **flags)
    )
    return changes.append(TIMELINES, updates_df).count


def _select_valid_events(messages: DataFrame) -> DataFrame:
    return with_named(accepted(messages), event_day=day_of("occurred_at")).select(
        *MERGED_EVENTS.schema.names
    )


def _merge_events(batch: DataFrame, changes: BatchTransaction) -> dict[str, int]:
    with cached(batch):
        return {
            "upserted": merge_new_events(
                insert_new_events(changes, MERGED_EVENTS, batch).rows, changes
            )
        }


TIMELINES_JOB = StreamJob(_select_valid_events, _merge_events)
