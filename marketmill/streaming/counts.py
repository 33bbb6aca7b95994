"""Running counts of accepted events.

Each metric counts distinct facts, such as "this event exists" or "this order was shipped". Each batch
identifies new facts and increments the affected counts. There is no watermark, so events are counted and
duplicates are detected however late they arrive.

Facts tied to a day are deduplicated against a table, from which a batch reads only the days it contains.
Distinct orders are not tied to a day, so they are tracked in the stream's keyed state.
"""

from pyspark.sql import DataFrame

from marketmill.functions.sql import explode_records, named, with_named
from marketmill.functions.times import day_of
from marketmill.model import DATE, BOOLEAN, LONG, TEXT, schema
from marketmill.operators.frames import create_literal_df
from marketmill.session import cached
from marketmill.streaming.consumer import EVENT_DATE_LAYOUT, insert_new_events
from marketmill.streaming.events import accepted
from marketmill.streaming.runner import StreamJob, deduplicate_stream
from marketmill.streaming.tables import BatchTransaction, StreamTable

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"

TYPE_COUNTS = StreamTable(
    "event_counts",
    schema(event_type=TEXT, event_count=LONG, orders=LONG),
    key=("event_type",),
    fold={"event_count": "sum(event_count)", "orders": "sum(orders)"},
)
DAILY_COUNTS = StreamTable(
    "daily_event_counts",
    schema(event_day=DATE, event_type=TEXT, event_count=LONG, late_arrivals=LONG),
    key=("event_day", "event_type"),
    fold={"event_count": "sum(event_count)", "late_arrivals": "sum(late_arrivals)"},
)
COUNTED_ARRIVALS = StreamTable(
    "counted_arrivals",
    schema(event_id=TEXT, is_punctual=BOOLEAN, event_day=DATE, event_type=TEXT),
    key=("event_id", "is_punctual", "event_day", "event_type"),
    **EVENT_DATE_LAYOUT,
)


def _deduplicate_events_and_orders(messages: DataFrame) -> DataFrame:
    facts_expr = explode_records(
        [
            {"is_event": "true", "id": "event_id"},
            {"is_event": "false", "id": "order_id"},
        ]
    )
    return deduplicate_stream(
        accepted(messages).selectExpr("event_type", facts_expr),
        ["id", "is_event", "event_type"],
    )


def _update_type_counts(facts: DataFrame, changes: BatchTransaction) -> dict[str, int]:
    batch_counts = facts.groupBy("event_type").agg(
        *named(event_count="count_if(is_event)", orders="count_if(NOT is_event)")
    )
    # Evaluating the batch updates the state store, so collect it only once. The result is one row per event type.
    increments = batch_counts.collect()
    changes.fold_in(
        TYPE_COUNTS,
        create_literal_df(facts.sparkSession, increments, TYPE_COUNTS.schema),
    )
    return {"counted": sum(row.event_count for row in increments)}


def arrivals(events: DataFrame) -> DataFrame:
    """Emit an arrival row for each event, plus an `is_punctual` row if it was delivered on time.

    Late events have only the first row. If an on-time duplicate is read after a late delivery, that
    batch emits the second row, which removes the event from the late count.
    """
    on_time_flags = f"explode(IF(broker_time <= occurred_at + {LATE_ARRIVAL_THRESHOLD}, array(false, true), array(false)))"
    return with_named(
        events, event_day=day_of("occurred_at"), is_punctual=on_time_flags
    ).select(*COUNTED_ARRIVALS.schema.names)


def count_new_arrivals(batch: DataFrame, changes: BatchTransaction) -> int:
    """Add unseen rows from a cached batch of `arrivals` to the daily counts and return how many were new."""
    inserted = insert_new_events(changes, COUNTED_ARRIVALS, batch)
    arrival_count = "count_if(NOT is_punctual)"
    on_time_count = "count_if(is_punctual)"
    increments = named(
        event_count=arrival_count, late_arrivals=f"{arrival_count} - {on_time_count}"
    )
    changes.fold_in(
        DAILY_COUNTS, inserted.rows.groupBy(*DAILY_COUNTS.key).agg(*increments)
    )
    return inserted.count


def _update_daily_counts(batch: DataFrame, changes: BatchTransaction) -> dict[str, int]:
    with cached(batch):
        return {"arrivals": count_new_arrivals(batch, changes)}


TYPE_COUNTS_JOB = StreamJob(
    _deduplicate_events_and_orders, _update_type_counts, stateful=True
)
DAILY_COUNTS_JOB = StreamJob(
    lambda messages: arrivals(accepted(messages)), _update_daily_counts
)
