"""Recovery and round-trip checks that verify, on real storage, that events are neither lost nor duplicated."""

from collections import Counter
from dataclasses import replace
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from marketmill.functions.sql import literal, named, with_named
from marketmill.operators.frames import fill_null_counts, create_literal_df, union_all
from marketmill.session import cached
from marketmill.sources.scratch import materialize
from marketmill.sources.store import Store
from marketmill.streaming.consumer import (
    CONSUMER_JOB,
    EVENTS,
    OUTCOMES,
    QUARANTINE,
    store_messages,
)
from marketmill.streaming.events import EVENT_TYPES, accepted, serialize_events
from marketmill.streaming.runner import StreamRun, Until
from marketmill.streaming.tables import BatchTransaction
from marketmill.streaming.topics import FolderTopic

REPORT_SCHEMA = "run_name string, inserted bigint, duplicate bigint, rejected bigint, stored_events bigint, stored_rejects bigint"


class CrashingStreamRun(StreamRun):
    """A run that crashes after storing its first batch, before Spark commits the batch to the checkpoint."""

    crashed = False

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        super().apply_batch(batch, batch_id)
        self.crashed = True
        raise InterruptedError("This crash is part of the recovery drill")


def recovery_drill(topic: FolderTopic, store: Store) -> DataFrame:
    """Consume the topic three times into one store, reporting outcomes and table row counts after each run.

    'first' crashes and resumes. 'restart' reuses that checkpoint, so it should read nothing. 'replay' uses
    a new checkpoint and different batch boundaries, so it should read everything and insert nothing.
    """
    crashing_run = CrashingStreamRun(CONSUMER_JOB, topic, store)
    try:
        crashing_run.run()
    except StreamingQueryException:
        if not crashing_run.crashed:
            raise

    def build_report_row(run_name: str, counts) -> tuple:
        row_counts = [table.read(store).count() for table in (EVENTS, QUARANTINE)]
        return run_name, *(counts[outcome] for outcome in OUTCOMES), *row_counts

    resumed_run = StreamRun(CONSUMER_JOB, topic, store)
    resumed_run.run()
    replay_topic = replace(topic, files_per_batch=2 * topic.files_per_batch)
    rows = [
        build_report_row("first", resumed_run.totals()),
        build_report_row("restart", StreamRun(CONSUMER_JOB, topic, store).run()),
        build_report_row(
            "replay",
            StreamRun(CONSUMER_JOB, replay_topic, store, progress="replay").run(),
        ),
    ]
    return create_literal_df(store.spark, rows, REPORT_SCHEMA)


def round_trip(
    events: DataFrame, topic: FolderTopic, store: Store, num_runs: int
) -> DataFrame:
    """Publish the events twice to a new topic, consume it in `num_runs` equal runs, and report per event type.

    Half of the `published` messages should be `inserted` and half `duplicate`. `differing_events` counts IDs
    that are missing, unexpected, duplicated or mismatched in the store. `split_orders` counts orders whose
    messages span multiple partitions. `run_sizes` lists each run's message count, including the final empty run.
    """
    spark = store.spark
    fields = ["event_id", "event_type", "order_id", "customer_id", "occurred_at"]
    source = materialize(
        accepted(serialize_events(events)).select("message_key", "payload", *fields)
    )
    sent_count = topic.send(source, stored=True)
    published_count = sent_count + topic.send(source, stored=True, count=sent_count)
    stop_condition = Until(max_messages=max(ceil(published_count / num_runs), 1))
    consumer = StreamRun(
        replace(CONSUMER_JOB, apply=_store_and_count_types),
        topic,
        store,
        until=stop_condition,
    )
    run_sizes = []
    while not run_sizes or run_sizes[-1]:
        run_counts = consumer.run()
        run_sizes.append(sum(run_counts[outcome] for outcome in OUTCOMES))
    totals = consumer.totals()
    stored = EVENTS.read(store)
    outcome_rows = [
        (
            event_type,
            totals[f"new {event_type}"],
            totals[f"valid {event_type}"] - totals[f"new {event_type}"],
        )
        for event_type in EVENT_TYPES
    ]
    report = _summarize_topic(topic.read(spark))
    for metrics in (
        create_literal_df(
            spark, outcome_rows, "event_type string, inserted bigint, duplicate bigint"
        ),
        _reconcile_events(source.select(*fields), stored.select(*fields)),
    ):
        report = report.join(metrics, "event_type", "left")
    return fill_null_counts(report, ["differing_events"]).selectExpr(
        *(name for name in report.columns if name != "split_orders"),
        "split_orders",
        f"array({', '.join(f'{size}L' for size in run_sizes)}) AS run_sizes",
    )


def _store_and_count_types(batch: DataFrame, changes: BatchTransaction) -> Counter:
    with cached(batch):
        new_events, counts = store_messages(batch, changes)
        for label, events in (
            ("new", new_events),
            ("valid", batch.filter("reason IS NULL")),
        ):
            counts.update(
                {
                    f"{label} {event_type}": count
                    for event_type, count in events.groupBy("event_type")
                    .count()
                    .collect()
                }
            )
    return counts


def _summarize_topic(messages: DataFrame) -> DataFrame:
    typed_messages = with_named(
        messages, event_type="get_json_object(string(payload), '$.event_type')"
    )
    count_entries = ", ".join(
        f"'{event_type}', count_if(event_type = '{event_type}')"
        for event_type in EVENT_TYPES
    )
    orders = typed_messages.groupBy("message_key").agg(
        *named(
            is_split="min(partition_id) != max(partition_id)",
            tallies=f"map({count_entries})",
        )
    )
    by_type = orders.selectExpr(
        "is_split", "explode(tallies) AS (event_type, messages)"
    ).filter("messages > 0")
    return by_type.groupBy("event_type").agg(
        *named(published="sum(messages)", split_orders="count_if(is_split)")
    )


def _reconcile_events(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored event time range and mismatched ID count per event type, scanning each input once."""
    signed = union_all([with_named(expected, sign="1"), with_named(stored, sign="-1")])
    # Encode the event type as an integer to save memory, since the aggregation holds every event.
    types_array = f"array({', '.join(map(literal, EVENT_TYPES))})"
    encoded = with_named(
        signed, event_type=f"int(array_position({types_array}, event_type)) - 1"
    )
    events = encoded.groupBy(*expected.columns).agg(
        *named(balance="sum(sign)", is_stored="bool_or(sign < 0)")
    )
    return events.groupBy(*named(event_type=f"get({types_array}, event_type)")).agg(
        *named(
            first_occurred="min(IF(is_stored, occurred_at, NULL))",
            last_occurred="max(IF(is_stored, occurred_at, NULL))",
            differing_events="count(DISTINCT IF(balance != 0, event_id, NULL))",
        )
    )
