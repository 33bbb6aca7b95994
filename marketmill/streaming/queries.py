"""Streaming jobs over the message archive in a data directory.

Each job drains the archive in several micro-batches and returns its final table. If `output_dir` is set,
the tables and checkpoint are persisted there, and the next call resumes from that checkpoint.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from marketmill.cleaning.tables import open_cleaned
from marketmill.sources.scratch import create_scratch_dir
from marketmill.sources.store import Store
from marketmill.streaming import consumer, counts, timeline
from marketmill.streaming.drill import recovery_drill, round_trip
from marketmill.streaming.producer import build_lifecycle_events, publish
from marketmill.streaming.runner import StreamJob, StreamRun
from marketmill.streaming.topics import FolderTopic, create_archive_topic

log = logging.getLogger(__name__)


def publish_order_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Replay the batch orders as lifecycle events to a folder topic, and return the published messages."""
    cleaned = open_cleaned(spark, data_dir)
    topic = FolderTopic(output_dir or f"{create_scratch_dir(spark, 'topic')}/orders")
    published_count = publish(
        build_lifecycle_events(cleaned["orders"], cleaned["reviews"], limit), topic
    )
    log.info("%d messages were written to %s", published_count, topic.path)
    fields = "json_tuple(string(payload), 'order_id', 'event_type', 'event_id', 'customer_id', 'timestamp')"
    return topic.last_sent(spark).selectExpr(
        f"{fields} AS (order_id, event_type, event_id, customer_id, event_time)",
        "message_key",
        "string(payload) AS payload",
    )


def consume_order_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all valid events, including late arrivals, deduplicated by event ID."""
    store = _drain_archive(
        consumer.CONSUMER_JOB, data_dir, Store.at(spark, output_dir, "events")
    )
    return consumer.EVENTS.read(store).drop("event_day", "payload", "received_at")


def quarantine_rejected_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one quarantine row per invalid message, with its position, raw payload and first failing rule."""
    store = _drain_archive(
        consumer.QUARANTINE_JOB, data_dir, Store.at(spark, output_dir, "quarantine")
    )
    return consumer.QUARANTINE.read(store).drop("received_at")


def consumer_restart_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the consumer's outcomes and stored row counts across a crash, a restart and a full replay."""
    store = Store.at(spark, output_dir, "recovery-drill")
    return recovery_drill(create_archive_topic(data_dir, store), store)


def stream_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return running counts of accepted events and distinct orders per event type."""
    return counts.TYPE_COUNTS.read(
        _drain_archive(
            counts.TYPE_COUNTS_JOB,
            data_dir,
            Store.at(spark, output_dir, "event-counts"),
        )
    )


def stream_daily_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count accepted events by event date and type. Late events update the day on which they occurred."""
    return counts.DAILY_COUNTS.read(
        _drain_archive(
            counts.DAILY_COUNTS_JOB,
            data_dir,
            Store.at(spark, output_dir, "daily-counts"),
        )
    )


def stream_order_timeline_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert accepted events into a snapshot of the batch orders, returning one current lifecycle row per order."""
    store = Store.at(spark, output_dir, "timelines")
    timeline.bootstrap_from_snapshot(open_cleaned(spark, data_dir)["orders"], store)
    return timeline.TIMELINES.read(
        _drain_archive(timeline.TIMELINES_JOB, data_dir, store)
    )


def replay_events_round_trip(
    spark: SparkSession, data_dir: str, partitions: int = 3, runs: int = 3
) -> DataFrame:
    """Publish all orders twice to a new topic, drain it in message-limited runs, and reconcile the stored events."""
    cleaned = open_cleaned(spark, data_dir)
    store = Store.at(spark, None, "round-trip")
    topic = FolderTopic(store.folder / "topic", partitions=partitions)
    return round_trip(
        build_lifecycle_events(cleaned["orders"], cleaned["reviews"]),
        topic,
        store,
        runs,
    )


def _drain_archive(job: StreamJob, data_dir: str, store: Store) -> Store:
    StreamRun(job, create_archive_topic(data_dir, store), store).run()
    return store
