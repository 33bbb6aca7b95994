"""Run a stream into a store with exactly-once semantics for each micro-batch.

Spark commits a batch to its checkpoint only after it has been applied, so a crash in between replays it.
The store's pointer therefore records each stream's last batch ID in the same atomic commit that publishes
the batch's rows, so replayed batches are detected and skipped. A run that reaches its message limit
mid-batch also records its position and leaves the batch uncommitted in Spark, so the next run resumes there.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketmill.errors import MarketmillError, RunConflict
from marketmill.functions.sql import named, with_named
from marketmill.session import cached, session_settings, get_unset_defaults
from marketmill.sources.expiry import expire_versions
from marketmill.sources.files import Folder
from marketmill.sources.store import Store
from marketmill.streaming.positions import (
    find_nth_position,
    get_offset_ranges,
    at_or_before,
)
from marketmill.streaming.tables import BatchTransaction, changing
from marketmill.streaming.topics import FolderTopic, Topic

TRIGGER_INTERVAL = "1 second"
POLL_SECONDS = 0.2
MAX_IN_FILTER_KEYS = 200

# How long superseded table versions are retained for readers. A run expires old versions at the same interval.
READER_GRACE = timedelta(hours=1)

# Unbounded state needs an on-disk state store and changelog checkpointing. Small Parquet pages and per-key
# IN filter pushdown to the page index keep lookups fast. Explicit session settings take precedence.
STREAM_SETTINGS = {
    "parquet.page.row.count.limit": "2000",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_FILTER_KEYS),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Until:
    """When a run stops: once its initial backlog is `drained`, on an idle timeout, at a message limit, or never.

    `max_messages` is exact, except that deliveries with the same position are never split. Stateful jobs
    do not support a message limit, because Spark commits their state one whole batch at a time.
    """

    drained: bool = True
    idle_seconds: float | None = None
    max_messages: int | None = None

    def __post_init__(self):
        if self.max_messages is not None and self.max_messages < 1:
            raise ValueError("The limit must be at least 1")


UNTIL_DRAINED = Until()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: `prepare` transforms the messages, and `apply` writes one batch and returns its counts."""

    prepare: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame, BatchTransaction], Mapping[str, int]]
    stateful: bool = False


def deduplicate_stream(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emit each distinct `key` once, in the batch where it first appears, however late its duplicates arrive.

    Equivalent to `dropDuplicates`, which would send all rows for a hot key to one task. Partial aggregation
    combines them before the shuffle instead. Relies on `current_timestamp()` being constant within a batch.
    """
    grouped = with_named(rows, batch_time="current_timestamp()").groupBy(*key)
    return (
        grouped.agg(*named(is_new="min(batch_time) = max(batch_time)"))
        .filter("is_new")
        .select(*key)
    )


class StreamRun:
    """One run of a job that reads a topic into a store. Runs with the same `progress` name share a checkpoint."""

    def __init__(
        self,
        job: StreamJob,
        topic: Topic,
        store: Store,
        progress: str = "main",
        until: Until = UNTIL_DRAINED,
    ):
        if job.stateful and until.max_messages:
            raise MarketmillError(
                "A job with keyed state cannot stop within a batch, so it takes no message limit"
            )
        self.job = job
        self.topic = topic
        self.store = store
        self.until = until
        self._checkpoint = Folder(store.spark, store.folder / f"progress/{progress}")
        self._allowance = until.max_messages
        self._expired_at = time.monotonic()

    def run(self) -> Counter:
        """Run the stream and return the counts that this run added to `totals`."""
        initial_totals, self._allowance = self.totals(), self.until.max_messages
        query = self._start()
        try:
            self._wait(query)
        except StreamingQueryException:
            if not self._is_at_limit():
                raise
        finally:
            query.stop()
        return self.totals() - initial_totals

    def totals(self) -> Counter:
        """Return the cumulative counts of all batches applied under this checkpoint."""
        return Counter(self._progress()["totals"])

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch's unprocessed rows to the store. Returning normally lets Spark commit the batch."""
        progress = self._progress()
        if batch_id <= progress["last_batch"] and not progress["stopped_at"]:
            if self.job.stateful:
                # Force evaluation: Spark commits a batch's state only when its rows are consumed.
                batch.write.format("noop").mode("append").save()
            return
        self._interrupt_if(self._is_at_limit())
        batch, pending_count, stop_at = self._share_of(batch, progress["stopped_at"])
        if not self.job.stateful:
            batch = self.job.prepare(batch)
        with changing(self.store) as changes:
            totals = Counter(progress["totals"]) + Counter(
                self.job.apply(batch, changes)
            )
            changes.notes[self._stream_id()] = {
                "last_batch": batch_id,
                "stopped_at": stop_at,
                "totals": dict(totals),
            }
        if self._allowance:
            self._allowance = max(self._allowance - pending_count, 0)
        if time.monotonic() - self._expired_at >= READER_GRACE.total_seconds():
            expire_versions(self.store, READER_GRACE)
            self._expired_at = time.monotonic()
        self._interrupt_if(stop_at is not None)

    def _share_of(
        self, batch: DataFrame, stopped_at: list | None
    ) -> tuple[DataFrame, int, list | None]:
        """Return the rows to process, the pending count (0 without a limit), and the stop position if not all rows fit."""
        unread_filter = f"NOT {at_or_before(stopped_at)}" if stopped_at else "true"
        if not self._allowance:
            return batch.filter(unread_filter), 0, None
        with cached(
            batch.filter(unread_filter).drop("message_key", "payload", "broker_time")
        ) as positions:
            offset_ranges = get_offset_ranges(positions)
            pending_count = sum(offset_range.size for offset_range in offset_ranges)
            stop_at = (
                find_nth_position(positions, self._allowance, offset_ranges)
                if pending_count > self._allowance
                else None
            )
            messages = (
                self.topic.read_files_of(positions)
                if self._streams_positions()
                else batch
            )
        return (
            messages.filter(
                f"{unread_filter} AND {at_or_before(stop_at)}"
                if stop_at
                else unread_filter
            ),
            pending_count,
            stop_at,
        )

    def _streams_positions(self) -> bool:
        """Return whether to stream only positions and read the messages directly from the topic's files.

        Message-limited runs on a folder topic do this because filters are not pushed down to a micro-batch's scan.
        """
        return self.until.max_messages is not None and isinstance(
            self.topic, FolderTopic
        )

    def _progress(self) -> dict:
        saved_progress = self.store.current().notes.get(self._stream_id(), {})
        return {"last_batch": -1, "stopped_at": None, "totals": {}} | saved_progress

    def _stream_id(self) -> str | None:
        """Return the checkpoint's query ID. It scopes batch IDs, which restart with each new checkpoint."""
        return (self._checkpoint.read_record("metadata") or {}).get("id")

    def _start(self) -> StreamingQuery:
        spark = self.store.spark
        if self.job.stateful and set(self.store.current().notes) - {self._stream_id()}:
            raise RunConflict(
                f"{self.store.folder.path} was filled under other progress, and would count events twice"
            )
        messages = (
            self.topic.stream_positions(spark)
            if self._streams_positions()
            else self.topic.stream(spark)
        )
        writer = (
            self.job.prepare(messages) if self.job.stateful else messages
        ).writeStream.outputMode("update")
        writer = writer.foreachBatch(self.apply_batch).option(
            "checkpointLocation", self._checkpoint.path
        )
        trigger = (
            {"availableNow": True}
            if self.until.drained
            else {"processingTime": TRIGGER_INTERVAL}
        )
        with session_settings(spark, get_unset_defaults(spark, STREAM_SETTINGS)):
            return writer.trigger(**trigger).start()

    def _is_at_limit(self) -> bool:
        return self._allowance == 0

    @staticmethod
    def _interrupt_if(limit_reached: bool) -> None:
        """Raise if the limit is reached. Failing is the only way to stop a stream without Spark committing the batch."""
        if limit_reached:
            raise InterruptedError("The run has reached its limit of messages")

    def _wait(self, query: StreamingQuery) -> None:
        idle_timeout = self.until.idle_seconds
        last_active_at = time.monotonic()
        while not query.awaitTermination(POLL_SECONDS) and not self._is_at_limit():
            status = query.status
            if status["isDataAvailable"] or status["message"].startswith(
                "Initializing"
            ):
                last_active_at = time.monotonic()
            elif (
                idle_timeout is not None
                and not status["isTriggerActive"]
                and time.monotonic() - last_active_at >= idle_timeout
            ):
                return
