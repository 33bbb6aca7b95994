"""Message sources and sinks: a Kafka topic, or a folder of Parquet files that emulates one."""

import time
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketmill.functions.sql import literal, named, with_named
from marketmill.model import MESSAGES, SOURCE_SCHEMAS
from marketmill.operators.slices import get_group_row_limit
from marketmill.sources.files import Folder
from marketmill.sources.scratch import materialized
from marketmill.sources.store import DRAFTS, Store
from marketmill.sources.tables import table_path
from marketmill.streaming.positions import POSITION_COLUMNS

REPLAY_BATCHES = 3
FILES_PER_CORE = 6
MIN_MESSAGES_PER_FILE = 4000

# Holds a folder topic's end offsets. Spark's readers skip names that start with an underscore.
_LEDGER_DIR = "_ledger"

_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath."""

    servers: str
    name: str
    messages_per_batch: int = 10_000_000

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def send(self, messages: DataFrame) -> int:
        """Send the messages and return their count once all in-sync replicas have acknowledged them."""
        observation = Observation()
        records = messages.selectExpr("message_key AS key", "payload AS value").observe(
            observation, *named(rows="count(*)")
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }
        records.write.format("kafka").options(topic=self.name, **options).save()
        return observation.get["rows"]


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only folder of message files.

    The first send permanently fixes the number of `partitions`, which defaults to the session's shuffle
    partition count. The number of tasks and files scales with the message count instead.
    """

    path: str
    name: str = "orders"
    files_per_batch: int = 1000
    partitions: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(SOURCE_SCHEMAS[MESSAGES])
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def stream_positions(self, spark: SparkSession) -> DataFrame:
        """Stream the same batches as `stream`, selecting only each message's position and source `file`."""
        return self.stream(spark).select(
            *POSITION_COLUMNS, *named(file=_FILE_PATH_COLUMN)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return _read_messages(spark, [self.path])

    def read_files_of(self, positions: DataFrame) -> DataFrame:
        """Read all messages from the files listed in a `stream_positions` batch (at most `files_per_batch` files)."""
        files = [row.file for row in positions.select("file").distinct().collect()]
        return self.read(positions.sparkSession).filter(
            F.col(_FILE_PATH_COLUMN).isin(files)
        )

    def last_sent(self, spark: SparkSession) -> DataFrame:
        """Return the messages written by the latest `send`."""
        files = (
            Store(spark, f"{self.path}/{_LEDGER_DIR}").current().notes.get("files", [])
        )
        return _read_messages(spark, [f"{self.path}/{name}" for name in files])

    def send(
        self, messages: DataFrame, stored: bool = False, count: int | None = None
    ) -> int:
        """Append each message to its key's partition, preserving order, and return the count read back.

        Files are written to a staging folder and moved into the topic only after their offsets are reserved.
        The input is scanned several times, so it is materialized first unless it is already `stored`.
        Passing a known `count` saves one scan; it only affects the number of tasks and files.
        """
        if not stored:
            with materialized(_with_send_order(messages)) as materialized_df:
                return self._append(materialized_df, count)
        return self._append(_with_send_order(messages), count)

    def _append(self, messages: DataFrame, count: int | None) -> int:
        spark = messages.sparkSession
        folder = Folder(spark, self.path)
        ledger = Store(spark, f"{self.path}/{_LEDGER_DIR}")
        base_version = ledger.current()
        end_offsets = base_version.notes.get("ends") or self._first_offsets(spark)
        num_segments = _segment_count(
            spark, messages.count() if count is None else count
        )
        with ledger.folder.attempt(DRAFTS) as draft:
            self._placed(messages, end_offsets, num_segments).write.mode(
                "append"
            ).parquet(ledger.folder / draft)
            files = ledger.folder.names(draft)
            staged_df = _read_messages(
                spark, [ledger.folder / f"{draft}/{name}" for name in files]
            )
            counts = dict(staged_df.groupBy("partition_id").count().collect())
            end_offsets = [
                offset + counts.get(partition, 0)
                for partition, offset in enumerate(end_offsets)
            ]
            ledger.publish({}, base_version, {"ends": end_offsets, "files": files})
            # The file source reads the oldest files first, so modification times must increase with offsets.
            for mtime_ms, name in enumerate(files, int(time.time() * 1000)):
                ledger.folder.set_modified_at(f"{draft}/{name}", mtime_ms)
                folder.put_in_place(f"{_LEDGER_DIR}/{draft}/{name}", name)
        ledger.folder.remove_own(draft)
        return sum(counts.values())

    def _first_offsets(self, spark: SparkSession) -> list[int]:
        """Return each partition's starting offset, past any messages that other writers added to the folder."""
        has_files = Folder(spark, self.path).names()
        start_offset = (
            self.read(spark).selectExpr("coalesce(max(offset_id) + 1, 0)").first()[0]
            if has_files
            else 0
        )
        return [start_offset] * (
            self.partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def _placed(
        self, messages: DataFrame, end_offsets: list[int], num_segments: int
    ) -> DataFrame:
        """Assign each message a partition and an offset, hashing keys into one segment per task.

        Row counts give each segment an offset range per partition, so no single task writes or reads a whole partition.
        """
        range_keys = ["segment", "partition_id"]
        bucketed_df = with_named(
            messages,
            segment=f"int(pmod(xxhash64(message_key), {num_segments}))",
            partition_id=f"pmod(hash(message_key), {len(end_offsets)})",
        )
        first_offset = (
            f"array({', '.join(f'{offset}L' for offset in end_offsets)})[partition_id]"
        )
        preceding_count = (
            "sum(count(*)) OVER (PARTITION BY partition_id ORDER BY segment) - count(*)"
        )
        range_starts = bucketed_df.groupBy(*range_keys).agg(
            *named(earlier=preceding_count)
        )
        row_index = f"row_number() OVER (PARTITION BY {', '.join(range_keys)} ORDER BY message_key, turn) - 1"
        indexed_df = with_named(
            bucketed_df.repartitionById(num_segments, "segment"), place=row_index
        )
        position = named(
            topic=literal(self.name),
            partition_id="partition_id",
            offset_id=f"{first_offset} + earlier + place",
        )
        broker_time = named(broker_time="localtimestamp()")
        return indexed_df.join(F.broadcast(range_starts), range_keys).select(
            *position, "message_key", "payload", *broker_time
        )


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the declared message schema. `broker_time` is in the session time zone."""
    renamed = named(
        partition_id="partition", offset_id="offset", message_key="key", payload="value"
    )
    return records.select(
        "topic", *renamed, *named(broker_time="CAST(timestamp AS timestamp_ntz)")
    )


def create_archive_topic(
    data_dir: str, store: Store, batches: int = REPLAY_BATCHES
) -> FolderTopic:
    """Return a topic that replays the message archive in `data_dir` in roughly `batches` micro-batches.

    A file stream advances by whole files, and its source path must never change. A folder archive is read
    in place, regardless of its file count. A single-file archive is split into several files inside the
    consuming job's `store`; files added to the archive later are then also copied into that store.
    """
    spark, inbox = store.spark, store.child("inbox")
    topic = FolderTopic(table_path(data_dir, MESSAGES))
    if inbox.current().number or Folder(spark, topic.path).is_file():
        _copy_new_files(topic, inbox, batches)
        topic = FolderTopic(inbox.folder / f"{DRAFTS}/*")

    # Batches are cached during processing, so cap their size. A very large archive takes more batches than requested.
    num_cores = spark.sparkContext.defaultParallelism
    num_files = len(topic.read(spark).inputFiles())
    max_files_per_batch = max(FILES_PER_CORE * num_cores, topic.files_per_batch)
    return replace(
        topic,
        files_per_batch=min(max(ceil(num_files / batches), 1), max_files_per_batch),
    )


def _copy_new_files(archive: FolderTopic, inbox: Store, batches: int) -> None:
    """Copy new or changed files to the inbox, split to balance each batch across cores without creating tiny files."""
    spark, base_version = inbox.spark, inbox.current()
    files = {path: Folder(spark, path) for path in archive.read(spark).inputFiles()}
    file_stats = {
        path: [file.size(), file.modified_at()] for path, file in files.items()
    }
    if changed_paths := [
        path
        for path, stats in file_stats.items()
        if base_version.notes.get(path) != stats
    ]:
        messages = _read_messages(spark, changed_paths)
        rows_per_batch = ceil(messages.count() / batches)
        num_cores = spark.sparkContext.defaultParallelism
        rows_per_file = min(
            rows_per_batch,
            max(
                ceil(rows_per_batch / (FILES_PER_CORE * num_cores)),
                MIN_MESSAGES_PER_FILE,
            ),
        )
        with inbox.folder.attempt(DRAFTS) as draft:
            messages.write.mode("append").option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(inbox.folder / draft)
        inbox.publish({}, base_version, file_stats)


def _with_send_order(messages: DataFrame) -> DataFrame:
    return messages.select(
        "message_key", "payload", *named(turn="monotonically_increasing_id()")
    )


def _segment_count(spark: SparkSession, count: int) -> int:
    """Return a segment count that respects the session's per-task row limit and uses all cores unless files would be tiny."""
    target_parallelism = min(
        count // MIN_MESSAGES_PER_FILE, spark.sparkContext.defaultParallelism
    )
    return max(ceil(count / get_group_row_limit(spark)), target_parallelism, 1)


def _read_messages(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(SOURCE_SCHEMAS[MESSAGES]).parquet(*paths)
