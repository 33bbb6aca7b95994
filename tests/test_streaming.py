import os
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketmill.cleaning.tables import open_cleaned
from marketmill.errors import RunConflict
from marketmill.model import LONG, MESSAGES, schema
from marketmill.operators.frames import create_literal_df
from marketmill.plans.store_sql import query_store
from marketmill.sources.store import Store
from marketmill.streaming import (
    consumer,
    counts,
    event_store,
    queries,
    runner,
    tables,
    timeline,
)
from marketmill.streaming.drill import CrashingStreamRun, round_trip
from marketmill.streaming.events import serialize_events
from marketmill.streaming.positions import at_or_before
from marketmill.streaming.runner import StreamJob, StreamRun, Until
from marketmill.streaming.tables import StreamTable, changing
from marketmill.streaming.topics import FolderTopic, create_archive_topic
from tests import market
from tests.market import make_event, message
from tests.support import (
    collect_by_key,
    executions,
    get_file_mtimes,
    records_read,
    rows,
    rows_scanned,
)


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    (tmp_path / f"{MESSAGES}.parquet").mkdir()
    return FolderTopic(
        str(tmp_path / f"{MESSAGES}.parquet"), files_per_batch=1, partitions=2
    )


def publish_batch(topic: FolderTopic, *messages: tuple) -> None:
    """Write one batch file to the topic and set its mtime, since streams read files in modification time order."""
    batch_index = len(os.listdir(topic.path))
    path = Path(topic.path) / f"{batch_index}.parquet"
    pq.write_table(market.to_arrow_table(MESSAGES, list(messages)), path)
    os.utime(path, (10**9 + batch_index,) * 2)


def crash_once(job: StreamJob, topic: FolderTopic, store) -> None:
    with pytest.raises(StreamingQueryException, match="recovery drill"):
        CrashingStreamRun(job, topic, store).run()


def test_failed_write_leaves_tables_and_progress_unchanged(topic, store):
    def fail_after_writing(batch, changes):
        consumer.CONSUMER_JOB.apply(batch, changes)
        raise OSError("disk full")

    publish_batch(
        topic,
        message(0, make_event(), b"wrong key"),
        message(1, make_event()),
        message(2, make_event()),
    )
    with pytest.raises(StreamingQueryException, match="disk full"):
        StreamRun(
            StreamJob(consumer.CONSUMER_JOB.prepare, fail_after_writing), topic, store
        ).run()
    assert (
        consumer.EVENTS.read(store).isEmpty()
        and consumer.QUARANTINE.read(store).isEmpty()
    )

    assert StreamRun(consumer.CONSUMER_JOB, topic, store).run() == {
        "inserted": 1,
        "duplicate": 1,
        "rejected": 1,
    }
    (stored_event,) = consumer.EVENTS.read(store).collect()
    assert (
        make_event()["event_id"] in stored_event.payload
        and stored_event.received_at is not None
    )
    assert rows(consumer.event_counts(consumer.EVENTS.read(store))) == [
        ("order_created", 1, 1)
    ]


def test_run_stops_at_message_limit_or_idle_timeout_and_next_run_resumes(topic, store):
    for offset in range(3):
        publish_batch(topic, message(offset, b"not JSON"))
    message_limit = Until(drained=False, max_messages=2)
    idle_timeout = Until(drained=False, idle_seconds=1)
    assert StreamRun(
        consumer.QUARANTINE_JOB, topic, store, until=message_limit
    ).run() == {"rejected": 2}
    assert StreamRun(
        consumer.QUARANTINE_JOB, topic, store, until=idle_timeout
    ).run() == {"rejected": 1}
    publish_batch(topic, message(2, b"not JSON"), message(3, None))
    assert StreamRun(
        consumer.QUARANTINE_JOB, topic, store, until=message_limit
    ).run() == {"rejected": 2}
    assert consumer.QUARANTINE.read(store).count() == 4


def test_type_counts_are_readable_after_each_batch_and_survive_a_crash(topic, store):
    publish_batch(topic, message(0, make_event()), message(1, make_event()))
    crash_once(counts.TYPE_COUNTS_JOB, topic, store)
    assert rows(counts.TYPE_COUNTS.read(store)) == [("order_created", 1, 1)]
    publish_batch(
        topic,
        message(2, make_event()),
        message(3, make_event(at="2019-01-01T00:00:00")),
        message(4, make_event("other")),
    )
    StreamRun(counts.TYPE_COUNTS_JOB, topic, store).run()
    assert rows(counts.TYPE_COUNTS.read(store)) == [("order_created", 3, 2)]
    with pytest.raises(RunConflict, match="count events twice"):
        StreamRun(counts.TYPE_COUNTS_JOB, topic, store, progress="without-state").run()


def test_on_time_duplicate_corrects_daily_late_event_count(topic, store):
    publish_batch(
        topic,
        message(0, make_event(), arrived="2023-07-01T00:00:00"),
        message(1, make_event(at="2023-01-11T00:00:00")),
    )
    crash_once(counts.DAILY_COUNTS_JOB, topic, store)
    unchanged_row = (date(2023, 1, 11), "order_created", 1, 0)
    assert rows(counts.DAILY_COUNTS.read(store)) == [
        (date(2023, 1, 10), "order_created", 1, 1),
        unchanged_row,
    ]
    publish_batch(topic, message(2, make_event(), arrived="2023-01-11T09:00:00"))
    StreamRun(counts.DAILY_COUNTS_JOB, topic, store).run()
    assert rows(counts.DAILY_COUNTS.read(store)) == [
        (date(2023, 1, 10), "order_created", 1, 0),
        unchanged_row,
    ]


def test_timeline_upsert_overrides_snapshot_with_latest_event(topic, store, clean):
    timeline.bootstrap_from_snapshot(clean["orders"], store)
    publish_batch(topic, message(0, make_event(at="2022-06-01T00:00:00")))
    crash_once(timeline.TIMELINES_JOB, topic, store)
    publish_batch(
        topic,
        message(1, make_event(at="2022-01-01T00:00:00")),
        message(2, make_event("novel", "order_shipped")),
    )
    timeline.bootstrap_from_snapshot(clean["orders"], store)
    StreamRun(timeline.TIMELINES_JOB, topic, store).run()
    timelines = collect_by_key(timeline.TIMELINES.read(store), "order_id")
    assert (timelines["basket"].created_at, timelines["basket"].approved_at) == (
        datetime(2022, 6, 1),
        datetime(2023, 1, 12),
    )
    assert {
        order_id: (row.in_snapshot, row.event_count)
        for order_id, row in timelines.items()
    } == {
        "basket": (True, 2),
        "slow": (True, 0),
        "bare": (True, 0),
        "novel": (False, 1),
    }


def test_compaction_limits_part_count_without_data_loss(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    insert_table = StreamTable(
        "inserted", schema(id=LONG, n=LONG), ("id",), sorted_by=("id",), shelf="id % 2"
    )
    sum_table = StreamTable(
        "summed", insert_table.schema, ("id",), fold={"n": "sum(n)"}
    )
    for batch_id in range(5):
        batch_df = create_literal_df(
            spark, [(-1, batch_id), (batch_id, 1)], sum_table.schema
        )
        with changing(store) as changes:
            changes.insert_absent(insert_table, batch_df)
            changes.append(sum_table, batch_df)
    assert all(len(parts) <= 2 for parts in store.current().tables.values())
    unique_rows = [(batch_id, 1) for batch_id in range(5)]
    assert (rows(insert_table.read(store)), rows(sum_table.read(store))) == (
        [(-1, 0), *unique_rows],
        [(-1, 10), *unique_rows],
    )


def test_archive_directory_is_streamed_in_place_and_single_file_is_split_into_batches(
    spark, topic, tmp_path, store
):
    publish_batch(topic, message(0, make_event()))
    assert create_archive_topic(str(tmp_path), store).path == topic.path

    messages = [message(offset, make_event(f"order {offset}")) for offset in range(9)]
    single_file_dir = market.write({MESSAGES: messages[:7]}, tmp_path / "bare")
    staged_topic = create_archive_topic(single_file_dir, store)
    assert (
        staged_topic == create_archive_topic(single_file_dir, store)
        and len(staged_topic.read(spark).inputFiles()) == 3
    )
    assert (
        StreamRun(consumer.CONSUMER_JOB, staged_topic, store).run() == {"inserted": 7}
        and store.current().number == 3
    )
    publish_batch(topic, *messages[7:])
    assert StreamRun(
        consumer.CONSUMER_JOB, create_archive_topic(str(tmp_path), store), store
    ).run() == {"inserted": 3}


@pytest.fixture(scope="module")
def drained_at_once(spark, tmp_path_factory) -> Store:
    """Return the full event store after processing all edge-case messages in a single batch."""
    data_dir = market.write(market.awkward(), tmp_path_factory.mktemp("raw"))
    store = Store.at(spark, None, "events")
    timeline.bootstrap_from_snapshot(open_cleaned(spark, data_dir)["orders"], store)
    StreamRun(
        event_store.EVENT_STORE_JOB,
        create_archive_topic(data_dir, store, batches=1),
        store,
    ).run()
    return store


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.consume_order_events, "order_events"),
        (queries.quarantine_rejected_messages, "rejected_messages"),
        (queries.stream_event_counts, "event_counts"),
        (queries.stream_daily_event_counts, "daily_event_counts"),
        (queries.stream_order_timeline_upsert, "order_timelines"),
    ],
)
def test_incremental_query_matches_single_batch_result_for_all_readers(
    spark, topic, store, drained_at_once, query, table
):
    edge_case_data = market.awkward()
    data_dir = market.write(
        {"orders": edge_case_data["orders"]}, Path(topic.path).parent
    )
    messages = edge_case_data[MESSAGES]
    for batches in ([messages[:3]], [messages[3:6]], [messages[6:9], messages[9:]]):
        for batch in batches:
            publish_batch(topic, *batch)
        result_df = query(spark, data_dir, store.folder.path)
    mtimes_before = get_file_mtimes(store.folder.path)
    sql = f"SELECT {', '.join(result_df.columns)} FROM {table}"
    assert rows(result_df) == rows(query_store(drained_at_once, sql)) != []
    assert (
        rows(result_df)
        == rows(query_store(store, sql))
        == rows(store.published()[table].select(*result_df.columns))
    )
    assert get_file_mtimes(store.folder.path) == mtimes_before


def test_message_limit_is_exact_within_batch_and_follows_position_order(topic, store):
    positions = [
        ("a", 0, 5),
        ("a", 1, 0),
        ("a", 1, 7),
        ("a", 1, 8),
        ("a", 1, 10**12),
        ("b", 0, 1),
        ("b", 0, 2),
    ]
    publish_batch(
        topic, *((*position, *message(0, None)[3:]) for position in reversed(positions))
    )
    for processed_count in (3, 6, 7, 7):
        StreamRun(
            consumer.QUARANTINE_JOB, topic, store, until=Until(max_messages=3)
        ).run()
        assert (
            rows(
                consumer.QUARANTINE.read(store).select(
                    "topic", "partition_id", "offset_id"
                )
            )
            == positions[:processed_count]
        )
    assert StreamRun(consumer.QUARANTINE_JOB, topic, store).totals() == {"rejected": 7}


def test_limited_run_scans_positions_once_and_reads_only_selected_payloads(
    spark, tmp_path, store
):
    (tmp_path / "100% of a topic").mkdir()
    topic = FolderTopic(str(tmp_path / "100% of a topic"))
    for start_offset in (0, 100, 200):
        publish_batch(
            topic,
            *(
                message(offset, None)
                for offset in range(start_offset, start_offset + 100)
            ),
        )
    for _ in range(3):
        with executions(spark) as sql_executions:
            outcome_counts = StreamRun(
                consumer.QUARANTINE_JOB, topic, store, until=Until(max_messages=100)
            ).run()
        # Expected reads: 300 positions, 100 messages, and a few cached blocks.
        assert (
            outcome_counts == {"rejected": 100}
            and 400 <= records_read(spark, sql_executions) < 450
        )


@pytest.mark.parametrize("has_files", [True, False])
def test_message_limit_keeps_duplicate_offsets_together_and_unlimited_run_drains_topic(
    topic, store, has_files
):
    source = topic if has_files else SimpleNamespace(stream=topic.stream)
    for offsets in ([], [0, 1, 1, 3, 4], [0, 5]):
        publish_batch(topic, *(message(offset, None) for offset in offsets))
    runs = [
        StreamRun(consumer.QUARANTINE_JOB, source, store, until=Until(max_messages=n))
        for n in (2, 1, None)
    ]
    assert [run.run()["rejected"] for run in runs] == [3, 1, 3]
    assert rows(consumer.QUARANTINE.read(store).select("offset_id")) == [
        (0,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]


def test_positions_are_ordered_like_tuples_with_nulls_first(spark):
    positions = product([None, "a", "b", "c"], [None, 0, 1, 2], [None, 4, 5, 6])
    messages_df = create_literal_df(
        spark, positions, "topic string, partition_id int, offset_id bigint"
    )
    assert (
        messages_df.filter(
            f"{at_or_before(['b', 1, 5])} = ((topic, partition_id, offset_id) <= ('b', 1, 5L))"
        ).count()
        == 64
    )


def test_rows_scanned_for_small_batch_stay_bounded_as_store_grows(spark, tmp_path):
    def make_messages(start: int, end: int):
        columns = (
            "string(id) AS order_id",
            "'c' AS customer_id",
            "'order_created' AS event_type",
        )
        return serialize_events(
            spark.range(start, end).selectExpr(
                *columns, "TIMESTAMP_NTZ '2023-01-10' AS occurred_at"
            )
        )

    def measure_rows_scanned(size: int) -> int:
        topic = FolderTopic(str(tmp_path / f"topic-{size}"))
        store = Store(spark, tmp_path / f"store-{size}")
        topic.send(make_messages(0, size))
        StreamRun(event_store.EVENT_STORE_JOB, topic, store).run()
        topic.send(make_messages(-1, 1))
        with executions(spark) as sql_executions:
            assert StreamRun(event_store.EVENT_STORE_JOB, topic, store).run() == {
                "inserted": 1,
                "duplicate": 1,
            }
        return rows_scanned(spark, sql_executions, store.folder.path)

    # Each of the two IDs hits at most one 2,000-row page in each of the two tables searched.
    assert (
        0 < measure_rows_scanned(5_000) < 8_100
        and 0 < measure_rows_scanned(100_000) < 8_100
    )


def test_long_running_stream_vacuums_superseded_versions_and_files(
    topic, store, monkeypatch
):
    monkeypatch.setattr(runner, "READER_GRACE", timedelta(0))
    monkeypatch.setattr(tables, "MAX_PARTS", 1)
    for offset in range(3):
        publish_batch(topic, message(offset, None))
    StreamRun(consumer.QUARANTINE_JOB, topic, store).run()
    files = Path(store.folder.path).glob("data/**/*.parquet")
    assert (
        store.version_numbers(),
        sum(pq.read_metadata(file).num_rows for file in files),
    ) == ([3], 3)


def test_round_trip_processes_one_third_of_topic_per_run(spark, sound_dir):
    rows_by_type = collect_by_key(
        queries.replay_events_round_trip(spark, sound_dir), "event_type"
    )
    time_range = datetime(2023, 1, 10, 9), datetime(2023, 4, 2, 8)
    assert tuple(rows_by_type.pop("order_created"))[1:] == (
        6,
        3,
        3,
        *time_range,
        0,
        0,
        [8, 8, 6, 0],
    )
    assert [tuple(row)[1:4] for row in rows_by_type.values()] == [(4, 2, 2)] * 4


def test_round_trip_reconciles_duplicate_and_invalid_events_in_one_store_scan(
    spark, topic, store
):
    days = [datetime(2023, 1, day) for day in (1, 2, 3)]
    orders = [
        ("twice", days[0]),
        ("twice", days[0]),
        ("once", days[1]),
        (None, days[2]),
        ("", days[2]),
    ]
    events_df = create_literal_df(
        spark, orders, "order_id string, occurred_at timestamp_ntz"
    )
    report_df = round_trip(
        events_df.selectExpr(
            "*", "'c' AS customer_id", "'order_created' AS event_type"
        ),
        topic,
        store,
        1,
    )
    with executions(spark) as sql_executions:
        assert rows(report_df) == [("order_created", 6, 2, 4, *days[:2], 1, 0, [6, 0])]
    assert rows_scanned(spark, sql_executions, store.folder.path) == 2
