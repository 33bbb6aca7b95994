"""Tests for producing and validating messages. The malformed payloads are synthetic."""

import json
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from marketmill.model import MESSAGES, SOURCE_SCHEMAS
from marketmill.operators.frames import create_literal_df
from marketmill.operators.slices import GROUP_LIMIT_SETTING
from marketmill.session import session_settings
from marketmill.streaming.events import EVENT_TYPES, serialize_events, validate_messages
from marketmill.streaming.producer import build_lifecycle_events, publish
from marketmill.streaming.topics import FolderTopic, from_kafka_records
from tests import market
from tests.market import make_event
from tests.support import collect_by_key, executions, rows, rows_scanned

VALID_PAYLOAD = json.dumps(make_event(), sort_keys=True).encode()


def mutate_payload(old: bytes, new: bytes) -> bytes:
    assert old in VALID_PAYLOAD
    return VALID_PAYLOAD.replace(old, new)


PAYLOADS_BY_REASON = {
    None: [
        VALID_PAYLOAD,
        b" \r\n\t" + json.dumps(make_event(), separators=(",", ":")).encode() + b"\n",
        mutate_payload(b'"order_id": "b', b'"\\u006frder_id": "\\u0062'),
        json.dumps(make_event(customer='é/"\\\n\x7f😀'), ensure_ascii=False).encode(),
        make_event(customer="😀" * 128),
        make_event(customer="17"),
        make_event(customer="a\ud800😀\\ud800\udfff" + "x" * 118),
        json.dumps(make_event(customer="\udabc")).replace("dabc", "DABC").encode(),
        make_event(at="2024-02-29T23:59:59.000001"),
    ],
    "json": [
        *(
            None,
            b"",
            b" ",
            b"{",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD + b" x",
            VALID_PAYLOAD + b"]",
            VALID_PAYLOAD + b"}",
            VALID_PAYLOAD + b"," + VALID_PAYLOAD,
            VALID_PAYLOAD + VALID_PAYLOAD,
        ),
        "\ufeff".encode() + VALID_PAYLOAD,
        VALID_PAYLOAD.decode().encode("utf-16"),
        VALID_PAYLOAD.replace(b'"', b"'"),
        *(
            mutate_payload(b"ana-1", text)
            for text in (b"\xe9", b"\xed\xa0\x80", b"a\tb", b"\\x")
        ),
        *(
            mutate_payload(b": 1,", number)
            for number in (b": NaN,", b": 01,", b": +1,", b": 1,,", b": 1 /* one */,")
        ),
    ],
    "fields": [
        *(
            b"null",
            b"7",
            b'""',
            b"{}",
            b"[]",
            b"[" + VALID_PAYLOAD + b"]",
            b'{"a": {"b": 1, "b": 2}}',
        ),
        mutate_payload(b"{", b'{"order_id": "basket", '),
        mutate_payload(b'"customer_id"', b'"order_id"'),
        mutate_payload(b'"customer_id"', b'"Customer_id"'),
        make_event(trace="retry " * 50_000),
    ],
    "version": [
        *(
            make_event(schema_version=version)
            for version in (2, "1", True, 1.0, None, [1], 2**32 + 1, 10**50)
        ),
        mutate_payload(b": 1,", b": 1e0,"),
        mutate_payload(b": 1,", b': "1",').replace(b'"ana-1"', b'{"a":1,"a":2}'),
    ],
    "type": [
        *(make_event(kind=kind) for kind in ("ORDER_CREATED", None, ["order_created"])),
        make_event(timestamp_basis="utc"),
    ],
    "value": [
        *(
            make_event(customer=value)
            for value in ("", "x" * 129, 17, None, True, {"a": "b"})
        ),
        make_event(at=20230110),
        mutate_payload(b'"ana-1"', b'{"a":1,"a":2}'),
    ],
    "timestamp": [
        make_event(at=timestamp)
        for timestamp in (
            *(
                "2023-01-10 09:00:00",
                "2023-01-10T09:00",
                "2023-02-29T09:00:00",
                "2023-01-10T24:00:00",
            ),
            *(
                f"2023-01-10T09:00:00{suffix}"
                for suffix in ("Z", "-03:00", ".", ".1234567", "\n")
            ),
        )
    ],
    "id": [
        mutate_payload(b"ana-1", b"ana-2"),
        {**make_event(), "event_id": make_event()["event_id"].upper()},
        {**make_event(customer="a?"), "customer_id": "a\ud800"},
    ],
    "key": [make_event(order="Basket")],
}


@pytest.mark.parametrize("reason", PAYLOADS_BY_REASON)
def test_rejection_reason_is_first_failed_rule(spark, reason):
    messages = [
        market.message(offset, body, b"basket")
        for offset, body in enumerate(PAYLOADS_BY_REASON[reason])
    ]
    validated_df = validate_messages(
        market.frames(spark, {MESSAGES: messages})[MESSAGES]
    )
    assert rows(validated_df.select("offset_id", "reason")) == [
        (offset, reason) for offset in range(len(messages))
    ]


def reference_rejection_reason(payload: bytes, key: bytes) -> str | None:
    try:
        members = json.loads(
            payload.decode(), object_pairs_hook=tuple, parse_constant=int
        )
    except ValueError:
        return "json"
    if not isinstance(members, tuple) or sorted(name for name, _ in members) != sorted(
        make_event()
    ):
        return "fields"
    event = dict(members)
    order_id, customer_id, event_type, timestamp = (
        event[name] for name in ("order_id", "customer_id", "event_type", "timestamp")
    )
    rules = {
        "version": lambda: repr(event["schema_version"]) == "1",
        "type": lambda: event_type in list(EVENT_TYPES)
        and event["timestamp_basis"] == "source_local",
        "value": lambda: all(
            type(x) is str and 0 < len(x) < 129
            for x in (order_id, customer_id, timestamp, event["event_id"])
        ),
        "timestamp": lambda: is_valid_timestamp(timestamp),
        "id": lambda: event == make_event(order_id, event_type, timestamp, customer_id),
        "key": lambda: key == order_id.encode(),
    }
    return next(
        (reason for reason, predicate in rules.items() if not predicate()), None
    )


def is_valid_timestamp(text: str) -> bool:
    match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d)(?:\.\d{1,6})?", text, re.ASCII
    )
    try:
        return bool(match and datetime(*map(int, match.groups())))
    except ValueError:
        return False


def test_rejection_reasons_match_reference_for_fuzzed_payloads(spark):
    rng = random.Random(4)
    tokens = [
        *(bytes([byte]) for byte in b'"\\,:{}[] \t\n\r\x0c\x00\xc3019.-eTu/'),
        b"",
        b"null",
        "é".encode(),
    ]
    seed_payloads = [
        VALID_PAYLOAD,
        json.dumps(
            make_event(customer="é\t/", at="2024-02-29T23:59:59.5"), indent=1
        ).encode(),
    ]
    payloads = []
    for _ in range(30_000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(payload) + 1)
            payload = (
                payload[:start]
                + rng.choice(tokens)
                + payload[start + rng.choice([0, 1, 1, 7, 40]) :]
            )
        payloads.append(payload)
    messages = [
        market.message(offset, payload, b"basket")
        for offset, payload in enumerate(payloads)
    ]
    validated_df = validate_messages(
        market.frames(spark, {MESSAGES: messages})[MESSAGES].repartition(4)
    )
    reasons = {
        payloads[offset]: reason
        for offset, reason in validated_df.select("offset_id", "reason").collect()
    }
    assert [
        item
        for item in reasons.items()
        if item[1] != reference_rejection_reason(item[0], b"basket")
    ] == []
    assert set(reasons.values()) == set(PAYLOADS_BY_REASON) - {"key"}


def test_serialized_event_matches_stdlib_json(spark):
    occurred_at = datetime(2023, 1, 2, 3, 4, 5, 600)
    schema = "order_id string, customer_id string, event_type string, occurred_at timestamp_ntz"
    serialized_df = serialize_events(
        create_literal_df(
            spark, [("é/😀", 'a"\\\t', "order_shipped", occurred_at)], schema
        )
    )
    expected = json.dumps(
        make_event("é/😀", "order_shipped", occurred_at.isoformat(), 'a"\\\t'),
        sort_keys=True,
    )
    assert rows(serialized_df) == [("é/😀".encode(), expected.encode())]


def test_published_order_events_are_contiguous_chronological_and_deterministic(
    spark, clean, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    events_df = build_lifecycle_events(clean["orders"], clean["reviews"])
    assert [publish(events_df, topic), publish(events_df, topic)] == [11, 11]
    messages = collect_by_key(
        validate_messages(topic.read(spark)).filter("order_id = 'basket'"),
        "partition_id",
        "offset_id",
    )
    (partition_id, start_offset), *_ = positions = sorted(messages)
    assert positions[:5] == [(partition_id, start_offset + i) for i in range(5)]
    event_types = [
        "order_created",
        "order_shipped",
        "order_approved",
        "order_delivered",
        "review_submitted",
    ]
    assert [messages[position].event_type for position in positions] == event_types * 2
    assert len({bytes(row.payload) for row in messages.values()}) == 5


def test_send_preserves_key_partitioning_and_continues_offsets_without_scanning_old_messages(
    spark, tmp_path
):
    def make_messages(count: int, num_partitions: int):
        return spark.range(0, count, 1, num_partitions).selectExpr(
            "binary(string(id)) AS message_key", "X'00' AS payload"
        )

    path = str(tmp_path / "topic")
    assert FolderTopic(path, partitions=3).send(make_messages(900, 7)) == 900
    with executions(spark) as sql_executions:
        assert FolderTopic(path, partitions=5).send(make_messages(40, 1)) == 40
    assert rows_scanned(spark, sql_executions, path) == 40
    messages_df = FolderTopic(path).read(spark)
    assert messages_df.select("message_key", "partition_id").distinct().count() == 900
    sizes = rows(messages_df.groupBy("partition_id").count())
    assert rows(messages_df.select("partition_id", "offset_id")) == [
        (partition_id, n) for partition_id, size in sizes for n in range(size)
    ]
    assert [partition_id for partition_id, _ in sizes] == [0, 1, 2]


def make_numbered_messages(spark, start: int, stop: int):
    """Build messages whose payload is their sequence number. Keys repeat across Spark partitions, and one is null."""
    select_exprs = (
        "binary(string(nullif(id % 500, 0))) AS message_key",
        "binary(string(id)) AS payload",
    )
    return spark.range(start, stop, 1, 7).selectExpr(*select_exprs)


def test_large_partition_is_written_in_parallel_with_contiguous_ordered_offsets(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"), partitions=3)
    with session_settings(spark, {GROUP_LIMIT_SETTING: "250"}):
        assert [
            topic.send(make_numbered_messages(spark, start, start + 3000))
            for start in (0, 3000)
        ] == [3000, 3000]
    select_exprs = (
        "partition_id",
        "offset_id",
        "string(message_key) AS key",
        "int(string(payload)) AS number",
    )
    messages = sorted(
        topic.read(spark)
        .selectExpr(*select_exprs, "_metadata.file_name AS file")
        .collect()
    )
    assert max(Counter(row.file for row in messages).values()) < 500
    sizes = Counter(row.partition_id for row in messages)
    assert [row[:2] for row in messages] == [
        (partition_id, offset)
        for partition_id in range(3)
        for offset in range(sizes[partition_id])
    ]
    assert len({(row.key, row.partition_id) for row in messages}) == 500
    sequence_numbers = sorted(
        (row.number for row in messages), key=lambda number: number % 500
    )
    assert sequence_numbers == [
        number for key in range(500) for number in range(key, 6000, 500)
    ]


def test_stream_reads_sent_files_in_offset_order(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), files_per_batch=1, partitions=1)
    offsets = []
    with session_settings(spark, {GROUP_LIMIT_SETTING: "125"}):
        topic.send(make_numbered_messages(spark, 0, 1000))
    writer = topic.stream(spark).writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer = writer.foreachBatch(
        lambda batch_df, _: offsets.append(rows(batch_df.select("offset_id")))
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(offsets) == 8
    assert [offset for batch in offsets for (offset,) in batch] == list(range(1000))


def test_limit_selects_earliest_orders(clean):
    events_df = build_lifecycle_events(clean["orders"], clean["reviews"], 2)
    assert {row.order_id for row in events_df.collect()} == {"basket", "slow"}
    with pytest.raises(ValueError):
        build_lifecycle_events(clean["orders"], clean["reviews"], 0)


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        create_literal_df(
            spark,
            [(b"basket", VALID_PAYLOAD, "orders", 2, 9, datetime.now(UTC))],
            kafka_schema,
        )
    )
    assert messages_df.schema == SOURCE_SCHEMAS[MESSAGES]
    assert rows(
        validate_messages(messages_df).select("partition_id", "offset_id", "reason")
    ) == [(2, 9, None)]
