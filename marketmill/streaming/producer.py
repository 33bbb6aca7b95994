"""Replay the batch orders as lifecycle events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.model import PURCHASE_TS, REVIEW_ANSWER_TS
from marketmill.streaming.events import EVENT_TYPES, accepted, serialize_events
from marketmill.streaming.topics import Topic


def build_lifecycle_events(
    orders: DataFrame, reviews: DataFrame, limit: int | None = None
) -> DataFrame:
    """Build one event per non-null lifecycle timestamp of each cleaned order and its review.

    If `limit` is set, only that many of the earliest orders are used. An order's events are contiguous within
    one partition, sorted by time and then type. Out-of-sequence timestamps are replayed as recorded.
    """
    if limit is not None:
        if limit < 1:
            raise ValueError("The limit must be at least 1")
        orders = orders.orderBy(F.asc_nulls_last(PURCHASE_TS), "order_id").limit(limit)
    timelines = orders.join(
        reviews.select("order_id", REVIEW_ANSWER_TS), "order_id", "left"
    )
    event_structs = ", ".join(
        f"struct({ts_column} AS occurred_at, '{event_type}' AS event_type)"
        for event_type, ts_column in EVENT_TYPES.items()
    )
    # Set the partition count explicitly, or AQE would size the stage before each order explodes into five hashed events.
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        timelines.repartition(num_partitions, "order_id")
        .sortWithinPartitions("order_id")
        .selectExpr(
            "order_id", "customer_id", f"inline(sort_array(array({event_structs})))"
        )
        .filter("occurred_at IS NOT NULL")
    )


def publish(events: DataFrame, topic: Topic) -> int:
    """Publish the events that pass consumer validation, keyed by order ID. Return the number of confirmed writes."""
    return topic.send(accepted(serialize_events(events)))
