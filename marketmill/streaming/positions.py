"""Split a batch of messages at a position, ordered by topic, partition and offset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from marketmill.functions.sql import Sql, literal, named

POSITION_COLUMNS = ("topic", "partition_id", "offset_id")
RANGES_PER_PASS = 4096


def at_or_before(position: Sequence) -> Sql:
    """Build a predicate matching messages at or before `position`. Nulls sort first.

    It compares plain columns with literals so that it can be pushed down to a Parquet scan.
    """
    topic, partition, offset = position
    predicate = f"offset_id IS NULL OR offset_id <= {offset}L"
    for column, value in (("partition_id", partition), ("topic", literal(topic))):
        predicate = f"{column} IS NULL OR {column} < {value} OR {column} = {value} AND ({predicate})"
    return f"({predicate})"


def get_offset_ranges(messages: DataFrame, **extra_keys: Sql) -> list[Row]:
    """Return each partition's `low` and `high` offsets and `size`, optionally subgrouped by `extra_keys`."""
    aggregates = named(low="min(offset_id)", high="max(offset_id)", size="count(*)")
    return (
        messages.groupBy("topic", "partition_id", *named(**extra_keys))
        .agg(*aggregates)
        .collect()
    )


def find_nth_position(
    messages: DataFrame, rank: int, offset_ranges: Sequence[Row]
) -> list:
    """Return the position of the message at the 1-based `rank`, which must not exceed the message count.

    Avoids sorting the messages by repeatedly narrowing the per-partition ranges from `get_offset_ranges`.
    """
    while True:
        for candidate in sorted(offset_ranges):
            if rank <= candidate.size:
                break
            rank -= candidate.size
        if candidate.low == candidate.high:
            return [candidate.topic, candidate.partition_id, candidate.low]
        messages = messages.filter(
            f"topic = {literal(candidate.topic)} AND partition_id = {candidate.partition_id}"
            f" AND offset_id BETWEEN {candidate.low} AND {candidate.high}"
        )
        bucket_width = (candidate.high - candidate.low) // RANGES_PER_PASS + 1
        offset_ranges = get_offset_ranges(
            messages, step=f"(offset_id - ({candidate.low})) DIV {bucket_width}"
        )
