"""Joins compatible with Spark's skew join optimization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmill.functions.sql import identifier


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on shared column names using null-safe equality, keeping the join key columns from `left`."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"{identifier(name)} <=> {identifier(alias)}"
        for name, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Enrich `df` with a many-to-one join to `lookup_df`. Null join keys never match.

    Adaptive query execution broadcasts `lookup_df` when it is small. Otherwise it splits skewed
    partitions, but only if both sides come directly from a shuffle and no downstream operator relies
    on the join's partitioning. A plain join adjacent to an aggregation on the same key meets neither
    condition. The null-safe comparison hashes differently from the plain key, so it meets both.
    """
    return null_safe_join(
        df, lookup_df.filter(f"{identifier(on)} IS NOT NULL"), [on], how
    )
