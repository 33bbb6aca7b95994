"""Per-group top-N and mode selection that reduces skewed groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marketmill.functions.sql import Sql, identifier, with_named


def top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sql, n: int = 1
) -> DataFrame:
    """Return the first `n` rows per key, ranked by the SQL ORDER BY list `order_by`.

    Spark also applies small row-number limits map-side (`WindowGroupLimit`), so each map task shuffles
    at most `n` rows per key.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(map(identifier, key_cols))} ORDER BY {order_by})"
    return with_named(df, _place=row_number).filter(f"_place <= {n}").drop("_place")


def most_frequent(value: Sql, count: Sql) -> Sql:
    """Build an aggregate that returns the non-null mode from value counts, breaking ties by smallest value."""
    return f"(min(struct(-{count} AS rank, {value} AS value)) FILTER (WHERE {value} IS NOT NULL)).value"
