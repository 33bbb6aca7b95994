"""Left join cardinality checks that do not execute the join."""

from functools import partial

from pyspark.sql import DataFrame

from marketmill.errors import DataError
from marketmill.functions.numbers import count_sum
from marketmill.functions.sql import identifier, named
from marketmill.session import run_concurrently


def analyze_join_cardinality(
    left: DataFrame, left_key: str, right: DataFrame, right_key: str
) -> DataFrame:
    """Return one row with the join's `relationship`, `left_rows`, exact `joined_rows`, `largest_fan_out` and `accepted`.

    Both sides are counted by key in a single aggregation, so hot keys are reduced before the shuffle and the joined
    rows are never produced. Null keys never match. A join is accepted if all right keys are non-null and unique.
    """
    combined_df = left.select(*named(key=identifier(left_key), is_left="true")).union(
        right.select(*named(key=identifier(right_key), is_left="false"))
    )
    key_counts = combined_df.groupBy("key").agg(
        *named(lefts="count_if(is_left)", rights="count_if(NOT is_left)")
    )
    match_count = "IF(key IS NULL OR lefts = 0, 0, rights)"
    cardinalities = (
        f"IF(count_if(key IS NOT NULL AND {side} > 1) > 0, 'many', 'one')"
        for side in ("lefts", "rights")
    )
    return key_counts.agg(
        *named(
            relationship=f"concat_ws('_to_', {', '.join(cardinalities)})",
            left_rows=count_sum("lefts"),
            joined_rows=count_sum(f"lefts * greatest({match_count}, 1)"),
            largest_fan_out=f"coalesce(max({match_count}), 0)",
            accepted="count_if(rights > int(key IS NOT NULL)) = 0",
        )
    )


def validate_lookup_keys(**tables: tuple[DataFrame, str]) -> None:
    """Raise `DataError` unless each table's join key is non-null and unique, so lookups cannot fan out."""

    def has_valid_key(df: DataFrame, key: str) -> bool:
        return analyze_join_cardinality(df.limit(0), key, df, key).first().accepted

    checks = {
        f"{name}.{key}": partial(has_valid_key, df, key)
        for name, (df, key) in tables.items()
    }
    spark = next(iter(tables.values()))[0].sparkSession
    if invalid_keys := [
        label
        for label, accepted in run_concurrently(spark, checks).items()
        if not accepted
    ]:
        raise DataError(f"Null or repeated lookup keys in {', '.join(invalid_keys)}")
