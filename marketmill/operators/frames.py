"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from marketmill.functions.sql import identifier, with_named


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates.

    A balanced tree of unions avoids plan analysis time that is quadratic in the number of inputs.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There is nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    left = union_all(dfs[:middle], fill_missing)
    right = union_all(dfs[middle:], fill_missing)
    return left.unionByName(right, allowMissingColumns=fill_missing)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size that Spark can read without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_literal_df(spark, [], schema)


def fill_null_counts(df: DataFrame, count_cols: Iterable[str]) -> DataFrame:
    """Replace null counts, such as those left by an outer join, with 0."""
    return with_named(
        df, **{name: f"coalesce({identifier(name)}, 0)" for name in count_cols}
    )


def add_missing_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    groups: Iterable[Sequence],
    count_cols: Iterable[str] = (),
) -> DataFrame:
    """Return one row per entry in `groups`. Groups missing from `df` get 0 in `count_cols` and null elsewhere."""
    groups_df = create_literal_df(
        df.sparkSession, groups, StructType([df.schema[name] for name in key_cols])
    )
    return fill_null_counts(groups_df.join(df, list(key_cols), "left"), count_cols)
