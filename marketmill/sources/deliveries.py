"""Validate and read the small CSV files delivered by shops, stored as one row of binary content per file."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from marketmill.functions.csv_text import (
    csv_fields,
    csv_records,
    csv_value,
    ends_inside_quotes,
    utf8_text,
)
from marketmill.functions.sql import (
    Sql,
    any_of,
    identifier,
    literal,
    named,
    with_pushdown_barrier,
    with_named,
)
from marketmill.functions.text import full_match
from marketmill.functions.times import parse_time
from marketmill.model import INT, TABLES, TEXT, TIMESTAMP_NTZ
from marketmill.operators.joins import lookup_join
from marketmill.sources.scratch import materialize

_EXPECTED_DATASETS = f"array({', '.join(map(literal, sorted(TABLES)))})"

# SQL expression for a file's column names, evaluated on the output of `split_into_records`.
HEADER = f"transform({csv_fields('records[0]')}, field -> {csv_value('field')})"


def split_into_records(files_df: DataFrame) -> DataFrame:
    """Add each file's `records` (header first) and a `fault` column with the parse error, if any."""
    records_df = with_named(
        with_named(files_df, text=utf8_text("content")), records=csv_records("text")
    )
    field_counts_df = with_named(
        records_df, widths=f"transform(records, record -> size({csv_fields('record')}))"
    )
    error_expr = f"""CASE WHEN records IS NULL THEN 'is not valid UTF-8'
                     WHEN size(records) = 0 THEN 'has no header'
                     WHEN {ends_inside_quotes("element_at(records, -1)")} THEN 'ends inside a quoted field'
                     WHEN array_max(widths) > widths[0] THEN 'has a record with more fields than the header' END"""
    return with_pushdown_barrier(
        with_named(field_counts_df, fault=error_expr).drop("text", "widths"),
        ["records", "fault"],
    )


def check_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the status, error, record count and hash of each expected or present dataset per delivery.

    A delivery is valid only if all of its datasets are, so an unreadable CSV file fails the delivery
    even if that file is not expected.
    """
    metadata_columns = named(
        dataset="IF(endswith(file_name, '.csv'), left(file_name, length(file_name) - length('.csv')), NULL)",
        status="IF(fault IS NULL, 'ok', 'unreadable')",
        record_count="bigint(IF(fault IS NULL, size(records) - 1, NULL))",
        sha256="sha2(content, 256)",
    )
    metadata_df = materialize(
        split_into_records(files_df).select("delivery_id", *metadata_columns, "fault")
    )
    received_datasets_expr = (
        f"collect_set(IF(array_contains({_EXPECTED_DATASETS}, dataset), dataset, NULL))"
    )
    deliveries_df = metadata_df.groupBy("delivery_id").agg(
        *named(
            absent=f"array_except({_EXPECTED_DATASETS}, {received_datasets_expr})",
            readable="bool_and(dataset IS NULL OR fault IS NULL)",
        )
    )
    delivery_status_df = deliveries_df.select(
        "delivery_id", *named(delivery_ok="readable AND size(absent) = 0")
    )
    present_df = lookup_join(
        metadata_df.filter("dataset IS NOT NULL"), delivery_status_df, "delivery_id"
    )
    missing_df = deliveries_df.select(
        "delivery_id",
        *named(
            dataset="explode(absent)",
            status="'missing'",
            fault="'is missing'",
            delivery_ok="false",
        ),
    )
    return present_df.unionByName(missing_df, allowMissingColumns=True)


def faulty_deliveries(manifest_df: DataFrame) -> DataFrame:
    """Return one row per failed delivery, so that all errors can be reported to the shop at once.

    `faults` lists the errors for the nine expected files. Other unreadable files are only counted,
    since their number is unbounded.
    """
    is_expected = f"array_contains({_EXPECTED_DATASETS}, dataset)"
    aggregations = named(
        faults=f"sort_array(collect_list(IF({is_expected}, concat(dataset, '.csv ', fault), NULL)))",
        other_unreadable_files=f"count_if(NOT {is_expected})",
    )
    return (
        manifest_df.filter("fault IS NOT NULL")
        .groupBy("delivery_id")
        .agg(*aggregations)
    )


def read_records(
    files_df: DataFrame, schema: StructType, cast_value: Callable[[Sql, DataType], Sql]
) -> DataFrame:
    """Parse the readable files from `split_into_records` into one typed row per record.

    Fields are matched to columns by name, in any order, and `record_number` starts at 1 in each file.
    `has_bad_value` is set when `cast_value` turns a non-null string into null.
    """
    column_indexes = ", ".join(
        f"int(array_position(header, {literal(name)})) - 1" for name in schema.names
    )
    readable_df = with_named(files_df.filter("fault IS NULL"), header=HEADER)
    records_df = with_named(readable_df, places=f"array({column_indexes})").selectExpr(
        "delivery_id", "places", "posexplode(records) AS (record_number, record)"
    )
    fields_df = with_named(
        records_df.filter("record_number > 0"), fields=csv_fields("record")
    )
    raw_exprs = {
        name: csv_value(f"get(fields, places[{index}])")
        for index, name in enumerate(schema.names)
    }
    cast_exprs = {
        field.name: cast_value(identifier(field.name), field.dataType)
        for field in schema
    }
    cast_failed = any_of(
        f"{identifier(name)} IS NOT NULL AND {expr} IS NULL"
        for name, expr in cast_exprs.items()
    )
    return with_named(fields_df, **raw_exprs).select(
        "delivery_id",
        *named(
            record_number="bigint(record_number)",
            **cast_exprs,
            has_bad_value=cast_failed,
        ),
    )


def lenient_value(text: Sql, kind: DataType) -> Sql:
    """Cast `text` to type `kind`, returning null on failure so that one bad value does not reject the whole file."""
    if kind == TEXT:
        return text
    if kind == TIMESTAMP_NTZ:
        return parse_time(text)
    cast_expr = f"try_cast({text} AS {kind.simpleString()})"
    return (
        f"IF({full_match(text, '[0-9]{1,9}')}, {cast_expr}, NULL)"
        if kind == INT
        else cast_expr
    )
