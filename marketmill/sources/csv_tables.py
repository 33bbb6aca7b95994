"""Read CSV datasets of any size with a declared schema and detect corrupt input.

Spark's reader is too permissive: it replaces invalid UTF-8 bytes and accepts an unterminated quote in
a truncated file. The raw lines are therefore validated first, in a pass that also detects multiline
fields. If there are none, Spark's reader splits a large file across many tasks. Otherwise it would
need a single task per file, so this module reassembles the records from lines, block by block.
"""

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from marketmill.errors import SourceError
from marketmill.functions.csv_text import (
    csv_fields,
    csv_value,
    ends_inside_quotes,
    parse_exact_number,
    has_quotes,
)
from marketmill.functions.numbers import nan_to_null
from marketmill.functions.sql import Sql, any_of, identifier, literal, named, with_named
from marketmill.model import TEXT, schema
from marketmill.session import parquet_options
from marketmill.sources.scratch import materialize
from marketmill.sources.verified import CSV_DIALECT

# Spark stores the raw record in this column when its field count does not match the header.
_MALFORMED_RECORD_COLUMN = "_uneven_record"

# Each bitmask covers 64 lines. Above this many masks, a shuffle join replaces the broadcast join.
MAX_BROADCAST_MASKS = 2_000_000


@dataclass(frozen=True)
class CsvTable:
    """The typed rows of a CSV dataset. Bad records are counted during an action on `rows`, without an extra scan."""

    rows: DataFrame
    _bad_records: Observation

    def faults(self) -> list[str]:
        """Return record validation errors. Blocks until the first action on `rows`, which must read all columns."""
        return [
            f"{count} records {error}"
            for error, count in self._bad_records.get.items()
            if count
        ]


def read_csv(
    spark: SparkSession, path: str, declared_schema: StructType | None
) -> CsvTable:
    """Read a CSV file or a directory of files with identical headers. Without a declared schema, all columns are strings.

    Columns are matched by name, in any order. Empty fields, NaN and missing trailing fields become
    null; all other text is preserved exactly. Numbers are never rounded to fit their column type.
    """
    lines = spark.read.text(path, lineSep="\n")
    header_line = lines.filter(r"value NOT IN ('', '\r')").first()
    if header_line is None:
        raise SourceError("has no header")
    is_multiline = _inspect_lines(lines)
    header = next(csv.reader([header_line.value]))
    declared_schema = declared_schema or schema(**dict.fromkeys(header, TEXT))
    if invalid_cols := [
        name for name in declared_schema.names if header.count(name) != 1
    ]:
        raise SourceError(f"lacks or repeats the columns {', '.join(invalid_cols)}")

    is_crlf = header_line.value.endswith("\r")
    raw_df = (
        _parse_multiline_fields(lines, header)
        if is_multiline
        else _read_fields(spark, path, header, is_crlf)
    )
    cast_exprs = {
        field.name: _cast_field(identifier(field.name), field.dataType)
        for field in declared_schema
    }
    cast_failed_expr = any_of(
        f"{identifier(name)} IS NOT NULL AND {expr} IS NULL"
        for name, expr in cast_exprs.items()
    )
    flagged_df = raw_df.select(
        *named(
            **cast_exprs,
            _mistyped=cast_failed_expr,
            _too_long=f"size({csv_fields(_MALFORMED_RECORD_COLUMN)}) > {len(header)}",
        )
    )
    error_count_aggs = {
        "have more fields than the header": "count_if(_too_long)",
        "hold a value that does not fit its column": "count_if(_mistyped)",
    }
    bad_records = Observation()
    typed_df = flagged_df.observe(bad_records, *named(**error_count_aggs)).drop(
        "_mistyped", "_too_long"
    )
    return CsvTable(nan_to_null(typed_df), bad_records)


def _cast_field(expr: Sql, data_type: DataType) -> Sql:
    if isinstance(data_type, (IntegralType, DecimalType)):
        return parse_exact_number(f"trim({expr})", data_type)
    return f"try_cast({expr} AS {data_type.simpleString()})"


def _read_fields(
    spark: SparkSession, path: str, header: list[str], is_crlf: bool
) -> DataFrame:
    """Read single-line records as string columns. Only LF ends a line, so a bare CR is preserved as data."""
    options = {
        **CSV_DIALECT,
        "multiLine": False,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": _MALFORMED_RECORD_COLUMN,
    }
    source_cols = spark.read.options(**options).csv(path).columns if is_crlf else header
    raw_df = spark.read.options(**options).csv(
        path, schema(**dict.fromkeys([*source_cols, _MALFORMED_RECORD_COLUMN], TEXT))
    )
    if not is_crlf:
        return raw_df
    strip_cr_expr = (
        rf"nullif(regexp_replace({identifier(header[-1])}, r'\r\z', ''), '')"
    )
    records = raw_df.toDF(*header, _MALFORMED_RECORD_COLUMN).filter(
        rf"{_MALFORMED_RECORD_COLUMN} IS NULL OR btrim({_MALFORMED_RECORD_COLUMN}, '\r\n') != ''"
    )
    return with_named(records, **{header[-1]: strip_cr_expr})


def _parse_multiline_fields(lines: DataFrame, header: list[str]) -> DataFrame:
    """Parse records that may span multiple lines into string columns."""
    annotated_lines = materialize(
        _annotate_lines(lines), **parquet_options(lines.sparkSession)
    )
    records = with_named(
        _assemble_records(annotated_lines),
        record=r"regexp_replace(record, r'\r\z', '')",
    )
    parsed_records = with_named(records, fields=csv_fields("record"))
    header_names_expr = (
        f"transform(fields, field -> coalesce({csv_value('field')}, ''))"
    )
    if not parsed_records.filter(
        f"is_header AND {header_names_expr} != array({', '.join(map(literal, header))})"
    ).isEmpty():
        raise SourceError("has files with different headers")
    column_exprs = {
        name: csv_value(f"get(fields, {index})") for index, name in enumerate(header)
    }
    column_exprs[_MALFORMED_RECORD_COLUMN] = (
        f"IF(size(fields) > {len(header)}, record, NULL)"
    )
    return parsed_records.filter("NOT is_header").select(*named(**column_exprs))


def _assemble_records(annotated_lines: DataFrame) -> DataFrame:
    """Reassemble lines into one row per `record`, with an `is_header` flag. Blank lines between records are dropped.

    Most records are a single line. Bitmasks identify headers and multiline records, so only their text is shuffled.
    """
    annotated_lines = with_named(annotated_lines, is_blank=r"value IN ('', '\r')")
    record_numbers = materialize(_assign_record_numbers(annotated_lines.drop("value")))
    masks = record_numbers.groupBy(*named(word="line DIV 64")).agg(
        *named(mask="bit_or(shiftleft(1L, int(line % 64)))")
    )
    if annotated_lines.count() <= 64 * MAX_BROADCAST_MASKS:
        masks = F.broadcast(masks)
    with_masks = with_named(annotated_lines, word="line DIV 64").join(
        masks, "word", "left"
    )
    lines = with_named(with_masks, is_piece="getbit(mask, int(line % 64)) <=> 1")
    concat_lines_agg = named(
        record=r"array_join(sort_array(collect_list(struct(block, line, value))).value, '\n')"
    )
    assembled_records = (
        lines.filter("is_piece")
        .join(record_numbers, "line")
        .groupBy("file", "number")
        .agg(*concat_lines_agg)
    )
    single_line_records = lines.filter("NOT (is_piece OR is_blank)").select(
        *named(record="value", is_header="false")
    )
    return single_line_records.unionByName(
        assembled_records.select("record", *named(is_header="number = 1"))
    )


def _assign_record_numbers(annotated_lines: DataFrame) -> DataFrame:
    """Map each `line` of a header or multiline record to its 1-based record `number` within the file.

    Window partitions stay bounded: one row per block at file level, and one block's lines at block level.
    """
    block_keys = ["file", "block"]
    block_states = _with_start_quote_state(
        _combine_quote_states(annotated_lines, block_keys, "line"),
        ["file"],
        "block",
        first="false",
    )
    with_block_state = annotated_lines.join(
        F.broadcast(block_states.select(*block_keys, *named(block_inside="inside"))),
        block_keys,
    )
    lines = _with_start_quote_state(
        with_block_state, block_keys, "line", first="block_inside"
    ).filter("inside OR NOT is_blank")
    records_started_expr = (
        "count_if(NOT inside) OVER (PARTITION BY file, block ORDER BY line)"
    )
    record_exprs = named(
        is_whole="NOT (inside OR ends_open)", begun=records_started_expr
    )
    lines = materialize(lines.select(*block_keys, "line", *record_exprs))
    block_offset_expr = (
        "sum(max(begun)) OVER (PARTITION BY file ORDER BY block) - max(begun)"
    )
    block_offsets = lines.groupBy(*block_keys).agg(*named(earlier=block_offset_expr))
    numbered_lines = with_named(
        lines.join(F.broadcast(block_offsets), block_keys), number="earlier + begun"
    )
    return numbered_lines.filter("NOT is_whole OR number = 1").select("line", "number")


def _with_start_quote_state(
    segments: DataFrame, partition_cols: list[str], order_col: str, first: Sql
) -> DataFrame:
    """Flag whether each segment (line or block) starts `inside` quotes. `first` is the initial state of each partition."""
    preceding_window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_toggle_count = with_named(
        segments, flips=f"count_if(ends_open) {preceding_window}"
    )
    toggles_at_reset_expr = (
        f"coalesce(max(IF(settles, flips, NULL)) {preceding_window}, -int({first}))"
    )
    return with_named(
        with_toggle_count, inside=f"(flips - {toggles_at_reset_expr}) % 2 = 1"
    )


def _annotate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's position (file, block and line ID) and the flags that `_combine_quote_states` aggregates."""
    position_exprs = named(
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        line="monotonically_increasing_id()",
    )
    has_quotes_expr = has_quotes("value")
    flagged_lines = with_named(
        lines.select("value", *position_exprs),
        damaged="NOT is_valid_utf8(value)",
        ends_open=f"{has_quotes_expr} AND {ends_inside_quotes('value')}",
    )
    resets_state_expr = f"{has_quotes_expr} AND ends_open = {ends_inside_quotes('value', starts_inside=True)}"
    return with_named(flagged_lines, settles=resets_state_expr, spans_lines="ends_open")


def _inspect_lines(lines: DataFrame) -> bool:
    """Raise if a file is not valid UTF-8 or ends inside quotes. Return whether a quoted field may span lines."""
    block_states = _combine_quote_states(
        _annotate_lines(lines).filter(f"{has_quotes('value')} OR damaged"),
        ["file", "block"],
        "line",
    )
    file_states = _combine_quote_states(block_states, ["file"], "block")
    summary = file_states.agg(
        *named(
            **{
                flag: f"bool_or({flag})"
                for flag in ("damaged", "ends_open", "spans_lines")
            }
        )
    ).first()
    if summary.damaged or summary.ends_open:
        raise SourceError(
            "is not valid UTF-8" if summary.damaged else "ends inside a quoted field"
        )
    return bool(summary.spans_lines)


def _combine_quote_states(
    segments: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Aggregate the flags of consecutive text segments: lines into blocks, or blocks into files.

    `ends_open` means a segment ends inside quotes if it starts outside them. `settles` means it resets
    the quote state: its end state is the same regardless of its start state. Each segment after the
    last reset either preserves or toggles the state.
    """
    last_reset_expr = f"max(IF(settles, {order_col}, NULL)) OVER (PARTITION BY {', '.join(partition_cols)})"
    flag_aggs = {
        flag: f"bool_or({flag})" for flag in ("damaged", "settles", "spans_lines")
    }
    ends_open_expr = (
        f"count_if(ends_open AND {order_col} >= coalesce(last_settled, 0)) % 2 = 1"
    )
    return (
        with_named(segments, last_settled=last_reset_expr)
        .groupBy(*partition_cols)
        .agg(*named(**flag_aggs, ends_open=ends_open_expr))
    )
