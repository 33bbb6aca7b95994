"""Parsing of CSV text stored in a column, since `from_csv` reads only one record per value.

Fields are delimited by commas and records by LF or CRLF. A field that starts with a double quote is
quoted, escapes quotes by doubling them and may span lines. Backslashes are not escape characters.
"""

from pyspark.sql.types import DecimalType, DoubleType, NumericType

from marketmill.functions.sql import Sql, literal
from marketmill.functions.text import full_match

BYTE_ORDER_MARK = "\ufeff"

# All repetition is possessive, so matching takes linear time and constant stack space for any field length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_COMPLETE_FIELDS = rf'(?:(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+'
_UNCLOSED_QUOTE = rf'{_COMPLETE_FIELDS}"{_INSIDE_QUOTES}\z'
_NUMBER = r"[+-]?+(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?+[0-9]++))?+"


def utf8_text(content: Sql) -> Sql:
    """Decode bytes as UTF-8 and strip a leading byte order mark. Return null for invalid UTF-8."""
    text = f"try_validate_utf8(CAST({content} AS string))"
    return f"substr({text}, IF(startswith({content}, X'{BYTE_ORDER_MARK.encode().hex()}'), 2, 1))"


def has_quotes(text: Sql) -> Sql:
    """Check whether the text contains double quotes. If not, it can be split on delimiters, which is much faster."""
    return f"""contains({text}, '"')"""


def csv_records(text: Sql) -> Sql:
    """Split CSV text into raw records, including the header and skipping empty lines."""
    lines = rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"
    return f"IF({has_quotes(text)}, regexp_extract_all({text}, {literal(_RECORD)}, 0), {lines})"


def csv_fields(record: Sql) -> Sql:
    """Split a record into raw fields, preserving quotes."""
    regex_fields = (
        f"regexp_extract_all(concat(',', {record}), {literal(f',({_FIELD})')}, 1)"
    )
    return f"IF({has_quotes(record)}, {regex_fields}, split({record}, ','))"


def csv_value(field: Sql) -> Sql:
    """Unquote and unescape a raw field. Return null if it is empty, whether quoted or not."""
    pattern = literal(rf'(?s)\A"({_INSIDE_QUOTES})"(.*)')
    quoted_text, suffix = (
        f"regexp_extract({field}, {pattern}, {group})" for group in (1, 2)
    )
    return f"""nullif(IF(startswith({field}, '"'), concat(replace({quoted_text}, '""', '"'), {suffix}), {field}), '')"""


def ends_inside_quotes(text: Sql, starts_inside: bool = False) -> Sql:
    """Check whether a record or line ends inside an unterminated quoted field."""
    pattern = (
        rf'\A{_INSIDE_QUOTES}(?:\z|"[^,]*+,{_UNCLOSED_QUOTE})'
        if starts_inside
        else rf"\A{_UNCLOSED_QUOTE}"
    )
    return f"({text} RLIKE {literal(pattern)})"


def parse_exact_number(text: Sql, data_type: NumericType) -> Sql:
    """Parse a number in ASCII digits with an optional sign, fraction and exponent. Return null for other text.

    Also return null, instead of rounding as a cast would, if an integer or decimal type cannot represent it exactly.
    """
    is_number = full_match(text, _NUMBER)
    type_name = data_type.simpleString()
    if isinstance(data_type, DoubleType):
        return f"IF({is_number}, try_cast({text} AS double), NULL)"
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    is_plain = full_match(
        text, "-?[0-9]++" + (rf"(?:\.[0-9]{{1,{scale}}})?" if scale else "")
    )
    integer_part, fraction, exponent = (
        f"regexp_extract({text}, {literal(_NUMBER)}, {group})" for group in (1, 2, 3)
    )
    significant_length = (
        f"length(trim(TRAILING '0' FROM concat({integer_part}, {fraction})))"
    )
    required_scale = f"{significant_length} - length({integer_part}) - coalesce(try_cast({exponent} AS double), 0)"
    return f"""CASE WHEN {is_plain} THEN try_cast({text} AS {type_name})
                    WHEN NOT {is_number} THEN NULL
                    WHEN {significant_length} = 0 THEN CAST(0 AS {type_name})
                    WHEN {required_scale} <= {scale} THEN try_cast(try_cast({text} AS decimal(38, {scale})) AS {type_name}) END"""
