"""Expressions for timezone-naive timestamps. All results are independent of the session time zone."""

from marketmill.functions.sql import Sql
from marketmill.functions.text import full_match

SECONDS_PER_DAY = 86400

# A cast alone would also accept date-only values, time zones and surrounding whitespace.
_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_EXPORT_TIME = f"{_DATE} {_CLOCK}"
_ISO_TIME = rf"{_DATE}T{_CLOCK}(?:\.\d{{1,6}})?"


def parse_time(text: Sql) -> Sql:
    """Parse a `YYYY-MM-DD HH:MM:SS` timestamp. Return null for other formats and invalid dates."""
    return (
        f"IF({full_match(text, _EXPORT_TIME)}, try_cast({text} AS timestamp_ntz), NULL)"
    )


def is_unparsable_time(text: Sql) -> Sql:
    """Check whether the text is non-null and cannot be parsed by `parse_time`."""
    return f"({text} IS NOT NULL AND {parse_time(text)} IS NULL)"


def parse_iso_time(text: Sql) -> Sql:
    """Parse a `YYYY-MM-DDTHH:MM:SS` timestamp with up to six fractional digits. Return null for anything else."""
    return f"IF({full_match(text, _ISO_TIME)}, try_cast({text} AS timestamp_ntz), NULL)"


def iso_text(timestamp: Sql) -> Sql:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SS`, adding six fractional digits if the microseconds are non-zero."""
    text = f"replace(CAST({timestamp} AS string), ' ', 'T')"
    return f"IF(contains({text}, '.'), rpad({text}, {len('YYYY-MM-DDTHH:MM:SS.ffffff')}, '0'), {text})"


def day_of(timestamp: Sql) -> Sql:
    return f"CAST({timestamp} AS date)"


def month_start(timestamp: Sql) -> Sql:
    """Return the first day of the month as a date."""
    return f"trunc({day_of(timestamp)}, 'month')"


def date_key(timestamp: Sql) -> Sql:
    """Return the date as a YYYYMMDD integer."""
    return f"(year({timestamp}) * 10000 + month({timestamp}) * 100 + day({timestamp}))"


def elapsed_seconds(start: Sql, end: Sql) -> Sql:
    """Return the signed duration from `start` to `end` in whole seconds."""
    return f"CAST({end} - {start} AS bigint)"


def elapsed_days(start: Sql, end: Sql) -> Sql:
    """Return the signed duration from `start` to `end` in fractional days, assuming 24-hour days."""
    return f"({elapsed_seconds(start, end)} / {SECONDS_PER_DAY})"


def calendar_days(start: Sql, end: Sql) -> Sql:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return f"datediff({day_of(end)}, {day_of(start)})"


def months_apart(start: Sql, end: Sql) -> Sql:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def is_strictly_before(first: Sql, second: Sql) -> Sql:
    """Check whether `first` is strictly before `second`. Return false if either is null."""
    return f"coalesce({first} < {second}, false)"
