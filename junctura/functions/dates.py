"""Date and timestamp helpers. Timestamps are timezone-naive, so every day has 24 hours."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    from_json,
    lit,
    regexp_extract,
    replace,
    struct,
    timestamp_add,
    to_json,
    when,
)

_YEAR = r"(?!0000)\d{4}"

# Regexes for the timestamp formats used in camera exports.
TIME_FORMAT_PATTERNS = {
    "month_first": rf"^\d\d/\d\d/{_YEAR} (0[1-9]|1[0-2]):\d\d:\d\d [AP]M\z",
    "iso": rf"^{_YEAR}-\d\d-\d\dT\d\d:\d\d:\d\d\z",
    "iso_space": rf"^{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z",
    "date_only": rf"^{_YEAR}-\d\d-\d\d\z",
}

# Lenient formats: month, day and hour may have one digit, and seconds may be absent or fractional.
_MINUTES_SECONDS = r":\d\d(?::\d\d(?:\.\d{1,6})?)?"
_LOOSE_ISO = rf"^{_YEAR}-\d\d?-\d\d?[T ]\d\d?{_MINUTES_SECONDS}\z"
_LOOSE_MONTH_FIRST = (
    rf"^(\d\d?)/(\d\d?)/({_YEAR}) (0?[1-9]|1[0-2])({_MINUTES_SECONDS}) [AP]M\z"
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which has the same value in every session time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def format_iso_timestamp(timestamp: Column) -> Column:
    """A wall-clock time as ``2025-02-03T13:15:00``.

    ``date_format`` would pass through the session zone and move times in a daylight-saving gap.
    """
    return replace(timestamp.cast("string"), lit(" "), lit("T"))


def make_valid_date(year: str, month: str, day: str) -> Column:
    """Build a date from the named columns, or null if it is invalid or outside years 1 to 9999.

    Validating the parts first is much cheaper than letting a date function fail.
    """
    is_leap = f"{year} % 4 = 0 AND ({year} % 100 != 0 OR {year} % 400 = 0)"
    last_day = (
        f"if({month} = 2, 28 + int({is_leap}), if({month} IN (4, 6, 9, 11), 30, 31))"
    )
    is_valid = f"""{year} >= 1 AND {year} <= 9999 AND {month} >= 1 AND {month} <= 12
        AND {day} >= 1 AND {day} <= {last_day}"""
    return expr(f"CASE WHEN {is_valid} THEN make_date({year}, {month}, {day}) END")


def hour_start(date: Column, hour: Column | str) -> Column:
    """Return the timestamp ``hour`` hours after midnight on ``date``."""
    return timestamp_add("HOUR", hour, date.cast("timestamp_ntz"))


def detect_time_format(text: Column) -> Column:
    """Return the name of the matching format in ``TIME_FORMAT_PATTERNS``, or null."""
    return coalesce(
        *(when(text.rlike(regex), name) for name, regex in TIME_FORMAT_PATTERNS.items())
    )


def parse_time(text: Column, time_format: Column) -> Column:
    """Parse a timestamp in the format given by ``detect_time_format``; return null if invalid."""
    hour = text.substr(12, 2).try_cast("int") % 12 + when(
        text.endswith("PM"), 12
    ).otherwise(0)
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    year_first = concat(iso_date, lit(" "), hour.cast("string"), text.substr(14, 6))
    iso_text = when(time_format == "month_first", year_first).when(
        time_format.isNotNull(), text
    )
    return iso_text.try_cast("timestamp_ntz")


def parse_loose_time(text: Column) -> Column:
    """The time in a text like ``2025-2-3 9:15`` or ``2/3/2025 1:15:00.5 PM``, or else null."""
    parts = (regexp_extract(text, _LOOSE_MONTH_FIRST, group) for group in range(1, 6))
    month, day, year, hour, min_sec = parts
    hour = hour.try_cast("int") % 12 + when(text.endswith("PM"), 12).otherwise(0)
    year_first = concat(
        concat_ws("-", year, month, day), lit(" "), hour.cast("string"), min_sec
    )
    return (
        when(text.rlike(_LOOSE_ISO), text)
        .otherwise(year_first)
        .try_cast("timestamp_ntz")
    )


def parse_pattern(text: Column, pattern: str) -> Column:
    """Parse a timestamp with a Spark datetime pattern; return null if it does not match.

    Uses a JSON round trip because only the file format parsers can apply a pattern without
    raising on bad input or involving a time zone.
    """
    json_text = to_json(struct(text.alias("time")))
    return from_json(json_text, "time timestamp_ntz", {"timestampNTZFormat": pattern})[
        "time"
    ]
