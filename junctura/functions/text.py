"""Clean manually edited text fields and parse them into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    when,
)

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"

# Placeholder for a missing name or id.
UNKNOWN = "UNKNOWN"

# Lowercase strings that parse as true.
TRUE_VALUES = ("true", "1", "yes", "t")


def trim_whitespace(cell: Column | str) -> Column:
    """Trim ASCII whitespace from both ends. Non-breaking and other Unicode spaces are preserved."""
    return btrim(cell, lit(ASCII_WHITE_SPACE))


def fill_unknown(cell: Column | str) -> Column:
    return coalesce(cell, lit(UNKNOWN))


def clean_text(cell: Column | str) -> Column:
    """Trim whitespace and replace null with UNKNOWN. A blank value becomes an empty string."""
    return fill_unknown(trim_whitespace(cell))


def digits_only(cell: Column | str) -> Column:
    """Extract all ASCII digits as a single integer, so ``CAM-10,007`` becomes 10007.

    Returns 0 for null, for text without digits and on 64-bit overflow.
    """
    digits = concat(lit("0"), regexp_replace(cell, "[^0-9]+", ""))
    return coalesce(digits.try_cast("bigint"), lit(0))


def to_flag(cell: Column | str) -> Column:
    """Return true for any of ``TRUE_VALUES`` (case-insensitive); false for null or other values."""
    return coalesce(lower(trim_whitespace(cell)).isin(*TRUE_VALUES), lit(False))


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; return null for any other text."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
