"""Hour-of-day and hour bitmask helpers.

A set of hours is stored as a bitmask in which bit *h* represents hour *h*. Bitmasks merge with
bitwise OR, so unlike a distinct count they support partial aggregation before a shuffle and can
be used as streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    format_string,
    length,
    lit,
    when,
)

HOURS_PER_DAY = 24

# Minimum availability percentage for each status.
STATUS_THRESHOLDS = {"EXCELLENT": 90, "GOOD": 75, "POOR": 50, "CRITICAL": 0}


def hour_bit(hour: Column | str) -> Column:
    """Return a bitmask with only the bit for ``hour`` set."""
    return call_function("shiftleft", lit(1), hour)


def hour_bitmask(hour: Column | str) -> Column:
    """Aggregate the hours in a group into a bitmask."""
    return bit_or(hour_bit(hour))


def last_hour(bitmask: Column) -> Column:
    """Return the latest hour in a non-zero bitmask."""
    return length(F.bin(bitmask)) - 1


def first_hour(bitmask: Column) -> Column:
    """Return the earliest hour in a non-zero bitmask."""
    return last_hour(bitmask.bitwiseAND(-bitmask))


def hour_label(hour: Column) -> Column:
    """Format an hour as a range: ``7:00-8:00`` for hour 7, ``23:00-24:00`` for hour 23."""
    return format_string("%d:00-%d:00", hour, hour + 1)


def availability_status(actual_hours: Column, expected_hours: Column) -> Column:
    """Return the highest status whose threshold the unrounded availability percentage meets."""
    percentage = actual_hours * 100 / expected_hours
    cases = (
        when(percentage >= min_pct, status)
        for status, min_pct in STATUS_THRESHOLDS.items()
    )
    return coalesce(*cases)
