"""Exact arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Only subtraction, interval addition and casts to ``date`` are used. Spark's ``timestampdiff``,
``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

# Precedes any real timestamp, so offsets are non-negative and integer division always floors.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def reporting_date(as_of: date | None) -> Column:
    """Return ``as_of`` as a date column, falling back to the session's current date."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. ``lit(datetime)`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def elapsed(start: str, end: str, unit: str) -> str:
    """Return SQL for ``end - start`` in ``unit`` (``MICROSECOND`` to ``DAY``), truncated toward zero."""
    return f"((({end}) - ({start})) div INTERVAL 1 {unit})"


def signed_minutes(start: str, end: str) -> str:
    """Return SQL for the minutes from ``start`` to ``end``, rounded toward negative infinity."""
    micros = elapsed(start, end, "MICROSECOND")
    return f"(({micros} - pmod({micros}, {MICROS_PER_MINUTE})) div {MICROS_PER_MINUTE})"


def time_slot(timestamp: str, slot_seconds: int) -> str:
    """Return SQL for the index of the ``slot_seconds``-long time slot containing ``timestamp``."""
    return f"((({timestamp}) - {_ORIGIN}) div INTERVAL {slot_seconds:d} SECONDS)"


def date_of(timestamp: str) -> str:
    return f"CAST({timestamp} AS DATE)"


def midnight(day: str) -> str:
    """Return SQL that truncates a date or timestamp to the start of the day."""
    return f"CAST({date_of(day)} AS TIMESTAMP_NTZ)"


def hour_start(timestamp: str) -> str:
    return f"({midnight(timestamp)} + INTERVAL 1 HOUR * hour({timestamp}))"


def week_start(day: str) -> str:
    """Return SQL for the Monday on or before a date or timestamp."""
    return f"trunc({date_of(day)}, 'week')"


def month_start(day: str) -> str:
    return f"trunc({date_of(day)}, 'month')"


def format_hhmm(minutes: str) -> str:
    """Return SQL that formats minutes as fixed-width ``HH:MM``; 123 hours truncates to ``12``."""
    return (
        f"concat(lpad(({minutes}) div 60, 2, '0'), ':', lpad(({minutes}) % 60, 2, '0'))"
    )


def hours_text(minutes: str) -> str:
    """Return SQL that formats minutes as ``H:MM``, with as many hour digits as needed."""
    return f"concat(({minutes}) div 60, ':', lpad(({minutes}) % 60, 2, '0'))"


def parse_hhmm(text: str) -> str:
    """Return SQL that parses an ``HH:MM`` or ``H:MM`` string into total minutes."""
    return f"(bigint(split_part({text}, ':', 1)) * 60 + bigint(split_part({text}, ':', 2)))"
