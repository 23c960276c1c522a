"""Attendance rules. Each rule adds columns to shift facts without a shuffle.

A shift fact is a rostered shift with its policy settings, ``punch_count``, ``first_punch`` and
``last_punch``; intermediate punches are never used. Durations stay in integer microseconds until
they are floored to minutes, so no result depends on floating point. Each rule accepts a DataFrame
or, for the SQL table functions, a query string.
"""

from punchloom.functions.columns import Rows, add_columns
from punchloom.functions.shifts import (
    EARNS_REGULAR_OVERTIME,
    IS_HOLIDAY,
    IS_REST_DAY,
    IS_WEEKLY_OFF,
)
from punchloom.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    format_hhmm,
    elapsed,
)

# A session is very short below 0.2 hours and very long above 16, after rounding hours to two
# decimal places. These are the equivalent thresholds in exact seconds.
SHORT_SESSION_BELOW_SECONDS = 702
LONG_SESSION_FROM_SECONDS = 57_618

# Monthly grid label for each status code. 'P' (present) shows the worked duration instead.
GRID_LABELS = {"H": "Holiday", "W": "Weekly off", "A": "Absent", "MP": "Missing punch"}

NET_MINUTES = f"(net_micros div {MICROS_PER_MINUTE})"
OVERTIME_MINUTES = "(regular_ot_minutes + holiday_ot_minutes + weekly_off_ot_minutes)"
IS_NEARER_SHIFT_START = (
    "(abs(first_punch - expected_in) <= abs(first_punch - expected_out))"
)

_HAS_MULTIPLE_PUNCHES = "punch_count > 1"
_PUNCH_SPAN_MICROS = elapsed("first_punch", "last_punch", "MICROSECOND")
_REST_CODE = f"CASE WHEN {IS_HOLIDAY} THEN 'H' WHEN {IS_WEEKLY_OFF} THEN 'W' END"
_PUNCH_CODE = "CASE punch_count WHEN 0 THEN 'A' WHEN 1 THEN 'MP' ELSE 'P' END"


def _setting_micros(minutes_col: str, enabled: str = "true") -> str:
    """Return SQL converting a policy setting to microseconds, or to 0 if null or disabled."""
    return f"if({enabled}, bigint(coalesce({minutes_col}, 0)) * {MICROS_PER_MINUTE}, 0)"


def resolve_in_out(facts: Rows) -> Rows:
    """Add ``actual_in`` and ``actual_out``.

    A single punch populates only the column whose planned time is closer, with ties going to
    ``actual_in``. It populates neither if a planned time is missing.
    """
    return add_columns(
        facts,
        actual_in=f"if({_HAS_MULTIPLE_PUNCHES} OR {IS_NEARER_SHIFT_START}, first_punch, NULL)",
        actual_out=f"if({_HAS_MULTIPLE_PUNCHES} OR NOT {IS_NEARER_SHIFT_START}, last_punch, NULL)",
    )


def net_duration(facts: Rows) -> Rows:
    """Add ``net_micros`` (first to last punch minus unpaid break) and formatted ``duration``."""
    break_micros = _setting_micros("break_minutes", "deduct_break")
    net_micros = f"if({_HAS_MULTIPLE_PUNCHES}, greatest({_PUNCH_SPAN_MICROS} - {break_micros}, 0), NULL)"
    return add_columns(
        add_columns(facts, net_micros=net_micros), duration=format_hhmm(NET_MINUTES)
    )


def duration_hours(facts: Rows) -> Rows:
    """Add ``duration_hours``: ``net_micros`` in hours, rounded half up to two decimal places."""
    micros_per_hundredth = MICROS_PER_HOUR // 100
    hundredths = (
        f"(net_micros + {micros_per_hundredth // 2}) div {micros_per_hundredth}"
    )
    return add_columns(
        facts, duration_hours=f"CAST(({hundredths}) * 0.01 AS DEC(12, 2))"
    )


def _with_overtime(facts: Rows, name: str, condition: str, micros: str) -> Rows:
    """Add ``<name>_minutes`` and formatted ``<name>``. Overtime is never null or negative."""
    minutes = f"if({condition} AND {_HAS_MULTIPLE_PUNCHES}, greatest({micros}, 0) div {MICROS_PER_MINUTE}, 0)"
    facts = add_columns(facts, **{f"{name}_minutes": minutes})
    return add_columns(facts, **{name: format_hhmm(f"{name}_minutes")})


def overtime_after_shift(facts: Rows, name: str = "regular_ot") -> Rows:
    """Add regular overtime as the time worked after the planned end plus the grace period."""
    overrun_micros = elapsed("expected_out", "last_punch", "MICROSECOND")
    grace_micros = _setting_micros("ot_grace_minutes")
    return _with_overtime(
        facts, name, EARNS_REGULAR_OVERTIME, f"{overrun_micros} - {grace_micros}"
    )


def overtime_excess_hours(facts: Rows, name: str = "regular_ot") -> Rows:
    """Add regular overtime as the time beyond the planned duration, regardless of when worked."""
    planned_micros = elapsed("expected_in", "expected_out", "MICROSECOND")
    break_micros = _setting_micros("break_minutes", "break_time_applied")
    return _with_overtime(
        facts,
        name,
        EARNS_REGULAR_OVERTIME,
        f"{_PUNCH_SPAN_MICROS} - {break_micros} - {planned_micros}",
    )


def overtime_holiday(facts: Rows) -> Rows:
    """Count all time on a public holiday as overtime, including breaks."""
    return _with_overtime(facts, "holiday_ot", IS_HOLIDAY, _PUNCH_SPAN_MICROS)


def overtime_weekly_off(facts: Rows) -> Rows:
    """Count all time on a weekly day off as overtime, including breaks."""
    return _with_overtime(facts, "weekly_off_ot", IS_WEEKLY_OFF, _PUNCH_SPAN_MICROS)


def overtime_total(facts: Rows) -> Rows:
    """Add ``total_ot``, the sum of regular, holiday and weekly-off overtime."""
    return add_columns(facts, total_ot=format_hhmm(OVERTIME_MINUTES))


def day_type(facts: Rows) -> Rows:
    """Add ``day_type``, a preliminary classification that ignores leave and session length."""
    day_type_sql = f"""
        CASE coalesce({_REST_CODE}, {_PUNCH_CODE})
            WHEN 'H' THEN 'Public Holiday'
            WHEN 'W' THEN 'Weekly Off'
            WHEN 'A' THEN 'Absent'
            ELSE 'OK' END"""
    return add_columns(facts, day_type=day_type_sql)


def daily_status(facts: Rows) -> Rows:
    """Add the daily report's ``status``. Leave applies only to working days without punches.

    Requires ``day_type``, ``actual_in``, ``net_micros``, ``on_leave`` and ``leave_name``. A leave
    type with a null name produces a null status.
    """
    no_punch_status = "if(on_leave, concat('Leave - ', leave_name), day_type)"
    single_punch_status = (
        "if(actual_in IS NULL, 'Missing punch-in', 'Missing punch-out')"
    )
    seconds = f"net_micros div {MICROS_PER_SECOND}"
    multi_punch_status = f"""
        CASE WHEN {seconds} < {SHORT_SESSION_BELOW_SECONDS} THEN 'Very short session'
             WHEN {seconds} >= {LONG_SESSION_FROM_SECONDS} THEN 'Very long session'
             ELSE day_type END"""
    workday_status = f"CASE punch_count WHEN 0 THEN {no_punch_status} WHEN 1 THEN {single_punch_status} ELSE {multi_punch_status} END"
    return add_columns(facts, status=f"if({IS_REST_DAY}, day_type, {workday_status})")


def grid_status_code(facts: Rows) -> Rows:
    """Add the grid's ``status_code``. A rest day keeps its code even if it was worked."""
    return add_columns(facts, status_code=f"coalesce({_REST_CODE}, {_PUNCH_CODE})")


def calendar_status_code(facts: Rows) -> Rows:
    """Add the calendar's ``status_code``. Any punch on a rest day counts as present."""
    rest_day_code = f"if(punch_count = 0, {_REST_CODE}, 'P')"
    return add_columns(
        facts, status_code=f"if({IS_REST_DAY}, {rest_day_code}, {_PUNCH_CODE})"
    )


def grid_cell(days: Rows) -> Rows:
    """Add the grid's ``cell`` from ``on_leave``, ``status_code`` and ``duration``."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{label}'" for code, label in GRID_LABELS.items()
    )
    cell = f"if(on_leave, 'Leave', CASE status_code {when_clauses} ELSE duration END)"
    return add_columns(days, cell=cell)


def calendar_cell(days: Rows) -> Rows:
    """Add the calendar's ``cell``. A day marked present with no net time shows a dash."""
    present_cell = "if(net_micros > 0, duration, '-')"
    return add_columns(
        days,
        cell=f"if(on_leave, 'L', if(status_code = 'P', {present_cell}, status_code))",
    )


def _with_counted_micros(days: Rows, name: str, condition: str) -> Rows:
    return add_columns(days, **{name: f"if({condition}, coalesce(net_micros, 0), 0)"})


def all_hours(days: Rows, name: str = "counted_micros") -> Rows:
    """Count all net time toward the total, including leave and rest days."""
    return _with_counted_micros(days, name, "true")


def workday_hours(days: Rows, name: str = "counted_micros") -> Rows:
    """Count only regular working days toward the total."""
    return _with_counted_micros(days, name, f"NOT (on_leave OR {IS_REST_DAY})")


def non_leave_hours(days: Rows, name: str = "counted_micros") -> Rows:
    """Count all days except leave days toward the total."""
    return _with_counted_micros(days, name, "NOT on_leave")
