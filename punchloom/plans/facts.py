"""Shift facts: every rostered shift with its employee, policy and punch stats."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns
from punchloom.operators.lookups import (
    deduplicate_employees_with_counts,
    deduplicate_policies_with_counts,
    join_employees,
    join_shift_policy,
)
from punchloom.operators.matching import deduplicate_with_counts, compute_punch_stats
from punchloom.operators.rules import net_duration
from punchloom.sources.tables import Tables

FACT_TABLES = ("roster", "punches", "shift_policies", "employees")

# Policies that share a code but differ in these settings produce separate fact rows for a shift.
BREAK_SETTINGS = ("deduct_break", "break_minutes")
DAILY_SETTINGS = (*BREAK_SETTINGS, "ot_grace_minutes")
EXCESS_SETTINGS = (*DAILY_SETTINGS, "break_time_applied")

PERSON_SHIFT_COLUMNS = (
    "employee_id",
    "person_id",
    "name",
    "shift_date",
    "shift",
    "expected_in",
    "expected_out",
)
FACT_KEY = (*PERSON_SHIFT_COLUMNS, *DAILY_SETTINGS)
FACT_COLUMNS = (*FACT_KEY, "punch_count", "first_punch", "last_punch", "net_micros")

# Duplicate employee or policy rows collapse into one fact row but multiply its punch count.
WEIGHTED_PUNCH_COUNT = "punch_count * employee_rows * coalesce(policy_rows, 1)"


def facts_from_tallies(
    tallies: DataFrame,
    tables: Tables,
    settings: Sequence[str] = DAILY_SETTINGS,
    holders: DataFrame | None = None,
) -> DataFrame:
    """Join per-shift punch stats (``tallies``) to employees and policies, and add net time.

    The joins run after punches are aggregated, so a shared badge or duplicate policy fans out
    shifts, never raw punches. To include extra employee columns, pass the deduplicated employees
    with their row counts as ``holders``.
    """
    holders = (
        deduplicate_employees_with_counts(tables.employees)
        if holders is None
        else holders
    )
    facts = join_employees(tallies, holders)
    facts = join_shift_policy(
        facts, deduplicate_policies_with_counts(tables.shift_policies, settings)
    )
    facts = facts.withColumns(expr_columns(punch_count=WEIGHTED_PUNCH_COUNT))
    return net_duration(facts.drop("employee_rows", "policy_rows"))


def build_facts(tables: Tables, settings: Sequence[str] = DAILY_SETTINGS) -> DataFrame:
    """Build facts for the full roster, with separate rows for distinct policy ``settings``."""
    tables.open_together(*FACT_TABLES)
    return facts_from_tallies(
        compute_punch_stats(tables.roster, tables.punches), tables, settings
    )


def shift_facts(tables: Tables) -> DataFrame:
    """Return the punch count, first and last punch and net worked time per rostered shift."""
    return build_facts(tables).select(*FACT_COLUMNS)


def empty_punch_stats(roster: DataFrame) -> DataFrame:
    """Return placeholder punch stats for a roster, with zero counts and null timestamps."""
    null_timestamp = "CAST(NULL AS TIMESTAMP_NTZ)"
    shifts = deduplicate_with_counts(roster.filter("employee_id IS NOT NULL")).drop(
        "copies"
    )
    return shifts.withColumns(
        expr_columns(
            punch_count="0L", first_punch=null_timestamp, last_punch=null_timestamp
        )
    )
