"""Lookup joins for badge holders and shift policies.

These joins use no broadcast hints. Spark broadcasts a side whose measured size is below the
threshold, which always holds for policies, and shuffles employees once they exceed it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import normalize_shift_code
from punchloom.operators.skew import join_summary

UNASSIGNED = "Unassigned"

_NUM_SALT_BUCKETS = 16


def join_employees(roster: DataFrame, employees: DataFrame) -> DataFrame:
    """Join roster rows to their badge holders, dropping unknown badges."""
    return roster.join(employees, "employee_id")


def with_policy_code(shift_policies: DataFrame) -> DataFrame:
    """Replace ``shift_code`` with ``policy_code``, the normalized join key for shifts."""
    normalized = shift_policies.withColumns(
        expr_columns(policy_code=normalize_shift_code("shift_code"))
    )
    return normalized.drop("shift_code")


def join_shift_policy(
    roster: DataFrame, policies: DataFrame, code: str = "shift"
) -> DataFrame:
    """Add the settings of each policy whose ``policy_code`` matches ``code``, or nulls if none."""
    join_condition = F.expr(f"{normalize_shift_code(code)} = policy_code")
    return roster.join(policies, join_condition, "left").drop("policy_code")


def deduplicate_employees_with_counts(employees: DataFrame) -> DataFrame:
    """Deduplicate by badge, person and name, with the row count in ``employee_rows``."""
    grouped = employees.groupBy("employee_id", "person_id", "name")
    return grouped.agg(*named(employee_rows="count(*)"))


def deduplicate_policies_with_counts(
    shift_policies: DataFrame, settings: Sequence[str]
) -> DataFrame:
    """Deduplicate by policy code and ``settings``, with the row count in ``policy_rows``."""
    policies = with_policy_code(shift_policies).groupBy("policy_code", *settings)
    return policies.agg(*named(policy_rows="count(*)"))


def get_badge_holders(employees: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``person_id`` and badge."""
    return employees.select("person_id", "employee_id").dropna().distinct()


def build_badge_profiles(employees: DataFrame) -> DataFrame:
    """Return one row per registered badge.

    ``department`` is the badge's minimum department name. ``employee_rows`` is the row count of its
    most duplicated holder.
    """
    grouped = employees.filter("employee_id IS NOT NULL").groupBy(
        "employee_id", "person_id", "name"
    )
    return (
        grouped.agg(*named(department="min(department)", employee_rows="count(*)"))
        .groupBy("employee_id")
        .agg(
            *named(
                department=f"coalesce(min(department), '{UNASSIGNED}')",
                employee_rows="max(employee_rows)",
            )
        )
    )


def filter_by_badges(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Keep the rows whose badge occurs in ``other``."""
    badges = other.select("employee_id").distinct()
    return join_summary(rows, badges, ["employee_id"], "left_semi")


def flag_badges(
    rows: DataFrame, badges: DataFrame, flag: str, salt_by: str
) -> DataFrame:
    """Add the boolean column ``flag``, which is true if the row's badge is in ``badges``.

    Intended for tables that are skewed by badge. The join is salted on the ``salt_by`` column to
    distribute a hot key across tasks.
    """
    badge_lookup = badges.select("employee_id").distinct()
    badge_lookup = badge_lookup.selectExpr(
        "*", f"true AS {flag}", f"explode(sequence(1, {_NUM_SALT_BUCKETS})) AS salt"
    )
    return (
        rows.withColumns(
            expr_columns(salt=f"1 + pmod(hash({salt_by}), {_NUM_SALT_BUCKETS})")
        )
        .join(badge_lookup, ["employee_id", "salt"], "left")
        .select(*rows.columns, *named(**{flag: f"{flag} IS NOT NULL"}))
    )
