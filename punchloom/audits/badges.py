"""Audits of badge coverage and badge-to-person mappings across the source tables."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.operators.graphs import connected_components
from punchloom.operators.lookups import get_badge_holders
from punchloom.operators.skew import join_summary
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize

# Badge ID without the spaces and leading zeros that card readers add; null if the result is empty.
_NORMALIZED_BADGE = "nullif(trim(LEADING '0' FROM trim(employee_id)), '')"


def badge_coverage_audit(tables: Tables) -> DataFrame:
    """Count each badge's rows in the employees, roster and punches tables.

    For an unregistered badge, ``likely_badge`` is the registered one that differs only in padding.
    """

    def aggregate_by_badge(df: DataFrame, **aggregates: str) -> DataFrame:
        grouped = df.filter("employee_id IS NOT NULL").groupBy("employee_id")
        return grouped.agg(*named(**aggregates))

    employee_stats = aggregate_by_badge(
        tables.employees, employee_rows="count(*)", persons="count(DISTINCT person_id)"
    )
    roster_stats = aggregate_by_badge(tables.roster, roster_rows="count(*)")
    punch_stats = aggregate_by_badge(
        tables.punches, punch_rows="count(*)", last_punch="max(punched_at)"
    )
    registered_badges = tables.employees.groupBy(*named(bare=_NORMALIZED_BADGE)).agg(
        *named(likely_badge="min(employee_id)")
    )
    return (
        employee_stats.join(roster_stats, "employee_id", "full")
        .join(punch_stats, "employee_id", "full")
        .fillna(0)
        .withColumns(expr_columns(bare=_NORMALIZED_BADGE))
        .join(registered_badges, "bare", "left")
        .withColumns(
            expr_columns(likely_badge="if(employee_rows = 0, likely_badge, NULL)")
        )
        .drop("bare")
    )


def badge_identity_groups(employees: DataFrame) -> DataFrame:
    """Group persons and badges linked by rehires, reissued badges and replaced cards.

    Each holder of a badge gets one edge, to that badge's minimum ``person_id``. This connects the
    holders without generating all pairs, and keeps employees with no shared badge out of the graph.
    """
    holders = get_badge_holders(employees)
    min_holders = holders.groupBy("employee_id").agg(
        *named(lowest_holder="min(person_id)")
    )
    edges = join_summary(holders, min_holders, ["employee_id"]).select(
        "person_id", "lowest_holder"
    )
    components = connected_components(edges).toDF("person_id", "root")
    members = materialize(
        holders.join(components, "person_id", "left").selectExpr(
            "person_id", "employee_id", "coalesce(root, person_id) AS group_id"
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        *named(
            persons="count(DISTINCT person_id)", badges="count(DISTINCT employee_id)"
        )
    )
    return join_summary(members, group_sizes, ["group_id"])
