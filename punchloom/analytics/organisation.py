"""Attendance rollups by department and reporting hierarchy."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import month_start
from punchloom.operators.graphs import shortest_paths
from punchloom.operators.lookups import get_badge_holders
from punchloom.operators.rules import OVERTIME_MINUTES
from punchloom.plans.days import IS_ABSENT, IS_EXPECTED_AT_WORK


def department_rollup(days: DataFrame) -> DataFrame:
    """Aggregate headcount, absence, hours and overtime by department and month, with subtotals.

    Days are pre-aggregated by badge and month, which needs no shuffle. Headcount across months then
    counts each badge in its first month only, which avoids a distinct count.
    """
    monthly_totals = (
        days.groupBy(
            "employee_id", "department", *named(month_start=month_start("shift_date"))
        )
        .agg(
            *named(
                due=f"count_if({IS_EXPECTED_AT_WORK})",
                absent=f"count_if({IS_ABSENT})",
                worked="sum(worked_minutes)",
                overtime=f"sum({OVERTIME_MINUTES})",
            )
        )
        .withColumns(
            expr_columns(
                is_first="month_start = min(month_start) OVER (PARTITION BY employee_id)"
            )
        )
    )
    rollup = monthly_totals.cube("department", "month_start").agg(
        *named(
            grain="array('department_month', 'department', 'month', 'total')[grouping_id()]",
            headcount="if(grouping(month_start) = 0, count(*), count_if(is_first))",
            due_days="sum(due)",
            absent_days="sum(absent)",
            absence_rate="try_divide(sum(absent), sum(due))",
            worked_minutes="sum(worked)",
            overtime_minutes="sum(overtime)",
        )
    )
    return rollup.selectExpr("grain", "* EXCEPT (grain)")


def manager_team_totals(days: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute team size, absence and overtime across each manager's direct and indirect reports.

    A person may have several managers and the hierarchy may contain cycles, so teams overlap and
    cannot be summed bottom-up. Each person and badge counts once per team.
    """
    reporting_paths = shortest_paths(employees.select("person_id", "manager_id"))
    members = reporting_paths.toDF("person_id", "manager_id", "distance")
    teams = members.groupBy("manager_id").agg(
        *named(
            team_size="count(*)",
            direct_reports="count_if(distance = 1)",
            depth="max(distance)",
        )
    )
    badge_totals = days.groupBy("employee_id").agg(
        *named(absent=f"count_if({IS_ABSENT})", overtime=f"sum({OVERTIME_MINUTES})")
    )
    team_totals = (
        members.join(
            get_badge_holders(employees).join(badge_totals, "employee_id"), "person_id"
        )
        .select("manager_id", "employee_id", "absent", "overtime")
        .distinct()
        .groupBy("manager_id")
        .agg(*named(absent_days="sum(absent)", overtime_minutes="sum(overtime)"))
    )
    return teams.join(team_totals, "manager_id", "left").fillna(
        0, ["absent_days", "overtime_minutes"]
    )
