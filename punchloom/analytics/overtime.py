"""Overtime reports and what-if comparisons of overtime rules."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import EARNS_REGULAR_OVERTIME, normalize_shift_code
from punchloom.functions.time import month_start
from punchloom.operators import rules
from punchloom.operators.filters import filter_closed_days
from punchloom.operators.lookups import filter_by_badges
from punchloom.operators.matching import compute_punch_stats
from punchloom.operators.rules import OVERTIME_MINUTES
from punchloom.plans.days import IS_ABSENT
from punchloom.plans.facts import (
    EXCESS_SETTINGS,
    PERSON_SHIFT_COLUMNS,
    facts_from_tallies,
    build_facts,
)
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize


def excess_hours_overtime(tables: Tables) -> DataFrame:
    """Compute each shift's regular overtime as the time worked beyond its planned duration."""
    facts = rules.overtime_excess_hours(build_facts(tables, EXCESS_SETTINGS))
    return facts.select(*PERSON_SHIFT_COLUMNS, "punch_count", "regular_ot")


def _punched_working_shifts(tables: Tables, as_of: date | None) -> DataFrame:
    roster = filter_closed_days(tables.roster, as_of).filter(EARNS_REGULAR_OVERTIME)
    return compute_punch_stats(roster, tables.punches, keep_idle=False)


def overtime_rule_comparison(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Compare each employee's monthly overtime under the after-shift and excess-hours rules."""
    return (
        facts_from_tallies(
            _punched_working_shifts(tables, as_of), tables, EXCESS_SETTINGS
        )
        .filter("punch_count > 1")
        .transform(rules.overtime_after_shift, "old")
        .transform(rules.overtime_excess_hours, "new")
        .groupBy(
            "employee_id", "person_id", *named(month_start=month_start("shift_date"))
        )
        .agg(
            *named(
                shifts="count(*)",
                after_shift_minutes="sum(old_minutes)",
                excess_minutes="sum(new_minutes)",
                shifts_gaining="count_if(new_minutes > old_minutes)",
                shifts_losing="count_if(new_minutes < old_minutes)",
            )
        )
    )


def overtime_grace_scenarios(
    tables: Tables,
    as_of: date | None = None,
    grace_periods: Sequence[int] = (0, 15, 30, 60),
) -> DataFrame:
    """Compute regular overtime per shift code for each of ``grace_periods``, given in minutes."""
    shifts = _punched_working_shifts(tables, as_of).filter("last_punch > first_punch")
    grace_literals = ", ".join(f"{minutes:d}" for minutes in sorted(set(grace_periods)))
    return (
        filter_by_badges(shifts, tables.employees)
        .withColumns(expr_columns(shift_code=normalize_shift_code("shift")))
        .selectExpr("*", f"explode(array({grace_literals})) AS ot_grace_minutes")
        .transform(rules.overtime_after_shift)
        .groupBy("shift_code", *named(grace_minutes="ot_grace_minutes"))
        .agg(
            *named(
                shifts="count(*)",
                overtime_shifts="count_if(regular_ot_minutes > 0)",
                badges="count(DISTINCT if(regular_ot_minutes > 0, employee_id, NULL))",
                overtime_minutes="sum(regular_ot_minutes)",
            )
        )
    )


def top_overtime_by_department(days: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top badges by overtime per department and month, with their share of the total.

    Spark applies the rank limit within each task before the shuffle, so a large department does
    not end up in a single task.
    """
    group_keys = ["department", "month_start"]
    monthly_overtime = materialize(
        days.groupBy(
            "employee_id", "department", *named(month_start=month_start("shift_date"))
        )
        .agg(*named(overtime_minutes=f"sum({OVERTIME_MINUTES})"))
        .filter("overtime_minutes > 0")
    )
    rank_expr = """row_number() OVER (
        PARTITION BY department, month_start ORDER BY overtime_minutes DESC, employee_id)"""
    top_badges = monthly_overtime.withColumns(expr_columns(place=rank_expr)).filter(
        f"place <= {top_n:d}"
    )
    totals = monthly_overtime.groupBy(group_keys).agg(
        *named(total="sum(overtime_minutes)")
    )
    return top_badges.join(totals, group_keys).select(
        *group_keys,
        "place",
        "employee_id",
        "overtime_minutes",
        *named(department_share="overtime_minutes / total"),
    )


def time_bank_balance(
    days: DataFrame, ceiling_minutes: int = 2400, absence_minutes: int = 480
) -> DataFrame:
    """Compute each badge's running daily time bank balance and report it by month.

    Overtime is credited and absent days are debited. Any excess over the ceiling is paid out, and
    any shortfall below zero is reported as uncovered.

    Clamping makes each balance depend on the previous one. A whole month, however, reduces to a
    single step: add its net change to the opening balance, then clamp between the closing balances
    reached from an empty and a full bank. Days are therefore only ever folded within one month.
    """
    ceiling = f"{ceiling_minutes:d}L"

    def fold_month(opening_balance: str) -> str:
        return f"""aggregate(
            movements.amount,
            named_struct('balance', {opening_balance}, 'paid_out', 0L, 'uncovered', 0L),
            (bank, amount) -> named_struct(
                'balance', least(greatest(bank.balance + amount, 0L), {ceiling}),
                'paid_out', bank.paid_out + greatest(bank.balance + amount - {ceiling}, 0L),
                'uncovered', bank.uncovered + greatest(-bank.balance - amount, 0L)))"""

    daily_delta = f"{OVERTIME_MINUTES} - if({IS_ABSENT}, {absence_minutes:d}, 0)"
    month_step = f"struct(net, {fold_month('0L')}.balance AS low, {fold_month(ceiling)}.balance AS high)"
    earlier_steps = """collect_list(step) OVER (
        PARTITION BY employee_id ORDER BY month_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    opening_balance = """aggregate(
        earlier_steps, 0L, (balance, s) -> least(greatest(balance + s.net, s.low), s.high))"""
    return (
        days.groupBy("employee_id", *named(month_start=month_start("shift_date")))
        .agg(
            *named(
                earned_minutes=f"sum({OVERTIME_MINUTES})",
                net=f"sum({daily_delta})",
                movements=f"sort_array(collect_list(struct(shift_date, {daily_delta} AS amount)))",
            )
        )
        .withColumns(expr_columns(step=month_step))
        .withColumns(expr_columns(earlier_steps=earlier_steps))
        .withColumns(expr_columns(bank=fold_month(opening_balance)))
        .selectExpr(
            "employee_id",
            "month_start",
            "earned_minutes",
            "bank.paid_out AS paid_out_minutes",
            "bank.uncovered AS uncovered_minutes",
            "bank.balance AS closing_minutes",
        )
    )
