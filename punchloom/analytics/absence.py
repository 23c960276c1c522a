"""Patterns of unexcused absence."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.plans.days import IS_ABSENT, BADGE_DATE_WINDOW, IS_EXPECTED_AT_WORK
from punchloom.sources.workspace import materialize

_LATER_DAYS_WINDOW = (
    f"{BADGE_DATE_WINDOW} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def absence_spells(days: DataFrame) -> DataFrame:
    """Group consecutive absent working days into spells, ignoring rest days and unrostered dates.

    Each spell is keyed by the employee's return date, which is null while the spell is still
    open.
    """
    returned_on = f"min(if({IS_ABSENT}, NULL, shift_date)) OVER ({_LATER_DAYS_WINDOW})"
    return (
        days.filter("working")
        .withColumns(expr_columns(returned_on=returned_on))
        .filter(IS_ABSENT)
        .groupBy("employee_id", "returned_on")
        .agg(
            *named(
                spell_start="min(shift_date)",
                spell_end="max(shift_date)",
                absent_days="count(*)",
            )
        )
        .select("employee_id", "spell_start", "spell_end", "absent_days", "returned_on")
    )


def absence_scores(days: DataFrame) -> DataFrame:
    """Rank badges by Bradford factor (spells squared times absent days).

    The score weights frequent short spells most heavily. Ranks are derived from badge counts per
    score. The date range bounds the number of distinct scores, so no task has to sort a whole
    company or department.
    """
    was_absent = (
        f"lag(if(working, {IS_ABSENT}, NULL)) IGNORE NULLS OVER ({BADGE_DATE_WINDOW})"
    )
    scores = materialize(
        days.withColumns(
            expr_columns(
                opens_spell=f"{IS_ABSENT} AND NOT coalesce({was_absent}, false)"
            )
        )
        .groupBy("employee_id", "department")
        .agg(
            *named(spells="count_if(opens_spell)", absent_days=f"count_if({IS_ABSENT})")
        )
        .withColumns(expr_columns(score="spells * spells * absent_days"))
    )
    cumulative_badges = "sum(badges) OVER (PARTITION BY department ORDER BY score DESC)"
    ranks = (
        scores.selectExpr("explode(array(department, NULL)) AS department", "score")
        .groupBy("department", "score")
        .agg(*named(badges="count(*)"))
        .selectExpr("department", "score", f"{cumulative_badges} - badges + 1 AS rank")
    )
    company_ranks = ranks.filter("department IS NULL").selectExpr(
        "score", "rank AS company_rank"
    )
    return (
        scores.join(company_ranks, "score")
        .join(
            ranks.withColumnRenamed("rank", "department_rank"), ["department", "score"]
        )
        .select(*scores.columns, "company_rank", "department_rank")
    )


def sandwiched_rest_days(days: DataFrame) -> DataFrame:
    """Find runs of rest days immediately preceded and followed by absence or leave.

    Two successive non-rest days enclose a run when the number of rows between them equals the
    number of dates between them.
    """
    away_states = "('absent', 'leave')"
    return (
        days.withColumns(
            expr_columns(position=f"row_number() OVER ({BADGE_DATE_WINDOW})")
        )
        .filter("state != 'rest'")
        .select(
            "employee_id",
            *named(
                first_date=f"lag(shift_date) OVER ({BADGE_DATE_WINDOW}) + 1",
                last_date="shift_date - 1",
                rest_days=f"bigint(position - lag(position) OVER ({BADGE_DATE_WINDOW}) - 1)",
                state_before=f"lag(state) OVER ({BADGE_DATE_WINDOW})",
                state_after="state",
            ),
        )
        .filter("rest_days > 0 AND rest_days = datediff(last_date, first_date) + 1")
        .filter(f"state_before IN {away_states} AND state_after IN {away_states}")
    )


def rolling_absence_rate(days: DataFrame, period_days: int = 28) -> DataFrame:
    """Compute each department's absence rate over a trailing window of ``period_days``.

    Distinct badge counts are not additive across dates, so they use a running sum of deltas: an
    absence emits +1, then -1 when it leaves the window or the badge's next absence supersedes it.
    """
    next_absence = f"min(if({IS_ABSENT}, shift_date, NULL)) OVER ({_LATER_DAYS_WINDOW})"
    delta_events = f"""stack(2,
        shift_date, true, {IS_EXPECTED_AT_WORK}, {IS_ABSENT}, int({IS_ABSENT}),
        if({IS_ABSENT}, expires_on, NULL), false, false, false, -1
    ) AS (shift_date, rostered, due, absent, step)"""
    department_window = "PARTITION BY department ORDER BY shift_date"
    rolling_window = f"{department_window} RANGE {period_days - 1:d} PRECEDING"
    return (
        days.withColumns(
            expr_columns(
                expires_on=f"least(shift_date + {period_days:d}, {next_absence})"
            )
        )
        .selectExpr("department", delta_events)
        .filter("shift_date IS NOT NULL")
        .groupBy("department", "shift_date")
        .agg(
            *named(
                rostered="bool_or(rostered)",
                due="count_if(due)",
                absent="count_if(absent)",
                step="sum(step)",
            )
        )
        .withColumns(
            expr_columns(
                due_days=f"sum(due) OVER ({rolling_window})",
                absent_days=f"sum(absent) OVER ({rolling_window})",
                absent_badges=f"sum(step) OVER ({department_window})",
            )
        )
        .filter("rostered")
        .drop("rostered", "due", "absent", "step")
        .withColumns(expr_columns(absence_rate="try_divide(absent_days, due_days)"))
    )
