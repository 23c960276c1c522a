"""Incremental recomputation of attendance days affected by late-arriving punches or roster edits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import SHIFT_KEY
from punchloom.functions.time import week_start
from punchloom.operators.filters import filter_closed_days
from punchloom.operators.matching import (
    punch_window,
    prune_punches_by_keys,
    join_punches_to_windows,
    prune_punches_by_range,
    prune_shifts_by_keys,
    compute_punch_stats,
)
from punchloom.operators.rules import OVERTIME_MINUTES
from punchloom.operators.sieve import sparse_join
from punchloom.operators.skew import join_summary
from punchloom.plans.daily import filter_tables_by_dates
from punchloom.plans.days import DAY_KEY, attendance_days, days_from_tallies
from punchloom.sources.stored import StoredTable
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize
from punchloom.warehouse.roster import get_latest_changes

_KEY = list(DAY_KEY)
_PAY_COLUMNS = f"state, worked_minutes, {OVERTIME_MINUTES} AS overtime_minutes"
_OLD_AND_NEW_COLUMNS = {
    f"{side}_{field}": f"{side}.{field}"
    for field in ("state", "worked_minutes", "overtime_minutes")
    for side in ("old", "new")
}


def _join_days(df: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` to a small set of ``days`` without shuffling rows for other days."""
    key_expr = f"struct({', '.join(_KEY)}) AS day"
    return sparse_join(
        df.selectExpr("*", key_expr), days.selectExpr(key_expr), "day", how
    ).drop("day")


class StoredDays:
    """Attendance days before an advancing cut-off, stored under ``store`` and partitioned by week."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = StoredTable(spark, store, "week")

    def cut_off(self) -> date | None:
        """Return the first open date, or ``None`` if no days have been closed."""
        ordinal = self.table.last_batch()
        return None if ordinal is None else date.fromordinal(ordinal)

    def close(self, tables: Tables, before: date) -> None:
        """Compute the open days earlier than ``before`` from ``tables`` and append them.

        The cut-off is used as the batch ID, so the days and the cut-off are committed atomically.
        """
        days = self._days(filter_tables_by_dates(tables, self.cut_off(), None), before)
        self.table.append(days, batch_id=before.toordinal())

    def refresh(self, tables: Tables, late_punches: DataFrame) -> DataFrame:
        """Update the days affected by ``late_punches`` and return the corrections.

        ``tables`` must contain all punches, including the late ones. Days are recomputed rather than
        adjusted, so the refresh is idempotent.
        """
        closed_shifts = filter_closed_days(tables.roster, self.cut_off())
        pruned_punches = materialize(
            prune_punches_by_range(late_punches, closed_shifts).select(
                "employee_id", "punched_at"
            )
        )
        affected_days = join_punches_to_windows(
            pruned_punches,
            punch_window(prune_shifts_by_keys(closed_shifts, pruned_punches)),
        )
        affected_days = materialize(affected_days.select(_KEY).distinct())
        roster = materialize(_join_days(tables.roster, affected_days, "semi"))
        tables = tables.replace(
            roster=roster, punches=prune_punches_by_keys(tables.punches, roster)
        )
        recomputed_days = materialize(self._days(tables, self.cut_off()))

        stored_days = _join_days(
            self.table.read(self.table.partitions_of(recomputed_days)),
            recomputed_days,
            "semi",
        )
        comparison_struct = f"struct({_PAY_COLUMNS}, first_punch, last_punch)"
        corrections = materialize(
            stored_days.select(*_KEY, "week", *named(old=comparison_struct))
            .join(recomputed_days.select(*_KEY, *named(new=comparison_struct)), _KEY)
            .filter("old != new")
        )
        if weeks := self.table.partitions_of(corrections):
            unchanged_days = _join_days(self.table.read(weeks), corrections, "anti")
            corrected_days = recomputed_days.join(corrections, _KEY, "left_semi")
            self.table.replace_partitions(
                unchanged_days.unionByName(corrected_days), weeks
            )
        return corrections.select(*_KEY, *named(**_OLD_AND_NEW_COLUMNS))

    def read(self) -> DataFrame:
        return self.table.read().drop("week")

    @staticmethod
    def _days(tables: Tables, before: date | None) -> DataFrame:
        days = attendance_days(tables, before, by_badge=False)
        return days.withColumns(expr_columns(week=week_start("shift_date")))


def roster_change_impact(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Return the past days whose state, worked time or overtime the pending edits would change.

    A day depends only on its own roster rows, so only edited days are computed. Their old and new
    rows are matched to punches in a single pass.
    """
    changes = filter_closed_days(get_latest_changes(tables.roster_changes), as_of)
    old_shifts = join_summary(tables.roster, changes, _KEY, "left_semi").selectExpr(
        "*", "false AS edited"
    )
    new_shifts = changes.filter("change_kind = 'upsert'").selectExpr(*SHIFT_KEY, "true")
    shifts = materialize(old_shifts.union(new_shifts))
    tallies = compute_punch_stats(shifts, prune_punches_by_keys(tables.punches, shifts))
    effect_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        days_from_tallies(tallies, tables, by=["edited"])
        .groupBy(_KEY)
        .agg(
            *named(
                old=f"max(if(edited, NULL, struct({_PAY_COLUMNS})))",
                new=f"max(if(edited, struct({_PAY_COLUMNS}), NULL))",
            )
        )
        .filter("old IS DISTINCT FROM new")
        .select(*_KEY, *named(effect=effect_expr, **_OLD_AND_NEW_COLUMNS))
    )
