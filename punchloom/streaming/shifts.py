"""Live tables that match incoming punches to a static roster.

A shift's punch count, first punch and last punch can be merged across batches in any order. Each
batch is therefore matched independently and added to the stored aggregates without rereading old
punches. Changes are appended and compacted periodically, so a late-arriving punch writes one row
instead of rewriting a weekly partition.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchloom.dates import first_of_month, last_of_month
from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import IS_WORKING_SHIFT, SHIFT_KEY
from punchloom.functions.time import timestamp_ntz_literal, week_start
from punchloom.operators import rules
from punchloom.operators.filters import filter_month_range
from punchloom.operators.leave import flag_badge_leave
from punchloom.operators.lookups import filter_by_badges
from punchloom.operators.matching import (
    deduplicate_with_counts,
    punch_window,
    prune_shifts_by_dates,
    compute_punch_stats,
)
from punchloom.operators.sieve import sparse_join
from punchloom.operators.sizing import compute_num_partitions
from punchloom.operators.summaries import (
    TOTAL_AGGREGATES,
    distinct_employees,
    join_employee_days,
)
from punchloom.plans.facts import (
    FACT_COLUMNS,
    FACT_KEY,
    facts_from_tallies,
    empty_punch_stats,
)
from punchloom.plans.monthly import PAGED_GRID, select_period
from punchloom.sources.stored import CumulativeTable, KeyedTable, StoredTable
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize
from punchloom.streaming.live import LiveTable


def _store_shifts(shifts_table: StoredTable, roster: DataFrame) -> None:
    """Store shifts with duplicate counts once for all batches. Sorting by date minimizes shuffle size."""
    if not shifts_table.exists():
        shifts_table.overwrite(
            deduplicate_with_counts(roster).sortWithinPartitions("shift_date", "shift")
        )


def _tally_batch(roster: DataFrame, batch: DataFrame) -> DataFrame:
    return compute_punch_stats(
        prune_shifts_by_dates(roster, batch), batch, keep_idle=False
    )


def _merge_tallies(tallies: DataFrame, key: Sequence[str]) -> DataFrame:
    return tallies.groupBy(*key, "week").agg(
        *named(
            punch_count="sum(punch_count)",
            first_punch="min(first_punch)",
            last_punch="max(last_punch)",
        )
    )


def _merge_facts(facts: DataFrame) -> DataFrame:
    # A fact's few partial rows are in different files, so map-side aggregation would only spill.
    facts = facts.repartition("employee_id", "week")
    return rules.net_duration(_merge_tallies(facts, FACT_KEY)).select(
        *FACT_COLUMNS, "week"
    )


def _get_latest_totals(totals: DataFrame) -> DataFrame:
    latest_exprs = {
        name: f"max_by({name}, revision)" for name in (*TOTAL_AGGREGATES, "revision")
    }
    grouped = totals.groupBy("employee_id", "name", "month_start")
    return grouped.agg(*named(**latest_exprs)).select(totals.columns)


def _with_week(shifts: DataFrame) -> DataFrame:
    return shifts.withColumns(expr_columns(week=week_start("shift_date")))


class LiveShiftFacts(LiveTable):
    """Shift facts for the whole roster, partitioned by week, including shifts with no punches."""

    def __init__(self, spark: SparkSession, store: str, tables: Tables):
        super().__init__(spark, store)
        self.tables = tables
        self.shifts = StoredTable(spark, f"{store}/shifts")
        self.facts = CumulativeTable(
            spark, f"{store}/facts", "week", _merge_facts, gather=False
        )

    def prepare(self) -> None:
        _store_shifts(self.shifts, self.tables.roster)
        if not self.facts.exists():
            shifts = empty_punch_stats(self.shifts.read())
            num_partitions = compute_num_partitions(shifts)
            # Coalesce because a join may add tasks, each writing a file to every weekly partition.
            facts = self._facts(
                shifts.repartition(num_partitions, "employee_id")
            ).coalesce(num_partitions)
            self.facts.overwrite(facts)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.facts.add(self._facts(_tally_batch(self.shifts.read(), batch)), batch_id)

    def read(self) -> DataFrame:
        return self.facts.read().drop("week")

    def _facts(self, tallies: DataFrame) -> DataFrame:
        return _with_week(
            facts_from_tallies(tallies, self.tables).select(*FACT_COLUMNS)
        )


class LiveAlerts(LiveTable):
    """No-show and missing-punch alerts for shifts whose punch window ended before ``as_of``.

    The state table tracks all planned shifts with at most one distinct punch time. A second punch
    time permanently resolves a shift and removes it from the table. ``as_of`` is only applied on
    read, so the same store can be reused for any later date.
    """

    def __init__(self, spark: SparkSession, store: str, tables: Tables, as_of: date):
        super().__init__(spark, store)
        self.tables = tables
        self.as_of = as_of
        working_shifts = tables.roster.filter(IS_WORKING_SHIFT)
        self.planned = working_shifts.dropna(
            subset=["shift_date", "expected_in", "expected_out"]
        )
        self.shifts = StoredTable(spark, f"{store}/shifts")
        self.watched = KeyedTable(
            spark, f"{store}/watched", SHIFT_KEY, "week", gather=False
        )

    def prepare(self) -> None:
        _store_shifts(self.shifts, self.planned)
        if self.watched.exists():
            return
        planned_shifts = empty_punch_stats(self.shifts.read())
        num_partitions = compute_num_partitions(planned_shifts)
        shifts = filter_by_badges(planned_shifts, self.tables.employees).repartition(
            num_partitions, "employee_id"
        )
        shifts = flag_badge_leave(
            shifts, self.tables.leave_periods, self.tables.employees
        )
        # Coalesce because a join may add tasks, each writing a file to every weekly partition.
        self.watched.revise(
            _classify_alerts(_with_week(shifts)).coalesce(num_partitions)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        batch_tallies = materialize(_with_week(_tally_batch(self.shifts.read(), batch)))
        tallies = self.watched.with_stored(batch_tallies).withColumns(
            expr_columns(
                on_leave="stored.on_leave",
                punch_count="punch_count + stored.punch_count",
                first_punch="least(first_punch, stored.first_punch)",
                last_punch="greatest(last_punch, stored.last_punch)",
            )
        )
        self.watched.revise(_classify_alerts(tallies), batch_id)

    def read(self) -> DataFrame:
        alerts = punch_window(self.watched.read().filter("alert IS NOT NULL"))
        alerts = alerts.filter(F.col("window_end") < timestamp_ntz_literal(self.as_of))
        return alerts.selectExpr(*SHIFT_KEY, "alert", "first_punch AS punched_at")


def _classify_alerts(shifts: DataFrame) -> DataFrame:
    """Assign each shift's alert type, or flag it as ``removed`` if resolved. Leave suppresses no-shows."""
    alert_expr = f"""
        CASE WHEN first_punch IS NULL THEN if(on_leave, NULL, 'no_show')
             WHEN {rules.IS_NEARER_SHIFT_START} THEN 'missing_out'
             ELSE 'missing_in' END"""
    value_columns = ("on_leave", "punch_count", "first_punch", "last_punch", "alert")
    masked_columns = named(
        **{name: f"if(removed, NULL, {name})" for name in value_columns}
    )
    classified = shifts.withColumns(
        expr_columns(alert=alert_expr, removed="NOT (first_punch <=> last_punch)")
    )
    return classified.select(*SHIFT_KEY, *masked_columns, "week", "removed")


class MonthToDate(LiveTable):
    """Each employee's hours, absence and leave for the month of ``as_of``, matching the paged grid.

    Punches are aggregated for shifts in all months. When the store is opened for a different month,
    that month's totals are rebuilt from those aggregates and overwrite the previous totals.
    """

    def __init__(self, spark: SparkSession, store: str, tables: Tables, as_of: date):
        super().__init__(spark, store)
        self.roster = tables.roster
        self.month = first_of_month(as_of)
        self.tables = select_period(tables, None, None, as_of)
        merge_shift_tallies = partial(_merge_tallies, key=SHIFT_KEY)
        self.tallies = CumulativeTable(
            spark, f"{store}/tallies", "week", merge_shift_tallies
        )
        self.totals = CumulativeTable(
            spark, f"{store}/totals", "month_start", _get_latest_totals
        )

    def prepare(self) -> None:
        if not self.totals.exists() or self.totals.partitions() != {self.month}:
            self.totals.overwrite(self._totals(lambda df: df, revision=-1))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        batch_tallies = materialize(_with_week(_tally_batch(self.roster, batch)))
        self.tallies.add(batch_tallies, batch_id)
        affected_badges = materialize(
            self._in_month(batch_tallies).select("employee_id").distinct()
        )
        if not affected_badges.isEmpty():
            filter_badges = partial(
                sparse_join, table=affected_badges, key="employee_id", how="semi"
            )
            self.totals.add(self._totals(filter_badges, batch_id), batch_id)

    def read(self) -> DataFrame:
        return self.totals.read({self.month}).drop("revision", "month_start")

    def _in_month(self, shifts: DataFrame) -> DataFrame:
        return filter_month_range(shifts, None, None, self.month)

    def _weeks(self) -> list[date]:
        """Return the Monday of each week that overlaps the month."""
        first_monday = self.month - timedelta(self.month.weekday())
        span_days = (last_of_month(self.month) - first_monday).days
        return [
            first_monday + timedelta(offset) for offset in range(0, span_days + 1, 7)
        ]

    def _totals(
        self, filter_badges: Callable[[DataFrame], DataFrame], revision: int
    ) -> DataFrame:
        """Compute totals for the badges selected by ``filter_badges``. Higher revisions take precedence."""
        tables = self.tables.replace(employees=filter_badges(self.tables.employees))
        tallies = _with_week(empty_punch_stats(filter_badges(tables.roster)))
        if self.tallies.exists():
            stored_tallies = filter_badges(
                self._in_month(self.tallies.read_parts(self._weeks()))
            )
            tallies = self.tallies.combine(tallies.unionByName(stored_tallies))
        days = PAGED_GRID.days_from_tallies(tallies, tables)
        totals = days.groupBy("employee_id").agg(*named(**TOTAL_AGGREGATES))
        employee_totals = join_employee_days(
            distinct_employees(tables.employees), totals, "inner"
        )
        metadata_columns = {
            "revision": F.lit(revision).cast("long"),
            "month_start": F.lit(self.month),
        }
        return employee_totals.withColumns(metadata_columns)
