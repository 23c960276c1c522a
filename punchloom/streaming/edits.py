"""Live tables driven by the roster change stream."""

from pyspark.sql import DataFrame, SparkSession

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import date_of, week_start
from punchloom.operators.ordering import with_running_total
from punchloom.operators.sessions import filter_complete_punches
from punchloom.operators.sieve import BloomFilter
from punchloom.operators.skew import join_summary
from punchloom.plans.days import DAY_KEY
from punchloom.sources.stored import CumulativeTable, StoredTable
from punchloom.sources.workspace import materialize
from punchloom.streaming.live import LiveTable
from punchloom.warehouse.roster import StoredRoster, get_valid_changes

_EDIT_COLUMNS = ("change_id", *DAY_KEY, "change_kind", "changed_at")


class LiveRoster(LiveTable):
    """The stored roster, updated from a stream that may contain out-of-order and duplicate edits."""

    def __init__(self, spark: SparkSession, store: str, roster: DataFrame):
        super().__init__(spark, store)
        self.initial_roster = roster
        self.roster = StoredRoster(spark, store)

    def prepare(self) -> None:
        self.roster.start_from(self.initial_roster)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.roster.apply(batch)

    def read(self) -> DataFrame:
        return self.roster.read()


class BackdatedEdits(LiveTable):
    """Roster edits made after the employee had already punched on that date.

    The input stream is the union of edits and punches by column name. Either side may arrive first
    or arbitrarily late, so both are appended to an event log partitioned by week, and each batch
    re-evaluates the edited days it affects. The count of earlier punches never decreases, so
    findings are append-only too.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.events = StoredTable(spark, f"{store}/events", "week", gather=False)
        self.flagged = CumulativeTable(
            spark, f"{store}/flagged", "week", _get_latest_findings
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        punches = filter_complete_punches(batch).withColumns(
            expr_columns(shift_date=date_of("punched_at"))
        )
        events = (
            get_valid_changes(batch)
            .unionByName(punches)
            .select(*_EDIT_COLUMNS, "punched_at", *named(week=week_start("shift_date")))
        )
        self.events.append(events, batch_id)
        self.events.compact()
        edited_days = materialize(self._edited_days(events))
        affected_events = materialize(
            self.events.lookup(edited_days, DAY_KEY).distinct()
        )
        self.flagged.add(_find_backdated_edits(affected_events), batch_id)

    def read(self) -> DataFrame:
        return self.flagged.read().drop("week")

    def _edited_days(self, events: DataFrame) -> DataFrame:
        """Return the days in ``events`` with a logged edit, plus any Bloom filter false positives."""
        day_column = expr_columns(day="struct(employee_id, shift_date)")
        logged_events = self.events.read(self.events.partitions_of(events))
        bloom_filter = BloomFilter(
            logged_events.filter("change_kind IS NOT NULL").withColumns(day_column),
            "day",
        )
        return (
            bloom_filter.passing(events.withColumns(day_column))
            .select(*DAY_KEY, "week")
            .distinct()
        )


def _get_latest_findings(findings: DataFrame) -> DataFrame:
    aggregates = named(
        earlier_punches="max(earlier_punches)", first_punch="min(first_punch)"
    )
    return (
        findings.groupBy(*_EDIT_COLUMNS, "week")
        .agg(*aggregates)
        .select(findings.columns)
    )


def _find_backdated_edits(events: DataFrame) -> DataFrame:
    """Find edits preceded by punches, using a running count instead of joining edits to punches."""
    join_keys = list(DAY_KEY)
    edited_days = events.filter("change_id IS NOT NULL").select(join_keys).distinct()
    timeline = join_summary(events, edited_days, join_keys, "left_semi").withColumns(
        expr_columns(
            day="struct(employee_id, shift_date)", at="coalesce(punched_at, changed_at)"
        )
    )
    running_counts = with_running_total(
        timeline, "day", "at", "if(punched_at IS NULL, 0, 1)"
    )
    first_punches = timeline.groupBy(join_keys).agg(
        *named(first_punch="min(punched_at)")
    )
    return (
        running_counts.filter("change_id IS NOT NULL AND total_before > 0")
        .transform(join_summary, first_punches, join_keys)
        .selectExpr(
            *_EDIT_COLUMNS, "total_before AS earlier_punches", "first_punch", "week"
        )
    )
