"""Live tables derived only from the punch stream."""

from pyspark.sql import DataFrame, SparkSession

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import date_of, hour_start, week_start
from punchloom.operators.sessions import (
    filter_complete_punches,
    merge_sessions,
    build_partial_sessions,
)
from punchloom.operators.sizing import compute_num_partitions
from punchloom.sources.stored import CumulativeTable, KeyedTable, StoredTable
from punchloom.sources.workspace import materialize
from punchloom.streaming.live import LiveTable
from punchloom.warehouse.punches import PUNCH_KEY, with_punch_date

_SESSION_KEY = ("employee_id", "session_start")
_TERMINAL_HOUR_KEY = ("week", "terminal_id", "hour_start")


class PresenceBoard(LiveTable):
    """The latest punch time and terminal for each badge.

    The state holds each badge's distinct punch times on its latest date, plus the preceding punch.
    These are stored as separate rows, so even a hot key such as a gate card is spread across tasks.
    A batch writes only the punch times it adds or expires, and the board rows for its own badges.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.recent = KeyedTable(
            spark, f"{store}/recent", ["employee_id", "punched_at"]
        )
        self.board = KeyedTable(spark, f"{store}/board", ["employee_id"])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        new_punches = (
            filter_complete_punches(batch)
            .filter("punched_at <= received_at")
            .select(*PUNCH_KEY)
        )
        stored_punches = new_punches.limit(0)
        if self.recent.exists():
            stored_punches = self.recent.lookup(new_punches, ["employee_id"])
        latest = materialize(
            _get_latest_punch_times(stored_punches.unionByName(new_punches))
        )
        self.recent.change(stored_punches, latest.select(*PUNCH_KEY), batch_id)
        by_employee = latest.groupBy("employee_id", "last_punch")
        aggregations = named(
            terminal_id="max_by(terminal_id, punched_at)",
            previous_punch="max(nullif(punched_at, last_punch))",
            punches_that_day=f"count_if({date_of('punched_at')} = {date_of('last_punch')})",
        )
        self.board.upsert(by_employee.agg(*aggregations), batch_id)

    def read(self) -> DataFrame:
        return self.board.read()


def _get_latest_punch_times(punches: DataFrame) -> DataFrame:
    punches = with_punch_date(punches)
    window = "OVER (PARTITION BY employee_id ORDER BY punch_date DESC)"
    latest_dates = (
        punches.groupBy("employee_id", "punch_date")
        .agg(*named(day_end="max(punched_at)"))
        .withColumns(
            expr_columns(
                age=f"row_number() {window}", last_punch=f"max(day_end) {window}"
            )
        )
        .filter("age <= 2")
    )
    return (
        punches.join(latest_dates, ["employee_id", "punch_date"])
        .filter("age = 1 OR punched_at = day_end")
        .groupBy("employee_id", "punched_at", "last_punch")
        .agg(*named(terminal_id="min(terminal_id)"))
    )


class TerminalTraffic(LiveTable):
    """Counts of punches, distinct badges and late-arriving punches per terminal and hour.

    Each batch appends additive partial counts. A badge must therefore be counted only in the first
    batch where it appears for a given terminal and hour, so a state table deduplicates visits.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.visits = StoredTable(spark, f"{store}/visits", "week")
        self.counts = CumulativeTable(spark, f"{store}/counts", "week", _sum_counts)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        visit_key = [*_TERMINAL_HOUR_KEY, "employee_id"]
        is_late = "received_at > punched_at + INTERVAL 1 HOUR"
        time_buckets = expr_columns(
            week=week_start("punched_at"), hour_start=hour_start("punched_at")
        )
        visits = materialize(
            batch.dropna(subset=["terminal_id", "punched_at"])
            .withColumns(time_buckets)
            .groupBy(visit_key)
            .agg(*named(punch_rows="count(*)", late_rows=f"count_if({is_late})"))
        )
        new_visits = visits.filter("employee_id IS NOT NULL").select(visit_key)
        if self.visits.exists():
            new_visits = materialize(
                new_visits.join(
                    self.visits.lookup(new_visits, visit_key), visit_key, "anti"
                )
            )
        counts = visits.withColumns(expr_columns(badges="0L")).unionByName(
            new_visits.withColumns(
                expr_columns(punch_rows="0L", late_rows="0L", badges="1L")
            )
        )
        # Commit the visits last, so that a replayed batch still treats its own visits as new.
        self.counts.add(_sum_counts(counts), batch_id)
        self.visits.append(new_visits, batch_id)
        self.visits.compact()

    def read(self) -> DataFrame:
        columns = ["terminal_id", "hour_start", "punch_rows", "badges", "late_rows"]
        return self.counts.read().select(columns)


def _sum_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in ("punch_rows", "late_rows", "badges")}
    return counts.groupBy(*_TERMINAL_HOUR_KEY).agg(*named(**sum_exprs))


class PunchSessions(LiveTable):
    """Work sessions per badge: sequences of punches at most ``gap_hours`` apart.

    Sessions are partitioned by the week in which they end, so a punch can only affect its own and
    adjacent weeks. The few sessions that last for days, such as a gate card's, can be affected by
    a punch in any week; they are stored in the null partition, which every batch reads. A batch
    merges the sessions of its own badges and writes those that it creates, extends or combines.
    """

    _ORDINARY_LENGTH = "INTERVAL 3 DAYS"

    def __init__(self, spark: SparkSession, store: str, gap_hours: int = 11):
        super().__init__(spark, store)
        self.gap_seconds = gap_hours * 3600
        self.sessions = KeyedTable(
            spark, f"{store}/sessions", _SESSION_KEY, "week", gather=False
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        num_partitions = compute_num_partitions(batch)
        partial_sessions = build_partial_sessions(
            batch, self.gap_seconds, num_partitions
        )
        if not self.sessions.exists():
            new_sessions = merge_sessions(
                partial_sessions, self.gap_seconds, num_partitions
            )
            self.sessions.upsert(self._with_week(new_sessions), batch_id)
            return
        lookup_keys = materialize(self._reach(batch))
        existing = materialize(
            self.sessions.lookup(lookup_keys, ["employee_id", "week"])
        )
        combined = existing.withColumns(expr_columns(old="true")).unionByName(
            partial_sessions, allowMissingColumns=True
        )
        merged = merge_sessions(
            combined,
            self.gap_seconds,
            num_partitions + compute_num_partitions(existing),
            old="any(old)",
        )
        merged = materialize(self._with_week(merged))
        updated, new_sessions = (
            merged.filter(condition).drop("old") for condition in ("old", "old IS NULL")
        )
        self.sessions.change(existing, updated, batch_id, added=new_sessions)

    def read(self) -> DataFrame:
        return self.sessions.read().drop("week")

    def _with_week(self, sessions: DataFrame) -> DataFrame:
        is_normal_length = f"session_end <= session_start + {self._ORDINARY_LENGTH}"
        week_expr = f"if({is_normal_length}, {week_start('session_end')}, NULL)"
        return sessions.withColumns(expr_columns(week=week_expr))

    def _reach(self, punches: DataFrame) -> DataFrame:
        """Return, per badge, the stored ``week`` partitions whose sessions a punch could affect."""
        gap = f"INTERVAL {self.gap_seconds:d} SECONDS"
        bounds = named(
            first_week=week_start(f"punched_at - {gap}"),
            last_week=week_start(f"punched_at + {gap} + {self._ORDINARY_LENGTH}"),
        )
        weeks = "array_append(sequence(first_week, last_week, INTERVAL 7 DAYS), CAST(NULL AS DATE))"
        return (
            filter_complete_punches(punches)
            .select("employee_id", *bounds)
            .distinct()
            .select("employee_id", *named(week=f"explode({weeks})"))
            .filter(self.sessions.belongs_to(self.sessions.partitions()))
            .distinct()
        )
