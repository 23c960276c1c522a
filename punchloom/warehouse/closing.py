"""Payroll month-end close from the raw feeds, flagging employees who need review before payment."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchloom.analytics.working_time import payroll_timesheet
from punchloom.audits.punches import collapse_double_taps, unmatched_punches
from punchloom.dates import first_of_month, last_of_month, next_month
from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import SHIFT_KEY
from punchloom.functions.time import date_of, timestamp_ntz_literal
from punchloom.operators.filters import filter_date_range
from punchloom.operators.matching import punch_window
from punchloom.operators.sessions import DUPLICATE_PUNCH_SECONDS
from punchloom.operators.sieve import BloomFilter
from punchloom.plans.days import attendance_days
from punchloom.sources.published import MONTH_COLUMN, PublishedTable
from punchloom.sources.schemas import PUNCH_DATE
from punchloom.sources.tables import Tables
from punchloom.sources.uploads import parse_uploads
from punchloom.sources.workspace import materialize
from punchloom.warehouse.roster import apply_roster_changes, get_rejected_changes

_PUNCH_KEY = ["employee_id", "punched_at"]


def close_month(
    spark: SparkSession, tables: Tables, month: date, store: str
) -> DataFrame:
    """Publish a month's payroll tables under ``store`` and return the totals per badge.

    Applies roster edits, recovers punches from the log files and deduplicates double taps. A badge
    is ``ready`` for payment if it has no missing or unmatched punches; such exceptions are written
    to ``review``. That table is partitioned by month, like ``days`` and ``totals``, so a rerun
    overwrites only that month. Rejected records are written to ``bad_lines`` and ``bad_edits``.
    """
    month = first_of_month(month)
    period = (month, last_of_month(month))
    parsed_lines = materialize(parse_uploads(tables.clock_uploads))
    rejected_changes = get_rejected_changes(tables.roster_changes).distinct()
    PublishedTable(spark, store, "bad_lines").replace(
        parsed_lines.filter("verdict != 'ok'")
    )
    PublishedTable(spark, store, "bad_edits").replace(rejected_changes)

    roster = materialize(get_roster_for_month(tables, month))
    shifts = filter_date_range(roster, *period)
    recovered = parsed_lines.filter("verdict = 'ok'")
    raw_punches = _get_punches_for_month(month, shifts, tables.punches, recovered)
    punches = materialize(collapse_double_taps(raw_punches).select(_PUNCH_KEY))

    days = attendance_days(
        tables.replace(roster=shifts, punches=punches), next_month(month)
    )
    month_punches = punches.filter(F.expr(date_of("punched_at")).between(*period))
    unmatched = unmatched_punches(tables.replace(roster=roster, punches=month_punches))
    days = materialize(days)
    unmatched = materialize(unmatched)

    def publish(name: str, df: DataFrame) -> DataFrame:
        table = PublishedTable(spark, store, name)
        df = df.select(F.lit(month).alias(MONTH_COLUMN), "*")
        table.replace_months(df, [month])
        return table.read(df.schema).filter(F.col(MONTH_COLUMN) == month)

    publish("days", days)
    publish("review", _build_review_list(days, unmatched))
    return publish("totals", _totals(days, unmatched))


def get_roster_for_month(tables: Tables, month: date) -> DataFrame:
    """Apply roster edits and return the rows dated in the month or whose punch window overlaps it.

    Other rows are filtered out at the scan, as are edits for dates with no such row. All edits for
    the remaining dates are applied, since an edit may move a shift out of the month.
    """
    in_month = F.col("shift_date").between(month, last_of_month(month))
    month_start = timestamp_ntz_literal(month)
    next_month_start = timestamp_ntz_literal(next_month(month))
    overlaps_month = (F.col("window_start") < next_month_start) & (
        F.col("window_end") >= month_start
    )

    def filter_to_month(df: DataFrame) -> DataFrame:
        return punch_window(df).filter(in_month | overlaps_month).select(*SHIFT_KEY)

    roster = materialize(filter_to_month(tables.roster))
    changes = tables.roster_changes
    date_filter = BloomFilter(roster.union(filter_to_month(changes)), "shift_date")
    return filter_to_month(apply_roster_changes(roster, date_filter.passing(changes)))


def _get_punches_for_month(
    month: date, shifts: DataFrame, punches: DataFrame, recovered: DataFrame
) -> DataFrame:
    """Return the raw punches in the time range covering the month and its shifts' punch windows.

    Includes a short lookback to detect whether the first punches are duplicates of earlier ones.
    """
    bounds_expr = F.struct(
        F.least(F.min("window_start"), timestamp_ntz_literal(month)).alias("earliest"),
        F.greatest(F.max("window_end"), timestamp_ntz_literal(next_month(month))).alias(
            "latest"
        ),
    )
    bounds = punch_window(shifts).select(bounds_expr).scalar()
    lookback_start = bounds["earliest"] - F.expr(
        f"INTERVAL {DUPLICATE_PUNCH_SECONDS} SECONDS"
    )
    if PUNCH_DATE in punches.columns:
        partition_filter = F.col(PUNCH_DATE).between(
            lookback_start.cast("date"), bounds["latest"].cast("date")
        )
        punches = punches.filter(partition_filter)
    raw_punches = punches.select(_PUNCH_KEY).union(recovered.select(_PUNCH_KEY))
    return raw_punches.filter(
        F.col("punched_at").between(lookback_start, bounds["latest"])
    )


def _build_review_list(days: DataFrame, unmatched: DataFrame) -> DataFrame:
    unpaired = days.filter("state = 'missing_punch'").select(
        "employee_id",
        *named(punched_at="first_punch", reason="state", review_date="shift_date"),
    )
    return unpaired.unionByName(
        unmatched.withColumns(expr_columns(review_date=date_of("punched_at")))
    )


def _totals(days: DataFrame, unmatched: DataFrame) -> DataFrame:
    unmatched_counts = unmatched.groupBy("employee_id").agg(
        *named(unmatched_punches="count(*)")
    )
    totals = (
        payroll_timesheet(days)
        .drop(MONTH_COLUMN, "department")
        .join(unmatched_counts, "employee_id", "full")
    )
    ready_column = expr_columns(
        ready="missing_punch_days = 0 AND unmatched_punches = 0"
    )
    return totals.fillna(0).withColumns(ready_column)
