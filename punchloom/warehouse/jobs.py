"""Batch jobs that load, merge and export data from a directory of Parquet tables.

Each job writes its tables to ``store``, or to a new shared workspace directory if none is given,
and returns results based on the stored data. With ``verify``, a merge is run twice to check that
it is idempotent.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchloom.dates import DEFAULT_AS_OF, first_of_month
from punchloom.functions.time import timestamp_ntz_literal
from punchloom.plans.jobs import PERIOD_END, PERIOD_START
from punchloom.plans.monthly import attendance_calendar
from punchloom.sources.schemas import PUNCH_DATE
from punchloom.sources.stored import StoredTable
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import new_checkpoint_path
from punchloom.warehouse import closing, days, publishing, punches, retention, roster

Result = TypeVar("Result")

_LAST_MONTH = first_of_month(first_of_month(DEFAULT_AS_OF) - timedelta(days=1))


def _merge(merge_fn: Callable[[], Result], table: StoredTable, verify: bool) -> Result:
    result, version = merge_fn(), table.version()
    if verify:
        merge_fn()
        if table.version() != version:
            raise RuntimeError(
                f"Repeating the merge changed {table.path}; did its input change?"
            )
    return result


def load_clock_uploads(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Parse terminal log files, store valid lines and quarantine invalid ones."""
    uploaded_lines = punches.UploadedLines(
        spark, store or new_checkpoint_path(spark, "uploaded-lines")
    )
    uploaded_lines.load(Tables.from_parquet(spark, data_dir).clock_uploads)
    return uploaded_lines.read()


def merge_clock_uploads(
    spark: SparkSession, data_dir: str, store: str | None = None, verify: bool = True
) -> DataFrame:
    """Merge punches found only in log files into the punch table and return the recovered rows."""
    tables = Tables.from_parquet(spark, data_dir)
    stored_punches = punches.StoredPunches(
        spark, store or new_checkpoint_path(spark, "punches")
    )
    stored_punches.start_from(tables.punches)
    _merge(
        lambda: stored_punches.recover(tables.clock_uploads),
        stored_punches.table,
        verify,
    )
    return stored_punches.read().filter("recovered").drop("recovered", PUNCH_DATE)


def merge_roster_changes(
    spark: SparkSession, data_dir: str, store: str | None = None, verify: bool = True
) -> DataFrame:
    """Apply the pending edits to the stored roster."""
    tables = Tables.from_parquet(spark, data_dir)
    stored_roster = roster.StoredRoster(
        spark, store or new_checkpoint_path(spark, "roster")
    )
    stored_roster.start_from(tables.roster)
    _merge(
        lambda: stored_roster.apply(tables.roster_changes, rewrite=True),
        stored_roster.table,
        verify,
    )
    return stored_roster.read()


def roster_version_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store every version of the edited roster days with its validity period (SCD Type 2)."""
    changes = Tables.from_parquet(spark, data_dir).roster_changes
    history = StoredTable(spark, store or new_checkpoint_path(spark, "roster-history"))
    history.overwrite(roster.roster_version_history(changes))
    return history.read()


def roster_change_impact(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report how pending roster edits would change past absence, worked time and overtime."""
    return days.roster_change_impact(Tables.from_parquet(spark, data_dir), as_of)


def refresh_late_punches(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
    verify: bool = True,
) -> DataFrame:
    """Close the days before the ``as_of`` month, apply late-arriving punches and return corrections."""
    tables = Tables.from_parquet(spark, data_dir)
    cut_off = first_of_month(as_of)
    stored_days = days.StoredDays(spark, store or new_checkpoint_path(spark, "days"))

    def refresh() -> DataFrame:
        late_punches = tables.punches.filter(
            F.col("received_at") >= timestamp_ntz_literal(stored_days.cut_off())
        )
        return _merge(
            lambda: stored_days.refresh(tables, late_punches), stored_days.table, verify
        )

    # Apply late punches to previously closed days before the cut-off advances past those punches.
    corrections = [refresh()] if (stored_days.cut_off() or cut_off) < cut_off else []
    on_time_punches = tables.punches.filter(
        F.col("received_at") < timestamp_ntz_literal(cut_off)
    )
    stored_days.close(tables.replace(punches=on_time_punches), cut_off)
    return reduce(lambda left, right: left.union(right), [*corrections, refresh()])


def publish_daily_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
    wide_counts: bool = False,
) -> DataFrame:
    """Publish the full daily report if needed, overwrite the ``as_of`` month and return control totals."""
    tables = Tables.from_parquet(spark, data_dir)
    store = store or new_checkpoint_path(spark, "daily-report")
    report = publishing.PublishedDailyReport(spark, store, wide_counts)
    if not report.table.is_complete():
        report.publish(tables, as_of)
    report.replace_month(tables, as_of, as_of)
    return report.summary()


def backfill_monthly_grids(
    spark: SparkSession,
    data_dir: str,
    first_month: date = DEFAULT_AS_OF.replace(month=1, day=1),
    last_month: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Archive each monthly grid as CSV, stopping after three months and then resuming."""
    tables = Tables.from_parquet(spark, data_dir)
    archive = publishing.GridArchive(
        spark, store or new_checkpoint_path(spark, "grids")
    )
    archive.backfill(tables, first_month, last_month, stop_after=3)
    archive.backfill(tables, first_month, last_month)
    return archive.summary()


def export_calendar_json(
    spark: SparkSession,
    data_dir: str,
    start_date: date = PERIOD_START,
    end_date: date = PERIOD_END,
    store: str | None = None,
) -> DataFrame:
    """Export the calendar as JSON documents, and read them back as one row per day."""
    tables = Tables.from_parquet(spark, data_dir)
    exporter = publishing.CalendarExport(
        spark, store or new_checkpoint_path(spark, "calendar")
    )
    exporter.export(attendance_calendar(tables, start_date, end_date, limit=None))
    return exporter.read_days()


def close_payroll_month(
    spark: SparkSession,
    data_dir: str,
    month: date = _LAST_MONTH,
    store: str | None = None,
) -> DataFrame:
    """Close a payroll month from the raw feeds and flag employees who need review before payment."""
    tables = Tables.from_parquet(spark, data_dir)
    return closing.close_month(
        spark, tables, month, store or new_checkpoint_path(spark, "payroll")
    )


def purge_expired_records(
    spark: SparkSession,
    data_dir: str,
    cut_off: date = _LAST_MONTH,
    store: str | None = None,
) -> DataFrame:
    """Write the tables excluding employees last seen before ``cut_off``, and return record counts."""
    tables = Tables.from_parquet(spark, data_dir)
    return retention.purge(
        spark, tables, cut_off, store or new_checkpoint_path(spark, "purged")
    )
