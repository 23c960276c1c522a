"""Publish reports for downstream systems as plain files at fixed paths."""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchloom.dates import first_of_month, last_of_month, months_between
from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import parse_hhmm, month_start
from punchloom.operators.summaries import (
    DAY_COLUMNS,
    GRID_AGGREGATES,
    TOTAL_AGGREGATES,
    distinct_employees,
    join_employee_days,
)
from punchloom.plans.daily import DailyPlan, filter_tables_by_dates
from punchloom.plans.monthly import GRID
from punchloom.sources.formats import CSV, JSON_LINES
from punchloom.sources.published import PublishedTable
from punchloom.sources.tables import Tables

# Explicit schemas for reading back each published dataset.
_TOTAL_COLUMNS = "total_hours string, total_absent int, total_leave int"
_CONTROL_COLUMNS = "month_start date, status string, employee_id string, punch_count bigint, total_ot string"
_GRID_COLUMNS = f"""employee_id string, name string,
    {", ".join(f"`{day}` string" for day in DAY_COLUMNS)}, {_TOTAL_COLUMNS}, month_start date"""
_CALENDAR_COLUMNS = f"""employee_id string, name string, daily_attendance map<string, string>,
    {_TOTAL_COLUMNS}, total_count int"""


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumns(expr_columns(month_start=month_start("shift_date")))


class PublishedDailyReport:
    """The daily report in ``<store>/daily_report``, partitioned by month."""

    def __init__(self, spark: SparkSession, store: str, wide_counts: bool = False):
        self.table = PublishedTable(spark, store, "daily_report")
        self.wide_counts = wide_counts

    def publish(self, tables: Tables, as_of: date | None = None) -> None:
        """Overwrite the full report. Rows with a null date go to the null month partition."""
        self.table.replace(self._rows(tables, as_of))

    def replace_month(
        self, tables: Tables, month: date, as_of: date | None = None
    ) -> None:
        """Recompute and overwrite one month's partition, leaving other partitions untouched."""
        start_date = first_of_month(month)
        report_df = self._rows(
            filter_tables_by_dates(tables, start_date, last_of_month(month)), as_of
        )
        self.table.replace_months(report_df, [start_date])

    def _rows(self, tables: Tables, as_of: date | None) -> DataFrame:
        return _with_month(DailyPlan(as_of, wide_counts=self.wide_counts).rows(tables))

    def summary(self) -> DataFrame:
        """Return control totals for the published report by month and status."""
        grouped = self.table.read(_CONTROL_COLUMNS).groupBy("month_start", "status")
        return grouped.agg(
            *named(
                row_count="count(*)",
                badges="count(DISTINCT employee_id)",
                punch_total="sum(punch_count)",
                overtime_minutes=f"sum({parse_hhmm('total_ot')})",
            )
        )


class GridArchive:
    """The monthly grids in ``<store>/grids``, stored as CSV and partitioned by month."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = PublishedTable(spark, store, "grids", CSV)

    def backfill(
        self,
        tables: Tables,
        first_month: date,
        last_month: date,
        months_per_batch: int = 3,
        stop_after: int | None = None,
    ) -> list[date]:
        """Backfill the incomplete months in the range and return the months written.

        A month is complete once its partition has a marker file, which is written after all its
        data files. Each batch of months shares one scan, so a crash loses at most that batch.
        ``stop_after`` limits the run to that many months; the next run resumes from there.
        """
        months = months_between(first_month, last_month)
        if not months:
            raise ValueError("last_month lies before first_month")
        pending = [month for month in months if not self.table.is_complete(month)][
            :stop_after
        ]
        for batch in batched(pending, months_per_batch):
            self.table.replace_months(_grids(tables, list(batch)), batch)
        return pending

    def summary(self) -> DataFrame:
        """Return the count of non-null day columns and the totals for each archived row."""
        day_columns_sql = ", ".join(f"`{day}`" for day in DAY_COLUMNS)
        filled_days = named(
            filled_days=f"size(array_compact(array({day_columns_sql})))"
        )
        grids_df = self.table.read(_GRID_COLUMNS)
        return grids_df.select(
            "month_start", "employee_id", "name", *filled_days, *TOTAL_AGGREGATES
        )


def _grids(tables: Tables, months: list[date]) -> DataFrame:
    roster_df = tables.roster.filter(F.expr(month_start("shift_date")).isin(months))
    tables = filter_tables_by_dates(
        tables.replace(roster=roster_df), months[0], last_of_month(months[-1])
    )
    grouped = _with_month(GRID.days(tables)).groupBy("employee_id", "month_start")
    grids_df = grouped.agg(*named(**GRID_AGGREGATES))
    return join_employee_days(distinct_employees(tables.employees), grids_df, "inner")


class CalendarExport:
    """The attendance calendar in ``<store>/calendar``, stored as JSON Lines."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = PublishedTable(spark, store, "calendar", JSON_LINES)

    def export(self, calendar: DataFrame) -> None:
        """Overwrite the export. ``daily_attendance`` is written as a nested object."""
        self.table.replace(calendar)

    def read_days(self) -> DataFrame:
        """Read the export and explode it into one row per employee and date."""
        calendar_df = self.table.read(_CALENDAR_COLUMNS)
        exploded_df = calendar_df.selectExpr(
            "employee_id", "name", "explode(daily_attendance)"
        )
        return exploded_df.selectExpr(
            "employee_id", "name", "date(key) AS shift_date", "value AS cell"
        )
