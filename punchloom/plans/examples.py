"""Example report jobs with fixed arguments that demonstrate the available options."""

from pyspark.sql import DataFrame, SparkSession

from punchloom.dates import DEFAULT_AS_OF, first_of_month, last_of_month
from punchloom.operators.paging import DAILY_PAGE_ROWS
from punchloom.plans import jobs

_EXAMPLE_BADGE = "1007"


def daily_report_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of a month's daily report filtered by name, with the total match count."""
    return jobs.daily_report(
        spark,
        data_dir,
        start_date=first_of_month(DEFAULT_AS_OF),
        end_date=last_of_month(DEFAULT_AS_OF),
        limit=DAILY_PAGE_ROWS,
        offset=20,
        search_term="AR",
        filter_by="name",
    )


def daily_report_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one employee's time card, which includes only shifts with punches."""
    return jobs.daily_report(spark, data_dir, _EXAMPLE_BADGE, limit=DAILY_PAGE_ROWS)


def monthly_grid_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one employee's grid for a pay period, including absences."""
    return jobs.monthly_grid(
        spark, data_dir, jobs.PERIOD_START, jobs.PERIOD_END, _EXAMPLE_BADGE
    )


def pay_period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar for all employees over a pay period that spans two months."""
    return jobs.attendance_calendar(
        spark, data_dir, jobs.PERIOD_START, jobs.PERIOD_END, limit=None
    )


def attendance_calendar_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of a month's calendar for employees matching a wildcard search."""
    return jobs.attendance_calendar(spark, data_dir, search_term="1_0")
