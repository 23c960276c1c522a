"""Job entry points that run the reports on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchloom.dates import DEFAULT_AS_OF, first_of_month, last_of_month
from punchloom.operators.paging import MONTHLY_PAGE_ROWS
from punchloom.plans import daily, days, facts, monthly, reconciliation
from punchloom.plans.sql_functions import register_reports
from punchloom.sources.tables import Tables

# The last complete pay period before the default reporting date.
PERIOD_START = date(2025, 5, 15)
PERIOD_END = date(2025, 6, 15)


def shift_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the punch count, first and last punch and net worked time per rostered shift."""
    return facts.shift_facts(Tables.from_parquet(spark, data_dir))


def attendance_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the state, worked minutes and overtime per badge and closed roster date."""
    return days.attendance_days(Tables.from_parquet(spark, data_dir), as_of)


def daily_report(
    spark: SparkSession,
    data_dir: str,
    employee_id: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
    limit: int | None = None,
    offset: int | None = None,
    search_term: str | None = None,
    filter_by: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    enable_status_search: bool = False,
    keep_unpunched_days: bool = False,
    dedupe_leave: bool = False,
    overtime_rule: str = "after_shift",
    wide_counts: bool = False,
) -> DataFrame:
    """Return arrival, departure, worked time, status and overtime per shift; unpaged by default."""
    return daily.daily_report(
        Tables.from_parquet(spark, data_dir),
        employee_id,
        start_date,
        end_date,
        daily.ALL_ROWS if limit is None else limit,
        offset,
        search_term,
        filter_by,
        as_of=as_of,
        enable_status_search=enable_status_search,
        keep_unpunched_days=keep_unpunched_days,
        dedupe_leave=dedupe_leave,
        overtime_rule=overtime_rule,
        wide_counts=wide_counts,
    )


def daily_status_search(
    spark: SparkSession,
    data_dir: str,
    search_term: str = "MISSING",
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return all daily report rows whose status contains ``search_term``."""
    return daily_report(
        spark,
        data_dir,
        search_term=search_term,
        filter_by="status",
        as_of=as_of,
        enable_status_search=True,
    )


def daily_report_single_leave(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the full daily report without duplicate shifts from overlapping leave."""
    return daily_report(spark, data_dir, as_of=as_of, dedupe_leave=True)


def monthly_grid(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    employee_id: str | None = None,
    search_term: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the monthly grid: a cell per employee and day, and hours, absence and leave totals."""
    tables = Tables.from_parquet(spark, data_dir)
    return monthly.monthly_grid(
        tables, start_date, end_date, employee_id, search_term, as_of=as_of
    )


def monthly_grid_paged(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    employee_id: str | None = None,
    search_term: str | None = None,
    limit: int | None = MONTHLY_PAGE_ROWS,
    offset: int = 0,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a page of the monthly grid, counting only regular working days toward total hours."""
    tables = Tables.from_parquet(spark, data_dir)
    return monthly.monthly_grid_paged(
        tables,
        start_date,
        end_date,
        employee_id,
        search_term,
        limit,
        offset,
        as_of=as_of,
    )


def attendance_calendar(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
    employee_id: str | None = None,
    search_term: str | None = None,
    limit: int | None = MONTHLY_PAGE_ROWS,
    offset: int = 0,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return a page of employees with date-keyed attendance JSON and totals for any date range."""
    tables = Tables.from_parquet(spark, data_dir)
    calendar = monthly.attendance_calendar(
        tables,
        start_date,
        end_date,
        employee_id,
        search_term,
        limit,
        offset,
        as_of=as_of,
    )
    return monthly.calendar_as_json(calendar)


def monthly_totals_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each employee's totals for the ``as_of`` month across the three monthly reports."""
    tables = Tables.from_parquet(spark, data_dir)
    return reconciliation.reconcile_monthly_totals(tables, as_of=as_of)


def sql_table_functions(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Query the hours from all four reports in a single SQL statement."""
    register_reports(spark, Tables.from_parquet(spark, data_dir), as_of)
    month_start = f"DATE '{first_of_month(as_of)}'"
    month_end = f"DATE '{last_of_month(as_of)}'"
    return spark.sql(f"""
        SELECT 'daily' AS report, employee_id, name, shift_date,
               duration AS hours_text, total_records AS total_rows
        FROM daily_report(filter_by => 'shift', search_term => 'n_ght')
        UNION ALL
        SELECT 'grid', employee_id, name, NULL, total_hours, NULL
        FROM monthly_grid({month_start}, {month_end})
        UNION ALL
        SELECT 'paged', employee_id, name, NULL, total_hours, total_count
        FROM monthly_grid_paged({month_start}, {month_end}, search_term => 'ar', `limit` => 10, `offset` => 0)
        UNION ALL
        SELECT 'calendar', employee_id, name, NULL, total_hours, total_count
        FROM attendance_calendar(DATE '{PERIOD_START}', DATE '{PERIOD_END}')""")
