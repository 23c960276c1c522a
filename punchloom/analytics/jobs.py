"""Job entry points that run the analytics on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchloom.analytics import (
    absence,
    leave,
    organisation,
    overtime,
    presence,
    rotation,
    sketches,
    working_time,
)
from punchloom.dates import DEFAULT_AS_OF
from punchloom.plans.jobs import attendance_days
from punchloom.sources.published import PublishedTable
from punchloom.sources.stored import StoredTable
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import new_checkpoint_path


def absence_spells(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find spells of unexcused absence and their return dates."""
    return absence.absence_spells(attendance_days(spark, data_dir, as_of))


def absence_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank employees by absence score (Bradford factor)."""
    return absence.absence_scores(attendance_days(spark, data_dir, as_of))


def sandwiched_rest_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find rest days immediately preceded and followed by absence or leave."""
    return absence.sandwiched_rest_days(attendance_days(spark, data_dir, as_of))


def rolling_absence_rate(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each department's rolling 28-day absence rate."""
    return absence.rolling_absence_rate(attendance_days(spark, data_dir, as_of))


def merged_leave_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent leave periods into spells and count double-booked days."""
    return leave.merged_leave_spells(Tables.from_parquet(spark, data_dir).leave_periods)


def worked_during_leave(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find leave periods during which the person worked."""
    return leave.worked_during_leave(Tables.from_parquet(spark, data_dir), as_of)


def leave_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leave days by month and type, split into working days and rest days."""
    return leave.leave_usage(Tables.from_parquet(spark, data_dir))


def overtime_excess_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shift's overtime as the time worked beyond its planned duration."""
    return overtime.excess_hours_overtime(Tables.from_parquet(spark, data_dir))


def overtime_rule_comparison(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each employee's overtime under the after-shift and excess-hours rules."""
    return overtime.overtime_rule_comparison(
        Tables.from_parquet(spark, data_dir), as_of
    )


def overtime_grace_scenarios(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute overtime per shift code under alternative grace periods."""
    return overtime.overtime_grace_scenarios(
        Tables.from_parquet(spark, data_dir), as_of
    )


def top_overtime_by_department(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top ten employees by overtime for each department and month."""
    return overtime.top_overtime_by_department(attendance_days(spark, data_dir, as_of))


def time_bank_balance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each employee's monthly time bank balance, clamped to a floor and a ceiling."""
    return overtime.time_bank_balance(attendance_days(spark, data_dir, as_of))


def payroll_timesheet(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    output_path: str | None = None,
) -> DataFrame:
    """Write the monthly payroll timesheet, partitioned by month."""
    table = PublishedTable(
        spark, output_path or new_checkpoint_path(spark, "timesheet"), "timesheet"
    )
    timesheet = working_time.payroll_timesheet(attendance_days(spark, data_dir, as_of))
    table.replace(timesheet)
    return table.read(timesheet.schema)


def weekly_hours(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute weekly working time and flag four-week averages above 48 hours."""
    return working_time.weekly_hours(attendance_days(spark, data_dir, as_of))


def short_rest_periods(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find worked days that follow less than eleven hours of rest."""
    return working_time.short_rest_periods(attendance_days(spark, data_dir, as_of))


def consecutive_work_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find runs of seven or more consecutive worked days."""
    return working_time.consecutive_work_days(attendance_days(spark, data_dir, as_of))


def punctuality(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate late arrivals and early departures by employee and month."""
    return working_time.punctuality(attendance_days(spark, data_dir, as_of))


def unusual_work_days(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find worked days whose duration is an outlier for the employee."""
    return working_time.unusual_work_days(attendance_days(spark, data_dir, as_of))


def paired_work_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute work and break time by pairing each shift's punches."""
    tables = Tables.from_parquet(spark, data_dir)
    return working_time.paired_work_time(tables.roster, tables.punches)


def night_hours(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute total and night-time (22:00 to 06:00) presence per calendar date."""
    return presence.night_hours(attendance_days(spark, data_dir, as_of))


def peak_presence(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the peak concurrent on-site headcount for each date."""
    return presence.peak_presence(attendance_days(spark, data_dir, as_of))


def hourly_coverage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare planned and actual staffing by department and hour."""
    return presence.hourly_coverage(Tables.from_parquet(spark, data_dir), as_of)


def department_rollup(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate headcount, absence, hours and overtime by department and month, with subtotals."""
    return organisation.department_rollup(attendance_days(spark, data_dir, as_of))


def manager_team_totals(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate absence and overtime across each manager's direct and indirect reports."""
    days = attendance_days(spark, data_dir, as_of)
    return organisation.manager_team_totals(
        days, Tables.from_parquet(spark, data_dir).employees
    )


def shift_rotation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between shifts on consecutive days."""
    return rotation.shift_rotation_matrix(Tables.from_parquet(spark, data_dir).roster)


def approx_active_badges(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write daily badge sketches and estimate distinct badges over 1, 7 and 28 days."""
    table = StoredTable(
        spark, output_path or new_checkpoint_path(spark, "badge-sketches")
    )
    table.overwrite(
        sketches.daily_badge_sketches(Tables.from_parquet(spark, data_dir).punches)
    )
    return sketches.active_badges(table.read())


def approx_worked_time_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate quantiles of daily worked time by department and month."""
    return sketches.worked_time_quantiles(attendance_days(spark, data_dir, as_of))


def approx_upload_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of punch upload delay per terminal."""
    return sketches.upload_delay_quantiles(Tables.from_parquet(spark, data_dir).punches)


def approx_heavy_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badges with about 1% or more of a month's punches, a sign of shared or faulty cards."""
    return sketches.heavy_hitter_badges(Tables.from_parquet(spark, data_dir).punches)
