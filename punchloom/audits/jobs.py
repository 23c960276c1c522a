"""Job entry points that run the audits on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchloom.audits import (
    badges,
    buddy_punching,
    punches,
    roster,
    sampling,
    terminals,
    validation,
)
from punchloom.dates import DEFAULT_AS_OF
from punchloom.plans.jobs import attendance_days
from punchloom.sources.schemas import REPORT_TABLES, check_schema
from punchloom.sources.stored import StoredTable
from punchloom.sources.tables import Tables, parquet_path
from punchloom.sources.workspace import new_checkpoint_path


def validate_sources(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Validate the source tables, quarantine invalid rows, and count violations per rule."""
    for table in REPORT_TABLES:
        check_schema(table, spark.read.parquet(parquet_path(data_dir, table)).schema)
    tables = Tables.from_parquet(spark, data_dir)
    quarantine = StoredTable(
        spark, store or new_checkpoint_path(spark, "source-quarantine")
    )
    quarantine.overwrite(validation.find_violations(tables))
    return validation.validation_summary(tables, quarantine.read())


def punch_shift_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every punch-to-shift match with the punch's position in the shift."""
    tables = Tables.from_parquet(spark, data_dir)
    return punches.punch_shift_matches(tables.roster, tables.punches)


def unmatched_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List punches that match no shift, with the reason."""
    return punches.unmatched_punches(Tables.from_parquet(spark, data_dir))


def double_counted_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find punches that match multiple shifts and may be paid twice."""
    tables = Tables.from_parquet(spark, data_dir)
    return punches.double_counted_punches(tables.roster, tables.punches)


def collapse_double_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the punch log by collapsing each burst of repeated taps into one punch."""
    return punches.collapse_double_taps(Tables.from_parquet(spark, data_dir).punches)


def punch_window_scenarios(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare absences, missing punches and paid time across matching margins."""
    tables = Tables.from_parquet(spark, data_dir)
    return punches.punch_window_scenarios(tables.roster, tables.punches, as_of)


def terminal_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect terminal outages and count the punches they delayed."""
    return terminals.terminal_outages(Tables.from_parquet(spark, data_dir).punches)


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping scheduled shifts for the same employee."""
    return roster.roster_conflicts(Tables.from_parquet(spark, data_dir).roster)


def roster_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each employee's roster and count the punches made during them."""
    tables = Tables.from_parquet(spark, data_dir)
    return roster.roster_gaps(tables.roster, tables.punches)


def shift_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit shift codes for missing policies, duplicate policies and misspelled rest-day labels."""
    tables = Tables.from_parquet(spark, data_dir)
    return roster.shift_code_audit(tables.roster, tables.shift_policies)


def badge_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employee, roster and punch rows per badge, and suggest matches for misread badges."""
    return badges.badge_coverage_audit(Tables.from_parquet(spark, data_dir))


def badge_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group persons and badges linked by rehires, reissued badges and replaced cards."""
    return badges.badge_identity_groups(Tables.from_parquet(spark, data_dir).employees)


def buddy_punch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find badge pairs that repeatedly punch seconds apart at the same terminal."""
    return buddy_punching.buddy_punch_pairs(
        Tables.from_parquet(spark, data_dir).punches
    )


def buddy_punch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected groups of badges suspected of buddy punching."""
    return buddy_punching.buddy_punch_groups(buddy_punch_pairs(spark, data_dir))


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    size: int = 25,
    seed: int = 7,
) -> DataFrame:
    """Draw a reproducible random sample of attendance days, stratified by department and state."""
    return sampling.audit_sample(attendance_days(spark, data_dir, as_of), size, seed)
