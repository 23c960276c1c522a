"""Jobs that load the source tables used by the reports from a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.shifts import normalize_shift_code
from punchloom.sources.tables import Tables


def _load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Tables.from_parquet(spark, data_dir)[table]


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the roster, conformed to its declared schema."""
    return _load_table(spark, data_dir, "roster")


def load_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the punches, conformed to their declared schema."""
    return _load_table(spark, data_dir, "punches")


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employees, conformed to their declared schema."""
    return _load_table(spark, data_dir, "employees")


def load_leave_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the leave periods, conformed to their declared schema."""
    return _load_table(spark, data_dir, "leave_periods")


def load_shift_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the conformed shift policies with a count of matching roster rows per policy."""
    roster_by_code = load_roster(spark, data_dir).groupBy(
        *named(code=normalize_shift_code("shift"))
    )
    return (
        _load_table(spark, data_dir, "shift_policies")
        .withColumns(expr_columns(code=normalize_shift_code("shift_code")))
        .join(roster_by_code.count(), "code", "left")
        .selectExpr("* EXCEPT (code, count)", "coalesce(count, 0) AS roster_rows")
    )


def load_leave_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the conformed leave types with a count of leave periods per type."""
    period_counts = load_leave_periods(spark, data_dir).groupBy("leave_type_id").count()
    return (
        _load_table(spark, data_dir, "leave_types")
        .join(period_counts, "leave_type_id", "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS periods")
    )
