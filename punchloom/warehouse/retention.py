"""Enforce the retention period by writing a copy of the tables without expired employees."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import date_of
from punchloom.operators.sieve import sparse_join
from punchloom.sources.schemas import PUNCH_DATE
from punchloom.sources.tables import Tables, parquet_path
from punchloom.sources.uploads import badge_field_sql, parse_uploads
from punchloom.sources.workspace import materialize

# Split a log file into lines, keeping line endings so that concatenation restores the file.
_SPLIT_LINES_EXPR = r"split(file_text, '(?<=\n)')"


def find_expired_badges(tables: Tables, cutoff_date: date) -> DataFrame:
    """Return badges whose latest roster day, edited day or punch is before ``cutoff_date``.

    Punches are dated by ``received_at``, which is unaffected by terminal clock errors. Badges
    with no dated activity never expire.
    """
    uploaded_df = parse_uploads(tables.clock_uploads).filter("verdict = 'ok'")
    received_date = date_of("received_at")
    activity_df = (
        tables.roster.selectExpr("employee_id", "shift_date AS seen")
        .union(tables.roster_changes.select("employee_id", "shift_date"))
        .union(tables.punches.selectExpr("employee_id", received_date))
        .union(uploaded_df.selectExpr("employee_id", received_date))
    )
    last_seen_df = (
        activity_df.dropna().groupBy("employee_id").agg(*named(seen="max(seen)"))
    )
    return last_seen_df.filter(F.col("seen") < cutoff_date).select("employee_id")


def find_expired_persons(employees: DataFrame, expired_badges: DataFrame) -> DataFrame:
    """Return the IDs of persons whose employee rows all match ``expired_badges``."""
    flagged_df = employees.join(
        expired_badges.selectExpr("*", "true AS expired"), "employee_id", "left"
    )
    persons_df = flagged_df.groupBy("person_id").agg(
        *named(gone="count(expired) = count(*)")
    )
    return persons_df.filter("gone AND person_id IS NOT NULL").select("person_id")


def purge(
    spark: SparkSession, tables: Tables, cutoff_date: date, store: str
) -> DataFrame:
    """Write purged copies of the six tables with personal data to the new directory ``store``.

    Drops the rows and log lines of expired badges and the leave of expired persons, and sets
    references to expired managers to null. All other data and the source tables are unchanged.
    Returns ``kept_rows``, ``removed_rows``, ``changed_rows`` and ``removed_lines`` per table.
    """
    expired_badges_df = materialize(find_expired_badges(tables, cutoff_date))
    expired_persons_df = materialize(
        find_expired_persons(tables.employees, expired_badges_df)
    )
    purged = {
        table: sparse_join(tables[table], expired_badges_df, "employee_id", "anti")
        for table in ("employees", "roster", "roster_changes", "punches")
    }
    purged["leave_periods"] = sparse_join(
        tables.leave_periods, expired_persons_df, "person_id", "anti"
    )

    expired_managers_df = expired_persons_df.selectExpr(
        "person_id AS manager_id", "true AS orphaned"
    )
    employees_df = sparse_join(
        purged["employees"], expired_managers_df, "manager_id", "left"
    )
    purged["employees"] = employees_df.withColumns(
        expr_columns(manager_id="if(orphaned, NULL, manager_id)")
    )

    lines_to_remove_df = materialize(
        _find_lines_to_remove(tables.clock_uploads, expired_badges_df)
    )
    purged["clock_uploads"] = _remove_lines(tables.clock_uploads, lines_to_remove_df)

    def select_metrics(table: str, df: DataFrame, **metric_exprs: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), *named(**metric_exprs))

    metrics = [
        select_metrics("employees", employees_df.filter("orphaned"), changed="1"),
        select_metrics(
            "clock_uploads", lines_to_remove_df, changed="1", lines="size(cut)"
        ),
    ]
    for table, purged_df in purged.items():
        source_df = tables[table]
        path = parquet_path(store, table)
        partition_columns = [PUNCH_DATE] if PUNCH_DATE in source_df.columns else None
        purged_df.select(source_df.columns).write.parquet(
            path, partitionBy=partition_columns
        )
        output_df = spark.read.schema(source_df.schema).parquet(path)
        metrics += [
            select_metrics(table, source_df, given="count(*)"),
            select_metrics(table, output_df, kept="count(*)"),
        ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metrics)
        .groupBy("table_name")
        .agg(
            *named(
                kept_rows="sum(kept)",
                removed_rows="sum(given) - sum(kept)",
                changed_rows="count(changed)",
                removed_lines="coalesce(sum(lines), 0)",
            )
        )
    )


def _find_lines_to_remove(uploads: DataFrame, expired_badges: DataFrame) -> DataFrame:
    """Return the positions of lines with an expired badge as ``cut``, per affected upload."""
    lines_df = uploads.selectExpr(
        "upload_id", f"posexplode({_SPLIT_LINES_EXPR}) AS (position, line)"
    )
    line_badges_df = lines_df.select(
        "upload_id", "position", *named(employee_id=badge_field_sql("line"))
    )
    expired_df = sparse_join(
        line_badges_df.filter("employee_id != ''"),
        expired_badges,
        "employee_id",
        "semi",
    )
    return expired_df.groupBy("upload_id").agg(*named(cut="collect_list(position)"))


def _remove_lines(uploads: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    retained_lines_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), cut), at -> lines[at])"
    )
    return (
        sparse_join(uploads, lines_to_remove, "upload_id", "left")
        .withColumns(expr_columns(lines=_SPLIT_LINES_EXPR))
        .withColumns(
            expr_columns(
                file_text=f"if(cut IS NULL, file_text, array_join({retained_lines_sql}, ''))"
            )
        )
    )
