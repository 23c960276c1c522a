"""Ingest time clock log files into the punch tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import date_of
from punchloom.sources.stored import StoredTable
from punchloom.sources.uploads import parse_uploads
from punchloom.sources.workspace import materialize

# Deduplication key: identifies a punch regardless of how many times it was delivered.
PUNCH_KEY = ("employee_id", "punched_at", "terminal_id")


def with_punch_date(punches: DataFrame) -> DataFrame:
    return punches.withColumns(expr_columns(punch_date=date_of("punched_at")))


class UploadedLines:
    """Log lines under ``store``: valid lines partitioned by date, invalid lines quarantined."""

    def __init__(self, spark: SparkSession, store: str):
        self.punches = StoredTable(spark, f"{store}/punches", "punch_date")
        self.quarantine = StoredTable(spark, f"{store}/quarantine")

    def load(self, clock_uploads: DataFrame) -> None:
        """Overwrite both tables from ``clock_uploads``. Malformed lines never fail the load."""
        parsed_df = materialize(parse_uploads(clock_uploads))
        self.punches.overwrite(
            with_punch_date(parsed_df.filter("verdict = 'ok'").drop("line"))
        )
        self.quarantine.overwrite(parsed_df.filter("verdict != 'ok'"))

    def read(self) -> DataFrame:
        """Return all valid and quarantined lines with their ``verdict``."""
        columns = [
            "upload_id",
            "line_no",
            "terminal_id",
            "verdict",
            "employee_id",
            "punched_at",
        ]
        return (
            self.punches.read()
            .select(columns)
            .union(self.quarantine.read().select(columns))
        )


class StoredPunches:
    """The punch table under ``store``, partitioned by date."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = StoredTable(spark, store, "punch_date")

    def start_from(self, punches: DataFrame) -> None:
        """Initialise the table from ``punches`` if it does not exist yet."""
        if not self.table.exists():
            self.table.overwrite(
                with_punch_date(punches).withColumns(expr_columns(recovered="false"))
            )

    def recover(self, clock_uploads: DataFrame) -> None:
        """Deduplicate the punches in the log files and append those missing from the table.

        Only partitions for dates in the log files are read, and no existing file is rewritten.
        """
        incoming_df = materialize(
            parse_uploads(clock_uploads)
            .filter("verdict = 'ok'")
            .groupBy(*PUNCH_KEY)
            .agg(*named(received_at="min(received_at)"))
            .transform(with_punch_date)
        )
        existing_df = self.table.read(self.table.partitions_of(incoming_df))
        existing_df = existing_df.select(*PUNCH_KEY).toDF("badge", "time", "terminal")
        join_condition = F.expr(
            "employee_id = badge AND punched_at = time AND terminal_id <=> terminal"
        )
        # Put the large table on the left of the semi join, the only side that Spark can split.
        matched_df = existing_df.join(
            incoming_df, join_condition, "left_semi"
        ).distinct()
        missing_df = materialize(
            incoming_df.join(matched_df, join_condition, "left_anti")
        )
        if not missing_df.isEmpty():
            self.table.append(missing_df.withColumns(expr_columns(recovered="true")))

    def read(self) -> DataFrame:
        """Return all punches; ``recovered`` flags those recovered from a log file.

        The result includes ``punch_date`` so that reports can use partition pruning.
        """
        return self.table.read()
