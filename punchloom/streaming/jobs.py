"""Jobs that build live tables by replaying a directory of Parquet tables.

Each job streams the history in ``batches`` micro-batches, resuming from the checkpoint for each
one, and returns the final table. It writes to ``store``, or to a new shared workspace directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from punchloom.dates import DEFAULT_AS_OF
from punchloom.sources.schemas import PUNCH_DATE
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import new_checkpoint_path
from punchloom.streaming.activity import PresenceBoard, PunchSessions, TerminalTraffic
from punchloom.streaming.edits import BackdatedEdits, LiveRoster
from punchloom.streaming.feeds import replay
from punchloom.streaming.landing import CleanPunches
from punchloom.streaming.shifts import LiveAlerts, LiveShiftFacts, MonthToDate

BATCHES = 3


def stream_punch_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Ingest and deduplicate punches, quarantining invalid rows and flagging late arrivals."""
    live_table = CleanPunches(
        spark, store or new_checkpoint_path(spark, "clean-punches")
    )
    ingested = replay(
        live_table, {"punches": Tables.from_parquet(spark, data_dir).punches}, batches
    )
    return ingested.drop(PUNCH_DATE)


def stream_shift_facts(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain each shift's punch count, first and last punch, and net duration."""
    tables = Tables.from_parquet(spark, data_dir)
    live_table = LiveShiftFacts(
        spark, store or new_checkpoint_path(spark, "live-facts"), tables
    )
    return replay(live_table, {"punches": tables.punches}, batches)


def stream_attendance_alerts(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain no-show and missing-punch alerts, retracting those resolved by late-arriving punches."""
    tables = Tables.from_parquet(spark, data_dir)
    live_table = LiveAlerts(
        spark, store or new_checkpoint_path(spark, "alerts"), tables, as_of
    )
    return replay(live_table, {"punches": tables.punches}, batches)


def stream_month_to_date(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each employee's month-to-date hours, absence and leave."""
    tables = Tables.from_parquet(spark, data_dir)
    live_table = MonthToDate(
        spark, store or new_checkpoint_path(spark, "month-to-date"), tables, as_of
    )
    return replay(live_table, {"punches": tables.punches}, batches)


def stream_presence_board(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Track when and where each badge was last seen."""
    live_table = PresenceBoard(
        spark, store or new_checkpoint_path(spark, "presence-board")
    )
    return replay(
        live_table, {"punches": Tables.from_parquet(spark, data_dir).punches}, batches
    )


def stream_terminal_traffic(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Count punches, badges and delayed punches per terminal and hour."""
    live_table = TerminalTraffic(
        spark, store or new_checkpoint_path(spark, "terminal-traffic")
    )
    return replay(
        live_table, {"punches": Tables.from_parquet(spark, data_dir).punches}, batches
    )


def stream_punch_sessions(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Derive work sessions from punches alone, including for employees without a roster."""
    live_table = PunchSessions(spark, store or new_checkpoint_path(spark, "sessions"))
    return replay(
        live_table, {"punches": Tables.from_parquet(spark, data_dir).punches}, batches
    )


def stream_roster_changes(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Apply the roster change stream to the stored roster."""
    tables = Tables.from_parquet(spark, data_dir)
    live_table = LiveRoster(
        spark, store or new_checkpoint_path(spark, "live-roster"), tables.roster
    )
    return replay(live_table, {"roster_changes": tables.roster_changes}, batches)


def stream_backdated_edits(
    spark: SparkSession, data_dir: str, store: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Flag roster edits made after the employee had already punched that day."""
    tables = Tables.from_parquet(spark, data_dir)
    live_table = BackdatedEdits(
        spark, store or new_checkpoint_path(spark, "backdated-edits")
    )
    history = {"roster_changes": tables.roster_changes, "punches": tables.punches}
    return replay(live_table, history, batches)
