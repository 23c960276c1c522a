"""Gap-based sessionization of each badge's punches."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import named
from punchloom.functions.time import time_slot
from punchloom.operators.intervals import merge_intervals
from punchloom.operators.sizing import compute_num_partitions

DUPLICATE_PUNCH_SECONDS = 60


def filter_complete_punches(punches: DataFrame) -> DataFrame:
    """Return punches with a non-null badge and timestamp."""
    return punches.filter("employee_id IS NOT NULL AND punched_at IS NOT NULL")


def build_partial_sessions(
    punches: DataFrame, gap_seconds: int, num_partitions: int | None = None
) -> DataFrame:
    """Pre-aggregate each badge's punches into time slots of ``gap_seconds``.

    Punches in the same slot always belong to the same session, so this is lossless. It bounds the
    rows per badge by the time range, regardless of punch count. Most slots contain only one or two
    punches, so the input is repartitioned first: map-side aggregation would otherwise hold nearly
    every row a task reads in memory.
    """
    return (
        filter_complete_punches(punches)
        .select(
            "employee_id",
            "punched_at",
            *named(slot=time_slot("punched_at", gap_seconds)),
        )
        .repartition(
            num_partitions or compute_num_partitions(punches), "employee_id", "slot"
        )
        .groupBy("employee_id", "slot")
        .agg(
            *named(
                session_start="min(punched_at)",
                session_end="max(punched_at)",
                punch_rows="count(*)",
            )
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame,
    gap_seconds: int,
    num_partitions: int | None = None,
    **aggregates: str,
) -> DataFrame:
    """Merge each badge's partial or complete sessions that are at most ``gap_seconds`` apart.

    ``aggregates`` are additional aggregate expressions over the rows merged into each session.
    """
    return merge_intervals(
        sessions.repartition(
            num_partitions or compute_num_partitions(sessions), "employee_id"
        ),
        ["employee_id"],
        "session_start",
        "session_end",
        gap=f"INTERVAL {gap_seconds:d} SECONDS",
        totals={"punch_rows": "sum(punch_rows)", **aggregates},
    )
