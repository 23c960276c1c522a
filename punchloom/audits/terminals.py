"""Outage detection for time clock terminals."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import elapsed, time_slot
from punchloom.operators.intervals import join_intervals
from punchloom.sources.workspace import materialize


def terminal_outages(punches: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Find terminal outages longer than ``threshold_hours`` and count the punches they delayed.

    An outage is a gap between consecutive arrivals from a terminal. It cannot fit inside a time
    slot of ``threshold_hours``, so only each slot's first and last arrival need to be sorted.
    """
    punches = punches.filter("terminal_id IS NOT NULL")
    next_received_at = "lead(first_heard) OVER (PARTITION BY terminal_id ORDER BY slot)"
    outages = materialize(
        punches.groupBy(
            "terminal_id", *named(slot=time_slot("received_at", threshold_hours * 3600))
        )
        .agg(*named(first_heard="min(received_at)", silent_from="max(received_at)"))
        .select("terminal_id", "silent_from", *named(silent_until=next_received_at))
        .filter(f"silent_until > silent_from + INTERVAL {threshold_hours:d} HOURS")
    )
    outage_punches = join_intervals(
        punches.filter("received_at > punched_at"),
        outages,
        key="terminal_id",
        at="punched_at",
        start="silent_from",
        end="silent_until",
    )
    delayed_counts = (
        outage_punches.filter("punched_at NOT IN (silent_from, silent_until)")
        .filter("received_at >= silent_until")
        .groupBy("terminal_id", "silent_from")
        .agg(*named(held_punches="count(*)", held_badges="count(DISTINCT employee_id)"))
    )
    outage_minutes = elapsed("silent_from", "silent_until", "MINUTE")
    return (
        outages.withColumns(expr_columns(silent_minutes=outage_minutes))
        .join(delayed_counts, ["terminal_id", "silent_from"], "left")
        .fillna(0, ["held_punches", "held_badges"])
    )
