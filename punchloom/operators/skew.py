"""Skew-tolerant join between a large table and a per-key summary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that AQE can split skewed partitions. Null keys never match.

    Spark splits a skewed join only if both sides come directly from a shuffle. A summary already
    grouped by the join key needs no further shuffle, which would leave a hot key in a single task.
    Null-safe equality hashes differently and forces that shuffle, unless the summary is broadcast.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    summary = summary.dropna(subset=list(keys)).withColumnsRenamed(key_aliases)
    join_condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(summary, F.expr(join_condition), how).drop(*key_aliases.values())
