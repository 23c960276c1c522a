"""Partition sizing for stages that sort or aggregate rows in memory.

Spark sizes partitions by compressed bytes. Narrow rows compress so well that a single task can
receive many millions of them, so these stages are sized by row count instead.
"""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000

# Below this row count, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 50_000


def compute_num_partitions(rows: DataFrame) -> int:
    """Return enough partitions to average at most ``ROWS_PER_TASK`` rows each.

    Uses all cores if the input is large enough. Triggers a count of ``rows``.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        ceil(row_count / ROWS_PER_TASK),
        min(parallelism, row_count // _MIN_ROWS_PER_TASK),
    )
