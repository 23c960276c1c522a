"""Helpers and test data for measuring the execution cost of jobs."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import pyarrow.dataset as ds
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support import at, day

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

BADGES = list(map(str, range(300)))
DAY_SHIFT = (day("06-02"), "DAY", at("06-02 09:00"), at("06-02 17:00"))
# One shift for each badge.
STAFF_TABLES = {
    "roster": [(badge, *DAY_SHIFT) for badge in BADGES],
    "employees": list(enumerate(BADGES)),
    "shift_policies": [("DAY", True, 30, 15)],
}


def make_punches_at(timestamp: str, *badges: str) -> list[tuple]:
    return [(badge, at(timestamp), 1, at(timestamp)) for badge in badges]


@contextmanager
def staged_rows() -> Iterator[list[int]]:
    """Record the row count of each intermediate result written to Parquet inside the block."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str, **options: str) -> None:
        original_write(writer, path, **options)
        row_counts.append(ds.dataset(path).count_rows())

    with patch.object(DataFrameWriter, "parquet", write_and_count):
        yield row_counts


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()
