"""Sort, count and paginate results without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import ascending, named
from punchloom.sources.workspace import materialize

DAILY_PAGE_ROWS = 1000
MONTHLY_PAGE_ROWS = 50

SHIFT_ORDER = ("shift_date", "employee_id")
EMPLOYEE_ORDER = ("employee_id", "name")

# Pages that end within this many rows run as a top-k query, which a single task can merge.
TOP_K_ROWS = 100_000


def with_total_count(
    rows: DataFrame,
    name: str,
    rows_to_count: DataFrame | None = None,
    data_type: str = "bigint",
) -> DataFrame:
    """Add a column with the row count of ``rows_to_count``, which defaults to ``rows``.

    Uses a scalar subquery, since an unpartitioned window would move all rows to one partition.
    """
    total = (
        (rows if rows_to_count is None else rows_to_count)
        .selectExpr("count(*)")
        .scalar()
    )
    return rows.withColumn(name, total.cast(data_type))


def shift_sort_columns(columns: Sequence[str]) -> list[str]:
    """Return sort keys for deterministic pagination: date, badge, then all other columns."""
    return [*SHIFT_ORDER, *(name for name in columns if name not in SHIFT_ORDER)]


def sort_by_date_employee(rows: DataFrame) -> DataFrame:
    return rows.orderBy(ascending(*shift_sort_columns(rows.columns)))


def sort_by_employee(rows: DataFrame) -> DataFrame:
    """Sort by badge and name. Badges sort lexicographically, so ``10`` comes before ``2``."""
    return rows.orderBy(ascending(*EMPLOYEE_ORDER))


def page_shifts(
    rows: DataFrame, limit: int | None = None, offset: int | None = None
) -> DataFrame:
    """Return a page sorted by date and badge. ``limit`` defaults to ``DAILY_PAGE_ROWS``."""
    page_size = DAILY_PAGE_ROWS if limit is None else limit
    return take_page(rows, shift_sort_columns(rows.columns), page_size, offset)


def page_employees(
    rows: DataFrame, limit: int | None = MONTHLY_PAGE_ROWS, offset: int | None = 0
) -> DataFrame:
    """Return a page sorted by badge. A ``limit`` of ``None`` returns all remaining rows."""
    return take_page(rows, EMPLOYEE_ORDER, limit, offset)


def validate_page_bounds(limit: int | None, offset: int | None) -> None:
    if (limit or 0) < 0 or (offset or 0) < 0:
        raise ValueError("limit and offset must not be negative")


def take_page(
    rows: DataFrame, order: Sequence[str], limit: int | None, offset: int | None
) -> DataFrame:
    """Sort, skip ``offset`` rows and return the next ``limit`` rows, or the rest if no limit."""
    validate_page_bounds(limit, offset)
    sorted_rows = rows.orderBy(ascending(*order))
    offset = offset or 0
    if limit is None and offset == 0:
        return sorted_rows
    if limit is not None and offset + limit <= TOP_K_ROWS:
        return sorted_rows.offset(offset).limit(limit)
    return _take_page_distributed(sorted_rows, limit, offset)


def _take_page_distributed(
    sorted_rows: DataFrame, limit: int | None, offset: int
) -> DataFrame:
    """Select a page with any offset and limit from sorted rows, in parallel.

    Row IDs increase in sort order and are consecutive within a partition, so the partition sizes
    are enough to map a position to a row ID.
    """
    indexed_rows = materialize(
        sorted_rows.select(
            "*",
            *named(row_id="monotonically_increasing_id()", part="spark_partition_id()"),
        )
    )
    partition_stats = indexed_rows.groupBy("part").agg(
        *named(first_id="min(row_id)", size="count(*)")
    )
    id_ranges = sorted((row.first_id, row.size) for row in partition_stats.collect())

    def get_row_id(position: int) -> int:
        end_id = 0
        for first_id, size in id_ranges:
            if position < size:
                return first_id + position
            position = position - size
            end_id = first_id + size
        return end_id

    page = indexed_rows.filter(F.col("row_id") >= get_row_id(offset))
    if limit is not None:
        page = page.filter(F.col("row_id") < get_row_id(offset + limit))
    return page.orderBy("row_id").drop("row_id", "part")
