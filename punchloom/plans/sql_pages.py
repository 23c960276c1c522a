"""Pagination inside a SQL function, where ``LIMIT`` cannot take a parameter."""

from collections.abc import Sequence
from dataclasses import dataclass

from punchloom.operators.paging import TOP_K_ROWS

# The offset of a key's first row in the result, and the total row count.
PAGINATION_COLUMNS = ("start", "all_rows")


def optional_filter_sql(argument: str, condition: str) -> str:
    return f"({argument} IS NULL OR {condition})"


def sort_keys_sql(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} NULLS LAST" for name in columns)


@dataclass(frozen=True)
class Page:
    """SQL expressions for ``limit`` and ``offset``. A null limit is unbounded; a null offset is 0."""

    limit: str
    offset: str

    def touches(self, first_row: str, last_row: str) -> str:
        """Build a predicate that tests whether an inclusive, 1-based row range overlaps the page."""
        offset_expr = f"bigint(coalesce({self.offset}, 0))"
        within_limit = optional_filter_sql(
            self.limit, f"{first_row} <= {offset_expr} + {self.limit}"
        )
        return f"{last_row} > {offset_expr} AND {within_limit}"

    def narrowed(
        self, query: str, *, outline: str, keys: Sequence[str], stretch: str
    ) -> str:
        """Build SQL that filters ``query`` to the page's ``keys`` and adds ``PAGINATION_COLUMNS``.

        ``keys`` are the report's leading sort keys, and ``outline`` has one row per report row.
        ``stretch`` is an expression that splits the sort order into small range buckets. Bucket
        row counts give each bucket's offset, so key offsets are computed per bucket, in parallel,
        and buckets outside the page are dropped without being sorted. Only the bucket counts go
        through a single task, regardless of page size.

        A page has at most ``limit`` keys. A small limit uses a broadcast join, and any other uses
        a shuffle join; Spark prunes the unused branch.
        """
        columns = ", ".join(keys)
        join_condition = " AND ".join(f"given.{key} <=> page.{key}" for key in keys)
        select_body = f"given.*, start, all_rows FROM ({query}) AS given JOIN page ON {join_condition}"
        can_broadcast = f"({self.limit} <= {TOP_K_ROWS})"
        return f"""
            WITH counted AS (
                SELECT {columns}, {stretch} AS stretch, count(*) AS size
                FROM ({outline}) GROUP BY {columns}
            ), stretches AS (
                SELECT stretch, length, sum(length) OVER () AS all_rows,
                    sum(length) OVER (ORDER BY stretch ROWS UNBOUNDED PRECEDING) - length AS before
                FROM (SELECT stretch, sum(size) AS length FROM counted GROUP BY stretch)
            ), placed AS (
                SELECT {columns}, size, all_rows, before - size + sum(size) OVER (
                    PARTITION BY stretch ORDER BY {sort_keys_sql(keys)} ROWS UNBOUNDED PRECEDING
                ) AS start
                FROM counted JOIN stretches USING (stretch)
                WHERE {self.touches("before + 1", "before + length")}
            ), page AS (
                SELECT * FROM placed WHERE {self.touches("start + 1", "start + size")}
            )
            SELECT /*+ BROADCAST(page) */ {select_body} WHERE {can_broadcast}
            UNION ALL
            SELECT {select_body} WHERE {can_broadcast} IS NOT TRUE"""
