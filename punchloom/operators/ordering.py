"""Running totals over groups that may be too large for one task."""

from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.functions.time import time_slot
from punchloom.sources.workspace import materialize

_BUCKET_SECONDS = 24 * 3600


def with_running_total(
    df: DataFrame, group_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over group rows with an earlier ``time_col``.

    Also adds ``group_total`` and ``next_at``, the timestamp of the group's next row. A plain window
    would sort a whole group in one task. Instead, each daily bucket is summed separately and, only
    for groups spanning several days, offset by the total of the preceding buckets. ``group_col``
    may be a struct, whose null fields compare as equal.
    """
    df = materialize(
        df.withColumns(expr_columns(block=time_slot(time_col, _BUCKET_SECONDS)))
    )
    group_window = f"PARTITION BY {group_col} ORDER BY block"
    offsets = (
        df.groupBy("block", group_col)
        .agg(*named(subtotal=f"sum({value_col})", opens_at=f"min({time_col})"))
        .select(
            "block",
            group_col,
            *named(
                total_before=f"sum(subtotal) OVER ({group_window} ROWS UNBOUNDED PRECEDING) - subtotal",
                group_total=f"""sum(subtotal) OVER (
                    {group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)""",
                next_at=f"lead(opens_at) OVER ({group_window})",
                earlier_block=f"lag(block) OVER ({group_window})",
            ),
        )
        .filter("earlier_block IS NOT NULL OR next_at IS NOT NULL")
        .drop("earlier_block")
    )
    bucket_window = f"PARTITION BY block, {group_col} ORDER BY {time_col}"
    preceding_window = f"{bucket_window} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
    unbounded_window = (
        f"{bucket_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    output_cols = expr_columns(
        total_before=f"coalesce(total_before, 0) + coalesce(sum({value_col}) OVER ({preceding_window}), 0)",
        group_total=f"coalesce(group_total, sum({value_col}) OVER ({unbounded_window}))",
        next_at=f"coalesce(lead({time_col}) OVER ({bucket_window}), next_at)",
    )
    return (
        df.join(offsets, ["block", group_col], "left")
        .withColumns(output_cols)
        .drop("block")
    )
