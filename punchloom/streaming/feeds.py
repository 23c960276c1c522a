"""Streaming Parquet sources and helpers to replay historical data through them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from punchloom.functions.time import time_slot
from punchloom.sources.folders import Folder
from punchloom.sources.formats import PARQUET
from punchloom.sources.schemas import SCHEMAS
from punchloom.streaming.live import LiveTable

# Maps each streamable table to a numeric expression that increases with arrival order.
_ARRIVAL_ORDER = {"punches": time_slot("received_at", 1), "roster_changes": "change_id"}


def read_feed(
    spark: SparkSession, paths: Mapping[str, str], **options: str
) -> DataFrame:
    """Stream Parquet files from each table's directory, using its declared schema.

    ``paths`` maps table names to directories; multiple streams are unioned by column name. ``options``
    are passed to Spark's file source, for example ``maxBytesPerTrigger`` to limit the batch size.
    """
    streams = (
        spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(path)
        for table, path in paths.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


def split_into_batches(df: DataFrame, table: str, num_batches: int) -> list[DataFrame]:
    """Split a feed's historical rows into ``num_batches`` consecutive ranges by arrival order."""
    order_expr = _ARRIVAL_ORDER[table]
    first, last = df.selectExpr(
        f"nvl(min({order_expr}), 0)", f"nvl(max({order_expr}), 0)"
    ).first()
    boundaries = [
        first + (last - first + 1) * index // num_batches
        for index in range(1, num_batches)
    ]
    batch_index_expr = " + ".join(
        ["0", *(f"if({order_expr} >= {boundary}, 1, 0)" for boundary in boundaries)]
    )
    return [
        df.filter(f"{batch_index_expr} = {batch_index}")
        for batch_index in range(num_batches)
    ]


def replay(
    live_table: LiveTable, history: Mapping[str, DataFrame], batches: int
) -> DataFrame:
    """Build a new live table by replaying history in arrival order, and return its rows.

    Each batch is written to ``<store>/feed/<table>``, then the query is started and run until it has
    processed all available data. New files in those directories continue where the replay left off.
    """
    if Folder(live_table.spark, live_table.store).names():
        raise FileExistsError(
            f"A replay needs an empty store, and {live_table.store} is not empty"
        )
    paths = {table: f"{live_table.store}/feed/{table}" for table in history}
    batches_by_table = {
        table: split_into_batches(df, table, batches) for table, df in history.items()
    }
    for batch_index in range(batches):
        for table, path in paths.items():
            batches_by_table[table][batch_index].write.parquet(
                path, mode="append", **PARQUET.write_options
            )
        live_table.catch_up(read_feed(live_table.spark, paths))
    return live_table.read()
