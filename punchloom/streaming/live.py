"""Base class for live tables that handles starting, stopping and resuming their streaming queries."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from punchloom.sources.workspace import short_lived_stages


class LiveTable(ABC):
    """A table maintained by a streaming query and stored under ``store`` alongside its checkpoint.

    Spark delivers each micro-batch at least once, always with the same ID. ``update`` must therefore
    be idempotent: it passes the ID to the stored tables, which skip batches already committed.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store

    def prepare(self) -> None:
        """Write the initial state before any rows are processed. Called on every start."""

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query on ``feed``, resuming from the last checkpoint.

        With ``trigger_interval`` (such as ``"1 minute"``) the query keeps running. Without it, the
        query stops after processing all available data.
        """
        self.prepare()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = feed.writeStream.foreachBatch(self._take_batch).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.store}/checkpoint").start()

    def catch_up(self, feed: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(feed).awaitTermination()

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A stream can run for months, so clean up intermediate results per batch, not at shutdown.
        with short_lived_stages():
            self.update(batch, batch_id)
