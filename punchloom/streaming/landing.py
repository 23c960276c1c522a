"""Ingestion of the punch stream into a validated, deduplicated table."""

from pyspark.sql import DataFrame, SparkSession

from punchloom.functions.columns import expr_columns, named
from punchloom.sources.stored import StoredTable
from punchloom.sources.workspace import materialize
from punchloom.streaming.live import LiveTable
from punchloom.warehouse.punches import PUNCH_KEY, with_punch_date

LATE_AFTER_HOURS = 24

_REJECTION_REASON = """
    CASE WHEN nvl(employee_id, '') = '' THEN 'no_badge'
         WHEN punched_at IS NULL THEN 'no_time'
         WHEN punched_at > received_at THEN 'future_time' END"""


class CleanPunches(LiveTable):
    """Deduplicated punches partitioned by date, with late arrivals flagged and invalid rows quarantined.

    Each batch appends only new punches. A partition is rewritten only when a duplicate has an
    earlier ``received_at`` than the stored punch, which never happens if the feed is in arrival
    order. Punches whose date partition does not exist yet skip the lookup, as they must be new.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.punches = StoredTable(spark, f"{store}/punches", "punch_date")
        self.quarantine = StoredTable(spark, f"{store}/quarantine")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        classified = batch.withColumns(expr_columns(reason=_REJECTION_REASON))
        self.quarantine.append(classified.filter("reason IS NOT NULL"), batch_id)
        valid_punches = with_punch_date(
            classified.filter("reason IS NULL").drop("reason")
        )
        incoming = _deduplicate_punches(valid_punches)
        dates_to_rewrite = set()
        if self.punches.exists():
            in_existing_partition = self.punches.belongs_to(self.punches.partitions())
            upserts = materialize(
                self._news(materialize(incoming.filter(in_existing_partition)))
            )
            dates_to_rewrite = self.punches.partitions_of(
                upserts.filter("landed_at IS NOT NULL")
            )
            incoming = incoming.filter(~in_existing_partition).unionByName(
                upserts.drop("landed_at")
            )
        if dates_to_rewrite:
            incoming = _deduplicate_punches(
                self.punches.read(dates_to_rewrite).unionByName(incoming)
            )
        self.punches.append(incoming, batch_id, replacing=dates_to_rewrite)
        self.punches.compact()

    def read(self) -> DataFrame:
        """Return the punches, including ``punch_date`` so that reports can prune partitions."""
        return self.punches.read()

    def _news(self, incoming: DataFrame) -> DataFrame:
        """Return punches that are new or were received before the stored receipt time, ``landed_at``."""
        existing = self.punches.lookup(incoming, PUNCH_KEY)
        existing = existing.withColumns(expr_columns(landed_at="received_at"))
        combined = incoming.unionByName(existing, allowMissingColumns=True)
        deduplicated = _deduplicate_punches(combined, landed_at="min(landed_at)")
        return deduplicated.filter("landed_at IS NULL OR received_at < landed_at")


def _deduplicate_punches(punches: DataFrame, **extra_aggregates: str) -> DataFrame:
    is_late = f"min(received_at) > punched_at + INTERVAL {LATE_AFTER_HOURS} HOURS"
    grouped = punches.groupBy(*PUNCH_KEY, "punch_date")
    return grouped.agg(
        *named(received_at="min(received_at)", late=is_late, **extra_aggregates)
    )
