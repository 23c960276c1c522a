from pyspark.sql import functions as F

from punchloom.audits.punches import collapse_double_taps
from punchloom.operators import sizing
from tests.costs.meters import get_query_plan
from tests.support import collect_tuples


def test_tap_aggregation_is_balanced_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1_000)
    taps_df = spark.range(20_000, numPartitions=1).selectExpr(
        "string(id div 2) AS employee_id",
        "TIMESTAMP_NTZ '2025-06-02 23:59:30' + INTERVAL 60 SECONDS * (id % 2) AS punched_at",
    )
    bursts_df = collapse_double_taps(taps_df)
    assert "Aggregate" not in get_query_plan(bursts_df).rpartition("Exchange")[2]
    partition_counts = collect_tuples(
        bursts_df.select("taps", F.spark_partition_id()).groupBy(1, 2).count()
    )
    assert {tap_count for tap_count, _, _ in partition_counts} == {2}
    assert sum(count for _, _, count in partition_counts) == 10_000
    assert max(count for _, _, count in partition_counts) < 700
