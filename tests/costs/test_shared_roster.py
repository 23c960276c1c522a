import pyarrow.dataset as ds

from punchloom.operators.matching import compute_punch_stats
from punchloom.sources.workspace import materialize
from tests.costs.meters import get_query_plan


def test_shifts_with_and_without_punches_reuse_source_roster_exchange(example):
    punch_stats_df = compute_punch_stats(example.roster, example.punches)
    punch_stats_df.collect()
    assert "ReusedExchange" in get_query_plan(punch_stats_df)


def test_intermediate_results_are_compressed_with_zstandard(spark):
    (path,) = materialize(spark.range(10, numPartitions=1)).inputFiles()
    (fragment,) = ds.dataset(path).get_fragments()
    assert fragment.metadata.row_group(0).column(0).compression == "ZSTD"
