from punchloom.streaming.landing import CleanPunches
from tests.costs.meters import BADGES, make_punches_at, staged_rows
from tests.support import day, make_table_df, collect_tuples


def test_duplicate_lookup_is_limited_to_existing_date_partitions(spark, tmp_path):
    clean_punches = CleanPunches(spark, str(tmp_path))
    clean_punches.update(
        make_table_df(spark, "punches", make_punches_at("06-02 09:00", "7")), 0
    )
    batch = [
        *make_punches_at("06-02 09:00", "7", "8"),
        *make_punches_at("06-03 09:00", *BADGES) * 2,
    ]
    with staged_rows() as staged_counts:
        clean_punches.update(make_table_df(spark, "punches", batch), 1)
    assert staged_counts == [2, 1]
    counts_by_date = dict(
        collect_tuples(clean_punches.read().groupBy("punch_date").count())
    )
    assert counts_by_date == {day("06-02"): 2, day("06-03"): 300}
