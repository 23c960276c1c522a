from punchloom.operators.matching import compute_punch_stats
from punchloom.sources.stored import KeyedTable
from punchloom.streaming.shifts import LiveAlerts
from tests.costs.meters import BADGES, STAFF_TABLES, make_punches_at, staged_rows
from tests.support import (
    assert_same_rows,
    day,
    make_table_df,
    make_local_df,
    make_tables,
    count_shuffled_rows,
    collect_tuples,
)
from tests.worked_example import TODAY


def test_batch_stages_each_affected_shift_once(spark, tmp_path):
    alerts = LiveAlerts(spark, str(tmp_path), make_tables(spark, **STAFF_TABLES), TODAY)
    alerts.prepare()
    with staged_rows() as staged_counts:
        alerts.update(
            make_table_df(spark, "punches", make_punches_at("06-02 09:00", *BADGES)), 0
        )
    assert staged_counts == [300]
    assert collect_tuples(alerts.read().groupBy("alert").count()) == [
        ("missing_out", 300)
    ]


def test_window_bounds_are_not_shuffled(example):
    assert (
        count_shuffled_rows(
            compute_punch_stats(example.roster, example.punches), "window_start"
        )
        == 0
    )


def test_lookup_returns_latest_revision_in_dense_and_sparse_partitions(spark, tmp_path):
    def make_df(*rows: tuple):
        return make_local_df(
            spark, rows, "name string, month date, value int, removed boolean"
        )

    table = KeyedTable(spark, str(tmp_path), ["name"], "month", gather=False)
    may = day("05-01")
    table.revise(
        make_df((None, None, 1, False), *((badge, may, 1, False) for badge in BADGES))
    )
    table.revise(make_df(("1", may, 2, False), ("2", may, None, True)))
    lookup_df = make_df(
        (None, None), ("0", may), ("1", may), ("2", may), ("new", may)
    ).drop("removed")
    matched_df = table.with_stored(lookup_df).select("name", "stored.value")
    assert_same_rows(collect_tuples(matched_df), [(None, 1), ("0", 1), ("1", 2)])
