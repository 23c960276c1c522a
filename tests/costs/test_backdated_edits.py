from punchloom.streaming.edits import BackdatedEdits
from tests.costs.meters import BADGES, make_punches_at, staged_rows
from tests.support import at, day, make_table_df, collect_tuples


def test_punches_for_unedited_days_are_logged_without_staging(spark, tmp_path):
    edits = BackdatedEdits(spark, str(tmp_path))
    changes_df = make_table_df(
        spark, "roster_changes", [(1, at("06-02 12:00"), "delete", "7", day("06-02"))]
    )
    punches_df = make_table_df(
        spark, "punches", make_punches_at("06-02 09:00", *BADGES)
    )
    with staged_rows() as staged_counts:
        edits.update(changes_df.unionByName(punches_df, allowMissingColumns=True), 0)
    assert sum(staged_counts) < 10
    assert edits.events.read().count() == 301
    assert collect_tuples(edits.read().select("change_id", "earlier_punches")) == [
        (1, 1)
    ]
