from punchloom.streaming.activity import PunchSessions
from tests.costs.meters import BADGES, make_punches_at, staged_rows
from tests.support import make_table_df, collect_tuples


def test_new_sessions_are_staged_at_most_once(spark, tmp_path):
    sessions = PunchSessions(spark, str(tmp_path))
    second_batch = [
        *make_punches_at("06-20 09:00", *BADGES),
        *make_punches_at("06-02 17:00", "7"),
    ]
    with staged_rows() as staged_counts:
        sessions.update(
            make_table_df(spark, "punches", make_punches_at("06-02 09:00", *BADGES)), 0
        )
        assert staged_counts == []
        sessions.update(make_table_df(spark, "punches", second_batch), 1)
    assert sum(staged_counts) < 310
    assert dict(collect_tuples(sessions.read().groupBy("punch_rows").count())) == {
        1: 599,
        2: 1,
    }
