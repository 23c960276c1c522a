import random
from datetime import timedelta

import pytest

from punchloom.audits.buddy_punching import (
    BuddyRule,
    buddy_punch_groups,
    buddy_punch_pairs,
)
from punchloom.sources.tables import Tables
from tests.support import assert_matches_definition, at, collect_tuples, write_tables


def _make_group_punches(
    badges: str, start_time: str, days: range, terminal_id: int, apart: float = 2
) -> list[tuple]:
    return [
        (
            badge,
            at(f"04-01 {start_time}") + timedelta(days=day, seconds=index * apart),
            terminal_id,
        )
        for day in days
        for index, badge in enumerate(badges.split())
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rng = random.Random(3)
    crowd_badges = " ".join(f"x{index}" for index in range(30))
    punches = [
        # Chained pairs: consecutive punches are exactly five seconds apart and span midnight.
        *_make_group_punches("a b c", "23:59:57", range(15), 1, apart=5),
        *_make_group_punches("far off", "08:00", range(20), 2, apart=5.000001),
        *_make_group_punches("too few", "08:00", range(14), 3),
        # This pair only reaches the 15-date threshold when its punches in a crowd are counted.
        *_make_group_punches("just enough", "08:00", range(13), 4),
        *_make_group_punches(
            f"just enough a b {crowd_badges}", "00:00", range(40, 42), 5, apart=0
        ),
        # These badges only co-occur in a crowd.
        *_make_group_punches("r1 r2 r3 r4 r5", "12:00", range(16), 6, apart=0.5),
        *(
            (
                f"q{rng.randrange(6)}",
                at("04-01 07:00") + timedelta(day, rng.randrange(40)),
                7,
            )
            for day in range(30)
            for _ in range(12)
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("buddies"), {"punches": punches + punches[:9]}
    )


@pytest.mark.together
@pytest.mark.parametrize("crowd_size", [0, 3, 1000])
def test_pairs_are_independent_of_crowd_size_threshold(spark, data_dir, crowd_size):
    punches_df = Tables.from_parquet(spark, data_dir).punches
    pairs_df = buddy_punch_pairs(punches_df, BuddyRule(crowd_size=crowd_size))
    assert_matches_definition(pairs_df, "buddy_punch_pairs", data_dir)


def test_groups_are_connected_components_of_pairs(spark, data_dir):
    groups_df = buddy_punch_groups(
        buddy_punch_pairs(Tables.from_parquet(spark, data_dir).punches)
    )
    assert_matches_definition(groups_df, "buddy_punch_groups", data_dir)
    assert sorted(
        row for row in collect_tuples(groups_df) if row[0][0] not in "qr"
    ) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("enough", "enough", 2, 1),
        ("just", "enough", 2, 1),
    ]
