"""Test the generic operators against brute-force reference implementations."""

import random
from collections import deque
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punchloom.operators.graphs import connected_components, shortest_paths
from punchloom.operators.intervals import DateBuckets, join_intervals, merge_intervals
from punchloom.operators.ordering import with_running_total
from tests.support import assert_same_rows, at, make_local_df, collect_tuples

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)

keys = st.sampled_from(["a", "b", None])
# Timestamps straddle the Unix epoch, where day numbers change sign.
times = st.none() | st.integers(-40, 40).map(
    lambda n: datetime(1970, 1, 1) + timedelta(n / 4)
)


@few_examples
@given(
    st.lists(st.tuples(keys, times), min_size=15),
    st.lists(st.tuples(keys, times, times), min_size=15),
)
def test_interval_join_matches_each_pair_once_when_buckets_wrap(
    spark, points, intervals
):
    joined_df = join_intervals(
        make_local_df(spark, points, "key string, at timestamp_ntz"),
        make_local_df(
            spark, intervals, "key string, low timestamp_ntz, high timestamp_ntz"
        ),
        key="key",
        at="at",
        start="low",
        end="high",
        blocks=DateBuckets(days=2, cycle=3),
        how="left",
    )
    expected = []
    for key, ts in points:
        matches = [
            (low, high)
            for interval_key, low, high in intervals
            if None not in (key, ts, low, high)
            and key == interval_key
            and low <= ts <= high
        ]
        expected += [(key, ts, *bounds) for bounds in matches or [(None, None)]]
    assert_same_rows(collect_tuples(joined_df), expected)


@few_examples
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 8)), min_size=5))
def test_merge_intervals_returns_contiguous_ranges(spark, spans):
    rows = [("a", start, start + length) for start, length in spans]
    covered = {point for _, low, high in rows for point in range(low, high + 1)}
    starts = sorted(point for point in covered if point - 1 not in covered)
    ends = sorted(point for point in covered if point + 1 not in covered)
    intervals_df = make_local_df(spark, rows, "key string, low int, high int")
    merged_df = merge_intervals(intervals_df, ["key"], "low", "high", gap="1")
    assert_same_rows(
        collect_tuples(merged_df), [("a", *bounds) for bounds in zip(starts, ends)]
    )


def test_running_total_crosses_hour_boundaries_and_excludes_ties(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice("ab"),
            at("03-09 00:00") + timedelta(minutes=20 * rng.randrange(15)),
            amount,
        )
        for amount in range(60)
    ]
    totals_df = with_running_total(
        make_local_df(spark, rows, "key string, at timestamp_ntz, amount int"),
        "key",
        "at",
        "amount",
    )
    expected = [
        (
            *row,
            sum(amount for key, ts, amount in rows if key == row[0] and ts < row[1]),
            sum(amount for key, _, amount in rows if key == row[0]),
        )
        for row in rows
    ]
    assert_same_rows(collect_tuples(totals_df.drop("next_at")), expected)
    for key in "ab":
        timestamps = sorted(ts for row_key, ts, _ in rows if row_key == key)
        intervals_df = totals_df.filter(f"key = '{key}'").select("at", "next_at")
        assert_same_rows(
            collect_tuples(intervals_df), zip(timestamps, [*timestamps[1:], None])
        )


def _shortest_distances(edges: list[tuple[int, int]], source: int) -> dict[int, int]:
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for target in {b for a, b in edges if a == node} - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    """Return edges for a long shuffled chain, a star, a cycle, a self-loop and a random graph."""
    rng = random.Random(2)
    chain = rng.sample(range(70), 70)
    return [
        *zip(chain, chain[1:]),
        *((leaf, 199) for leaf in range(100, 140)),
        *((200 + n, 200 + (n + 1) % 5) for n in range(5)),
        (250, 250),
        *((rng.randrange(300, 340), rng.randrange(300, 340)) for _ in range(45)),
    ]


def test_connected_components_use_minimum_node_as_root(spark, edges):
    undirected_edges = edges + [(b, a) for a, b in edges]
    roots = {
        node: min(_shortest_distances(undirected_edges, node))
        for node, _ in undirected_edges
    }
    components_df = connected_components(
        make_local_df(spark, [*edges, (1, None)], "a int, b int")
    )
    assert_same_rows(
        collect_tuples(components_df),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_shortest_paths_handle_long_chains_and_cycles(spark, edges):
    expected = [
        (source, target, distance)
        for source in {a for a, _ in edges}
        for target, distance in _shortest_distances(edges, source).items()
        if distance > 0
    ]
    paths_df = shortest_paths(make_local_df(spark, [*edges, (1, None)], "a int, b int"))
    assert_same_rows(collect_tuples(paths_df), expected)
