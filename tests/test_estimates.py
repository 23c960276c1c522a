"""Test that estimates stay within their error bounds and sampling is unbiased and deterministic."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pytest

from punchloom.analytics import sketches
from punchloom.audits.sampling import audit_sample
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def punches(spark):
    """Generate punches with more badges than any sketch can hold, heavy hitters and a date gap."""
    return spark.range(150_000, numPartitions=5).selectExpr(
        """CASE WHEN id % 3 = 0 THEN 'gate' WHEN id % 61 = 0 THEN '' WHEN id % 151 = 0 THEN 'busy'
                WHEN id % 97 != 0 THEN string(id % 70001) END AS employee_id""",
        """if(id % 89 = 0, NULL, TIMESTAMP_NTZ '2025-03-01 02:30:00'
            + INTERVAL 1 DAY * (id % 41 + id % 41 div 30 * 9)) AS punched_at""",
        "nullif(id % 4, 0) AS terminal_id",
        """coalesce(punched_at, TIMESTAMP_NTZ '2025-03-05')
            + INTERVAL 1 SECOND * (exp(id % 1009 / 80) - 2) AS received_at""",
    )


def _group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _assert_quantiles(values, estimates, probabilities, tolerance):
    values, size = sorted(values), len(values)
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert bisect_left(values, estimate) <= (probability + tolerance) * size
        assert bisect_right(values, estimate) >= math.floor(
            (probability - tolerance) * size
        )


def test_active_badges(punches):
    badges_by_day = _group_by_key(
        (t.date(), b) for b, t, *_ in collect_tuples(punches) if b is not None and t
    )
    estimates = collect_tuples(
        sketches.active_badges(sketches.daily_badge_sketches(punches))
    )
    assert {row[0]: row[1] for row in estimates} == {
        day: len(badges) for day, badges in badges_by_day.items()
    }
    for window_end, _, *counts in estimates:
        for window_days, count in zip((1, 7, 28), counts, strict=True):
            exact_count = len(
                set().union(
                    *(
                        badges_by_day.get(window_end - timedelta(n), ())
                        for n in range(window_days)
                    )
                )
            )
            assert abs(count - exact_count) <= 0.05 * exact_count


def test_heavy_hitter_badges(punches):
    badges_by_month = _group_by_key(
        (r.date().replace(day=1), b)
        for b, *_, r in collect_tuples(punches)
        if b is not None
    )
    actual = collect_tuples(sketches.heavy_hitter_badges(punches))
    assert_same_rows(
        (row[:2] for row in actual), product(badges_by_month, ["", "gate"])
    )
    for month, badge, estimate, month_row_count in actual:
        assert month_row_count == len(badges_by_month[month])
        assert (
            abs(estimate - badges_by_month[month].count(badge))
            <= 0.005 * month_row_count
        )


def test_upload_delay_quantiles(punches):
    delays = _group_by_key(
        (terminal_id, (received_at - punched_at) // timedelta(seconds=1))
        for _, punched_at, terminal_id, received_at in collect_tuples(punches)
        if punched_at and punched_at <= received_at
    )
    actual = collect_tuples(sketches.upload_delay_quantiles(punches))
    assert {row[0] for row in actual} == delays.keys()
    for terminal_id, row_count, *estimates, max_delay in actual:
        assert (row_count, max_delay) == (
            len(delays[terminal_id]),
            max(delays[terminal_id]),
        )
        _assert_quantiles(delays[terminal_id], estimates, (0.5, 0.95, 0.99), 0.002)


@pytest.mark.parametrize("table", ["sample_days", "odd_days"])
def test_worked_time_quantiles(request, table):
    days_df = request.getfixturevalue(table)
    worked_df = days_df.filter("state = 'worked'").select(
        "department", "shift_date", "worked_minutes"
    )
    groups = _group_by_key(
        ((dept, day.replace(day=1)), minutes)
        for dept, day, minutes in collect_tuples(worked_df)
    )
    actual = collect_tuples(sketches.worked_time_quantiles(days_df))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(rows) for key, rows in groups.items()
    }
    for department, month, _, *estimates in actual:
        _assert_quantiles(
            groups[department, month], estimates, (0.1, 0.5, 0.9, 0.99), 0.005
        )


def test_audit_sample_covers_all_strata_and_is_unbiased_and_deterministic(sample_days):
    sampled_rows = collect_tuples(audit_sample(sample_days))
    days_df = sample_days.select(
        "employee_id", "shift_date", "department", "state", "worked_minutes"
    )
    strata = _group_by_key((row[2:4], row) for row in collect_tuples(days_df))
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter(row[2:4] for row in sampled_rows) == {
        k: min(len(v), 25) for k, v in strata.items()
    }
    assert all(row[5] == len(strata[row[2:4]]) for row in sampled_rows)

    large_strata_rows = [row for row in sampled_rows if row[5] >= 100]
    for sort_key in (lambda row: row[:2], lambda row: row[1::-1]):
        lower_half_rows = {
            row
            for rows in strata.values()
            for row in sorted(rows, key=sort_key)[: len(rows) // 2]
        }
        fraction = sum(row[:5] in lower_half_rows for row in large_strata_rows) / len(
            large_strata_rows
        )
        assert abs(fraction - 0.5) <= 2.5 / math.sqrt(len(large_strata_rows))

    assert_same_rows(
        collect_tuples(audit_sample(sample_days.repartition(3))), sampled_rows
    )
    assert set(collect_tuples(audit_sample(sample_days, seed=8))) != set(sampled_rows)
