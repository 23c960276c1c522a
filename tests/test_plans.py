"""Test the physical plan properties that determine whether a job scales to large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

import punchloom
from punchloom.analytics import absence, overtime, working_time
from punchloom.audits.buddy_punching import buddy_punch_pairs
from punchloom.operators.matching import (
    prune_punches_by_keys,
    prune_punches_by_range,
    compute_punch_stats,
)
from punchloom.operators.skew import join_summary
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize
from punchloom.warehouse.punches import StoredPunches, with_punch_date
from tests.support import at, day, collect_tuples
from tests.worked_example import TODAY

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark's defaults, with the AQE partition split thresholds scaled down to the test data.
SMALL_CLUSTER = NO_BROADCAST | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.shuffle.partitions": "200",
}


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


def _get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _get_pushed_filters(table: str, plan: str) -> str:
    scans = [line for line in plan.splitlines() if f"{table}.parquet" in line]
    return " ".join(
        re.search(r"PushedFilters: (.*), ReadSchema", scan)[1] for scan in scans
    )


@pytest.mark.parametrize(
    "report",
    ["daily_report", "monthly_grid", "monthly_grid_paged", "attendance_calendar"],
)
def test_reports_need_no_broadcast_cartesian_product_or_python_udf(
    configure, example, report
):
    configure(NO_BROADCAST)
    plan = _get_query_plan(getattr(punchloom, report)(example, as_of=TODAY))
    assert not re.search("Broadcast|CartesianProduct|Python", plan)


def test_date_range_prunes_punch_partitions(spark, tmp_path, example):
    path = tmp_path / "punches.parquet"
    with_punch_date(example.punches).write.partitionBy("punch_date").parquet(str(path))
    # Add a deliberately corrupt file to a partition that the report should prune.
    (path / "punch_date=2025-06-01" / "unreadable.parquet").write_text("not Parquet")
    tables = example.replace(punches=Tables.from_parquet(spark, str(tmp_path)).punches)
    grid_df = punchloom.monthly_grid(tables, day("06-07"), day("06-07"))
    assert collect_tuples(grid_df.select("07")) == [("07:55",)]
    punchloom.register_reports(spark, tables, TODAY)
    sql_df = spark.sql(
        "SELECT `07` FROM monthly_grid(DATE '2025-06-07', DATE '2025-06-07')"
    )
    assert collect_tuples(sql_df) == [("07:55",)]


def test_date_range_prunes_stored_punch_partitions(spark, tmp_path, example):
    stored_punches = StoredPunches(spark, str(tmp_path))
    stored_punches.start_from(example.punches)
    # Add a deliberately corrupt file to a partition that the report should prune.
    (partition_dir,) = tmp_path.glob("*/punch_date=2025-06-01")
    (partition_dir / "unreadable.parquet").write_text("not Parquet")
    tables = example.replace(punches=stored_punches.read())
    grid_df = punchloom.monthly_grid(tables, day("06-07"), day("06-07"))
    assert collect_tuples(grid_df.select("07")) == [("07:55",)]


def test_key_pruning_reduces_shuffled_punches_without_changing_stats(example):
    shifts_df = example.roster.filter(
        "employee_id = '10' AND day(shift_date) IN (1, 21)"
    )
    pruned_df = prune_punches_by_keys(example.punches, shifts_df)
    assert (
        pruned_df.count()
        < prune_punches_by_range(example.punches, shifts_df).count() / 3
    )
    assert sorted(collect_tuples(compute_punch_stats(shifts_df, pruned_df))) == sorted(
        collect_tuples(compute_punch_stats(shifts_df, example.punches))
    )


def test_skewed_badge_day_reuses_exchange_without_join_explosion(spark):
    shift_start = "TIMESTAMP_NTZ '2025-06-02 09:00:00'"
    roster_df = spark.range(200_000).selectExpr(
        "string(id div 1000000) AS employee_id",
        "DATE '2025-06-02' AS shift_date",
        "string(id) AS shift",
        f"{shift_start} AS expected_in",
        f"{shift_start} + INTERVAL 8 HOURS AS expected_out",
    )
    punches_df = materialize(
        spark.sql(f"SELECT '0' AS employee_id, {shift_start} AS punched_at")
    )
    totals_df = compute_punch_stats(materialize(roster_df), punches_df).selectExpr(
        "count(*)", "sum(punch_count)"
    )
    assert collect_tuples(totals_df) == [(200_000, 200_000)]
    assert "ReusedExchange" in _get_query_plan(totals_df)


def test_buddy_punch_pairs_avoid_self_join_explosion_on_hot_badge(spark):
    timestamp_expr = "TIMESTAMP_NTZ '2025-06-02 09:00:00' + INTERVAL 1 DAY * (id % 15)"
    punches_df = spark.range(450_000).selectExpr(
        "if(id < 15, 'friend', 'card') AS employee_id",
        f"{timestamp_expr} + INTERVAL 1 MICROSECOND * id AS punched_at",
        "1L AS terminal_id",
    )
    pairs_df = buddy_punch_pairs(punches_df).select("badge_a", "badge_b", "meetings")
    assert collect_tuples(pairs_df) == [("card", "friend", 450_000 - 15)]


def test_daily_report_pushes_down_employee_filter_and_prunes_columns(example):
    plan = _get_query_plan(
        punchloom.daily_report(example, "2", as_of=TODAY, keep_unpunched_days=True)
    )
    assert "EqualTo(employee_id,2)" in _get_pushed_filters("punches", plan)
    assert "terminal_id" not in plan


def test_paged_grid_pushes_down_badge_and_date_ranges(example):
    plan = _get_query_plan(punchloom.monthly_grid_paged(example, limit=1, as_of=TODAY))
    assert "LessThanOrEqual(employee_id,10)" in _get_pushed_filters("punches", plan)
    assert "GreaterThanOrEqual(shift_date,2025-06-01)" in _get_pushed_filters(
        "roster", plan
    )


@pytest.mark.parametrize(
    "analysis",
    [
        absence.absence_spells,
        overtime.time_bank_balance,
        working_time.payroll_timesheet,
        working_time.weekly_hours,
        working_time.unusual_work_days,
    ],
)
def test_per_badge_analyses_add_no_shuffle_to_attendance_days(
    configure, example, analysis
):
    configure(NO_BROADCAST)
    days_df = punchloom.attendance_days(example, TODAY)
    assert _get_query_plan(analysis(days_df)).count("Exchange") <= _get_query_plan(
        days_df
    ).count("Exchange")


def test_rankings_apply_window_group_limit_before_shuffle(sample_days):
    plan = _get_query_plan(overtime.top_overtime_by_department(sample_days))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_hot_key_in_both_tables_uses_skew_join_without_explosion(spark, configure):
    configure(SMALL_CLUSTER)
    badge_expr = "if(id % 3 = 0, 'gate', string(id)) AS employee_id"
    shift_start = "TIMESTAMP_NTZ '2025-06-02 09:00:00'"
    df = spark.range(300_000, numPartitions=8)
    roster_df = df.selectExpr(
        badge_expr,
        "DATE '2025-06-02' AS shift_date",
        "'DAY' AS shift",
        f"{shift_start} AS expected_in",
        f"{shift_start} + INTERVAL 8 HOURS AS expected_out",
    )
    punches_df = df.selectExpr(
        badge_expr, f"{shift_start} + INTERVAL 1 MILLISECOND * id AS punched_at"
    )
    stats_df = compute_punch_stats(roster_df, punches_df)
    totals_df = stats_df.selectExpr("count(*)", "max(punch_count)", "max(last_punch)")
    assert collect_tuples(totals_df) == [
        (200_001, 100_000 * 100_000, at("06-02 09:04:59.999"))
    ]
    assert "SortMergeJoin(skew=true)" in _get_query_plan(totals_df)


def test_join_summary_uses_skew_join_for_hot_key(spark, configure):
    configure(SMALL_CLUSTER)
    df = spark.range(150_000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id), 1) AS key"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
    totals_df = joined_df.selectExpr("count(*)", "max(count)", "max(id)")
    assert collect_tuples(totals_df) == [(149_999, 50_000, 149_999)]
    assert "SortMergeJoin(skew=true)" in _get_query_plan(totals_df)
