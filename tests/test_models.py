"""Test that each model outperforms a simple baseline on held-out days."""

from datetime import date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest

from punchloom.functions.columns import expr_columns
from punchloom.models import absence_risk, anomalies, habits, jobs, shift_codes
from punchloom.sources.tables import Tables
from tests.support import assert_same_rows, at, day, collect_tuples, write_tables
from tests.worked_example import TODAY

JUNE = day("06-01")


def _to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(autouse=True)
def reuse_the_day_table(monkeypatch, sample_days):
    monkeypatch.setattr(jobs, "attendance_days", lambda *_: sample_days)


def _roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_absence_risk_beats_historical_rate_baseline(spark, sample_dir, sample_days):
    scheduled = _to_pandas(sample_days.where("working AND NOT on_leave")).eval(
        "absent = state == 'absent'"
    )
    train = scheduled[scheduled.shift_date < JUNE]
    scored = _to_pandas(jobs.absence_risk_model(spark, sample_dir))
    assert (
        len(scored) == len(scheduled) - len(train) and scored.risk.between(0, 1).all()
    )

    base_rate = train.absent.mean()
    employee_rate = scored.employee_id.map(
        train.groupby("employee_id").absent.mean()
    ).fillna(base_rate)
    absent = scored.absent
    assert _roc_auc(absent, scored.risk) > _roc_auc(absent, employee_rate)
    assert ((scored.risk - absent) ** 2).mean() < ((base_rate - absent) ** 2).mean()


def test_absence_features_do_not_leak_current_or_future_days(sample_days):
    modified_df = sample_days.selectExpr(
        "* EXCEPT (state)", "if(shift_date >= '2025-06-10', 'absent', state) AS state"
    )
    before, after = (
        collect_tuples(
            absence_risk.build_risk_examples(df)
            .where("shift_date = '2025-06-10'")
            .drop("absent")
        )
        for df in (sample_days, modified_df)
    )
    assert before
    assert_same_rows(after, before)


def test_punch_out_estimates_beat_planned_end_baseline(spark, sample_dir):
    days = _to_pandas(jobs.missing_punch_out_estimates(spark, sample_dir))
    assert (
        days.estimated_out >= days.first_punch
    ).all() and days.actual_out.isna().any()
    assert days.shift_date.min() >= JUNE
    error = (days.estimated_out - days.actual_out).abs().median()
    assert error <= 0.75 * (days.planned_out - days.actual_out).abs().median()


def test_shift_code_predictions_beat_arrival_hour_baseline(spark, sample_dir):
    shifts = _to_pandas(
        shift_codes.select_worked_shifts(Tables.from_parquet(spark, sample_dir), TODAY)
    )
    train = shifts[shifts.shift_date < JUNE]
    code_by_hour = train.groupby(train.first_punch.dt.hour).rostered_code.agg(
        lambda c: c.mode().min()
    )
    scored = _to_pandas(jobs.shift_code_from_punches(spark, sample_dir))
    assert len(scored) == len(shifts) - len(train)
    assert scored.predicted_code.isin(train.rostered_code).all()
    baseline_errors = (
        scored.first_punch.dt.hour.map(code_by_hour) != scored.rostered_code
    ).sum()
    assert (
        scored.predicted_code != scored.rostered_code
    ).sum() <= 0.8 * baseline_errors


def test_habit_clusters_have_low_within_cluster_variance(spark, sample_dir):
    clustered = _to_pandas(jobs.work_habit_clusters(spark, sample_dir))
    points = clustered[list(habits.HABIT_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = clustered.cluster.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[np.arange(len(labels)), labels].sum() <= 0.5 * (points**2).sum()


def test_forecast_beats_weekday_mean_baseline(spark, sample_dir, sample_days):
    def with_weekday(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(weekday=[date.weekday() for date in pdf.shift_date])

    daily = sample_days.groupBy("department", "shift_date").sum("worked_minutes")
    daily = with_weekday(_to_pandas(daily.toDF("department", "shift_date", "usual")))
    baseline = (
        daily[daily.shift_date < JUNE].groupby(["department", "weekday"]).usual.mean()
    )
    forecast = with_weekday(_to_pandas(jobs.worked_hours_forecast(spark, sample_dir)))
    forecast = forecast.join(baseline, on=["department", "weekday"]).fillna(
        {"usual": 0}
    )
    assert forecast.actual_minutes.sum() == daily[daily.shift_date >= JUNE].usual.sum()
    assert (forecast.forecast_minutes >= 0).all()
    error = (forecast.forecast_minutes - forecast.actual_minutes).abs().sum()
    assert error <= 0.9 * (forecast.usual - forecast.actual_minutes).abs().sum()


def test_shared_gate_badge_has_highest_anomaly_score(spark, sample_dir):
    scores = _to_pandas(jobs.attendance_anomaly_scores(spark, sample_dir))
    assert scores.employee_id.is_unique and (scores.score >= 0).all()
    assert scores.employee_id[scores.score.idxmax()] == "777"


def test_injected_anomalies_are_flagged_with_main_signal(spark):
    # Badge n is an outlier in the n-th signal; the other badges vary slightly in all signals.
    signals_df = spark.range(200).selectExpr(
        "string(id) AS employee_id",
        "100 AS days_seen",
        *(
            f"{unit}D * if(id = {badge}, 30, id * {badge + 2} % 11 / 10) AS {signal}"
            for badge, (signal, unit) in enumerate(anomalies.SIGNALS.items())
        ),
    )
    flagged_df = anomalies.score_anomalies(signals_df).where("score > 3")
    expected = [(str(badge), signal) for badge, signal in enumerate(anomalies.SIGNALS)]
    assert_same_rows(
        collect_tuples(flagged_df.select("employee_id", "main_signal")), expected
    )


def test_roster_gap_suggestions_follow_rotation(spark, tmp_path):
    templates = {
        "E": [("EARLY", 6, 14)],
        "N": [("NIGHT", 22, 30)],
        "S": [("A", 7, 11), ("B", 17, 21)],
    }
    rotations = {"weekly": "SSSSS..", "four on": "EEEE....NNNN....", "third day": "N.."}
    rotations["offshore"] = "E" * 28 + "." * 28

    def make_shifts(badge: str, offset: int) -> list[tuple]:
        shift_date = day("01-01") + timedelta(days=offset)
        midnight = datetime.combine(shift_date, time())
        template_key = rotations[badge][offset % len(rotations[badge])]
        shifts = [
            (
                badge,
                shift_date,
                code,
                midnight + timedelta(hours=start),
                midnight + timedelta(hours=end),
            )
            for code, start, end in templates.get(template_key, ())
        ]
        return shifts or [(badge, shift_date, "WEEKLY OFF", None, None)]

    gap_days = {9, 33, 34, 35, 36, 37, 80}
    held_out = [
        row for badge in rotations for n in gap_days for row in make_shifts(badge, n)
    ]
    roster = [
        row
        for b in rotations
        for n in set(range(120)) - gap_days
        for row in make_shifts(b, n)
    ]
    noise = [
        ("weekly", day("01-20"), "HOLIDAY"),
        ("weekly", None, "A"),
        (None, day("01-20"), "A"),
    ]
    extrapolated = [
        row for offset in range(123, 393, 3) for row in make_shifts("third day", offset)
    ]
    punches = [("third day", row[3]) for row in extrapolated]
    punches += [
        ("weekly", datetime(2000, 1, 1), 1, at("03-01 09:00")),
        ("new", at("03-01 09:00")),
    ]
    data_dir = write_tables(
        tmp_path, {"roster": roster + roster[:5] + noise, "punches": punches}
    )

    results = collect_tuples(jobs.roster_gap_suggestions(spark, data_dir))
    suggested = [row for row in results if row[-2] is None]
    assert_same_rows([row[:5] for row in suggested], [*held_out, *extrapolated])
    assert {row[0]: row[5] for row in suggested} == {
        b: len(r) for b, r in rotations.items()
    }
    assert_same_rows([row[:5] for row in suggested if row[-1] > 0], extrapolated)
    assert sorted((*row[:3], row[-2]) for row in results if row[-2]) == [
        ("new", day("03-01"), None, "no_roster"),
        ("weekly", date(2000, 1, 1), None, "wrong_clock"),
    ]


def test_signal_values_are_not_clipped(spark, sample_dir, sample_days):
    high_overtime_df = sample_days.withColumns(expr_columns(regular_ot_minutes="5000L"))
    signals_df = anomalies.compute_punch_signals(
        high_overtime_df, Tables.from_parquet(spark, sample_dir).punches
    )
    assert signals_df.where("overtime_minutes_per_day < 5000").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        jobs.absence_risk_model,
        jobs.missing_punch_out_estimates,
        jobs.worked_hours_forecast,
    ],
)
def test_models_predict_without_history(
    spark, monkeypatch, sample_dir, sample_days, job
):
    june_df = sample_days.where("shift_date >= '2025-06-01'")
    monkeypatch.setattr(jobs, "attendance_days", lambda *_: june_df)
    predictions = [row[-1] for row in collect_tuples(job(spark, sample_dir))]
    assert predictions and None not in predictions


@pytest.mark.parametrize(
    ("badges", "clusters"), [("false", []), ("employee_id = '777'", [0])]
)
def test_clustering_handles_fewer_badges_than_clusters(sample_days, badges, clusters):
    habits_df = habits.compute_work_habits(sample_days.where(badges))
    clustered_df = habits.assign_clusters(
        habits.fit_clusters(habits_df, starts=1), habits_df
    )
    assert [row[-1] for row in collect_tuples(clustered_df)] == clusters
