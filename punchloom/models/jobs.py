"""Jobs that train and apply the models on a folder of Parquet tables.

Prediction jobs train on the days before the month of ``as_of`` and return predictions alongside
actuals for that month's closed days. Models are saved under ``store``, or in a new folder in the
shared workspace, and reloaded for inference. The absence model is saved to
``<store>/<as_of>/<n>``, where ``n`` is the run number for that date, starting at 1.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchloom.dates import DEFAULT_AS_OF, first_of_month
from punchloom.models import (
    absence_risk,
    anomalies,
    departures,
    forecast,
    habits,
    rotations,
    shift_codes,
)
from punchloom.plans.jobs import attendance_days
from punchloom.sources.folders import Folder
from punchloom.sources.stored import StoredTable
from punchloom.sources.tables import Tables
from punchloom.sources.workspace import materialize, new_checkpoint_path


def _train_predict_split(rows: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """Materialize ``rows`` once and split them into training and prediction sets."""
    rows = materialize(rows)
    is_training = F.col("shift_date") < first_of_month(as_of)
    return rows.filter(is_training), rows.filter(~is_training)


def _save_and_reload_model(
    model: DataFrame, store: str | None, label: str
) -> DataFrame:
    table = StoredTable(
        model.sparkSession, store or new_checkpoint_path(model.sparkSession, label)
    )
    table.overwrite(model)
    return table.read()


def absence_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Predict the probability that an employee misses each rostered working day."""
    examples = absence_risk.build_risk_examples(attendance_days(spark, data_dir, as_of))
    train_df, predict_df = _train_predict_split(examples, as_of)
    runs_dir = f"{store or new_checkpoint_path(spark, 'absence-risk')}/{as_of}"
    model_path = f"{runs_dir}/{len(Folder(spark, runs_dir).names()) + 1}"
    absence_risk.fit_risk_model(train_df).save(model_path)
    return absence_risk.score_risk(LogisticRegressionModel.load(model_path), predict_df)


def missing_punch_out_estimates(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Estimate departure times for both complete days and days with a missing punch-out."""
    days = departures.select_departure_days(attendance_days(spark, data_dir, as_of))
    train_df, predict_df = _train_predict_split(days, as_of)
    model = _save_and_reload_model(
        departures.fit_departure_model(train_df), store, "departure-habits"
    )
    return departures.estimate_departures(model, predict_df)


def shift_code_from_punches(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Predict shift codes from punch times to detect swaps not recorded in the roster."""
    shifts = shift_codes.select_worked_shifts(
        Tables.from_parquet(spark, data_dir), as_of
    )
    train_df, predict_df = _train_predict_split(shifts, as_of)
    model = _save_and_reload_model(
        shift_codes.fit_shift_codes(train_df), store, "shift-codes"
    )
    return shift_codes.predict_shift_codes(model, predict_df)


def work_habit_clusters(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    store: str | None = None,
) -> DataFrame:
    """Cluster employees into four groups by arrival, departure and overtime habits."""
    employee_habits = materialize(
        habits.compute_work_habits(attendance_days(spark, data_dir, as_of))
    )
    model = _save_and_reload_model(
        habits.fit_clusters(employee_habits), store, "habit-clusters"
    )
    return habits.assign_clusters(model, employee_habits)


def worked_hours_forecast(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each department's daily worked time from the roster, leave and past attendance."""
    days = forecast.build_forecast_features(
        attendance_days(spark, data_dir, as_of), as_of
    )
    return forecast.forecast_worked_minutes(*_train_predict_split(days, as_of))


def attendance_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Score anomalies in each employee's punch times, terminals, manual entries and overtime."""
    punches = Tables.from_parquet(spark, data_dir).punches
    signals = anomalies.compute_punch_signals(
        attendance_days(spark, data_dir, as_of), punches
    )
    return anomalies.score_anomalies(signals)


def roster_gap_suggestions(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Suggest shifts for unrostered dates based on each employee's learned rotation."""
    tables = Tables.from_parquet(spark, data_dir)
    model = _save_and_reload_model(
        rotations.learn_rotations(tables.roster), store, "rotations"
    )
    unrostered_dates = rotations.find_unrostered_dates(tables.roster, tables.punches)
    return rotations.suggest_shifts(model, unrostered_dates, tables.punches)
