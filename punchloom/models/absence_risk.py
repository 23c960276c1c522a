"""Predict the probability that an employee misses a rostered working day.

Uses logistic regression on features available the evening before: the employee's historical
absence rate, recent attendance, and the roster.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from punchloom.functions.columns import expr_columns, named
from punchloom.plans.days import IS_ABSENT, BADGE_DATE_WINDOW
from punchloom.sources.workspace import materialize

# Each employee's absence rate is smoothed with a prior of one absence in this many days.
_PRIOR_DAYS = 16

_PRECEDING_DAYS_WINDOW = (
    f"OVER ({BADGE_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

_FEATURES = (
    "past_log_odds",
    "absent_1",
    "absent_2",
    "absent_3",
    "absent_1 AND absent_2",
    "absent_1 AND absent_2 AND absent_3",
    "absent_1 AND after_break",
    "after_break",
    "before_break",
    "broken_plan",
    *(f"weekday(shift_date) = {weekday}" for weekday in range(1, 7)),
)


def build_risk_examples(days: DataFrame) -> DataFrame:
    """Label non-leave working days with ``absent`` and add the ``signals`` known in advance."""
    absences = f"count_if(absent AND NOT broken_plan) {_PRECEDING_DAYS_WINDOW} + 1"
    presences = f"count_if(NOT absent) {_PRECEDING_DAYS_WINDOW} + {_PRIOR_DAYS - 1}"
    features_sql = ", ".join(f"double({feature})" for feature in _FEATURES)
    return (
        days.filter("working AND NOT on_leave")
        .withColumns(
            expr_columns(
                absent=IS_ABSENT, broken_plan="(planned_out > planned_in) IS NOT TRUE"
            )
        )
        .withColumns(
            expr_columns(
                past_log_odds=f"floor(10 * ln(({absences}) / ({presences}))) / 10",
                after_break=f"lag(shift_date) OVER ({BADGE_DATE_WINDOW}) IS DISTINCT FROM shift_date - 1",
                before_break=f"coalesce(lead(shift_date) OVER ({BADGE_DATE_WINDOW}) > shift_date + 1, false)",
                **{
                    f"absent_{n}": f"lag(absent, {n}, false) OVER ({BADGE_DATE_WINDOW})"
                    for n in (1, 2, 3)
                },
            )
        )
        .selectExpr(
            "employee_id", "shift_date", "absent", f"array({features_sql}) AS signals"
        )
    )


def fit_risk_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model. Features have low cardinality, so identical examples become weighted rows."""
    weighted_examples = examples.groupBy("signals", "absent").agg(
        *named(weight="count(*)")
    )
    # One all-zero example per class keeps the fit defined when the history lacks either class.
    dummy_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(_FEATURES)})", "id = 1", "1L"
    )
    train_df = materialize(weighted_examples.union(dummy_examples)).select(
        array_to_vector("signals").alias("features"),
        *named(label="double(absent)"),
        "weight",
    )
    return LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(train_df)


def score_risk(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add ``risk`` by applying the model as a native SQL expression that Spark can compile."""
    terms = [
        f"signals[{i}] * {float(weight)!r}D"
        for i, weight in enumerate(model.coefficients)
    ]
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return examples.withColumns(
        expr_columns(risk=f"1 / (1 + exp(-({log_odds})))")
    ).drop("signals")
