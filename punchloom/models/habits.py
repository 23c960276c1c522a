"""Cluster employees by their arrival, departure and overtime habits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punchloom.functions.columns import named
from punchloom.functions.time import signed_minutes
from punchloom.plans.days import HAS_WORKED

HABIT_FEATURES = ("arrival_minutes", "departure_minutes", "overtime_share")


def compute_work_habits(days: DataFrame, minimum_days: int = 20) -> DataFrame:
    """Compute ``HABIT_FEATURES`` for employees who worked at least ``minimum_days`` planned days."""
    return (
        days.filter(
            f"{HAS_WORKED} AND planned_in IS NOT NULL AND planned_out IS NOT NULL"
        )
        .groupBy("employee_id")
        .agg(
            *named(
                arrival_minutes=f"median({signed_minutes('planned_in', 'first_punch')})",
                departure_minutes=f"median({signed_minutes('planned_out', 'last_punch')})",
                overtime_share="count_if(regular_ot_minutes > 0) / count(*)",
                days="count(*)",
            )
        )
        .filter(f"days >= {minimum_days:d}")
        .drop("days")
    )


def _standardize_sql(feature: str, mean: float, stddev: float) -> str:
    return f"(({feature} - {mean!r}D) / {stddev!r}D)" if stddev else "0D"


def fit_clusters(
    habits: DataFrame, num_clusters: int = 4, starts: int = 3, seed: int = 7
) -> DataFrame:
    """Fit k-means; return one row per feature with ``mean``, ``deviation`` and scaled ``centres``.

    K-means can converge to a local optimum, so the lowest-cost fit of ``starts`` runs is kept. With
    too few distinct points, each becomes its own centroid. Clusters are numbered by arrival time.
    """
    stats_exprs = (
        f"array(nvl(avg({feature}), 0), if(min({feature}) < max({feature}), stddev_pop({feature}), 0))"
        for feature in HABIT_FEATURES
    )
    feature_stats = habits.selectExpr(*stats_exprs).first()
    point_sql = ", ".join(
        _standardize_sql(feature, *stats)
        for feature, stats in zip(HABIT_FEATURES, feature_stats)
    )
    points = habits.selectExpr(f"array({point_sql}) AS point")
    centroids = [row.point for row in points.distinct().take(num_clusters + 1)]
    if len(centroids) > num_clusters:
        vectors = points.select(array_to_vector("point").alias("features"))
        candidates = (
            KMeans(k=num_clusters, maxIter=60, seed=seed + n).fit(vectors)
            for n in range(starts)
        )
        best_model = min(
            candidates, key=lambda candidate: candidate.summary.trainingCost
        )
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    centroids = sorted(centroids) or [[0.0] * len(HABIT_FEATURES)]
    rows = (
        F.struct(F.lit(feature), F.lit(mean), F.lit(stddev), F.lit(list(coordinates)))
        for feature, (mean, stddev), coordinates in zip(
            HABIT_FEATURES, feature_stats, zip(*centroids)
        )
    )
    model = habits.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*rows))
    )
    return model.toDF("habit", "mean", "deviation", "centres")


def assign_clusters(model: DataFrame, habits: DataFrame) -> DataFrame:
    """Add ``cluster``, the index of the nearest centroid."""
    feature_rows = model.collect()
    distances = (
        " + ".join(
            f"pow({_standardize_sql(row.habit, row.mean, row.deviation)} - {row.centres[index]!r}D, 2)"
            for row in feature_rows
        )
        for index in range(len(feature_rows[0].centres))
    )
    candidates_sql = ", ".join(
        f"struct({distance}, {index} AS number)"
        for index, distance in enumerate(distances)
    )
    return habits.select(
        "*", *named(cluster=f"array_min(array({candidates_sql})).number")
    )
