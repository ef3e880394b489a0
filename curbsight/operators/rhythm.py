"""Per-camera daily seasonality models: imputation, forecasting and profile clustering.

Results are first aggregated to hourly means. Each camera's model is then a few dozen values in one
row, so fitting and prediction are column expressions that run for all cameras at once.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.times import is_weekend, time_bucket_start
from curbsight.operators.reports import valid_result_counts
from curbsight.workspace import materialize

# Gaussian kernel bandwidth: roughly the range over which hours of the day are similar.
_BANDWIDTH_HOURS = 1.2
# Kernel weight floor, so an isolated hour falls back to the camera's overall mean.
_DISTANT_WEIGHT = 0.003
# Sample size at which a mean gets half of the maximum confidence weight.
_HALF_WEIGHT_COUNT = 3
# Weight of weekday observations when predicting weekends, and vice versa.
_OTHER_DAY_TYPE_WEIGHT = 0.1


def hourly_means(results: DataFrame, label: str = "car") -> DataFrame:
    """Return the ``mean`` count (including zeros) and sample size ``n`` per camera and hour."""
    return (
        valid_result_counts(results, [label])
        .groupBy("camera_id", "hour")
        .agg(F.avg(label).alias("mean"), F.count("*").alias("n"))
    )


def _confidence_weight(n: Column) -> Column:
    return n / (n + _HALF_WEIGHT_COUNT)


def _circular_kernel(hour: Column, other_hour: Column) -> Column:
    """Return the Gaussian kernel weight for the circular distance between two hours of the day."""
    distance = 12 - F.abs(12 - F.abs(hour - other_hour))
    return F.exp(-0.5 * F.pow(distance / _BANDWIDTH_HOURS, 2)) + _DISTANT_WEIGHT


def _weighted_mean(
    observations: Column, weight_fn: Callable[[Column], Column]
) -> Column:
    """Return the weighted mean of the ``mean`` field over an array of structs."""

    def accumulate(acc: Column, obs: Column) -> Column:
        return F.array(acc[0] + weight_fn(obs) * obs["mean"], acc[1] + weight_fn(obs))

    return F.aggregate(
        observations, F.lit([0.0, 0.0]), accumulate, lambda acc: acc[0] / acc[1]
    )


def impute_hourly_profiles(results: DataFrame, label: str = "car") -> DataFrame:
    """Estimate all 24 hourly means for each camera with at least two observed hours.

    Uses leave-one-out kernel regression. Observed hours are excluded from their own estimates, so
    their residuals indicate the accuracy of the imputed values.
    """
    hour = F.col("hour")
    same_hour = F.filter("evidence", lambda obs: obs["hour"] == hour)
    other_hours = F.filter("evidence", lambda obs: obs["hour"] != hour)
    estimate = _weighted_mean(
        other_hours, lambda obs: _circular_kernel(hour, obs["hour"]) * obs.trust
    )
    return (
        hourly_means(results, label)
        .withColumn("trust", _confidence_weight(F.col("n")))
        .groupBy("camera_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "mean", "trust"))).alias(
                "evidence"
            )
        )
        .filter(F.size("evidence") >= 2)
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            "camera_id",
            "hour",
            F.get(same_hour, 0)["mean"].alias(f"observed_{label}"),
            estimate.alias(f"estimated_{label}"),
        )
    )


def hourly_time_series(results: DataFrame, label: str = "car") -> DataFrame:
    """Return the ``mean`` count and sample size ``n`` per camera and ``hour_start`` timestamp."""
    hour_start = time_bucket_start(F.col("created_at"), timedelta(hours=1))
    return (
        valid_result_counts(results, [label])
        .groupBy("camera_id", hour_start.alias("hour_start"))
        .agg(F.avg(label).alias("mean"), F.count("*").alias("n"))
    )


def fit_seasonal_profiles(hourly_series: DataFrame) -> DataFrame:
    """Fit each camera's constant ``baseline`` and seasonal profile from its hourly time series.

    The profile, ``rhythm``, holds a mean per observed hour, separately for weekdays and weekends.
    """
    confidence = _confidence_weight(F.col("n"))
    seasonal_stats = hourly_series.groupBy(
        "camera_id",
        is_weekend(F.col("hour_start")).alias("weekend"),
        F.hour("hour_start").alias("hour"),
    ).agg(
        (F.sum(confidence * F.col("mean")) / F.sum(confidence)).alias("mean"),
        F.sum(confidence).alias("trust"),
        F.sum("mean").alias("total"),
        F.count("*").alias("n_hours"),
    )
    return seasonal_stats.groupBy("camera_id").agg(
        (F.sum("total") / F.sum("n_hours")).alias("baseline"),
        F.sort_array(
            F.collect_list(F.struct("weekend", "hour", "mean", "trust"))
        ).alias("rhythm"),
    )


def predict_hours(target_hours: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``predicted`` to rows keyed by ``camera_id`` and ``hour_start``."""
    hour = F.hour("hour_start")
    weekend = is_weekend(F.col("hour_start"))

    def compute_weight(obs: Column) -> Column:
        day_type_weight = F.when(obs.weekend == weekend, 1.0).otherwise(
            _OTHER_DAY_TYPE_WEIGHT
        )
        return _circular_kernel(hour, obs["hour"]) * day_type_weight * obs.trust

    predicted = _weighted_mean(F.col("rhythm"), compute_weight)
    return (
        target_hours.join(profiles, "camera_id")
        .withColumn("predicted", predicted)
        .drop("rhythm")
    )


def backtest_forecast(
    results: DataFrame, label: str = "car", holdout_days: int = 3
) -> DataFrame:
    """Forecast each camera's hourly means for the last ``holdout_days`` days from earlier data."""
    series = materialize(hourly_time_series(results, label))
    holdout_start = series.agg(
        F.date_sub(F.max(F.to_date("hour_start")), holdout_days - 1)
    ).scalar()
    is_holdout = F.to_date("hour_start") >= holdout_start
    return predict_hours(
        series.filter(is_holdout), fit_seasonal_profiles(series.filter(~is_holdout))
    ).select(
        "camera_id",
        "hour_start",
        F.col("mean").alias(f"actual_{label}"),
        F.col("baseline").alias(f"baseline_{label}"),
        F.col("predicted").alias(f"predicted_{label}"),
    )


def daily_profiles(
    results: DataFrame, label: str = "car", min_hours: int = 6
) -> DataFrame:
    """Return each camera's 24 hourly means normalized by their average; unobserved hours are 1."""
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.col("means")[hour] / F.col("level"), F.lit(1.0)),
    )
    return (
        hourly_means(results, label)
        .groupBy("camera_id")
        .agg(
            F.count("*").cast("int").alias("n_hours"),
            F.avg("mean").alias("level"),
            F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("means"),
        )
        .filter((F.col("n_hours") >= min_hours) & (F.col("level") > 0))
        .select("camera_id", "n_hours", profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Group the profiles into ``n_clusters`` clusters with k-means and add ``cluster_id``."""
    profiles = materialize(profiles)
    # MLlib's k-means needs at least two distinct points.
    if not profiles.agg(F.min("profile") != F.max("profile")).first()[0]:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    model = KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster_id").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
