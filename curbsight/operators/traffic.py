"""Traffic statistics by hour, day, street and feed.

Only results with a camera and well-formed labels are included, and a missing class counts as 0.
Each function aggregates per camera first, so joins and windows run on pre-aggregated data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsight.functions.counts import class_avg_exprs, unpivot_classes, class_sum_exprs
from curbsight.functions.times import is_weekend
from curbsight.operators.cameras import select_camera_columns
from curbsight.operators.reports import valid_result_counts
from curbsight.schemas import CHART_CLASSES, TARGET_CLASSES, TOTAL_CLASSES

_TREND_CLASSES = ("car", "person")


def _sums_by(results: DataFrame, classes: Sequence[str], *group_keys: str) -> DataFrame:
    counts = valid_result_counts(results, classes)
    return counts.groupBy(*group_keys).agg(
        F.count("*").alias("n_results"), *class_sum_exprs(classes)
    )


def _sum_columns(classes: Sequence[str]) -> list[Column]:
    column_names = ["n_results", *(f"sum_{label}" for label in classes)]
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in column_names]


def hourly_presence(
    results: DataFrame, classes: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Return the mean count and number of frames containing each class, per camera and hour.

    The mean covers all frames, including those without the class.
    """
    presence_exprs = [
        F.count_if(F.col(label) > 0).alias(f"present_{label}") for label in classes
    ]
    return (
        valid_result_counts(results, classes)
        .groupBy("camera_id", "hour")
        .agg(
            F.count("*").alias("n_results"), *presence_exprs, *class_avg_exprs(classes)
        )
        .select(
            "*", unpivot_classes(classes, n_present="present_{}", avg_count="avg_{}")
        )
        .select("camera_id", "hour", "label", "n_results", "n_present", "avg_count")
    )


def daily_trend(
    results: DataFrame, classes: Sequence[str] = _TREND_CLASSES
) -> DataFrame:
    """Return each camera's daily averages alongside those from exactly seven days earlier."""
    prior_week_window = (
        Window.partitionBy("camera_id")
        .orderBy(F.unix_date("capture_date"))
        .rangeBetween(-7, -7)
    )
    return (
        valid_result_counts(results, classes)
        .groupBy("camera_id", F.to_date("created_at").alias("capture_date"))
        .agg(F.count("*").alias("n_results"), *class_avg_exprs(classes))
        .withColumns(
            {
                f"{c}_week_before": F.max(f"avg_{c}").over(prior_week_window)
                for c in classes
            }
        )
    )


def weekday_profile(
    results: DataFrame, classes: Sequence[str] = _TREND_CLASSES
) -> DataFrame:
    """Return each camera's hourly averages, split by workday and weekend."""
    weekend = is_weekend(F.col("created_at"))
    day_filters = {"workday": ~weekend, "weekend": weekend}
    count_exprs = [
        F.count_if(condition).alias(f"n_{day_type}")
        for day_type, condition in day_filters.items()
    ]
    avg_exprs = [
        F.avg(F.when(condition, F.col(label))).alias(f"{label}_{day_type}")
        for label in classes
        for day_type, condition in day_filters.items()
    ]
    return (
        valid_result_counts(results, classes)
        .groupBy("camera_id", "hour")
        .agg(*count_exprs, *avg_exprs)
    )


def busiest_streets(
    results: DataFrame,
    cameras: DataFrame,
    top_n: int = 10,
    classes: Sequence[str] = CHART_CLASSES,
) -> DataFrame:
    """Return the ``top_n`` streets by mean count for each hour and class.

    Spark also applies the rank limit on ``place`` before the shuffle, so each task emits only its
    local top streets.
    """
    rank_window = Window.partitionBy("hour", "label").orderBy(
        F.desc("avg_count"), "street"
    )
    return (
        _sums_by(results, classes, "camera_id", "hour")
        .join(
            select_camera_columns(cameras, "street").filter("street IS NOT NULL"),
            "camera_id",
        )
        .groupBy("street", "hour")
        .agg(*_sum_columns(classes))
        .select("street", "hour", "n_results", unpivot_classes(classes, total="sum_{}"))
        .filter("total > 0")
        .withColumn("avg_count", F.col("total") / F.col("n_results"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("hour", "label", "place", "street", "n_results", "avg_count")
    )


def traffic_mix(
    results: DataFrame, cameras: DataFrame, classes: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Return each class's share of detections at the ``camera``, ``street`` and ``all`` levels."""
    level = (
        F.when(F.grouping("street") == 1, "all")
        .when(F.grouping("camera_id") == 1, "street")
        .otherwise("camera")
    )
    total_detections = sum(F.col(f"sum_{label}") for label in classes)
    return (
        _sums_by(results, classes, "camera_id")
        .join(select_camera_columns(cameras, "street"), "camera_id")
        .rollup(F.col("street"), F.col("camera_id"))
        .agg(level.alias("level"), *_sum_columns(classes))
        .select("*", unpivot_classes(classes, total="sum_{}"))
        .withColumn("share", F.try_divide("total", total_detections))
        .select("level", "street", "camera_id", "label", "total", "share")
    )


def feed_totals(
    results: DataFrame, cameras: DataFrame, classes: Sequence[str] = TOTAL_CLASSES
) -> DataFrame:
    """Sum totals across cameras that share a video URL, reporting them under the latest camera.

    Each camera with a null or empty URL is treated as a separate feed.
    """
    fallback_key = F.when(F.coalesce("url", F.lit("")) == "", F.col("camera_id"))
    camera_totals = _sums_by(results, classes, "camera_id")
    return (
        select_camera_columns(cameras, "url", "street")
        .join(camera_totals, "camera_id", "left")
        .groupBy("url", fallback_key.alias("own_feed"))
        .agg(
            F.max("camera_id").alias("camera_id"),
            F.max_by("street", "camera_id").alias("street"),
            F.count("*").alias("n_cameras"),
            *_sum_columns(classes),
        )
        .select("camera_id", "url", "street", "n_cameras", *camera_totals.columns[1:])
    )
