"""Approximate aggregations using mergeable sketches, which stay small regardless of group size."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.counts import unpivot_classes
from curbsight.functions.times import slot
from curbsight.operators.reports import valid_result_counts
from curbsight.schemas import HOURLY_CLASSES

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def count_quantiles(
    results: DataFrame, classes: Sequence[str] = HOURLY_CLASSES, accuracy: int = 1000
) -> DataFrame:
    """Estimate count quantiles per camera and class, with relative rank error ``1 / accuracy``."""
    probabilities = list(_QUANTILES.values())
    sketches = [
        F.percentile_approx(label, probabilities, accuracy).alias(label)
        for label in classes
    ]
    quantile_cols = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)
    ]
    return (
        valid_result_counts(results, classes)
        .groupBy("camera_id")
        .agg(F.count("*").alias("n_results"), *sketches)
        .select("camera_id", "n_results", unpivot_classes(classes, quantiles="{}"))
        .select("camera_id", "label", "n_results", *quantile_cols)
    )


def daily_coverage(results: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct cameras and camera-minutes per day, and cameras over the trailing 7 days.

    HyperLogLog sketches have ``2 ** precision`` registers; the default's standard error is 0.6%.
    The 7-day estimate merges the daily sketches, so the results are scanned only once.
    """
    camera_minute = F.xxhash64(
        "camera_id", slot(F.col("created_at"), timedelta(minutes=1))
    )
    daily_stats = (
        results.filter("camera_id IS NOT NULL")
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("n_results"),
            F.hll_sketch_agg("camera_id", precision).alias("cameras"),
            F.hll_sketch_estimate(F.hll_sketch_agg(camera_minute, precision)).alias(
                "minutes"
            ),
        )
    )
    is_same_day = F.col("day") == F.col("capture_date")
    return (
        daily_stats.withColumn(
            "capture_date", F.explode(F.sequence("day", F.date_add("day", 6)))
        )
        .groupBy("capture_date")
        .agg(
            F.max(F.when(is_same_day, F.col("n_results"))).alias("n_results"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("cameras"))).alias(
                "approx_cameras"
            ),
            F.max(F.when(is_same_day, F.col("minutes"))).alias("approx_camera_minutes"),
            F.hll_sketch_estimate(F.hll_union_agg("cameras")).alias(
                "approx_cameras_7d"
            ),
        )
        .filter("n_results IS NOT NULL")
    )
