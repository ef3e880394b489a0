"""Build the two core reports: per-camera totals and per-camera averages by hour of day.

A result lists only the classes detected in its frame. The reports treat a missing class as null, so
an average covers only frames containing the class: 4 cars, none and 2 cars average to 3.

Results are aggregated before the join with cameras. Partial aggregation handles skew from
high-volume cameras, and the join input has at most 24 rows per camera.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.counts import (
    class_avg_exprs,
    parse_class_counts,
    entry_counts,
    fail_if_malformed,
    class_sum_exprs,
)
from curbsight.functions.json_text import parse_json_strict, with_parsed_column
from curbsight.schemas import COUNT_MAP, HOURLY_CLASSES, TARGET_CLASSES, TOTAL_CLASSES


def parse_labels(results: DataFrame) -> DataFrame:
    """Add ``counts``: every key of ``labels`` as a map. Malformed labels fail the job."""
    labels = F.col("labels")
    return results.withColumn(
        "counts", fail_if_malformed(parse_json_strict(labels, COUNT_MAP), labels)
    )


def with_time_parts(results: DataFrame) -> DataFrame:
    """Add the ``hour`` of the day and the ``day`` of the month from ``created_at``."""
    return results.withColumns(
        {"hour": F.hour("created_at"), "day": F.dayofmonth("created_at")}
    )


def widen_labels(
    results: DataFrame,
    classes: Sequence[str] = TARGET_CLASSES,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Add the time parts and a count column per class. Malformed labels fail the job."""
    labels = F.col("labels")
    counts = fail_if_malformed(parse_class_counts(labels, classes), labels)
    return _unpack_counts(
        results.withColumn("_counts", counts), classes, missing_as_zero
    )


def valid_result_counts(
    results: DataFrame, classes: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Return results with a camera id and valid labels in wide format; missing classes are 0."""
    parsed = with_parsed_column(
        results, "_counts", parse_class_counts(F.col("labels"), classes)
    )
    valid_results = parsed.filter("camera_id IS NOT NULL AND _counts IS NOT NULL")
    return _unpack_counts(valid_results, classes, missing_as_zero=True)


def _unpack_counts(
    results: DataFrame, classes: Sequence[str], missing_as_zero: bool
) -> DataFrame:
    template = (
        "coalesce(_counts.`{0}`, 0) AS `{0}`" if missing_as_zero else "_counts.`{0}`"
    )
    return (
        with_time_parts(results)
        .selectExpr("*", *map(template.format, classes))
        .drop("_counts")
    )


def widen_records(
    records: DataFrame,
    classes: Sequence[str] = TARGET_CLASSES,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Select each ingest record's keys, timestamp and ``hour``, plus a count column per class."""
    wide_df = records.withColumns(entry_counts(F.col("labels"), classes)).select(
        "record_id",
        "camera_id",
        "captured_at",
        F.hour("captured_at").alias("hour"),
        *classes,
    )
    return wide_df.fillna(0, list(classes)) if missing_as_zero else wide_df


def hourly_averages(
    results: DataFrame,
    classes: Sequence[str] = HOURLY_CLASSES,
    by_camera: bool = True,
    missing_as_zero: bool = False,
) -> DataFrame:
    """Average each class's count by hour of day, per camera or across all cameras."""
    keys = ["hour", "camera_id"] if by_camera else ["hour"]
    return (
        widen_labels(results, classes, missing_as_zero)
        .groupBy(*keys)
        .agg(*class_avg_exprs(classes))
    )


def camera_averages(
    results: DataFrame, classes: Sequence[str] = TOTAL_CLASSES
) -> DataFrame:
    """Average each class's count per ``camera_id``, including unregistered cameras."""
    return (
        widen_labels(results, classes)
        .groupBy("camera_id")
        .agg(*class_avg_exprs(classes))
    )


def camera_totals(
    results: DataFrame, classes: Sequence[str] = TOTAL_CLASSES
) -> DataFrame:
    """Sum each class's count per ``camera_id``, registered or not; null if never detected."""
    return (
        widen_labels(results, classes)
        .groupBy("camera_id")
        .agg(*class_sum_exprs(classes))
    )


def join_cameras(summary: DataFrame, cameras: DataFrame) -> DataFrame:
    """Join all camera columns except the crop box to a summary, dropping unknown cameras."""
    # Use null-safe equality: with plain equality, Spark would filter out null camera ids before
    # parsing, so malformed labels in those rows would go undetected.
    return summary.join(
        cameras.drop("crop_list"), F.col("camera_id").eqNullSafe(F.col("id"))
    )


def hourly_report(results: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return each camera's hourly averages, joined with its metadata."""
    return join_cameras(hourly_averages(results), cameras)


def totals_report(results: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return each camera's totals, joined with its metadata."""
    return join_cameras(camera_totals(results), cameras)


def tally(wide_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute partial aggregates for both reports, plus ``extra_aggs``, per camera and hour.

    ``seen_CLASS`` counts the results containing the class. Unlike averages, these are additive.
    """
    non_null_counts = [F.count(label).alias(f"seen_{label}") for label in TOTAL_CLASSES]
    return wide_df.groupBy("camera_id", "hour").agg(
        F.count("*").alias("n_results"),
        *class_sum_exprs(TOTAL_CLASSES),
        *non_null_counts,
        *extra_aggs,
    )


def merge_partial_aggregates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two :func:`tally` outputs by summing per camera and hour."""
    keys = ["camera_id", "hour"]
    sums = [F.sum(name).alias(name) for name in left.columns if name not in keys]
    return left.unionByName(right).groupBy(*keys).agg(*sums)


def averages_from_aggregates() -> list[Column]:
    """Derive the hourly report's ``avg_CLASS`` columns from partial aggregates."""
    return [
        F.try_divide(f"sum_{c}", f"seen_{c}").alias(f"avg_{c}") for c in HOURLY_CLASSES
    ]


def reports_from_aggregates(
    aggregates: DataFrame, cameras: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the totals report and the hourly report from partial aggregates."""
    sums = [F.sum(f"sum_{label}").alias(f"sum_{label}") for label in TOTAL_CLASSES]
    return (
        join_cameras(aggregates.groupBy("camera_id").agg(*sums), cameras),
        join_cameras(
            aggregates.select("hour", "camera_id", *averages_from_aggregates()), cameras
        ),
    )
