"""The totals and hourly reports, and the intermediate steps that build them from stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.operators import reports
from curbsight.operators.cameras import select_camera_columns
from curbsight.operators.skew import lookup
from curbsight.plans import analysis
from curbsight.queries.shared_sql import DISTINCT_RECORDS, WIDE_RESULTS, format_each
from curbsight.schemas import HOURLY_CLASSES, TOTAL_CLASSES
from curbsight.sources.catalog import read_table, read_tables
from curbsight.sources.report_csv import read_hourly_report, read_totals_report
from curbsight.workspace import new_folder

_HOURLY_AVERAGES = format_each("avg({0}) AS avg_{0}", HOURLY_CLASSES)
_TOTALS = format_each("sum({0})::BIGINT AS sum_{0}", TOTAL_CLASSES)


def parse_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each result's labels into (``label``, ``n``) rows, including non-target labels."""
    parsed_df = reports.parse_labels(read_table(spark, data_dir, "results"))
    entries_df = parsed_df.select(
        "id", "camera_id", F.explode_outer("counts").alias("label", "n")
    )
    return entries_df.filter("label IS NOT NULL")


PARSE_LABELS_SQL = """
SELECT id, camera_id, entry.key AS label, entry.value AS n
FROM (SELECT *, unnest(map_entries(labels::JSON::MAP(VARCHAR, INT))) AS entry FROM results)
"""


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour of day and day of month from each result's ``created_at``."""
    results_df = read_table(spark, data_dir, "results")
    return reports.with_time_parts(results_df.select("id", "created_at"))


TIME_PARTS_SQL = f"SELECT id, created_at, hour, day FROM {WIDE_RESULTS}"


def widen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored JSON counts into one typed column per class and add the hour and day."""
    results_df = read_table(spark, data_dir, "results")
    return reports.widen_labels(results_df).drop("labels", "bboxes", "image")


WIDEN_LABELS_SQL = f"SELECT * FROM {WIDE_RESULTS}"


def join_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join results to registered cameras to add the camera's URL, street and coordinates."""
    results_df, cameras_df = read_tables(spark, data_dir, "results", "cameras")
    metadata_df = select_camera_columns(
        cameras_df, "url", "street", "latitude", "longitude"
    )
    return lookup(
        results_df.select("id", "camera_id", "created_at", "labels"),
        metadata_df,
        "camera_id",
    )


JOIN_CAMERAS_SQL = """
SELECT camera_id, r.id, created_at, labels, url, street, latitude, longitude
FROM results r JOIN cameras c ON camera_id = c.id
"""


def hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average class counts by hour of day and camera id, including unregistered cameras."""
    return reports.hourly_averages(read_table(spark, data_dir, "results"))


HOURLY_AVERAGES_SQL = (
    f"SELECT hour, camera_id, {_HOURLY_AVERAGES} FROM {WIDE_RESULTS} GROUP BY ALL"
)


def pooled_hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average class counts by hour of day across all cameras, weighting each result equally."""
    return reports.hourly_averages(
        read_table(spark, data_dir, "results"), by_camera=False
    )


POOLED_HOURLY_AVERAGES_SQL = (
    f"SELECT hour, {_HOURLY_AVERAGES} FROM {WIDE_RESULTS} GROUP BY ALL"
)


def camera_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average class counts by camera id, using only the frames in which the class appears."""
    return reports.camera_averages(read_table(spark, data_dir, "results"))


CAMERA_AVERAGES_SQL = f"""
SELECT camera_id, {format_each("avg({0}) AS avg_{0}", TOTAL_CLASSES)} FROM {WIDE_RESULTS} GROUP BY ALL
"""


def camera_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum class counts by camera id, including unregistered cameras."""
    return reports.camera_totals(read_table(spark, data_dir, "results"))


CAMERA_TOTALS_SQL = f"SELECT camera_id, {_TOTALS} FROM {WIDE_RESULTS} GROUP BY ALL"


def hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average car, person, bus and truck counts by camera and hour of day."""
    return reports.hourly_report(*read_tables(spark, data_dir, "results", "cameras"))


HOURLY_REPORT_SQL = f"""
SELECT * EXCLUDE (crop_list) FROM ({HOURLY_AVERAGES_SQL}) JOIN cameras ON camera_id = id
"""


def totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total person and vehicle counts per camera, with camera metadata."""
    return reports.totals_report(*read_tables(spark, data_dir, "results", "cameras"))


TOTALS_REPORT_SQL = f"""
SELECT * EXCLUDE (crop_list) FROM ({CAMERA_TOTALS_SQL}) JOIN cameras ON camera_id = id
"""


def _publish(spark: SparkSession, data_dir: str, output: str | None) -> str:
    output = output or new_folder(spark, "reports")
    cameras_df = read_table(spark, data_dir, "cameras", extra_columns=True)
    analysis.run_analysis(read_table(spark, data_dir, "results"), cameras_df, output)
    return output


def write_report_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the CSV reports and return the hourly report read back from the written files."""
    return read_hourly_report(spark, _publish(spark, data_dir, output))


WRITE_REPORT_CSV_SQL = f"""
SELECT * REPLACE (nullif(url, '') AS url, nullif(street, '') AS street) FROM ({HOURLY_REPORT_SQL})
"""


def analysis_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the totals and hourly reports as CSV and return them joined on ``camera_id``."""
    output = _publish(spark, data_dir, output)
    sum_cols = [f"sum_{label}" for label in TOTAL_CLASSES]
    avg_cols = [f"avg_{label}" for label in HOURLY_CLASSES]
    return (
        read_hourly_report(spark, output)
        .join(
            read_totals_report(spark, output).select("camera_id", *sum_cols),
            "camera_id",
        )
        .select(
            "camera_id",
            "hour",
            *avg_cols,
            *sum_cols,
            "url",
            "street",
            "latitude",
            "longitude",
        )
    )


ANALYSIS_REPORTS_SQL = f"""
SELECT camera_id, hour, COLUMNS('avg_'), COLUMNS('sum_'), url, street, latitude, longitude
FROM ({WRITE_REPORT_CSV_SQL}) JOIN ({CAMERA_TOTALS_SQL}) USING (camera_id)
"""


def refresh_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge new records into the stored reports without recomputing the history."""
    results_df, new_results_df = read_tables(spark, data_dir, "results", "new_results")
    cameras_df = read_table(spark, data_dir, "cameras", extra_columns=True)
    output = output or new_folder(spark, "reports")
    sum_cols = [f"sum_{label}" for label in TOTAL_CLASSES]
    return (
        analysis.refresh_reports(results_df, new_results_df, cameras_df, output)
        .join(select_camera_columns(cameras_df), "camera_id")
        .select(
            "camera_id",
            "hour",
            "n_results",
            *reports.averages_from_aggregates(),
            *sum_cols,
        )
    )


REFRESH_REPORTS_SQL = f"""
SELECT camera_id, hour, count(*) AS n_results, {_HOURLY_AVERAGES}, {_TOTALS}
FROM ({WIDE_RESULTS} UNION ALL BY NAME {DISTINCT_RECORDS})
WHERE camera_id IN (SELECT id FROM cameras) GROUP BY ALL
"""
