"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same ``output`` resumes it and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from curbsight.queries.shared_sql import (
    COUNTED_RESULTS,
    DISTINCT_RECORDS,
    WIDE_RESULTS,
    format_each,
)
from curbsight.schemas import CHART_CLASSES, HOURLY_CLASSES
from curbsight.sources.catalog import read_table, stream_table
from curbsight.streaming.alerts import TrafficAlerts
from curbsight.streaming.sampling import SampledFrames
from curbsight.streaming.summaries import (
    CaptureSessions,
    HourlyReport,
    LiveMap,
    WindowCounts,
)
from curbsight.workspace import new_folder


def stream_sample_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample each camera's stream to at most one frame per minute, dropping late frames."""
    job = SampledFrames(spark, output or new_folder(spark, "sampling"))
    job.start(stream_table(spark, data_dir, "frames")).awaitTermination()
    return job.read()


STREAM_SAMPLE_FRAMES_SQL = """
WITH RECURSIVE clocks(frame_id, camera_id, captured_at, kept) AS (
    SELECT min(frame_id), camera_id, min_by(captured_at, frame_id), false
    FROM frames GROUP BY camera_id
    UNION ALL
    SELECT min(f.frame_id), c.camera_id, min_by(f.captured_at, f.frame_id), true
    FROM clocks c JOIN frames f ON f.camera_id = c.camera_id AND f.frame_id > c.frame_id
    AND f.captured_at >= c.captured_at + INTERVAL 60 SECONDS
    GROUP BY c.camera_id)
SELECT frame_id, camera_id, captured_at FROM clocks WHERE kept
"""


def stream_hourly_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the hourly report as results arrive."""
    cameras_df = read_table(spark, data_dir, "cameras")
    job = HourlyReport(cameras_df, output or new_folder(spark, "hourly"))
    job.start(stream_table(spark, data_dir, "results")).awaitTermination()
    return job.read()


STREAM_HOURLY_REPORT_SQL = f"""
SELECT camera_id, hour, street, count(*) AS n_results, {format_each("avg({0}) AS avg_{0}", HOURLY_CLASSES)}
FROM {WIDE_RESULTS} JOIN cameras c ON camera_id = c.id GROUP BY ALL
"""


def stream_window_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate per camera in 15-minute tumbling windows, handling duplicate and late records."""
    job = WindowCounts(spark, output or new_folder(spark, "windows"))
    job.start(stream_table(spark, data_dir, "new_results")).awaitTermination()
    return job.read()


STREAM_WINDOW_COUNTS_SQL = f"""
SELECT camera_id, time_bucket(INTERVAL 15 MINUTES, captured_at) AS window_start,
       count(*) AS n_records,
       {format_each("coalesce(sum({0}), 0)::BIGINT AS sum_{0}", ["person", "car", "bus", "truck"])},
       coalesce(max(person), 0) AS max_person, coalesce(max(car), 0) AS max_car
FROM {DISTINCT_RECORDS} GROUP BY ALL
"""


def stream_live_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live map with the latest record for each camera."""
    job = LiveMap(
        read_table(spark, data_dir, "cameras"), output or new_folder(spark, "map")
    )
    job.start(stream_table(spark, data_dir, "new_results")).awaitTermination()
    return job.read()


STREAM_LIVE_MAP_SQL = f"""
SELECT camera_id, street, latitude, longitude, record_id, captured_at,
       {format_each("coalesce({0}, 0) AS {0}", CHART_CLASSES)}
FROM {DISTINCT_RECORDS} JOIN cameras ON camera_id = id
QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY captured_at DESC, record_id DESC) = 1
"""


def stream_capture_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each camera's incoming results into periods of continuous reporting."""
    job = CaptureSessions(spark, output or new_folder(spark, "sessions"))
    job.start(stream_table(spark, data_dir, "results")).awaitTermination()
    return job.read()


STREAM_CAPTURE_SESSIONS_SQL = """
WITH steps AS (
    SELECT camera_id, created_at,
           created_at > lag(created_at) OVER w + INTERVAL 5 MINUTES AS resumes
    FROM results WHERE camera_id IS NOT NULL
    WINDOW w AS (PARTITION BY camera_id ORDER BY created_at))
SELECT camera_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n_results
FROM (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY camera_id ORDER BY created_at) AS run
    FROM steps)
GROUP BY camera_id, run
"""


def stream_traffic_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on car or person counts above the historical 95th percentile for the camera and hour."""
    history_df = read_table(spark, data_dir, "results")
    job = TrafficAlerts(history_df, output or new_folder(spark, "alerts"))
    job.start(stream_table(spark, data_dir, "new_results")).awaitTermination()
    return job.read()


STREAM_TRAFFIC_ALERTS_SQL = f"""
WITH baselines AS (
    SELECT camera_id, hour, label, list(n ORDER BY n)[(95 * count(*) + 99) // 100] AS threshold,
           count(*) AS n_baseline
    FROM {COUNTED_RESULTS} UNPIVOT (n FOR label IN (car, person)) GROUP BY camera_id, hour, label)
SELECT record_id, label, camera_id, captured_at, n, threshold, n_baseline
FROM {DISTINCT_RECORDS} UNPIVOT (n FOR label IN (car, person))
JOIN baselines USING (camera_id, hour, label) WHERE n > threshold
"""
