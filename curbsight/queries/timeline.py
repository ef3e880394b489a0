"""Time-series queries over each camera's results."""

from pyspark.sql import DataFrame, SparkSession

from curbsight.operators import timeline
from curbsight.queries.shared_sql import ACTIVE_CAMERAS, COUNTED_RESULTS
from curbsight.sources.catalog import read_table, read_tables


def rolling_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's average and maximum vehicle counts over a trailing 15-minute window."""
    return timeline.rolling_traffic(read_table(spark, data_dir, "results"))


ROLLING_TRAFFIC_SQL = f"""
SELECT id, camera_id, created_at, vehicles, count(*) OVER w AS n_window,
       avg(vehicles) OVER w AS avg_vehicles, max(vehicles) OVER w AS max_vehicles
FROM {COUNTED_RESULTS}
WINDOW w AS (PARTITION BY camera_id ORDER BY created_at RANGE INTERVAL 15 MINUTES PRECEDING)
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more results with vehicle counts above twice the camera's average."""
    return timeline.congestion_episodes(read_table(spark, data_dir, "results"))


CONGESTION_EPISODES_SQL = f"""
WITH judged AS (
    SELECT *, vehicles > 2 * avg(vehicles) OVER (PARTITION BY camera_id) AS heavy
    FROM {COUNTED_RESULTS}),
linked AS (
    SELECT *, lag(heavy) OVER w
              AND created_at <= lag(created_at) OVER w + INTERVAL 5 MINUTES AS follows
    FROM judged WINDOW w AS (PARTITION BY camera_id ORDER BY created_at, id)),
runs AS (
    SELECT *, count(*) FILTER (follows IS NOT TRUE) OVER w AS run
    FROM linked WHERE heavy WINDOW w AS (PARTITION BY camera_id ORDER BY created_at, id))
SELECT camera_id, first(id ORDER BY created_at, id) AS first_id, min(created_at) AS started_at,
       max(created_at) AS ended_at, count(*) AS n_results, max(vehicles) AS peak_vehicles
FROM runs GROUP BY camera_id, run HAVING count(*) >= 3
"""


def capture_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than five minutes in each active camera's results."""
    return timeline.capture_outages(*read_tables(spark, data_dir, "results", "cameras"))


CAPTURE_OUTAGES_SQL = f"""
WITH times AS (
    SELECT camera_id, created_at AS gap_start FROM results
    UNION SELECT id, (SELECT min(created_at) FROM results) FROM cameras
    UNION SELECT id, (SELECT max(created_at) FROM results) FROM cameras)
SELECT camera_id, street, gap_start,
       lead(gap_start) OVER (PARTITION BY camera_id ORDER BY gap_start) AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000 AS gap_seconds
FROM times JOIN {ACTIVE_CAMERAS} ON camera_id = id QUALIFY gap_seconds > 300
"""
