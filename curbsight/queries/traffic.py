"""Traffic statistics in which a class that is absent from a frame counts as zero."""

from pyspark.sql import DataFrame, SparkSession

from curbsight.operators import sketches, traffic
from curbsight.queries.shared_sql import COUNTED_RESULTS, format_each
from curbsight.schemas import TARGET_CLASSES, TOTAL_CLASSES
from curbsight.sources.catalog import read_table, read_tables

_CLASS_COUNTS = f"""(
    SELECT * EXCLUDE (id)
    FROM {COUNTED_RESULTS} UNPIVOT (n FOR label IN ({format_each("{0}", TARGET_CLASSES)})))"""


def hourly_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly averages over all frames and the number of frames containing each class."""
    return traffic.hourly_presence(read_table(spark, data_dir, "results"))


HOURLY_PRESENCE_SQL = f"""
SELECT camera_id, hour, label, count(*) AS n_results, count(*) FILTER (n > 0) AS n_present,
       avg(n) AS avg_count
FROM {_CLASS_COUNTS} GROUP BY ALL
"""


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily average traffic per camera with a week-over-week comparison."""
    return traffic.daily_trend(read_table(spark, data_dir, "results"))


DAILY_TREND_SQL = f"""
WITH days AS (
    SELECT camera_id, created_at::DATE AS capture_date, count(*) AS n_results,
           avg(car) AS avg_car, avg(person) AS avg_person
    FROM {COUNTED_RESULTS} GROUP BY ALL)
SELECT d.*, e.avg_car AS car_week_before, e.avg_person AS person_week_before
FROM days d LEFT JOIN days e ON e.camera_id = d.camera_id AND e.capture_date = d.capture_date - 7
"""


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend hourly traffic for each camera."""
    return traffic.weekday_profile(read_table(spark, data_dir, "results"))


WEEKDAY_PROFILE_SQL = f"""
SELECT camera_id, hour,
       count(*) FILTER (NOT weekend) AS n_workday, count(*) FILTER (weekend) AS n_weekend,
       avg(car) FILTER (NOT weekend) AS car_workday, avg(car) FILTER (weekend) AS car_weekend,
       avg(person) FILTER (NOT weekend) AS person_workday,
       avg(person) FILTER (weekend) AS person_weekend
FROM (SELECT *, isodow(created_at) > 5 AS weekend FROM {COUNTED_RESULTS}) GROUP BY ALL
"""


def busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten busiest streets for every hour of the day and class."""
    return traffic.busiest_streets(*read_tables(spark, data_dir, "results", "cameras"))


BUSIEST_STREETS_SQL = f"""
SELECT hour, label,
       row_number() OVER (PARTITION BY hour, label ORDER BY avg_count DESC, street)::INT AS place,
       street, n_results, avg_count
FROM (
    SELECT hour, label, street, count(*) AS n_results, sum(n) / count(*) AS avg_count
    FROM {_CLASS_COUNTS} JOIN cameras ON camera_id = id
    WHERE street IS NOT NULL AND label IN ('car', 'person', 'bus') GROUP BY ALL)
WHERE avg_count > 0 QUALIFY place <= 10
"""


def traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's share of all detections per camera, per street and overall."""
    return traffic.traffic_mix(*read_tables(spark, data_dir, "results", "cameras"))


TRAFFIC_MIX_SQL = f"""
SELECT *, total / nullif(sum(total) OVER (PARTITION BY level, street, camera_id), 0) AS share
FROM (
    SELECT ['camera', 'street', NULL, 'all'][grouping(street, camera_id) + 1] AS level,
           street, camera_id, label, sum(n)::BIGINT AS total
    FROM {_CLASS_COUNTS} JOIN cameras ON camera_id = id GROUP BY label, ROLLUP (street, camera_id))
"""


def feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each video feed's counts across re-registrations under its latest camera ID."""
    return traffic.feed_totals(*read_tables(spark, data_dir, "results", "cameras"))


FEED_TOTALS_SQL = f"""
WITH feeds AS (SELECT id, if(url <> '', max(id) OVER (PARTITION BY url), id) AS latest FROM cameras)
SELECT c.id AS camera_id, url, street, count(DISTINCT f.id) AS n_cameras, count(r.id) AS n_results,
       {format_each("coalesce(sum({0}), 0)::BIGINT AS sum_{0}", TOTAL_CLASSES)}
FROM feeds f JOIN cameras c ON c.id = f.latest LEFT JOIN {COUNTED_RESULTS} r ON r.camera_id = f.id
GROUP BY c.id, url, street
"""


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentile counts per camera and class."""
    return sketches.count_quantiles(read_table(spark, data_dir, "results"))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting cameras and camera-minutes per day and trailing week."""
    return sketches.daily_coverage(read_table(spark, data_dir, "results"))
