"""Traffic density by grid cell and neighbourhood, and correlation between nearby cameras."""

from pyspark.sql import DataFrame, SparkSession

from curbsight.operators import neighbourhoods, spatial
from curbsight.queries.shared_sql import COUNTED_RESULTS
from curbsight.sources.catalog import read_tables

_PLACES = f"""
placed AS (
    SELECT * FROM cameras WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
neighbours AS (
    SELECT a.id AS camera_a, b.id AS camera_b, 2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
    FROM placed a JOIN placed b ON b.latitude BETWEEN a.latitude - 0.01 AND a.latitude + 0.01
    WHERE distance_m <= 500),
means AS (
    SELECT camera_id, count(*) AS n, avg(person) AS person, avg(car) AS car, avg(bus) AS bus
    FROM {COUNTED_RESULTS} GROUP BY ALL)"""


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average person, car and bus counts per 0.01-degree grid cell."""
    return spatial.grid_density(*read_tables(spark, data_dir, "results", "cameras"))


GRID_DENSITY_SQL = f"""
WITH {_PLACES}
SELECT floor(latitude * 100)::INT AS cell_lat, floor(longitude * 100)::INT AS cell_lon,
       count(*) AS n_cameras, sum(n)::BIGINT AS n_results,
       avg(person) AS avg_person, avg(car) AS avg_car, avg(bus) AS avg_bus
FROM placed JOIN means ON camera_id = id GROUP BY ALL
"""


def nearby_camera_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily car traffic profiles of camera pairs within 500 metres."""
    return spatial.nearby_correlation(
        *read_tables(spark, data_dir, "results", "cameras")
    )


NEARBY_CAMERA_CORRELATION_SQL = f"""
WITH {_PLACES},
profiles AS (
    SELECT camera_id, hour, sum(car) / count(*) AS car FROM {COUNTED_RESULTS} GROUP BY ALL),
shared AS (
    SELECT camera_a, camera_b, a.car AS x, b.car AS y
    FROM neighbours JOIN profiles a ON a.camera_id = camera_a
    JOIN profiles b ON b.camera_id = camera_b AND b.hour = a.hour)
SELECT camera_a, camera_b, distance_m, count(x)::INT AS n_hours,
       if(count(x) >= 12 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM neighbours LEFT JOIN shared USING (camera_a, camera_b) WHERE camera_a < camera_b GROUP BY ALL
"""


def camera_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cameras into connected components (edges up to 500 metres) with average densities."""
    tables = read_tables(spark, data_dir, "results", "cameras")
    return neighbourhoods.neighbourhood_density(*tables)


CAMERA_NEIGHBOURHOODS_SQL = f"""
WITH RECURSIVE {_PLACES},
reach(camera_id, other) AS (
    SELECT id, id FROM placed
    UNION SELECT camera_id, camera_b FROM reach JOIN neighbours ON camera_a = other)
SELECT camera_id, neighbourhood_id, count(*) OVER w AS n_cameras,
       avg(person) OVER w AS avg_person, avg(car) OVER w AS avg_car, avg(bus) OVER w AS avg_bus
FROM (SELECT camera_id, min(other) AS neighbourhood_id FROM reach GROUP BY ALL)
LEFT JOIN means USING (camera_id) WINDOW w AS (PARTITION BY neighbourhood_id)
"""
