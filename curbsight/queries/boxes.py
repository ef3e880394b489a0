"""Queries that analyze the stored bounding boxes."""

from pyspark.sql import DataFrame, SparkSession

from curbsight.operators import box_stats, tracking
from curbsight.queries.shared_sql import (
    STORED_BOXES,
    TARGET_CLASSES_SQL,
    IS_VALID_CROP,
    format_each,
)
from curbsight.schemas import TARGET_CLASSES
from curbsight.sources.catalog import read_table, read_tables


def recrop_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute class counts for stored results using each camera's current crop box."""
    return box_stats.recrop_results(*read_tables(spark, data_dir, "results", "cameras"))


RECROP_RESULTS_SQL = f"""
SELECT id, camera_id,
       {format_each("nullif(count(*) FILTER (stays AND label = '{0}'), 0)::INT AS {0}", TARGET_CLASSES)},
       count(*) FILTER (NOT stays AND label IN {TARGET_CLASSES_SQL})::INT AS n_dropped
FROM (
    SELECT r.id, r.camera_id, label, crop_list IS NULL OR (
               (x1 + x2) / 2 >= crop_list[1] AND (x1 + x2) / 2 < crop_list[3]
               AND (y1 + y2) / 2 >= crop_list[2] AND (y1 + y2) / 2 < crop_list[4]) AS stays
    FROM results r JOIN cameras c ON r.camera_id = c.id LEFT JOIN {STORED_BOXES} b ON b.id = r.id
    WHERE json_valid(bboxes) AND {IS_VALID_CROP})
GROUP BY ALL
"""


def suggest_crop_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the tightest crop box per camera such that each edge clips at most 1% of boxes."""
    return box_stats.suggest_crop_boxes(read_table(spark, data_dir, "results"))


SUGGEST_CROP_BOXES_SQL = f"""
SELECT camera_id, count(*) AS n_boxes,
       list(x1 ORDER BY x1)[count(*) // 100 + 1] AS crop_left,
       list(y1 ORDER BY y1)[count(*) // 100 + 1] AS crop_top,
       list(x2 ORDER BY x2 DESC)[count(*) // 100 + 1] AS crop_right,
       list(y2 ORDER BY y2 DESC)[count(*) // 100 + 1] AS crop_bottom
FROM {STORED_BOXES} WHERE camera_id IS NOT NULL GROUP BY camera_id
"""


def box_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-class heatmap of box counts and average areas over each camera's crop box."""
    return box_stats.box_heatmap(*read_tables(spark, data_dir, "results", "cameras"))


BOX_HEATMAP_SQL = f"""
SELECT camera_id, label, across::INT AS cell_x, down::INT AS cell_y, count(*) AS n_boxes,
       avg((x2 - x1) * (y2 - y1)) AS avg_area
FROM (
    SELECT b.*, crop_list::DOUBLE[] AS crop,
           floor(8 * ((x1 + x2) / 2 - crop[1]) / (crop[3] - crop[1])) AS across,
           floor(8 * ((y1 + y2) / 2 - crop[2]) / (crop[4] - crop[2])) AS down
    FROM {STORED_BOXES} b JOIN cameras c ON camera_id = c.id WHERE {IS_VALID_CROP})
WHERE across BETWEEN 0 AND 7 AND down BETWEEN 0 AND 7 GROUP BY ALL
"""


def approx_recurring_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently recurring boxes per camera, such as a statue misclassified as a person."""
    recurring = box_stats.recurring_boxes(read_table(spark, data_dir, "results"))
    return recurring.withColumnRenamed("n", "approx_count")


APPROX_RECURRING_BOXES_SQL = f"""
SELECT camera_id, label, x1, y1, x2, y2, count(*) AS approx_count,
       sum(count(*)) OVER (PARTITION BY camera_id)::BIGINT AS n_camera_boxes
FROM {STORED_BOXES} WHERE camera_id IS NOT NULL GROUP BY camera_id, label, x1, y1, x2, y2
QUALIFY approx_count >= 5 AND approx_count * 100 >= n_camera_boxes
"""


def track_stationary_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parked vehicles and other stationary objects counted across consecutive frames."""
    return tracking.track_stationary_objects(read_table(spark, data_dir, "results"))


TRACK_STATIONARY_OBJECTS_SQL = f"""
WITH RECURSIVE
boxes AS (SELECT *, (x2 - x1) * (y2 - y1) AS area FROM {STORED_BOXES} WHERE x2 > x1 AND y2 > y1),
steps AS (
    SELECT id, created_at, lead(id) OVER w AS next_id, lead(created_at) OVER w AS next_at
    FROM results WHERE camera_id IS NOT NULL AND json_valid(bboxes)
    WINDOW w AS (PARTITION BY camera_id ORDER BY created_at, id)
    QUALIFY next_at <= created_at + INTERVAL 5 MINUTES),
links AS (
    SELECT s.*, a.camera_id, a.label, a.box_idx, b.box_idx AS next_idx,
           greatest(0, least(a.x2, b.x2) - greatest(a.x1, b.x1))
           * greatest(0, least(a.y2, b.y2) - greatest(a.y1, b.y1)) AS shared,
           shared / (a.area + b.area - shared) AS iou
    FROM steps s JOIN boxes a ON a.id = s.id JOIN boxes b ON b.id = s.next_id AND b.label = a.label
    QUALIFY iou >= 0.8
    AND 1 = row_number() OVER (PARTITION BY s.id, a.label, a.box_idx ORDER BY iou DESC, b.box_idx)
    AND 1 = row_number() OVER (PARTITION BY s.id, a.label, b.box_idx ORDER BY iou DESC, a.box_idx)),
chains AS (
    SELECT camera_id, label, id AS first_id, box_idx, created_at, next_id, next_idx, next_at, 2 AS n
    FROM links l ANTI JOIN links p ON (p.next_id, p.label, p.next_idx) = (l.id, l.label, l.box_idx)
    UNION ALL
    SELECT c.camera_id, c.label, c.first_id, c.box_idx, c.created_at,
           l.next_id, l.next_idx, l.next_at, n + 1
    FROM chains c JOIN links l ON (l.id, l.label, l.box_idx) = (c.next_id, c.label, c.next_idx))
SELECT camera_id, label, first_id, box_idx, max(n)::BIGINT AS n_results,
       created_at AS started_at, max(next_at) AS ended_at
FROM chains WHERE n >= 3 GROUP BY ALL
"""
