"""Standalone queries for each step from raw model detections to results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.operators import detections, records
from curbsight.plans.ingest import detection_captures
from curbsight.queries.shared_sql import (
    ACTIVE_CAMERAS,
    TARGET_CLASSES_SQL,
    IS_VALID_CROP,
    format_each,
)
from curbsight.schemas import CORNERS
from curbsight.sources.catalog import read_table, read_tables
from curbsight.sources.tables import publish
from curbsight.workspace import new_folder

_TRANSLATED_CORNERS = """
    x1 + coalesce(crop_list[1], 0) AS x1, y1 + coalesce(crop_list[2], 0) AS y1,
    x2 + coalesce(crop_list[1], 0) AS x2, y2 + coalesce(crop_list[2], 0) AS y2"""


def label_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the class label to each detection, or null if its class id is not in the lookup table."""
    tables = read_tables(spark, data_dir, "detections", "object_classes")
    return detections.label_detections(*tables).distinct()


LABEL_DETECTIONS_SQL = """
SELECT DISTINCT class_id, frame_id, camera_id, det_idx, x1, y1, x2, y2, label
FROM detections LEFT JOIN object_classes USING (class_id)
"""


def filter_target_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter detections to the target classes (people and vehicles)."""
    return detections.keep_targets(label_detections(spark, data_dir))


FILTER_TARGET_CLASSES_SQL = (
    f"{LABEL_DETECTIONS_SQL} WHERE label IN {TARGET_CLASSES_SQL}"
)


def round_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round bounding box coordinates to integer pixels using half-even rounding."""
    return detections.round_boxes(read_table(spark, data_dir, "detections")).distinct()


ROUND_BOXES_SQL = f"""
SELECT DISTINCT * REPLACE ({format_each("round_even({0}, 0)::INT AS {0}", CORNERS)}) FROM detections
"""


def translate_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate unrounded bounding boxes from crop coordinates to full-frame coordinates."""
    tables = read_tables(spark, data_dir, "detections", "cameras")
    return detections.translate_boxes(*tables).distinct()


TRANSLATE_BOXES_SQL = f"""
SELECT DISTINCT camera_id, frame_id, det_idx, class_id, {_TRANSLATED_CORNERS}
FROM detections JOIN cameras ON camera_id = id WHERE {IS_VALID_CROP}
"""


def place_detections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return target detections with labels and full-frame boxes, and publish unknown class ids."""
    detections_df, classes_df, cameras_df = read_tables(
        spark, data_dir, "detections", "object_classes", "cameras"
    )
    output = output or new_folder(spark, "detections")
    publish(
        detections.unknown_classes(detections_df, classes_df),
        f"{output}/unknown_classes",
    )
    return detections.to_full_frame_detections(detections_df, classes_df, cameras_df)


PLACE_DETECTIONS_SQL = f"""
SELECT frame_id, det_idx, camera_id, label, {_TRANSLATED_CORNERS}
FROM ({ROUND_BOXES_SQL}) JOIN object_classes USING (class_id) JOIN cameras ON camera_id = id
WHERE label IN {TARGET_CLASSES_SQL} AND {IS_VALID_CROP}
"""


def class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections, frames and cameras per class, including non-target classes."""
    return detections.class_detection_stats(
        *read_tables(spark, data_dir, "detections", "object_classes")
    )


CLASS_CENSUS_SQL = f"""
SELECT class_id, label, coalesce(label IN {TARGET_CLASSES_SQL}, false) AS is_target,
       count(det_idx) AS n_detections, count(DISTINCT frame_id) AS n_frames,
       count(DISTINCT camera_id) AS n_cameras
FROM (SELECT DISTINCT * FROM detections) FULL JOIN object_classes USING (class_id) GROUP BY ALL
"""


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_tables(
        spark, data_dir, "frames", "detections", "object_classes", "cameras"
    )
    return detection_captures(*tables)


def _explode_by_class(
    captures_df: DataFrame, map_col: str, value_col: str
) -> DataFrame:
    entries = F.explode_outer(map_col).alias("label", value_col)
    return captures_df.select("frame_id", "camera_id", entries).filter(
        "label IS NOT NULL"
    )


_INGESTED_FRAMES = f"""
ingested AS (
    SELECT DISTINCT frame_id, camera_id, captured_at, crop_list
    FROM frames JOIN {ACTIVE_CAMERAS} ON camera_id = id WHERE {IS_VALID_CROP}),
classes AS (
    SELECT frame_id, camera_id, label, min(det_idx) AS place, count(*)::INT AS n,
           list([x1, y1, x2, y2] ORDER BY det_idx) AS boxes
    FROM (
        SELECT frame_id, f.camera_id, det_idx, label, {_TRANSLATED_CORNERS}
        FROM ingested f JOIN ({ROUND_BOXES_SQL}) USING (frame_id)
        JOIN object_classes USING (class_id) WHERE label IN {TARGET_CLASSES_SQL})
    GROUP BY ALL)"""


def count_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per frame and target class for active cameras."""
    return _explode_by_class(_captures(spark, data_dir), "counts", "n")


COUNT_LABELS_SQL = (
    f"WITH {_INGESTED_FRAMES} SELECT frame_id, camera_id, label, n FROM classes"
)


def collect_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect full-frame boxes per frame and target class for active cameras, in detection order."""
    return _explode_by_class(_captures(spark, data_dir), "boxes", "boxes")


COLLECT_BOXES_SQL = (
    f"WITH {_INGESTED_FRAMES} SELECT frame_id, camera_id, label, boxes FROM classes"
)


def result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialized result record for each frame's detections without writing it."""
    serialized_df = records.serialize(_captures(spark, data_dir))
    return serialized_df.select(
        "frame_id", "camera_id", "created_at", "labels", "bboxes"
    )


RESULT_RECORDS_SQL = f"""
WITH {_INGESTED_FRAMES}
SELECT frame_id, camera_id, captured_at AS created_at,
       concat('{{', string_agg('"' || label || '": ' || n, ', ' ORDER BY place), '}}') AS labels,
       concat('{{', string_agg('"' || label || '": ' || boxes::VARCHAR, ', ' ORDER BY place), '}}')
           AS bboxes
FROM ingested LEFT JOIN classes USING (frame_id, camera_id) GROUP BY ALL
"""
