"""Maintenance jobs and data quality checks for the cameras and results tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.operators.changes import CAMERA_DELETION, RESULT_DELETION, Deletion
from curbsight.plans import maintenance
from curbsight.queries.shared_sql import TARGET_CLASSES_SQL
from curbsight.sources.catalog import read_table, prepare_output_folder
from curbsight.workspace import new_folder

_PLACEMENT_COLUMNS = ("street", "crop_list", "latitude", "longitude")


def _read_inputs(
    spark: SparkSession, data_dir: str, target_table: str, other_table: str
) -> list[DataFrame]:
    """Read two tables, preserving the target's extra columns because its rows are rewritten."""
    target_df = read_table(spark, data_dir, target_table, extra_columns=True)
    return [target_df, read_table(spark, data_dir, other_table)]


def _apply_deletes(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    deletion: Deletion,
    **keys: object,
) -> DataFrame:
    """Delete rows by the given keys, or apply pending delete requests if no key is set."""
    target_df = read_table(spark, data_dir, deletion.table, extra_columns=True)
    output = prepare_output_folder(spark, data_dir, output)
    if any(key is not None for key in keys.values()):
        return maintenance.apply_one_deletion(target_df, deletion, output, **keys)
    requests_df = read_table(spark, data_dir, "delete_requests")
    return maintenance.apply_deletions(target_df, requests_df, deletion, output)


def insert_cameras(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert pending cameras with new ids and return all cameras, marked as new or existing."""
    cameras_df, requests_df = _read_inputs(spark, data_dir, "cameras", "new_cameras")
    output = prepare_output_folder(spark, data_dir, output)
    existing_ids_df = cameras_df.select("id", F.col("id").alias("existing_id"))
    updated_df = maintenance.insert_cameras(cameras_df, requests_df, output)
    metadata_df = updated_df.select("id", "request_id", "url", *_PLACEMENT_COLUMNS)
    return metadata_df.join(existing_ids_df, "id", "left").selectExpr(
        "if(existing_id IS NULL, 'new', 'existing') AS origin",
        "coalesce(existing_id, request_id) AS source_id",
        "id",
        "url",
        *_PLACEMENT_COLUMNS,
    )


def delete_cameras(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
    camera_id: int | None = None,
) -> DataFrame:
    """Delete cameras by key, or by delete requests if no key is set; return the remaining rows."""
    remaining_df = _apply_deletes(
        spark, data_dir, output, CAMERA_DELETION, url=url, camera_id=camera_id
    )
    return remaining_df.select("id", "url", *_PLACEMENT_COLUMNS)


DELETE_CAMERAS_SQL = """
SELECT * FROM cameras c WHERE NOT EXISTS (
    SELECT * FROM delete_requests d
    WHERE applies_to = 'cameras' AND (nullif(d.url, '') = c.url OR nullif(d.camera_id, 0) = c.id))
"""


def delete_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    camera_id: int | None = None,
    result_id: int | None = None,
) -> DataFrame:
    """Delete results by key, or by delete requests if no key is set; return the remaining rows."""
    keys = {"camera_id": camera_id, "result_id": result_id}
    remaining_df = _apply_deletes(spark, data_dir, output, RESULT_DELETION, **keys)
    return remaining_df.select("id", "camera_id", "created_at", "labels", "bboxes")


DELETE_RESULTS_SQL = """
SELECT * EXCLUDE (image) FROM results r WHERE NOT EXISTS (
    SELECT * FROM delete_requests d WHERE applies_to = 'results'
    AND (nullif(d.camera_id, 0) = r.camera_id OR nullif(d.result_id, 0) = r.id))
"""


def read_camera_config(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load camera config files as one row per file and street, and report invalid files."""
    configs_df = read_table(spark, data_dir, "camera_configs")
    entries_df = maintenance.load_camera_configs(
        configs_df, output or new_folder(spark, "configs")
    )
    return entries_df.drop("modified_at")


def merge_camera_config(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the configured cameras by URL and return all cameras with their merge action."""
    tables = _read_inputs(spark, data_dir, "cameras", "camera_configs")
    merged_df = maintenance.merge_camera_configs(
        *tables, prepare_output_folder(spark, data_dir, output)
    )
    existing_id = F.when(F.col("action") != "inserted", F.col("id")).alias(
        "existing_id"
    )
    return merged_df.select(existing_id, "url", "id", *_PLACEMENT_COLUMNS, "action")


def dedupe_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove duplicate results caused by retries and return the remaining rows with copy counts."""
    results_df = read_table(spark, data_dir, "results", extra_columns=True)
    deduped_df = maintenance.dedupe_results(
        results_df, prepare_output_folder(spark, data_dir, output)
    )
    return deduped_df.select("id", "camera_id", "created_at", "labels", "n_copies")


DEDUPE_RESULTS_SQL = """
SELECT min(id) AS id, camera_id, created_at, labels, count(*) AS n_copies
FROM results GROUP BY camera_id, created_at, labels, bboxes
"""


def audit_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine results that would break or distort reports and return their failed checks."""
    tables = _read_inputs(spark, data_dir, "results", "cameras")
    invalid_df = maintenance.audit_results(
        *tables, output or new_folder(spark, "audit")
    )
    return invalid_df.select("id", F.explode("faults").alias("fault"), "camera_id")


AUDIT_RESULTS_SQL = f"""
SELECT * FROM (
    SELECT id, unnest([
        if(camera_id IS NULL, 'no_camera', NULL),
        if(camera_id IS NOT NULL AND camera_id NOT IN (SELECT id FROM cameras),
           'unknown_camera', NULL),
        if(labels IS NULL, 'no_labels', NULL),
        if(bboxes IS NULL, 'no_bboxes', NULL),
        if(NOT json_valid(labels), 'bad_labels', NULL),
        if(NOT json_valid(bboxes), 'bad_bboxes', NULL),
        if(list_bool_or([k NOT IN {TARGET_CLASSES_SQL} FOR k IN map_keys(counts)]), 'stray_class', NULL),
        if(counts IS NOT NULL AND boxes IS NOT NULL AND list_bool_or([
               coalesce(counts[k], 0) <> coalesce(len(boxes[k]), 0)
               FOR k IN map_keys(counts) || map_keys(boxes)]), 'count_mismatch', NULL)
    ]) AS fault, camera_id
    FROM (
        SELECT *, try(labels::JSON::MAP(VARCHAR, INT)) AS counts,
               try(bboxes::JSON::MAP(VARCHAR, INT[][])) AS boxes
        FROM results))
WHERE fault IS NOT NULL
"""
