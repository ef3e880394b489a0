"""Jobs that append results from frames, video, image files, raw detections or ingest records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.operators import records
from curbsight.operators.cameras import select_camera_columns
from curbsight.operators.reports import averages_from_aggregates
from curbsight.plans import ingest
from curbsight.plans.ingest import IngestSettings
from curbsight.queries.detections import RESULT_RECORDS_SQL
from curbsight.queries.shared_sql import DISTINCT_RECORDS
from curbsight.sources.catalog import (
    read_table,
    read_tables,
    stream_table,
    prepare_output_folder,
)
from curbsight.streaming.ingest import LiveIngest, LiveVideoIngest
from curbsight.vision.detector import STUB_DETECTOR, Detector
from curbsight.workspace import new_folder

_STORED_COLUMNS = ("camera_id", "created_at", "labels", "bboxes")


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    detector: Detector = STUB_DETECTOR,
    interval_minutes: float = 1,
) -> DataFrame:
    """Run streaming ingestion on frames that arrived since the last run on ``output``."""
    cameras_df = read_table(spark, data_dir, "cameras")
    settings = IngestSettings(detector, interval_minutes)
    job = LiveIngest(cameras_df, output or new_folder(spark, "ingest"), settings)
    job.start(stream_table(spark, data_dir, "frames")).awaitTermination()
    return job.read().select(records.source_key_as_id("frame_id"), *_STORED_COLUMNS)


def ingest_live_video(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    detector: Detector = STUB_DETECTOR,
    interval_minutes: float = 1,
) -> DataFrame:
    """Run streaming ingestion on the available video segments, skipping corrupt ones."""
    cameras_df = read_table(spark, data_dir, "cameras")
    settings = IngestSettings(detector, interval_minutes)
    job = LiveVideoIngest(cameras_df, output or new_folder(spark, "ingest"), settings)
    job.start(stream_table(spark, data_dir, "video_segments")).awaitTermination()
    key_parts = F.split("source_key", "#").cast("array<long>")
    return job.read().select(
        key_parts[0].alias("segment_id"),
        key_parts[1].alias("frame_number"),
        *_STORED_COLUMNS,
    )


def ingest_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    detector: Detector = STUB_DETECTOR,
    interval_minutes: float = 1,
) -> DataFrame:
    """Ingest available frames in one batch, storing each sampled frame's pixels with its result."""
    stored_df = ingest.ingest_frames(
        *read_tables(spark, data_dir, "frames", "cameras"),
        output or new_folder(spark, "ingest"),
        IngestSettings(detector, interval_minutes, save_images=True),
    )
    digest = F.sha2("image", 256).alias("image_sha256")
    return stored_df.select(
        records.source_key_as_id("frame_id"), "id", *_STORED_COLUMNS, digest
    )


def ingest_frame_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    detector: Detector = STUB_DETECTOR,
) -> DataFrame:
    """Ingest image files: decode, look up the camera, crop, detect and append the results."""
    tables = read_tables(spark, data_dir, "frame_files", "cameras")
    stored_df = ingest.ingest_picture_files(
        *tables, output or new_folder(spark, "ingest"), detector
    )
    return stored_df.select(F.col("source_key").alias("file_path"), *_STORED_COLUMNS)


def ingest_detections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw model detections as results, including frames with no detections."""
    tables = read_tables(
        spark, data_dir, "frames", "detections", "object_classes", "cameras"
    )
    stored_df = ingest.ingest_detections(*tables, output or new_folder(spark, "ingest"))
    return stored_df.select(records.source_key_as_id("frame_id"), *_STORED_COLUMNS)


INGEST_DETECTIONS_SQL = RESULT_RECORDS_SQL


def ingest_and_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    detector: Detector = STUB_DETECTOR,
    interval_minutes: float = 1,
) -> DataFrame:
    """Ingest frames into the results table, then republish reports over existing and new rows."""
    frames_df = read_table(spark, data_dir, "frames")
    results_df = read_table(spark, data_dir, "results", extra_columns=True)
    cameras_df = read_table(spark, data_dir, "cameras", extra_columns=True)
    output = prepare_output_folder(spark, data_dir, output)
    settings = IngestSettings(detector, interval_minutes)
    return (
        ingest.ingest_and_report(frames_df, results_df, cameras_df, output, settings)
        .join(select_camera_columns(cameras_df, "street"), "camera_id")
        .withColumn("n_old", F.col("n_results") - F.col("n_new"))
        .select(
            "camera_id", "hour", "street", "n_old", "n_new", *averages_from_aggregates()
        )
    )


def serialize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each ingest record's counts and boxes to the results table's JSON format."""
    captures_df = records.records_to_captures(
        read_table(spark, data_dir, "new_results")
    )
    return records.serialize(captures_df).select(
        records.source_key_as_id("record_id"), *_STORED_COLUMNS
    )


SERIALIZE_RESULTS_SQL = f"""
SELECT record_id, camera_id, captured_at AS created_at, labels, bboxes FROM {DISTINCT_RECORDS}
"""


def insert_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append ingest records to the results table with new ids and return the inserted rows."""
    results_df = read_table(spark, data_dir, "results", extra_columns=True)
    new_results_df = read_table(spark, data_dir, "new_results")
    stored_df = ingest.insert_results(
        results_df, new_results_df, prepare_output_folder(spark, data_dir, output)
    )
    return stored_df.select(
        records.source_key_as_id("record_id"), "id", *_STORED_COLUMNS
    )
