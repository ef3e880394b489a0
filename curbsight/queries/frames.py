"""Standalone queries for each frame-processing step of ingestion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.operators import cameras, frames, sampling
from curbsight.operators.detections import to_full_frame_detections
from curbsight.operators.evaluation import evaluate_detections
from curbsight.operators.skew import lookup
from curbsight.plans.ingest import IngestSettings, export_frame_images
from curbsight.queries.shared_sql import ACTIVE_CAMERAS, IS_VALID_CROP
from curbsight.sources import pictures
from curbsight.sources.catalog import read_table, read_tables
from curbsight.sources.tables import publish
from curbsight.vision.detector import STUB_DETECTOR, Detector
from curbsight.workspace import new_folder


def camera_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cameras for ingestion: the latest camera for each video URL."""
    return cameras.camera_registry(read_table(spark, data_dir, "cameras"))


CAMERA_REGISTRY_SQL = (
    f"SELECT id AS camera_id, url, street, crop_list FROM {ACTIVE_CAMERAS}"
)


def attach_camera_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join frames to active cameras to add the camera's URL, street and crop box."""
    frames_df = (
        read_table(spark, data_dir, "frames").select(*sampling.FRAME_KEYS).distinct()
    )
    return lookup(frames_df, camera_registry(spark, data_dir), "camera_id")


ATTACH_CAMERA_PARAMS_SQL = f"""
SELECT DISTINCT camera_id, frame_id, captured_at, url, street, crop_list
FROM frames JOIN ({CAMERA_REGISTRY_SQL}) USING (camera_id)
"""


def frame_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input frame's ingest status with its camera's street and crop box."""
    status_df = frames.frame_ingest_status(
        *read_tables(spark, data_dir, "frames", "cameras")
    )
    return status_df.drop("captured_at")


FRAME_INTAKE_SQL = f"""
SELECT frame_id, camera_id, street, crop_list, count(*) AS n_copies, CASE
           WHEN id IS NULL THEN 'unknown_camera'
           WHEN id NOT IN (SELECT id FROM {ACTIVE_CAMERAS}) THEN 'superseded'
           WHEN NOT {IS_VALID_CROP} THEN 'bad_crop'
           WHEN height > 0 AND width > 0 AND n_channels = 3
                AND octet_length(data) = height::HUGEINT * width * 3 THEN 'ready'
           ELSE 'unreadable' END AS status
FROM frames LEFT JOIN cameras ON camera_id = id GROUP BY ALL
"""


def sample_frames(
    spark: SparkSession, data_dir: str, interval_minutes: float = 1
) -> DataFrame:
    """Downsample each camera's frames to at most one per interval (one minute by default)."""
    frames_df = read_table(spark, data_dir, "frames")
    return sampling.sample_frames(frames_df, timedelta(minutes=interval_minutes))


SAMPLE_FRAMES_SQL = """
WITH RECURSIVE clocks(camera_id, captured_at, kept) AS (
    SELECT camera_id, min(captured_at), false FROM frames GROUP BY camera_id
    UNION ALL
    SELECT c.camera_id, min(f.captured_at), true
    FROM clocks c JOIN frames f
    ON f.camera_id = c.camera_id AND f.captured_at >= c.captured_at + INTERVAL 60 SECONDS
    GROUP BY c.camera_id)
SELECT min(frame_id) AS frame_id, camera_id, captured_at
FROM clocks JOIN frames USING (camera_id, captured_at) WHERE kept GROUP BY ALL
"""


def read_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode image files into a frames table and return each frame's status and digest."""
    decoded_df = pictures.read_frames(read_table(spark, data_dir, "frame_files"))
    stored_df = publish(decoded_df, f"{output or new_folder(spark, 'frames')}/frames")
    digest = F.sha2("data", 256).alias("pixel_sha256")
    return stored_df.select(
        "file_path", "street", "captured_at", "status", "height", "width", digest
    )


def crop_frames(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each frame cropped to its camera's crop box and return crop dimensions and digests."""
    cropped_df = frames.crop_frames(*read_tables(spark, data_dir, "frames", "cameras"))
    stored_df = publish(cropped_df, f"{output or new_folder(spark, 'crops')}/crops")
    size_cols = [
        F.col(f"crop_{dim}").try_cast("int").alias(dim) for dim in ("height", "width")
    ]
    digest = frames.crop_digest().alias("pixel_sha256")
    return stored_df.select("frame_id", "camera_id", *size_cols, digest)


def detect_objects(
    spark: SparkSession, data_dir: str, detector: Detector = STUB_DETECTOR
) -> DataFrame:
    """Run a detector on full frames and return each object's class id and bounding box."""
    return frames.detect_objects(read_table(spark, data_dir, "frames"), detector)


def detect_in_region(
    spark: SparkSession, data_dir: str, detector: Detector = STUB_DETECTOR
) -> DataFrame:
    """Detect target objects inside each camera's crop box and return counts and boxes per class."""
    return frames.detect_in_region(
        *read_tables(spark, data_dir, "frames", "cameras"), detector
    )


def evaluate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate detections per camera and class against ground-truth objects drawn in the frames."""
    frames_df, detections_df, classes_df, cameras_df = read_tables(
        spark, data_dir, "frames", "detections", "object_classes", "cameras"
    )
    return evaluate_detections(
        frames_df,
        cameras_df,
        to_full_frame_detections(detections_df, classes_df, cameras_df),
        STUB_DETECTOR,
    )


def encode_frame_images(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    detector: Detector = STUB_DETECTOR,
    interval_minutes: float = 1,
) -> DataFrame:
    """Ingest frames, saving each as a JPEG in its result row and in its street's image folder."""
    stored_df = export_frame_images(
        *read_tables(spark, data_dir, "frames", "cameras"),
        output or new_folder(spark, "images"),
        IngestSettings(detector, interval_minutes),
    )
    return stored_df.select(
        *sampling.FRAME_KEYS,
        "id",
        "image_path",
        "picture_path",
        F.octet_length("image").alias("image_bytes"),
        F.sha2("image", 256).alias("image_sha256"),
    )
