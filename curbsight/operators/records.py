"""Build captures and convert them to the two ingest outputs: result rows and log records.

A *capture* has ``camera_id``, ``created_at``, the maps ``counts`` and ``boxes``, and two lineage
columns: a ``source`` such as ``frame`` and a ``source_key`` within that source. Both outputs keep
the lineage columns so that a rerun can identify rows it has already written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.boxes import counts_by_class
from curbsight.functions.json_text import to_stored_json
from curbsight.functions.paths import image_path, log_path
from curbsight.functions.times import format_timestamp
from curbsight.operators.cameras import select_camera_columns
from curbsight.operators.skew import lookup
from curbsight.schemas import BOX_MAP, COUNT_MAP

SOURCE_COLUMNS = ("source", "source_key")


def with_source_columns(df: DataFrame, source: str, key: Column) -> DataFrame:
    """Add the lineage columns ``source`` and ``source_key``."""
    return df.withColumns({"source": F.lit(source), "source_key": key.cast("string")})


def source_key_as_id(name: str) -> Column:
    """Cast ``source_key`` back to its numeric frame or record id, aliased as ``name``."""
    return F.col("source_key").cast("long").alias(name)


def frames_to_captures(frames: DataFrame, source: str = "frame") -> DataFrame:
    """Rename ``captured_at`` to ``created_at`` and add lineage columns keyed by ``frame_id``."""
    renamed = frames.withColumnRenamed("captured_at", "created_at")
    return with_source_columns(renamed, source, F.col("frame_id"))


def with_counts(captures: DataFrame) -> DataFrame:
    """Add ``counts``, the number of ``boxes`` per class."""
    return captures.withColumn("counts", counts_by_class(F.col("boxes")))


def records_to_captures(records: DataFrame) -> DataFrame:
    """Deduplicate ingest records by ``record_id`` and convert them to captures."""
    return with_source_columns(
        records.dropDuplicates(["record_id"]), "record", F.col("record_id")
    ).select(
        *SOURCE_COLUMNS,
        "camera_id",
        F.col("captured_at").alias("created_at"),
        F.map_from_entries("labels").alias("counts"),
        F.map_from_entries("bboxes").alias("boxes"),
    )


def serialize(captures: DataFrame) -> DataFrame:
    """Replace ``counts`` and ``boxes`` with the JSON string columns ``labels`` and ``bboxes``."""
    json_cols = {
        "labels": to_stored_json(F.col("counts")),
        "bboxes": to_stored_json(F.col("boxes")),
    }
    return captures.withColumns(json_cols).drop("counts", "boxes")


def deserialize(serialized: DataFrame) -> DataFrame:
    """Restore the ``counts`` and ``boxes`` maps in rows produced by :func:`serialize`."""
    map_cols = {
        "counts": F.from_json("labels", COUNT_MAP),
        "boxes": F.from_json("bboxes", BOX_MAP),
    }
    return serialized.withColumns(map_cols).drop("labels", "bboxes")


def log_records(captures: DataFrame, cameras: DataFrame) -> DataFrame:
    """Convert captures to log records. ``street`` is null if unknown or empty."""
    streets = select_camera_columns(cameras, "street").filter("street != ''")
    return lookup(captures, streets, "camera_id", "left").select(
        "street",
        format_timestamp(F.col("created_at")).alias("timestamp"),
        F.col("counts").alias("labels"),
        F.col("boxes").alias("bboxes"),
        *SOURCE_COLUMNS,
    )


def artifact_paths(records: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the log timestamp, image path and street log path for each ingest record."""
    street = F.col("street")
    captured_at = F.col("captured_at")
    unique_records = records.select("record_id", "camera_id", "captured_at").distinct()
    return lookup(
        unique_records, select_camera_columns(cameras, "street"), "camera_id"
    ).select(
        "record_id",
        "camera_id",
        format_timestamp(captured_at).alias("log_timestamp"),
        image_path(street, captured_at).alias("image_path"),
        log_path(street).alias("log_path"),
    )
