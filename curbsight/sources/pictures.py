"""Read and write frame images, named ``STREET/STREET_STAMP`` by street and capture time."""

from collections.abc import Iterator
from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.paths import (
    parent_folder_name,
    timestamp_from_image_path,
    safe_folder_name,
)
from curbsight.functions.times import format_timestamp
from curbsight.operators.frames import Decoder, decode_images
from curbsight.operators.skew import repartition_small_input
from curbsight.sources import files
from curbsight.vision.png import decode_png


def parse_picture_paths(frame_files: DataFrame) -> DataFrame:
    """Add ``street`` from the directory and ``captured_at`` from the filename (null if invalid)."""
    path = F.col("file_path")
    return frame_files.withColumns(
        {
            "street": parent_folder_name(path),
            "captured_at": timestamp_from_image_path(path),
        }
    )


def read_frames(frame_files: DataFrame, decoder: Decoder = decode_png) -> DataFrame:
    """Decode one frame per file, with a ``status`` of ``bad_name``, ``bad_image`` or ``ok``.

    The pixel columns are null unless the status is ``ok``.
    """
    has_valid_name = F.col("captured_at").isNotNull()
    status = (
        F.when(~has_valid_name, "bad_name")
        .when(F.col("data").isNull(), "bad_image")
        .otherwise("ok")
    )
    decoder_input = parse_picture_paths(
        repartition_small_input(frame_files)
    ).withColumn("file_bytes", F.when(has_valid_name, F.col("file_bytes")))
    return decode_images(decoder_input, "file_bytes", decoder).withColumn(
        "status", status
    )


def with_picture_path(images: DataFrame) -> DataFrame:
    """Add a relative ``picture_path`` built from ``street``, ``captured_at`` and ``frame_id``.

    The frame ID avoids collisions between cameras on one street. A missing street gives a null path.
    """
    name = F.format_string(
        "/%s_%d.jpg", format_timestamp(F.col("captured_at")), "frame_id"
    )
    return images.withColumn(
        "picture_path", F.concat(safe_folder_name(F.col("street")), name)
    )


def write_picture_files(images: DataFrame, output_dir: str) -> int:
    """Write each ``image`` to its ``picture_path`` under ``output_dir`` and return the file count.

    Files are written on the executors. Writes are idempotent: a retried task overwrites its files.
    """
    uri = files.qualify_path(images.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["picture_path"].to_pylist()]
            for street_dir in set(map(dirname, paths)):
                fs.create_dir(street_dir)
            for path, image in zip(paths, batch["image"]):
                with fs.open_output_stream(path) as file:
                    file.write(image.as_buffer())
            yield batch.select(["picture_path"])

    valid_images = images.select("picture_path", "image").dropna()
    return valid_images.mapInArrow(write_partition, "picture_path string").count()
