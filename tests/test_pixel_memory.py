"""Tests that Python worker memory stays bounded regardless of how many images a task processes."""

import json
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbsight.operators import frames
from curbsight.plans.ingest import ingest_picture_files
from curbsight.queries.ingest import ingest_backfill, ingest_stream
from curbsight.vision.raster import pictures
from tests.support import at, frame, table

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
IMAGE_SHAPE = (256, 512, 3)
IMAGES_PER_TASK = 32
SMALL_BATCH_BYTES = 8 << 20


@pytest.fixture
def memory_reporter():
    """Return a detector that reports its task's allocated bytes as one car box's right edge."""

    class MemoryReporter:
        class_names = {2: "car"}

        def load(self):
            def model(images):
                return [[[2, 0, 0, tracemalloc.get_traced_memory()[0], 1]]] * len(
                    images
                )

            # A worker's first Arrow array imports pandas; keep that out of the measurement.
            pa.array([0])
            tracemalloc.start()
            weakref.finalize(model, tracemalloc.stop)
            return model

    return MemoryReporter()


def get_reported_bytes(results):
    return [json.loads(row.bboxes)["car"][0][2] for row in results.collect()]


def test_decoded_images_are_emitted_in_small_batches(spark):
    image_refs = []

    def make_live_count_image(_):
        image = np.full(
            IMAGE_SHAPE, 1 + sum(ref() is not None for ref in image_refs), np.uint8
        )
        image_refs.append(weakref.ref(image))
        return image

    files = spark.range(0, IMAGES_PER_TASK, numPartitions=1).withColumn(
        "file", F.lit(b"")
    )
    decoded = frames.decode_images(files, "file", make_live_count_image)
    live_counts = [
        first_byte[0]
        for (first_byte,) in decoded.select(F.substring("data", 1, 1)).collect()
    ]
    assert (
        len(live_counts) == IMAGES_PER_TASK
        and max(live_counts) * np.prod(IMAGE_SHAPE) < SMALL_BATCH_BYTES
    )


def test_image_files_are_passed_to_detector_in_small_batches(
    spark, output, memory_reporter
):
    n_files = IMAGES_PER_TASK * spark.sparkContext.defaultParallelism
    rows = [(f"{n}/s/s_2025-06-02_00-00-00.png", b"") for n in range(n_files)]
    tables = table(spark, "frame_files", rows), table(spark, "cameras", [(1, "u", "s")])
    image = np.zeros(IMAGE_SHAPE, np.uint8)
    used_bytes = get_reported_bytes(
        ingest_picture_files(*tables, output, memory_reporter, lambda _: image)
    )
    assert (
        len(used_bytes) == n_files and image.size < max(used_bytes) < SMALL_BATCH_BYTES
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_frames_are_read_only_views_of_arrow_batch(kind):
    data = pa.array([b"abc", b"defghi", None, b"", b"jkl"], kind)
    sizes = {"height": [1, 2, None, 0, 1], "width": [1, 1, None, 5, 1]}
    tall, missing, empty, last = pictures(
        pa.record_batch({**sizes, "data": data}).slice(1)
    )
    assert (tall.shape, missing, empty.shape) == ((2, 1, 3), None, (0, 5, 3))
    assert (tall.tobytes(), last.tobytes()) == (b"defghi", b"jkl")
    assert np.shares_memory(tall, np.frombuffer(data.buffers()[2], np.uint8))
    assert not tall.flags.writeable


@pytest.mark.parametrize("query", [ingest_stream, ingest_backfill])
def test_sampled_frames_are_passed_to_detector_in_small_batches(
    spark, folder, memory_reporter, query
):
    n_sampled = IMAGES_PER_TASK * spark.sparkContext.defaultParallelism
    image = np.zeros(IMAGE_SHAPE, np.uint8)
    frame_rows = [frame(n, 1, at(minutes=n), image) for n in range(n_sampled + 1)]
    folder.land(frames=frame_rows, cameras=[(1, "u", "s")])
    used_bytes = get_reported_bytes(folder.run(query, None, memory_reporter))
    assert (
        len(used_bytes) == n_sampled
        and image.size < max(used_bytes) < SMALL_BATCH_BYTES
    )


def test_detection_releases_previous_batch_when_processing_next(spark, memory_reporter):
    batch_size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    image_fields = {
        "height": 24,
        "width": 32,
        "n_channels": 3,
        "data": bytes(24 * 32 * 3),
    }
    frames_df = (
        spark.range(0, 3 * batch_size, numPartitions=1)
        .withColumns({name: F.lit(value) for name, value in image_fields.items()})
        .withColumn("crop_list", F.lit([0, 0, 8, 8]))
    )
    detections = frames.with_target_boxes(frames_df, memory_reporter).collect()
    assert [row.id for row in detections] == list(range(3 * batch_size))
    median_bytes = np.median([row.boxes["car"][0][2] for row in detections])
    assert 1 <= median_bytes / (batch_size * len(image_fields["data"])) < 1.25
