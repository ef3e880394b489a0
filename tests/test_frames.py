"""Tests for frame decoding, cropping and detection against brute-force references."""

from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbsight.operators import frames
from curbsight.queries import frames as queries
from curbsight.sources.tables import Table
from curbsight.vision.detector import STUB_DETECTOR
from curbsight.vision.png import decode_png
from tests import brute_force
from tests.support import assert_same_rows, at, frame, make_image, table


def test_full_frame_detection(data):
    expected = [
        (row["frame_id"], row["camera_id"], index, class_id, *map(float, box))
        for row in brute_force.readable(data.rows("frames"))
        for index, (class_id, box) in enumerate(
            brute_force.painted_objects(brute_force.frame_to_array(row))
        )
    ]
    assert_same_rows(data.run(queries.detect_objects), expected)


def iter_croppable_frames(data):
    crops = brute_force.crops(data.rows("cameras"))
    for row in brute_force.readable(data.rows("frames")):
        if row["camera_id"] in crops:
            keys = row["frame_id"], row["camera_id"]
            yield keys, brute_force.frame_to_array(row), crops[row["camera_id"]]


def test_detection_within_crop_box(data):
    expected = [
        (*keys, label, len(boxes), boxes)
        for keys, image, crop in iter_croppable_frames(data)
        for label, boxes in brute_force.target_boxes(image, crop).items()
    ]
    assert_same_rows(data.run(queries.detect_in_region), expected)


def test_crops_are_zero_padded_and_stored(spark, data, output):
    expected = []
    for keys, image, crop in iter_croppable_frames(data):
        left, top, right, bottom = np.add(crop or [0, 0, *image.shape[1::-1]], 130)
        region = np.pad(image, ((130, 130), (130, 130), (0, 0)))[top:bottom, left:right]
        expected.append(
            (*keys, *region.shape[:2], sha256(region.tobytes()).hexdigest())
        )
    assert_same_rows(data.run(queries.crop_frames, output), expected)
    reconstructed = []
    for row in Table(spark, f"{output}/crops").read().collect():
        crop = np.zeros((row.crop_height, row.crop_width, 3), np.uint8)
        crop[row.pad_top :, row.pad_left :][: row.height, : row.width] = (
            brute_force.frame_to_array(row)
        )
        reconstructed.append((*row[:2], *crop.shape[:2], sha256(crop).hexdigest()))
    assert_same_rows(reconstructed, expected)


def test_oversized_crop_boxes_still_produce_rows(folder):
    boxes = {1: [0, 0, 27_000, 27_000], 2: [-(2**31)] * 2 + [2**31 - 1] * 2}
    folder.land(cameras=[(n, "u", "s", box) for n, box in boxes.items()])
    folder.land(frames=[frame(n, n, at(), make_image(1, 27_000)) for n in boxes])
    digest = sha256(make_image(1, 27_000))
    for _ in range(26_999):
        digest.update(bytes(81_000))
    expected = [(1, 1, 27_000, 27_000, digest.hexdigest()), (2, 2, None, None, None)]
    assert_same_rows(folder.run(queries.crop_frames), expected)


def test_crops_much_larger_than_frames_stay_aligned_with_keys(spark):
    images = [make_image(2, 2, (class_id, 0, 0, 1, 1)) for class_id in range(30)]
    frames_df = table(
        spark, "frames", [frame(n, 1, at(n), img) for n, img in enumerate(images)]
    )
    cameras = table(spark, "cameras", [(1, "u", "s", [0, 0, 3000, 2000])])
    first_pixels = frames.crop_frames(frames_df, cameras).select(
        "frame_id", F.substring("data", 1, 3)
    )
    assert_same_rows(first_pixels, [(n, bytes([0, n + 1, 255])) for n in range(30)])


def test_custom_detector_receives_only_crop_and_boxes_are_rounded_before_offset(spark):
    class ImageSizeDetector:
        class_names = {7: "bus", 8: "kite"}

        def load(self):
            return lambda images: [
                [[8, 0, 0, 1, 1], [7, 0.5, 1.5, *image.shape[1::-1]]]
                for image in images
            ]

    frames_df = table(
        spark, "frames", [frame(n, n, at(), make_image(60, 120)) for n in (1, 2, 3)]
    )
    crops = {1: [101, 50, 111, 58], 2: None, 3: [200, 0, 300, 10]}
    cameras = table(
        spark, "cameras", [(n, str(n), "s", crop) for n, crop in crops.items()]
    )
    assert_same_rows(
        frames.detect_in_region(frames_df, cameras, ImageSizeDetector()),
        [(1, 1, "bus", 1, [[101, 52, 111, 58]]), (2, 2, "bus", 1, [[0, 2, 120, 60]])],
    )


def test_detection_does_not_pad_oversized_crop_box(spark):
    frames_df = table(
        spark, "frames", [frame(1, 1, at(), make_image(8, 8, (2, 1, 2, 6, 7)))]
    )
    cameras = table(spark, "cameras", [(1, "u", "s", [-(2**31)] * 2 + [2**31 - 1] * 2)])
    detections = frames.detect_in_region(frames_df, cameras, STUB_DETECTOR)
    assert_same_rows(detections, [(1, 1, "car", 1, [[1, 2, 6, 7]])])


def test_detector_without_target_classes_returns_no_rows(odd):
    detections = frames.detect_in_region(
        odd.read("frames"), odd.read("cameras"), STUB_DETECTOR, ["tram"]
    )
    assert detections.isEmpty()


def test_image_files_are_decoded_or_get_error_status(spark, data, output):
    expected = []
    for file in data.rows("frame_files"):
        street, timestamp = brute_force.parse_picture_path(file["file_path"])
        image = decode_png(file["file_bytes"])
        outcome = ("bad_image" if timestamp else "bad_name", None, None, None)
        if timestamp and image is not None:
            outcome = ("ok", *image.shape[:2], sha256(image.tobytes()).hexdigest())
        expected.append((file["file_path"], street, timestamp, *outcome))
    assert {row[3] for row in expected} == {"ok", "bad_name", "bad_image"}
    assert_same_rows(data.run(queries.read_frames, output), expected)
    stored = Table(spark, f"{output}/frames").read()
    assert stored.filter(frames.is_readable() != (F.col("status") == "ok")).isEmpty()


def test_sampled_frames_are_written_as_jpegs_readable_by_independent_decoder(
    spark, odd, output
):
    images = odd.run(queries.encode_frame_images, output).collect()
    sampled = brute_force.ingested(odd.rows("frames"), odd.rows("cameras"))
    assert sorted(row.frame_id for row in images) == sorted(row[0] for row in sampled)

    stored = Table(spark, f"{output}/results").read().select("id", F.sha2("image", 256))
    assert_same_rows(stored, [(row.id, row.image_sha256) for row in images])
    streets = {camera["id"]: camera["street"] for camera in odd.rows("cameras")}
    for row in images:
        street = streets[row.camera_id]
        timestamp = row.captured_at.strftime(brute_force.TIMESTAMP_FORMAT)
        assert row.image_path == (
            None if street is None else f"data/{street}/{street}_{timestamp}.jpg"
        )

    originals = {row["frame_id"]: row for row in odd.rows("frames")}
    files = (
        spark.read.format("image")
        .load(f"{output}/pictures/*")
        .select("image.*")
        .collect()
    )
    decoded_by_name = {Path(file.origin).name: file for file in files}
    exported = [row for row in images if row.picture_path]
    assert 0 < len(exported) == len(decoded_by_name) < len(images)
    for row in exported:
        content = Path(output, "pictures", row.picture_path).read_bytes()
        assert sha256(content).hexdigest() == row.image_sha256
        decoded = brute_force.frame_to_array(
            decoded_by_name[Path(row.picture_path).name]
        )
        original = brute_force.frame_to_array(originals[row.frame_id])
        assert np.abs(decoded.astype(int) - original).mean() == pytest.approx(0, abs=4)
