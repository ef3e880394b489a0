"""Naive row-by-row reference implementations of the jobs that can't be expressed in SQL."""

import json
from datetime import datetime, timedelta

import numpy as np

from curbsight.schemas import TARGET_CLASSES
from curbsight.vision.detector import COCO_CLASSES

TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"


def distinct(rows, key):
    return list({row[key]: row for row in rows}.values())


def active(cameras):
    return distinct(sorted(cameras, key=lambda camera: camera["id"]), "url")


def is_valid_crop(crop):
    if crop is None:
        return True
    return (
        len(crop) == 4 and None not in crop and crop[2] > crop[0] and crop[3] > crop[1]
    )


def crops(cameras):
    return {
        row["id"]: row["crop_list"]
        for row in cameras
        if is_valid_crop(row["crop_list"])
    }


def unambiguous_cameras_by_street(cameras):
    streets = [camera["street"] for camera in active(cameras)]
    return {
        row["street"]: row
        for row in active(cameras)
        if streets.count(row["street"]) == 1
    }


def readable(frames):
    return [
        frame
        for frame in distinct(frames, "frame_id")
        if None not in frame.values()
        and min(frame["height"], frame["width"]) > 0
        and frame["n_channels"] == 3
        and len(frame["data"]) == frame["height"] * frame["width"] * 3
    ]


def frame_to_array(frame):
    return np.frombuffer(frame["data"], np.uint8).reshape(
        frame["height"], frame["width"], 3
    )


def throttle(frames, interval_seconds=60):
    """Return the frames that pass per-camera throttling when processed in input order."""
    interval_starts, retained = {}, []
    for frame in frames:
        interval_start = interval_starts.setdefault(
            frame["camera_id"], frame["captured_at"]
        )
        if frame["captured_at"] - interval_start >= timedelta(seconds=interval_seconds):
            interval_starts[frame["camera_id"]] = frame["captured_at"]
            retained.append(frame)
    return retained


def sort_by_capture_time(frames):
    return sorted(frames, key=lambda frame: (frame["captured_at"], frame["frame_id"]))


def frame_keys(frames):
    return [
        (frame["frame_id"], frame["camera_id"], frame["captured_at"])
        for frame in frames
    ]


def painted_objects(image, crop=None):
    """Return the class id and full-frame bounding box of each colour in the crop with red = 255."""
    points_by_colour = {}
    for y, x in np.argwhere(image[:, :, 2] == 255).tolist():
        if crop is None or (crop[0] <= x < crop[2] and crop[1] <= y < crop[3]):
            points_by_colour.setdefault(tuple(image[y, x].tolist()), []).append((x, y))
    detections = []
    for (_, green, _), points in sorted(points_by_colour.items()):
        xs, ys = zip(*points)
        detections.append((green - 1, [min(xs), min(ys), max(xs) + 1, max(ys) + 1]))
    return detections


def target_boxes(image, crop):
    boxes = {}
    for class_id, box in painted_objects(image, crop):
        if COCO_CLASSES.get(class_id) in TARGET_CLASSES:
            boxes.setdefault(COCO_CLASSES[class_id], []).append(box)
    return boxes


def expected_result_json(image, crop):
    boxes = target_boxes(image, crop)
    return json.dumps(
        {label: len(class_boxes) for label, class_boxes in boxes.items()}
    ), json.dumps(boxes)


def ingested(frames, cameras, interval_seconds=60):
    """Return the expected ingest rows as (frame_id, camera_id, captured_at, labels, bboxes)."""
    crop_by_camera = crops(active(cameras))
    valid_frames = [
        frame for frame in readable(frames) if frame["camera_id"] in crop_by_camera
    ]
    retained = throttle(sort_by_capture_time(valid_frames), interval_seconds)
    return [
        (
            *keys,
            *expected_result_json(
                frame_to_array(frame), crop_by_camera[frame["camera_id"]]
            ),
        )
        for keys, frame in zip(frame_keys(retained), retained)
    ]


def parse_timestamp(text):
    try:
        parsed = datetime.strptime(text or "", TIMESTAMP_FORMAT)
    except ValueError:
        return None
    return parsed if parsed.strftime(TIMESTAMP_FORMAT) == text else None


def parse_picture_path(path):
    """Parse (street, timestamp) from an image path, with None for a missing or invalid part."""
    *folders, name = path.split("/")
    street = folders[-1] if folders else None
    timestamp = name[-23:-4]
    return street, (
        parse_timestamp(timestamp)
        if folders and name == f"{street}_{timestamp}.png"
        else None
    )


def try_parse_json(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def parse_config_entries(configs):
    """Yield (path, street, url, crop, interval) for each entry in the valid config files."""

    def is_type_or_none(value, expected_type):
        return value is None or type(value) is expected_type

    def is_valid_entry(entry):
        return is_type_or_none(entry, dict) and (
            not entry
            or is_type_or_none(entry.get("url"), str)
            and is_type_or_none(entry.get("crop_bbox"), list)
            and all(
                is_type_or_none(coord, int) for coord in entry.get("crop_bbox") or []
            )
        )

    for file in configs:
        config = try_parse_json(file["file_text"])
        if not isinstance(config, dict) or not isinstance(config.get("cameras"), dict):
            continue
        interval = config.get("capture_interval")
        if is_type_or_none(interval, int) and all(
            map(is_valid_entry, config["cameras"].values())
        ):
            for street, entry in config["cameras"].items():
                url = (entry or {}).get("url")
                crop = (entry or {}).get("crop_bbox")
                yield file["file_path"], street, url, crop, interval
