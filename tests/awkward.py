"""Small edge-case tables that satisfy only the data model's minimum guarantees.

All data is synthetic, including the deliberately corrupted texts and files. Rows are skewed so that
camera 1 holds a third of them, and timestamps span a daylight saving time transition.
"""

import json
from datetime import datetime, timedelta
from random import Random

from curbsight.schemas import TARGET_CLASSES
from curbsight.vision.detector import COCO_CLASSES
from tests.support import frame, make_image, encode_png

START = datetime(2025, 3, 9, 1, 40)
TIMESTAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"

CAMERAS = [
    (1, "busy", "Main Street", [3, 1, 20, 14], 42.0, -8.0),
    (2, "twice", "King's Square", [0, 0, 9, 9], 42.004, -8.0),
    (3, "twice", "King's Square", [-3, -5, 30, 12], 42.008, -8.0),
    (4, "TWICE", "King's Square ", None, 42.0, -8.0),
    (5, None, ' a, "quoted" \\ lane ', [5, 5, 5, 9], 42.0126, -8.0),
    (6, None, None, [1, 1, 23, 15], 89.999, 10.0),
    (7, "", "", [], 89.999, -170.0),
    (8, "", "", [2, 2, 22, 15], 0.0, 179.999),
    (9, "lines", "two\nlines\r\nand a\rthird", [0, None, 9, 9], 0.0, -180.0),
    (10, "long", "улица " * 60, [100, 100, 120, 110], float("nan"), 1.0),
    (11, "slash", "North / South + 7%20 _results.json", [1, 2, 30, 40, 5], 91.0, 0.0),
    (12, "number", "007", [-9, -9, -2, -2], None, 3.0),
    (13, "shared a", "Shared Road", None, -0.001, -0.001),
    (14, "shared b", "Shared Road", [0, 0, 24, 16], -0.002, 0.001),
    (15, "#emoji", "\U0001f6a6 Junction", None, 42.0, float("inf")),
    (0, "NULL", "Ａ Junction", None, 42.001, -8.001),
    (-5, "negative", "__HIVE_DEFAULT_PARTITION__", None, 10.0, 10.0),
    (1 << 40, "wide", "main street", [1, 1, 21, 13], 42.0125, -8.003),
    (77, "idle", "Idle Lane", None, 42.002, -8.002),
]
_CAMERA_IDS = [camera[0] for camera in CAMERAS[:-1]] + [404] + [1] * 8

MALFORMED_LABELS = [
    "",
    " ",
    '{"car": 2',
    '{"car": 2} x',
    '{"car": 2}}',
    "{'car': 2}",
    '{"car": 02}',
]


def tables():
    """Return the rows of every input table, keyed by table name."""
    rng = Random(11)
    results = _results(rng)
    frames = _frames(rng)
    return {
        "cameras": CAMERAS,
        "results": results + _extreme_results(),
        "frames": frames,
        "detections": _detections(rng, frames),
        "object_classes": [
            *COCO_CLASSES.items(),
            (20, "Car"),
            (21, "car"),
            (22, "never seen"),
        ],
        "new_results": _new_results(rng),
        "new_cameras": [
            (1, "busy", "Again"),
            (2,),
            (2,),
            (3, None, "", [1, None], 1.5, None),
        ],
        "delete_requests": _delete_requests(results),
        "result_logs": _result_logs(rng, results),
        "frame_files": _frame_files(rng),
        "camera_configs": _camera_configs(),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[5:6] * 20
    return rng.sample(rows, len(rows))


def _random_capture_times(rng, count, step_seconds):
    """Yield (camera_id, timestamp) pairs, advancing each camera's time by a random step."""
    last_capture_times = dict.fromkeys(_CAMERA_IDS, START)
    for camera_id in rng.choices(_CAMERA_IDS, k=count):
        last_capture_times[camera_id] += timedelta(seconds=rng.choice(step_seconds))
        yield camera_id, last_capture_times[camera_id]


def _boxes(rng, classes, congested=False):
    def random_box():
        x = rng.choice([0, 1, 2, 12])
        y = rng.choice([0, 0, 1, 7])
        return [x, y, x + rng.choice([10, 10, 10, 8, 0, -2]), y + 10]

    boxes = {
        label: [random_box() for _ in range(rng.randint(1, 2))] for label in classes
    }
    sampled = {label: boxes[label] for label in rng.sample(classes, rng.randint(0, 2))}
    return sampled | (
        {"car": [random_box() for _ in range(rng.randint(9, 14))]} if congested else {}
    )


def _results(rng):
    step_seconds = [
        0,
        0,
        1,
        30,
        60,
        60,
        60,
        300,
        300.000001,
        900,
        900.000001,
        3600,
        7200,
        21_600,
    ]
    json_formats = [{}] * 6 + [{"separators": (",", ":")}, {"indent": 1}]
    rows, congested = [], {}
    for i, (camera_id, time) in enumerate(
        _random_capture_times(rng, 1500, step_seconds)
    ):
        congested[camera_id] = rng.random() < (
            0.85 if congested.get(camera_id) else 0.03
        )
        boxes = _boxes(
            rng, [*TARGET_CLASSES, "Car", "sports car"], congested[camera_id]
        )
        counts = {
            label: len(class_boxes) + (rng.random() < 0.02)
            for label, class_boxes in boxes.items()
        }
        labels = json.dumps(counts, **rng.choice(json_formats))
        bboxes = json.dumps(boxes, **rng.choice(json_formats))
        labels = rng.choice([labels] * 30 + [None, labels.replace("car", "c\\u0061r")])
        bboxes = rng.choice([bboxes] * 40 + [None, "", bboxes[:-1], bboxes + "}"])
        image = rng.choice([None, None, b"", b"\x00\xff"])
        row = (rng.choice([camera_id] * 40 + [None]), time, labels, bboxes, image)
        result_id = i * 3 + (1 << 35) * (i % 2)
        rows += [(result_id + offset, *row) for offset in range(1 + (i % 40 == 0))]
    return rng.sample(rows, len(rows))


def _extreme_results():
    """Return results near the Unix epoch with maximum counts and keys containing JSON syntax."""
    labels = json.dumps(dict.fromkeys(TARGET_CLASSES, 2**31 - 1))
    bboxes = json.dumps(
        {"car": [[-5, -5, 1920, 1080]], "bus": [], " a,b: }": [[1, 1, 2, 2]]}
    )
    times = [
        datetime(1970, 1, 1) + timedelta(seconds=step / 2) for step in range(-2, 2)
    ]
    return [(-100 - i, -(2**63), time, labels, bboxes) for i, time in enumerate(times)]


def _picture(rng):
    def random_object():
        x, y = rng.randrange(22), rng.randrange(14)
        return rng.choice([0, 1, 2, 2, 5, 8, 40]), x, y, x + rng.randint(1, 9), y + 4

    return make_image(16, 24, *[random_object() for _ in range(rng.randint(0, 5))])


def _frames(rng):
    rows = []
    step_seconds = [0, 10, 20, 30, 59.999999, 60, -45, 4000]
    for frame_id, (camera_id, time) in enumerate(
        _random_capture_times(rng, 400, step_seconds)
    ):
        row = frame(frame_id, camera_id, time, _picture(rng))
        data = row[-1]
        corrupt = [
            (None, 24, 3, data),
            (16, 24, 3, None),
            (16, 24, 3, data[1:]),
            (16, 72, 1, data),
        ]
        corrupt += [
            (-16, -24, 3, data),
            (0, 0, 3, b""),
            (2**31 - 1, 2**31 - 1, 3, data),
        ]
        rows.append(row[:3] + rng.choice([row[3:]] * 60 + corrupt))
    return _with_duplicates(rng, rows)


def _detections(rng, frames):
    frame_keys = sorted({row[:2] for row in frames}) + [(9001, 1), (9002, 404)]
    rows = [
        (*frame_key, detection_index, rng.choice([0, 1, 2, 5, 20, 21, 99]))
        + tuple(rng.randint(-6, 60) / 4 for _ in range(4))
        for frame_key in frame_keys
        for detection_index in range(rng.choice([0, 1, 3, 12]))
    ]
    return _with_duplicates(rng, rows)


def _new_results(rng):
    rows = []
    step_seconds = [0, 60, 300, 299.75, -86_400]
    for record_id, (camera_id, time) in enumerate(
        _random_capture_times(rng, 300, step_seconds)
    ):
        boxes = _boxes(rng, TARGET_CLASSES, rng.random() < 0.1).items()
        rows.append(
            (record_id, camera_id, time, [(k, len(v)) for k, v in boxes], list(boxes))
        )
    return _with_duplicates(rng, rows)


def _delete_requests(results):
    orphan_id = next(row[0] for row in results if row[1] is None)
    keys = [
        ("twice", None, None),
        ("", 0, 0),
        (None, None, None),
        ("long", 13, orphan_id),
    ]
    keys += [("missing", 4040, -1), (None, None, results[0][0]), (None, -5, None)]
    requests = [(table, *key) for table in ("cameras", "results") for key in keys]
    requests += [
        (None, "busy", 1, None),
        ("Cameras", "busy", 1, None),
        ("result", None, 1, None),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)] * 2


def _result_logs(rng, results):
    streets = {
        row[0]: row[2] for row in CAMERAS if row[2] is not None and "/" not in row[2]
    }
    streets[404] = "Gone Street"
    invalid_timestamps = [
        None,
        "2025-02-30_01-00-00",
        "2025-03-09_01-59-60",
        "2025-3-9_01-00-00",
    ]
    invalid_timestamps += [
        "2025-03-09_24-00-00",
        "2025-03-09 01:00:00",
        "2025-03-09_01-00-00\n",
    ]
    logs = {}
    for _, camera_id, time, labels, _, _ in results:
        if camera_id in streets and labels and time.day < 13 and rng.random() < 0.8:
            delay = timedelta(seconds=rng.choice([0, 5, 29, 30, 31, -1]))
            timestamp = (time - delay).strftime(TIMESTAMP_FORMAT)
            counts = dict(reversed(json.loads(labels).items()))
            record = {
                "timestamp": rng.choice([timestamp] * 60 + invalid_timestamps),
                "labels": rng.choice([counts] * 9 + [{"boat": 9}]),
                "bboxes": _boxes(rng, TARGET_CLASSES),
            }
            street = streets[camera_id]
            path = f"worker-{rng.randrange(2)}/data/{street}/{street}_results.json"
            logs.setdefault(path, []).extend([record] * rng.choice([1, 1, 1, 2]))
    files = [
        (path, json.dumps(log, indent=rng.choice([4, None])))
        for path, log in logs.items()
    ]
    text = files[0][1]
    edge_cases = ["", "[]", text[:-9], text + text, text + "]", text.replace('"', "'")]
    idle_path = "data/Idle Lane/Idle Lane_results.json"
    return files + [
        (f"w{i}/{idle_path}", content) for i, content in enumerate(edge_cases)
    ]


def _frame_files(rng):
    streets = [row[2] for row in CAMERAS if row[2] is not None] + ["Gone Street"]
    files = []
    for i in range(150):
        street = rng.choice(streets + ["Main Street"] * 6)
        valid = (
            f"{street}_{(START + timedelta(minutes=i)).strftime(TIMESTAMP_FORMAT)}.png"
        )
        invalid = [
            f"x{valid}",
            f"{valid}.png",
            valid.upper(),
            f"{street}_2025-02-29_00-00-00.png",
        ]
        png = encode_png(_picture(rng)[:, :, ::-1], filters=[i % 5])
        corrupt = [b"", b"feed offline", png[:-1], png[:-12], png[:60]]
        name = rng.choice([valid] * 20 + invalid)
        content = rng.choice([png] * 20 + corrupt)
        files.append((f"worker-{i}/data/{street}/{name}", content))
    return [*files, ("Main Street_2025-03-09_01-00-00.png", files[0][1])]


def _camera_configs():
    def config(cameras, **extra_fields):
        return json.dumps({"cameras": cameras, **extra_fields}, indent=2)

    newer = [
        config(
            {"Renamed": {"url": "twice"}, "Main Street": {"url": "busy"}},
            capture_interval=2,
        ),
        config(
            {
                "A": {"url": "new", "crop_bbox": [1, None]},
                "B": {"url": "new", "note": {}},
            }
        ),
        config(
            {"улица": {"url": "other", "crop_bbox": []}, "": {"url": ""}, "None": None}
        ),
        config(
            {
                "Idle Lane": {"url": "idle", "crop_bbox": [0, 0, 1, 1]},
                "Z": {"url": "other"},
            }
        ),
        '{"cameras": {"Twice": {"url": "first"}, "Once": {"url": null}, "Twice": {"url": "last"}}}',
        config({"Y": {"url": "other"}}, capture_interval=None, more=[{"cameras": 1}]),
        config(None),
        "{}",
    ]
    entry = {"Unsound": {"url": "busy"}}
    invalid = [
        config(entry)[:-1],
        config(entry) + "}",
        config(entry)[:-1] + ",}",
        "",
        "[]",
    ]
    invalid += [config(entry, capture_interval=interval) for interval in ("1", 1.5)]
    invalid_entries = [
        {"url": 5},
        {"url": ["x"]},
        {"crop_bbox": "1"},
        {"crop_bbox": [1.5]},
        7,
    ]
    invalid += [
        config(entry | {"Wrong": invalid_entry}) for invalid_entry in invalid_entries
    ]
    older = config(
        {"Older": {"url": "twice"}, "Kept": {"url": "wide", "crop_bbox": None}}
    )
    return [
        *[(f"site-{i}/config.json", START, text) for i, text in enumerate(newer)],
        *[(f"unsound-{i}/config.json", START, text) for i, text in enumerate(invalid)],
        ("zz/config.json", START - timedelta(days=1), older),
    ]
