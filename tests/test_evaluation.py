"""Tests for evaluating detections against the ground-truth objects in synthetic frames."""

from collections import Counter, defaultdict

from curbsight.queries.detections import PLACE_DETECTIONS_SQL
from curbsight.queries.frames import evaluate_detector
from tests import brute_force
from tests.support import assert_same_rows, at, frame, make_image
from tests.test_frames import iter_croppable_frames


def overlap(a, b):
    width = min(a[2], b[2]) - max(a[0], b[0])
    height = min(a[3], b[3]) - max(a[1], b[1])
    area_sum = sum((box[2] - box[0]) * (box[3] - box[1]) for box in (a, b))
    return width * height / (area_sum - width * height) if min(width, height) > 0 else 0


def test_metrics_match_per_frame_brute_force(data):
    predictions = defaultdict(lambda: defaultdict(list))
    for frame_id, _, _, label, *box in sorted(
        data.sql(PLACE_DETECTIONS_SQL).fetchall()
    ):
        predictions[frame_id][label].append(box)
    frame_counts = Counter()
    totals = defaultdict(Counter)
    for (frame_id, camera_id), image, crop in iter_croppable_frames(data):
        frame_counts[camera_id] += 1
        ground_truth = brute_force.target_boxes(image, crop)
        for label in ground_truth.keys() | predictions[frame_id].keys():
            unmatched, pred_boxes = (
                ground_truth.get(label, []),
                predictions[frame_id][label],
            )
            counts = totals[camera_id, label]
            counts.update(
                true=len(unmatched),
                guessed=len(pred_boxes),
                off=abs(len(unmatched) - len(pred_boxes)),
            )
            for pred_box in pred_boxes:
                ious = [overlap(pred_box, box) for box in unmatched]
                if max(ious, default=0) >= 0.5:
                    unmatched.pop(ious.index(max(ious)))
                    counts["matched"] += 1

    def compute_metrics(camera_id, counts):
        precision_recall = [
            counts["matched"] / counts[key] if counts[key] else None
            for key in ("guessed", "true")
        ]
        n_frames = frame_counts[camera_id]
        return (
            n_frames,
            counts["true"],
            counts["guessed"],
            counts["matched"],
            *precision_recall,
            counts["off"] / n_frames,
        )

    expected = [
        (*key, *compute_metrics(key[0], counts)) for key, counts in totals.items()
    ]
    assert_same_rows(data.run(evaluate_detector), expected)


def test_iou_tie_picks_first_object_and_objects_match_at_most_once(folder):
    two_car_image = make_image(4, 8, (2, 0, 0, 2, 2), (2, 2, 0, 4, 2))
    folder.land(
        cameras=[(1,)],
        object_classes=[(2, "car"), (5, "bus")],
        frames=[frame(1, 1, at(), two_car_image), frame(2, 1, at(), make_image(4, 8))],
        detections=[
            (1, 1, 0, 2, 0, 0, 4, 2),
            (1, 1, 1, 2, 0, 0, 2, 2),
            (2, 1, 0, 5, 1, 1, 1, 1),
        ],
    )
    assert_same_rows(
        folder.run(evaluate_detector),
        [(1, "car", 2, 2, 2, 1, 0.5, 0.5, 0.0), (1, "bus", 2, 0, 1, 0, 0.0, None, 0.5)],
    )
