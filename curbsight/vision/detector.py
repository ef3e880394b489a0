"""The object detector interface used by ingest, and a stub detector for synthetic images."""

from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

import numpy as np

# Maps BGR images to one detection array each, with rows of (class id, x1, y1, x2, y2).
Model = Callable[[Sequence[np.ndarray]], Sequence[np.ndarray]]

# The first classes of the COCO dataset, with the ids that most detectors use.
COCO_CLASSES = {
    0: "person",
    1: "bicycle",
    2: "car",
    3: "motorcycle",
    4: "airplane",
    5: "bus",
    6: "train",
    7: "truck",
    8: "boat",
}


class Detector(Protocol):
    """A picklable model specification. Each task loads the model once for batch inference."""

    class_names: Mapping[int, str]

    def load(self) -> Model:
        """Load the model on an executor."""


class PaintedObjectDetector:
    """Detects colour-coded objects in synthetic images, so ingest can run without trained weights.

    Each distinct colour with a red channel of 255 is one object, with a half-open bounding box
    around its pixels. The green channel is the class id plus 1. Each image's detections are
    sorted by blue, then green.
    """

    class_names = COCO_CLASSES

    def load(self) -> Model:
        """Return the stub model, which has no weights to load."""
        return _find_painted_objects


STUB_DETECTOR = PaintedObjectDetector()


def _find_painted_objects(pictures: Sequence[np.ndarray]) -> list[np.ndarray]:
    pixels = np.concatenate([image.reshape(-1, 3) for image in pictures])
    heights, widths = np.array([image.shape[:2] for image in pictures]).T
    image_offsets = np.cumsum(heights * widths) - heights * widths

    foreground = np.flatnonzero(pixels[:, 2] == 255)
    image_indexes = np.searchsorted(image_offsets, foreground, "right") - 1
    y, x = np.divmod(foreground - image_offsets[image_indexes], widths[image_indexes])
    keys = (image_indexes * 256 + pixels[foreground, 0]) * 256 + pixels[foreground, 1]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    points = np.column_stack([x, y])[order]

    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    min_xy = np.minimum.reduceat(points, starts)
    max_xy = np.maximum.reduceat(points, starts)
    detections = np.column_stack([keys[starts] % 256 - 1, min_xy, max_xy + 1]).astype(
        float
    )
    return np.split(
        detections, np.searchsorted(keys[starts] >> 16, np.arange(1, len(pictures)))
    )
