"""A pretrained single-stage object detector, loaded from an ONNX weights file."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

import numpy as np
from pyarrow.fs import FileSystem

from curbsight.vision.detector import COCO_CLASSES, Model

Network = Callable[[np.ndarray], np.ndarray]

# Input dimensions must be multiples of the stride. The padding is the grey value used in training.
_STRIDE = 32
_PADDING = 114


@dataclass(frozen=True)
class OnnxDetector:
    """Runs the network at ``weights``, a path or URI that the executors can read.

    The network takes RGB images of shape ``(n, 3, height, width)`` with values from 0 to 1. It
    returns ``(n, 4 + classes, candidates)``: each candidate's centre, width and height, then a
    score per class. Images are resized to fit its input, using ``max_side`` for dynamic dimensions.
    """

    weights: str
    class_names: Mapping[int, str] = field(default_factory=COCO_CLASSES.copy)
    min_confidence: float = 0.25
    max_overlap: float = 0.7
    max_side: int = 640

    def load(self) -> Model:
        """Load the network in a single-threaded session, since Spark runs a task on every core."""
        import onnxruntime

        fs, path = FileSystem.from_uri(self.weights)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        with fs.open_input_stream(path) as file:
            session = onnxruntime.InferenceSession(file.read(), options)
        (input_spec,) = session.get_inputs()
        shape = [dim if isinstance(dim, int) else None for dim in input_spec.shape]
        return partial(
            self.detect, lambda x: session.run(None, {input_spec.name: x})[0], shape
        )

    def detect(
        self,
        network: Network,
        input_shape: Sequence[int | None],
        images: Sequence[np.ndarray],
    ) -> list[np.ndarray]:
        """Return each image's detections in descending order of confidence.

        ``input_shape`` has None for each dynamic dimension.
        """
        fixed_batch_size, _, fixed_height, fixed_width = input_shape
        bounds = (fixed_height or self.max_side, fixed_width or self.max_side)
        resized = [_scale_to_fit(image, *bounds) for image in images]
        indexes_by_shape = defaultdict(list)
        for index, image in enumerate(resized):
            height, width = (side + -side % _STRIDE for side in image.shape[:2])
            indexes_by_shape[fixed_height or height, fixed_width or width].append(index)

        detections = {}
        for shape, indexes in indexes_by_shape.items():
            for batch in batched(indexes, fixed_batch_size or len(indexes)):
                inputs = np.full(
                    (fixed_batch_size or len(batch), 3, *shape), _PADDING, np.float32
                )
                for channels, index in zip(inputs, batch):
                    height, width, _ = resized[index].shape
                    channels[:, :height, :width] = resized[index].transpose(2, 0, 1)[
                        ::-1
                    ]
                for candidates, index in zip(network(inputs / 255), batch):
                    detections[index] = self._objects(
                        candidates, resized[index], images[index]
                    )
        return [detections[index] for index in range(len(images))]

    def _objects(
        self, candidates: np.ndarray, resized: np.ndarray, original: np.ndarray
    ) -> np.ndarray:
        confidence = candidates[4:].max(axis=0)
        confident = np.flatnonzero(confidence >= self.min_confidence)
        ranked = candidates.T[
            confident[np.argsort(-confidence[confident], kind="stable")]
        ]
        centres = ranked[:, :2]
        half_wh = ranked[:, 2:4] / 2
        boxes = np.hstack([centres - half_wh, centres + half_wh])
        classes = ranked[:, 4:].argmax(1)
        keep = _non_max_suppression(boxes, classes, self.max_overlap)
        size = np.tile(original.shape[1::-1], 2)
        resized_size = np.tile(resized.shape[1::-1], 2)
        return np.column_stack([classes, (boxes * size / resized_size).clip(0, size)])[
            keep
        ]


def _scale_to_fit(image: np.ndarray, max_height: int, max_width: int) -> np.ndarray:
    """Resize up or down to fit the bounds with bilinear interpolation, preserving aspect ratio."""
    scale = min(max_height / image.shape[0], max_width / image.shape[1])
    for _ in ("rows", "columns"):
        old_len = len(image)
        new_len = max(1, round(len(image) * scale))
        weight, lower = np.modf(
            ((np.arange(new_len) + 0.5) * old_len / new_len - 0.5).clip(min=0)
        )
        weight = weight[:, None, None]
        lower = lower.astype(int)
        upper = np.minimum(lower + 1, old_len - 1)
        image = (image[lower] * (1 - weight) + image[upper] * weight).swapaxes(0, 1)
    return image


def _non_max_suppression(
    boxes: np.ndarray, classes: np.ndarray, max_iou: float
) -> np.ndarray:
    """Return the keep mask from per-class NMS. Boxes must be sorted by descending confidence."""
    areas = (boxes[:, 2:] - boxes[:, :2]).prod(axis=1)
    keep = np.ones(len(boxes), bool)
    for index, box in enumerate(boxes[:-1]):
        if keep[index]:
            rest = slice(index + 1, None)
            overlap_wh = np.minimum(box[2:], boxes[rest, 2:]) - np.maximum(
                box[:2], boxes[rest, :2]
            )
            intersection = overlap_wh.clip(min=0).prod(axis=1)
            union = areas[index] + areas[rest] - intersection
            keep[rest] &= (classes[rest] != classes[index]) | (
                intersection <= max_iou * union
            )
    return keep
