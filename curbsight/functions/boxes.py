"""Column expressions for crop boxes, bounding boxes and per-class detection summaries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def box_edges(box: Column) -> list[Column]:
    """Return left, top, right and bottom (null if missing), as longs to avoid overflow."""
    return [F.get(box, side).cast("long") for side in range(4)]


def is_valid_crop(crop: Column) -> Column:
    """Check that a crop box has four coordinates enclosing at least one pixel. Never null."""
    left, top, right, bottom = box_edges(crop)
    return F.coalesce(
        (F.size(crop) == 4) & (right > left) & (bottom > top), F.lit(False)
    )


def is_valid_or_null_crop(crop: Column) -> Column:
    """Check that a crop box is valid or null. A null crop means the full frame."""
    return crop.isNull() | is_valid_crop(crop)


def box_centre(box: Column) -> tuple[Column, Column]:
    """Return the unrounded centre of a box."""
    left, top, right, bottom = box_edges(box)
    return (left + right) / 2, (top + bottom) / 2


def box_area(box: Column) -> Column:
    """Return the area of a box."""
    left, top, right, bottom = box_edges(box)
    return (right - left) * (bottom - top)


def overlap(box_a: Column, box_b: Column) -> Column:
    """Return the intersection over union (IoU), or 0 if either box has a non-positive dimension."""
    a, b = ([edge.cast("double") for edge in box_edges(box)] for box in (box_a, box_b))
    width, height = (
        F.least(a[i + 2], b[i + 2]) - F.greatest(a[i], b[i]) for i in range(2)
    )
    area_sum = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1])
    inter_area = width * height
    return F.when(
        (width > 0) & (height > 0), inter_area / (area_sum - inter_area)
    ).otherwise(0.0)


def round_corners(corners: Sequence[Column]) -> list[Column]:
    """Round coordinates to integer pixels, rounding half to even."""
    return [F.rint(corner).cast("int") for corner in corners]


def translate_corners(corners: Sequence[Column], crop: Column) -> list[Column]:
    """Translate ``x1, y1, x2, y2`` from crop coordinates to full-frame coordinates.

    Round before translating: an odd offset would change the result of half-to-even rounding.
    """
    origin = [F.coalesce(F.get(crop, axis), F.lit(0)) for axis in range(2)]
    return [corner + offset for corner, offset in zip(corners, origin * 2)]


def boxes_by_class(objects: Column) -> Column:
    """Group an array of ``(label, box)`` into a map by label, preserving class and box order."""
    labels = F.array_distinct(objects["label"])
    boxes = F.transform(
        labels, lambda label: F.filter(objects, lambda o: o.label == label)["box"]
    )
    return F.map_from_arrays(labels, boxes)


def counts_by_class(boxes: Column) -> Column:
    """Count the boxes for each class in a class-to-boxes map."""
    return F.transform_values(boxes, lambda _, class_boxes: F.size(class_boxes))
