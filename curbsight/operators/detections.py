"""Convert raw model detections to labelled boxes in integer full-frame pixel coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.boxes import boxes_by_class, round_corners, translate_corners
from curbsight.operators.cameras import croppable_cameras
from curbsight.operators.skew import lookup
from curbsight.schemas import CORNERS, TARGET_CLASSES
from curbsight.workspace import materialize


def label_detections(detections: DataFrame, object_classes: DataFrame) -> DataFrame:
    """Add the ``label`` for each ``class_id``, or null if it is missing from ``object_classes``."""
    return lookup(detections, object_classes, "class_id", "left")


def keep_targets(
    detections: DataFrame, classes: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Filter to detections whose ``label`` exactly matches one of ``classes``."""
    return detections.filter(F.col("label").isin(*classes))


def round_boxes(detections: DataFrame) -> DataFrame:
    """Round box coordinates to integer pixels, rounding half to even."""
    return detections.withColumns(
        dict(zip(CORNERS, round_corners([*map(F.col, CORNERS)])))
    )


def translate_boxes(detections: DataFrame, cameras: DataFrame) -> DataFrame:
    """Translate boxes to full-frame coordinates, dropping unknown cameras and invalid crops."""
    translated_corners = translate_corners([*map(F.col, CORNERS)], F.col("crop_list"))
    with_crop = lookup(detections, croppable_cameras(cameras), "camera_id")
    return with_crop.withColumns(dict(zip(CORNERS, translated_corners))).drop(
        "crop_list"
    )


def to_full_frame_detections(
    detections: DataFrame, object_classes: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Return deduplicated target detections with class labels and full-frame coordinates."""
    targets = round_boxes(keep_targets(label_detections(detections, object_classes)))
    translated = translate_boxes(targets, cameras)
    return translated.select(
        "frame_id", "det_idx", "camera_id", "label", *CORNERS
    ).distinct()


def with_frame_boxes(
    frames: DataFrame, detections: DataFrame, object_classes: DataFrame
) -> DataFrame:
    """Add ``boxes``, a map of target detections by class. ``frames`` must include ``crop_list``.

    Classes and boxes are ordered by ``det_idx``. A frame without targets gets an empty map.
    """
    targets = round_boxes(keep_targets(label_detections(detections, object_classes)))
    sorted_detections = F.sort_array(
        F.collect_set(F.struct("det_idx", "label", *CORNERS))
    )
    by_frame = targets.groupBy("frame_id").agg(sorted_detections.alias("_found"))

    def translate_detection(detection: Column) -> Column:
        corners = translate_corners(
            [detection[name] for name in CORNERS], F.col("crop_list")
        )
        return F.struct(detection.label.alias("label"), F.array(*corners).alias("box"))

    return (
        frames.join(by_frame, "frame_id", "left")
        .withColumn(
            "_objects",
            F.transform(F.coalesce("_found", F.array()), translate_detection),
        )
        .withColumn("boxes", boxes_by_class(F.col("_objects")))
        .drop("_found", "_objects")
    )


def find_orphan_detections(
    detections: DataFrame, object_classes: DataFrame, frames: DataFrame
) -> DataFrame:
    """Return distinct orphan detections with a ``reason`` of ``unknown_frame`` or ``unknown_class``.

    Missing frames are found by an anti join on ids alone. As long as there are few of them, only
    the orphan rows are shuffled.
    """
    referenced_ids, known_ids = (
        df.select("frame_id").distinct() for df in (detections, frames)
    )
    missing_ids = materialize(
        referenced_ids.join(known_ids, "frame_id", "anti").withColumn(
            "lost", F.lit(True)
        )
    )
    reason = F.when(F.col("lost"), "unknown_frame").when(
        F.col("label").isNull(), "unknown_class"
    )
    return (
        lookup(
            label_detections(detections, object_classes),
            missing_ids,
            "frame_id",
            "left",
        )
        .select(*detections.columns, reason.alias("reason"))
        .filter("reason IS NOT NULL")
        .distinct()
    )


def unknown_classes(detections: DataFrame, object_classes: DataFrame) -> DataFrame:
    """Count the distinct detections for each ``class_id`` missing from ``object_classes``."""
    return (
        lookup(detections, object_classes, "class_id", "anti")
        .groupBy("class_id")
        .agg(F.count_distinct("frame_id", "det_idx").alias("n_detections"))
    )


def class_detection_stats(
    detections: DataFrame,
    object_classes: DataFrame,
    classes: Sequence[str] = TARGET_CLASSES,
) -> DataFrame:
    """Return exact detection, frame and camera counts for every class in either input table."""
    measures = {
        "n_detections": F.count_distinct("frame_id", "det_idx"),
        "n_frames": F.count_distinct("frame_id"),
        "n_cameras": F.count_distinct("camera_id"),
    }
    is_target = F.coalesce(F.col("label").isin(*classes), F.lit(False))
    return (
        detections.groupBy("class_id")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(object_classes, "class_id", "full")
        .select("class_id", "label", is_target.alias("is_target"), *measures)
        .fillna(0, list(measures))
    )
