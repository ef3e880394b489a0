"""Evaluate model detections against ground truth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.boxes import overlap
from curbsight.operators.frames import croppable_frames, with_target_boxes
from curbsight.vision.detector import Detector
from curbsight.workspace import materialize


def evaluate_detections(
    frames: DataFrame,
    cameras: DataFrame,
    detections: DataFrame,
    reference_detector: Detector,
    iou_threshold: float = 0.5,
) -> DataFrame:
    """Compute precision, recall and mean absolute count error per camera and class.

    ``detections`` must use full-frame coordinates. Ground truth comes from running
    ``reference_detector`` on each croppable frame. In ``det_idx`` order, each detection is greedily
    matched to the unmatched ground-truth box of its class with the highest intersection over union
    (IoU), provided it is at least ``iou_threshold``. Ties go to the earlier box.
    """
    annotated = with_target_boxes(croppable_frames(frames, cameras), reference_detector)
    ground_truth = materialize(
        annotated.select("frame_id", "camera_id", "boxes").dropDuplicates(["frame_id"])
    )
    prediction = F.struct(
        "det_idx", "label", F.array("x1", "y1", "x2", "y2").alias("box")
    )
    predictions = detections.groupBy("frame_id").agg(
        F.sort_array(F.collect_list(prediction)).alias("guesses")
    )

    label = F.col("label")
    true_boxes = F.col("objects")
    pred_boxes = F.col("predictions")
    per_class = (
        ground_truth.join(predictions, "frame_id", "left")
        .withColumn("guesses", F.coalesce("guesses", F.array()))
        .withColumn(
            "label", F.explode(F.array_union(F.map_keys("boxes"), "guesses.label"))
        )
        .withColumn("objects", F.coalesce(F.col("boxes")[label], F.array()))
        .withColumn(
            "predictions", F.filter("guesses", lambda pred: pred.label == label)["box"]
        )
        .groupBy("camera_id", "label")
        .agg(
            F.sum(F.size(true_boxes)).alias("n_true"),
            F.sum(F.size(pred_boxes)).alias("n_predicted"),
            F.sum(_count_matches(true_boxes, pred_boxes, iou_threshold)).alias(
                "n_matched"
            ),
            F.sum(F.abs(F.size(true_boxes) - F.size(pred_boxes))).alias("miscounted"),
        )
    )
    frame_counts = ground_truth.groupBy("camera_id").agg(F.count("*").alias("n_frames"))
    return per_class.join(frame_counts, "camera_id").select(
        "camera_id",
        "label",
        "n_frames",
        "n_true",
        "n_predicted",
        "n_matched",
        F.try_divide("n_matched", "n_predicted").alias("precision"),
        F.try_divide("n_matched", "n_true").alias("recall"),
        (F.col("miscounted") / F.col("n_frames")).alias("count_error"),
    )


def _count_matches(
    true_boxes: Column, pred_boxes: Column, iou_threshold: float
) -> Column:
    def remove_best_match(unmatched: Column, pred_box: Column) -> Column:
        ious = F.transform(unmatched, lambda true_box: overlap(pred_box, true_box))
        match_pos = F.array_position(
            ious, F.greatest(F.array_max(ious), F.lit(iou_threshold))
        )
        # Aggregate over a one-element array so the position is evaluated once, not once per box.
        return F.aggregate(
            F.array(match_pos),
            unmatched,
            lambda acc, pos: F.filter(acc, lambda _, i: i + 1 != pos),
        )

    initial_unmatched = true_boxes.cast("array<array<int>>")
    return F.size(true_boxes) - F.size(
        F.aggregate(pred_boxes, initial_unmatched, remove_best_match)
    )
