"""Per-camera statistics over stored bounding boxes.

Only results with valid JSON in ``bboxes`` are included, and each JSON string is parsed once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsight.functions.boxes import box_area, box_centre, box_edges
from curbsight.functions.json_text import parse_json_strict, with_parsed_column
from curbsight.operators.cameras import croppable_cameras
from curbsight.operators.frequent_items import frequent_candidates
from curbsight.operators.skew import (
    lookup,
    split_by_bloom_filter,
    repartition_small_input,
)
from curbsight.schemas import BOX_MAP, CORNERS, TARGET_CLASSES
from curbsight.workspace import materialize

# Histogram bucket width. Wider buckets repeat their key less often, but store more zeros for
# cameras with few boxes.
_STRIP_PIXELS = 32


def with_boxes(results: DataFrame) -> DataFrame:
    """Replace ``bboxes`` with the parsed ``boxes`` map, dropping null or malformed rows."""
    parsed = with_parsed_column(
        results, "boxes", parse_json_strict(F.col("bboxes"), BOX_MAP)
    )
    return parsed.drop("bboxes").filter("boxes IS NOT NULL")


def _select_box_json(results: DataFrame) -> DataFrame:
    return repartition_small_input(
        results.filter("camera_id IS NOT NULL").select("id", "camera_id", "bboxes")
    )


def _explode_boxes(results: DataFrame) -> DataFrame:
    """Explode results to one row per box, adding ``label`` and ``box``."""
    by_class = with_boxes(results).selectExpr("*", "explode(boxes) AS (label, listed)")
    return by_class.withColumn("box", F.explode("listed"))


def _crop_edges(cameras: DataFrame) -> DataFrame:
    """Return ``left``, ``top``, ``right`` and ``bottom`` per croppable camera, null if uncropped."""
    edge_columns = dict(
        zip(("left", "top", "right", "bottom"), box_edges(F.col("crop_list")))
    )
    return croppable_cameras(cameras).withColumns(edge_columns).drop("crop_list")


def _is_in_crop(x: Column, y: Column) -> Column:
    return (
        (x >= F.col("left"))
        & (x < F.col("right"))
        & (y >= F.col("top"))
        & (y < F.col("bottom"))
    )


def recrop_results(
    results: DataFrame, cameras: DataFrame, classes: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Recompute class counts from the boxes whose centre is in the camera's current crop box.

    As in stored results, a class without boxes is null. ``n_dropped`` counts the excluded boxes.
    """

    def should_keep(box: Column) -> Column:
        return F.isnull("left") | _is_in_crop(*box_centre(box))

    retained_counts = F.transform_values(
        "boxes", lambda _, boxes: F.size(F.filter(boxes, should_keep))
    )
    n_dropped_sql = " + ".join(
        f"coalesce(array_size(boxes['{c}']) - staying['{c}'], 0)" for c in classes
    )
    return (
        with_boxes(lookup(_select_box_json(results), _crop_edges(cameras), "camera_id"))
        .withColumn("staying", retained_counts)
        .selectExpr(
            "id",
            "camera_id",
            *[f"nullif(staying['{label}'], 0) AS `{label}`" for label in classes],
            f"{n_dropped_sql} AS n_dropped",
        )
    )


def box_heatmap(
    results: DataFrame, cameras: DataFrame, grid_size: int = 8
) -> DataFrame:
    """Compute the box count and mean area per class on a square grid over each crop box."""
    x, y = box_centre(F.col("box"))
    crop_edges = _crop_edges(cameras.filter("crop_list IS NOT NULL"))
    return (
        _explode_boxes(lookup(_select_box_json(results), crop_edges, "camera_id"))
        .withColumns({"x": x, "y": y})
        .filter(_is_in_crop(F.col("x"), F.col("y")))
        .groupBy(
            "camera_id",
            "label",
            F.expr(f"int({grid_size} * (x - left) / (right - left)) AS cell_x"),
            F.expr(f"int({grid_size} * (y - top) / (bottom - top)) AS cell_y"),
        )
        .agg(
            F.count("*").alias("n_boxes"),
            F.avg(box_area(F.col("box"))).alias("avg_area"),
        )
    )


def _edge_histogram(boxes: DataFrame) -> DataFrame:
    """Build a histogram of box edge positions per camera and ``side``, one row per pixel bucket.

    Each bucket starts at ``inwards`` and holds per-pixel ``counts`` and their ``total``. Right and
    bottom coordinates are negated so that values increase inwards on every side. Null positions
    are counted in a separate bucket.
    """
    inward_position = F.when(F.col("side") < 2, F.col("pixel")).otherwise(
        -F.col("pixel").cast("long")
    )
    counts = [F.count_if(F.col("step") == offset) for offset in range(_STRIP_PIXELS)]
    return (
        boxes.select("camera_id", F.posexplode("box").alias("side", "pixel"))
        .withColumn(
            "step", F.coalesce(F.pmod(inward_position, F.lit(_STRIP_PIXELS)), F.lit(0))
        )
        .groupBy(
            "camera_id", "side", (inward_position - F.col("step")).alias("inwards")
        )
        .agg(F.array(*counts).alias("counts"), sum(counts).alias("total"))
    )


def suggest_crop_boxes(results: DataFrame, n_quantiles: int = 100) -> DataFrame:
    """Return each camera's tightest crop where no edge clips over ``1 / n_quantiles`` of its boxes.

    The edges are exact order statistics, computed from a histogram of pixel positions whose size
    depends on the frame dimensions rather than the box count. The histogram is shuffled in buckets
    so that adjacent pixels share a key, and only buckets up to the cutoff are exploded.
    """
    signs = {"crop_left": 1, "crop_top": 1, "crop_right": -1, "crop_bottom": -1}
    camera_window = Window.partitionBy("camera_id")
    side_window = Window.partitionBy("camera_id", "side").orderBy("inwards")
    # Exclude null positions here, since a crop edge skips past them to the first non-null one.
    non_null_count = F.when(F.isnotnull("inwards"), F.col("total")).otherwise(0)
    crop_edges = [
        F.expr(f"int({sign} * min(inwards) FILTER (WHERE side = {side})) AS {name}")
        for side, (name, sign) in enumerate(signs.items())
    ]
    # In this order, the two windows share one shuffle and one sort.
    candidate_buckets = (
        _edge_histogram(_explode_boxes(_select_box_json(results)))
        .repartition("camera_id")
        .withColumn("passed", F.sum(non_null_count).over(side_window) - non_null_count)
        .withColumn(
            "n_boxes",
            F.sum(F.when(F.col("side") == 0, F.col("total"))).over(camera_window),
        )
        .filter(F.col("passed") * n_quantiles <= F.col("n_boxes"))
    )
    return (
        candidate_buckets.select("*", F.posexplode("counts").alias("step", "count"))
        .filter("count > 0")
        .withColumn("inwards", F.col("inwards") + F.col("step"))
        .withColumn("reached", F.sum("count").over(side_window))
        .filter(F.col("reached") * n_quantiles > F.col("n_boxes"))
        .groupBy("camera_id", "n_boxes")
        .agg(*crop_edges)
    )


def recurring_boxes(
    results: DataFrame, min_count: int = 5, inverse_support: int = 100
) -> DataFrame:
    """Find each camera's frequently repeated boxes (heavy hitters).

    A box must occur at least ``min_count`` times and make up at least ``1 / inverse_support`` of
    its camera's boxes. The first pass finds candidates with a frequent-items sketch, and the second
    counts them exactly. Shuffle size scales with the number of cameras, not of distinct boxes.
    """
    corners = [F.get("box", side).alias(name) for side, name in enumerate(CORNERS)]
    boxes = _explode_boxes(_select_box_json(results)).select(
        "camera_id", "label", *corners
    )
    boxes = materialize(boxes).withColumn(
        "item", F.xxhash64("camera_id", "label", *CORNERS)
    )
    candidates = materialize(frequent_candidates(boxes, inverse_support))
    exact_counts = (
        split_by_bloom_filter(boxes, candidates, ["item"])[0]
        .groupBy(*boxes.columns)
        .count()
    )
    return (
        exact_counts.join(candidates, ["camera_id", "item"])
        .selectExpr(
            "camera_id", "label", *CORNERS, "count AS n", "n_rows AS n_camera_boxes"
        )
        .filter(
            (F.col("n") >= min_count)
            & (F.col("n") * inverse_support >= F.col("n_camera_boxes"))
        )
    )
