"""Fit per-camera baselines and score results for anomalies against them.

The *mix* score measures how far a class count is from the camera's expected count for that hour,
as in a traffic jam or a crowd. The *placement* score measures changes in bounding box position or
size, as when a camera is knocked out of alignment. Both are in standard deviations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.boxes import box_area, box_centre
from curbsight.functions.json_text import parse_json_strict
from curbsight.operators.reports import valid_result_counts
from curbsight.operators.skew import lookup, repartition_small_input
from curbsight.schemas import BOX_MAP, TARGET_CLASSES
from curbsight.workspace import materialize

_GEOMETRY_FEATURES = ("centre_x", "centre_y", "extent")
# Prior weight, in results, for smoothing hourly expected counts towards the camera's overall mean.
_PRIOR_RESULTS = 5
# Variance floor in square pixels, since box coordinates only have whole-pixel precision.
_MIN_VARIANCE = 1.0


def scene_features(results: DataFrame) -> DataFrame:
    """Extract class counts, ``n_boxes``, and mean box centre and extent for each valid result.

    A box's extent is the square root of its area. The means are null if there are no boxes.
    """

    def accumulate_box(acc: Column, box: Column) -> Column:
        values = [*box_centre(box), F.sqrt(F.abs(box_area(box))), F.lit(1.0)]
        return F.array(*[acc[i] + value for i, value in enumerate(values)])

    boxes = F.flatten(F.map_values(parse_json_strict(F.col("bboxes"), BOX_MAP)))
    sums = F.col("sums")
    means = [
        F.try_divide(sums[i], sums[3]).alias(name)
        for i, name in enumerate(_GEOMETRY_FEATURES)
    ]
    n_boxes = F.coalesce(sums[3].cast("int"), F.lit(0)).alias("n_boxes")
    raw_results = repartition_small_input(
        results.select("id", "camera_id", "created_at", "labels", "bboxes")
    )
    return (
        valid_result_counts(raw_results)
        .withColumn("sums", F.aggregate(boxes, F.lit([0.0] * 4), accumulate_box))
        .select(
            "id", "camera_id", "created_at", "hour", *TARGET_CLASSES, n_boxes, *means
        )
    )


def fit_scene_baselines(features: DataFrame) -> DataFrame:
    """Compute baseline statistics for each camera and each of the 24 hours of the day.

    ``usual_CLASS`` is the expected count. Each geometry feature has a mean (``usual_``) and a
    per-box variance (``variance_``), both constant across hours.
    """
    moments = [
        "count(*) AS n",
        "sum(n_boxes) AS n_boxes",
        "count(extent) AS n_with_boxes",
    ]
    moments += [f"sum({label}) AS {label}" for label in TARGET_CLASSES]
    overall_means = [
        f"sum({label}) / sum(n) AS level_{label}" for label in TARGET_CLASSES
    ]
    placement_stats = {}
    for name in _GEOMETRY_FEATURES:
        moments += [
            f"sum(n_boxes * pow({name}, {power})) AS {name}_{power}" for power in (1, 2)
        ]
        mean = f"try_divide(sum({name}_1), sum(n_boxes))"
        # The mean of n boxes has 1/n of the per-box variance, so weight its squared deviation by n.
        variance = (
            f"try_divide(sum({name}_2) - sum({name}_1) * {mean}, sum(n_with_boxes))"
        )
        placement_stats[f"usual_{name}"] = mean
        placement_stats[f"variance_{name}"] = f"greatest({variance}, {_MIN_VARIANCE})"
    expected_counts = [
        f"(zeroifnull({label}) + {_PRIOR_RESULTS} * level_{label})"
        f" / (zeroifnull(n) + {_PRIOR_RESULTS}) AS usual_{label}"
        for label in TARGET_CLASSES
    ]
    hourly_stats = materialize(
        features.groupBy("camera_id", "hour").agg(*map(F.expr, moments))
    )
    return (
        hourly_stats.groupBy("camera_id")
        .agg(
            *map(F.expr, overall_means),
            *[F.expr(sql).alias(name) for name, sql in placement_stats.items()],
        )
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(hourly_stats, ["camera_id", "hour"], "left")
        .selectExpr("camera_id", "hour", *expected_counts, *placement_stats)
    )


def score_scenes(
    features: DataFrame, model: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Compute anomaly scores for scenes whose camera has a baseline in ``model``.

    ``score`` is the larger of ``mix_score`` and ``placement_score``, ``reason`` names the class or
    feature that produced it, and ``is_unusual`` flags scores at or above ``threshold``.
    """

    def count_deviation(label: str) -> str:
        # The Anscombe transform stabilises Poisson variance at about 1, regardless of the mean.
        return f"2 * abs(sqrt({label} + 3 / 8) - sqrt(usual_{label} + 3 / 8))"

    def placement_deviation(name: str) -> str:
        return (
            f"zeroifnull(abs({name} - usual_{name}) * sqrt(n_boxes / variance_{name}))"
        )

    def max_deviation(deviations: dict[str, str]) -> Column:
        structs = [
            f"struct({sql} AS score, '{reason}' AS reason)"
            for reason, sql in deviations.items()
        ]
        return F.greatest(*map(F.expr, structs))

    overall = F.greatest("mix", "placement")
    return (
        lookup(features, model, ["camera_id", "hour"])
        .withColumn(
            "mix",
            max_deviation({label: count_deviation(label) for label in TARGET_CLASSES}),
        )
        .withColumn(
            "placement",
            max_deviation(
                {name: placement_deviation(name) for name in _GEOMETRY_FEATURES}
            ),
        )
        .select(
            "id",
            "camera_id",
            "created_at",
            F.col("mix.score").alias("mix_score"),
            F.col("placement.score").alias("placement_score"),
            overall.score.alias("score"),
            overall.reason.alias("reason"),
            (overall.score >= threshold).alias("is_unusual"),
        )
    )


def score_unusual_scenes(results: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score every valid result against its own camera's history."""
    features = materialize(scene_features(results))
    return score_scenes(features, materialize(fit_scene_baselines(features)), threshold)


def score_new_scenes(
    scenes: DataFrame, history: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Deduplicate valid scenes and score them out of sample, using baselines from ``history``.

    Scenes from cameras with no valid result in ``history`` have no baseline and are dropped.
    """
    features = materialize(
        scene_features(scenes.withColumnRenamed("scene_id", "id")).distinct()
    )
    model = materialize(fit_scene_baselines(scene_features(history)))
    return score_scenes(features, model, threshold).withColumnRenamed("id", "scene_id")
