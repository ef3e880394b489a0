"""Tests for approximate aggregates and ML models: exact outputs against SQL, and accuracy."""

import json
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbsight.operators import rhythm, scenes, sketches
from curbsight.queries import models, traffic
from curbsight.queries.shared_sql import COUNTED_RESULTS
from tests.support import assert_same_rows, at, table


def with_inflated_car_count(results, condition):
    return results.withColumn(
        "labels", F.expr(f"if({condition}, '{{\"car\": 99}}', labels)")
    )


def test_approx_quantiles_are_within_rank_error(data):
    class_counts = data.sql(f"FROM {COUNTED_RESULTS}").df()
    estimates = data.run(traffic.approx_count_quantiles).collect()
    assert len(estimates) == 4 * class_counts.camera_id.nunique()
    for row in estimates:
        counts = class_counts[class_counts.camera_id == row.camera_id][row.label]
        assert row.n_results == len(counts)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert (counts == estimate).any()
            assert (counts <= estimate).sum() >= (quantile - 0.001) * len(counts) - 1
            assert (counts < estimate).sum() <= (quantile + 0.001) * len(counts) + 1


def test_daily_coverage_is_close_to_exact_counts(data):
    exact = data.sql("""
        WITH seen AS (SELECT *, created_at::DATE AS day FROM results WHERE camera_id IS NOT NULL),
        days AS (
            SELECT day, count(*), count(DISTINCT camera_id),
                   count(DISTINCT (camera_id, date_trunc('minute', created_at)))
            FROM seen GROUP BY day)
        SELECT *, (SELECT count(DISTINCT camera_id) FROM seen WHERE day BETWEEN d.day - 6 AND d.day)
        FROM days d ORDER BY day""").fetchall()
    estimates = sorted(data.run(traffic.approx_daily_coverage).collect())
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.02, abs=1)


def test_daily_coverage_is_accurate_at_high_cardinality(spark):
    created_at_expr = (
        "TIMESTAMP_NTZ '2025-06-01' + make_dt_interval(int(id % 2) * 3) AS created_at"
    )
    results = spark.range(10**6).selectExpr("id AS camera_id", created_at_expr)
    days = sorted(sketches.daily_coverage(results).collect())
    assert [day.approx_cameras_7d for day in days] == pytest.approx(
        [500_000, 10**6], rel=0.02
    )


def test_forecast_covers_holdout_hours(data):
    expected = data.sql(f"""
        WITH hours AS (
            SELECT camera_id, date_trunc('hour', created_at) AS hour_start, avg(car) AS car,
                   hour_start::DATE >= max(hour_start::DATE) OVER () - 2 AS held_back
            FROM {COUNTED_RESULTS} GROUP BY 1, 2)
        SELECT camera_id, hour_start, car,
               avg(car) FILTER (NOT held_back) OVER (PARTITION BY camera_id) AS baseline
        FROM hours QUALIFY held_back AND baseline IS NOT NULL""").fetchall()
    forecast = data.run(models.forecast_hourly_traffic).collect()
    assert_same_rows([row[:4] for row in forecast], expected)
    assert forecast and all(0 <= row.predicted_car < float("inf") for row in forecast)


def test_forecast_beats_mean_baseline_without_holdout_leakage(sample):
    forecast = sample.run(models.forecast_hourly_traffic)
    mae_exprs = [
        F.expr(f"avg(abs({name}_car - actual_car))")
        for name in ("predicted", "baseline")
    ]
    model_mae, baseline_mae = forecast.agg(*mae_exprs).first()
    assert model_mae < 0.7 * baseline_mae

    perturbed = with_inflated_car_count(
        sample.read("results"), "created_at >= '2025-06-06' AND labels != ''"
    )
    assert_same_rows(
        rhythm.backtest_forecast(perturbed).drop("actual_car"),
        forecast.drop("actual_car"),
    )


def test_imputation_covers_every_hour(data):
    observed = data.sql(f"""
        SELECT camera_id, hour, avg(car) FROM {COUNTED_RESULTS} GROUP BY 1, 2
        QUALIFY count(*) OVER (PARTITION BY camera_id) >= 2""").fetchall()
    imputed = data.run(models.fill_profile_gaps).collect()
    assert_same_rows(
        [row[:3] for row in imputed if row.observed_car is not None], observed
    )
    assert (
        len({row[:2] for row in imputed})
        == len(imputed)
        == 24 * len({r[0] for r in observed})
    )
    assert all(0 <= row.estimated_car < float("inf") for row in imputed)


def test_imputation_beats_mean_baseline_without_target_leakage(sample):
    imputed = sample.run(models.fill_profile_gaps)
    hourly = imputed.toPandas().dropna()
    by_camera = hourly.groupby("camera_id").observed_car
    baseline = (by_camera.transform("sum") - hourly.observed_car) / (
        by_camera.transform("size") - 1
    )
    model_mae = (hourly.estimated_car - hourly.observed_car).abs().mean()
    assert model_mae < 0.7 * (baseline - hourly.observed_car).abs().mean()

    perturbed = with_inflated_car_count(sample.read("results"), "hour(created_at) = 8")
    assert_same_rows(
        rhythm.impute_hourly_profiles(perturbed).where("hour = 8").drop("observed_car"),
        imputed.where("hour = 8").drop("observed_car"),
    )


def test_clusters_group_similar_profiles(data):
    hourly_sql = (
        f"SELECT camera_id, hour, avg(car) AS car FROM {COUNTED_RESULTS} GROUP BY ALL"
    )
    means = (
        data.sql(hourly_sql).df().pivot(index="camera_id", columns="hour", values="car")
    )
    means = means[(means.count(axis=1) >= 6) & (means.sum(axis=1) > 0)].reindex(
        columns=range(24)
    )
    profiles = means.div(means.mean(axis=1), axis=0).fillna(1).to_numpy()

    rows = sorted(data.run(models.cluster_camera_profiles).collect())
    assert [row[:2] for row in rows] == list(means.count(axis=1).items())
    assert np.allclose([row.profile for row in rows], profiles)
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array([profiles[cluster_ids == k].mean(axis=0) for k in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(distances.argmin(axis=1), cluster_ids)
    assert (
        distances.min(axis=1).sum()
        < 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    rows = [
        (0, camera_id, at(hours=hour), '{"car": 1}')
        for camera_id in (1, 2)
        for hour in range(6)
    ]
    clustered = rhythm.cluster_profiles(
        rhythm.daily_profiles(table(spark, "results", rows))
    )
    assert_same_rows(clustered, [(camera_id, 6, [1.0] * 24, 0) for camera_id in (1, 2)])


def test_every_result_with_valid_counts_gets_finite_score(data):
    scores = data.run(models.score_unusual_scenes).collect()
    expected = data.sql(
        f"SELECT id, camera_id, created_at FROM {COUNTED_RESULTS}"
    ).fetchall()
    assert_same_rows([row[:3] for row in scores], expected)
    assert all(
        0 <= row.score == max(row.mix_score, row.placement_score) < 1000
        for row in scores
    )


def test_count_and_position_anomalies_are_flagged_in_holdout_scenes(spark):
    rng = Random(4)

    def make_scene(result_id, hour, n_people=0, x_offset=0, n_cars=None):
        n_cars = n_cars or rng.binomialvariate(40, 0.4 if hour == 8 else 0.05)
        object_indices = range(n_cars + n_people)
        corners = [
            (rng.randint(100, 300), rng.randint(400, 500)) for _ in object_indices
        ]
        all_boxes = [
            [x + x_offset, y, x + x_offset + 60, y + rng.randint(30, 50)]
            for x, y in corners
        ]
        boxes = {
            k: v
            for k, v in {
                "car": all_boxes[:n_cars],
                "person": all_boxes[n_cars:],
            }.items()
            if v
        }
        counts = {label: len(label_boxes) for label, label_boxes in boxes.items()}
        return result_id, 1, at(hours=hour), json.dumps(counts), json.dumps(boxes)

    def extract_features(rows):
        return scenes.scene_features(table(spark, "results", rows))

    model = scenes.fit_scene_baselines(
        extract_features([make_scene(n, [3, 8][n % 2]) for n in range(400)])
    )
    anomalies = [
        make_scene(-1, 3, n_people=25),
        make_scene(-2, 8, x_offset=400),
        make_scene(-3, 3, n_cars=16),
    ]
    normal = [make_scene(n, [3, 8][n % 2]) for n in range(200)] + [
        make_scene(200, 8, n_cars=16)
    ]
    flagged = scenes.score_scenes(extract_features(anomalies + normal), model).where(
        "is_unusual"
    )
    expected_reasons = [(-1, "person"), (-2, "centre_x"), (-3, "car")]
    assert_same_rows(flagged.select("id", "reason"), expected_reasons)


def test_new_scenes_are_deduplicated_and_scored_against_history_only(folder):
    def make_scene(scene_id, camera_id, n_people):
        return scene_id, camera_id, at(scene_id), json.dumps({"person": n_people}), None

    crowd_scenes = [make_scene(scene_id, 1, 40) for scene_id in range(100)]
    folder.land(
        results=[make_scene(scene_id, 1, 1 + scene_id % 2) for scene_id in range(50)]
    )
    other_scenes = [
        make_scene(100, 1, 2),
        make_scene(101, 2, 40),
        make_scene(102, None, 1),
    ]
    folder.land(new_scenes=crowd_scenes * 2 + other_scenes)
    predictions = folder.run(models.score_new_scenes).select("scene_id", "is_unusual")
    assert_same_rows(
        predictions, [(scene_id, scene_id < 100) for scene_id in range(101)]
    )
