"""Tests for report outputs on small examples and for their physical plans."""

import pytest
from pyspark.errors import SparkRuntimeException

from curbsight.operators import dashboard, reports
from curbsight.queries.boxes import box_heatmap, recrop_results, suggest_crop_boxes
from curbsight.queries.reports import hourly_report, totals_report
from curbsight.queries.traffic import busiest_streets
from tests.support import assert_same_rows, at, get_physical_plan, table


@pytest.fixture
def results(spark):
    rows = [
        (1, 1, at(hours=8), '{"car": 4, "person": 2}'),
        (2, 1, at(hours=8, minutes=1), "{}"),
        (3, 1, at(-1, days=1, hours=9), '{"car":2,"bus":1}'),
        (4, 1, at(hours=9), '{"motorcycle": 1, "truck": 3, "Car": 5}'),
        (5, 2, at(hours=8, minutes=30), '{"car": 10, "boat": 2}'),
        (6, 2, at(hours=23), None),
        (7, 9, at(hours=8), '{"car": 7}'),
    ]
    return table(spark, "results", rows)


@pytest.fixture
def cameras(spark):
    return table(
        spark, "cameras", [(1, "a", "North Ave"), (2, "b", "Square"), (3, "a", "Idle")]
    )


def test_averages_exclude_frames_where_class_is_absent(results, cameras):
    assert_same_rows(
        [row[:6] for row in reports.hourly_report(results, cameras).collect()],
        [
            (8, 1, 3.0, 2.0, 1.0, None),
            (9, 1, None, None, None, 3.0),
            (8, 2, 10.0, None, None, None),
            (23, 2, None, None, None, None),
        ],
    )


def test_absent_classes_can_count_as_zero(results):
    averages = reports.hourly_averages(results, ["car"], missing_as_zero=True)
    assert_same_rows(averages.filter("camera_id = 1"), [(8, 1, 2.0), (9, 1, 0.0)])


def test_total_is_null_for_undetected_class(results, cameras):
    assert_same_rows(
        [row[:6] for row in reports.totals_report(results, cameras).collect()],
        [(1, 2, 6, 1, 1, 3), (2, None, 10, None, None, None)],
    )


@pytest.mark.parametrize("query", [hourly_report, totals_report])
def test_report_fails_on_malformed_labels_even_with_null_camera_id(folder, query):
    # The truncated JSON is synthetic test data.
    folder.land(cameras=[(1,)], results=[(1, 1, at(), "{}"), (2, None, at(), '{"car"')])
    with pytest.raises(SparkRuntimeException, match="Malformed labels"):
        folder.run(query).collect()


def test_chart_series_are_sorted_by_hour(results, cameras):
    hourly = reports.hourly_report(results, cameras)
    chart = dashboard.street_chart_series(hourly, "Square", "car")
    assert chart.collect() == [(8, 2, 10.0), (23, 2, None)]
    assert [row.hour for row in dashboard.sort_by_hour(hourly).collect()] == [
        8,
        9,
        8,
        23,
    ]


@pytest.mark.parametrize("query", [hourly_report, totals_report])
def test_reports_shuffle_once_avoid_python_udfs_and_prune_wide_columns(sample, query):
    plan = get_physical_plan(sample.run(query))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_" in plan
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "bboxes", "image")
    )


@pytest.mark.parametrize("query", [recrop_results, box_heatmap, suggest_crop_boxes])
def test_boxes_are_parsed_once(sample, query):
    assert get_physical_plan(sample.run(query)).count("from_json") == 1


def test_street_rankings_apply_partial_limit_before_shuffle(sample):
    assert "10, Partial" in get_physical_plan(sample.run(busiest_streets))
