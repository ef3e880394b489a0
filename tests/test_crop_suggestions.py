"""Tests that suggested crop box edges are exact order statistics for any coordinate range."""

import json
from random import Random

import pytest

from curbsight.operators.box_stats import suggest_crop_boxes
from tests.support import assert_same_rows, at, table


def make_results_df(spark, camera_bboxes):
    """Build a results DataFrame with one row per ``(camera_id, bboxes)`` pair, all with the same ID."""
    return table(
        spark,
        "results",
        [(1, camera_id, at(), "{}", bboxes) for camera_id, bboxes in camera_bboxes],
    )


def make_car_bboxes_json(*boxes):
    return json.dumps({"car": boxes})


@pytest.mark.parametrize("one_in", [2, 7, 100])
def test_crop_edges_match_exact_order_statistics(spark, one_in):
    rng, camera_bboxes, expected = Random(0), [], []
    cases = [
        (n, max_coord) for n in (1, 99, 100, 101, 700) for max_coord in (2, 40, 2000)
    ]
    for camera_id, (n, max_coord) in enumerate(cases):
        boxes = [
            [rng.randint(-max_coord, max_coord) for _ in range(4)] for _ in range(n)
        ]
        camera_bboxes += [
            (camera_id, make_car_bboxes_json(*boxes[offset::5])) for offset in range(5)
        ]
        sorted_edges = (
            sorted(coords, reverse=side >= 2) for side, coords in enumerate(zip(*boxes))
        )
        expected.append(
            (camera_id, n, *(coords[n // one_in] for coords in sorted_edges))
        )
    assert_same_rows(
        suggest_crop_boxes(make_results_df(spark, camera_bboxes), one_in), expected
    )


def test_handles_edge_case_boxes_and_malformed_json(spark):
    int_min, int_max = -(2**31), 2**31 - 1
    # The malformed JSON strings and boxes are synthetic test data.
    camera_bboxes = [
        (None, make_car_bboxes_json([1, 2, 3, 4])),
        *[
            (1, text)
            for text in (
                None,
                "",
                "{}",
                make_car_bboxes_json(),
                make_car_bboxes_json([], None),
                make_car_bboxes_json([1, 2, 3, 4])[:-1],
            )
        ],
        *[(2, make_car_bboxes_json([1, 2, 3, 4, 5], [], None))] * 2,
        (3, make_car_bboxes_json([7, 8])),
        (4, make_car_bboxes_json([None] * 4)),
        (
            5,
            make_car_bboxes_json(*[[None] * 4] * 3, [70, 71, 72, 73], [200, 5, 300, 6]),
        ),
        (
            6,
            make_car_bboxes_json(
                [None] * 4, *([x, x, x, x] for x in range(0, 8000, 40))
            ),
        ),
        (7, make_car_bboxes_json([1, 2, 3, 4], *[[9]] * 99)),
        (8, make_car_bboxes_json([int_min, int_max, int_min, int_max])),
    ]
    expected = [
        (2, 2, 1, 2, 3, 4),
        (3, 1, 7, 8, None, None),
        (4, 1, None, None, None, None),
        (5, 5, 70, 5, 300, 73),
        (6, 201, 40, 40, 7920, 7920),
        (7, 100, 9, None, None, None),
        (8, 1, int_min, int_max, int_min, int_max),
    ]
    suggestions_df = suggest_crop_boxes(make_results_df(spark, camera_bboxes))
    assert [dtype for _, dtype in suggestions_df.dtypes] == ["bigint"] * 2 + ["int"] * 4
    assert_same_rows(suggestions_df, expected)
    assert suggest_crop_boxes(make_results_df(spark, [])).collect() == []
