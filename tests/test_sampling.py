"""Tests for partitioned frame sampling against the sequential reference implementation."""

from datetime import timedelta
from random import Random

import pytest

from curbsight.operators.sampling import drop_late_arrivals, sample_frames
from tests import brute_force
from tests.support import make_arrow_table, assert_same_rows, at, table


@pytest.fixture(scope="module")
def feeds(spark):
    """Return dense, bursty, regular, sparse and out-of-order feeds as a DataFrame and as rows."""
    rng, rows = Random(5), []
    gap_generators = {
        1: lambda: rng.expovariate(1.5),
        2: lambda: rng.choice([0.01] * 30 + [7, 31, 59]),
        3: lambda: rng.choice([0, 20]),
        4: lambda: rng.choice([59.999999, 60, 60.000001, 3599, 3600, 90_000]),
        5: lambda: rng.uniform(-100, 130),
    }
    for camera_id, next_gap in gap_generators.items():
        timestamp = at()
        for _ in range(15_000 if camera_id <= 2 else 1500):
            timestamp += timedelta(seconds=next_gap())
            rows.append((len(rows), camera_id, timestamp))
    rows += [rows[70]] * 500 + [(-1, 6, at())]
    return table(spark, "frames", rows), make_arrow_table("frames", rows).to_pylist()


def test_interval_is_measured_from_last_sampled_frame(spark):
    seconds = [0, 30, 59, 60, 100, 125, 181, 185, 400]
    sampled = sample_frames(table(spark, "frames", [(s, 1, at(s)) for s in seconds]))
    assert sorted(row.frame_id for row in sampled.collect()) == [60, 125, 185, 400]


@pytest.mark.parametrize("seconds", [0.7, 60, 5400])
@pytest.mark.parametrize(
    "split", [{}, {"crowded_span": 100, "lanes": 7}, {"crowded_span": 0}]
)
def test_sampling_by_capture_time(feeds, seconds, split):
    frames, rows = feeds
    expected = brute_force.throttle(brute_force.sort_by_capture_time(rows), seconds)
    sampled = sample_frames(frames, timedelta(seconds=seconds), **split)
    assert_same_rows(sampled, brute_force.frame_keys(expected))


def test_sampling_by_arrival_order(feeds):
    frames, rows = feeds
    expected = brute_force.throttle(sorted(rows, key=lambda row: row["frame_id"]))
    assert_same_rows(
        sample_frames(drop_late_arrivals(frames)), brute_force.frame_keys(expected)
    )


def test_interval_must_be_positive(feeds):
    with pytest.raises(ValueError, match="positive"):
        sample_frames(feeds[0], timedelta())
