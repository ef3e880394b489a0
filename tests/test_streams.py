"""Tests for streaming queries across micro-batches, failures, restarts and replayed input."""

from datetime import timedelta
from itertools import batched
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from curbsight.plans.ingest import IngestSettings
from curbsight.queries import streams
from curbsight.queries.ingest import ingest_stream
from curbsight.sources.tables import Table
from curbsight.streaming.alerts import TrafficAlerts
from curbsight.streaming.ingest import LiveVideoIngest
from curbsight.streaming.sampling import SampledFrames
from curbsight.streaming.summaries import CaptureSessions, StreamedSummary
from curbsight.vision.detector import STUB_DETECTOR
from tests.support import assert_same_rows, at, make_image, encode_png


def split_into_thirds(rows):
    return list(batched(rows, len(rows) // 3 + 1))


def fail_before_next_commit(monkeypatch, job):
    """Make the job fail once, after writing its next batch but before the checkpoint commit."""
    original_write_batch = job.write_batch

    def write_then_fail(*args):
        original_write_batch(*args)
        monkeypatch.setattr(job, "write_batch", original_write_batch)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(job, "write_batch", write_then_fail)


@pytest.mark.parametrize(
    ("name", "streamed", "job"),
    [
        ("stream_hourly_report", "results", StreamedSummary),
        ("stream_capture_sessions", "results", StreamedSummary),
        ("stream_window_counts", "new_results", StreamedSummary),
        ("stream_live_map", "new_results", StreamedSummary),
        ("stream_traffic_alerts", "new_results", TrafficAlerts),
        ("stream_sample_frames", "frames", SampledFrames),
    ],
)
def test_batching_and_restarts_preserve_output(
    odd, folder, output, monkeypatch, name, streamed, job
):
    query = getattr(streams, name)
    rows = odd.rows(streamed)
    if streamed == "frames":
        rows = sorted(rows, key=lambda frame: frame["frame_id"]) + rows[:50]
    first_batch, second_batch, third_batch = split_into_thirds(rows)
    folder.land(
        **{table: odd.rows(table) for table in {"cameras", "results"} - {streamed}}
    )

    folder.land(**{streamed: first_batch}).run(query, output)
    fail_before_next_commit(monkeypatch, job)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        folder.land(**{streamed: second_batch}).run(query, output)
    final_df = folder.land(**{streamed: third_batch}).run(query, output)
    assert_same_rows(
        final_df, odd.sql(getattr(streams, f"{name.upper()}_SQL")).fetchall()
    )


def test_late_result_merges_two_sessions_in_running_stream(spark, folder, output):
    folder.land(results=[(1, 7, at(0)), (2, 7, at(600))])
    job = CaptureSessions(spark, output)
    query = job.start(folder.stream("results"), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        folder.land(results=[(3, 7, at(300))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), [(7, at(0), at(600), 3)])


def test_alert_thresholds_are_not_recomputed_on_restart(folder, output):
    folder.land(
        results=[(n, 1, at(n), f'{{"car": {n}}}') for n in range(1, 21)], new_results=[]
    )
    folder.run(streams.stream_traffic_alerts, output)
    folder.land(
        results=[(n, 1, at(n), '{"car": 500}') for n in range(30, 60)],
        new_results=[(cars, 1, at(days=9), [("car", cars)], []) for cars in (19, 20)],
    )
    alerts_df = folder.run(streams.stream_traffic_alerts, output)
    assert_same_rows(alerts_df, [(20, "car", 1, at(days=9), 20, 19, 20)])


def test_corrupt_or_unknown_video_feed_does_not_block_other_feeds(
    spark, folder, output
):
    def make_video(*seconds):
        body = encode_png(make_image(8, 8, (2, 1, 2, 6, 7))[:, :, ::-1])
        part = "--cut\r\nContent-Type: image/png\r\nContent-Length: {}\r\nX-Timestamp: {}\r\n\r\n"
        return b"".join(
            part.format(len(body), 5000 + s).encode() + body + b"\r\n" for s in seconds
        )

    # The corrupt segments are synthetic test data.
    truncated = make_video(0, 60, 120)[:-30]
    malformed = b"Content-Length: lots\r\n\r\n"
    folder.land(cameras=[(1, "a"), (2, "a", "Quay", [3, 0, 8, 8]), (3, "b"), (4, "c")])
    first_segment = (1, "a", at(0), make_video(0, 30, 60.5, 90))
    folder.land(
        video_segments=[first_segment, first_segment, (2, "b", at(0), truncated)]
    )
    folder.land(
        video_segments=[(3, "c", at(0), malformed), (4, "x", at(0), make_video(0))]
    )
    folder.land(video_segments=[first_segment, (5, "a", at(120), make_video(0, 1, 30))])
    job = LiveVideoIngest(folder.read("cameras"), output, IngestSettings(STUB_DETECTOR))
    job.start(folder.stream("video_segments")).awaitTermination()

    cropped_bboxes = '{"car": [[3, 2, 6, 7]]}'
    full_bboxes = '{"car": [[1, 2, 6, 7]]}'
    assert_same_rows(
        job.read().select("camera_id", "created_at", "bboxes"),
        [
            (2, at(60.5), cropped_bboxes),
            (2, at(121), cropped_bboxes),
            (3, at(60), full_bboxes),
        ],
    )
    assert_same_rows(
        job.set_aside.read().select("camera_id", "status"),
        [
            (3, "unreadable"),
            (4, "unreadable"),
            (None, "unknown_camera"),
            (2, "late"),
            (2, "late"),
        ],
    )


def test_sampling_state_survives_checkpoint_loss(folder, output):
    folder.land(frames=[(1, 1, at(0)), (2, 1, at(70))]).run(
        streams.stream_sample_frames, output
    )
    Path(output, "checkpoint").rename(Path(output, "retired_checkpoint"))
    folder.land(frames=[(3, 1, at(120)), (4, 1, at(130))])
    sampled_df = folder.run(streams.stream_sample_frames, output)
    assert_same_rows(sampled_df, [(2, 1, at(70)), (4, 1, at(130))])


def test_sampling_interval_is_configurable(spark, folder, output):
    for batch, seconds in enumerate([[0, 9], [3, 10, 15], [19, 20]]):
        folder.land(
            frames=[(100 * batch + second, 1, at(second)) for second in seconds]
        )
    job = SampledFrames(spark, output, timedelta(seconds=10))
    job.start(folder.stream("frames")).awaitTermination()
    assert_same_rows(job.read().select("captured_at"), [(at(10),), (at(20),)])
