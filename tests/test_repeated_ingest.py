"""Tests for backfill and streaming ingest to one output: exactly-once writes, per-day scans."""

from datetime import timedelta
from pathlib import Path

import pytest

from curbsight.queries.ingest import ingest_backfill, ingest_detections, ingest_stream
from curbsight.sources import files, tables
from curbsight.sources.tables import Table
from tests.support import assert_same_rows, at, frame, make_image

CAMERAS = [(1, "a", "King's + 7%20 Quay"), (2, "b", "King's + 7%20 Quay")]


def make_frames_at(*seconds, camera_id=1):
    image = make_image(4, 4, (2, 0, 0, 2, 2))
    return [
        frame(10**6 * camera_id + second, camera_id, at(second), image)
        for second in seconds
    ]


def test_stream_quarantines_late_frames(spark, folder, output):
    folder.land(cameras=CAMERAS, frames=make_frames_at(0, 60, 120)).run(
        ingest_stream, output
    )
    folder.land(frames=make_frames_at(60, 90, 130)).run(ingest_stream, output)
    quarantined = Table(spark, f"{output}/set_aside_frames").read()
    assert_same_rows(quarantined.select("captured_at", "status"), [(at(90), "late")])


def test_backfill_preserves_results_from_another_model(folder, output):
    folder.land(
        cameras=CAMERAS,
        frames=make_frames_at(0, 30, 60),
        detections=[],
        object_classes=[],
    )
    other_model_rows = folder.run(ingest_detections, output).collect()
    (backfilled,) = folder.run(ingest_backfill, output).collect()
    assert (backfilled.created_at, backfilled.labels) == (
        at(60),
        '{"car": 1}',
    ) and backfilled.image_sha256
    assert_same_rows(folder.run(ingest_detections, output), other_model_rows)


def test_small_appends_are_compacted_and_need_few_file_lookups(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_MERGE", 3)
    for row_id in range(20):
        time_expr = f"TIMESTAMP_NTZ '{at() + timedelta(days=row_id // 17)}' AS time"
        df = spark.range(row_id, row_id + 1, numPartitions=1).selectExpr(
            "id", time_expr
        )
        Table(spark, output, dated_by="time").append(df)
    lookups, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: lookups.append(args) or original_exists(*args)
    )
    table = Table(spark, output)
    assert len(table.parts()) == 6 and len(lookups) <= 14 < table.version().number
    assert_same_rows(table.read().select("id"), spark.range(20))
    assert_same_rows(table.read(["2025-06-03"]).select("id"), spark.range(17, 20))
