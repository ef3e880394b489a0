"""Tests for the batch ingest jobs: stored results, quarantined records and idempotency."""

import json
from collections import Counter
from hashlib import sha256

import pytest
from pyspark import TaskContext

from curbsight.plans import ingest
from curbsight.queries import ingest as queries
from curbsight.queries.detections import place_detections
from curbsight.queries.frames import FRAME_INTAKE_SQL
from curbsight.queries.reports import WRITE_REPORT_CSV_SQL
from curbsight.queries.streams import STREAM_HOURLY_REPORT_SQL
from curbsight.sources import files
from curbsight.sources.report_csv import read_hourly_report
from curbsight.sources.result_table import ResultTable
from curbsight.sources.tables import Table
from curbsight.vision.detector import STUB_DETECTOR
from curbsight.vision.png import decode_png
from tests import brute_force
from tests.support import assert_same_rows, fail_once


def read_stored_results(spark, output):
    """Return the rows of the results table, asserting that their IDs are unique."""
    rows = ResultTable(spark, output).read().collect()
    assert len({row.id for row in rows}) == len(rows)
    return rows


def test_task_retries_store_each_frame_exactly_once(spark, odd, output):
    class FailOnFirstAttemptDetector:
        class_names = STUB_DETECTOR.class_names

        def load(self):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost by the test")
            return STUB_DETECTOR.load()

    stored = odd.run(queries.ingest_backfill, output, FailOnFirstAttemptDetector())
    expected = brute_force.ingested(odd.rows("frames"), odd.rows("cameras"))
    assert_same_rows(stored.drop("id", "image_sha256"), expected)
    assert len(read_stored_results(spark, output)) == len(expected)


def test_ingest_and_report_recovers_from_failure_between_stages(
    spark, odd, folder, output, monkeypatch
):
    fail_once(monkeypatch, ingest, "run_analysis")
    with pytest.raises(InterruptedError):
        odd.run(queries.ingest_and_report, output)
    assert not files.exists(spark, f"{output}/reports")
    report = odd.run(queries.ingest_and_report, output)

    new_rows = brute_force.ingested(odd.rows("frames"), odd.rows("cameras"))
    new_counts = Counter(
        (camera_id, timestamp.hour) for _, camera_id, timestamp, _, _ in new_rows
    )
    folder.land(results=odd.rows("results") + new_rows, cameras=odd.rows("cameras"))
    expected = [
        (*row[:3], row[3] - new_counts[row[:2]], new_counts[row[:2]], *row[4:])
        for row in folder.sql(STREAM_HOURLY_REPORT_SQL).fetchall()
    ]
    assert_same_rows(report, expected)
    assert len(read_stored_results(spark, output)) == len(odd.rows("results")) + len(
        new_rows
    )
    published = read_hourly_report(spark, f"{output}/reports")
    assert_same_rows(published, folder.sql(WRITE_REPORT_CSV_SQL).fetchall())


def test_image_files_are_stored_once_or_quarantined(spark, data, output):
    cameras = brute_force.unambiguous_cameras_by_street(data.rows("cameras"))
    expected = []
    for file in data.rows("frame_files"):
        street, timestamp = brute_force.parse_picture_path(file["file_path"])
        image = decode_png(file["file_bytes"])
        camera = cameras.get(street)
        if (
            timestamp
            and image is not None
            and camera
            and brute_force.is_valid_crop(camera["crop_list"])
        ):
            json_fields = brute_force.expected_result_json(image, camera["crop_list"])
            expected.append((file["file_path"], camera["id"], timestamp, *json_fields))

    data.run(queries.ingest_frame_files, output)
    assert_same_rows(data.run(queries.ingest_frame_files, output), expected)
    assert len(read_stored_results(spark, output)) == len(expected) > 0
    quarantined = dict(Table(spark, f"{output}/set_aside_files").read().collect())
    paths = {file["file_path"] for file in data.rows("frame_files")}
    assert quarantined.keys() == paths - {row[0] for row in expected}
    assert {"bad_name", "bad_image"} <= set(quarantined.values())


def test_detections_are_stored_once_and_unmatched_rows_quarantined(spark, odd, output):
    first_run = odd.run(queries.ingest_detections, output).collect()
    assert_same_rows(odd.run(queries.ingest_detections, output), first_run)
    assert [row.image for row in read_stored_results(spark, output)] == [None] * len(
        first_run
    )
    unmatched = odd.sql("""
        SELECT DISTINCT *, CASE
            WHEN frame_id NOT IN (SELECT frame_id FROM frames) THEN 'unknown_frame'
            WHEN class_id = 99 THEN 'unknown_class' END AS reason
        FROM detections WHERE reason IS NOT NULL""")
    assert_same_rows(
        Table(spark, f"{output}/set_aside_detections").read(), unmatched.fetchall()
    )


def test_place_detections_reports_unknown_classes(spark, folder, output):
    unknown_class_row = (1, 1, 1, 99, 0, 0, 1, 1)
    folder.land(
        cameras=[(1, "u", "s", [101, 50, 500, 400])],
        object_classes=[(2, "car")],
        detections=[
            (1, 1, 0, 2, 0.5, 1.5, 10.5, 11.5),
            unknown_class_row,
            unknown_class_row,
        ],
    )
    assert_same_rows(
        folder.run(place_detections, output), [(1, 0, 1, "car", 101, 52, 111, 62)]
    )
    assert_same_rows(Table(spark, f"{output}/unknown_classes").read(), [(99, 1)])


def test_insert_results_is_atomic_and_idempotent(spark, data, output, monkeypatch):
    original_rows = [tuple(row.values()) for row in data.rows("results")]
    fail_once(
        monkeypatch, files, "create", when=lambda _, path, text: path.endswith("02")
    )
    with pytest.raises(InterruptedError):
        data.run(queries.insert_results, output)
    assert len(read_stored_results(spark, output)) == len(original_rows)

    data.run(queries.insert_results, output)
    appended = data.run(queries.insert_results, output)
    assert_same_rows(
        appended.drop("id"), data.sql(queries.SERIALIZE_RESULTS_SQL).fetchall()
    )
    rows = read_stored_results(spark, output)
    assert_same_rows([row[:6] for row in rows if not row.source], original_rows)
    max_original_id = max(row[0] for row in original_rows)
    assert all(
        row.id > max_original_id and row.image is None for row in rows if row.source
    )
