"""Tests for inserts, deletes, merges and repairs, including their idempotency."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from curbsight.queries import maintenance as queries
from curbsight.sources.tables import Table
from tests import brute_force
from tests.support import assert_same_rows, at, table


def read_output_table(spark, output, name):
    return Table(spark, f"{output}/{name}").read()


def test_each_request_registers_one_camera(data, output):
    original_rows = [tuple(row.values()) for row in data.rows("cameras")]
    requests = brute_force.distinct(data.rows("new_cameras"), "request_id")
    new_rows = [tuple(row.values()) for row in requests]
    data.run(queries.insert_cameras, output)
    rows = data.run(queries.insert_cameras, output).collect()

    existing = [row[1:] for row in rows if row.origin == "existing"]
    assert_same_rows(existing, [(camera[0], *camera) for camera in original_rows])
    inserted = [row for row in rows if row.origin == "new"]
    assert_same_rows([(row.source_id, *row[3:]) for row in inserted], new_rows)
    assert len({row.id for row in rows}) == len(rows)
    assert min(row.id for row in inserted) > max(camera[0] for camera in original_rows)


def test_quarantine_contains_full_rows_with_validation_errors(spark, odd, output):
    errors = odd.run(queries.audit_results, output)
    quarantine = read_output_table(spark, output, "quarantine")
    assert_same_rows(
        quarantine.drop("faults"), odd.read("results").join(errors, "id", "semi")
    )
    assert_same_rows(quarantine.select("id", F.explode("faults"), "camera_id"), errors)


def test_config_files_are_parsed(data):
    expected = list(brute_force.parse_config_entries(data.rows("camera_configs")))
    assert expected
    assert_same_rows(data.run(queries.read_camera_config), expected)


def test_invalid_config_files_are_reported(spark, odd, output):
    odd.run(queries.read_camera_config, output)
    invalid_paths = (
        odd.read("camera_configs")
        .filter("file_path LIKE 'unsound%'")
        .select("file_path")
    )
    assert_same_rows(read_output_table(spark, output, "unsound_configs"), invalid_paths)


def get_unmatched_log_records(data):
    """Yield (street, timestamp, labels, bboxes) for each log record with no matching result."""
    streets = {camera["id"]: camera["street"] for camera in data.rows("cameras")}
    results_by_street = {}
    for row in data.rows("results"):
        entry = row["created_at"], brute_force.try_parse_json(row["labels"])
        results_by_street.setdefault(streets.get(row["camera_id"]), []).append(entry)
    for file in data.rows("result_logs"):
        street = file["file_path"].split("/")[-1].removesuffix("_results.json")
        for record in brute_force.try_parse_json(file["file_text"]) or []:
            timestamp = brute_force.parse_timestamp(record["timestamp"])
            if timestamp and not any(
                counts == record["labels"]
                and timestamp <= created_at <= timestamp + timedelta(seconds=30)
                for created_at, counts in results_by_street.get(street, [])
            ):
                yield street, timestamp, json.dumps(record["labels"]), json.dumps(
                    record["bboxes"]
                )
