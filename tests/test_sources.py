"""Tests for output tables, CSV reports, street logs and landed files."""

import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from curbsight.operators.reports import hourly_report, totals_report
from curbsight.plans import analysis
from curbsight.queries import dashboard, reports
from curbsight.sources import files
from curbsight.sources.report_csv import read_hourly_report, read_totals_report
from curbsight.sources.tables import KeyedTable, Table
from tests.support import assert_same_rows, at, fail_once, table


def to_published_format(report):
    return report.replace("", None, ["url", "street"])


def test_table_reads_only_committed_writes(spark, output, monkeypatch):
    output_table = Table(spark, output)
    with pytest.raises(FileNotFoundError):
        output_table.read()
    output_table.append(spark.range(2), batch="first")
    fail_once(monkeypatch, files, "move")
    with pytest.raises(InterruptedError):
        output_table.append(spark.range(5, 9), batch="second")
    assert output_table.version().notes == {"batch": "first"}
    output_table.append(spark.range(2, 3), batch="second")
    assert_same_rows(Table(spark, output).read(), spark.range(3))


def test_table_can_be_overwritten_from_its_own_snapshot(spark, output):
    output_table = Table(spark, output)
    snapshot = output_table.start_with(spark.range(5))
    output_table.replace(snapshot.where("id > 2"))
    assert_same_rows(output_table.start_with(spark.range(9)), spark.range(3, 5))
    assert snapshot.count() == 5


def test_conflicting_concurrent_write_is_not_committed(spark, output, monkeypatch):
    def move_after_concurrent_commit(*args):
        monkeypatch.undo()
        Table(spark, output).append(spark.range(2))
        files.move(*args)

    monkeypatch.setattr(files, "move", move_after_concurrent_commit)
    with pytest.raises(RuntimeError, match="Another job"):
        Table(spark, output).append(spark.range(9))
    assert Table(spark, output).read().count() == 2


def test_upserts_keep_latest_row_across_compaction_and_replays(spark, output):
    keyed_table = KeyedTable(spark, output, ["id"], max_commits=3)
    for revision in [0, 1, 2, 2, 3, 4]:
        updates = spark.range(revision, revision + 2).withColumn(
            "value", F.lit(revision)
        )
        keyed_table.upsert(updates)
    assert len(keyed_table.log.parts()) < 3
    assert_same_rows(keyed_table.read(), [(key, min(key, 4)) for key in range(6)])


def test_reports_are_overwritten_only_by_successful_run(spark, odd, output):
    cameras = odd.read("cameras")
    analysis.run_analysis(
        table(spark, "results", [(1, 77, at(), '{"car": 1}')]), cameras, output
    )
    analysis.run_analysis(odd.read("results"), cameras, output)
    # The truncated JSON is synthetic test data.
    with pytest.raises(SparkRuntimeException, match="Malformed labels"):
        analysis.run_analysis(
            table(spark, "results", [(1, 1, at(), '{"car"')]), cameras, output
        )

    for read_report, build_report in [
        (read_totals_report, totals_report),
        (read_hourly_report, hourly_report),
    ]:
        expected = to_published_format(build_report(odd.read("results"), cameras))
        assert read_report(spark, output).dtypes == expected.dtypes
        assert_same_rows(read_report(spark, output), expected)


def test_reports_include_extra_camera_columns_and_exclude_crop_box(
    spark, folder, output
):
    folder.land(results=[(1, 1, at(), '{"car": 3}')])
    cameras = table(spark, "cameras", [(1, "u", "Quay", [0, 0, 1, 1])])
    cameras.withColumn("owner", F.lit("city")).write.parquet(
        f"{folder.path}/cameras.parquet"
    )
    folder.run(reports.analysis_reports, output)
    assert {
        line.value for line in spark.read.text(f"{output}/sum_df.csv").collect()
    } == {
        "camera_id,sum_person,sum_car,sum_motorcycle,sum_bus,sum_truck,"
        "id,url,street,latitude,longitude,owner",
        "1,,3,,,,1,u,Quay,,,city",
    }


@pytest.mark.parametrize(("numbered", "line_end"), [(True, "\n"), (False, "\r\n")])
def test_reports_exported_by_pandas_load_by_column_name(
    spark, odd, tmp_path, numbered, line_end
):
    tables = odd.read("results"), odd.read("cameras").replace(float("nan"), None)
    expected = {
        "sum_df.csv": totals_report(*tables),
        "avg_df.csv": hourly_report(*tables),
    }
    for name, report in expected.items():
        exported = report.toPandas().iloc[:, ::-1]
        exported = exported.astype(
            {column: float for column in exported if "sum_" in column}
        )
        exported.to_csv(tmp_path / name, index=numbered, lineterminator=line_end)
    loaded = analysis.import_reports(spark, str(tmp_path), str(tmp_path / "tables"))
    for report, original in zip(loaded, expected.values()):
        assert report.dtypes == original.dtypes
        assert_same_rows(report, to_published_format(original))


def test_dashboard_tables(spark, odd, output):
    panels = odd.run(dashboard.dashboard_panels, output)
    for name in ("map", "street", "city"):
        stored = Table(spark, f"{output}/{name}_panel").read()
        assert_same_rows(
            stored, panels.where(F.col("panel") == name).select(*stored.columns)
        )
    streets = panels.where("panel = 'street'").select("street").distinct()
    assert_same_rows(Table(spark, f"{output}/streets").read(), streets)


def test_incremental_refresh_with_overlapping_batches_matches_single_merge(
    spark, odd, output, monkeypatch
):
    records = odd.read("new_results")
    cameras = odd.read("cameras")
    fail_on_read_df = odd.read("results").withColumn(
        "labels", F.raise_error(F.lit("read again"))
    )
    analysis.refresh_reports(
        odd.read("results"), records.where("record_id < 90"), cameras, output
    )
    fail_once(monkeypatch, Table, "replace")
    with pytest.raises(InterruptedError):
        analysis.refresh_reports(
            fail_on_read_df, records.where("record_id < 200"), cameras, output
        )
    for _ in range(2):
        analysis.refresh_reports(
            fail_on_read_df, records.where("record_id > 150"), cameras, output
        )

    odd.run(reports.refresh_reports, f"{output}-at-once")
    for read_report in (read_totals_report, read_hourly_report):
        assert_same_rows(
            read_report(spark, output), read_report(spark, f"{output}-at-once")
        )
