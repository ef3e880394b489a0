"""Jobs fed their own or each other's output, in place and into new folders."""

from itertools import count

import pytest
from pyspark.sql import functions as F

from curbsight.queries import ingest, maintenance, reports
from curbsight.sources.catalog import read_table
from curbsight.sources.tables import publish
from tests.support import DataFolder, assert_same_rows, at, table
from tests.test_repeated_ingest import make_frames_at


@pytest.fixture(params=["in place", "into new folders"])
def chain(request, spark, tmp_path):
    """Return a helper that runs jobs in sequence, each reading the previous job's output."""

    class Chain:
        folders = (DataFolder(spark, tmp_path / str(index)) for index in count())

        def start(self, name, rows, **input_tables):
            self.name, self.waiting, self.data = (
                name,
                input_tables,
                next(self.folders).land(**input_tables),
            )
            initial_df = table(spark, name, rows).withColumn("owner", F.lit("city"))
            publish(initial_df, f"{self.data.path}/{name}")

        def run(self, job, **options):
            in_place = request.param == "in place"
            target = self.data if in_place else next(self.folders).land(**self.waiting)
            rows, self.data = (
                job(spark, self.data.path, target.path, **options).collect(),
                target,
            )
            return rows

        def stored(self, *columns):
            return read_table(
                spark, self.data.path, self.name, extra_columns=True
            ).select(*columns)

    return Chain()


def test_insert_results_is_idempotent_even_after_deletion(chain):
    records = [(11, 1, at(60), [], []), (12, 2, at(days=3), [], [])]
    chain.start("results", [(7, 1, at(), "{}", "{}")], new_results=records)
    first_run_rows = chain.run(ingest.insert_results)
    assert_same_rows(chain.run(ingest.insert_results), first_run_rows)
    chain.run(maintenance.delete_results, camera_id=2)
    chain.run(maintenance.dedupe_results)
    assert [row.record_id for row in chain.run(ingest.insert_results)] == [11]
    assert_same_rows(
        chain.stored("source_key", "owner"), [(None, "city"), ("11", None)]
    )


def test_inserted_cameras_count_as_existing_and_are_not_reinserted_after_deletion(
    chain,
):
    chain.start("cameras", [(1, "old")], new_cameras=[(70, "new")])
    origins = [
        [row[:2] for row in chain.run(maintenance.insert_cameras)] for _ in range(2)
    ]
    assert_same_rows(origins[0], [("existing", 1), ("new", 70)])
    assert_same_rows(origins[1], [("existing", 1), ("existing", 2)])
    chain.run(maintenance.delete_cameras, url="new")
    chain.data.land(new_cameras=[(71, "newer")])
    chain.run(maintenance.insert_cameras)
    assert_same_rows(
        chain.stored("id", "url", "owner"), [(1, "old", "city"), (3, "newer", None)]
    )


def test_ingested_frames_count_as_old_on_rerun(chain):
    chain.start(
        "results",
        [(7, 1, at(), "{}")],
        cameras=[(1, "a", "A")],
        frames=make_frames_at(0, 60),
    )
    counts = [chain.run(ingest.ingest_and_report)[0] for _ in range(2)]
    assert [(row.n_old, row.n_new) for row in counts] == [(1, 1), (2, 0)]
    assert_same_rows(chain.stored("id", "owner"), [(7, "city"), (8, None)])


@pytest.mark.parametrize(
    ("job", "subfolder"),
    [(reports.refresh_reports, ""), (ingest.ingest_and_report, "/reports")],
)
def test_extra_camera_columns_propagate_to_both_reports(
    spark, folder, output, job, subfolder
):
    folder.land(results=[(1, 1, at(), '{"car": 3}')], new_results=[], frames=[])
    cameras_df = table(spark, "cameras", [(1, "u", "Quay")]).withColumn(
        "owner", F.lit("city")
    )
    cameras_df.write.parquet(f"{folder.path}/cameras.parquet")
    folder.run(job, output)
    for name in ("sum_df.csv", "avg_df.csv"):
        assert (
            spark.read.csv(f"{output}{subfolder}/{name}", header=True).first().owner
            == "city"
        )
