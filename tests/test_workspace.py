"""Tests for scratch table location and cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from curbsight.sources import files
from curbsight.workspace import materialize, scratch_scope, shared_folder


def test_scratch_tables_are_written_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        Path(shared_folder(spark)).name in file for file in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(session) == "hdfs:///shared"


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(existing_df).inputFiles()
    assert scoped_files and not any(files.exists(spark, file) for file in scoped_files)
    assert existing_df.count() == 3
