"""Scratch space on the cluster's shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from curbsight.sources import files

_scoped_scratch: ContextVar[list[str]] = ContextVar("scoped_scratch")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbsight-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory, without creating it."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/curbsight-{app_id}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    path = new_folder(spark, prefix)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table that is deleted on scope or application exit.

    Like a checkpoint, this truncates the lineage. Using Parquet also enables column pruning and
    gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "scratch")
    rows.write.parquet(path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _scoped_scratch.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this scope's scratch tables on exit, so they don't accumulate in a streaming query."""
    scratch_paths = []
    token = _scoped_scratch.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)
