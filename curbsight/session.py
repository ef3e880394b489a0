"""SparkSession builder and default configuration for curbsight jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

PIXEL_BATCH_BYTES = 2 << 20

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column makes plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One ingest batch generates more classes than the default codegen cache holds, and isolated
    # sessions don't share the cache. Either would cause the same code to be recompiled repeatedly.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streams accept arbitrarily late data, so keep their state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("curbsight").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_pixel_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for jobs started in this context, unless already configured.

    By default Spark buffers up to 64 MB per Python worker, and each core may run two workers.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_SETTING, PIXEL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_SETTING)
