"""Summary tables maintained incrementally by streaming queries.

Each is a streaming aggregation, partially aggregated per input partition before the shuffle, whose
updated rows are upserted into a table. There is no watermark, so late data is never dropped.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbsight.functions.counts import class_avg_exprs, class_sum_exprs
from curbsight.functions.times import time_bucket_start
from curbsight.operators.cameras import select_camera_columns
from curbsight.operators.reports import widen_labels, widen_records
from curbsight.operators.skew import deduplicate_within_batches
from curbsight.operators.timeline import MAX_GAP, activity_slots, capture_sessions
from curbsight.schemas import CHART_CLASSES, HOURLY_CLASSES
from curbsight.sources.tables import KeyedTable
from curbsight.streaming.runner import start_stream


class StreamedSummary(ABC):
    """Base class for a summary table at ``OUTPUT/summary`` with one row per value of ``keys``."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        self.output = output
        self.table = KeyedTable(spark, f"{output}/summary", self.keys)

    @abstractmethod
    def summarise(self, stream: DataFrame) -> DataFrame:
        """Aggregate the stream by ``keys``."""

    def describe(self, updates: DataFrame) -> DataFrame:
        """Transform a micro-batch's updated aggregates into the rows to store."""
        return updates

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query that maintains the summary."""
        summary = self.summarise(stream)
        empty_df = stream.sparkSession.createDataFrame([], summary.schema)
        self.table.declare(self.describe(empty_df).schema)
        return start_stream(
            summary, self.write_batch, self.output, every, mode="update"
        )

    def write_batch(self, updates: DataFrame, _batch_key: str) -> None:
        """Upsert one batch's updated rows. They hold running totals, so replays are idempotent."""
        self.table.upsert(self.describe(updates))

    def read(self) -> DataFrame:
        """Return the summary as of the last committed batch."""
        return self.table.read()


class _CameraSummary(StreamedSummary):
    """A summary restricted to registered cameras and enriched with their ``camera_columns``."""

    camera_columns: tuple[str, ...]

    def __init__(self, cameras: DataFrame, output: str):
        super().__init__(cameras.sparkSession, output)
        self.cameras = select_camera_columns(cameras, *self.camera_columns)

    def describe(self, updates: DataFrame) -> DataFrame:
        measure_columns = updates.drop(*self.keys).columns
        joined = updates.join(self.cameras, "camera_id")
        return joined.select(*self.keys, *self.camera_columns, *measure_columns)


class HourlyReport(_CameraSummary):
    """The hourly report of a stream of results. Malformed labels fail the stream."""

    keys = ("camera_id", "hour")
    camera_columns = ("street",)

    def summarise(self, stream: DataFrame) -> DataFrame:
        return (
            widen_labels(stream, HOURLY_CLASSES)
            .groupBy(*self.keys)
            .agg(F.count("*").alias("n_results"), *class_avg_exprs(HOURLY_CLASSES))
        )


class LiveMap(_CameraSummary):
    """Each camera's latest ingest record by capture time, breaking ties by highest ``record_id``."""

    keys = ("camera_id",)
    camera_columns = ("street", "latitude", "longitude")

    def summarise(self, stream: DataFrame) -> DataFrame:
        latest = F.max(F.struct("captured_at", "record_id", *CHART_CLASSES))
        return (
            widen_records(stream, CHART_CLASSES, missing_as_zero=True)
            .groupBy(*self.keys)
            .agg(latest.alias("latest"))
            .select(*self.keys, "latest.*")
            .select(*self.keys, "record_id", "captured_at", *CHART_CLASSES)
        )


class WindowCounts(StreamedSummary):
    """Totals of deduplicated ingest records per camera and tumbling window of capture time."""

    keys = ("camera_id", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: timedelta = timedelta(minutes=15),
    ):
        super().__init__(spark, output)
        self.length = length

    def summarise(self, stream: DataFrame) -> DataFrame:
        classes = ("person", "car", "bus", "truck")
        max_exprs = [F.max(label).alias(f"max_{label}") for label in ("person", "car")]
        return (
            deduplicate_within_batches(
                widen_records(stream, classes, missing_as_zero=True)
            )
            .dropDuplicates(["record_id"])
            .withColumn(
                "window_start", time_bucket_start(F.col("captured_at"), self.length)
            )
            .groupBy(*self.keys)
            .agg(F.count("*").alias("n_records"), *class_sum_exprs(classes), *max_exprs)
        )


class CaptureSessions(StreamedSummary):
    """Sessionizes a stream of results into each camera's periods of continuous reporting.

    The query maintains activity slots, which a late result can only extend. Slots are merged into
    sessions at read time, so a result that bridges two sessions requires no retraction.
    """

    keys = ("camera_id", "slot")

    def __init__(self, spark: SparkSession, output: str, max_gap: timedelta = MAX_GAP):
        super().__init__(spark, output)
        self.max_gap = max_gap

    def summarise(self, stream: DataFrame) -> DataFrame:
        return activity_slots(stream, self.max_gap)

    def read(self) -> DataFrame:
        return capture_sessions(super().read(), self.max_gap)
