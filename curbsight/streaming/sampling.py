"""Sample streaming frames, persisting each camera's clock between micro-batches.

The clocks are stored in a table rather than in keyed streaming state. Keyed state would send all
of a camera's frames in a batch through one task, and a batch can hold the entire backlog.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbsight.operators.sampling import (
    CAPTURE_INTERVAL,
    CLOCK_SCHEMA,
    FRAME_KEY_SCHEMA,
    FRAME_KEYS,
    advance_clocks,
    drop_late_arrivals,
    resume_from_clocks,
    sample_frames,
)
from curbsight.operators.skew import lookup
from curbsight.sources.tables import Table
from curbsight.streaming.runner import append_once, is_batch_committed, start_stream
from curbsight.workspace import materialize


class StreamSampler:
    """Samples micro-batches using the per-camera clocks stored in ``OUTPUT/clocks``."""

    def __init__(self, spark: SparkSession, output: str, interval: timedelta):
        self.clocks = Table(spark, f"{output}/clocks", CLOCK_SCHEMA)
        self.interval = interval

    def has_finished(self, batch_key: str) -> bool:
        """Return whether this batch's clock update is already committed."""
        return is_batch_committed(self.clocks, batch_key)

    def behind_clock(self, frames: DataFrame) -> DataFrame:
        """Return the keys of late frames, those captured before their camera's clock."""
        with_clocks = lookup(frames, self.clocks.read(), "camera_id")
        return with_clocks.filter("captured_at < clock").select(*FRAME_KEYS)

    @contextmanager
    def sampling(self, frames: DataFrame, batch_key: str) -> Iterator[DataFrame]:
        """Yield the sampled frame keys, then advance the clocks once the caller has stored them.

        If the batch fails before then, its retry is sampled from the same clocks.
        """
        clocks = self.clocks.read()
        if self.clocks.exists():
            frames = resume_from_clocks(frames, clocks)
        sampled = materialize(sample_frames(frames, self.interval))
        yield sampled
        self.clocks.replace(advance_clocks(clocks, frames, sampled), batch=batch_key)


class SampledFrames:
    """Samples at most one frame per camera and interval, in arrival order.

    Arrival order is ``frame_id`` order. Late frames are dropped and never change earlier samples.
    """

    def __init__(
        self, spark: SparkSession, output: str, interval: timedelta = CAPTURE_INTERVAL
    ):
        self.output = output
        self.throttle = StreamSampler(spark, output, interval)
        self.table = Table(
            spark, f"{output}/sampled_frames", FRAME_KEY_SCHEMA, "captured_at"
        )

    def start(self, frames: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume sampling a stream of frames."""
        return start_stream(
            frames.select(*FRAME_KEYS), self.write_batch, self.output, every
        )

    def write_batch(self, frames: DataFrame, batch_key: str) -> None:
        """Sample one micro-batch and append the result, unless the batch is already committed."""
        if self.throttle.has_finished(batch_key):
            return
        with self.throttle.sampling(
            materialize(drop_late_arrivals(frames)), batch_key
        ) as sampled:
            append_once(self.table, sampled, batch_key)

    def read(self) -> DataFrame:
        """Return the keys of the frames sampled so far."""
        return self.table.read()
