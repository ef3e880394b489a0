"""Streaming ingest: sample incoming frames, detect objects, and store and log the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbsight.operators.cameras import camera_registry
from curbsight.operators.frames import (
    frame_ingest_status,
    frame_ingest_status_from_keys,
)
from curbsight.operators.records import (
    deserialize,
    frames_to_captures,
    log_records,
    with_source_columns,
)
from curbsight.operators.sampling import FRAME_KEYS
from curbsight.operators.skew import lookup, repartition_small_input
from curbsight.plans.ingest import (
    IngestSettings,
    build_sampled_frame_results,
    quarantine_table,
)
from curbsight.session import small_pixel_batches
from curbsight.sources.result_log import StreetLogs
from curbsight.sources.result_table import ResultTable
from curbsight.sources.video import VideoFormat, extract_frames, list_frames
from curbsight.streaming.runner import append_once, is_batch_committed, start_stream
from curbsight.streaming.sampling import StreamSampler
from curbsight.workspace import materialize


class LiveIngest:
    """Ingests a frame stream into ``OUTPUT/results`` and the street logs in ``OUTPUT/logs``.

    Each micro-batch is processed in capture order, resuming from the camera clocks saved by
    earlier batches or a backfill. Frames that are unreadable or have no usable camera are
    quarantined in ``OUTPUT/set_aside_frames``. Frames older than their camera's clock are
    quarantined as ``late`` unless already stored, and can be recovered by a backfill. Ingest is
    therefore idempotent: a redelivered frame adds no result.
    """

    def __init__(self, cameras: DataFrame, output: str, settings: IngestSettings):
        spark = cameras.sparkSession
        self.cameras = cameras
        self.output = output
        self.settings = settings
        self.throttle = StreamSampler(spark, output, settings.interval)
        self.results = ResultTable(spark, output)
        self.logs = StreetLogs(spark, f"{output}/logs")
        self.set_aside = quarantine_table(spark, f"{output}/set_aside_frames")

    def start(self, frames: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream of frames."""
        return start_stream(frames, self.write_batch, self.output, every)

    def read(self) -> DataFrame:
        """Return the results ingested from frames so far."""
        return self.results.read().filter("source = 'frame'")

    def write_batch(self, frames: DataFrame, batch_key: str) -> None:
        """Ingest one micro-batch, skipping any steps that an earlier attempt completed."""
        if self.throttle.has_finished(batch_key):
            return
        statuses = materialize(self._intake(frames).select(*FRAME_KEYS, "status"))
        ready = statuses.filter("status = 'ready'")
        rejected = statuses.filter("status != 'ready'")
        if self.throttle.clocks.exists():
            late = self.results.unstored(
                self._captures(self.throttle.behind_clock(ready))
            )
            late = late.select("frame_id", "camera_id", "created_at", F.lit("late"))
            rejected = rejected.union(late)
        append_once(self.set_aside, rejected, batch_key)
        with self.throttle.sampling(ready, batch_key) as sampled:
            self._store_and_log(self._captures(sampled), frames, batch_key)

    def _store_and_log(
        self, sampled: DataFrame, frames: DataFrame, batch_key: str
    ) -> None:
        already_committed = is_batch_committed(self.results, batch_key)
        if already_committed:
            stored = self.results.rows_of(sampled)
        else:
            pending = self.results.unstored(sampled)
            pixels = self._pixels(frames, sampled)
            new_results = build_sampled_frame_results(
                pending, pixels, self.cameras, self.results, self.settings
            )
            with small_pixel_batches(new_results.sparkSession):
                stored = self.results.append(new_results, batch=batch_key)
        records = log_records(deserialize(stored), self.cameras)
        # Logging follows the commit, so only an already committed batch needs deduplicating.
        self.logs.append(self.logs.unlogged(records) if already_committed else records)

    def _intake(self, batch_df: DataFrame) -> DataFrame:
        return frame_ingest_status(batch_df, self.cameras)

    def _captures(self, frames: DataFrame) -> DataFrame:
        return frames_to_captures(frames)

    def _pixels(self, batch_df: DataFrame, sampled: DataFrame) -> DataFrame:
        """Return a frame table with pixel data for at least the sampled frames."""
        return batch_df


class LiveVideoIngest(LiveIngest):
    """Ingests a stream of video segments, matching each feed to its active camera by URL.

    A result's ``source_key`` is ``SEGMENT#PLACE``. Corrupt frames and segments with no frames are
    quarantined in ``OUTPUT/video/set_aside_frames`` without blocking the rest of the batch.
    """

    def __init__(
        self,
        cameras: DataFrame,
        output: str,
        settings: IngestSettings,
        video_format: VideoFormat = VideoFormat(),
    ):
        super().__init__(cameras, output, settings)
        self.form = video_format
        self.set_aside = quarantine_table(
            cameras.sparkSession, f"{output}/video/set_aside_frames"
        )

    def start(self, segments: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume ingesting a stream of segments."""
        return start_stream(segments, self.write_batch, f"{self.output}/video", every)

    def read(self) -> DataFrame:
        """Return the results ingested from video so far."""
        return self.results.read().filter("source = 'video'")

    def _with_camera(self, segments: DataFrame) -> DataFrame:
        feeds = camera_registry(self.cameras).select("url", "camera_id")
        return lookup(repartition_small_input(segments), feeds, "url", "left")

    def _intake(self, batch_df: DataFrame) -> DataFrame:
        frame_keys = list_frames(self._with_camera(batch_df), self.form)
        return frame_ingest_status_from_keys(materialize(frame_keys), self.cameras)

    def _captures(self, frames: DataFrame) -> DataFrame:
        key = F.concat_ws("#", "frame_id.segment_id", "frame_id.place")
        return with_source_columns(frames, "video", key).withColumnRenamed(
            "captured_at", "created_at"
        )

    def _pixels(self, batch_df: DataFrame, sampled: DataFrame) -> DataFrame:
        return extract_frames(self._with_camera(batch_df), sampled, self.form)
