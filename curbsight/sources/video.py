"""Read frames from short recorded segments of live video feeds.

A segment has a ``segment_id``, its feed's ``url``, its first frame's timestamp ``started_at`` and
the ``video`` bytes. Decoded video is much larger and few frames are retained, so frames are first
listed without pixel data, and only the selected ones are decoded again. A video frame's
``frame_id`` is a struct of its ``segment_id`` and ``place``, its zero-based index in the segment.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.operators.frames import Decoder
from curbsight.operators.skew import prefiltered_lookup
from curbsight.vision.containers import stills
from curbsight.vision.png import decode_png

_KEY_SCHEMA = "frame_id struct<segment_id:long,place:long>, camera_id long, captured_at timestamp_ntz"
_ARROW_KEYS = {
    "frame_id": pa.struct({"segment_id": pa.int64(), "place": pa.int64()}),
    "camera_id": pa.int64(),
    "captured_at": pa.timestamp("us"),
}
_DIMENSION_COLUMNS = ("height", "width", "n_channels")
_LISTING_SCHEMA = pa.schema(_ARROW_KEYS | {"readable": pa.bool_()})
_FRAME_SCHEMA = pa.schema(
    _ARROW_KEYS | dict.fromkeys(_DIMENSION_COLUMNS, pa.int32()) | {"data": pa.binary()}
)


@dataclass(frozen=True)
class VideoFormat:
    """Functions to ``split`` a video into (time offset, image) pairs and ``decode`` each image."""

    split: Callable[[bytes], Iterator[tuple[timedelta, bytes]]] = stills
    decode: Decoder = decode_png

    def frames(self, segment: dict) -> Iterator[tuple[dict, bytes]]:
        """Yield each frame's keys and encoded image, or one empty image if there are no frames."""
        encoded_frames = list(self.split(segment["video"] or b"")) or [
            (timedelta(), b"")
        ]
        for frame_idx, (offset, image_bytes) in enumerate(encoded_frames):
            try:
                captured_at = segment["started_at"] + offset
            except OverflowError:
                captured_at, image_bytes = segment["started_at"], b""
            frame_id = {"segment_id": segment["segment_id"], "place": frame_idx}
            yield {
                "frame_id": frame_id,
                "camera_id": segment["camera_id"],
                "captured_at": captured_at,
            }, image_bytes


def list_frames(segments: DataFrame, video_format: VideoFormat) -> DataFrame:
    """Return each frame's keys and a ``readable`` flag. ``segments`` must include ``camera_id``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            keys | {"readable": video_format.decode(image_bytes) is not None}
            for segment in _iter_rows(batches)
            for keys, image_bytes in video_format.frames(segment)
        )
        for chunk in batched(rows, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), _LISTING_SCHEMA)

    return segments.mapInArrow(scan_partition, f"{_KEY_SCHEMA}, readable boolean")


def extract_frames(
    segments: DataFrame, selected_frames: DataFrame, video_format: VideoFormat
) -> DataFrame:
    """Decode the readable frames whose ``frame_id`` is in ``selected_frames`` into a frame table."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_rows(batches):
            frames = list(video_format.frames(segment))
            for keys, image_bytes in (
                frames[frame_idx] for frame_idx in segment["places"]
            ):
                image = video_format.decode(image_bytes)
                frame = keys | dict(
                    zip(_DIMENSION_COLUMNS, image.shape), data=image.tobytes()
                )
                yield pa.RecordBatch.from_pylist([frame], _FRAME_SCHEMA)

    by_segment = selected_frames.select("frame_id.*").groupBy("segment_id")
    frame_indices = by_segment.agg(F.collect_set("place").alias("places"))
    return prefiltered_lookup(segments, frame_indices, "segment_id").mapInArrow(
        decode_partition,
        f"{_KEY_SCHEMA}, height int, width int, n_channels int, data binary",
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()
