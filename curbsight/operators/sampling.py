"""Downsample each camera's frames to at most one per interval.

A camera's first frame initialises its clock and is not kept. A frame at least one interval after
the clock is kept and resets it. Each decision depends on the previous one, so to avoid processing
a whole camera in one task, time is partitioned into *spans* of 60 intervals and sampled in stages:

1. summarise each span independently, mapping every possible initial clock to its final clock;
2. scan the compact summaries in order to resolve each span's actual initial clock;
3. sample each span independently, starting from that clock.
"""

from bisect import bisect_left
from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsight.functions.times import floor_div, to_micros, slot, duration_micros
from curbsight.operators.components import find_roots
from curbsight.operators.skew import find_skewed_slots, lookup
from curbsight.workspace import materialize

CAPTURE_INTERVAL = timedelta(minutes=1)
FRAME_KEYS = ("frame_id", "camera_id", "captured_at")
FRAME_KEY_SCHEMA = "frame_id bigint, camera_id bigint, captured_at timestamp_ntz"
CLOCK_SCHEMA = "camera_id bigint, started timestamp_ntz, clock timestamp_ntz"

_INTERVALS_PER_SPAN = 60
_SPAN_SUMMARY_SCHEMA = (
    "camera_id long, span long, first long, due_by array<long>, last_kept array<long>"
)
_SPAN_ENTRY_SCHEMA = "camera_id long, span long, due timestamp_ntz"


def sample_frames(
    frames: DataFrame,
    interval: timedelta = CAPTURE_INTERVAL,
    crowded_span: int = 1_000_000,
    lanes: int = 256,
) -> DataFrame:
    """Sample each camera in ``(captured_at, frame_id)`` order and return the sampled frame keys.

    Cameras with more than ``crowded_span`` frames in a span are prefiltered in ``lanes`` parallel
    groups. The prefilter does not affect the result, and its output does not grow with frame rate.
    """
    if interval <= timedelta():
        raise ValueError("The capture interval must be positive")
    span_length = timedelta(
        seconds=ceil(interval.total_seconds() * _INTERVALS_PER_SPAN)
    )
    span = slot(F.col("captured_at"), span_length).alias("span")
    frames = frames.select(*FRAME_KEYS)

    skewed_spans = find_skewed_slots(frames, "captured_at", span_length, crowded_span)
    if not skewed_spans.isEmpty():
        skewed_cameras = materialize(skewed_spans.distinct())
        prefiltered = _prefilter_dense_frames(
            lookup(frames, skewed_cameras, "camera_id", "semi"), interval, lanes
        )
        frames = lookup(frames, skewed_cameras, "camera_id", "anti").unionByName(
            prefiltered
        )

    sorted_frames = F.sort_array(F.collect_set(F.struct("captured_at", "frame_id")))
    spans = materialize(
        frames.groupBy("camera_id", span).agg(sorted_frames.alias("frames"))
    )
    step = duration_micros(interval)
    initial_states = (
        spans.select("camera_id", "span", "frames.captured_at")
        .mapInArrow(partial(_summarise_spans, step=step), _SPAN_SUMMARY_SCHEMA)
        .repartition("camera_id")
        .sortWithinPartitions("camera_id", "span")
        .mapInArrow(partial(_propagate_clocks, step=step), _SPAN_ENTRY_SCHEMA)
    )
    sampled = _sample_span(F.col("frames"), F.col("due"), interval)
    return (
        spans.join(initial_states, ["camera_id", "span"])
        .select("camera_id", sampled)
        .select(*FRAME_KEYS)
    )


def _summarise_spans(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    """Summarise each span: if a frame is due by ``due_by[i]``, the final clock is ``last_kept[i]``.

    The clock was last set before the span, so a frame is due within its first interval. Different
    initial clocks quickly converge on the same frames, leaving only a few distinct final clocks.
    Timestamps are in microseconds.
    """
    for batch in batches:
        timestamps = batch["captured_at"].values.view(pa.int64()).to_numpy()
        first, due_by, last_kept = [], [], []
        for start, end in pairwise(batch["captured_at"].offsets.to_pylist()):
            span_times = timestamps[start:end]
            next_idx = span_times.searchsorted(span_times + step)
            last_idx = find_roots(
                np.where(
                    next_idx < len(span_times), next_idx, np.arange(len(span_times))
                )
            )
            final_clocks = span_times[last_idx[: next_idx[0] + 1]]
            distinct_idx = np.flatnonzero(
                np.append(final_clocks[:-1] != final_clocks[1:], True)
            )
            first.append(span_times[0])
            due_by.append(span_times[distinct_idx])
            last_kept.append(final_clocks[distinct_idx])
        keys = {name: batch[name] for name in ("camera_id", "span")}
        yield pa.record_batch(
            {**keys, "first": first, "due_by": due_by, "last_kept": last_kept}
        )


def _propagate_clocks(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    """Scan summaries sorted by camera and span, and emit each span's initial due time."""
    current_camera_id, due = None, None
    for batch in batches:
        due_times = []
        for camera_id, _, first, due_by, last_kept in zip(*batch.to_pydict().values()):
            if camera_id != current_camera_id:
                current_camera_id, due = camera_id, first + step
            due_times.append(due)
            idx = bisect_left(due_by, due)
            if idx < len(last_kept):
                due = last_kept[idx] + step
        keys = batch.select(["camera_id", "span"])
        yield keys.append_column("due", pa.array(due_times, pa.timestamp("us")))


def _sample_span(frames: Column, due: Column, interval: timedelta) -> Column:
    """Sample a span from its initial ``due`` time, generating one row per sampled frame."""

    def update_state(state: Column, frame: Column) -> Column:
        captured_at = frame.captured_at
        sampled = F.array_append(state.kept, frame)
        next_state = F.struct(
            (captured_at + interval).alias("due"), sampled.alias("kept")
        )
        return F.when(captured_at >= state.due, next_state).otherwise(state)

    initial_state = F.struct(due.alias("due"), F.slice(frames, 1, 0).alias("kept"))
    return F.inline(F.aggregate(frames, initial_state, update_state).kept)


def _deduplicate_by_timestamp(frames: DataFrame) -> DataFrame:
    """Keep the lowest ``frame_id`` per camera and timestamp, since no other can be sampled."""
    return frames.groupBy("camera_id", "captured_at").agg(
        F.min("frame_id").alias("frame_id")
    )


def _prefilter_dense_frames(
    frames: DataFrame, interval: timedelta, lanes: int
) -> DataFrame:
    """Reduce high-frame-rate input to a candidate set that contains every sampled frame.

    Each interval is split into ``lanes`` buckets, and a lane groups the same bucket of every
    interval. A sampled frame's successor is either in the next bucket of the same lane or is the
    first frame of some bucket. The only candidates in a lane are therefore the frames reachable
    from the first frames of its buckets.
    """
    step = duration_micros(interval)

    def filter_reachable(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("at")
        timestamps = lane["at"].to_numpy()
        next_idx = timestamps.searchsorted(timestamps + step)
        visited = np.append(np.diff(timestamps // step, prepend=-1) > 0, True)
        frontier = np.flatnonzero(visited[:-1])
        while len(frontier):
            frontier = np.unique(next_idx[frontier])
            frontier = frontier[~visited[frontier]]
            visited[frontier] = True
        return lane.filter(visited[:-1]).select(FRAME_KEYS)

    return (
        _deduplicate_by_timestamp(frames)
        .withColumn("at", to_micros(F.col("captured_at")))
        .withColumn("lane", floor_div(F.col("at") % step * lanes, step))
        .groupBy("camera_id", "lane")
        .applyInArrow(filter_reachable, frames.select(*FRAME_KEYS).schema)
    )


def drop_late_arrivals(frames: DataFrame) -> DataFrame:
    """Return keys of frames captured after all of their camera's frames with a lower ``frame_id``.

    A throttle that runs in arrival order never keeps any other frame. The remaining frames arrive
    in capture order, so sampling them by event time reproduces that throttle exactly.
    """
    time_desc_window = Window.partitionBy("camera_id", "slot").orderBy(
        F.desc("captured_at")
    )
    slot_desc_window = Window.partitionBy("camera_id").orderBy(F.desc("slot"))
    slotted = _deduplicate_by_timestamp(frames).withColumn(
        "slot", slot(F.col("captured_at"), timedelta(minutes=1))
    )
    earliest_arrivals = (
        slotted.groupBy("camera_id", "slot")
        .agg(F.min("frame_id").alias("frame_id"))
        .withColumn("next_slot", F.lag("frame_id").over(slot_desc_window))
        .select(
            "camera_id",
            "slot",
            F.min("next_slot").over(slot_desc_window).alias("after_slot"),
        )
    )
    return (
        slotted.join(earliest_arrivals, ["camera_id", "slot"])
        .withColumn("in_slot", F.min("frame_id").over(time_desc_window))
        .filter(F.col("frame_id") == F.least("in_slot", "after_slot"))
        .select(*FRAME_KEYS)
    )


def resume_from_clocks(frames: DataFrame, clocks: DataFrame) -> DataFrame:
    """Return the frame keys needed to resume sampling from each camera's ``clock``.

    Frames at or before the clock are dropped, and the clock is added as a synthetic first frame.
    """
    with_clocks = lookup(frames, clocks, "camera_id", "left")
    new_frames = with_clocks.filter("clock IS NULL OR captured_at > clock")
    return new_frames.select(*FRAME_KEYS).union(
        clocks.select(F.lit(None), "camera_id", "clock")
    )


def merge_into_history(
    frames: DataFrame, sampled_history: DataFrame, clocks: DataFrame
) -> DataFrame:
    """Return the frame keys needed to sample ``frames`` together with previously sampled frames.

    History at or after a camera's earliest new frame is resampled. If the camera's clock had
    already started, its value at that point is added as a synthetic first frame.
    """
    first_new = frames.groupBy("camera_id").agg(F.min("captured_at").alias("first_new"))
    clock_starts = clocks.select(F.lit(None), "camera_id", "started")
    history = lookup(
        sampled_history.select(*FRAME_KEYS).union(clock_starts),
        materialize(first_new),
        "camera_id",
    )
    earlier_by_camera = history.filter("captured_at < first_new").groupBy("camera_id")
    seed_frames = earlier_by_camera.agg(F.max("captured_at")).select(F.lit(None), "*")
    to_resample = history.filter("captured_at >= first_new AND frame_id IS NOT NULL")
    return (
        frames.select(*FRAME_KEYS)
        .union(to_resample.select(*FRAME_KEYS))
        .union(seed_frames)
    )


def rewind_clocks(clocks: DataFrame, frames: DataFrame) -> DataFrame:
    """Reset each ``clock`` within the time range of its camera's ``frames`` to the range start."""
    time_ranges = frames.groupBy("camera_id").agg(
        F.min("captured_at").alias("first"), F.max("captured_at").alias("last")
    )
    return clocks.join(time_ranges, "camera_id", "left").selectExpr(
        "camera_id",
        "started",
        "if(clock BETWEEN first AND last, first, clock) AS clock",
    )


def advance_clocks(
    clocks: DataFrame, frames: DataFrame, sampled: DataFrame
) -> DataFrame:
    """Return each camera's updated ``started`` and ``clock`` after sampling ``frames``."""
    updates_by_camera = (
        clocks.union(frames.select("camera_id", "captured_at", F.lit(None)))
        .union(sampled.select("camera_id", F.lit(None), "captured_at"))
        .groupBy("camera_id")
    )
    started = F.min("started")
    clock = F.coalesce(F.max("clock"), started)
    return updates_by_camera.agg(started.alias("started"), clock.alias("clock"))
