"""Batch ingestion of frames, image files, raw detections and records into the results table.

Each job appends to ``OUTPUT/results`` and skips rows that already exist, so an interrupted job can
be completed by rerunning it. Invalid input is quarantined with a rejection reason.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.boxes import is_valid_or_null_crop
from curbsight.functions.paths import image_path
from curbsight.operators.cameras import (
    active_cameras,
    croppable_cameras,
    select_camera_columns,
    cameras_by_street,
)
from curbsight.operators.detections import find_orphan_detections, with_frame_boxes
from curbsight.operators.frames import (
    Decoder,
    Encoder,
    decode_images,
    frame_ingest_status,
    with_image,
    with_target_boxes,
)
from curbsight.operators.numbering import highest_id
from curbsight.operators.records import (
    SOURCE_COLUMNS,
    deserialize,
    frames_to_captures,
    log_records,
    records_to_captures,
    serialize,
    source_key_as_id,
    with_counts,
    with_source_columns,
)
from curbsight.operators.sampling import (
    CLOCK_SCHEMA,
    FRAME_KEYS,
    advance_clocks,
    merge_into_history,
    sample_frames,
    rewind_clocks,
)
from curbsight.operators.skew import (
    deduplicate_large_rows,
    lookup,
    prefiltered_lookup,
    repartition_small_input,
)
from curbsight.plans.analysis import run_analysis
from curbsight.session import small_pixel_batches
from curbsight.sources.pictures import (
    parse_picture_paths,
    with_picture_path,
    write_picture_files,
)
from curbsight.sources.result_log import StreetLogs
from curbsight.sources.result_table import ResultTable
from curbsight.sources.tables import Table, collect_distinct_days, publish
from curbsight.vision.detector import Detector
from curbsight.vision.jpeg import encode_jpeg
from curbsight.vision.png import decode_png
from curbsight.workspace import materialize


@dataclass(frozen=True)
class IngestSettings:
    """Settings for frame sampling, object detection and image storage.

    If ``save_images`` is set, each result's ``image`` holds the uncropped frame, encoded with
    ``encoder`` if provided and as raw pixels otherwise.
    """

    detector: Detector
    interval_minutes: float = 1
    save_images: bool = False
    encoder: Encoder | None = None

    @property
    def interval(self) -> timedelta:
        """The minimum time between two sampled frames from the same camera."""
        return timedelta(minutes=self.interval_minutes)


def filter_ingestible_cameras(cameras: DataFrame) -> DataFrame:
    """Return the active cameras whose crop box is valid or null."""
    return croppable_cameras(active_cameras(cameras))


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected frames' keys and ``status``, partitioned by day."""
    return Table(spark, path, dated_by="captured_at")


def build_sampled_frame_results(
    kept: DataFrame,
    frames: DataFrame,
    cameras: DataFrame,
    table: ResultTable,
    settings: IngestSettings,
) -> DataFrame:
    """Build a row for ``table`` from each sampled capture in ``kept``, even with no detections.

    Crop boxes and IDs are attached to the keys first, so the pixel data goes through only one join.
    """
    with_crops = lookup(kept, filter_ingestible_cameras(cameras), "camera_id")
    keys = table.with_new_ids(
        with_crops.select("frame_id", "crop_list", *SOURCE_COLUMNS)
    )
    sampled = prefiltered_lookup(frames, keys, "frame_id")

    def run_detection(df: DataFrame) -> DataFrame:
        detected = with_target_boxes(df, settings.detector).drop("crop_list")
        return serialize(with_counts(detected)).withColumnRenamed(
            "captured_at", "created_at"
        )

    if not settings.save_images:
        return run_detection(repartition_small_input(sampled, frames)).dropDuplicates(
            ["frame_id"]
        )
    deduplicated = deduplicate_large_rows(sampled, "frame_id", source=sampled)
    return run_detection(
        with_image(repartition_small_input(deduplicated, frames), settings.encoder)
    )


def ingest_frames(
    frames: DataFrame, cameras: DataFrame, output: str, settings: IngestSettings
) -> DataFrame:
    """Sample the active cameras' frames, detect objects, and store and log the results.

    Frames are merged by event time with those stored by earlier batch or streaming runs. If a
    late-arriving frame changes the sample, the superseded frames' rows and log lines are removed.
    Sampling uses only the keys, and only the affected day partitions of the table and logs are
    read. Returns the frame-sourced results for those days.
    """
    spark = frames.sparkSession
    event_time = F.col("captured_at")
    interval = settings.interval
    table = ResultTable(spark, output)
    logs = StreetLogs(spark, f"{output}/logs")
    clock_table = Table(spark, f"{output}/clocks", CLOCK_SCHEMA)
    statuses = materialize(
        frame_ingest_status(frames, cameras).select(*FRAME_KEYS, "status")
    )
    days = collect_distinct_days(
        statuses, event_time - interval, event_time, event_time + interval
    )
    _quarantine_frames(statuses.filter("status != 'ready'"), output, days)

    def read_frame_results() -> DataFrame:
        return table.read(days).filter("source = 'frame'")

    ready = statuses.filter("status = 'ready'")
    clocks = clock_table.read()
    changed_days = []
    if table.parts(days) or clock_table.exists():
        sampled, superseded, clocks = _resample(
            ready, read_frame_results(), clocks, interval
        )
        changed_days = collect_distinct_days(superseded, F.col("created_at"))
    else:
        sampled = materialize(sample_frames(ready, interval))

    pending = table.unstored(frames_to_captures(sampled), days)
    new_results = build_sampled_frame_results(pending, frames, cameras, table, settings)
    with small_pixel_batches(spark):
        if changed_days:
            logs.withdraw(superseded, changed_days)
            table.revise(superseded, new_results, changed_days)
        else:
            table.append(new_results)
    logs.append(logs.unlogged(log_records(deserialize(read_frame_results()), cameras)))
    clock_table.replace(
        advance_clocks(clocks, ready, sampled), **clock_table.version().notes
    )
    return read_frame_results()


def _resample(
    ready: DataFrame, stored_results: DataFrame, clocks: DataFrame, interval: timedelta
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the sampled frames, the stored captures they supersede, and the rewound clocks."""
    history = stored_results.select(
        source_key_as_id("frame_id"), "camera_id", "created_at"
    ).toDF(*FRAME_KEYS)
    candidates = materialize(merge_into_history(ready, history, clocks))
    sampled = materialize(sample_frames(candidates, interval))
    superseded = history.join(candidates, "frame_id", "semi").join(
        sampled, "frame_id", "anti"
    )
    return (
        sampled,
        materialize(frames_to_captures(superseded)),
        rewind_clocks(clocks, candidates),
    )


def _quarantine_frames(rejected: DataFrame, output: str, days: Sequence[str]) -> None:
    table = quarantine_table(rejected.sparkSession, f"{output}/set_aside_frames")
    if table.parts(days):
        rejected = rejected.join(table.read(days), rejected.columns, "anti")
    table.append(rejected)


def ingest_and_report(
    frames: DataFrame,
    results: DataFrame,
    cameras: DataFrame,
    output: str,
    settings: IngestSettings,
) -> DataFrame:
    """Ingest frames into a copy of ``results``, then publish both reports on old and new rows.

    Returns the report aggregates, where ``n_new`` counts the rows added from frames.
    """
    table = ResultTable(frames.sparkSession, output)
    table.start_with(results)
    ingest_frames(frames, cameras, output, settings)
    is_new = (F.col("source") == "frame") & (F.col("id") > highest_id(results))
    n_new = F.count_if(is_new).alias("n_new")
    return run_analysis(table.read(), cameras, f"{output}/reports", n_new)


def ingest_picture_files(
    frame_files: DataFrame,
    cameras: DataFrame,
    output: str,
    detector: Detector,
    decoder: Decoder = decode_png,
) -> DataFrame:
    """Store a result for each image file whose street has exactly one active camera.

    Returns all stored file-sourced results, with the file path as ``source_key``.
    """
    table = ResultTable(frame_files.sparkSession, output)
    parsed = with_source_columns(
        parse_picture_paths(repartition_small_input(frame_files)),
        "file",
        F.col("file_path"),
    )
    pending = table.unstored(parsed.withColumnRenamed("captured_at", "created_at"))
    rejection_reason = (
        F.when(F.col("created_at").isNull(), "bad_name")
        .when(F.col("n_cameras").isNull(), "unknown_street")
        .when(F.col("n_cameras") > 1, "shared_street")
        .when(~is_valid_or_null_crop(F.col("crop_list")), "bad_crop")
    )
    with_cameras = (
        lookup(pending, cameras_by_street(cameras), "street", "left")
        .withColumn("reason", rejection_reason)
        .withColumn("file_bytes", F.when(F.col("reason").isNull(), F.col("file_bytes")))
    )
    decoded = decode_images(with_cameras, "file_bytes", decoder).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("data").isNull(), "bad_image"))
    )
    with small_pixel_batches(decoded.sparkSession):
        processed = materialize(with_target_boxes(decoded, detector))
    rejected = processed.filter("reason IS NOT NULL").select("file_path", "reason")
    publish(rejected, f"{output}/set_aside_files")
    valid = processed.filter("reason IS NULL").select(
        *SOURCE_COLUMNS, "camera_id", "created_at", "boxes"
    )
    table.append(serialize(with_counts(valid)))
    return table.read().filter("source = 'file'")


def detection_captures(
    frames: DataFrame,
    detections: DataFrame,
    object_classes: DataFrame,
    cameras: DataFrame,
) -> DataFrame:
    """Build one capture per frame of an ingestible camera from raw model output on its crop."""
    frame_keys = frames.select(*FRAME_KEYS).distinct()
    with_crops = lookup(frame_keys, filter_ingestible_cameras(cameras), "camera_id")
    detected = with_frame_boxes(with_crops, detections, object_classes).drop(
        "crop_list"
    )
    return with_counts(frames_to_captures(detected, source="detections"))


def ingest_detections(
    frames: DataFrame,
    detections: DataFrame,
    object_classes: DataFrame,
    cameras: DataFrame,
    output: str,
) -> DataFrame:
    """Store the results of an externally run model and return all such results.

    Their ``source`` is ``detections``, which distinguishes them from results of sampled frames.
    """
    table = ResultTable(frames.sparkSession, output)
    publish(
        find_orphan_detections(detections, object_classes, frames),
        f"{output}/set_aside_detections",
    )
    captures = detection_captures(frames, detections, object_classes, cameras)
    table.append(serialize(table.unstored(captures)))
    return table.read().filter("source = 'detections'")


def insert_results(results: DataFrame, records: DataFrame, output: str) -> DataFrame:
    """Append ingest records to a copy of ``results`` and return the corresponding stored rows."""
    table = ResultTable(results.sparkSession, output)
    captures = records_to_captures(records)
    table.start_with(results)
    table.append(serialize(table.unstored(captures)))
    keys = with_source_columns(records, "record", F.col("record_id"))
    return table.rows_of(keys.withColumnRenamed("captured_at", "created_at"))


def export_frame_images(
    frames: DataFrame, cameras: DataFrame, output: str, settings: IngestSettings
) -> DataFrame:
    """Ingest frames, saving each JPEG to the ``image`` column and to a per-street directory.

    Returns the stored results with two path columns. ``image_path`` is the path used by the capture
    workers. Some street names make that an invalid or ambiguous file name, so the file itself is
    written to ``picture_path`` under ``OUTPUT/pictures``.
    """
    settings = replace(
        settings, save_images=True, encoder=settings.encoder or encode_jpeg
    )
    stored_results = ingest_frames(frames, cameras, output, settings)
    with_frame_keys = stored_results.select(
        "*", source_key_as_id("frame_id"), F.col("created_at").alias("captured_at")
    )
    with_paths = with_picture_path(
        lookup(
            with_frame_keys,
            select_camera_columns(cameras, "street"),
            "camera_id",
            "left",
        )
    )
    write_picture_files(with_paths, f"{output}/pictures")
    return with_paths.withColumn(
        "image_path", image_path(F.col("street"), F.col("captured_at"))
    )
