"""Frame operators: ingest validation, decoding, cropping, object detection and compression.

Pixel data is passed to Python in Arrow batches and read zero-copy. Detection runs in the scan
stage and returns only bounding boxes, so frames are deduplicated after detection to avoid
shuffling pixel data.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbsight.functions.boxes import (
    boxes_by_class,
    box_edges,
    is_valid_or_null_crop,
    round_corners,
    translate_corners,
)
from curbsight.operators.cameras import camera_status, croppable_cameras
from curbsight.operators.sampling import FRAME_KEYS
from curbsight.operators.skew import (
    deduplicate_large_rows,
    lookup,
    repartition_small_input,
)
from curbsight.schemas import CORNERS, TARGET_CLASSES
from curbsight.session import PIXEL_BATCH_BYTES
from curbsight.vision.detector import Detector, Model
from curbsight.vision.png import decode_png
from curbsight.vision.raster import padded_digest, pictures, pixel_columns, visible_part

Decoder = Callable[[bytes], np.ndarray | None]
Encoder = Callable[[np.ndarray], bytes]

_PIXEL_COLUMNS = ("height", "width", "n_channels", "data")
_PIXEL_SCHEMA = "height int, width int, n_channels int, data binary"
_CROP_LAYOUT_COLUMNS = ["pad_left", "pad_top", "crop_width", "crop_height"]
_IMAGES_PER_CALL = 32
_FRAMES_PER_SLICE = 16 * _IMAGES_PER_CALL


def is_readable() -> Column:
    """Check that a frame has positive dimensions, three channels and a matching byte length."""
    return F.expr(
        "coalesce(height > 0 AND width > 0 AND n_channels = 3 "
        "AND octet_length(data) / 3 = bigint(height) * width, false)"
    )


def frame_ingest_status(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return one row per frame with its camera's street and crop box, ``n_copies`` and ``status``.

    The status is ``unknown_camera``, ``superseded``, ``bad_crop`` or ``unreadable``, in that order
    of precedence, or ``ready`` if none applies.
    """
    return frame_ingest_status_from_keys(
        frames.withColumn("readable", is_readable()), cameras
    )


def frame_ingest_status_from_keys(
    frame_keys: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Compute :func:`frame_ingest_status` from only the frame keys and the ``readable`` flag."""
    unique_frames = frame_keys.groupBy(*FRAME_KEYS).agg(
        F.count("*").alias("n_copies"), F.every("readable").alias("readable")
    )
    status = (
        F.when(F.isnull("active"), "unknown_camera")
        .when(~F.col("active"), "superseded")
        .when(~is_valid_or_null_crop(F.col("crop_list")), "bad_crop")
        .when(~F.col("readable"), "unreadable")
        .otherwise("ready")
    )
    return lookup(unique_frames, camera_status(cameras), "camera_id", "left").select(
        *FRAME_KEYS, "street", "crop_list", "n_copies", status.alias("status")
    )


def croppable_frames(
    frames: DataFrame, cameras: DataFrame, once: bool = False
) -> DataFrame:
    """Return readable frames whose camera has a valid or null crop box, adding ``crop_list``."""
    # Filter on readability last so that counting frames per camera does not read pixel data.
    croppable = lookup(frames, croppable_cameras(cameras), "camera_id").filter(
        is_readable()
    )
    return repartition_small_input(
        deduplicate_large_rows(croppable, "frame_id", frames) if once else croppable,
        frames,
    )


def crop_frames(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """Deduplicate the croppable frames and crop each to its camera's crop box.

    The crop is ``crop_width`` by ``crop_height``, padded with black outside the frame. Padding is
    not stored, so boxes of any size are supported: the pixel columns hold only the region inside
    the frame (possibly empty), offset by ``pad_left`` and ``pad_top`` from the crop origin.
    """

    def crop_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return map(visible_part, pictures(batch), batch["crop_list"].to_pylist())

    full_frame_box = F.array(F.lit(0), F.lit(0), "width", "height")
    left, top, right, bottom = box_edges(F.coalesce("crop_list", full_frame_box))
    layout = [
        F.greatest(-left, F.lit(0)),
        F.greatest(-top, F.lit(0)),
        right - left,
        bottom - top,
    ]
    with_layout = croppable_frames(frames, cameras, once=True).withColumns(
        dict(zip(_CROP_LAYOUT_COLUMNS, layout))
    )
    return _with_pixels(with_layout, [*FRAME_KEYS, *_CROP_LAYOUT_COLUMNS], crop_batch)


def crop_digest(max_pixels: int = 1 << 36) -> Column:
    """Compute the SHA-256 of a crop from :func:`crop_frames`, including its padding.

    Returns null for crops larger than ``max_pixels``, since a box can be too large to hash.
    """

    @F.arrow_udf("string")
    def digest(crops: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(crops)
        layouts = zip(*batch.select(_CROP_LAYOUT_COLUMNS).to_pydict().values())
        digests = [
            (
                padded_digest(region, left, top, width, height)
                if width * height <= max_pixels
                else None
            )
            for region, (left, top, width, height) in zip(pictures(batch), layouts)
        ]
        return pa.array(digests, pa.string())

    return digest(F.struct(*_CROP_LAYOUT_COLUMNS, "height", "width", "data"))


def decode_images(
    files: DataFrame, column: str, decoder: Decoder = decode_png
) -> DataFrame:
    """Replace a column of encoded images with pixel columns, which are null if decoding fails."""

    def decode_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
        return (
            decoder(file.as_py()) if file.is_valid else None for file in batch[column]
        )

    return _with_pixels(files, files.drop(column).columns, decode_batch)


def with_image(frames: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """Add ``image`` to readable frames: the raw pixels, or the output of ``encoder`` if given."""
    if encoder is None:
        return frames.withColumn("image", F.col("data"))

    @F.arrow_udf("binary")
    def encode(height: pa.Array, width: pa.Array, data: pa.Array) -> pa.Array:
        batch = pa.record_batch({"height": height, "width": width, "data": data})
        return pa.array(map(encoder, pictures(batch)), pa.binary())

    return frames.withColumn("image", encode("height", "width", "data"))


def _build_output_schema(
    df: DataFrame, keep_cols: Sequence[str], added_ddl: str
) -> StructType:
    return StructType(
        [df.schema[name] for name in keep_cols] + StructType.fromDDL(added_ddl).fields
    )


def _with_pixels(
    df: DataFrame,
    keep_cols: Sequence[str],
    image_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray | None]],
) -> DataFrame:
    """Return ``keep_cols`` followed by the pixel columns of the images that ``image_fn`` yields.

    Decoding and padding can multiply a batch's size, so the output is rebatched by byte size.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.select(keep_cols)
            for images in _batch_images(image_fn(batch)):
                columns = remaining[: len(images)].columns + pixel_columns(images)
                yield pa.record_batch(columns, [*keep_cols, *_PIXEL_COLUMNS])
                remaining = remaining[len(images) :]

    return df.mapInArrow(
        process_batches, _build_output_schema(df, keep_cols, _PIXEL_SCHEMA)
    )


def _batch_images(
    images: Iterable[np.ndarray | None],
) -> Iterator[list[np.ndarray | None]]:
    batch, batch_bytes = [], 0
    for image in images:
        batch.append(image)
        batch_bytes += np.size(image)
        if batch_bytes >= PIXEL_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def with_detections(frames: DataFrame, detector: Detector) -> DataFrame:
    """Replace the pixel columns with ``detections``, an array of class ids and box corners.

    The model runs on the intersection of the frame and its ``crop_list``, so box coordinates are
    relative to that region's origin. Each frame must be readable or have null ``data``.
    """
    keep_cols = frames.drop(*_PIXEL_COLUMNS).columns

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = detector.load()
        for batch in _slice_batches(batches):
            regions = [
                None if image is None else visible_part(image, crop)
                for image, crop in zip(pictures(batch), batch["crop_list"].to_pylist())
            ]
            yield batch.select(keep_cols).append_column(
                "detections", _run_model(model, regions)
            )

    detections_ddl = "detections array<struct<class_id:bigint,x1:double,y1:double,x2:double,y2:double>>"
    return frames.mapInArrow(
        detect, _build_output_schema(frames, keep_cols, detections_ddl)
    )


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of at most ``_FRAMES_PER_SLICE`` rows.

    An output batch shares memory with its input and is retained until the next one is ready.
    Yielding per slice releases a batch's pixel data as soon as work on the next batch has begun.
    """
    for batch in batches:
        for start in range(0, len(batch), _FRAMES_PER_SLICE):
            yield batch.slice(start, _FRAMES_PER_SLICE)


def _run_model(model: Model, images: Sequence[np.ndarray | None]) -> pa.ListArray:
    detections = [np.empty((0, 5))] * len(images)
    valid_indices = (
        i for i, image in enumerate(images) if image is not None and image.size
    )
    for indices in batched(valid_indices, _IMAGES_PER_CALL):
        for i, objects in zip(
            indices, model([images[i] for i in indices]), strict=True
        ):
            detections[i] = np.reshape(objects, (-1, 5))
    class_ids, *corners = np.concatenate(detections, dtype=float).T
    objects = pa.StructArray.from_arrays(
        [class_ids.astype(np.int64), *corners], ["class_id", *CORNERS]
    )
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, detections)]), objects)


def with_target_boxes(
    frames: DataFrame, detector: Detector, classes: Sequence[str] = TARGET_CLASSES
) -> DataFrame:
    """Replace the pixel columns with ``boxes``: detections within ``crop_list``, keyed by class.

    Boxes use integer pixel coordinates of the full frame. Classes and boxes keep the model's order.
    """
    class_names = {
        class_id: name
        for class_id, name in detector.class_names.items()
        if name in classes
    }
    labels = F.map_from_arrays(
        F.lit(list(class_names)).cast("array<bigint>"), F.lit([*class_names.values()])
    )
    region_origin = F.transform("crop_list", lambda edge: F.greatest(edge, F.lit(0)))

    def to_labelled_box(detection: Column) -> Column:
        corners = translate_corners(
            round_corners([detection[c] for c in CORNERS]), F.col("_corner")
        )
        return F.struct(
            labels[detection.class_id].alias("label"), F.array(*corners).alias("box")
        )

    targets = F.filter(
        "detections", lambda detection: detection.class_id.isin(*class_names)
    )
    return (
        with_detections(frames, detector)
        .withColumn("_corner", region_origin)
        .withColumn("_objects", F.transform(targets, to_labelled_box))
        .withColumn("boxes", boxes_by_class(F.col("_objects")))
        .drop("detections", "_corner", "_objects")
    )


def detect_objects(frames: DataFrame, detector: Detector) -> DataFrame:
    """Detect objects of any class in the uncropped readable frames, one row per detection."""
    full_frames = repartition_small_input(frames.filter(is_readable())).select(
        "frame_id",
        "camera_id",
        *_PIXEL_COLUMNS,
        F.lit(None).cast("array<int>").alias("crop_list")
    )
    return (
        with_detections(full_frames, detector)
        .dropDuplicates(["frame_id"])
        .select(
            "frame_id",
            "camera_id",
            F.posexplode("detections").alias("det_idx", "found"),
        )
        .select("frame_id", "camera_id", "det_idx", "found.*")
    )


def detect_in_region(
    frames: DataFrame,
    cameras: DataFrame,
    detector: Detector,
    classes: Sequence[str] = TARGET_CLASSES,
) -> DataFrame:
    """Return ``n`` and ``boxes`` per croppable frame and class detected in its crop box."""
    return (
        with_target_boxes(croppable_frames(frames, cameras), detector, classes)
        .select("frame_id", "camera_id", "boxes")
        .dropDuplicates(["frame_id"])
        .select("frame_id", "camera_id", F.explode("boxes").alias("label", "boxes"))
        .select("frame_id", "camera_id", "label", F.size("boxes").alias("n"), "boxes")
    )
