"""Helpers for frames stored as BGR arrays of shape ``(height, width, 3)``."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

_ZERO_BUFFER = np.zeros(1 << 16, np.uint8)


def pictures(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    """Yield each frame in the batch as a zero-copy view of its ``data``, or None if it is null."""
    # Read the buffers directly, since per-value access would copy. The cast only widens offsets.
    data = batch["data"].cast(pa.large_binary())
    _, offset_buffer, data_buffer = data.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(data) + 1, 8 * data.offset
    ).tolist()
    pixels = memoryview(data_buffer or b"").toreadonly()
    rows = zip(
        data.is_valid().to_pylist(),
        batch["height"].to_pylist(),
        batch["width"].to_pylist(),
    )
    for (valid, height, width), (start, end) in zip(rows, pairwise(offsets)):
        yield (
            np.ndarray((height, width, 3), np.uint8, pixels[start:end])
            if valid
            else None
        )


def pixel_columns(images: Sequence[np.ndarray | None]) -> list[pa.Array]:
    """Build Arrow ``height``, ``width``, ``n_channels`` and ``data`` columns; None becomes null."""
    rows = [
        (None,) * 4 if image is None else (*image.shape, image.tobytes())
        for image in images
    ]
    return list(
        map(pa.array, zip(*rows), [pa.int32(), pa.int32(), pa.int32(), pa.binary()])
    )


def visible_part(picture: np.ndarray, crop: Sequence[int] | None) -> np.ndarray:
    """Crop the image, clipping the crop box to the image bounds. The result may be empty."""
    if crop is None:
        return picture
    left, top, right, bottom = (max(edge, 0) for edge in crop)
    return picture[top:bottom, left:right]


def padded_digest(
    region: np.ndarray, left: int, top: int, width: int, height: int
) -> str:
    """Return the SHA-256 of a zero-padded image with ``region`` at ``(left, top)``.

    The hash is computed incrementally, without allocating the padded image.
    """
    digest, position = hashlib.sha256(), 0

    def hash_padding_until(end: int) -> None:
        for start in range(position, end, len(_ZERO_BUFFER)):
            digest.update(_ZERO_BUFFER[: end - start])

    for row, pixels in enumerate(region if region.size else (), top):
        start = 3 * (row * width + left)
        hash_padding_until(start)
        digest.update(pixels.tobytes())
        position = start + pixels.size
    hash_padding_until(3 * width * height)
    return digest.hexdigest()
