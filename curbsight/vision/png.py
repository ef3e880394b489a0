"""Decode PNG images of any colour type and bit depth, using only zlib and NumPy."""

import struct
import zlib
from collections import defaultdict

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PALETTE = 3
# Samples per pixel for each colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
_SAMPLES_PER_PIXEL = {0: 1, 2: 3, _PALETTE: 1, 4: 2, 6: 4}
# Allowed bit depths for each colour type.
_BIT_DEPTHS = {
    0: (1, 2, 4, 8, 16),
    2: (8, 16),
    _PALETTE: (1, 2, 4, 8),
    4: (8, 16),
    6: (8, 16),
}
# First column, first row, column step and row step of each pass: 0 is non-interlaced, 1 is Adam7.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (4, 0, 8, 8),
        (0, 4, 4, 8),
        (2, 0, 4, 4),
        (0, 2, 2, 4),
        (1, 0, 2, 2),
        (0, 1, 1, 2),
    ],
}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)


def decode_png(data: bytes) -> np.ndarray | None:
    """Decode a PNG to an 8-bit BGR array, or return None if ``data`` is invalid or truncated."""
    try:
        return _decode(_read_chunks(data))
    except (
        LookupError,
        MemoryError,
        OverflowError,
        ValueError,
        struct.error,
        zlib.error,
    ):
        return None


def _read_chunks(data: bytes) -> dict[bytes, bytes]:
    """Verify each chunk's CRC and return the payloads concatenated by chunk type."""
    if not data.startswith(_SIGNATURE):
        raise ValueError("not a PNG")
    chunks, start = defaultdict(list), len(_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", data, start)
        end = start + 8 + length
        if struct.unpack_from(">I", data, end) != (zlib.crc32(data[start + 4 : end]),):
            raise ValueError("damaged chunk")
        chunks[chunk_type].append(data[start + 8 : end])
        start = end + 4
    return {chunk_type: b"".join(parts) for chunk_type, parts in chunks.items()}


def _decode(chunks: dict[bytes, bytes]) -> np.ndarray:
    width, height, depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if depth not in _BIT_DEPTHS[colour_type] or not width * height:
        raise ValueError("impossible header")
    samples = _SAMPLES_PER_PIXEL[colour_type]
    passes = [
        (np.s_[y::y_step, x::x_step], rows, 1 + (columns * samples * depth + 7) // 8)
        for x, y, x_step, y_step in _INTERLACE_PASSES[interlace]
        if (columns := len(range(x, width, x_step)))
        and (rows := len(range(y, height, y_step)))
    ]
    stream = _inflate(
        chunks[b"IDAT"], sum(rows * line_bytes for _, rows, line_bytes in passes)
    )
    image = np.empty((height, width, samples), np.uint8)
    for pass_slice, rows, line_bytes in passes:
        lines = stream[: rows * line_bytes].reshape(rows, -1)
        stream = stream[rows * line_bytes :]
        packed = _unfilter(
            lines[:, 0], lines[:, 1:].reshape(rows, -1, samples * depth // 8 or 1)
        )
        image[pass_slice] = _unpack(packed, depth)[:, : image[pass_slice].shape[1]]
    if colour_type == _PALETTE:
        image = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[image[:, :, 0]]
    elif depth < 8:
        image *= 255 // (2**depth - 1)
    return image[:, :, 2::-1] if image.shape[2] >= 3 else image[:, :, [0, 0, 0]]


def _inflate(compressed: bytes, expected_size: int) -> np.ndarray:
    """Decompress the ``expected_size`` bytes implied by the header, ignoring any excess data."""
    decompressor = zlib.decompressobj()
    data = decompressor.decompress(compressed, expected_size + 1)
    if len(data) < expected_size or (
        len(data) == expected_size and not decompressor.eof
    ):
        raise ValueError("missing pixels")
    return np.frombuffer(data, np.uint8, expected_size)


def _unpack(packed: np.ndarray, depth: int) -> np.ndarray:
    """Unpack to one byte per sample: the high byte at 16 bits, or the unscaled value otherwise."""
    if depth >= 8:
        return packed[:, :, :: depth // 8]
    shifts = np.arange(8 - depth, -1, -depth).astype(np.uint8)
    return (packed >> shifts & 2**depth - 1).reshape(len(packed), -1, 1)


def _unfilter(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    if filters.max() > _PAETH:
        raise ValueError("unknown filter")
    if filters.max() > _UP:
        return _unfilter_by_diagonals(filters, residuals)
    pixels = residuals.copy()
    pixels[filters == _SUB] = np.cumsum(
        residuals[filters == _SUB], axis=1, dtype=np.uint8
    )
    for row in np.flatnonzero(filters[1:] == _UP):
        pixels[row + 1] += pixels[row]
    return pixels


def _unfilter_by_diagonals(filters: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters one diagonal at a time.

    A pixel depends only on those to its left and above, so each diagonal can be vectorized.
    """
    height, width, samples = residuals.shape
    padded = np.zeros((height + 1, width + 1, samples), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left = padded[y + 1, x]
        above = padded[y, x + 1]
        upper_left = padded[y, x]
        neighbours = np.stack([left, above, upper_left])
        paeth = (
            np.abs(neighbours - (left + above - upper_left))
            .argmin(axis=0)
            .choose(neighbours)
        )
        predicted = filters[y, None].choose(
            [0, left, above, (left + above) // 2, paeth]
        )
        padded[y + 1, x + 1] = (residuals[y, x] + predicted) % 256
    return padded[1:, 1:].astype(np.uint8)
