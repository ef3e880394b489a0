"""Encode baseline JPEG images, without chroma subsampling, using only NumPy."""

import struct

import numpy as np

# BGR to YCbCr conversion matrix.
_TO_YCBCR = np.array(
    [[0.114, 0.587, 0.299], [0.5, -0.331264, -0.168736], [-0.081312, -0.418688, 0.5]]
)
_ROW, _COLUMN = np.divmod(np.arange(64), 8)
_ZIGZAG = np.lexsort((np.where((_ROW + _COLUMN) % 2, _ROW, _COLUMN), _ROW + _COLUMN))
_DCT_BASIS = np.cos(np.pi * np.outer(np.arange(8), np.arange(8) + 0.5) / 8) / 2
_DCT_BASIS[0] /= np.sqrt(2)
# Maps a block's 64 samples to its DCT coefficients, in zigzag order.
_ZIGZAG_DCT_MATRIX = np.kron(_DCT_BASIS, _DCT_BASIS)[_ZIGZAG].T

# DC symbols are numbered from 0 and AC symbols from this offset.
_AC = 256
_END_OF_BLOCK, _SIXTEEN_ZEROS = _AC, _AC + 0xF0


def encode_jpeg(picture: np.ndarray, quality: int = 90) -> bytes:
    """Encode a BGR image as JPEG. ``quality`` ranges from 1 to 100."""
    height, width, _ = picture.shape
    frequency = (_ROW + _COLUMN)[_ZIGZAG]
    quant_table = np.clip(1 + (2 + frequency) * (100 - quality) // 8, 1, 255).astype(
        np.uint8
    )
    padded = np.pad(picture, ((0, -height % 8), (0, -width % 8), (0, 0)), mode="edge")
    samples = padded @ _TO_YCBCR.T - [128, 0, 0]
    blocks = samples.reshape(len(padded) // 8, 8, -1, 8, 3).transpose(0, 2, 4, 1, 3)
    coeffs = np.rint(blocks.reshape(-1, 64) @ _ZIGZAG_DCT_MATRIX / quant_table).astype(
        np.int64
    )
    coeffs[3:, 0] -= coeffs[:-3, 0].copy()

    symbols, amplitudes, amplitude_bits = _run_length_encode(coeffs)
    dc_table, dc_codes, dc_bits = _build_prefix_code(symbols[symbols < _AC])
    ac_table, ac_codes, ac_bits = _build_prefix_code(symbols[symbols >= _AC] - _AC)
    codewords = np.append(dc_codes, ac_codes)[symbols] << amplitude_bits | amplitudes
    scan = _pack_bits(codewords, np.append(dc_bits, ac_bits)[symbols] + amplitude_bits)

    components = bytes([3, 1, 0x11, 0, 2, 0x11, 0, 3, 0x11, 0])
    segments = {
        0xFFE0: b"JFIF\0" + struct.pack(">BBBHHBB", 1, 1, 0, 1, 1, 0, 0),
        0xFFDB: b"\0" + quant_table.tobytes(),
        0xFFC0: struct.pack(">BHH", 8, height, width) + components,
        0xFFC4: b"\x00" + dc_table + b"\x10" + ac_table,
        0xFFDA: bytes([3, 1, 0, 2, 0, 3, 0, 0, 63, 0]),
    }
    header = b"".join(
        struct.pack(">HH", marker, len(s) + 2) + s for marker, s in segments.items()
    )
    return b"\xff\xd8" + header + scan.replace(b"\xff", b"\xff\x00") + b"\xff\xd9"


def _run_length_encode(coeffs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode quantized blocks into symbols, amplitudes and amplitude bit lengths."""
    # A 65th column represents end-of-block, which is emitted only if the last coefficient is zero.
    mask = np.column_stack(
        [np.ones(len(coeffs), bool), coeffs[:, 1:] != 0, coeffs[:, 63] == 0]
    )
    block, column = np.nonzero(mask)
    values = np.pad(coeffs, ((0, 0), (0, 1)))[block, column]
    bits = np.frexp(np.abs(values))[1].astype(np.int64)
    zero_runs = np.where(column % 64 == 0, 0, np.diff(column, prepend=0) - 1)
    positions = np.cumsum(zero_runs // 16 + 1) - 1
    symbols = np.full(positions[-1] + 1, _SIXTEEN_ZEROS)
    amplitudes = np.zeros_like(symbols)
    amplitude_bits = np.zeros_like(symbols)
    symbols[positions] = (
        np.where(column == 0, 0, _END_OF_BLOCK) + zero_runs % 16 * 16 + bits
    )
    amplitudes[positions] = np.where(values < 0, values + (1 << bits) - 1, values)
    amplitude_bits[positions] = bits
    return symbols, amplitudes, amplitude_bits


def _build_prefix_code(symbols: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Build a Shannon code for the symbols. Return its serialized table, codes and bit lengths."""
    alphabet, counts = np.unique(symbols, return_counts=True)
    # The 1% margin leaves room to cap lengths at 16 and keeps the all-ones code unused.
    lengths = (
        np.ceil(np.log2(1.01 * len(symbols) / counts)).clip(1, 16).astype(np.int64)
    )
    order = np.argsort(lengths, kind="stable")
    alphabet = alphabet[order]
    lengths = lengths[order]
    widths = 1 << (16 - lengths)
    codes, bits = np.zeros((2, 256), np.int64)
    codes[alphabet], bits[alphabet] = (np.cumsum(widths) - widths) // widths, lengths
    return bytes([*np.bincount(lengths, minlength=17)[1:], *alphabet]), codes, bits


def _pack_bits(codewords: np.ndarray, lengths: np.ndarray) -> bytes:
    ends = np.cumsum(lengths)
    bits = (
        np.repeat(codewords, lengths)
        >> (np.repeat(ends, lengths) - 1 - np.arange(ends[-1]))
        & 1
    )
    return np.packbits(np.pad(bits, (0, -len(bits) % 8), constant_values=1)).tobytes()
