"""Vectorised tokenisation of text batches, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbsight.llm.batches import binary_array, concat_texts

WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class SplitTexts(NamedTuple):
    """Words stored contiguously in the ``data`` buffer, each prefixed with one space.

    ``word_bounds`` holds the byte offset of each word's leading space, and ``text_bounds`` the
    index of each text's first word. They end with the total byte and word counts, respectively.
    """

    data: np.ndarray
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "SplitTexts":
        """Split texts on runs of spaces. Other separators must already be converted to spaces."""
        data, offsets = concat_texts(
            [text and b" " + text for text in (t.strip(b" ") for t in texts)]
        )
        is_space = data == ord(" ")
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        data = np.delete(data, extra_spaces)
        offsets = offsets - np.searchsorted(extra_spaces, offsets)
        word_bounds = np.append(np.flatnonzero(data == ord(" ")), len(data))
        return cls(data, word_bounds, np.searchsorted(word_bounds, offsets))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their ids and the space-prefixed vocabulary."""
        encoded = pc.dictionary_encode(binary_array(self.data, self.word_bounds))
        return encoded.indices.to_numpy(), encoded.dictionary


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))
