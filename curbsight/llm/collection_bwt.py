"""Build the suffix array of a string collection column by column in external memory.

Implements the BCR algorithm (Bauer, Cox and Rosone) with the LCP extension of Cox, Garofalo,
Rosone and Sciortino. Iteration ``j`` inserts each string's suffix of length ``j``. Existing rows
are streamed from one file, merged with the new rows and written to the next file one chunk at a
time. The same pass computes the insert positions for the next iteration. Only the strings, one
chunk and a few integers per string are held in memory.

Each row has three fields: ``symbol``, the Burrows-Wheeler symbol preceding the suffix; ``lcp``, the
length of its longest common prefix with the previous row; and ``suffix``, its start offset.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import count, starmap
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

from curbsight.llm.batches import concat_texts

CHUNK_ROWS = 1 << 17


class IndexChunk(NamedTuple):
    """A chunk of consecutive index rows."""

    symbol: np.ndarray
    lcp: np.ndarray
    suffix: np.ndarray


def string_starts(strings: list[bytes]) -> np.ndarray:
    """Return each string's starting ``suffix`` offset. Adding ``k`` skips its first ``k`` bytes."""
    padded_lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    return np.cumsum(padded_lengths) - padded_lengths + 1


def sorted_suffixes(
    strings: list[bytes], folder_uri: str, chunk_rows: int = CHUNK_ROWS
) -> Iterator[IndexChunk]:
    """Yield all suffixes in sorted order, with empty ones first and ties broken by string index.

    The symbol is 0 before the start of a string, and otherwise the byte's 1-based rank among the
    distinct input bytes. Spill files go to a new subfolder of ``folder_uri``, deleted afterwards.
    """
    data, offsets = concat_texts(strings)
    ranks = np.cumsum(np.bincount(data, minlength=256) > 0)
    text = np.insert(
        ranks.astype(np.min_scalar_type(ranks[-1] + 1))[data], offsets[:-1], 0
    )
    lengths = np.diff(offsets)
    suffix = (string_starts(strings) + lengths).astype(np.min_scalar_type(len(text)))
    positions = np.arange(len(strings))
    lcp_above = lcp_below = np.zeros(
        len(strings), np.min_scalar_type(lengths.max(initial=0))
    )

    fs, parent = FileSystem.from_uri(folder_uri)
    spill_dir = f"{parent}/{uuid.uuid4().hex}"
    fs.create_dir(spill_dir)
    paths = (f"{spill_dir}/{iteration}" for iteration in count())
    try:
        # A trailing sentinel row, which is not a suffix, ensures every real row has a successor.
        sentinel = IndexChunk(
            *(np.zeros(1, column.dtype) for column in (text, lcp_above, suffix))
        )
        _write(fs, current_path := next(paths), [sentinel], chunk_rows)
        while len(suffix):
            new_rows = IndexChunk(text[suffix - 1], lcp_above, suffix)
            scan = _RankScanner(new_rows, int(ranks[-1]) + 1)
            merged = _merge_chunks(
                _read(fs, current_path, sentinel), new_rows, positions, lcp_below
            )
            _write(fs, next_path := next(paths), starmap(scan.take, merged), chunk_rows)
            fs.delete_file(current_path)
            current_path = next_path

            active = np.argsort(new_rows.symbol, kind="stable")[
                np.sum(new_rows.symbol == 0) :
            ]
            bucket_starts = (
                len(strings) + np.cumsum(scan.seen) - scan.seen - scan.seen[0]
            )
            positions = (bucket_starts[new_rows.symbol] + scan.rank)[active]
            suffix, lcp_above, lcp_below = (
                suffix[active] - 1,
                scan.above[active],
                scan.below[active],
            )
        for chunk in _read(fs, current_path, sentinel):
            yield IndexChunk(*(column[chunk.suffix > 0] for column in chunk))
    finally:
        fs.delete_dir(spill_dir)


def _write(
    fs: FileSystem, path: str, chunks: Iterable[IndexChunk], chunk_rows: int
) -> None:
    with fs.open_output_stream(path, compression=None) as file:
        for chunk in chunks:
            n_parts = -(-len(chunk.symbol) // chunk_rows)
            for part in zip(*(np.array_split(column, n_parts) for column in chunk)):
                file.write(len(part[0]).to_bytes(4))
                file.writelines(part)


def _read(fs: FileSystem, path: str, template: IndexChunk) -> Iterator[IndexChunk]:
    with fs.open_input_stream(path, compression=None) as file:
        while size := int.from_bytes(file.read(4)):
            yield IndexChunk(
                *(
                    np.frombuffer(file.read(size * c.itemsize), c.dtype)
                    for c in template
                )
            )


def _merge_chunks(
    chunks: Iterable[IndexChunk],
    new_rows: IndexChunk,
    positions: np.ndarray,
    lcp_below: np.ndarray,
) -> Iterator[tuple[IndexChunk, np.ndarray]]:
    """Insert ``new_rows`` at ascending ``positions``; yield each chunk and its new-row indexes."""
    old_rows_above = positions - np.arange(len(positions))
    offset = 0
    for chunk in chunks:
        size = len(chunk.symbol)
        start, end = np.searchsorted(old_rows_above, [offset, offset + size])
        insert_idx = positions[start:end] - offset - start
        is_old = np.ones(size + len(insert_idx), bool)
        is_old[insert_idx] = False
        merged = IndexChunk(*(np.empty(len(is_old), column.dtype) for column in chunk))
        for column, old_values in zip(merged, chunk):
            column[is_old] = old_values
        merged.lcp[insert_idx + 1] = lcp_below[start:end]
        for column, new_values in zip(merged, new_rows):
            column[insert_idx] = new_values[start:end]
        offset += size
        yield merged, insert_idx


class _RankScanner:
    """Scan one iteration's rows to locate each new suffix once it is extended by one symbol.

    By LF mapping, the extended suffix belongs in that symbol's bucket, at the symbol's ``rank``
    among its occurrences in the BWT. Its neighbours there extend the nearest rows with the same
    symbol, so its LCP with each (``above``, ``below``) is one plus the minimum ``lcp`` in between.
    Only each symbol's last row therefore needs to be carried over from earlier chunks.
    """

    def __init__(self, new_rows: IndexChunk, n_symbols: int):
        self.seen = np.zeros(n_symbols, np.int64)
        self.rank = np.zeros(len(new_rows.symbol), np.int64)
        self.above = np.zeros_like(new_rows.lcp)
        self.below = np.zeros_like(new_rows.lcp)
        self._symbol = new_rows.symbol[:0]
        self._lcp = new_rows.lcp[:0]
        self._at = self._numbers = np.arange(0)
        self._n_taken = 0

    def take(self, chunk: IndexChunk, insert_idx: np.ndarray) -> IndexChunk:
        """Update ranks and LCPs from the next chunk (new rows at ``insert_idx``) and return it."""
        n_carried = len(self._symbol)
        symbol = np.concatenate([self._symbol, chunk.symbol])
        lcp = np.concatenate([self._lcp, chunk.lcp, chunk.lcp[:1]])
        new_idx = np.concatenate([self._at, insert_idx + n_carried])
        row_ids = np.empty(len(symbol), np.int32)
        row_ids[new_idx] = np.concatenate(
            [self._numbers, np.arange(len(insert_idx)) + self._n_taken]
        )
        is_new = np.zeros(len(symbol), bool)
        is_new[new_idx] = True

        order = np.argsort(symbol, kind="stable")
        alphabet = np.arange(len(self.seen) + 1, dtype=symbol.dtype)
        bounds = np.searchsorted(symbol, alphabet, sorter=order)
        pos = np.flatnonzero(is_new.take(order))
        row = order[pos]
        bucket, ids = symbol[row], row_ids[row]
        rank_offset = np.maximum(self.seen - 1, 0)
        in_chunk = row >= n_carried
        has_prev = pos > bounds[bucket]
        has_next = pos + 1 < bounds[bucket + 1]
        self.rank[ids[in_chunk]] = (rank_offset[bucket] + pos - bounds[bucket])[
            in_chunk
        ]
        self.above[ids[has_prev]] = 1 + _range_min_lcp(
            lcp, order[pos[has_prev] - 1], row[has_prev]
        )
        self.below[ids[has_next]] = 1 + _range_min_lcp(
            lcp, row[has_next], order[pos[has_next] + 1]
        )

        self.seen = rank_offset + np.diff(bounds)
        self._n_taken += len(insert_idx)
        last_idx = np.sort(order[bounds[1:][self.seen > 0] - 1])
        self._symbol = symbol[last_idx]
        self._lcp = np.minimum.reduceat(
            lcp[:-1], np.concatenate([[0], last_idx[:-1] + 1])
        )
        self._at = np.flatnonzero(is_new[last_idx])
        self._numbers = row_ids[last_idx[self._at]]
        return chunk


def _range_min_lcp(lcp: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Return the LCP length of each ``(upper, lower)`` row pair using a range minimum query."""
    # ``reduceat`` also reduces the gaps between ranges; in reverse order, most gaps are empty.
    bounds = np.stack([upper[::-1], lower[::-1]], axis=1).ravel() + 1
    return np.minimum.reduceat(lcp, bounds)[::2][::-1]
