"""Word tokenization with a SentencePiece byte-pair encoding (BPE) vocabulary.

Each word starts as a sequence of characters. Every adjacent pair that forms a vocabulary piece goes
into a priority queue, ordered by that piece's score and then from left to right. The top pair is
merged and the two new adjacent pairs are enqueued, repeating until the queue is empty.

Short words are merged in a vectorized batch, with each word's queue stored as a row of ranks. Long
words, as in scripts without spaces, use a heap instead to keep the cost close to linear.
"""

import heapq

import numpy as np
import pandas as pd

from curbsight.llm.batches import lengths_to_offsets, concat_ranges

LONG_WORD_THRESHOLD = 48
_NO_MERGE = np.iinfo(np.int32).max
_TOMBSTONE = -1
_N_CODE_POINTS = 0x110000


class MergeRules:
    """BPE merge rules, built from the text, id and score of each normal vocabulary piece.

    A *symbol* is a piece id, or ``n_ids`` plus the code point for an out-of-vocabulary character.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], n_ids: int):
        self.symbol_of = np.arange(n_ids, n_ids + _N_CODE_POINTS)
        symbols = {char: n_ids + ord(char) for piece in pieces for char in piece}
        for piece, (piece_id, _) in pieces.items():
            symbols[piece] = piece_id
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = piece_id
        scores = sorted({score for _, score in pieces.values()}, reverse=True)
        rank_by_score = {score: rank for rank, score in enumerate(scores)}
        self._by_pair = {
            symbols[piece[:split_idx]] << 32
            | symbols[piece[split_idx:]]: (rank_by_score[score], piece_id)
            for piece, (piece_id, score) in pieces.items()
            for split_idx in range(1, len(piece))
            if piece[:split_idx] in symbols and piece[split_idx:] in symbols
        }
        self._pairs = pd.Index(list(self._by_pair), np.int64)
        self._outcomes = np.array([*self._by_pair.values(), (_NO_MERGE, 0)], np.int32)

    def merge(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to the words delimited by ``offsets``; return the symbols and new offsets."""
        symbols = self.symbol_of[code_points]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        merged_lengths = lengths.copy()
        for word_idx in np.flatnonzero(lengths > LONG_WORD_THRESHOLD):
            pieces = self._merge_by_heap(
                symbols[offsets[word_idx] : offsets[word_idx + 1]]
            )
            symbols[starts[word_idx] : starts[word_idx] + len(pieces)] = pieces
            merged_lengths[word_idx] = len(pieces)

        # Each merge shortens a word by one symbol, moving it into the batch for the next length.
        max_length = min(lengths.max(initial=0), LONG_WORD_THRESHOLD)
        active_words = np.arange(0)
        cells = np.empty((0, max_length, 3), np.int32)
        for length in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == length)
            new_symbols = symbols[starts[new_words, None] + np.arange(length)]
            active_words = np.append(active_words, new_words)
            cells = np.concatenate([cells, self._cells(new_symbols)])
            merge_pos = cells[:, :, 1].argmin(axis=1)
            is_done = cells[np.arange(len(active_words)), merge_pos, 1] == _NO_MERGE
            symbols[starts[active_words[is_done], None] + np.arange(length)] = cells[
                is_done, :, 0
            ]
            merged_lengths[active_words[is_done]] = length
            active_words = active_words[~is_done]
            cells = self._merge_at(cells[~is_done], merge_pos[~is_done])
        return symbols[concat_ranges(starts, merged_lengths)], lengths_to_offsets(
            merged_lengths
        )

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        rule_idx = self._pairs.get_indexer(keys.ravel()).reshape(keys.shape)
        return self._outcomes.take(rule_idx, axis=0)

    def _cells(self, symbols: np.ndarray) -> np.ndarray:
        """Build a (symbol, rank, merged symbol) triple for merging each symbol with the next."""
        cells = np.full((*symbols.shape, 3), _NO_MERGE, np.int32)
        cells[:, :, 0] = symbols
        cells[:, :-1, 1:] = self._look_up(symbols[:, :-1], symbols[:, 1:])
        return cells

    def _merge_at(self, cells: np.ndarray, merge_pos: np.ndarray) -> np.ndarray:
        n_words, length, _ = cells.shape
        flat = cells.reshape(-1, 3)
        keep_mask = np.ones(len(flat), bool)
        keep_mask[np.arange(n_words) * length + merge_pos + 1] = False
        flat = flat.compress(keep_mask, axis=0)
        merged_idx = np.arange(n_words) * (length - 1) + merge_pos
        flat[merged_idx, 0], flat[merged_idx, 1] = flat[merged_idx, 2], _NO_MERGE
        stale_idx = np.append(
            merged_idx[merge_pos > 0] - 1, merged_idx[merge_pos < length - 2]
        )
        flat[stale_idx, 1:] = self._look_up(flat[stale_idx, 0], flat[stale_idx + 1, 0])
        return flat.reshape(n_words, length - 1, 3)

    def _merge_by_heap(self, word: np.ndarray) -> np.ndarray:
        # Pack the rank and the left symbol's position into one integer to keep the heap small.
        ranks = self._look_up(word[:-1], word[1:])[:, 0].astype(np.int64)
        positions = np.flatnonzero(ranks != _NO_MERGE)
        heap = np.sort(ranks[positions] << 32 | positions).tolist()
        # A sentinel that never merges serves as the neighbour at both ends of the word.
        symbols = memoryview(np.append(word, _TOMBSTONE))
        prev_pos, next_pos = (
            memoryview(np.arange(len(symbols)) + step) for step in (-1, 1)
        )

        def get_merge_rule(left: int) -> tuple[int, int] | None:
            if symbols[left] != _TOMBSTONE:
                return self._by_pair.get(symbols[left] << 32 | symbols[next_pos[left]])
            return None

        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if (rule := get_merge_rule(left)) and rule[0] == rank:
                right = next_pos[left]
                symbols[left], symbols[right] = rule[1], _TOMBSTONE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                for pos in (prev_pos[left], left):
                    if rule := get_merge_rule(pos):
                        heapq.heappush(heap, rule[0] << 32 | pos)
        return np.extract(np.not_equal(symbols, _TOMBSTONE), symbols)
