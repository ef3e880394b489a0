"""Word-level and character-level input features for the toxicity network.

Each level provides a learned embedding and *evidence* scores, which measure how overrepresented
the word, or its most predictive character n-gram, is in toxic training documents. The embeddings
need thousands of labels to become useful, while the evidence scores need only dozens.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from curbsight.llm.batches import binary_buffers, lengths_to_offsets, concat_ranges
from curbsight.llm.words import SplitTexts, sliding_uint64

EMBEDDING_SIZE = 8
N_INPUTS = 2 * EMBEDDING_SIZE + 4

_TRIGRAM_BITS, _EVIDENCE_BITS = 12, 22
_RUN_LENGTHS = (4, 6, 8)
_MIN_DOCUMENTS = 5
_MAX_VOCABULARY = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Map non-alphanumeric ASCII bytes to spaces, preserving letters and digits in any script.
_NON_ALNUM_TO_SPACE = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


class Words(NamedTuple):
    """Dictionary-encoded texts: ``tokens`` holds word ids and ``bounds`` the offsets of each text.

    Each distinct word is stored with a leading space in ``letters``, delimited by ``letter_bounds``.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray
    letter_bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Words":
        """Split texts into lowercase words. A text with no words gets the placeholder ``.``."""
        lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
        split = SplitTexts.of(
            [text.translate(_NON_ALNUM_TO_SPACE).strip() or b"." for text in lowercased]
        )
        tokens, vocabulary = split.numbered()
        return cls(tokens, split.text_bounds, *binary_buffers(vocabulary))

    def runs(self, length: int, bits: int) -> np.ndarray:
        """Hash the n-gram of ``length`` bytes at each offset, truncated at the end of its word."""
        word_end = np.repeat(self.letter_bounds[1:], np.diff(self.letter_bounds))
        unused_bits = 64 - 8 * np.minimum(
            word_end - np.arange(len(self.letters)), length
        )
        return _hash_buckets(
            sliding_uint64(self.letters) << unused_bits.view(np.uint64), bits
        )

    def identities(self) -> np.ndarray:
        """Return a hash of each distinct word."""
        hashes = np.add.reduceat(self.runs(8, 63), self.letter_bounds[:-1])
        return _hash_buckets(hashes.view(np.uint64), 63)


@dataclass(frozen=True)
class Lexicon:
    """Document frequencies of words and character n-grams in the clean and toxic training data.

    ``known`` holds the sorted word hashes, and ``embedding_rows`` maps words to embedding indices.
    Row 0 of ``word_counts`` and of the word embeddings is reserved for out-of-vocabulary words.
    """

    known: np.ndarray
    word_counts: np.ndarray
    embedding_rows: np.ndarray
    run_counts: np.ndarray
    toxic_share: float

    @classmethod
    def count(cls, words: Words, labels: np.ndarray) -> "Lexicon":
        """Build a lexicon from labelled documents."""
        vocab_hashes, vocab_idx = np.unique(words.identities(), return_inverse=True)
        word_counts = np.zeros(
            (len(vocab_hashes) + 1, 2), np.min_scalar_type(len(labels))
        )
        ngram_counts = np.zeros((1 << _EVIDENCE_BITS, 2), word_counts.dtype)
        ngrams = np.stack(
            [words.runs(n, _EVIDENCE_BITS).astype(np.int32) for n in _RUN_LENGTHS], 1
        )
        lengths = np.diff(words.letter_bounds)
        for label, tokens in zip(labels, np.split(words.tokens, words.bounds[1:-1])):
            # Fancy indexing increments duplicate indices only once, giving document frequencies.
            word_counts[vocab_idx[tokens] + 1, label] += 1
            unique_ids = np.unique(tokens)
            ngram_counts[
                ngrams[
                    concat_ranges(words.letter_bounds[unique_ids], lengths[unique_ids])
                ],
                label,
            ] += 1
        doc_freq = word_counts.sum(axis=1, dtype=np.int64)
        most_frequent = np.argsort(-doc_freq, kind="stable")[: _MAX_VOCABULARY - 1]
        embedded_words = most_frequent[doc_freq[most_frequent] >= _MIN_DOCUMENTS]
        embedding_rows = np.zeros(len(word_counts), np.int16)
        embedding_rows[embedded_words] = np.arange(1, len(embedded_words) + 1)
        toxic_share = (word_counts[:, 1].sum() + 1) / (doc_freq.sum() + 2)
        return cls(
            vocab_hashes, word_counts, embedding_rows, ngram_counts, float(toxic_share)
        )

    def new_embeddings(self) -> dict[str, np.ndarray]:
        """Create zero-initialised embedding tables for words and character trigrams."""
        n_rows = {
            "words": int(self.embedding_rows.max()) + 1,
            "trigrams": 1 << _TRIGRAM_BITS,
        }
        return {
            name: np.zeros((n, EMBEDDING_SIZE), np.float32)
            for name, n in n_rows.items()
        }

    def describe(self, words: Words, held_out_label: int | None = None) -> "WordInputs":
        """Build the input features for each distinct word.

        If ``held_out_label`` is given, every count for that class is reduced by one (leave-one-out)
        so that a training document's label does not leak into its own features.
        """
        word_hashes = words.identities()
        vocab_idx = np.searchsorted(self.known, word_hashes, "right")
        vocab_idx[np.append(-1, self.known)[vocab_idx] != word_hashes] = 0
        ngram_evidence = np.zeros((2, len(vocab_idx)), np.float32)
        for length in _RUN_LENGTHS:
            counts = self.run_counts.take(words.runs(length, _EVIDENCE_BITS), axis=0)
            scores = self._evidence(counts, held_out_label)
            ngram_evidence = np.maximum(
                ngram_evidence, np.maximum.reduceat(scores, words.letter_bounds[:-1], 1)
            )
        evidence = np.vstack(
            [
                self._evidence(self.word_counts[vocab_idx], held_out_label),
                ngram_evidence,
            ]
        ).T
        trigrams = words.runs(3, _TRIGRAM_BITS).astype(np.int16)
        return WordInputs(
            self.embedding_rows[vocab_idx], trigrams, words.letter_bounds, evidence
        )

    def _evidence(self, counts: np.ndarray, held_out_label: int | None) -> np.ndarray:
        """Return the toxic rate's excess over the base rate, as an estimate and a lower bound."""
        clean, toxic = (
            np.maximum(
                counts[:, label].astype(np.float32) - (label == held_out_label), 0
            )
            for label in (0, 1)
        )
        total = clean + toxic
        excess = (toxic - self.toxic_share * total) / (1 - self.toxic_share)
        return np.maximum(
            [excess / (total + 2), (excess - 1.5 * np.sqrt(toxic)) / (total + 2)], 0
        )


class WordInputs(NamedTuple):
    """Embedding indices, character trigram hashes and evidence scores for distinct words."""

    rows: np.ndarray
    trigrams: np.ndarray
    letter_bounds: np.ndarray
    evidence: np.ndarray

    def select(self, indices: np.ndarray) -> "WordInputs":
        """Return the features of the words at ``indices``."""
        starts = self.letter_bounds[indices]
        lengths = self.letter_bounds[indices + 1] - starts
        trigrams = self.trigrams[concat_ranges(starts, lengths)]
        return WordInputs(
            self.rows[indices],
            trigrams,
            lengths_to_offsets(lengths),
            self.evidence[indices],
        )

    def vectors(self, weights: dict[str, np.ndarray]) -> np.ndarray:
        """Return an input vector of length ``N_INPUTS`` for each word."""
        trigram_vectors = weights["trigrams"].T.take(self.trigrams, axis=1)
        trigram_sums = np.add.reduceat(
            trigram_vectors, self.letter_bounds[:-1], axis=1
        ).T
        return np.hstack([weights["words"][self.rows], trigram_sums, 4 * self.evidence])

    def gradients(self, weights: dict[str, np.ndarray], d_vectors: np.ndarray) -> dict:
        """Backpropagate ``d_vectors`` through :meth:`vectors` to the two embedding tables."""
        d_words, d_trigram_sums, _ = np.split(
            d_vectors, [EMBEDDING_SIZE, 2 * EMBEDDING_SIZE], axis=1
        )
        d_trigrams = np.repeat(d_trigram_sums, np.diff(self.letter_bounds), axis=0)
        return {
            "words": scatter_add_rows(self.rows, d_words, len(weights["words"])),
            "trigrams": scatter_add_rows(
                self.trigrams, d_trigrams, len(weights["trigrams"])
            ),
        }


def scatter_add_rows(
    indices: np.ndarray, updates: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum the rows of ``updates`` into a new matrix at the given row ``indices``."""
    sums = [np.bincount(indices, column, n_rows) for column in updates.T]
    return np.stack(sums, axis=1).astype(updates.dtype)


def _hash_buckets(keys: np.ndarray, bits: int) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(29))) * _HASH_MULTIPLIER
    return (mixed >> np.uint64(64 - bits)).view(np.int64)
