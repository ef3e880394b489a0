"""Toxicity scoring with a recurrent network over overlapping word windows.

The network scores each window and a text takes the maximum, so a toxic passage is not diluted by
any amount of clean text. Labels are document-level, so training backpropagates through the window
that currently scores highest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.llm import recurrent
from curbsight.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
    text_bytes,
    values,
)
from curbsight.llm.supervision import training_sample
from curbsight.llm.word_inputs import N_INPUTS, Lexicon, Words, scatter_add_rows
from curbsight.operators.skew import repartition_small_input

_WINDOW_BATCH_SIZE = 256
_DOCUMENTS_PER_CLASS = 16
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.0005


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters for windowing, the network and training.

    A window of ``window_words`` starts every ``stride_words``; the last is aligned to the text's end.
    """

    window_words: int = 192
    stride_words: int = 128
    hidden_size: int = 12
    training_steps: int = 140

    def __post_init__(self):
        if not 0 < self.stride_words <= self.window_words:
            raise ValueError("Windows must advance, and leave no word between them")

    def windows(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start, length and text index, given the texts' token ``offsets``."""
        lengths = np.minimum(np.diff(offsets), self.window_words)
        last_start = np.diff(offsets) - lengths
        counts = 1 - (-last_start // self.stride_words)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        relative_starts = np.minimum(
            concat_ranges(0, counts) * self.stride_words, last_start[text_idx]
        )
        return offsets[text_idx] + relative_starts, lengths[text_idx], text_idx


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable trained network and the lexicon used to build its input features."""

    settings: NetworkSettings
    lexicon: Lexicon
    weights: recurrent.Weights

    @classmethod
    def fit(
        cls,
        texts: list[bytes],
        labels: np.ndarray,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "ToxicityModel":
        """Train on class-balanced mini-batches with a fixed seed.

        If either class is missing, the model predicts the smoothed toxic base rate for every text.
        """
        rng = np.random.default_rng(0)
        words = Words.of(texts)
        lexicon = Lexicon.count(words, labels)
        network_weights = recurrent.initial_weights(N_INPUTS, settings.hidden_size, rng)
        model = cls(settings, lexicon, network_weights | lexicon.new_embeddings())
        if 0 < labels.sum() < len(labels):
            model._train(words, labels, rng)
        else:
            network_weights["heads"][:] = 0
            network_weights["bias"][:] = np.log(
                (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
            )
        return model

    def rate(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """Return ``score``, ``n_windows`` and ``worst_word`` for each text.

        ``worst_word`` is the word offset at which the highest-scoring window starts.
        """
        words = Words.of(texts)
        vectors = self.lexicon.describe(words).vectors(self.weights)
        starts, lengths, text_idx = self.settings.windows(words.bounds)
        log_odds = self._log_odds(vectors, words.tokens, starts, lengths)
        top_windows = _argmax_per_text(text_idx, log_odds)
        return {
            "score": recurrent.sigmoid(log_odds[top_windows]),
            "n_windows": np.bincount(text_idx),
            "worst_word": starts[top_windows] - words.bounds[:-1],
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning ``doc_id`` and the columns from :meth:`rate`."""
        # Safe to broadcast: the model's size is bounded by that of its training sample.
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self._parts())

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            settings, lexicon, weights = broadcast_model.value
            model = ToxicityModel(
                NetworkSettings(**settings), Lexicon(**lexicon), weights
            )
            for batch in split_batches_by_bytes(batches):
                scores = model.rate(values(batch["text"]))
                yield pa.record_batch({"doc_id": batch["doc_id"], **scores})

        texts = repartition_small_input(
            docs.select(F.col("doc_id").cast("long"), text_bytes())
        )
        return texts.mapInArrow(
            score_batches, "doc_id long, score double, n_windows long, worst_word long"
        )

    def _parts(self) -> tuple[dict, dict, dict]:
        """Return the model state as dicts that executors can unpickle without this package."""
        return vars(self.settings), vars(self.lexicon), self.weights

    def _log_odds(
        self,
        vectors: np.ndarray,
        tokens: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        log_odds = np.empty(len(starts))
        length_order = np.argsort(lengths, kind="stable")
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = length_order[offset : offset + _WINDOW_BATCH_SIZE]
            inputs = vectors.take(
                _window_token_matrix(tokens, starts[batch], lengths[batch]), axis=0
            ).mT
            log_odds[batch], _ = recurrent.forward(self.weights, inputs, lengths[batch])
        return log_odds

    def _train(
        self, words: Words, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        clean_features, toxic_features = (
            self.lexicon.describe(words, label) for label in (0, 1)
        )
        optimiser = recurrent.Adam(self.weights)
        doc_lengths = np.diff(words.bounds)
        for lr_scale in np.linspace(1, 0, self.settings.training_steps, endpoint=False):
            batch = np.concatenate(
                [rng.choice(idx, _DOCUMENTS_PER_CLASS) for idx in class_indices]
            )
            # Key by (word, label), since a word's leave-one-out evidence depends on the label.
            word_ids = words.tokens[
                concat_ranges(words.bounds[batch], doc_lengths[batch])
            ]
            word_label_keys = 2 * word_ids + np.repeat(
                labels[batch], doc_lengths[batch]
            )
            unique_keys, tokens = np.unique(word_label_keys, return_inverse=True)
            features = clean_features.select(unique_keys // 2)
            is_toxic = unique_keys % 2 == 1
            features.evidence[is_toxic] = toxic_features.evidence[
                unique_keys[is_toxic] // 2
            ]
            vectors = features.vectors(self.weights)

            starts, lengths, text_idx = self.settings.windows(
                lengths_to_offsets(doc_lengths[batch])
            )
            top_windows = _argmax_per_text(
                text_idx, self._log_odds(vectors, tokens, starts, lengths)
            )
            token_matrix = _window_token_matrix(
                tokens, starts[top_windows], lengths[top_windows]
            )
            inputs = vectors[token_matrix].mT
            log_odds, trace = recurrent.forward(
                self.weights, inputs, lengths[top_windows], traced=True
            )
            d_log_odds = (recurrent.sigmoid(log_odds) - labels[batch]) / len(batch)
            gradients, d_inputs = recurrent.backward(
                self.weights, trace, d_log_odds.astype(np.float32)
            )
            d_vectors = scatter_add_rows(
                token_matrix.ravel(),
                d_inputs.mT.reshape(token_matrix.size, -1),
                len(vectors),
            )
            embedding_gradients = features.gradients(self.weights, d_vectors)
            learning_rates = dict.fromkeys(gradients, _NETWORK_RATE * float(lr_scale))
            learning_rates |= dict.fromkeys(
                embedding_gradients, _EMBEDDING_RATE * float(lr_scale)
            )
            optimiser.step(gradients | embedding_gradients, learning_rates)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    threshold: float = 0.7,
    max_training_rows: int = 6000,
    max_training_bytes: int = 16 << 20,
) -> DataFrame:
    """Train on a sample of the labelled documents (1 toxic, 0 clean), then score all documents.

    The sample is capped by ``max_training_rows`` and ``max_training_bytes``. The output has
    ``doc_id``, ``score`` (from 0 to 1), ``n_windows``, ``worst_word`` and ``predicted`` (1 if the
    score is at least ``threshold``). Scores depend only on the text, so duplicate rows and rows
    with a null id are scored normally. A null or wordless text is scored as a single window
    containing one placeholder token.
    """
    sample = training_sample(docs, labels, max_training_rows, max_training_bytes)
    scored = ToxicityModel.fit(*sample, settings).score(docs)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _window_token_matrix(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one column of tokens per window, padding short windows with the subsequent tokens."""
    return tokens.take(starts + np.arange(lengths.max())[:, None], mode="clip")


def _argmax_per_text(text_idx: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    return np.lexsort((-log_odds, text_idx))[
        lengths_to_offsets(np.bincount(text_idx))[:-1]
    ]
