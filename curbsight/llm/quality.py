"""A document quality filter trained on pairwise preferences with the Bradley-Terry model.

A document's raw score (the ``merit`` column) is a linear function of its features, and the log-odds
that one document is preferred to another equal the difference of their raw scores. Differences do
not define an absolute quality threshold, so the cutoff is a quantile of the corpus's raw scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from math import log
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.llm.batches import split_batches_by_bytes, text_bytes, values
from curbsight.llm.supervision import training_sample
from curbsight.llm.vectors import to_list_array, to_matrix
from curbsight.llm.words import WHITESPACE_TO_SPACE, SplitTexts
from curbsight.operators.skew import lookup, repartition_small_input
from curbsight.workspace import materialize

# Byte classes whose relative frequencies are features; all other bytes form one extra class.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:'\"()-",
    b"!?",
    b"#$%&*",
    b"|/\\<>[]{}=_",
)
_BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (k for k, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class),
            0,
        )
        for byte in range(256)
    ]
)
# Word lengths, in bytes, at which a new histogram bin starts.
_WORD_LENGTH_BINS = (2, 4, 7, 12, 20)
# Histogram bin width and clipping limit for raw scores. Preference is near-certain at the limit.
_MERIT_STEP, _MERIT_LIMIT = 1 / 128, 100.0


def text_features(texts: list[bytes]) -> np.ndarray:
    """Extract language-agnostic byte class, word length and repetition features per full text."""
    split = SplitTexts.of([text.translate(WHITESPACE_TO_SPACE) for text in texts])
    n_words = np.diff(split.text_bounds)[:, None]
    layout = np.reshape(
        [_layout_features(text) for text in texts], (-1, len(_BYTE_CLASSES) + 3)
    )
    ratios = np.hstack([layout, _word_counts(split) / np.maximum(n_words, 1)])
    return np.hstack(
        [ratios, np.sqrt(ratios), np.log1p(n_words) / 10, 1 / (n_words + 1)]
    )


def _layout_features(text: bytes) -> np.ndarray:
    """Return the fractions of bytes per class, lines without end punctuation and duplicate lines."""
    class_counts = np.bincount(
        _BYTE_CLASS_LOOKUP, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    )
    lines = text.splitlines()
    line_counts = [
        sum(line[-1:] not in b'.!?"' for line in lines),
        len(lines) - len(set(lines)),
    ]
    return np.append(
        class_counts / max(len(text), 1), np.divide(line_counts, max(len(lines), 1))
    )


def _word_counts(split: SplitTexts) -> np.ndarray:
    """Count words by length, repeated words, consecutive repeats and repeated bigrams per text."""
    word_ids, vocab = split.numbered()
    n_texts = len(split.text_bounds) - 1
    vocab_size = max(len(vocab), 1)
    text_ids = np.repeat(np.arange(n_texts), np.diff(split.text_bounds))
    length_bins = np.digitize(np.diff(split.word_bounds) - 1, _WORD_LENGTH_BINS)
    word_keys = text_ids * vocab_size + word_ids
    bigram_keys = (word_keys[1:] * vocab_size + word_ids[:-1])[
        text_ids[1:] == text_ids[:-1]
    ]

    def find_adjacent_duplicates(keys: np.ndarray) -> np.ndarray:
        return keys[1:][keys[1:] == keys[:-1]]

    text_ids_by_feature = [
        *(
            text_ids[length_bins == bin_idx]
            for bin_idx in range(len(_WORD_LENGTH_BINS) + 1)
        ),
        find_adjacent_duplicates(np.sort(word_keys)) // vocab_size,
        find_adjacent_duplicates(word_keys) // vocab_size,
        find_adjacent_duplicates(np.sort(bigram_keys)) // vocab_size**2,
    ]
    return np.stack(
        [np.bincount(ids, minlength=n_texts) for ids in text_ids_by_feature], axis=1
    )


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model over :func:`text_features`, centred on their mean (``typical``)."""

    weights: np.ndarray
    typical: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        pairs: np.ndarray,
        pair_weights: np.ndarray | float = 1.0,
        penalty: float = 1e-5,
    ) -> "Ranker":
        """Minimise the logistic loss over ``pairs`` of (preferred, other) document indices.

        Pairs are weighted by ``pair_weights``. With no pairs, all documents get the same raw score.
        """
        differences = features[pairs[:, 0]] - features[pairs[:, 1]]
        ridge = penalty * max(len(pairs), 1) * np.eye(features.shape[1])
        weights = np.zeros(features.shape[1])
        for _ in range(50):
            error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
            hessian = (
                differences.T * (pair_weights * error_prob * (1 - error_prob))
            ) @ differences + ridge
            step = np.linalg.solve(
                hessian, (pair_weights * error_prob) @ differences - ridge @ weights
            )
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(weights, features.sum(axis=0) / max(len(features), 1))

    def merits(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and raw score (``merit``) of each row."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                centred = text_features(values(batch["text"])) - self.typical
                raw_scores = (centred * self.weights).sum(axis=1)
                yield pa.record_batch({"doc_id": batch["doc_id"], "merit": raw_scores})

        texts = repartition_small_input(
            docs.select(F.col("doc_id").cast("long"), text_bytes())
        )
        return texts.mapInArrow(score_batches, "doc_id long, merit double")


def sample_preference_pairs(labels: np.ndarray, n_pairs: int = 1 << 15) -> np.ndarray:
    """Sample random (positive, negative) index pairs, using each class's examples equally often."""
    rng = np.random.default_rng(0)
    class_indices = [np.flatnonzero(labels == label) for label in (1, 0)]
    n_pairs = n_pairs if all(map(len, class_indices)) else 0
    return np.stack(
        [rng.permutation(np.resize(idx, n_pairs)) for idx in class_indices], axis=1
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    threshold: float = 0.7,
    max_training_rows: int = 8000,
    max_training_bytes: int = 32 << 20,
) -> DataFrame:
    """Train a ranker to prefer documents labelled 1 over those labelled 0, and score all documents.

    The ranker is fitted on a sample bounded by the two training limits. The lowest-scoring
    ``reject_share`` of the corpus is then rejected, without splitting ties. By default, the share
    is chosen to minimise misclassifications over all ``labels``.

    Returns ``doc_id``, ``merit`` (the raw score), ``score`` (0 to 1, increasing with the raw score
    and equal to ``threshold`` at the cutoff) and ``predicted`` (1 if ``score >= threshold``).
    Scores depend only on the text, so duplicate rows and rows with a null id are scored normally,
    and null text is treated as empty. Nothing is rejected unless both label classes are present.
    """
    texts, train_labels = training_sample(
        docs, labels, max_training_rows, max_training_bytes
    )
    pairs = sample_preference_pairs(train_labels)
    features = np.vstack(
        [text_features(list(batch)) for batch in [(), *batched(texts, 256)]]
    )
    raw_scores = materialize(Ranker.fit(features, pairs).merits(docs))
    cutoff = (
        _raw_score_quantile(raw_scores, reject_share, labels)
        if len(pairs)
        else -_MERIT_STEP
    )
    return _with_predictions(raw_scores, cutoff, threshold)


def score_by_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    threshold: float = 0.7,
    max_training_pairs: int = 1 << 15,
) -> DataFrame:
    """Score all documents like :func:`score_quality`, but train on annotated pairwise preferences.

    Each row of ``preferences`` is a vote for ``preferred_id`` over ``other_id``. Each distinct pair
    has a total weight of 1, split in proportion to its votes, and at most ``max_training_pairs``
    are used. Votes with null, unknown or identical ids are ignored. Nothing is rejected if no valid
    votes remain.
    """
    comparisons = _sample_comparisons(docs, preferences, max_training_pairs)
    compared_ids = comparisons.select(F.explode(F.array("low", "high")).alias("doc_id"))
    ids, features = _collect_features(
        docs.join(F.broadcast(compared_ids), "doc_id", "semi")
    )
    low, high, low_win_rate = (
        column.to_numpy() for column in comparisons.sort("low", "high").toArrow()
    )
    pairs = np.searchsorted(
        ids, np.stack([np.append(low, high), np.append(high, low)], axis=1)
    )
    raw_scores = materialize(
        Ranker.fit(features, pairs, np.append(low_win_rate, 1 - low_win_rate)).merits(
            docs
        )
    )
    cutoff = (
        _raw_score_quantile(raw_scores, reject_share) if len(pairs) else -_MERIT_STEP
    )
    return _with_predictions(raw_scores, cutoff, threshold)


def _sample_comparisons(
    docs: DataFrame, preferences: DataFrame, max_pairs: int
) -> DataFrame:
    """Sample compared (``low``, ``high``) id pairs, with the fraction of votes for ``low``."""
    preferred, other = (
        F.col(name).cast("long") for name in ("preferred_id", "other_id")
    )
    comparisons = (
        preferences.filter(preferred != other)
        .groupBy(
            F.least(preferred, other).alias("low"),
            F.greatest(preferred, other).alias("high"),
        )
        .agg(F.avg((preferred < other).cast("int")).alias("for_low"))
    )
    doc_ids = materialize(docs.select("doc_id").distinct())
    for join_key in ("low", "high"):
        comparisons = lookup(comparisons, doc_ids.toDF(join_key), join_key, "semi")
    sample = comparisons.orderBy(F.xxhash64("low", "high"), "low", "high").limit(
        max_pairs
    )
    return materialize(sample.select("low", "high", "for_low"))


def _collect_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and features of a bounded sample. Texts stay on the executors."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            features = to_list_array(text_features(values(batch["text"])))
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    texts = sample.select(F.col("doc_id").cast("long"), text_bytes())
    features_df = texts.mapInArrow(
        extract_features, "doc_id long, features array<double>"
    )
    rows = features_df.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    return rows["doc_id"].to_numpy(), to_matrix(
        rows["features"], text_features([]).shape[1]
    )


def _with_predictions(
    raw_scores: DataFrame, cutoff: float, threshold: float
) -> DataFrame:
    log_odds = F.col("merit") - cutoff + log(threshold / (1 - threshold))
    scored_df = raw_scores.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _raw_score_quantile(
    raw_scores: DataFrame, quantile: float | None, labels: DataFrame | None = None
) -> float:
    """Approximate the raw score at ``quantile`` using a histogram of bounded size.

    If ``quantile`` is None, use the one that misclassifies the fewest ``labels``.
    """
    clipped_score = F.greatest(
        F.least("merit", F.lit(_MERIT_LIMIT)), F.lit(-_MERIT_LIMIT)
    )
    binned_df = raw_scores.select(
        "doc_id", F.floor(clipped_score / _MERIT_STEP).alias("step")
    )
    counts_df = binned_df.select("step", F.lit(1).alias("n"), F.lit(0).alias("vote"))
    if quantile is None:
        labelled_df = binned_df.distinct().join(labels, "doc_id")
        counts_df = counts_df.union(
            labelled_df.select("step", F.lit(0), 2 * F.col("label") - 1)
        )
    bins, counts, net_votes = np.array(
        sorted(counts_df.groupBy("step").sum("n", "vote").collect())
    ).T

    # Candidate cutoffs lie midway between non-empty bins, plus one beyond each end.
    cutoffs = np.concatenate(
        [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
    )
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    if quantile is None:
        extra_errors = np.concatenate([[0], np.cumsum(net_votes)])
        best = np.flatnonzero(extra_errors == extra_errors.min())
        max_margin_idx = np.abs(
            cutoffs[best] - (cutoffs[best[0]] + cutoffs[best[-1]]) / 2
        ).argmin()
        quantile = cdf[best[max_margin_idx]]
    return float(cutoffs[np.searchsorted(cdf, quantile, "right") - 1]) * _MERIT_STEP
