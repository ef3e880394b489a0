"""Tests for the quality and toxicity scorers: gradients, held-out accuracy and edge cases."""

import random
from zlib import crc32

import numpy as np
import pytest

from curbsight.llm import recurrent
from curbsight.llm.quality import Ranker, score_by_preferences, score_quality
from curbsight.llm.queries import quality_scores, toxicity_scores, training_labels
from curbsight.llm.supervision import training_sample, valid_labels
from curbsight.llm.toxicity import NetworkSettings, ToxicityModel, score_toxicity
from curbsight.llm.word_inputs import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import assert_same_rows

# The insults are made up for the test.
INSULTS = ["grobnik", "snivvel", "dratch"]
PREFERENCES_SCHEMA = "preferred_id long, other_id long"
SMALL_NETWORK_SETTINGS = NetworkSettings(
    window_words=24, stride_words=16, training_steps=120
)


def insulting(seed):
    words = prose(seed).split()
    words.insert(seed % 40, random.Random(seed).choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def held_out_predictions(sample, query, column, n_folds, fold):
    """Validate the query output and return the held-out labels, scores and predictions."""
    rows = sample.run(query).collect()
    assert sorted(row.doc_id for row in rows) == [
        row["doc_id"] for row in sample.rows("documents")
    ]
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = {row["doc_id"]: row[column] for row in sample.rows("labels")}
    train = sample.run(training_labels, column, (n_folds, fold)).collect()
    assert {row.doc_id for row in train} == labels.keys() - {
        r.doc_id for r in rows if r.held_out
    }
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    return np.array(
        [(labels[row.doc_id], row.score, row.predicted) for row in held_out]
    ).T


def test_quality_on_held_out_documents(sample):
    label, _, predicted = held_out_predictions(sample, quality_scores, "quality", 4, 2)
    assert predicted[label == 1].mean() >= 0.97 and predicted[label == 0].mean() <= 0.06


def test_toxicity_on_held_out_documents(sample):
    label, score, predicted = held_out_predictions(
        sample, toxicity_scores, "toxic", 3, 1
    )
    assert (predicted == label).mean() >= 0.92 and predicted[label == 0].mean() <= 0.03
    assert (score[label == 1, None] > score[label == 0]).mean() >= 0.85


def test_ranker_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(500, 3))
    pairs = rng.integers(500, size=(30_000, 2))
    margin = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ [2, -1, 0]
    flipped = rng.random(len(pairs)) > 1 / (1 + np.exp(-margin))
    pairs[flipped] = pairs[flipped, ::-1]
    assert Ranker.fit(features, pairs).weights == pytest.approx([2, -1, 0], abs=0.07)


def test_rejects_requested_fraction_of_corpus(spark):
    docs = documents(spark, [(n, prose(n) + " $$$" * (n // 4)) for n in range(200)])
    labels = make_labels_df(spark, [(n, int(n < 100)) for n in range(0, 200, 3)])
    rows = sorted(score_quality(docs, labels, 0.2).collect(), key=lambda row: row.merit)
    predictions = [row.predicted for row in rows]
    assert predictions == sorted(predictions) and predictions.count(0) in (39, 40)


def test_learns_ranking_from_pairwise_preferences(spark, nothing_fits_broadcast):
    rows = [(n, prose(n) + " $$$" * (n // 4)) for n in range(200)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, rows[1][1])])
    )
    rng = random.Random(0)
    pairs = [tuple(sorted(rng.sample(range(0, 200, 2), 2))) for _ in range(900)]
    conflicting = [pair[::-1] for pair in pairs] + [(198, 0)] * 5000
    invalid = [(None, 1), (2, None), (3, 3), (4, 999), (-1, 5)]
    preferences = spark.createDataFrame(
        pairs * 9 + conflicting + invalid, PREFERENCES_SCHEMA
    )

    scored = score_by_preferences(
        docs, preferences, reject_share=0.25, max_training_pairs=600
    ).collect()
    assert len(scored) == 202 and 48 <= sum(row.predicted == 0 for row in scored) <= 50
    held_out = [row for row in scored if row.doc_id in range(1, 200, 2)]
    assert (
        np.corrcoef([(row.doc_id, row.merit) for row in held_out], rowvar=False)[0, 1]
        < -0.9
    )
    assert all(row.predicted for row in held_out if row.doc_id < 100)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_rejects_nothing_without_valid_preferences(spark, texts):
    preferences = spark.createDataFrame([(1, 1), (2, 999)], PREFERENCES_SCHEMA)
    scored = score_by_preferences(
        documents(spark, enumerate(texts)), preferences, reject_share=0.5
    )
    assert [row.predicted for row in scored.collect()] == [1] * len(texts)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: 5 * w.astype(float) for k, w in recurrent.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    lengths = np.array([5, 2, 1])
    d_outputs = rng.normal(size=3)
    _, trace = recurrent.forward(weights, inputs, lengths, traced=True)
    gradients, d_inputs = recurrent.backward(weights, trace, d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[k], gradients[k]) for k in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(
                    recurrent.forward(weights, inputs, lengths)[0] @ d_outputs
                )
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_tokenization_ignores_case_and_punctuation():
    words = Words.of([b"", "  Été, ÉTÉ!x ".encode(), b"?!", b"x"])
    vocab = [
        bytes(part).decode()
        for part in np.split(words.letters, words.letter_bounds[1:])
    ]
    assert [vocab[token] for token in words.tokens] == [
        " .",
        " été",
        " été",
        " x",
        " .",
        " x",
    ]
    assert words.bounds.tolist() == [0, 1, 4, 5, 6]


def test_detects_insult_anywhere_in_long_text_regardless_of_batch():
    texts = [(insulting(n) if n % 2 else prose(n)).encode() for n in range(120)]
    model = ToxicityModel.fit(texts, np.arange(120) % 2, SMALL_NETWORK_SETTINGS)
    clean = prose(-1, 20_000).split()
    positions = [0, 23, 24, 9999, 20_000]
    toxic_texts = [
        " ".join([*clean[:pos], "GROBNIK!", *clean[pos:]]).encode() for pos in positions
    ]
    scored = model.rate([*toxic_texts, " ".join(clean).encode(), b"dratch"])
    assert (scored["score"][:5] > 0.7).all() and scored["score"][5] < 0.3
    assert all(
        start <= pos < start + 24 for start, pos in zip(scored["worst_word"], positions)
    )
    assert scored["n_windows"].tolist() == [1250] * 6 + [1]
    assert model.rate([b"dratch"])["score"] == pytest.approx(
        scored["score"][6:], abs=1e-5
    )


@pytest.mark.parametrize("kinds", [(), (1,), (0, 1)])
@pytest.mark.parametrize(
    "score", [score_quality, lambda *dfs: score_toxicity(*dfs, SMALL_NETWORK_SETTINGS)]
)
def test_handles_edge_case_rows_and_missing_labels(spark, score, kinds):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 300_000,
        *map(prose, range(20)),
        *map(insulting, range(20, 40)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3])]
    labels = make_labels_df(
        spark, [(n, int(n > 27)) for n in range(60) if (n > 27) in kinds]
    )
    scored = score(with_conflicting_columns(documents(spark, rows)), labels).collect()
    assert_same_rows([row[:1] for row in scored], [row[:1] for row in rows])
    assert all(0 <= row.score <= 1 for row in scored)
    scores = {row.doc_id: row.score for row in scored}
    assert [scores[0], scores[None]] == pytest.approx([scores[1], scores[3]], abs=1e-5)
    assert len(kinds) == 2 or len(set(scores.values())) == 1


def test_excludes_null_conflicting_and_out_of_range_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert_same_rows(
        valid_labels(make_labels_df(spark, rows), "label"), [(1, 1), (5, 0)]
    )


def test_training_sample_respects_limits_without_truncating_texts(spark):
    docs = documents(
        spark, [(n, f"{n:03}" * (10 if n % 2 else 100)) for n in range(100)]
    )
    labels = make_labels_df(spark, [(n, n % 2) for n in range(300)])
    texts, sampled_labels = training_sample(docs, labels, max_rows=20, max_bytes=2000)
    assert (
        sorted(zip(sampled_labels, map(len, texts))) == [(0, 300)] * 3 + [(1, 30)] * 10
    )
    assert training_sample(docs.repartition(3), labels, 20, 2000)[0] == texts
