"""Tests for token encoding and decoding, checked against the sentencepiece library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from curbsight.llm.merge_agenda import LONG_WORD_THRESHOLD, MergeRules
from curbsight.llm.queries import token_round_trip, load_tokenizer_model
from curbsight.llm.sentence_pieces import (
    PieceCodec,
    TokenizerMismatchError,
    decode_ids,
    encode_texts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import assert_same_rows

fragments = strategies.sampled_from(
    [" ", "  ", "▁", "the", "ing", "\n", "=" * 30, "<s>", "雲", "🙂"]
)
texts = strategies.lists(fragments | strategies.text(max_size=4), max_size=25).map(
    "".join
)
piece_ids = strategies.integers(0, 31999) | strategies.sampled_from(
    [0, 2, 133, 230, 259]
)


@pytest.fixture(scope="module")
def model(spark):
    return load_tokenizer_model(spark)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@settings(deadline=None, max_examples=150)
@given(
    strategies.lists(texts.map(str.encode) | strategies.binary(max_size=6), max_size=6)
)
def test_encode_matches_sentencepiece_for_arbitrary_bytes(codec, batch):
    expected = [
        codec.library.encode(text, add_bos=True, add_eos=True) for text in batch
    ]
    assert codec.encode(batch, add_bos=True, add_eos=True).to_pylist() == expected


@settings(deadline=None, max_examples=300)
@given(strategies.lists(piece_ids))
def test_decode_matches_sentencepiece_for_arbitrary_ids(codec, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [codec.library.decode(ids)]


def test_decode_does_not_combine_bytes_across_control_tokens(codec):
    batch = [[197, 1, 131], [], [1, 197, 131, 2], [1, 259, 2, 197, 2, 2, 131, 197, 131]]
    decoded = codec.decode(pa.array(batch, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [codec.library.decode(ids) for ids in batch]


@pytest.mark.parametrize("padding", [0, LONG_WORD_THRESHOLD])
def test_merge_prefers_highest_score_then_leftmost_pair(padding):
    rules = MergeRules(
        {"a": (0, 0), "b": (1, 0), "aa": (2, -2), "ab": (3, -1), "xaa": (4, -3)}, 5
    )
    word = np.array([*b"xaaaaab", *b"b" * padding])
    assert (
        rules.merge(word, np.array([0, len(word)]))[0].tolist()
        == [4, 2, 3] + [1] * padding
    )


def test_encode_raises_on_sentencepiece_mismatch(model):
    codec = PieceCodec(model)
    codec._rules = MergeRules({}, codec.n_ids)
    with pytest.raises(TokenizerMismatchError):
        codec.encode([b"the"])


def test_sample_documents_match_sentencepiece(sample, codec):
    def build_expected_row(row):
        ids = codec.library.encode(row["text"], add_eos=True)
        parts = " ".join(map(str, ids)), codec.library.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(sha256(part.encode()).hexdigest() for part in parts),
        )

    assert_same_rows(
        sample.run(token_round_trip), map(build_expected_row, sample.rows("documents"))
    )


def test_round_trips_edge_case_rows(spark, model, codec):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose(0, 50_000), "ab" * 30_000, " " * 5000])
    )
    rows += [(None, "no id"), *rows[:5]]
    encoded_df = encode_texts(with_conflicting_columns(documents(spark, rows)), model)
    assert_same_rows(
        encoded_df, [(n, codec.library.encode(text or "") + [2]) for n, text in rows]
    )
    expected = [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows]
    assert_same_rows(decode_ids(encoded_df, model), expected)
    null_ids_df = spark.createDataFrame(
        [(1, None), (2, [None, 264])], "doc_id long, ids array<int>"
    )
    assert_same_rows(decode_ids(null_ids_df, model), [(1, ""), (2, "a")])
