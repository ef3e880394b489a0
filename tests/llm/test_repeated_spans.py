"""Tests for column-wise suffix arrays and repeated span removal, checked against brute force."""

import random
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from curbsight.llm.collection_bwt import sorted_suffixes, string_starts
from curbsight.llm.queries import repeated_span_removal
from curbsight.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import assert_same_rows


def brute_force(rows, min_bytes):
    """Return each document's ID, size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                removed_mask[start : start + min_bytes] = True
            seen.add(window)
        spans = [
            list(span)
            for removed, span in groupby(range(len(data)), removed_mask.item)
            if removed
        ]
        remaining = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[doc_id] = (
            len(data),
            [(span[0], span[-1] + 1) for span in spans],
            remaining,
        )
    return [(doc_id, *results[doc_id]) for doc_id, _ in rows]


def assert_index_is_correct(strings, scratch_dir, chunk_rows):
    ranks = {byte: rank for rank, byte in enumerate(sorted(set(b"".join(strings))), 1)}
    expected = sorted(
        (string[offset:], start + offset, ranks[string[offset - 1]] if offset else 0)
        for string, start in zip(strings, string_starts(strings))
        for offset in range(len(string) + 1)
    )
    expected_lcp = [
        len(commonprefix(pair))
        for pair in pairwise([b"", *(row[0] for row in expected)])
    ]
    bwt, lcp, suffix_array = map(
        np.concatenate, zip(*sorted_suffixes(strings, scratch_dir, chunk_rows))
    )
    assert list(zip(suffix_array, bwt)) == [row[1:] for row in expected]
    assert lcp.tolist() == expected_lcp


@settings(deadline=None, max_examples=60)
@given(
    strategies.lists(
        strategies.text("ab\x00", max_size=12).map(str.encode), max_size=8
    ),
    strategies.sampled_from([1, 3, 1000]),
)
def test_suffix_array_bwt_and_lcp_match_brute_force(
    tmp_path_factory, strings, chunk_rows
):
    scratch_dir = tmp_path_factory.mktemp("suffixes")
    assert_index_is_correct(strings, scratch_dir.as_uri(), chunk_rows)
    assert not list(scratch_dir.iterdir())


def test_index_handles_all_byte_values_and_lcp_above_255(tmp_path):
    all_bytes = bytes(range(256))
    assert_index_is_correct(
        [all_bytes + b"x" * 9, b"y" + all_bytes + b"x"], tmp_path.as_uri(), 200
    )


def test_sample_documents_match_brute_force(sample):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force(rows, 100)
    ]
    assert_same_rows(sample.run(repeated_span_removal), expected)


@pytest.mark.parametrize("crowded_anchor", [3, 100, 10**6])
def test_handles_edge_case_rows(spark, nothing_fits_broadcast, crowded_anchor):
    passage = prose(0, 60)
    long_text = prose(1, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "y" * 100,
        "z" * 101,
        "ab" * 400,
        "é" * 70,
        "éx" + "é" * 60,
    ]
    texts += [
        long_text,
        long_text[50_000:] + "!" + long_text[:1000],
        passage[:80],
        passage[80:160],
    ]
    texts += [passage] * 30
    texts += [prose(n, 20) + passage[: 60 + 3 * n] + prose(-n) for n in range(2, 40)]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    rows += [(2**63 - 1, passage), (-(2**63), passage[5:150]), *rows[7:20]]
    docs_df = with_conflicting_columns(documents(spark, [*rows, (None, passage)]))
    assert_same_rows(
        remove_repeated_spans(
            docs_df, collection_size=50, crowded_anchor=crowded_anchor
        ),
        [*brute_force(rows, 100), (None, len(passage.encode()), [], passage.encode())],
    )


@pytest.mark.parametrize("min_bytes", [1, 7, 12])
def test_random_texts_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(150)]
    result_df = remove_repeated_spans(
        documents(spark, rows), min_bytes, crowded_anchor=400
    )
    assert_same_rows(result_df, brute_force(rows, min_bytes))
