"""Tests for SimHash near-duplicate groups, checked against an all-pairs comparison."""

import re

import numpy as np
import pytest
import xxhash

from curbsight.llm.queries import simhash_groups
from curbsight.llm.simhash import near_duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.llm.graphs import min_reachable_ids
from tests.support import assert_same_rows


def reference_fingerprint(text):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[pos : pos + 3] for pos in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_duplicate_groups(rows, max_distance=3):
    ids = np.array([doc_id for doc_id, _ in rows])
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in rows], np.uint64
    )
    groups = min_reachable_ids(
        ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return ids.tolist(), fingerprints, groups


def test_sample_documents_match_brute_force(sample):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    ids, fingerprints, groups = brute_force_duplicate_groups(rows)
    assert_same_rows(
        sample.run(simhash_groups),
        zip(ids, map("{:016x}".format, fingerprints), groups),
    )


@pytest.mark.parametrize(
    ("max_distance", "key_blocks", "bucket_size"), [(3, 3, 2048), (2, 1, 30)]
)
def test_handles_edge_cases_and_skewed_buckets(
    spark, nothing_fits_broadcast, max_distance, key_blocks, bucket_size
):
    near_duplicates = [
        f"{prose(0, 300)} {prose(n, 4 + n // 15)}" for n in range(1, 400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *[prose(-5)] * 50,
        "same word " * 70_000,
        "SAME word " * 9,
    ]
    rows = [(1000 - 7 * n, text) for n, text in enumerate(texts)]
    rows += rows[:12]
    ids, fingerprints, groups = brute_force_duplicate_groups(rows, max_distance)
    assert 20 < len(set(groups)) < len(set(fingerprints)) - 20

    docs_df = with_conflicting_columns(documents(spark, [*rows, (None, "")]))
    assert_same_rows(
        near_duplicate_groups(docs_df, 3, max_distance, key_blocks, bucket_size),
        [*zip(ids, fingerprints.view(np.int64).tolist(), groups), (None, 0, None)],
    )
