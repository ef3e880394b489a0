"""Tests for Poisson resampling of sources to target mixture weights."""

from collections import Counter
from itertools import pairwise
from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbsight.llm.mixing import mix_sources, poisson_table, repetition_rates
from curbsight.llm.queries import source_mix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def uneven(spark):
    source_expr = (
        "if(id < 9000, 'web', if(id < 9900, 'books', if(id < 9950, 'x', NULL)))"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id",
        f"{source_expr} AS source",
        "repeat('a', if(id < 9000, 9, 19)) AS text",
    )


@pytest.mark.parametrize("rate", [1e-9, 0.3, 4, 900, 250_000])
def test_poisson_table_matches_cdf(rate):
    min_count, cdf = poisson_table(rate)
    counts = range(min_count, min_count + len(cdf))
    pmf = [exp(n * log(rate) - rate - lgamma(n + 1)) for n in counts]
    assert cdf == pytest.approx(np.cumsum(pmf), abs=1e-8)


def test_mix_matches_target_weights_with_poisson_counts(uneven):
    rates_df = repetition_rates(
        uneven, {"web": 2, "books": 2, None: 1, "absent": 9}, epochs=2
    )
    expected = [("web", 88 / 90), ("books", 88 / 18), ("x", 0.0), (None, 44.0)]
    assert_same_rows(rates_df.select("source", "rate"), expected)

    rows = mix_sources(uneven, rates_df).collect()
    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(row.text) + 1
    assert sizes == pytest.approx(
        {"web": 88_000, "books": 88_000, None: 44_000}, rel=0.06
    )
    counts = np.bincount([row.doc_id for row in rows])[:9000]
    assert (counts.var(), (counts == 0).mean()) == pytest.approx(
        (88 / 90, exp(-88 / 90)), rel=0.06
    )


def test_row_order_is_shuffled_and_depends_only_on_seed(uneven):
    def get_row_order(docs_df, seed):
        return [
            (row.doc_id, row.copy) for row in mix_sources(docs_df, seed=seed).collect()
        ]

    baseline = get_row_order(uneven, 0)
    assert (
        baseline == get_row_order(uneven.repartition(5), 0) != get_row_order(uneven, 1)
    )
    assert (
        abs(np.corrcoef(range(len(baseline)), [doc_id for doc_id, _ in baseline])[0, 1])
        < 0.04
    )
    assert sum(a[0] == b[0] for a, b in pairwise(baseline)) < 15


def test_sample_copies_match_originals_and_are_numbered_sequentially(sample):
    originals = {row["doc_id"]: tuple(row.values()) for row in sample.rows("documents")}
    rows = sample.run(source_mix).collect()
    assert all(row[:5] == originals[row.doc_id] for row in rows)
    counts = {row.doc_id: row.n_copies for row in rows}
    expected = [(doc_id, copy) for doc_id, n in counts.items() for copy in range(n)]
    assert_same_rows([(row.doc_id, row.copy) for row in rows], expected)


def test_handles_edge_case_rows(spark, nothing_fits_broadcast):
    rows = [(n, text, None if n % 2 else "") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "no id", "")])
    )
    mixed_df = mix_sources(
        docs_df, repetition_rates(docs_df, exponent=1, epochs=30, size=F.lit(1))
    )
    assert len(set(mixed_df.columns)) == len(mixed_df.columns) and set(
        CONFLICTING_COLUMNS
    ) <= set(mixed_df.columns)
    counts = Counter((row.doc_id, row.n_copies, row.row) for row in mixed_df.collect())
    assert {doc_id for doc_id, _, _ in counts} == {*range(len(rows)), None}
    for (doc_id, n_copies, passthrough_value), count in counts.items():
        assert (
            count == n_copies * (2 if doc_id == 0 else 1)
            and passthrough_value == "clash"
        )


def test_negative_weights_raise_and_empty_weights_return_no_rows(uneven):
    with pytest.raises(ValueError, match="not negative"):
        repetition_rates(uneven, {"web": -1})
    assert mix_sources(uneven, repetition_rates(uneven, {})).isEmpty()
