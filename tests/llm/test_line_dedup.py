"""Tests for patience diff alignment and line-level deduplication."""

import random
from collections import Counter, defaultdict
from itertools import islice, pairwise
from os.path import commonprefix

from hypothesis import given, strategies

from curbsight.llm.line_dedup import remove_shared_lines
from curbsight.llm.patience import common_blocks, moved_blocks
from curbsight.llm.queries import shared_line_removal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

items = strategies.lists(strategies.integers(0, 9), max_size=14)
unique_items = strategies.lists(strategies.integers(0, 9), unique=True)


@given(items, items)
def test_common_blocks_match_and_are_ordered(old, new):
    blocks = common_blocks(old, new)
    assert all(old[i : i + n] == new[j : j + n] and n for i, j, n in blocks)
    assert all(a[0] + a[2] <= b[0] and a[1] + a[2] <= b[1] for a, b in pairwise(blocks))


@given(unique_items, unique_items)
def test_alignment_of_unique_items_is_longest_common_subsequence(old, new):
    lcs_lengths = defaultdict(int)
    for i, a in enumerate(old):
        for j, b in enumerate(new):
            matched = lcs_lengths[i - 1, j - 1] + (a == b)
            lcs_lengths[i, j] = max(
                lcs_lengths[i - 1, j], lcs_lengths[i, j - 1], matched
            )
    assert (
        sum(n for *_, n in common_blocks(old, new))
        == lcs_lengths[len(old) - 1, len(new) - 1]
    )


def test_aligns_repeated_items_adjacent_to_unique_items():
    assert common_blocks("x}}a}}y", "z}}a}}w}") == [(1, 1, 5)]


@given(items, items)
def test_common_and_moved_blocks_cover_exactly_the_shared_items(old, new):
    aligned = common_blocks(old, new)
    blocks = aligned + moved_blocks(old, new, aligned)
    assert all(old[i : i + n] == new[j : j + n] and n for i, j, n in blocks)
    matched = {pos for _, j, n in blocks for pos in range(j, j + n)}
    assert matched == {pos for pos, item in enumerate(new) if item in old}


def test_moved_block_extends_from_unique_anchor():
    old, new = "}abcde}}x}", "}}x}abcde"
    assert (6, 0, 4) in moved_blocks(old, new, common_blocks(old, new))


def weight(lines):
    return sum(len(line.encode()) for line in lines if line.strip())


def lines_in_shared_blocks(lines_by_doc):
    """Return each document's line indices in blocks of 100+ bytes found in an earlier document."""
    occurrences = defaultdict(list)
    duplicate_indices = {}
    for doc_id, lines in sorted(lines_by_doc.items()):
        duplicate_indices[doc_id] = set()
        for pos, line in enumerate(lines):
            for earlier_id, start in occurrences[line]:
                run = commonprefix([lines[pos:], lines_by_doc[earlier_id][start:]])
                duplicate_indices[doc_id].update(
                    range(pos, pos + len(run)) if weight(run) >= 100 else ()
                )
        for pos, line in enumerate(lines):
            occurrences[line].append((doc_id, pos))
    return duplicate_indices


def blocking_keys(lines):
    """Yield the document, its non-blank lines and the shortest 100+ byte runs from and to each line."""
    yield from [tuple(lines), *filter(str.strip, lines)]
    for pos in range(len(lines)):
        forward = (lines[pos:end] for end in range(pos + 1, len(lines) + 1))
        backward = (lines[start : pos + 1] for start in range(pos, -1, -1))
        for runs in (forward, backward):
            yield from islice(("\n".join(run) for run in runs if weight(run) >= 100), 1)


def brute_force(rows):
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in sorted(rows)}
    first_id_by_key = {}
    for doc_id, removed in lines_in_shared_blocks(lines_by_doc).items():
        lines = lines_by_doc[doc_id]
        for earlier_id in {
            first_id_by_key.setdefault(key, doc_id) for key in blocking_keys(lines)
        } - {doc_id}:
            shared = [line for line in lines if line in lines_by_doc[earlier_id]]
            duplicate_indices = lines_in_shared_blocks(
                {0: lines_by_doc[earlier_id], 1: lines}
            )[1]
            if (
                duplicate_indices
                or weight(set(shared)) >= 100
                or 2 * weight(shared) > weight(lines)
            ):
                aligned = common_blocks(lines_by_doc[earlier_id], lines)
                for _, pos, n in aligned + moved_blocks(
                    lines_by_doc[earlier_id], lines, aligned
                ):
                    removed.update(
                        range(pos, pos + n) if weight(lines[pos : pos + n]) else ()
                    )
        yield doc_id, "\n".join(
            x for pos, x in enumerate(lines) if pos not in removed
        ), len(removed)


def test_sample_documents_match_brute_force(sample):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    actual = (
        sample.run(shared_line_removal)
        .select("doc_id", "text", "n_lines_removed")
        .collect()
    )
    assert_same_rows(actual, brute_force(rows))
    retained_lines = {line for row in actual for line in row.text.split("\n")}
    assert retained_lines >= {line for _, text in rows for line in text.split("\n")}
    doc_frequency = Counter(
        line for row in actual for line in set(row.text.split("\n"))
    )
    assert all(n == 1 for line, n in doc_frequency.items() if len(line.encode()) >= 100)


def test_removes_moved_repeated_and_reversed_blocks(spark):
    a, b, c = map(prose, range(3))
    short_lines = "\n".join(prose(n, 4) for n in range(3, 9))
    long_lines = [f"{n:0100}" for n in range(30_000)]
    cases = [
        (f"{a}\n{b}\n{short_lines}\n{c}",) * 2,
        (f"{c}\none\n{short_lines}\ntwo\n{b}\n{a}", "one\ntwo"),
        (f"three\n{short_lines}\nfour\n{short_lines}\nfive", "three\nfour\nfive"),
        ("\n".join(long_lines),) * 2,
        ("\n".join(["six", *reversed(long_lines)]), "six"),
    ]
    texts, expected = zip(*cases)
    result_df = remove_shared_lines(documents(spark, enumerate(texts)))
    assert_same_rows(result_df.select("doc_id", "text"), enumerate(expected))


def test_handles_edge_cases_large_groups_and_boilerplate(spark, nothing_fits_broadcast):
    a = prose(-1)
    b = prose(-2)
    c = prose(-3)
    footer = "All rights reserved."
    long_text = "\n".join(f"line {n}" for n in range(40_000))
    cases = [(text, text) for text in EDGE_CASE_TEXTS]
    cases += [(text, "" if text and text.strip() else text) for text in EDGE_CASE_TEXTS]
    cases += [
        (f"{a}\n\n{b}\n{c}",) * 2,
        (f"new\n{a}\n\n{b}\nedit\n{c}\n", "new\nedit\n"),
    ]
    cases += [(f"{a}\n\n{b}\n{c}", "")] * 120
    cases += [(long_text, long_text), (f"start\n{long_text}\nend", "start\nend")]
    cases += [(f"{prose(n)}\n{footer}",) * 2 for n in range(10, 130)]
    rows = [(n, *case) for n, case in enumerate(cases)]
    rows += [(None, a, a), *rows[14:17]]

    result_df = remove_shared_lines(
        with_conflicting_columns(documents(spark, [r[:2] for r in rows]))
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [(n, expected) for n, _, expected in rows]
    )
    assert len(set(result_df.columns)) == len(result_df.columns) and set(
        CONFLICTING_COLUMNS
    ) <= set(result_df.columns)
    edited_row = result_df.filter("doc_id = 15").first()
    assert (edited_row.n_lines, edited_row.n_lines_removed) == (7, 4)
    assert edited_row.removed_blocks == [(1, 3, 14), (5, 1, 14)]


def test_removes_block_of_frequent_lines_with_or_without_rare_line(spark):
    first, second = "x" * 60, "y" * 60
    texts = [first, second, f"{first}\nrare\n{second}", f"own\n{first}\nrare\n{second}"]
    docs_df = documents(spark, enumerate(texts))
    for rare_documents in (2, 1):
        result_df = remove_shared_lines(docs_df, rare_documents=rare_documents)
        assert_same_rows(
            result_df.select("doc_id", "text"), enumerate([*texts[:3], "own"])
        )


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    a = "a" * 50
    b = "b" * 50
    long_line = prose(0)
    tail = "tail"
    texts = [f"{line}\n{prose(n)}" for n, line in enumerate([a, b, long_line, tail], 1)]
    cases = [(text, text) for text in [*texts, f"one\n{a}\n{b}"]]
    cases += [(f"{a}\n{b}\ntwo", "two"), (f"{long_line}\n{tail}", tail)]
    cases += [(f"three\n{long_line}\n{tail}", "three")]
    texts, expected = zip(*cases)
    result_df = remove_shared_lines(documents(spark, enumerate(texts)))
    assert_same_rows(result_df.select("doc_id", "text"), enumerate(expected))


def test_empties_short_exact_duplicates_regardless_of_group_size(spark):
    short_text = "red\n\ngreen\nblue"
    texts = [f"{line}\n{prose(n)}" for n, line in enumerate(short_text.split())] + [
        short_text,
        "alone",
    ]
    result_df = remove_shared_lines(
        documents(spark, enumerate(texts + [short_text, "alone"] * 120))
    )
    assert_same_rows(result_df.select("doc_id", "text"), enumerate(texts + [""] * 240))


def test_removes_short_lines_from_near_duplicates_but_not_unrelated_documents(spark):
    long_line, a, b = prose(0), "a" * 60, "b" * 60
    old, new = ("\n".join(f"{word} {n}" for n in range(150)) for word in ("old", "new"))
    cases = [
        (f"{prose(1)}\nfooter",) * 2,
        (f"{long_line}\none\n{a}\ntwo\n{b}\n{old}\nfooter",) * 2,
        (f"{long_line}\nthree\n{a}\n{new}\nfooter", f"three\n{new}"),
        (f"{a}\n{prose(2)}\n{b}", prose(2)),
        (f"{a}\n{prose(3)}\n{a}",) * 2,
        *((f"{long_line}\nedit {n}\nthree", f"edit {n}") for n in range(120)),
    ]
    texts, expected = zip(*cases)
    result_df = remove_shared_lines(documents(spark, enumerate(texts)))
    assert_same_rows(result_df.select("doc_id", "text"), enumerate(expected))


def test_random_documents_from_small_line_pool_match_brute_force(spark):
    rng = random.Random(0)
    pool = [
        "",
        " ",
        *(x * n for x, n in zip("abcdefghij", [1, 5, 9, 20, 25, 30, 34, 50, 66, 100])),
    ]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randint(1, 12)))) for n in range(300)]
    result_df = remove_shared_lines(documents(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines_removed"), brute_force(rows)
    )


def test_deduplicates_concatenation_of_thousands_of_earlier_and_later_documents(spark):
    texts_by_id = {n: f"{n:0120}" for n in range(-3000, 3001) if n}
    concatenated_row = (0, "\n".join(texts_by_id.values()))
    result_df = remove_shared_lines(
        documents(spark, [*texts_by_id.items(), concatenated_row])
    )
    later_text = "\n".join(text for n, text in texts_by_id.items() if n > 0)
    expected = [
        (0, later_text),
        *((n, text * (n < 0)) for n, text in texts_by_id.items()),
    ]
    assert_same_rows(result_df.select("doc_id", "text"), expected)
