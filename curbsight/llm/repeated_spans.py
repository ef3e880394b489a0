"""Exact substring deduplication using suffix arrays built column-wise.

Column-wise construction takes one iteration per byte of the longest string, so it works best on
many short strings. The corpus is partitioned into independent collections of short *fragments*:

1. A *window* is any ``min_bytes`` consecutive bytes of a text. Its *anchor* (minimizer) is its
   short substring with the smallest hash, so equal windows have equal anchors. A fragment is a run
   of windows with the same anchor position, so every window belongs to exactly one fragment.
2. A fragment whose anchor is unique in the corpus has no duplicates and is not shuffled.
3. The remaining fragments are grouped by anchor and deduplicated, keeping the earliest. Those that
   could share a window are batched into collections. In a collection's suffix array, equal windows
   are adjacent and have a longest common prefix (LCP) of at least ``min_bytes``.
4. The first occurrence of each window is kept, and the bytes of all later ones are removed.

Hashes are only used to group fragments. Window equality is checked on the actual bytes.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbsight.llm.batches import (
    concat_texts,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches_by_bytes,
    text_bytes,
    values,
)
from curbsight.llm.collection_bwt import sorted_suffixes, string_starts
from curbsight.operators.skew import lookup, get_shuffle_partitions
from curbsight.sources.files import qualify_path
from curbsight.workspace import materialize, new_folder

# Maps each distinct fragment to its earliest ``doc_id`` and ``start``, and its ``anchor_at``.
Fragments = dict[bytes, list[int]]

COLLECTION_SIZE = 1 << 12
HOT_ANCHOR_THRESHOLD = 1 << 15

# Anchors within a factor of _HEADROOM of the hot threshold are already split into _BANDS bands.
_HEADROOM, _BANDS = 32, 4
_COLLECTIONS_PER_BATCH = 32
_TILE_BITS = 15
_BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
_MULTIPLIERS = np.random.default_rng(2).integers(0, 1 << 64, 16, np.uint64) | np.uint64(
    1
)
# Packs a run into one long: its start in the text, window count and anchor offset from the start.
_RUN_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i2"), ("anchor_at", "<i2")])


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    collection_size: int = COLLECTION_SIZE,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id`` and then start offset, and may overlap. Substrings never
    span documents and are matched against the original input. Each output row has ``doc_id``,
    ``n_bytes``, ``removed`` (the maximal spans, as half-open ``start`` and ``end``) and ``kept``
    (the remaining bytes, which may be cut in the middle of a character).

    Null text is treated as empty. Duplicate rows count as one document and each gets its result.
    Rows with a null id keep their text. Other columns are ignored.

    Each suffix array covers about ``collection_size`` fragments. Hot anchors are split so that at
    most ``crowded_anchor`` distinct fragments share one. Neither setting affects the result.
    """
    if not 0 < min_bytes < 1 << 14:
        raise ValueError("min_bytes must be from 1 to 16,383")
    spark = docs.sparkSession
    n_partitions = get_shuffle_partitions(docs)
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())

    anchored = texts.filter("doc_id IS NOT NULL").mapInArrow(
        partial(_anchored_runs, min_bytes=min_bytes),
        "anchor long, doc_id long, run long, n int",
    )
    with_counts = anchored.withColumn(
        "n", F.sum("n").over(Window.partitionBy("anchor"))
    )
    anchor_stats = F.when(
        F.col("n") * _HEADROOM > crowded_anchor, F.struct("anchor", "n")
    )
    candidates = materialize(
        with_counts.filter("n != 1").select(
            "doc_id", "run", anchor_stats.alias("census")
        )
    )
    frequent_anchors = materialize(
        candidates.filter("census.n > 0").select("census.*").distinct()
    )

    def group_runs_by_doc(runs: DataFrame, name: str) -> DataFrame:
        return (
            runs.groupBy("doc_id")
            .agg(F.collect_list("run").alias(name))
            .hint("shuffle_hash")
        )

    # Both uses of ``with_candidates`` are in the same plan, so the texts are shuffled only once.
    with_candidates = texts.join(
        group_runs_by_doc(candidates, "suspects"), "doc_id", "left"
    )
    fragments = with_candidates.mapInArrow(
        partial(_deduplicate_fragments, min_bytes=min_bytes),
        "anchor long, anchor_at short, fragment binary, doc_id long, start int",
    )
    find_first = partial(
        _first_occurrences,
        min_bytes=min_bytes,
        collection_size=collection_size,
        folder_uri=qualify_path(spark, new_folder(spark, "suffixes")),
    )
    fragments = lookup(fragments, frequent_anchors, "anchor", "left")
    first_runs = (
        _split_hot_anchors(fragments, min_bytes, crowded_anchor)
        .repartition(n_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_first, "doc_id long, run long")
    )
    return with_candidates.join(
        group_runs_by_doc(first_runs, "first"), "doc_id", "left"
    ).mapInArrow(
        partial(_remove_duplicate_windows, min_bytes=min_bytes),
        "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary",
    )


def _anchor_bytes(min_bytes: int) -> int:
    return 1 << max((min_bytes // 3).bit_length() - 1, 0)


def _band_width(min_bytes: int, n_bands: int) -> int:
    """Return how many of a window's possible anchor offsets fall in each band."""
    return ceil((min_bytes - _anchor_bytes(min_bytes) + 1) / n_bands)


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at every position. ``width`` must be a power of two."""
    hashes = _BYTE_HASHES.take(data)
    for level in range(width.bit_length() - 1):
        hashes = hashes[: -(1 << level)] * _MULTIPLIERS[level] + hashes[1 << level :]
    return hashes


def _anchor_changes(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the anchor changes as three rows: window start, anchor position and anchor hash."""
    width = _anchor_bytes(min_bytes)
    tile_size = 1 << _TILE_BITS
    tile_changes = []
    n_offsets = min_bytes - width + 1
    position_mask = np.uint64(2 * tile_size - 1)
    positions = np.arange(2 * tile_size, dtype=np.uint64)
    for base in range(0, len(data) - min_bytes + 1, tile_size):
        hashes = _substring_hashes(data[base : base + tile_size + min_bytes - 1], width)
        minima = hashes & ~position_mask | positions[: len(hashes)]
        covered = 1
        while step := min(covered, n_offsets - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        windows = run_starts(minima)
        anchor_pos = (minima[windows] & position_mask).astype(np.int64)
        tile_changes.append(
            np.stack(
                [windows + base, anchor_pos + base, hashes[anchor_pos].view(np.int64)]
            )
        )
    changes = np.hstack(tile_changes)
    return changes[:, run_starts(changes[1])]


def _pack_runs(
    start: np.ndarray, n_windows: np.ndarray, anchor_offset: np.ndarray | int = 0
) -> np.ndarray:
    runs = np.empty(len(start), _RUN_DTYPE)
    runs["start"], runs["windows"], runs["anchor_at"] = start, n_windows, anchor_offset
    return runs.view(np.int64)


def _anchored_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each fragment's location and anchor, pre-aggregating counts to avoid hot keys.

    In each batch, an anchor's first fragment carries the count ``n``. The rest are already known to
    be duplicate candidates, so they get a count of 0 and a salted key.
    """
    for batch in split_batches_by_bytes(batches):
        data, offsets = concat_texts(values(batch["text"]))
        if len(data) < min_bytes:
            continue
        changes, anchor_positions, anchor_hashes = _anchor_changes(data, min_bytes)
        past_last_window = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([changes, offsets, past_last_window]))
        start = boundaries[:-1]
        n_windows = np.diff(boundaries)
        row = np.searchsorted(offsets[:-1], start, "right") - 1
        is_valid = (n_windows > 0) & (start < past_last_window[row])
        start = start[is_valid]
        n_windows = n_windows[is_valid]
        row = row[is_valid]
        change_idx = np.searchsorted(changes, start, "right") - 1
        run = _pack_runs(
            start - offsets[row], n_windows, anchor_positions[change_idx] - start
        )
        doc_id = batch["doc_id"].to_numpy()[row]
        anchor = anchor_hashes[change_idx]
        order = np.argsort(anchor)
        group_starts = run_starts(anchor[order])
        n = np.zeros(len(run), np.int32)
        n[order[group_starts]] = np.diff(group_starts, append=len(run))
        # Anchor keys are even and salted keys are odd, so the two kinds never collide.
        key = np.where(n > 0, anchor & ~1, (anchor + (doc_id << 32) + 2 * run) | 1)
        yield pa.record_batch({"anchor": key, "doc_id": doc_id, "run": run, "n": n})


def _deduplicate_fragments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract the candidate fragments' bytes, keeping the earliest occurrence of each per batch."""
    width = _anchor_bytes(min_bytes)
    for batch in split_batches_by_bytes(batch.drop_null() for batch in batches):
        texts, earliest = values(batch["text"]), {}
        row = batch["suspects"].value_parent_indices().to_numpy()
        runs = batch["suspects"].flatten().to_numpy().view(_RUN_DTYPE)
        doc_id = batch["doc_id"].to_numpy()[row]
        order = np.lexsort((runs["start"], doc_id))
        sorted_runs = zip(order.tolist(), row[order].tolist(), runs[order].tolist())
        for i, text_idx, (start, n_windows, _) in sorted_runs:
            if (end := start + n_windows + min_bytes - 1) <= len(texts[text_idx]):
                earliest.setdefault(texts[text_idx][start:end], i)
        unique_idx = np.fromiter(earliest.values(), np.int64)
        anchors = [
            f[pos : pos + width]
            for f, pos in zip(earliest, runs["anchor_at"][unique_idx].tolist())
        ]
        yield pa.record_batch(
            {
                "anchor": _substring_hashes(concat_texts(anchors)[0], width)[
                    ::width
                ].view(np.int64)
                & ~1,
                "anchor_at": runs["anchor_at"][unique_idx],
                "fragment": pa.array(earliest, pa.binary()),
                "doc_id": doc_id[unique_idx],
                "start": runs["start"][unique_idx],
            }
        )


def _split_hot_anchors(
    fragments: DataFrame, min_bytes: int, crowded_anchor: int
) -> DataFrame:
    """Reduce skew by splitting anchors with a high fragment count ``n`` into longer anchors.

    Equal windows have the same anchor offset, so the offsets can be split into bands and each
    band's windows keyed by all the bytes they share. The narrowest band is a single window, which
    is its own anchor and is grouped only with its duplicates.
    """
    full_width = _band_width(min_bytes, 1)
    band_width = _band_width(min_bytes, _BANDS)
    width_expr = (
        f"if(n IS NULL, {full_width}, if(n > {crowded_anchor}, 1, {band_width}))"
    )
    # A band's core (the bytes shared by all its windows) starts at its last possible window.
    core_offsets = F.expr("sequence(anchor_at % width, last + width - 1, width)")
    return (
        fragments.withColumn("width", F.expr(width_expr))
        .withColumn("last", F.length("fragment") - min_bytes)
        .withColumn("core", F.explode(core_offsets))
        .withColumn("first", F.expr("greatest(core - width + 1, 0)"))
        .selectExpr(
            f"xxhash64(substr(fragment, core + 1, {min_bytes} - width + 1)) AS anchor",
            f"substr(fragment, first + 1, least(core, last) - first + {min_bytes}) AS piece",
            "doc_id",
            "start + first AS start",
            "anchor_at - first AS anchor_at",
        )
    )


def _first_occurrences(
    batches: Iterator[pa.RecordBatch],
    min_bytes: int,
    collection_size: int,
    folder_uri: str,
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows with no earlier occurrence. Input must be sorted by anchor."""
    for groups in _batch_groups(
        _group_by_anchor(batches), _COLLECTIONS_PER_BATCH * collection_size
    ):
        candidate_groups = [
            _pop_candidate_fragments(group, min_bytes)
            for group in groups
            if len(group) > 1
        ]
        if unmatched := {
            fragment: location
            for group in groups
            for fragment, location in group.items()
        }:
            doc_id, start, _ = np.array(list(unmatched.values())).T
            run = _pack_runs(start, _n_windows(unmatched, min_bytes))
            yield pa.record_batch({"doc_id": doc_id, "run": run})
        # Each iteration scans the whole collection, so batch strings of similar length together.
        by_length = sorted(
            filter(None, candidate_groups), key=lambda group: max(map(len, group))
        )
        for chunk in _batch_groups(by_length, collection_size):
            collection = {
                fragment: location
                for group in chunk
                for fragment, location in group.items()
            }
            yield _first_windows(collection, min_bytes, folder_uri)


def _group_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[Fragments]:
    rows = (row for batch in batches for row in zip(*map(values, batch.columns)))
    for _, anchor_rows in groupby(rows, itemgetter(0)):
        earliest = {}
        for _, fragment, *location in anchor_rows:
            earliest[fragment] = min(location, earliest.get(fragment, location))
        yield earliest


def _batch_groups(
    groups: Iterable[Fragments], n_fragments: int
) -> Iterator[list[Fragments]]:
    chunk, size = [], 0
    for group in groups:
        chunk.append(group)
        if (size := size + len(group)) >= n_fragments:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _pop_candidate_fragments(group: Fragments, min_bytes: int) -> Fragments:
    """Remove and return the fragments that share a band core; only these can share a window."""
    width = _band_width(min_bytes, _BANDS)
    cores_by_fragment = {
        fragment: [
            fragment[pos : pos + min_bytes - width + 1]
            for pos in range(
                anchor_offset % width, len(fragment) - min_bytes + width, width
            )
        ]
        for fragment, (_, _, anchor_offset) in group.items()
    }
    counts = Counter(chain.from_iterable(cores_by_fragment.values()))
    return {
        f: group.pop(f)
        for f, cores in cores_by_fragment.items()
        if any(counts[core] > 1 for core in cores)
    }


def _n_windows(fragments: Fragments, min_bytes: int) -> np.ndarray:
    return np.fromiter(map(len, fragments), np.int64) - min_bytes + 1


def _first_windows(
    collection: Fragments, min_bytes: int, folder_uri: str
) -> pa.RecordBatch:
    """Sort the fragments' suffixes and keep the earliest window in each group of duplicates."""
    fragments = list(collection)
    doc_id, start, _ = np.array(list(collection.values())).T
    offsets = string_starts(fragments)
    is_first = np.zeros(offsets[-1] + len(fragments[-1]) + 1, bool)
    is_first[concat_ranges(offsets, _n_windows(collection, min_bytes))] = True

    suffixes, group_start_flags = [], []
    for rows in sorted_suffixes(fragments, folder_uri):
        is_window = is_first[rows.suffix]
        suffixes.append(rows.suffix[is_window])
        group_start_flags.append(rows.lcp[is_window] < min_bytes)
    suffix = np.concatenate(suffixes)
    is_group_start = np.concatenate(group_start_flags)
    fragment_idx = np.searchsorted(offsets, suffix, "right") - 1
    # Fragments hold disjoint runs of windows, so ranking the fragments also ranks their windows.
    rank = np.argsort(np.lexsort((start, doc_id)))[fragment_idx]
    min_rank = np.minimum.reduceat(rank, np.flatnonzero(is_group_start))
    is_first[suffix[rank > min_rank[np.cumsum(is_group_start) - 1]]] = False

    begin, end = (np.flatnonzero(np.diff(is_first)) + 1).reshape(-1, 2).T
    fragment_idx = np.searchsorted(offsets, begin, "right") - 1
    run = _pack_runs(start[fragment_idx] + begin - offsets[fragment_idx], end - begin)
    return pa.record_batch({"doc_id": doc_id[fragment_idx], "run": run})


def _remove_duplicate_windows(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Remove the bytes of the candidate windows that are not first occurrences."""
    for batch in split_batches_by_bytes(batches):
        texts = values(batch["text"])
        spans = [
            _removed_spans(candidates, first_runs, min_bytes).clip(max=len(text))
            for text, candidates, first_runs in zip(
                texts, batch["suspects"], batch["first"]
            )
        ]
        deduplicated = []
        for text, removed in zip(texts, spans):
            boundaries = [0, *removed.ravel().tolist(), len(text)]
            deduplicated.append(
                b"".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
            )
        flat_spans = pa.StructArray.from_arrays(
            list(np.concatenate(spans).T), ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, spans))), flat_spans
                ),
                "kept": pa.array(deduplicated, pa.binary()),
            }
        )


def _removed_spans(
    candidates: pa.ListScalar, first_runs: pa.ListScalar, min_bytes: int
) -> np.ndarray:
    if not candidates.is_valid:
        return np.empty((0, 2), np.int64)
    runs = np.concatenate(
        [x.values.to_numpy() for x in (candidates, first_runs) if x.is_valid]
    )
    runs = np.concatenate(
        [np.unique(runs[: len(candidates)]), runs[len(candidates) :]]
    ).view(_RUN_DTYPE)
    # First occurrences lie within candidates, so duplicates are covered by an odd number of runs.
    boundaries, counts = np.unique(
        [runs["start"], runs["start"] + runs["windows"]], return_counts=True
    )
    begin, end = (
        boundaries[counts % 2 == 1].reshape(-1, 2) + np.array([0, min_bytes - 1])
    ).T
    has_gap = np.ones(len(begin) + 1, bool)
    has_gap[1:-1] = begin[1:] > end[:-1]
    return np.stack([begin[has_gap[:-1]], end[has_gap[1:]]], axis=1)
