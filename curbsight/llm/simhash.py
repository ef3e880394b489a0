"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When their bits are split into blocks, fingerprints within Hamming distance ``k`` differ in at most
``k`` blocks. Each combination of all but ``k`` blocks is therefore a join key, and only
fingerprints that share a key are compared. Hot keys are refined by splitting the unmasked bits in
the same way. Fingerprints are deduplicated, so the number of unmasked bits bounds the bucket size
and refinement always terminates.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.llm.batches import split_batches_by_bytes, text_bytes, values
from curbsight.llm.fingerprints import simhash_fingerprints
from curbsight.operators.components import connected_components, union_components
from curbsight.operators.skew import lookup, repartition_small_input
from curbsight.workspace import materialize

BUCKET_SIZE = 2048
_ALL_BITS = (1 << 64) - 1
_BUCKET_KEYS = ["mask", "key"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Each output row has ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id
    in its connected component. Null, empty and blank texts have fingerprint zero and are matched
    normally. Duplicate rows each get their document's result. Rows with a null id are never matched
    and have a null component. Other columns are ignored.

    Each join key uses ``key_blocks`` of ``key_blocks + max_distance`` blocks, and no task compares
    more than ``bucket_size`` fingerprints pairwise. Neither setting affects the result.
    """
    texts = repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), text_bytes())
    )
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words),
            "doc_id long, fingerprint long",
        )
    )
    min_doc_id = F.min("doc_id").alias("node")
    nodes = materialize(fingerprints.dropna().groupBy("fingerprint").agg(min_doc_id))
    edges = (
        _bounded_buckets(nodes, max_distance, key_blocks, bucket_size)
        .repartition(*_BUCKET_KEYS)
        .sortWithinPartitions("key", "mask")
        .mapInArrow(partial(_verified_links, max_distance), "a long, b long")
    )
    groups = nodes.join(
        materialize(connected_components(edges)), "node", "left"
    ).select("fingerprint", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component"))
    return lookup(fingerprints, materialize(groups), "fingerprint", "left").select(
        "doc_id", "fingerprint", component.alias("component_id")
    )


def _fingerprint_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        fingerprints = simhash_fingerprints(values(batch["text"]), width)
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _refine_mask(mask: int, max_distance: int, key_blocks: int) -> list[int]:
    """Extend ``mask`` with each combination of ``key_blocks`` blocks of its unmasked bits."""
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    n_blocks = max_distance + key_blocks
    blocks = [sum(unmasked_bits[block::n_blocks]) for block in range(n_blocks)]
    masks = {
        mask & _ALL_BITS | sum(selected)
        for selected in combinations(blocks, key_blocks)
    }
    return [int.from_bytes(mask.to_bytes(8), signed=True) for mask in sorted(masks)]


def _bounded_buckets(
    nodes: DataFrame, max_distance: int, key_blocks: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to size-limited buckets so that every near-duplicate pair shares one."""

    def add_bucket_keys(df: DataFrame, masks: Column) -> DataFrame:
        masked = df.select("node", "fingerprint", F.explode(masks).alias("mask"))
        return masked.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))

    # Larger buckets have over ``max_distance`` unmasked bits, so each refinement masks more bits.
    limit = max(bucket_size, 1 << max_distance)
    rows = add_bucket_keys(
        nodes, F.lit(_refine_mask(0, max_distance, key_blocks)).cast("array<long>")
    )
    bounded = []
    while True:
        sizes = rows.groupBy(*_BUCKET_KEYS).count()
        hot_keys = materialize(
            sizes.filter(F.col("count") > limit).select(*_BUCKET_KEYS)
        )
        # Safe to collect: the number of masks is bounded by the block layout, not the data size.
        masks = [row.mask for row in hot_keys.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, bounded, rows)
        bounded.append(lookup(rows, hot_keys, _BUCKET_KEYS, "anti"))
        refined_masks = nodes.sparkSession.createDataFrame(
            [(mask, _refine_mask(mask, max_distance, 1)) for mask in masks],
            "mask long, finer array<long>",
        )
        to_refine = lookup(rows, hot_keys, _BUCKET_KEYS, "semi").join(
            F.broadcast(refined_masks), "mask"
        )
        rows = materialize(add_bucket_keys(to_refine, F.col("finer")).distinct())


def _verified_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges spanning near-duplicates, at most one per row. Input must be sorted by bucket."""
    pending = np.empty((4, 0), np.int64)
    for batch in batches:
        columns = [
            batch[name].to_numpy() for name in (*_BUCKET_KEYS, "fingerprint", "node")
        ]
        rows = np.hstack([pending, np.stack(columns)])
        in_last_bucket = (rows[:2] == rows[:2, -1:]).all(axis=0)
        pending = rows[:, in_last_bucket]
        yield _spanning_links(*rows[:, ~in_last_bucket], max_distance)
    yield _spanning_links(*pending, max_distance)


def _spanning_links(
    mask: np.ndarray,
    key: np.ndarray,
    fingerprints: np.ndarray,
    node: np.ndarray,
    max_distance: int,
) -> pa.RecordBatch:
    left = np.arange(len(node))
    root = np.arange(len(node))
    offset = 0
    while len(left):
        offset += 1
        left = left[left + offset < len(node)]
        left = left[
            (key[left] == key[left + offset]) & (mask[left] == mask[left + offset])
        ]
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        )
        matches = left[distance <= max_distance]
        root = union_components(root, matches, matches + offset)
    is_non_root = node[root] != node
    return pa.record_batch({"a": node[is_non_root], "b": node[root[is_non_root]]})
