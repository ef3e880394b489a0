"""Track stationary objects, such as parked cars, across a camera's consecutive results.

Two boxes of the same class in consecutive results are *linked* if they meet the IoU threshold and
are mutual best matches. A *track* is a maximal chain of links.

Results are numbered in camera and time order and split into fixed-size blocks, which spreads a
skewed camera across many tasks. Each block also includes the first result of the next block and
reduces its boxes to tracklets (partial tracks). Tracklets that cross a block boundary are then
merged using connected components.
"""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.times import floor_div
from curbsight.operators.box_stats import with_boxes
from curbsight.operators.components import find_roots, connected_components
from curbsight.operators.numbering import with_position
from curbsight.operators.skew import get_shuffle_partitions
from curbsight.operators.timeline import MAX_GAP
from curbsight.workspace import materialize

_TRACKLET_SCHEMA = (
    "node long, next_node long, camera_id long, label string, first_id long, box_idx int, "
    "n_results long, started_at timestamp_ntz, ended_at timestamp_ntz"
)
# A box's node ID has the block ID in the high bits and its index within the block in the low bits.
_NODES_PER_BLOCK = 1 << 32


def track_stationary_objects(
    results: DataFrame,
    min_iou: float = 0.8,
    min_results: int = 3,
    max_gap: timedelta = MAX_GAP,
    block_rows: int = 4096,
) -> DataFrame:
    """Return one row per track with at least ``min_results`` boxes.

    ``min_iou`` is the minimum intersection over union required to link two boxes. ``first_id`` and
    ``box_idx`` identify the track's first box.
    """
    if not 0 < min_iou <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    sort_columns = ["camera_id", "created_at", "id"]
    num_partitions = get_shuffle_partitions(results)
    raw_boxes = results.filter("camera_id IS NOT NULL").select(*sort_columns, "bboxes")
    parsed = with_boxes(
        raw_boxes.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
    )
    numbered = with_position(parsed.withColumn("boxes", F.map_entries("boxes")))

    def build_tracklets(block: pa.Table) -> pa.Table:
        return _build_block_tracklets(block, block_rows, min_iou, min_results, max_gap)

    position = F.col("position")
    block_ids = F.sequence(
        floor_div(position - 1, block_rows), floor_div(position, block_rows)
    )
    tracklets = materialize(
        numbered.withColumn("block", F.explode(block_ids))
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(build_tracklets, _TRACKLET_SCHEMA)
    )
    boundary_edges = (
        tracklets.filter("next_node IS NOT NULL")
        .select("node", "next_node")
        .toDF("a", "b")
    )
    return (
        tracklets.join(connected_components(boundary_edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("track"), "camera_id", "label")
        .agg(
            F.min_by("first_id", "node").alias("first_id"),
            F.min_by("box_idx", "node").alias("box_idx"),
            F.sum("n_results").alias("n_results"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
        )
        .filter(F.col("n_results") >= min_results)
        .drop("track")
    )


@dataclass(frozen=True)
class _Boxes:
    """A block's flattened boxes, ordered by result and then by list position."""

    row: np.ndarray
    label: pa.DictionaryArray
    box_idx: np.ndarray
    corners: np.ndarray


def _flatten_boxes(results: pa.ListArray) -> _Boxes:
    labels, box_lists = results.flatten().flatten()
    entry_idx = pc.list_parent_indices(box_lists).to_numpy()
    boxes = box_lists.flatten()
    coordinates = pc.list_slice(boxes, 0, 4, return_fixed_size_list=True).flatten()
    return _Boxes(
        row=pc.list_parent_indices(results).to_numpy()[entry_idx],
        label=labels.dictionary_encode().take(entry_idx),
        box_idx=np.arange(len(entry_idx)) - np.searchsorted(entry_idx, entry_idx),
        corners=coordinates.to_numpy(zero_copy_only=False).astype(float).reshape(-1, 4),
    )


def _build_block_tracklets(
    block: pa.Table,
    block_rows: int,
    min_iou: float,
    min_results: int,
    max_gap: timedelta,
) -> pa.Table:
    """Return the block's tracklets that reach ``min_results`` or may extend into another block."""
    block = block.sort_by("position")
    block_id = block["block"][0].as_py()
    camera_ids = block["camera_id"].to_numpy()
    timestamps = block["created_at"].to_numpy()
    is_owned = block["position"].to_numpy() // block_rows == block_id
    boxes = _flatten_boxes(block["boxes"].combine_chunks())

    # Group boxes by (class, result). Two group IDs differ by exactly 1 if their boxes can be
    # linked: a camera change, a long time gap or a different class leaves a gap in the IDs.
    is_break = (camera_ids[1:] != camera_ids[:-1]) | (
        np.diff(timestamps) > np.timedelta64(max_gap)
    )
    time_steps = np.append(0, np.cumsum(1 + is_break))
    group_ids = (
        boxes.label.indices.to_numpy() * (time_steps[-1] + 2) + time_steps[boxes.row]
    )
    src, dst = _mutual_matches(group_ids, boxes.corners, min_iou)

    indices = np.arange(len(group_ids))
    crosses_boundary = ~is_owned[boxes.row[dst]]
    successor = indices.copy()
    successor[src[~crosses_boundary]] = dst[~crosses_boundary]
    # The lookahead result is the next block's first row, so its boxes are that block's first nodes.
    next_node = np.full(len(group_ids), -1)
    n_owned = is_owned[boxes.row].sum()
    next_node[src[crosses_boundary]] = (
        (block_id + 1) * _NODES_PER_BLOCK + dst[crosses_boundary] - n_owned
    )

    head = np.setdiff1d(indices[:n_owned], dst, assume_unique=True)
    tail = find_roots(successor)[head]
    length = boxes.row[tail] - boxes.row[head] + 1
    keep_mask = (
        (length >= min_results) | (boxes.row[head] == 0) | (next_node[tail] >= 0)
    )
    head, tail = head[keep_mask], tail[keep_mask]
    return pa.table(
        {
            "node": block_id * _NODES_PER_BLOCK + head,
            "next_node": pa.array(next_node[tail], mask=next_node[tail] < 0),
            "camera_id": camera_ids[boxes.row[head]],
            "label": boxes.label.take(head).dictionary_decode(),
            "first_id": block["id"].take(boxes.row[head]),
            "box_idx": boxes.box_idx[head].astype(np.int32),
            "n_results": length[keep_mask],
            "started_at": timestamps[boxes.row[head]],
            "ended_at": timestamps[boxes.row[tail]],
        }
    )


def _mutual_matches(
    group_ids: np.ndarray, corners: np.ndarray, min_iou: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return mutual best matches between consecutive groups as (earlier, later) index arrays."""
    forward = _best_matches(group_ids, corners, min_iou, +1)
    backward = _best_matches(group_ids, corners, min_iou, -1)
    src = np.flatnonzero(
        (forward >= 0) & (backward[forward] == np.arange(len(group_ids)))
    )
    return src, forward[src]


def _best_matches(
    group_ids: np.ndarray, corners: np.ndarray, min_iou: float, direction: int
) -> np.ndarray:
    """Return the index of each box's highest-IoU match in the adjacent group, or -1 if none.

    Ties go to the lowest index. Boxes that meet ``min_iou`` have nearby left edges, so sorting by
    left edge lets each box scan only a range of candidates. This avoids materializing all pairs
    in crowded frames.
    """
    sizes = corners[:, 2:] - corners[:, :2]
    areas = sizes[:, 0] * sizes[:, 1]
    # Composite sort key: NumPy orders complex numbers by real part, then by imaginary part.
    sort_key = group_ids + 1j * corners[:, 0]
    order = np.flatnonzero((sizes > 0).all(axis=1))
    order = order[np.argsort(sort_key[order], kind="stable")]
    search_radius = 1j * np.ceil(sizes[order, 0] * (1 / min_iou - 1))
    cursor = np.searchsorted(
        sort_key[order], sort_key[order] + direction - search_radius, "left"
    )
    stop = np.searchsorted(
        sort_key[order], sort_key[order] + direction + search_radius, "right"
    )

    best_match = np.full(len(group_ids), -1)
    best_iou = np.zeros(len(group_ids))
    active = order
    while (has_candidates := cursor < stop).any():
        active = active[has_candidates]
        cursor = cursor[has_candidates]
        stop = stop[has_candidates]
        candidates = order[cursor]
        boxes_a = corners[active]
        boxes_b = corners[candidates]
        overlap_size = np.minimum(boxes_a[:, 2:], boxes_b[:, 2:]) - np.maximum(
            boxes_a[:, :2], boxes_b[:, :2]
        )
        intersection = overlap_size.clip(min=0).prod(axis=1)
        iou = intersection / (areas[active] + areas[candidates] - intersection)
        wins_tie = (iou == best_iou[active]) & (candidates < best_match[active])
        is_better = (iou >= min_iou) & ((iou > best_iou[active]) | wins_tie)
        best_match[active[is_better]], best_iou[active[is_better]] = (
            candidates[is_better],
            iou[is_better],
        )
        cursor = cursor + 1
    return best_match
