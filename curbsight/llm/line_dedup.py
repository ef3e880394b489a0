"""Line-level deduplication: remove blocks of lines that also appear in an earlier document.

Candidate pairs come from shared lines and from shared runs of lines just long enough to form a
block. Each line or run pairs a document only with the earliest document containing it, so a group
of any size produces one pair per member. Pairs are aligned by patience diff on line hashes; the
full texts are shuffled only once, to remove the duplicate lines.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsight.llm.batches import lengths_to_offsets, values
from curbsight.llm.line_runs import run_hashes, shortest_runs
from curbsight.llm.patience import common_blocks, moved_blocks
from curbsight.operators.skew import lookup, repartition_small_input
from curbsight.workspace import materialize

_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "first_line", "n_lines", "earlier_id"], pa.int64())
)
_RUN_SCHEMA = (
    "doc_id long, length int, weight long, hash long, size long, first long, last long"
)
# The hash and byte size of each line. Blank lines have size 0.
_Lines = list[tuple[int, int]]


def remove_shared_lines(
    docs_df: DataFrame,
    min_block_bytes: int = 100,
    rare_documents: int = 100,
    context_lines: int = 100,
) -> DataFrame:
    """Remove the blocks found by :func:`find_shared_blocks` from ``text``, keeping every row.

    All columns pass through, and three are added: the input's ``n_lines``, ``n_lines_removed``, and
    ``removed_blocks``, which may overlap. Blocks are detected on the original input, so the
    earliest occurrence of every line is kept. An exact duplicate ends up with empty text. Null text
    stays null and, like empty text, has no lines. Duplicate rows each receive their document's
    result, and rows with a null id are unchanged.
    """
    block = F.struct("first_line", "n_lines", "earlier_id")
    blocks_df = find_shared_blocks(
        docs_df, min_block_bytes, rare_documents, context_lines
    )
    doc_blocks_df = blocks_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(block)).alias("removed_blocks")
    )
    joined_df = docs_df.drop("removed_blocks").join(
        doc_blocks_df.hint("shuffle_hash"), "doc_id", "left"
    )
    blocks = F.col("removed_blocks")
    text = F.col("text")
    n_lines = F.when(text != "", F.size(_split_lines(text))).otherwise(0).cast("long")
    removed_indices = F.array_distinct(F.flatten(F.transform(blocks, _line_numbers)))

    def remove_blocks(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0).cast("long"), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda i: F.get(lines, i.cast("int"))), "\n"
        )

    # Pass the lines to a lambda so that the text is split once rather than once per line.
    deduplicated_text = F.transform(F.array(_split_lines(text)), remove_blocks)[0]
    return joined_df.withColumns(
        {
            "text": F.when(blocks.isNull(), text).otherwise(deduplicated_text),
            "n_lines": n_lines,
            "n_lines_removed": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
                "long"
            ),
            "removed_blocks": F.coalesce(blocks, F.array()),
        }
    )


def find_shared_blocks(
    docs_df: DataFrame,
    min_block_bytes: int = 100,
    rare_documents: int = 100,
    context_lines: int = 100,
) -> DataFrame:
    """Find the aligned blocks of lines that each document shares with an earlier, overlapping one.

    Lines are split on ``\\n`` and compared by length and 64-bit hash; blank lines are aligned but
    count as zero bytes. Two documents overlap if they share ``min_block_bytes``, in one block or
    across distinct lines, or more than half of the later document's bytes. All their non-blank
    blocks are then reported, however short. A short line shared by chance with an unrelated
    document is not.

    A line found in at most ``rare_documents`` documents is enough to pair each of them with the
    earliest. More frequent lines, mostly boilerplate, create a pair whenever it could overlap, so
    groups of any size are covered. Each minimal run of lines that reaches the block size also pairs
    documents this way, as does a whole document below that size. This finds blocks and exact
    duplicates even if their lines first appeared separately.

    A pair is aligned in full unless one document has more than twice as many lines as the other.
    The longer one is then sliced from the first to the last line that produced the pair, padded on
    each side by twice the other's line count and at least ``context_lines``. Shared lines outside
    the slice are checked against the earliest document containing them. This avoids rescanning a
    compilation of thousands of documents once for each of them. Moved and repeated blocks are
    included, so every block of ``min_block_bytes`` is found in all documents containing it except
    the earliest.

    Returns ``doc_id``, ``first_line`` (zero-based), ``n_lines`` and ``earlier_id``.
    """

    def fingerprint_line(line: Column) -> Column:
        line_bytes = F.when(line.rlike(r"\S"), F.octet_length(line)).otherwise(0)
        return F.struct(F.xxhash64(line).alias("hash"), line_bytes.alias("size"))

    texts_df = repartition_small_input(
        docs_df.select(F.col("doc_id").cast("long"), "text").dropna()
    )
    lines = F.transform(_split_lines(F.col("text")), fingerprint_line).alias("lines")
    doc_stats = {
        "length": F.size("lines"),
        "weight": F.aggregate(
            "lines.size", F.lit(0).cast("long"), lambda acc, x: acc + x
        ),
    }
    hashed_df = materialize(
        texts_df.select("doc_id", lines).distinct().withColumns(doc_stats)
    )
    occurrences_df = materialize(
        hashed_df.select("doc_id", *doc_stats, F.posexplode("lines"))
        .selectExpr("doc_id", *doc_stats, "col.*", "pos AS first", "pos AS last")
        .unionByName(
            hashed_df.mapInArrow(partial(_hash_line_runs, min_block_bytes), _RUN_SCHEMA)
        )
        .filter("size > 0")
        .groupBy("doc_id", *doc_stats, "hash", "size")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.count("*").alias("n"),
        )
    )
    hash_stats_df = occurrences_df.groupBy("hash", "size").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("earlier_id"),
        *(
            F.min_by(x, "doc_id").alias(f"earlier_{x}")
            for x in ("first", "last", "length")
        ),
    )
    shared_df = lookup(
        occurrences_df,
        materialize(hash_stats_df.filter("holders > 1")),
        ["hash", "size"],
    )
    # The earlier document can only contain lines that first appeared in it or before it.
    max_shared_bytes = F.sum("bytes").over(
        Window.partitionBy("doc_id").orderBy("earlier_id")
    )
    may_overlap = (max_shared_bytes >= min_block_bytes) | (
        2 * max_shared_bytes > F.col("weight")
    )
    padding = F.greatest(
        2 * F.min(F.least("length", "earlier_length")), F.lit(context_lines)
    )

    def build_line_span(prefix: str) -> Column:
        start = F.greatest(F.min(f"{prefix}first") - padding, F.lit(0)).alias("start")
        length = (F.max(f"{prefix}last") + padding + 1 - start).alias("length")
        return F.struct(start, length).alias(f"{prefix}stretch")

    def attach_lines(pairs_df: DataFrame, join_key: str, prefix: str) -> DataFrame:
        span = F.col(f"{prefix}stretch")
        col_name = f"{prefix}lines"
        joined_df = lookup(
            materialize(pairs_df),
            hashed_df.select("doc_id", "lines").toDF(join_key, col_name),
            join_key,
        )
        return joined_df.withColumn(
            col_name, F.slice(col_name, span.start + 1, span.length)
        )

    is_rare = (F.min("holders") <= rare_documents).alias("rare")
    n_bytes = F.sum(F.col("n") * F.col("size")).alias("bytes")
    pairs_df = (
        shared_df.filter("earlier_id < doc_id")
        .groupBy("doc_id", "weight", "earlier_id")
        .agg(is_rare, n_bytes, build_line_span(""), build_line_span("earlier_"))
        .withColumn("paired", F.col("rare") | may_overlap)
        .filter("paired")
        .drop("rare", "bytes", "paired")
    )
    return attach_lines(
        attach_lines(pairs_df, "earlier_id", "earlier_"), "doc_id", ""
    ).mapInArrow(
        partial(_align_documents, min_block_bytes),
        ", ".join(f"{name} long" for name in _BLOCK_SCHEMA.names),
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_numbers(block: Column) -> Column:
    return F.sequence(block["first_line"], block["first_line"] + block["n_lines"] - 1)


def _hash_line_runs(
    min_block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash minimal runs of ``min_block_bytes`` and whole shorter documents, skipping single lines."""
    for batch in batches:
        hashes, sizes = (
            field.to_numpy() for field in batch["lines"].flatten().flatten()
        )
        doc_offsets = lengths_to_offsets(batch["lines"].value_lengths().to_numpy())
        byte_offsets = lengths_to_offsets(sizes)
        starts, ends = shortest_runs(sizes, doc_offsets, min_block_bytes)
        is_short = batch["weight"].to_numpy() < min_block_bytes
        starts = np.append(starts, doc_offsets[:-1][is_short])
        ends = np.append(ends, doc_offsets[1:][is_short])
        is_multiline = ends - starts > 1
        starts = starts[is_multiline]
        ends = ends[is_multiline]
        doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_idx)
                    for name in ("doc_id", "length", "weight")
                },
                "hash": run_hashes(hashes, starts, ends),
                "size": byte_offsets[ends] - byte_offsets[starts],
                "first": starts - doc_offsets[doc_idx],
                "last": ends - 1 - doc_offsets[doc_idx],
            }
        )


def _align_documents(
    min_block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_tuples(lines: pa.ListScalar) -> _Lines:
        return list(zip(*map(values, lines.values.flatten())))

    for batch in batches:
        blocks = []
        id_pairs = zip(values(batch["doc_id"]), values(batch["earlier_id"]))
        doc_pairs = zip(
            map(to_tuples, batch["earlier_lines"]), map(to_tuples, batch["lines"])
        )
        span_starts = values(batch["stretch"].field("start"))
        doc_sizes = values(batch["weight"])
        for (doc_id, earlier_id), pair, span_start, doc_bytes in zip(
            id_pairs, doc_pairs, span_starts, doc_sizes
        ):
            for start, end in _find_duplicate_blocks(*pair, doc_bytes, min_block_bytes):
                blocks.append((doc_id, span_start + start, end - start, earlier_id))
        if blocks:
            yield pa.record_batch(list(map(list, zip(*blocks))), _BLOCK_SCHEMA)


def _find_duplicate_blocks(
    earlier: _Lines, later: _Lines, doc_bytes: int, min_block_bytes: int
) -> list[tuple[int, int]]:
    """Return the start and end of each block to remove from ``later``.

    ``doc_bytes`` is the size of the full document that ``later`` was sliced from.
    """
    aligned = common_blocks(earlier, later)
    matched = [
        (start, start + n)
        for _, start, n in aligned + moved_blocks(earlier, later, aligned)
    ]
    shared_lines = set(earlier).intersection(later)
    is_mostly_duplicate = (
        2 * _total_bytes(line for line in later if line in shared_lines) > doc_bytes
    )
    meets_threshold = (
        is_mostly_duplicate or _total_bytes(shared_lines) >= min_block_bytes
    )
    if not meets_threshold and not _find_shared_runs(
        earlier, later, [], min_block_bytes
    ):
        return []
    blocks = [(start, end) for start, end in matched if _total_bytes(later[start:end])]
    if len(blocks) < len(matched):
        blocks += _find_shared_runs(earlier, later, blocks, min_block_bytes)
    return blocks


def _find_shared_runs(
    earlier: _Lines,
    later: _Lines,
    known_blocks: list[tuple[int, int]],
    min_block_bytes: int,
) -> list[tuple[int, int]]:
    """Find shared block-sized runs not fully covered by ``known_blocks``, ignoring alignment."""

    def compute_runs(lines: _Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, sizes = np.array(lines, np.int64).reshape(-1, 2).T
        starts, ends = shortest_runs(sizes, np.array([0, len(lines)]), min_block_bytes)
        return starts, ends, run_hashes(hashes, starts, ends)

    is_retained = np.ones(len(later), bool)
    for start, end in known_blocks:
        is_retained[start:end] = False
    (starts, ends, keys), retained_cumsum = compute_runs(later), lengths_to_offsets(
        is_retained
    )
    is_new_match = np.isin(keys, compute_runs(earlier)[2]) & (
        retained_cumsum[ends] > retained_cumsum[starts]
    )
    return list(zip(starts[is_new_match].tolist(), ends[is_new_match].tolist()))


def _total_bytes(lines: Iterable[tuple[int, int]]) -> int:
    return sum(size for _, size in lines)
