"""Selection of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsight.llm.batches import text_bytes
from curbsight.workspace import materialize


def is_in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of string ``doc_id`` modulo ``n_folds`` is ``fold``; false for nulls."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents whose 0/1 labels in ``label_col`` all agree."""
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    return (
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Sample distinct, untruncated texts and their ``labels`` from :func:`valid_labels`.

    Each class is limited to half of ``max_rows`` and half of ``max_bytes``. Documents are selected
    in order of their hashed id, so the sample is deterministic regardless of partitioning.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    matched_labels = labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    negatives, positives = (
        matched_labels.filter(F.col("label") == label)
        .orderBy(*order)
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    candidates = docs.select("doc_id", text_bytes()).join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    eligible = candidates.filter(F.length("text") <= max_bytes // 2)
    texts = materialize(
        eligible.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    sizes = texts.select("doc_id", "label", F.length("text").alias("size"))
    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy(*order))
    within_budget = sizes.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= max_bytes // 2
    )
    rows = texts.join(F.broadcast(within_budget), "doc_id", "semi").select(
        "doc_id", "text", "label"
    )
    sample = sorted(rows.collect())
    return [bytes(row.text) for row in sample], np.array(
        [row.label for row in sample], np.int64
    )
