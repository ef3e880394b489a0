"""Find frequent item candidates per camera using Misra-Gries sketches.

A sketch keeps ``k`` counters per camera. On overflow, all counters are decremented by the
``k + 1``-th largest count, so the undercount is at most ``1 / (k + 1)`` of the camera's rows. The
bound also holds for the sum of the per-partition sketches, so only the sketches are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.operators.skew import lookup
from curbsight.workspace import materialize

_MIN_ROWS_PER_MERGE = 200_000


def build_frequency_sketches(items: DataFrame, counters: int) -> DataFrame:
    """Sketch ``item`` counts ``n`` per partition and camera; a null ``item`` holds the total."""
    return items.select("camera_id", "item").mapInPandas(
        partial(_sketch_partition, counters), "camera_id long, item long, n long"
    )


def frequent_candidates(items: DataFrame, inverse_support: int) -> DataFrame:
    """Return the few items per camera that may reach ``1 / inverse_support`` of its ``n_rows``."""
    counters = 2 * inverse_support
    merged = materialize(
        build_frequency_sketches(items, counters)
        .groupBy("camera_id", "item")
        .agg(F.sum("n"))
    )
    merged = merged.toDF("camera_id", "item", "n")
    row_counts = merged.where("item IS NULL").select(
        "camera_id", F.col("n").alias("n_rows")
    )
    item_counts = lookup(merged.where("item IS NOT NULL"), row_counts, "camera_id")
    return item_counts.where(F.col("n") * counters >= F.col("n_rows")).drop("n")


def _sketch_partition(
    counters: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    sketch = pd.DataFrame(columns=["camera_id", "item", "n"], dtype="int64")
    row_counts = []
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch.assign(n=1))
        row_counts = [
            pd.concat([*row_counts, batch["camera_id"].value_counts()])
            .groupby(level=0)
            .sum()
        ]
        n_buffered += len(batch)
        if n_buffered >= max(_MIN_ROWS_PER_MERGE, len(sketch)):
            sketch = _merge_sketches([sketch, *buffer], counters)
            buffer = []
            n_buffered = 0
    yield _merge_sketches([sketch, *buffer], counters)
    for totals in row_counts:
        yield pd.DataFrame(
            {"camera_id": totals.index, "item": None, "n": totals.to_numpy()}
        )


def _merge_sketches(sketches: list[pd.DataFrame], counters: int) -> pd.DataFrame:
    counts = (
        pd.concat(sketches).groupby(["camera_id", "item"], as_index=False)["n"].sum()
    )
    rank = counts.groupby("camera_id")["n"].rank(method="first", ascending=False)
    overflow_counts = counts["n"].where(rank > counters, 0)
    counts["n"] -= overflow_counts.groupby(counts["camera_id"]).transform("max")
    return counts[counts["n"] > 0]
