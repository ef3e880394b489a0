"""Mix sources to target weights by Poisson resampling of documents."""

from collections.abc import Iterator, Mapping
from itertools import chain
from math import isfinite, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.llm.batches import text_bytes, values
from curbsight.operators.skew import lookup
from curbsight.workspace import materialize

# The tail probability beyond this many standard deviations is below the sampling resolution.
_TAIL_STDDEVS = 9


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the ``size``, ``target_share`` and required sampling ``rate`` of each ``source``.

    Shares are proportional to ``weights``. Unlisted sources get weight 0, and listed sources with
    no documents are ignored. If ``weights`` is omitted, each source is weighted by its size raised
    to ``exponent``: 1 preserves the original proportions and 0 makes them uniform. The target size
    is ``epochs`` times the corpus size. A document's ``size`` defaults to its byte length plus one
    for the end-of-document marker. A null source is treated as a regular source.
    """
    if not all(isfinite(x) and x >= 0 for x in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative")
    size = F.length(text_bytes()) + 1 if size is None else size
    sizes_by_source = docs.select("source", size.alias("size")).groupBy("source")
    if weights is None:
        weight = F.pow("size", F.lit(exponent))
    else:
        weight_items = [
            (source, float(x)) for source, x in weights.items() if source is not None
        ]
        weight_map = F.create_map(*map(F.lit, chain(*weight_items))).cast(
            "map<string,double>"
        )
        null_source_weight = F.when(
            F.col("source").isNull(), float(weights.get(None, 0))
        )
        weight = F.coalesce(weight_map[F.col("source")], null_source_weight, F.lit(0.0))
    weight = F.when(F.col("size") > 0, weight).otherwise(0.0)
    weighted_df = materialize(
        sizes_by_source.agg(F.sum("size").alias("size")).withColumn("weight", weight)
    )
    share = F.try_divide("weight", weighted_df.agg(F.sum("weight")).scalar())
    rate = F.try_divide(
        share * epochs * weighted_df.agg(F.sum("size")).scalar(), "size"
    )
    return weighted_df.select(
        "source",
        "size",
        F.coalesce(share, F.lit(0.0)).alias("target_share"),
        F.coalesce(rate, F.lit(0.0)).alias("rate"),
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times (possibly zero) and shuffle.

    The mean is the ``rate`` of the document's ``source``, by default from :func:`repetition_rates`.
    The count is sampled by inverse CDF from a hash of ``doc_id`` and ``seed``, so counts and row
    order are independent of partitioning and retries. The output has all input columns plus
    ``copy`` (zero-based), ``n_copies`` and ``shuffle_key``, and is sorted by ``shuffle_key``.

    Null and empty texts are sampled like any other. Duplicate rows each get their document's
    count. Rows with a null id are hashed by their text.
    """
    rates = repetition_rates(docs) if rates is None else rates
    # Wrap the join key in an array to make the join null-safe.
    source_key = F.array("source").alias("source")
    cdf_tables = rates.select(source_key, F.col("rate").cast("double")).filter(
        "rate > 0"
    )
    cdf_tables = cdf_tables.mapInArrow(
        _build_poisson_tables,
        f"source {cdf_tables.dtypes[0][1]}, fewest long, cumulative array<double>",
    )
    doc_id = F.col("doc_id")
    doc_hash = F.xxhash64(F.lit(seed), doc_id, F.when(doc_id.isNull(), F.col("text")))
    input_df = docs.drop("copy", "n_copies", "shuffle_key")
    hashed_df = input_df.select(
        F.struct("*").alias("row"), source_key, doc_hash.alias("draw")
    )
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = F.col("fewest") + F.size(F.filter("cumulative", lambda p: p <= uniform))
    counts_df = lookup(hashed_df, materialize(cdf_tables), "source").withColumn(
        "n_copies", n_copies
    )
    copy_indices = F.when(
        F.col("n_copies") > 0, F.sequence(F.lit(0), F.col("n_copies") - 1)
    )
    return (
        counts_df.select(
            "row", "draw", "n_copies", F.explode(copy_indices).alias("copy")
        )
        .select(
            "row.*", "copy", "n_copies", F.xxhash64("draw", "copy").alias("shuffle_key")
        )
        .orderBy("shuffle_key", "doc_id", "copy")
    )


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count of a truncated Poisson distribution and its CDF from that count."""
    half_width = _TAIL_STDDEVS * (sqrt(rate) + 2)
    counts = np.arange(max(0, int(rate - half_width)), int(rate + half_width) + 1)
    log_mass = np.concatenate([[0], np.cumsum(np.log(rate / counts[1:]))])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return int(counts[0]), cumulative / cumulative[-1]


def _build_poisson_tables(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        min_counts, cdfs = map(list, zip(*map(poisson_table, values(batch["rate"]))))
        yield pa.record_batch(
            [batch[0], min_counts, cdfs], ["source", "fewest", "cumulative"]
        )
