"""Join and partitioning helpers for skewed data."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.times import slot
from curbsight.workspace import materialize

_SMALL_INPUT_BYTES_PER_CORE = 16 << 20
# Several salted splits can hash to one task, so each is sized at a fraction of a task's rows.
_SPLITS_PER_TASK = 4
_BITMAP_WORDS = 1 << 21


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _estimate_input_bytes(df: DataFrame) -> int:
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def _align_key_types(
    facts: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys in ``table`` to their types in ``facts`` so equal keys hash the same."""
    types = dict(facts.dtypes)
    return table.withColumns({key: F.col(key).cast(types[key]) for key in keys})


def lookup(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salted: bool = True,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup ``table`` with few rows per key.

    A small enough table is broadcast to avoid shuffling the facts. Otherwise, rows are counted per
    key, hot keys are salted into splits smaller than an average partition, and only the table rows
    for those keys are replicated. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Pass
    ``salted=False`` to skip the counting when keys cannot be skewed, as with ids.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return facts.join(F.broadcast(table), keys, how)
    if not salted:
        return facts.join(table, keys, how)

    key_hash = F.xxhash64(*keys)
    table = _align_key_types(facts, table, keys)
    key_counts = facts.groupBy(key_hash.alias("_hot_key")).count()
    split_size = key_counts.agg(
        F.sum("count") / (get_shuffle_partitions(facts) * _SPLITS_PER_TASK)
    ).scalar()
    salt_counts = key_counts.select(
        "_hot_key", F.ceil(F.col("count") / split_size).alias("_salts")
    )
    # Safe to broadcast: the number of hot keys is bounded by the fixed target number of splits.
    hot_keys = F.broadcast(salt_counts.filter("_salts > 1"))
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_hot_key", "_salts")

    # Salting by input partition id spreads even identical rows and is stable across task retries.
    left = add_salt(facts, F.spark_partition_id() % n_salts)
    right = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``table`` and the rest.

    Only a bounded-size bitmap of the table's key hashes is broadcast.
    """
    key_hash = F.xxhash64(*keys)
    word_idx = F.pmod(key_hash, F.lit(_BITMAP_WORDS))
    bit_idx = F.shiftrightunsigned(key_hash, 58).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
    keys_by_word = _align_key_types(df, table, keys).groupBy(word_idx.alias("_word"))
    bitmap = F.broadcast(keys_by_word.agg(F.bit_or(bit_mask).alias("_bits")))
    is_set = (word_idx == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap, is_set, "semi"), df.join(bitmap, is_set, "anti")


def prefiltered_lookup(facts: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run an inner :func:`lookup` for large fact rows, such as frames, with a low match rate.

    If the table is too large to broadcast, a Bloom filter drops most unmatched facts before the
    shuffle.
    """
    return lookup(
        (
            facts
            if fits_broadcast(table)
            else split_by_bloom_filter(facts, table, [key])[0]
        ),
        table,
        key,
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, reading only the key columns."""
    return materialize(df.groupBy(*keys).count().filter("count > 1").select(*keys))


def deduplicate_large_rows(df: DataFrame, key: str, source: DataFrame) -> DataFrame:
    """Deduplicate by ``key``, shuffling only rows whose key may be duplicated in ``source``."""
    duplicate_keys = find_duplicate_keys(source, [key])
    if duplicate_keys.isEmpty():
        return df
    possible_duplicates, unique_rows = split_by_bloom_filter(df, duplicate_keys, [key])
    return unique_rows.union(possible_duplicates.dropDuplicates([key]))


def find_skewed_slots(
    df: DataFrame, time_col: str, slot_length: timedelta, max_rows: int
) -> DataFrame:
    """Return one ``camera_id`` row for each camera and time slot with over ``max_rows`` rows."""
    slot_counts = df.groupBy("camera_id", slot(F.col(time_col), slot_length)).count()
    return slot_counts.filter(F.col("count") > max_rows).select("camera_id")


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so it sends every copy of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def repartition_for_write(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for a partitioned write, splitting large keys across tasks.

    Rebalancing is size-based, so it would make a single task write all the files of a small batch.
    Input that fits within one scan partition is therefore repartitioned across all cores instead.
    """
    spark = df.sparkSession
    if (
        _estimate_input_bytes(df)
        <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, *keys)
    return df.hint("rebalance", *keys)


def repartition_small_input(
    df: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition across all cores before costly per-row work if ``source`` is a few small files.

    Such input is scanned by only one or two tasks. Larger input is returned unchanged.
    """
    source = df if source is None else source
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_size_bytes(source) < cores * _SMALL_INPUT_BYTES_PER_CORE
    return (
        df.repartition(cores) if is_small and len(source.inputFiles()) < cores else df
    )
