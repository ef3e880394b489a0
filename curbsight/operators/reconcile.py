"""Reconcile the two ingest outputs: the street logs and the results table.

A log record and a result *match* if they have the same street and the same counts, and the result
was stored at most ``max_delay`` after the record's timestamp.

Only the existence of a match matters, so matching pairs are never enumerated. One side is
aggregated to its min and max timestamp per ``max_delay`` time bucket, and each row on the other
side joins to a single summary row.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.counts import canonical_counts
from curbsight.functions.json_text import parse_json_strict, with_parsed_column
from curbsight.functions.times import slot
from curbsight.operators.cameras import select_camera_columns
from curbsight.operators.skew import lookup
from curbsight.schemas import COUNT_MAP
from curbsight.workspace import materialize

MAX_DELAY = timedelta(seconds=30)


def normalize_log_records(log_records: DataFrame) -> DataFrame:
    """Keep records with a valid timestamp; add ``time`` and canonical counts as ``signature``."""
    return log_records.filter("captured_at IS NOT NULL").withColumns(
        {"time": F.col("captured_at"), "signature": canonical_counts(F.col("labels"))}
    )


def results_in_logged_periods(
    records: DataFrame,
    results: DataFrame,
    cameras: DataFrame,
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Return results between each street's first log record and ``max_delay`` after its last."""
    periods = records.groupBy("street").agg(
        F.min("time").alias("opens"), (F.max("time") + max_delay).alias("closes")
    )
    camera_periods = materialize(
        lookup(select_camera_columns(cameras, "street"), periods, "street")
    )
    # The overall time range is pushed down to the scan, which can then skip most of the history.
    time_range = (
        camera_periods.agg(F.min("opens")).scalar(),
        camera_periods.agg(F.max("closes")).scalar(),
    )
    results_in_range = results.filter(F.col("created_at").between(*time_range))
    covered_results = (
        lookup(
            results_in_range.select("id", "camera_id", "created_at", "labels"),
            camera_periods,
            "camera_id",
        )
        .filter("created_at BETWEEN opens AND closes")
        .select(
            "street", "id", "camera_id", F.col("created_at").alias("time"), "labels"
        )
    )
    counts = parse_json_strict(F.col("labels"), COUNT_MAP)
    return with_parsed_column(covered_results, "signature", canonical_counts(counts))


def unmatched_log_records(
    records: DataFrame, results: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Return the normalized log records that have no matching result."""
    return _anti_join_within_delay(records, results, max_delay, direction=+1)


def unmatched_results(
    results: DataFrame, records: DataFrame, max_delay: timedelta = MAX_DELAY
) -> DataFrame:
    """Return the results in logged periods that have no matching log record."""
    return _anti_join_within_delay(results, records, max_delay, direction=-1)


def _anti_join_within_delay(
    left: DataFrame, right: DataFrame, max_delay: timedelta, direction: int
) -> DataFrame:
    """Return ``left`` rows with no ``right`` row of the same street and counts within a window.

    The window extends ``max_delay`` forward (``direction=+1``) or backward (``-1``). It spans one
    end of the row's time bucket and the opposite end of the adjacent bucket, so it contains a match
    if and only if it contains the min or max timestamp of either bucket.
    """
    join_keys = ["street", "signature", "slot"]
    time_bucket = slot(F.col("time"), max_delay)
    bucket_bounds = [
        agg_fn(F.when(F.col("shift") == shift, F.col("time")))
        for shift in (0, direction)
        for agg_fn in (F.min, F.max)
    ]
    summaries = (
        right.withColumn("shift", F.explode(F.lit([0, direction])))
        .withColumn("slot", time_bucket - F.col("shift"))
        .groupBy(*join_keys)
        .agg(F.array(*bucket_bounds).alias("nearest"))
    )

    def is_within_delay(other_time: Column) -> Column:
        return ((other_time - F.col("time")) * direction).between(
            timedelta(), max_delay
        )

    return (
        lookup(left.withColumn("slot", time_bucket), summaries, join_keys, "left")
        .filter(~F.coalesce(F.exists("nearest", is_within_delay), F.lit(False)))
        .select(*left.drop("signature").columns)
    )


def count_by_street(**tables: DataFrame) -> DataFrame:
    """Count each table's rows per street, in a column named after the table."""
    tagged = [
        df.select("street", F.lit(name).alias("kind")) for name, df in tables.items()
    ]
    counts = [F.count_if(F.col("kind") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged).groupBy("street").agg(*counts)
