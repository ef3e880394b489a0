"""Per-camera time series operators: moving averages, congestion, outages and sessions.

No window partition holds a camera's full raw history. Rows are partitioned into time slots or
fixed-size blocks, and only their aggregates are combined per camera.
"""

from collections.abc import Callable
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbsight.functions.times import (
    floor_div,
    seconds_between,
    slot,
    time_bucket_start,
)
from curbsight.operators.cameras import active_cameras, select_camera_columns
from curbsight.operators.numbering import with_position
from curbsight.operators.reports import valid_result_counts
from curbsight.operators.skew import find_skewed_slots, lookup
from curbsight.schemas import VEHICLE_CLASSES
from curbsight.workspace import materialize

# A longer gap between consecutive results starts a new session.
MAX_GAP = timedelta(minutes=5)


def _vehicle_counts(results: DataFrame) -> DataFrame:
    vehicles = sum(F.col(label).cast("long") for label in VEHICLE_CLASSES)
    counts = valid_result_counts(results, VEHICLE_CLASSES)
    return counts.select("id", "camera_id", "created_at", vehicles.alias("vehicles"))


def rolling_traffic(
    results: DataFrame,
    window_length: timedelta = timedelta(minutes=15),
    crowded_slot: int = 1_000_000,
) -> DataFrame:
    """Return each result's vehicle count, with the trailing window's row count, mean and maximum.

    Time is partitioned into slots. A window consists of a prefix of its own slot, a suffix of an
    earlier one, and any full slots in between. The prefix and suffix are running aggregates, so
    the cost is linear, whereas a sliding frame would rescan every row of every window. Results
    with the same timestamp are pre-aggregated and get the same metrics.

    The slot length equals the window length, or drops to a few seconds if any camera would
    otherwise have more than ``crowded_slot`` results in one slot.
    """
    counts = materialize(_vehicle_counts(results))
    slot_length = window_length
    if not find_skewed_slots(
        counts, "created_at", window_length, crowded_slot
    ).isEmpty():
        slot_length = timedelta(seconds=gcd(int(window_length.total_seconds()), 10))
    slot_window = Window.partitionBy("camera_id", "slot")
    prefix_window = slot_window.orderBy("offset")
    suffix_window = slot_window.orderBy(F.desc("offset"))

    def partial_aggs(
        agg_func: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        current = agg_func(F.when(~F.col("carried"), F.col(name))).over(prefix_window)
        carried = agg_func(F.when(F.col("carried"), F.col(name))).over(suffix_window)
        return current, F.coalesce(carried, F.lit(0))

    n_window = sum(partial_aggs(F.sum, "n"))
    metrics = {
        "n_window": n_window,
        "avg_vehicles": sum(partial_aggs(F.sum, "sum")) / n_window,
        "max_vehicles": F.greatest(*partial_aggs(F.max, "max")),
    }
    keys = ["camera_id", "created_at"]
    window_stats = (
        _window_partial_aggregates(counts, window_length, slot_length)
        .withColumns(metrics)
        .filter("NOT carried")
    )
    return lookup(counts, window_stats.select(*keys, *metrics), keys).select(
        *counts.columns, *metrics
    )


def _window_partial_aggregates(
    counts: DataFrame, window_length: timedelta, slot_length: timedelta
) -> DataFrame:
    """Build partial aggregates (``n``, ``sum``, ``max``) for the windows ending in each ``slot``.

    A window covers its own slot's rows up to its ``offset``, plus the rows ``carried`` forward
    from earlier slots at or after that offset.
    """
    timestamp = F.col("created_at")
    n_slots = window_length // slot_length
    agg_exprs = [
        *map(F.expr, ["count(*) AS n", "sum(vehicles) AS sum", "max(vehicles) AS max"])
    ]
    timestamp_aggs = (
        counts.groupBy("camera_id", "created_at")
        .agg(*agg_exprs)
        .withColumns(
            {
                "slot": slot(timestamp, slot_length),
                "offset": timestamp - time_bucket_start(timestamp, slot_length),
            }
        )
        .withColumn("carried", F.explode(F.lit([False, True])))
        .withColumn("slot", F.expr(f"if(carried, slot + {n_slots}, slot)"))
    )
    if n_slots == 1:
        return timestamp_aggs
    full_slots_window = (
        Window.partitionBy("camera_id").orderBy("slot").rangeBetween(1 - n_slots, -1)
    )
    merge_funcs = {"n": F.sum, "sum": F.sum, "max": F.max}
    full_slot_aggs = (
        counts.groupBy("camera_id", slot(timestamp, slot_length).alias("slot"))
        .agg(*agg_exprs)
        .withColumns(
            {
                name: merge(name).over(full_slots_window)
                for name, merge in merge_funcs.items()
            }
        )
        .withColumns({"offset": F.lit(slot_length), "carried": F.lit(True)})
    )
    return timestamp_aggs.unionByName(full_slot_aggs, allowMissingColumns=True)


def congestion_episodes(
    results: DataFrame,
    factor: float = 2.0,
    min_results: int = 3,
    max_gap: timedelta = MAX_GAP,
    block_rows: int = 100_000,
) -> DataFrame:
    """Find runs of consecutive results with vehicle counts over ``factor`` times the camera's mean.

    Uses gaps and islands: results are numbered in time order and filtered to congested ones, so a
    gap in the numbering ends a run. Runs are found within blocks of ``block_rows`` positions, then
    merged across block boundaries.
    """
    ordered = with_position(
        _vehicle_counts(results.orderBy("camera_id", "created_at", "id"))
    )
    baselines = materialize(
        ordered.groupBy("camera_id").agg(F.avg("vehicles").alias("usual"))
    )
    congested = lookup(ordered, baselines, "camera_id").filter(
        F.col("vehicles") > factor * F.col("usual")
    )
    single_row_runs = congested.selectExpr(
        "camera_id",
        "id AS first_id",
        "created_at AS started_at",
        "created_at AS ended_at",
        "vehicles AS peak_vehicles",
        "position AS head",
        "position AS tail",
    )
    start_pos, end_pos = F.col("head"), F.col("tail")
    block = floor_div(start_pos, block_rows)
    is_interior = (start_pos % block_rows != 0) & ((end_pos + 1) % block_rows != 0)
    block_runs = _merge_adjacent_runs(single_row_runs, block, max_gap)
    return (
        _merge_adjacent_runs(block_runs, F.when(is_interior, block), max_gap)
        .withColumn("n_results", end_pos - start_pos + 1)
        .filter(F.col("n_results") >= min_results)
        .select(
            "camera_id",
            "first_id",
            "started_at",
            "ended_at",
            "n_results",
            "peak_vehicles",
        )
    )


def _merge_adjacent_runs(
    runs: DataFrame, scope: Column, max_gap: timedelta
) -> DataFrame:
    """Merge adjacent runs at most ``max_gap`` apart within each camera and ``scope``."""
    window = Window.partitionBy("camera_id", "scope").orderBy("head")
    is_continuation = (F.col("head") == F.lag("tail").over(window) + 1) & (
        F.col("started_at") - F.lag("ended_at").over(window) <= max_gap
    )
    return (
        runs.withColumn("scope", scope)
        .withColumn("opening", F.when(is_continuation, None).otherwise(F.col("head")))
        .withColumn("run", F.max("opening").over(window))
        .groupBy("camera_id", "scope", "run")
        .agg(
            F.min_by("first_id", "head").alias("first_id"),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("peak_vehicles").alias("peak_vehicles"),
            F.min("head").alias("head"),
            F.max("tail").alias("tail"),
        )
    )


def activity_slots(results: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Return the first and last timestamps and result count per camera and ``max_gap`` time slot.

    No gap within a slot can exceed ``max_gap``, so sessions and outages can be derived from these
    rows alone. The number of rows per camera per day is bounded. Supports streaming DataFrames.
    """
    return (
        results.filter("camera_id IS NOT NULL")
        .groupBy("camera_id", slot(F.col("created_at"), max_gap).alias("slot"))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            F.count("*").alias("n_results"),
        )
    )


def capture_sessions(slots: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Merge each camera's activity slots into sessions, splitting at gaps over ``max_gap``."""
    window = Window.partitionBy("camera_id").orderBy("slot")
    return (
        slots.withColumn(
            "resumes", F.col("started_at") - F.lag("ended_at").over(window) > max_gap
        )
        .withColumn("session", F.count_if("resumes").over(window))
        .groupBy("camera_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_results").alias("n_results"),
        )
        .drop("session")
    )


def capture_outages(
    results: DataFrame, cameras: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Find active cameras' reporting gaps over ``max_gap`` within the time range of all results."""
    period = results.agg(
        F.struct(F.min("created_at").alias("start"), F.max("created_at").alias("end"))
    ).scalar()
    window = Window.partitionBy("camera_id").orderBy("slot")

    def make_gap(start: Column, end: Column) -> Column:
        return F.struct(start.alias("gap_start"), end.alias("gap_end"))

    # The left join gives a camera with no results one row of nulls, so its gap is the whole period.
    preceding_gap = make_gap(
        F.coalesce("previous_end", "period.start"),
        F.coalesce("started_at", "period.end"),
    )
    trailing_gap = F.when(
        F.col("next_slot").isNull(), make_gap(F.col("ended_at"), F.col("period.end"))
    )
    return (
        select_camera_columns(active_cameras(cameras), "street")
        .join(activity_slots(results, max_gap), "camera_id", "left")
        .withColumns(
            {
                "previous_end": F.lag("ended_at").over(window),
                "next_slot": F.lead("slot").over(window),
            }
        )
        .withColumn("period", period)
        .select("camera_id", "street", F.inline(F.array(preceding_gap, trailing_gap)))
        .filter(F.col("gap_end") - F.col("gap_start") > max_gap)
        .withColumn(
            "gap_seconds", seconds_between(F.col("gap_start"), F.col("gap_end"))
        )
    )
