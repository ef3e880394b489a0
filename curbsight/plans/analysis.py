"""Publish and incrementally refresh the reports, and derive the dashboard data from them."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.operators import dashboard
from curbsight.operators.changes import not_among
from curbsight.operators.reports import (
    merge_partial_aggregates,
    reports_from_aggregates,
    tally,
    widen_labels,
    widen_records,
)
from curbsight.schemas import TOTAL_CLASSES
from curbsight.sources.report_csv import (
    read_hourly_report,
    read_totals_report,
    write_reports,
)
from curbsight.sources.tables import Table, publish
from curbsight.workspace import materialize


def run_analysis(
    results: DataFrame, cameras: DataFrame, output: str, *extra_aggs: Column
) -> DataFrame:
    """Write the totals and hourly CSV reports to ``output`` in a single pass over the results.

    The aggregates are materialized before any report is written, so malformed labels fail the run
    and leave existing reports intact. Returns the aggregates, including any ``extra_aggs``.
    """
    aggregates = materialize(tally(widen_labels(results, TOTAL_CLASSES), *extra_aggs))
    write_reports(*reports_from_aggregates(aggregates, cameras), output)
    return aggregates


class ReportState:
    """Report aggregates persisted in ``folder`` for incremental updates.

    Records are first deduplicated and appended to a ledger. Each version of the aggregates stores
    the last ledger write it includes as a high-water mark, so a failure between the two writes
    loses no data.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tally = Table(spark, f"{folder}/tally")
        self.ledger = Table(spark, f"{folder}/merged_records")

    def build(self, results: DataFrame) -> None:
        """Initialize the aggregates from historical results if they don't exist yet."""
        if not self.tally.exists():
            self.tally.replace(tally(widen_labels(results, TOTAL_CLASSES)), included=0)

    def merge(self, records: DataFrame) -> None:
        """Merge ingest records that have not been merged yet, however late they arrive."""
        new_records = widen_records(records, TOTAL_CLASSES).distinct()
        if self.ledger.exists():
            new_records = not_among(
                new_records, self.ledger.read(), ["record_id"], "captured_at"
            )
        write_id = self.ledger.version().number + 1
        self.ledger.append(new_records.withColumn("write", F.lit(write_id)))
        pending = self.ledger.read().filter(
            F.col("write") > self.tally.version().notes["included"]
        )
        self.tally.replace(
            merge_partial_aggregates(self.tally.read(), tally(pending)),
            included=write_id,
        )


def refresh_reports(
    results: DataFrame, records: DataFrame, cameras: DataFrame, output: str
) -> DataFrame:
    """Merge ingest records into the stored aggregates and republish both reports.

    Returns the updated aggregates. ``results`` is read only on the first run for ``output``.
    """
    state = ReportState(results.sparkSession, f"{output}/state")
    state.build(results)
    state.merge(records)
    aggregates = state.tally.read()
    write_reports(*reports_from_aggregates(aggregates, cameras), output)
    return aggregates


def import_reports(
    spark: SparkSession, reports_dir: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Load the CSV reports in ``reports_dir``, in either layout, into two typed tables."""
    return (
        publish(read_totals_report(spark, reports_dir), f"{output}/totals_report"),
        publish(read_hourly_report(spark, reports_dir), f"{output}/hourly_report"),
    )


def prepare_dashboard(spark: SparkSession, reports_dir: str, output: str) -> DataFrame:
    """Write the street list and one table per panel from the CSV reports in ``reports_dir``.

    Returns the union of the ``map``, ``street`` and ``city`` panels, with missing columns as null.
    """
    totals = read_totals_report(spark, reports_dir)
    hourly = read_hourly_report(spark, reports_dir)
    publish(dashboard.distinct_streets(hourly), f"{output}/streets")
    city_profile = dashboard.city_hour_profile(hourly).drop("n_cameras")
    panels = {
        "map": dashboard.map_points(totals).withColumnRenamed("marker_size", "value"),
        "street": dashboard.hour_series(hourly).withColumnRenamed("avg_count", "value"),
        "city": city_profile.withColumnRenamed("bar_height", "value"),
    }
    published_panels = [
        publish(df, f"{output}/{name}_panel").withColumn("panel", F.lit(name))
        for name, df in panels.items()
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), published_panels
    ).select(
        "panel",
        "label",
        "camera_id",
        "hour",
        "street",
        "latitude",
        "longitude",
        "value",
    )
