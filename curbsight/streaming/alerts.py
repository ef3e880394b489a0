"""Streaming alerts for records whose traffic exceeds the baseline for their camera and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbsight.functions.counts import unpivot_classes
from curbsight.operators.changes import not_among
from curbsight.operators.reports import valid_result_counts, widen_records
from curbsight.operators.skew import lookup
from curbsight.sources.tables import Table
from curbsight.streaming.runner import start_stream
from curbsight.workspace import materialize

ALERT_CLASSES = ("car", "person")

_ALERT_SCHEMA = (
    "record_id bigint, label string, camera_id bigint, captured_at timestamp_ntz, n int, "
    "threshold int, n_baseline bigint"
)


def compute_alert_thresholds(
    results: DataFrame, percentile: int = 95, classes: Sequence[str] = ALERT_CLASSES
) -> DataFrame:
    """Compute the nearest-rank ``percentile`` of the counts per camera, hour and class.

    The exact ``threshold`` is computed from a histogram of the counts, which stays small
    regardless of the number of results (``n_baseline``).
    """
    keys = ["camera_id", "hour", "label"]
    baseline_window = Window.partitionBy(*keys)
    return (
        valid_result_counts(results, classes)
        .select("camera_id", "hour", unpivot_classes(classes, n="{}"))
        .groupBy(*keys, "n")
        .count()
        .withColumn("at_or_below", F.sum("count").over(baseline_window.orderBy("n")))
        .withColumn("n_baseline", F.sum("count").over(baseline_window))
        .filter(100 * F.col("at_or_below") >= percentile * F.col("n_baseline"))
        .groupBy(*keys)
        .agg(F.min("n").alias("threshold"), F.max("n_baseline").alias("n_baseline"))
    )


class TrafficAlerts:
    """Appends an alert to ``OUTPUT/alerts`` for each record and class above its threshold.

    Thresholds are computed from ``history`` once and persisted, so a restarted stream uses the
    same values.
    """

    def __init__(self, history: DataFrame, output: str, percentile: int = 95):
        spark = history.sparkSession
        self.output = output
        self.thresholds = Table(spark, f"{output}/thresholds").start_with(
            compute_alert_thresholds(history, percentile)
        )
        self.alerts = Table(spark, f"{output}/alerts", _ALERT_SCHEMA)

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the alert query on a stream of ingest records."""
        counts = widen_records(records, ALERT_CLASSES, missing_as_zero=True)
        return start_stream(counts, self.write_batch, self.output, every)

    def write_batch(self, counts: DataFrame, _batch_label: str) -> None:
        """Append the micro-batch's alerts, skipping duplicates from replayed records or batches."""
        existing_alerts = self.alerts.read()
        class_counts = counts.select("*", unpivot_classes(ALERT_CLASSES, n="{}"))
        alerts = (
            lookup(class_counts, self.thresholds, ["camera_id", "hour", "label"])
            .filter("n > threshold")
            .select(*existing_alerts.columns)
            .distinct()
        )
        if self.alerts.exists():
            alerts = not_among(
                materialize(alerts),
                existing_alerts,
                ["record_id", "label"],
                "captured_at",
            )
        self.alerts.append(alerts)

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self.alerts.read()
