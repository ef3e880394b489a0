"""Data quality checks for stored results that would break or distort the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbsight.functions.boxes import counts_by_class
from curbsight.functions.json_text import parse_json_strict, with_parsed_column
from curbsight.operators.cameras import select_camera_columns
from curbsight.operators.skew import lookup, repartition_small_input
from curbsight.schemas import BOX_MAP, COUNT_MAP, TARGET_CLASSES


def find_invalid_results(results: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the results that fail validation, listing every failed check in ``faults``."""
    box_counts = counts_by_class(F.col("boxes"))
    entries_equal = F.map_entries("counts") == F.map_entries(box_counts)
    mismatches = F.map_zip_with(
        "counts",
        box_counts,
        lambda _, stored, actual: F.zeroifnull(stored) != F.zeroifnull(actual),
    )
    checks = {
        "no_camera": F.expr("camera_id IS NULL"),
        "unknown_camera": F.expr("camera_id IS NOT NULL AND registered IS NULL"),
        "no_labels": F.expr("labels IS NULL"),
        "no_bboxes": F.expr("bboxes IS NULL"),
        "bad_labels": F.expr("labels IS NOT NULL AND counts IS NULL"),
        "bad_bboxes": F.expr("bboxes IS NOT NULL AND boxes IS NULL"),
        "stray_class": F.exists(
            F.map_keys("counts"), lambda key: ~key.isin(*TARGET_CLASSES)
        ),
        "count_mismatch": ~entries_equal & F.array_max(F.map_values(mismatches)),
    }
    faults = F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )
    parsed_columns = {
        "counts": parse_json_strict(F.col("labels"), COUNT_MAP),
        "boxes": parse_json_strict(F.col("bboxes"), BOX_MAP),
    }
    registry = select_camera_columns(cameras).withColumn("registered", F.lit(True))
    enriched = lookup(
        repartition_small_input(results), registry, "camera_id", "left"
    ).withColumns(parsed_columns)
    validated = with_parsed_column(enriched, "faults", faults)
    return validated.filter("size(faults) > 0").select(*results.columns, "faults")
