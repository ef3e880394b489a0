"""Read and write the CSV reports: ``sum_df.csv`` (totals) and ``avg_df.csv`` (hourly averages).

Each is written as a directory of CSV files with headers. The readers also accept single files,
including legacy exports, which have an unnamed index column and format totals like ``7.0``.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.schemas import HOURLY_CLASSES, TOTAL_CLASSES
from curbsight.sources import files

TOTALS_FILE = "sum_df.csv"
HOURLY_FILE = "avg_df.csv"

# Escape quotes by doubling, preserve whitespace, and write nulls and empty strings as empty fields.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CAMERA_TYPES = {
    "id": "bigint",
    "url": "string",
    "street": "string",
    "latitude": "double",
    "longitude": "double",
}
_TOTALS_TYPES = {
    "camera_id": "bigint",
    **{f"sum_{label}": "bigint" for label in TOTAL_CLASSES},
}
_HOURLY_TYPES = {
    "hour": "int",
    "camera_id": "bigint",
    **{f"avg_{label}": "double" for label in HOURLY_CLASSES},
}


def write_reports(totals: DataFrame, hourly: DataFrame, folder: str) -> None:
    """Replace both reports in ``folder``, creating it if necessary.

    Both reports are staged before either is published, so a failed write leaves the published
    reports unchanged. The previous reports are archived under ``_editions``.
    """
    spark = totals.sparkSession
    version_dir = (
        f"{folder}/_editions/{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:12]}"
    )
    reports = {TOTALS_FILE: totals, HOURLY_FILE: hourly}
    for name, report in reports.items():
        report.write.csv(f"{version_dir}/{name}", **CSV_FORMAT)
    for name in reports:
        if files.exists(spark, f"{folder}/{name}"):
            files.move(spark, f"{folder}/{name}", f"{version_dir}/replaced/{name}")
        files.move(spark, f"{version_dir}/{name}", f"{folder}/{name}")


def read_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals report with its declared types, followed by any extra columns as strings."""
    return _read_report(spark, f"{folder}/{TOTALS_FILE}", _TOTALS_TYPES | _CAMERA_TYPES)


def read_hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly report with its declared types, followed by any extra columns as strings."""
    return _read_report(spark, f"{folder}/{HOURLY_FILE}", _HOURLY_TYPES | _CAMERA_TYPES)


def _read_report(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    # The reader would apply a schema by position, so read strings and cast by name instead.
    raw_df = spark.read.csv(path, multiLine=True, **CSV_FORMAT).drop("_c0")
    # Letting the reader detect CRLF line endings would also rewrite those inside quoted fields.
    if (last_col := raw_df.columns[-1]).endswith("\r"):
        raw_df = raw_df.withColumn(
            last_col[:-1], F.regexp_replace(raw_df[-1], r"\r\z", "")
        ).drop(last_col)
    extra_types = {name: "string" for name in raw_df.columns if name not in types}
    return raw_df.select(
        *[_cast_column(name, dtype) for name, dtype in (types | extra_types).items()]
    )


def _cast_column(name: str, dtype: str) -> Column:
    value = f"nullif(`{name}`, '')"
    if dtype in ("int", "bigint"):
        value = f"cast({value} AS decimal(38, 0))"
    return F.expr(f"cast({value} AS {dtype}) AS `{name}`")
