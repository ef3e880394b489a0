"""Input table readers.

A data directory stores each table as ``NAME.parquet``, either a file or a directory. If it is
missing, the output table ``NAME`` is read instead, so one job's output can be the next job's input.
If neither exists, log, image and config tables fall back to the raw files under the directory.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from curbsight.schemas import TABLES
from curbsight.sources import files
from curbsight.sources.landed_files import FILE_TABLES, list_files, read_files
from curbsight.sources.result_table import copy_tombstones
from curbsight.sources.tables import Table
from curbsight.workspace import new_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str, extra_columns: bool = False
) -> DataFrame:
    """Read a table with its declared schema, optionally followed by any extra stored columns."""
    path = f"{data_dir}/{name}.parquet"
    output_table = Table(spark, f"{data_dir}/{name}")
    declared = StructType.fromDDL(TABLES[name])

    def merge_schema(fields: Iterable[StructField]) -> StructType:
        return StructType(
            declared.fields + [f for f in fields if f.name not in declared.names]
        )

    if not files.exists(spark, path):
        if output_table.exists():
            output_table.schema = merge_schema(
                output_table.version().schema if extra_columns else ()
            )
            return output_table.read()
        if name in FILE_TABLES and files.exists(spark, data_dir):
            return read_files(list_files(spark, data_dir), data_dir, name)
    stored_fields = spark.read.parquet(path).schema if extra_columns else ()
    return spark.read.schema(merge_schema(stored_fields)).parquet(path)


def prepare_output_folder(
    spark: SparkSession, data_dir: str, output: str | None
) -> str:
    """Copy camera and result tombstones to ``output`` or a new directory, and return its path."""
    output = output or new_folder(spark, "tables")
    copy_tombstones(spark, data_dir, output)
    return output


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source, processing the oldest files first."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A streaming path must be a directory or a glob; the braces make a single file path a glob.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
