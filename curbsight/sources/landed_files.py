"""Read landing directories as DataFrames with the same schemas as the stored file tables.

Executors list and read the files directly, because Spark's file sources skip empty files and
names starting with a dot or underscore, and treat some filename characters as glob patterns.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbsight.functions.paths import LOG_SUFFIX
from curbsight.operators.skew import get_shuffle_partitions
from curbsight.schemas import TABLES
from curbsight.sources import files
from curbsight.workspace import materialize

# Maps each whole-file table to the kind of file it contains.
FILE_TABLES = {
    "result_logs": "log",
    "frame_files": "picture",
    "camera_configs": "config",
}

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "n_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)
_BATCH_BYTES = 16 << 20


def list_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively list files with their unescaped relative ``file_path``, ``kind``, size and mtime.

    The kind is ``config``, ``log``, ``picture`` or ``other``. A worker only creates a street's
    directory when it writes the first record, so a missing directory is treated as empty.
    """
    list_entries = partial(_list_entries, files.qualify_path(spark, root_dir))
    schema = (
        "file_path string, n_bytes long, modified_at timestamp_ntz, is_folder boolean"
    )
    pending_dirs = spark.range(1, numPartitions=1).select(F.lit("").alias("prefix"))
    levels = []
    while n_dirs := pending_dirs.count():
        repartitioned = pending_dirs.repartition(
            min(n_dirs, get_shuffle_partitions(pending_dirs))
        )
        levels.append(materialize(repartitioned.mapInArrow(list_entries, schema)))
        pending_dirs = (
            levels[-1].filter("is_folder").selectExpr("file_path || '/' AS prefix")
        )
    name = F.substring_index("file_path", "/", -1)
    kind = (
        F.when(name == "config.json", "config")
        .when(name.endswith(LOG_SUFFIX), "log")
        .when(name.endswith(".png"), "picture")
        .otherwise("other")
    )
    listing = reduce(DataFrame.union, levels).filter("NOT is_folder")
    return listing.select("file_path", kind.alias("kind"), "n_bytes", "modified_at")


def read_files(listing: DataFrame, root_dir: str, table: str) -> DataFrame:
    """Read the listed files for one of the ``FILE_TABLES`` into its schema, one row per file.

    Missing or inaccessible files, and text that is not valid UTF-8, are read as empty.
    """
    table_files = listing.filter(F.col("kind") == FILE_TABLES[table])
    contents = table_files.repartition(
        get_shuffle_partitions(listing), "file_path"
    ).mapInArrow(
        partial(_read_contents, files.qualify_path(listing.sparkSession, root_dir)),
        StructType(list(listing.schema)).add("file_bytes", "binary"),
    )
    text = F.coalesce(
        F.try_validate_utf8(F.col("file_bytes").cast("string")), F.lit("")
    )
    return contents.withColumn("file_text", text).select(
        *StructType.fromDDL(TABLES[table]).names
    )


def _list_entries(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for prefix in (
        prefix for batch in batches for prefix in batch["prefix"].to_pylist()
    ):
        selector = FileSelector(f"{root}/{prefix}", allow_not_found=True)
        entries = [
            (
                prefix + entry.base_name,
                entry.size,
                (entry.mtime_ns or 0) // 1000,
                not entry.is_file,
            )
            for entry in fs.get_file_info(selector)
            if entry.type in (FileType.File, FileType.Directory)
        ]
        if entries:
            yield pa.record_batch(list(map(list, zip(*entries))), _ENTRY_SCHEMA)


def _read_contents(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)

    def read_bytes(path: str) -> bytes:
        try:
            with fs.open_input_stream(f"{root}/{path}", compression=None) as file:
                return file.read()
        except (FileNotFoundError, PermissionError):
            return b""

    for batch in batches:
        while len(batch):
            n_files = (
                batch["n_bytes"].to_numpy().cumsum().searchsorted(_BATCH_BYTES) + 1
            )
            chunk, batch = batch[:n_files], batch[n_files:]
            contents = pa.array(
                map(read_bytes, chunk["file_path"].to_pylist()), pa.binary()
            )
            yield chunk.append_column("file_bytes", contents)
