"""Import street logs, images and configuration files from the capture workers' directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.functions.paths import parent_folder_name
from curbsight.operators.skew import lookup
from curbsight.sources.camera_config import parse_config_entries, unsound_configs
from curbsight.sources.landed_files import list_files, read_files
from curbsight.sources.pictures import read_frames
from curbsight.sources.result_log import (
    parse_worker_logs,
    with_json_texts,
    worker_records,
)
from curbsight.sources.tables import Table
from curbsight.workspace import materialize

_MANIFEST_SCHEMA = (
    "file_path string, kind string, street string, status string, n_bytes bigint, n_rows bigint, "
    "first_at timestamp_ntz, last_at timestamp_ntz, modified_at timestamp_ntz"
)
_FILE_VERSION_COLUMNS = ["file_path", "n_bytes", "modified_at"]


def import_worker_folders(
    spark: SparkSession, input_dir: str, output: str
) -> DataFrame:
    """Load a directory tree into ``log_records``, ``pictures`` and ``camera_entries`` in ``output``.

    Returns a manifest of all files in the tree, persisted as ``imported_files``, with each file's
    kind, street, ``status`` (``ok``, ``skipped`` or an error), size, row count and time range.
    Source files are never modified. Later runs read only files that are new or whose size or
    modification time changed, and replace their rows. Rows from deleted files are retained.
    """
    manifest = Table(spark, f"{output}/imported_files", _MANIFEST_SCHEMA)
    all_files = list_files(spark, input_dir)
    changed_files = materialize(
        all_files.join(manifest.read(), _FILE_VERSION_COLUMNS, "anti")
    )

    logs = materialize(
        parse_worker_logs(read_files(changed_files, input_dir, "result_logs"))
    )
    pictures = materialize(
        read_frames(read_files(changed_files, input_dir, "frame_files"))
    )
    configs = materialize(read_files(changed_files, input_dir, "camera_configs"))
    tables = {
        "log_records": with_json_texts(worker_records(logs)),
        "pictures": pictures.filter("status = 'ok'").drop("status"),
        "camera_entries": parse_config_entries(configs),
    }
    records, frames, config_entries = (
        _replace_changed_file_rows(
            Table(spark, f"{output}/{name}"), rows, changed_files
        )
        for name, rows in tables.items()
    )

    stats_columns = ["file_path", "captured_at"]
    rows = records.select(stats_columns).union(frames.select(stats_columns))
    file_stats = (
        rows.union(config_entries.select("file_path", F.lit(None)))
        .groupBy("file_path")
        .agg(F.count("*"), F.min("captured_at"), F.max("captured_at"))
        .toDF("file_path", "n_rows", "first_at", "last_at")
    )
    malformed_files = (
        logs.filter("NOT sound").select("file_path").union(unsound_configs(configs))
    )
    statuses = pictures.select("file_path", "status").union(
        malformed_files.select("*", F.lit("unsound"))
    )
    kind = F.col("kind")
    derived_columns = {
        "street": F.when(
            kind.isin("log", "picture"), parent_folder_name(F.col("file_path"))
        ),
        "status": F.when(kind == "other", "skipped").otherwise(
            F.coalesce("status", F.lit("ok"))
        ),
        "n_rows": F.coalesce("n_rows", F.lit(0)),
    }
    manifest_updates = changed_files.join(statuses, "file_path", "left").join(
        file_stats, "file_path", "left"
    )
    # Write the manifest last so that files from an interrupted run are reprocessed.
    columns = manifest.read().columns
    _replace_changed_file_rows(
        manifest,
        manifest_updates.withColumns(derived_columns).select(columns),
        changed_files,
    )
    return manifest.read().join(all_files, "file_path", "semi").drop("modified_at")


def _replace_changed_file_rows(
    table: Table, new_rows: DataFrame, changed_files: DataFrame
) -> DataFrame:
    """Replace any existing rows for ``changed_files`` and return the newly written rows."""
    paths = changed_files.select("file_path")
    if (
        table.exists()
        and not lookup(table.read(), paths, "file_path", "semi").isEmpty()
    ):
        table.replace(lookup(table.read(), paths, "file_path", "anti"))
    return table.append(new_rows)
