"""Parse and validate hand-edited configuration files, which list cameras by street.

A valid file is JSON with the following schema. Any value may be null or missing, and extra
fields are ignored::

    {"cameras": {STREET: {"url": text, "crop_bbox": [integers]}}, "capture_interval": minutes}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbsight.functions.json_text import parse_json_strict, with_parsed_column

# The url is a variant because a string field would accept any JSON value as its raw text.
_ENTRY_SCHEMA = "struct<url:variant,crop_bbox:array<int>>"
_CONFIG_SCHEMA = f"struct<cameras:map<string,{_ENTRY_SCHEMA}>,capture_interval:int>"


def _parse(configs: DataFrame) -> DataFrame:
    def has_non_string_url(entry: Column) -> Column:
        return entry.url.isNotNull() & ~F.schema_of_variant(entry.url).isin(
            "STRING", "VOID"
        )

    has_type_error = F.coalesce(
        F.exists(F.map_values("config.cameras"), has_non_string_url), F.lit(False)
    )
    parsed = with_parsed_column(
        configs, "config", parse_json_strict(F.col("file_text"), _CONFIG_SCHEMA)
    )
    return parsed.withColumn("sound", F.col("config").isNotNull() & ~has_type_error)


def parse_config_entries(configs: DataFrame) -> DataFrame:
    """Return one row per valid file and street, keeping the last entry for duplicate streets."""
    entries = F.posexplode("config.cameras").alias("place", "street", "entry")
    return (
        _parse(configs)
        .filter("sound")
        .select("file_path", "modified_at", "config.capture_interval", entries)
        .groupBy("file_path", "modified_at", "capture_interval", "street")
        .agg(
            F.max_by(F.col("entry.url").cast("string"), "place").alias("url"),
            F.max_by("entry.crop_bbox", "place").alias("crop_list"),
        )
        .select(
            "file_path", "modified_at", "street", "url", "crop_list", "capture_interval"
        )
    )


def unsound_configs(configs: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each file with truncated or invalid JSON, or a type mismatch."""
    return _parse(configs).filter("NOT sound").select("file_path")
