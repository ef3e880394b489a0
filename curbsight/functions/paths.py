"""Build and parse capture worker paths: one folder per street, containing its images and log."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbsight.functions.times import format_timestamp, parse_timestamp

LOG_SUFFIX = "_results.json"


def image_path(street: Column, time: Column) -> Column:
    """Build ``data/STREET/STREET_TIMESTAMP.jpg``. The street name is not sanitized."""
    return _street_file_path(
        street, F.concat(F.lit("_"), format_timestamp(time), F.lit(".jpg"))
    )


def log_path(street: Column) -> Column:
    """``data/STREET/STREET_results.json``, with the street exactly as it is."""
    return _street_file_path(street, F.lit(LOG_SUFFIX))


def _street_file_path(street: Column, suffix: Column) -> Column:
    return F.concat(F.lit("data/"), street, F.lit("/"), street, suffix)


def street_from_log_path(path: Column) -> Column:
    """Extract the street from a log's file name."""
    return F.regexp_replace(
        F.substring_index(path, "/", -1), rf"\Q{LOG_SUFFIX}\E\z", ""
    )


def parent_folder_name(path: Column) -> Column:
    """Return the name of a file's parent folder, or null for a bare file name."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def timestamp_from_image_path(path: Column) -> Column:
    """Parse the timestamp from a path ending in ``STREET/STREET_TIMESTAMP.png``, otherwise null."""
    filename = F.substring_index(path, "/", -1)
    prefix = F.concat(parent_folder_name(path), F.lit("_"))
    time_str = F.regexp_extract(
        F.substr(filename, F.length(prefix) + 1), r"\A([0-9_-]+)\.png\z", 1
    )
    return F.when(filename.startswith(prefix), parse_timestamp(time_str))


def safe_folder_name(street: Column) -> Column:
    """Build a folder name that is valid on any file system and unique to the exact street name.

    Street names can contain slashes, exceed file name length limits or differ only in case, so the
    result is a readable slug followed by a hash of the full name.
    """
    slug = F.substring(F.regexp_replace(street, "[^A-Za-z0-9]+", "-"), 1, 48)
    return F.concat(slug, F.lit("_"), F.md5(street))
