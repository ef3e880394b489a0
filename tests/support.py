"""Helpers for building test input and comparing results."""

import math
import os
import struct
import time
import zlib
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbsight.schemas import TABLES
from curbsight.sources.catalog import read_table, stream_table

MONDAY = datetime(2025, 6, 2)

# Disable automatic broadcast joins and use a time zone with daylight saving time.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


def at(seconds=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(seconds=seconds, **timedelta_kwargs)


def make_arrow_table(name, rows):
    """Build an Arrow table with the declared schema from dicts or tuples of the leading columns."""
    schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(TABLES[name])
    )


class DataFolder:
    """A directory of input tables."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, str(path)

    def land(self, **rows_by_table):
        """Append one Parquet file to each named table, with a later mtime than its existing files."""
        for name, rows in rows_by_table.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            file_index = len(os.listdir(table_dir))
            pq.write_table(make_arrow_table(name, rows), table_dir / ".landing")
            os.utime(table_dir / ".landing", (time.time() + file_index,) * 2)
            (table_dir / ".landing").rename(table_dir / f"{file_index}.parquet")
        return self

    def read(self, name):
        return read_table(self.spark, self.path, name)

    def stream(self, name):
        return stream_table(self.spark, self.path, name, files_per_batch=1)

    def rows(self, name):
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()

    def run(self, query, *args):
        return query(self.spark, self.path, *args)

    def sql(self, query):
        """Return a DuckDB relation for a SQL query over the tables."""
        # DuckDB 2.0 intermittently crashes or hangs on recursive queries when multithreaded.
        connection = duckdb.connect(config={"threads": 1})
        for path in Path(self.path).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_rows(rows):
        rows = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
        return sorted(
            rows, key=lambda row: repr(sorted(row, key=lambda v: isinstance(v, float)))
        )

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or repr(a) == repr(b)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def fail_once(monkeypatch, target, method_name, when=lambda *args: True):
    """Patch a method to raise on its next matching call, simulating an interrupted job."""
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        monkeypatch.setattr(target, method_name, original)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target, method_name, inject_failure)


def make_image(height, width, *objects):
    """Build an image of ``(class_id, x1, y1, x2, y2)`` objects, each with a unique blue value."""
    image = np.full((height, width, 3), (255, 3, 254), np.uint8)
    for blue, (class_id, x1, y1, x2, y2) in enumerate(objects):
        image[y1:y2, x1:x2] = (blue, class_id + 1, 255)
    return image


def frame(frame_id, camera_id, captured_at, image):
    return (frame_id, camera_id, captured_at, *image.shape, image.tobytes())


def encode_png(
    samples, colour_type=2, filters=(0,), interlaced=False, palette=None, depth=8
):
    """Encode an array of samples as a PNG, cycling through ``filters`` by scanline."""

    def make_chunk(chunk_type, body):
        checksum = zlib.crc32(chunk_type + body)
        return (
            struct.pack(">I", len(body))
            + chunk_type
            + body
            + struct.pack(">I", checksum)
        )

    def pack_samples(subimage):
        bits = (subimage[..., None].astype(int) >> np.arange(depth)[::-1] & 1).reshape(
            len(subimage), -1
        )
        return np.packbits(bits, axis=1).reshape(
            len(subimage), -1, max(subimage.shape[2] * depth // 8, 1)
        )

    def filter_scanlines(subimage):
        subimage = pack_samples(subimage) if subimage.size else subimage
        padded = np.pad(subimage.astype(int), ((1, 0), (1, 0), (0, 0)))
        for y in range(len(subimage) if subimage.size else 0):
            filter_type = filters[y % len(filters)]
            yield filter_type
            window = (
                padded[y + 1, 1:],
                padded[y + 1, :-1],
                padded[y, 1:],
                padded[y, :-1],
            )
            for value, a, b, c in zip(*map(np.ravel, window)):
                paeth = min((a, b, c), key=lambda neighbor: abs(a + b - c - neighbor))
                yield (value - (0, a, b, (a + b) // 2, paeth)[filter_type]) % 256

    s = samples
    passes = [
        s[::8, ::8],
        s[::8, 4::8],
        s[4::8, ::4],
        s[::4, 2::4],
        s[2::4, ::2],
        s[::2, 1::2],
    ]
    subimages = [*passes, s[1::2]] if interlaced else [s]
    data = zlib.compress(
        bytes(byte for subimage in subimages for byte in filter_scanlines(subimage))
    )
    header = struct.pack(
        ">IIBBBBB", s.shape[1], s.shape[0], depth, colour_type, 0, 0, interlaced
    )
    palette_chunk = b"" if palette is None else make_chunk(b"PLTE", palette.tobytes())
    data_chunks = make_chunk(b"IDAT", data[:9]) + make_chunk(b"IDAT", data[9:])
    return (
        b"\x89PNG\r\n\x1a\n"
        + make_chunk(b"IHDR", header)
        + palette_chunk
        + data_chunks
        + make_chunk(b"IEND", b"")
    )
