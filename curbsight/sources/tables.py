"""Versioned Parquet output tables with atomic commits.

Each write goes to a new subdirectory and is committed by adding the next numbered manifest to
``_commits``, listing the table's data directories. Data files are never renamed, overwritten or
deleted, so a table can be rewritten from its own rows, and old versions remain until the owner
expires them. Only one writer is supported at a time; on a conflict, the later commit fails.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbsight.functions.times import day_name
from curbsight.sources import files

FOLDERS_PER_MERGE = 16
_DAY = "stored_day"


class Part(NamedTuple):
    """A data directory with its compaction ``level`` and optional ``day`` partition value."""

    folder: str
    day: str | None
    level: int


class Version(NamedTuple):
    """A table snapshot after ``number`` commits. ``notes`` holds small writer-defined metadata."""

    number: int
    parts: list[Part]
    schema: StructType | None
    notes: dict


def collect_distinct_days(df: DataFrame, *timestamp_cols: Column) -> list[str]:
    """Return the sorted distinct days across the given timestamp columns."""
    days = df.select(F.explode(F.array(*map(day_name, timestamp_cols)))).distinct()
    return sorted(day for (day,) in days.collect())


class Table:
    """A versioned table at ``path``. ``schema`` defaults to the schema of the latest write.

    If ``dated_by`` names a timestamp column, rows are partitioned by day, and individual
    partitions can be read or overwritten without scanning the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.dated_by = dated_by
        self._known = Version(0, [], None, {})

    def version(self) -> Version:
        """Return the current version, using exponential search to avoid listing the commit log."""
        number, step = self._known.number, 1
        while step:
            found = files.exists(self.spark, self._commit_file(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        if number > self._known.number:
            manifest = json.loads(
                files.read_text(self.spark, self._commit_file(number))
            )
            parts = [Part(*part) for part in manifest["parts"]]
            schema = StructType.fromJson(manifest["schema"])
            self._known = Version(number, parts, schema, manifest["notes"])
        return self._known

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version().number > 0

    def parts(self, days: Collection[str] | None = None) -> list[Part]:
        """Return the current parts, optionally pruned to those that may contain ``days``."""
        return [
            part
            for part in self.version().parts
            if days is None or part.day in (None, *days)
        ]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the data directories selected by :meth:`parts`."""
        return self._read(self.parts(days))

    def append(self, df: DataFrame, **notes: object) -> DataFrame:
        """Append ``df`` and return the written rows, compacting small writes as they accumulate."""
        written_df = self._commit(self.version(), df, [], notes)
        while True:
            part_groups = defaultdict(list)
            for part in self._known.parts:
                part_groups[part.day, part.level].append(part)
            largest_group = max(part_groups.values(), key=len, default=[])
            if len(largest_group) < FOLDERS_PER_MERGE:
                return written_df
            self._commit(
                self._known,
                self._read(largest_group),
                largest_group,
                {},
                largest_group[0].level + 1,
            )

    def replace(self, df: DataFrame, **notes: object) -> DataFrame:
        """Overwrite the table's data and metadata in a new version, and return the written rows."""
        current = self.version()
        return self._commit(current._replace(notes={}), df, current.parts, notes)

    def replace_days(
        self, df: DataFrame, days: Collection[str], **notes: object
    ) -> DataFrame:
        """Overwrite the partitions selected by ``read(days)`` with ``df``."""
        return self._commit(self.version(), df, self.parts(days), notes)

    def start_with(self, df: DataFrame) -> DataFrame:
        """Initialize the table from ``df`` if it does not exist, and return its contents."""
        return self.read() if self.exists() else self.replace(df)

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010}"

    def _read_schema(self) -> StructType | str | None:
        return self.schema or self._known.schema

    def _read(self, parts: Sequence[Part]) -> DataFrame:
        if not (schema := self._read_schema()):
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{p.folder}" for p in parts)
        )

    def _commit(
        self,
        base: Version,
        df: DataFrame,
        replaced_parts: Sequence[Part],
        notes: dict,
        level: int = 0,
    ) -> DataFrame:
        number = base.number + 1
        removed_parts = set(replaced_parts)
        added_parts = self._write(df, f"{number:010}.{uuid.uuid4().hex[:12]}", level)
        parts = [part for part in base.parts if part not in removed_parts] + added_parts
        new_version = Version(number, parts, df.schema.toNullable(), base.notes | notes)
        manifest = {
            "parts": parts,
            "schema": new_version.schema.jsonValue(),
            "notes": new_version.notes,
        }
        try:
            files.create(self.spark, self._commit_file(number), json.dumps(manifest))
        except FileExistsError as exc:
            raise RuntimeError(
                f"Another job wrote to {self.path}; run this one again"
            ) from exc
        self._known = new_version
        return self._read(added_parts)

    def _write(self, df: DataFrame, folder: str, level: int) -> list[Part]:
        if not self.dated_by:
            df.write.parquet(f"{self.path}/{folder}")
            return [Part(folder, None, level)]
        df_with_day = df.withColumn(_DAY, day_name(F.col(self.dated_by)))
        df_with_day.write.partitionBy(_DAY).parquet(f"{self.path}/{folder}")
        names = files.glob_names(self.spark, f"{self.path}/{folder}/{_DAY}=*")
        return [
            Part(f"{folder}/{name}", name.removeprefix(f"{_DAY}="), level)
            for name in names
        ]


def publish(df: DataFrame, path: str, dated_by: str | None = None) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path``, and return the written rows."""
    return Table(df.sparkSession, path, dated_by=dated_by).replace(df)


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts append only their rows to a changelog.

    The changelog is compacted to one row per key whenever it reaches ``max_commits`` writes.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_commits: int = 15
    ):
        self.log = Table(spark, path)
        self.keys = keys
        self.max_commits = max_commits

    def declare(self, schema: StructType) -> None:
        """Set the schema so that the table can be read before its first upsert."""
        self.log.schema = StructType(list(schema)).add("_revision", "long")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key. This operation is idempotent."""
        revision = F.lit(self.log.version().number).cast("long")
        n_writes = self._writes() + 1
        self.log.append(df.withColumn("_revision", revision), writes=n_writes)
        if n_writes >= self.max_commits:
            self.log.replace(self._latest(), writes=1)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest().drop("_revision")

    def _writes(self) -> int:
        return self.log.version().notes.get("writes", 0)

    def _latest(self) -> DataFrame:
        changes = self.log.read()
        if self._writes() == 1:
            return changes
        latest = F.max_by(F.struct(*changes.columns), "_revision")
        return changes.groupBy(*self.keys).agg(latest.alias("_row")).select("_row.*")
