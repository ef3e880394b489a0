"""The results output table and tombstones for deleted rows.

Rows inserted by a job carry lineage columns, which let reruns skip them. When such a row is
deleted, a tombstone with its lineage is written to ``removed_results`` or ``removed_cameras``, so
that reruns don't reinsert the row and its ID is never reused.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbsight.operators.numbering import highest_id, numbered
from curbsight.operators.records import SOURCE_COLUMNS
from curbsight.operators.skew import lookup
from curbsight.schemas import TABLES
from curbsight.sources.tables import Table, collect_distinct_days, publish

_LINEAGE_COLUMNS = {
    "results": ("created_at", *SOURCE_COLUMNS),
    "cameras": ("request_id",),
}


def tombstone_table(spark: SparkSession, base_dir: str, name: str) -> Table:
    """Return the table holding the ``id`` and lineage of ingested rows deleted from ``name``."""
    return Table(
        spark, f"{base_dir}/removed_{name}", dated_by=_get_partition_time_column(name)
    )


def copy_tombstones(spark: SparkSession, data_dir: str, output: str) -> None:
    """Initialize a new output directory's tombstone tables from those in ``data_dir``."""
    for name in _LINEAGE_COLUMNS:
        if (source_table := tombstone_table(spark, data_dir, name)).exists():
            tombstone_table(spark, output, name).start_with(source_table.read())


def publish_with_tombstones(
    old_df: DataFrame, new_df: DataFrame, output: str, name: str
) -> DataFrame:
    """Write tombstones for deleted rows, then publish ``new_df`` as ``cameras`` or ``results``."""
    if set(_LINEAGE_COLUMNS[name]) <= set(old_df.columns):
        lineage = old_df.select("id", *_LINEAGE_COLUMNS[name]).dropna()
        tombstone_table(old_df.sparkSession, output, name).append(
            lineage.join(new_df, "id", "anti")
        )
    return publish(new_df, f"{output}/{name}", _get_partition_time_column(name))


def _get_partition_time_column(name: str) -> str | None:
    return "created_at" if name == "results" else None


class ResultTable(Table):
    """The ``OUTPUT/results`` table, partitioned by day, with declared, extra and lineage columns."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/results", dated_by="created_at")
        self.removed = tombstone_table(spark, output, "results")
        self._issued: int | None = None
        self._declared = StructType.fromDDL(TABLES["results"])
        self._origin = StructType.fromDDL(
            ", ".join(f"{name} string" for name in SOURCE_COLUMNS)
        )

    def unstored(
        self, captures: DataFrame, days: Collection[str] | None = None
    ) -> DataFrame:
        """Return captures that were never stored, scanning only the partitions for their ``days``."""
        for table in filter(Table.exists, (self, self.removed)):
            if set(SOURCE_COLUMNS) <= set(table.version().schema.names):
                days = (
                    collect_distinct_days(captures, F.col("created_at"))
                    if days is None
                    else days
                )
                existing_keys = table.read(days).select(*SOURCE_COLUMNS).dropna()
                captures = lookup(
                    captures, existing_keys, SOURCE_COLUMNS, "anti", salted=False
                )
        return captures

    def rows_of(self, captures: DataFrame) -> DataFrame:
        """Return the stored rows whose source keys match ``captures``."""
        stored = self.read(collect_distinct_days(captures, F.col("created_at")))
        matched = lookup(
            stored,
            captures.select(*SOURCE_COLUMNS),
            SOURCE_COLUMNS,
            "semi",
            salted=False,
        )
        return matched.select(*stored.columns)

    def with_new_ids(self, captures: DataFrame) -> DataFrame:
        """Assign IDs above the high-water mark, and record the new mark for the next write."""
        max_id = self.version().notes.get("highest_id")
        if max_id is None:
            existing_tables = filter(Table.exists, (self, self.removed))
            max_id = max(
                (highest_id(table.read()) for table in existing_tables), default=0
            )
        captures, n_captures = numbered(captures, "id", first=max_id + 1)
        self._issued = max_id + n_captures
        return captures

    def append(self, df: DataFrame, **notes: object) -> DataFrame:
        """Append serialized captures, assigning IDs if missing, and return the written rows."""
        df = df if "id" in df.columns else self.with_new_ids(df)
        return super().append(
            df.to(self._read_schema()), highest_id=self._issued, **notes
        )

    def revise(
        self, deletes: DataFrame, inserts: DataFrame, days: Collection[str]
    ) -> None:
        """Atomically remove ``deletes`` by source key from the given ``days`` and add ``inserts``."""
        retained = lookup(
            self.read(days),
            deletes.select(*SOURCE_COLUMNS),
            SOURCE_COLUMNS,
            "anti",
            salted=False,
        )
        schema = self._read_schema()
        self.replace_days(
            retained.to(schema).union(inserts.to(schema)), days, highest_id=self._issued
        )

    def _read_schema(self) -> StructType:
        known_columns = self._declared.names + self._origin.names
        extra_fields = [
            field
            for field in self.version().schema or ()
            if field.name not in known_columns
        ]
        return StructType([*self._declared, *extra_fields, *self._origin])
