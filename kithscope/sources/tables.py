"""Parquet tables written in numbered batches, for incremental loads and streaming sinks.

Each batch is a regular Spark write to its own directory, and becomes visible once Spark writes the success
marker. Rewriting a batch replaces it, so replaying the last batch after a restart is idempotent.
A table supports only one writer at a time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from kithscope.plans.shapes import create_local_df, union_all
from kithscope.sources import files

DELETED_COLUMN = "is_deleted"
_BATCH_COLUMN = "batch"


class AppendTable:
    """A table containing the rows of all committed batches, optionally partitioned by additional columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._complete: set[int] = set()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_COLUMN}={batch_id}"

    def has(self, batch_id: int) -> bool:
        return batch_id in self._complete or files.is_complete(
            self.spark, self._folder(batch_id)
        )

    def batches(self, before: int | None = None) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        names = files.list_child_names(self.spark, self.path)
        batch_ids = (
            int(name.partition("=")[2])
            for name in names
            if name.startswith(f"{_BATCH_COLUMN}=")
        )
        self._complete = set(filter(self.has, batch_ids))
        return sorted(n for n in self._complete if before is None or n < before)

    def write(self, batch_id: int, df: DataFrame) -> None:
        self._complete.discard(batch_id)
        files.archive_existing(self.spark, self._folder(batch_id))
        df = df.select(self.schema.names)
        if self.partition_by:
            # Unlike repartition, the rebalance hint splits skewed partitions.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(self.partition_by).parquet(self._folder(batch_id))

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with each row's batch ID in the `batch` column."""
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not batch_ids:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(schema.names)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        return self.read_batches(self.batches(before)).drop(_BATCH_COLUMN)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batches of upserts and deletes.

    Each batch stores only the changed rows. Reads merge the changes into the latest snapshot, and a new
    snapshot is written every `SNAPSHOT_EVERY` batches to keep the merge cheap. Directories older than the
    two latest snapshots are never read again and may be expired. If keys change only once or twice,
    snapshots bring no benefit and can be disabled, in which case upserts never read the table.
    """

    SNAPSHOT_EVERY = 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        *,
        snapshots: bool = True,
    ):
        self.key = list(key)
        self._takes_snapshots = snapshots
        self._snapshots = AppendTable(spark, f"{path}/snapshots", schema)
        change_schema = StructType(
            [*self._snapshots.schema, StructField(DELETED_COLUMN, BooleanType())]
        )
        self._changes = AppendTable(spark, f"{path}/changes", change_schema)

    def batches(self) -> list[int]:
        return sorted({*self._changes.batches(), *self._snapshots.batches()})

    def replace_all(self, batch_id: int, df: DataFrame) -> None:
        self._snapshots.write(batch_id, df)

    def upsert(self, batch_id: int, changes: DataFrame) -> None:
        """Apply a batch with at most one change per key. A row whose optional `is_deleted` is true deletes its key."""
        self._changes.write(
            batch_id,
            (
                changes
                if DELETED_COLUMN in changes.columns
                else changes.withColumn(DELETED_COLUMN, lit(False))
            ),
        )
        if (
            self._takes_snapshots
            and len(self._sources(batch_id + 1)[1]) >= self.SNAPSHOT_EVERY
        ):
            self.replace_all(batch_id, self.read(batch_id + 1))

    def _sources(self, before: int | None) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches(before)[-1:]
        return snapshot_ids, [
            n
            for n in self._changes.batches(before)
            if not snapshot_ids or n > snapshot_ids[0]
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`."""
        snapshot_ids, change_batch_ids = self._sources(before)
        snapshot = self._snapshots.read_batches(snapshot_ids).drop(_BATCH_COLUMN)
        if not change_batch_ids:
            return snapshot
        changes = latest_changes = self._changes.read_batches(change_batch_ids)
        if len(change_batch_ids) > 1:
            value_cols = [
                name for name in self._changes.schema.names if name not in self.key
            ]
            latest_changes = changes.groupBy(self.key).agg(
                *[max_by(name, _BATCH_COLUMN).alias(name) for name in value_cols]
            )
        unchanged_df = snapshot.join(
            changes,
            [snapshot[name].eqNullSafe(changes[name]) for name in self.key],
            "left_anti",
        )
        return union_all(
            [
                unchanged_df,
                latest_changes.filter(~col(DELETED_COLUMN)).select(snapshot.columns),
            ]
        )
