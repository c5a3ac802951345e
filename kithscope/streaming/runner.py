"""Read a directory as a stream and write its micro-batches to tables.

Ticks are not timestamps and rows may arrive arbitrarily late, so no job sets a watermark: state is retained
indefinitely, in RocksDB rather than on the heap. Spark replays an interrupted micro-batch from the checkpoint
with the same batch ID, and table writes are idempotent per batch, which gives exactly-once semantics.
"""

import re
import threading
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, sequence, size, transform
from pyspark.sql.types import StructType

from kithscope.plans.sizing import get_shuffle_partitions
from kithscope.session import spark_settings
from kithscope.sources import files
from kithscope.sources.inputs import validate_input

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Defaults; the session config takes precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and sizing options for a streaming job. By default it processes all available input and returns.

    `files_per_batch` limits the micro-batch size. With a trigger `interval`, such as '1 minute', the job keeps running.
    `state_partitions` cannot change after a job's first run; it defaults to ``spark.sql.shuffle.partitions``.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None


class FileStream:
    """A stream of the Parquet files under `source`, read oldest first and checkpointed under `target`."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        schema: StructType,
        target: str,
        pace: Pace,
    ):
        self._spark = spark
        self._target = target
        self._pace = pace
        validate_input(spark, source, schema)
        if files.is_file(spark, source):
            # The file source requires a directory or a glob, so convert a single file path to a glob.
            source = re.sub(r"([^/]+)\Z", r"{\1}", source)
        options = (
            {"maxFilesPerTrigger": pace.files_per_batch} if pace.files_per_batch else {}
        )
        # Use an effectively unlimited maxFileAge so that new files with old timestamps are not skipped.
        self.rows = (
            spark.readStream.schema(schema)
            .options(maxFileAge="36500d", **options)
            .parquet(source)
        )

    def run(
        self,
        stream: DataFrame,
        output_mode: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Run a stream derived from `rows`, calling `process_batch` with each micro-batch and its batch ID."""
        state_config = {
            key: self._spark.conf.get(key, value)
            for key, value in _STATE_STORE_CONFIG.items()
        }
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so only one thread may start a query at a time.
        with _query_start_lock:
            num_partitions = self._pace.state_partitions or get_shuffle_partitions(
                self._spark
            )
            with spark_settings(
                self._spark,
                {**state_config, "spark.sql.shuffle.partitions": str(num_partitions)},
            ):
                query = writer.start(checkpointLocation=f"{self._target}/_checkpoint")
        try:
            query.awaitTermination()
        finally:
            query.stop()


def deduplicate_stream(stream: DataFrame, *key_cols: str) -> DataFrame:
    """Emit only the first occurrence of each row. `key_cols` must functionally determine the other columns.

    Streaming deduplication has no map-side step, so all duplicates of a row would be shuffled to one task.
    Deduplicating within each Arrow batch first removes most of them before the shuffle.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names, use_threads=False).aggregate(
                []
            ).to_batches()

    return stream.mapInArrow(
        deduplicate_batches, stream.schema.toNullable()
    ).dropDuplicates(list(key_cols))


def pack_into_arrays(stream: DataFrame, value_col: str, max_size: int) -> DataFrame:
    """Collect `value_col` into arrays of up to `max_size` values, grouping by all other columns.

    Rows are grouped within each Arrow batch, with no shuffle or state. A retried task may produce different arrays.
    """
    key_cols = [column for column in stream.columns if column != value_col]

    def collect_lists(batches):
        for batch in batches:
            groups = (
                pa.Table.from_batches([batch])
                .group_by(key_cols, use_threads=False)
                .aggregate([(value_col, "list")])
            )
            yield from groups.select([*key_cols, f"{value_col}_list"]).rename_columns(
                [*key_cols, value_col]
            ).to_batches()

    schema = stream.select(
        *key_cols, array(value_col).alias(value_col)
    ).schema.toNullable()
    chunks = transform(
        sequence(lit(1), size(value_col), lit(max_size)),
        lambda start: F.slice(value_col, start, max_size),
    )
    return stream.mapInArrow(collect_lists, schema).withColumn(
        value_col, explode(chunks)
    )
