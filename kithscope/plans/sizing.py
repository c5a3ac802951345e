"""Table size estimation for choosing broadcast joins and partition counts."""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from kithscope.session import spark_settings

# The number of narrow rows that a task can sort or aggregate in a few hundred MB of memory.
ROWS_PER_TASK = 400_000

_SMALLEST_USEFUL_TASK = 256 * 1024
_LARGEST_TASK = 32 * 1024 * 1024
_SMALLEST_TASK_SHARE = 1 / 32
_OVERESTIMATE = 16
_SMALL_BROADCAST = 512 * 1024
_UNKNOWN_SIZE = 2**63 - 1


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _query_jvm_or_default(jvm_call: Callable[[], int], default: int) -> int:
    """Return the result of `jvm_call`, or `default` if JVM internals are unavailable.

    Spark has no public API for size statistics. Sessions that do not expose them use plans that work at any size.
    """
    try:
        return jvm_call()
    except (AttributeError, Py4JError):
        return default


def _estimate_size_bytes(df: DataFrame) -> int:
    return _query_jvm_or_default(
        lambda: _plan_bytes(df._jdf.queryExecution().optimizedPlan()), _UNKNOWN_SIZE
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return _query_jvm_or_default(
        lambda: spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold(),
        -1,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows stay within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    The size is the optimizer's: true for stored tables, and generous after joins and aggregates.
    """
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def low_broadcast_threshold(spark: SparkSession) -> AbstractContextManager:
    """Lower the broadcast threshold within a ``with`` block, for jobs that join many stored id tables.

    Spark estimates a stored table by its compressed size. Ids take about 15 times as much memory in the
    hash table that the driver builds, and the driver holds the hash tables for many joins at once.
    """
    if _get_broadcast_threshold(spark) <= _SMALL_BROADCAST:
        return nullcontext()
    return spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(_SMALL_BROADCAST)}
    )


def may_fit_broadcast_once_materialized(df: DataFrame) -> bool:
    """Return whether `df` exceeds the broadcast threshold by a margin that could be due to overestimation."""
    size = _estimate_size_bytes(df)
    threshold = _get_broadcast_threshold(df.sparkSession)
    return (
        threshold < size <= threshold * _OVERESTIMATE
        and size != estimate_source_bytes(df)
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the source tables that `df` reads."""

    def sum_leaf_bytes() -> int:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        return sum(_plan_bytes(leaves.apply(i)) for i in range(leaves.size()))

    return _query_jvm_or_default(sum_leaf_bytes, _UNKNOWN_SIZE)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, growth: float = 1) -> int:
    """Estimate a partition count for shuffles that adaptive query execution cannot or should not resize.

    `growth` is the downstream work relative to one scan of the sources. Small inputs get only as many
    partitions as justify the task overhead; large ones get at most `growth` times the session's shuffle partitions.
    """
    size = estimate_source_bytes(df)
    shuffle_partitions = get_shuffle_partitions(df.sparkSession)
    if size >= _UNKNOWN_SIZE:
        return shuffle_partitions
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        growth * size / _SMALLEST_USEFUL_TASK,
    )
    return math.ceil(
        max(1, parallelism, growth * min(shuffle_partitions, size / _LARGEST_TASK))
    )


def num_partitions_for_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Return a partition count for `amount` items, with about `per_task` each, or fewer if cores would be idle.

    The count has no upper bound, so per-task memory is independent of input size and the shuffle partition setting.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        amount / (per_task * _SMALLEST_TASK_SHARE),
    )
    return math.ceil(max(1, parallelism, amount / per_task))


def num_partitions_for_rows(stored_df: DataFrame) -> int:
    """Apply `num_partitions_for_count` to a table's row count, since file size is a poor proxy for memory usage."""
    return num_partitions_for_count(
        stored_df.sparkSession, stored_df.count(), ROWS_PER_TASK
    )


def right_sized(df: DataFrame, growth: float = 1) -> DataFrame:
    """Repartition or coalesce a repeatedly scanned DataFrame to suit its size, regardless of file layout.

    A few large files would leave cores idle in every scan, and many small files would each cost a task.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    current_partitions = df.rdd.getNumPartitions()
    target_partitions = min(num_cores, estimate_num_partitions(df, growth))
    if target_partitions > 2 * current_partitions:
        return df.repartition(target_partitions)
    return df.coalesce(target_partitions) if target_partitions < num_cores else df
