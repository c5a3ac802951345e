"""Skew-resistant joins that preserve every row and stay parallel when a few keys dominate.

Salts are derived from a hash of the row and its input partition ID, never from a random number, so a
task retried after an executor failure sends each row to the same shuffle partition as before.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from kithscope.plans.frequent import find_frequent_values
from kithscope.plans.sizing import (
    fits_broadcast,
    may_fit_broadcast_once_materialized,
    estimate_num_partitions,
    get_shuffle_partitions,
)
from kithscope.plans.workspace import materialize, materialize_with_metrics, release

# A key is hot if it would fill half a shuffle partition; that fraction of the rows is clamped to these bounds.
HOT_SHARE_BOUNDS = (0.0001, 0.02)

_SALT = "_salt"
_SALT_BOUNDS = (64, 4096)
_NUMBERS_PER_ROW = 4096
_LANE_TASKS_PER_PARTITION = 16

JoinKeys = str | Sequence[str]


def _normalize_keys(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _clamp(bounds: tuple[float, float], value: float) -> float:
    return min(max(value, bounds[0]), bounds[1])


class HotKeys:
    """Detect and salt keys with too many rows for one task. `HOT_SHARE_BOUNDS` limits how many there can be.

    `num_partitions` is the target partition count, used if it exceeds the session's shuffle partitions.
    """

    def __init__(self, df: DataFrame, on: JoinKeys, num_partitions: int = 1):
        self.on = _normalize_keys(on)
        # Identify keys by hash so that one predicate handles any number and type of key columns.
        cast_exprs = (
            f"CAST(`{name}` AS {df.schema[name].dataType.simpleString()})"
            for name in self.on
        )
        key_hash = f"xxhash64({', '.join(cast_exprs)})"
        effective_partitions = max(
            num_partitions, get_shuffle_partitions(df.sparkSession)
        )
        min_share = _clamp(HOT_SHARE_BOUNDS, 0.5 / effective_partitions)
        hot_hashes = [
            f"{row.value}L"
            for row in find_frequent_values(df, expr(key_hash), min_share).collect()
        ]
        self.found = bool(hot_hashes)
        self.matches = (
            expr(f"{key_hash} IN ({', '.join(hot_hashes)})")
            if hot_hashes
            else lit(False)
        )
        self.salted_keys = [*self.on, _SALT] if hot_hashes else self.on
        self._salts = int(_clamp(_SALT_BOUNDS, effective_partitions))

    def scatter(self, fact_df: DataFrame) -> DataFrame:
        """Assign a salt to each row with a hot key."""
        if not self.found:
            return fact_df
        salt = pmod(F.hash(*fact_df.columns, spark_partition_id()), lit(self._salts))
        return fact_df.withColumn(_SALT, when(self.matches, salt).otherwise(0))

    def join(self, salted_df: DataFrame, dim_df: DataFrame, how: str) -> DataFrame:
        """Join salted rows to a dimension table, replicating its hot-key rows for every salt value."""
        if self.found:
            max_salt = when(self.matches, self._salts - 1).otherwise(0)
            dim_df = dim_df.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
        return salted_df.join(dim_df, self.salted_keys, how).drop(_SALT)


def prepare_lookup_join(
    dim_df: DataFrame, on: JoinKeys, skew_of: DataFrame
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a reusable function of (fact_df, how) that runs a `lookup_join` against one dimension table."""
    if may_fit_broadcast_once_materialized(dim_df):
        dim_df = materialize(dim_df)
    if fits_broadcast(dim_df):
        return lambda fact_df, how: fact_df.join(
            broadcast(dim_df), _normalize_keys(on), how
        )
    hot_keys = HotKeys(skew_of, on)
    return lambda fact_df, how: hot_keys.join(hot_keys.scatter(fact_df), dim_df, how)


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension table with one or a few rows per key.

    The dimension is broadcast if it is small enough; otherwise hot keys are detected and salted.
    `skew_of` is a cheaper DataFrame to scan for hot keys, such as the materialized table that
    `fact_df` derives from. `how` is inner, left, left_semi or left_anti.
    """
    return prepare_lookup_join(dim_df, on, fact_df if skew_of is None else skew_of)(
        fact_df, how
    )


def prefilter_for_join(table: DataFrame, left_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Drop rows of a large table that cannot match the materialized `left_df` in a left or anti join.

    These joins cannot broadcast their left side, so even a few rows would make Spark shuffle the whole
    table. If the left join keys are small enough, they are broadcast to filter the table at scan time.
    """
    keys_df = left_df.select(_normalize_keys(on))
    if fits_broadcast(table) or not fits_broadcast(keys_df):
        return table
    return table.join(broadcast(keys_df.distinct()), _normalize_keys(on), "left_semi")


class RepeatedLookup:
    """A materialized table prepared for repeated lookup joins on the same key, as in iterative algorithms.

    The rows are salted, partitioned and sorted once and then cached, so each join shuffles only the
    other side. Lost cache blocks are recomputed from the materialized table. Use as a context manager.
    """

    def __init__(self, materialized_df: DataFrame, on: JoinKeys):
        self._hot = HotKeys(materialized_df, on)
        keys = self._hot.salted_keys
        self._rows = (
            self._hot.scatter(materialized_df)
            .repartition(estimate_num_partitions(materialized_df), *keys)
            .sortWithinPartitions(keys)
        )

    def __enter__(self) -> "RepeatedLookup":
        self._rows.persist(StorageLevel.MEMORY_AND_DISK).count()
        return self

    def __exit__(self, *_) -> None:
        self._rows.unpersist()

    def join(self, dim_df: DataFrame) -> DataFrame:
        if fits_broadcast(dim_df):
            return self._rows.drop(_SALT).join(broadcast(dim_df), self._hot.on)
        return self._hot.join(self._rows, dim_df, "inner")


def spread(df: DataFrame, *keys: Column | str, growth: float = 1) -> DataFrame:
    """Repartition ahead of a row fan-out, since AQE would coalesce partitions based on input size."""
    return df.repartition(estimate_num_partitions(df, growth), *keys)


@contextmanager
def in_lanes(
    probes: DataFrame, table: DataFrame, on: str, lane_rows: int
) -> Iterator[PandasCogroupedOps]:
    """Yield a salted cogroup of materialized probes and a table with a bounded number of rows per key.

    Each key's probes are hashed into buckets of about `lane_rows` rows; its table rows are replicated to each bucket.
    """
    bucket_counts = probes.groupBy(on).agg(ceil(count("*") / lane_rows).alias("_lanes"))
    materialized_counts, metrics = materialize_with_metrics(
        bucket_counts, total=F.sum("_lanes")
    )
    num_partitions = min(
        metrics["total"] or 1,
        _LANE_TASKS_PER_PARTITION * get_shuffle_partitions(probes.sparkSession),
    )

    def group_by_bucket(df: DataFrame, bucket: Column):
        bucketed_df = (
            lookup_join(df, materialized_counts, on)
            .withColumn("_lane", bucket)
            .drop("_lanes")
        )
        return bucketed_df.repartition(num_partitions, on, "_lane").groupBy(on, "_lane")

    try:
        probe_bucket = pmod(xxhash64(*probes.columns, spark_partition_id()), "_lanes")
        yield group_by_bucket(probes, probe_bucket).cogroup(
            group_by_bucket(table, expr("explode(sequence(0, _lanes - 1))"))
        )
    finally:
        release(materialized_counts)


def explode_range(
    materialized_df: DataFrame, end_col: str, output_col: str
) -> DataFrame:
    """Repeat each row with `output_col` ranging from 1 to its `end_col` value, which may be very large.

    Short ranges are exploded in place. Long ranges are first split into chunks and repartitioned.
    """
    short_ranges = materialized_df.where(
        col(end_col).between(1, _NUMBERS_PER_ROW)
    ).withColumn("_start", lit(1))
    chunk_starts = sequence(lit(1), col(end_col), lit(_NUMBERS_PER_ROW))
    chunks = materialized_df.where(col(end_col) > _NUMBERS_PER_ROW).withColumn(
        "_start", explode(chunk_starts)
    )
    range_values = sequence(
        "_start", least(col(end_col), col("_start") + (_NUMBERS_PER_ROW - 1))
    )
    return (
        short_ranges.union(spread(chunks, *chunks.columns))
        .withColumn(output_col, explode(range_values))
        .drop("_start")
    )
