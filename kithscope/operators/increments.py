"""Reconcile incremental batches with existing rows.

Incoming records are ordered by their `batch_no` and `line_id` columns. The functions accept any
number of batches at once, so a large target table is scanned once rather than once per batch.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from kithscope.plans.skew import prefilter_for_join


def _deduplicate_by_key(
    records: DataFrame, key_columns: list[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    ordered_columns = dict.fromkeys(["batch_no", "line_id", *records.columns])
    record = struct(*[name for name in ordered_columns if name not in key_columns])
    return (
        records.groupBy(key_columns)
        .agg(agg_func(record).alias("line"))
        .select(*key_columns, "line.*")
    )


def get_latest_per_batch(records: DataFrame, key: str) -> DataFrame:
    """Return the latest record for each key in each batch."""
    return _deduplicate_by_key(records, [key, "batch_no"], F.max)


def get_new_records(records: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the first record for each integer key missing from `target`. `records` should be materialized.

    Only the target's key column is read, and only from files that overlap the incoming key range.
    """
    min_key, max_key = records.agg(F.min(key), F.max(key)).first()
    target_keys = target.select(key).filter(
        col(key).between(lit(min_key), lit(max_key))
    )
    return _deduplicate_by_key(records, [key], F.min).join(
        prefilter_for_join(target_keys, records, key), key, "left_anti"
    )


def with_merge_outcome(merged: DataFrame, original: DataFrame, key: str) -> DataFrame:
    """Add an `outcome` column marking each merged row as inserted, updated or unchanged relative to `original`."""
    before = original.select(key, struct(*merged.columns).alias("before"))
    outcome = (
        when(col("before").isNull(), "inserted")
        .when(col("before") == struct(*merged.columns), "unchanged")
        .otherwise("updated")
    )
    return merged.join(before, key, "left").select(
        *merged.columns, outcome.alias("outcome")
    )


def increment_follower_counts(counts: DataFrame, new_follows: DataFrame) -> DataFrame:
    """Return (batch_no, id, followers, added) after each batch of new follows, for the ids that the batch affects."""
    deltas = new_follows.groupBy("batch_no", col("id2").alias("id")).count()
    cumulative_delta = F.sum("count").over(Window.partitionBy("id").orderBy("batch_no"))
    updated_counts = [
        (coalesce(name, lit(0)) + cumulative_delta).alias(name)
        for name in ("followers", "added")
    ]
    return deltas.join(prefilter_for_join(counts, deltas, "id"), "id", "left").select(
        "batch_no", "id", *updated_counts
    )
