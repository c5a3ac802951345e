"""Incrementally update tables from batches of text.

Each job maintains a table under `target`, performs an initial load on its first run, and then applies
pending batches in `batch_no` order. A batch writes only its changes, and its rejected lines go to
``target/quarantine``. Jobs are idempotent. If a file is added to or modified in a batch that was
already applied, the job fails and reports the file: resubmit it under a new batch number.

`lines` is the path to a line table, or to text files that together make up batch `batch_no`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from kithscope import schemas
from kithscope.functions.ticks import day_index
from kithscope.operators import increments, parsing
from kithscope.operators.followers import followers_per_id
from kithscope.plans.shapes import run_concurrently, union_all
from kithscope.plans.workspace import materialize, release
from kithscope.sources.inputs import (
    is_table,
    read_activity,
    read_follows,
    read_profiles,
)
from kithscope.sources.lines import read_lines
from kithscope.sources.tables import AppendTable, KeyedTable

# Batch number reserved for the initial load; sorts before every possible input batch number.
INITIAL_BATCH_NO = -(2**31) - 1


def _read(spark: SparkSession, lines: str, batch_no: int | None) -> DataFrame:
    if is_table(spark, lines):
        return read_lines(spark, lines)
    if batch_no is None:
        raise ValueError(
            "text files need a batch_no, which tells a new delivery from a repeated one"
        )
    return read_lines(spark, lines, batch_no)


def _filter_batch(df: DataFrame, batch_no: int) -> DataFrame:
    return df.filter(col("batch_no") == batch_no)


def _summarize_files(lines: DataFrame) -> DataFrame:
    checksum = F.sum(xxhash64("raw_line").cast("decimal(28)")).alias("checksum")
    return lines.groupBy("batch_no", "file_name").agg(
        count("*").alias("n_lines"), checksum
    )


def _ingest_new_batches(
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    target: str,
    applied: list[int],
) -> tuple[list[int], DataFrame]:
    """Parse pending batches, quarantine rejected lines, and return the batch numbers and accepted rows."""
    spark = lines.sparkSession
    is_applied = col("batch_no").isin(applied)
    file_stats, parsed = run_concurrently(
        spark,
        lambda: materialize(_summarize_files(lines)),
        lambda: materialize(
            parsing.clear_accepted_raw_lines(parse(lines.filter(~is_applied)))
        ),
    )
    manifest = AppendTable(spark, f"{target}/receipts", file_stats.schema)
    if (
        changed := file_stats.filter(is_applied)
        .subtract(manifest.read())
        .orderBy("batch_no", "file_name")
        .first()
    ):
        raise ValueError(
            f"{changed.file_name} is new or changed in delivery {changed.batch_no}, which is already applied"
        )
    pending = parsing.get_batch_numbers(parsed)
    if pending and pending[0] < max(applied):
        raise ValueError(
            f"delivery {pending[0]} comes too late: delivery {max(applied)} is already applied"
        )
    rejected_df = parsing.get_rejected_rows(parsed)
    quarantine = AppendTable(spark, f"{target}/quarantine", rejected_df.schema)
    writes = (quarantine, rejected_df), (manifest, file_stats)
    run_concurrently(
        spark,
        *[
            partial(table.write, n, _filter_batch(df, n))
            for table, df in writes
            for n in pending
        ],
    )
    release(file_stats)
    return pending, parsing.get_accepted_rows(parsed, "batch_no")


def upsert_profiles(
    spark: SparkSession,
    profiles: str,
    lines: str,
    target: str,
    *,
    batch_no: int | None = None,
) -> DataFrame:
    """Upsert profiles, keeping the latest record per id, and return the table with each row's merge outcome."""
    table = KeyedTable(spark, f"{target}/profiles", schemas.PROFILES, key=["id"])
    initial_df = read_profiles(spark, profiles)
    if not table.batches():
        table.replace_all(INITIAL_BATCH_NO, initial_df)
    pending, incoming_df = _ingest_new_batches(
        _read(spark, lines, batch_no), parsing.parse_profiles, target, table.batches()
    )
    for batch in pending:
        table.upsert(
            batch,
            increments.get_latest_per_batch(_filter_batch(incoming_df, batch), "id"),
        )
    return increments.with_merge_outcome(table.read(), initial_df, "id")


def append_activity(
    spark: SparkSession,
    activity: str,
    lines: str,
    target: str,
    *,
    batch_no: int | None = None,
) -> DataFrame:
    """Deduplicate incoming actions and append them to an activity log partitioned by day."""
    table = AppendTable(
        spark,
        f"{target}/activity",
        f"{schemas.ACTIVITY.toDDL()}, day_no bigint",
        ["day_no"],
    )
    day_no = day_index("action_time")
    if not table.batches():
        table.write(
            INITIAL_BATCH_NO,
            read_activity(spark, activity).distinct().withColumn("day_no", day_no),
        )
    pending, incoming_df = _ingest_new_batches(
        _read(spark, lines, batch_no), parsing.parse_activity, target, table.batches()
    )
    new_df = materialize(
        increments.get_new_records(incoming_df, table.read(), "action_id").withColumn(
            "day_no", day_no
        )
    )
    for batch in pending:
        table.write(batch, _filter_batch(new_df, batch))
    return table.read()


def refresh_follower_counts(
    spark: SparkSession,
    follows: str,
    lines: str,
    target: str,
    *,
    batch_no: int | None = None,
) -> DataFrame:
    """Add newly delivered follows to stored follower counts, without counting the old ones again."""
    counts = KeyedTable(
        spark,
        f"{target}/follower_counts",
        "id bigint, followers bigint, added bigint",
        key=["id"],
    )
    # Record ids added by each batch. They are treated as processed only after that batch's counts are committed.
    processed_ids = AppendTable(spark, f"{target}/counted_follows", "col_rel bigint")
    initial_df = read_follows(spark, follows)
    if not counts.batches():
        counts.replace_all(
            INITIAL_BATCH_NO,
            followers_per_id(initial_df).withColumn("added", lit(0).cast("bigint")),
        )
    applied = counts.batches()
    pending, incoming_df = _ingest_new_batches(
        _read(spark, lines, batch_no), parsing.parse_follows, target, applied
    )
    existing_df = union_all([initial_df, processed_ids.read(before=max(applied) + 1)])
    incoming_df = incoming_df.select("batch_no", "line_id", "col_rel", "id2")
    new_df = materialize(
        increments.get_new_records(incoming_df, existing_df, "col_rel")
    )
    updated_counts = materialize(
        increments.increment_follower_counts(counts.read(), new_df)
    )
    run_concurrently(
        spark,
        *[
            partial(processed_ids.write, batch, _filter_batch(new_df, batch))
            for batch in pending
        ],
    )
    for batch in pending:
        counts.upsert(batch, _filter_batch(updated_counts, batch))
    return counts.read()
