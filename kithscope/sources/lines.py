"""Readers that load raw text as rows of (line_id, batch_no, file_name, raw_line)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from kithscope import schemas
from kithscope.plans.ranking import with_running_totals
from kithscope.plans.skew import lookup_join
from kithscope.plans.workspace import materialize
from kithscope.sources.inputs import (
    is_table,
    find_missing_columns,
    read_table,
    read_text,
)

# Line ids are offset by `batch_no * LINES_PER_BATCH`, so later batches have higher ids.
LINES_PER_BATCH = 10**13

_FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]


def is_line_source(spark: SparkSession, path: str) -> bool:
    """Return whether a path refers to text files or a table of raw lines rather than a typed table."""
    return not is_table(spark, path) or not find_missing_columns(
        spark, path, ["raw_line"]
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with their file split metadata and a `scan_id` that increments within each split."""
    return read_text(spark, path).select(
        *[f"_metadata.{name}" for name in (*_FILE_SPLIT_COLUMNS, "file_name")],
        monotonically_increasing_id().alias("scan_id"),
        col("value").alias("raw_line"),
    )


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read (line_id, file_name, raw_line) without the cost of numbering lines, for jobs that only compare ids.

    For text files, `line_id` is a struct that sorts in input order rather than a number.
    """
    if is_table(spark, path):
        return read_table(spark, path, schemas.LINES).drop("batch_no")
    return _scan(spark, path).select(
        struct(*_FILE_SPLIT_COLUMNS, "scan_id").alias("line_id"),
        "file_name",
        "raw_line",
    )


def read_lines(spark: SparkSession, path: str, batch_no: int = 1) -> DataFrame:
    """Read a table of raw lines, or read text files as a single batch numbered `batch_no`.

    Text lines are numbered consecutively across files in path order. Each file split is numbered separately
    and offset by the line count of the preceding splits, so no file has to be processed by a single task.
    """
    if is_table(spark, path):
        return read_table(spark, path, schemas.LINES)
    lines_df = materialize(_scan(spark, path))
    split_counts_df = lines_df.groupBy(_FILE_SPLIT_COLUMNS).agg(
        F.max("scan_id").alias("last_scan_id"), count("*").alias("n")
    )
    split_offsets_df = with_running_totals(
        split_counts_df, [col(name) for name in _FILE_SPLIT_COLUMNS], last_line=col("n")
    )
    line_no = col("last_line") - (col("last_scan_id") - col("scan_id"))
    return lookup_join(lines_df, split_offsets_df, _FILE_SPLIT_COLUMNS).select(
        (line_no + batch_no * LINES_PER_BATCH).alias("line_id"),
        lit(batch_no).alias("batch_no"),
        "file_name",
        "raw_line",
    )
