"""Write results as delimited text, Parquet tables and short ``key=value`` summaries.

A sink either fails if its output directory exists, or replaces it. Replaced output is archived; see `files.archive_existing`.
"""

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from kithscope.functions.text import join_fields
from kithscope.session import spark_settings
from kithscope.sources import files

TAB, COMMA = "\t", ","

# Set to true in the session config to escape separators and line breaks inside values in text output.
ESCAPE_CONFIG_KEY = "spark.kithscope.text.escape"


def _prepare_output_path(spark: SparkSession, path: str, replace: bool) -> None:
    if replace:
        files.archive_existing(spark, path)
    else:
        files.require_absent(spark, path)


def write_text(
    rows: DataFrame,
    path: str,
    separator: str,
    *,
    replace: bool,
    escape: bool | None = None,
) -> None:
    """Write one delimited line per row, without a header or quoting. Sort order is preserved across part files.

    Values are not escaped unless `escape` is true. If it is None, the session's `ESCAPE_CONFIG_KEY` setting applies.
    """
    if escape is None:
        escape = (
            rows.sparkSession.conf.get(ESCAPE_CONFIG_KEY, "false").lower() == "true"
        )
    _prepare_output_path(rows.sparkSession, path, replace)
    rows.select(join_fields(rows.columns, separator, escape=escape)).write.text(path)


def write_table(rows: DataFrame, path: str, *, replace: bool = True) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame that reads the written table."""
    _prepare_output_path(rows.sparkSession, path, replace)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_split_by_flag(
    rows: DataFrame, flag_col: str, base_dir: str, true_table: str, false_table: str
) -> list[DataFrame]:
    """Split the rows on a boolean column into two tables under `base_dir` in a single pass, and return both.

    The flag column is not written, and null is treated as false. Existing tables stay in place until all rows are written.
    """
    spark = rows.sparkSession
    empty_df = rows.drop(flag_col).limit(0)
    staging_dir = files.TemporaryFolder(spark, base_dir, "_drafts")
    try:
        # Concurrent writers keep a file open per table, so tasks can skip sorting by the partition column.
        with spark_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
            flagged_df = rows.withColumn(flag_col, coalesce(flag_col, lit(False)))
            flagged_df.write.partitionBy(flag_col).parquet(f"{staging_dir.path}/rows")
        for flag_value, name in (("true", true_table), ("false", false_table)):
            partition_path = f"{staging_dir.path}/rows/{flag_col}={flag_value}"
            if files.exists(spark, partition_path):
                files.create(spark, f"{partition_path}/{files.SUCCESS_MARKER}", "")
            else:
                empty_df.write.parquet(partition_path)
            files.publish(spark, partition_path, f"{base_dir}/{name}")
    finally:
        staging_dir.remove()
    return [
        spark.read.schema(empty_df.schema).parquet(f"{base_dir}/{name}")
        for name in (true_table, false_table)
    ]


def write_summary(spark: SparkSession, path: str, values: Mapping[str, object]) -> None:
    files.write_small_file(
        spark,
        path,
        "".join(f"{key}={as_text(value)}\n" for key, value in values.items()),
    )


def read_summary(spark: SparkSession, path: str) -> dict[str, str]:
    return dict(
        line.split("=", 1) for line in files.read_small_file(spark, path).splitlines()
    )


def as_text(value: object) -> str:
    """Format a value the way Spark does in text output. Doubles round-trip without loss of precision."""
    if value is None:
        return ""
    if isinstance(value, bool):
        return str(value).lower()
    if not isinstance(value, float):
        return str(value)
    if not math.isfinite(value):
        return {math.inf: "Infinity", -math.inf: "-Infinity"}.get(value, "NaN")
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(float(value))
    return (
        np.format_float_scientific(value, trim="0", exp_digits=1)
        .upper()
        .replace("E+", "E")
    )
