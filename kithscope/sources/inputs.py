"""Readers for typed profile, follow and activity data from tables or headerless comma-separated text.

A path refers to Parquet files, text files or, with the ``table:`` prefix, a table in the session's catalog.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, size, when
from pyspark.sql.types import StructType

from kithscope import schemas
from kithscope.functions.text import split_fields, parse_field
from kithscope.plans.shapes import with_columns_computed_once
from kithscope.sources import files

CATALOG_PREFIX = "table:"

# A Parquet file ends with its footer, the four-byte footer length, and these magic bytes.
_PARQUET_MAGIC = b"PAR1"


@dataclass(frozen=True)
class LineParsePolicy:
    """Validation rules for text lines. In accepted lines, empty, missing and unparseable fields become null."""

    last_needed: str | None = None
    skip_short: bool = False
    must_be_readable: bool = False


LENIENT = LineParsePolicy()


def fail_if_missing(column: str) -> LineParsePolicy:
    """Return a policy that fails the job if a line has too few fields to include the column."""
    return LineParsePolicy(column)


def fail_if_unparseable(column: str) -> LineParsePolicy:
    """Return a policy that fails the job if a line has no parseable value for the column."""
    return LineParsePolicy(column, must_be_readable=True)


def skip_if_missing(column: str) -> LineParsePolicy:
    """Return a policy that skips lines with too few fields to include the column."""
    return LineParsePolicy(column, skip_short=True)


def _read_footer_columns(spark: SparkSession, file_path: str) -> set[str]:
    """Read lowercased column names from a Parquet footer without a Spark job; other files give an empty set."""
    trailer = files.read_last_bytes(spark, file_path, 8)
    if not trailer.endswith(_PARQUET_MAGIC):
        return set()
    footer = files.read_last_bytes(
        spark, file_path, int.from_bytes(trailer[:4], "little") + 8
    )
    return {name.lower() for name in pq.read_schema(pa.BufferReader(footer)).names}


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path refers to a catalog table or Parquet data.

    Parquet is also detected by its magic bytes, since writers such as Hive omit the file extension.
    """
    if path.startswith(CATALOG_PREFIX) or path.rstrip("/").endswith(".parquet"):
        return True
    file_path = files.find_first_data_file(spark, path)
    return (
        file_path is not None
        and files.read_last_bytes(spark, file_path, len(_PARQUET_MAGIC))
        == _PARQUET_MAGIC
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema, failing on missing columns that would otherwise read as all null."""
    validate_input(spark, path, schema)
    if path.startswith(CATALOG_PREFIX):
        table_df = spark.table(path.removeprefix(CATALOG_PREFIX))
        return table_df.select(
            [col(field.name).cast(field.dataType) for field in schema]
        )
    return spark.read.schema(schema).parquet(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read lines into a `value` column, splitting only on line feeds and preserving carriage returns."""
    return spark.read.text(path, lineSep="\n")


def find_missing_columns(
    spark: SparkSession, path: str, columns: list[str]
) -> set[str]:
    """Return the given columns that are missing from a table, or an empty set if the folder has no data yet."""
    if path.startswith(CATALOG_PREFIX):
        table_df = spark.table(path.removeprefix(CATALOG_PREFIX))
    elif (file_path := files.find_first_data_file(spark, path)) and set(
        columns
    ) - _read_footer_columns(spark, file_path):
        # Columns absent from the footer may be partition columns; discovering those needs a full file listing.
        table_df = spark.read.parquet(path)
    else:
        return set()
    return set(columns) - {name.lower() for name in table_df.columns}


def validate_input(spark: SparkSession, path: str, schema: StructType) -> None:
    """Fail fast if the input does not exist or is a table missing any of the schema's columns."""
    if is_table(spark, path) and (
        missing := find_missing_columns(spark, path, schema.fieldNames())
    ):
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")


def read_rows(
    spark: SparkSession,
    path: str,
    schema: StructType,
    policy: LineParsePolicy = LENIENT,
) -> DataFrame:
    """Read a table or text files with the given schema. Strings are not trimmed, and extra fields are ignored."""
    if is_table(spark, path):
        return read_table(spark, path, schema)
    lines_df = with_columns_computed_once(
        read_text(spark, path), fields=split_fields("value")
    )
    parsed_columns = {
        field.name: parse_field("fields", position, field.dataType, trim_text=False)
        for position, field in enumerate(schema)
    }
    if policy.last_needed:
        is_valid = size("fields") > schema.fieldNames().index(policy.last_needed)
        if policy.must_be_readable:
            is_valid = parsed_columns[policy.last_needed].isNotNull()
        lines_df = lines_df.filter(
            is_valid
            if policy.skip_short
            else _assert_valid_line(is_valid, path, policy.last_needed)
        )
    return lines_df.select([expr.alias(name) for name, expr in parsed_columns.items()])


def _assert_valid_line(is_valid: Column, path: str, column: str) -> Column:
    message = concat(
        lit(f"malformed line in {path}, no usable {column}: "), col("value")
    )
    return when(is_valid, True).otherwise(raise_error(message))


def read_profiles(
    spark: SparkSession, path: str, policy: LineParsePolicy = LENIENT
) -> DataFrame:
    return read_rows(spark, path, schemas.PROFILES, policy)


def read_follows(
    spark: SparkSession, path: str, policy: LineParsePolicy = LENIENT
) -> DataFrame:
    return read_rows(spark, path, schemas.FOLLOWS, policy)


def read_activity(
    spark: SparkSession, path: str, policy: LineParsePolicy = LENIENT
) -> DataFrame:
    return read_rows(spark, path, schemas.ACTIVITY, policy)
