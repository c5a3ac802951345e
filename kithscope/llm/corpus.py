"""Column expressions and DataFrame helpers shared by the document operators."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from kithscope.llm.arrays import SLICE_BYTES
from kithscope.plans.workspace import materialize, ship_package
from kithscope.session import spark_settings

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Prepare a session for Python text-processing tasks: ship the package and limit the Arrow batch size.

    Each batch is copied several times in transit, outside the executor heap. The limit must persist after this call
    because results are evaluated lazily. It is set only if the session has not already configured one.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def valid_text_bytes() -> Column:
    """Return the text as valid UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(text_or_empty()).cast("binary")


def doc_id_as_long() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_key() -> Column:
    """Hash the text to distinguish rows with the same doc_id, so that ids may be null or duplicated."""
    return xxhash64(text_or_empty()).alias("text_key")


def deterministic_uniform(seed: int, *key_columns: Column | str) -> Column:
    """Return a uniform value strictly between 0 and 1 that is stable across reruns and task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_columns), 12) + 0.5) / float(
        1 << 52
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_result(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join column `name` from `results`, which has one row per (doc_id, text_key). Unmatched rows get null."""
    key = unique_column_name(docs, "document")
    lookup = results.select(struct("doc_id", "text_key").alias(key), name)
    return (
        docs.withColumn(key, struct(doc_id_as_long(), text_key()))
        .drop(name)
        .join(lookup, key, "left")
        .drop(key)
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which writes delete their shuffle files on completion, not at a later garbage collection."""
    return spark_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def staged(rows: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy intermediate result and delete its shuffle files before the next step adds more."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, compression="zstd")
