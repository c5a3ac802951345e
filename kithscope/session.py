"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def create_session_builder(app_name: str = "kithscope") -> SparkSession.Builder:
    """A builder that leaves master, sizing and ``spark.checkpoint.dir`` to the cluster's settings."""
    return (
        SparkSession.builder.appName(app_name)
        # Recording the Python call site of every column expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Iterative jobs and report suites exceed the default codegen cache size of 100 classes.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


def create_local_session(
    cores: int | str = "*", driver_memory: str = "8g"
) -> SparkSession:
    """Create a local session with minimal logging for development and tests."""
    spark = (
        create_session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def spark_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config inside a ``with`` block and restore it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
