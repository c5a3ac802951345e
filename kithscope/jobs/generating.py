"""Synthetic data generation."""

from pyspark.sql import DataFrame, SparkSession

from kithscope.sources import synthetic
from kithscope.sources.sinks import COMMA, write_table, write_text


def generate(
    spark: SparkSession,
    table: str,
    rows: int,
    output: str,
    *,
    users: int = 200_000,
    seed: int = 0,
    text: bool = False,
) -> DataFrame:
    """Write synthetic profiles, follows, activity or points as Parquet or comma-separated text."""
    generators = {
        "profiles": lambda: synthetic.generate_profiles(spark, rows, seed),
        "follows": lambda: synthetic.generate_follows(spark, rows, users, seed),
        "activity": lambda: synthetic.generate_activity(
            spark, rows, users, users, seed
        ),
        "points": lambda: synthetic.generate_points(spark, rows, seed),
    }
    if table not in generators:
        raise ValueError(
            f"cannot generate {table!r}; choose from {', '.join(generators)}"
        )
    df = generators[table]()
    if not text:
        return write_table(df, output)
    bigint_casts = {
        name: df[name].cast("bigint")
        for name, data_type in df.dtypes
        if data_type == "double"
    }
    write_text(df.withColumns(bigint_casts), output, COMMA, replace=True)
    return df
