"""Readers for a dataset directory containing one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from kithscope import schemas
from kithscope.operators.clustering.centres import Centres, get_initial_centres
from kithscope.sources.inputs import read_table

TABLE_SCHEMAS = {
    "user_profiles": schemas.PROFILES,
    "follow_edges": schemas.FOLLOWS,
    "activity_log": schemas.ACTIVITY,
    "data_points": schemas.POINTS,
    "start_centres": schemas.START_CENTRES,
    "profile_lines": schemas.LINES,
    "follow_lines": schemas.LINES,
    "activity_lines": schemas.LINES,
    "point_lines": schemas.LINES,
    "centre_lines": schemas.LINES,
}


def paths(data_dir: str, *tables: str) -> list[str]:
    return [f"{data_dir}/{table}.parquet" for table in tables]


def read(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [
        read_table(spark, path, TABLE_SCHEMAS[table])
        for table, path in zip(tables, paths(data_dir, *tables))
    ]


def start(spark: SparkSession, data_dir: str, set_name: str) -> Centres:
    return get_initial_centres(*read(spark, data_dir, "start_centres"), set_name)
