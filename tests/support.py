"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithscope import schemas
from kithscope.plans.shapes import create_local_df
from kithscope.queries.dataset import TABLE_SCHEMAS
from kithscope.session import spark_settings


def write_parquet(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )
    return str(path)


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def write_lines(path: Path, *lines: str, end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read all lines from a text output directory in part-file order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def make_follows_df(spark: SparkSession, edges: Iterable[tuple]) -> DataFrame:
    return create_local_df(
        spark, [(n, *edge, n, None) for n, edge in enumerate(edges)], schemas.FOLLOWS
    )


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = conn.sql(statement)
        return list(result.columns), result.fetchall()


def _row_sort_key(row: tuple) -> list:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(non_floats),
        [
            float(f"{value:.7g}")
            for value in row
            if isinstance(value, float) and not math.isnan(value)
        ],
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    columns, rows = run_sql(statement, data_dir)
    assert actual.columns == columns
    assert_rows_equal(actual, rows)


def without_broadcasts(spark: SparkSession) -> AbstractContextManager:
    """Disable automatic broadcast joins so that small tables exercise the large-table code paths."""
    return spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
