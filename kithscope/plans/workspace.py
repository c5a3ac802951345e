"""Intermediate tables materialized in the shared checkpoint directory so that they survive executor loss."""

import io
import tempfile
import threading
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from kithscope.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = (
    WeakKeyDictionary()
)
_applications_with_package: set[str] = set()
_lock = threading.RLock()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kithscope-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        root = _get_checkpoint_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            _application_folders[key] = files.TemporaryFolder(
                spark, root, "kithscope"
            ).path
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """An unused path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return f"{_get_application_folder(spark)}/{files.generate_unique_name(prefix)}"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors. Skipped if imported from an archive, which is already distributed."""
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _applications_with_package or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        files.create(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _applications_with_package.add(app_id)


def materialize(rows: DataFrame, **write_options: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The files are kept until `release` or application exit.

    This truncates the lineage like ``checkpoint()``. Parquet also provides compression and column
    pruning, and gives the optimizer the actual size instead of an estimate from the upstream plan.
    """
    spark = rows.sparkSession
    folder = files.TemporaryFolder(spark, _get_application_folder(spark), "table")
    path = f"{folder.path}/rows"
    writer = rows.write.options(**write_options)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _table_folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must no longer be in use. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            folder.remove()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block, so long-running jobs do not leak files."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release(materialized_df)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialized_df, observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(rows, n=count("*"))
    return materialized_df, metrics["n"]
