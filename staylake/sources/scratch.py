"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from staylake.sources.folders import HadoopFolder, TempFolder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Each application's working folder, keyed by application ID and scratch root.
_working_folders: dict[tuple[str, str], TempFolder] = {}

# The storage location of each DataFrame returned by `materialize`.
_materialized_paths: WeakKeyDictionary[DataFrame, tuple[TempFolder, str]] = (
    WeakKeyDictionary()
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def _get_working_folder(spark: SparkSession) -> TempFolder:
    scratch_root = _get_scratch_root(spark)
    key = (spark.sparkContext.applicationId, scratch_root)
    if key not in _working_folders:
        folder = HadoopFolder(spark, scratch_root).new_subfolder("staylake-")
        folder.remove_on_exit()
        _working_folders[key] = folder
    return _working_folders[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`. It is cleared when the application ends."""
    return f"{_get_working_folder(spark).url}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to shared storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the result
    supports column pruning, and its actual size tells Spark whether it can be broadcast.
    """
    spark = df.sparkSession
    folder = _get_working_folder(spark)
    name = f"rows-{uuid4().hex}"
    df.write.parquet(f"{folder.url}/{name}")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder.url}/{name}")
    _materialized_paths[materialized_df] = folder, name
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete results of `materialize` before the application exits. They must not be read afterwards."""
    for df in materialized_dfs:
        folder, name = _materialized_paths.pop(df)
        folder.remove(name)
