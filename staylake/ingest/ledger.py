"""The load log, with one row per file load attempt. Loaders use it to identify new files."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import timestamp_ntz_literal
from staylake.operators.frames import create_empty_df
from staylake.sources.dataset import LOAD_LOG_SCHEMA
from staylake.sources.warehouse import StagedChange, Table, Warehouse

LOAD_LOG = Table("audit", "load_log")

# Entries written by this library also record the loader type and the file's name in storage.
_SCHEMA = f"{LOAD_LOG_SCHEMA}, loader string, stored_name string"
EMPTY_LOG_CHANGE = StagedChange(LOAD_LOG, _SCHEMA)

# Status values recorded for a load attempt.
LOADED = "Loaded"
FAILED = "Load failed"
SKIPPED = "Load skipped"


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return the warehouse's load log, or an empty DataFrame if it does not exist yet."""
    if warehouse.exists(LOAD_LOG):
        return warehouse.read(LOAD_LOG)
    return create_empty_df(warehouse.spark, _SCHEMA)


def import_load_log(
    warehouse: Warehouse, load_log: DataFrame, append: bool = False
) -> None:
    """Import an external load log, overwriting the warehouse's log unless `append` is set."""
    entries = create_empty_df(warehouse.spark, _SCHEMA).unionByName(
        load_log, allowMissingColumns=True
    )
    stage_write = warehouse.stage_append if append else warehouse.stage_replace
    warehouse.publish(stage_write(LOAD_LOG, entries))


def pending_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return files that have never been loaded. Failed and skipped attempts do not count as loads."""
    loaded_paths = load_log.filter(F.col("status") == LOADED).selectExpr(
        "file_name AS path"
    )
    return files.join(loaded_paths, "path", "left_anti")


def build_log_entries(
    load_results: DataFrame, loader: str, clock: datetime
) -> DataFrame:
    """Build load log entries from file validation results that have been assigned a `status`.

    Ids are hashed rather than sequential so that loads can run concurrently.
    """
    return load_results.select(
        F.xxhash64(F.lit(uuid4().hex), "path").alias("load_id"),
        F.col("path").alias("file_name"),
        F.upper("feed").alias("table_name"),
        "status",
        F.expr(f"if(status = '{LOADED}', records, 0)").alias("row_count"),
        F.col("records").alias("row_parsed"),
        F.col("message").alias("first_error_message"),
        timestamp_ntz_literal(clock).alias("last_load_time"),
        F.lit(loader).alias("loader"),
        "stored_name",
    )
