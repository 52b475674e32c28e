"""Raw warehouse tables, stored as strings and partitioned by snapshot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import FEEDS, Feed
from staylake.functions.dates import date_literal
from staylake.functions.parsing import snapshot_date_from_path, extract_snapshot_dates
from staylake.operators.frames import create_empty_df, evaluate_once
from staylake.session import run_concurrently
from staylake.sources.warehouse import PartitionFilter, Table, Warehouse

# Holds the dates in a row's source path, nearly always just one. Keeping all of them in the partition
# value allows a snapshot to be deleted without scanning any rows.
PARTITION_COLUMN = "dt"
_SEPARATOR = "_"


def _with_partition(raw: DataFrame) -> DataFrame:
    return raw.withColumn(
        PARTITION_COLUMN,
        F.array_join(extract_snapshot_dates("_source_file"), _SEPARATOR),
    )


# One task reads a whole row group, and Parquet's default size would hold a hundred million calendar rows.
_ROW_GROUP_OPTIONS = (("parquet.block.row.count.limit", "1000000"),)
RAW_TABLES = {
    feed: Table(
        "raw", feed.name, PARTITION_COLUMN, _with_partition, options=_ROW_GROUP_OPTIONS
    )
    for feed in FEEDS
}


def with_snapshot_date(raw: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Select `columns` and a derived `snapshot_date`, which supports partition pruning on stored tables."""
    if PARTITION_COLUMN in raw.columns:
        first_date_expr = f"if({PARTITION_COLUMN} >= '0001', try_cast(left({PARTITION_COLUMN}, 10) AS date), NULL)"
        return raw.selectExpr(*columns, f"{first_date_expr} AS snapshot_date")
    dated_df = raw.withColumn("snapshot_date", snapshot_date_from_path("_source_file"))
    return evaluate_once(
        dated_df.selectExpr(*columns, "snapshot_date"), "snapshot_date"
    )


def count_rows_by_snapshot(raw: DataFrame) -> dict[date | None, int]:
    """Count raw rows per snapshot, with undated rows under None. The result has at most one entry per day."""
    counts_df = raw.groupBy(
        PARTITION_COLUMN if PARTITION_COLUMN in raw.columns else "_source_file"
    ).count()
    return dict(
        with_snapshot_date(counts_df, ["count"])
        .groupBy("snapshot_date")
        .sum("count")
        .collect()
    )


def filter_since_snapshot(raw: DataFrame, start_date: date) -> DataFrame:
    """Return the rows with a snapshot date on or after `start_date`."""
    dated_df = with_snapshot_date(raw, raw.columns)
    return dated_df.filter(F.col("snapshot_date") >= date_literal(start_date)).drop(
        "snapshot_date"
    )


def snapshot_partition_filter(snapshot_date: date) -> PartitionFilter:
    """Return a filter matching the partitions of rows whose source path contains `dt=<snapshot_date>`."""
    return lambda partition_value: snapshot_date.isoformat() in (
        partition_value or ""
    ).split(_SEPARATOR)


def filter_by_snapshot_path(raw: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the rows whose source path contains `dt=<snapshot_date>`."""
    if PARTITION_COLUMN in raw.columns:
        return raw.filter(F.col(PARTITION_COLUMN).contains(snapshot_date.isoformat()))
    return raw.filter(F.col("_source_file").contains(f"dt={snapshot_date.isoformat()}"))


def create_raw_tables(warehouse: Warehouse) -> None:
    """Create any raw tables that do not yet exist in the warehouse."""
    staged_tables = [
        warehouse.stage_create(table, create_empty_df(warehouse.spark, feed.raw_schema))
        for feed, table in RAW_TABLES.items()
        if not warehouse.exists(table)
    ]
    if staged_tables:
        warehouse.publish(*staged_tables)


def import_raw_tables(
    warehouse: Warehouse, raw: Mapping[Feed, DataFrame], append: bool = False
) -> None:
    """Copy externally loaded rows into the raw tables, overwriting them unless `append` is set."""
    stage_write = warehouse.stage_append if append else warehouse.stage_replace
    steps = (partial(stage_write, RAW_TABLES[feed], df) for feed, df in raw.items())
    warehouse.publish(*run_concurrently(warehouse.spark, *steps))
