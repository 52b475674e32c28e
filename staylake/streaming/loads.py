"""Continuous loads that ingest files into the raw tables as they arrive in the landing zone."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.feeds import Feed
from staylake.functions.dates import utc_now
from staylake.ingest import ledger
from staylake.ingest.loader import OnError, stage_load
from staylake.operators.frames import union_with_tag
from staylake.sources.landing import Landing
from staylake.sources.raw_tables import RAW_TABLES, create_raw_tables
from staylake.sources.warehouse import StagedChange, Warehouse
from staylake.streaming.models import StreamingModel
from staylake.streaming.sink import start_sink

# Identifies continuous loads in the load log.
LOADER = "continuous"


def start_load(
    warehouse: Warehouse,
    landing: Landing,
    feed: Feed,
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
    live: Sequence[StreamingModel] = (),
) -> StreamingQuery:
    """Start ingesting a feed's folder. A malformed file is logged and skipped entirely, without blocking others.

    On each trigger, Spark tasks list the folder, and files not yet in the load log go through a regular
    load. Spark's file source could track that state too, but it ignores some file names. Each name is
    attempted only once, so a file that is corrected in place needs a bulk load or a reload.

    The `live` models that read this feed are updated in the same commit as the raw table. They also
    pick up any changes that bulk loads, reloads and withdrawals have made since their last update.
    """

    def stage_batch(_trigger_df: DataFrame) -> list[StagedChange]:
        attempted_df = (
            ledger.read_load_log(warehouse)
            .filter(F.col("loader") == LOADER)
            .selectExpr("file_name AS path")
        )
        new_files_df = landing.data_files(feed).join(attempted_df, "path", "left_anti")
        load = stage_load(
            warehouse,
            landing,
            feed,
            new_files_df,
            clock(),
            loader=LOADER,
            on_error=OnError.SKIP_FILE,
        )
        changes = list(load) if load.log.added else []
        for model in live:
            if model.staging.feed == feed:
                changes += model.catch_up(
                    warehouse, warehouse.folders(RAW_TABLES[feed]) + load.rows.added
                )
        return changes

    create_raw_tables(warehouse)
    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_sink(trigger_df, warehouse, f"watch_{feed.name}", stage_batch, every)


def _get_load_state(query: StreamingQuery) -> str:
    if query.isActive:
        return "running"
    return "failed" if query.exception() else "stopped"


def load_status(
    warehouse: Warehouse, landing: Landing, queries: Mapping[Feed, StreamingQuery]
) -> DataFrame:
    """Return one row per load with its state, pending file count and ingestion totals.

    `last_file` is the most recently arrived file in the load's latest batch.
    """
    is_continuous_load = F.col("loader") == LOADER
    attempts_df = (
        ledger.read_load_log(warehouse)
        .groupBy(F.col("file_name").alias("path"))
        .agg(
            F.bool_or(F.col("status") == ledger.LOADED).alias("is_loaded"),
            F.max(F.when(is_continuous_load, F.col("last_load_time"))).alias(
                "taken_at"
            ),
            F.sum(F.when(is_continuous_load, F.col("row_count"))).alias("rows"),
        )
    )
    status_by_feed = {
        feed.name: landing.data_files(feed)
        .join(attempts_df, "path", "left")
        .selectExpr(
            f"'{_get_load_state(query)}' AS state",
            "count_if(taken_at IS NULL AND is_loaded IS NOT TRUE) AS pending_files",
            "count_if(taken_at IS NOT NULL AND is_loaded) AS loaded_files",
            "count_if(taken_at IS NOT NULL AND NOT is_loaded) AS failed_files",
            "coalesce(sum(rows), 0) AS loaded_rows",
            "max_by(path, (taken_at, modified_at, path)) FILTER (WHERE taken_at IS NOT NULL) AS last_file",
            "max(taken_at) AS last_load_time",
        )
        for feed, query in queries.items()
    }
    return union_with_tag("feed", status_by_feed)
