"""Load files from the landing zone into the raw tables.

Every file is fully validated before any of its rows are stored. Rows and log entries are published
together, so an interrupted load can be rerun without losing or duplicating a file.
Loads of different feeds may run concurrently, but only one per feed.
"""

from __future__ import annotations

from datetime import datetime
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import Feed
from staylake.ingest import ledger
from staylake.operators.joins import null_safe_join
from staylake.sources.landing import Landing, distribute_by_size
from staylake.sources.raw_tables import RAW_TABLES, create_raw_tables
from staylake.sources.scratch import materialize, release
from staylake.sources.warehouse import StagedChange, Warehouse

# Target gzipped bytes per task, when there is enough input to reach the default parallelism.
_TASK_BYTES = 32 << 20


class OnError(Enum):
    """Which files are skipped along with an invalid file: those with the same value of this SQL expression."""

    SKIP_FILE = None
    ABORT_FOLDER = "regexp_extract(path, '(?s)(.*)/')"
    ABORT_LOAD = "feed"


class StagedLoad(NamedTuple):
    """The raw rows and the log entries of a load, written but not yet published."""

    rows: StagedChange
    log: StagedChange


def stage_load(
    warehouse: Warehouse,
    landing: Landing,
    feed: Feed,
    files: DataFrame,
    clock: datetime,
    *,
    loader: str,
    on_error: OnError,
    force: bool = False,
) -> StagedLoad:
    """Validate and stage the pending files in `files`, or all of them if `force` is set."""
    if not force:
        files = ledger.pending_files(files, ledger.read_load_log(warehouse))
    # Materialize the file listing so retried tasks see the same input, even if new files arrive.
    files = materialize(files)
    file_count, total_bytes = files.selectExpr(
        "count(*)", "coalesce(sum(stored_bytes), 0)"
    ).first()
    num_tasks = min(
        file_count,
        max(
            total_bytes // _TASK_BYTES, warehouse.spark.sparkContext.defaultParallelism
        ),
    )
    if not file_count:
        release(files)
        return StagedLoad(
            StagedChange(RAW_TABLES[feed], warehouse.schema(RAW_TABLES[feed])),
            ledger.EMPTY_LOG_CHANGE,
        )

    validation_results = materialize(
        landing.inspect(distribute_by_size(files, "stored_bytes", num_tasks))
    )
    log_entries = ledger.build_log_entries(
        _with_load_status(validation_results, on_error), loader, clock
    )
    staged_log = warehouse.stage_append(ledger.LOAD_LOG, log_entries)
    release(files, validation_results)

    accepted_files = (
        warehouse.added_rows(staged_log)
        .filter("row_count > 0")
        .withColumnRenamed("file_name", "path")
    )
    rows = landing.read(
        distribute_by_size(accepted_files, "row_count", num_tasks), feed, clock
    )
    return StagedLoad(warehouse.stage_append(RAW_TABLES[feed], rows), staged_log)


def _with_load_status(results: DataFrame, on_error: OnError) -> DataFrame:
    if on_error.value:
        results = results.withColumn("scope", F.expr(on_error.value))
        first_failures = (
            results.filter("problem IS NOT NULL")
            .groupBy("scope")
            .agg(F.min("path").alias("culprit"))
        )
        results = null_safe_join(results, first_failures, ["scope"], "left")
    else:
        results = results.withColumn("culprit", F.lit(None))
    status = (
        F.when(F.isnotnull("problem"), ledger.FAILED)
        .when(F.isnotnull("culprit"), ledger.SKIPPED)
        .otherwise(ledger.LOADED)
    )
    return results.withColumns(
        {
            "status": status,
            "message": F.expr("coalesce(message, 'Held back by ' || culprit)"),
        }
    )


def bulk_load(
    warehouse: Warehouse,
    landing: Landing,
    feed: Feed,
    clock: datetime,
    on_error: OnError = OnError.ABORT_FOLDER,
    force: bool = False,
) -> DataFrame:
    """Append a feed's new files to its raw table, and return the new load log entries.

    By default each folder, which holds one snapshot, is loaded atomically.
    """
    create_raw_tables(warehouse)
    files = landing.data_files(feed)
    staged_load = stage_load(
        warehouse,
        landing,
        feed,
        files,
        clock,
        loader="bulk",
        on_error=on_error,
        force=force,
    )
    warehouse.publish(*staged_load)
    return warehouse.added_rows(staged_load.log)
