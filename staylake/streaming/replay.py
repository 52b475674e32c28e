"""Replay historical data through the streaming jobs to backfill their tables or to test them.

Data is delivered in time slices. The job stops after each slice and restarts from its checkpoint
for the next, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import Feed
from staylake.functions.dates import timestamp_ntz_literal
from staylake.sources.landing import Landing
from staylake.sources.scratch import scratch_path
from staylake.sources.warehouse import Warehouse
from staylake.streaming.loads import start_load
from staylake.streaming.models import StreamingModel

# Calendar data compresses so well that millions of rows fit in one row group, which only one task can read.
INBOX_FILE_ROWS = 500_000


def split_by_time(df: DataFrame, time_column: str, num_slices: int) -> list[DataFrame]:
    """Split `df` on a non-null time column into up to `num_slices` chronological slices of similar size."""
    fractions = [i / num_slices for i in range(1, num_slices + 1)]
    quantiles = (
        df.agg(F.percentile_approx(time_column, fractions, 100)).first()[0] or []
    )
    slices = []
    for boundary in sorted(set(quantiles[:-1])):
        slices.append(df.filter(F.col(time_column) <= timestamp_ntz_literal(boundary)))
        df = df.filter(F.col(time_column) > timestamp_ntz_literal(boundary))
    return [*slices, df]


def replay_rows(
    raw_df: DataFrame, warehouse: Warehouse, model: StreamingModel, num_slices: int = 3
) -> None:
    """Replay a raw table through a streaming model in load-time order."""
    source_dir = scratch_path(warehouse.spark, "inbox")
    for slice_df in split_by_time(
        raw_df.select(model.staging.raw_columns), "_loaded_at", num_slices
    ):
        slice_df.write.mode("append").option(
            "maxRecordsPerFile", INBOX_FILE_ROWS
        ).parquet(source_dir)
        stream_df = warehouse.spark.readStream.schema(slice_df.schema).parquet(
            source_dir
        )
        model.start(warehouse, stream_df).awaitTermination()


def replay_arrivals(
    files_df: DataFrame,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    clock: datetime,
    num_slices: int = 2,
) -> None:
    """Deliver archived files to a landing zone in arrival order, running the feeds' loads concurrently."""
    landing = Landing.temporary(warehouse.spark)
    for slice_df in split_by_time(files_df, "modified_at", num_slices):
        landing.deliver(slice_df)
        queries = [
            start_load(warehouse, landing, feed, lambda: clock) for feed in feeds
        ]
        for query in queries:
            query.awaitTermination()
