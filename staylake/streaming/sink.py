"""An exactly-once streaming sink that writes to any number of warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from staylake.operators.frames import create_empty_df, schema_to_ddl
from staylake.sources.warehouse import StagedChange, Warehouse


def start_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    stage_batch: Callable[[DataFrame], Sequence[StagedChange]],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the changes from `stage_batch` atomically with each batch ID.

    Spark replays the last batch after a failure, so the batch ID is used to skip it if it was already
    published. The checkpoint is stored in the warehouse so that the two cannot get out of sync.

    With an interval such as `every="5 minutes"`, the stream keeps running. Without one, it processes
    the available data and stops.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.last_batch(stream_name):
            # Rebind the batch to the warehouse's session; a union uses the session of its left side. Each
            # stream has its own session, which would start separate Python workers and may have AQE disabled.
            df = create_empty_df(warehouse.spark, schema_to_ddl(batch_df)).union(
                batch_df
            )
            if changes := stage_batch(df):
                warehouse.publish(*changes, batch=(stream_name, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(publish_batch).trigger(**trigger)
    return writer.start(
        checkpointLocation=f"{warehouse.root.url}/streams/{stream_name}"
    )
