"""Deduplication and latest-snapshot filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import date_literal


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the `value_columns` of the first row by `order_by`, plus any `aggregates`.

    Uses an aggregation rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle. All values come from the same row, including nulls.
    """
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("_first")
    deduped_df = df.groupBy(*keys).agg(first_row, *aggregates)
    return deduped_df.select(
        ["_first.*" if name == "_first" else name for name in deduped_df.columns]
    )


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Filter to the latest `snapshot_date`. The date is collected first to enable partition pruning."""
    latest_date = df.agg(F.max("snapshot_date")).first()[0]
    return (
        df.filter(F.col("snapshot_date") == date_literal(latest_date))
        if latest_date
        else df.limit(0)
    )
