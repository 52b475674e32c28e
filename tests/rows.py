"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from staylake.feeds import Feed
from staylake.models.star import Star
from staylake.operators.frames import create_local_df
from staylake.sources.landing import Landing

JAN = date(2025, 1, 15)
FEB = date(2025, 2, 15)
MAR = date(2025, 3, 15)
CLOCK = datetime(2025, 4, 1)


def make_raw_row(snapshot: date | None, **values: object) -> dict:
    """Build a raw row for a snapshot, converting non-null payload values to strings."""
    folder = f"dt={snapshot}" if snapshot else "manual"
    raw_values = {
        k: v if v is None or k.startswith("_") else str(v) for k, v in values.items()
    }
    return {"_source_file": f"feed/{folder}/a.csv.gz", **raw_values}


def make_full_year_calendar(*snapshots: date, listing_count: int = 10) -> list[dict]:
    """Build raw calendar rows covering 365 nights for each listing in each snapshot."""
    return [
        make_raw_row(
            snapshot,
            listing_id=listing_id,
            date=snapshot + timedelta(offset),
            available="tf"[offset % 2],
            price=80,
        )
        for snapshot in snapshots
        for listing_id in range(listing_count)
        for offset in range(365)
    ]


def raw(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    rows_with_lineage = (
        {"_file_row": row_number, "_loaded_at": CLOCK, **row}
        for row_number, row in enumerate(rows, 1)
    )
    return create_local_df(spark, feed.raw_schema, rows_with_lineage)


def make_star_schema(spark: SparkSession, **rows_by_feed: list[dict]) -> Star:
    return Star(
        spark,
        lambda feed: raw(spark, feed, rows_by_feed.get(feed.name, [])),
        CLOCK.date(),
    )


def deliver(landing: Landing, contents_by_path: Mapping[str, str]) -> None:
    landing.deliver(
        create_local_df(
            landing.spark, "path string, body string", contents_by_path.items()
        ).coalesce(1)
    )


def row_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or rows.columns).collect()
    return Counter(map(tuple, rows))


def rounded_multiset(df: DataFrame) -> Counter:
    """Return a `row_multiset` with doubles rounded to six decimal places."""
    return row_multiset(
        [round(value, 6) if isinstance(value, float) else value for value in row]
        for row in df.collect()
    )
