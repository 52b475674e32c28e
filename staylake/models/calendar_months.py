"""Calendar availability stored compactly as monthly bitmasks of open and closed days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.feeds import FILE_ORDER
from staylake.functions.dates import month_start
from staylake.models.staging import CALENDAR_STAGING, CALENDAR_GRAIN, LISTING_GRAIN
from staylake.operators.day_sets import collect_day_mask
from staylake.operators.dedup import keep_first
from staylake.operators.joins import all_not_null


def monthly_availability_masks(raw_calendar: DataFrame) -> DataFrame:
    """Return `open` and `closed` day bitmasks per listing, snapshot and month, using each night's first row.

    Matches the availability in `calendar_nights` without shuffling one row per night. Files list nights
    in order, so a month's records form a strip: a group with constant row number minus day (gaps and
    islands). A strip contains each day at most once, and two strips have the same relative file order
    on every day they share. Deduplication can therefore work on whole strips. Out-of-order rows only
    produce shorter strips.
    """
    month_keys = [*LISTING_GRAIN, "month_start"]
    strips = (
        CALENDAR_STAGING.accepted(raw_calendar)
        .filter(all_not_null(*CALENDAR_GRAIN))
        .withColumn("month_start", month_start("calendar_date"))
        .withColumn("_file_row", F.col("_file_row") - F.dayofmonth("calendar_date"))
        .groupBy(*month_keys, *FILE_ORDER)
        .agg(
            collect_day_mask("calendar_date").alias("days"),
            collect_day_mask("calendar_date", "is_available").alias("open"),
            collect_day_mask("calendar_date", "NOT is_available").alias("closed"),
        )
    )
    # Among strips covering the same days, only the first affects the result. Deduplicating leaves few
    # rows even for a heavily duplicated listing, so each listing fits in one partition from here on.
    strips = keep_first(
        strips, [*month_keys, "days"], FILE_ORDER, [*FILE_ORDER, "open", "closed"]
    )
    preceding_window = (
        Window.partitionBy(*month_keys)
        .orderBy(*FILE_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        strips.repartition("listing_id")
        .withColumn("covered", F.zeroifnull(F.bit_or("days").over(preceding_window)))
        .groupBy(*month_keys)
        .agg(
            F.expr("bit_or(open & ~covered) AS open"),
            F.expr("bit_or(closed & ~covered) AS closed"),
        )
    )


def with_previous_calendar(monthly_masks: DataFrame, *columns: str) -> DataFrame:
    """Add `was_open` and `was_closed` from the listing's `previous_snapshot`, keeping only months in both.

    Previous values of any extra `columns` are added as `was_<column>`.
    """
    snapshot_rank = F.dense_rank().over(
        Window.partitionBy("listing_id").orderBy("snapshot_date")
    )
    month_window = Window.partitionBy("listing_id", "month_start").orderBy(
        "snapshot_date"
    )
    lag_columns = {
        "_previous_edition": "_edition",
        "previous_snapshot": "snapshot_date",
    }
    lag_columns |= {f"was_{column}": column for column in ("open", "closed", *columns)}
    return (
        monthly_masks.withColumn("_edition", snapshot_rank)
        .withColumns(
            {
                name: F.lag(column).over(month_window)
                for name, column in lag_columns.items()
            }
        )
        .filter("_previous_edition = _edition - 1")
        .drop("_edition", "_previous_edition")
    )
