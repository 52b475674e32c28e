"""Availability and booking metrics derived from listing calendars.

The calendar is by far the largest table, so it is always pre-aggregated per listing and snapshot
before being joined to dimensions. `calendar` may be the staged calendar or the stored fact table,
and `monthly_masks` is the output of `monthly_availability_masks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions.dates import month_start
from staylake.functions.measures import total_cents
from staylake.models.calendar_months import with_previous_calendar
from staylake.models.dimensions import join_dim_date
from staylake.models.pricing import PEER_GROUP
from staylake.models.staging import LISTING_GRAIN
from staylake.operators.day_sets import find_day_ranges
from staylake.operators.joins import null_safe_join, lookup_join, point_in_time_join
from staylake.operators.quantiles import exact_median
from staylake.sources.scratch import materialize


def availability_rollup(calendar: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Aggregate availability and price by snapshot, neighbourhood and room type, with both levels of subtotals."""
    listing_totals = (
        calendar.filter("snapshot_date IS NOT NULL")
        .groupBy(*LISTING_GRAIN)
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_available").alias("available"),
            F.count("is_available").alias("flagged"),
            total_cents("price").alias("cents"),
            F.count("price").alias("priced"),
        )
    )
    level_expr = "CASE grouping_id() WHEN 0 THEN 'room_type' WHEN 1 THEN 'neighbourhood' ELSE 'snapshot' END"
    keys = ["snapshot_date", *PEER_GROUP]
    totals = (
        point_in_time_join(
            listing_totals, dim_listing, "listing_id", "snapshot_date", PEER_GROUP
        )
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.expr(level_expr).alias("level"),
            F.sum("rows").alias("row_count"),
            # Pre-aggregation leaves one row per listing and snapshot, so no distinct count is needed.
            F.count("listing_id").alias("listing_count"),
            F.try_divide(F.sum("available"), F.sum("flagged")).alias("available_share"),
            F.try_divide(F.sum("cents"), F.sum("priced") * 100).alias("avg_price"),
        )
    )
    return totals.select(
        "snapshot_date", "level", *totals.drop("snapshot_date", "level").columns
    )


def weekend_rates_by_host_status(
    calendar: DataFrame,
    listing_snapshots: DataFrame,
    dim_host: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Compute availability and median price by snapshot, month, weekend flag and superhost status."""
    period_cols = ["year", "month_num", "is_weekend"]
    keys = ["snapshot_date", *period_cols, "is_superhost"]
    price_counts = (
        join_dim_date(
            calendar.filter("snapshot_date IS NOT NULL"), dim_date, "calendar_date"
        )
        .groupBy(*LISTING_GRAIN, *period_cols, "price")
        .agg(F.count("*").alias("count"), F.count_if("is_available").alias("available"))
    )
    host_status = point_in_time_join(
        listing_snapshots, dim_host, "host_id", "snapshot_date", ["is_superhost"]
    )
    histogram = materialize(
        lookup_join(
            price_counts,
            host_status.select(*LISTING_GRAIN, "is_superhost"),
            LISTING_GRAIN,
        )
        .groupBy(*keys, "price")
        .agg(F.sum("count").alias("count"), F.sum("available").alias("available"))
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        F.sum("available").alias("available_rows"),
        F.expr("sum(if(price IS NULL, 0, count))").alias("priced_rows"),
    )
    return null_safe_join(
        totals, exact_median(histogram, keys, "price"), keys, "left"
    ).select(
        *totals.columns, F.col("median").cast("decimal(11,3)").alias("median_price")
    )


def _aggregate_pickup(monthly_masks: DataFrame, *keys: Column | str) -> DataFrame:
    mask_exprs = {
        "nights_compared": "(was_open | was_closed) & (open | closed)",
        "open_before": "was_open & (open | closed)",
        "newly_closed": "was_open & closed",
        "reopened": "was_closed & open",
    }
    return (
        with_previous_calendar(monthly_masks)
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"sum(bit_count({mask_expr})) AS {name}")
                for name, mask_expr in mask_exprs.items()
            )
        )
        .filter("nights_compared > 0")
        .withColumn("pickup_rate", F.try_divide("newly_closed", "open_before"))
    )


def booking_pickup(monthly_masks: DataFrame) -> DataFrame:
    """Count the nights that closed or reopened since each listing's previous calendar snapshot."""
    return _aggregate_pickup(monthly_masks, *LISTING_GRAIN, "previous_snapshot")


def booking_curve(monthly_masks: DataFrame) -> DataFrame:
    """Aggregate pickup across listings per snapshot pair, by lead time in calendar months from the later snapshot.

    A listing that skipped a snapshot had more time to get booked, so its nights are grouped separately.
    """
    months_ahead = F.months_between("month_start", month_start("snapshot_date")).cast(
        "int"
    )
    return _aggregate_pickup(
        monthly_masks,
        "snapshot_date",
        "previous_snapshot",
        months_ahead.alias("months_ahead"),
    )


def unavailable_night_runs(monthly_masks: DataFrame) -> DataFrame:
    """Find runs of consecutive unavailable nights in each calendar. A run is likely a booking or a host block."""
    return find_day_ranges(monthly_masks, LISTING_GRAIN, "closed").selectExpr(
        *LISTING_GRAIN,
        "first_day AS run_start",
        "last_day AS run_end",
        "datediff(last_day, first_day) + 1 AS nights",
        "datediff(first_day, snapshot_date) AS lead_days",
    )
