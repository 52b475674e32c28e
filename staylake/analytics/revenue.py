"""Revenue estimates and aggregates derived from estimated occupancy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import date_literal
from staylake.models.occupancy import LISTING_MONTH_KEY
from staylake.operators.history import with_validity_interval
from staylake.operators.joins import (
    all_not_null,
    current_version_join,
    point_in_time_join,
)


def _with_month_end_value(
    listing_months: DataFrame, listing_snapshots: DataFrame, column: str, how: str
) -> DataFrame:
    """Add each listing's latest non-null `column` as of month end, falling back to its earliest non-null value."""
    is_first = (
        F.row_number().over(Window.partitionBy("listing_id").orderBy("snapshot_date"))
        == 1
    )
    value_history = with_validity_interval(
        listing_snapshots.filter(all_not_null(column)), "listing_id"
    ).withColumn(
        "valid_from",
        F.when(is_first, date_literal(date.min)).otherwise(F.col("valid_from")),
    )
    return point_in_time_join(
        listing_months,
        value_history,
        "listing_id",
        F.last_day("month_start"),
        [column],
        how,
    )


def est_revenue_with_fallback(
    est_occupancy: DataFrame, listing_snapshots: DataFrame
) -> DataFrame:
    """Estimate revenue from the calendar price, falling back to the listing price as newer calendars have none."""
    listing_months = est_occupancy.filter(all_not_null(*LISTING_MONTH_KEY))
    return (
        _with_month_end_value(listing_months, listing_snapshots, "price", "left")
        .withColumn("nightly_price", F.expr("coalesce(avg_price, double(price))"))
        .selectExpr(
            *LISTING_MONTH_KEY,
            "review_rate",
            "est_occupancy",
            "nightly_price",
            """CASE WHEN avg_price IS NOT NULL THEN 'calendar'
                    WHEN price IS NOT NULL THEN 'listing'
                    ELSE 'none' END AS price_source""",
            "est_occupancy * days_in_month * zeroifnull(nightly_price) AS est_revenue",
        )
    )


def host_year_revenue(revenue: DataFrame, listing_snapshots: DataFrame) -> DataFrame:
    """Aggregate revenue by host and year, attributing each month to the listing's host as of month end."""
    return (
        _with_month_end_value(revenue, listing_snapshots, "host_id", "inner")
        .groupBy("host_id", F.year("month_start").alias("year"), "review_rate")
        .agg(
            F.count_distinct("listing_id").alias("listing_count"),
            F.count("*").alias("listing_months"),
            F.avg("est_occupancy").alias("avg_occupancy"),
            F.sum("est_revenue").alias("est_revenue"),
        )
    )


def neighbourhood_month_occupancy(
    est_occupancy: DataFrame, dim_listing: DataFrame
) -> DataFrame:
    """Aggregate estimated occupancy by neighbourhood and month, over the listings reviewed in that month."""
    listing_months = est_occupancy.filter(all_not_null(*LISTING_MONTH_KEY))
    return (
        current_version_join(
            listing_months, dim_listing, "listing_id", ["neighbourhood"]
        )
        .groupBy("neighbourhood", "month_start", "review_rate")
        .agg(
            F.count("*").alias("reviewed_listings"),
            F.sum("reviews_in_month").alias("reviews"),
            F.avg("est_occupancy").alias("avg_occupancy"),
            F.sum("est_revenue").alias("est_revenue"),
        )
    )
