"""Occupancy and revenue, estimated from reviews.

Calendar data does not distinguish booked nights from blocked ones. A review confirms a stay, so
bookings are estimated from review counts under several assumed review rates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import days_in_month, month_start
from staylake.functions.measures import mean_price
from staylake.models.staging import CALENDAR_GRAIN
from staylake.operators.day_sets import collect_day_mask
from staylake.operators.joins import all_not_null

# Model assumptions: the fractions of stays that result in a review, the minimum length of a
# typical stay in nights, and the maximum plausible occupancy rate.
REVIEW_RATES = (0.305, 0.5, 0.72)
MIN_STAY = 3
OCCUPANCY_CAP = 0.70

LISTING_MONTH_KEY = ["listing_id", "month_start"]


def explode_review_rates(
    df: DataFrame, rates: Sequence[float] = REVIEW_RATES
) -> DataFrame:
    """Repeat each row once per `review_rate`."""
    return df.withColumn(
        "review_rate", F.explode(F.lit([float(rate) for rate in rates]))
    )


def monthly_reviews(reviews: DataFrame) -> DataFrame:
    """Count reviews per listing and month. Null listing ids and null dates form their own groups."""
    return reviews.groupBy(
        "listing_id", month_start("review_date").alias("month_start")
    ).agg(F.count("*").alias("reviews_in_month"))


def monthly_calendar(calendar: DataFrame) -> DataFrame:
    """Aggregate the calendar by listing and month, using the latest snapshot that covers any of that month.

    `calendar` is the staged calendar or the calendar fact table. Rows are aggregated before the latest
    snapshot is selected, so only monthly aggregates are shuffled.
    """
    latest_snapshot_date = F.max("snapshot_date").over(
        Window.partitionBy(*LISTING_MONTH_KEY)
    )
    return (
        calendar.filter(all_not_null(*CALENDAR_GRAIN))
        .groupBy(
            "listing_id",
            month_start("calendar_date").alias("month_start"),
            "snapshot_date",
        )
        .agg(
            F.count("*").alias("row_count"),
            F.bit_count(collect_day_mask("calendar_date"))
            .cast("bigint")
            .alias("nights_covered"),
            F.count_if("is_available").alias("available_rows"),
            mean_price("price").alias("avg_price"),
            F.avg("minimum_nights").alias("avg_min_nights"),
        )
        .withColumn("_newest", latest_snapshot_date)
        .filter("snapshot_date = _newest")
        .drop("_newest")
    )


def est_occupancy(
    reviews: DataFrame,
    calendar: DataFrame,
    rates: Sequence[float] = REVIEW_RATES,
    min_stay: float = MIN_STAY,
    occupancy_cap: float = OCCUPANCY_CAP,
) -> DataFrame:
    """Estimate occupancy and revenue per listing, month and review rate, for months with reviews.

    Length of stay is the listing's average minimum nights, but at least `min_stay`. `occupancy_cap` limits
    occupancy and therefore revenue, but not estimated nights. Undated reviews get a null occupancy.
    """
    calendar_stats = monthly_calendar(calendar).select(
        *LISTING_MONTH_KEY, "avg_price", "avg_min_nights"
    )
    listing_months = monthly_reviews(reviews).join(
        calendar_stats, LISTING_MONTH_KEY, "left"
    )

    days = days_in_month("month_start")
    bookings = F.col("reviews_in_month") / F.col("review_rate")
    nights = bookings * F.greatest("avg_min_nights", F.lit(float(min_stay)))
    occupancy = F.when(nights / days > occupancy_cap, occupancy_cap).otherwise(
        nights / days
    )
    return explode_review_rates(listing_months, rates).select(
        *LISTING_MONTH_KEY,
        "review_rate",
        "reviews_in_month",
        "avg_price",
        "avg_min_nights",
        days.alias("days_in_month"),
        bookings.alias("est_bookings"),
        nights.alias("est_nights"),
        occupancy.alias("est_occupancy"),
        (occupancy * days * F.zeroifnull("avg_price")).alias("est_revenue"),
    )
