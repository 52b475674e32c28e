"""Entry points that run data quality checks and diagnostics on a folder of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake import defaults
from staylake.feeds import LISTINGS, REVIEWS, ROOM_TYPES
from staylake.functions.keys import key_or_unknown
from staylake.models.staging import LISTING_GRAIN
from staylake.models.star import Star
from staylake.operators.frames import union_with_tag
from staylake.operators.joins import point_in_time_join
from staylake.quality import checks, diagnostics
from staylake.sources.dataset import Dataset


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots with nulls in required staging columns. A null price is only a warning."""
    star = Star.of(spark, data_dir)
    reviews_df = star.stg_reviews.withColumnRenamed(
        "first_seen_snapshot", "snapshot_date"
    )
    null_counts_by_model = {
        "stg_calendar": checks.count_nulls_by_snapshot(
            star.stg_calendar, ["listing_id", "price"]
        ),
        "stg_listings": checks.count_nulls_by_snapshot(
            star.stg_listings, ["listing_id", "host_id"]
        ),
        "stg_hosts": checks.count_nulls_by_snapshot(star.stg_hosts, ["host_id"]),
        "stg_reviews": checks.count_nulls_by_snapshot(
            reviews_df, ["review_id", "listing_id"]
        ),
    }
    severity = F.when(F.col("column_name") == "price", checks.WARN).otherwise(
        checks.ERROR
    )
    return union_with_tag("model", null_counts_by_model).withColumn(
        "severity", severity
    )


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar nights and listings that are duplicated within a snapshot."""
    star = Star.of(spark, data_dir)
    duplicate_listings_df = checks.find_duplicate_keys(star.stg_listings, LISTING_GRAIN)
    duplicates_by_model = {
        "stg_calendar": checks.find_duplicate_nights(star.stg_calendar),
        "stg_listings": duplicate_listings_df.withColumn("calendar_date", F.lit(None)),
    }
    return union_with_tag("model", duplicates_by_model)


def check_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the room types that are not among the four accepted values."""
    return checks.find_unaccepted_values(
        Star.of(spark, data_dir).stg_listings, "room_type", ROOM_TYPES
    )


def check_positive_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with a zero or negative price in any snapshot."""
    return checks.find_non_positive_prices(Star.of(spark, data_dir).stg_listings)


def check_orphan_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of calendar rows with no matching listing as of their snapshot date.

    All nights of a listing and snapshot share one key, so they are aggregated before the key lookup.
    """
    star = Star.of(spark, data_dir)
    calendar_counts_df = star.stg_calendar.groupBy(*LISTING_GRAIN).count()
    joined_df = point_in_time_join(
        calendar_counts_df,
        star.dim_listing,
        "listing_id",
        "snapshot_date",
        ["listing_key"],
    )
    return checks.orphan_share(
        joined_df.withColumn("listing_key", key_or_unknown("listing_key")), "count"
    )


def check_occupancy_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that estimated occupancy is within bounds for each review rate."""
    return checks.occupancy_bounds(Star.of(spark, data_dir).est_occupancy)


def source_freshness(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Report the freshness of each raw table."""
    return checks.source_freshness(Dataset(spark, data_dir).raw_tables(), clock)


def lenient_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices, counts and rates that staging failed to parse and set to null."""
    return diagnostics.lenient_cast_losses(Dataset(spark, data_dir).raw_tables())


def listing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw listing columns per snapshot, to detect columns that appear, become empty or shift."""
    return diagnostics.column_profile(
        Dataset(spark, data_dir).raw(LISTINGS), LISTINGS.columns
    )


def approx_calendar_duplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rows with approximate distinct nights per snapshot, as a cheap early sign of duplicate loads."""
    return diagnostics.calendar_duplication(Star.of(spark, data_dir).stg_calendar)


def calendar_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges in each listing's calendar."""
    return diagnostics.calendar_coverage_gaps(Star.of(spark, data_dir).stg_calendar)


def unmatched_calendar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why calendar rows resolve to the unknown listing or host."""
    star = Star.of(spark, data_dir)
    return diagnostics.unmatched_calendar_listings(
        star.stg_calendar, star.listing_sightings, star.dim_host
    )


def host_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute conflicts that are masked by deduplicating each host to its first row."""
    return diagnostics.host_attribute_conflicts(Dataset(spark, data_dir).raw(LISTINGS))


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing's review count between the listings and reviews feeds."""
    star = Star.of(spark, data_dir)
    return diagnostics.review_count_reconciliation(
        star.listing_sightings, star.raw(REVIEWS)
    )


def availability_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each listing's available nights between the listings and calendar feeds."""
    star = Star.of(spark, data_dir)
    return diagnostics.availability_reconciliation(
        star.listing_sightings, star.calendar_months
    )


def review_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how closely the occupancy estimate matches the published figure at each review rate."""
    star = Star.of(spark, data_dir)
    return diagnostics.review_rate_fit(star.est_occupancy, star.raw(LISTINGS))
