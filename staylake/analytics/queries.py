"""Entry points that build each report from a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staylake import defaults
from staylake.analytics import (
    amenities,
    availability,
    comparables,
    hosts,
    listings,
    prices,
    regulation,
    revenue,
    reviews,
)
from staylake.feeds import LISTINGS, REVIEWS
from staylake.models.star import Star
from staylake.sources.dataset import Dataset
from staylake.sources.warehouse import Warehouse


def availability_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate availability and price by snapshot, neighbourhood and room type, with subtotals."""
    star = Star.of(spark, data_dir)
    return availability.availability_rollup(star.stg_calendar, star.dim_listing)


def weekend_rates_by_host_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend and weekday prices and availability by month and superhost status."""
    star = Star.of(spark, data_dir)
    return availability.weekend_rates_by_host_status(
        star.stg_calendar, star.listing_sightings, star.dim_host, star.dim_date
    )


def booking_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nights that closed or reopened between a listing's calendar snapshots, as a direct booking signal."""
    return availability.booking_pickup(Star.of(spark, data_dir).calendar_months)


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking pickup between snapshots by lead time in months."""
    return availability.booking_curve(Star.of(spark, data_dir).calendar_months)


def unavailable_night_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive unavailable nights in each calendar."""
    return availability.unavailable_night_runs(Star.of(spark, data_dir).calendar_months)


def listings_as_of(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF_DAY
) -> DataFrame:
    """Return every listing and its host as of the given date."""
    star = Star.of(spark, data_dir)
    return listings.listings_as_of(
        star.listing_sightings, star.dim_listing, star.dim_host, as_of
    )


def listing_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed attributes of each new listing version, with old and new values."""
    return listings.listing_change_log(Star.of(spark, data_dir).dim_listing)


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and churned listings per snapshot and neighbourhood."""
    return listings.listing_churn(Star.of(spark, data_dir).listing_sightings)


def listing_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing retention for cohorts defined by first snapshot and initial room type."""
    return listings.listing_retention(Star.of(spark, data_dir).listing_sightings)


def host_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing transfers between hosts, which the listing dimension does not track."""
    return hosts.host_transfers(Star.of(spark, data_dir).listing_sightings)


def superhost_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts who gained or lost superhost status at each snapshot."""
    star = Star.of(spark, data_dir)
    return hosts.superhost_transitions(star.dim_host, star.listing_sightings)


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much individual hosts dominate each peer group, and therefore its median price."""
    return hosts.host_concentration(Star.of(spark, data_dir).listing_sightings)


def host_operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts into operators by shared listings and permits."""
    return hosts.host_operator_groups(Dataset(spark, data_dir).raw(LISTINGS))


def permit_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count short-stay listings by declared permit status: unique, shared, exempt or missing."""
    return regulation.permit_compliance(
        regulation.extract_listing_licenses(Dataset(spark, data_dir).raw(LISTINGS))
    )


def minimum_stay_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings that switched between short and long stays, and whether they had a permit."""
    return regulation.minimum_stay_switches(
        regulation.extract_listing_licenses(Dataset(spark, data_dir).raw(LISTINGS))
    )


def pricing_gap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's pricing gap in every snapshot."""
    star = Star.of(spark, data_dir)
    return prices.pricing_gap_history(star.listing_sightings, star.dim_listing)


def pricing_gap_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most overpriced and five most underpriced listings in each neighbourhood."""
    return prices.pricing_gap_extremes(Star.of(spark, data_dir).latest_price_gaps)


def price_gap_vs_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare occupancy by pricing gap to show whether listings priced above their peers are less occupied."""
    star = Star.of(spark, data_dir)
    return prices.price_gap_vs_occupancy(
        star.latest_price_gaps, star.est_occupancy, star.stg_listings
    )


def same_listing_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like-for-like price changes, unaffected by changes in the listing mix."""
    return prices.same_listing_price_change(Star.of(spark, data_dir).listing_sightings)


def seasonal_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index relative to each listing's baseline price."""
    star = Star.of(spark, data_dir)
    return prices.seasonal_price_index(star.stg_calendar, star.listing_sightings)


def approx_peer_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of nightly calendar prices per peer group."""
    star = Star.of(spark, data_dir)
    return prices.peer_price_quartiles(star.stg_calendar, star.dim_listing)


def peer_price_median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a benchmark price for every peer group, regardless of size."""
    return prices.peer_price_median_polish(Star.of(spark, data_dir).listing_sightings)


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest comparables of the same room type within 2 km, with their prices."""
    return comparables.nearest_comparables(
        comparables.get_geolocated_listings(Dataset(spark, data_dir).raw(LISTINGS))
    )


def amenity_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amenity's prevalence and the median pricing gaps of listings with and without it."""
    listing_amenities = amenities.extract_listing_amenities(
        Warehouse.temporary(spark), Dataset(spark, data_dir).raw(LISTINGS)
    )
    return amenities.amenity_price_premium(listing_amenities)


def reviews_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to the listing and host versions valid on the review date."""
    star = Star.of(spark, data_dir)
    return reviews.reviews_point_in_time(
        star.fct_reviews, star.listing_sightings, star.dim_listing, star.dim_host
    )


def review_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that were edited, redated or withdrawn after they were first seen."""
    return reviews.review_revisions(Dataset(spark, data_dir).raw(REVIEWS))


def review_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly reviews per neighbourhood, with trailing twelve-month and year-over-year figures."""
    star = Star.of(spark, data_dir)
    return reviews.review_trend(star.fct_reviews, star.dim_listing, star.dim_date)


def review_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving reviews still missing from each snapshot, per past month."""
    star = Star.of(spark, data_dir)
    return reviews.review_completeness(star.fct_reviews, star.raw(REVIEWS))


def returning_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count guests per year, and how many returned to the city or to the same listing."""
    return reviews.returning_guests(Star.of(spark, data_dir).fct_reviews)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests per neighbourhood and year, with totals that count each guest once."""
    star = Star.of(spark, data_dir)
    return reviews.distinct_guests(star.fct_reviews, star.dim_listing)


def est_revenue_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue, falling back to the listing price when the calendar price is missing."""
    star = Star.of(spark, data_dir)
    return revenue.est_revenue_with_fallback(star.est_occupancy, star.listing_sightings)


def host_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue per host and year."""
    star = Star.of(spark, data_dir)
    monthly_revenue = revenue.est_revenue_with_fallback(
        star.est_occupancy, star.listing_sightings
    )
    return revenue.host_year_revenue(monthly_revenue, star.listing_sightings)


def neighbourhood_month_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate occupancy and revenue per neighbourhood and month."""
    star = Star.of(spark, data_dir)
    return revenue.neighbourhood_month_occupancy(star.est_occupancy, star.dim_listing)
