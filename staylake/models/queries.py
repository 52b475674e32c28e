"""Entry points for building a single model from a directory of input tables.

Staging models are published as views and their rejects are quarantined. Marts are written to a
temporary warehouse and read back; `staylake.plans.build` writes them to a persistent one.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staylake import defaults
from staylake.models import dimensions, occupancy
from staylake.models.star import MARTS, Star
from staylake.session import run_concurrently
from staylake.sources.dataset import Dataset
from staylake.sources.warehouse import Warehouse


def _build_view(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    star = Star.of(spark, data_dir)
    star.quarantine(Warehouse.temporary(spark), [model])
    return star.publish_view(model)


def _build_mart(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    return Star.of(spark, data_dir).store(Warehouse.temporary(spark), mart)


def stg_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed calendar rows with their snapshot date."""
    return _build_view(spark, data_dir, "stg_calendar")


def stg_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed listing attributes used by the marts."""
    return _build_view(spark, data_dir, "stg_listings")


def stg_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per host and snapshot."""
    return _build_view(spark, data_dir, "stg_hosts")


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per review, taken from its earliest snapshot."""
    return _build_view(spark, data_dir, "stg_reviews")


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unparseable id and date, with its source file and row."""
    return Star.of(spark, data_dir).quarantine(Warehouse.temporary(spark))


def listing_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings deduplicated to one row per listing and snapshot."""
    return Star.of(spark, data_dir).listing_sightings


def calendar_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar deduplicated to one row per listing, night and snapshot."""
    return Star.of(spark, data_dir).calendar_nights


def monthly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability, price and minimum stay per listing and month, from the latest snapshot covering it."""
    return occupancy.monthly_calendar(Star.of(spark, data_dir).stg_calendar)


def dim_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 host dimension."""
    return _build_mart(spark, data_dir, "dim_host")


def dim_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 listing dimension."""
    return _build_mart(spark, data_dir, "dim_listing")


def dim_date(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Build the date dimension, from 2010 until well past the run date or the latest load."""
    dates = dimensions.dim_date(spark, run_date, Dataset(spark, data_dir).load_log())
    return Warehouse.temporary(spark).store(MARTS["dim_date"], dates)


def fct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review fact table, with one row per review."""
    star = Star.of(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    star.publish_view("stg_reviews")
    run_concurrently(
        spark,
        partial(star.quarantine, warehouse, ["stg_reviews"]),
        partial(star.store, warehouse, "fct_reviews"),
    )
    return star.fct_reviews


def fct_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the listing and host dimensions, then the full daily calendar fact table."""
    star = Star.of(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    star.store_dimensions(warehouse)
    return star.store(warehouse, "fct_calendar_day")


def est_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bookings, nights, occupancy and revenue per listing, month and review rate."""
    return _build_mart(spark, data_dir, "est_occupancy")


def pricing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's latest price with the median for its neighbourhood and room type."""
    return _build_mart(spark, data_dir, "pricing_gap")
