"""Jobs that train the ML models on a folder of input tables and store them in a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylake.learning import fair_price, night_pickup, segments
from staylake.models.star import Star
from staylake.sources.warehouse import Warehouse


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest price and the price predicted from its attributes."""
    listing_snapshots = Star.of(spark, data_dir).listing_sightings
    return fair_price.train_and_score(Warehouse.temporary(spark), listing_snapshots)


def night_pickup_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open night's predicted probability of closing by the next snapshot, and the actual outcome."""
    monthly_masks = Star.of(spark, data_dir).calendar_months
    return night_pickup.train_and_score(Warehouse.temporary(spark), monthly_masks)


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to a market segment by clustering similar listings."""
    listing_snapshots = Star.of(spark, data_dir).listing_sightings
    return segments.segment_listings(Warehouse.temporary(spark), listing_snapshots)
