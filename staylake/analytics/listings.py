"""Listing reports: point-in-time state, change history, churn and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import date_literal
from staylake.functions.keys import key_or_unknown
from staylake.models.dimensions import LISTING_TRACKED_COLUMNS
from staylake.models.staging import LISTING_GRAIN
from staylake.operators.history import with_adjacent_snapshots, with_validity_interval
from staylake.operators.joins import null_safe_join, point_in_time_join, valid_at
from staylake.sources.scratch import materialize


def listings_as_of(
    listing_snapshots: DataFrame,
    dim_listing: DataFrame,
    dim_host: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return every listing and its host as of the given date, including delisted listings."""
    as_of_col = date_literal(as_of)
    listing_versions = dim_listing.filter(valid_at(as_of_col)).select(
        "listing_id", "listing_key", "neighbourhood", "room_type", "accommodates"
    )
    last_seen = (
        with_validity_interval(listing_snapshots, "listing_id")
        .filter(valid_at(as_of_col))
        .selectExpr("listing_id", "snapshot_date AS last_seen", "price", "host_id")
    )
    listings = listing_versions.join(last_seen, "listing_id")
    listings_with_hosts = point_in_time_join(
        listings, dim_host, "host_id", as_of_col, ["host_key", "is_superhost"]
    )
    return listings_with_hosts.withColumn("host_key", key_or_unknown("host_key"))


def listing_change_log(dim_listing: DataFrame) -> DataFrame:
    """Return each tracked attribute that changed between listing versions, with old and new values as strings."""
    listing_window = Window.partitionBy("listing_id").orderBy("valid_from")
    stack_args = ", ".join(
        f"'{name}', string(old.{name}), string({name})"
        for name in LISTING_TRACKED_COLUMNS
    )
    return (
        dim_listing.filter("listing_id IS NOT NULL")
        .withColumn(
            "old",
            F.lag(F.struct("valid_from", *LISTING_TRACKED_COLUMNS)).over(
                listing_window
            ),
        )
        .filter("old IS NOT NULL")
        .selectExpr(
            "listing_id",
            "valid_from AS changed_on",
            f"stack({len(LISTING_TRACKED_COLUMNS)}, {stack_args}) AS (attribute, old_value, new_value)",
            "datediff(valid_from, old.valid_from) AS days_since_previous",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def listing_churn(listing_snapshots: DataFrame) -> DataFrame:
    """Count new, retained, returned and churned listings per snapshot and neighbourhood.

    Each row emits an event for its own snapshot, plus a 'gone' event for the next one if the listing is absent there.
    """
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    status_expr = """CASE WHEN seen_before IS NULL THEN 'new'
                      WHEN seen_before = previous_snapshot THEN 'kept'
                      ELSE 'returned' END"""
    churn_expr = "if(seen_next <=> next_snapshot, NULL, 'gone')"
    event_counts = (
        F.expr(f"count_if(event = '{event}') AS {event}_listings")
        for event in ("new", "kept", "returned", "gone")
    )
    return (
        with_adjacent_snapshots(
            listing_snapshots.select(*LISTING_GRAIN, "neighbourhood")
        )
        .withColumn("seen_before", F.lag("snapshot_date").over(listing_window))
        .withColumn("seen_next", F.lead("snapshot_date").over(listing_window))
        .selectExpr(
            "neighbourhood",
            f"stack(2, snapshot_date, {status_expr}, next_snapshot, {churn_expr}) AS (day, event)",
        )
        .filter("event IS NOT NULL")
        .groupBy(F.col("day").alias("snapshot_date"), "neighbourhood")
        .agg(*event_counts)
    )


def listing_retention(listing_snapshots: DataFrame) -> DataFrame:
    """Count each cohort's active and continuously active listings in every snapshot from its first onward.

    A cohort is the listings first seen in the same snapshot with the same room type. The first snapshot's
    cohorts also include all older listings. A fully churned cohort is reported with zero counts.
    """
    cohort_keys = ["first_seen", "room_type"]
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    active_counts = (
        with_adjacent_snapshots(listing_snapshots.select(*LISTING_GRAIN, "room_type"))
        .withColumn(
            "is_back",
            F.lag("snapshot_date").over(listing_window) != F.col("previous_snapshot"),
        )
        .select(
            F.first("snapshot_date").over(listing_window).alias("first_seen"),
            F.first("room_type").over(listing_window).alias("room_type"),
            "snapshot_date",
            F.count_if("is_back").over(listing_window).alias("returns"),
        )
        .groupBy(*cohort_keys, "snapshot_date")
        .agg(
            F.count("*").alias("listed"),
            F.count_if(F.col("returns") == 0).alias("never_left"),
        )
    )
    active_counts = materialize(active_counts)
    snapshot_dates = active_counts.agg(F.collect_set("snapshot_date")).scalar()
    cohort_spine = (
        active_counts.filter("snapshot_date = first_seen")
        .select(
            *cohort_keys,
            F.col("listed").alias("cohort_size"),
            snapshot_dates.alias("snapshots"),
        )
        .select(
            *cohort_keys, F.explode("snapshots").alias("snapshot_date"), "cohort_size"
        )
        .filter("snapshot_date >= first_seen")
    )
    return (
        null_safe_join(
            cohort_spine, active_counts, [*cohort_keys, "snapshot_date"], "left"
        )
        .fillna(0, ["listed", "never_left"])
        .withColumn("retention", F.col("listed") / F.col("cohort_size"))
    )
