"""Reports on price levels, price changes and pricing gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import month_start
from staylake.functions.measures import mean_price
from staylake.models.occupancy import explode_review_rates
from staylake.models.pricing import PEER_GROUP, with_peer_gap
from staylake.models.staging import LISTING_GRAIN
from staylake.operators.dedup import keep_first, latest_snapshot
from staylake.operators.history import with_adjacent_snapshots
from staylake.operators.joins import (
    all_not_null,
    null_safe_join,
    lookup_join,
    point_in_time_join,
)
from staylake.operators.quantiles import exact_median, values_at_ranks
from staylake.operators.ranking import top_per_group
from staylake.sources.scratch import materialize


def pricing_gap_history(
    listing_snapshots: DataFrame, dim_listing: DataFrame
) -> DataFrame:
    """Return each listing's pricing gap per snapshot, along with the gap from its previous priced snapshot."""
    gaps = with_peer_gap(
        listing_snapshots.select(*LISTING_GRAIN, *PEER_GROUP, "price"),
        ["snapshot_date", *PEER_GROUP],
    )
    previous_gap = F.lag("price_gap_pct").over(
        Window.partitionBy("listing_id").orderBy("snapshot_date")
    )
    return point_in_time_join(
        gaps, dim_listing, "listing_id", "snapshot_date", ["listing_key"]
    ).select(
        *LISTING_GRAIN,
        "listing_key",
        "price",
        "peer_median_price",
        "peer_count",
        "price_gap_pct",
        previous_gap.alias("previous_gap_pct"),
    )


def pricing_gap_extremes(pricing_gap: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most overpriced and most underpriced listings in each neighbourhood."""
    labelled_gaps = pricing_gap.filter(
        "listing_id IS NOT NULL AND price_gap_pct != 0"
    ).withColumn("side", F.expr("if(price_gap_pct > 0, 'over', 'under')"))
    group_keys = ["neighbourhood", "side"]
    order_by = [-F.abs("price_gap_pct"), "listing_id", "current_price", "room_type"]
    value_cols = ["room_type", "current_price", "peer_median_price", "price_gap_pct"]
    listings = keep_first(
        labelled_gaps, [*group_keys, "listing_id"], order_by, value_cols
    )
    return top_per_group(listings, group_keys, order_by, limit).select(
        *group_keys, "position", "listing_id", *value_cols
    )


def price_gap_vs_occupancy(
    pricing_gap: DataFrame, est_occupancy: DataFrame, stg_listings: DataFrame
) -> DataFrame:
    """Compute mean occupancy over the twelve months before the latest snapshot, by pricing gap band of width 0.1."""
    latest_month = stg_listings.agg(month_start(F.max("snapshot_date"))).scalar()
    trailing_occupancy = (
        est_occupancy.filter(
            F.months_between(latest_month, "month_start").between(1, 12)
        )
        .groupBy("listing_id", "review_rate")
        .agg((F.sum("est_occupancy") / 12).alias("occupancy"))
    )
    band_expr = (
        "cast(greatest(-0.5, least(1.0, floor(min(price_gap_pct), 1))) AS decimal(2,1))"
    )
    bands = (
        pricing_gap.filter(all_not_null("listing_id", "price_gap_pct"))
        .groupBy("listing_id")
        .agg(F.expr(band_expr).alias("gap_band"))
    )
    return (
        explode_review_rates(bands)
        .join(trailing_occupancy, ["listing_id", "review_rate"], "left")
        .groupBy("gap_band", "review_rate")
        .agg(
            F.count("*").alias("listing_count"),
            F.count("occupancy").alias("reviewed_listings"),
            F.avg(F.zeroifnull("occupancy")).alias("avg_occupancy"),
        )
    )


def same_listing_price_change(listing_snapshots: DataFrame) -> DataFrame:
    """Summarize price changes between consecutive snapshots for listings priced in both."""
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    keys = ["snapshot_date", "neighbourhood", "previous_snapshot"]
    ratios = materialize(
        with_adjacent_snapshots(
            listing_snapshots.select(*LISTING_GRAIN, "neighbourhood", "price")
        )
        .withColumn(
            "old", F.lag(F.struct("snapshot_date", "price")).over(listing_window)
        )
        .filter("old.snapshot_date = previous_snapshot AND old.price > 0 AND price > 0")
        .groupBy(*keys, F.expr("double(price) / double(old.price)").alias("ratio"))
        .count()
    )
    change_counts = ratios.groupBy(*keys).agg(
        F.sum("count").alias("matched_listings"),
        F.expr("sum(if(ratio > 1, count, 0))").alias("raised"),
        F.expr("sum(if(ratio < 1, count, 0))").alias("lowered"),
    )
    medians = exact_median(ratios, keys, "ratio").selectExpr(
        *keys, "median AS median_ratio"
    )
    return null_safe_join(change_counts, medians, keys)


def peer_price_quartiles(calendar: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Compute nearest-rank quartiles of nightly prices per snapshot and peer group.

    A listing has only a few distinct prices per year. Pre-aggregating them is exact and cheaper than
    a quantile sketch, which would require joining every night to its peer group.
    """
    keys = ["snapshot_date", *PEER_GROUP]
    price_counts = (
        calendar.groupBy(*LISTING_GRAIN, "price")
        .agg(F.count("price").alias("count"))
        .filter("count > 0")
    )
    peers = dim_listing.filter(all_not_null(*PEER_GROUP))
    histogram = (
        point_in_time_join(
            price_counts, peers, "listing_id", "snapshot_date", PEER_GROUP, "inner"
        )
        .groupBy(*keys, "price")
        .agg(F.sum("count").alias("count"))
    )
    ranks = {"p25": "ceil(0.25 * n)", "p50": "ceil(0.5 * n)", "p75": "ceil(0.75 * n)"}
    return values_at_ranks(histogram, keys, "price", ranks).withColumnRenamed(
        "n", "priced_rows"
    )


def peer_price_median_polish(
    listing_snapshots: DataFrame, sweeps: int = 10
) -> DataFrame:
    """Model the latest prices as a neighbourhood level times a room-type factor, using Tukey's median polish.

    Effects are pooled across peer groups, so even a group with a single listing gets a robust
    `expected_price`.
    """
    histogram = materialize(
        latest_snapshot(listing_snapshots)
        .filter(all_not_null(*PEER_GROUP) & (F.col("price") > 0))
        .groupBy(*PEER_GROUP, F.log("price").alias("log_price"))
        .count()
    )

    def fit_effects(factor: str, prices_with_effects: DataFrame) -> DataFrame:
        residuals = prices_with_effects.selectExpr(
            factor, "log_price - effect AS residual", "count"
        )
        return materialize(
            exact_median(residuals, [factor], "residual").selectExpr(
                factor, "median AS effect"
            )
        )

    room_effects = histogram.selectExpr("room_type", "0D AS effect").distinct()
    for _ in range(sweeps):
        neighbourhood_effects = fit_effects(
            "neighbourhood", null_safe_join(histogram, room_effects, ["room_type"])
        )
        room_effects = fit_effects(
            "room_type",
            null_safe_join(histogram, neighbourhood_effects, ["neighbourhood"]),
        )

    peer_counts = histogram.groupBy(*PEER_GROUP).agg(F.sum("count").alias("peer_count"))
    levels = neighbourhood_effects.selectExpr(
        "neighbourhood", "exp(effect) AS neighbourhood_level"
    )
    factors = room_effects.selectExpr("room_type", "exp(effect) AS room_factor")
    effects = null_safe_join(
        null_safe_join(peer_counts, levels, ["neighbourhood"]), factors, ["room_type"]
    )
    return effects.withColumn(
        "expected_price", F.expr("neighbourhood_level * room_factor")
    )


def seasonal_price_index(
    calendar: DataFrame, listing_snapshots: DataFrame
) -> DataFrame:
    """Compute a monthly price index per snapshot and room type, where 1.1 is 10% above the listings' baseline.

    A listing's baseline is the geometric mean of its monthly prices in that calendar. The index is the geometric
    mean across listings, so each has equal weight regardless of price. Only positive prices are used. Calendars
    with one priced month show no seasonality and are excluded. Listings missing from the snapshot's listings
    feed have a null room type.
    """
    calendar_window = Window.partitionBy(*LISTING_GRAIN)
    premiums = (
        calendar.filter(
            all_not_null(*LISTING_GRAIN, "calendar_date") & (F.col("price") > 0)
        )
        .groupBy(*LISTING_GRAIN, month_start("calendar_date").alias("month_start"))
        .agg(F.log(mean_price("price")).alias("level"))
        .withColumn("premium", F.col("level") - F.avg("level").over(calendar_window))
        .withColumn("months", F.count("*").over(calendar_window))
        .filter("months > 1")
    )
    return (
        lookup_join(
            premiums,
            listing_snapshots.select(*LISTING_GRAIN, "room_type"),
            LISTING_GRAIN,
        )
        .groupBy("snapshot_date", "room_type", "month_start")
        .agg(
            F.count("*").alias("listings"), F.exp(F.avg("premium")).alias("price_index")
        )
    )
