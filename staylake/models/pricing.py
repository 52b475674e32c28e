"""Price comparison within peer groups: listings with the same neighbourhood and room type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.dedup import latest_snapshot
from staylake.operators.joins import all_not_null, current_version_join, null_safe_join
from staylake.operators.quantiles import exact_median
from staylake.sources.scratch import materialize

PEER_GROUP = ("neighbourhood", "room_type")

# Below this group size, the median is too noisy to use as a price benchmark.
MIN_PEERS = 5


def with_peer_gap(
    listings: DataFrame,
    group_cols: Sequence[str] = PEER_GROUP,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Add `peer_median_price`, `peer_count` and `price_gap_pct` (the gap as a fraction of the median).

    Rows with a null price or grouping column are dropped. Each row counts towards its own peer group.
    """
    priced_listings = listings.filter(all_not_null("price", *group_cols))
    peer_stats = exact_median(
        priced_listings.groupBy(*group_cols, "price").count(), group_cols, "price"
    ).select(
        *group_cols,
        F.col("median").cast("decimal(11,3)").alias("peer_median_price"),
        F.col("n").alias("peer_count"),
    )
    # Widen the numerator so that the quotient has enough scale to avoid double rounding.
    gap = F.expr(
        "try_divide(cast(price - peer_median_price AS decimal(20,8)), peer_median_price)"
    )
    return null_safe_join(priced_listings, peer_stats, group_cols).withColumn(
        "price_gap_pct",
        F.when(F.col("peer_count") >= min_peers, gap.cast("decimal(18,4)")),
    )


def latest_prices(stg_listings: DataFrame) -> DataFrame:
    """Select the columns needed for the peer comparison from the latest snapshot."""
    return latest_snapshot(stg_listings).select("listing_id", *PEER_GROUP, "price")


def latest_price_gaps(stg_listings: DataFrame, min_peers: int = MIN_PEERS) -> DataFrame:
    """Compute the gap between each price in the latest snapshot and its peer group median."""
    prices = materialize(latest_prices(stg_listings))
    return with_peer_gap(prices, min_peers=min_peers).withColumnRenamed(
        "price", "current_price"
    )


def pricing_gap(price_gaps: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Add each listing's current `listing_key` to `latest_price_gaps`, or null if it has no current version."""
    joined = current_version_join(
        price_gaps, dim_listing, "listing_id", ["listing_key"]
    )
    return joined.select("listing_id", "listing_key", *price_gaps.columns[1:])
