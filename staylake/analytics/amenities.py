"""Price premiums associated with amenities."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.parsing import parse_string_array
from staylake.models.pricing import PEER_GROUP, with_peer_gap
from staylake.models.staging import LISTING_GRAIN, StagingField, listing_sightings
from staylake.operators.joins import null_safe_join, lookup_join
from staylake.operators.quantiles import with_running_count
from staylake.sources.scratch import materialize
from staylake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

INVALID_AMENITIES = Table("audit", "unusable_amenities")

_AMENITY_KEYS = ["snapshot_date", "amenity"]
_RANKS_PER_BLOCK = 256


def extract_listing_amenities(
    warehouse: Warehouse, raw_listings: DataFrame
) -> DataFrame:
    """Return `amenities` and pricing `gap` per listing and snapshot. Rows without a valid list go to an audit table."""
    listing_snapshots = listing_sightings(raw_listings, StagingField("amenities"))
    amenity_names = F.array_distinct(parse_string_array("amenities")).alias("amenities")
    listing_snapshots = materialize(
        listing_snapshots.select(*LISTING_GRAIN, *PEER_GROUP, "price", amenity_names)
    )
    if invalid_count := warehouse.store(
        INVALID_AMENITIES,
        listing_snapshots.filter("amenities IS NULL").select(*LISTING_GRAIN),
    ).count():
        log.warning(
            "%d sightings with unusable amenities are listed in %s",
            invalid_count,
            INVALID_AMENITIES.path,
        )
    gaps = with_peer_gap(listing_snapshots, ["snapshot_date", *PEER_GROUP]).selectExpr(
        *LISTING_GRAIN, "price_gap_pct AS gap"
    )
    listing_amenities = listing_snapshots.filter("amenities IS NOT NULL").join(
        gaps, list(LISTING_GRAIN), "left"
    )
    return materialize(listing_amenities.select("snapshot_date", "amenities", "gap"))


def _median_gaps_without_amenity(
    amenity_stats: DataFrame, amenity_histogram: DataFrame, overall_histogram: DataFrame
) -> DataFrame:
    """Compute the median gap of the listings that lack each amenity, without enumerating those listings.

    The overall rank of the k-th listing without an amenity is k plus the number of preceding listings that have it.
    """
    overall_ranks = overall_histogram.selectExpr(
        "snapshot_date", "gap", "reached AS all_reached"
    )
    amenity_ranks = null_safe_join(
        amenity_histogram, overall_ranks, ["snapshot_date", "gap"]
    )
    median_positions = amenity_stats.filter("others > 0").selectExpr(
        *_AMENITY_KEYS,
        "posexplode(array((others + 1) DIV 2, others DIV 2 + 1)) AS (side, k)",
    )
    target_ranks = (
        null_safe_join(
            median_positions,
            amenity_ranks,
            _AMENITY_KEYS,
            "left",
            F.expr("all_reached - reached < k"),
        )
        .groupBy(*_AMENITY_KEYS, "side", "k")
        .agg((F.col("k") + F.zeroifnull(F.sum("count"))).alias("rank"))
        .withColumn("block", F.expr(f"rank DIV {_RANKS_PER_BLOCK}"))
    )
    blocks_expr = f"explode(sequence((reached - count + 1) DIV {_RANKS_PER_BLOCK}, reached DIV {_RANKS_PER_BLOCK})) AS block"
    rank_in_range = F.expr("rank BETWEEN reached - count + 1 AND reached")
    middle_gaps = lookup_join(
        target_ranks,
        overall_histogram.selectExpr("*", blocks_expr),
        ["snapshot_date", "block"],
        "inner",
        rank_in_range,
    )
    return middle_gaps.groupBy(*_AMENITY_KEYS).agg(
        F.avg("gap").alias("median_gap_without")
    )


def amenity_price_premium(listing_amenities: DataFrame) -> DataFrame:
    """Compute each amenity's share of listings and the exact median gaps with and without it, per snapshot.

    `listing_amenities` is the output of `extract_listing_amenities`.
    """
    amenity_gap_counts = materialize(
        listing_amenities.withColumn("amenity", F.explode("amenities"))
        .groupBy(*_AMENITY_KEYS, "gap")
        .count()
    )
    amenity_histogram = materialize(
        with_running_count(
            amenity_gap_counts.filter("gap IS NOT NULL"), _AMENITY_KEYS, "gap"
        )
    )
    overall_gap_counts = (
        listing_amenities.filter("gap IS NOT NULL")
        .groupBy("snapshot_date", "gap")
        .count()
    )
    overall_histogram = materialize(
        with_running_count(overall_gap_counts, ["snapshot_date"], "gap")
    )

    snapshot_totals = listing_amenities.groupBy("snapshot_date").agg(
        F.count("*").alias("sightings"), F.count("gap").alias("gaps")
    )
    amenity_totals = amenity_gap_counts.groupBy(*_AMENITY_KEYS).agg(
        F.sum("count").alias("listing_count"),
        F.expr("sum(if(gap IS NULL, 0, count)) AS own_gaps"),
    )
    amenity_stats = null_safe_join(
        amenity_totals, snapshot_totals, ["snapshot_date"]
    ).withColumn("others", F.expr("gaps - own_gaps"))
    lower_median, upper_median = (
        f"min(gap) FILTER (WHERE reached >= {rank})"
        for rank in ("(n + 1) DIV 2", "n DIV 2 + 1")
    )
    medians = amenity_histogram.groupBy(*_AMENITY_KEYS).agg(
        F.expr(f"({lower_median} + {upper_median}) / 2 AS median_gap_with")
    )
    return (
        amenity_stats.join(medians, _AMENITY_KEYS, "left")
        .join(
            _median_gaps_without_amenity(
                amenity_stats, amenity_histogram, overall_histogram
            ),
            _AMENITY_KEYS,
            "left",
        )
        .selectExpr(
            *_AMENITY_KEYS,
            "listing_count",
            "listing_count / sightings AS listing_share",
            *(
                f"cast(median_gap_{side} AS decimal(19, 5)) AS median_gap_{side}"
                for side in ("with", "without")
            ),
        )
    )
