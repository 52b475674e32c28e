"""Host reports: listing transfers, superhost status, market concentration and operator groups."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.models.pricing import PEER_GROUP
from staylake.models.staging import LISTING_STAGING, LISTING_GRAIN, StagingField
from staylake.operators.components import connected_components
from staylake.operators.joins import all_not_null, null_safe_join
from staylake.sources.scratch import materialize


def host_transfers(listing_snapshots: DataFrame) -> DataFrame:
    """Return one row per change of a listing's host. `is_return` marks a transfer back to an earlier host."""
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    first_hosted_date = F.min("snapshot_date").over(
        Window.partitionBy("listing_id", "host_id")
    )
    return (
        listing_snapshots.filter("host_id IS NOT NULL")
        .withColumn("previous_snapshot", F.lag("snapshot_date").over(listing_window))
        .withColumn("from_host_id", F.lag("host_id").over(listing_window))
        .select(
            *LISTING_GRAIN,
            "previous_snapshot",
            "from_host_id",
            F.col("host_id").alias("to_host_id"),
            (first_hosted_date < F.col("snapshot_date")).alias("is_return"),
        )
        .filter("from_host_id != to_host_id")
    )


def superhost_transitions(
    dim_host: DataFrame, listing_snapshots: DataFrame
) -> DataFrame:
    """Count the hosts who gained or lost superhost status at each snapshot, and their listings."""
    was_superhost = F.lag("is_superhost").over(
        Window.partitionBy("host_id").orderBy("valid_from")
    )
    transitions = (
        dim_host.filter("host_id IS NOT NULL")
        .withColumn("was_superhost", was_superhost)
        .filter("is_superhost != was_superhost")
        .withColumnRenamed("valid_from", "snapshot_date")
    )
    listing_counts = listing_snapshots.groupBy("host_id", "snapshot_date").agg(
        F.count("*").alias("listings")
    )
    rate_col = "host_response_rate"
    return (
        transitions.join(listing_counts, ["host_id", "snapshot_date"], "left")
        .groupBy(
            "snapshot_date",
            F.expr("if(is_superhost, 'gained', 'lost')").alias("change"),
        )
        .agg(
            F.count("*").alias("host_count"),
            F.zeroifnull(F.sum("listings")).alias("listing_count"),
            F.try_divide(F.sum(rate_col).cast("double"), F.count(rate_col)).alias(
                "avg_response_rate"
            ),
        )
    )


def host_concentration(listing_snapshots: DataFrame) -> DataFrame:
    """Return each peer group's largest host and Herfindahl-Hirschman index (sum of hosts' squared listing shares)."""
    group_keys = ["snapshot_date", *PEER_GROUP]
    host_listing_count = F.col("count")
    return (
        listing_snapshots.filter(all_not_null("host_id", *PEER_GROUP))
        .groupBy(*group_keys, "host_id")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(host_listing_count).alias("listing_count"),
            F.count("*").alias("host_count"),
            F.min_by("host_id", F.struct(-host_listing_count, "host_id")).alias(
                "top_host_id"
            ),
            (F.max(host_listing_count) / F.sum(host_listing_count)).alias(
                "top_host_share"
            ),
            (F.sum(host_listing_count**2) / F.sum(host_listing_count) ** 2).alias(
                "concentration"
            ),
        )
    )


def _normalize_permit(column: str) -> Column:
    """Normalize license text to a permit number. Values without a digit, such as 'Exempt', become null."""
    upper_case = F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)
    return F.when(F.col(column).rlike("[0-9]"), upper_case)


PERMIT = StagingField("permit", _normalize_permit, "license")


def host_operator_groups(raw_listings: DataFrame) -> DataFrame:
    """Group hosts into operators: connected components of accounts that share listings or permits.

    Hosts sharing a listing or permit are linked to the smallest host id (the anchor) rather than pairwise,
    so the number of edges stays linear even for a very widely shared permit.
    """
    staging_spec = LISTING_STAGING.only("listing_id", "host_id").plus(PERMIT)
    asset_keys = ["listing_id", "permit"]
    host_assets = materialize(
        staging_spec.accepted(raw_listings)
        .filter(all_not_null("listing_id", "host_id"))
        .selectExpr("host_id", "stack(2, listing_id, NULL, NULL, permit)")
        .toDF("host_id", *asset_keys)
        .filter("listing_id IS NOT NULL OR permit IS NOT NULL")
        .distinct()
    )
    anchors = host_assets.groupBy(*asset_keys).agg(F.min("host_id").alias("anchor"))
    edges = null_safe_join(host_assets, anchors, asset_keys)

    # Count each listing only for its anchor host, so summing gives the group's distinct listing count.
    hosts = (
        edges.groupBy("host_id")
        .agg(
            F.expr("count(listing_id) FILTER (WHERE host_id = anchor)").alias(
                "listings"
            )
        )
        .join(
            connected_components(edges, "host_id", "anchor"),
            F.expr("host_id = node"),
            "left",
        )
        .selectExpr(
            "host_id", "coalesce(component, host_id) AS operator_id", "listings"
        )
    )
    operator_totals = hosts.groupBy("operator_id").agg(
        F.count("*").alias("group_hosts"), F.sum("listings").alias("group_listings")
    )
    return null_safe_join(hosts.drop("listings"), operator_totals, ["operator_id"])
