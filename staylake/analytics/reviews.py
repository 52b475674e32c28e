"""Review analytics by time period and neighbourhood."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.feeds import FILE_ORDER
from staylake.functions.dates import month_start
from staylake.functions.keys import key_or_unknown, text_identity
from staylake.models.dimensions import join_dim_date
from staylake.models.facts import build_listing_timeline
from staylake.models.occupancy import monthly_reviews
from staylake.models.staging import REVIEW_STAGING, LISTING_GRAIN, StagingField
from staylake.operators.dedup import keep_first
from staylake.operators.joins import (
    all_not_null,
    current_version_join,
    lookup_join,
    point_in_time_join,
)

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8% and are nearly exact for small groups.
_HLL_LG_CONFIG_K = 14


def reviews_point_in_time(
    reviews: DataFrame,
    listing_snapshots: DataFrame,
    dim_listing: DataFrame,
    dim_host: DataFrame,
) -> DataFrame:
    """Join each review to its listing version, host and host version as of the review date."""
    timeline = build_listing_timeline(listing_snapshots, dim_listing)
    enriched_reviews = point_in_time_join(
        reviews, timeline, "listing_id", "review_date", ["listing_key", "host_id"]
    )
    return point_in_time_join(
        enriched_reviews, dim_host, "host_id", "review_date", ["host_key"]
    ).select(
        "review_id",
        "listing_id",
        "review_date",
        key_or_unknown("listing_key").alias("listing_key"),
        "host_id",
        key_or_unknown("host_key").alias("host_key"),
    )


def review_revisions(raw_reviews: DataFrame) -> DataFrame:
    """Return reviews whose text or date changed, or that are missing from their listing's latest snapshot."""
    staging_spec = REVIEW_STAGING.plus(
        StagingField("wording", text_identity, "comments")
    )
    review_snapshots = keep_first(
        staging_spec.accepted(raw_reviews).filter(
            all_not_null("review_id", "snapshot_date")
        ),
        ["review_id", "snapshot_date"],
        FILE_ORDER,
        ["listing_id", "review_date", "wording"],
    )
    # Reviews are deduplicated per snapshot, so these sets are small. Structs stop collect_set from dropping nulls.
    reviews = review_snapshots.groupBy("review_id").agg(
        F.max_by("listing_id", "snapshot_date").alias("listing_id"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.expr("bigint(size(collect_set(struct(wording))))").alias("comment_versions"),
        F.expr("bigint(size(collect_set(struct(review_date))))").alias("date_versions"),
    )
    listings = review_snapshots.groupBy("listing_id").agg(
        F.max("snapshot_date").alias("listing_last_seen")
    )
    return (
        lookup_join(reviews, listings, ["listing_id"])
        .selectExpr(
            *reviews.columns, "(listing_last_seen > last_seen) IS TRUE AS is_withdrawn"
        )
        .filter("is_withdrawn OR comment_versions > 1 OR date_versions > 1")
    )


def review_trend(
    reviews: DataFrame, dim_listing: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return gap-filled monthly review counts per neighbourhood, with trailing 12-month and prior-year counts."""
    window = Window.partitionBy("neighbourhood").orderBy("month_start")
    listing_months = monthly_reviews(join_dim_date(reviews, dim_date, "review_date"))
    months_to_next = F.months_between(
        F.lead("month_start").over(window), "month_start"
    ).cast("int")
    return (
        current_version_join(
            listing_months, dim_listing, "listing_id", ["neighbourhood"]
        )
        .groupBy("neighbourhood", "month_start")
        .agg(F.sum("reviews_in_month").alias("count"))
        .withColumn("span", F.coalesce(months_to_next, F.lit(1)))
        .withColumn("step", F.expr("explode(sequence(0, span - 1))"))
        .selectExpr(
            "neighbourhood",
            "add_months(month_start, step) AS month_start",
            "if(step = 0, count, 0) AS reviews",
        )
        .withColumn(
            "trailing_12_months", F.sum("reviews").over(window.rowsBetween(-11, 0))
        )
        .withColumn("year_before", F.lag("reviews", 12).over(window))
    )


def distinct_guests(reviews: DataFrame, dim_listing: DataFrame) -> DataFrame:
    """Estimate distinct guests per neighbourhood and year. Rollups union HLL sketches instead of summing counts."""
    valid_reviews = reviews.filter(all_not_null("reviewer_id", "review_date"))
    level_sql = "CASE grouping_id() WHEN 0 THEN 'year' WHEN 1 THEN 'neighbourhood' ELSE 'all' END"
    return (
        current_version_join(
            valid_reviews, dim_listing, "listing_id", ["neighbourhood"]
        )
        .groupBy("neighbourhood", F.year("review_date").alias("year"))
        .agg(
            F.count("*").alias("reviews"),
            F.hll_sketch_agg("reviewer_id", _HLL_LG_CONFIG_K).alias("guests"),
        )
        .rollup("neighbourhood", "year")
        .agg(
            F.expr(level_sql).alias("level"),
            F.sum("reviews").alias("reviews"),
            F.hll_sketch_estimate(F.hll_union_agg("guests")).alias("approx_reviewers"),
        )
        .select("level", "neighbourhood", "year", "reviews", "approx_reviewers")
    )


def review_completeness(reviews: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Count late-arriving reviews per snapshot and prior month. These cause occupancy to be underestimated.

    Each snapshot is measured only on listings it contains reviews for, so a new listing's historical reviews are
    not late. The latest snapshot always appears complete. Reviews with no id, date or snapshot date are excluded.
    """
    monthly_counts = (
        reviews.filter(all_not_null("review_id", "review_date", "first_seen_snapshot"))
        .groupBy(
            "listing_id",
            month_start("review_date").alias("month_start"),
            "first_seen_snapshot",
        )
        .count()
    )
    listing_snapshots = (
        REVIEW_STAGING.accepted(raw_reviews).select(*LISTING_GRAIN).distinct()
    )
    return (
        lookup_join(monthly_counts, listing_snapshots, ["listing_id"], "inner")
        .withColumn(
            "months_back",
            F.months_between(month_start("snapshot_date"), "month_start").cast("int"),
        )
        .filter("months_back > 0")
        .groupBy("snapshot_date", "months_back")
        .agg(
            F.sum("count").alias("reviews"),
            F.expr("sum(if(first_seen_snapshot > snapshot_date, count, 0))").alias(
                "came_later"
            ),
        )
        .withColumn("completeness", 1 - F.col("came_later") / F.col("reviews"))
    )


def returning_guests(reviews: DataFrame) -> DataFrame:
    """Count guests per year, and how many reviewed any listing, or the same listing, in an earlier year.

    Reviews with a null reviewer, listing or date are excluded. Rows are pre-aggregated to one per year in each
    window partition, so accounts with very many reviews do not cause skew.
    """

    def has_earlier_year(*keys: str) -> Column:
        return F.min("year").over(Window.partitionBy(*keys)) < F.col("year")

    return (
        reviews.filter(all_not_null("reviewer_id", "listing_id", "review_date"))
        .groupBy("reviewer_id", "listing_id", F.year("review_date").alias("year"))
        .count()
        .withColumn("knows_listing", has_earlier_year("reviewer_id", "listing_id"))
        .groupBy("reviewer_id", "year")
        .agg(
            F.sum("count").alias("reviews"),
            F.bool_or("knows_listing").alias("knows_listing"),
        )
        .withColumn("knows_city", has_earlier_year("reviewer_id"))
        .groupBy("year")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.count("*").alias("guests"),
            F.count_if("knows_city").alias("back_in_city"),
            F.count_if("knows_listing").alias("back_at_listing"),
        )
        .withColumn("returning_share", F.col("back_in_city") / F.col("guests"))
    )
