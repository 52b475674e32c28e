"""Diagnostic reports that surface data issues masked by staging and explain check failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import FILE_ORDER, Feed
from staylake.functions.dates import month_start
from staylake.functions.keys import text_identity
from staylake.functions.parsing import parse_whole
from staylake.models.dimensions import HOST_TRACKED_COLUMNS
from staylake.models.occupancy import explode_review_rates
from staylake.models.staging import (
    HOST_STAGING,
    LISTING_STAGING,
    CALENDAR_GRAIN,
    REVIEW_STAGING,
    LISTING_GRAIN,
    STAGING_SPECS,
    StagingField,
)
from staylake.operators.day_sets import find_day_gaps, collect_day_mask
from staylake.operators.dedup import keep_first
from staylake.operators.frames import union_all
from staylake.operators.joins import all_not_null, lookup_join, point_in_time_join
from staylake.sources.raw_tables import with_snapshot_date

# HyperLogLog sketches with 2**16 registers have a standard error of 0.4%.
_SKETCH_BITS = 16


def lenient_cast_losses(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each raw value that a lenient cast converts to null, with its row count."""
    losses_df = union_all(
        spec.losses(raw_tables[spec.feed]).withColumn("feed", F.lit(spec.feed.name))
        for spec in STAGING_SPECS
    )
    return losses_df.groupBy("feed", "column_name", "raw_value").agg(
        F.count("*").alias("n_records")
    )


def column_profile(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return total, non-null and distinct counts and the maximum length per snapshot and column.

    The table is scanned once. Rows are pre-aggregated by value, so the distinct count never has to
    hold all of a column's values in one task.
    """
    column_names = F.split(F.lit(" ".join(columns)), " ")
    return (
        with_snapshot_date(raw_df, columns)
        .selectExpr(
            "snapshot_date",
            f"posexplode(array({', '.join(columns)})) AS (position, text)",
        )
        .groupBy("snapshot_date", "position", text_identity("text").alias("value"))
        .agg(F.count("*").alias("rows"), F.max(F.length("text")).alias("length"))
        .groupBy("snapshot_date", column_names[F.col("position")].alias("column_name"))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr("sum(if(value IS NULL, 0, rows))").alias("filled_rows"),
            F.count("value").alias("distinct_values"),
            F.max("length").alias("max_length"),
        )
    )


def calendar_duplication(stg_calendar: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct listing and listing-night counts per snapshot.

    Uses HyperLogLog sketches to avoid shuffling individual rows.
    """

    def approx_distinct_sql(expr: str) -> str:
        return f"least(count(*), hll_sketch_estimate(hll_sketch_agg({expr}, {_SKETCH_BITS})))"

    return (
        stg_calendar.filter(all_not_null("listing_id", "calendar_date"))
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("total_rows"),
            F.expr(approx_distinct_sql("listing_id")).alias("approx_listings"),
            F.expr(approx_distinct_sql("xxhash64(listing_id, calendar_date)")).alias(
                "approx_nights"
            ),
        )
    )


def calendar_coverage_gaps(stg_calendar: DataFrame) -> DataFrame:
    """Return the missing date ranges within each listing's calendar, per snapshot."""
    monthly_masks_df = (
        stg_calendar.filter(all_not_null(*CALENDAR_GRAIN))
        .groupBy(*LISTING_GRAIN, month_start("calendar_date").alias("month_start"))
        .agg(collect_day_mask("calendar_date").alias("nights"))
    )
    return find_day_gaps(monthly_masks_df, LISTING_GRAIN, "nights").selectExpr(
        *LISTING_GRAIN,
        "first_day AS gap_start",
        "last_day AS gap_end",
        "datediff(last_day, first_day) + 1 AS missing_nights",
    )


def unmatched_calendar_listings(
    calendar: DataFrame, listing_snapshots: DataFrame, dim_host: DataFrame
) -> DataFrame:
    """Return the calendars whose fact rows have no matching listing or host, with the reason."""
    grouped_calendar = calendar.filter(all_not_null(*LISTING_GRAIN)).groupBy(
        *LISTING_GRAIN
    )
    with_host_df = point_in_time_join(
        listing_snapshots, dim_host, "host_id", "snapshot_date", ["host_key"]
    )
    # The size of these arrays is bounded by the number of snapshots.
    listing_history_df = with_host_df.groupBy("listing_id").agg(
        F.min("snapshot_date").alias("first_listed"),
        F.collect_list("snapshot_date").alias("seen"),
        F.expr("collect_list(snapshot_date) FILTER (WHERE host_key IS NOT NULL)").alias(
            "seen_with_host"
        ),
    )
    return (
        grouped_calendar.agg(F.count("*").alias("fact_rows"))
        .join(listing_history_df, "listing_id", "left")
        .filter("array_contains(seen_with_host, snapshot_date) IS NOT TRUE")
        .selectExpr(
            *LISTING_GRAIN,
            "fact_rows",
            """CASE WHEN first_listed IS NULL THEN 'never listed'
                    WHEN first_listed > snapshot_date THEN 'not yet listed'
                    WHEN NOT array_contains(seen, snapshot_date) THEN 'missing from snapshot'
                    ELSE 'host unknown' END AS reason""",
            "first_listed",
        )
    )


def host_attribute_conflicts(raw_listings: DataFrame) -> DataFrame:
    """Return the tracked attributes whose values conflict across a host's listings in a snapshot."""
    stack_args = ", ".join(
        f"'{name}', cast({name} AS string)" for name in HOST_TRACKED_COLUMNS
    )
    group_keys = ["host_id", "snapshot_date", "attribute"]
    return (
        HOST_STAGING.accepted(raw_listings)
        .filter("snapshot_date IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(HOST_TRACKED_COLUMNS)}, {stack_args}) AS (attribute, value)",
        )
        .groupBy(*group_keys, "value")
        .agg(
            F.count("*").alias("rows"), F.min(F.struct(*FILE_ORDER)).alias("first_row")
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("rows").alias("host_rows"),
            (F.sum("rows") - F.min_by("rows", "first_row")).alias("differing_rows"),
        )
        .filter("distinct_values > 1")
    )


def review_count_reconciliation(
    listing_snapshots: DataFrame, raw_reviews: DataFrame
) -> DataFrame:
    """Reconcile each listing's reported review count with the distinct reviews in the same snapshot."""
    actual_df = (
        REVIEW_STAGING.only("review_id", "listing_id")
        .accepted(raw_reviews)
        .filter(all_not_null("review_id", *LISTING_GRAIN))
        .groupBy(*LISTING_GRAIN)
        .agg(F.count_distinct("review_id").alias("found_reviews"))
    )
    reported_df = listing_snapshots.selectExpr(
        *LISTING_GRAIN, "number_of_reviews AS stated_reviews", "true AS is_listed"
    )
    return (
        reported_df.join(actual_df, list(LISTING_GRAIN), "full")
        .fillna({"found_reviews": 0})
        .selectExpr(
            *LISTING_GRAIN,
            "stated_reviews",
            "found_reviews",
            """CASE WHEN is_listed IS NULL THEN 'no listing'
                    WHEN stated_reviews IS NULL THEN 'not stated'
                    WHEN stated_reviews = found_reviews THEN 'match'
                    ELSE 'differs' END AS verdict""",
        )
    )


def availability_reconciliation(
    listing_snapshots: DataFrame, calendar_months: DataFrame
) -> DataFrame:
    """Reconcile each listing's reported availability with its calendar for the 365 days from the snapshot.

    `calendar_months` holds `open` and `closed` day bitmasks per listing, snapshot and month, and
    `nights_covered` counts their union. If the uncovered nights could account for the difference,
    the verdict is 'short calendar'.
    """

    def days_before_mask(offset: int) -> str:
        return f"shiftleft(1L, least(greatest(datediff(snapshot_date, month_start) + {offset}, 0), 31)) - 1"

    year_mask = f"({days_before_mask(365)}) & ~({days_before_mask(0)})"
    actual_df = calendar_months.groupBy(*LISTING_GRAIN).agg(
        F.expr(f"sum(bit_count(open & {year_mask})) AS found_nights"),
        F.expr(f"sum(bit_count((open | closed) & {year_mask})) AS nights_covered"),
    )
    verdict_sql = """CASE WHEN found_nights IS NULL THEN 'no calendar'
                      WHEN stated_nights IS NULL THEN 'not stated'
                      WHEN stated_nights = found_nights THEN 'match'
                      WHEN stated_nights BETWEEN found_nights AND found_nights + 365 - nights_covered
                      THEN 'short calendar'
                      ELSE 'differs' END"""
    reported_df = listing_snapshots.selectExpr(
        *LISTING_GRAIN, "availability_365 AS stated_nights"
    )
    return reported_df.join(actual_df, list(LISTING_GRAIN), "left").withColumn(
        "verdict", F.expr(verdict_sql)
    )


def review_rate_fit(est_occupancy: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Compare estimated occupied nights with the publisher's estimate, per snapshot and review rate.

    The comparison covers the twelve calendar months before the snapshot month. A `bias` near zero
    indicates that the review rate fits the market.
    """
    published_field = StagingField(
        "published", parse_whole, "estimated_occupancy_l365d"
    )
    staged_df = (
        LISTING_STAGING.only("listing_id", "host_id")
        .plus(published_field)
        .accepted(raw_listings)
    )
    published_df = keep_first(staged_df, LISTING_GRAIN, FILE_ORDER, ["published"])
    published_df = published_df.filter(all_not_null(*LISTING_GRAIN, "published"))
    in_year = F.months_between(month_start("snapshot_date"), "month_start").between(
        1, 12
    )
    return (
        lookup_join(
            explode_review_rates(published_df),
            est_occupancy,
            ["listing_id", "review_rate"],
            "left",
            in_year,
        )
        .groupBy(*LISTING_GRAIN, "review_rate", "published")
        .agg(F.expr("zeroifnull(sum(est_occupancy * days_in_month)) AS estimated"))
        .groupBy("snapshot_date", "review_rate")
        .agg(
            F.count("*").alias("listing_count"),
            F.avg("published").alias("avg_published_nights"),
            F.expr("avg(estimated - published)").alias("bias"),
            F.expr("avg(abs(estimated - published))").alias("mean_absolute_error"),
        )
    )
