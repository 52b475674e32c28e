"""The daily calendar fact table and its dimension key lookups."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.keys import key_or_unknown, surrogate_key
from staylake.models.calendar_strips import FLAGS, accepted
from staylake.models.staging import CALENDAR_GRAIN, LISTING_GRAIN
from staylake.operators import day_strips
from staylake.operators.history import with_validity_interval
from staylake.operators.joins import lookup_join, point_in_time_join, valid_at

# Target number of fact rows per write task, which produces a file of about 90 MB.
TASK_ROWS = 4_000_000

# Each snapshot covers the next year. Rows are shuffled in four-week spans that share one copy of their keys.
_HORIZON_DAYS, _SPAN_DAYS = 365, 28

_MEASURES = [*FLAGS, "price", "minimum_nights"]


def build_listing_timeline(
    listing_snapshots: DataFrame, dim_listing: DataFrame
) -> DataFrame:
    """Return each listing's `listing_key` and `host_id`, valid from one snapshot (`seen_on`) until its next."""
    listings = listing_snapshots.select("listing_id", "snapshot_date", "host_id")
    listings = point_in_time_join(
        listings, dim_listing, "listing_id", "snapshot_date", ["listing_key"]
    )
    return with_validity_interval(listings, "listing_id").withColumnRenamed(
        "snapshot_date", "seen_on"
    )


def listing_timeline(
    listing_snapshots: DataFrame, dim_listing: DataFrame, dim_host: DataFrame
) -> DataFrame:
    """Extend `build_listing_timeline` with the `host_key` valid as of `seen_on`.

    Both dimensions are resolved here, on one row per listing and snapshot, so that the calendar,
    which is hundreds of times larger, needs a single join.
    """
    timeline = build_listing_timeline(listing_snapshots, dim_listing)
    return point_in_time_join(timeline, dim_host, "host_id", "seen_on", ["host_key"])


def resolve_snapshot_keys(timeline: DataFrame, snapshots: Sequence[date]) -> DataFrame:
    """Return each listing's `listing_key` and `host_key` for the given snapshots that its timeline covers.

    When a listing is missing from a snapshot, its `listing_key` is carried forward but its
    `host_key` is null.
    """
    dates = F.lit([snapshot.isoformat() for snapshot in snapshots]).cast("array<date>")
    return timeline.withColumn(
        "snapshot_date", F.explode(F.filter(dates, lambda day: valid_at(day)))
    ).selectExpr(
        *LISTING_GRAIN,
        "listing_key",
        "if(seen_on = snapshot_date, host_key, NULL) AS host_key",
    )


def with_dimension_keys(calendar: DataFrame, dim_keys: DataFrame) -> DataFrame:
    """Join the keys from `resolve_snapshot_keys` to calendar rows or aggregates, defaulting to the unknown key."""
    joined = lookup_join(calendar, dim_keys, LISTING_GRAIN)
    return joined.withColumns(
        {key: key_or_unknown(key) for key in ("listing_key", "host_key")}
    )


def fct_calendar_day(stg_calendar: DataFrame, dim_keys: DataFrame) -> DataFrame:
    """Build one fact row per staged calendar row, with the dimension keys valid as of its snapshot."""
    strips = day_strips.pack_strips(
        stg_calendar.select(*CALENDAR_GRAIN, *_MEASURES), "calendar_date", FLAGS
    )
    return _with_day_key(
        day_strips.explode_strips(
            with_dimension_keys(strips, dim_keys), "calendar_date", FLAGS
        )
    )


def build_clustered_fact(
    parsed_strips: DataFrame, dim_keys: DataFrame, row_counts: Collection[int]
) -> DataFrame:
    """Build `fct_calendar_day` clustered by week, with the same layout as `clustered_by_calendar_date`.

    Nights are joined, shuffled and sorted as packed strips, and exploded into rows just before the
    write. `row_counts` holds the number of rows in each snapshot and determines the partition count.
    """
    num_cores = dim_keys.sparkSession.sparkContext.defaultParallelism
    # Use a multiple of the core count so that cores do not sit idle during the last wave of tasks.
    num_partitions = num_cores * (sum(row_counts) // (num_cores * TASK_ROWS) + 1)
    num_buckets = (
        max(row_counts, default=0) * _SPAN_DAYS // (_HORIZON_DAYS * TASK_ROWS) + 1
    )
    strips = accepted(parsed_strips).select(
        *LISTING_GRAIN, *_MEASURES, "_start", "_days"
    )
    bundles = with_dimension_keys(
        day_strips.bundle_strips(strips, LISTING_GRAIN), dim_keys
    )
    spans = day_strips.split_bundles(
        bundles, day_strips.STRIP_DAYS, _SPAN_DAYS, "span"
    ).repartitionByRange(
        num_partitions,
        "snapshot_date",
        "span",
        F.pmod(F.xxhash64("listing_id"), num_buckets),
    )
    # Two of the surrogate key's three columns are constant within a bundle, so cast them to string only once.
    string_keys = {
        f"_{column}": F.col(column).cast("string") for column in LISTING_GRAIN
    }
    weeks = day_strips.split_bundles(
        spans.withColumns(string_keys), _SPAN_DAYS, 7, "week"
    )
    sorted_weeks = weeks.sortWithinPartitions("snapshot_date", "week", "listing_id")
    nights = day_strips.explode_bundles(sorted_weeks, 7, "calendar_date", FLAGS)
    return _with_day_key(
        nights,
        [
            f"_{column}" if column in LISTING_GRAIN else column
            for column in CALENDAR_GRAIN
        ],
    )


def clustered_by_calendar_date(fact: DataFrame) -> DataFrame:
    """Cluster the fact table by calendar week to enable data skipping on date filters.

    Within a week, each listing's rows stay adjacent. Clustering by day would stop the two dimension
    keys from compressing, which doubles the table size and triples the shuffle size.
    Rebalancing splits an oversized week over several files. The surrogate key is recomputed after the
    shuffle, because its 32 random characters would be most of the shuffled bytes.
    """
    return _with_day_key(
        fact.drop("calendar_day_key")
        .withColumn("week", F.trunc("calendar_date", "week"))
        .hint("rebalance", "snapshot_date", "week")
        .sortWithinPartitions("snapshot_date", "week", "listing_id", "calendar_date")
    )


def _with_day_key(
    rows: DataFrame, key_cols: Sequence[str] = CALENDAR_GRAIN
) -> DataFrame:
    return rows.select(
        surrogate_key(*key_cols).alias("calendar_day_key"),
        "listing_key",
        "host_key",
        "listing_id",
        "calendar_date",
        "is_available",
        "price",
        "minimum_nights",
        "snapshot_date",
    )
