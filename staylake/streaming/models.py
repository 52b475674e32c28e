"""Streaming models: tables updated incrementally from micro-batches of raw rows.

Snapshots can arrive months late and must still be applied, so no watermark could safely evict state.
State is therefore stored in warehouse tables instead of executor memory, and each batch is merged into
it independently of arrival order. A batch reads and writes only the keys it contains.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylake.feeds import FILE_ORDER, LINEAGE_COLUMNS
from staylake.functions.dates import month_start
from staylake.models import calendar_strips
from staylake.models.dimensions import LISTING_ATTRIBUTES, dim_listing
from staylake.models.facts import build_clustered_fact, resolve_snapshot_keys
from staylake.models.occupancy import LISTING_MONTH_KEY
from staylake.models.staging import (
    CALENDAR_STAGING,
    LISTING_STAGING,
    REVIEW_STAGING,
    LISTING_GRAIN,
    StagingSpec,
    first_seen_order,
)
from staylake.models.star import CALENDAR_FACT
from staylake.operators.dedup import keep_first
from staylake.operators.history import with_unknown_member
from staylake.operators.joins import all_not_null, null_safe_join
from staylake.operators.journal import MergeOnReadTable
from staylake.quality.checks import status_from_conditions
from staylake.session import run_concurrently
from staylake.sources.raw_tables import RAW_TABLES, count_rows_by_snapshot
from staylake.sources.scratch import materialize, release
from staylake.sources.warehouse import StagedChange, Table, Warehouse
from staylake.streaming.sink import start_sink


class StreamingModel(ABC):
    """Base class for a `table` maintained incrementally from the raw rows that `staging` reads.

    Run it on its own stream with `start`, or pass it to its feed's continuous load.
    """

    table: Table
    staging: StagingSpec

    @abstractmethod
    def fold(
        self, warehouse: Warehouse, raw_df: DataFrame, full_refresh: bool
    ) -> list[StagedChange]:
        """Stage a batch's changes to the model's tables. `full_refresh` discards their existing contents."""

    @abstractmethod
    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the model's current rows."""

    @property
    def rejects(self) -> MergeOnReadTable:
        """The quarantine table of unparseable IDs and dates that caused rows to be rejected."""
        return MergeOnReadTable(
            "audit", f"live_{self.table.name}_rejects", "_source_file"
        )

    def stage(
        self, warehouse: Warehouse, raw_df: DataFrame, full_refresh: bool = False
    ) -> list[StagedChange]:
        """Stage a batch with `fold` and quarantine its rejected rows."""
        changes, quarantine_change = run_concurrently(
            warehouse.spark,
            partial(self.fold, warehouse, raw_df, full_refresh),
            partial(
                self.rejects.stage,
                warehouse,
                self.staging.rejects(raw_df),
                full_refresh,
            ),
        )
        return [*changes, quarantine_change]

    def catch_up(
        self, warehouse: Warehouse, raw_folders: Sequence[str]
    ) -> list[StagedChange]:
        """Stage the raw table's unprocessed folders, or a full refresh if a processed folder was removed."""
        pending_folders, full_refresh = warehouse.unseen_sources(
            self.table, raw_folders
        )
        if not (full_refresh or pending_folders):
            return []
        raw_table = RAW_TABLES[self.staging.feed]
        raw_df = warehouse.read_folders(
            raw_table, warehouse.schema(raw_table), sorted(pending_folders)
        )
        return [
            (
                replace(change, sources=tuple(raw_folders))
                if change.table.path == self.table.path
                else change
            )
            for change in self.stage(warehouse, raw_df, full_refresh)
        ]

    def start(
        self, warehouse: Warehouse, raw_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Consume a stream of raw rows at the given interval. Without one, process the available data and stop."""
        stream_df = raw_df.select(self.staging.raw_columns)
        return start_sink(
            stream_df, warehouse, self.table.name, partial(self.stage, warehouse), every
        )


class CalendarFact(StreamingModel):
    """Appends to the calendar fact table, looking up dimension keys in a stored listing timeline."""

    table = CALENDAR_FACT
    staging = CALENDAR_STAGING

    def __init__(self, timeline: DataFrame):
        self.timeline = timeline

    def fold(
        self, warehouse: Warehouse, raw_df: DataFrame, full_refresh: bool
    ) -> list[StagedChange]:
        row_counts = count_rows_by_snapshot(raw_df)
        snapshot_keys = resolve_snapshot_keys(
            self.timeline, sorted(filter(None, row_counts))
        )
        fact_df = build_clustered_fact(
            calendar_strips.graded(raw_df), snapshot_keys, row_counts.values()
        )
        return [
            (warehouse.stage_replace if full_refresh else warehouse.stage_append)(
                self.table.as_arranged, fact_df
            )
        ]

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.table)


_LOAD_COUNTS = {
    "total_rows": "true",
    "rejected_rows": "is_rejected",
    "null_id_rows": "NOT is_rejected AND listing_id IS NULL",
    "null_price_rows": "NOT is_rejected AND price IS NULL",
}


def _sum_load_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("load_day", "snapshot_date").agg(
        *(F.sum(name).alias(name) for name in _LOAD_COUNTS)
    )


class CalendarLoadQuality(StreamingModel):
    """Counts total, rejected, null-ID and null-price rows per load day and snapshot, with a quality status."""

    _totals = MergeOnReadTable(
        "live", "calendar_load_quality", "load_day", _sum_load_counts
    )
    table = _totals.table
    staging = CALENDAR_STAGING.only("listing_id", "calendar_date", "price")

    def fold(
        self, warehouse: Warehouse, raw_df: DataFrame, full_refresh: bool
    ) -> list[StagedChange]:
        counts_df = self.staging.graded(raw_df).selectExpr(
            "cast(_loaded_at AS date) AS load_day",
            "snapshot_date",
            *(
                f"bigint({condition}) AS {name}"
                for name, condition in _LOAD_COUNTS.items()
            ),
        )
        return [self._totals.stage(warehouse, counts_df, full_refresh)]

    def stage(
        self, warehouse: Warehouse, raw_df: DataFrame, full_refresh: bool = False
    ) -> list[StagedChange]:
        """Stage a batch without quarantining, since this model counts rejected rows instead of dropping them."""
        return self.fold(warehouse, raw_df, full_refresh)

    def read(self, warehouse: Warehouse) -> DataFrame:
        status = status_from_conditions(
            error="rejected_rows + null_id_rows > 0", warn="null_price_rows > 0"
        )
        return self._totals.read(warehouse).select("*", status)


def _deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    return keep_first(
        reviews,
        ["review_id"],
        first_seen_order("first_seen_snapshot"),
        [*REVIEW_STAGING.columns[1:], "first_seen_snapshot", *LINEAGE_COLUMNS],
        F.max("last_seen_snapshot").alias("last_seen_snapshot"),
        F.sum("times_seen").alias("times_seen"),
    )


class FirstSeenReviews(StreamingModel):
    """Deduplicates reviews, keeping the record from the earliest snapshot regardless of arrival order."""

    _reviews = MergeOnReadTable("live", "reviews", "review_id", _deduplicate_reviews)
    table = _reviews.table
    staging = REVIEW_STAGING

    def fold(
        self, warehouse: Warehouse, raw_df: DataFrame, full_refresh: bool
    ) -> list[StagedChange]:
        reviews_df = self.staging.accepted(raw_df).selectExpr(
            "*",
            "snapshot_date AS first_seen_snapshot",
            "snapshot_date AS last_seen_snapshot",
            "1L AS times_seen",
        )
        return [self._reviews.stage(warehouse, reviews_df, full_refresh)]

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self._reviews.read(warehouse).drop(*LINEAGE_COLUMNS)


def _get_earliest_occurrences(showings: DataFrame) -> DataFrame:
    return showings.groupBy("review_id").agg(F.min("showing").alias("showing"))


def _net_counts(counts: DataFrame) -> DataFrame:
    total = F.sum("reviews_in_month").alias("reviews_in_month")
    return counts.groupBy(*LISTING_MONTH_KEY).agg(total).filter("reviews_in_month != 0")


class MonthlyReviews(StreamingModel):
    """Counts distinct reviews per listing and month.

    Most rows are duplicates of a known review and change no table. A new review increments its month's
    count. A review corrected by a late-arriving snapshot is also retracted from its previous month.
    """

    _counted = MergeOnReadTable(
        "state", "counted_reviews", "review_id", _get_earliest_occurrences
    )
    _counts = MergeOnReadTable("live", "monthly_reviews", "listing_id", _net_counts)
    table = _counts.table
    staging = REVIEW_STAGING

    def fold(
        self, warehouse: Warehouse, raw_df: DataFrame, full_refresh: bool
    ) -> list[StagedChange]:
        rank = F.struct(*first_seen_order()).alias("rank")
        occurrence = F.struct(
            rank, "listing_id", month_start("review_date").alias("month_start")
        )
        batch_df = materialize(
            _get_earliest_occurrences(
                self.staging.accepted(raw_df).withColumn("showing", occurrence)
            )
        )
        state_df = self._counted.matching(
            warehouse, batch_df, full_refresh
        ).withColumnRenamed("showing", "old")
        upserts_df = materialize(
            null_safe_join(batch_df, state_df, ["review_id"], "left").filter(
                "old IS NULL OR showing.rank < old.rank"
            )
        )
        deltas_df = (
            upserts_df.selectExpr(
                "stack(2, showing, 1L, old, -1L) AS (review, reviews_in_month)"
            )
            .select("review.listing_id", "review.month_start", "reviews_in_month")
            .filter(all_not_null(*LISTING_MONTH_KEY))
        )
        changes = [
            self._counted.stage(warehouse, upserts_df, full_refresh),
            self._counts.stage(warehouse, deltas_df, full_refresh),
        ]
        release(batch_df, upserts_df)
        return changes

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self._counts.read(warehouse)


def _deduplicate_observations(rows: DataFrame) -> DataFrame:
    return keep_first(
        rows,
        LISTING_GRAIN,
        FILE_ORDER,
        [*LISTING_ATTRIBUTES, *LINEAGE_COLUMNS],
        F.sum("rows").alias("rows"),
    )


def _get_most_complete_history(histories: DataFrame) -> DataFrame:
    return keep_first(histories, ["listing_id"], [-F.col("rows")], ["rows", "versions"])


class ListingHistory(StreamingModel):
    """Maintains the SCD Type 2 listing dimension over all rows processed so far.

    A late-arriving snapshot can split a version or shift its start, which cannot be determined from the
    versions alone. The observations are therefore stored too, and each listing in a batch has its full
    history recomputed, superseding any built from fewer raw rows. A listing has at most one version
    per snapshot.
    """

    _sightings = MergeOnReadTable(
        "state", "listing_sightings", "listing_id", _deduplicate_observations
    )
    _histories = MergeOnReadTable(
        "live", "dim_listing", "listing_id", _get_most_complete_history
    )
    table = _histories.table
    staging = LISTING_STAGING.only("listing_id", *LISTING_ATTRIBUTES)

    def fold(
        self, warehouse: Warehouse, raw_df: DataFrame, full_refresh: bool
    ) -> list[StagedChange]:
        valid_df = self.staging.accepted(raw_df).filter(all_not_null(*LISTING_GRAIN))
        batch_df = materialize(
            _deduplicate_observations(valid_df.withColumn("rows", F.lit(1)))
        )
        merged_df = materialize(
            _deduplicate_observations(
                batch_df.union(
                    self._sightings.matching(warehouse, batch_df, full_refresh)
                )
            )
        )
        versions_df = (
            dim_listing(merged_df)
            .groupBy("listing_id")
            .agg(F.collect_list(F.struct("*")).alias("versions"))
        )
        history_df = (
            merged_df.groupBy("listing_id")
            .agg(F.sum("rows").alias("rows"))
            .join(versions_df, "listing_id")
        )
        changes = [
            self._sightings.stage(warehouse, batch_df, full_refresh),
            self._histories.stage(warehouse, history_df, full_refresh),
        ]
        release(batch_df, merged_df)
        return changes

    def read(self, warehouse: Warehouse) -> DataFrame:
        versions_df = self._histories.read(warehouse).select(F.inline("versions"))
        return with_unknown_member(versions_df, "listing_key", "listing_name")
