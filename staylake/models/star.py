"""Build and publish the star schema models for one set of raw tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import replace
from datetime import date, datetime
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake import defaults
from staylake.feeds import CALENDAR, FEEDS, LISTINGS, REVIEWS, Feed
from staylake.functions.dates import timestamp_ntz_literal
from staylake.models import (
    calendar_strips,
    dimensions,
    facts,
    occupancy,
    pricing,
    staging,
)
from staylake.models.calendar_months import monthly_availability_masks
from staylake.operators.day_strips import pack_strips
from staylake.operators.frames import union_with_tag
from staylake.session import run_concurrently
from staylake.sources.dataset import Dataset
from staylake.sources.raw_tables import (
    RAW_TABLES,
    filter_since_snapshot,
    count_rows_by_snapshot,
)
from staylake.sources.scratch import materialize
from staylake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

VIEWS = tuple(spec.model for spec in staging.STAGING_SPECS)
CALENDAR_FACT = Table(
    "marts",
    "fct_calendar_day",
    "snapshot_date",
    facts.clustered_by_calendar_date,
    ("trunc(calendar_date, 'week')", "listing_id", "calendar_date"),
    options=(
        # Keys make up most of the table. Parquet v2 stores their lengths separately and prefix-encodes repeats.
        ("parquet.writer.version", "v2"),
        # Higher compression levels take longer and gain nothing on hash values.
        ("parquet.compression.codec.zstd.level", "1"),
    ),
)
MARTS = {
    table.name: table
    for table in (
        Table("marts", "dim_host"),
        Table("marts", "dim_listing"),
        Table("marts", "dim_date"),
        Table("marts", "fct_reviews"),
        CALENDAR_FACT,
        Table("marts", "est_occupancy"),
        Table("marts", "pricing_gap"),
    )
}
QUARANTINE = Table("audit", "staging_rejects")

# Metadata key for the source data directory of a warehouse that has no raw tables.
INPUTS_KEY = "inputs"

_HISTORY_DIMENSIONS = ("dim_listing", "dim_host")


def _quarantine_new_rows(
    warehouse: Warehouse, specs: list[staging.StagingSpec]
) -> None:
    """Append rejects from unprocessed raw folders. Do a full refresh if a processed folder has been removed."""
    folders = {spec: warehouse.folders(RAW_TABLES[spec.feed]) for spec in specs}
    sources = [f"{spec.model}:{folder}" for spec in specs for folder in folders[spec]]
    pending, full_refresh = warehouse.unseen_sources(QUARANTINE, sources)
    rejects = {}
    for spec in specs:
        table = RAW_TABLES[spec.feed]
        new_folders = [f for f in folders[spec] if f"{spec.model}:{f}" in pending]
        rejects[spec.model] = spec.rejects(
            warehouse.read_folders(table, warehouse.schema(table), new_folders)
        )
    if full_refresh or pending:
        stage = warehouse.stage_replace if full_refresh else warehouse.stage_append
        warehouse.publish(
            replace(
                stage(QUARANTINE, union_with_tag("model", rejects)),
                sources=tuple(sources),
            )
        )


class Star:
    """Exposes each model as a cached attribute, planned lazily from its upstream models.

    Once a mart has been stored, the models that are planned afterwards read the stored table.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_raw: Callable[[Feed], DataFrame],
        run_date: date = defaults.RUN_DATE,
    ):
        self.spark = spark
        self.raw = cache(read_raw)
        self.run_date = run_date
        self.stored_in: Warehouse | None = None
        self._strips: DataFrame | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
    ) -> Star:
        """Create a star schema from the raw tables in a data directory."""
        return cls(spark, Dataset(spark, data_dir).raw, run_date)

    @classmethod
    def of_warehouse(
        cls, warehouse: Warehouse, run_date: date = defaults.RUN_DATE
    ) -> Star:
        """Create a star schema from a warehouse's raw tables, falling back to its source data directory."""

        def read_raw(feed: Feed) -> DataFrame:
            if INPUTS_KEY in warehouse.notes() and not warehouse.exists(
                RAW_TABLES[feed]
            ):
                return Dataset(warehouse.spark, warehouse.notes()[INPUTS_KEY]).raw(feed)
            return warehouse.read(RAW_TABLES[feed])

        star = cls(warehouse.spark, read_raw, run_date)
        if all(map(warehouse.exists, RAW_TABLES.values())):
            star.stored_in = warehouse
        return star

    @classmethod
    def as_built(cls, warehouse: Warehouse) -> Star:
        """Create a star schema that reads a warehouse's stored marts and stages its raw tables."""
        star = cls.of_warehouse(warehouse)
        for mart in MARTS:
            star.use_stored(warehouse, mart)
        return star

    def loaded_before(self, clock: datetime) -> Star:
        """Return the star schema as of `clock`, using only rows loaded before that time."""
        before_cutoff = F.col("_loaded_at") < timestamp_ntz_literal(clock)
        return Star(
            self.spark, lambda feed: self.raw(feed).filter(before_cutoff), clock.date()
        )

    def __getitem__(self, model: str) -> DataFrame:
        return getattr(self, model)

    def raw_tables(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    def relations(self) -> dict[str, DataFrame]:
        """Return the raw tables, staging models and marts, keyed by name."""
        raw_dfs = {feed.raw_name: self.raw(feed) for feed in FEEDS}
        return raw_dfs | {model: self[model] for model in (*VIEWS, *MARTS)}

    @cached_property
    def stg_calendar(self) -> DataFrame:
        return staging.stg_calendar(self.raw(CALENDAR))

    @cached_property
    def stg_listings(self) -> DataFrame:
        return staging.stg_listings(self.raw(LISTINGS))

    @cached_property
    def stg_hosts(self) -> DataFrame:
        return staging.stg_hosts(self.raw(LISTINGS))

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw(REVIEWS))

    @cached_property
    def listing_sightings(self) -> DataFrame:
        return staging.listing_sightings(self.raw(LISTINGS))

    @cached_property
    def calendar_nights(self) -> DataFrame:
        return staging.calendar_nights(self.raw(CALENDAR))

    @cached_property
    def calendar_months(self) -> DataFrame:
        return monthly_availability_masks(self.raw(CALENDAR))

    @cached_property
    def dim_host(self) -> DataFrame:
        return dimensions.dim_host(self.stg_hosts)

    @cached_property
    def dim_listing(self) -> DataFrame:
        return dimensions.dim_listing(self.listing_sightings)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.spark, self.run_date)

    @cached_property
    def listing_timeline(self) -> DataFrame:
        return facts.listing_timeline(
            self.listing_sightings, self.dim_listing, self.dim_host
        )

    @cached_property
    def calendar_rows(self) -> dict[date | None, int]:
        return count_rows_by_snapshot(self.raw(CALENDAR))

    @cached_property
    def calendar_snapshots(self) -> list[date]:
        return sorted(filter(None, self.calendar_rows))

    @cached_property
    def fct_reviews(self) -> DataFrame:
        return self.stg_reviews

    @cached_property
    def fct_calendar_day(self) -> DataFrame:
        return facts.fct_calendar_day(
            self.stg_calendar, self._keys_on(self.calendar_snapshots)
        )

    @cached_property
    def est_occupancy(self) -> DataFrame:
        # The estimate needs no dimension keys, so use the calendar fact only if it is already available.
        calendar = vars(self).get("fct_calendar_day", self.stg_calendar)
        return occupancy.est_occupancy(self.fct_reviews, calendar)

    @cached_property
    def latest_price_gaps(self) -> DataFrame:
        return pricing.latest_price_gaps(self.stg_listings)

    @cached_property
    def pricing_gap(self) -> DataFrame:
        return pricing.pricing_gap(self.latest_price_gaps, self.dim_listing)

    def parse_calendar(self) -> None:
        """Parse and materialize the raw calendar once, for reuse by later staging, reject and fact plans."""
        if self._strips is None:
            strips = materialize(calendar_strips.graded(self.raw(CALENDAR)))
            self.calendar_rows = calendar_strips.count_strip_rows_by_snapshot(strips)
            self.stg_calendar = calendar_strips.stg_calendar(strips)
            self._strips = strips

    def staged_strips(self, *columns: str) -> DataFrame:
        """Return the given `stg_calendar` columns packed into day strips. Flag columns are not supported."""
        if self._strips is None:
            return pack_strips(
                self.stg_calendar.select(*columns, "calendar_date"), "calendar_date", []
            )
        return calendar_strips.accepted(self._strips).select(
            *columns, "_start", "_days"
        )

    def fact_since(self, first_snapshot: date | None) -> DataFrame:
        """Return fact rows from `first_snapshot` onwards (all rows if None), clustered for writing."""
        strips, row_counts = self._strips, self.calendar_rows
        if first_snapshot:
            strips = calendar_strips.graded(
                filter_since_snapshot(self.raw(CALENDAR), first_snapshot)
            )
            row_counts = {
                day: count
                for day, count in row_counts.items()
                if day and day >= first_snapshot
            }
        elif strips is None:
            strips = calendar_strips.graded(self.raw(CALENDAR))
        return facts.build_clustered_fact(
            strips, self._keys_on(sorted(filter(None, row_counts))), row_counts.values()
        )

    def _keys_on(self, snapshots: list[date]) -> DataFrame:
        # Materialize the key lookup so that Spark knows its size up front. Otherwise it shuffles the
        # whole calendar before finding out whether a broadcast join was possible.
        return materialize(
            facts.resolve_snapshot_keys(self.listing_timeline, snapshots)
        )

    def rejects(self, models: Iterable[str] = VIEWS) -> DataFrame:
        """Return every raw value that causes one of the given staging models to reject a row."""
        specs = (spec for spec in staging.STAGING_SPECS if spec.model in models)
        return union_with_tag(
            "model", {s.model: s.rejects(self._suspect_rows(s.feed)) for s in specs}
        )

    def _suspect_rows(self, feed: Feed) -> DataFrame:
        if feed == CALENDAR and self._strips is not None:
            return calendar_strips.rejected_rows(self._strips)
        return self.raw(feed)

    def publish_view(self, model: str) -> DataFrame:
        """Register a model as a temporary view with the same name."""
        self[model].createOrReplaceTempView(model)
        return self[model]

    def store(self, warehouse: Warehouse, mart: str) -> DataFrame:
        """Fully rebuild a mart and overwrite the stored table."""
        self._forget(mart)
        if mart == CALENDAR_FACT.name:
            warehouse.publish(
                warehouse.stage_replace(
                    CALENDAR_FACT.as_arranged, self.fact_since(None)
                )
            )
        else:
            warehouse.publish(warehouse.stage_replace(MARTS[mart], self[mart]))
        return self.use_stored(warehouse, mart)

    def store_dimensions(self, warehouse: Warehouse) -> None:
        """Rebuild the listing and host dimensions referenced by the calendar fact table."""
        steps = (partial(self.store, warehouse, mart) for mart in _HISTORY_DIMENSIONS)
        run_concurrently(self.spark, *steps)

    def use_stored(self, warehouse: Warehouse, mart: str) -> DataFrame:
        """Read a mart from the warehouse from now on."""
        setattr(self, mart, warehouse.read(MARTS[mart]))
        if mart in _HISTORY_DIMENSIONS:
            self._forget("listing_timeline")
        return self[mart]

    def quarantine(
        self, warehouse: Warehouse, models: Iterable[str] = VIEWS
    ) -> DataFrame:
        """Write the given staging models' rejects to the quarantine table, and log a warning if there are any."""
        if self.stored_in is warehouse:
            _quarantine_new_rows(
                warehouse,
                [spec for spec in staging.STAGING_SPECS if spec.model in models],
            )
        else:
            warehouse.store(QUARANTINE, self.rejects(models))
        quarantine_df = warehouse.read(QUARANTINE)
        if reject_count := quarantine_df.count():
            log.warning(
                "%d unreadable ids or dates are listed in %s",
                reject_count,
                QUARANTINE.path,
            )
        return quarantine_df

    def _forget(self, *models: str) -> None:
        """Invalidate cached models so that they are replanned on next access."""
        for model in models:
            vars(self).pop(model, None)
