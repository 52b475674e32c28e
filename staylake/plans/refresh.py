"""End-to-end refresh for new landing files: load, repair, build and validate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from staylake.feeds import FEEDS, Feed
from staylake.ingest.loader import OnError, bulk_load
from staylake.ingest.repair import reload_snapshot
from staylake.models.star import Star
from staylake.plans.build import build_models
from staylake.quality.checks import source_freshness
from staylake.quality.suite import QualityReport, run_checks
from staylake.session import run_concurrently
from staylake.sources.landing import Landing
from staylake.sources.raw_tables import create_raw_tables
from staylake.sources.warehouse import Table, Warehouse

FRESHNESS = Table("audit", "source_freshness")


@dataclass(frozen=True)
class RefreshResult:
    """The rebuilt models with their data quality and source freshness results."""

    star: Star
    quality: QualityReport
    freshness: DataFrame


def refresh(
    warehouse: Warehouse,
    landing: Landing,
    clock: datetime,
    snapshots_to_reload: Sequence[tuple[Feed, date]] = (),
) -> RefreshResult:
    """Load all valid new files, reload the given snapshots, rebuild all models and run quality checks.

    The calendar fact is fully refreshed to include late-arriving and repaired snapshots. Failed
    checks are reported but do not trigger a rollback.
    """

    def ingest_feed(feed: Feed) -> None:
        bulk_load(warehouse, landing, feed, clock, OnError.SKIP_FILE)
        for snapshot in (
            snapshot
            for reload_feed, snapshot in snapshots_to_reload
            if reload_feed == feed
        ):
            reload_snapshot(warehouse, landing, feed, snapshot, clock)

    create_raw_tables(warehouse)
    run_concurrently(warehouse.spark, *(partial(ingest_feed, feed) for feed in FEEDS))

    star = Star.of_warehouse(warehouse, clock.date())
    build_models(warehouse, star, full_refresh=True)

    quality, freshness = run_concurrently(
        warehouse.spark,
        partial(run_checks, warehouse, star),
        partial(warehouse.store, FRESHNESS, source_freshness(star.raw_tables(), clock)),
    )
    return RefreshResult(star, quality, freshness)
