"""Entry points that run the multi-step pipelines on a directory of input tables.

Incremental jobs are replayed using the raw rows' load timestamps: the first run sees rows loaded
before `first_run_at`, and the second run sees all rows.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake import defaults
from staylake.feeds import CALENDAR, FEEDS, LISTINGS
from staylake.functions.dates import date_literal, timestamp_ntz_literal, month_start
from staylake.ingest.audit import load_history, recent_loads
from staylake.ingest.ledger import import_load_log
from staylake.models.star import CALENDAR_FACT, INPUTS_KEY, MARTS, Star
from staylake.operators.frames import union_all, union_with_tag
from staylake.plans.build import MODEL_INPUTS, build_models, model_summary
from staylake.plans.current_calendar import (
    upsert_current_calendar,
    read_current_calendar,
)
from staylake.plans.refresh import refresh
from staylake.quality.checks import find_orphan_keys
from staylake.session import run_concurrently
from staylake.sources.dataset import Dataset
from staylake.sources.folders import HadoopFolder
from staylake.sources.landing import Landing
from staylake.sources.raw_tables import RAW_TABLES, import_raw_tables
from staylake.sources.warehouse import Warehouse


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
) -> DataFrame:
    """Build all eleven models in `output_dir`, or a temporary warehouse, and return their row counts.

    The input path is saved in the warehouse metadata, so staging views can be read after reopening it.
    """
    star = Star.of(spark, data_dir, run_date)
    warehouse = (
        Warehouse(spark, output_dir) if output_dir else Warehouse.temporary(spark)
    )
    warehouse.publish(notes={INPUTS_KEY: HadoopFolder(spark, data_dir).url})
    build_models(warehouse, star)
    return model_summary(star)


def _row_counts(star: Star, name: str) -> DataFrame:
    counts = {
        relation: df.agg(F.count("*").alias(name))
        for relation, df in star.relations().items()
    }
    return union_with_tag("relation", counts)


def refresh_from_landing(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Refresh from new landing files and return before and after row counts for each raw table and model."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landing, counts_before, *_ = run_concurrently(
        spark,
        partial(Landing.unpacked, dataset.landing_files()),
        partial(_row_counts, Star(spark, dataset.raw, clock.date()), "rows_before"),
        partial(import_raw_tables, warehouse, dataset.raw_tables()),
        partial(import_load_log, warehouse, dataset.load_log()),
    )
    snapshots_to_reload = [
        (LISTINGS, defaults.SHIFTED_LISTINGS_SNAPSHOT),
        (CALENDAR, defaults.SHIFTED_CALENDAR_SNAPSHOT),
    ]
    result = refresh(warehouse, landing, clock, snapshots_to_reload)
    return counts_before.join(_row_counts(result.star, "rows_after"), "relation")


def current_calendar_upsert(
    spark: SparkSession, data_dir: str, first_run_at: datetime = defaults.FIRST_RUN_AT
) -> DataFrame:
    """Upsert both runs' rows and return the latest state of each listing and night."""
    raw_calendar = Dataset(spark, data_dir).raw(CALENDAR)
    warehouse = Warehouse.temporary(spark)
    in_first_run = F.col("_loaded_at") < timestamp_ntz_literal(first_run_at)
    upsert_current_calendar(warehouse, raw_calendar.filter(in_first_run))
    upsert_current_calendar(warehouse, raw_calendar.filter(~in_first_run))
    return read_current_calendar(warehouse)
