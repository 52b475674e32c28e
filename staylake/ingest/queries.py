"""Load, repair and load audit jobs that run on a folder of input tables.

The input folder is never modified. Jobs that need files unpack the archived landing zone into a
temporary landing folder, and jobs that modify tables use a temporary warehouse.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake import defaults
from staylake.feeds import CALENDAR, FEEDS, LINEAGE_COLUMNS, LISTINGS, REVIEWS, Feed
from staylake.ingest import audit
from staylake.ingest.ledger import import_load_log
from staylake.ingest.loader import bulk_load
from staylake.operators.frames import union_with_tag
from staylake.operators.joins import null_safe_join
from staylake.session import run_concurrently
from staylake.sources.dataset import Dataset
from staylake.sources.landing import Landing
from staylake.sources.raw_tables import RAW_TABLES, import_raw_tables
from staylake.sources.scratch import materialize
from staylake.sources.warehouse import Warehouse


def raw_report(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return a raw table for inspection. For listings, show four columns plus all 90 joined into one string."""
    raw = warehouse.read(RAW_TABLES[feed])
    if feed != LISTINGS:
        return raw.select(*feed.columns, *LINEAGE_COLUMNS)
    payload = F.array_join(
        F.expr(f"array({', '.join(feed.columns)})"), "\x1f", "<null>"
    )
    return raw.select(
        "id",
        "host_id",
        "room_type",
        "price",
        payload.alias("payload_text"),
        *LINEAGE_COLUMNS,
    )


def _bulk_load(
    spark: SparkSession, data_dir: str, feed: Feed, clock: datetime
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landing, _ = run_concurrently(
        spark,
        partial(Landing.unpacked, dataset.landing_files(f"{feed.name}/")),
        partial(import_load_log, warehouse, dataset.load_log()),
    )
    bulk_load(warehouse, landing, feed, clock)
    # The load must be idempotent: a scheduled rerun sees the same files and must add no rows.
    bulk_load(warehouse, landing, feed, clock)
    return raw_report(warehouse, feed)


def bulk_load_calendar(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Load new calendar files, atomically per folder, and return the added rows."""
    return _bulk_load(spark, data_dir, CALENDAR, clock)


def bulk_load_listings(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Load new listings files, atomically per folder, and return the added rows."""
    return _bulk_load(spark, data_dir, LISTINGS, clock)


def bulk_load_reviews(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.CLOCK
) -> DataFrame:
    """Load new reviews files, atomically per folder, and return the added rows."""
    return _bulk_load(spark, data_dir, REVIEWS, clock)


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each landed data file, with its error or record count."""
    landing = Landing.unpacked(Dataset(spark, data_dir).landing_files())
    return audit.file_validation_status(landing.inspect_all())


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts of the landed files and how each differs from its raw table's schema."""
    landing = Landing.unpacked(Dataset(spark, data_dir).landing_files())
    return audit.header_drift(landing.inspect_all(header_only=True))


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object in the landing zone with its load status."""
    dataset = Dataset(spark, data_dir)
    return audit.landing_inventory(dataset.landing_files(), dataset.load_log())


def load_history(
    spark: SparkSession, data_dir: str, clock: datetime = defaults.AUDIT_CLOCK
) -> DataFrame:
    """Return the last two weeks of file loads, newest first, via the `load_history` temp view."""
    audit.recent_loads(
        Dataset(spark, data_dir).load_log(), clock
    ).createOrReplaceTempView("load_history")
    return audit.load_history(spark.table("load_history"))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts per source file with the load log."""
    dataset = Dataset(spark, data_dir)
    return audit.rows_per_file(dataset.raw_tables(), dataset.load_log())


def late_snapshot_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving files, which were loaded after a newer snapshot."""
    return audit.late_snapshot_loads(Dataset(spark, data_dir).raw_tables())


def shifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded files with shifted columns, whose snapshots need to be reloaded."""
    return audit.shifted_files(Dataset(spark, data_dir).raw_tables())


def snapshots_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """List snapshots with column-shifted files, and whether each can be reloaded without losing rows."""
    dataset = Dataset(spark, data_dir)
    landing = Landing.unpacked(dataset.landing_files())
    raw_tables = dataset.raw_tables()
    return audit.snapshots_to_reload(
        audit.shifted_files(raw_tables), landing.inspect_all(), raw_tables
    )


def snapshot_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loaded snapshot's volume with the previous one to detect partial and duplicate loads."""
    return audit.snapshot_volumes(Dataset(spark, data_dir).raw_tables())


def room_type_distribution(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = defaults.SHIFTED_LISTINGS_SNAPSHOT,
) -> DataFrame:
    """Return one snapshot's raw room types, most frequent first. Unexpected values indicate a column shift."""
    return audit.value_distribution(
        Dataset(spark, data_dir).raw(LISTINGS), "room_type", snapshot
    )


def calendar_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw calendar rows per snapshot, and how many have a price or a minimum stay."""
    return audit.calendar_fill_counts(Dataset(spark, data_dir).raw(CALENDAR))
