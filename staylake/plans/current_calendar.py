"""Maintain the latest known state of each listing and night."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.feeds import FILE_ORDER, LINEAGE_COLUMNS
from staylake.functions.dates import month_start
from staylake.models.staging import CALENDAR_STAGING, CALENDAR_GRAIN
from staylake.operators.day_sets import collect_day_mask
from staylake.operators.joins import all_not_null
from staylake.operators.merge import stage_merge
from staylake.sources.warehouse import Table, Warehouse

# A snapshot covers the year ahead, so merging one leaves earlier quarter partitions untouched.
CURRENT_CALENDAR = Table("marts", "current_calendar", "quarter")

_UPSERT_KEY = ["listing_id", "calendar_date"]
_MONTH_KEY = ["listing_id", "month_start"]
_STATE_COLUMNS = ["is_available", "price", "minimum_nights", "snapshot_date"]


def _first_occurrence_mask(*order_by: Column | str) -> Column:
    """Return a bitmask of the strip's days that appear in no preceding strip."""
    preceding_window = (
        Window.partitionBy(*_MONTH_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col("days").bitwiseAND(
        F.bitwise_not(F.zeroifnull(F.bit_or("days").over(preceding_window)))
    )


def _get_latest_state(nights: DataFrame) -> DataFrame:
    """Return the first row of each night's latest snapshot, with the night's minimum `first_snapshot`.

    As in `monthly_availability_masks`, each month's nights are shuffled as bitmask strips in which record
    number minus day is constant, and deduplication uses bitwise operations on whole strips.
    """
    strips = (
        nights.withColumn("month_start", month_start("calendar_date"))
        .withColumn("_file_row", F.col("_file_row") - F.dayofmonth("calendar_date"))
        .groupBy(
            *_MONTH_KEY,
            "price",
            "minimum_nights",
            "snapshot_date",
            "first_snapshot",
            "quarter",
            *LINEAGE_COLUMNS,
        )
        .agg(
            collect_day_mask("calendar_date").alias("days"),
            collect_day_mask("calendar_date", "is_available").alias("open"),
            collect_day_mask("calendar_date", "is_available IS NULL").alias("unknown"),
        )
    )
    first_seen_masks = F.collect_list(
        F.expr("if(oldest != 0, struct(first_snapshot, oldest), NULL)")
    )
    return (
        strips.withColumn(
            "newest", _first_occurrence_mask(F.desc("snapshot_date"), *FILE_ORDER)
        )
        .withColumn("oldest", _first_occurrence_mask("first_snapshot"))
        .filter("(newest | oldest) != 0")
        .withColumn("firsts", first_seen_masks.over(Window.partitionBy(*_MONTH_KEY)))
        .drop("first_snapshot", "oldest")
        .selectExpr("*", "inline(firsts)")
        .filter("(newest & oldest) != 0")
        .selectExpr("*", "explode(sequence(0, 30)) AS bit")
        .filter("getbit(newest & oldest, bit) = 1")
        .withColumns(
            {
                "calendar_date": F.date_add("month_start", "bit"),
                "is_available": F.expr(
                    "if(getbit(unknown, bit) = 1, NULL, getbit(open, bit) = 1)"
                ),
                "_file_row": F.expr("_file_row + bit + 1"),
            }
        )
        .select(
            *_UPSERT_KEY, "quarter", *_STATE_COLUMNS, *LINEAGE_COLUMNS, "first_snapshot"
        )
    )


def upsert_current_calendar(warehouse: Warehouse, raw_calendar: DataFrame) -> None:
    """Upsert a batch of raw calendar rows into the current calendar.

    Each row retains its snapshot date and lineage, so a late-arriving snapshot never overwrites a
    newer one and the merge is idempotent.
    """
    batch = (
        CALENDAR_STAGING.accepted(raw_calendar)
        .filter(all_not_null(*CALENDAR_GRAIN))
        .selectExpr(
            *_UPSERT_KEY,
            *_STATE_COLUMNS,
            *LINEAGE_COLUMNS,
            "snapshot_date AS first_snapshot",
            "trunc(calendar_date, 'quarter') AS quarter",
        )
    )
    warehouse.publish(
        stage_merge(warehouse, CURRENT_CALENDAR, batch, _get_latest_state)
    )


def read_current_calendar(warehouse: Warehouse) -> DataFrame:
    """Return one row per listing and night, with its last-seen and first-seen snapshot dates."""
    return warehouse.read(CURRENT_CALENDAR).select(
        *_UPSERT_KEY, *_STATE_COLUMNS, "first_snapshot"
    )
