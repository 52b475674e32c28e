"""The staged calendar packed into strips (runs of days) that expand back to accepted and rejected rows.

A listing's nightly rows repeat the same path, id, price and limits. Packing the raw rows before casting
parses each of those strings once per strip instead of once per night.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.feeds import LINEAGE_COLUMNS
from staylake.models.staging import CALENDAR_STAGING
from staylake.operators.day_strips import pack_strips, explode_strips
from staylake.sources.raw_tables import PARTITION_COLUMN

DAY, FLAGS = "calendar_date", ["is_available"]

# Row numbers increase with the date, so subtracting this gives a constant value within a strip.
_DAY_NUMBER = f"zeroifnull(unix_date({DAY}))"


def graded(raw_calendar: DataFrame) -> DataFrame:
    """Pack all raw rows into typed strips. Those flagged `is_rejected` keep raw strict fields in `_texts`."""
    night_staging = CALENDAR_STAGING.only(DAY, *FLAGS)
    strip_staging = CALENDAR_STAGING.only(
        *set(CALENDAR_STAGING.columns).difference(FLAGS)
    )
    nights = raw_calendar.select(
        *(
            column
            for column in raw_calendar.columns
            if column in (*strip_staging.raw_columns, PARTITION_COLUMN)
        ),
        *(field.value().alias(field.name) for field in night_staging.fields),
    )
    # Keep the raw date string only when it fails to parse, so that its strip is rejected.
    grouping_columns = {
        "date": F.when(F.isnull(DAY), F.col("date")),
        "_file_row": F.expr(f"_file_row - {_DAY_NUMBER}"),
    }
    raw_values = F.struct(
        *(field.raw_name for field in strip_staging.fields if field.strict)
    )
    strips = pack_strips(nights.withColumns(grouping_columns), DAY, FLAGS).withColumn(
        "_texts", raw_values
    )
    validated = strip_staging.graded(strips, *FLAGS, "_start", "_days", "_texts").drop(
        DAY
    )
    return validated.withColumn("_texts", F.when(F.col("is_rejected"), F.col("_texts")))


def accepted(strips: DataFrame) -> DataFrame:
    """Return the strips from `graded` that passed validation."""
    return strips.filter("NOT is_rejected").drop("is_rejected", "_texts")


def stg_calendar(strips: DataFrame) -> DataFrame:
    """Explode the accepted strips from `graded` into staged calendar rows."""
    return explode_strips(accepted(strips), DAY, FLAGS).select(
        *CALENDAR_STAGING.columns, "snapshot_date", "_loaded_at"
    )


def rejected_rows(strips: DataFrame) -> DataFrame:
    """Explode the rejected strips from `graded` into rows of raw strict fields and lineage columns."""
    nights = explode_strips(strips.filter("is_rejected"), DAY, FLAGS)
    return nights.withColumn("_file_row", F.expr(f"_file_row + {_DAY_NUMBER}")).select(
        "_texts.*", *LINEAGE_COLUMNS
    )


def count_strip_rows_by_snapshot(strips: DataFrame) -> dict[date | None, int]:
    """Return the unpacked row count per snapshot date, with undated rows keyed by None."""
    return dict(
        strips.groupBy("snapshot_date").agg(F.sum(F.bit_count("_days"))).collect()
    )
