"""Pack daily rows into bitmask-encoded strips for joins and shuffles, and explode them back into rows.

A strip encodes rows that differ only in their date and boolean columns. `_days` is a bitmask of those
dates, as offsets from the Monday `_start`, and each boolean column is a bitmask of the days on which it
is true. Unlike day sets, strips preserve duplicates: exploding returns exactly the rows that were packed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum days per strip: a whole number of weeks that fits in a 64-bit mask.
STRIP_DAYS = 56

# Maximum strips per bundle. Keys with more strips are split across multiple bundles.
BUNDLE_STRIPS = 10_000


def pack_strips(rows: DataFrame, day: str, flags: Sequence[str]) -> DataFrame:
    """Pack daily rows into strips. Rows out of consecutive date order just produce shorter strips.

    Row position minus day offset is constant within a strip, so a strip has no duplicate days. This
    requires a deterministic row order across task retries, which file scans provide but shuffles do not.
    """
    group_columns = rows.drop(day, *flags).columns
    flag_masks = (
        F.expr(f"bit_or(shiftleft(bigint({flag}), _bit)) AS {flag}") for flag in flags
    )
    return (
        rows.withColumn(
            "_bit",
            F.expr(
                f"zeroifnull(pmod(datediff({day}, DATE '1970-01-05'), {STRIP_DAYS}))"
            ),
        )
        .selectExpr(
            "*",
            f"date_sub({day}, _bit) AS _start",
            "monotonically_increasing_id() - _bit AS _strip",
        )
        .groupBy(*group_columns, "_start", "_strip", *map(F.isnull, flags))
        .agg(F.expr("bit_or(shiftleft(1L, _bit)) AS _days"), *flag_masks)
        .select(*group_columns, *flags, "_start", "_days")
    )


def explode_strips(strips: DataFrame, day: str, flags: Sequence[str]) -> DataFrame:
    """Explode strips back into daily rows."""
    return _decode_day_bit(
        strips.selectExpr("*", f"explode(sequence(0, {STRIP_DAYS - 1})) AS _bit"),
        day,
        flags,
    )


def _decode_day_bit(strips: DataFrame, day: str, flags: Sequence[str]) -> DataFrame:
    decoded = {day: F.date_add("_start", "_bit")} | {
        flag: F.expr(f"getbit({flag}, _bit) = 1") for flag in flags
    }
    return (
        strips.filter("getbit(_days, _bit) = 1")
        .withColumns(decoded)
        .drop("_start", "_days", "_bit")
    )


def bundle_strips(strips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect strips into arrays by `keys` and `_start`, so they can be exploded in date order."""
    grain = [*keys, "_start"]
    row_number = F.row_number().over(Window.partitionBy(*grain).orderBy("_days"))
    return (
        strips.withColumn("_bundle", F.ceil(row_number / BUNDLE_STRIPS))
        .groupBy(*grain, "_bundle")
        .agg(
            F.collect_list(F.struct(*strips.drop(*grain).columns)).alias("_strips"),
            F.bit_or("_days").alias("_held"),
        )
        .selectExpr(*grain, "_strips", "_held", "0 AS _offset")
    )


def split_bundles(
    bundles: DataFrame, span_days: int, chunk_days: int, start_column: str
) -> DataFrame:
    """Split bundles of `span_days` days into chunks of `chunk_days`, adding each start date as `start_column`."""
    chunk_mask = f"shiftleft({(1 << chunk_days) - 1}L, _offset)"
    return (
        bundles.withColumn(
            "_offset",
            F.expr(
                f"explode(sequence(_offset, _offset + {span_days - chunk_days}, {chunk_days}))"
            ),
        )
        .filter(f"(_held & {chunk_mask}) != 0")
        .withColumn(
            "_strips",
            F.expr(f"filter(_strips, strip -> (strip._days & {chunk_mask}) != 0)"),
        )
        .withColumn(start_column, F.date_add("_start", "_offset"))
    )


def explode_bundles(
    bundles: DataFrame, span_days: int, day: str, flags: Sequence[str]
) -> DataFrame:
    """Explode bundles of `span_days` days into daily rows, ordered by bundle and then by date."""
    daily_df = bundles.selectExpr(
        "*", f"explode(sequence(_offset, _offset + {span_days - 1})) AS _bit"
    )
    return _decode_day_bit(
        daily_df.selectExpr("*", "inline(_strips)").drop("_strips", "_held", "_offset"),
        day,
        flags,
    )
