"""Sets of days, encoded as one bitmask per month.

A calendar has one row per night. Aggregating each month into a bitmask before a shuffle cuts the
shuffled row count by a factor of thirty, and duplicate nights map to the same bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import null_safe_join
from staylake.sources.scratch import materialize

DAY_COUNTERS = tuple(f"_day_{day}" for day in range(1, 32))


def collect_day_mask(date_col: str, condition: str = "true") -> Column:
    """Aggregate the days of one month into a bitmask. Bit 0 is the first of the month.

    Null dates are grouped under a null month and also map to bit 0.
    """
    return F.expr(f"bit_or(if({condition}, {_day_bit_expr(date_col)}, 0L))")


def _day_bit_expr(date_col: str) -> str:
    return f"shiftleft(1L, coalesce(dayofmonth({date_col}), 1) - 1)"


def anti_join_days(
    left: DataFrame, right: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Return the rows of `left` with no match in `right` on `keys` and `date_col` (a null-safe anti join).

    The two sides are compared as monthly bitmasks. When they mostly match, the difference is small
    enough for Spark to broadcast, so the daily rows are never shuffled.
    """
    on = [*keys, "_month"]
    left, right = (
        df.withColumn("_month", F.trunc(date_col, "month")) for df in (left, right)
    )
    left_masks = left.groupBy(*on).agg(collect_day_mask(date_col).alias("_held"))
    right_masks = right.groupBy(*on).agg(collect_day_mask(date_col).alias("_taken"))
    diff = materialize(
        null_safe_join(left_masks, right_masks, on, "left")
        .selectExpr(*on, "_held & ~zeroifnull(_taken) AS _left")
        .filter("_left != 0")
    )
    return null_safe_join(
        left, diff, on, "semi", F.expr(f"(_left & {_day_bit_expr(date_col)}) != 0")
    ).drop("_month")


def pivot_day_counts(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    *extra_aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Pivot daily row counts into the `DAY_COUNTERS` columns per key and `_month`, with any `extra_aggs`.

    If a `weight` column is given, sum it instead of counting rows.
    """
    agg_template = (
        f"sum(if(_day = {{}}, {weight}, 0L))" if weight else "count_if(_day = {})"
    )
    day_aggs = (
        F.expr(f"{agg_template.format(day)} AS {name}")
        for day, name in enumerate(DAY_COUNTERS, 1)
    )
    dated = df.selectExpr(
        "*",
        f"trunc({date_col}, 'month') AS _month",
        f"coalesce(dayofmonth({date_col}), 1) AS _day",
    )
    return dated.groupBy(*keys, "_month").agg(*day_aggs, *extra_aggs)


def duplicate_day_masks(
    df: DataFrame, keys: Sequence[str], date_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build masks of present (`_days`) and duplicate (`_repeated`) days per key and `_month`, with any `extra_aggs`."""

    def mask_counts_above(threshold: int) -> Column:
        bit_exprs = (
            f"if({count_col} > {threshold}, {1 << bit}, 0)"
            for bit, count_col in enumerate(DAY_COUNTERS)
        )
        return F.expr(" | ".join(bit_exprs))

    masks = {"_days": mask_counts_above(0), "_repeated": mask_counts_above(1)}
    return (
        pivot_day_counts(df, keys, date_col, *extra_aggs)
        .withColumns(masks)
        .drop(*DAY_COUNTERS)
    )


def merge_duplicate_masks(
    masks: DataFrame, keys: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Merge masks per key, marking days duplicated within or across rows as `_repeated`, and sum `sum_cols`."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_days")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        masks.withColumn(
            "_covered", F.zeroifnull(F.bit_or("_days").over(preceding_window))
        )
        .groupBy(*keys)
        .agg(
            F.expr("bit_or(_repeated | (_days & _covered)) AS _repeated"),
            *(F.sum(column).alias(column) for column in sum_cols),
        )
    )


def day_counts(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Compute `df.groupBy(*keys, date_col).count()`, shuffling one row of 31 counters per key and month."""
    return (
        pivot_day_counts(df, keys, date_col)
        .selectExpr(
            *keys,
            "_month",
            f"posexplode(array({', '.join(DAY_COUNTERS)})) AS (_offset, count)",
        )
        .filter("count > 0")
        .selectExpr(*keys, f"date_add(_month, _offset) AS {date_col}", "count")
    )


def _day_ranges_within_months(
    monthly_masks: DataFrame, keys: Sequence[str], mask: str
) -> DataFrame:
    shifted_mask = f"shiftright({mask}, _bit)"
    run_length = f"bit_count({shifted_mask} & ~({shifted_mask} + 1))"
    return (
        monthly_masks.withColumn("_bit", F.expr("explode(sequence(0, 30))"))
        .filter(f"getbit({mask} & ~shiftleft({mask}, 1), _bit) = 1")
        .selectExpr(
            *keys,
            "date_add(month_start, _bit) AS first_day",
            f"date_add(month_start, _bit + {run_length} - 1) AS last_day",
        )
    )


def find_day_ranges(
    monthly_masks: DataFrame, keys: Sequence[str], mask: str
) -> DataFrame:
    """Return `first_day` and `last_day` for each maximal run of consecutive days per key (gaps and islands).

    `monthly_masks` must have one row per key and `month_start`.
    """
    window = Window.partitionBy(*keys).orderBy("first_day")
    is_contiguous = F.date_add(F.lag("last_day").over(window), 1).eqNullSafe(
        F.col("first_day")
    )
    return (
        _day_ranges_within_months(monthly_masks, keys, mask)
        .withColumn("_start", F.when(~is_contiguous, F.col("first_day")))
        .withColumn("_start", F.max("_start").over(window))
        .groupBy(*keys, F.col("_start").alias("first_day"))
        .agg(F.max("last_day").alias("last_day"))
    )


def find_day_gaps(
    monthly_masks: DataFrame, keys: Sequence[str], mask: str
) -> DataFrame:
    """Return `first_day` and `last_day` for each gap between a key's date ranges."""
    next_start = F.lead("first_day").over(
        Window.partitionBy(*keys).orderBy("first_day")
    )
    return (
        _day_ranges_within_months(monthly_masks, keys, mask)
        .withColumn("_resumes", next_start)
        .filter("datediff(_resumes, last_day) > 1")
        .select(
            *keys,
            F.date_add("last_day", 1).alias("first_day"),
            F.date_sub("_resumes", 1).alias("last_day"),
        )
    )
