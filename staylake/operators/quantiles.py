"""Exact medians and quantiles for groups of any size.

Spark's `median` holds all distinct values of a group in the memory of one task. These operators
instead take a histogram (`groupBy(*keys, value_column).count()`) and search it in two steps: count
the rows in each narrow value bucket to locate the one containing the target rank, then sort only
that bucket. The number of buckets is bounded by the range of the data type.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.joins import null_safe_join

# Buckets have equal width on a log scale, giving each a relative width of about 0.1%.
_BUCKETS_PER_LOG_UNIT = 1024


def _log_bucket(column: str) -> Column:
    return F.expr(
        f"int(signum({column}) * floor(log1p(abs({column})) * {_BUCKETS_PER_LOG_UNIT})) AS _band"
    )


def with_running_count(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add `reached`, the group's cumulative row count through each non-null value, and `n`, its total."""
    bucketed = histogram.select("*", _log_bucket(value_column))
    group_window = Window.partitionBy(*keys)
    buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("count").alias("_size"))
        .withColumn(
            "_below",
            F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size"),
        )
        .withColumn("n", F.sum("_size").over(group_window))
    )
    running_count = F.col("_below") + F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_column)
    )
    return null_safe_join(bucketed, buckets, [*keys, "_band"]).select(
        *histogram.columns, running_count.alias("reached"), "n"
    )


def values_at_ranks(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, str],
) -> DataFrame:
    """Return each group's non-null count `n` and its value at each of the `ranks`.

    `ranks` maps an output column to a SQL expression in `n` that gives a position from 1 to `n`.
    """
    bucketed = histogram.select(*keys, value_column, "count", _log_bucket(value_column))

    # Give null values no weight instead of filtering them out, so Spark can reuse the shuffle
    # exchange from the caller's other uses of the histogram.
    bucket_size = F.sum(F.when(F.isnotnull(value_column), F.col("count")))
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(bucket_size.alias("_size"))
        .withColumn(
            "_below",
            F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size"),
        )
        .withColumn("n", F.sum("_size").over(group_window))
        .filter(
            " OR ".join(
                f"({rank}) - _below BETWEEN 1 AND _size" for rank in ranks.values()
            )
        )
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_column)
    rank_values = [
        F.expr(f"min({value_column}) FILTER (WHERE _reached >= {rank})").alias(name)
        for name, rank in ranks.items()
    ]
    return (
        null_safe_join(bucketed, target_buckets, [*keys, "_band"])
        .withColumn("_reached", F.col("_below") + F.sum("count").over(bucket_window))
        .groupBy(*keys, "n")
        .agg(*rank_values)
    )


def exact_median(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return `n` and `median` per group with non-null values, averaging the middle two when `n` is even."""
    middle_values = values_at_ranks(
        histogram, keys, value_column, {"low": "(n + 1) DIV 2", "high": "n DIV 2 + 1"}
    )
    return middle_values.selectExpr(*keys, "n", "(low + high) / 2 AS median")
