"""Joins between skewed DataFrames and lookup tables with few rows per key.

No broadcast hints are used. Spark broadcasts a lookup automatically if it is small enough;
otherwise adaptive query execution (AQE) splits skewed shuffle partitions across tasks.

AQE's skew join optimization applies only if both sides come directly from a shuffle and no
downstream step relies on the join's partitioning. A plain equi-join often does not qualify, because
its lookup or its result is grouped by the join key. A null-safe join is partitioned on derived
expressions that no other step shares, so the joins here always qualify.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys`, treating nulls as equal, as GROUP BY does. Output key columns come from `left`."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    if condition is not None:
        join_condition &= condition
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join to a lookup table on `keys`. Null keys never match."""
    return null_safe_join(df, lookup.filter(all_not_null(*keys)), keys, how, condition)


def point_in_time_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    as_of: Column | str,
    columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add `columns` from the version of `key` that is valid at `as_of`."""
    lookup = versions.selectExpr(
        key, "valid_from AS _from", "valid_to AS _to", *columns
    )
    return lookup_join(df, lookup, [key], how, valid_at(as_of, "_from", "_to")).drop(
        "_from", "_to"
    )


def current_version_join(
    df: DataFrame, versions: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add `columns` from the current version of `key`, or nulls if there is none."""
    return lookup_join(df, versions.filter("is_current").select(key, *columns), [key])


def valid_at(
    as_of: Column | str, start: str = "valid_from", end: str = "valid_to"
) -> Column:
    """Return a predicate that checks `as_of` is in `[start, end)`. A null `end` is unbounded."""
    as_of = F.col(as_of) if isinstance(as_of, str) else as_of
    return (F.col(start) <= as_of) & (F.isnull(end) | (as_of < F.col(end)))


def all_not_null(*columns: str) -> Column:
    """Return a not-null predicate on all `columns`. Unlike `dropna`, it can be split and pushed down by Catalyst."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))
