"""Build slowly changing dimension (SCD) history from periodic snapshots.

The windows here run over one row per entity and snapshot, so window partition size is bounded by
the number of snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions.dates import date_literal
from staylake.functions.keys import UNKNOWN_KEY

MIN_VALID_FROM = date(1900, 1, 1)


def with_validity_interval(snapshots: DataFrame, key: str) -> DataFrame:
    """Add `valid_from` (the row's `snapshot_date`) and `valid_to` (the next one for the same `key`)."""
    window = Window.partitionBy(key).orderBy("snapshot_date")
    return snapshots.withColumns(
        {
            "valid_from": F.col("snapshot_date"),
            "valid_to": F.lead("snapshot_date").over(window),
        }
    )


def build_scd2(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from one row per `key` and `snapshot_date`.

    A version starts at an entity's first row and at every row whose `tracked_columns` differ from
    the previous row; all its columns come from that row. It ends when the next version starts, so
    an entity missing from later snapshots stays current. Values are compared directly, because
    hashes of concatenated strings would collide for ('a-b', 'c') and ('a', 'b-c').
    """
    state = F.struct(*tracked_columns)
    previous_state = F.lag(state).over(Window.partitionBy(key).orderBy("snapshot_date"))
    changed_df = snapshots.withColumn("_same", state.eqNullSafe(previous_state)).filter(
        "NOT _same"
    )
    return with_validity_interval(changed_df.drop("_same"), key).withColumn(
        "is_current", F.isnull("valid_to")
    )


def with_unknown_member(
    dimension: DataFrame, key_column: str, name_column: str
) -> DataFrame:
    """Add the unknown member row that unmatched facts reference."""
    unknown_df = dimension.sparkSession.range(1, numPartitions=1).select(
        F.lit(UNKNOWN_KEY).alias(key_column),
        F.lit("Unknown").alias(name_column),
        date_literal(MIN_VALID_FROM).alias("valid_from"),
        F.lit(True).alias("is_current"),
    )
    return dimension.unionByName(unknown_df, allowMissingColumns=True)


def with_adjacent_snapshots(df: DataFrame) -> DataFrame:
    """Add `previous_snapshot` and `next_snapshot`, based on all distinct snapshot dates in `df`."""
    adjacent_df = (
        df.select("snapshot_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("snapshot_date")).alias("dates"))
        .selectExpr("dates", "posexplode(dates) AS (position, snapshot_date)")
        .selectExpr(
            "snapshot_date",
            "get(dates, position - 1) AS previous_snapshot",
            "get(dates, position + 1) AS next_snapshot",
        )
    )
    # There is at most one snapshot a day, so this is safe to broadcast.
    return df.join(F.broadcast(adjacent_df), "snapshot_date")
