"""Data quality checks. Each returns either a `status` or its violations, where an empty result is a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.feeds import Feed
from staylake.functions.dates import timestamp_ntz_literal
from staylake.functions.keys import UNKNOWN_KEY, surrogate_key
from staylake.models.occupancy import OCCUPANCY_CAP
from staylake.models.staging import CALENDAR_GRAIN, LISTING_GRAIN
from staylake.operators.day_sets import (
    day_counts,
    duplicate_day_masks,
    merge_duplicate_masks,
)
from staylake.operators.frames import union_with_tag
from staylake.operators.joins import all_not_null

PASS, WARN, ERROR = "pass", "warn", "error"

# Maximum share of fact rows that may reference the unknown listing, and the source freshness
# thresholds for a warning and an error, in days since a table's last load.
MAX_ORPHAN_SHARE = 0.01
WARN_AFTER_DAYS = 100
ERROR_AFTER_DAYS = 130

IS_ORPHAN = f"listing_key = '{UNKNOWN_KEY}'"
IS_NOT_POSITIVE = "price <= 0"
IS_OUT_OF_BOUNDS = f"est_occupancy NOT BETWEEN 0 AND {OCCUPANCY_CAP}"

# Counts the days that occur more than once, given the output of `merge_duplicate_masks`.
DUPLICATE_DAY_COUNT = "sum(bit_count(_repeated))"

_CURRENT_COUNT_VIOLATION = "current-row count <> 1"
_MICROSECONDS_PER_DAY = 86_400_000_000


def status_from_conditions(error: str = "false", warn: str = "false") -> Column:
    """Build a `status` column from the `error` and `warn` SQL conditions."""
    case_expr = (
        f"CASE WHEN {error} THEN '{ERROR}' WHEN {warn} THEN '{WARN}' ELSE '{PASS}' END"
    )
    return F.expr(case_expr).alias("status")


def count_nulls_by_snapshot(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return nonzero null counts per column and snapshot, computed in a single pass."""
    null_counts = (F.count_if(F.isnull(column)).alias(column) for column in columns)
    return (
        df.groupBy("snapshot_date")
        .agg(F.count("*").alias("total_rows"), *null_counts)
        .unpivot(
            ["snapshot_date", "total_rows"], list(columns), "column_name", "null_rows"
        )
        .filter("null_rows > 0")
        .select("column_name", "snapshot_date", "null_rows", "total_rows")
    )


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the combinations of `columns` that occur more than once, treating nulls as equal."""
    return (
        df.groupBy(*columns)
        .agg(F.count("*").alias("n_records"))
        .filter("n_records > 1")
    )


def find_duplicate_nights(calendar: DataFrame) -> DataFrame:
    """Return duplicate (listing, night, snapshot) keys, shuffling far less than `find_duplicate_keys`."""
    counts = day_counts(calendar, LISTING_GRAIN, "calendar_date")
    return counts.filter("count > 1").selectExpr(*CALENDAR_GRAIN, "count AS n_records")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once."""
    return find_duplicate_keys(df.filter(all_not_null(column)), [column])


def aggregate_calendar_metrics(
    strips: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Aggregate calendar strips into check metrics: the `_repeated` day mask and `null_<column>` row counts."""
    null_counts = {
        f"null_{column}": f"sum(if({column} IS NULL, bit_count(_days), 0))"
        for column in required_columns
    }
    grain = [*LISTING_GRAIN, "_start"]
    # Pre-aggregate strips with the same day mask, so few remain even for heavily duplicated nights.
    distinct_strips = strips.groupBy(*grain, "_days").agg(
        F.expr("if(count(*) > 1, _days, 0L) AS _repeated"),
        *(F.expr(count_expr).alias(name) for name, count_expr in null_counts.items()),
    )
    return merge_duplicate_masks(distinct_strips, grain, *null_counts)


def aggregate_fact_by_month(fact: DataFrame) -> DataFrame:
    """Aggregate the fact into monthly check metrics in one scan, yielding about 1/30 as many rows.

    Returns `duplicate_day_masks` per listing, snapshot and dimension keys, with counts of `rows`,
    `null_keys` and `odd_keys` (day keys that do not match the hash of their row's grain).
    """
    return duplicate_day_masks(
        fact,
        [*LISTING_GRAIN, "listing_key", "host_key"],
        "calendar_date",
        F.count("*").alias("rows"),
        F.count_if(F.isnull("calendar_day_key")).alias("null_keys"),
        F.count_if(
            ~surrogate_key(*CALENDAR_GRAIN).eqNullSafe(F.col("calendar_day_key"))
        ).alias("odd_keys"),
    )


def count_duplicate_day_keys(fact: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Return one row with the `repeated_keys` count.

    Uses the output of `aggregate_fact_by_month`, and scans the fact only if it has mismatched surrogate keys.
    """
    if not monthly_df.filter("odd_keys > 0").isEmpty():
        return find_duplicate_values(fact, "calendar_day_key").selectExpr(
            "count(*) AS repeated_keys"
        )
    return merge_duplicate_masks(monthly_df, [*LISTING_GRAIN, "_month"]).selectExpr(
        f"{DUPLICATE_DAY_COUNT} AS repeated_keys"
    )


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return the non-null values that are not in `accepted_values`."""
    invalid_df = df.filter(~F.col(column).isin(*accepted_values))
    return invalid_df.groupBy(column).agg(F.count("*").alias("n_records"))


def find_orphan_rows(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the rows whose non-null foreign key is missing from the dimension."""
    return df.filter(all_not_null(key)).join(dimension.select(key), key, "left_anti")


def find_orphan_keys(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return the foreign keys missing from the dimension. The fact is aggregated before the join."""
    fact_keys = fact.groupBy(key).agg(
        F.count("*").alias("fact_rows"),
        F.min("snapshot_date").alias("first_snapshot"),
        F.max("snapshot_date").alias("last_snapshot"),
    )
    return find_orphan_rows(fact_keys, dimension, key).withColumnRenamed(
        key, "missing_key"
    )


def find_non_positive_prices(stg_listings: DataFrame) -> DataFrame:
    """Return the listings priced at or below zero. Null prices pass."""
    return stg_listings.filter(IS_NOT_POSITIVE).select(
        "listing_id", "price", "snapshot_date"
    )


def orphan_share(
    fact: DataFrame, weight: str = "1", threshold: float = MAX_ORPHAN_SHARE
) -> DataFrame:
    """Return one status row with the share of fact rows that reference the unknown listing.

    For pre-aggregated input, `weight` is the column holding the fact row count.
    """
    return (
        fact.selectExpr(
            f"coalesce(sum({weight}) FILTER (WHERE {IS_ORPHAN}), 0) AS orphan_rows",
            f"coalesce(sum({weight}), 0) AS total_rows",
        )
        .withColumn("orphan_share", F.try_divide("orphan_rows", "total_rows"))
        .select("*", status_from_conditions(warn=f"orphan_share > {threshold}"))
    )


def occupancy_bounds(est_occupancy: DataFrame) -> DataFrame:
    """Check occupancy bounds, returning one status row per review rate with the number of capped rows."""
    return (
        est_occupancy.groupBy("review_rate")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.expr(IS_OUT_OF_BOUNDS)).alias("out_of_bounds"),
            F.count_if(F.isnull("est_occupancy")).alias("null_rows"),
            F.count_if(F.abs(F.col("est_occupancy") - OCCUPANCY_CAP) <= 1e-9).alias(
                "capped_rows"
            ),
            F.min("est_occupancy").alias("min_occupancy"),
            F.max("est_occupancy").alias("max_occupancy"),
        )
        .select("*", status_from_conditions(error="out_of_bounds > 0"))
    )


def find_scd2_violations(
    dimension: DataFrame, key: str, strict: bool = False
) -> DataFrame:
    """Return the SCD Type 2 violations (`problem`) for each natural key (`nk`).

    Validity intervals must not overlap, and exactly one version must be current. `strict` also
    reports gaps and open-ended versions that have a successor. A violation between two versions
    includes the validity dates of the first and the start date of the second.
    """
    key_window = Window.partitionBy(key)
    conditions = {
        "window overlap": "valid_to > next_valid_from",
        _CURRENT_COUNT_VIOLATION: "version = 1 AND current_versions != 1",
    }
    if strict:
        conditions["window gap"] = "valid_to < next_valid_from"
        conditions["open version with successor"] = (
            "valid_to IS NULL AND next_valid_from IS NOT NULL"
        )
    violations = (
        F.when(F.expr(condition), label) for label, condition in conditions.items()
    )
    date_columns = ("valid_from", "valid_to", "next_valid_from")
    return (
        dimension.filter(all_not_null(key))
        .withColumns(
            {
                "version": F.row_number().over(key_window.orderBy("valid_from")),
                "next_valid_from": F.lead("valid_from").over(
                    key_window.orderBy("valid_from")
                ),
                "current_versions": F.count_if("is_current").over(key_window),
            }
        )
        .select(
            F.col(key).alias("nk"),
            F.explode(F.array(*violations)).alias("problem"),
            *date_columns,
        )
        .filter("problem IS NOT NULL")
        .withColumns(
            {
                name: F.when(F.col("problem") != _CURRENT_COUNT_VIOLATION, F.col(name))
                for name in date_columns
            }
        )
    )


def find_dimension_violations(
    dim_host: DataFrame, dim_listing: DataFrame, strict: bool = False
) -> DataFrame:
    """Run `find_scd2_violations` on the host and listing dimensions."""
    return union_with_tag(
        "dim",
        {
            "dim_host": find_scd2_violations(dim_host, "host_id", strict),
            "dim_listing": find_scd2_violations(dim_listing, "listing_id", strict),
        },
    )


def source_freshness(
    raw_tables: Mapping[Feed, DataFrame],
    clock: datetime,
    warn_after_days: float = WARN_AFTER_DAYS,
    error_after_days: float = ERROR_AFTER_DAYS,
) -> DataFrame:
    """Return one status row per raw table, based on the age of its latest load. An empty table is an error."""
    max_loaded_at = F.max("_loaded_at").alias("max_loaded_at")
    age_days = (
        F.timestamp_diff("MICROSECOND", "max_loaded_at", timestamp_ntz_literal(clock))
        / _MICROSECONDS_PER_DAY
    )
    status = status_from_conditions(
        f"age_days > {error_after_days} OR age_days IS NULL",
        f"age_days > {warn_after_days}",
    )
    latest_loads = union_with_tag(
        "feed", {feed.name: df.agg(max_loaded_at) for feed, df in raw_tables.items()}
    )
    return latest_loads.withColumn("age_days", age_days).select("*", status)
