"""The listing, host and date dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.functions.dates import date_literal
from staylake.functions.keys import surrogate_key
from staylake.models.staging import HOST_STAGING
from staylake.operators.history import build_scd2, with_unknown_member

# A change in any of these columns creates a new SCD Type 2 version.
LISTING_TRACKED_COLUMNS = (
    "neighbourhood",
    "room_type",
    "property_type",
    "accommodates",
    "bedrooms",
    "beds",
    "minimum_nights",
)
HOST_TRACKED_COLUMNS = (
    "is_superhost",
    "host_response_time",
    "host_response_rate",
    "host_acceptance_rate",
    "host_listings_count",
    "is_identity_verified",
)

LISTING_ATTRIBUTES = ("listing_name", "host_id", *LISTING_TRACKED_COLUMNS)
VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")

# The date dimension's start date and its horizon beyond the run date.
DIM_DATE_START = date(2010, 1, 1)
DIM_DATE_HORIZON_DAYS = 400


def dim_listing(listing_snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 listing dimension: one row per version, plus the unknown member."""
    versions = build_scd2(
        listing_snapshots, "listing_id", LISTING_TRACKED_COLUMNS
    ).select(
        surrogate_key("listing_id", "valid_from").alias("listing_key"),
        "listing_id",
        *LISTING_ATTRIBUTES,
        *VALIDITY_COLUMNS,
    )
    return with_unknown_member(versions, "listing_key", "listing_name")


def dim_host(stg_hosts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 host dimension: one row per version, plus the unknown member.

    Rows without a snapshot date are excluded because they cannot be ordered in the history.
    """
    versions = build_scd2(
        stg_hosts.filter("snapshot_date IS NOT NULL"), "host_id", HOST_TRACKED_COLUMNS
    ).select(
        surrogate_key("host_id", "valid_from").alias("host_key"),
        *HOST_STAGING.columns,
        *VALIDITY_COLUMNS,
    )
    return with_unknown_member(versions, "host_key", "host_name")


def join_dim_date(rows: DataFrame, dim_date: DataFrame, date_column: str) -> DataFrame:
    """Inner join `rows` to the date dimension on `date_column`.

    The dimension has one row per day regardless of data volume, so it is always broadcast.
    """
    return rows.join(
        F.broadcast(dim_date.withColumnRenamed("date_day", date_column)), date_column
    )


def dim_date(
    spark: SparkSession, run_date: date, load_log: DataFrame | None = None
) -> DataFrame:
    """Build the date dimension, extending far enough past the run date to cover a year of calendar nights.

    If `load_log` is given, the horizon starts from the later of `run_date` and the latest load date, so
    a stale run date cannot leave newly loaded nights without a date row.
    """
    if load_log is None:
        as_of_df = spark.range(1, numPartitions=1).select(
            date_literal(run_date).alias("today")
        )
    else:
        last_load_date = F.max("last_load_time").cast("date")
        as_of_df = load_log.agg(
            F.greatest(date_literal(run_date), last_load_date).alias("today")
        )
    date_spine = F.sequence(
        date_literal(DIM_DATE_START), F.date_add("today", DIM_DATE_HORIZON_DAYS - 1)
    )
    return as_of_df.select(F.explode(date_spine).alias("date_day")).selectExpr(
        "date_day",
        "year(date_day) AS year",
        "quarter(date_day) AS quarter",
        "month(date_day) AS month_num",
        "date_format(date_day, 'MMMM') AS month_name",
        "dayofweek(date_day) - 1 AS day_of_week",
        "weekday(date_day) >= 5 AS is_weekend",
    )
