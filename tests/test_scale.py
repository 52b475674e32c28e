"""Tests for the query plan properties that the library relies on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.analytics.prices import pricing_gap_extremes
from staylake.feeds import CALENDAR
from staylake.models.facts import resolve_snapshot_keys, with_dimension_keys
from staylake.models.pricing import latest_prices
from staylake.models.star import Star
from staylake.operators.joins import null_safe_join
from staylake.sources.raw_tables import import_raw_tables
from tests.rows import FEB, JAN, MAR, row_multiset, raw, make_raw_row, make_star_schema


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    """Disable auto-broadcast and lower AQE thresholds so Spark plans test data as it would large data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which one listing accounts for a third of the rows."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS listing_id",
        f"if(id % 2 = 0, DATE '{JAN}', DATE '{FEB}') AS snapshot_date",
        "xxhash64(id) AS load",
    )


def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    joined_df = null_safe_join(
        skewed, skewed.groupBy("listing_id").count(), ["listing_id"]
    )
    assert "skew=true" in executed_plan(
        joined_df.groupBy("listing_id").agg(F.max("load"), F.max("count"))
    )


def test_dimension_key_lookup_uses_skew_join(spark, skewed):
    timeline_df = make_star_schema(
        spark, listings=[make_raw_row(JAN, id=0, host_id=1)]
    ).listing_timeline
    plan = executed_plan(
        with_dimension_keys(skewed, resolve_snapshot_keys(timeline_df, [JAN]))
    )
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[[^\]]*listing_id[^\]]*snapshot_date.*LeftOuter\n",
        plan,
    )


def test_resolves_keys_only_for_requested_snapshots(spark):
    star = make_star_schema(
        spark,
        listings=[
            make_raw_row(JAN, id=1, host_id=1),
            make_raw_row(FEB, id=2, host_id=1),
            make_raw_row(MAR, id=3),
        ],
    )
    keys_df = resolve_snapshot_keys(star.listing_timeline, [FEB]).selectExpr(
        "listing_id", "snapshot_date", "isnull(host_key)"
    )
    assert row_multiset(keys_df.collect()) == row_multiset(
        [(1, FEB, True), (2, FEB, False)]
    )


def test_staging_snapshot_filter_prunes_raw_partitions(spark, warehouse):
    import_raw_tables(
        warehouse,
        {CALENDAR: raw(spark, CALENDAR, [make_raw_row(JAN), make_raw_row(FEB)])},
    )
    recent_df = Star.of_warehouse(warehouse).stg_calendar.filter(
        f"snapshot_date >= DATE '{FEB}'"
    )
    assert re.search(rf"PartitionFilters: \[[^\]]*{FEB}", executed_plan(recent_df))


def test_report_prunes_columns_and_applies_group_limit_before_shuffle(spark, odd_dir):
    star = Star.of(spark, odd_dir)
    scan_plan = executed_plan(latest_prices(star.stg_listings))
    scanned_columns = set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", scan_plan))
        )
    )
    assert scanned_columns == {
        "id",
        "host_id",
        "neighbourhood_cleansed",
        "room_type",
        "price",
        "_source_file",
    }
    plan = executed_plan(pricing_gap_extremes(star.latest_price_gaps))
    assert re.search("WindowGroupLimit .*Partial", plan) and "raw_listings" not in plan
