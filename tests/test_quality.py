"""Each data quality check passes on valid rows and detects an injected violation."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staylake.feeds import CALENDAR, FEEDS
from staylake.operators.frames import create_local_df
from staylake.quality import checks, queries
from staylake.sql_specs import sql_spec
from tests.compare import run_sql
from tests.rows import CLOCK, FEB, JAN, MAR, row_multiset, raw, make_raw_row

VERSIONS_SCHEMA = "id bigint, valid_from date, valid_to date, is_current boolean"

# Includes every column the checks read, so it can be used as a row of any model.
VALID_ROW = {
    **dict.fromkeys(["listing_id", "host_id", "review_id", "price"], "1"),
    **dict.fromkeys(["calendar_day_key", "listing_key", "host_key"], "'a'"),
    **dict.fromkeys(
        ["calendar_date", "snapshot_date", "month_start", "valid_from"],
        "DATE '2025-01-15'",
    ),
    "valid_to": "date(NULL)",
    "is_current": "true",
    "room_type": "'Hotel room'",
    "review_rate": "0.5D",
    "est_occupancy": "0.7D",
}


def make_single_row_df(spark, **overrides):
    return spark.sql(
        f"SELECT {', '.join(f'{value} AS {name}' for name, value in (VALID_ROW | overrides).items())}"
    )


@pytest.mark.parametrize(
    "expected",
    [(0, 0, None, "pass"), (1, 100, 0.01, "pass"), (2, 100, 0.02, "warn")],
    ids=str,
)
def test_orphan_share(spark, expected):
    orphan_count, total_rows, *_ = expected
    fact_df = spark.range(total_rows).select(
        F.expr(f"if(id < {orphan_count}, '-1', 'a')").alias("listing_key")
    )
    assert row_multiset(checks.orphan_share(fact_df)) == row_multiset([expected])


def test_detects_scd2_violations(spark):
    first_versions = {
        1: (FEB, False),
        2: (MAR, False),
        3: (None, True),
        4: (JAN + timedelta(1), False),
    }
    rows = [(key, JAN, *end) for key, end in first_versions.items()]
    rows += [(key, FEB, None, True) for key in first_versions]
    rows += [(5, JAN, FEB, False), (None, JAN, FEB, False)]
    versions_df = create_local_df(spark, VERSIONS_SCHEMA, rows)
    expected_violations = [
        (2, "window overlap"),
        (3, "current-row count <> 1"),
        (5, "current-row count <> 1"),
    ]
    assert row_multiset(
        checks.find_scd2_violations(versions_df, "id"), "nk", "problem"
    ) == row_multiset(expected_violations)
    assert row_multiset(
        checks.find_scd2_violations(versions_df, "id", strict=True)
    ) == row_multiset(
        [
            (2, "window overlap", JAN, MAR, FEB),
            (3, "open version with successor", JAN, None, FEB),
            (3, "current-row count <> 1", None, None, None),
            (4, "window gap", JAN, JAN + timedelta(1), FEB),
            (5, "current-row count <> 1", None, None, None),
        ]
    )


def test_freshness_thresholds_are_inclusive(spark):
    ages = [timedelta(100), timedelta(130), timedelta(130, microseconds=1)]
    tables = {
        feed: raw(spark, feed, [make_raw_row(JAN, _loaded_at=CLOCK - age)])
        for feed, age in zip(FEEDS, ages)
    }
    assert row_multiset(
        checks.source_freshness(tables, CLOCK), "feed", "status"
    ) == row_multiset(
        [("calendar", "pass"), ("listings", "warn"), ("reviews", "error")]
    )
    never_loaded_df = checks.source_freshness(
        {CALENDAR: raw(spark, CALENDAR, [])}, CLOCK
    )
    assert row_multiset(never_loaded_df) == row_multiset(
        [("calendar", None, None, "error")]
    )


def test_duplication_estimates_are_within_three_percent(spark, odd_dir):
    exact_rows = run_sql(sql_spec("exact_calendar_duplication"), odd_dir).to_pylist()
    exact_counts = {row["snapshot_date"]: row for row in exact_rows}
    estimates = queries.approx_calendar_duplication(spark, odd_dir).collect()
    assert len(estimates) == len(exact_counts)
    for snapshot, total_rows, listing_count, night_count in estimates:
        assert (
            total_rows
            == exact_counts[snapshot]["total_rows"]
            >= max(listing_count, night_count)
        )
        assert listing_count == pytest.approx(
            exact_counts[snapshot]["listings"], rel=0.03, abs=2
        )
        assert night_count == pytest.approx(
            exact_counts[snapshot]["nights"], rel=0.03, abs=2
        )
