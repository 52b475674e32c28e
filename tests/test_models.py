"""Tests for the data models, using cases small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from staylake.models.dimensions import dim_date
from staylake.models.occupancy import est_occupancy
from staylake.operators.frames import create_local_df
from tests.rows import FEB, JAN, MAR, row_multiset, make_raw_row, make_star_schema


def expected_surrogate_key(natural_key: int, valid_from: date) -> str:
    return md5(f"{natural_key}-{valid_from}".encode()).hexdigest()


@pytest.fixture
def history(spark):
    listings = [
        *(
            make_raw_row(day, id=1, host_id=10, beds=beds)
            for day, beds in [(JAN, 1), (FEB, 2), (FEB, 9), (MAR, 1)]
        ),
        *(
            make_raw_row(day, id=2, host_id=host)
            for day, host in [(JAN, 10), (FEB, 11), (MAR, 11)]
        ),
        *(make_raw_row(day, id=3, host_id=10) for day in (JAN, MAR)),
        *(make_raw_row(day, id=4, host_id=10) for day in (None, MAR)),
        *(make_raw_row(day, id=5, beds=beds) for day, beds in [(JAN, None), (FEB, 1)]),
    ]
    calendar = [
        make_raw_row(FEB, listing_id=listing, date="2025-06-01")
        for listing in (1, 2, 3, 4, 5, None)
    ]
    return make_star_schema(spark, listings=listings, calendar=calendar)


def test_only_tracked_attribute_changes_create_scd2_versions(history):
    assert row_multiset(
        history.dim_listing, "listing_id", "host_id", "beds", "valid_from", "valid_to"
    ) == row_multiset(
        [
            (1, 10, 1, JAN, FEB),
            (1, 10, 2, FEB, MAR),
            (1, 10, 1, MAR, None),
            (2, 10, None, JAN, None),
            (3, 10, None, JAN, None),
            (4, 10, None, MAR, None),
            (5, None, None, JAN, FEB),
            (5, None, 1, FEB, None),
            (None, None, None, date(1900, 1, 1), None),
        ]
    )


def test_fact_keys_resolve_as_of_snapshot_date_not_calendar_date(history):
    assert row_multiset(
        history.fct_calendar_day, "listing_id", "listing_key", "host_key"
    ) == row_multiset(
        [
            (1, expected_surrogate_key(1, FEB), expected_surrogate_key(10, JAN)),
            (2, expected_surrogate_key(2, JAN), expected_surrogate_key(11, FEB)),
            (3, expected_surrogate_key(3, JAN), "-1"),
            (4, "-1", "-1"),
            (5, expected_surrogate_key(5, FEB), "-1"),
            (None, "-1", "-1"),
        ]
    )


def test_each_fact_week_is_contiguous_and_sorted_in_one_file(
    spark, warehouse, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    calendar_rows = [
        make_raw_row(JAN, listing_id=n % 9, date=date(2025, 1 + n * 7 % 12, 1 + n % 28))
        for n in range(200)
    ]
    make_star_schema(spark, calendar=calendar_rows).store(warehouse, "fct_calendar_day")
    files, runs = list(tmp_path.glob(f"**/snapshot_date={JAN}/*.parquet")), []
    for file in files:
        rows = [
            (row["listing_id"], row["calendar_date"])
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        runs += [
            (week, list(run))
            for week, run in groupby(rows, lambda row: row[1].isocalendar().week)
        ]
    assert len(files) > 1 and sum(len(run) for _, run in runs) == 200
    assert len(dict(runs)) == len(runs)
    assert all(run == sorted(run) for _, run in runs)


def test_host_deduplication_keeps_first_valid_row(spark):
    listings = [
        make_raw_row(JAN, host_id="12", host_name="rejected", host_since="long ago"),
        make_raw_row(JAN, host_id="012", host_name="kept", id="unreadable"),
        make_raw_row(JAN, host_id="12", host_name="later"),
        make_raw_row(JAN, host_id=None, host_name="nobody", host_since="never"),
    ]
    star = make_star_schema(spark, listings=listings)
    assert row_multiset(star.stg_hosts, "host_id", "host_name") == row_multiset(
        [(12, "kept")]
    )
    assert row_multiset(
        star.rejects(), "model", "column_name", "raw_value", "_file_row"
    ) == row_multiset(
        [
            ("stg_hosts", "host_since", "long ago", 1),
            ("stg_listings", "id", "unreadable", 2),
        ]
    )


def test_review_deduplication_keeps_earliest_non_null_snapshot(spark):
    reviews = [
        make_raw_row(day, id=1, reviewer_id=reviewer)
        for day, reviewer in [(None, 7), (FEB, 8), (JAN, "gone")]
    ]
    fact_df = make_star_schema(spark, reviews=reviews).fct_reviews
    assert row_multiset(
        fact_df, "review_id", "reviewer_id", "first_seen_snapshot"
    ) == row_multiset([(1, None, JAN)])


def test_dim_date_extends_past_run_date_or_last_load(spark):
    days = sorted(dim_date(spark, date(2026, 6, 24)).collect())
    assert (len(days), days[-1].date_day) == (6418, date(2027, 7, 28))
    assert tuple(days[0]) == (date(2010, 1, 1), 2010, 1, 1, "January", 5, False)
    assert [(day.day_of_week, day.is_weekend) for day in days[1:4]] == [
        (6, True),
        (0, True),
        (1, False),
    ]

    load_log_df = create_local_df(
        spark, "last_load_time timestamp_ntz", [(datetime(2026, 6, 26, 23),)]
    )
    assert dim_date(spark, date(2026, 6, 24), load_log_df).count() == 6420
    assert dim_date(spark, date(2026, 6, 24), load_log_df.limit(0)).count() == 6418


def test_occupancy_applies_minimum_stay_and_cap(spark):
    review_dates = (
        [(1, "2025-04-02")] * 2
        + [(2, "2025-02-02")] * 5
        + [(3, "2025-03-02"), (4, None)]
    )
    star = make_star_schema(
        spark,
        reviews=[
            make_raw_row(MAR, id=n, listing_id=listing, date=day)
            for n, (listing, day) in enumerate(review_dates)
        ],
        calendar=[
            make_raw_row(
                JAN, listing_id=1, date="2025-04-01", price="$999", minimum_nights=9
            ),
            make_raw_row(
                FEB, listing_id=1, date="2025-04-30", price="$100", minimum_nights=2
            ),
            make_raw_row(
                JAN, listing_id=2, date="2025-02-01", price="$150", minimum_nights=4
            ),
        ],
    )
    estimates = est_occupancy(
        star.fct_reviews, star.stg_calendar, rates=[0.5]
    ).collect()
    assert {row.listing_id: row[-4:] for row in estimates} == {
        1: pytest.approx((4, 12, 0.4, 1200)),
        2: pytest.approx((10, 40, 0.7, 2940)),
        3: pytest.approx((2, 6, 6 / 31, 0)),
        4: (2, 6, None, None),
    }


def test_price_gap_requires_five_peers_and_nonzero_median(spark):
    prices_by_neighbourhood = {
        "five": [80, 90, 100, 110, 150, None],
        "four": [80, 90, 100.01, 110],
        "free": [0, 0, 0, 10, 20],
        "ties": [199.99, 200, 200, 200, 200.01],
        None: [1, 2, 3, 4, 5],
    }
    listings = [
        make_raw_row(
            day,
            neighbourhood_cleansed=neighbourhood,
            room_type="Hotel room",
            price=price,
        )
        for day in (JAN, FEB, None)
        for neighbourhood, prices in prices_by_neighbourhood.items()
        for price in prices
    ]
    gaps_df = make_star_schema(spark, listings=listings).pricing_gap
    assert row_multiset(
        gaps_df, "listing_key", "neighbourhood", "peer_median_price", "price_gap_pct"
    ) == row_multiset(
        [
            (None, "five", 100, Decimal(gap))
            for gap in ("-0.2", "-0.1", "0", "0.1", "0.5")
        ]
        + [(None, "four", Decimal("95.005"), None)] * 4
        + [(None, "free", 0, None)] * 5
        + [
            (None, "ties", 200, Decimal(gap))
            for gap in ("-0.0001", "0", "0", "0", "0.0001")
        ]
    )


def test_latest_snapshot_is_selected_before_filtering_null_prices(spark):
    peer_group = {"neighbourhood_cleansed": "North", "room_type": "Hotel room"}
    listings = [
        make_raw_row(JAN, id=1, price=80, **peer_group),
        make_raw_row(FEB, id=1, price=None, **peer_group),
    ]
    assert make_star_schema(spark, listings=listings).latest_price_gaps.isEmpty()
