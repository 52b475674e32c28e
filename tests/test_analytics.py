"""Tests for the analytics reports against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from staylake.analytics import (
    amenities,
    availability,
    comparables,
    hosts,
    prices,
    regulation,
    revenue,
    reviews,
)
from staylake.analytics.listings import (
    listing_change_log,
    listing_churn,
    listing_retention,
    listings_as_of,
)
from staylake.feeds import LISTINGS, REVIEWS
from tests.rows import (
    CLOCK,
    FEB,
    JAN,
    MAR,
    row_multiset,
    raw,
    rounded_multiset,
    make_raw_row,
    make_star_schema,
)


def make_listing(snapshot, listing_id, area="North", room_type="Home", **values):
    return make_raw_row(
        snapshot,
        id=listing_id,
        neighbourhood_cleansed=area,
        room_type=room_type,
        **values,
    )


def make_listing_history(listing_id, **series):
    """Build a listing's JAN, FEB and MAR rows, given one value per snapshot for each attribute."""
    return [
        make_listing(
            snapshot, listing_id, **{name: values[i] for name, values in series.items()}
        )
        for i, snapshot in enumerate((JAN, FEB, MAR))
    ]


def make_calendar_from_flags(snapshot, start_date, flags):
    """Build calendar rows for listing 1 from nightly availability flags. A space skips that night."""
    nights = (
        (start_date + timedelta(offset), flag) for offset, flag in enumerate(flags)
    )
    return [
        make_raw_row(snapshot, listing_id=1, date=night, available=flag)
        for night, flag in nights
        if flag != " "
    ]


def test_overlapping_calendar_ranges_are_deduplicated_in_file_order(spark):
    rng, rows = Random(5), []
    for file_name, loaded_at in [
        ("a", CLOCK),
        ("b", CLOCK),
        ("a", CLOCK - timedelta(1)),
    ]:
        nights = [
            (listing_id, date(2025, 1, 20) + timedelta(start + offset))
            for listing_id, start in (
                (rng.randint(1, 3), rng.randint(0, 20)) for _ in range(8)
            )
            for offset in range(rng.randint(1, 25))
        ]
        for row_number, (listing_id, night) in enumerate(nights, 1):
            lineage = {
                "_file_row": row_number,
                "_source_file": f"dt={JAN}/{file_name}",
                "_loaded_at": loaded_at,
            }
            flag = rng.choice(["t", "f", None])
            rows.append(
                make_raw_row(
                    JAN, listing_id=listing_id, date=night, available=flag, **lineage
                )
            )

    first_flags = {}
    for row in sorted(
        rows, key=lambda row: (row["_file_row"], row["_source_file"], row["_loaded_at"])
    ):
        first_flags.setdefault((row["listing_id"], row["date"]), row["available"])
    actual = [
        (str(month.listing_id), str(month.month_start + timedelta(bit)), flag)
        for month in make_star_schema(
            spark, calendar=rows + rows[:40]
        ).calendar_months.collect()
        for flag, day_mask in (("t", month.open), ("f", month.closed))
        for bit in range(31)
        if day_mask >> bit & 1
    ]
    assert row_multiset(actual) == row_multiset(
        (*key, flag) for key, flag in first_flags.items() if flag
    )


def test_median_polish_ignores_an_outlier(spark):
    base_prices = {"North": 100, "South": 60, "West": 80}
    factors = {"Home": 2, "Room": 1, "Bed": 0.5}
    expected = {
        (area, room): base_prices[area] * factors[room]
        for area in base_prices
        for room in factors
    }
    listings = [
        make_raw_row(
            JAN, id=listing_id, neighbourhood_cleansed=area, room_type=room, price=price
        )
        for listing_id, ((area, room), price) in enumerate(
            (expected | {("North", "Home"): 9000}).items()
        )
    ]
    fitted_df = prices.peer_price_median_polish(
        make_star_schema(spark, listings=listings).listing_sightings, sweeps=2
    )
    assert {
        row[:2]: row.expected_price for row in fitted_df.collect()
    } == pytest.approx(expected)


def test_retention_uses_initial_room_type_and_distinguishes_returning_from_continuous_listings(
    spark,
):
    listings = make_listing_history(1, room_type=("Home", "Room", "Room")) + [
        make_listing(JAN, 2),
        make_listing(MAR, 2),
    ]
    listings += [make_listing(FEB, 3, room_type=None)] * 2 + [make_listing(None, 4)]
    assert row_multiset(
        listing_retention(make_star_schema(spark, listings=listings).listing_sightings)
    ) == row_multiset(
        [
            (JAN, "Home", JAN, 2, 2, 2, 1.0),
            (JAN, "Home", FEB, 2, 1, 1, 0.5),
            (JAN, "Home", MAR, 2, 2, 1, 1.0),
            (FEB, None, FEB, 1, 1, 1, 1.0),
            (FEB, None, MAR, 1, 0, 0, 0.0),
        ]
    )


def test_booking_curve_splits_by_month_and_compares_only_nights_in_both_snapshots(
    spark,
):
    calendar = make_calendar_from_flags(
        JAN, date(2025, 2, 27), "ttftt"
    ) + make_calendar_from_flags(FEB, date(2025, 2, 27), "fttt ")
    assert row_multiset(
        availability.booking_curve(
            make_star_schema(spark, calendar=calendar).calendar_months
        )
    ) == row_multiset([(FEB, JAN, 0, 2, 2, 1, 0, 0.5), (FEB, JAN, 1, 2, 1, 0, 1, 0.0)])


def test_host_transfers_skip_null_hosts_and_flag_returns_to_previous_host(spark):
    listings = make_listing_history(1, host_id=(10, None, 10)) + make_listing_history(
        2, host_id=(10, 20, 10)
    )
    listings += make_listing_history(3, host_id=(10, None, 20))
    assert row_multiset(
        hosts.host_transfers(
            make_star_schema(spark, listings=listings).listing_sightings
        )
    ) == row_multiset(
        [
            (2, FEB, JAN, 10, 20, False),
            (2, MAR, FEB, 20, 10, True),
            (3, MAR, JAN, 10, 20, False),
        ]
    )


def test_churn_uses_last_neighbourhood_and_counts_returning_listings(spark):
    listings = [
        make_listing(JAN, 1),
        make_listing(MAR, 1),
        make_listing(JAN, 2),
        make_listing(FEB, 2, "South"),
        make_listing(MAR, 3, None),
    ]
    assert row_multiset(
        listing_churn(make_star_schema(spark, listings=listings).listing_sightings)
    ) == row_multiset(
        [
            (JAN, "North", 2, 0, 0, 0),
            (FEB, "North", 0, 0, 0, 1),
            (FEB, "South", 0, 1, 0, 0),
            (MAR, "North", 0, 0, 1, 0),
            (MAR, "South", 0, 0, 0, 1),
            (MAR, None, 1, 0, 0, 0),
        ]
    )


def test_change_log_compares_consecutive_versions_and_ignores_price(spark):
    star = make_star_schema(
        spark,
        listings=make_listing_history(
            1, beds=(1, 1, None), price=(10, 20, 30), area=("A", "A", "B")
        ),
    )
    assert row_multiset(listing_change_log(star.dim_listing)) == row_multiset(
        [(1, MAR, "beds", "1", None, 59), (1, MAR, "neighbourhood", "A", "B", 59)]
    )


def test_listings_as_of_includes_delisted_listings_with_point_in_time_host(spark):
    listings = make_listing_history(
        1, host_id=(7, 7, 7), host_is_superhost="ftf", price=(10, 20, 30)
    )
    listings += [make_listing(JAN, 2, host_id=7, price=5), make_listing(MAR, 3)]
    star = make_star_schema(spark, listings=listings)
    as_of_df = listings_as_of(
        star.listing_sightings, star.dim_listing, star.dim_host, MAR - timedelta(1)
    )
    assert row_multiset(
        as_of_df, "listing_id", "last_seen", "price", "is_superhost"
    ) == row_multiset([(1, FEB, 20, True), (2, JAN, 5, True)])


def test_superhost_transitions_require_non_null_statuses(spark):
    listings = make_listing_history(
        1,
        host_id=(7, 7, 7),
        host_is_superhost="ftf",
        host_response_rate=(None, "50%", None),
    )
    listings += [
        *make_listing_history(2, host_id=(8, 8, 8), host_is_superhost=("f", None, "t")),
        make_listing(FEB, 3, host_id=7),
    ]
    star = make_star_schema(spark, listings=listings)
    assert row_multiset(
        hosts.superhost_transitions(star.dim_host, star.listing_sightings)
    ) == row_multiset([(FEB, "gained", 1, 2, 0.5), (MAR, "lost", 1, 1, None)])


def test_host_concentration_breaks_ties_by_lowest_host_id(spark):
    listings = [
        make_listing(JAN, i, host_id=host_id)
        for i, host_id in enumerate((9, 9, 8, 8, 7, None))
    ]
    concentration_df = hosts.host_concentration(
        make_star_schema(spark, listings=listings).listing_sightings
    )
    assert rounded_multiset(concentration_df) == row_multiset(
        [(JAN, "North", "Home", 5, 3, 8, 0.4, 0.36)]
    )


def test_operator_groups_link_hosts_by_permit_and_listing_but_not_free_text(spark):
    listings = make_listing_history(1, host_id=(3, 2, 2), license=(None, None, "str-1"))
    listings += [
        make_listing(JAN, i, host_id=host_id, license=text)
        for i, host_id, text in [(2, 4, " STR-1 "), (3, 4, "Exempt")]
    ]
    listings.append(make_listing(JAN, 4, host_id=1, license="Exempt"))
    assert row_multiset(
        hosts.host_operator_groups(raw(spark, LISTINGS, listings))
    ) == row_multiset([(1, 1, 1, 1), (2, 2, 3, 3), (3, 2, 3, 3), (4, 2, 3, 3)])


def test_revenue_falls_back_to_last_known_then_earliest_listing_price(spark):
    listings = make_listing_history(1, price=(None, 100, 200), host_id=(7, 7, 8)) + [
        make_listing(JAN, 2, "South")
    ]
    stays = [(1, "2024-12-31"), (1, "2025-03-01"), (1, "2025-04-10"), (2, "2025-04-10")]
    star = make_star_schema(
        spark,
        listings=listings,
        calendar=[make_raw_row(MAR, listing_id=1, date="2025-04-20", price=50)],
        reviews=[
            make_raw_row(MAR, id=i, listing_id=listing_id, date=day)
            for i, (listing_id, day) in enumerate(stays)
        ],
    )
    # At this review rate, each review represents two stays of three nights.
    occupancy_df = star.est_occupancy.filter("review_rate = 0.5")
    monthly_df = revenue.est_revenue_with_fallback(occupancy_df, star.listing_sightings)
    assert rounded_multiset(
        monthly_df.select("listing_id", "nightly_price", "price_source", "est_revenue")
    ) == row_multiset(
        [
            (1, 100, "listing", 600),
            (1, 200, "listing", 1200),
            (1, 50, "calendar", 300),
            (2, None, "none", 0),
        ]
    )
    yearly_df = revenue.host_year_revenue(monthly_df, star.listing_sightings)
    assert rounded_multiset(yearly_df.drop("avg_occupancy")) == row_multiset(
        [(7, 2024, 0.5, 1, 1, 600), (8, 2025, 0.5, 1, 2, 1500)]
    )
    april_df = revenue.neighbourhood_month_occupancy(
        occupancy_df, star.dim_listing
    ).filter("month(month_start) = 4")
    assert rounded_multiset(april_df.drop("month_start")) == row_multiset(
        [("North", 0.5, 1, 1, 0.2, 300), ("South", 0.5, 1, 1, 0.2, 0)]
    )


def test_price_gaps_require_five_peers_and_determine_extremes_and_occupancy_bands(
    spark,
):
    snapshot_prices = {
        JAN: (100, 100, 100, 100, 120),
        FEB: (100, 100, 100, 100, None),
        MAR: (20, 95, 100, 300, 300),
    }
    listings = [
        make_listing(day, i, price=price)
        for day in snapshot_prices
        for i, price in enumerate(snapshot_prices[day], 1)
    ]
    review_rows = [
        make_raw_row(MAR, id=i, listing_id=4, date=day)
        for i, day in enumerate(("2024-04-30", "2025-03-01"))
    ]
    star = make_star_schema(spark, listings=listings, reviews=review_rows)

    history_df = prices.pricing_gap_history(
        star.listing_sightings, star.dim_listing
    ).filter("listing_id >= 4")
    jan_gap_pct = Decimal("0.2")
    assert row_multiset(
        history_df, "listing_id", "snapshot_date", "price_gap_pct", "previous_gap_pct"
    ) == row_multiset(
        [
            (4, JAN, 0, None),
            (4, FEB, None, 0),
            (4, MAR, 2, None),
            (5, JAN, jan_gap_pct, None),
            (5, MAR, 2, jan_gap_pct),
        ]
    )
    extremes_df = prices.pricing_gap_extremes(star.latest_price_gaps, limit=1)
    assert row_multiset(extremes_df, "side", "position", "listing_id") == row_multiset(
        [("over", 1, 4), ("under", 1, 1)]
    )
    bands_df = prices.price_gap_vs_occupancy(
        star.latest_price_gaps, star.est_occupancy, star.stg_listings
    )
    assert rounded_multiset(
        bands_df.filter("review_rate = 0.5").drop("review_rate")
    ) == row_multiset(
        [
            (-0.5, 1, 0, 0),
            (Decimal("-0.1"), 1, 0, 0),
            (0, 1, 0, 0),
            (1, 2, 1, round(0.2 / 12 / 2, 6)),
        ]
    )


def test_price_change_counts_only_listings_priced_in_both_adjacent_snapshots(spark):
    listings = (
        make_listing_history(1, price=(100, 150, 150))
        + make_listing_history(2, price=(100, 50, 0))
        + make_listing_history(3, price=(1, None, 9))
    )
    assert row_multiset(
        prices.same_listing_price_change(
            make_star_schema(spark, listings=listings).listing_sightings
        )
    ) == row_multiset(
        [(FEB, "North", JAN, 2, 1, 1, 1.0), (MAR, "North", FEB, 1, 0, 0, 1.0)]
    )


def test_calendar_aggregates_by_peer_group_and_weekend(spark):
    nights = [
        (1, 6, "t", 10),
        (1, 7, "f", 20),
        (1, 8, None, 50),
        (1, 9, "t", None),
        (2, 7, "f", 80),
    ]
    star = make_star_schema(
        spark,
        listings=[make_listing(JAN, 1, host_id=7, host_is_superhost="t")],
        calendar=[
            make_raw_row(
                JAN,
                listing_id=listing_id,
                date=f"2025-06-0{day}",
                available=flag,
                price=price,
            )
            for listing_id, day, flag, price in nights
        ],
    )
    matched_metrics = (4, 1, round(2 / 3, 6), round(80 / 3, 6))
    assert rounded_multiset(
        availability.availability_rollup(star.stg_calendar, star.dim_listing)
    ) == row_multiset(
        [
            (JAN, "room_type", "North", "Home", *matched_metrics),
            (JAN, "room_type", None, None, 1, 1, 0, 80),
            (JAN, "neighbourhood", "North", None, *matched_metrics),
            (JAN, "neighbourhood", None, None, 1, 1, 0, 80),
            (JAN, "snapshot", None, None, 5, 2, 0.5, 40),
        ]
    )
    rates_df = availability.weekend_rates_by_host_status(
        star.stg_calendar, star.listing_sightings, star.dim_host, star.dim_date
    )
    assert row_multiset(
        rates_df.drop("snapshot_date", "year", "month_num")
    ) == row_multiset(
        [
            (False, True, 2, 2, 1, 10),
            (True, True, 2, 0, 2, 35),
            (True, None, 1, 0, 1, 80),
        ]
    )
    quartiles_df = prices.peer_price_quartiles(star.stg_calendar, star.dim_listing)
    assert row_multiset(quartiles_df) == row_multiset(
        [(JAN, "North", "Home", 3, 10, 20, 50)]
    )


def test_pickup_compares_shared_nights_and_missing_night_ends_unavailable_run(spark):
    start_date = date(2025, 5, 30)
    months_df = make_star_schema(
        spark,
        calendar=make_calendar_from_flags(JAN, start_date, "ttftf")
        + make_calendar_from_flags(MAR, start_date, "fff tf f"),
    ).calendar_months
    assert row_multiset(availability.booking_pickup(months_df)) == row_multiset(
        [(1, MAR, JAN, 4, 2, 2, 1, 1.0)]
    )
    runs_df = availability.unavailable_night_runs(months_df).filter(
        f"snapshot_date = '{MAR}'"
    )
    assert row_multiset(runs_df, "run_start", "nights", "lead_days") == row_multiset(
        [(start_date, 3, 76), (date(2025, 6, 4), 1, 81), (date(2025, 6, 6), 1, 83)]
    )


def test_review_is_withdrawn_only_if_listing_has_later_review_snapshot(spark):
    rows = [
        make_raw_row(snapshot, id=1, listing_id=7, comments="Fine")
        for snapshot in (JAN, FEB)
    ]
    rows += [
        make_raw_row(JAN, id=2, listing_id=7, comments="Fine"),
        make_raw_row(FEB, id=2, listing_id=7, date=JAN),
    ]
    rows += [
        make_raw_row(JAN, id=3, listing_id=7),
        make_raw_row(JAN, id=4, listing_id=8),
    ]
    assert row_multiset(
        reviews.review_revisions(raw(spark, REVIEWS, rows))
    ) == row_multiset([(2, 7, JAN, FEB, 2, 2, False), (3, 7, JAN, JAN, 1, 1, True)])


def test_reviews_use_point_in_time_host_and_trend_fills_missing_months(spark):
    review_dates = [date(2024, 2, 1), FEB - timedelta(1), FEB]
    review_rows = [
        make_raw_row(MAR, id=i, listing_id=1, date=day)
        for i, day in enumerate(review_dates)
    ]
    star = make_star_schema(
        spark, listings=make_listing_history(1, host_id=(7, 8, 9)), reviews=review_rows
    )
    joined_df = reviews.reviews_point_in_time(
        star.fct_reviews, star.listing_sightings, star.dim_listing, star.dim_host
    )
    assert row_multiset(
        joined_df.selectExpr("review_id", "host_id", "listing_key = '-1'").collect()
    ) == row_multiset([(0, None, True), (1, 7, False), (2, 8, False)])
    trend = sorted(
        reviews.review_trend(
            star.fct_reviews, star.dim_listing, star.dim_date
        ).collect()
    )
    assert [row[2:] for row in trend] == [(1, 1, None), *[(0, 1, None)] * 11, (2, 2, 1)]


def test_comparables_handle_antimeridian_distance_limit_and_dense_clusters(spark):
    # At the equator, 0.017989 degrees is 2,000.3 metres and 0.017992 degrees is 2,000.6 metres.
    coordinates = {
        1: (0, 179.9995),
        2: (0, -179.9995),
        3: (0, 0),
        4: (0, 0.017989),
        5: (0, -0.017992),
        6: (91, 0),
    }
    coordinates |= dict.fromkeys(range(100, 400), (50, 8))
    listings = [
        make_listing(MAR, i, price=i, latitude=lat, longitude=lon)
        for i, (lat, lon) in coordinates.items()
    ]
    origin = {"latitude": 0, "longitude": 0}
    listings += [
        make_listing(FEB, 7, price=1, **origin),
        make_listing(MAR, 8, price=0, **origin),
    ]
    listings.append(make_listing(MAR, 9, room_type="Tent", price=1, **origin))
    actual_df = comparables.nearest_comparables(
        comparables.get_geolocated_listings(raw(spark, LISTINGS, listings))
    )
    expected = [
        (1, 1, 2, 111, 1, 2),
        (2, 1, 1, 111, 2, 1),
        (3, 1, 4, 2000, 3, 4),
        (4, 1, 3, 2000, 4, 3),
    ]
    for listing_id in range(100, 400):
        lowest_ids = [peer_id for peer_id in range(100, 106) if peer_id != listing_id][
            :5
        ]
        expected += [
            (listing_id, rank, peer_id, 0, listing_id, peer_id)
            for rank, peer_id in enumerate(lowest_ids, 1)
        ]
    assert row_multiset(actual_df) == row_multiset(expected)


def test_listings_with_invalid_amenities_are_reported_and_remain_in_peer_group(
    spark, warehouse
):
    listing_data = [
        (50, "[]"),
        (80, '["Wifi"]'),
        (100, "Wifi"),
        (110, '["Wifi", "Wifi"]'),
        (200, '["Pool", "Wifi"]'),
    ]
    listing_data.append((None, '["Pool", "Caf\\u00e9"]'))
    listings = [
        make_listing(JAN, i, price=price, amenities=text)
        for i, (price, text) in enumerate(listing_data)
    ]
    premium_df = amenities.amenity_price_premium(
        amenities.extract_listing_amenities(warehouse, raw(spark, LISTINGS, listings))
    )
    assert row_multiset(premium_df.drop("snapshot_date")) == row_multiset(
        [
            ("Wifi", 3, 0.6, Decimal("0.1"), -0.5),
            ("Pool", 2, 0.4, 1, Decimal("-0.2")),
            ("Café", 1, 0.2, None, Decimal("-0.05")),
        ]
    )
    assert row_multiset(warehouse.read(amenities.INVALID_AMENITIES)) == row_multiset(
        [(2, JAN)]
    )


def test_shared_permit_requires_distinct_non_null_hosts_in_same_snapshot(spark):
    # The permit numbers are synthetic.
    rows = [
        make_listing(JAN, 1, host_id=7, license=" ab-1"),
        make_listing(JAN, 1, host_id=7),
    ]
    rows += [
        make_listing(JAN, 2, "South", host_id=8, license="AB-1", minimum_nights=30)
    ]
    rows += [
        make_listing(JAN, 3, host_id=7, license="X9", minimum_nights=29),
        make_listing(JAN, 4, license="X9"),
    ]
    rows += [
        make_listing(JAN, 5, host_id=5, license="Exempt"),
        make_listing(JAN, 6, host_id=6, license="Exempt"),
    ]
    rows += [
        make_listing(JAN, 7, host_id=5, license=" "),
        make_listing(JAN, 8, host_id=6),
        make_listing(JAN, 9, minimum_nights=1),
    ]
    rows += [
        make_listing(FEB, 1, host_id=7, license="AB-1"),
        make_listing(None, 2, host_id=8, license="AB-1"),
    ]
    report_df = regulation.permit_compliance(
        regulation.extract_listing_licenses(raw(spark, LISTINGS, rows))
    )
    assert row_multiset(report_df) == row_multiset(
        [
            (JAN, "North", 8, 0, 1, 2, 2, 3, 0.375),
            (JAN, "South", 1, 1, 0, 0, 0, 0, None),
            (FEB, "North", 1, 0, 0, 1, 0, 0, 0.0),
        ]
    )


def test_minimum_stay_switches_require_threshold_crossing_and_skip_nulls(spark):
    rows = make_listing_history(
        1, minimum_nights=(29, 30, 2), license=(None, "Exempt", "P1")
    )
    rows += make_listing_history(
        2, minimum_nights=(1, None, 90)
    ) + make_listing_history(3, minimum_nights=(30, 365, None))
    switches_df = regulation.minimum_stay_switches(
        regulation.extract_listing_licenses(raw(spark, LISTINGS, rows))
    )
    assert row_multiset(switches_df) == row_multiset(
        [
            (1, FEB, JAN, 29, 30, True, False, False),
            (1, MAR, FEB, 30, 2, False, False, True),
            (2, MAR, JAN, 1, 90, True, False, False),
        ]
    )


def test_seasonal_index_is_computed_within_listings_and_weights_them_equally(spark):
    nights = [
        (1, JAN, 40),
        (1, JAN + timedelta(1), 60),
        *[(1, FEB, 200)] * 5,
        (1, MAR, 0),
    ]
    nights += [(2, JAN, 900), (2, FEB, 900), (3, FEB, 5000), (4, JAN, 90), (4, FEB, 10)]
    calendar = [
        make_raw_row(JAN, listing_id=listing_id, date=night, price=price)
        for listing_id, night, price in nights
    ]
    star = make_star_schema(
        spark,
        calendar=calendar,
        listings=[make_listing(JAN, listing_id) for listing_id in (1, 2, 3)],
    )
    assert rounded_multiset(
        prices.seasonal_price_index(star.stg_calendar, star.listing_sightings)
    ) == row_multiset(
        [
            (JAN, "Home", date(2025, 1, 1), 2, 0.707107),
            (JAN, "Home", date(2025, 2, 1), 2, 1.414214),
            (JAN, None, date(2025, 1, 1), 1, 3.0),
            (JAN, None, date(2025, 2, 1), 1, 0.333333),
        ]
    )


def test_review_is_late_arriving_only_for_snapshots_containing_its_listing(spark):
    rows = [
        make_raw_row(snapshot, id=1, listing_id=7, date=JAN)
        for snapshot in (JAN, FEB, MAR)
    ]
    rows += [
        make_raw_row(MAR, id=2, listing_id=7, date=JAN),
        make_raw_row(MAR, id=3, listing_id=8, date=JAN),
    ]
    rows += [
        make_raw_row(MAR, id=4, listing_id=7, date=FEB),
        make_raw_row(None, id=5, listing_id=7, date=JAN),
    ]
    star = make_star_schema(spark, reviews=rows)
    assert row_multiset(
        reviews.review_completeness(star.fct_reviews, star.raw(REVIEWS))
    ) == row_multiset([(FEB, 1, 2, 1, 0.5), (MAR, 2, 3, 0, 1.0), (MAR, 1, 1, 0, 1.0)])


def test_guest_counts_as_returning_only_in_later_years(spark):
    stays = [
        (1, 7, 2022),
        (1, 7, 2022),
        (2, 7, 2022),
        (1, 7, 2024),
        (1, 8, 2024),
        (2, 8, 2024),
        (3, 7, 2024),
    ]
    stays += [(4, 8, 2024), (4, None, 2023), (None, 7, 2024)]
    rows = [
        make_raw_row(
            MAR,
            id=review_id,
            reviewer_id=reviewer_id,
            listing_id=listing_id,
            date=date(year, 6, 1),
        )
        for review_id, (reviewer_id, listing_id, year) in enumerate(stays)
    ]
    assert row_multiset(
        reviews.returning_guests(make_star_schema(spark, reviews=rows).fct_reviews)
    ) == row_multiset([(2022, 3, 2, 0, 0, 0.0), (2024, 5, 4, 2, 1, 0.5)])
