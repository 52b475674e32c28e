"""Tests for load audits and diagnostics against hand-calculated results. File contents are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

from staylake.feeds import CALENDAR, LISTINGS, REVIEWS
from staylake.ingest import audit
from staylake.ingest.ledger import FAILED, LOADED, SKIPPED
from staylake.operators.frames import create_local_df
from staylake.quality import diagnostics
from staylake.sources.dataset import LANDING_FILES_SCHEMA, LOAD_LOG_SCHEMA
from tests.rows import (
    CLOCK,
    FEB,
    JAN,
    MAR,
    row_multiset,
    deliver,
    raw,
    rounded_multiset,
    make_raw_row,
    make_star_schema,
)

LATER = CLOCK + timedelta(1)


def make_raw_records(path, count=1, loaded_at=CLOCK, **values):
    return [
        {"_source_file": path, "_file_row": n, "_loaded_at": loaded_at, **values}
        for n in range(1, count + 1)
    ]


def make_load_log(spark, *entries):
    log_rows = (
        {"file_name": path, "status": status, "row_count": row_count}
        for path, status, row_count in entries
    )
    return create_local_df(
        spark,
        LOAD_LOG_SCHEMA,
        [entry | {"table_name": "CALENDAR"} for entry in log_rows],
    )


def test_load_is_late_only_if_newer_snapshot_was_loaded_strictly_earlier(spark):
    rows = (
        make_raw_records(f"dt={FEB}/a")
        + make_raw_records(f"dt={JAN}/same instant")
        + make_raw_records(f"dt={JAN}/late", 2, LATER)
    )
    rows += (
        make_raw_records(f"dt={FEB}/more", 1, LATER)
        + make_raw_records(f"dt={MAR}/a", 1, LATER)
        + make_raw_records("undated", 1, LATER)
    )
    assert row_multiset(
        audit.late_snapshot_loads({CALENDAR: raw(spark, CALENDAR, rows)})
    ) == row_multiset([("calendar", f"dt={JAN}/late", LATER, JAN, FEB, 2, 77)])


def test_rows_per_file_classifies_each_load_log_mismatch(spark):
    rows = (
        make_raw_records("ok", 2)
        + make_raw_records("twice")
        + make_raw_records("twice", 1, LATER)
        + make_raw_records("unlogged")
        + make_raw_records("short")
    )
    log_entries = [
        ("ok", FAILED, 0),
        ("ok", LOADED, 2),
        *[("twice", LOADED, 1)] * 2,
        ("short", LOADED, 5),
        ("lost", LOADED, 3),
    ]
    report_df = audit.rows_per_file(
        {CALENDAR: raw(spark, CALENDAR, rows)}, make_load_log(spark, *log_entries)
    )
    assert row_multiset(report_df.drop("table_name")) == row_multiset(
        [
            ("ok", 2, 1, 1, 2, "ok"),
            ("twice", 2, 2, 2, 2, "loaded again"),
            ("unlogged", 1, 1, 0, 0, "not logged"),
            ("short", 1, 1, 1, 5, "count differs"),
            ("lost", 0, 0, 1, 3, "count differs"),
        ]
    )


def test_duplicate_load_does_not_mask_missing_file(spark):
    april = date(2025, 4, 15)
    files = {JAN: "abcdefghij", FEB: "abcdefghi", MAR: "abcdefghij"}
    rows = [
        row
        for day, names in files.items()
        for name in names
        for row in make_raw_records(f"dt={day}/{name}", 70)
    ]
    rows += make_raw_records(f"dt={FEB}/a", 70, LATER) + [
        row for name in files[JAN] for row in make_raw_records(f"dt={april}/{name}", 7)
    ]
    assert rounded_multiset(
        audit.snapshot_volumes({CALENDAR: raw(spark, CALENDAR, rows)}).drop("feed")
    ) == row_multiset(
        [
            (JAN, 10, 0, 700, 700, 9, None, "", False),
            (FEB, 9, 1, 700, 630, 10, -0.1, "files loaded twice, files missing", True),
            (MAR, 10, 0, 700, 700, 10, 0.111111, "", False),
            (april, 10, 0, 70, 70, 10, -0.9, "records fell", True),
        ]
    )


def test_file_is_flagged_when_more_than_half_its_rows_have_shifted_columns(spark):
    calendar = make_raw_records("most", 2, price="3") + make_raw_records(
        "most", price="3", minimum_nights="1"
    )
    listings = (
        make_raw_records("half", room_type="[]")
        + make_raw_records("half")
        + make_raw_records(f"dt={JAN}/all", room_type="[]")
    )
    tables = {
        CALENDAR: raw(spark, CALENDAR, calendar),
        LISTINGS: raw(spark, LISTINGS, listings),
    }
    assert row_multiset(audit.shifted_files(tables)) == row_multiset(
        [("calendar", "most", None, 3, 2), ("listings", f"dt={JAN}/all", JAN, 1, 1)]
    )


def test_header_drift_compares_names_and_positions_even_in_malformed_files(landing):
    header = "listing_id,date,available,minimum_nights,maximum_nights"
    file_contents = {
        f"dt={JAN}/a": f"{header}\n",
        f"dt={JAN}/b": f'{header}\r\n"cut',
        "empty": "",
        "odd": '"date", id\n',
    }
    deliver(
        landing,
        {f"calendar/{name}.csv.gz": body for name, body in file_contents.items()},
    )
    missing_columns = (
        "listing_id,available,price,adjusted_price,minimum_nights,maximum_nights"
    )
    assert row_multiset(
        audit.header_drift(landing.inspect_all(header_only=True)).drop("feed")
    ) == row_multiset(
        [
            (JAN, header, 2, 5, "price,adjusted_price", "", 2),
            (None, "date, id", 1, 2, missing_columns, " id", 1),
        ]
    )


def test_landing_file_state_reflects_most_successful_load_attempt(spark):
    loaded_path = "calendar/a.csv.gz"
    failed_path = "calendar/b.csv.gz"
    skipped_path = "calendar/c.csv.gz"
    ignored_path = "calendar/notes.txt"
    files_df = create_local_df(
        spark,
        LANDING_FILES_SCHEMA,
        [
            (path, CLOCK, "é")
            for path in (loaded_path, failed_path, skipped_path, ignored_path)
        ],
    )
    log_df = make_load_log(
        spark,
        (loaded_path, FAILED, 0),
        (loaded_path, LOADED, 1),
        (failed_path, FAILED, 0),
        (skipped_path, SKIPPED, 0),
    )
    assert row_multiset(
        audit.landing_inventory(files_df, log_df),
        "path",
        "text_bytes",
        "attempts",
        "state",
    ) == row_multiset(
        [
            (loaded_path, 2, 2, "loaded"),
            (failed_path, 2, 1, "failed"),
            (skipped_path, 2, 1, "new"),
            (ignored_path, 2, 0, "ignored"),
        ]
    )


def test_availability_reconciliation_distinguishes_incomplete_calendar_from_mismatch(
    spark,
):
    reported_availability = {1: 2, 2: 364, 3: 365, 4: 1, 5: None}
    flags_by_offset = {-1: "t", 0: "t", 1: "f", 364: "t", 365: "t"}
    star = make_star_schema(
        spark,
        listings=[
            make_raw_row(JAN, id=listing_id, availability_365=count)
            for listing_id, count in (reported_availability | {6: 0}).items()
        ],
        calendar=[
            make_raw_row(
                JAN, listing_id=listing_id, date=JAN + timedelta(offset), available=flag
            )
            for listing_id in reported_availability
            for offset, flag in flags_by_offset.items()
        ],
    )
    statuses = ["match", "short calendar", "differs", "differs", "not stated"]
    expected = [
        (n, JAN, reported_availability[n], 2, 3, status)
        for n, status in enumerate(statuses, 1)
    ]
    report_df = diagnostics.availability_reconciliation(
        star.listing_sightings, star.calendar_months
    )
    assert row_multiset(report_df) == row_multiset(
        [*expected, (6, JAN, 0, None, None, "no calendar")]
    )
    gaps_df = diagnostics.calendar_coverage_gaps(star.stg_calendar).filter(
        "listing_id = 1"
    )
    assert row_multiset(gaps_df) == row_multiset(
        [(1, JAN, JAN + timedelta(2), JAN + timedelta(363), 362)]
    )


def test_review_rate_fit_uses_twelve_months_before_snapshot(spark):
    review_dates = ["2023-12-31", "2024-01-01", "2024-12-31", "2025-01-01"]
    star = make_star_schema(
        spark,
        listings=[
            make_raw_row(JAN, id=n, estimated_occupancy_l365d=nights)
            for n, nights in enumerate((10, 4, None), 1)
        ],
        reviews=[
            make_raw_row(JAN, id=review_id, listing_id=1, date=day)
            for review_id, day in enumerate(review_dates)
        ],
    )
    fit_df = diagnostics.review_rate_fit(star.est_occupancy, star.raw(LISTINGS)).filter(
        "review_rate = 0.5"
    )
    # The estimates are 12 nights for listing 1 and 0 for listing 2, giving errors of +2 and -4.
    assert rounded_multiset(fit_df) == row_multiset([(JAN, 0.5, 2, 7, -1, 3)])


def test_reported_review_counts_are_reconciled_with_distinct_reviews(spark):
    star = make_star_schema(
        spark,
        listings=[
            make_raw_row(JAN, id=n, number_of_reviews=count)
            for n, count in enumerate((1, 0, 2, None), 1)
        ],
        reviews=[
            make_raw_row(JAN, id=7, listing_id=1),
            make_raw_row(JAN, id=7, listing_id=1),
            make_raw_row(FEB, id=7, listing_id=1),
        ],
    )
    assert row_multiset(
        diagnostics.review_count_reconciliation(
            star.listing_sightings, star.raw(REVIEWS)
        )
    ) == row_multiset(
        [
            (1, JAN, 1, 1, "match"),
            (2, JAN, 0, 0, "match"),
            (3, JAN, 2, 0, "differs"),
            (4, JAN, None, 0, "not stated"),
            (1, FEB, None, 1, "no listing"),
        ]
    )


def test_unmatched_calendar_listings_are_classified_by_reason(spark):
    listings = [
        make_raw_row(MAR, id=2, host_id=9),
        make_raw_row(JAN, id=3, host_id=9),
        make_raw_row(FEB, id=4),
        make_raw_row(FEB, id=5, host_id=9),
    ]
    star = make_star_schema(
        spark,
        listings=listings,
        calendar=[make_raw_row(FEB, listing_id=n) for n in (1, 1, 2, 3, 4, 5)],
    )
    unmatched_df = diagnostics.unmatched_calendar_listings(
        star.stg_calendar, star.listing_sightings, star.dim_host
    )
    assert row_multiset(unmatched_df) == row_multiset(
        [
            (1, FEB, 2, "never listed", None),
            (2, FEB, 1, "not yet listed", MAR),
            (3, FEB, 1, "missing from snapshot", JAN),
            (4, FEB, 1, "host unknown", FEB),
        ]
    )


def test_diagnostics_report_host_conflicts_cast_losses_and_column_profile(spark):
    values = [(None, "2", "free"), ("t", "2.0", "free"), ("t", " 2", "$1,000")]
    rows = [
        make_raw_row(
            JAN,
            host_id=7,
            host_is_superhost=flag,
            host_listings_count=count,
            price=price,
        )
        for flag, count, price in values
    ]
    tables = make_star_schema(spark, listings=rows).raw_tables()
    assert row_multiset(
        diagnostics.host_attribute_conflicts(tables[LISTINGS])
    ) == row_multiset([(7, JAN, "is_superhost", 2, 3, 2)])
    assert row_multiset(diagnostics.lenient_cast_losses(tables)) == row_multiset(
        [("listings", "price", "free", 2)]
    )
    assert row_multiset(
        diagnostics.column_profile(
            tables[LISTINGS], ["price", "host_is_superhost", "beds"]
        )
    ) == row_multiset(
        [
            (JAN, "price", 3, 3, 2, 6),
            (JAN, "host_is_superhost", 3, 2, 1, 1),
            (JAN, "beds", 3, 0, 0, None),
        ]
    )
