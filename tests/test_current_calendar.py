"""Tests for upserting calendar rows as date runs, checked against a brute-force Python implementation."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from random import Random

from staylake.feeds import CALENDAR
from staylake.models.staging import CALENDAR_STAGING
from staylake.plans.current_calendar import (
    upsert_current_calendar,
    read_current_calendar,
)
from tests.effort import measure_execution
from tests.rows import (
    FEB,
    JAN,
    MAR,
    row_multiset,
    raw,
    make_raw_row,
    make_full_year_calendar,
)


def test_upsert_shuffles_fewer_rows_than_batch_size(spark, warehouse):
    upsert_current_calendar(
        warehouse, raw(spark, CALENDAR, make_full_year_calendar(JAN))
    )
    batch_df = raw(spark, CALENDAR, make_full_year_calendar(FEB))
    assert (
        0
        < measure_execution(
            spark, lambda: upsert_current_calendar(warehouse, batch_df)
        ).shuffled_rows
        < 3650 / 4
    )
    assert read_current_calendar(warehouse).count() == 10 * (365 + 31)


def test_overlapping_upserts_keep_first_row_of_latest_snapshot_per_night(
    spark, warehouse
):
    choice, calendar_rows = Random(2).choice, []
    for _ in range(40):
        snapshot, listing, start, row = (
            choice([JAN, FEB, MAR]),
            choice([1, 2]),
            choice(range(100)),
            choice(range(5)),
        )
        source_file = f"calendar/dt={snapshot}/{len(calendar_rows)}.csv.gz"
        for offset in range(choice(range(1, 30))):
            attributes = {
                "available": choice(["t", "f", None]),
                "price": choice([1, None]),
                "minimum_nights": choice([1, 2]),
            }
            lineage = {"_source_file": source_file, "_file_row": row + offset}
            calendar_rows.append(
                make_raw_row(
                    snapshot,
                    listing_id=listing,
                    date=MAR + timedelta(start + offset),
                    **attributes,
                    **lineage,
                )
            )
    for batch in (calendar_rows[300:], calendar_rows[:300], calendar_rows[200:400]):
        upsert_current_calendar(warehouse, raw(spark, CALENDAR, batch))

    rows_by_key, expected = defaultdict(list), []
    for row in CALENDAR_STAGING.accepted(raw(spark, CALENDAR, calendar_rows)).collect():
        rows_by_key[row.listing_id, row.calendar_date].append(row)
    for rows in rows_by_key.values():
        latest = min(
            rows,
            key=lambda row: (
                -row.snapshot_date.toordinal(),
                row["_file_row"],
                row["_source_file"],
            ),
        )
        expected.append(
            (*latest[:5], latest.snapshot_date, min(row.snapshot_date for row in rows))
        )
    assert row_multiset(read_current_calendar(warehouse)) == row_multiset(expected)
