"""Parsing the raw calendar once into date runs yields the same rows, rejects and failures as row-by-row parsing."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest
from staylake.operators.day_sets import duplicate_day_masks, merge_duplicate_masks
from staylake.operators.frames import create_local_df
from staylake.quality.checks import aggregate_fact_by_month
from tests.rows import FEB, JAN, row_multiset, raw, make_raw_row, make_star_schema


def make_edge_case_nights() -> list[dict]:
    # The malformed ids, dates and prices are synthetic test data.
    choice = Random(2).choice
    days = [
        None,
        "soon",
        "2025-02-30",
        "2025-1-20",
        "1969-12-31",
        *(JAN + timedelta(offset) for offset in range(70)),
    ]
    calendar_rows = [
        make_raw_row(
            snapshot,
            listing_id=listing,
            date=day,
            available=choice(["t", "f", None]),
            price=choice(["$9", "free", None]),
        )
        for snapshot in (JAN, None)
        for listing in ("1", " 1", "2", "x", None)
        for day in (*days[: choice(range(40, 70))], *(choice(days) for _ in range(20)))
    ]
    duplicate_row = make_raw_row(JAN, listing_id="x", date=FEB, _file_row=7)
    return [*calendar_rows, duplicate_row, duplicate_row]


def test_parse_calendar_preserves_staging_rows_rejects_and_fact(spark):
    baseline, parsed = (
        make_star_schema(spark, calendar=make_edge_case_nights()) for _ in range(2)
    )
    parsed.parse_calendar()
    assert parsed.stg_calendar.dtypes == baseline.stg_calendar.dtypes
    assert row_multiset(parsed.stg_calendar) == row_multiset(baseline.stg_calendar)
    assert (
        row_multiset(parsed.rejects(["stg_calendar"]))
        == row_multiset(baseline.rejects(["stg_calendar"]))
        != {}
    )
    assert parsed.calendar_rows == baseline.calendar_rows
    assert row_multiset(parsed.fact_since(None)) == row_multiset(
        baseline.fct_calendar_day
    )


def test_day_keys_are_valid_for_edge_case_and_null_dates(spark):
    monthly_df = aggregate_fact_by_month(
        make_star_schema(spark, calendar=make_edge_case_nights()).fct_calendar_day
    )
    assert set(row_multiset(monthly_df, "odd_keys")) == {(0,)}


def test_detects_duplicate_days_within_and_across_groups(spark):
    days_by_group = {"a": [1, 1, 2, 3, 31], "b": [2, 4], "c": [2, 31]}
    rows = [
        (group, JAN.replace(day=day))
        for group in days_by_group
        for day in days_by_group[group]
    ]
    masks_df = duplicate_day_masks(
        create_local_df(spark, "k string, day date", rows), ["k"], "day"
    )
    assert row_multiset(
        merge_duplicate_masks(masks_df, ["_month"]), "_repeated"
    ) == row_multiset([(1 | 2 | 1 << 30,)])
