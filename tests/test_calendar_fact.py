"""Tests that packing calendar fact rows into multi-day strips reduces shuffle volume without losing rows."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import pyarrow.parquet as pq

from staylake.feeds import CALENDAR
from staylake.models import facts
from staylake.models.star import CALENDAR_FACT
from staylake.operators import day_strips
from staylake.plans.build import build_models
from staylake.streaming.models import CalendarFact
from tests.effort import measure_execution
from tests.rows import (
    FEB,
    JAN,
    row_multiset,
    raw,
    make_raw_row,
    make_star_schema,
    make_full_year_calendar,
)


def test_packing_preserves_duplicates_nulls_and_unordered_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(facts, "TASK_ROWS", 50)
    monkeypatch.setattr(day_strips, "BUNDLE_STRIPS", 3)
    choice = Random(1).choice
    days = [
        None,
        date(1969, 12, 31),
        date(9999, 12, 31),
        *(JAN + timedelta(offset) for offset in range(70)),
    ]
    calendar_rows = [
        make_raw_row(
            snapshot,
            listing_id=listing_id,
            date=day,
            available=choice(["t", "f", None]),
            price=choice([1, 2, None]),
        )
        for snapshot in (JAN, None)
        for listing_id in (1, 2, 1, None)
        for day in (*days, *days[::-1], *(choice(days) for _ in days))
    ]
    star = make_star_schema(
        spark, calendar=calendar_rows, listings=[make_raw_row(JAN, id=1, host_id=1)]
    )
    fact_df = star.fct_calendar_day
    passthrough_columns = star.fct_calendar_day.columns[3:]
    assert row_multiset(fact_df, *passthrough_columns) == row_multiset(
        star.stg_calendar, *passthrough_columns
    )
    assert row_multiset(star.store(warehouse, CALENDAR_FACT.name)) == row_multiset(
        fact_df
    )


def test_micro_batch_shuffles_fewer_rows_than_it_writes(spark, warehouse):
    star = make_star_schema(
        spark,
        calendar=make_full_year_calendar(JAN, FEB),
        listings=[make_raw_row(JAN, id=1, host_id=1)],
    )
    model = CalendarFact(star.listing_timeline)
    metrics = measure_execution(
        spark, lambda: warehouse.publish(*model.stage(warehouse, star.raw(CALENDAR)))
    )
    assert 0 < metrics.shuffled_rows < 7300 / 4
    assert row_multiset(model.read(warehouse)) == row_multiset(star.fct_calendar_day)


def test_day_keys_use_delta_byte_array_encoding(spark, warehouse, tmp_path):
    make_star_schema(spark, calendar=make_full_year_calendar(JAN)).store(
        warehouse, CALENDAR_FACT.name
    )
    key_columns = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in tmp_path.glob("**/snapshot_date=*/*.parquet")
    ]
    assert key_columns and all(
        "DELTA_BYTE_ARRAY" in column.encodings for column in key_columns
    )


def test_full_build_shuffles_fewer_rows_than_calendar_row_count(spark, warehouse):
    star = make_star_schema(spark, calendar=make_full_year_calendar(JAN, FEB))
    assert (
        0
        < measure_execution(spark, lambda: build_models(warehouse, star)).shuffled_rows
        < 7300 / 2
    )
    assert warehouse.read(CALENDAR_FACT).count() == 7300
