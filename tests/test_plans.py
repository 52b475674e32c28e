from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from staylake.cli import main
from staylake.feeds import CALENDAR
from staylake.models import dimensions
from staylake.models.star import MARTS, Star
from staylake.plans import queries
from staylake.plans.build import BUILT, BuildError, build_models
from staylake.plans.current_calendar import (
    upsert_current_calendar,
    read_current_calendar,
)
from tests.rows import (
    CLOCK,
    FEB,
    JAN,
    MAR,
    row_multiset,
    deliver,
    raw,
    make_raw_row,
    make_star_schema,
)


def make_calendar_row(snapshot_date, listing_id, price, **extra_columns):
    return make_raw_row(
        snapshot_date,
        listing_id=listing_id,
        date="2025-06-01",
        price=price,
        **extra_columns,
    )


def test_late_arriving_snapshot_does_not_overwrite_current_calendar(spark, warehouse):
    for row in (
        make_calendar_row(FEB, 1, 20),
        make_calendar_row(MAR, 1, None),
        make_calendar_row(JAN, 1, 10),
        make_calendar_row(JAN, 1, 10),
    ):
        upsert_current_calendar(warehouse, raw(spark, CALENDAR, [row]))
    current_df = read_current_calendar(warehouse)
    assert row_multiset(
        current_df, "price", "snapshot_date", "first_snapshot"
    ) == row_multiset([(None, MAR, JAN)])


def test_store_rebuilds_mart_even_when_stored_table_is_in_use(spark, warehouse):
    make_star_schema(spark, reviews=[make_raw_row(JAN, id=1)]).store(
        warehouse, "fct_reviews"
    )
    star = make_star_schema(
        spark, reviews=[make_raw_row(JAN, id=1), make_raw_row(FEB, id=2)]
    )
    assert star.use_stored(warehouse, "fct_reviews").count() == 1
    assert star.store(warehouse, "fct_reviews").count() == 2


def test_build_skips_models_downstream_of_failure(spark, warehouse, monkeypatch):
    star = make_star_schema(spark, listings=[make_raw_row(JAN, id=1, host_id=1)])
    failing_df = spark.range(1).selectExpr("string(raise_error('planted')) AS host_key")
    monkeypatch.setattr(dimensions, "dim_host", lambda hosts: failing_df)
    with pytest.raises(BuildError) as exc_info:
        build_models(warehouse, star)
    unbuilt = {
        model: status
        for model, status in exc_info.value.outcomes.items()
        if status != BUILT
    }
    assert unbuilt == {
        "dim_host": "failed",
        "fct_calendar_day": "skipped",
        "est_occupancy": "skipped",
    }
    assert {
        name for name, table in MARTS.items() if not warehouse.exists(table)
    } == set(unbuilt)


def test_cli_processes_snapshots_end_to_end(warehouse, landing, capsys):
    def run_cli(*args):
        return main(
            [
                "--warehouse",
                warehouse.root.url,
                "--clock",
                CLOCK.isoformat(),
                *map(str, args),
            ]
        )

    def make_snapshot_files(snapshot_date, room_type):
        return {
            f"calendar/dt={snapshot_date}/a.csv.gz": "listing_id,date\n1,2025-06-01\n",
            f"listings/dt={snapshot_date}/a.csv.gz": f"id,host_id,room_type\n1,2,{room_type}\n",
            f"reviews/dt={snapshot_date}/a.csv.gz": "listing_id,id,date\n1,3,2025-01-01\n",
        }

    assert run_cli("check") == 1
    deliver(landing, make_snapshot_files(JAN, "Hotel room"))
    assert run_cli("refresh", landing.root.url) == 0
    assert run_cli("freshness") == 0

    deliver(landing, make_snapshot_files(FEB, "Tent"))
    assert [run_cli("load", landing.root.url), run_cli("build"), run_cli("check")] == [
        0,
        0,
        1,
    ]
    assert row_multiset(
        Star.as_built(warehouse).fct_calendar_day, "snapshot_date"
    ) == row_multiset([(JAN,), (FEB,)])

    assert run_cli("reload", landing.root.url, "listings", MAR) == 1
    assert run_cli("withdraw", FEB) == 0
    expected_outputs = {
        ("watch", landing.root.url, "--feed", "reviews"): "|reviews|stopped|0",
        ("history",): f"reviews/dt={FEB}/a.csv.gz",
        (
            "sql",
            "SELECT max(room_type) FROM stg_listings JOIN fct_reviews USING (listing_id)",
        ): "Hotel room",
        ("tidy",): "raw/reviews/write=",
    }
    for args, expected in expected_outputs.items():
        capsys.readouterr()
        assert run_cli(*args) == 0
        assert expected in capsys.readouterr().out
