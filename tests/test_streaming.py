"""Tests for streaming crash recovery and out-of-order data. File contents are synthetic."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path

import pytest

from staylake.feeds import CALENDAR, REVIEWS
from staylake.ingest.ledger import FAILED, LOADED, read_load_log
from staylake.operators import journal
from staylake.operators.frames import create_local_df
from staylake.sources.raw_tables import RAW_TABLES, import_raw_tables
from staylake.sources.scratch import scratch_path
from staylake.sources.warehouse import Warehouse
from staylake.sql_specs import sql_spec
from staylake.streaming import loads, models, queries
from tests.compare import assert_same_rows, run_sql
from tests.rows import CLOCK, FEB, JAN, MAR, row_multiset, deliver, raw, make_raw_row


@pytest.fixture
def send(spark, warehouse, tmp_path):
    """Stream one batch of raw rows to a streaming model and return its table once the query terminates."""

    def send_batch(model, *rows):
        feed = model.staging.feed
        input_path = str(tmp_path / "inbox")
        raw(spark, feed, rows).coalesce(1).write.mode("append").parquet(input_path)
        model.start(
            warehouse, spark.readStream.schema(feed.raw_schema).parquet(input_path)
        ).awaitTermination()
        return model.read(warehouse)

    return send_batch


@pytest.mark.parametrize("moment", ["before", "after"])
def test_files_are_loaded_exactly_once_after_crash(
    spark, warehouse, landing, stop_at, tmp_path, moment
):
    def run_load(target_warehouse, now=CLOCK):
        query = loads.start_load(target_warehouse, landing, CALENDAR, lambda: now)
        query.awaitTermination()
        return query

    deliver(
        landing,
        {
            "calendar/a.csv.gz": "listing_id\n1\n",
            "calendar/b.csv.gz": 'listing_id\n2\n"3',
        },
    )
    with stop_at(warehouse, moment):
        run_load(warehouse, CLOCK - timedelta(1))

    deliver(landing, {"calendar/old.csv.gz": "listing_id\n4\n"})
    os.utime(next(tmp_path.glob("**/old.csv.gz")), (1e9, 1e9))
    restarted_warehouse = Warehouse(spark, warehouse.root.url)
    query = run_load(restarted_warehouse)
    assert row_multiset(
        restarted_warehouse.read(RAW_TABLES[CALENDAR]), "listing_id"
    ) == row_multiset([("1",), ("4",)])
    assert row_multiset(read_load_log(restarted_warehouse), "status") == {
        (LOADED,): 2,
        (FAILED,): 1,
    }

    deliver(landing, {"calendar/new.csv.gz": "listing_id\n5\n"})
    status_df = loads.load_status(restarted_warehouse, landing, {CALENDAR: query})
    last_file = "calendar/b.csv.gz" if moment == "before" else "calendar/old.csv.gz"
    assert row_multiset(status_df) == row_multiset(
        [("calendar", "stopped", 1, 2, 1, 2, last_file, CLOCK)]
    )


def test_last_file_is_most_recently_modified_in_batch(spark, warehouse, landing):
    files = [
        ("reviews/a.csv.gz", CLOCK, ""),
        ("reviews/z.csv.gz", CLOCK - timedelta(1), ""),
    ]
    landing.deliver(
        create_local_df(
            spark, "path string, modified_at timestamp_ntz, body string", files
        )
    )
    query = loads.start_load(warehouse, landing, REVIEWS)
    query.awaitTermination()
    assert (
        loads.load_status(warehouse, landing, {REVIEWS: query}).first().last_file
        == "reviews/a.csv.gz"
    )


def test_load_keeps_streaming_model_in_sync_with_raw_table(spark, warehouse, landing):
    import_raw_tables(
        warehouse,
        {REVIEWS: raw(spark, REVIEWS, [make_raw_row(FEB, id=1, listing_id=7)])},
    )
    reviews_model = models.FirstSeenReviews()
    listings_model = models.ListingHistory()
    for snapshot_date, listing_id in [(MAR, 8), (JAN, 9)]:
        deliver(
            landing,
            {
                f"reviews/dt={snapshot_date}/a.csv.gz": f"id,listing_id\n1,{listing_id}\n"
            },
        )
        loads.start_load(
            warehouse, landing, REVIEWS, live=[reviews_model, listings_model]
        ).awaitTermination()
    assert row_multiset(reviews_model.read(warehouse)) == row_multiset(
        [(1, 9, None, None, JAN, MAR, 3)]
    )
    assert not warehouse.exists(listings_model.table)


def test_batch_replay_is_idempotent(warehouse, send, stop_at):
    model = models.CalendarLoadQuality()
    with stop_at(warehouse, "after"):
        send(model, make_raw_row(JAN, listing_id=1))
    assert row_multiset(
        send(
            model,
            make_raw_row(JAN, listing_id="x"),
            make_raw_row(FEB, listing_id=1, price=1),
        )
    ) == row_multiset(
        [
            (CLOCK.date(), JAN, 2, 1, 0, 1, "error"),
            (CLOCK.date(), FEB, 1, 0, 0, 0, "pass"),
        ]
    )


def test_late_snapshot_moves_review_to_another_month(warehouse, send):
    model = models.MonthlyReviews()
    send(
        model,
        make_raw_row(MAR, id=1, listing_id=7, date="2024-12-31"),
        make_raw_row(MAR, id="?"),
    )
    assert row_multiset(
        send(model, make_raw_row(FEB, id=1, listing_id=8, date=JAN))
    ) == row_multiset([(8, JAN.replace(day=1), 1)])
    assert row_multiset(
        model.rejects.read(warehouse), "column_name", "raw_value"
    ) == row_multiset([("id", "?")])


def test_late_snapshots_backdate_and_split_listing_versions(send):
    steps = [
        (make_raw_row(MAR, id=1, beds=1), [(MAR, None)]),
        (make_raw_row(JAN, id=1, beds=1), [(JAN, None)]),
        (make_raw_row(FEB, id=1, beds=2), [(JAN, FEB), (FEB, MAR), (MAR, None)]),
    ]
    for row, expected_ranges in steps:
        versions = send(models.ListingHistory(), row).collect()
        assert row_multiset(
            (v.valid_from, v.valid_to) for v in versions if v.listing_id
        ) == row_multiset(expected_ranges)
        assert len(versions) == len(expected_ranges) + 1


@pytest.mark.parametrize(
    "kind", [models.FirstSeenReviews, models.MonthlyReviews, models.ListingHistory]
)
def test_small_batch_writes_only_affected_keys_and_leaves_no_scratch_files(
    spark, warehouse, kind
):
    def make_batch(snapshot, ids):
        return raw(
            spark,
            model.staging.feed,
            [make_raw_row(snapshot, id=n, listing_id=n, date=snapshot) for n in ids],
        )

    model = kind()
    scratch_dir = Path(scratch_path(spark, "any").removeprefix("file:")).parent
    warehouse.publish(*model.stage(warehouse, make_batch(FEB, range(3000))))
    paths_before = set(scratch_dir.iterdir())
    changes = model.stage(warehouse, make_batch(JAN, range(0, 3000, 100)))
    assert not any(change.dropped for change in changes)
    assert 30 <= sum(warehouse.added_rows(change).count() for change in changes) <= 90
    assert set(scratch_dir.iterdir()) == paths_before


def test_merge_on_read_table_compacts_folders_and_pushes_down_key_range(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(journal, "FOLDERS_PER_TIER", 2)
    totals = journal.MergeOnReadTable(
        "test", "totals", "k", lambda df: df.groupBy("k").sum("n").toDF("k", "n")
    )
    for batch_number in range(1, 7):
        batch_df = create_local_df(
            spark, "k bigint, n bigint", [(None, 1), (batch_number % 3, batch_number)]
        )
        warehouse.publish(totals.stage(warehouse, batch_df))
        assert len(warehouse.folders(totals.table)) == batch_number.bit_count()
    assert row_multiset(totals.read(warehouse)) == row_multiset(
        [(None, 6), (0, 9), (1, 5), (2, 7)]
    )
    matched_df = totals.matching(warehouse, batch_df)
    assert row_multiset(matched_df) == row_multiset([(None, 6), (0, 9)])
    assert (
        "PushedFilters: [Or(IsNull(k),And("
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_load_log_has_one_entry_per_pending_file(spark, odd_dir):
    load_log_df = queries.stream_load_ledger(spark, odd_dir)
    expected = run_sql(sql_spec("pending_file_outcomes"), odd_dir)
    assert_same_rows(load_log_df.select(expected.column_names), expected)
    for entry in load_log_df.collect():
        assert bool(entry.first_error_message) == (entry.status == FAILED)
        assert entry.status == FAILED or entry.row_parsed == entry.row_count


def test_running_load_status_accounts_for_all_pending_files(spark, odd_dir):
    pending_file_feeds = run_sql(sql_spec("pending_files"), odd_dir)["feed"].to_pylist()
    statuses = queries.stream_load_status(spark, odd_dir).collect()
    assert [status.state for status in statuses] == ["running"] * 3
    for status in statuses:
        assert status.pending_files > 0 and status.last_file.startswith(status.feed)
        assert (
            status.pending_files + status.loaded_files + status.failed_files
            == pending_file_feeds.count(status.feed)
        )
    assert not spark.streams.active
