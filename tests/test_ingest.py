"""Tests for loading and recovery. All file contents are synthetic, and some are intentionally corrupt."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from staylake.feeds import CALENDAR, LISTINGS, REVIEWS
from staylake.ingest.ledger import FAILED, LOADED, SKIPPED, read_load_log
from staylake.ingest.loader import OnError, bulk_load
from staylake.sources.landing import distribute_by_size
from staylake.sources.raw_tables import RAW_TABLES, import_raw_tables
from staylake.sources.warehouse import Warehouse
from staylake.streaming.loads import start_load
from tests.rows import CLOCK, FEB, JAN, row_multiset, deliver, raw, make_raw_row


def test_load_preserves_special_characters_and_long_strings(warehouse, landing):
    texts = [
        "a,b",
        'say "hi"',
        "two\nlines",
        "dos\r\nlines",
        "\r",
        "back\\",
        " padded ",
        "😀\x00",
    ]
    texts += ["w" * 5_000_000, *(f"review {number}" for number in range(20_000))]
    body = "comments,id\r\n" + "".join(
        '"{}",N/A\r\n'.format(text.replace('"', '""')) for text in texts
    )
    deliver(landing, {f"reviews/dt={JAN}/a.csv.gz": body})
    bulk_load(warehouse, landing, REVIEWS, CLOCK)
    loaded_df = warehouse.read(RAW_TABLES[REVIEWS])
    assert row_multiset(
        loaded_df, "_file_row", "comments", "id", "date", "_loaded_at"
    ) == row_multiset(
        (row_number, text, None, None, CLOCK)
        for row_number, text in enumerate(texts, 1)
    )


def test_old_and_new_schemas_load_together(warehouse, landing):
    added_prefixes = ("host_profile_", "hosts_time_", "price_quote_")
    schemas = {
        JAN: [name for name in LISTINGS.columns if not name.startswith(added_prefixes)],
        FEB: LISTINGS.columns,
    }
    assert [len(columns) for columns in schemas.values()] == [79, 90]
    file_contents = {
        f"listings/dt={day}/a.csv.gz": f"{','.join(columns)}\n" * 2
        for day, columns in schemas.items()
    }
    deliver(landing, file_contents)
    bulk_load(warehouse, landing, LISTINGS, CLOCK)
    assert row_multiset(
        warehouse.read(RAW_TABLES[LISTINGS]), *LISTINGS.columns
    ) == row_multiset(
        [name if name in columns else None for name in LISTINGS.columns]
        for columns in schemas.values()
    )


@pytest.mark.parametrize(
    ("on_error", "statuses"),
    [
        (OnError.SKIP_FILE, [FAILED, LOADED, LOADED]),
        (OnError.ABORT_FOLDER, [FAILED, SKIPPED, LOADED]),
        (OnError.ABORT_LOAD, [FAILED, SKIPPED, SKIPPED]),
    ],
)
def test_on_error_policy_controls_which_files_are_skipped(
    warehouse, landing, on_error, statuses
):
    file_contents = {
        f"calendar/dt={JAN}/a.csv.gz": "listing_id,date\n1,x\nshort\n",
        f"calendar/dt={JAN}/b.csv.gz": "listing_id\n2\n",
        f"calendar/dt={FEB}/a.csv.gz": "listing_id\n3\n",
    }
    deliver(landing, file_contents)
    entries = sorted(
        bulk_load(warehouse, landing, CALENDAR, CLOCK, on_error)
        .drop("load_id")
        .collect()
    )
    assert [entry.status for entry in entries] == statuses
    assert entries[0].first_error_message.startswith("Record 2")
    assert all(
        (entry.first_error_message is None) == (entry.status == LOADED)
        for entry in entries
    )
    loaded_files = [(entry.file_name,) for entry in entries if entry.status == LOADED]
    assert row_multiset(
        warehouse.read(RAW_TABLES[CALENDAR]), "_source_file"
    ) == row_multiset(loaded_files)


def test_inspect_flags_corrupt_files_without_raising(landing):
    valid_gzip = gzip.compress(
        b"listing_id\n" + b"".join(b"%d\n" % number for number in range(5000))
    )
    file_contents = {
        "whole+(1)": valid_gzip,
        "cut": valid_gzip[:-200],
        "plain": b"listing_id\n1\n",
        "latin": gzip.compress(b"listing_id\n\xe9\n"),
        "open": gzip.compress(b'"listing_id\n1\n'),
    }
    folder = Path(landing.root.url.removeprefix("file:"), "calendar")
    folder.mkdir(parents=True)
    for name, content in file_contents.items():
        (folder / f"{name}.csv.gz").write_bytes(content)
    expected_errors = [None, "bad file", "bad file", "bad file", "bad header"]
    assert row_multiset(
        landing.inspect(landing.data_files()), "path", "problem"
    ) == row_multiset(
        (f"calendar/{name}.csv.gz", error)
        for name, error in zip(file_contents, expected_errors, strict=True)
    )


@pytest.mark.parametrize("continuous", [False, True], ids=["bulk", "continuous"])
def test_load_log_records_every_file_regardless_of_name(warehouse, landing, continuous):
    names = ["a", "_b", ".c", "_late/d", "e:f*[g] %20", "~hex~zz", "empty"]
    for name in names:
        path = Path(
            landing.root.url.removeprefix("file:"), "calendar", f"{name}.csv.gz"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"" if name == "empty" else gzip.compress(b"listing_id\n1\n"))
    if continuous:
        start_load(warehouse, landing, CALENDAR).awaitTermination()
    else:
        bulk_load(warehouse, landing, CALENDAR, CLOCK, OnError.SKIP_FILE)
    assert row_multiset(
        read_load_log(warehouse), "file_name", "status"
    ) == row_multiset(
        (f"calendar/{name}.csv.gz", FAILED if name == "empty" else LOADED)
        for name in names
    )
    assert warehouse.read(RAW_TABLES[CALENDAR]).count() == 6


def test_delivery_handles_directory_markers_and_long_file_names(landing):
    names = [
        f"dt={JAN}/a",
        "[" + "n" * 130,
        "é" * 400,
        "x",
        "x.csv.gz/y",
        "../~more~/./~hex~41//z",
        "nul\0",
    ]
    paths = [f"calendar/{name}.csv.gz" for name in names]
    deliver(
        landing,
        dict.fromkeys(
            [*paths, f"calendar/dt={JAN}", "calendar", "calendar/"], "listing_id\n1\n"
        ),
    )
    assert row_multiset(landing.inspect_all(), "path", "records") == row_multiset(
        (path, 1) for path in paths
    )


def test_files_are_balanced_across_partitions_by_size(spark):
    files_df = spark.range(64, numPartitions=1).selectExpr(
        "string(id) AS path", "if(id % 8 = 0, 1000, 1) AS size"
    )
    partition_sizes_df = (
        distribute_by_size(files_df, "size", 8)
        .groupBy(F.spark_partition_id())
        .agg(F.sum("size").alias("bytes"))
    )
    assert row_multiset(partition_sizes_df, "bytes") == {(1007,): 8}


def test_bulk_load_recovers_from_interruption_and_is_idempotent(
    spark, warehouse, landing, stop_at
):
    deliver(landing, {f"calendar/dt={JAN}/a.csv.gz": "listing_id\n1\n1\n"})
    with stop_at(warehouse, "before"):
        bulk_load(warehouse, landing, CALENDAR, CLOCK)

    restarted = Warehouse(spark, warehouse.root.url)
    assert [
        bulk_load(restarted, landing, CALENDAR, CLOCK).count() for _ in range(2)
    ] == [1, 0]
    assert restarted.read(RAW_TABLES[CALENDAR]).count() == 2

    bulk_load(restarted, landing, CALENDAR, CLOCK, force=True)
    assert restarted.read(RAW_TABLES[CALENDAR]).count() == 4


@pytest.fixture
def shifted(spark, warehouse):
    rows = [
        make_raw_row(JAN, minimum_nights=2),
        make_raw_row(FEB, price=3),
        make_raw_row(None),
    ]
    import_raw_tables(warehouse, {CALENDAR: raw(spark, CALENDAR, rows)})
    return warehouse
