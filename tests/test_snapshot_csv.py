"""Fuzz tests comparing the block-based CSV reader with a character-by-character reference parser."""

from __future__ import annotations

import gzip
import tracemalloc
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from staylake.sources import snapshot_csv

CSV_FRAGMENTS = [
    *'ab,,\n\n""\r \\é\0\x1b\ufeff',
    "\r\n",
    "\x1br",
    '""',
    '"x,\ny"',
    "NULL",
    "1,2\n",
    '"1","2"\r\n',
]


def split_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records, or return None if its quoting is malformed."""
    records = []
    fields = []
    field = ""
    state = "start"
    text += "\r\n"
    for position, character in enumerate(text):
        if state == "quoted":
            state, field = (
                ("closed", field) if character == '"' else (state, field + character)
            )
        elif character == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "start"
        elif character == "\n":
            if fields or state != "start":
                records.append([*fields, field])
            fields, field, state = [], "", "start"
        elif not text.startswith("\r\n", position):
            if state == "closed":
                return None
            state, field = "plain", field + character
    return None if state == "quoted" else records


@pytest.mark.parametrize("block_bytes", [1, 7, snapshot_csv.BLOCK_BYTES])
def test_reader_matches_reference_parser_across_block_sizes(
    tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(snapshot_csv, "BLOCK_BYTES", block_bytes)
    rng = Random(block_bytes)
    problem_counts = Counter()
    root = f"file:{tmp_path}"
    files = [pa.record_batch({"path": ["p"], "feed": ["f"], "stored_name": ["n"]})]
    for _ in range(1500):
        body = "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 9)))
        text = rng.choice(["x\n", "x,y\n", '\r\n"y",x\r\n']) + body
        (tmp_path / "n").write_bytes(gzip.compress(text.encode()))
        [result] = next(
            snapshot_csv.inspect_files(root, {"f": ["x", "y"]}, False, files)
        ).to_pylist()
        problem_counts[result["problem"]] += 1

        header, *records = split_records(text) or [None]
        if header is None or any(len(record) != len(header) for record in records):
            assert result["problem"] == "bad record", text
            continue
        assert (result["header"], result["records"], result["problem"]) == (
            header,
            len(records),
            None,
        )
        expected = [
            {"x": None, "y": None, "_source_file": "p", "_file_row": row_number}
            | {
                name: value
                for name, value in zip(header, record, strict=True)
                if value not in ("", "NULL")
            }
            for row_number, record in enumerate(records, 1)
        ]
        batches = snapshot_csv.read_files(root, ["x", "y"], files)
        assert [row for batch in batches for row in batch.to_pylist()] == expected, text
    assert min(problem_counts[None], problem_counts["bad record"]) > 300


@pytest.mark.parametrize(
    ("start", "end", "problem"),
    [
        ('x,y\n1,"', '"\n2,3', None),
        ('x,y\n1,"', "\n2,3", "bad record"),
        ('x,"', "", "bad header"),
    ],
    ids=["long field", "runaway quote", "runaway header"],
)
def test_multi_block_record_is_validated_with_bounded_memory(
    tmp_path, monkeypatch, start, end, problem
):
    monkeypatch.setattr(snapshot_csv, "BLOCK_BYTES", 10_001)
    field = 'é, ""quoted""\n' * 500_000
    root = f"file:{tmp_path}"
    files = [pa.record_batch({"path": ["p"], "feed": ["f"], "stored_name": ["n"]})]
    (tmp_path / "n").write_bytes(
        gzip.compress((start + field + end).encode(), compresslevel=1)
    )
    tracemalloc.start()
    [result] = next(
        snapshot_csv.inspect_files(root, {"f": ["x", "y"]}, False, files)
    ).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert result["problem"] == problem and peak_bytes < len(field) / 10
    if not problem:
        table = pa.Table.from_batches(snapshot_csv.read_files(root, ["x", "y"], files))
        assert (
            table["y"].to_pylist() == [field.replace('""', '"'), "3"]
            and result["records"] == 2
        )
