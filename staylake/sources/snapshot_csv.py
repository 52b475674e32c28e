"""Executor-side listing, reading and writing of gzip CSV files, for use with `mapInArrow`.

Spark's CSV source is not suitable for these loads. It maps fields by position, so it misaligns columns
when a file's layout changes; it does not number records; and it accepts a file that was truncated inside
a quoted field. Here each file is streamed in blocks of records: one regex validates a block's quoting,
Arrow's reader parses it, and no Python runs per row. Gzip is not splittable, so either way one task
reads one file.

This module is shipped to the executors with each job, and so imports nothing from the package.
"""

from __future__ import annotations

import codecs
import gzip
import os
import re
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC
from itertools import batched, chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Strings that represent null in snapshot files.
NULL_TOKENS = ("", "N/A", "NULL")

VALIDATION_SCHEMA = (
    "header array<string>, records bigint, problem string, message string"
)
_VALIDATION_ARROW_TYPE = pa.struct(
    {
        "header": pa.list_(pa.string()),
        "records": pa.int64(),
        "problem": pa.string(),
        "message": pa.string(),
    }
)

FILE_LISTING_SCHEMA = (
    "stored_name string, is_folder boolean, stored_bytes bigint, modified_at timestamp"
)
_FILE_LISTING_ARROW_TYPE = pa.struct(
    {
        "stored_name": pa.string(),
        "is_folder": pa.bool_(),
        "stored_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)

BLOCK_BYTES = 4 << 20

# A quote at the start of a field opens a quoted field, which must be closed. Elsewhere it is a literal.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_RECORD = rf'(?:[^"\n]++|(?<=[^,\n])"|{_QUOTED}(?=,|\r?\n))*+\n'
_RECORDS = re.compile(f"(?:{_RECORD})*+".encode())
_HEADER = re.compile(rf"(?:\r?\n)*+({_RECORD})".encode())
_FIELD = re.compile(rf'(?:{_QUOTED}|(?!")[^,\n]*+),'.encode())
_PARTIAL_RECORD = re.compile(
    rb'((?:%b)*+)(?:"[^"]*+(?:""[^"]*+)*+("\r?|)|(?!")([^,\n]*+))' % _FIELD.pattern
)

# Arrow treats a bare carriage return as a line ending and may mishandle NUL, so these are escaped
# during parsing. Each entry is (character, regex that matches it, escape sequence).
_ESCAPES = (
    ("\x1b", rb"\x1b", "\x1be"),
    ("\r", rb"\r(?!\n)", "\x1br"),
    ("\0", rb"\0", "\x1bz"),
)


class MalformedRecordError(Exception):
    """Raised for a malformed CSV record. Its args are the number of preceding valid data records and the reason."""


def _resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(root, safe=":/@")))


def _compact_partial_record(partial_match: re.Match, columns: int) -> bytes:
    """Compact a partial record into a placeholder that preserves its field count and last field's quoting state."""
    complete_fields, closing_quote, unquoted = partial_match.groups()
    last_field = (
        b'"?' + closing_quote
        if unquoted is None
        else unquoted if len(unquoted) <= 1 else b"?"
    )
    # The count can be capped: any record with more fields than its feed has columns is malformed.
    return b"?," * min(_FIELD.subn(b"", complete_fields)[1], columns) + last_field


def _read_blocks(
    filesystem: fs.FileSystem, path: str, max_fields: int | None = None
) -> Iterator[bytes | None]:
    """Yield blocks of complete, correctly quoted records, then None if any unparsed text remains.

    Validation does not need field values. With `max_fields` set to the feed's column count, a partial record
    larger than a block is compacted, so oversized records and unterminated quotes are not fully buffered.
    """
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as compressed_stream:
        gzip_file = gzip.GzipFile(fileobj=compressed_stream)
        decoder = codecs.getincrementaldecoder("utf-8")()
        buffer, chunk = b"", True
        while chunk:
            chunk = gzip_file.read(max(BLOCK_BYTES, len(buffer)))
            if gzip_file.mtime is None:
                raise EOFError("the file has no bytes")
            buffer += decoder.decode(chunk, final=not chunk).encode() + (
                b"" if chunk else b"\r\n"
            )
            if block := _RECORDS.match(buffer)[0]:
                buffer = buffer[len(block) :]
                yield block
            if not (partial_match := _PARTIAL_RECORD.fullmatch(buffer)):
                break
            if max_fields and len(buffer) > BLOCK_BYTES:
                buffer = _compact_partial_record(partial_match, max_fields)
    if buffer:
        yield None


def _split_header(
    blocks: Iterator[bytes | None],
) -> tuple[list[str], Iterator[bytes | None]]:
    """Return the column names (an empty list for an empty file) and the remaining data blocks."""
    for block in blocks:
        if block is None:
            raise MalformedRecordError(0, "a quoted name does not close properly")
        if header_match := _HEADER.match(block):
            names = re.findall(
                f"(?:({_QUOTED})|([^,]*)),",
                re.sub(r"\r?\n\Z", ",", header_match[1].decode()),
            )
            header = [
                unquoted or quoted[1:-1].replace('""', '"')
                for quoted, unquoted in names
            ]
            return header, chain([block[header_match.end() :]], blocks)
    return [], blocks


def _parse_blocks(
    header: list[str], blocks: Iterator[bytes | None]
) -> Iterator[tuple[int, pa.Table]]:
    """Parse each block, yielding (number of preceding data records, Arrow table of string columns)."""
    row_offset, parse_errors = 0, []

    def handle_invalid_row(row: csv.InvalidRow) -> str:
        reason = f"{'more' if row.actual_columns > len(header) else 'fewer'} fields than the header's {len(header)}"
        parse_errors.append(MalformedRecordError(row_offset + row.number - 1, reason))
        return "error"

    parse_options = csv.ParseOptions(
        newlines_in_values=True, invalid_row_handler=handle_invalid_row
    )
    column_types = dict.fromkeys(header, pa.string())
    convert_options = csv.ConvertOptions(
        column_types=column_types, null_values=NULL_TOKENS, strings_can_be_null=True
    )
    for block in blocks:
        if block is None:
            raise MalformedRecordError(
                row_offset,
                "a quoted field never closes, or has text after its closing quote",
            )
        # Prepend an empty line so that Arrow does not treat the first character as a byte order mark.
        csv_bytes = b"\n" + block
        for character, pattern, escape in _ESCAPES:
            if character.encode() in block:
                csv_bytes = re.sub(pattern, escape.encode(), csv_bytes)
        read_options = csv.ReadOptions(
            column_names=header, block_size=len(csv_bytes), use_threads=False
        )
        try:
            table = csv.read_csv(
                pa.BufferReader(csv_bytes), read_options, parse_options, convert_options
            )
        except pa.ArrowInvalid as error:
            raise parse_errors[0] if parse_errors else error from None
        if len(csv_bytes) > len(block) + 1:
            for character, _, escape in reversed(_ESCAPES):
                table = pa.table(
                    [pc.replace_substring(c, escape, character) for c in table.columns],
                    header,
                )
        yield row_offset, table
        row_offset += table.num_rows


def _validate_file(
    filesystem: fs.FileSystem, path: str, columns: Sequence[str], header_only: bool
) -> tuple:
    """Return a file's `VALIDATION_SCHEMA` fields. `records` counts the data records before the first error."""
    header, record_count = None, 0
    try:
        header, blocks = _split_header(_read_blocks(filesystem, path, len(columns)))
        if not set(header) <= set(columns):
            # The header may have been compacted. It is now known to terminate, so it can be reread in full.
            header, _ = _split_header(_read_blocks(filesystem, path))
        for position, name in enumerate(header):
            if name not in columns or name in header[:position]:
                reason = "repeated" if name in columns else "unknown"
                return header, 0, "bad header", f"Column {name!r} is {reason}"
        for _, table in () if header_only else _parse_blocks(header, blocks):
            record_count += table.num_rows
    except MalformedRecordError as error:
        record_count, reason = error.args
        if header is None:
            return None, 0, "bad header", f"Header: {reason}"
        return (
            header,
            record_count,
            "bad record",
            f"Record {record_count + 1}: {reason}",
        )
    except (gzip.BadGzipFile, EOFError, zlib.error, UnicodeDecodeError) as error:
        return (
            header,
            record_count,
            "bad file",
            f"Not whole gzipped UTF-8 text: {error}",
        )
    return header or None, record_count, None, None


def list_folders(root: str, recursive: bool, entries: Batches) -> Batches:
    """Replace each folder in rows of `FILE_LISTING_SCHEMA` with its entries. A missing folder is treated as empty."""
    filesystem, base_path = _resolve_file_system(root)
    for batch in entries:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(
            pa.schema(_FILE_LISTING_ARROW_TYPE)
        )
        for folder in batch["stored_name"].filter(batch["is_folder"]).to_pylist():
            selector = fs.FileSelector(
                f"{base_path}/{folder}", allow_not_found=True, recursive=recursive
            )
            for file_infos in batched(filesystem.get_file_info(selector), 10_000):
                rows = [
                    (
                        info.path[len(base_path) + 1 :],
                        not info.is_file,
                        info.size,
                        info.mtime,
                    )
                    for info in file_infos
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, _FILE_LISTING_ARROW_TYPE)
                )


def inspect_files(
    root: str, columns: Mapping[str, Sequence[str]], header_only: bool, files: Batches
) -> Batches:
    """Append validation results to each row of `files`, which must have `stored_name` and `feed` columns."""
    filesystem, base_path = _resolve_file_system(root)
    for batch in files:
        results = [
            _validate_file(
                filesystem,
                f"{base_path}/{file['stored_name']}",
                columns[file["feed"]],
                header_only,
            )
            for file in batch.to_pylist()
        ]
        result_columns = pa.array(results, _VALIDATION_ARROW_TYPE).flatten()
        yield pa.record_batch(
            batch.columns + result_columns,
            batch.schema.names + _VALIDATION_ARROW_TYPE.names,
        )


def read_files(root: str, columns: Sequence[str], files: Batches) -> Batches:
    """Read valid files, mapping fields to `columns` by name and adding the source path and record number."""
    filesystem, base_path = _resolve_file_system(root)
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        header, blocks = _split_header(
            _read_blocks(filesystem, f"{base_path}/{file['stored_name']}")
        )
        for row_offset, table in _parse_blocks(header, blocks):
            num_rows = table.num_rows
            arrays = dict.fromkeys(columns, pa.nulls(num_rows, pa.string()))
            arrays.update(zip(header, table.columns, strict=True))
            arrays["_source_file"] = pa.repeat(file["path"], num_rows)
            arrays["_file_row"] = np.arange(1, num_rows + 1) + row_offset
            yield from pa.table(arrays).to_batches()


def write_files(root: str, objects: Batches) -> Batches:
    """Gzip each `body` and write it to its `stored_name`. Writes are atomic, so tasks are safe to retry.

    On a local file system the mtime is set to `modified_at`, unless that is null. Other stores set their own.
    """
    filesystem, base_path = _resolve_file_system(root)
    for batch in objects:
        names = batch["stored_name"].to_pylist()
        modified_times = batch["modified_at"].to_pylist()
        for name, modified_at, body in zip(
            names, modified_times, batch["body"], strict=True
        ):
            folder = f"{base_path}/{name}".rpartition("/")[0]
            temp_path = f"{folder}/_draft-{uuid4().hex}"
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(temp_path, compression=None) as output:
                output.write(gzip.compress(body.as_buffer(), compresslevel=1))
            if modified_at and filesystem.type_name == "local":
                os.utime(temp_path, (modified_at.replace(tzinfo=UTC).timestamp(),) * 2)
            filesystem.move(temp_path, f"{base_path}/{name}")
        yield batch.select(["stored_name"])
