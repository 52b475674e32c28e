"""Parquet tables with staged writes and atomic, manifest-based commits.

Overwriting Parquet in place leaves a partially written table if a job fails, and cannot update two
tables atomically. Instead, Spark always writes to a new folder, and a small versioned manifest then
lists the folders that make up each table. Readers see the previous table versions until the manifest
is published, so a job that fails before that point can safely be rerun.

    <root>/<layer>/<table>/write=<id>/[<column>=<value>/]part-*.parquet
    <root>/manifests/<number>.json

Only one application may write to a warehouse at a time, but it may use multiple threads.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from threading import RLock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staylake.operators.frames import create_empty_df, quoted, schema_to_ddl
from staylake.session import set_conf_defaults
from staylake.sources.folders import HadoopFolder, TempFolder
from staylake.sources.scratch import scratch_path

# Predicate on a partition's string value, which is None for null partitions and unpartitioned tables.
PartitionFilter = Callable[[str | None], bool]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Without concurrent partition writers, a task sorts and spills all its rows before writing any.
_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class MissingTable(LookupError):
    """Raised when reading a table that has never been published."""


@dataclass(frozen=True)
class Table:
    """A table's location and write settings. `layout` arranges rows into files just before a write.

    `order` holds the SQL sort expressions used when files from multiple writes are compacted.
    `options` are passed to Spark's Parquet writer.
    """

    layer: str
    name: str
    partition_by: str | None = None
    layout: Callable[[DataFrame], DataFrame] = lambda df: df
    order: tuple[str, ...] = ()
    options: tuple[tuple[str, str], ...] = ()

    @property
    def path(self) -> str:
        return f"{self.layer}/{self.name}"

    @property
    def as_arranged(self) -> Table:
        """A copy of this table with a no-op `layout`, for writing rows that are already laid out."""
        return replace(self, layout=lambda df: df)


@dataclass(frozen=True)
class StagedChange:
    """A written but unpublished change to one table: the folders to add and the folders to drop.

    For a table built incrementally from another, `sources` lists all source folders processed so far.
    """

    table: Table
    schema: str
    added: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()
    sources: tuple[str, ...] | None = None


def parse_partition_value(folder: str) -> str | None:
    """Extract the partition value from a folder name, in the form a `PartitionFilter` expects."""
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else value


def every_partition(value: str | None) -> bool:
    return True


class Warehouse:
    """Reads and writes the manifest-tracked tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopFolder(spark, root)
        self._lock = RLock()
        self._own_writes: dict[tuple[str, str], TempFolder] = {}
        self._manifest: dict = {"tables": {}, "batches": {}}
        manifest_files = self.root.children("manifests")
        self._next_number = (
            int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def exists(self, table: Table) -> bool:
        return table.path in self._current()["tables"]

    def folders(
        self, table: Table, partition_filter: PartitionFilter = every_partition
    ) -> tuple[str, ...]:
        """Return the published folders of matching partitions, or an empty tuple if the table does not exist."""
        entry = self._current()["tables"].get(table.path, {"folders": []})
        return tuple(
            folder
            for folder in entry["folders"]
            if partition_filter(parse_partition_value(folder))
        )

    def unseen_sources(
        self, table: Table, sources: Collection[str]
    ) -> tuple[set[str], bool]:
        """Return the `sources` a table still has to process, and whether it needs a full refresh.

        A full refresh is needed if the table has no record of its sources or a processed one was removed.
        """
        processed = self._current()["tables"].get(table.path, {}).get("sources")
        full_refresh = processed is None or not set(processed) <= set(sources)
        return set(sources).difference(() if full_refresh else processed), full_refresh

    def notes(self) -> dict[str, Any]:
        """Return the metadata published alongside the tables, such as view parameters."""
        return self._current().get("notes", {})

    def schema(self, table: Table) -> str:
        if not self.exists(table):
            raise MissingTable(f"There is no table {table.path} in {self.root.url}.")
        return self._current()["tables"][table.path]["schema"]

    def read(self, table: Table) -> DataFrame:
        """Read the currently published version of a table. The result does not reflect later changes."""
        return self.read_folders(table, self.schema(table), self.folders(table))

    def added_rows(self, change: StagedChange) -> DataFrame:
        """Read the rows written by a staged change."""
        return self.read_folders(change.table, change.schema, change.added)

    def read_folders(
        self, table: Table, schema: str, folders: Iterable[str]
    ) -> DataFrame:
        """Read the given folders of a table, whether or not they are published."""
        base_path = f"{self.root.url}/{table.path}"
        paths = [f"{base_path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )
        return df.selectExpr(*map(quoted, StructType.fromDDL(schema).names))

    def stage_create(self, table: Table, template_df: DataFrame) -> StagedChange:
        """Stage a table whose schema is derived from `template_df`, without writing any rows."""
        return StagedChange(table, schema_to_ddl(table.layout(template_df)))

    def stage_append(self, table: Table, df: DataFrame) -> StagedChange:
        """Write `df` as a staged append to the table, which need not exist yet."""
        df = table.layout(df)
        set_conf_defaults(df.sparkSession, _WRITE_CONF)
        target = self.root.new_subfolder(f"{table.path}/write=w")
        writer = df.write.options(**dict(table.options))
        writer.parquet(target.url, partitionBy=table.partition_by, compression="zstd")
        write_dir = target.name.rpartition("/")[2]
        if table.partition_by:
            added = tuple(
                f"{write_dir}/{child}" for child in self.root.children(target.name)
            )
        else:
            added = (write_dir,)
        self._own_writes.update({(table.path, folder): target for folder in added})
        return StagedChange(table, schema_to_ddl(df), added)

    def stage_replace(
        self,
        table: Table,
        df: DataFrame,
        partition_filter: PartitionFilter = every_partition,
    ) -> StagedChange:
        """Write `df` as a staged overwrite of the matching partitions."""
        dropped = self.folders(table, partition_filter)
        appended = self.stage_append(table, df)
        return StagedChange(table, appended.schema, appended.added, dropped)

    def stage_drop(
        self, table: Table, partition_filter: PartitionFilter
    ) -> StagedChange:
        """Stage a metadata-only drop of the matching partitions."""
        return StagedChange(
            table, self.schema(table), dropped=self.folders(table, partition_filter)
        )

    def publish(
        self,
        *changes: StagedChange,
        batch: tuple[str, int] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit all changes and `notes`, along with the stream name and batch ID in `batch`."""
        with self._lock:
            current = self._current()
            tables = dict(current["tables"])
            for change in changes:
                folders = set(tables.get(change.table.path, {"folders": []})["folders"])
                if not folders.issuperset(change.dropped):
                    raise RuntimeError(
                        f"{change.table.path} was changed by another job meanwhile."
                    )
                folders = folders.difference(change.dropped).union(change.added)
                entry = {
                    "schema": change.schema,
                    "folders": sorted(folders),
                    "sources": change.sources,
                }
                tables[change.table.path] = entry
            batches = current["batches"] | dict([batch] if batch else [])
            manifest = {
                "tables": tables,
                "batches": batches,
                "notes": {**self.notes(), **(notes or {})},
            }
            self.root.create_text(self._next_manifest(), json.dumps(manifest, indent=1))
            self._manifest = manifest
            self._next_number += 1

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.publish(self.stage_replace(table, df))
        return self.read(table)

    def last_batch(self, stream_name: str) -> int:
        """Return the stream's last published batch ID, or -1 if there is none."""
        return self._current()["batches"].get(stream_name, -1)

    def erase_dropped(self, change: StagedChange) -> list[str]:
        """Delete the folders dropped by a published change, if this run wrote them.

        Folders from earlier runs may still have readers. They are left to the storage's retention
        policy, and their paths are returned.
        """
        retained_paths = []
        for folder in sorted(
            set(change.dropped).difference(self.folders(change.table))
        ):
            if owned_folder := self._own_writes.pop((change.table.path, folder), None):
                owned_folder.remove(folder.partition("/")[2])
            else:
                retained_paths.append(f"{self.root.url}/{change.table.path}/{folder}")
        return retained_paths

    def erase_unused(self) -> list[str]:
        """Delete unreferenced folders written by this run, and return the remaining unreferenced paths.

        Call this only when no job is running. It invalidates DataFrames read from replaced table versions.
        """
        used = {
            (path, folder)
            for path, entry in self._current()["tables"].items()
            for folder in entry["folders"]
        }
        for path, folder in self._own_writes.keys() - used:
            self._own_writes.pop((path, folder)).remove(folder.partition("/")[2])
        return self.unused_folders()

    def unused_folders(self) -> list[str]:
        """List the paths no table references: replaced data and output of interrupted or running jobs."""
        unused = []
        for path, entry in self._current()["tables"].items():
            used = set(entry["folders"])
            partly_used = {folder.partition("/")[0] for folder in used} - used
            candidates = [
                write_dir
                for write_dir in self.root.children(path)
                if write_dir not in partly_used
            ]
            for write_dir in partly_used:
                candidates += [
                    f"{write_dir}/{partition}"
                    for partition in self.root.children(f"{path}/{write_dir}")
                ]
            unused += [
                f"{path}/{folder}" for folder in candidates if folder not in used
            ]
        return sorted(
            f"{self.root.url}/{folder}"
            for folder in unused
            if self.root.children(folder)
        )

    def _next_manifest(self) -> str:
        return f"manifests/{self._next_number:012d}.json"

    def _current(self) -> dict:
        with self._lock:
            while self.root.exists(self._next_manifest()):
                self._manifest = json.loads(self.root.read_text(self._next_manifest()))
                self._next_number += 1
            return self._manifest
