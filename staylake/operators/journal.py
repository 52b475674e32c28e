"""Keyed merge-on-read tables whose write cost scales with the batch size.

Batches are appended, and rows with the same key are merged at read time. Tiered compaction merges
every few folders of one tier into a single folder of the next. Each row is therefore rewritten once
per tier, and the number of folders grows logarithmically with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.joins import null_safe_join
from staylake.sources.warehouse import StagedChange, Table, Warehouse

FOLDERS_PER_TIER = 8

# Number of key ranges in a lookup filter. Data is sorted by key, so Parquet skips pages outside them.
_KEY_RANGES = 32


class MergeOnReadTable:
    """A table sorted by `key`. Rows are merged by `combine`, which must not depend on row order."""

    def __init__(
        self,
        layer: str,
        name: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.table = Table(
            layer, name, "tier", lambda df: df.sortWithinPartitions("tier", key)
        )
        self._key, self._combine = key, combine

    def stage(
        self, warehouse: Warehouse, batch: DataFrame, overwrite: bool = False
    ) -> StagedChange:
        """Stage a batch, compacting any tiers that it fills. `overwrite` discards all existing rows."""
        df, compacted_folders = self._combine(batch), ()
        for tier in count():
            folders = warehouse.folders(self.table, str(tier).__eq__)
            if overwrite or len(folders) < FOLDERS_PER_TIER - 1:
                break
            compacted_folders += folders
        if compacted_folders:
            df = self._combine(
                self._rows(warehouse, compacted_folders)
                .union(df)
                .repartitionByRange(self._key)
            )
        change = warehouse.stage_append(self.table, df.withColumn("tier", F.lit(tier)))
        return replace(
            change,
            dropped=warehouse.folders(self.table) if overwrite else compacted_folders,
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self._combine(self._rows(warehouse, warehouse.folders(self.table)))

    def matching(
        self, warehouse: Warehouse, batch: DataFrame, overwrite: bool = False
    ) -> DataFrame:
        """Return the merged rows for the integer keys in `batch`, a materialized batch with the table's schema."""
        if overwrite or not warehouse.folders(self.table):
            return batch.limit(0)
        batch_keys = batch.select(self._key)
        key_ranges = (
            batch_keys.dropna()
            .repartitionByRange(_KEY_RANGES, self._key)
            .groupBy(F.spark_partition_id())
            .agg(F.min(self._key), F.max(self._key))
            .collect()
        )
        predicates = [
            f"{self._key} IS NULL",
            *(f"{self._key} BETWEEN {low} AND {high}" for _, low, high in key_ranges),
        ]
        existing_df = self._rows(warehouse, warehouse.folders(self.table)).filter(
            " OR ".join(predicates)
        )
        return self._combine(
            null_safe_join(existing_df, batch_keys, [self._key], "semi")
        )

    def _rows(self, warehouse: Warehouse, folders: Sequence[str]) -> DataFrame:
        return warehouse.read_folders(
            self.table, warehouse.schema(self.table), folders
        ).drop("tier")
