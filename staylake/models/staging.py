"""Staging models that parse raw strings into typed rows.

Ids and dates are parsed strictly. If one fails to parse, the row is rejected and `rejects` reports
why; coercing it to null would silently merge unrelated rows. All other conversions are lenient:
unparseable values become null and are reported by `losses`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.feeds import (
    CALENDAR,
    FILE_ORDER,
    LINEAGE_COLUMNS,
    LISTINGS,
    REVIEWS,
    Feed,
)
from staylake.functions.parsing import (
    parse_date,
    parse_flag,
    parse_money,
    parse_percent,
    parse_rating,
    parse_whole,
)
from staylake.operators.dedup import keep_first
from staylake.operators.frames import evaluate_once
from staylake.operators.joins import all_not_null
from staylake.sources.raw_tables import with_snapshot_date


@dataclass(frozen=True)
class StagingField:
    """A staging column definition. `source` is the raw column to read and defaults to `name`."""

    name: str
    parse: Callable[[str], Column] | None = None
    source: str | None = None
    strict: bool = False

    @property
    def raw_name(self) -> str:
        return self.source or self.name

    def value(self) -> Column:
        return (self.parse or F.col)(self.raw_name)


@dataclass(frozen=True)
class StagingSpec:
    """The mapping from a raw table to a staging model. Rows where the `needs` column is null are skipped."""

    model: str
    feed: Feed
    fields: tuple[StagingField, ...]
    needs: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        """The raw columns that the model reads, including lineage columns."""
        return [*(field.raw_name for field in self.fields), *LINEAGE_COLUMNS]

    def only(self, *names: str) -> StagingSpec:
        """Return a copy with only the named fields. Omitted fields no longer cause rows to be rejected."""
        return replace(
            self, fields=tuple(field for field in self.fields if field.name in names)
        )

    def plus(self, *fields: StagingField) -> StagingSpec:
        """Return a copy with the given fields appended."""
        return replace(self, fields=self.fields + fields)

    def graded(self, raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Parse and validate rows, including `snapshot_date`, lineage, any `passthrough_cols` and `is_rejected`."""
        # Derive the snapshot date first, so that a filter on it drops rows before any other parsing.
        dated_df = with_snapshot_date(
            self._relevant(raw_df), [*self.raw_columns, *passthrough_cols]
        )
        strict_fields = [field for field in self.fields if field.strict]
        typed_df = dated_df.select(
            *(field.value().alias(field.name) for field in self.fields),
            *(
                F.expr(f"`{field.raw_name}` IS NOT NULL AS _had_{field.name}")
                for field in strict_fields
            ),
            "snapshot_date",
            *LINEAGE_COLUMNS,
            *passthrough_cols,
        )
        reject_condition = " OR ".join(
            f"_had_{field.name} AND {field.name} IS NULL" for field in strict_fields
        )
        return evaluate_once(
            typed_df, *(field.name for field in strict_fields)
        ).selectExpr(
            *self.columns,
            "snapshot_date",
            *LINEAGE_COLUMNS,
            *passthrough_cols,
            f"{reject_condition} AS is_rejected",
        )

    def accepted(self, raw_df: DataFrame) -> DataFrame:
        """Return the typed rows that pass validation, with their `snapshot_date` and lineage."""
        return self.graded(raw_df).filter("NOT is_rejected").drop("is_rejected")

    def rejects(self, raw_df: DataFrame) -> DataFrame:
        """Return `column_name`, `raw_value` and lineage for each parse failure in a strict field."""
        return _find_parse_failures(
            self._relevant(raw_df), [field for field in self.fields if field.strict]
        )

    def losses(self, raw_df: DataFrame) -> DataFrame:
        """Return `column_name`, `raw_value` and lineage for each parse failure in a lenient field."""
        return _find_parse_failures(
            raw_df, [field for field in self.fields if field.parse and not field.strict]
        )

    def _relevant(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(all_not_null(self.needs)) if self.needs else raw_df


def _find_parse_failures(raw_df: DataFrame, fields: list[StagingField]) -> DataFrame:
    failure_conditions = {
        field.raw_name: F.isnotnull(field.raw_name) & F.isnull(field.value())
        for field in fields
    }
    failure_structs = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.when(parse_failed, F.col(column)).alias("raw_value"),
        )
        for column, parse_failed in failure_conditions.items()
    )
    invalid_df = raw_df.filter(reduce(or_, failure_conditions.values()))
    return invalid_df.select(
        F.inline(F.array(*failure_structs)), *LINEAGE_COLUMNS
    ).filter("raw_value IS NOT NULL")


CALENDAR_STAGING = StagingSpec(
    "stg_calendar",
    CALENDAR,
    (
        StagingField("listing_id", parse_whole, strict=True),
        StagingField("calendar_date", parse_date, source="date", strict=True),
        StagingField("is_available", parse_flag, source="available"),
        StagingField("price", parse_money),
        StagingField("minimum_nights", parse_whole),
        StagingField("maximum_nights", parse_whole),
    ),
)
LISTING_STAGING = StagingSpec(
    "stg_listings",
    LISTINGS,
    (
        StagingField("listing_id", parse_whole, source="id", strict=True),
        StagingField("listing_name", source="name"),
        StagingField("neighbourhood", source="neighbourhood_cleansed"),
        StagingField("room_type"),
        StagingField("property_type"),
        StagingField("accommodates", parse_whole),
        StagingField("bedrooms", parse_whole),
        StagingField("beds", parse_whole),
        StagingField("price", parse_money),
        StagingField("minimum_nights", parse_whole),
        StagingField("availability_365", parse_whole),
        StagingField("number_of_reviews", parse_whole),
        StagingField("review_scores_rating", parse_rating),
        StagingField("host_id", parse_whole, strict=True),
    ),
)
HOST_STAGING = StagingSpec(
    "stg_hosts",
    LISTINGS,
    (
        StagingField("host_id", parse_whole, strict=True),
        StagingField("host_name"),
        StagingField("host_since", parse_date, strict=True),
        StagingField("host_response_time"),
        StagingField("host_response_rate", parse_percent),
        StagingField("host_acceptance_rate", parse_percent),
        StagingField("is_superhost", parse_flag, source="host_is_superhost"),
        StagingField("host_listings_count", parse_whole),
        StagingField(
            "is_identity_verified", parse_flag, source="host_identity_verified"
        ),
    ),
    needs="host_id",
)
REVIEW_STAGING = StagingSpec(
    "stg_reviews",
    REVIEWS,
    (
        StagingField("review_id", parse_whole, source="id", strict=True),
        StagingField("listing_id", parse_whole, strict=True),
        StagingField("review_date", parse_date, source="date", strict=True),
        StagingField("reviewer_id", parse_whole),
    ),
)
STAGING_SPECS = (CALENDAR_STAGING, LISTING_STAGING, HOST_STAGING, REVIEW_STAGING)

CALENDAR_GRAIN = ("listing_id", "calendar_date", "snapshot_date")
LISTING_GRAIN = ("listing_id", "snapshot_date")


def stg_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Return one typed row per accepted raw row, representing one night of a listing in one snapshot."""
    return CALENDAR_STAGING.accepted(raw_calendar).drop("_source_file", "_file_row")


def stg_listings(raw_listings: DataFrame) -> DataFrame:
    """Return one typed row per accepted raw row, with the attributes used by the marts."""
    return LISTING_STAGING.accepted(raw_listings).drop(*LINEAGE_COLUMNS)


def stg_hosts(raw_listings: DataFrame) -> DataFrame:
    """Return one row per host and snapshot. Host data repeats on every listing, so keep the first in file order."""
    columns = HOST_STAGING.columns
    valid_df = HOST_STAGING.accepted(raw_listings)
    hosts = keep_first(valid_df, ["host_id", "snapshot_date"], FILE_ORDER, columns[1:])
    return hosts.select(*columns, "snapshot_date")


def first_seen_order(snapshot_col: str = "snapshot_date") -> list[Column | str]:
    """Return sort keys that order by snapshot ascending with nulls last, then by file order."""
    return [F.isnull(snapshot_col).alias("is_undated"), snapshot_col, *FILE_ORDER]


def stg_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by id, keeping the row from the earliest snapshot."""
    value_cols = [*REVIEW_STAGING.columns[1:], "snapshot_date"]
    valid_df = REVIEW_STAGING.accepted(raw_reviews)
    reviews = keep_first(valid_df, ["review_id"], first_seen_order(), value_cols)
    return reviews.withColumnRenamed("snapshot_date", "first_seen_snapshot")


def listing_sightings(
    raw_listings: DataFrame, *extra_fields: StagingField
) -> DataFrame:
    """Deduplicate by listing and snapshot. `copies` counts the rows, including source duplicates and reloads.

    Any `extra_fields` are read from the same raw row as the standard fields.
    """
    spec = LISTING_STAGING.plus(*extra_fields)
    valid_df = spec.accepted(raw_listings).filter(all_not_null(*LISTING_GRAIN))
    columns = spec.columns
    deduped_df = keep_first(
        valid_df, LISTING_GRAIN, FILE_ORDER, columns[1:], F.count("*").alias("copies")
    )
    return deduped_df.select(*columns, "snapshot_date", "copies")


def calendar_nights(raw_calendar: DataFrame) -> DataFrame:
    """Deduplicate by listing, night and snapshot. `has_conflict` flags `copies` with differing values."""
    value_cols = CALENDAR_STAGING.columns[2:]
    value_struct = F.struct(*value_cols)
    return keep_first(
        CALENDAR_STAGING.accepted(raw_calendar).filter(all_not_null(*CALENDAR_GRAIN)),
        CALENDAR_GRAIN,
        FILE_ORDER,
        value_cols,
        F.count("*").alias("copies"),
        (F.min(value_struct) != F.max(value_struct)).alias("has_conflict"),
    )
