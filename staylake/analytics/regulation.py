"""License compliance and minimum-stay reports.

Cities commonly require a permit only for listings that can be booked for short stays. These reports use
host-reported values; a permit's validity can only be verified against the city's register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.analytics.hosts import PERMIT
from staylake.models.staging import LISTING_GRAIN, StagingField, listing_sightings
from staylake.operators.joins import lookup_join
from staylake.sources.scratch import materialize

LONG_STAY_NIGHTS = 30

# Evaluated in order: the first matching condition determines a listing's compliance status.
_COMPLIANCE_CONDITIONS = {
    "long_stay": "is_long_stay",
    "shared_permit": "is_shared",
    "own_permit": "permit IS NOT NULL",
    "claims_exemption": "trim(license) != ''",
    "unlicensed": "true",
}


def extract_listing_licenses(raw_listings: DataFrame) -> DataFrame:
    """Return one row per listing and snapshot, with its `license` text and extracted `permit` number, if any."""
    listing_snapshots = listing_sightings(raw_listings, StagingField("license"))
    return listing_snapshots.select(
        *LISTING_GRAIN,
        "neighbourhood",
        "host_id",
        "minimum_nights",
        "license",
        PERMIT.value().alias(PERMIT.name),
    )


def permit_compliance(
    licenses: DataFrame, long_stay: int = LONG_STAY_NIGHTS
) -> DataFrame:
    """Count the rows from `extract_listing_licenses` by compliance status, per snapshot and neighbourhood.

    A listing with a minimum stay of `long_stay` nights or more needs no permit; one with a null minimum does.
    A permit is shared if multiple known hosts report it in the same snapshot, anywhere in the city. License text
    with no digits counts as a claimed exemption. `unlicensed_share` is relative to the listings that need a permit.
    """
    licenses = materialize(licenses)
    shared_permits = (
        licenses.groupBy("snapshot_date", "permit")
        .agg((F.min("host_id") != F.max("host_id")).alias("is_shared"))
        .filter("is_shared")
    )
    status = F.coalesce(
        *(
            F.when(F.expr(condition), name)
            for name, condition in _COMPLIANCE_CONDITIONS.items()
        )
    )
    return (
        lookup_join(licenses, shared_permits, ["snapshot_date", "permit"])
        .withColumn("is_long_stay", F.col("minimum_nights") >= long_stay)
        .groupBy("snapshot_date", "neighbourhood")
        .agg(
            F.count("*").alias("listings"),
            *(
                F.count_if(status == name).alias(name)
                for name in _COMPLIANCE_CONDITIONS
            ),
        )
        .withColumn(
            "unlicensed_share", F.expr("try_divide(unlicensed, listings - long_stay)")
        )
    )


def minimum_stay_switches(
    licenses: DataFrame, long_stay: int = LONG_STAY_NIGHTS
) -> DataFrame:
    """Return a row for each time a listing's minimum stay crossed the `long_stay` threshold.

    `licenses` is the output of `extract_listing_licenses`; rows with a null minimum stay are skipped.
    Switching to long stays without a prior permit is the usual way to circumvent the regulations.
    """
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    return (
        licenses.filter("minimum_nights IS NOT NULL")
        .withColumn("to_long_stay", F.col("minimum_nights") >= long_stay)
        .withColumn(
            "before",
            F.lag(F.struct("snapshot_date", "minimum_nights", "permit")).over(
                listing_window
            ),
        )
        .filter(F.col("to_long_stay") != (F.col("before.minimum_nights") >= long_stay))
        .selectExpr(
            *LISTING_GRAIN,
            "before.snapshot_date AS previous_snapshot",
            "before.minimum_nights AS previous_minimum",
            "minimum_nights",
            "to_long_stay",
            "before.permit IS NOT NULL AS had_permit",
            "permit IS NOT NULL AS has_permit",
        )
    )
