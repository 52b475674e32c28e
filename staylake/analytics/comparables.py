"""K-nearest-neighbour search for comparable listings.

Listing density varies too much for a fixed search radius. The radius expands iteratively, and a
location drops out of the search once it has enough neighbours. The remaining locations have few
neighbours nearby, so the number of candidate pairs stays linear in the listings at any density.
Locations are indexed on a 3D Cartesian grid, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions.parsing import parse_degrees
from staylake.models.staging import StagingField, listing_sightings
from staylake.operators.dedup import latest_snapshot
from staylake.operators.frames import union_all
from staylake.operators.joins import null_safe_join
from staylake.operators.ranking import top_per_group
from staylake.sources.scratch import materialize

EARTH_RADIUS_M = 6_371_000

_LOCATION_KEYS = ["room_type", "latitude", "longitude"]
_CARTESIAN_EXPRS = [
    f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude))",
    f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude))",
    f"{EARTH_RADIUS_M} * sin(radians(latitude))",
]
_HAVERSINE = """pow(sin(radians(rival.latitude - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(rival.latitude)) * pow(sin(radians(rival.longitude - longitude) / 2), 2)"""
_DISTANCE_M_EXPR = (
    f"int(round(2 * {EARTH_RADIUS_M} * asin(sqrt(least(1, {_HAVERSINE})))))"
)


def get_geolocated_listings(raw_listings: DataFrame) -> DataFrame:
    """Return the latest snapshot's listings that have a positive price, a room type and valid coordinates."""
    listing_snapshots = listing_sightings(
        raw_listings,
        StagingField("latitude", parse_degrees),
        StagingField("longitude", parse_degrees),
    )
    is_valid = "price > 0 AND room_type IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    return materialize(
        latest_snapshot(listing_snapshots)
        .filter(is_valid)
        .select("listing_id", "price", *_LOCATION_KEYS)
    )


def _find_nearest_within_radius(
    locations: DataFrame, candidates: DataFrame, radius_m: int, count: int
) -> DataFrame:
    """Find each location's `count` nearest candidates of the same room type within `radius_m`.

    Grid cells are as wide as the search sphere, allowing for distance rounding, so eight cells cover it.
    """
    grid_coords = [f"{axis} / {2 * radius_m + 2}" for axis in _CARTESIAN_EXPRS]
    cell_expr = ", ".join(f"floor({axis})" for axis in grid_coords)
    search_cells = product(
        *([f"floor({axis} - 0.5)", f"floor({axis} - 0.5) + 1"] for axis in grid_coords)
    )
    search_cells_expr = ", ".join(f"array({', '.join(cell)})" for cell in search_cells)
    pairs = null_safe_join(
        locations.selectExpr("*", f"explode(array({search_cells_expr})) AS cube"),
        candidates.selectExpr(
            "room_type", f"array({cell_expr}) AS cube", "struct(*) AS rival"
        ),
        ["room_type", "cube"],
    ).selectExpr(
        *_LOCATION_KEYS,
        "rival.listing_id AS comparable_id",
        f"{_DISTANCE_M_EXPR} AS distance_m",
        "rival.price AS comparable_price",
    )
    return top_per_group(
        pairs.filter(f"distance_m <= {radius_m}"),
        _LOCATION_KEYS,
        ["distance_m", "comparable_id"],
        count,
    )


def nearest_comparables(
    listings: DataFrame, count: int = 5, max_distance_m: int = 2000
) -> DataFrame:
    """Find each listing's `count` nearest neighbours of the same room type, by distance in whole metres, then id.

    `listings` is the output of `get_geolocated_listings`.
    """
    # Listings at the same location share one search, so fetch an extra result to allow for the self-match.
    search_limit = count + 1
    candidates = materialize(
        top_per_group(listings, _LOCATION_KEYS, ["listing_id"], search_limit)
    )
    pending_locations = candidates.filter("position = 1").select(_LOCATION_KEYS)
    results = []
    for shift in reversed(range(2, max_distance_m.bit_length() - 1, 2)):
        matches = materialize(
            _find_nearest_within_radius(
                pending_locations, candidates, max_distance_m >> shift, search_limit
            )
        )
        completed_locations = matches.filter(F.col("position") == search_limit).select(
            _LOCATION_KEYS
        )
        results.append(
            null_safe_join(matches, completed_locations, _LOCATION_KEYS, "semi")
        )
        pending_locations = materialize(
            null_safe_join(
                pending_locations, completed_locations, _LOCATION_KEYS, "anti"
            )
        )
    nearest = union_all(
        [
            *results,
            _find_nearest_within_radius(
                pending_locations, candidates, max_distance_m, search_limit
            ),
        ]
    )

    comparables = null_safe_join(listings, nearest, _LOCATION_KEYS).filter(
        "comparable_id != listing_id"
    )
    ranked = top_per_group(
        comparables, ["listing_id"], ["distance_m", "comparable_id"], count
    )
    return ranked.select(
        "listing_id",
        "position",
        "comparable_id",
        "distance_m",
        "price",
        "comparable_price",
    )
