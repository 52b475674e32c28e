"""The three feeds of a snapshot and the schemas of their raw tables."""

from __future__ import annotations

from dataclasses import dataclass

# Lineage of each raw row: source file path, record number within the file and load timestamp.
LINEAGE_COLUMNS = ("_source_file", "_file_row", "_loaded_at")
LINEAGE_SCHEMA = "_source_file string, _file_row bigint, _loaded_at timestamp_ntz"

# Deduplication order: among rows with the same key, the first by these columns is kept.
FILE_ORDER = ("_file_row", "_source_file", "_loaded_at")

# Known room types in the listings feed.
ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")


@dataclass(frozen=True)
class Feed:
    """A type of snapshot file. `columns` is the union of columns across all of its schema versions."""

    name: str
    columns: tuple[str, ...]

    @property
    def raw_name(self) -> str:
        return f"raw_{self.name}"

    @property
    def log_name(self) -> str:
        """The feed's table name in the load log."""
        return self.name.upper()

    @property
    def payload_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def raw_schema(self) -> str:
        return f"{self.payload_schema}, {LINEAGE_SCHEMA}"


# Source column names for each feed, in the order of its widest schema version.
CALENDAR = Feed(
    "calendar",
    tuple(
        "listing_id date available price adjusted_price minimum_nights maximum_nights".split()
    ),
)
LISTINGS = Feed(
    "listings",
    tuple("""
        id listing_url scrape_id last_scraped source name description neighborhood_overview
        picture_url host_id host_url host_profile_id host_profile_url host_name host_since
        hosts_time_as_user_years hosts_time_as_user_months hosts_time_as_host_years
        hosts_time_as_host_months host_location host_about host_response_time host_response_rate
        host_acceptance_rate host_is_superhost host_thumbnail_url host_picture_url
        host_neighbourhood host_listings_count host_total_listings_count host_verifications
        host_has_profile_pic host_identity_verified neighbourhood neighbourhood_cleansed
        neighbourhood_group_cleansed latitude longitude property_type room_type accommodates
        bathrooms bathrooms_text bedrooms beds amenities price price_quote_checkin_date
        price_quote_checkout_date price_quote_total_price price_quote_price_per_night
        price_quote_raw minimum_nights maximum_nights minimum_minimum_nights
        maximum_minimum_nights minimum_maximum_nights maximum_maximum_nights
        minimum_nights_avg_ntm maximum_nights_avg_ntm calendar_updated has_availability
        availability_30 availability_60 availability_90 availability_365 calendar_last_scraped
        number_of_reviews number_of_reviews_ltm number_of_reviews_l30d availability_eoy
        number_of_reviews_ly estimated_occupancy_l365d estimated_revenue_l365d first_review
        last_review review_scores_rating review_scores_accuracy review_scores_cleanliness
        review_scores_checkin review_scores_communication review_scores_location
        review_scores_value license instant_bookable calculated_host_listings_count
        calculated_host_listings_count_entire_homes calculated_host_listings_count_private_rooms
        calculated_host_listings_count_shared_rooms reviews_per_month
        """.split()),
)
REVIEWS = Feed(
    "reviews", tuple("listing_id id date reviewer_id reviewer_name comments".split())
)

FEEDS = (CALENDAR, LISTINGS, REVIEWS)
