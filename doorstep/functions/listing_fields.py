"""Normalises individual fields of a raw row. Each expression references its raw columns by name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.json_arrays import parse_string_array
from doorstep.functions.postcodes import address_district, district
from doorstep.functions.text import (
    ColumnOrName,
    normal_form,
    null_to_empty,
    empty_to_null,
    trim,
    remove_substring,
)

# Short raw columns describing a property's location and characteristics.
DESCRIBING_COLUMNS = (
    "listing_name",
    "property_address",
    "postal_code_raw",
    "price",
    "num_beds_raw",
    "num_baths_raw",
    "tenure",
    "features_json",
)

# Placeholder in the clean table for a missing tenure or tax band.
UNKNOWN = "Ask agent"

# The council tax bands, cheapest first.
TAX_BANDS = "ABCDEFGH"

# Patterns for floor areas, lease lengths and photo sizes in listings.
_RAW_SIZE_PATTERN = r"([\d,]+)\s*sq\.?\s*ft"
_NUMERIC_SIZE_PATTERN = r"([0-9][0-9,]*)\s*sq\.?\s*ft"
_LEASE_YEARS = r"\((\d+)\s+years?\)"
_PHOTO_SIZE = r"/u/\d+/\d+/"
_LARGEST_PHOTO_SIZE = "/u/1600/1200/"


def lacks_rooms(rooms: ColumnOrName) -> Column:
    """Checks whether a room count is missing or zero, as for a studio."""
    return null_to_empty(rooms).isin("", "0")


def room_count(rooms: str) -> Column:
    """Returns the room count as a string, assuming one room when it is missing or zero."""
    return F.when(lacks_rooms(rooms), "1").otherwise(F.col(rooms))


def size_in_description() -> Column:
    """Extracts the first square footage in the description, without commas, or ``''`` if absent."""
    return null_to_empty(
        remove_substring(
            _extract_first_size("property_description", _RAW_SIZE_PATTERN), ","
        )
    )


def floor_area() -> Column:
    """Parses a plausible area in square feet from the size field, or else from the description."""
    raw_size = F.coalesce(
        *(
            empty_to_null(_extract_first_size(col_name, _NUMERIC_SIZE_PATTERN))
            for col_name in ("square_footage_raw", "property_description")
        )
    )
    valid_range_pattern = r"\A0*+([1-9][0-9]{2,4}|100000)\z"
    return F.regexp_extract(
        remove_substring(raw_size, ","), valid_range_pattern, 1
    ).try_cast("int")


def _extract_first_size(col_name: str, pattern: str) -> Column:
    """Extracts the first size. Most descriptions have none, so a cheaper substring check runs first."""
    text = F.col(col_name)
    return F.when(text.contains("sq"), F.regexp_extract(text, f"(?U){pattern}", 1))


def stated_tenure() -> Column:
    """``Freehold``, ``Share of freehold`` or ``Leasehold``; null for any other wording."""
    return F.regexp_substr(
        trim("tenure"), F.lit(r"\A(?:Freehold\z|Share of freehold\z|Leasehold)")
    )


def lease_years() -> Column:
    """Extracts the years in parentheses after any tenure as a string, or null if absent."""
    return empty_to_null(F.regexp_extract("tenure", f"(?U){_LEASE_YEARS}", 1))


def stated_band() -> Column:
    """The council tax band, if it is given as one capital letter."""
    return F.regexp_substr(trim("council_tax_band"), F.lit(rf"\A[{TAX_BANDS}]\z"))


def largest_photo_url() -> Column:
    """Replaces the first size segment of the main photo URL with the site's largest size."""
    return F.regexp_replace(
        "image_url_raw", rf"(?sU)\A(.*?){_PHOTO_SIZE}", f"$1{_LARGEST_PHOTO_SIZE}"
    )


def distinct_features() -> Column:
    """Returns the listing's feature bullet points, normalised and deduplicated."""
    features = F.transform(parse_string_array("features_json"), normal_form)
    return F.array_distinct(F.array_remove(features, ""))


def property_type() -> Column:
    """Extracts the property type from the title, such as ``terraced house``, or null if absent."""
    title = normal_form("listing_name")
    return empty_to_null(
        F.regexp_extract(title, r"\A(?:\S+ bed )?(.*?) (?:for sale|to rent)", 1)
    )


def infer_district() -> Column:
    """Returns the address's trailing district, or else that of the (possibly geocoded) postcode."""
    return F.coalesce(address_district("property_address"), district("postal_code_raw"))
