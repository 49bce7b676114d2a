"""Column functions to extract, format and split UK postcodes and parse geocoder responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import (
    ColumnOrName,
    let,
    null_to_empty,
    empty_to_null,
    trim,
    remove_substring,
)

# A postcode consists of an outward code, which identifies the district, and an inward code.
_OUTWARD = r"[A-Z]{1,2}\d[A-Z\d]?"
_FULL_POSTCODE = r"[A-Z]{1,2}\d[A-Z\d]?\s*\d[A-Z]{2}"


def compact(postcode: ColumnOrName) -> Column:
    """Uppercase the postcode and remove its spaces."""
    return remove_substring(F.upper(postcode), " ")


def find_postcode(text: ColumnOrName) -> Column:
    """Return the first full postcode in the text, unformatted, or null if there is none."""
    return F.regexp_substr(text, F.lit(f"(?iU){_FULL_POSTCODE}"))


def format_postcode(postcode: ColumnOrName) -> Column:
    """Format as ``QX3 2JR``. Values too short to split are only trimmed and uppercased."""

    def insert_space(cleaned: Column) -> Column:
        compacted = remove_substring(cleaned, " ")
        inward_pos = F.length(compacted) - 2
        return F.when(
            inward_pos >= 3, F.overlay(compacted, F.lit(" "), inward_pos, 0)
        ).otherwise(cleaned)

    return let(F.upper(trim(postcode)), insert_space)


def district(postcode: ColumnOrName) -> Column:
    """Return the outward code, or null if the postcode is too short to have an inward code."""
    return F.regexp_substr(compact(postcode), F.lit(r"(?s)\A.{2,}(?=.{3}\z)"))


def postcode_area(text: ColumnOrName) -> Column:
    """Return the postal area (the leading letters) of a district or postcode; may be ``''``."""
    return F.regexp_extract(text, r"\A[A-Z]*", 0)


def area_label(postcode: ColumnOrName) -> Column:
    """Return the postal area of any postcode string, or ``none`` if it has no area."""
    return F.coalesce(empty_to_null(postcode_area(F.upper(postcode))), F.lit("none"))


def address_district(address: ColumnOrName) -> Column:
    """Return the last word of the address if it is a postcode district, otherwise null."""
    district_pattern = r"(?U)(?<!\S)[A-Z]{1,2}[0-9][A-Z0-9]?\z"
    return F.regexp_substr(F.upper(trim(address)), F.lit(district_pattern))


def address_key(address: ColumnOrName, location: Column) -> Column:
    """Build the street address used as the geocoder lookup key.

    Strips a trailing district and then a trailing search location, as both mislead the geocoder.
    ``location`` varies by row, so it is compared as plain text rather than as a regex.
    """

    def strip_location(street: Column, location: Column) -> Column:
        length = F.length(location)
        ends_with_location = (length > 0) & (
            F.lower(F.right(street, length)) == F.lower(location)
        )
        prefix = F.regexp_replace(
            trim(F.left(street, F.length(street) - length)), r",\z", ""
        )
        return F.when(ends_with_location, trim(prefix)).otherwise(street)

    street = trim(F.regexp_replace(trim(address), rf"(?iU){_OUTWARD}\z", ""))
    return F.zip_with(F.array(street), F.array(location), strip_location)[0]


def geocoded_postcode(status: Column, body: Column) -> Column:
    """Return the formatted postcode of the first geocoder result, or ``''`` if there is none."""
    # Spark's JSON parsers stop at the end of the first value. Appending another element after the
    # body forces them to detect trailing content.
    is_single_value = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    is_valid_response = (status == 200) & body.rlike(r"\A\s*\[\s*\{") & is_single_value
    first_result = F.get(
        F.from_json(body, "array<string>", {"allowSingleQuotes": "false"}), 0
    )
    variant = F.from_json(first_result, "address struct<postcode: variant>")["address"][
        "postcode"
    ]
    postcode = let(
        variant,
        lambda value: F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        ),
    )
    return null_to_empty(F.when(is_valid_response, format_postcode(postcode)))
