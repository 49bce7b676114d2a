"""Stage three: transform raw rows into the clean table. ``''`` and null both mean a missing value."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce
from itertools import accumulate
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions import listing_fields as fields
from doorstep.functions.dates import parse_date_prefix
from doorstep.functions.json_arrays import parse_string_array
from doorstep.functions.numbers import parse_id, obfuscate_id, parse_price
from doorstep.functions.postcodes import area_label, compact
from doorstep.functions.text import (
    is_non_empty,
    null_to_empty,
    empty_to_null,
    remove_substring,
)
from doorstep.operators.joins import lookup_join
from doorstep.operators.run_requests import with_run_settings
from doorstep.schemas import CLEAN_COLUMNS
from doorstep.settings import DEFAULTS, Settings
from doorstep.workspace import stage

# Maximum lengths of the database's text columns, in characters.
TEXT_LIMITS = {
    "listing_name": 50,
    "property_address": 150,
    "property_description": 20_000,
    "broker_name": 75,
    "broker_phone": 30,
    "square_footage": 20,
}

# The filters in the order in which the funnel applies them.
FILTERS = ("type", "price", "postcode", "prefix", "image")


class RowSettings(NamedTuple):
    """Cleaning settings as columns, so that they can vary per row."""

    min_price: Column
    excluded_listing_types: Column
    excluded_postcode_prefixes: Column
    xor_key: Column


class CleaningResult(NamedTuple):
    """The clean rows, and the runs or files rejected because of an ``offending_id``."""

    rows: DataFrame
    failed: DataFrame


def join_row_settings(
    raw: DataFrame, runs: DataFrame, defaults: Settings = DEFAULTS
) -> tuple[DataFrame, RowSettings]:
    """Join each row to its run's settings, and return the result with the settings columns."""
    joined = with_run_settings(raw, runs, defaults, *RowSettings._fields)
    return joined, RowSettings(*map(F.col, RowSettings._fields))


def add_filter_flags(
    raw: DataFrame, settings: Settings | RowSettings = DEFAULTS
) -> DataFrame:
    """Add ``parsed_price`` and a non-null ``passes_<filter>`` flag for each filter.

    A listing without a name could be of any type, so it fails the type filter if any type is excluded.
    """
    name = F.lower(null_to_empty("listing_name"))
    postcode = compact(null_to_empty("postal_code_raw"))
    types = settings.excluded_listing_types
    prefixes = settings.excluded_postcode_prefixes
    return raw.withColumn("parsed_price", parse_price("price")).withColumns(
        {
            "passes_type": ~_matches_any_term(
                name, types, lambda text, term: (text == "") | text.contains(term)
            ),
            "passes_price": F.col("parsed_price") >= settings.min_price,
            "passes_postcode": is_non_empty("postal_code_raw"),
            "passes_prefix": ~_matches_any_term(
                postcode, prefixes, lambda text, prefix: text.startswith(prefix)
            ),
            "passes_image": is_non_empty("image_url_raw"),
        }
    )


def _matches_any_term(
    text: Column,
    terms: Column | tuple[str, ...],
    predicate: Callable[[Column, Column | str], Column],
) -> Column:
    """Return whether ``predicate(text, term)`` is true for any term.

    Literal terms become a plain ``OR``, which supports codegen. With a column of terms, the text
    is passed as a lambda argument: Catalyst can overlook a captured column, and would then push
    the filter to the side of a join that has only the terms.
    """
    if isinstance(terms, Column):
        texts = F.array_repeat(text, F.size(terms))
        matches = F.zip_with(
            texts, terms, lambda value, term: term.isNotNull() & predicate(value, term)
        )
        return F.array_contains(matches, True)
    return reduce(or_, (predicate(text, term) for term in terms), F.lit(False))


def passes_filters(*filters: str) -> Column:
    """Return whether a row flagged by ``add_filter_flags`` passes all of the named filters."""
    return reduce(and_, (F.col(f"passes_{name}") for name in filters))


def funnel_counts() -> list[Column]:
    """Return aggregates that count all flagged rows and those remaining after each filter."""
    conditions = accumulate((passes_filters(name) for name in FILTERS), and_)
    counts = [
        F.count_if(condition).alias(f"after_{name}")
        for name, condition in zip(FILTERS, conditions)
    ]
    return [F.count(F.lit(1)).alias("raw_rows"), *counts]


def clean(
    raw: DataFrame, settings: Settings | RowSettings = DEFAULTS, *extra_cols: str
) -> DataFrame:
    """Filter raw rows and return ``extra_cols`` plus the clean columns. Supports streaming input.

    If an XOR key is set, a non-numeric id in a row that passes the filters raises an error. Use
    ``clean_per_source`` to reject only the affected run or file instead.
    """
    return clean_checked(add_filter_flags(raw, settings), settings, *extra_cols)


def clean_checked(
    flagged: DataFrame, settings: Settings | RowSettings, *extra_cols: str
) -> DataFrame:
    """Clean rows that already have filter flags, for callers that also count the flagged rows."""
    return flagged.where(passes_filters(*FILTERS)).select(
        *extra_cols, *_clean_columns(settings)
    )


def build_clean_struct(settings: Settings | RowSettings) -> Column:
    """Return a flagged row's clean columns as a struct; null if filtered out or ``fails_obfuscation``."""
    return F.when(
        passes_filters(*FILTERS) & ~fails_obfuscation(settings),
        F.struct(*_clean_columns(settings)),
    )


def clean_per_source(
    raw: DataFrame, source_col: str, settings: Settings | RowSettings, *extra_cols: str
) -> CleaningResult:
    """Clean each run or file, identified by ``source_col``, on an all-or-nothing basis.

    A source with an id that fails obfuscation is rejected entirely. Other sources are unaffected.
    """
    flagged = add_filter_flags(raw, settings)
    invalid_rows = flagged.where(fails_obfuscation(settings))
    failed_sources = stage(
        invalid_rows.groupBy(source_col).agg(F.min("property_id").alias("offending_id"))
    )
    valid_rows = lookup_join(flagged, failed_sources, [source_col], "left_anti")
    return CleaningResult(
        clean_checked(valid_rows, settings, source_col, *extra_cols), failed_sources
    )


def fails_obfuscation(settings: Settings | RowSettings) -> Column:
    """Return whether a flagged row passes the filters but has an id the XOR key cannot obfuscate."""
    is_non_numeric = is_non_empty("property_id") & parse_id("property_id").isNull()
    return (F.lit(settings.xor_key) != 0) & is_non_numeric & passes_filters(*FILTERS)


def _clean_columns(settings: Settings | RowSettings) -> list[Column]:
    columns = _base_clean_columns() | {"property_id": _published_id(settings.xor_key)}
    return [columns[name] for name in CLEAN_COLUMNS]


def _published_id(xor_key: Column | int) -> Column:
    listing_id = F.col("property_id")
    invalid_id_error = F.raise_error(
        F.concat(F.lit("Cannot obfuscate the listing id "), listing_id)
    )
    return (
        F.when(F.lit(xor_key) == 0, listing_id)
        .when(
            is_non_empty("property_id"),
            F.coalesce(obfuscate_id(listing_id, xor_key), invalid_id_error),
        )
        .alias("property_id")
    )


@cache
def _base_clean_columns() -> dict[str, Column]:
    """Return the clean columns without id obfuscation. Columns with no rule here are copied."""
    unknown = F.lit(fields.UNKNOWN)
    columns = {
        "original_property_id": F.col("property_id"),
        "postal_code": F.col("postal_code_raw"),
        "date_added": null_to_empty(
            F.date_format(parse_date_prefix("date_posted"), "dd/MM/yyyy")
        ),
        "image_url": fields.largest_photo_url(),
        "num_beds": fields.room_count("num_beds_raw"),
        "num_baths": fields.room_count("num_baths_raw"),
        "price": F.col("parsed_price").cast("string"),
        "square_footage": F.coalesce(
            empty_to_null("square_footage_raw"), fields.size_in_description()
        ),
        "council_tax_band": F.coalesce(fields.stated_band(), unknown),
        "num_images": F.coalesce(empty_to_null("num_images"), F.lit("0")),
        "tenure_type": F.coalesce(fields.stated_tenure(), unknown),
        "lease_years_remaining": fields.lease_years(),
    }
    columns |= {
        name: null_to_empty(name) for name in CLEAN_COLUMNS if name not in columns
    }
    truncated = {
        name: F.substring(columns[name], 1, max_length)
        for name, max_length in TEXT_LIMITS.items()
    }
    return {name: column.alias(name) for name, column in (columns | truncated).items()}


def typed_listings(clean_rows: DataFrame) -> DataFrame:
    """Cast clean string columns to numeric, date and array types, with null for unknown values."""

    def parse_int(text: Column | str, suffix_pattern: str = r"\z") -> Column:
        return F.regexp_extract(
            text, rf"(?U)\A([0-9]{{1,9}})(?:{suffix_pattern})", 1
        ).try_cast("int")

    int_cols = ("num_beds", "num_baths", "num_images", "lease_years_remaining")
    square_feet = parse_int(
        remove_substring("square_footage", ","), r"\z|\s*sq\.?\s*ft"
    )
    unknown = F.lit(fields.UNKNOWN)
    return clean_rows.select(
        "property_id",
        "listing_name",
        "postal_code",
        area_label("postal_code").alias("postal_area"),
        "broker_name",
        F.col("price").cast("bigint"),
        F.to_date(empty_to_null("date_added"), "dd/MM/yyyy").alias("date_added"),
        *(parse_int(name).alias(name) for name in int_cols),
        square_feet.alias("floor_sq_ft"),
        F.nullif("tenure_type", unknown).alias("tenure_type"),
        F.nullif("council_tax_band", unknown).alias("council_tax_band"),
        parse_string_array("features_json").alias("features"),
        parse_string_array("all_image_urls_json").alias("image_urls"),
    )
