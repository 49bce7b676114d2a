"""Detail page layout: the selectors and extraction expressions for each raw field.

Fields are grouped so that a job selects only the elements it needs. The expressions read the
columns ``found`` (see ``markup``) and ``block`` (see ``listing_block``). Building them takes
thousands of JVM calls, so each group is cached.
"""

import re
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.json_arrays import to_json_array
from doorstep.functions.listing_block import LISTING_MEMBERS, OFFER_MEMBERS
from doorstep.functions.markup import (
    SPACED_TEXT,
    VERBATIM_TEXT,
    Condition,
    Selector,
    attribute_is,
    class_contains,
    first_value,
    is_ancestor,
    inside,
)
from doorstep.functions.postcodes import find_postcode, format_postcode
from doorstep.functions.text import (
    let,
    null_to_empty,
    empty_to_null,
    collapse_whitespace,
    trim,
)

# Maps each raw column to its property names in the listing block.
_ROOM_NAMES = {
    "num_beds_raw": ("Bedrooms",),
    "num_baths_raw": ("Bathrooms",),
    "square_footage_raw": ("Floor size", "Floor area"),
}

# Patterns for phone numbers and photo paths, and the preferred gallery photo size.
_PHONE = r"0\d{4}\s?\d{6,7}|\(\d{4,5}\)\s?\d{6,7}"
_PHOTO_PATH = r"/u/\d+/\d+/[a-f0-9]+\.jpg"
_PREFERRED_SIZE = "/1024/768/"

_first_element = partial(Selector, first_only=True)

_ADDRESS_AND_META = {
    "addresses": Selector("address"),
    "og_title": _first_element(
        "meta", attribute_is("property", "og:title"), reads="content"
    ),
    "meta_description": _first_element(
        "meta", attribute_is("name", "description"), reads="content"
    ),
}
_DESCRIPTION = _first_element(
    where=attribute_is("id", "detailed-desc"), reads=SPACED_TEXT
)


class FieldGroup(NamedTuple):
    """Element selectors, shared intermediate columns and output fields for one group."""

    selectors: dict[str, Selector]
    shared: dict[str, Column]
    fields: dict[str, Column]


@cache
def verdict() -> FieldGroup:
    """Build the rejection ``reason``, which is null if the page can produce a raw row."""
    reason = (
        F.when(F.isnull("block"), "no_listing_block")
        .when(F.isnull("block.properties"), "bad_properties")
        .when(F.isnull("block.offer"), "bad_offers")
    )
    return FieldGroup({}, {}, {"reason": reason})


@cache
def listing_data() -> FieldGroup:
    """Extract price, date, main photo, etc. Offer fields are null if the offer is malformed."""
    offer = {name: F.col(f"block.offer.{name}") for name in OFFER_MEMBERS}
    listing = {name: F.col(f"block.listing.{name}") for name in LISTING_MEMBERS}
    return FieldGroup({}, {}, offer | listing)


@cache
def rooms() -> FieldGroup:
    """Extract bedrooms, bathrooms and floor size, using the last non-empty value of each."""

    def last_value(names: tuple[str, ...]) -> Column:
        entries = F.filter(
            "block.properties", lambda e: e["name"].isin(*names) & (e["value"] != "")
        )
        return null_to_empty(first_value(F.reverse(entries)))

    fields = {column: last_value(names) for column, names in _ROOM_NAMES.items()}
    fields["additional_properties_json"] = F.col("block.properties_json")
    return FieldGroup({}, {}, fields)


@cache
def texts() -> FieldGroup:
    """Extract the title, address, description and meta tags.

    The heading contains both title and address, so the address is stripped to get the title.
    """
    selectors = _ADDRESS_AND_META | {
        "heading": _first_element("h1", reads=SPACED_TEXT),
        "description": _DESCRIPTION,
    }
    heading = F.get("found.heading", 0)
    address_in_heading = null_to_empty(first_value(inside(heading, "found.addresses")))
    fields = {
        "listing_name": trim(F.replace(heading["value"], address_in_heading)),
        "property_address": first_value("found.addresses"),
        "property_description": collapse_whitespace(first_value("found.description")),
        "og_title": first_value("found.og_title"),
        "meta_description": first_value("found.meta_description"),
    }
    return FieldGroup(
        selectors, {}, {name: null_to_empty(value) for name, value in fields.items()}
    )


@cache
def postcode() -> FieldGroup:
    """Extract the full postcode from the first source that has one, and record that source."""
    in_address, in_title, in_description = (
        find_postcode(first_value(f"found.{name}")) for name in _ADDRESS_AND_META
    )
    first_match = F.coalesce(in_address, in_title, in_description)
    found_in = (
        F.when(in_address.isNotNull(), "address")
        .when(in_title.isNotNull(), "og_title")
        .when(in_description.isNotNull(), "meta_description")
        .otherwise("none")
    )
    fields = {
        "postal_code_raw": null_to_empty(format_postcode(first_match)),
        "found_in": found_in,
    }
    return FieldGroup(_ADDRESS_AND_META, {}, fields)


@cache
def labelled_facts() -> FieldGroup:
    """Extract label-value pairs, keeping the last value for duplicate labels."""
    selectors = {
        "fact_labels": Selector(where=class_contains("ntsInfoItemTitle")),
        "fact_values": Selector(where=class_contains("ntsInfoItemTextWrapper")),
    }

    def build_fact(label: Column) -> Column:
        parent = F.struct(
            label["parent_start"].alias("start"), label["parent_end"].alias("end")
        )
        value = first_value(inside(parent, "found.fact_values"))
        return F.struct(F.lower(label["value"]).alias("label"), value.alias("value"))

    def get_value(label: Column | str) -> Column:
        matches = F.filter("facts_last_first", lambda fact: fact["label"] == label)
        return null_to_empty(first_value(matches))

    labels = F.sort_array(
        F.array_remove(F.array_distinct("facts_last_first.label"), "")
    )
    fields = {
        "tenure": get_value("tenure"),
        "council_tax_band": get_value("council tax band"),
        "labels": labels,
        "label_values": F.transform(labels, get_value),
    }
    shared = {
        "facts_last_first": F.reverse(F.transform("found.fact_labels", build_fact))
    }
    return FieldGroup(selectors, shared, fields)


@cache
def features() -> FieldGroup:
    """Extract the bullet points of the feature list."""
    selectors = {
        "feature_lists": Selector(where=class_contains("featuresList"), reads="class"),
        "items": Selector("li"),
    }
    feature_items = F.filter(
        "found.items",
        lambda item: F.exists(
            "found.feature_lists", lambda container: is_ancestor(container, item)
        ),
    )
    fields = {
        "feature_count": F.size("bullets"),
        "features_json": to_json_array(F.col("bullets")),
    }
    return FieldGroup(
        selectors, {"bullets": F.array_remove(feature_items["value"], "")}, fields
    )


@cache
def gallery(image_domain: str) -> FieldGroup:
    """Extract one photo URL per slide, or all photo URLs in the page if the slides have none."""
    selectors = {
        "slides": Selector(
            where=Condition("data-key", r"\Agallery-slide"), reads="data-key"
        ),
        "jpeg_sources": Selector(
            "source", attribute_is("type", "image/jpeg"), reads="srcset"
        ),
    }

    def with_fallback(slide_urls: Column) -> Column:
        has_slides = F.size(slide_urls) > 0
        urls = F.when(has_slides, slide_urls).otherwise(
            _extract_photo_urls(image_domain)
        )
        return F.struct(has_slides.alias("from_slides"), urls.alias("urls"))

    empty_urls = F.array().cast("array<string>")
    photos = let(F.aggregate("found.slides", empty_urls, _add_slide_url), with_fallback)
    count = F.size("photos.urls")
    fields = {
        "found_by": F.when(F.col("photos.from_slides"), "slides")
        .when(count > 0, "pattern")
        .otherwise("none"),
        "num_images": F.when(count > 0, count.cast("string")).otherwise(""),
        "all_image_urls_json": to_json_array(F.col("photos.urls")),
    }
    return FieldGroup(selectors, {"photos": photos}, fields)


def _add_slide_url(urls: Column, slide: Column) -> Column:
    """Append the slide's first unseen URL, using the preferred size if the slide has it."""

    def get_candidate_urls(srcsets: Column) -> Column:
        preferred = F.slice(
            F.filter(srcsets, lambda s: s.contains(_PREFERRED_SIZE)), 1, 1
        )
        selected = F.when(F.size(preferred) > 0, preferred).otherwise(srcsets)
        return F.transform(
            selected, lambda srcset: F.regexp_extract(srcset, r"(?U)\S+", 0)
        )

    candidates = let(inside(slide, "found.jpeg_sources")["value"], get_candidate_urls)
    new_urls = F.filter(
        candidates, lambda url: (url != "") & ~F.array_contains(urls, url)
    )
    return F.concat(urls, F.slice(new_urls, 1, 1))


def _extract_photo_urls(image_domain: str) -> Column:
    """Extract photo URLs from the whole page, scripts included, keeping the first per filename."""
    if not image_domain:
        return F.array()

    def deduplicate_by_filename(urls: Column) -> Column:
        def keep_first(names: Column) -> Column:
            return F.filter(
                urls, lambda _, i: F.array_position(names, names[i]) == i + 1
            )

        return let(
            F.transform(urls, lambda url: F.substring_index(url, "/", -1)), keep_first
        )

    pattern = f"(?U)https://{re.escape(image_domain)}{_PHOTO_PATH}"
    return let(
        F.regexp_extract_all(null_to_empty("html"), F.lit(pattern), 0),
        deduplicate_by_filename,
    )


@cache
def broker() -> FieldGroup:
    """Extract the agent's name and phone number from the contact box.

    The name falls back to the logo's alt text.
    """
    selectors = {
        "agent_name": _first_element("p", class_contains("contactTitle")),
        "agent_logo": _first_element("img", class_contains("contactLogo"), reads="alt"),
        "contact_box": _first_element(
            "div", class_contains("contact"), reads=VERBATIM_TEXT
        ),
        "other_contact_box": _first_element(
            "div", class_contains("Contact"), reads=VERBATIM_TEXT
        ),
    }
    name_from_logo = empty_to_null(
        F.regexp_extract(first_value("found.agent_logo"), r"\ALogo of ([^\n]+)", 1)
    )
    contact_text = F.coalesce(
        first_value("found.contact_box"), first_value("found.other_contact_box")
    )
    fields = {
        "broker_name": F.coalesce(
            first_value("found.agent_name"), name_from_logo, F.lit("")
        ),
        "broker_phone": null_to_empty(
            F.regexp_extract(contact_text, f"(?U){_PHONE}", 0)
        ),
    }
    return FieldGroup(selectors, {}, fields)


@cache
def landmarks(shown_chars: int = 80) -> FieldGroup:
    """Report which of the elements required for extraction are present in the page."""
    selectors = {
        "whole_heading": _first_element("h1"),
        "addresses": _ADDRESS_AND_META["addresses"],
        "description": _DESCRIPTION,
    }
    fields = {
        "has_listing_block": F.isnotnull("block"),
        "heading": F.substring(first_value("found.whole_heading"), 1, shown_chars),
        "address": F.substring(first_value("found.addresses"), 1, shown_chars),
        "has_description": F.size("found.description") > 0,
    }
    return FieldGroup(selectors, {}, fields)


@cache
def class_attributes() -> FieldGroup:
    """Extract the ``tag`` and class attribute (``value``) of every element that has a class."""
    selectors = {"classed": Selector(where=Condition("class"), reads="class")}
    tag_class_pairs = F.arrays_zip("found.classed.tag", "found.classed.value")
    return FieldGroup(selectors, {}, {"classed": tag_class_pairs})
