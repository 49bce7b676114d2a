"""Parses the JSON-LD listing block of a detail page.

Spark's JSON functions lose details that the raw table preserves: number formatting, key order,
and the distinction between null and missing keys. The block is therefore parsed in Python and
returned as a struct of strings.
"""

import json
import sys
from collections.abc import Callable, Iterable
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column

from doorstep.functions.markup import map_pages, iter_scripts

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Raw column names mapped to their schema.org keys, for the offer and the listing respectively.
OFFER_MEMBERS = {
    "price": "price",
    "price_currency": "priceCurrency",
    "availability": "availability",
}
LISTING_MEMBERS = {
    "date_posted": "datePosted",
    "image_url_raw": "image",
    "jsonld_name": "name",
    "jsonld_description": "description",
    "jsonld_url": "url",
}

_BLOCK_TYPE = pa.struct(
    {
        "listing": pa.struct(dict.fromkeys(LISTING_MEMBERS, pa.string())),
        "offer": pa.struct(dict.fromkeys(OFFER_MEMBERS, pa.string())),
        "properties": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "properties_json": pa.string(),
    }
)


def extract_listing_block(html: Column) -> Column:
    """Returns the page's first valid ``RealEstateListing`` block, or null if there is none.

    ``offer`` and ``properties`` are null when their JSON values have an unexpected structure.
    """
    return map_pages("decode_listing_block", _make_block_parser, _BLOCK_TYPE, html)


class _RawFloat:
    """Preserves the original literal of a JSON number with a decimal point or exponent."""

    def __init__(self, literal: str):
        self.literal = literal

    def __str__(self) -> str:
        return self.literal

    def __bool__(self) -> bool:
        return bool(self.literal.lower().partition("e")[0].strip("-0."))


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _make_block_parser() -> Callable[[str], dict | None]:
    decoder = json.JSONDecoder(parse_float=_RawFloat, parse_constant=_reject_constant)
    return partial(_find_first_block, decoder=decoder)


def _find_first_block(page: str, decoder: json.JSONDecoder) -> dict | None:
    for script in iter_scripts(page, "application/ld+json"):
        try:
            match decoder.decode(script):
                case {"@type": "RealEstateListing"} as block:
                    return _stringify_block(block)
        except (ValueError, RecursionError):
            continue
    return None


def _stringify_block(block: dict) -> dict:
    result = {"listing": _non_empty_strings(block, LISTING_MEMBERS.values())}
    offer = block.get("offers", {})
    entries = block.get("additionalProperty", [])
    if isinstance(offer, dict):
        result["offer"] = tuple(
            _stringify(offer.get(key, "")) for key in OFFER_MEMBERS.values()
        )
    if entries in ("", {}, []):
        result.update(properties=[], properties_json="")
    elif isinstance(entries, list) and all(
        isinstance(entry, dict) for entry in entries
    ):
        result["properties"] = [
            _non_empty_strings(entry, ("name", "value")) for entry in entries
        ]
        result["properties_json"] = _stringify(entries)
    return result


def _non_empty_strings(obj: dict, keys: Iterable[str]) -> tuple[str, ...]:
    """Stringifies each key's value. Missing, null, false, zero and empty values become ``''``."""
    return tuple(_stringify(obj.get(key) or "") for key in keys)


def _stringify(value) -> str:
    """Converts a JSON value to a string. Lone surrogates are invalid in UTF-8 and become ``?``."""
    text = _serialise_json(value) if isinstance(value, (list, dict)) else str(value)
    return text if text.isascii() else text.encode(errors="replace").decode()


def _serialise_json(value) -> str:
    """Serialises a value as single-line JSON, preserving the original number formatting."""
    match value:
        case str():
            return json.encoder.encode_basestring(value)
        case dict():
            members = (
                f"{_serialise_json(key)}: {_serialise_json(item)}"
                for key, item in value.items()
            )
            return f"{{{', '.join(members)}}}"
        case list():
            return f"[{', '.join(map(_serialise_json, value))}]"
        case _RawFloat():
            return value.literal
    return json.dumps(value)
