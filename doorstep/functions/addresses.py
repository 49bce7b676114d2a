"""Extracts normalised street and door-number matching keys from free-text addresses."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName, normal_form, empty_to_null

# Street suffixes and their abbreviations.
_STREET_TYPES = (
    "avenue close court crescent drive gardens grove lane mews place rise road row square street "
    "terrace walk way"
).split()
_ABBREVIATIONS = {
    "ave": "avenue",
    "cl": "close",
    "cres": "crescent",
    "ct": "court",
    "dr": "drive",
    "gdns": "gardens",
    "ln": "lane",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
}

_STREET = rf"(?U)(?:\p{{L}}++ )+?(?:{'|'.join([*_STREET_TYPES, *_ABBREVIATIONS])})\b"
_UNIT = r"\b(?:flat|apartment|apt|unit) (\d+[a-z]?|[a-z])\b"
_HOUSE_NUMBER = r"(?:\A|,) ?(\d+[a-z]?)\b"
_WITHHELD = r"\b(?:on (?:request|application)|undisclosed|withheld)\b"


def street_key(address: ColumnOrName) -> Column:
    """Returns the street's per-word Soundex codes, or null if the address is missing or withheld.

    Falls back to the first name in the address when there is no street suffix.
    """
    text = F.regexp_replace(_normalise_address(address), _UNIT, "")
    last_match = F.try_element_at(
        F.regexp_extract_all(text, F.lit(_STREET), 0), F.lit(-1)
    )
    street = F.coalesce(
        last_match, F.regexp_substr(text, F.lit(r"(?U)\b\p{L}+(?: \p{L}+)*\b"))
    )
    expansions = F.create_map(*map(F.lit, chain(*_ABBREVIATIONS.items())))
    words = F.split(street, " ")
    soundex_codes = F.transform(
        words, lambda word: F.soundex(F.coalesce(expansions[word], word))
    )
    return F.when(~text.rlike(_WITHHELD), F.array_join(soundex_codes, " "))


def door(address: ColumnOrName) -> Column:
    """Returns the flat and house numbers, such as ``2/14``, or null if both are missing."""
    text = _normalise_address(address)
    numbers = (
        empty_to_null(F.regexp_extract(text, pattern, 1))
        for pattern in (_UNIT, _HOUSE_NUMBER)
    )
    return empty_to_null(F.concat_ws("/", *numbers))


def _normalise_address(address: ColumnOrName) -> Column:
    return normal_form(F.translate(address, "-'’.", " "))
