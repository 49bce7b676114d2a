"""Replaces personally identifiable information (PII) with keyed, format-preserving pseudonyms.

A candidate is replaced only if it is valid: a card number passes the Luhn check, a date exists, and
so on. Its pseudonym is also valid, keeps its separators, and depends only on the key and the value,
so equal values stay equal across documents. Everything runs in the JVM, without a shuffle.

Candidates may overlap, for example when a year precedes a card number. All candidates are
therefore validated first, and the valid ones are then selected from left to right.
"""

import string
import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName, let
from doorstep.llm.feistel import permute, permute_characters, permute_digits

_MONTHS = (
    "January February March April May June July August September October November December"
).split()

# The 73,049 days from 1900 to 2099, factored into two radices that encode a day offset.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
# Inclusive code point ranges for extended Latin, Greek, Cyrillic, Armenian, Hebrew and Arabic.
_SCRIPTS = (
    (0x100, 0x17F),
    (0x386, 0x3CE),
    (0x400, 0x45F),
    (0x531, 0x586),
    (0x5D0, 0x5EA),
    (0x621, 0x64A),
)
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    f"{_ACCENTED}ß",
    f"{_ACCENTED.upper()}ẞ",
    *(
        "".join(
            c
            for c in map(chr, range(first, last + 1))
            if unicodedata.category(c) == category
        )
        for first, last in _SCRIPTS
        for category in ("Ll", "Lu", "Lo")
    ),
)

# A match must not be part of a longer word or a decimal number, but a time may follow a date.
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_END_BOUNDARY = r"(?!(?!T\d\d:)[A-Za-z0-9]|\.\d)"

# Lookahead length in characters. Fits any value except an email address, plus its end boundary.
_WINDOW = 48

_FOLD_BLOCK = 256


class _PiiType(NamedTuple):
    """A PII type whose ``rewrite`` maps a match and a key to a pseudonym, or to null if invalid."""

    name: str
    patterns: Sequence[str]
    rewrite: Callable[[Column, Column], Column]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymise the ``text`` column of ``docs``, preserving all rows and other columns.

    Only dates can change length. An integer ``n_chars`` column, if present, is adjusted to match.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    new_text = pseudonymise_text("text", key).text
    rows = docs.select(F.struct("*").alias("row"), new_text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    if dict(docs.dtypes).get("n_chars") in ("int", "bigint"):
        length_delta = F.zeroifnull(F.length("text") - F.length("row.text"))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return rows.select(row.alias("row")).select("row.*")


def pseudonymise_text(text: ColumnOrName, key: str) -> Column:
    """Return a struct of the pseudonymised ``text`` and the PII ``kinds`` replaced, in order.

    Text without valid PII, including null and empty text, is returned unchanged. Each text is
    processed in full, using a few times its size in memory plus about 400 bytes per candidate.
    The key appears in the query plan, so treat plans and event logs as being equally sensitive.
    """
    pii_pattern = "|".join(
        pattern for pii_type in _PII_TYPES for pattern in pii_type.patterns
    )
    start_pattern = f"{_START_BOUNDARY}(?={_EMAIL}{_END_BOUNDARY}|(?=[0-9A-Z(+])(?:{pii_pattern}){_END_BOUNDARY})"

    def replace_matches(windows: Column) -> Column:
        # Prepend a space so a segment precedes the first candidate, even at the start of the text.
        segments = F.split(F.concat(F.lit(" "), text), start_pattern)
        matches = F.transform(windows, lambda window: _first_valid_match(window, key))
        unchanged = _result_struct(text, F.array().cast("array<string>"))
        replaced = let(
            F.struct(segments.alias("pieces"), matches.alias("values")),
            _reassemble_text,
        )
        return F.when(F.size(windows) > 0, replaced).otherwise(unchanged)

    window_pattern = F.lit(
        f"{start_pattern}(?=({_EMAIL}{_END_BOUNDARY}|(?s:.{{1,{_WINDOW}}})))"
    )
    may_contain_pii = F.rlike(text, F.lit("[0-9@]"))
    return let(
        F.when(may_contain_pii, F.regexp_extract_all(text, window_pattern)),
        replace_matches,
    )


def _first_valid_match(window: Column, key: str) -> Column:
    """Return the first valid match at the start of ``window`` as (kind, length, pseudonym)."""

    def match_pii_type(pii_type: _PiiType) -> Column:
        def build_candidate(match: Column) -> Column:
            return F.struct(
                F.lit(pii_type.name).alias("kind"),
                F.length(match).alias("length"),
                pii_type.rewrite(match, F.lit(f"{key}|{pii_type.name}")).alias(
                    "pseudonym"
                ),
            )

        matches = (
            F.regexp_extract(window, rf"\A(?:{pattern}){_END_BOUNDARY}", 0)
            for pattern in pii_type.patterns
        )
        candidates = F.transform(F.array_remove(F.array(*matches), ""), build_candidate)
        return F.get(
            F.filter(candidates, lambda candidate: F.isnotnull(candidate.pseudonym)), 0
        )

    return F.coalesce(*map(match_pii_type, _PII_TYPES))


def _reassemble_text(cut: Column) -> Column:
    """Concatenate the text segments in ``cut.pieces``, applying the pseudonyms in ``cut.values``.

    Every segment after the first starts with a candidate. A candidate is skipped if it overlaps
    a previously selected match.
    """

    def build_state(consumed_chars: Column, segment: Column, match: Column) -> Column:
        return F.struct(
            F.greatest(consumed_chars - F.length(segment), F.lit(0)).alias("overhang"),
            F.concat_ws(
                "", match.pseudonym, F.substr(segment, consumed_chars + 1)
            ).alias("text"),
            match.kind.alias("kind"),
        )

    def advance_state(previous: Column, index: Column) -> Column:
        match = F.when(previous.overhang == 0, cut.values[index - 1])
        return build_state(
            F.coalesce(match.length, previous.overhang), cut.pieces[index], match
        )

    initial_state = build_state(F.lit(1), cut.pieces[0], match=F.get(cut.values, -1))
    return let(
        _scan_left(initial_state, advance_state, F.size(cut.values)),
        lambda states: _result_struct(
            F.array_join(states.text, ""), F.array_compact(states.kind)
        ),
    )


def _scan_left(
    initial: Column, step: Callable[[Column, Column], Column], count: Column
) -> Column:
    """Return every state of a left fold over 1 to ``count``, starting with ``initial``.

    Appending copies the array, so states are accumulated in blocks.
    """

    def append_state(states: Column, index: Column) -> Column:
        return F.array_append(states, step(F.element_at(states, -1), index))

    def append_block(blocks: Column, start: Column) -> Column:
        indices = F.sequence(start, F.least(start + _FOLD_BLOCK - 1, count))
        states = F.aggregate(
            indices, F.slice(F.element_at(blocks, -1), -1, 1), append_state
        )
        return F.array_append(blocks, F.slice(states, 2, _FOLD_BLOCK))

    block_starts = F.sequence(F.lit(1), count, F.lit(_FOLD_BLOCK))
    return F.flatten(F.aggregate(block_starts, F.array(F.array(initial)), append_block))


def _result_struct(text: ColumnOrName, kinds: Column) -> Column:
    return F.named_struct(F.lit("text"), text, F.lit("kinds"), kinds)


def _fill_template(template: ColumnOrName, pattern: str, values: Column) -> Column:
    """Replace successive matches of ``pattern`` in ``template`` with the elements of ``values``."""
    parts = F.zip_with(
        F.split(template, pattern),
        values,
        lambda prefix, value: F.concat_ws("", prefix, value),
    )
    return F.array_join(parts, "")


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _replace_digits(template: Column, digits: Column) -> Column:
    return _fill_template(template, r"\d", F.split(digits, ""))


def _extract_numbers(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\d+"), 0).cast("array<int>")


def _append_luhn_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return F.when((index % 2 == 0) & (digit < 9), 2 * digit % 9).otherwise(digit)

    weighted_digits = F.transform(
        F.split(F.reverse(payload), "").cast("array<int>"), apply_weight
    )
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, digit: acc + digit)
    return F.concat(payload, F.pmod(-total, F.lit(10)))


def _pseudonymise_card(match: Column, key: Column) -> Column:
    """Permute a card number, keeping the leading scheme digit and recomputing the check digit."""
    digits = _extract_digits(match)
    scheme = F.left(digits, F.lit(1))
    account = F.substring(digits, 2, F.length(digits) - 2)
    pseudonym = let(
        F.concat(scheme, permute_digits(account, F.concat(key, scheme))),
        _append_luhn_digit,
    )
    return F.when(
        _append_luhn_digit(F.concat(scheme, account)) == digits,
        _replace_digits(match, pseudonym),
    )


def _pseudonymise_iban(match: Column, key: Column) -> Column:
    """Permute an IBAN, keeping the country code and recomputing the check digits."""
    iban = F.replace(match, F.lit(" "))
    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))

    def build_iban(account: Column) -> Column:
        symbols = F.split(F.concat(account, country, F.lit("00")), "")
        number = F.array_join(
            F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10)), ""
        )
        digits = F.split(number, "").cast("array<int>")
        remainder = F.aggregate(
            digits, F.lit(0), lambda acc, digit: (10 * acc + digit) % 97
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    pseudonym = let(
        permute_characters(account, _ALPHABETS[:3], F.concat(key, country)), build_iban
    )
    return F.when(
        build_iban(account) == iban,
        _fill_template(match, r"\w", F.split(pseudonym, "")),
    )


def _pseudonymise_ssn(match: Column, key: Column) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (_extract_numbers(match)[index] for index in range(3))
    offsets = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, permuted[1] + 1, permuted[2] + 1)

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(permute(offsets, F.lit([898, 99, 9999]), key), format_ssn)
    )


def _pseudonymise_ip_address(match: Column, key: Column) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    widths = F.transform(F.split(match, r"\."), lambda octet: F.length(octet) - 1)
    minimums = F.transform(widths, lambda width: F.lit([0, 10, 100])[width])
    radices = F.transform(widths, lambda width: F.lit([10, 90, 156])[width])
    permuted = permute(
        F.zip_with(_extract_numbers(match), minimums, lambda n, low: n - low),
        radices,
        key,
    )
    octets = F.zip_with(permuted, minimums, lambda offset, low: offset + low)
    return F.when(
        F.array_max(_extract_numbers(match)) <= 255, F.array_join(octets, ".")
    )


def _pseudonymise_us_phone(match: Column, key: Column) -> Column:
    """Permute a US phone number, keeping valid area codes and exchanges (200 or more) in range."""
    digits = _extract_digits(match)
    parts = F.array(
        *(F.substring(digits, *span) for span in ((-10, 3), (-7, 3), (-4, 4)))
    )
    parts = parts.cast("array<int>")
    minimums = F.transform(
        parts, lambda part, i: F.when((i < 2) & (part >= 200), 200).otherwise(0)
    )
    radices = F.transform(
        minimums, lambda low, i: F.when(i < 2, 200 + 3 * low).otherwise(10_000)
    )
    permuted = permute(
        F.zip_with(parts, minimums, lambda part, low: part - low), radices, key
    )
    number = let(
        F.zip_with(permuted, minimums, lambda offset, low: offset + low),
        lambda new_parts: F.format_string(
            "%03d%03d%04d", new_parts[0], new_parts[1], new_parts[2]
        ),
    )
    return _replace_digits(
        match, F.concat(F.left(digits, F.length(digits) - 10), number)
    )


def _pseudonymise_international_phone(match: Column, key: Column) -> Column:
    """Permute the last nine digits, which a number's national and international formats share."""
    digits = _extract_digits(match)
    prefix_length = F.greatest(F.length(digits) - 9, F.lit(1))
    number = permute_digits(F.substr(digits, prefix_length + 1), key)
    is_valid = F.length(digits).between(10, 15)
    return F.when(
        is_valid,
        _replace_digits(match, F.concat(F.left(digits, prefix_length), number)),
    )


def _pseudonymise_email(match: Column, key: Column) -> Column:
    """Permute the local part with a domain-specific key, leaving the domain unchanged."""
    local_part = F.substring_index(match, "@", 1)
    domain = F.substring_index(match, "@", -1)
    pseudonym = permute_characters(
        local_part, _ALPHABETS, F.concat(key, F.lower(domain))
    )
    return F.concat_ws("@", pseudonym, domain)


def _make_date_pseudonymiser(*field_orders: str) -> Callable[[Column, Column], Column]:
    """Build a date pseudonymiser that uses the first valid field order, such as ``dmy``.

    ``M`` denotes a month name. A date maps to the same replacement date regardless of its format.
    """

    def pseudonymise_date(match: Column, key: Column, order: str) -> Column:
        first_day, (cycles, cycle_days) = F.lit(_FIRST_DAY).cast("date"), _DAY_RADICES
        fields = F.regexp_extract_all(match, F.lit(_DATE_FIELD), 0)
        year, month, day = (fields[order.lower().index(field)] for field in "ymd")
        month_number = F.array_position(
            F.lit([name[:3] for name in _MONTHS]), F.left(month, F.lit(3))
        )
        date_parts = year, month_number if "M" in order else month, _extract_digits(day)
        day_offset = F.datediff(
            F.concat_ws("-", *date_parts).try_cast("date"), first_day
        )

        def format_date(new_digits: Column) -> Column:
            date = F.date_add(first_day, new_digits[0] * cycle_days + new_digits[1])
            parts = _format_date_fields(date, month, day)
            return _fill_template(match, _DATE_FIELD, F.array(*map(parts.get, order)))

        radix_digits = F.array(
            F.floor(day_offset / cycle_days), day_offset % cycle_days
        )
        permuted = permute(radix_digits, F.lit(list(_DAY_RADICES)), key)
        return F.when(
            day_offset.between(0, cycles * cycle_days - 1), let(permuted, format_date)
        )

    return lambda match, key: F.coalesce(
        *(pseudonymise_date(match, key, order) for order in field_orders)
    )


def _format_date_fields(date: Column, month: Column, day: Column) -> dict[str, Column]:
    """Format date fields, matching the padding, abbreviation and suffix of ``month`` and ``day``."""

    def match_padding(original: Column, number: Column) -> Column:
        is_padded = original.startswith("0") | (
            (F.length(month) == 2) & (F.length(day) == 2)
        )
        return F.format_string(
            "%s%d", F.when(is_padded & (number < 10), "0").otherwise(""), number
        )

    month_name = F.element_at(F.lit(_MONTHS), F.month(date))
    suffix = F.when(
        ~F.day(date).between(11, 13), F.get(F.lit(_ORDINALS), F.day(date) % 10)
    )
    suffix = F.when(F.length(day) > 2, F.coalesce(suffix, F.lit("th")))
    return {
        "y": F.year(date).cast("string"),
        "m": match_padding(month, F.month(date)),
        "M": F.when(month.isin(_MONTHS), month_name).otherwise(
            F.left(month_name, F.lit(3))
        ),
        "d": F.concat_ws("", match_padding(day, F.day(date)), suffix),
    }


_LETTER = "".join(
    ["A-Za-z", *_ALPHABETS[3:5], *(f"{chr(a)}-{chr(z)}" for a, z in _SCRIPTS)]
)
_MAILBOX = f"(?!['’])[{_LETTER}0-9'’._%+-]{{1,64}}+"
_EMAIL = rf"{_MAILBOX}@(?:[{_LETTER}0-9-]{{1,63}}\.){{1,8}}[{_LETTER}]{{2,24}}"
_OCTET = r"(?:0|[1-9]\d{0,2})"

_ORDINALS = ["th", "st", "nd", "rd"]
_DAY = rf"\d\d?(?:{'|'.join(_ORDINALS)})?"
_MONTH = (
    rf"(?:{'|'.join(_MONTHS)}|(?:Sept|{'|'.join(name[:3] for name in _MONTHS)})\.?)"
)
_DATE_FIELD = r"\b(?!of\b)\w+"

# Text following an IBAN can look like part of it, so try each length, longest first.
_IBAN_PATTERNS = [
    rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{{groups}}}{suffix}"
    for groups in range(7, 1, -1)
    for suffix in (r" ?[A-Z\d]{1,3}", "")
]
_CARD_PATTERNS = [
    r"[2-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
    r"[2-9]\d{3}(?:[ -]\d{4}){3}[ -]\d{3}",
]
_US_PHONE_PATTERNS = [
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+1 ?\d{10}",
]
_INTERNATIONAL_PHONE_PATTERNS = [
    r"\+[2-9](?:[ ()-]{0,2}\d){9,14}?",
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3} )\d{3,4} ?\d{3,4}",
]

# PII types in priority order. If several are valid at the same position, the first is used.
_PII_TYPES = (
    _PiiType("email", [_EMAIL], _pseudonymise_email),
    _PiiType("iban", _IBAN_PATTERNS, _pseudonymise_iban),
    _PiiType("card", _CARD_PATTERNS, _pseudonymise_card),
    _PiiType("social_security", [r"\d{3}-\d\d-\d{4}"], _pseudonymise_ssn),
    _PiiType("ip_address", [rf"{_OCTET}(?:\.{_OCTET}){{3}}"], _pseudonymise_ip_address),
    _PiiType("date", [r"\d{4}(?:-\d\d-|/\d\d/)\d\d"], _make_date_pseudonymiser("ymd")),
    _PiiType(
        "date",
        [r"\d\d?(?:/\d\d?/|\.\d\d?\.|-\d\d?-)\d{4}"],
        _make_date_pseudonymiser("dmy", "mdy"),
    ),
    _PiiType(
        "date",
        [rf"{_DAY}(?:(?: of)? {_MONTH},? |-{_MONTH}-)\d{{4}}"],
        _make_date_pseudonymiser("dMy"),
    ),
    _PiiType("date", [rf"{_MONTH} {_DAY},? \d{{4}}"], _make_date_pseudonymiser("Mdy")),
    _PiiType("phone", _US_PHONE_PATTERNS, _pseudonymise_us_phone),
    _PiiType("phone", _INTERNATIONAL_PHONE_PATTERNS, _pseudonymise_international_phone),
)
