"""Pure-Python reference for pseudonymization that checks every substring against every PII type."""

import calendar
import re
import string
import unicodedata
from datetime import date, timedelta
from hashlib import sha256

from xxhash import xxh64_intdigest

MONTHS = list(calendar.month_name)
SHORT_MONTHS = list(calendar.month_abbr)
CYRILLIC = "".join(map(chr, range(0x400, 0x460)))
ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "".join(c for c in map(chr, range(0xE0, 0xFF)) if unicodedata.category(c) == "Ll")
    + "ß",
    CYRILLIC[:48],
    CYRILLIC[48:],
]


def feistel(digits, radices, key):
    digits = list(digits)
    for round_num in range(1, 11):
        message = "|".join(
            map(str, [key, round_num, len(digits), *digits[1 - round_num % 2 :: 2]])
        )
        seed = xxh64_intdigest(sha256(message.encode()).hexdigest().encode(), 42)
        for pos in range(round_num % 2, len(digits), 2):
            shift = xxh64_intdigest(pos.to_bytes(4, "little"), seed)
            digits[pos] = (digits[pos] + shift - (shift >> 63 << 64)) % radices[pos]
    return digits


def encrypt_characters(text, key):
    alphabets = [
        next((alphabet for alphabet in ALPHABETS if c in alphabet), c) for c in text
    ]
    encrypted = feistel(map(str.index, alphabets, text), list(map(len, alphabets)), key)
    return "".join(alphabet[digit] for alphabet, digit in zip(alphabets, encrypted))


def encrypt_in_ranges(numbers, ranges, key):
    indices = [choices.index(number) for number, choices in zip(numbers, ranges)]
    return [
        choices[i]
        for choices, i in zip(ranges, feistel(indices, list(map(len, ranges)), key))
    ]


def filled(text, pattern, values):
    values = iter(values)
    return re.sub(pattern, lambda _: next(values), text)


def luhn_checksum(digits):
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
    )


def email(text, key):
    if re.fullmatch(
        r"[\w.%+-][\w.%+'-]{0,63}@([\w-]{1,63}\.){1,8}[^\W\d_]{2,24}", text
    ):
        local_part, domain = text.split("@")
        return f"{encrypt_characters(local_part, key + domain.lower())}@{domain}"


def iban(text, key):
    def compute_check_digits(account):
        return 98 - int("".join(str(int(c, 36)) for c in f"{account}{text[:2]}00")) % 97

    if re.fullmatch(r"[A-Z]{2}\d\d( ?[A-Z\d]{4}){2,7}( ?[A-Z\d]{1,3})?", text):
        account = text[4:].replace(" ", "")
        if compute_check_digits(account) == int(text[2:4]):
            encrypted = encrypt_characters(account, key + text[:2])
            return filled(
                text,
                r"\w",
                f"{text[:2]}{compute_check_digits(encrypted):02}{encrypted}",
            )


def card(text, key):
    if re.fullmatch(r"[2-9][\d -]+", text):
        groups = list(map(len, re.split("[ -]", text)))
        digits = re.sub(r"\D", "", text)
        # A three-digit group after a valid 16-digit card number is not part of that number.
        is_extended = groups == [4, 4, 4, 4, 3] and luhn_checksum(digits[:16])
        is_standard = groups in (
            [4, 4, 4, 4],
            [4, 6, 4],
            [4, 6, 5],
            *([n] for n in range(13, 20)),
        )
        if (is_standard or is_extended) and not luhn_checksum(digits):
            payload = digits[0] + encrypt_characters(digits[1:-1], key + digits[0])
            return filled(text, r"\d", f"{payload}{-luhn_checksum(f'{payload}0') % 10}")


def social_security(text, key):
    if re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text):
        ranges = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
        return "{:03}-{:02}-{:04}".format(
            *encrypt_in_ranges(map(int, text.split("-")), ranges, key)
        )


def ip_address(text, key):
    octets = text.split(".")
    if len(octets) == 4 and set(octets) <= set(map(str, range(256))):
        ranges = [
            [range(10), range(10, 100), range(100, 256)][len(octet) - 1]
            for octet in octets
        ]
        return ".".join(map(str, encrypt_in_ranges(map(int, octets), ranges, key)))


def phone(text, key):
    if re.fullmatch(
        r"(\+?1[ .-]?)?(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}", text
    ):
        digits = re.sub(r"\D", "", text)
        parts = int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:])
        ranges = [range(200, 1000) if part >= 200 else range(200) for part in parts[:2]]
        encrypted = "{:03}{:03}{:04}".format(
            *encrypt_in_ranges(parts, [*ranges, range(10_000)], key)
        )
        return filled(text, r"\d", digits[:-10] + encrypted)
    # An international number ends with the group containing its tenth digit.
    intl_pattern = r"\+[2-9]([ ()-]{0,2}\d){9}\d*"
    if re.fullmatch(
        rf"{intl_pattern}|(\(0[1-9]\d{{1,3}}\) ?|0[1-9]\d{{1,3}} )\d{{3,4}} ?\d{{3,4}}",
        text,
    ):
        if 10 <= len(digits := re.sub(r"\D", "", text)) <= 15:
            return filled(
                text, r"\d", digits[:-9] + encrypt_characters(digits[-9:], key)
            )


DAY = r"(?P<d>\d\d?)(?P<th>st|nd|rd|th|)"
NAME = r"(?P<m>[A-Z][a-z]+)(?P<dot>\.?)"
DATE_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"(?P<y>\d{4})([-/])(?P<m>\d\d)\2(?P<d>\d\d)",
        r"(?P<d>\d\d?)([-/.])(?P<m>\d\d?)\2(?P<y>\d{4})",
        r"(?P<m>\d\d?)([-/.])(?P<d>\d\d?)\2(?P<y>\d{4})",
        rf"{DAY}( of)? {NAME},? (?P<y>\d{{4}})",
        rf"{DAY}-{NAME}-(?P<y>\d{{4}})",
        rf"{NAME} {DAY},? (?P<y>\d{{4}})",
    )
]


def calendar_date(text, key):
    for match in filter(None, (pattern.fullmatch(text) for pattern in DATE_PATTERNS)):
        month, day = (
            match["m"].replace("Sept", "Sep").replace("Sepember", "September"),
            match["d"],
        )
        names = MONTHS if month in MONTHS else SHORT_MONTHS
        try:
            original = date(
                int(match["y"]),
                int(month) if month.isdigit() else names.index(month),
                int(day),
            )
        except ValueError:
            continue
        if not 1900 <= original.year <= 2099:
            continue
        high, low = feistel(
            divmod((original - date(1900, 1, 1)).days, 4297), [17, 4297], key
        )
        encrypted = date(1900, 1, 1) + timedelta(high * 4297 + low)
        width = {
            part: 1 + (part[0] == "0" or len(month) == len(day) == 2)
            for part in (month, day)
        }
        ordinals = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
        parts = {
            "y": str(encrypted.year),
            "m": (
                str(encrypted.month).zfill(width[month])
                if month.isdigit()
                else names[encrypted.month]
            ),
            "d": str(encrypted.day).zfill(width[day]),
        }
        if match.groupdict().get("th"):
            parts["th"] = ordinals.get(encrypted.day, "th")
        for name in sorted(parts, key=match.start, reverse=True):
            text = text[: match.start(name)] + parts[name] + text[match.end(name) :]
        return text


PSEUDONYMIZERS = {
    "email": email,
    "iban": iban,
    "card": card,
    "social_security": social_security,
    "ip_address": ip_address,
    "date": calendar_date,
    "phone": phone,
}


def find_pii_at(text, start, key):
    if re.search(r"([A-Za-z0-9]|\d\.)\Z", text[max(start - 2, 0) : start]):
        return
    ends = range(min(start + 120, len(text)), start, -1)
    ends = [
        end
        for end in ends
        if not re.match(r"(?!T\d\d:)[A-Za-z0-9]|\.\d", text[end : end + 4])
    ]
    for pii_type, pseudonymize in PSEUDONYMIZERS.items():
        for end in ends:
            if replacement := pseudonymize(text[start:end], f"{key}|{pii_type}"):
                yield end, replacement, [pii_type]


def rewrite(text, key):
    """Return the pseudonymized text and the PII type of each replacement."""
    pos, segments, pii_types = 0, [], []
    while pos < len(text):
        pos, segment, matched_types = next(
            find_pii_at(text, pos, key), (pos + 1, text[pos], [])
        )
        segments.append(segment)
        pii_types += matched_types
    return "".join(segments), pii_types
