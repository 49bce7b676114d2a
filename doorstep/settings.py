"""Crawl settings, used as defaults for any value that a run does not set itself."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from pathlib import Path

# Site pagination: listings per page, and the maximum number of results per search.
PAGE_SIZE = 25
RESULT_CAP = 1000

# A test run stops after this many ids.
TEST_RUN_IDS = 50

# Bounds of the price segments; None means that the last segment has no upper bound.
PRICE_BREAKPOINTS = (
    100000,
    200000,
    300000,
    400000,
    500000,
    600000,
    700000,
    800000,
    900000,
    1000000,
    1250000,
    1500000,
    1750000,
    2000000,
    2500000,
    3000000,
    3500000,
    4000000,
    5000000,
    6000000,
    7000000,
    8000000,
    10000000,
    15000000,
    None,
)


@dataclass(frozen=True)
class Settings:
    """Configuration for cleaning filters, id obfuscation and the site's page and image URLs."""

    min_price: int = 100_000
    excluded_listing_types: tuple[str, ...] = (
        "land for sale",
        "plot for sale",
        "land to rent",
    )
    excluded_postcode_prefixes: tuple[str, ...] = ()
    price_breakpoints: tuple[int | None, ...] = PRICE_BREAKPOINTS
    xor_key: int = 0
    location_name: str = ""
    detail_page_url_prefix: str = "https://www.homes.example/for-sale/details/"
    image_cdn_domain: str = "cdn.homes.example"

    @classmethod
    def from_json(cls, path: str | Path) -> Settings:
        """Loads settings from a JSON file, where an open price bound is ``null`` or ``""``.

        Keys that only apply to fetching are ignored, so the crawler's config file can be reused.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if config.get("price_breakpoints"):
            bounds = config["price_breakpoints"]
            config["price_breakpoints"] = [
                None if bound == "" else bound for bound in bounds
            ]
        values = {field.name: config.get(field.name) for field in fields(cls)}
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in values.items()
                if value is not None
            }
        )


DEFAULTS = Settings()

# Defaults for the id obfuscation jobs, which need a non-zero XOR key.
OBFUSCATION_SETTINGS = Settings(xor_key=7997)
