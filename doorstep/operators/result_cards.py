"""Parse search result cards, which give 25 prices in one request instead of 25 detail requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.markup import (
    Condition,
    Selector,
    class_contains,
    first_value,
    inside,
    select_elements,
)
from doorstep.functions.numbers import parse_price
from doorstep.functions.responses import is_valid_page
from doorstep.functions.search_results import LISTING_LINK
from doorstep.functions.text import full_match, null_to_empty, remove_substring
from doorstep.operators.latest import first_per_key, get_latest_listings
from doorstep.schemas import FETCH_ORDER

# Selectors for a card's HTML elements, and the format of its price.
_CARD_SELECTORS = {
    "cards": Selector("li", class_contains("card"), reads="class"),
    "links": Selector(where=Condition("href", LISTING_LINK), reads="href"),
    "titles": Selector("h2"),
    "paragraphs": Selector("p"),
}
_PRICE_PATTERN = "£[0-9][0-9,]*"


def extract_cards(search_pages: DataFrame) -> DataFrame:
    """Extract cards that link to a listing from valid responses, with their position as ``place``.

    ``card_price`` is null if the card shows no price, e.g. "price on application".
    """

    def parse_card(card: Column) -> Column:
        link, price = (
            first_value(inside(card, column)) for column in ("found.links", "prices")
        )
        return F.struct(
            card["start"].alias("place"),
            F.regexp_extract(link, LISTING_LINK, 1).alias("property_id"),
            null_to_empty(first_value(inside(card, "found.titles"))).alias("title"),
            remove_substring(remove_substring(price, "£"), ",")
            .try_cast("bigint")
            .alias("card_price"),
        )

    prices = F.filter(
        "found.paragraphs",
        lambda paragraph: full_match(paragraph["value"], _PRICE_PATTERN),
    )
    return (
        search_pages.where(is_valid_page())
        .select(
            *FETCH_ORDER, select_elements(F.col("html"), _CARD_SELECTORS).alias("found")
        )
        .withColumn("prices", prices)
        .select(*FETCH_ORDER, F.inline(F.transform("found.cards", parse_card)))
        .where(F.isnotnull("property_id"))
    )


def get_latest_cards(search_pages: DataFrame) -> DataFrame:
    """Return each listing's first card in the latest response showing it, fetched at ``seen_at``."""
    sort_order = [*map(F.desc, FETCH_ORDER), "place"]
    cards = first_per_key(extract_cards(search_pages), ["property_id"], sort_order)
    return cards.select(
        "property_id", F.col("fetched_at").alias("seen_at"), "title", "card_price"
    )


def compare_with_archive(cards: DataFrame, raw: DataFrame) -> DataFrame:
    """Add the ``known_price`` from each listing's latest raw record and classify the ``change``.

    ``change`` is 'new' if the listing is not in the archive, 'unpriced' if either price is invalid,
    and otherwise 'repriced' or 'same'.
    """
    card_price = F.col("card_price")
    known_price = F.col("known_price")
    price_change = F.when(card_price != known_price, "repriced").otherwise("same")
    change_type = F.when(known_price.isNull(), "new").when(
        (card_price > 0) & (known_price > 0), price_change
    )
    archive = get_latest_listings(raw, parse_price("price").alias("known_price"))
    joined = cards.join(archive, "property_id", "left")
    return joined.withColumn("change", change_type.otherwise("unpriced"))
