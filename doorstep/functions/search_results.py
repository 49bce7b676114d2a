"""Column functions to parse search result pages and build follow-up search URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import ColumnOrName, null_to_empty

# Patterns for listing links and the result count. The loose variants help diagnose layout
# changes by showing what the page contains instead.
LISTING_LINK = r"/details/([0-9]+)/"
_RESULT_COUNT = r">([0-9]+) results</p>"
_LOOSE_LINK = r'href="([^"]*details[^"]*)"'
_LOOSE_COUNT = r"(?U)\d[\d,]+\s*results"


def listing_ids(html: ColumnOrName) -> Column:
    """Extract the distinct linked listing IDs as strings, in page order."""
    return F.array_distinct(
        F.regexp_extract_all(null_to_empty(html), F.lit(LISTING_LINK))
    )


def reported_count(html: ColumnOrName) -> Column:
    """Extract the result count, or null if it is missing or has a thousands separator."""
    return F.regexp_extract(html, _RESULT_COUNT, 1).try_cast("bigint")


def result_count(html: ColumnOrName) -> Column:
    """Return the result count used for planning, defaulting to 0 if it cannot be parsed."""
    return F.coalesce(reported_count(html), F.lit(0))


def loose_count(html: ColumnOrName) -> Column:
    """Extract the first text that looks like a result count, or null if there is none."""
    return F.regexp_substr(html, F.lit(_LOOSE_COUNT))


def loose_links(html: ColumnOrName) -> Column:
    """Extract every ``href`` that looks like a listing link."""
    return F.regexp_extract_all(null_to_empty(html), F.lit(_LOOSE_LINK))


def page_url(url: ColumnOrName, page_no: ColumnOrName) -> Column:
    """Append the page number parameter to a search URL."""
    return _append_query_params(url, F.lit("pn="), page_no)


def first_page_url(url: ColumnOrName) -> Column:
    """Strip the trailing page number parameter from a search URL."""
    return F.regexp_replace(url, r"[?&]pn=[0-9]+\z", "")


def segment_url(
    url: ColumnOrName, price_min: ColumnOrName, price_max: ColumnOrName
) -> Column:
    """Build a search URL filtered to a price range. A null bound becomes an empty value."""
    bounds = F.lit("price_min="), price_min, F.lit("&price_max="), price_max
    return _append_query_params(url, *bounds, F.lit("&view_type=list"))


def segment_bounds(url: ColumnOrName) -> dict[str, Column]:
    """Parse ``price_min`` and ``price_max`` from a bounded segment's URL; null for other URLs."""
    pattern = r"price_min=(-?[0-9]+)&price_max=(-?[0-9]+)&view_type=list\z"
    return {
        "price_min": F.regexp_extract(url, pattern, 1).try_cast("bigint"),
        "price_max": F.regexp_extract(url, pattern, 2).try_cast("bigint"),
    }


def _append_query_params(url: ColumnOrName, *parts: ColumnOrName) -> Column:
    separator = F.when(F.contains(url, F.lit("?")), "&").otherwise("?")
    return F.concat_ws("", url, separator, *parts)
