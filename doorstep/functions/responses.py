"""Classify responses as valid or blocked using their ``status`` and ``html`` columns.

These flags are never null.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import let, null_to_empty

# Lowercase markers of interstitial pages. Most can also appear in valid pages, so those apply
# only to pages shorter than _SHORT_PAGE_THRESHOLD characters.
_ANY_PAGE_BLOCK_MARKERS = ("cf-challenge",)
_SHORT_PAGE_BLOCK_MARKERS = ("cf-challenge", "just a moment", "cloudflare")
_SHORT_PAGE_CHALLENGE_MARKERS = (
    "just a moment",
    "cf-challenge",
    "checking your browser",
)
_SHORT_PAGE_THRESHOLD = 100_000


def has_status(status: int) -> Column:
    """Check whether the response has this HTTP status; false if no response was received."""
    return F.col("status").eqNullSafe(status)


@cache
def is_blocked() -> Column:
    """Check whether the site blocked the request with a 403 or an interstitial page."""
    has_block_marker = F.when(
        _is_short(), _contains_any(_SHORT_PAGE_BLOCK_MARKERS)
    ).otherwise(_contains_any(_ANY_PAGE_BLOCK_MARKERS))
    return has_status(403) | has_block_marker


def is_challenge() -> Column:
    """Check whether the page is a browser verification challenge."""
    return _is_short() & _contains_any(_SHORT_PAGE_CHALLENGE_MARKERS)


def is_valid_page() -> Column:
    """Check whether the response is usable for extraction: status 200 and not blocked."""
    return has_status(200) & ~is_blocked()


def _is_short() -> Column:
    """Check whether the page is shorter than the threshold.

    Byte length needs no scan, so characters are counted only for long pages.
    """
    return (F.octet_length(null_to_empty("html")) < _SHORT_PAGE_THRESHOLD) | (
        F.length("html") < _SHORT_PAGE_THRESHOLD
    )


def _contains_any(markers: tuple[str, ...]) -> Column:
    return let(
        F.lower(null_to_empty("html")),
        lambda page: reduce(or_, map(page.contains, markers)),
    )
