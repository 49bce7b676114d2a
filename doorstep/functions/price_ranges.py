"""Column functions to build and bisect price ranges, stored as ``struct<price_min, price_max>``.

Bisection depends only on the bounds, so every range that can contain a price is known up front.
This lets jobs process all depths in a single pass instead of one pass per depth.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.text import let


def price_range(low: Column, high: Column) -> Column:
    """Build the range ``[low, high)``. A null ``high`` means there is no upper bound."""
    return F.struct(low.alias("price_min"), high.alias("price_max"))


def breakpoint_array(breakpoints: tuple[int | None, ...]) -> Column:
    """Configured breakpoints as an ``array<bigint>``."""
    return F.lit(list(breakpoints)).cast("array<bigint>")


def ranges_between(breakpoints: Column) -> Column:
    """Build the ranges between consecutive breakpoints."""
    ranges = F.transform(
        breakpoints, lambda low, i: price_range(low, F.get(breakpoints, i + 1))
    )
    return F.filter(ranges, lambda _, i: i < F.size(breakpoints) - 1)


def contains_price(bounds: Column, price: Column) -> Column:
    """Check whether the price is within the range."""
    return (bounds["price_min"] <= price) & F.coalesce(
        price < bounds["price_max"], F.lit(True)
    )


def midpoint(bounds: Column) -> Column:
    """Return the mean of the bounds, rounded down. Uses bitwise operations to avoid overflow."""
    low = bounds["price_min"]
    high = bounds["price_max"]
    return low.bitwiseAND(high) + F.shiftright(low.bitwiseXOR(high), 1)


def can_split(bounds: Column) -> Column:
    """Check whether the range is bounded and at least two pounds wide."""
    return F.coalesce(midpoint(bounds) > bounds["price_min"], F.lit(False))


def halves(bounds: Column) -> tuple[Column, Column]:
    """Split a range into its lower and upper halves."""
    mid = midpoint(bounds)
    return price_range(bounds["price_min"], mid), price_range(mid, bounds["price_max"])


def bisection_path(bounds: Column, price: Column) -> Column:
    """Return the range and each successive half containing the price, until one cannot be split."""

    def append_half(path: Column, last: Column) -> Column:
        lower, upper = halves(last)
        half = F.when(price < lower["price_max"], lower).otherwise(upper)
        return F.when(can_split(last), F.array_append(path, half)).otherwise(path)

    # The width is less than 2 ** max_depth, since the bounds share all higher bits.
    max_depth = F.length(F.bin(bounds["price_min"].bitwiseXOR(bounds["price_max"])))
    return F.aggregate(
        F.array_repeat(F.lit(0), F.coalesce(max_depth, F.lit(0))),
        F.array(bounds).cast("array<struct<price_min: bigint, price_max: bigint>>"),
        lambda path, _: let(
            F.element_at(path, -1), lambda last: append_half(path, last)
        ),
    )
