"""Detect properties that are relisted with new photos by matching on listing attributes.

Two listings match if they have the same bedroom count, similar prices and no conflicting house
numbers, and either share a signature (a composite match key) or have similar descriptions. Each
signature excludes fields that agents misspell, omit or reword, so the signatures together tolerate
such differences. Listings with the same signature are sorted by price and linked to the adjacent
listing, which yields the same connected components as linking all pairs with similar prices. A
match on postcode and feature list skips the price check, since prices can be mistyped too.

No rule depends on the size of the table. No rule matches on address and room count alone, since
neighbouring properties often share both.

Spark's size estimates assume that explode adds no rows, so it would broadcast the exploded
signatures or photos of all listings. Joins between such tables therefore use merge join hints.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions import listing_fields as fields
from doorstep.functions.addresses import door, street_key
from doorstep.functions.numbers import parse_price
from doorstep.functions.postcodes import compact, district
from doorstep.functions.text import let, normal_form, null_to_empty, empty_to_null
from doorstep.operators.components import with_component
from doorstep.operators.entities import shared_photos
from doorstep.operators.joins import lookup_join
from doorstep.operators.latest import first_per_key, newest_stated
from doorstep.operators.ordering import OrderedGroups
from doorstep.workspace import materialize, stage


class _Signature(NamedTuple):
    """Match rule: ``traits`` that must be non-null and equal, and minimum shared ``features``."""

    traits: tuple[str, ...]
    features: int = 0
    in_order: bool = False
    at_any_price: bool = False


_SIGNATURES = {
    "house number": _Signature(("district", "street", "door", "kind")),
    "street and size": _Signature(("district", "street", "floor_sq_ft")),
    "street and lease": _Signature(("district", "street", "lease")),
    "street and features": _Signature(("district", "street"), features=2),
    "postcode and size": _Signature(("postcode", "floor_sq_ft")),
    "postcode and features": _Signature(("postcode",), features=2),
    "postcode and feature list": _Signature(
        ("postcode",), features=3, at_any_price=True
    ),
    "facts and size": _Signature(("district", "kind", "tenure", "band", "floor_sq_ft")),
    "facts and features": _Signature(
        ("district", "kind", "tenure", "band"), features=4
    ),
    # A listing without an address can only be matched on a feature list copied in the same order.
    "size and copied features": _Signature(
        ("kind", "floor_sq_ft"), features=3, in_order=True
    ),
    "lease and copied features": _Signature(
        ("kind", "lease"), features=3, in_order=True
    ),
    "facts and copied features": _Signature(
        ("kind", "tenure", "band"), features=3, in_order=True
    ),
    "copied features": _Signature(("kind",), features=5, in_order=True),
}

# Descriptions match if their five-word shingles have a Jaccard similarity of at least 0.5, ignoring
# boilerplate: shingles that occur in more than ten listings of the same district or agent.
_SHINGLE_WORDS = 5
_MIN_SIMILARITY = 0.5
_BOILERPLATE_THRESHOLD = 10

PRICE_TOLERANCE = 0.5

_LISTING_COLUMNS = ("property_id", "price", "door")


def find_relisted_homes(
    raw: DataFrame, price_tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Return the ``find_matching_listings`` pairs that share no photos, ignoring stock images."""
    photo_groups = shared_photos(raw).select(
        F.explode("listings").alias("user"), "listings"
    )
    property_id = F.col("property_id")
    matched_id = F.col("matched_id")
    has_shared_photo = (F.col("user") == property_id) & F.array_contains(
        "listings", matched_id
    )
    matches = find_matching_listings(raw, price_tolerance)
    return matches.join(photo_groups.hint("merge"), has_shared_photo, "left_anti")


def find_matching_listings(
    raw: DataFrame, price_tolerance: float = PRICE_TOLERANCE
) -> DataFrame:
    """Return matched pairs (``property_id`` < ``matched_id``), with their rules in ``evidence``.

    ``price_ratio`` is the higher price divided by the lower. A listing with an unknown price is
    linked to every group of similar prices, with a null ratio. Listings with different house
    numbers are never linked, even transitively. Photos are not used.
    """
    attributes = stage(_extract_match_attributes(raw))
    pairs = _match_by_signature(attributes, price_tolerance).unionByName(
        _match_by_description(attributes)
    )
    id_columns = ("one.property_id", "other.property_id")
    house_numbers = (F.col("one.door"), F.col("other.door"))
    price = F.col("one.price")
    other_price = F.col("other.price")
    ratio = F.greatest(price / other_price, other_price / price)
    has_conflict = (house_numbers[0] != house_numbers[1]) | ~_is_within_price_tolerance(
        ratio, price_tolerance
    )
    unnumbered_ids = F.array_compact(
        F.array(*map(F.when, map(F.isnull, house_numbers), map(F.col, id_columns)))
    )
    matches = pairs.where(~F.coalesce(has_conflict, F.lit(False))).groupBy(
        F.least(*id_columns).alias("property_id"),
        F.greatest(*id_columns).alias("matched_id"),
        ratio.alias("price_ratio"),
        F.coalesce(*house_numbers).alias("door"),
        F.sort_array(unnumbered_ids).alias("doorless"),
    )
    matches = stage(
        matches.agg(F.sort_array(F.collect_set("evidence")).alias("evidence"))
    )
    return _resolve_house_number_conflicts(matches).drop("door", "doorless")


def find_similar_descriptions(listings: DataFrame) -> DataFrame:
    """Return id pairs (``one``, ``other``) of same-district listings with similar descriptions.

    ``listings`` must have ``property_id``, ``district``, ``agent`` and ``description``. Without
    boilerplate, each shingle occurs in few listings per district, so exact overlaps are feasible.
    """

    def hash_shingles(words: Column) -> Column:
        num_shingles = F.greatest(F.size(words) - (_SHINGLE_WORDS - 1), F.lit(1))
        start_words = F.slice(words, 1, num_shingles)
        return F.transform(
            start_words, lambda _, i: F.xxhash64(F.slice(words, i + 1, _SHINGLE_WORDS))
        )

    words = F.regexp_extract_all(
        F.lower(null_to_empty("description")), F.lit(r"(?U)\w+"), 0
    )
    distinct_shingles = F.explode(F.array_distinct(let(words, hash_shingles))).alias(
        "shingle"
    )
    with_district = listings.where(F.isnotnull("district"))
    filtered_shingles = all_shingles = stage(
        with_district.select("property_id", "district", "agent", distinct_shingles)
    )
    for scope in "district", "agent":
        boilerplate = (
            all_shingles.groupBy(scope, "shingle")
            .count()
            .where(F.col("count") > _BOILERPLATE_THRESHOLD)
        )
        filtered_shingles = lookup_join(
            filtered_shingles,
            boilerplate,
            [scope, "shingle"],
            "left_anti",
            spread_by=["property_id"],
        )

    shingle_sets = filtered_shingles.groupBy("property_id", "district").agg(
        F.collect_list("shingle").alias("all")
    )
    listing = F.struct("property_id", F.size("all").alias("size")).alias("user")
    inverted_index = (
        shingle_sets.select("district", listing, F.explode("all").alias("shingle"))
        .groupBy("district", "shingle")
        .agg(F.collect_list("user").alias("users"))
    )
    pairs = inverted_index.withColumn("one", F.explode("users")).withColumn(
        "other", F.explode("users")
    )
    overlaps = pairs.where("one < other").groupBy("one", "other").count()
    similarity = F.col("count") / (
        F.col("one.size") + F.col("other.size") - F.col("count")
    )
    id_columns = (F.col(side)["property_id"].alias(side) for side in ("one", "other"))
    return overlaps.where(similarity >= _MIN_SIMILARITY).select(*id_columns)


def _extract_match_attributes(raw: DataFrame) -> DataFrame:
    """Return the latest attributes of each listing, normalized for matching.

    Fields missing from the latest crawl are filled from an earlier one.
    """
    columns = (
        *fields.DESCRIBING_COLUMNS,
        "council_tax_band",
        "broker_name",
        "property_description",
    )
    by_listing = raw.withColumn("floor_sq_ft", fields.floor_area()).groupBy(
        "property_id"
    )
    listings = by_listing.agg(*map(newest_stated, [*columns, "floor_sq_ft"]))
    price = parse_price("price")
    full_postcode = F.when(
        district("postal_code_raw").isNotNull(), compact("postal_code_raw")
    )
    beds_from_title = empty_to_null(
        F.regexp_extract("listing_name", r"(?i)\A\s*(\d+) bed", 1)
    )
    beds_from_field = F.regexp_substr("num_beds_raw", F.lit(r"[1-9]\d*"))
    return listings.select(
        "property_id",
        F.when(price > 0, price).alias("price"),
        fields.infer_district().alias("district"),
        full_postcode.alias("postcode"),
        street_key("property_address").alias("street"),
        door("property_address").alias("door"),
        fields.property_type().alias("kind"),
        F.coalesce(beds_from_field, beds_from_title, F.lit("1")).alias("beds"),
        empty_to_null(normal_form("tenure")).alias("tenure"),
        fields.lease_years().alias("lease"),
        empty_to_null(normal_form("council_tax_band")).alias("band"),
        F.transform(
            fields.distinct_features(), lambda feature: F.xxhash64(feature)
        ).alias("features"),
        "floor_sq_ft",
        empty_to_null(normal_form("broker_name")).alias("agent"),
        F.col("property_description").alias("description"),
    )


def _is_within_price_tolerance(ratio: Column, price_tolerance: float) -> Column:
    """Check that the high/low price ``ratio`` is within tolerance or its ``evidence`` is exempt."""
    exempt_rules = [
        evidence for evidence, rule in _SIGNATURES.items() if rule.at_any_price
    ]
    return F.col("evidence").isin(exempt_rules) | (ratio <= 1 + price_tolerance)


def _match_by_description(attributes: DataFrame) -> DataFrame:
    """Pair listings (``one``, ``other``) with similar descriptions and the same bedroom count."""
    pairs = find_similar_descriptions(attributes).toDF("one_id", "other_id")
    listings = attributes.select(
        "property_id", "beds", F.struct(*_LISTING_COLUMNS)
    ).hint("merge")
    return (
        pairs.join(listings.toDF("one_id", "beds", "one"), "one_id")
        .join(listings.toDF("other_id", "beds", "other"), ["other_id", "beds"])
        .select("one", "other", F.lit("description").alias("evidence"))
    )


def _match_by_signature(attributes: DataFrame, price_tolerance: float) -> DataFrame:
    """Within each signature, pair each listing (``one``) with the previous by price (``other``).

    Falls back to an unpriced listing if there is no previous listing within the price tolerance.
    """
    signatures = materialize(_explode_signatures(attributes))
    unpriced_listing = F.max(
        F.when(F.isnull("price"), F.struct(*_LISTING_COLUMNS))
    ).alias("unpriced")
    # Most signatures occur only once, and one seen in multiple locations cannot identify a property.
    is_identifying = (F.count("*") > 1) & F.min("place").eqNullSafe(F.max("place"))
    signature_stats = signatures.groupBy("signature").agg(
        unpriced_listing, is_identifying.alias("telling")
    )
    candidates = lookup_join(
        signatures, signature_stats.where("telling").hint("merge"), ["signature"]
    )
    by_price = OrderedGroups.of(candidates, ["signature"], ["price", "property_id"])

    within_tolerance = _is_within_price_tolerance(
        F.col("price") / F.col("previous.price"), price_tolerance
    )
    other = F.when(F.isnull("price") | within_tolerance, F.col("previous")).otherwise(
        F.col("unpriced")
    )
    pairs = by_price.with_neighbours(*_LISTING_COLUMNS).rows.select(
        F.struct(*_LISTING_COLUMNS).alias("one"), other.alias("other"), "evidence"
    )
    return pairs.where(F.isnotnull("other"))


def _explode_signatures(attributes: DataFrame) -> DataFrame:
    """Return one row per listing and signature.

    Each signature also gets a variant hashed with the house number (or a placeholder), so that a
    neighbouring property priced between two matching listings cannot prevent their match.
    """
    signatures = attributes.select(*_LISTING_COLUMNS, F.inline(_build_signatures()))
    signatures = signatures.where(F.isnotnull("signature"))
    house_number_signature = F.xxhash64("signature", F.coalesce("door", F.lit("none")))
    return signatures.withColumn(
        "signature", F.explode(F.array("signature", house_number_signature))
    )


def _build_signatures() -> Column:
    """Build an array of (``evidence``, ``place``, ``signature``) structs for all match rules.

    ``signature`` is null if a required attribute is null. Rules that match on postcode use it as
    their ``place``, so a mistyped district cannot split a signature across two locations.
    """

    def build_rule_signatures(evidence: str, rule: _Signature) -> Column:
        location = F.col("postcode" if "postcode" in rule.traits else "district").alias(
            "place"
        )

        def build_signature(*extra_columns: Column) -> Column:
            all_non_null = reduce(and_, map(F.isnotnull, rule.traits))
            signature = F.when(
                all_non_null,
                F.xxhash64(F.lit(evidence), "beds", *rule.traits, *extra_columns),
            )
            return F.struct(
                F.lit(evidence).alias("evidence"),
                location,
                signature.alias("signature"),
            )

        if not rule.features:
            return F.array(build_signature())
        # Either listing may have one feature that the other lacks.
        features = F.col("features") if rule.in_order else F.sort_array("features")
        leave_one_out = F.transform(
            features, lambda feature: F.array_remove(features, feature)
        )
        variants = F.array_append(leave_one_out, features)
        valid_variants = F.filter(
            variants, lambda variant: F.size(variant) >= rule.features
        )
        return F.transform(valid_variants, lambda variant: build_signature(variant))

    return F.concat(
        *(
            build_rule_signatures(evidence, rule)
            for evidence, rule in _SIGNATURES.items()
        )
    )


def _resolve_house_number_conflicts(matches: DataFrame) -> DataFrame:
    """Restrict each connected component of unnumbered listings to a single house number.

    Keeps the house number of the match with the most evidence, breaking ties by closest price.
    """
    has_one_number = F.size("doorless") == 1
    unnumbered_edges = matches.where(F.isnull("door")).select(
        "property_id", "matched_id"
    )
    candidates = matches.where(has_one_number).withColumn(
        "advert", F.get("doorless", 0)
    )
    candidates = with_component(candidates, "advert", unnumbered_edges, "home")
    sort_order = [F.size("evidence").desc(), F.asc_nulls_last("price_ratio"), "door"]
    best_house_numbers = first_per_key(candidates, ["home"], sort_order).select(
        "home", "door"
    )
    resolved = lookup_join(candidates, best_house_numbers, ["home", "door"]).select(
        matches.columns
    )
    return matches.where(~has_one_number).union(resolved)
