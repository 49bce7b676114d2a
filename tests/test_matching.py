"""Test home and broker entity resolution and address matching against brute-force versions."""

import json
import random
import re
from collections import Counter, defaultdict
from itertools import combinations
from string import ascii_lowercase

from doorstep.operators.address_matching import find_candidate_pairs, fuzzy_join
from doorstep.operators.relisting import (
    find_matching_listings,
    find_similar_descriptions,
)
from doorstep.plans import entities
from doorstep.plans.postcodes import approx_address_match
from doorstep.plans.sql import load_statements
from doorstep.sources.tables import read_table
from tests.brute_force import edit_distance, connected_components, parse_string_array
from tests.support import (
    append_rows,
    assert_same_rows,
    broadcast_sizes,
    listing,
    collect_rows,
    run_sql,
    read_table_rows,
)


def group_listings_by_photo(data_dir: str) -> dict:
    rows = read_table_rows(data_dir, "raw_listings")
    listings_by_photo = defaultdict(set)
    for row in rows:
        for url in parse_string_array(row["all_image_urls_json"]):
            listings_by_photo[url.split("/")[-1]].add(row["property_id"])
    groups = [
        listings
        for photo, listings in listings_by_photo.items()
        if photo and len(listings) <= 10
    ]
    return connected_components({row["property_id"] for row in rows}, groups)


def test_same_home_groups(spark, data_dir):
    expected = [
        {"property_id": property_id, "home_id": min(group), "group_size": len(group)}
        for property_id, group in group_listings_by_photo(data_dir).items()
    ]
    assert max(row["group_size"] for row in expected) > 2
    assert_same_rows(entities.same_home_groups(spark, data_dir), expected)


def test_photo_in_more_than_ten_listings_is_treated_as_stock(spark, tmp_path):
    rows = [
        listing(
            f"{listing_count}-{number}", all_image_urls_json=f'["{listing_count}.jpg"]'
        )
        for listing_count in (10, 11)
        for number in range(listing_count)
        for _ in range(2)
    ]
    result = entities.same_home_groups(spark, append_rows(tmp_path, raw_listings=rows))
    sizes = {(row.property_id[:2], row.group_size) for row in result.collect()}
    assert sizes == {("10", 10), ("11", 1)}


def test_broker_groups(spark, data_dir):
    listings_by_broker = defaultdict(set)
    brokers_by_phone = defaultdict(set)
    for row in read_table_rows(data_dir, "raw_listings"):
        if broker := " ".join((row["broker_name"] or "").lower().split()):
            listings_by_broker[broker].add(row["property_id"])
            brokers_by_phone[re.sub("[^0-9]", "", row["broker_phone"] or "")].add(
                broker
            )
    firms = connected_components(
        listings_by_broker,
        [brokers for phone, brokers in brokers_by_phone.items() if len(phone) >= 10],
    )
    expected = [
        {
            "broker": broker,
            "firm": min(firm),
            "firm_names": len(firm),
            "listings": len(listings_by_broker[broker]),
            "firm_listings": len(
                {
                    property_id
                    for member in firm
                    for property_id in listings_by_broker[member]
                }
            ),
        }
        for broker, firm in firms.items()
    ]
    assert_same_rows(entities.broker_groups(spark, data_dir), expected)


def test_fuzzy_join_finds_all_pairs_within_two_edits(spark):
    rng, alphabet = random.Random(4), "abÉé🔑"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", rng.choice(alphabet)])
                + text[pos + rng.randrange(2) :]
            )
        return text

    targets = sorted(
        {"".join(rng.choices(alphabet, k=length % 26)) for length in range(100)}
    )
    probes = sorted({add_typos(text) for text in targets * 6})
    expected = [
        {"probe": probe, "target": target, "distance": distance}
        for probe in probes
        for target in targets
        if abs(len(probe) - len(target)) <= 2
        if (distance := edit_distance(probe.lower(), target.lower())) <= 2
    ]
    result = fuzzy_join(
        spark.createDataFrame(zip(probes), "probe string"),
        "probe",
        spark.createDataFrame(zip(targets), "target string"),
        "target",
    )
    assert_same_rows(result, expected)


def test_long_common_address_prefix_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(6)
    prefix = "The Upper Flat, East Wing, Old Exchange, " * 3
    streets = ["".join(rng.choices(ascii_lowercase, k=20)) for _ in range(200)]
    edits = [
        lambda street: street[1:-1],
        lambda street: street[:9] + street[11:],
        lambda street: f"{street[:4]}-{street[4:15]}-{street[15:]}",
        lambda street: f"{street[:7]}--{street[7:]}",
        lambda street: f"-{street[1:]}-",
    ]
    pairs = {
        (prefix + rng.choice(edits)(street), prefix + street) for street in streets
    }
    pairs_df = spark.createDataFrame(sorted(pairs), "probe string, target string")
    candidates_df = find_candidate_pairs(
        pairs_df.select("probe"), "probe", pairs_df.select("target"), "target"
    )
    assert set(map(tuple, candidates_df.collect())) == pairs


def test_address_suggestions(spark, data_dir):
    lookups, cache = (
        run_sql(load_statements()[name], data_dir)
        for name in ("backfill_postcodes", "geocode_cache")
    )
    expected = [
        {
            "address_key": key,
            "known_key": entry["address_key"],
            "distance": distance,
            "postcode": entry["postcode"],
        }
        for key in {
            row["address_key"]
            for row in lookups
            if row["outcome"] in ("unasked", "miss")
        }
        for entry in cache
        if entry["postcode"]
        if (distance := edit_distance(key.lower(), entry["address_key"].lower())) <= 2
    ]
    assert expected
    assert_same_rows(approx_address_match(spark, data_dir), expected)


def test_matching_without_photos_recovers_photo_based_groups(spark, larger_sample_dir):
    true_groups = group_listings_by_photo(larger_sample_dir)
    links_df = find_matching_listings(
        read_table(spark, larger_sample_dir, "raw_listings")
    )
    predicted_groups = connected_components(
        true_groups,
        [(link["property_id"], link["matched_id"]) for link in collect_rows(links_df)],
    )
    true_pairs, predicted_pairs = (
        {
            (left, right)
            for left, group in groups.items()
            for right in group
            if left < right
        }
        for groups in (true_groups, predicted_groups)
    )
    true_positives = len(true_pairs & predicted_pairs)
    assert true_positives >= 0.9 * len(true_pairs)
    # About 20% of relistings have only new photos, so measured precision cannot be much higher.
    assert true_positives >= 0.8 * len(predicted_pairs)


def test_only_relistings_without_a_shared_photo_are_linked(spark, tmp_path):
    def make_listing(
        property_id: str, address: str, price: str, size: str, photo: str
    ) -> dict:
        photos = json.dumps([photo])
        return listing(
            property_id,
            property_address=address,
            price=price,
            square_footage_raw=size,
            all_image_urls_json=photos,
        )

    rows = [
        make_listing("1", "Saddle Walk, Testford QX3", "300000", "921 sq ft", "a"),
        make_listing("2", "SADLE WALK QX3", "315,000", "921 sq. ft", "b"),
        make_listing("3", "Saddle Walk, Testford QX3", "900000", "921 sq ft", "c"),
        make_listing("4", "Saddle Walk, Testford QX3", "300000", "640 sq ft", "d"),
        make_listing("5", "Saddle Walk, Testford QX3", "305000", "640 sq ft", "d"),
    ]
    data_dir = append_rows(tmp_path, raw_listings=rows)
    (link,) = entities.relisted_home_matching(spark, data_dir).collect()
    assert (link.property_id, link.matched_id, link.price_ratio) == ("1", "2", 1.05)
    assert "street and size" in link.evidence


def test_distinguishes_relistings_from_similar_neighbours(spark, tmp_path):
    # Synthetic homes in a single district and price range. No listings share a photo.
    rng = random.Random(8)
    rows = []
    expected_pairs = set()
    boilerplate = "Viewing is strictly by appointment with the selling agent. " * 3

    def make_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=7))

    def add_listing(
        property_id: str, address: str, beds: int, size: int | None, words: list[str]
    ) -> None:
        rows.append(
            listing(
                property_id,
                listing_name=f"{beds} bed flat for sale",
                num_beds_raw=str(beds),
                property_address=address,
                price=str(rng.randrange(280_000, 320_000)),
                square_footage_raw=size and f"{size} sq ft",
                property_description=f"{' '.join(words)}. {boilerplate}",
                all_image_urls_json=json.dumps([f"{property_id}.jpg"]),
            )
        )

    for number in range(1, 61):
        street, size, words = (
            make_word().title(),
            500 + number,
            [make_word() for _ in range(30)],
        )
        reworded = [*words[:12], make_word(), *words[13:]]
        add_listing(
            f"{number}a", f"{number} {street} Road, Testford QX3", 2, size, words
        )
        add_listing(
            f"{number}b",
            *[
                (f"{street.upper()} RD QX3", 2, size, [make_word()]),
                (f"{number} {street} Rd, Testford", 2, None, [make_word()]),
                ("Address on request", 2, None, reworded),
            ][number % 3],
        )
        expected_pairs.add((f"{number}a", f"{number}b"))
        add_listing(
            f"{number}-more-beds",
            f"{street} Road, Testford QX3",
            3,
            size,
            [make_word()],
        )
        if number % 3 == 1:
            add_listing(
                f"{number}-next-door", f"{number + 2} {street} Road QX3", 2, size, words
            )
    add_listing("oak", "Flat 1, Oak Road", 1, 900, [])
    add_listing("mill", "Flat 9, Mill Lane", 3, 900, [])
    add_listing("mill too", "Flat 1, Mill Lane", 1, None, [])
    add_listing("small", "Address on request", 1, 950, [])
    add_listing("large", "Address on request", 4, 950, [])

    links = entities.relisted_home_matching(
        spark, append_rows(tmp_path, raw_listings=rows)
    ).collect()
    assert {(link.property_id, link.matched_id) for link in links} == expected_pairs


def test_full_listing_signature_table_is_not_broadcast(spark, tmp_path):
    rows = [
        listing(
            f"{number}{suffix}",
            property_address=f"{number} Saddle Walk QX3",
            features_json=json.dumps(
                [f"Room {number} {letter}" for letter in "abcdef"]
            ),
        )
        for number in range(1, 51)
        for suffix in "ab"
    ]
    data_dir = append_rows(tmp_path, raw_listings=rows)
    with broadcast_sizes(spark) as sizes:
        links = entities.relisted_home_matching(spark, data_dir).collect()
    assert sorted(link[:2] for link in links) == sorted(
        (f"{n}a", f"{n}b") for n in range(1, 51)
    )
    assert 0 < max(sizes) < len(rows)


def test_listing_without_price_matches_any_price(spark, tmp_path):
    rows = [
        listing(property_id, property_address="5 Saddle Walk QX3", price=price)
        for property_id, price in {"a": "POA", "b": "300000", "c": "900000"}.items()
    ]
    links = entities.relisted_home_matching(
        spark, append_rows(tmp_path, raw_listings=rows)
    ).collect()
    assert sorted(link[:3] for link in links) == [("a", "b", None), ("a", "c", None)]


def test_unnumbered_listings_do_not_link_different_house_numbers(spark, tmp_path):
    listing_specs = {
        "a": ("12", 300),
        "b": ("", 305),
        "c": ("", 310),
        "d": ("14", 330),
        "e": ("12", 340),
    }
    rows = [
        listing(
            property_id,
            property_address=f"{house_number} Saddle Walk QX3",
            price=f"{price}000",
            square_footage_raw="921 sq ft",
        )
        for property_id, (house_number, price) in listing_specs.items()
    ]
    links = entities.relisted_home_matching(
        spark, append_rows(tmp_path, raw_listings=rows)
    ).collect()
    assert sorted(link[:2] for link in links) == [("a", "b"), ("a", "e"), ("b", "c")]


def test_copied_features_link_listing_without_address_unless_district_is_ambiguous(
    spark, tmp_path
):
    def make_listing(property_id: str, postcode: str | None, features: str) -> dict:
        return listing(
            property_id,
            postal_code_raw=postcode,
            features_json=json.dumps(list(features)),
        )

    rows = [
        make_listing("a", "QX3 2JR", "abcde"),
        make_listing("b", None, "abcdef"),
        make_listing("c", None, "edcba"),
    ]
    rows += [
        make_listing(*args, "vwxyz")
        for args in zip("xyz", ["QX3 2JR", None, "ZZ9 9ZZ"])
    ]
    links = entities.relisted_home_matching(
        spark, append_rows(tmp_path, raw_listings=rows)
    ).collect()
    assert list(map(tuple, links)) == [("a", "b", 1.0, ["copied features"])]


def test_matching_uses_latest_non_empty_size(spark, tmp_path):
    def make_listing(property_id: str, month: int, size: str | None) -> dict:
        return listing(
            property_id,
            property_address="Saddle Walk QX3",
            square_footage_raw=size,
            scrape_timestamp=f"2025-0{month}-01T00:00:00",
        )

    rows = [make_listing(property_id, 1, "921 sq ft") for property_id in "abcd"]
    rows += [
        make_listing("b", 2, ""),
        make_listing("c", 2, None),
        make_listing("d", 2, "640 sq ft"),
    ]
    links = entities.relisted_home_matching(
        spark, append_rows(tmp_path, raw_listings=rows)
    ).collect()
    assert sorted(link[:2] for link in links) == [("a", "b"), ("b", "c")]


def test_postcode_and_feature_list_match_despite_mistyped_price_or_district(
    spark, tmp_path
):
    def make_listing(
        property_id: str, district: str, price: int, features: str
    ) -> dict:
        return listing(
            property_id,
            property_address=f"Saddle Walk {district}",
            postal_code_raw="QX3 2JR",
            price=str(price),
            features_json=json.dumps(list(features)),
        )

    rows = [
        make_listing("a", "QX3", 300_000, "abc"),
        make_listing("b", "QX8", 3_000_000, "cba"),
    ]
    rows += [
        make_listing("x", "QX3", 300_000, "yz"),
        make_listing("y", "QX3", 3_000_000, "yz"),
    ]
    links = entities.relisted_home_matching(
        spark, append_rows(tmp_path, raw_listings=rows)
    ).collect()
    assert list(map(tuple, links)) == [("a", "b", 10.0, ["postcode and feature list"])]


def test_similar_descriptions_match_brute_force_regardless_of_unrelated_rows(spark):
    rng = random.Random(9)
    sentences = [" ".join(rng.choices(ascii_lowercase, k=9)) for _ in range(90)]
    rows = [
        (f"{n:03}", f"QX{n % 2}", rng.choice(["Ash", "Birch", "Cedar", None]), text)
        for n in range(600)
        for start in [int(rng.triangular(0, 87, 0))]
        for text in [" ".join(sentences[start : start + rng.randint(1, 3)])]
    ]
    shingles = {
        key: set(zip(*(text.split()[offset:] for offset in range(5))))
        for key, *_, text in rows
    }
    doc_freq = Counter(
        (scope, shingle)
        for row in rows
        for scope in row[1:3]
        if scope
        for shingle in shingles[row[0]]
    )
    rare_shingles = {
        key: {
            shingle
            for shingle in shingles[key]
            if max(doc_freq[district, shingle], doc_freq[agent, shingle]) <= 10
        }
        for key, district, agent, _ in rows
    }
    expected = {
        (left, right)
        for (left, left_district, *_), (right, right_district, *_) in combinations(
            rows, 2
        )
        if left_district == right_district
        and 2 * len(rare_shingles[left] & rare_shingles[right])
        >= len(rare_shingles[left] | rare_shingles[right])
        > 0
    }
    assert len(expected) > 50 and rare_shingles != shingles

    unrelated_rows = [(f"x{n}", "ZZ9", "Yew", sentences[n % 90]) for n in range(20_000)]
    listings_df = spark.createDataFrame(
        rows + unrelated_rows,
        "property_id string, district string, agent string, description string",
    )
    assert set(map(tuple, find_similar_descriptions(listings_df).collect())) == expected
