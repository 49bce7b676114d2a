"""Tests for set cover search planning and for using result cards in place of detail pages."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

from doorstep.operators import search_cover
from doorstep.operators.search_cover import greedy_set_cover, drop_redundant_searches
from doorstep.plans.fetching import result_card_prices, search_cover_plan
from doorstep.plans.sql import load_statements
from tests.brute_force import is_successful_response, parse
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    listing,
    collect_rows,
    read_table_rows,
)

LINK = re.compile("/details/([0-9]+)/")

# Maps each search URL to (page count, listing IDs).
Searches = dict[str, tuple[int, set]]


def read_searches(data_dir: str) -> Searches:
    urls, ids = defaultdict(set), defaultdict(set)
    for page in read_table_rows(data_dir, "search_pages"):
        search_url = re.sub(r"[?&]pn=[0-9]+\Z", "", page["url"])
        urls[search_url].add(page["url"])
        ids[search_url].update(
            LINK.findall(page["html"] or "") if is_successful_response(page) else ()
        )
    return {search_url: (len(urls[search_url]), ids[search_url]) for search_url in urls}


def covered_ids(searches: Searches, urls) -> set:
    return set().union(*(searches[url][1] for url in urls))


def count_pages(searches: Searches, urls) -> int:
    return sum(searches[url][0] for url in urls)


def one_by_one(searches: Searches) -> set:
    selected, uncovered = set(), covered_ids(searches, searches)
    while uncovered:
        gains = {
            url: Fraction(len(ids & uncovered), pages)
            for url, (pages, ids) in searches.items()
        }
        best = max(sorted(gains), key=gains.get)
        selected.add(best)
        uncovered -= searches[best][1]
    return selected


def run_and_verify_plan(spark, data_dir: str) -> set:
    """Run the search cover plan, verify its output and return the selected search URLs."""
    searches = read_searches(data_dir)
    rows = collect_rows(search_cover_plan(spark, data_dir))
    selected = {row["search_url"] for row in rows if row["chosen"]}
    exclusive_ids = {
        url: ids - covered_ids(searches, selected - {url})
        for url, (_, ids) in searches.items()
    }
    assert_same_rows(
        rows,
        [
            {
                "search_url": url,
                "pages": pages,
                "listings": len(ids),
                "chosen": bool(exclusive_ids[url]),
                "sole_listings": len(exclusive_ids[url]),
            }
            for url, (pages, ids) in searches.items()
        ],
    )
    assert covered_ids(searches, selected) == covered_ids(searches, searches)
    assert selected <= one_by_one(searches)
    return selected


def random_searches(num_searches: int, num_ids: int, seed: int) -> Searches:
    rng = random.Random(seed)
    return {
        f"s{index}": (
            rng.randint(1, 3),
            set(rng.sample(range(num_ids), rng.randint(3, 9))),
        )
        for index in range(num_searches)
    }


def make_candidates_df(spark, searches: Searches):
    rows = [
        (
            url,
            pages,
            property_id,
            1,
            sum(property_id in ids for _, ids in searches.values()) == 1,
        )
        for url, (pages, ids) in searches.items()
        for property_id in ids
    ]
    schema = (
        "search_url string, pages bigint, lot int, listings bigint, exclusive boolean"
    )
    return spark.createDataFrame(rows, schema)


def make_response(fetch_id: int, url: str, html: str, seconds: int = 0) -> dict:
    fetch = {"fetch_id": fetch_id, "run_id": 1, "attempt": 1, "fetched_at": at(seconds)}
    return fetch | {"status": 200, "url": url, "html": html}


def test_plan_covers_all_listings_without_redundant_searches(spark, data_dir):
    assert run_and_verify_plan(spark, data_dir)


def test_plan_cost_is_within_greedy_approximation_bound(spark, tmp_path):
    searches = random_searches(12, 20, seed=1)
    pages = [
        (
            f"{url}?pn={page}",
            " ".join(f"/details/{property_id}/" for property_id in ids),
        )
        for url, (page_count, ids) in searches.items()
        for page in range(page_count)
    ]
    rows = [make_response(fetch_id, *page) for fetch_id, page in enumerate(pages)]
    selected = run_and_verify_plan(spark, append_rows(tmp_path, search_pages=rows * 2))
    optimal_cost = min(
        count_pages(searches, urls)
        for size in range(len(searches) + 1)
        for urls in combinations(searches, size)
        if covered_ids(searches, urls) == covered_ids(searches, searches)
    )
    assert (
        optimal_cost
        <= count_pages(searches, selected)
        <= optimal_cost * sum(1 / k for k in range(1, 10))
    )


def test_parallel_greedy_matches_sequential_greedy(spark):
    searches = random_searches(150, 300, seed=2)
    selected_rows = greedy_set_cover(make_candidates_df(spark, searches)).collect()
    assert {row.search_url for row in selected_rows} == one_by_one(searches)


def test_matches_sequential_greedy_with_small_blocks_and_skewed_input(spark):
    searches = random_searches(40, 70, seed=3) | {
        "s2-region": (8, set(range(0, 70, 2)))
    }
    searches = {url: (pages, ids | {-1}) for url, (pages, ids) in searches.items()}
    selected_rows = greedy_set_cover(
        make_candidates_df(spark, searches), block_offers=30
    ).collect()
    assert {row.search_url for row in selected_rows} == one_by_one(searches)


def test_chain_of_overlapping_searches_takes_one_pass_per_block(spark):
    length = 2000
    searches = {
        f"s{n:04}": (1, {n, (n + 1) % length, (n + 2) % length}) for n in range(length)
    }
    with patch.object(
        search_cover, "_sure_winners", wraps=search_cover._sure_winners
    ) as spy:
        selected_rows = greedy_set_cover(
            make_candidates_df(spark, searches), block_offers=3100
        ).collect()
    assert {row.search_url for row in selected_rows} == one_by_one(searches)
    assert spy.call_count == 2


def test_drop_redundant_searches_keeps_cheapest(spark):
    searches = {"a": (1, {1, 2}), "b": (2, {2, 3}), "c": (3, {3, 1}), "d": (9, {4})}
    retained_df = drop_redundant_searches(make_candidates_df(spark, searches))
    assert dict(retained_df.collect()) == {"a": 1, "b": 1, "d": 1}


def test_result_card_prices_match_expected_values(spark, tmp_path):
    def make_card(property_id: str, content: str, css_class: str = "x_card") -> str:
        return f'<li class="{css_class}"><a href="/about/"></a><b href="/details/{property_id}/"></b>{content}</li>'

    latest_html = "".join(
        [
            make_card(
                "1",
                "<h2> Barn <i>&amp;</i> yard</h2><p>From £9</p><p>£<b>250,</b>000</p><p>£1</p>",
            ),
            make_card("1", "<p>£2</p>"),
            make_card("2", "<p>£240,000</p>"),
            make_card("3", "<p>POA</p>"),
            make_card("4", f"<p>£{2**63}</p>"),
            make_card("5", "<p>£5</p>"),
            make_card("01", '<a href="/details/6/"></a>'),
            make_card("7", "<p>£7</p>", css_class="Card"),
            '<li class="card" href="/details/8/"><p>£8</p></li>',
        ]
    )
    pages = [
        make_response(3, "s", make_card("2", "<p>£1</p>")),
        make_response(2, "s", latest_html, seconds=1),
        make_response(2, "s", latest_html, seconds=1),
        make_response(1, "s", make_card("2", "<p>£3</p>"), seconds=1),
        make_response(4, "s", make_card("2", "<p>£4</p> Just a moment"), seconds=2),
    ]
    raw_rows = [*map(listing, "1234"), listing("5"), listing("5", price="POA")]
    result_df = result_card_prices(
        spark, append_rows(tmp_path, search_pages=pages, raw_listings=raw_rows)
    )
    assert sorted(map(tuple, result_df.drop("seen_at").collect())) == [
        ("01", "", None, None, "new"),
        ("1", "Barn&yard", 250_000, 250_000, "same"),
        ("2", "", 240_000, 250_000, "repriced"),
        ("3", "", None, 250_000, "unpriced"),
        ("4", "", None, 250_000, "unpriced"),
        ("5", "", 5, 0, "unpriced"),
    ]
