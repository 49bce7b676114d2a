"""Tests that approximate aggregations stay within their documented error bounds."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

from doorstep.operators.estimates import distinct_listings_between
from doorstep.plans import market
from doorstep.plans.sql import expand_subqueries
from doorstep.sources.stored_tables import StoredTable
from tests.brute_force import parse_string_array
from tests.support import assert_same_rows, run_sql, read_table_rows


def test_estimates_distinct_listings_for_any_month_range(spark, data_dir, tmp_path):
    ids_by_group = defaultdict(set)
    range_ids_by_area = defaultdict(set)
    for row in read_table_rows(data_dir, "raw_listings"):
        area = re.match("[A-Z]*", (row["postal_code_raw"] or "").upper())[0] or "none"
        month = row["scrape_timestamp"][:7]
        for group in product((area, "*"), (month, "*")):
            ids_by_group[group].add(row["property_id"])
        if "2025-02" <= month <= "2025-05":
            range_ids_by_area[area,].add(row["property_id"])

    cube_df = market.approx_distinct_listings(spark, data_dir, str(tmp_path))
    sketches_df = StoredTable(spark, f"{tmp_path}/listing_sketches").read()
    for result_df, exact_ids in (
        (cube_df, ids_by_group),
        (
            distinct_listings_between(sketches_df, "2025-02", "2025-05"),
            range_ids_by_area,
        ),
    ):
        estimates = {row[:-1]: row.listings for row in result_df.collect()}
        assert estimates.keys() == exact_ids.keys()
        assert all(
            abs(estimates[group] - len(ids)) <= max(2, 0.05 * len(ids))
            for group, ids in exact_ids.items()
        )


def test_breakpoints_split_listings_into_equal_frequency_bands(
    spark, larger_sample_dir
):
    prices = defaultdict(list)
    prices_query = expand_subqueries(
        "SELECT area_label, pounds FROM {newest_rows} WHERE pounds >= 100000 ORDER BY pounds"
    )
    for row in run_sql(prices_query, larger_sample_dir):
        for group in (row["area_label"], "*"):
            prices[group].append(row["pounds"])

    breakpoints = sorted(
        market.approx_price_breakpoints(spark, larger_sample_dir).collect()
    )
    assert [row[:2] for row in breakpoints] == sorted(product(prices, range(1, 24)))
    assert breakpoints == sorted(
        breakpoints, key=lambda row: (row.postal_area, row.breakpoint)
    )
    for area, breakpoint_no, listing_count, price in breakpoints:
        target_rank = listing_count * breakpoint_no / 24
        tolerance = 0.005 * listing_count + 1
        assert listing_count == len(prices[area])
        assert price in prices[area]
        assert bisect_left(prices[area], price) <= target_rank + tolerance
        assert bisect_right(prices[area], price) >= target_rank - tolerance


def test_common_features_match_exact_counts(spark, data_dir):
    mentions = Counter(
        " ".join(feature.lower().split())
        for row in read_table_rows(data_dir, "raw_listings")
        for feature in parse_string_array(row["features_json"])
        if feature.strip()
    )
    expected = [
        {"feature": feature, "mentions": count, "total_mentions": mentions.total()}
        for feature, count in mentions.items()
        if 200 * count >= mentions.total()
    ]
    assert_same_rows(market.approx_common_features(spark, data_dir), expected)
