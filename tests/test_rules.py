"""Unit tests for individual transformation rules, with hand-written expected values."""

import pytest
from pyspark.sql import functions as F

from doorstep import Settings
from doorstep.functions.numbers import obfuscate_id, parse_price
from doorstep.functions.postcodes import address_key, format_postcode
from doorstep.functions.price_ranges import bisection_path
from doorstep.functions.search_results import listing_ids, result_count
from doorstep.functions.text import trim
from doorstep.operators.cleaning import clean
from doorstep.plans.collection import pagination_urls
from doorstep.sources.tables import read_table
from tests.support import append_rows, at, listing, get_physical_plan


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            parse_price,
            {
                "1,250,000": 1250000,
                "99999.99": 99999,
                "35e4": 350000,
                "-1.9": -1,
                "POA": 0,
                None: 0,
                "NaN": 0,
                "100000d": 0,
                " 5": 0,
                str(2**63): 0,
            },
        ),
        (
            lambda text: obfuscate_id(text, 7997),
            {
                "12345": "12036",
                "12036": "12345",
                "+012345": "12036",
                "x1": None,
                "1 ": None,
            },
        ),
        (
            format_postcode,
            {" qx32jr": "QX3 2JR", "QX3  2JR": "QX3 2JR", "q x3": "Q X3", "": ""},
        ),
        (
            lambda text: address_key(text, F.lit("St. Ives")),
            {
                "1 High St, st. ives QX1": "1 High St",
                "1 High St, StX Ives": "1 High St, StX Ives",
                "St. Ives": "",
                "1 High St QX1 2JR": "1 High St QX1 2JR",
            },
        ),
        (trim, {"\xa0\t a  b \x85": "a  b", "🔑 \n": "🔑", " ": "", None: None}),
        (
            listing_ids,
            {"/details/12/ /details/09/ /details/12/": ["12", "09"], None: []},
        ),
        (result_count, {"<p>40 results</p>": 40, "<p>1,204 results</p>": 0, None: 0}),
    ],
)
def test_text_rules(spark, rule, cases):
    df = spark.createDataFrame(zip(cases), "text string")
    assert dict(df.select("text", rule("text")).collect()) == cases


def clean_and_collect(spark, folder, rows: list[dict], **settings) -> list:
    raw_df = read_table(spark, append_rows(folder, raw_listings=rows), "raw_listings")
    return clean(raw_df, Settings(**settings)).collect()


def test_cleaning_rules(spark, tmp_path):
    cases = [
        ("property_description", "1,200\xa0sq. ft", "square_footage", "1200"),
        ("property_description", "1200 SQ FT", "square_footage", ""),
        ("image_url_raw", "/u/1/2/x/u/3/4/y", "image_url", "/u/1600/1200/x/u/3/4/y"),
        ("tenure", "Share of freehold (900 years)", "tenure_type", "Ask agent"),
        ("tenure", "Share of freehold (900 years)", "lease_years_remaining", "900"),
        ("tenure", "\tLeasehold", "tenure_type", "Leasehold"),
        ("tenure", "Leasehold", "lease_years_remaining", None),
        ("council_tax_band", " B ", "council_tax_band", "B"),
        ("council_tax_band", "b", "council_tax_band", "Ask agent"),
        ("listing_name", "🔑" * 51, "listing_name", "🔑" * 50),
        ("date_posted", "2026-03-05T09:00:00Z", "date_added", "05/03/2026"),
        ("date_posted", "2026-02-30", "date_added", ""),
        ("num_beds_raw", "0", "num_beds", "1"),
        ("num_images", "", "num_images", "0"),
    ]
    rows = clean_and_collect(
        spark, tmp_path, [listing("1", **{name: value}) for name, value, _, _ in cases]
    )
    assert [row[case[2]] for row, case in zip(rows, cases)] == [
        case[3] for case in cases
    ]


def test_prefix_filter_ignores_case_and_spaces_and_empty_type_filter_keeps_null_names(
    spark, tmp_path
):
    rows = [listing("1", postal_code_raw="e c1a 1bb"), listing("2", listing_name=None)]
    settings = {"excluded_postcode_prefixes": ("EC",), "excluded_listing_types": ()}
    assert [
        row.property_id for row in clean_and_collect(spark, tmp_path, rows, **settings)
    ] == ["2"]


def test_obfuscation_raises_on_non_numeric_id(spark, tmp_path):
    with pytest.raises(Exception, match="Cannot obfuscate the listing id x1"):
        clean_and_collect(spark, tmp_path, [listing("x1")], xor_key=7997)


def test_cleaning_uses_single_codegen_stage_with_column_pruning(spark, sample_dir):
    clean_df = clean(read_table(spark, sample_dir, "raw_listings"))
    *operators, scan = get_physical_plan(clean_df).split("+- ")
    assert all(operator.startswith("*(1) ") for operator in operators)
    assert scan.startswith("FileScan")
    assert "og_title" not in get_physical_plan(clean_df)


def test_bisection_is_exact_across_int64_range(spark):
    def expected_path(low: int, high: int | None, price: int) -> list[tuple]:
        if high is None or high - low < 2:
            return [(low, high)]
        middle = (low + high) // 2
        half = (low, middle) if price < middle else (middle, high)
        return [(low, high), *expected_path(*half, price)]

    max_long = 2**63 - 1
    cases = [
        (0, 1, 0),
        (3, None, 9),
        (-7, 4, -1),
        (7, 16, 15),
        (-max_long - 1, max_long, 5),
        (9, max_long, max_long - 1),
    ]
    df = spark.createDataFrame(
        cases, "price_min bigint, price_max bigint, price bigint"
    )
    paths_df = df.select(
        bisection_path(F.struct("price_min", "price_max"), F.col("price"))
    )
    assert [row[0] for row in paths_df.collect()] == [
        expected_path(*case) for case in cases
    ]


def test_large_result_count_is_paginated_without_gaps(spark, tmp_path):
    html = f"<p>{25 * 250_000 + 1} results</p>"
    page = {
        "fetch_id": 1,
        "run_id": 1,
        "url": "u",
        "status": 200,
        "fetched_at": at(0),
        "html": html,
    }
    pages_df = pagination_urls(spark, append_rows(tmp_path, search_pages=[page]))
    agg_exprs = (
        F.count("*"),
        F.count_distinct("page_no"),
        F.min("page_no"),
        F.max("page_no"),
    )
    assert tuple(pages_df.agg(*agg_exprs).first()) == (250_000, 250_000, 2, 250_001)
