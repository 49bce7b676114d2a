"""Tests for detail page field extraction against a reference DOM parser and hand-written cases."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from doorstep.functions import page_fields
from doorstep.operators.extraction import extract_responses, with_fields
from doorstep.plans import extraction, pages
from doorstep.sources.stored_tables import StoredTable
from doorstep.sources.tables import read_table
from tests import brute_force
from tests.odd_pages import block, script, tag_soup
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    only,
    get_physical_plan,
    collect_rows,
)

PAGE_JOBS = [
    pages.page_listing_data,
    pages.page_rooms,
    pages.page_texts,
    pages.page_info_items,
    pages.page_features,
    pages.page_gallery,
    pages.page_broker,
    pages.page_postcode,
]


@pytest.mark.parametrize("job", PAGE_JOBS)
def test_page_jobs(spark, data_dir, job):
    result = job(spark, data_dir)
    expected = [
        response
        for response in brute_force.detail_responses(data_dir)
        if response["status"] == 200 and set(result.columns) <= set(response)
    ]
    assert expected
    assert_same_rows(result, only(expected, result.columns))


def test_diagnostics_are_reported_for_every_response(spark, data_dir):
    result = pages.debug_detail_pages(spark, data_dir)
    assert_same_rows(
        result, only(brute_force.detail_responses(data_dir), result.columns)
    )


def test_rejected_pages_are_quarantined_with_their_html(spark, data_dir, tmp_path):
    rejected = [
        row
        for row in brute_force.detail_responses(data_dir)
        if row["good"] and row["reason"]
    ]
    result = extraction.rejected_pages(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result, only(rejected, ["fetch_id", "run_id", "property_id", "reason"])
    )
    quarantined_df = (
        StoredTable(spark, f"{tmp_path}/rejected_pages")
        .read()
        .select("fetch_id", "html")
    )
    assert_same_rows(quarantined_df, only(rejected, quarantined_df.columns))


def test_counts_css_class_usage_per_week(spark, data_dir):
    element_counts = Counter()
    page_counts = Counter()
    pages_per_week = Counter()
    for response in brute_force.detail_responses(data_dir):
        if response["status"] == 200:
            day = response["fetched_at"].date()
            week = day - timedelta(day.weekday())
            nodes = brute_force.parse(response["html"]).all()
            keys = [
                (week, node.tag, name)
                for node in nodes
                for name in set(node["class"].split())
            ]
            element_counts.update(keys)
            page_counts.update(set(keys))
            pages_per_week[week] += 1
    result = pages.page_class_census(spark, data_dir)
    expected = [
        dict(
            zip(
                result.columns,
                (
                    *key,
                    count,
                    page_counts[key],
                    page_counts[key] / pages_per_week[key[0]],
                ),
            )
        )
        for key, count in element_counts.items()
    ]
    assert_same_rows(result, expected)


def read(spark, group, *htmls) -> list[dict]:
    df = spark.createDataFrame([(html,) for html in htmls], "html string")
    return collect_rows(with_fields(df, group).drop("html"))


@pytest.mark.parametrize(
    "fields",
    [
        page_fields.texts,
        page_fields.labelled_facts,
        page_fields.features,
        page_fields.broker,
        page_fields.landmarks,
        lambda: page_fields.gallery("cdn.homes.example"),
    ],
)
def test_malformed_html_extraction_matches_reference_parser(spark, fields):
    rng, group = random.Random(11), fields()
    htmls = [tag_soup(rng) for _ in range(1_500)]
    expected = only(map(brute_force.page_facts, htmls), group.fields)
    for html, row, expected_row in zip(
        htmls, read(spark, group, *htmls), expected, strict=True
    ):
        assert row == expected_row, html


def test_preserves_number_format_and_distinguishes_null_from_missing(spark):
    offers = ['{"price": 12345678.0}', '{"price": 0.00001}', '{"price": null}', "{}"]
    rows = read(
        spark,
        page_fields.listing_data(),
        *(block(f'"offers": {offer}') for offer in offers),
    )
    assert [row["price"] for row in rows] == ["12345678.0", "0.00001", "None", ""]


def test_unclosed_list_item_contains_subsequent_items(spark):
    (row,) = read(
        spark, page_fields.features(), '<ul class="featuresList"><li>a<li>b</ul><li>c'
    )
    assert row == {"feature_count": 2, "features_json": '["ab", "b"]'}


def test_truncated_markup_preserves_preceding_text(spark):
    endings = ['<a href="x', "<!-- note", "<script>var a", "</h", "<span/>"]
    rows = read(
        spark, page_fields.texts(), *(f"<h1>Flat{ending}" for ending in endings)
    )
    assert {row["listing_name"] for row in rows} == {"Flat"}


def test_gallery_uses_only_slides_without_photo_domain(spark):
    (row,) = read(spark, page_fields.gallery(""), "https:///u/1/2/ab.jpg")
    assert row == {"found_by": "none", "num_images": "", "all_image_urls_json": ""}


def test_skips_invalid_json_and_preserves_number_format(spark):
    entries = '[{"name": "Bedrooms", "value": 1.50}]'
    valid_fields = '"offers": {"price": 0.0000001}, "additionalProperty": ' + entries
    page = (
        block('"offers": {"price": NaN}')
        + block('"name": -Infinity')
        + block(valid_fields)
    )
    assert read(spark, page_fields.listing_data(), page)[0]["price"] == "0.0000001"
    (rooms,) = read(spark, page_fields.rooms(), page)
    assert rooms["num_beds_raw"] == "1.50"
    assert rooms["additional_properties_json"] == entries


def test_pathological_pages_do_not_crash_or_hang_extraction(spark, tmp_path):
    # Synthetic pages designed to trigger stack overflows, slow parsing or encoding errors.
    valid_block = block('"name": "x"')
    htmls = [
        script("[" * 200_000) + valid_block,
        script("1" * 10_000) + script("1e" + "9" * 30) + valid_block,
        block('"name": "\\ud800"'),
        valid_block + "<h1>&#" + "9" * 5_000 + ";",
        valid_block + "<div>" * 50_000 + "</p>" * 50_000,
        valid_block + "<a " * 50_000,
        valid_block + "<script " * 50_000,
        valid_block + '<a b="' * 50_000,
    ]
    responses = [
        {
            "fetch_id": fetch_id,
            "run_id": 1,
            "property_id": "1",
            "status": 200,
            "fetched_at": at(0),
            "html": html,
        }
        for fetch_id, html in enumerate(htmls)
    ]
    pages_df = read_table(
        spark, append_rows(tmp_path, detail_pages=responses), "detail_pages"
    )
    names = [
        row["jsonld_name"]
        for row in collect_rows(extract_responses(pages_df).orderBy("fetch_id"))
    ]
    assert names == ["x", "x", "?", "x", "x", "x", "x", "x"]


def test_pages_are_validated_and_parsed_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        extract_responses(read_table(spark, sample_dir, "detail_pages")).where(
            "reason IS NULL"
        )
    )
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("cloudflare") == 1
    assert "Exchange" not in plan


def test_small_table_is_not_shuffled_before_parsing(spark, sample_dir):
    _, upstream_plan = get_physical_plan(pages.page_texts(spark, sample_dir)).split(
        "ArrowEvalPython"
    )
    assert "Exchange" not in upstream_plan


def test_listing_block_is_not_decoded_unless_needed(spark, sample_dir):
    assert "decode_listing_block" not in get_physical_plan(
        pages.page_texts(spark, sample_dir)
    )
