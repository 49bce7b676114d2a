"""Test structural detection of unknown block pages and field recovery after layout changes."""

import json
import random
import re
import zlib
from collections import defaultdict

import pytest

from doorstep.functions.field_rules import Rule, generate_candidate_rules
from doorstep.operators.set_similarity import compute_max_similarity
from doorstep.plans.layouts import (
    RELEARNED_FIELDS,
    relearn_page_fields,
    suspect_page_layouts,
)
from tests.brute_force import (
    Node,
    detail_responses,
    is_successful_response,
    page_facts,
    parse,
)
from tests.support import (
    append_rows,
    assert_same_rows,
    at,
    broadcast_sizes,
    listing,
    get_physical_plan,
    read_report,
    collect_rows,
    read_table_rows,
)


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right) if left else 0.0


def collect_tag_paths(node: Node, path: tuple = ()) -> frozenset:
    children = [
        child for child in node.children if isinstance(child, Node) and child.tag
    ]
    child_paths = frozenset((*path, child.tag) for child in children)
    return child_paths.union(
        *(collect_tag_paths(child, (*path, child.tag)) for child in children)
    )


def brute_force_layout_results(data_dir: str) -> list[dict]:
    content_checks = {
        "search": lambda html: re.search("/details/[0-9]+/", html or ""),
        "detail": lambda html: page_facts(html)["has_listing_block"],
    }
    rows = []
    for kind, has_content in content_checks.items():
        pages = {
            page["fetch_id"]: page
            for page in read_table_rows(data_dir, f"{kind}_pages")
        }
        verified_ids = {
            key
            for key, page in pages.items()
            if is_successful_response(page) and has_content(page["html"])
        }
        layouts = defaultdict(set)
        for key, page in pages.items():
            layouts[collect_tag_paths(parse(page["html"]))].add(key)
        known_layouts = [
            layout for layout, keys in layouts.items() if keys & verified_ids
        ]
        for layout, keys in layouts.items():
            similarity = max(
                (jaccard(layout, other) for other in known_layouts), default=0.0
            )
            rows += [
                {
                    "page_kind": kind,
                    "fetch_id": key,
                    "good": is_successful_response(pages[key]),
                    "layout_id": min(keys),
                    "layout_pages": len(keys),
                    "likeness": similarity,
                    "suspect": is_successful_response(pages[key])
                    and key not in verified_ids
                    and similarity < 0.6,
                }
                for key in keys
            ]
    return rows


def make_response(fetch_id: int, html: str, property_id: str = "1") -> dict:
    fetch = {
        "fetch_id": fetch_id,
        "run_id": 1,
        "attempt": 1,
        "status": 200,
        "fetched_at": at(0),
    }
    return fetch | {
        "url": "https://www.homes.example/",
        "property_id": property_id,
        "html": html,
    }


def test_layout_results_match_brute_force(spark, data_dir):
    result = suspect_page_layouts(spark, data_dir)
    assert_same_rows(result, brute_force_layout_results(data_dir))
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(result))


def test_flags_unknown_block_pages_but_not_real_pages(spark, sample_dir, tmp_path):
    # Synthetic block pages. The last one never closes its elements.
    template = "<html><head><title>{0}</title></head><BODY><form {1}><h1>{0}</h1><input></form>"
    block_pages = [
        make_response(-1, template.format("Prove that you are human", 'class="a"')),
        make_response(-2, template.format("Einen Augenblick <!-- <b> -->", 'id="b"')),
        make_response(-3, "<html><body>" + "<div>" * 20_000),
    ]
    tables = {
        name: read_table_rows(sample_dir, name)
        for name in ("search_pages", "detail_pages")
    }
    data_dir = append_rows(
        tmp_path, **{name: rows + block_pages for name, rows in tables.items()}
    )
    flagged = suspect_page_layouts(spark, data_dir).where("suspect").collect()
    assert {
        (row.page_kind, row.fetch_id, row.layout_id)
        for row in flagged
        if row.fetch_id < 0
    } == {
        (kind, *ids)
        for kind in ("search", "detail")
        for ids in ((-1, -2), (-2, -2), (-3, -3))
    }
    real_page_keys = {
        (name.removesuffix("_pages"), row["fetch_id"])
        for name, rows in tables.items()
        for row in rows
        if re.search("_card|_facts.*</html>", row["html"] or "", re.DOTALL)
    }
    assert len(real_page_keys) > 500
    assert not real_page_keys & {(row.page_kind, row.fetch_id) for row in flagged}


@pytest.mark.parametrize("rare_holders", [0, 6, 1000])
def test_max_similarity_is_exact_for_any_rarity_threshold(spark, rare_holders):
    rng = random.Random(3)
    probes, targets = (
        [
            frozenset(int(rng.paretovariate(0.5)) for _ in range(size % 12))
            for size in range(80)
        ]
        for _ in range(2)
    )
    dfs = (
        spark.createDataFrame(
            list(enumerate(map(sorted, sets))), "id int, members array<bigint>"
        )
        for sets in (probes, targets)
    )
    expected = {
        key: max(jaccard(probe, target) for target in targets)
        for key, probe in enumerate(probes)
    }
    actual = dict(compute_max_similarity(*dfs, rare_holders).collect())
    assert actual == {
        key: similarity for key, similarity in expected.items() if similarity
    }


def obfuscate_classes_and_ids(html: str | None) -> str | None:
    """Replace every class name and ID in the HTML with a hashed name."""

    def obfuscate_attribute(match: re.Match) -> str:
        names = (f"n{zlib.crc32(name.encode()):x}" for name in match[3].split())
        return f"{match[1]}{match[2]}{' '.join(names)}{match[2]}"

    return html and re.sub(
        r"""(?i)(\s(?:class|id)=)(["'])(.*?)\2""", obfuscate_attribute, html
    )


def test_recovers_fields_after_classes_are_renamed(spark, sample_dir, tmp_path):
    pages = [
        row | {"html": obfuscate_classes_and_ids(row["html"])}
        for row in read_table_rows(sample_dir, "detail_pages")
    ]
    assert not any(
        page_facts(page["html"])[field] for page in pages for field in RELEARNED_FIELDS
    )
    raw_rows = read_table_rows(sample_dir, "raw_listings")
    data_dir = append_rows(tmp_path / "data", detail_pages=pages, raw_listings=raw_rows)
    rows = collect_rows(relearn_page_fields(spark, data_dir, str(tmp_path / "out")))

    ground_truth = {
        (page["fetch_id"], field): "".join(page[field].split())
        for page in detail_responses(sample_dir)
        if page["good"] and not page["reason"]
        for field in RELEARNED_FIELDS
    }
    assert sorted((row["fetch_id"], row["field_name"]) for row in rows) == sorted(
        ground_truth
    )
    assert all(
        row["held_out"] == row["property_id"].endswith(("0", "5")) for row in rows
    )

    def compute_recall_and_precision(*fields: str) -> tuple[float, float]:
        pairs = [
            (
                "".join(row["value"].split()),
                ground_truth[row["fetch_id"], row["field_name"]],
            )
            for row in rows
            if row["held_out"] and row["field_name"] in fields
        ]
        true_positives = sum(
            extracted == expected != "" for extracted, expected in pairs
        )
        extracted_count, expected_count = (
            sum(map(bool, values)) for values in zip(*pairs)
        )
        return true_positives / expected_count, true_positives / extracted_count

    assert min(compute_recall_and_precision(*RELEARNED_FIELDS)) >= 0.95
    assert all(
        min(compute_recall_and_precision(field)) >= 0.9 for field in RELEARNED_FIELDS
    )
    report = read_report(tmp_path / "out")
    assert all(
        report["against_archive"][field]["recall"] > 0.5 for field in RELEARNED_FIELDS
    )
    assert report["against_extraction"]["tenure"]["recall"] is None


def make_redesigned_page(number: int) -> tuple[str, dict]:
    """Return a synthetic page with a layout unrelated to the site's, and its field values."""
    values = {
        "tenure": ["Freehold", "Leasehold (90 years)", ""][number % 3],
        "council_tax_band": "ABCD"[number % 4],
        "features_json": json.dumps(
            [f"Shed {number}", 'A 6" café'], ensure_ascii=False
        ),
        "property_description": f"Home {number} & garden. Quiet.",
        "broker_name": f"Agent {number % 7}",
        "broker_phone": f"01632 96{number:04}",
    }
    facts = [f"<dt>Rates</dt><dd>Band {values['council_tax_band']} (2026)</dd>"]
    if values["tenure"]:
        facts.insert(number % 2, f"<dt>OWNERSHIP</dt><dd>{values['tenure']}</dd>")
    name = values["broker_name"]
    agent_html = (
        f'<b itemprop="seller">{name}</b>'
        if number % 4
        else f'<img title="Sold by {name}">'
    )
    return (
        '<script type="application/ld+json">{"@type": "RealEstateListing"}</script>'
        f"<dl>{''.join(facts)}</dl><menu><i>Shed {number}</i><i> </i><i>A 6&quot; café</i></menu>"
        f"<article>Home {number} &amp; garden.<br>Quiet.</article>"
        f'<aside>{agent_html}<a href="tel:{values["broker_phone"]}">Ring us</a></aside>'
    ), values


def test_learns_editable_rules_for_new_layout_without_holdout_leakage(spark, tmp_path):
    redesigned_pages = {number: make_redesigned_page(number) for number in range(1, 41)}
    pages = [
        make_response(key, html, str(key))
        for key, (html, _) in redesigned_pages.items()
    ]
    # To detect leakage, put a decoy only in the pages and archived rows of held-out listings.
    pages = [
        page | {"html": page["html"] + "<u>Decoy</u>" * (page["fetch_id"] % 5 == 0)}
        for page in pages
    ]
    raw_rows = [
        listing(str(key), **values if key % 5 else dict.fromkeys(values, "Decoy"))
        for key, (_, values) in redesigned_pages.items()
    ]
    data_dir = append_rows(
        tmp_path / "data", detail_pages=pages * 2, raw_listings=raw_rows
    )
    rows = relearn_page_fields(spark, data_dir, str(tmp_path / "out")).collect()
    assert sorted((row.fetch_id, row.field_name, row.value) for row in rows) == sorted(
        (key, *item)
        for key, (_, values) in redesigned_pages.items()
        for item in values.items()
    )
    assert '"ownership" + * :first text' in {row.selector for row in rows}

    (rules_path,) = (tmp_path / "out").rglob("rules.json")
    rule = json.loads(rules_path.read_text())["rules"][-1] | {"anchor": "u"}
    (tmp_path / "edited.json").write_text(json.dumps({"rules": [rule]}))
    result = relearn_page_fields(
        spark, data_dir, rules_file=str(tmp_path / "edited.json")
    )
    assert {(row.field_name, row.value) for row in result.collect() if row.value} == {
        ("tenure", "Decoy")
    }


def test_candidate_rules_are_preaggregated_when_listing_pages_share_a_partition(spark):
    page = '<p class="held">Freehold</p>'
    known_values = ("Freehold",)
    rows = [(str(number // 2), 2, known_values, page) for number in range(400)] + [
        ("split", 3, known_values, page)
    ]
    schema = "property_id string, pages long, known struct<tenure: string>, html string"
    candidates = generate_candidate_rules(
        spark.createDataFrame(rows, schema).coalesce(1)
    ).collect()
    assert sorted(
        (row.listings, row.property_id, Rule(*row.rule)) for row in candidates
    ) == [
        (*support, Rule("tenure", anchor, "", last, "text", "", ""))
        for support in ((1, "split"), (200, None))
        for anchor in (".held", "p")
        for last in (False, True)
    ]


def test_pages_are_not_broadcast_in_join_with_known_values(spark, tmp_path):
    redesigned_pages = {number: make_redesigned_page(number) for number in range(1, 5)}
    pages = [
        make_response(key, redesigned_pages[key % 4 + 1][0], str(key % 4 + 1))
        for key in range(200)
    ]
    raw_rows = [
        listing(str(key), **values) for key, (_, values) in redesigned_pages.items()
    ]
    data_dir = append_rows(tmp_path, detail_pages=pages, raw_listings=raw_rows)
    with broadcast_sizes(spark) as sizes:
        bands = (
            relearn_page_fields(spark, data_dir)
            .where("field_name = 'council_tax_band'")
            .collect()
        )
    assert {row.fetch_id: row.value for row in bands} == {
        key: "BCDA"[key % 4] for key in range(200)
    }
    assert max(sizes) <= len(raw_rows)
