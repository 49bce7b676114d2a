"""A small synthetic crawl dataset with nulls, duplicates, ties and malformed values."""

import csv
import io
import json
import random

from doorstep.schemas import RAW_COLUMNS
from tests.odd_pages import random_page
from tests.support import append_rows, at

SEARCH_URL = "https://www.homes.example/for-sale/testford/"
_IDS = [str(number) for number in range(100, 190)]
_EDGE_CASE_IDS = ["0012", "12", "+12", "-7", "12#photos", "9223372036854775808"]
_FAILED_RESPONSES = [
    (403, "no"),
    (None, None),
    (200, None),
    (200, ""),
    (503, "down"),
    (200, "Just a Moment..."),
    (200, "CF-Challenge"),
    (200, "Checking your browser"),
    (200, "cloudflare" + "é" * 99_989),
    (200, "cloudflare" + "é" * 99_990),
    (200, "cf-challenge" + "x" * 100_000),
]

# Maps each raw column to (typical values, edge-case values).
_RAW_VALUES = {
    "listing_name": (
        ["2 bed flat for sale", "3 bed house for sale"],
        ["LAND FOR SALE", "Woodland for sale", "Land\xa0for sale", "🔑" * 51, " "],
    ),
    "property_address": (
        [
            "1 Mill Lane, Testford QX3",
            "Elm Row,\xa0TESTFORD qx4 ",
            "Oak Way ZZ9",
            "1 Mil Lane",
        ],
        [
            "QX3",
            "Testford",
            "Elm RowAB12",
            "a,, Testford",
            "Oak Way QX3 2JR",
            " ",
            "é" * 151,
            "ELM ROW",
        ],
    ),
    "postal_code_raw": (
        ["QX3 2JR", "QX3 2JR", "qx32jr", "QX4 1AB", "ZZ9 9ZZ"],
        ["  ", "QX3", "12345", " A1 1AA"],
    ),
    "price": (
        [
            "250000",
            "250000",
            "260,000",
            "275000.99",
            "3e5",
            "100000",
            "240000",
            "255000",
        ],
        [
            "POA",
            "NaN",
            "Infinity",
            " 250000",
            "250000d",
            "250000\n",
            "-1",
            "99999.99",
            "+2.5E5",
            "1_000_000",
            "9" * 21,
            "9223372036854775808",
            "25000000",
            ".5e6",
            "0x40000",
        ],
    ),
    "availability": (["InStock"], ["SoldOut", "instock"]),
    "date_posted": (
        ["2025-01-05T09:00:00Z", "2024-02-29"],
        ["2025-02-30", "2025-3-5", "05/03/2025"],
    ),
    "num_beds_raw": (["2", "2", "2", "3"], ["0", "3+", "1.5", "02", "1234567890"]),
    "num_baths_raw": (["1", "2"], ["0", "00"]),
    "square_footage_raw": (
        [
            "800 sq. ft",
            "800 sq ft",
            "790\xa0sq.ft",
            "810 sq ft",
            "1,040 sq. ft (including sheds)",
        ],
        ["75 sq. m", "900", "99 sq ft", "100,000 sq ft", "100001 sq ft", "00500 sq ft"],
    ),
    "tenure": (
        ["Freehold", "Leasehold (95 years)", "\xa0Leasehold (1\xa0year) "],
        [
            "\tFreehold ",
            "freehold",
            "Share of freehold",
            "Share of freehold (900 years)",
            "Leasehold (12345 years) (80 years)",
            "Leaseholder",
        ],
    ),
    "council_tax_band": (["B", "C"], [" H\xa0", "b", "I", "Band C", "AB"]),
    "features_json": (
        ['["Garden", "GARDEN ", "Car\\u00a0 charger"]', '["Garage", " "]'],
        [
            '["Garden", 5]',
            '["Garden", null]',
            '["Garden"] x',
            '["Garden',
            '"Garden"',
            "[]",
            '[["Garden"]]',
            "['Garden']",
            '["a" "b"]',
            ' [ "Café \\"Nook\\"" ] ',
        ],
    ),
    "property_description": (
        ["About 1,200 sq. ft in all.", "No size."],
        [
            "Offers ,sq ft then 900 sq ft",
            "1200 SQ FT",
            'a "b",\r\nc\rd\\',
            " padded\t",
            "x" * 20_001,
        ],
    ),
    "image_url_raw": (
        ["https://cdn.homes.example/u/6/4/a/u/1/2/b.jpg"],
        ["/u/original/a.jpg", " "],
    ),
    "num_images": (["3"], ["x"]),
    "broker_name": (
        ["Ash & Co", "ASH\xa0 & CO ", "Birch", "Cedar", "Émile"],
        [" ", "B" * 76],
    ),
    "broker_phone": (["960001"], ["01632 960001", "(01632) 960002", "0" * 31]),
}


def write(folder) -> str:
    rng = random.Random(7)
    raw_rows = _make_raw_rows(rng)
    return append_rows(
        folder,
        crawl_runs=_make_runs(),
        search_pages=_with_copies(_make_search_pages(rng), rng),
        detail_pages=_with_copies(_make_detail_pages(rng), rng),
        raw_listings=_with_copies(raw_rows, rng),
        raw_files=_make_raw_files(raw_rows),
        id_file_lines=_make_id_lines(rng),
        geocode_responses=_with_copies(_make_geocode_responses(), rng),
    )


def _with_copies(rows: list[dict], rng: random.Random) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _make_runs() -> list[dict]:
    run_overrides = [
        {
            "location_name": "testford",
            "price_breakpoints": [None, 0, 8, 0, 4, 4, 3, None],
        },
        {"xor_key": 2**40 + 5, "min_price": 0, "excluded_listing_types": [None]},
        {
            "search_url": f"{SEARCH_URL}?radius=1",
            "test_mode": True,
            "xor_key": 9,
            "xor_key_flag": 0,
        },
        {
            "search_url": None,
            "ids_file": "ids.txt",
            "test_mode": True,
            "location_name": "Testford",
        },
        {
            "excluded_postcode_prefixes": ["QX32", None, "zz"],
            "excluded_listing_types": ["Land", "house"],
        },
        {
            "search_url": f"{SEARCH_URL}?radius=1",
            "xor_key_flag": -3,
            "price_breakpoints": [],
        },
        {"search_url": "", "ids_file": "ids.txt", "xor_key": 5, "location_name": "(a"},
        {"search_url": "http://www.homes.example/", "ids_file": "ids.txt"},
        {"search_url": "https://homes//a.b"},
        {"search_url": "", "ids_file": ""},
        {"test_mode": True},
        {},
    ]
    defaults = {"search_url": SEARCH_URL, "test_mode": False}
    return [
        defaults
        | {"run_id": run_id, "started_at": at(run_id // 2 * 86_400)}
        | overrides
        for run_id, overrides in enumerate(run_overrides, start=1)
    ]


def _make_search_pages(rng: random.Random) -> list[dict]:
    def make_response(total: str, num_cards: int = 12) -> tuple[int, str]:
        ids = rng.sample([*_IDS, "0012"], num_cards)
        links = "".join(
            f'<a href="/details/{property_id}/">' for property_id in ids + ids[:2]
        )
        return 200, f'<p>{total} results</p>{links}<a href="/details/1/details/2/">'

    def make_segment_url(min_price: int, max_price: int | str) -> str:
        return (
            f"{SEARCH_URL}?price_min={min_price}&price_max={max_price}&view_type=list"
        )

    over_limit_bounds = [
        (0, 8),
        (0, 4),
        (2, 4),
        (3, 4),
        (4, 6),
        (4, 4),
        (3, ""),
        (1, 3),
    ]
    requests = [
        (1, SEARCH_URL, make_response("5000")),
        *(
            (1, make_segment_url(*bounds), make_response("1001"))
            for bounds in over_limit_bounds
        ),
        (1, make_segment_url(4, 8), make_response("1000")),
        (1, make_segment_url(4, 8) + "&pn=2", make_response("1000")),
        (2, SEARCH_URL, make_response("1001")),
        (3, f"{SEARCH_URL}?radius=1", make_response("1100", 30)),
        (5, SEARCH_URL, make_response("26")),
        (6, f"{SEARCH_URL}?radius=1", make_response("2000")),
        (8, SEARCH_URL, make_response("9" * 20)),
        (11, SEARCH_URL, make_response("80", 60)),
        (
            12,
            SEARCH_URL,
            (200, "<p>1,204\xa0results</p>" + '<a href="/details-x">' * 11),
        ),
        (99, SEARCH_URL, make_response("0")),
    ]
    pages = [(run_id, url, response, 0) for run_id, url, response in requests]
    for run_id in (1, 2, 3, 5, 6):
        for response in [make_response("25") for _ in range(5)] + rng.sample(
            _FAILED_RESPONSES, 6
        ):
            url = rng.choice(
                [
                    SEARCH_URL,
                    f"{SEARCH_URL}?pn=2",
                    f"{SEARCH_URL}?pn={rng.randrange(9)}",
                ]
            )
            pages.append((run_id, url, response, rng.choice([1, 1, 2.5, 300])))
    return [
        {
            "fetch_id": fetch_id,
            "run_id": run_id,
            "url": url,
            "attempt": 1,
            "status": status,
            "html": html,
            "fetched_at": at(seconds),
        }
        for fetch_id, (run_id, url, (status, html), seconds) in enumerate(pages)
    ]


def _make_detail_pages(rng: random.Random) -> list[dict]:
    rows = []
    for fetch_id in range(700):
        is_successful = rng.random() < 0.65
        status, html = (
            (200, random_page(rng)) if is_successful else rng.choice(_FAILED_RESPONSES)
        )
        rows.append(
            {
                "fetch_id": fetch_id,
                "run_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 99]),
                "property_id": rng.choice(_IDS[:40] + _EDGE_CASE_IDS),
                "attempt": 1,
                "status": status,
                "html": html,
                "fetched_at": at(
                    rng.choice([-1, 0, 2.5, 3600, 86_400, 86_400.000001, 700_000])
                ),
            }
        )
    return rows


def _make_raw_rows(rng: random.Random) -> list[dict]:
    timestamps = [
        f"2025-{month:02d}-{day}T10:00:00"
        for month in (1, 2, 4, 7, 8)
        for day in ("05", "20")
    ]
    rows = []
    for index in range(600):
        run_id = rng.choice([1, 1, 1, 2, 3, 5, 6, 7, 99])
        property_id = rng.choice(
            _EDGE_CASE_IDS if run_id in (1, 7) and rng.random() < 0.2 else _IDS
        )
        property_id = "100" if index % 3 == 0 else property_id
        row = {
            column: rng.choice(
                typical_values if rng.random() < 0.7 else [None, "", *edge_cases]
            )
            for column, (typical_values, edge_cases) in _RAW_VALUES.items()
        }
        listing_rng = random.Random(property_id)
        image_urls = [
            f"/u/{rng.randrange(3)}/{listing_rng.randrange(150)}.jpg" for _ in range(2)
        ]
        rows.append(
            row
            | {
                "property_id": property_id,
                "source_url": f"https://www.homes.example/for-sale/details/{property_id}/",
                "all_image_urls_json": json.dumps([*image_urls, "stock.jpg", "/"])[
                    : rng.choice([999, 999, 20])
                ],
                "scrape_timestamp": rng.choice(
                    [*timestamps * 3, "2025-02-30T10:00:00", "", "../x"]
                ),
                "run_id": run_id,
                "row_no": index + 1,
            }
        )
    return rows


def _make_raw_files(raw_rows: list[dict]) -> list[dict]:
    def to_csv(rows: list[dict], columns=RAW_COLUMNS, **dialect) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, **dialect).writerows(
            [columns, *([row.get(name) for name in columns] for row in rows)]
        )
        return buffer.getvalue()

    typical_id_rows = [row for row in raw_rows if row["property_id"] in _IDS]
    csv_texts = [
        to_csv(typical_id_rows[:60]),
        to_csv(typical_id_rows[:60]),
        "\ufeff\r\n"
        + to_csv(typical_id_rows[60:90], lineterminator="\n\n", quoting=csv.QUOTE_ALL),
        to_csv(typical_id_rows[90:99]) + "1,2\r\n" + "," * 28 + "\n" + "," * 27,
        to_csv(typical_id_rows[99:120]) + "," * 27 + '"cut, off\r\nhere""',
        to_csv(typical_id_rows[:3]) + "," * 28 + '"',
        to_csv([row | {"property_id": ""} for row in typical_id_rows[:9]]),
        to_csv(raw_rows[:300]),
        to_csv(typical_id_rows[:3], RAW_COLUMNS[:26]),
        to_csv([]).rstrip(),
        to_csv([]).rstrip() + ',"',
        "",
        "\ufeff",
        "\r\n\n",
    ]
    return [
        {"file_id": file_id, "file_name": "raw.csv", "csv_text": csv_text}
        for file_id, csv_text in enumerate(csv_texts)
    ]


def _make_id_lines(rng: random.Random) -> list[dict]:
    edge_cases = ["", " \t", "\xa0101 ", "102\r", "# note", "١٢", *_EDGE_CASE_IDS]
    line_counts_by_run = {4: 130, 7: 26, 8: 3, 1: 2}
    lines = [
        {
            "run_id": run_id,
            "line_no": 3 * index + 1,
            "line_text": rng.choice(_IDS[:30] + edge_cases),
        }
        for run_id, line_count in line_counts_by_run.items()
        for index in range(line_count)
    ]
    return [*lines, {"run_id": 12, "line_no": 1, "line_text": " "}]


def _make_geocode_responses() -> list[dict]:
    def place_json(postcode: object) -> str:
        return json.dumps({"address": {"postcode": postcode}})

    hit = place_json(" qx32jr\xa0")
    bodies = [
        f"[{hit}, 5]",
        f"[{hit}] x",
        f"[{hit}]]",
        f"[{hit}",
        hit,
        f"[[{hit}]]",
        f"[{{}}, {hit}]",
        "[]",
        f"[{place_json(12345)}]",
        f"[{place_json(None)}]",
        f"[{place_json('q x3')}]",
        f"[{place_json(' ')}]",
        json.dumps([hit]),
        "<html>",
        None,
    ]
    responses = [
        ("1 Mill Lane", 200, f"[{hit}]"),
        ("1 Mill Lane", 200, f"[{place_json('ZZ1 1ZZ')}]"),
        ("Elm Row", 200, f"[{place_json('QX4 1AB')}]"),
        ("Oak Way", None, None),
        ("Oak Way", 200, f"[{hit}]"),
        ("Address on request", 429, f"[{hit}]"),
        ("", 200, f"[{hit}]"),
        *((f"{index} Odd Street", 200, body) for index, body in enumerate(bodies)),
    ]
    return [
        {
            "response_id": response_id,
            "address_query": address_query,
            "requested_at": at(0),
            "status": status,
            "body": body,
        }
        for response_id, (address_query, status, body) in enumerate(responses)
    ]
