"""Brute-force references for logic SQL cannot express, using the standard library's HTML parser."""

import json
import re
from functools import cache
from html.parser import HTMLParser

from tests.support import read_table_rows

_VOID_TAGS = {"meta", "source", "img", "br", "link", "hr", "input"}


class Node:
    def __init__(self, tag: str, attributes: dict, parent: "Node | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def __getitem__(self, name: str) -> str:
        return self.attributes.get(name) or ""

    def all(
        self, tag: str = "", with_class: str = "", **attributes: str
    ) -> list["Node"]:
        descendants = []
        for child in self.children:
            if isinstance(child, Node):
                descendants += [child, *child.all()]
        return [
            node
            for node in descendants
            if tag in ("", node.tag)
            and with_class in node["class"]
            and all(node[name] == value for name, value in attributes.items())
        ]

    def is_hidden(self) -> bool:
        """Return whether this node or any ancestor is a script, style or template element."""
        is_hidden_tag = self.tag in ("script", "style", "template")
        return is_hidden_tag or self.parent is not None and self.parent.is_hidden()

    def strings(self) -> list[str]:
        if self.is_hidden():
            return []
        return [
            string
            for child in self.children
            for string in (child.strings() if isinstance(child, Node) else [child])
        ]

    def text(self, separator: str = "") -> str:
        return separator.join(
            string.strip() for string in self.strings() if string.strip()
        )


EMPTY_NODE = Node("", {}, None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.open = Node("", {}, None)

    def handle_starttag(self, tag, attributes):
        node = Node(tag, dict(attributes), self.open)
        self.open.children.append(node)
        if tag not in _VOID_TAGS:
            self.open = node

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.open.children.append(EMPTY_NODE)
        node = self.open
        while node and node.tag != tag:
            node = node.parent
        self.open = node.parent if node else self.open

    def handle_comment(self, _):
        self.open.children.append(EMPTY_NODE)

    def handle_data(self, data):
        siblings = self.open.children
        siblings.append(
            (siblings.pop() if siblings and isinstance(siblings[-1], str) else "")
            + data
        )


def parse(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _first_or_default(items: list, default=EMPTY_NODE):
    return items[0] if items else default


def _to_json(value) -> str:
    return json.dumps(value, ensure_ascii=False) if value else ""


@cache
def page_facts(html: str | None) -> dict:
    """Extract every column the jobs read from a page, omitting those of missing JSON-LD parts."""
    page = parse(html)
    return (
        _extract_json_ld(page)
        | _extract_texts(page)
        | _extract_lists(page)
        | _extract_gallery(page, html or "")
        | _extract_contact(page)
    )


def _extract_json_ld(page: Node) -> dict:
    def parse_json(script: Node):
        try:
            return json.loads(
                "".join(child for child in script.children if isinstance(child, str))
            )
        except ValueError:
            return None

    values = map(parse_json, page.all("script", type="application/ld+json"))
    block = _first_or_default(
        [
            v
            for v in values
            if type(v) is dict and v.get("@type") == "RealEstateListing"
        ],
        None,
    )
    if block is None:
        return {"reason": "no_listing_block", "has_listing_block": False}
    fields = {"reason": None, "has_listing_block": True}
    columns = (
        "date_posted",
        "image_url_raw",
        "jsonld_name",
        "jsonld_description",
        "jsonld_url",
    )
    json_keys = ("datePosted", "image", "name", "description", "url")
    fields |= {
        column: str(block.get(key) or "") for column, key in zip(columns, json_keys)
    }

    if type(offer := block.get("offers", {})) is dict:
        json_keys = {
            "price": "price",
            "price_currency": "priceCurrency",
            "availability": "availability",
        }
        fields |= {column: str(offer.get(key, "")) for column, key in json_keys.items()}
    else:
        fields["reason"] = "bad_offers"

    entries = block.get("additionalProperty", "")
    is_object_list = type(entries) is list and all(
        type(entry) is dict for entry in entries
    )
    if is_object_list or entries in ("", {}):
        properties = {
            str(entry.get("name")).replace("Floor area", "Floor size"): str(
                entry["value"]
            )
            for entry in entries
            if entry.get("value")
        }
        property_names = {
            "num_beds_raw": "Bedrooms",
            "num_baths_raw": "Bathrooms",
            "square_footage_raw": "Floor size",
        }
        fields |= {
            column: properties.get(name, "") for column, name in property_names.items()
        }
        fields["additional_properties_json"] = _to_json(entries)
    else:
        fields["reason"] = "bad_properties"
    return fields


def _extract_texts(page: Node) -> dict:
    headings = page.all("h1")
    addresses = page.all("address")
    descriptions = page.all(id="detailed-desc")
    heading = _first_or_default(headings)
    heading_address = _first_or_default(heading.all("address")).text()
    sources = {
        "address": _first_or_default(addresses).text(),
        "og_title": _first_or_default(page.all("meta", property="og:title"))["content"],
        "meta_description": _first_or_default(page.all("meta", name="description"))[
            "content"
        ],
    }
    postcodes = [
        (source, match.upper().replace(" ", ""))
        for source, text in sources.items()
        for match in re.findall(r"(?i)[A-Z]{1,2}\d[A-Z\d]?\s*\d[A-Z]{2}", text)
    ]
    found_in, postcode = _first_or_default(postcodes, ("none", ""))
    return sources | {
        "listing_name": heading.text(" ").replace(heading_address, "").strip(),
        "property_address": sources["address"],
        "property_description": " ".join(
            _first_or_default(descriptions).text(" ").split()
        ),
        "postal_code_raw": re.sub("...$", r" \g<0>", postcode),
        "found_in": found_in,
        "heading": heading.text()[:80] if headings else None,
        "address": sources["address"][:80] if addresses else None,
        "has_description": bool(descriptions),
    }


def _extract_lists(page: Node) -> dict:
    values_by_label = {
        label.text()
        .lower(): _first_or_default(
            label.parent.all(with_class="ntsInfoItemTextWrapper")
        )
        .text()
        for label in page.all(with_class="ntsInfoItemTitle")
        if label.text()
    }
    feature_items = [
        item for node in page.all(with_class="featuresList") for item in node.all("li")
    ]
    features = [
        item.text() for item in page.all("li") if item in feature_items and item.text()
    ]
    return {
        "tenure": values_by_label.get("tenure", ""),
        "council_tax_band": values_by_label.get("council tax band", ""),
        "labels": sorted(values_by_label),
        "label_values": [values_by_label[label] for label in sorted(values_by_label)],
        "feature_count": len(features),
        "features_json": _to_json(features),
    }


def _extract_gallery(page: Node, html: str) -> dict:
    slide_urls = []
    for slide in (
        node for node in page.all() if node["data-key"].startswith("gallery-slide")
    ):
        srcsets = [
            source["srcset"] for source in slide.all("source", type="image/jpeg")
        ]
        candidates = [srcset for srcset in srcsets if "/1024/768/" in srcset][
            :1
        ] or srcsets
        urls = [url for srcset in candidates for url in srcset.split()[:1]]
        slide_urls += [url for url in urls if url not in slide_urls][:1]
    urls_by_name = {}
    for url, name in re.findall(
        r"(https://cdn\.homes\.example/u/\d+/\d+/([a-f0-9]+\.jpg))", html
    ):
        urls_by_name.setdefault(name, url)
    image_urls = slide_urls or list(urls_by_name.values())
    return {
        "found_by": "slides" if slide_urls else "pattern" if image_urls else "none",
        "num_images": str(len(image_urls) or ""),
        "all_image_urls_json": _to_json(image_urls),
    }


def _extract_contact(page: Node) -> dict:
    logo_names = re.findall(
        r"\ALogo of (.+)", _first_or_default(page.all("img", "contactLogo"))["alt"]
    )
    contact_div = _first_or_default(
        page.all("div", "contact") + page.all("div", "Contact")
    )
    phones = re.findall(
        r"0\d{4}\s?\d{6,7}|\(\d{4,5}\)\s?\d{6,7}", "".join(contact_div.strings())
    )
    return {
        "broker_name": _first_or_default(
            [title.text() for title in page.all("p", "contactTitle")] + logo_names, ""
        ),
        "broker_phone": _first_or_default(phones, ""),
    }


def is_successful_response(response: dict) -> bool:
    html = response["html"] or ""
    markers = (
        "cf-challenge|just a moment|cloudflare"
        if len(html) < 100_000
        else "cf-challenge"
    )
    return response["status"] == 200 and not re.search(markers, html.lower())


@cache
def detail_responses(data_dir: str) -> list[dict]:
    """Return deduplicated detail responses in fetch order, with their extracted page fields."""
    distinct = {
        row["fetch_id"]: row for row in read_table_rows(data_dir, "detail_pages")
    }.values()
    ordered = sorted(distinct, key=lambda row: (row["fetched_at"], row["fetch_id"]))
    return [
        row
        | page_facts(row["html"])
        | {"good": is_successful_response(row), "chars": len(row["html"] or "")}
        for row in ordered
    ]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def connected_components(nodes, linked_sets) -> dict:
    """Map each node to its connected component. Each set in ``linked_sets`` links its members."""
    components = {node: frozenset([node]) for node in nodes}
    for members in linked_sets:
        merged = frozenset().union(*(components[member] for member in members))
        components.update(dict.fromkeys(merged, merged))
    return components


def parse_string_array(json_text: str | None) -> list[str]:
    try:
        value = json.loads(json_text or "")
    except ValueError:
        return []
    return (
        value
        if type(value) is list and all(type(item) is str for item in value)
        else []
    )
