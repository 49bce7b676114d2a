"""Synthetic detail pages built from edge-case HTML fragments, many deliberately malformed."""

import random
import re

_LISTING = '"@type": "RealEstateListing"'


def script(body: str) -> str:
    return f'<script type="application/ld+json">{body}</script>'


def block(members: str) -> str:
    return script(f"{{{_LISTING}, {members}}}")


_IMAGE = '"image": "https:\\/\\/cdn.homes.example\\/u\\/6\\/4\\/a.jpg"'
VALID_BLOCKS = [
    block(
        f'{_IMAGE}, "offers": {{"price": 350000.0, "priceCurrency": "GBP"}}, "name": " a &amp; b "'
    ),
    block(
        f'{_IMAGE}, "offers": {{"price": 1, "price": 12345678.0, "availability": true}}'
    ),
    block(
        f'{_IMAGE}, "offers": {{"price": "1,250,000"}}, "datePosted": "2025-02-30", "url": 7'
    ),
    block(
        f'{_IMAGE}, "offers": {{"price": 200000}}, "additionalProperty": {{}}, "name": true'
    ),
    block(
        f'{_IMAGE}, "offers": {{"price": 900000}}, "additionalProperty": "", "name": 0.0'
    ),
    block(
        '"offers": {"price": null, "priceCurrency": false, "availability": 0}, "image": []'
    ),
    block(
        f'{_IMAGE}, "offers": {{"price": 480000}}, "datePosted": "2025-03-05T09:00:00Z", '
        '"description": "d\\u00e9cor <h1>not a heading</h1>", "additionalProperty": [\n'
        '{"value": 3, "name": "Bedrooms"}, {"name": "Bedrooms", "value": 0}, {},'
        '{"name": "Bathrooms", "value": 2}, {"name": "Bathrooms", "value": "0"},'
        '{"name": "Floor size", "value": "9 sq ft"}, {"name": "Floor area", "value": 91.5},'
        '{"name": "bedrooms", "value": "a\\/b \\u00e9 \\u001f \\"c\\""}]'
    ),
    block(
        f'{_IMAGE}, "offers": {{"price": 150000}}, "additionalProperty": ['
        '{"name": "Bedrooms", "value": true}, {"name": "Bathrooms", "value": null}, {"name": 5}]'
    ),
    f"<SCRIPT data-x='>' TYPE=application/ld+json>\n{{{_LISTING}}}\n</SCRIPT>",
]
INVALID_BLOCKS = [
    block('"offers": null'),
    block('"offers": [{"price": 1}]'),
    block('"offers": "{}"'),
    block('"additionalProperty": null, "offers": 3'),
    block('"additionalProperty": [{"name": "Bedrooms"}, "x"]'),
    block('"additionalProperty": {"name": "Bedrooms"}'),
    block('"additionalProperty": 0'),
    "",
]
_IGNORED_SCRIPTS = [
    script(""),
    script(f"{{{_LISTING}, "),
    script(f"{{{_LISTING}}} trailing"),
    script(f"[{{{_LISTING}}}]"),
    script(f'{{"@graph": [{{{_LISTING}}}]}}'),
    script('{"@type": ["RealEstateListing"]}'),
    script("{'@type': 'RealEstateListing'}"),
    "<!-- " + block('"name": "commented"') + " -->",
    f'<script type="text/plain">{{{_LISTING}}}</script>',
    "",
]
_META = [
    '<meta property="og:title" content=" Flat &amp; yard in qx32jr ">'
    '<meta property="og:title" content="2">',
    "<META CONTENT='Near XL3A\xa08YA > park' NAME=description />"
    "<meta property='OG:TITLE' content='no'>",
    '<meta property="og:title"><meta name="description" content="See A1 1AA">',
    "",
]
_HEADINGS = [
    "<h1>2 bed flat for sale <address>1 Mill Lane, Testford QX3</address></h1>",
    "<H1 class=title> 3 bed <b>house</b>\n"
    "<address><span>Elm Row</span> <span>QX4 1AB</span></address></H1>",
    "<address>Oak Way ZZ9  9ZZ</address><h1>Elm <address>Elm</address> Elm house</h1>",
    "<!-- <h1>Draft</h1> --><h1>Caf&eacute;<!-- --> flat&nbsp;<template>hidden</template></h1>",
    "<div><h1>Land for sale <address>Moor QX1 1AA</div> outside",
    "<h1>a < b</i> c<address>Address on request</address></h1><h1>second</h1>",
    f"<h1>{'🔑' * 90}<address>QX3</address></h1>",
    "",
]


def _make_info_item(label: str, value: str) -> str:
    return (
        f'<div><p class="a_ntsInfoItemTitle t">{label}</p>'
        f'<div class="ntsInfoItemTextWrapper">{value}</div></div>'
    )


def _make_slide(*srcsets: str) -> str:
    sources = "".join(
        f'<source type="image/jpeg" srcset="{srcset}">' for srcset in srcsets
    )
    return f'<li data-key="gallery-slide-1"><source type="image/webp" srcset="w">{sources}</li>'


_INFO_ITEMS = [
    _make_info_item("Tenure", "<b>Leasehold</b> (95 years)")
    + _make_info_item(" COUNCIL tax band ", " C "),
    _make_info_item("Tenure", "Freehold")
    + '<div><p class="ntsInfoItemTitle">tenure</p></div>'
    + _make_info_item(" ", "x"),
    '<div><i class="ntsInfoItemTextWrapper">before</i><p class="ntsInfoItemTitle">Über</p></div>'
    + _make_info_item("zone", ""),
    "",
]
_FEATURES = [
    '<ul class="featuresList"><li>Garden<li>Loft, "boarded"<li> </ul><li>outside</li>',
    '<div class="featuresListBox b b"><ul class="featuresList">'
    "<li>a\\b</li><li>a\\b</li></ul></div>",
    '<ul class="x&#32;featuresList"><li>,</li><li>a",</li><li>t\tu\x1bv \\u00AB ☀</li></ul>',
    '<ul class="featureslist"><li>no</li></ul><li class="featuresList">not its own ancestor</li>',
    "",
]
_GALLERIES = [
    _make_slide("/4/3/a 1x", "/1024/768/a 2x")
    + _make_slide("/4/3/b", "/1024/768/a")
    + _make_slide(" ", "/4/3/c"),
    _make_slide("/4/3/a", "/8/6/a") * 3 + _make_slide("/4/3/d 1x, /1024/768/d 2x"),
    _make_slide(" ") + '<script>["https://cdn.homes.example/u/4/3/ab.jpg", '
    '"https://cdn.homes.example/u/8/6/ab.jpg", "https://cdn.homes.example/u/8/6/AB.jpg", '
    '"https://cdnXhomes.example/u/8/6/ef.jpg", "https://cdn.homes.example/u/8/6/cd.jpg"]</script>',
    '<source type="image/jpeg" srcset="/1024/768/loose">',
]
_DESCRIPTIONS = [
    '<div id="detailed-desc"><div><p>About&nbsp; 1,200\n sq. ft</p></div><br/>more'
    '<script>"</div>"</script><style>p{}</style></div>after',
    "<span id=detailed-desc>open <p>to the end",
    '<div id="detailed-desc2">no</div>',
]
_CONTACTS = [
    '<div class="contactBox"><p class="contactTitle"> Ash <b>&amp; Co</b></p>'
    "01632<i> </i>960001</div>",
    '<div class="Contact">(01632) 960002</div><div class="contactForm"></div>'
    '<img class="contactLogo" alt="Logo of Birch &amp; Sons \nLtd">',
    '<div class="aContact"><p class="contactTitle"></p><img class="contactLogo" alt="Logo of X">'
    "01632&nbsp;9600039</div>",
    '<img class="contactLogo" alt="The Logo of Y">',
]


def random_page(rng: random.Random) -> str:
    first_block = rng.choice(VALID_BLOCKS if rng.random() < 0.8 else INVALID_BLOCKS)
    head = rng.choice(_META) + rng.choice(_IGNORED_SCRIPTS) + first_block
    head += rng.choice(["", "", "", VALID_BLOCKS[0]])
    sections = (_GALLERIES, _HEADINGS, _INFO_ITEMS, _FEATURES, _DESCRIPTIONS, _CONTACTS)
    body = "".join(rng.choice(variants) for variants in sections)
    closing_tags = rng.choice(["", "</body></html>"])
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}{closing_tags}"


def tag_soup(rng: random.Random) -> str:
    """Return a random page with spans of tags and text removed or duplicated."""
    fragments = re.findall(
        r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^<]*",
        random_page(rng),
    )
    for _ in range(rng.randrange(1, 12)):
        target, source = (rng.randrange(len(fragments)) for _ in range(2))
        fragments[target : target + rng.randrange(3)] = fragments[
            source : source + rng.randrange(1, 5)
        ]
    return "".join(fragments)
