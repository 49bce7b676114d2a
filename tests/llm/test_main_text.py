import re
from collections import Counter, defaultdict
from html import unescape
from math import log

import pytest
from pyspark.sql import functions as F

from doorstep.llm import jobs, main_text
from doorstep.llm.page_tree import parse
from tests import brute_force
from tests.llm.support import documents, generate_text, read_table_rows


def paragraphs(seed):
    return [generate_text(seed * 10 + n, 30) for n in range(1 + seed % 4)] + [
        "Thanks for reading."
    ]


def make_non_semantic_page(seed):
    """Build a page with no tags or classes that distinguish boilerplate from the article."""
    teasers = "".join(
        f'<li><a href="/{n}">{generate_text(-seed * 9 - n, 6)}</a>' for n in range(1, 4)
    )
    promo = '<div class="k">Try our app</div>' if seed % 2 else ""
    return (
        f"<body><div>Home | World | Sport</div>{promo}<div><div>{generate_text(seed % 2, 12)}</div>"
        f"<div><p>{'<p>'.join(paragraphs(seed))}</div><ul>{teasers}</ul></div>"
        f"<div><p>{generate_text(-1, 150)}</p><div>Served in {seed} ms</div></div>"
    )


SEMANTIC_PAGE = """<!doctype html><title>Tab</title><style>p{}</style><header><h1>Site</h1></header>
<div class="wrap has-sidebar"><div>Stray offer</div>
<ARTICLE><header><h1>Fish &amp;\n chips</h1></header>
<p>One <b>bold</b>word,&nbsp;<a href=x title='a>b'>link</a>.<script>"</p>"</script> Same block
<div class="ad-slot">Buy</div><ul><li>first<li>second</ul><p hidden>unseen</p><p>1 < 2 &lt;p&gt;
<button>Share</button></p><section id="comments"><article><p>Great post</p></article></section>
</ARTICLE><aside>More</aside></div><form><label>Mail</label></form><footer>Small print</footer>"""

CASES = {
    "marked": (
        SEMANTIC_PAGE,
        "Fish & chips\nOne boldword, link. Same block\nfirst\nsecond\n1 < 2 <p>",
    ),
    "unnamed comments": (
        "<div class=a><h1>Title</h1><div class=b>A long story</div></div><div class=c>Nice!</div>",
        "Title\nA long story",
    ),
    "sections": (
        "<div class=s><h1>Title</h1>A</div><div class=s>B</div>",
        "Title\nA\nB",
    ),
    "wrapped": (
        "<form><div id=sidebar-left><h1>Title</h1>Story<nav>Up</nav>",
        "Title\nStory",
    ),
    "article in main": (
        "<main><article>The story</article><div>Nice!</div>",
        "The story",
    ),
    "innocent names": (
        "<div class=a3d><h2 id=related-work>Work</h2>Text</div>",
        "Work\nText",
    ),
    "phrases": (
        "<p>One<span class=ad>!</span>word <span class=ad>x</span> and<ins class=promo> y </ins>so"
        "<p><span class=ad>z</span> on <span class=ad>z</span><pre>f()<span class=comment>#</span>",
        "Oneword and so\non\nf()#",
    ),
    "misnamed": (
        "<div class=menu-open><article>The story</article></div>",
        "The story",
    ),
    "hostile": ("a&#" + "9" * 5000 + ";<script>" + "</script " * 50_000, "a\ufffd"),
    "null": (None, ""),
    "empty": ("", ""),
    "plain": ("just  text", "just text"),
    "furniture only": ("<nav>Home</nav><footer>End</footer>", ""),
    "cut off": ('<article><p>Kept<br>too</p><p>Half <a href="x', "Kept\ntoo\nHalf"),
    "deep": ("<div>" * 5000 + "bottom", "bottom"),
    "long": ("<main>" + "<p>line</p>" * 50_000, "\n".join(["line"] * 50_000)),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [
        (f"news {n}", f"https://News.example/{n}", make_non_semantic_page(n))
        for n in range(1, 41)
    ]
    rows += [
        (f"copy {n}", "http://news.example:80/1", make_non_semantic_page(1))
        for n in range(30)
    ]
    rows += [
        (f"mirror {n}", "http://mirror.example/", "<div>The one page</div>")
        for n in range(9)
    ]
    rows += [(name, None, html) for name, (html, _) in CASES.items()]
    pages = documents(
        spark, [*rows, rows[0]], "page_id string, url string, html string"
    )
    result = main_text.extract(pages).collect()
    assert len(result) == len(rows) + 1
    return {row.page_id: row.text for row in result}


def test_entropy_removes_boilerplate_without_semantic_markup(extracted):
    for seed in range(1, 41):
        assert extracted[f"news {seed}"] == "\n".join(paragraphs(seed))


def test_duplicate_pages_are_not_treated_as_boilerplate(extracted):
    assert extracted["copy 3"] == "\n".join(paragraphs(1))
    assert extracted["mirror 3"] == "The one page"


@pytest.mark.parametrize("name", CASES)
def test_extracts_pages_with_null_url(extracted, name):
    assert extracted[name] == CASES[name][1]


def test_layout_is_site_specific_and_independent_of_article_length():
    short_page = make_non_semantic_page(4)
    long_page = make_non_semantic_page(2)
    assert (
        parse(short_page, "a").layout
        == parse(long_page, "a").layout
        != parse(long_page, "b").layout
    )


TITLE = "<h1>{title}</h1>"
BODY = "<p>{one}</p><p>{two}</p>"
FULL_TEXT_TEMPLATE = "{title}\n{one}\n{two}"
COOKIE_NOTICE = "This made-up site uses cookies, to which you agree by reading on."

# Site name -> (HTML template, expected text template).
SITES = {
    "wrapper": (
        f'<div class="site header-fixed"><article>{TITLE}{BODY}</article></div>',
        FULL_TEXT_TEMPLATE,
    ),
    "untitled": (f'<div class="menu-closed"><div>{BODY}</div></div>', "{one}\n{two}"),
    "state": (
        f'<article class="post comments-open">{TITLE}{BODY}</article>',
        FULL_TEXT_TEMPLATE,
    ),
    "heading": (
        f'<article>{TITLE}<h2 class="sub">Ingredients</h2>{BODY}</article>',
        "{title}\nIngredients\n{one}\n{two}",
    ),
    "source": (
        f'<article>{TITLE}{BODY}<p class="source">See <a href=/>{{other}}</a></p></article>',
        FULL_TEXT_TEMPLATE + "\nSee {other}",
    ),
    "header": (
        f"<div><header><h1><a href=/>{{title}}</a></h1></header><div>{BODY}</div></div>",
        FULL_TEXT_TEMPLATE,
    ),
    "thread": (
        f'<div>{TITLE}<div class="b">{BODY}</div><div id="disqus_thread">{{other}}</div></div>',
        FULL_TEXT_TEMPLATE,
    ),
    "phrase": (
        f'<article>{TITLE}<p>{{one}} <span class="ad">{{other}}</span><p>{{two}}',
        FULL_TEXT_TEMPLATE,
    ),
    "notices": (
        f'<article>{TITLE}<div>{COOKIE_NOTICE}</div>{BODY}<p class="x">{COOKIE_NOTICE}',
        FULL_TEXT_TEMPLATE,
    ),
    "table": (
        f"<div>{TITLE}{BODY}<table><tr><th>Name<td>{{other}}</table></div>",
        FULL_TEXT_TEMPLATE + "\nName\n{other}",
    ),
    "lead": (
        f'<div>{TITLE}<div class="a">{{other}}</div><div class="b">{BODY}</div></div>',
        "{title}\n{other}\n{one}\n{two}",
    ),
    "debate": (
        f'<div>{TITLE}{{other}}</div><div class="comments">{BODY}</div>',
        "{title}\n{other}",
    ),
}


def filled(template, seed):
    sizes = {"title": 5, "one": 40, "two": 30, "other": 16}
    return template.format(
        **{part: generate_text(f"{part}{seed}", size) for part, size in sizes.items()}
    )


def extract_texts(spark, pages, **kwargs):
    rows = [(url, url, html) for url, html in pages.items()]
    df = spark.createDataFrame(rows, "page_id string, url string, html string")
    return {row.url: row.text for row in main_text.extract(df, **kwargs).collect()}


@pytest.fixture(scope="module")
def site_texts(spark):
    base_template = "<nav><a href=/>Home</a></nav>{}<footer>Small print</footer>"
    return extract_texts(
        spark,
        {
            f"//{name}/{seed}": base_template.format(filled(template, seed))
            for name, (template, _) in SITES.items()
            for seed in range(40)
        },
    )


@pytest.mark.parametrize("name", SITES)
def test_style_tree_overrides_misleading_markup(site_texts, name):
    for seed in range(40):
        assert site_texts[f"//{name}/{seed}"] == filled(SITES[name][1], seed)


def test_only_merged_trees_distinguish_varying_ads_from_short_articles(spark):
    articles = {
        seed: generate_text(seed, 400 if seed % 2 else 5) for seed in range(1, 41)
    } | {0: ""}
    pages = {
        f"//{host}/{seed}": f"<div class=a>{generate_text(-1.5 - seed, 15)}</div>"
        + (article and f"<div class=b>{article}</div>")
        for seed, article in articles.items()
        for host in ("merged", seed)
    }
    texts = extract_texts(spark, pages, trust_markup=False)
    assert all(
        texts[f"//merged/{seed}"] == article for seed, article in articles.items()
    )
    assert not any(
        texts[f"//{seed}/{seed}"] == articles[seed] for seed in range(0, 41, 2)
    )


def test_style_tree_entropies_match_reference(spark):
    def make_page(seed):
        divs = "".join(
            f"<div>{generate_text(seed % (n + 2), 3 + n)}</div>"
            for n in range(seed % 4)
        )
        return f"<div>Menu</div><div>{divs}<p>{generate_text(seed, 9)}</p>{'<p>Bye</p>' * (seed % 3)}</div>"

    style_counts = defaultdict(Counter)
    text_counts = defaultdict(Counter)

    def merge(node, path):
        elements = [
            c for c in node.children if isinstance(c, brute_force.Node) and c.tag
        ]
        style_counts[path][tuple(element.tag for element in elements)] += 1
        texts = {child for child in node.children if isinstance(child, str)}
        text_counts[path].update(
            texts | {element.text() for element in elements if element.tag == "p"}
        )
        for i, div in enumerate(
            element for element in elements if element.tag == "div"
        ):
            merge(div, (*path, i))

    rows = [(f"//site{seed % 5 == 0}/", make_page(seed)) for seed in range(60)]
    for url, html in rows:
        merge(brute_force.parse(html), (url,))
    expected = []
    for path, counts in style_counts.items():
        num_pages, blocks = counts.total(), text_counts[path]
        presentation = -sum(
            n / num_pages * log(n / num_pages, num_pages + 1) for n in counts.values()
        )
        novel_chars = sum(
            len(text) * (1 - log(n, num_pages + 1)) for text, n in blocks.items()
        )
        expected.append(
            (num_pages, presentation, novel_chars / (sum(map(len, blocks)) or 1))
        )

    df = spark.createDataFrame(rows * 2, "url string, html string")
    tree = main_text.build_style_tree(main_text.build_outlines(df))
    actual = tree.select("pages", "presentation", "content").collect()
    assert sorted(actual) == [
        pytest.approx(node, abs=1e-8) for node in sorted(expected)
    ]


def article_of(page):
    article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
    blocks = (unescape(block).split() for block in re.split("<[^>]*>", article))
    return (
        page["page_id"],
        page["url"],
        "\n".join(" ".join(words) for words in blocks if words),
    )


def test_extracts_sample_articles_exactly(spark, larger_sample_dir):
    expected = [
        (*row, len(row[2]))
        for row in map(article_of, read_table_rows(larger_sample_dir, "pages"))
    ]
    assert sorted(jobs.page_main_texts(spark, larger_sample_dir).collect()) == sorted(
        expected
    )


def test_extracts_sample_without_semantic_tags_or_classes(spark, larger_sample_dir):
    generic_html = F.replace("html", F.lit('class="ad"'), F.lit("class=x"))
    generic_html = F.regexp_replace(
        generic_html, "<(/?)(nav|article|footer)>", "<$1div class=x$2>"
    )
    pages = jobs.read(spark, larger_sample_dir, "pages").withColumn(
        "html", generic_html
    )
    expected = map(article_of, read_table_rows(larger_sample_dir, "pages"))
    assert sorted(main_text.extract(pages).collect()) == sorted(expected)


def test_extracts_sample_using_only_style_tree(spark, larger_sample_dir):
    texts = main_text.extract(
        jobs.read(spark, larger_sample_dir, "pages"), trust_markup=False
    )
    assert sorted(texts.collect()) == sorted(
        map(article_of, read_table_rows(larger_sample_dir, "pages"))
    )
