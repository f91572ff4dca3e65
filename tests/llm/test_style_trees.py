"""Main-text extraction. Every page here is made up for the tests, except the shared table's."""

import html
import re
from collections import Counter
from math import log

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.page_tree import PageTree
from tallyhouse.llm.queries import main_texts
from tallyhouse.llm.style_trees import extract_main_text, build_style_tree
from tests.llm.corpus import (
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
COOKIE_NOTICE = (
    "This site stores small files on your device, as the law makes us tell you."
)


def make_article(seed: int) -> list[str]:
    return [
        random_text(seed, 5),
        *(random_text(seed * 100 + at, 30) for at in range(1, 3 + seed % 4)),
    ]


def render_body(blocks: list[str]) -> str:
    return "".join(
        f"<p>{b}</p>" if at else f"<h1>{b}</h1>" for at, b in enumerate(blocks)
    )


def render_non_semantic_page(blocks: list[str], seed: int = 0) -> str:
    """A template whose markup gives nothing away."""
    offer = (
        f"<div class=x{seed}>{random_text(-1 - seed % 2, 12, 99)}</div>"
        if seed % 3
        else ""
    )
    return (
        f"<div>{COOKIE_NOTICE}</div><div><div>Home</div><div>About us</div></div>{offer}"
        f"<div>{render_body(blocks)}<div class=c>Tell a friend about this page</div></div>"
        f"<div><p>{random_text(7, 60)}</p><div>Made in {seed} ms</div></div>"
    )


def extract_page_texts(spark, pages: list[tuple]) -> list[str]:
    rows = [(at, *page) for at, page in enumerate(pages)]
    extracted = extract_main_text(
        spark.createDataFrame(rows, PAGE_SCHEMA).repartition(3)
    )
    return [row.text for row in extracted.orderBy("page_id").collect()]


def extract_content_blocks(markup: str) -> list[str]:
    return [text for node, text in PageTree(markup).blocks if not node.is_furniture]


def test_the_tree_alone_finds_a_template_and_each_host_has_its_own(spark, any_join):
    articles = [[*make_article(seed), "Thanks for reading."] for seed in range(1, 41)]
    pages = [
        (f"https://A.example/{n}", render_non_semantic_page(each, n))
        for n, each in enumerate(articles)
    ]
    pages.append(("http://a.example/none", render_non_semantic_page([])))
    others = [[COOKIE_NOTICE], make_article(50), make_article(51)]
    pages += [
        ("https://b.example/", f"<div>{render_body(each)}</div>") for each in others
    ]
    assert extract_page_texts(spark, pages) == [
        "\n".join(each) for each in (*articles, [], *others)
    ]


def test_copies_and_near_copies_keep_their_text(spark):
    original = [random_text(at, 30) for at in range(10)]
    near = [
        [*original[:at], random_text(99 + at, 30), *original[at + 1 :]]
        for at in range(1, 4)
    ]
    mixed = [original] * 30 + [make_article(1), make_article(2)]
    sites = {"copies": [original] * 5, "near": near, "mixed": mixed}
    pages = [
        (f"//{site}", f"<div>{render_body(each)}</div>")
        for site in sites
        for each in sites[site]
    ]
    assert extract_page_texts(spark, pages) == [
        "\n".join(each) for site in sites.values() for each in site
    ]


def test_markup_decides_where_entropy_cannot(spark):
    def page(seed: int) -> str:
        return (
            f"<header><h1>Site {seed}</h1></header><form><div class='page has-sidebar'>"
            f"<div>{random_text(-seed, 9)}</div><article><header><h1>Title {seed}</h1></header>"
            f"<p>{random_text(seed, 90)}<span class=adSlot>Buy {seed}</span></p>"
            "<table><tr><th>Size<th>Sold<tr><td>Large<td>Yes</table>"
            f"<ul><li><a href=/x>Read also {seed}</a></ul><footer>Filed {seed}</footer></article>"
            f"<section id=comments><article><p>{random_text(seed + 50, 200)}</article></section>"
            f"</div></form><aside>{random_text(seed + 70, 20)}</aside>"
        )

    pages = [("//one", page(1)), *(("//several", page(seed)) for seed in (2, 3, 4))]
    expected = [
        f"Title {n}\n{random_text(n, 90)}\nSize\nSold\nLarge\nYes" for n in (1, 2, 3, 4)
    ]
    assert extract_page_texts(spark, pages) == expected


def test_unnamed_comments_and_changing_adverts_go_without_a_declared_article(spark):
    def around(seed: int, middle: str) -> str:
        remarks = (
            f"<div><p>{random_text(seed * 7 + at, 6)}</p></div>"
            for at in range(seed % 3)
        )
        advert, teaser = (random_text(seed + offset, 5) for offset in (500, 600))
        return f"<div>{advert}</div>{middle}<div>{''.join(remarks)}</div><div class=t>{teaser}"

    def in_one_box(blocks: list[str]) -> str:
        return f"<div>{render_body(blocks)}</div>"

    def title_apart(blocks: list[str]) -> str:
        paragraphs = "".join(f"<p class=x>{block}</p>" for block in blocks[2:])
        return f"<div><div class=a>{render_body(blocks[:2])}</div><div class=b>{paragraphs}</div></div>"

    def continued(blocks: list[str]) -> str:
        return f"<section>{render_body(blocks[:-1])}</section><section><p>{blocks[-1]}</section>"

    def continued_loosely(blocks: list[str]) -> str:
        start = render_body(blocks[:1]) + "<br>".join(blocks[1:-1])
        return f"<section>{start}</section><section>{blocks[-1]}</section>"

    articles = {
        n: [random_text(n, 5), *(random_text(n * 100 + at, 30) for at in range(5))]
        for n in range(9)
    }
    sites = (in_one_box, title_apart, continued, continued_loosely)
    pages = [
        (f"//{s.__name__}", around(n, s(each)))
        for s in sites
        for n, each in articles.items()
    ]
    assert extract_page_texts(spark, pages) == [
        "\n".join(each) for each in articles.values()
    ] * len(sites)


def test_importances_equal_entropies_worked_out_page_by_page(spark):
    pages = [
        render_non_semantic_page(make_article(seed), seed) for seed in range(1, 13)
    ]
    styles, holders = Counter(), Counter()
    for page in map(PageTree, pages):
        styles.update((node.path, tuple(node.style)) for node in page.nodes)
        holders.update({(node.path, text) for node, text in page.blocks})

    def novelty(blocks: dict) -> float:
        spread = sum(len(text) * log(n, len(pages)) for (_, text), n in blocks.items())
        return 1 - spread / sum(len(text) for _, text in blocks) if blocks else 0

    tree = build_style_tree(
        spark.createDataFrame([(0, "//a", page) for page in pages * 2], PAGE_SCHEMA)
    )
    nodes = tree.collect()
    assert {node.path for node in nodes} == {path for path, _ in styles}
    for node in nodes:
        counts = [n for (path, _), n in styles.items() if path == node.path]
        entropy = -sum(
            n / sum(counts) * log(n / sum(counts), sum(counts)) for n in counts
        )
        own = {key: n for key, n in holders.items() if key[0] == node.path}
        assert (node.pages, node.styles) == (sum(counts), len(counts))
        assert node.presentation == pytest.approx(entropy, abs=1e-9)
        assert node.content == pytest.approx(
            min(novelty(own) / novelty(holders), 1), abs=1e-9
        )


def extract_text_by_markup(markup: str | None) -> str:
    inner = "".join(re.findall(r"(?s)<article>(.*)</article>", markup or ""))
    blocks = (
        " ".join(html.unescape(part).split()) for part in re.split(r"<[^>]*>", inner)
    )
    return "\n".join(filter(None, blocks))


def test_the_shared_pages_give_exactly_their_articles(spark, data_dir):
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    found = {
        row.page_id: (row.text, row.n_chars)
        for row in main_texts(spark, data_dir).collect()
    }
    assert found == {
        p["page_id"]: (text := extract_text_by_markup(p["html"]), len(text))
        for p in pages
    }


def test_the_tree_finds_the_same_articles_when_no_markup_names_anything(
    spark, data_dir
):
    def nameless(markup: str | None) -> str:
        return re.sub(
            r"<(/?)(?:nav|article|footer|div)\b[^>]*>", r"<\1div>", markup or ""
        )

    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    bare = [(page["url"], nameless(page["html"])) for page in pages]
    nodes = (node for _, markup in bare for node in PageTree(markup).nodes)
    assert not any(node.is_furniture or node.in_article for node in nodes)
    assert extract_page_texts(spark, bare) == [
        extract_text_by_markup(page["html"]) for page in pages
    ]


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<p>a<b>b</b> \n c&amp;&lt;p&gt;&#x41;&nbsp;d<br>e<p>f",
            ["ab c&<p>A d", "e", "f"],
        ),
        ('<title>t</title><script>"</p>"</script><style>p{}</style><!-- c -->x', ["x"]),
        (
            "<p hidden>a<p>b<i style='display: none'>c</i><noscript><p>d</noscript>e",
            ["be"],
        ),
        ("<ul class=menu><li>a<li>b</ul></div></b><li>c<li>d", ["c", "d"]),
        (
            "<pre><span class=comment># kept</span></pre><p class=download>a",
            ["# kept", "a"],
        ),
        ("<h2 id=cookies>Baking</h2><p id=cookies>Accept them", ["Baking"]),
        (
            "<article class=comments-open><h1>T</h1></article><div id=comments>Longer",
            ["T"],
        ),
        ("<div class=sidebar-left><main>a</main><div class=sidebar>Longer", ["a"]),
        ("1 < 2 <![x y]> &#" + "9" * 5000 + "; <script>never closed", ["1 < 2 \ufffd"]),
    ],
)
def test_blocks_of_awkward_markup(markup, expected):
    assert extract_content_blocks(markup) == expected


@given(
    st.lists(
        st.sampled_from(
            [" ", *"< > </ <! <![ <? -- & &# ; = ' / p div a br svg".split()]
        )
    )
)
@settings(max_examples=500, deadline=None)
def test_no_markup_breaks_the_parser(pieces):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_content_blocks("".join(pieces))
    )


def test_odd_rows(spark):
    long = random_text(1, 200_000)
    deep = "<div>" * 5000 + "deep"
    rows = [
        (1, None, None),
        (2, "//a", ""),
        (None, "no host", "plain"),
        (None, None, "other"),
    ]
    rows += [(3, "//a", f"<p>{long}")] * 2 + [(3, "//b", deep)]
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    pages = pages.selectExpr("*", "1 AS text", "2 AS site")
    found = extract_main_text(pages).collect()
    assert sorted(row.text for row in found) == [
        "",
        "",
        "deep",
        "other",
        "plain",
        long,
        long,
    ]
    assert preserves_conflicting_columns(found) and {row.site for row in found} == {2}
    assert extract_main_text(pages.limit(0)).collect() == []
