"""Main text extraction recovers the exact article text from synthetic site templates."""

import math
import time
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import cluttered, generate_prose
from tests.support import collect_sorted
from yieldframe.llm.main_text import StyleTree
from yieldframe.llm.markup import Page
from yieldframe.operators import joins
from yieldframe.runtime import create_small_df

NON_SEMANTIC_TEMPLATE = """<body><div><div>Daily Example, the paper for everyone</div>
<div><a href=/>Home</a> <a href=/{n}>{n}</a></div></div>
<div><h1>{title}</h1><div>Please consider supporting our independent work with a small monthly gift.</div>{body}
</div><div><div>{legal}</div><div>Printed on {day}</div></div>"""
SEMANTIC_TEMPLATE = """<html><head><title>{title}</title><script>var p = "<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies {n}</div>
<div class="content with-sidebar"><main><article><header><h1>{title}</h1></header><div class=ad>Buy {n}</div>{body}
<form><label>Mail {n}</label><button>Go</button></form></article>
<section id="comments"><article><p>{chatter}</p></article></section></main><aside>{legal}</aside></div><footer>{day}"""
TABLE_LAYOUT_TEMPLATE = """<table><tr><td><a href=/a>News</a><br><a href=/b>Sport {n}</a><td><h2>{title}</h2>{body}<td>Weather on {day}
<tr><td>{legal}</table>"""
NON_SEMANTIC_COMMENTS_TEMPLATE = "<div><h1>{title}</h1>{body}</div><div><div><p>{remark}</div></div><div>{legal}</div>"
SEPARATE_HEADLINE_TEMPLATE = "<div class=a><div><h1>{title}</h1><div>{day}</div></div><div>{body}</div></div><div>Sale {n}</div>"


def make_site(
    host: str, template: str, count: int, first_id: int = 0
) -> tuple[list[tuple], list[tuple]]:
    """Return a site's page rows and the expected (page ID, main text) for each."""
    pages, expected = [], []
    for n in range(first_id, first_id + count):
        title, *paragraphs = (
            generate_prose(6 + 40 * bool(part), 10 * n + part)
            for part in range(3 + n % 4)
        )
        body = "".join(f"<p>{paragraph}" + "</p>" * (n % 2) for paragraph in paragraphs)
        boilerplate = {
            "legal": generate_prose(150, -1),
            "day": ("Monday", "Friday")[n % 2],
            "chatter": generate_prose(400, -n),
        }
        boilerplate["remark"] = generate_prose(200, -n - 1000)
        pages.append(
            (
                n,
                f"https://{host}/{n}?a=b",
                template.format(n=n, title=title, body=body, **boilerplate),
            )
        )
        expected.append((n, "\n".join([title, *paragraphs])))
    return pages, expected


def run_extraction(
    spark, pages: list[tuple], tree: StyleTree = StyleTree()
) -> list[tuple]:
    extracted = tree.extract(
        cluttered(
            create_small_df(spark, pages, "page_id bigint, url string, html string")
        )
    )
    rows = collect_sorted(extracted, "page_id", "text", "n_chars")
    assert all(len(text) == n_chars for _, text, n_chars in rows)
    return [row[:2] for row in rows]


def test_entropy_detects_site_templates_without_hints(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    (div_pages, div_articles), (table_pages, table_articles) = make_site(
        "soup.example", NON_SEMANTIC_TEMPLATE, 12
    ), make_site("tables.example", TABLE_LAYOUT_TEMPLATE, 12, 100)
    assert (
        run_extraction(spark, div_pages + table_pages, StyleTree(use_hints=False))
        == div_articles + table_articles
    )

    unique_host_pages = [
        (n, f"https://host{n}.example/", html) for n, _, html in div_pages
    ]
    assert all(
        "monthly gift" in text
        for _, text in run_extraction(
            spark, unique_host_pages, StyleTree(use_hints=False)
        )
    )


@pytest.mark.parametrize(
    "template",
    [NON_SEMANTIC_COMMENTS_TEMPLATE, SEPARATE_HEADLINE_TEMPLATE],
    ids=["unmarked comments", "headline apart"],
)
def test_removes_page_specific_text_outside_article(spark, template):
    pages, articles = make_site("plain.example", template, 10)
    assert run_extraction(spark, pages, StyleTree(use_hints=False)) == articles


def test_hints_remove_comments_and_handle_single_page_sites(spark):
    (pages, articles), (single_page, single_article) = make_site(
        "big.example", SEMANTIC_TEMPLATE, 8
    ), make_site("small.example", SEMANTIC_TEMPLATE, 1, 50)
    assert run_extraction(spark, pages + single_page) == articles + single_article


# Pairs of (template, expected article blocks). Placeholders are filled with different text on each page.
ARTICLES = {
    "sections of main": (
        "<main><section><p>{a}</section><section class=wide><p>{long}</section><section><p>{b}</section></main>",
        "{a}|{long}|{b}",
    ),
    "unmarked sections": (
        "<div><section><p>{a}</section><section><p>{long}</section><section><p>{b}</section></div>",
        "{a}|{long}|{b}",
    ),
    "wrapper with a telling class": (
        "<div class=content-sidebar-wrap><div class=post><h1>{a}</h1><p>{b}</div><div class=sidebar><p>{long}</div>"
        "</div><div class=promo><h1>Offer</h1><p>Buy</div>",
        "{a}|{b}",
    ),
    "linked headline": (
        "<article><header><h1><a href=/x>{a}</a></h1></header><h2><a href=#b>{b}</a></h2><p>{long}</article>",
        "{a}|{b}|{long}",
    ),
    "the same form in every article": (
        "<article><h1>{a}</h1><h2>Ingredients</h2><table><thead><tr><th>Item<th>Amount</thead><tr><td>Salt<td>{b}"
        "</table><section><h2>Method</h2><p>{long}</section><div><h3>More</h3><a href=/x>Older</a></div></article>",
        "{a}|Ingredients|Item|Amount|Salt|{b}|Method|{long}",
    ),
    "the same headings without marks": (
        "<div><h1>{a}</h1><h2>Method</h2><p>{long}<table><tr><th>Item<tr><td>{b}</table></div>",
        "{a}|Method|{long}|Item|{b}",
    ),
}


def test_extracts_complete_articles_regardless_of_site_size(spark):
    pages, expected = [], []
    for i, (template, blocks) in enumerate(ARTICLES.values()):
        for host in ["single", *["large"] * 12]:
            n = len(pages)
            texts = {
                "a": generate_prose(7, n),
                "b": generate_prose(12, n + 1000),
                "long": generate_prose(300, n + 2000),
            }
            markup = f"<nav><a href=/>Home</a></nav>{template}<footer>All rights reserved</footer>"
            pages.append((n, f"https://{host}{i}.example/{n}", markup.format(**texts)))
            expected.append((n, blocks.replace("|", "\n").format(**texts)))
    assert run_extraction(spark, pages) == expected


def test_branch_ties_break_by_document_order(spark):
    page = (
        1,
        "https://tie.example/",
        "<article><p>first text</article><article><p>other text</article>",
    )
    assert run_extraction(spark, [page]) == [(1, "first text")]


def reference_main_texts(pages: list[tuple], tree: StyleTree) -> list[tuple]:
    """Extract main texts using one merged in-memory tree, computing each entropy directly from its definition."""
    parsed = [Page(url.split("/")[2], markup) for _, url, markup in pages]
    nodes_by_key = defaultdict(list)
    text_occurrences = defaultdict(lambda: defaultdict(list))
    for page_index, page in enumerate(parsed):
        for node in page.nodes:
            nodes_by_key[node.key].append(node)
        for node_index, text in page.blocks:
            text_occurrences[page.nodes[node_index].key][text].append(page_index)

    def compute_node_stats(node) -> dict:
        count = len(nodes_by_key[node.key])
        styles = Counter(
            tuple(instance.children) for instance in nodes_by_key[node.key]
        )
        text_stats = [
            (
                len(text) * len(page_indices),
                math.log(len(set(page_indices)), max(count, 2)),
            )
            for text, page_indices in text_occurrences[node.key].items()
        ]
        n_chars = sum(size for size, _ in text_stats)
        style_entropy = (
            -sum(n / count * math.log(n / count, count) for n in styles.values())
            if count > 1
            else 1
        )
        return {
            **{
                "parent": node.parent,
                "tag": node.tag,
                "names": node.names,
                "pages": count,
                "styles": len(styles),
            },
            **{
                "chars": n_chars,
                "link_chars": sum(
                    instance.link_chars for instance in nodes_by_key[node.key]
                ),
            },
            "style_importance": style_entropy,
            "content_importance": 1
            - sum(size * entropy for size, entropy in text_stats) / max(n_chars, 1),
        }

    keep_masks = [
        tree.prune(list(map(compute_node_stats, page.nodes))) for page in parsed
    ]
    return [
        (row[0], "\n".join(t for node_index, t in page.blocks if mask[node_index]))
        for row, page, mask in zip(pages, parsed, keep_masks)
    ]


@pytest.mark.parametrize("tree", [StyleTree(), StyleTree(0.6, 0.95, use_hints=False)])
def test_distributed_tree_matches_reference_on_mixed_template_sites(spark, tree):
    templates = [
        NON_SEMANTIC_TEMPLATE,
        SEMANTIC_TEMPLATE,
        TABLE_LAYOUT_TEMPLATE,
        NON_SEMANTIC_COMMENTS_TEMPLATE,
        SEPARATE_HEADLINE_TEMPLATE,
    ] * 3
    pages = [
        page
        for n, template in enumerate(templates)
        for page in make_site(f"h{n % 4}.example", template, 1 + n % 6, 10 * n)[0]
    ]
    assert run_extraction(spark, pages, tree) == reference_main_texts(pages, tree)


def test_keeps_article_duplicated_across_site(spark):
    pages, articles = make_site("mirror.example", SEMANTIC_TEMPLATE, 2)
    assert (
        run_extraction(spark, pages[:1] * 60 + pages[1:])
        == articles[:1] * 60 + articles[1:]
    )


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>one <b>bo</b>ld\n\t&amp;&nbsp;&#x1F600; &lt;p&gt;<P>two<br/>three",
            ["one bold & 😀 <p>", "two", "three"],
        ),
        (
            "<p title='a > b'>1 < 2<!-- <p>no</p> --></p></div>tail<style>p{}",
            ["1 < 2", "tail"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><svg/>d<svg><text>no</text></svg>",
            ["a", "b", "c", "d"],
        ),
        (f"<!DOCTYPE html><?xml?>&#{'9' * 5000};<p class=\"cut", ["�"]),
    ],
)
def test_parses_malformed_html(markup, blocks):
    assert [text for _, text in Page("host", markup).blocks] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>", "</div>", "<a ", "<a b='", "<!--", "<script ", "<", "<p><b>x"]
)
def test_parses_pathological_html_in_linear_time(unit):
    start = time.process_time()
    Page("host", unit * 100_000)
    assert time.process_time() - start < 10


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(200_000, 1)
    pages = [
        *[
            (1, "https://a.example/", None),
            (2, "https://a.example/", ""),
            (3, "https://a.example/", "<nav>menu</nav>"),
        ],
        *[
            (4, None, "<p>no address</p>"),
            (5, "not a url", "plain text"),
            (None, "//b.example", "<p>no id</p>"),
        ],
        *[(6, "https://c.example/", f"<article><p>{long_text}</p></article>")] * 2,
        (7, "https://d.example/", "<div>" * 3000 + "deep"),
    ]
    assert run_extraction(spark, pages) == [
        *[
            (None, "no id"),
            (1, ""),
            (2, ""),
            (3, ""),
            (4, "no address"),
            (5, "plain text"),
        ],
        *[(6, long_text), (6, long_text), (7, "deep")],
    ]
    assert run_extraction(spark, []) == []
