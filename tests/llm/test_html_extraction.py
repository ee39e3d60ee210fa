"""Tests that the minimum cut is optimal and extracts complete articles. All pages here are synthetic."""

import html
import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from adtrail.llm import queries
from adtrail.llm.html_extraction import (
    PRIOR_WEIGHTS,
    extract_content_blocks,
    extract_main_text,
    fit_block_classifier,
)
from adtrail.llm.min_cut import source_side
from tests.llm.support import random_text, with_conflicting_columns
from tests.support import frame

PAGES_SCHEMA = "page_id long, url string, html string"
ONE, TWO, THREE, ASIDE = (
    random_text(seed, num_words) + "."
    for seed, num_words in enumerate([60, 50, 40, 30])
)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>' for word in ("home", "news", "about")
)

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article><header><h1>Title</h1></header>"
        f"<p>{ONE}<aside><p>{ASIDE}</aside><p>Yes<p>{TWO}<footer>Tags</footer></article>"
        f"<section id=comments><article><p>{ASIDE * 9}</article></section></main><footer><p>{ASIDE}</footer>",
        ["Title", ONE, "Yes", TWO],
    ),
    "class names": (
        f'<div class="page has-sidebar"><div class="cookieNotice">{ASIDE}</div><div class="post-body"><h2>Title</h2>'
        f'<div>{ONE}</div><div class="ad-slot">{ASIDE}</div><div>{TWO}</div><form><label>Mail</label></form></div>'
        f'<div id="sidebar"><div class="content"><p>{ASIDE}</p></div></div></div>',
        ["Title", ONE, TWO],
    ),
    "no hints at all": (
        f"<div><ul>{LINKS}</ul></div><div>We use cookies on this site, like all others.</div><div><h1>Title</h1>"
        f"<div><p>{ONE}<p>Yes<p>{TWO}<ul><li>one<li>two</ul><p>{THREE}</div></div>"
        f"<div><h3>More</h3><ul>{LINKS}</ul></div><div><div><a href=/u>ann</a></div><div><p>{ASIDE}</div></div>",
        ["Title", ONE, "Yes", TWO, "one", "two", THREE],
    ),
    "a title above the article, its comments and a sidebar": (
        f"<div><h1>Title</h1><div><p>{ONE}<p>{TWO}</div><div><div><a href=/u>ann</a><p>{ASIDE * 4}</div></div>"
        f"<div><p>{ASIDE}<ul>{LINKS}</ul></div></div>",
        ["Title", ONE, TWO],
    ),
    "a table inside a form": (
        f"<form><table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1><p>{ONE}<p>{TWO}<tr><td>(c) someone</table></form>",
        ["Title", ONE, TWO],
    ),
    "bare text in a table cell": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{ONE}<br><br>{TWO}<td>Buy this now.<tr><td>(c) someone</table>",
        [f"{ONE} {TWO}"],
    ),
    "an article in several parts": (
        f"<div><ul>{LINKS}</ul></div><div><div><p>{ONE}<p>{TWO}</div><div class=ad>{ASIDE}</div><div><p>{THREE}<p>Yes"
        f"</div></div><div>(c) someone</div>",
        [ONE, TWO, THREE, "Yes"],
    ),
    "a lone link stays and a list of links goes": (
        f"<article><p>{ONE}<p><a href=/x>source</a><p>{TWO}<ul>{LINKS}</ul></article>",
        [ONE, "source", TWO],
    ),
    "entities, inline tags and unseen text": (
        '<title>T</title><style>p{}</style><article><script>x="</p>"</script><p>a&amp;b &lt;i&gt;\n&#233;  w<b>or</b>d'
        "<br>end<!-- c --><![if x]><span hidden>no</span></i></div><p style='display: none'>no</article>",
        ["a&b <i> é word end"],
    ),
    "only boilerplate": (f"<nav><ul>{LINKS}</ul></nav><footer><p>{ASIDE}</footer>", []),
    "a character number without end": (
        f"<article>a &#{'9' * 5000}; b</article>",
        ["a \ufffd b"],
    ),
    "no markup": (ONE, [ONE]),
}


@pytest.fixture(scope="module")
def fitted_weights(spark, sample_dir) -> list[float]:
    return fit_block_classifier(queries.read_corpus_table(spark, sample_dir, "pages"))


def test_min_cut_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        terminals = [rng.randint(-5, 5) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 4))
            for _ in range(rng.randrange(14))
        ]

        def cut_cost(labels):
            unary_cost = sum(
                abs(terminal)
                for terminal, label in zip(terminals, labels)
                if label != (terminal > 0)
            )
            return unary_cost + sum(
                weight for src, dst, weight in edges if labels[src] != labels[dst]
            ), sum(labels)

        assert cut_cost(source_side(terminals, edges)) == min(
            map(cut_cost, itertools.product([False, True], repeat=7))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_content_with_prior_and_fitted_weights(layout, fitted_weights):
    page, expected = LAYOUTS[layout]
    assert extract_content_blocks(page) == expected
    assert extract_content_blocks(page, fitted_weights) == expected


def test_handles_edge_case_rows(spark):
    long_html = "<article>" + "<p>word" * 30_000
    nested_html = "<div>" * 20_000 + ONE
    rows = [
        (0, "u", None),
        (1, None, ""),
        (None, "u", long_html),
        (3, "u", nested_html),
        (4, "u", ONE),
        (4, "u", ONE),
    ]
    pages = with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA))
    expected = [
        (*row[:2], blocks)
        for row, blocks in zip(rows, [[], [], ["word"] * 30_000, [ONE], [ONE], [ONE]])
    ]
    assert extract_main_text(pages, fit_block_classifier(pages)).collect() == expected


def test_handles_empty_input(spark):
    pages = frame(spark, [], PAGES_SCHEMA)
    assert fit_block_classifier(pages) == list(PRIOR_WEIGHTS.values())
    assert extract_main_text(pages).collect() == []


def test_extracts_article_text_from_sample_data(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(queries.page_texts(spark, sample_dir).collect()) == sorted(expected)
