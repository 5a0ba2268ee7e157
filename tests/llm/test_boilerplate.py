from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.support import documents, random_text
from tests.support import explain_plan, sorted_tuples
from tremorlake.llm.boilerplate import extract_main_text, suffix_array

PAGES_SCHEMA = "page_id long, url string, html string"


def make_site_pages(
    host: str, n_pages: int, use_article_tag: bool, first_id: int
) -> list[tuple[int, str, str, str]]:
    """Generate pages and their expected main text. Boilerplate is detectable only by repetition, not by markup."""
    rng, pages = random.Random(host), []
    banner, notice, footer, quote, *ads = (random_text(rng, 25) for _ in range(7))
    for page_index in range(n_pages):
        title = random_text(rng, 4)
        body = [
            random_text(rng, 9),
            random_text(rng, 9),
            quote if page_index % 4 == 0 else "Short.",
            random_text(rng, 12),
        ]
        first, *rest = (f"<p>{paragraph}</p>" for paragraph in body)
        comments = "".join(
            f"<div><b>Reader {n}</b><p>{random_text(rng, 30)}</div>"
            for n in range(page_index % 3)
        )
        tag = "article" if use_article_tag else "div"
        html = (
            f"<body><div class=a><p>{banner}<p>{ads[page_index % 3]}</div>"
            f"<{tag} class=b><h1>{title}</h1>{first}<p>{notice}</p><div>{ads[page_index % 2]}</div>"
            f"{''.join(rest)}</{tag}><div class=c>{comments}</div><div class=d>Page {page_index}: {footer}</div>"
        )
        pages.append(
            (
                first_id + page_index,
                f"https://{host}/{page_index}",
                html,
                "\n\n".join([title, *body]),
            )
        )
    return pages


@pytest.mark.parametrize("part_bytes", [1_000, 9_000, 1 << 20])
def test_removes_blocks_repeated_within_host_for_any_part_size(spark, part_bytes):
    pages = make_site_pages("a.example", 40, False, 0) + make_site_pages(
        "b.example", 12, True, 100
    )
    result = extract_main_text(
        documents(spark, [page[:3] for page in pages], PAGES_SCHEMA),
        part_bytes=part_bytes,
    )
    assert sorted_tuples(result, "page_id", "text") == [
        (page[0], page[3]) for page in pages
    ]
    assert sorted_tuples(result, "page_id", "repeated_blocks") == [
        (page[0], 5 + (page[0] % 4 == 0)) for page in pages
    ]


def test_parses_each_page_once(spark, tmp_path):
    documents(
        spark,
        [page[:3] for page in make_site_pages("a.example", 9, True, 0)],
        PAGES_SCHEMA,
    ).write.parquet(str(tmp_path / "pages"))
    result = extract_main_text(spark.read.parquet(str(tmp_path / "pages")))
    result.collect()
    assert (
        explain_plan(result).split("== Initial Plan ==")[0].count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
def test_suffix_array_is_sorted_and_equal_prefixes_share_rank(depth):
    tokens = np.random.default_rng(depth).integers(0, 2, 500).astype(np.uint64)
    order, ranks = suffix_array(tokens, depth)
    prefixes = [tokens[start : start + depth].tolist() for start in order]
    assert sorted(order) == list(range(500)) and prefixes == sorted(prefixes)
    assert (np.diff(ranks) == 0).tolist() == [
        a == b for a, b in zip(prefixes, prefixes[1:], strict=False)
    ]


SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "plain 1 < 2": "plain 1 < 2",
    "<p>a&amp;lt;b &#x1F600;&nbsp;\n c<b>d</b><br>e<P title='>'>f": "a&lt;b 😀 cd e\n\nf",
    "<title>t</title><script>x='</p>'</script><!-- <p>c --><style>p{}</style><p>kept<script>never closed": "kept",
    "<header>Site</header><nav><a href=/>Home</a></nav><p>kept</p><aside>s</aside><footer>f</footer>": "kept",
    "<div class='has-sidebar'><p>kept <span class=ad>buy <span>it</span> now</span>too<div id=comments>c": "kept too",
    "<p>out<article><header><h1>T</h1>me</header><ul><li>a<li>b</ul><form>Mail<input></form></article>": "T\n\na\n\nb",
    "<form><h1>T</h1><p>In a form<button>Go</button><p hidden>h<p style='display: none'>n": "T\n\nIn a form",
    "<main><article><h1>T</h1><p>See <a href=x>this</a></article><article>A longer teaser</article>": "T\n\nSee this",
    f"a&#{'9' * 5_000};": "a\ufffd",
    "<article></article><div class=ad>Buy</div>": "",
    "<div>" * 20_000 + "deep" + "</span></p>" * 20_000: "deep",
    "<p>" + "long " * 300_000: " ".join(["long"] * 300_000),
}


def test_handles_edge_case_pages(spark):
    rows = [
        (page_id, None if page_id % 2 else "no host/", html)
        for page_id, html in enumerate(SINGLE_PAGE_CASES)
    ]
    result = extract_main_text(
        documents(spark, [*rows, rows[2], (None, "", "<p>no id")], PAGES_SCHEMA)
    )
    expected = list(enumerate(SINGLE_PAGE_CASES.values()))
    assert sorted_tuples(result, "page_id", "text") == [
        (None, "no id"),
        *sorted([*expected, expected[2]]),
    ]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_preserves_text_of_duplicate_articles(spark, tag):
    text = random_text(random.Random(0), 80)
    rows = [
        (n, "http://a.example/", f"<nav>{n}</nav><{tag}><p>{text}</p></{tag}>")
        for n in range(8)
    ]
    assert {
        row.text
        for row in extract_main_text(documents(spark, rows, PAGES_SCHEMA)).collect()
    } == {text}
