"""Test main-text extraction on small sites with known articles."""

import html
import re

from dockwatch.llm import queries
from dockwatch.llm.site_templates import extract_main_text
from tests.llm.support import (
    make_df,
    sample_rows,
    sorted_rows,
    with_conflicting_columns,
)


def _extract(spark, rows: list[tuple]) -> list:
    pages = with_conflicting_columns(
        make_df(spark, rows, "page_id bigint, url string, html string")
    )
    return extract_main_text(pages).collect()


def _extract_texts(spark, pages: list[tuple]) -> list[str]:
    return [
        row.text
        for row in sorted(_extract(spark, [(n, *p) for n, p in enumerate(pages)]))
    ]


def _plain_page(content: str) -> str:
    """Build a page with no semantic markup to identify its main content."""
    header = (
        f"<div data-page='{content}'><div>The Daily Spoke</div><p>All about bikes</div>"
    )
    return f"<body>{header}<div><p>{content}<div>Write to us</div></div></body>"


def test_removes_repeated_subtrees_only_within_same_host(spark):
    urls = [
        "http://spoke.test/1",
        "https://SPOKE.test:81/2?x",
        "//me@spoke.test",
        "http://b.test",
    ]
    pages = [(url, _plain_page(f"Story {n}")) for n, url in enumerate([*urls, None])]
    full_texts = [
        f"The Daily Spoke All about bikes Story {n} Write to us" for n in (3, 4)
    ]
    assert _extract_texts(spark, pages) == [
        "Story 0",
        "Story 1",
        "Story 2",
        *full_texts,
    ]


def test_duplicates_and_quotations_are_not_treated_as_boilerplate(spark):
    duplicate_pages = [
        (f"http://copies.test/{n}", "<div>One page</div>") for n in range(12)
    ]
    article = "<article><h1>Again</h1><p>Published twelve times</p></article>"
    mirrored_pages = [
        (f"http://mirror.test/{n}", f"<div>Offer {n}</div>{article}") for n in range(12)
    ]
    quote = ["", "<p>A common saying</p>"]
    news_pages = [
        (
            f"http://news.test/{n}",
            f"<article><p>The story of day {n}{quote[n % 2]}<p>Sign up",
        )
        for n in range(12)
    ]
    assert _extract_texts(spark, duplicate_pages + mirrored_pages + news_pages) == [
        *["One page"] * 12,
        *["Again Published twelve times"] * 12,
        *[f"The story of day {n}" + " A common saying" * (n % 2) for n in range(12)],
    ]


def test_extracts_text_from_single_page_markup(spark):
    cases = {
        "<title>T</title><script>a='</p>'</script><STYLE>p{}</STYLE><!-- <p>x --><p>y": "y",
        "<p> a\n\t<b>b</b>c<br>d&nbsp;&amp;lt; &#233;&euro; </p><p>e": "a bc d &lt; é€ e",
        "<p title='a>b'>1 < 2</span></div><p>3 <i": "1 < 2 3",
        "<header>H</header><nav>N</nav><main>M</main><aside>A</aside><footer>F</footer>": "M",
        "<div>Out</div><article><header><h1>T</h1></header>B<form>F</form></article>": "T B",
        "<article>A<div class='ad-slot'>X</div><section id=comments><article>C</article>": "A",
        "<div class='has-sidebar'><p>Kept<span class=ad>X<span>Y</span>Z</span><p hidden>H": "Kept",
        "<article class='post category-cookies'>Recipe</article>": "Recipe",
        "<form id=page><nav>N</nav><article>Wrapped</article></form>": "Wrapped",
        "<ul><li><a href=/>Home</a><li><a>News</a></ul><p>See <a>this</a> one": "See this one",
        "<table><tr><td>a<td>b<tr><td>c</table>": "a b c",
        "<div>" * 30_000 + "deep" + "</div>" * 5: "deep",
        "<p>long</p>" * 50_000: " ".join(["long"] * 50_000),
    }
    assert _extract_texts(spark, [(None, markup) for markup in cases]) == list(
        cases.values()
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    page = (1, "http://a.test", "<p>\U0001f6b2é")
    rows = [page, page, (None, "http://a.test", None), (1, "no address", "")]
    actual = [row[:4] for row in _extract(spark, rows)]
    expected_row = (*page[:2], "\U0001f6b2é", 2)
    assert sorted_rows(actual) == sorted_rows(
        [expected_row, expected_row, (*rows[2][:2], "", 0), (*rows[3], 0)]
    )
    assert _extract(spark, []) == []


def test_job_extracts_articles_from_sample_data(spark, sample_data):
    expected = []
    for page_id, url, markup in sample_rows(
        sample_data, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    actual = queries.page_texts(spark, sample_data).collect()
    assert sorted_rows(row[:4] for row in actual) == sorted_rows(expected)
    assert any(row.n_template_blocks for row in actual)
