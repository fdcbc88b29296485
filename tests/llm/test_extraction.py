"""Test that main-text extraction removes boilerplate and preserves article text. All pages are synthetic."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytotally.llm.alignment import longest_common_subsequence
from cytotally.llm.extraction import extract_main_text
from cytotally.llm.page_lines import CHROME, extract_text_blocks
from cytotally.workspace import create_local_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

SEQUENCE_STRATEGY = st.lists(st.integers(0, 4), max_size=14)


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_table(spark, rows, "page_id long, url string, html string")
    )


def make_non_semantic_page(section, *paragraphs):
    """Build an HTML page with no semantic markup to distinguish boilerplate from content."""
    article = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<div>Daily Example</div><div>More from {section}</div>{article}<p>All rights reserved."


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    ours=SEQUENCE_STRATEGY,
    theirs=SEQUENCE_STRATEGY,
    table_cells=st.sampled_from([1, 1000]),
)
def test_alignment_is_longest_common_subsequence(ours, theirs, table_cells):
    @cache
    def lcs_length(i, j):
        if not i or not j:
            return 0
        return max(
            lcs_length(i - 1, j),
            lcs_length(i, j - 1),
            lcs_length(i - 1, j - 1) + (ours[i - 1] == theirs[j - 1]),
        )

    indices = longest_common_subsequence(
        np.array(ours, int), np.array(theirs, int), table_cells
    )
    remaining = iter(theirs)
    assert indices == sorted(set(indices)) and all(
        ours[index] in remaining for index in indices
    )
    assert len(indices) == lcs_length(len(ours), len(theirs))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;lt; b&#33;\n\t c&nbsp;d <b>bo</b>ld", ["a &lt; b! c d bold"]),
        (
            '<title>t</title><script>x = "</p>"</script><style>p {}</style><!-- <p>no --><P title="a>b">yes',
            ["yes"],
        ),
        ("<p>1 < 2 <3<p><b>open<br>next", ["1 < 2 <3", "open", "next"]),
        (
            "<nav><ul><li>a<li>b</ul></nav><div class='top-ad'>buy</div><p>text<form>name</form><footer>c",
            ["text"],
        ),
        (
            "<p>outside<article><header><h1>title</h1></header>in<div id=comments><p>me too</div>",
            ["title", "in"],
        ),
        (
            "<form><div class=menu-open><main><p>one<span class=ad> buy</span> <i class=comment>line",
            ["one line"],
        ),
        (
            "<main><p>text</p><aside><article>teaser</article></aside></main><div>outside</div>",
            ["text"],
        ),
        (
            "<div class='has-sidebar'><h2 id=comments>On comments</h2><p hidden>no<p>yes</div>",
            ["On comments", "yes"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>see <a href=/b>this link</a>",
            ["see this link"],
        ),
        (
            "<ul><li class=ad>no<li>yes</ul></span><svg/>too<script>never closed",
            ["yes", "too"],
        ),
        ("<p>&#" + "0" * 5000 + "65;" + "<b>" * 50_000 + "<a href='" * 20_000, ["A"]),
    ],
    ids=range(11),
)
def test_text_blocks_match_browser_rendering(html, expected):
    assert [
        text for text, label in extract_text_blocks(html) if label != CHROME
    ] == expected


@pytest.mark.parametrize("block_size", [2, 512])
def test_page_diffing_removes_boilerplate_per_section(cluster_like, block_size):
    rows, expected = [], []

    def add_page(url, html, text):
        rows.append((len(rows), url, html))
        expected.append((len(expected), url, text))

    for section in ("sport", "weather"):
        for i in range(5):
            # One article quotes the footer in its body, and that line must be preserved.
            quoted_footer = ["All rights reserved."] * (i == 3)
            article = [
                f"Title of {section} {i}",
                *quoted_footer,
                f"Body of {section} {i}",
            ]
            add_page(
                f"https://News.example/{section}/{i}",
                make_non_semantic_page(section, *article),
                "\n".join(article),
            )
    add_page("http://news.example:80/sport/2?copy", rows[2][2], expected[2][2])
    add_page("https://news.example/sport/20", "<p>Not found", "Not found")
    for i in range(2):
        semantic_html = (
            f"<article><p>Story {i}<p>Both say this.</p><div>Share this</div></article>"
        )
        add_page(
            f"https://marked.example/{i}", semantic_html, f"Story {i}\nBoth say this."
        )
    add_page(
        "https://alone.example/sport/1", "<div>Daily Example</div>", "Daily Example"
    )
    assert_same_rows(
        extract_main_text(make_pages_df(cluster_like, rows), block_size), expected
    )


def test_handles_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(20_000)]
    rows = [
        (1, "https://a.example/1", None),
        (2, "https://a.example/2", ""),
        (3, None, "<p>no address"),
        (None, "no url at all", "plain text"),
        *[(5, "https://a.example/5", make_non_semantic_page("all", "repeated"))] * 2,
        (6, "https://a.example/6", make_non_semantic_page("all", *lines)),
        (7, "https://a.example/7", "<br>"),
    ]
    expected_texts = [
        "",
        "",
        "no address",
        "plain text",
        "repeated",
        "repeated",
        "\n".join(lines),
        "",
    ]
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows)),
        [(*row[:2], text) for row, text in zip(rows, expected_texts)],
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


@pytest.mark.parametrize("block_size", [2, 512])
def test_removes_boilerplate_from_long_runs_of_duplicate_pages(
    cluster_like, block_size
):
    pages = [
        (f"/sport/{i}", make_non_semantic_page("sport", f"Story {i}"), f"Story {i}")
        for i in range(5)
    ]
    for i in (0, 2):
        path, html, text = pages[i]
        pages += [(f"{path}?copy={copy_index}", html, text) for copy_index in range(36)]
        # Vary the menu length so the boilerplate lines have different positions in each duplicate.
        pages += [
            (f"{path}/{copy_index}", "<nav>Menu</nav>" * copy_index + html, text)
            for copy_index in range(12)
        ]
    paragraphs = ["Daily Example", "More from sport", "Story 2", "All rights reserved."]
    pages.append(
        (
            "/sport/1/marked",
            "<article><p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        )
    )
    rows = [
        (page_id, f"https://news.example{path}", html)
        for page_id, (path, html, _) in enumerate(pages)
    ]
    expected = [(*row[:2], text) for row, (_, _, text) in zip(rows, pages)]
    assert_same_rows(
        extract_main_text(make_pages_df(cluster_like, rows), block_size), expected
    )


def test_finds_reference_pages_across_runs_of_unrelated_pages(cluster_like):
    pages = []
    for i in range(3):
        # Only the second reference page shows that the quote is not boilerplate.
        article = [f"Story {i}", *["A quote"] * (i < 2)]
        pages.append(
            (
                f"/sport/{i}",
                make_non_semantic_page("sport", *article),
                "\n".join(article),
            )
        )
        for path in (f"/sport/{i}/{j}" for j in range(10)):
            pages.append((path, f"<p>{path} is gone", f"{path} is gone"))
    rows = [
        (page_id, f"https://news.example{path}", html)
        for page_id, (path, html, _) in enumerate(pages)
    ]
    expected = [(*row[:2], text) for row, (_, _, text) in zip(rows, pages)]
    assert_same_rows(
        extract_main_text(make_pages_df(cluster_like, rows), block_size=4), expected
    )
