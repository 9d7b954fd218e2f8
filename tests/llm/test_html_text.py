"""Tests for HTML parsing and text rendering, using synthetic pages."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.html_text import extract_text
from riskloom.llm.html_text.layout import render
from riskloom.llm.html_text.tree import parse
from tests.llm.support import read_stored_rows, with_clashing_columns
from tests.support import assert_same_rows, get_data_folder, collect_sorted_rows

SOUP_TAGS = "b p div ul ol li table tr td th caption tbody pre h1 dd br a".split()


def render_page_text(html):
    return render(parse(html).root)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<h1>A</h1><p> b\n <b>c</b>d <p>e<div>f</div><div>g</div>",
            "A\n\nb cd\n\ne\n\nf\ng",
        ),
        ("a<br>b<br><br> c</br>d</p>e", "a\nb\n\nc\nd\n\ne"),
        (
            "1 < 2 &amp;&nbsp;&#x41;&copy <!-- x --> <a href='>' title=\"<\">y</a>",
            "1 < 2 & A© y",
        ),
        (
            "<script>a='</p>'</script><style>b{}</style><title>c</title><template><p>d</template>e",
            "e",
        ),
        ("<p hidden>a<p style='color:red; DISPLAY: none'>b<p>c<dialog>d</dialog>", "c"),
        ("<div style=visibility:hidden>a<i style=visibility:visible>b</i></div>", "b"),
        (
            "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
            "a\nc\nd",
        ),
        (
            "a<span style=display:block>b</span><div style=display:inline>c</div>d",
            "a\nb\ncd",
        ),
        ("x<pre>\na  b\n\n c</pre>y", "x\n\na  b\n\n c\n\ny"),
        (
            "<ul><li>a<br>b<ol start=9><li>c<li hidden>-<li>d</ol><li>e</ul>f",
            "- a\n  b\n  9. c\n  10. d\n- e\n\nf",
        ),
        ("<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>", "a\n  b\nc\n\n  d"),
        (
            "<table><th>Name<th>N<tr><td>a<td>100<td>!<tr><td><td>2</table>",
            "Name  N\na     100  !\n      2",
        ),
        (
            "<table><caption>T</caption>stray<tr><td rowspan=2>a<td>b<br>bb<td>c"
            "<tr><td colspan=2>d<td>e</table>",
            "T\nstray\na  b   c\n   bb\n   d      e",
        ),
        (
            "<table><tr><td>a<td><table><td>b<td>c<tr><td>dd</table><td>e</table>",
            "a  b   c  e\n   dd",
        ),
        ("<table><tr hidden><td>a<tr><td hidden>b<td>c</div></table><td>d", "c\n\nd"),
        ("<svg><title/><path/></svg>a<div/>b<b unclosed", "a\nb"),
    ],
)
def test_layout(page, text):
    assert render_page_text(page) == text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [fmt.format(tag) for tag in SOUP_TAGS for fmt in ("<{}>", "</{}>")]
        )
    )
)
def test_tag_soup_renders_each_visible_word_exactly_once(tags):
    html = "".join(f"{tag} w{index} " for index, tag in enumerate(tags))
    assert sorted(map(int, re.findall(r"w(\d+)", render_page_text(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "piece", ["<div>w", "<table><td>w", "<ul><li>w", "<a b='", "<!--", "<", "&#11", "1"]
)
def test_pathological_html_renders_in_linear_time(piece):
    start_time = time.process_time()
    assert (
        render_page_text("&#" + piece * 20_000).count("w") == piece.count("w") * 20_000
    )
    assert time.process_time() - start_time < 20


def test_handles_edge_case_rows_and_column_collisions(table):
    cases = [("<title> A\n&amp; B</title>x", "A & B", "x")] * 2 + [
        ("", None, ""),
        (None, None, None),
    ]
    pages_df = with_clashing_columns(table("html string", [case[0] for case in cases]))
    assert_same_rows(
        collect_sorted_rows(extract_text(pages_df), "html", "title", "text"), cases
    )
    assert extract_text(table("html string", [])).collect() == []


def test_page_texts_keeps_paragraphs_and_strips_scripts(spark):
    texts = dict(
        collect_sorted_rows(
            queries.page_texts(spark, get_data_folder("sf0.001")), "page_id", "text"
        )
    )
    for page_id, html in read_stored_rows("pages", "page_id", "html"):
        paragraphs = {
            " ".join(match.split()) for match in re.findall(r"<p>([^<&]+)</p>", html)
        }
        assert paragraphs <= set(texts[page_id].split("\n\n"))
        assert "track(" not in texts[page_id]
