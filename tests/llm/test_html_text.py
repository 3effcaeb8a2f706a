"""Tests for HTML-to-text rendering. The pages are synthetic and many are deliberately malformed."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardloom.llm.html_text import extract_text, render
from cardloom.llm.queries import page_texts
from cardloom.sources.tables import table_path
from tests.comparing import index_by_key
from tests.llm.made_up import with_clashing_columns
from tests.made_up import make_df

LAYOUT_CASES = {
    "<h1>Title</h1>a  b\n<b> c</b>d<div>e</div><div>f<br>g<br><br>h</div>": (
        "Title\n\na b cd\ne\nf\ng\n\nh"
    ),
    "<p>one<p>two<div>three</div>four</p>five": "one\n\ntwo\n\nthree\nfour\n\nfive",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><p>f</ul>g": (
        "* a\n* b\n  9. c\n     d\n  10. e\n\n* f\n\ng"
    ),
    "<ol reversed><li>a<li value=7>b<li>c</ol>": "3. a\n7. b\n6. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<pre>\n  a\n\n\tb</pre> c": "  a\n\n\tb\n\nc",
    "a &lt;b&gt; &amp;amp; &copy &#x1F600;&nbsp;1 < 2": "a <b> &amp; © 😀 1 < 2",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<a title='x>y'>a</a><button>b</button><button>c</button>": "a b c",
    "<table><caption>Costs<tr><th>Name<th>Mana<tr><td>Owl<td align=right>3</table>after": (
        "Costs\nName  Mana\nOwl      3\n\nafter"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<tr><td>日本<td>d<br>e<td>f": (
        "a     wide cell\n      b  c\n日本  d  f\n      e"
    ),
    "<table>stray<tr><td>a<td><table><td>b<td>c<tr><td>dd</table><td>e</table>": (
        "stray\na  b   c  e\n   dd"
    ),
}

HIDDEN_HTML = [
    '<script>var t = "</p><b>x";</script><style>p {color: red}</style><!-- <p>x -->',
    "<template><p>x</template><noscript><p>x</noscript><iframe>x</iframe><dialog>x</dialog>",
    "<span hidden>x<b>x</b></span><span style='DISPLAY : None'>x</span>",
    "<span style='visibility:hidden'>x</span><input type=hidden value=x><?x x?><![if x]>",
    "<style>/* c */ .ad, #top {display:none}</style><i class='b ad'>x</i><i id=top>x</i>",
    "<svg><title>x</title><defs/></svg>",
]


@pytest.mark.parametrize(("page", "text"), LAYOUT_CASES.items())
def test_renders_expected_layout(page, text):
    assert render(page)[1] == text


@pytest.mark.parametrize("hidden", HIDDEN_HTML)
def test_omits_hidden_content(hidden):
    assert render(f"a{hidden}b") == (None, "ab")


@pytest.mark.parametrize(
    ("sheet", "is_shown"),
    [
        ("<style media=print>.tab{display:none}", True),
        ("<style media='print, screen'>.tab{display:none}", False),
        ("<template><style>.tab{display:none}</style></template><style>", True),
        ("<style>.tab{display:none} .tab.active{display:block}", True),
        ("<style>.tab.active{display:block} .tab{display:none}", True),
        ("<style>.tab{display:none} .active{display:block}", True),
        ("<style>.active{display:block} .tab{display:none}", False),
        ("<style>.tab{display:none !important} #one{display:block}", False),
        ("<style>.tab.other, div.tab, [role=x], .TAB, {display:none}", True),
        ("<style>NAV{display:none}", False),
        ("<style>[role='menu'] > *{display:none}", False),
        ("<style>body.wide nav p{display:none}", False),
        ("<style>body > p, p nav{display:none}", True),
        ("<style>p{display:none} p:first-child{display:block}", True),
        ("<style>p:last-child, i + p, p::after, p:not(.a, .tab){display:none}", True),
        ("<style>p{display:none} nav:hover p{display:block}", False),
        ("<style>@media screen{p{display:none}}", False),
        ("<style>@media (max-width:9px){p{display:none}}", True),
        ("<style>p{display:none} @media (min-width:9px){p{display:block}}", True),
        ("<style>p{display:none} @media print{p{display:block}}", False),
        ("<style>html{visibility:hidden} p{visibility:visible}", True),
        ("<body hidden><style>", False),
        ("<body hidden><style>body{display:block}", True),
    ],
)
def test_css_visibility_matches_browser_behavior(sheet, is_shown):
    page = f"{sheet}</style><body class=wide><nav role=menu><p id=one class='active tab'>Text<p>"
    assert render(page)[1] == "Text" * is_shown


def test_columns_align_after_wide_cells_and_large_colspans():
    wide_cell_text = render(f"<table><tr><td>{'a' * 500}<td>b<tr><td>c<td>d")[1]
    colspan_text = render(f"<table><tr><td colspan=200>a<td>b<tr>{'<td>c' * 200}<td>d")[
        1
    ]
    assert list(map(len, f"{wide_cell_text}\n{colspan_text}".split("\n"))) == [
        503,
        503,
        601,
        601,
    ]


@pytest.mark.parametrize(
    "opening", ["<ul><li>", "<table><td>", "<td colspan=1000>", "<dl><dd>"]
)
def test_pathological_layout_preserves_words_with_bounded_output(opening):
    page = "<table><td>" + f"{opening}x " * 30_000
    text = render(page)[1]
    assert text.replace("*", "").split() == ["x"] * 30_000 and len(text) < len(page)


def test_renders_exact_layout_without_size_limit():
    assert render("<ul><li>x" * 1500, math.inf)[1].endswith("\n" + "  " * 1499 + "* x")


def test_implied_end_tags_close_hidden_elements():
    page = """<head><title> My  page </title><p hidden>x<p>a<ul><li hidden>x<li>b</ul>
        <table><tr hidden><td>x<tr><td hidden>x<td>c</table><details><summary>d</summary>x</details>
        <style>@media print {.on {display:none}}</style><div class=on aria-hidden=true>e</div>
        <div style=visibility:hidden>x<i style=visibility:visible>f"""
    title, text = render(page)
    assert (title, text.split()) == ("My page", ["a", "*", "b", "c", "d", "e", "f"])


_TAGS = "p div b a li ul ol table tr td th tbody caption pre h1 dd br select option body".split()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            ["{}", *(f"<{end}{tag}>" for tag in _TAGS for end in ("", "/"))]
        )
    )
)
def test_visible_tags_never_drop_or_duplicate_text(parts):
    words = [f"w{i}w" for i in range(len(parts))]
    page = "".join(part.format("") + word for part, word in zip(parts, words))
    assert sorted(re.findall(r"w\d+w", render(page)[1])) == sorted(words)


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<table><td>", "<ul><li>", "<table><tbody>"]
)
def test_very_deep_nesting_keeps_all_text(opening):
    assert render(f"{opening}x " * 3000)[1].count("x") == 3000


@pytest.mark.parametrize("wrapper", ["<font>", "<span>", "<div>"])
@pytest.mark.parametrize("depth", [127, 128, 20_000])
def test_nesting_depth_does_not_affect_tables_lists_or_hidden_elements(wrapper, depth):
    page = "<table><tr><td>A<td>B</table><div hidden><p>unseen</div><ol><li>c<ul><li>d</ol>"
    assert render(wrapper * depth + page)[1] == "A  B\n\n1. c\n   * d"


@pytest.mark.parametrize("unclosed", ["<a ", "<!--", '<a b="', "<script>", "<"])
def test_parses_unclosed_markup_in_single_pass(unclosed):
    assert render("a&#" + "9" * 5000 + unclosed * 100_000)[1].startswith("a�")


def test_null_and_empty_pages_return_empty_text(spark):
    rows = [(None,), ("",), *[("<title></title>plain",)] * 2]
    pages = with_clashing_columns(make_df(spark, rows, "html string"))
    actual = [tuple(row[0]) for row in pages.select(extract_text("html")).collect()]
    assert actual == [(None, ""), (None, ""), ("", "plain"), ("", "plain")]
    assert pages.limit(0).select(extract_text("html")).collect() == []


def test_sample_pages_preserve_visible_words_and_line_breaks(spark, data_dir):
    actual = index_by_key(page_texts(spark, data_dir), "page_id", "text")
    for page in pq.read_table(table_path(data_dir, "pages")).to_pylist():
        body = page["html"].partition("<body>")[2].replace("<li>", " * ")
        assert (
            actual[page["page_id"]].split()
            == html.unescape(re.sub("<.*?>", " ", body)).split()
        )
        blocks = re.sub(
            r"</?(div|p|ul|li|nav|footer|main|article|h\d|br)\b.*?>", "\0", body
        )
        expected_lines = (
            line.split()
            for line in html.unescape(re.sub("<.*?>", "", blocks)).split("\0")
        )
        actual_lines = (line.split() for line in actual[page["page_id"]].split("\n"))
        assert list(filter(None, actual_lines)) == list(filter(None, expected_lines))
