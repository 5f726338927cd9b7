"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraudloom.llm.html.extraction import extract_text
from fraudloom.llm.html.layout import render
from fraudloom.llm.html.tree import parse
from fraudloom.llm.queries import page_texts
from tests.support import make_df, collect_rows

EXPECTED_TEXT_BY_HTML = {
    "<h1>T</h1>a <b>b</b>c\n  d<div>e</div><div><p>f</p></div>g": "T\n\na bc d\ne\n\nf\n\ng",
    "<p><b>one<br><p>two</b> three<br>four<br><br>five": "one\n\ntwo three\nfour\n\nfive",
    "<b>a<p>b</b>c</p>d</p>e</i>f</br>g": "a\n\nbc\n\nd\n\nef\ng",
    "1 < 2 &amp;&nbsp;&copy; &#x41;<!-- <p> --><a title='>'>x</a><?php ?>": "1 < 2 & © Ax",
    "<title>t</title><script>s='</p>'</script><style>p{}</style><template><p>x</template>y": "y",
    "<p hidden>a<p>b<span style='color:red; DISPLAY : none'>c</span><dialog>d</dialog>": "b",
    "<div style='visibility:hidden'>a<i style='visibility:visible'>b</i></div>": "b",
    "<i class='x ad'>a</i><i id=k class=ad>b</i><style>#k{display:inline}.ad{display:none}": "b",
    "<style>@media print{i{display:none}} b{display:block}</style><i>a</i><b>b</b>": "a\nb",
    "<details><summary>s</summary>a<p>b</details><details open>c</details>": "s\nc",
    "<span hidden><p>a</span>b<svg><title/><text>c</text></svg>": "bc",
    "<ul><li>a<br>b<ol start=9><li>c<li>d</ol><li>e</ul>f": "- a\n  b\n  9. c\n  10. d\n- e\n\nf",
    "<ol reversed><li>a<li hidden>x<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<ol type=a start=26><li>a<li>b<li value=0>c</ol>": "z. a\naa. b\n0. c",
    "<ol type=I start=1994><li>a<li type=i value=49>b<li value=4000>c": (
        "MCMXCIV. a\nxlix. b\n4000. c"
    ),
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>q</blockquote>": "a\n  b\nc\n\n  q",
    "a<pre>\n  x  <b>y</b>\n\n z</pre>b": "a\n\n  x  y\n\n z\n\nb",
    "<table><caption>c<tr><th>name<th>n<tr><td>漢<td>1<br>2</table>": "c\nname  n\n漢    1\n      2",
    "<table>o<td rowspan=2>a<td>bb<td>c<tr><td colspan=2>d</table><td>e": "o\na  bb  c\n   d\n\ne",
    "<table><tr><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f": "a  b   c  f\n   dd  e",
    "a<a href='never closed>b": "a",
}
STYLED_PAGE = """<nav class='top menu'><i>a</i><b class=ad><i id=k>b</i></b></nav>
    <i class=ad style='display:inline'>c</i><b class='ad wide'>d</b>"""
VISIBLE_TEXT_BY_CSS = {
    "b.ad {display:none}": "ac",
    ".wide.ad, NAV.side {display:none}": "abc",
    "nav i {display:none}": "cd",
    ".menu>i {display:none}": "bcd",
    "html body > * > .ad {display:none}": "acd",
    "nav i {display:none} i {display:inline}": "cd",
    "#k {display:inline} nav.top.menu i {display:none}": "bcd",
    "b {display:none} b {display:inline}": "abcd",
    ".ad {display:none}": "ac",
    ".ad {display:none !important; display:inline} b.ad.wide {display:inline}": "a",
    "nav:not(.x, i, .y), [title='x, b, y'], b:hover, i + b, .wide {display:none}": "abc",
}
TAGS = "a b blockquote br caption dd div h1 li ol option p pre span table tbody td th tr ul".split()


def text_of(html):
    return render(parse(html)[1])


@pytest.mark.parametrize("html", EXPECTED_TEXT_BY_HTML)
def test_renders_visible_text_with_layout(html):
    assert text_of(html) == EXPECTED_TEXT_BY_HTML[html]


@pytest.mark.parametrize("rules", VISIBLE_TEXT_BY_CSS)
def test_css_rules_follow_selectors_and_cascade_precedence(rules):
    assert (
        "".join(text_of(f"<style>{rules}</style>{STYLED_PAGE}").split())
        == VISIBLE_TEXT_BY_CSS[rules]
    )


def test_renders_large_page_with_many_css_rules():
    rules = "".join(f".c{n} i {{display:none}}" for n in range(0, 20_000, 2))
    body = "".join(f"<p class=c{n}><i>w{n}</i>" for n in range(20_000))
    visible_words = text_of(f"<style>{rules}</style>{body}").split()
    assert visible_words == [f"w{n}" for n in range(1, 20_000, 2)]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<{}>", "</{}>"]), st.sampled_from(TAGS)),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    html = "".join(
        f"{template.format(tag)} w{n} " for n, (template, tag) in enumerate(tags)
    )
    words = [word for word in text_of(html).split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{n}" for n in range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_deeply_nested_html_preserves_visible_text_and_order(opening):
    html = "".join(f"{opening}w{n} " for n in range(3000)) + "<i hidden>secret</i>"
    assert [word for word in text_of(html).split() if word != "-"] == [
        f"w{n}" for n in range(3000)
    ]


@pytest.mark.parametrize("unclosed", [130, 3000])
@pytest.mark.parametrize(
    "page", ["<div hidden>{}</div>", "<p hidden>{}<p>", "<table><td hidden>{}<td>"]
)
def test_hidden_element_closes_despite_unclosed_descendants(page, unclosed):
    html = "before" + page.format("<span>secret" * unclosed) + " after"
    assert text_of(html).split() == ["before", "after"]


@pytest.mark.parametrize(
    "hostile", ["<a ", "<!--", "<", "&#9", "9", "<a b='", "<td colspan=999999>x"]
)
def test_pathological_html_renders_without_exceeding_input_size(hostile):
    html = "<table>&#" + hostile * 20_000
    assert len(text_of(html)) <= len(html)


def test_extract_text_returns_one_row_per_edge_case_row(spark):
    schema = {
        "page_id": "bigint",
        "url": "string",
        "html": "string",
        "text": "int",
        "title": "int",
    }
    page = {"page_id": 1, "html": "<title> A &amp; B </title><p>text", "text": 5}
    rows = [
        page,
        page,
        {},
        {"page_id": 2, "html": ""},
        {"page_id": 3, "html": "<p>x" * 100_000},
    ]
    actual = [
        tuple(row.values())
        for row in collect_rows(extract_text(make_df(spark, schema, rows)))
    ]
    assert actual == [
        *[(1, None, "A & B", "text")] * 2,
        (None, None, None, ""),
        (2, None, None, ""),
        (3, None, None, "\n\n".join("x" * 100_000)),
    ]
    assert collect_rows(extract_text(make_df(spark, schema, []))) == []


def test_page_texts_keeps_text_and_strips_html_and_css(spark, sample_dir):
    pages = collect_rows(page_texts(spark, sample_dir))
    assert pages and all(page["n_chars"] == len(page["text"]) > 0 for page in pages)
    assert not any("<p>" in page["text"] or "margin:" in page["text"] for page in pages)
