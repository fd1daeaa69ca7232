"""Article extraction tests on synthetic pages in common layouts, some deliberately malformed."""

import pytest

from slotflow.llm.extraction import extract_main_text
from tests.llm.corpora import make_documents_df

A = "The council met on Monday, argued for hours, and at last agreed to widen the bridge."
B = "Work starts in spring, will take two years, and is to cost less than was feared."
PARAGRAPH_C = "Readers have much to say, and say it at length, with commas, commas, and more commas."
LINKS = (
    "<ul>"
    + "<li><a href='/x'>A long, long, long headline about other things</a>" * 6
    + "</ul>"
)

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "bare text": ("just  words", "just words"),
    "only noise": (f"<nav>{LINKS}</nav><footer><p>{PARAGRAPH_C}</p></footer>", ""),
    "only links": (f"<body><div>{LINKS}</div>", ""),
    "semantic tags": (
        f"<head><title>Site</title><script>x='</p>'</script></head><header><h1>Site</h1></header>"
        f"<main><article><header><h1>Bridge</h1></header><p>{A}<aside>{PARAGRAPH_C}</aside><p>Yes."
        f"<div class='ad-slot'>{PARAGRAPH_C}</div><form><p>{PARAGRAPH_C}</form><p>{B}<footer>Tags</footer></article>"
        f"<section id=comments>{f'<article><p>{PARAGRAPH_C}<p>{PARAGRAPH_C}</article>' * 9}</section></main>",
        f"Bridge\n{A}\nYes.\n{B}",
    ),
    "nameless divs": (
        f"<div><div>{LINKS}</div><div><h2>Bridge</h2><div>{A}</div><div>{B}</div></div>"
        "<div>All rights reserved.</div></div>",
        f"Bridge\n{A}\n{B}",
    ),
    "split over siblings": (
        f"<div><h1>Bridge</h1><p>A lead.</p><div class=x><p>{A}<p>{B}</div><div>{LINKS}</div>"
        "<h2>Later</h2><div class=x><p>The end.</div><div class=y>Print</div><h3>More</h3></div>",
        f"Bridge\nA lead.\n{A}\n{B}\nLater\nThe end.",
    ),
    "comments without a name": (
        f"<div><div><h1>Bridge</h1><p>{A}<p>{B}<p>{A}</div>"
        f"<div>{f'<div><a href=/u>Ann</a><p>{PARAGRAPH_C}</div>' * 4}</div></div>",
        f"Bridge\n{A}\n{B}\n{A}",
    ),
    "table layout in a form": (
        f"<form><table><tr><td>{LINKS}<td><h1>Bridge</h1>{A}<br><br>{B}"
        "<tr><td>Imprint</table></form>",
        f"Bridge\n{A}\n{B}",
    ),
    "wrappers that mention a sidebar": (
        f"<body class=sidebar><div class='has-sidebar'><div class='post category-ads'><p>{A}</div>"
        f"<div class=sidebar-content><p>{PARAGRAPH_C}<p>{PARAGRAPH_C}</div></div>",
        A,
    ),
    "misleading names around the article": (
        f"<div class=nav-open><article class='post comments-on'><h1>Bridge</h1><p>{A}</article>",
        f"Bridge\n{A}",
    ),
    "lists, quotes and tables": (
        f"<div><p>Plans:<ul><li>{A}<li>{B}</ul><blockquote><p>Good.</blockquote>"
        "<table><tr><th>Year<td>2030</table><pre>a\n  b</pre></div>",
        f"Plans:\n{A}\n{B}\nGood.\nYear\n2030\na b",
    ),
    "inline markup": (
        "<article><P title='a > b'>Fish &amp;amp; <b>ch</b>ips&nbsp;&#8364;&#x35;<br>for\n"
        "<a href=x>1 < 2</a><!-- <p>no --><span hidden>no</span></P><p><b>open<p>x</b>y</article>",
        "Fish &amp; chips €5 for 1 < 2\nopen\nxy",
    ),
    "a tie": (f"<article><p>{A}</article><article><p>{A.upper()}</article>", A),
    "cut short": (
        f"<![odd]><article><p>{A}&#{'9' * 5_000};<p class='unfinis",
        f"{A}\ufffd",
    ),
    "very deep": ("<div>" * 20_000 + f"<p>{A}" + "</i>" * 20_000, A),
    "very long": ("<article>" + f"<p><b>{A}" * 10_000, "\n".join([A] * 10_000)),
}


@pytest.fixture(scope="module")
def articles(spark):
    rows = [(i, html) for i, (html, _) in enumerate(CASES.values())]
    extracted = (
        make_documents_df(spark, rows + rows[:3])
        .select("doc_id", extract_main_text("text"))
        .collect()
    )
    assert len(extracted) == len(rows) + 3
    return {list(CASES)[i]: text for i, text in extracted}


@pytest.mark.parametrize("name", CASES)
def test_extracts_article_text(articles, name):
    assert articles[name] == CASES[name][1]


def test_empty_input_returns_no_rows(spark):
    assert (
        make_documents_df(spark, []).select(extract_main_text("text")).collect() == []
    )
