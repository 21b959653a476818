"""Main text of hand-written pages (made up for the test) and of the given ones."""

import html
import re

import pytest

from telemetra.llm import html_text

P1 = "A first paragraph that is long enough to look like prose, with commas, clauses and a full stop at the end."
P2 = "A second paragraph which goes on for a while too, so that the text is clearly denser than any menu around it."
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a><li><a href=/c>Contact</a></ul>"

PAGES = [
    (None, ""), ("", ""), ("   ", ""), ("<script>x</script><nav>" + MENU + "</nav>", ""),
    ("just text &amp; more", "just text & more"),
    (f"<body><nav>{MENU}</nav><article><h1>Title</h1><p>{P1}<p>{P2} <b>bold</b><br>next</article><footer>f</footer>",
     f"Title\n{P1}\n{P2} bold next"),
    (f"<div class='top-menu'>{MENU}</div><div id=content><h1>T</h1><p>{P1}</p><p>{P2}</p></div>"
     f"<div class=sidebar><p>{P1}</p></div><div id='comments'><p>{P2}</p></div><form><p>{P1}</p></form>", f"T\n{P1}\n{P2}"),
    (f"<main><section><h2>One</h2><p>{P1}</p><p>{P1}</p></section><section><h2>Two</h2><p>{P2}</p></section>"
     f"<div class='cookie notice'>{P1}</div></main>", f"One\n{P1}\n{P1}\nTwo\n{P2}"),
    (f"<article><header><h1>T &eacute;&#33;</h1></header><p>x\n\t y&nbsp;z</p><!-- no --><p>{P1}</p>"
     f"<article class=comment><p>{P2}</p></article></article>", f"T é!\nx y z\n{P1}"),
    (f"<article><p>{P1}</p></b></div><p>{P2}<p>cut &am", f"{P1}\n{P2}\ncut &am"),
    # Furniture words inside other names, and on articles, headings and the block with the text.
    (f"<article class='post tag-social'><p>{P1}</p><h2 id=related-work>Related work</h2><p>{P2}</p>"
     f"<section id=social-impact><h2 class=share>Impact</h2><p>{P2}</p></section></article>",
     f"{P1}\nRelated work\n{P2}\nImpact\n{P2}"),
    (f"<article class=social><p>{P1}</p><div class=related><p>{P2}</p></div><p>{P1}</p></article>", f"{P1}\n{P1}"),
    (f"<div class='content no-sidebar'><p>{P1}</p><p>{P2}</p></div>", f"{P1}\n{P2}"),
    (f"<div class=widget><p>{P1}</p><p>{P2}</p></div><div class=widget>Buy</div>", f"{P1}\n{P2}"),
    (f"<article><p>{P1} Here <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> holds.</p></article>",
     f"{P1} Here a=2 holds."),
    # Titles and short sections beside the densest block.
    (f"<body><h1>Title</h1><div><p>{P1}</p><p>{P2}</p></div></body>", f"Title\n{P1}\n{P2}"),
    (f"<body><ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul><h1><a href=/>Title</a></h1>By <b>someone</b>"
     f"<div><p>{P1}</p><p>{P2}</p></div><div><h2>Short</h2><p>One.</p><p>Two.</p></div><a href=/a>Next</a> <a href=/b>Last</a>",
     f"Title\nBy someone\n{P1}\n{P2}\nShort\nOne.\nTwo."),
    # An advert without a telling name.
    (f"<body><div>Buy <b>now</b>, <i>cheap</i>!</div><h1>Title</h1><div><p>{P1}</p><p>{P2}</p></div><p>The end.</p></body>",
     f"Title\n{P1}\n{P2}\nThe end."),
    (f"<article><p>{P1}<![foo[x]]> and <![ x> on<p>{P2}<![if !IE]></article>", f"{P1} and on\n{P2}"),
    ("<p>open <![foo[", "open"),
]


@pytest.mark.parametrize("page, text", PAGES)
def test_pages(page, text):
    assert html_text.main_text(page) == text


def test_very_long_and_deep_pages():
    long = "<article>" + f"<p>{P1}</p>" * 20000 + "</article>"
    assert html_text.main_text(long).count("\n") == 19999
    assert html_text.main_text("<div>" * 20000 + P1) == P1


def test_given_pages(spark, odd_dir):
    """Their articles are plain: headings and paragraphs."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    rows = html_text.page_texts(spark, odd_dir).collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/pages.parquet").count()
    for r in rows:
        page = pages[r.page_id]
        blocks = re.split(r"</?(?:p|h1|article)>", page[page.index("<article>"):page.index("</article>")]) if page else []
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", "", b.replace("<br>", " "))).split()) for b in blocks]
        assert r.text == "\n".join(x for x in lines if x) and r.n_chars == len(r.text)


def test_empty_table_and_other_columns(spark):
    df = spark.createDataFrame([(1, None, f"<p>{P1}", "x")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in html_text.extracted(df).collect()] == [(1, None, P1, len(P1))]
    assert html_text.extracted(df.limit(0)).count() == 0
