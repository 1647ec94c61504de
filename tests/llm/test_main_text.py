"""Main texts of pages put together for the tests."""

import random

import pytest

from keyflow.llm.main_text import extracted, main_text

LONG = "The river rose slowly over the fields during the night, and nobody in the village noticed it."
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News &amp; more</a></li><li><a href="/c">Contact</a></li></ul>'


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("no markup  at\nall", "no markup at all"),
    (f"<nav>{MENU}</nav><footer>&copy; all rights reserved by the owners of this page</footer>", ""),
    (f"<p>{LONG}<br>caf&eacute; &lt;b&gt; &#x41;&nbsp;B <b>bo</b>ld<p>Of.</p>", f"{LONG} café <b> A B bold Of."),
    # A title in its own header, an advert within the text, and a short end.
    (f"<header><h1>Site</h1></header>{MENU}<article><header><h1>Title</h1></header><p>{LONG}</p><div class='ad'>Buy {LONG}</div>"
     f"<p>End.</p></article><section id=comments><article class='comment'><p>{LONG} {LONG}</p></article></section>", f"Title {LONG} End."),
    # No article element: links in a row and marked parts set the text apart.
    (f"<div id=top>{MENU}</div><div id=content><h2><a href='/'>Title</a></h2><p>{LONG}</p><aside>Note {LONG}</aside><p>End.</p></div>"
     f"<div class='cookie-notice'><p>{LONG}</p></div><div class=footer>Imprint</div>", f"Title {LONG} End."),
    (f"<script>var a='<p>no</p>'</script><style>p{{}}</style><!-- <p>no</p> --><form><p>{LONG}</p></form><main><p>{LONG}", LONG),
    (f'<main><p title="a > b" hidden>no</p><p title="a > b">{LONG}</p><!-- never closed', LONG),
    (f"<p>{LONG}</p><script>never closed <p>{LONG}</p>", LONG),
])
def test_pages(page, text):
    assert main_text(page) == text


def test_any_markup_gives_a_text():
    pick = random.Random(2)
    parts = ["<p>", "</p>", "<div class='ad'>", "</div>", "<nav>", "<a href=x>", "</a>", "<", ">", '"', "'", "<!--", "-->", "<script>", "</script", "&", "&#0;", "x y", "\n", "<article>", "</ARTICLE >", "<li>"]
    for _ in range(3000):
        text = main_text("".join(pick.choices(parts, k=pick.randint(1, 30))))
        assert text == " ".join(text.split())


def test_long_pages_take_time_in_proportion():
    for part in ('<a "', "<a '", "<!--", "<script>", "<div>", "<b>", "</p>", "<p>x", "< ", "&", "<b></i>", "<a><p>", "<p><b></p>"):
        main_text(part * 100_000)
    assert len(main_text(f"<article>{f'<p>{LONG}</p>' * 20_000}</article>")) == (len(LONG) + 1) * 20_000 - 1


def test_column(spark):
    pages = spark.createDataFrame([(f"<p>{LONG}</p>", 1), (None, 2), (f"<p>{LONG}</p>", 1)], "html string, text int")
    assert sorted(r[0] for r in pages.select(extracted(pages["html"])).collect()) == ["", LONG, LONG]
