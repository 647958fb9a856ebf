"""Main-text extraction on pages assembled from known blocks (all invented for the tests)."""

from __future__ import annotations

import html
import random
import time

import pytest

from reelrank.llm.html_text import extract_main_text, main_text
from tests.llm.samples import prose

BOILERPLATE = [
    "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>", "<header>Site <b>name</b></header>",
    '<div class="ad box">Buy now, buy cheap</div>', "<!-- <p>no text</p> -->", "<aside>See also this</aside>",
    '<script>var a = "</p><p>x";</script>', "<style>p{margin:0}</style>", '<div id="cookie-notice">We use cookies</div>',
    "<form><label>Name</label><input name=a><button>Send</button></form>", "<footer>&copy; 2020 somebody</footer>",
    '<section class="comments"><p>first!!</p><p>so true</p></section>',
]


def page(seed: int, article: str) -> tuple[str, str]:
    draw = random.Random(seed)
    blocks = [" ".join(prose(seed * 50 + k, draw.choice([2, 8, 40, 90])).split()) + " <&é>" for k in range(6)]
    body = "".join(draw.choice(["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<p>\n <b>{}</b> </p>"]).format(html.escape(b))
                   + draw.choice(["", "", BOILERPLATE[draw.randrange(len(BOILERPLATE))]]) for b in blocks)
    draw.shuffle(BOILERPLATE)
    return "".join(BOILERPLATE[:6]) + article.format(body) + "".join(BOILERPLATE[6:]), "\n".join(blocks)


@pytest.mark.parametrize("article", ["<article>{}</article>", "<main>{}</main>", "<div role='main'>{}</div>"])
def test_marked_articles_are_whole(article):
    for seed in range(40):
        source, text = page(seed, article)
        assert main_text(f"<html><head><title>t</title></head><body>{source}</body></html>") == text


def test_unmarked_text_lies_between_surge_and_dive():
    long = [" ".join(prose(k, 60).split()) for k in range(5)]
    source = "<div>Menu</div>" * 3 + "".join(f"<p>{b}</p>" for b in long)
    assert main_text(source).endswith("\n".join(long))


def test_a_long_paragraph_leaves_short_ones_in():
    blocks = ["x" * size for size in (40, 200, 250, 180, 3000, 220, 190)]
    shares = "<div class=share>Share</div>" * 3
    menu = "".join(f"<div><a href=/{k}>Topic {k}</a></div>" for k in range(20))
    source = "".join(f"<p>{block}</p>" for block in blocks[:-1]) + f"{shares}<p>{blocks[-1]}</p>"
    assert main_text(source) == main_text(menu + source + menu) == "\n".join(blocks)
    assert main_text(source + "<p><a>Read on</a></p>") == "\n".join([*blocks, "Read on"])


@pytest.mark.parametrize("source, text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain  words", "plain words"), ("<nav>only</nav>", ""),
    ("<p>a<p>b &amp; c &#233;<br/>d</article></div>", "a\nb & c é\nd"), ("<p>1 < 2 <b", "1 < 2 <b"),
    ("<article><p>in<b>side</b> it</article><p>outside", "inside it"),
])
def test_odd_pages(source, text):
    assert main_text(source) == text


@pytest.mark.parametrize("source, text", [
    ('<article><section id="related-work"><h2 id="social-history">a</h2><p>b</p></section></article>', "a\nb"),
    ('<article><h2 id="comments">a</h2><p class="comments">b</p><p>long c</p></article>', "a\nlong c"),
    ('<div class="layout has-sidebar"><article>a</article></div>', "a"),
    ('<div class="widget"><article>a</article><p class="ad">b</p></div>', "a"),
    ('<main><div class="widget"><article>a</article></div><p>longer text</p></main>', "a\nlonger text"),
    ('<main>a<div id="comments"><article>longer comment</article></div></main>', "a"),
    ('<div class="widget"><p>most of the text</p></div><p>rest</p>', "most of the text\nrest"),
    ('<p><a title="The hidden cost">a</a> <i title=hidden>b</i> <b data-x="display:none">c</b></p>', "a b c"),
    ('<p>a</p><p hidden>b</p><p hidden="">c</p><p style="display: none">d</p><p aria-hidden=true>e</p>', "a"),
])
def test_names_are_only_hints(source, text):
    assert main_text(source) == text


def test_broken_long_pages_take_linear_time():
    began = time.perf_counter()
    for source in ("<b>x" * 100_000 + "</i>" * 100_000, "<a " * 200_000, "<" * 300_000):
        main_text(source)
    assert time.perf_counter() - began < 20


def test_every_row_returns(spark):
    rows = [(1, "u", "<p>a</p>", "clash"), (1, "u", "<p>a</p>", "clash"), (None, None, None, None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted(map(tuple, found.collect()), key=repr) == [(1, "u", "a"), (1, "u", "a"), (None, None, "")]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
