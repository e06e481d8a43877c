"""Main text of small pages written for the tests, and of generated ones."""

from __future__ import annotations

import html
import random

import pytest

from tripmart.llm.pages import extract_text, main_text

LONG = "This is a sentence, with a comma, that says something at length. It goes on; and on, until it ends."


def page(article: str) -> str:
    return (f"<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t='</p>';</script></head>"
            f"<body><header>Site name</header><nav><ul><li><a href=/a>Menu one</a><li>Menu two</ul></nav>"
            f"<div class='ad'>Buy this, now. Really, buy it.</div>{article}"
            f"<aside>Read more, here.</aside><form>Name <input name=n></form><footer>&copy; 2025, all rights.</footer>")


def test_article_without_what_surrounds_it():
    article = (f"<article><h1>Heading &amp; more</h1><p>{LONG}<p><b>Bold</b>\n  and   <i>italic</i>.<br>{LONG}</p>"
               f"<div class=share>Share</div><p>To.</p><section class='comments'><p>{LONG} I agree.</p></section></article>")
    assert main_text(page(article)) == f"Heading & more\n{LONG}\nBold and italic. {LONG}\nTo."


def test_page_without_semantic_elements():
    article = f"<div id=wrap><div class=content><h2>Heading</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div>"
    assert main_text(page(article)) == f"Heading\n{LONG}\nShort.\n{LONG}"


@pytest.mark.parametrize("article", [
    f"<article><h1>Heading</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></article>",
    f"<div><h1>Heading</h1><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div>",
    f"<article><h1>Heading</h1><section><p>{LONG}</p><p>Short.</p></section><section><p>{LONG}</p></section></article>",
    f"<div><h1>Heading</h1><div><p>{LONG}</p><p>Short.</p></div><div><p>{LONG}</p></div></div>",
])
def test_nested_parts_of_an_article(article):
    assert main_text(page(article)) == f"Heading\n{LONG}\nShort.\n{LONG}"


@pytest.mark.parametrize("wrap", ["article", "div"])
@pytest.mark.parametrize(("outer", "item"), [("ul", "li"), ("blockquote", "p")])
def test_paragraphs_around_a_long_list_or_quotation(wrap, outer, item):
    items = "".join(f"<{item}>{LONG}</{item}>" for _ in range(20))
    article = f"<{wrap}><h1>Heading</h1><p>Before it.</p><{outer}>{items}</{outer}><p>After it.</p></{wrap}>"
    assert main_text(page(article)) == "\n".join(["Heading", "Before it.", *[LONG] * 20, "After it."])


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("wrap", ["form", "div class='content has-sidebar'", "div class='post comments-enabled'"])
def test_content_in_an_element_that_seems_apart(wrap, tag):
    text = f"<{tag}><h1>Heading</h1><p>{LONG}</p><p>{LONG}</p></{tag}>"
    comments = f"<div class=comments><p>{LONG} I agree.</p></div>"
    whole = f"<html><body><{wrap}><nav>Menu</nav>{text}{comments}<footer>Imprint</footer></{wrap.split()[0]}></body></html>"
    assert main_text(whole) == f"Heading\n{LONG}\n{LONG}"


def test_comments_longer_than_the_article():
    comments = "".join(f"<article><p>{LONG} I agree.</p></article>" for _ in range(9))
    for tag in ("article", "div"):
        text = f"<{tag}><h1>Heading</h1><p>{LONG}</p><p>{LONG}</p></{tag}>"
        inner = comments if tag == "article" else comments.replace("article>", "div>")[:700]
        assert main_text(f"<body>{text}<div class=comments>{inner}</div></body>") == f"Heading\n{LONG}\n{LONG}"


def test_generated_articles_come_back_whole():
    rng = random.Random(9)
    for _ in range(200):
        words = lambda n: " ".join(rng.choice(["a<b", "fish", "&", "über", "\"no\"", "end.", "so,"]) for _ in range(n))
        parts = [words(rng.choice([1, 2, 30, 200])) for _ in range(rng.randrange(1, 20))]
        body = "".join(f"<p>{html.escape(p)}</p>" for p in parts[1:])
        assert main_text(page(f"<article><h1>{html.escape(parts[0])}</h1>{body}</article>")) == "\n".join(parts)


def test_odd_pages(spark):
    pages = [None, "", "  ", "plain text", "<p>open", "<p>cut off <a hre", "<" * 2000, "<div>" * 3000 + "deep",
             "<!-- never ends", "<script>never ends", "a &#x41;&#0;&bogus; b", f"<p>{'word ' * 100_000}</p>"]
    rows = [(i, p, "x") for i, p in enumerate(pages)]
    df = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = {r["row"]["page_id"]: r["text"] for r in extract_text(df).collect()}
    assert [got[i] for i in range(6)] == ["", "", "", "plain text", "open", "cut off"]
    assert got[7] == "deep"
    assert got[8] == got[9] == ""
    assert got[10] == "a A�&bogus; b"
    assert got[11] == ("word " * 100_000).strip()
    assert extract_text(df.limit(0)).collect() == []
