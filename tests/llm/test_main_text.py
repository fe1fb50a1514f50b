"""Main text of pages: block splitting by hand-worked pages, and the labeller on held-out made-up pages."""

import random
import time

import numpy as np
import pytest

from voltaframe.llm.main_text import extract_main_text, features, leaf_blocks, made_up_page, main_texts, trained_labeller
from voltaframe.llm.recurrent import SequenceLabeller

SENTENCE = "The river rose slowly through the night, and by morning the lower fields were under water."
#: A made-up page with every kind of block that is no main text.
PAGE = f"""<!DOCTYPE html><html><head><title>Flood</title><style>p {{color: red}}</style></head><body>
<header class="masthead"><div>The Valley Post</div></header>
<nav class="menu"><ul><li><a href="/">Home</a><li><a href="/news">News</a></ul></nav>
<div class="cookie notice"><p>We use cookies. Accept</p></div>
<article><h1>Flood in&nbsp;the   valley</h1><p>{SENTENCE}</p>
<script>if (a < b) track("<p>not text</p>");</script>
<p>Fish &amp; boats <b>drif</b>ted
   past &#8212; caf&eacute; and all.</p><!-- <p>hidden</p> --><p>{SENTENCE}</p></article>
<section id="comments"><div>Great read, thanks for sharing!</div><div>First comment</div></section>
<aside class="sidebar"><ul><li><a href="/x">Related stories</a></ul></aside>
<form class="newsletter"><div>Your email</div><button>Send</button></form>
<footer><p>Copyright, all rights reserved.</p></footer></body></html>"""
TEXT = f"Flood in the valley\n{SENTENCE}\nFish & boats drifted past — café and all.\n{SENTENCE}"


#: Invented pages in common layouts, none of which the labeller was trained on, with their main texts.
S = SENTENCE
Q="Officials said the road to the mill would stay closed until the weekend."
R="Nobody was hurt, but several families spent the night in the school hall."
LAYOUTS = {
"news with telling prefixes": (
    f"""<html><body><div class="c-masthead"><a href="/">The Post</a></div><div class="c-nav"><ul><li><a href=a>Home</a></li><li><a href=b>Sport</a></li></ul></div>
<div class="c-story"><h1 class="c-story__title">Flood in the valley</h1><div class="c-story__text"><p>{S}</p><p>{Q}</p><p>{R}</p></div></div>
<div class="c-related"><h3>More stories</h3><ul><li><a href=c>Bridge reopens</a></li></ul></div><div class="c-legal"><p>Copyright 2024 The Post. All rights reserved.</p></div></body></html>""",
    f"Flood in the valley\n{S}\n{Q}\n{R}"),
"only a heading and paragraphs": (
    f"<html><body><h1>Flood in the valley</h1><p>{S}</p><p>{Q}</p><p>{R}</p><p>{S}</p></body></html>",
    f"Flood in the valley\n{S}\n{Q}\n{R}\n{S}"),
"blog with a comment list": (
    f"""<html><body><div id="header"><h2><a href="/">My garden</a></h2></div><div id="content"><div class="post"><h1>Flood in the valley</h1><div class="entry"><p>{S}</p><p>{Q}</p></div></div>
<h3>2 Comments</h3><ol class="commentlist"><li><cite>Anna</cite> says:<p>Great read, thanks for sharing this with us!</p></li><li><cite>Ben</cite> says:<p>I saw the water from my window that night.</p></li></ol></div>
<div id="sidebar"><h2>Archives</h2><ul><li><a href=a>March 2009</a></li><li><a href=b>April 2009</a></li></ul></div><div id="footer"><p>Powered by a blog engine</p></div></body></html>""",
    f"Flood in the valley\n{S}\n{Q}"),
"old table layout": (
    f"""<html><body bgcolor=white><table width=100%><tr><td colspan=2><a href="/">Home</a> | <a href="/links">Links</a></td></tr><tr><td width=120><a href=a>News</a><br><a href=b>Maps</a></td><td><h1>Flood in the valley</h1><p>{S}<p>{Q}<p>{R}</td></tr>
<tr><td colspan=2><font size=1>Last updated 2003</font></td></tr></table></body></html>""",
    f"Flood in the valley\n{S}\n{Q}\n{R}"),
"manual page": (
    f"""<html><body><nav class="toc"><ul><li><a href="#a">Usage</a></li><li><a href="#b">Options</a></li></ul></nav><main><h1>pump</h1><p>{S}</p><h2>Options</h2><pre>pump --fast</pre><ul><li>{Q}</li><li>{R}</li></ul></main><footer>Privacy</footer></body></html>""",
    f"pump\n{S}\nOptions\npump --fast\n{Q}\n{R}"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_common_layouts(layout):
    page, text = LAYOUTS[layout]
    assert main_texts([page], trained_labeller()) == [text]


@pytest.mark.parametrize("piece", ["a <b ", 'a <b " ', "<div>x", "<!- x", "<p title='>", "<script "])
def test_time_grows_with_the_length(piece):
    def seconds(n):
        start = time.perf_counter()
        leaf_blocks(piece * n)
        return time.perf_counter() - start

    assert seconds(200_000) < 20 * max(0.05, min(seconds(20_000) for _ in range(3)))


def test_blocks_of_odd_markup():
    def texts(page):
        return [b.text for b in leaf_blocks(page)]

    assert texts("") == texts("<p></p><!-- x") == texts("<script>x = '<p>y</p>'") == []
    assert texts("no markup\n at  all") == ["no markup at all"]
    assert texts("<p>one<p>two<div title='a > b'>three</div>four") == ["one", "two", "three", "four"]
    assert texts("a<br>b <i>c</i>d &lt;p&gt; 1 < 2") == ["a b cd <p> 1 < 2"]
    assert texts("</div></p>x</p>") == ["x"]
    assert [b.linked for b in leaf_blocks("<p>ab<a>cde</a></p>")] == [3]


def test_self_closing_icons_hide_no_text():
    icon = '<svg class="icon" title="a > b"/>'
    drawn = "<svg viewBox='0 0 9 9'><text>drawn</text><path d='M0 0'/></svg>"
    for page in (PAGE.replace("<article>", icon + "<article>"), PAGE.replace("<p>Fish", f"{icon}<p>{icon}Fish"),
                 PAGE.replace("<article>", f"{icon}<article>{drawn}").replace("<p>Fish", f"<p>{icon}Fish")):
        assert [(b.path, b.text) for b in leaf_blocks(page)] == [(b.path, b.text) for b in leaf_blocks(PAGE)]
        assert main_texts([page], trained_labeller()) == [TEXT]


def test_labels_of_held_out_pages():
    rng = random.Random(99)  # pages that the labeller was not trained on
    made = [made_up_page(rng) for _ in range(200)]
    blocks = [leaf_blocks(page) for page, _ in made]
    assert [len(b) for b in blocks] == [len(y) for _, y in made]
    found = np.concatenate(trained_labeller().predict(features(blocks))) > 0.5
    assert np.mean(found == np.concatenate([y for _, y in made])) > 0.97


def test_labels_depend_on_both_sides():
    """The first and the last block of a sequence decide all labels between them."""
    rng = np.random.default_rng(0)
    xs = [np.eye(3, dtype="f4")[np.r_[a, np.full(rng.integers(1, 6), 2), b]] for a, b in rng.integers(0, 2, (400, 2))]
    ys = [np.full(len(x), x[0, 0] * x[-1, 0], "f4") for x in xs]
    model = SequenceLabeller(3, 8)
    model.fit(xs[:300], ys[:300], 60)
    found = np.concatenate(model.predict(xs[300:])) > 0.5
    assert np.mean(found == np.concatenate(ys[300:])) > 0.95


@pytest.fixture(scope="module")
def pages(spark):
    long = f"<article>{''.join(f'<p>{i} {SENTENCE}</p>' for i in range(30_000))}</article>"
    rows = [("x", 1, "u1", PAGE), ("x", 2, None, None), ("x", 3, "u3", ""), ("x", 1, "u1", PAGE), ("x", None, "u4", PAGE),
            ("x", 5, "u5", long), ("x", 6, "u6", "<nav><ul><li><a>Home</a></ul></nav>")]
    return spark.createDataFrame(rows, "text string, page_id long, url string, html string")


def test_pages_of_all_kinds(pages):
    got = extract_main_text(pages).collect()
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert [r["text"] for r in got if r["url"] in ("u1", "u4")] == [TEXT] * 3
    by_id = {r["page_id"]: r["text"] for r in got}
    assert by_id[2] == by_id[3] == by_id[6] == ""
    assert by_id[5] == "\n".join(f"{i} {SENTENCE}" for i in range(30_000))
    assert extract_main_text(pages.limit(0)).count() == 0
