"""Main text of pages: the parser, the network's gradients, and unseen pages."""

import time

import numpy as np

from agrolake.llm.block_labeller import BlockLabeller
from agrolake.llm.html_blocks import blocks
from agrolake.llm.main_text import learn_blocks, main_text, page_features, told


def test_blocks_of_odd_markup():
    html = ('<!DOCTYPE html><title>T</title><script>var a="</p><p>no";</script><nav class="Top menu"><li>one<li>two</nav>'
            '<article><p>a <b>b</b>c&amp;&nbsp;d<br>e<p title="x>y">f<!-- <p>no --></article> tail < 3 <p')
    assert [(element.path if element else (), text) for element, text in blocks(html)] == [
        (("title",), "T"), (("nav top menu", "li"), "one"), (("nav top menu", "li"), "two"),
        (("article", "p"), "a bc& d e"), (("article", "p"), "f"), ((), "tail < 3")]
    assert blocks("") == [] and blocks("<script>never closed") == []


def test_text_goes_on_after_a_self_closed_icon():
    html = '<article><p>one<p><svg class="icon"/>two</p><svg/><p>three</p><svg><title>no</title></svg><p>four</article>'
    assert [text for _, text in blocks(html)] == ["one", "two", "three", "four"]


def test_a_deep_page_is_read_in_time_that_grows_with_its_length():
    began = time.process_time()
    page = "<div class='x'>a" * 50_000 + "</section>" * 50_000 + "<p>b"
    found = blocks(page)
    assert len(found) == 50_001 and page_features([found]).shape[0] == len(told(found)) == 50_001
    assert time.process_time() - began < 20


def test_markup_tells_what_a_block_is():
    page = blocks("<header>a</header><article><header>b</header><p>c</p><nav>d<p>e</nav>f</article><div class='cookie-notice'><p>g</div>h")
    assert told(page) == [0, 1, 1, 0, 0, 1, 0, None]


def test_gradients():
    draw = np.random.default_rng(0)
    net = BlockLabeller(5, 3)
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    x, mask = draw.normal(size=(6, 4, 5)), (np.arange(6)[:, None] < np.array([6, 3, 1, 5])).astype(float)
    y = draw.integers(0, 2, (6, 4)).astype(float)
    grads = net.gradients(x, mask, y, mask)[1]
    for name, w in net.weights.items():
        for at in list(np.ndindex(w.shape))[::7]:
            w[at] += 1e-3
            up = net.gradients(x, mask, y, mask)[0]
            w[at] -= 2e-3
            down = net.gradients(x, mask, y, mask)[0]
            w[at] += 1e-3
            assert abs((up - down) / 2e-3 - grads[name][at]) < 1e-5


def test_article_of_made_up_pages(spark):
    def page(i, tag):
        body = "".join(f"<p>story {i} part {k} with words enough to read</p>" for k in range(3 + i % 4))
        return (f"<html><head><title>t{i}</title></head><body><nav><li>home</li><li>about</li></nav><div class='cookie-notice'>we use cookies</div>"
                f"<{tag}>{body}</{tag}><section class='comments'><p>reader {i} says no</p></section><footer>all rights</footer></body></html>")
    rows = [(i, f"u{i}", page(i, "article" if i % 2 else "main")) for i in range(120)]
    pages = spark.createDataFrame([*rows, (500, "u", None), (501, None, ""), (None, "u", rows[0][2])], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text(pages, learn_blocks(pages)).collect()}
    for i in range(120):
        assert got[i] == " ".join(f"story {i} part {k} with words enough to read" for k in range(3 + i % 4))
    assert got[500] == got[501] == "" and got[None] == got[0]
    clashing = pages.withColumn("text", pages["url"]).withColumn("_html", pages["url"])
    assert main_text(clashing, learn_blocks(pages)).count() == 123 and main_text(pages.limit(0), learn_blocks(pages)).count() == 0
    assert main_text(pages, b"").filter("text <> ''").count() == 0 and learn_blocks(pages.limit(0)) == b""
