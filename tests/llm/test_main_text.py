"""Main text of web pages: message passing against all labellings, held-out layouts, odd pages."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from sensorwatch.llm.main_text import (
    PageTree, content_odds, extract_main_text, fit_tree_model, labels, made_pages, main_text, sum_product, _levels)


@pytest.fixture(scope="module")
def model():
    return fit_tree_model(made_pages())


def test_messages_give_the_chances_of_all_labellings():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 0, 1, 1, 4, 2])
    roots = np.arange(7) == 0
    scores, pair = rng.normal(size=7), rng.normal(size=(2, 2))
    weight = np.zeros((7, 2))
    for y in itertools.product([0, 1], repeat=7):
        chance = np.exp(np.dot(scores, y) + sum(pair[y[parents[i]], y[i]] for i in range(1, 7)))
        for i in range(7):
            weight[i, y[i]] += chance
    odds, _, _ = sum_product(parents, _levels(parents, roots), scores, pair)
    assert np.allclose(odds, np.log(weight[:, 1] / weight[:, 0]))


def test_held_out_layouts(model):
    trees = [PageTree(page) for page in made_pages(300, seed=99)]
    wrong = total = 0
    for tree, odds in zip(trees, content_odds(trees, model)):
        holds_text = np.array(tree.length) > 0
        wrong += int(((odds >= 0) != labels(tree))[holds_text].sum())
        total += int(holds_text.sum())
    assert wrong < 0.02 * total


def test_text_of_a_page_is_exact(model):
    # A page made up for this test, with missing end tags, references and nested comments.
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body>
      <header class="masthead"><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
      <div class="cookie-notice">We use cookies.</div>
      <article><h1>Big &amp; small</h1><p>First   line<br>goes <b>on</b><!-- note -->.<p>Second&nbsp;one, 3 &lt; 4.
      <ul><li>A point.<li>Another point.</ul><div class="ad">Buy this now!</div><p>The end.</p></article>
      <section class="comments"><article><p>Great story, thank you for it.</p></article></section>
      <form><label>Name</label><input><button>Send</button></form><footer>&copy; us</footer>"""
    tree = PageTree(page)
    assert main_text(tree, content_odds([tree], model)[0]) == (
        "Big & small\n\nFirst line goes on.\n\nSecond one, 3 < 4.\n\nA point.\n\nAnother point.\n\nThe end.")


def test_odd_pages(spark, model):
    long = "<article>" + "<p>Some words of a long page.</p>" * 20_000 + "</article>"
    deep = "<div>" * 3000 + "<p>Deep text is here, too.</p>"
    rows = [(1, "u", None, "a"), (2, None, "", "a"), (3, "u", long, "a"), (3, "u", long, "a"), (4, "u", deep, "a"),
            (5, "u", "no markup", "a"), (6, "u", "</p></div><", "a"), (None, "u", "<article><h1>No id</h1><p>A page without an id.</p></article>", "a")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = [tuple(r) for r in extract_main_text(pages, model).collect()]
    assert len(got) == len(rows)
    assert got[0] == (1, "u", "", 0) and got[1] == (2, None, "", 0)
    assert got[2] == got[3] and got[2][3] == 20_000 * len("Some words of a long page.") + 19_999 * 2
    assert got[7] == (None, "u", "No id\n\nA page without an id.", 28)
    assert extract_main_text(pages.limit(0), model).count() == 0
