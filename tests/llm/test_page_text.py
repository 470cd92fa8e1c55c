"""Blocks of careless markup, and the main text of pages of known layout. All pages are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from vigil.llm.html_blocks import text_blocks
from vigil.llm.page_layouts import made_page
from vigil.llm.page_text import chances, fit, main_texts, train, with_main_text


@pytest.mark.parametrize("page, blocks", [
    ("", []), ("<", []), ("<p", []), ("a<b", ["a"]), ("a < b &amp; c", ["a < b & c"]),
    ("<p>x<p>y <b>z</p>w", ["x", "y z", "w"]), ("x<script>if (a<b) '</p>'</script>y", ["xy"]),
    ("<ul><li>a<ul><li>b</ul><li>c</ul>", ["a", "b", "c"]), ("<td>x<td>\n y\t&nbsp;z ", ["x", "y z"]),
    ("one<br>two<!-- <p> -->", ["one two"]), ('<a title="a>b">l</a><hr>m', ["l", "m"]), ("</p></div>x", ["x"]),
])
def test_blocks_of_careless_markup(page, blocks):
    assert [b.text for b in text_blocks(page)] == blocks


def test_deep_and_broken_pages_take_linear_time():
    assert [b.text for b in text_blocks("<div>" * 50_000 + "x" + "</p>" * 50_000)] == ["x"]
    assert text_blocks('<a "' * 50_000) == []


@pytest.fixture(scope="module")
def network(prose):
    return fit(prose(5, 3000).split(), pages=1500)


def test_main_text_of_layouts_that_were_not_trained_on(network, prose):
    words, wrong, total = prose(6, 3000).split(), 0, 0
    for seed in range(50_000_000, 50_000_200):
        page, kept = made_page(seed, words)
        found = text_blocks(page)
        if found:
            wanted = np.array([any(a <= b.start < z for a, z in kept) for b in found])
            wrong += int(((chances(network, [found])[0] >= 0.5) != wanted).sum())
            total += len(found)
    assert wrong < 0.01 * total


def test_a_plain_page(network):
    page = ("<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>A day &amp; a night</h1>"
            "<p>It rained.\n Then it\tstopped.<p>We left.</article><div class=comments><p>I liked it a lot.</p></div>"
            "<footer>&copy; Us</footer></body></html>")
    assert main_texts(network, [page, "", page]) == ["A day & a night\nIt rained. Then it stopped.\nWe left.", "",
                                                     "A day & a night\nIt rained. Then it stopped.\nWe left."]


def test_empty_tables_and_null_pages(spark, network):
    rows = spark.createDataFrame([(1, None, "x"), (None, "", None)], "id long, html string, Main_Text string")
    assert [tuple(r) for r in with_main_text(rows, network).orderBy("id").collect()] == [(None, "", ""), (1, None, "")]
    none = rows.limit(0)
    assert with_main_text(none, train(none)).count() == 0
