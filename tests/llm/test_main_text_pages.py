"""Main texts of page layouts that are easily taken for side matter.  The pages are made
up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

pytest.importorskip("pdforge.llm")

from pdforge.llm import jobs, page_text

TEXT = "A first sentence of the text. It goes on for a while, and says what is new."
ARTICLE = f"<h1>A title</h1><p>{TEXT}</p><p>{TEXT} {TEXT}</p>"
WHOLE = f"A title\n{TEXT}\n{TEXT} {TEXT}"
PAGES = {
    f"<html><body><div class='page-wrapper has-sidebar'>{ARTICLE}</div></body></html>": WHOLE,
    f"<header>Site</header><div class='content layout sidebar-right'><article>{ARTICLE}</article><div class='sidebar'><p>Read on</p></div></div><footer>us</footer>": WHOLE,
    f"<body class='single-post with-comments'><nav><a href=x>Home</a></nav>{ARTICLE}<div id='comments'><p>Great post!</p></div></body>": WHOLE,
    "<html><body><p>Only one paragraph is here.</p></body></html>": "Only one paragraph is here.",
    "Just some plain text\nwithout markup": "Just some plain text without markup",
    "<div>Some text &amp; more.</div>": "Some text & more.",
}


@pytest.fixture(scope="module")
def labeller():
    return page_text.fit_labeller()


def test_wrappers_and_bare_pages(labeller):
    assert dict(zip(PAGES, page_text.main_texts(list(PAGES), labeller))) == PAGES


def test_long_pages_are_read_in_stretches(labeller, monkeypatch):
    blocks = page_text.leaf_blocks(f"<nav><a href=x>Home</a></nav><main>{ARTICLE * 40}</main><footer>us</footer>")
    whole = labeller.chance([page_text.block_vectors(blocks)])[0]
    monkeypatch.setattr(page_text, "STRETCH", 7)
    np.testing.assert_allclose(labeller.chance_in_stretches(blocks), whole, atol=1e-5)
    assert page_text.main_texts([ARTICLE * 40], labeller) == ["\n".join([WHOLE] * 40)]


def test_pages_of_a_table(spark, tmp_path):
    rows = [(k, f"u{k}", page) for k, page in enumerate(PAGES)] + [(90, None, None), (91, "u", ""), (91, "u", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted((tuple(r) for r in jobs.page_main_texts(spark, str(tmp_path)).collect()), key=repr)
    assert got == sorted(((i, u, PAGES.get(h, ""), len(PAGES.get(h, ""))) for i, u, h in rows), key=repr)
    clashing = spark.createDataFrame([("x", 1, 2, "<p>Some words here.</p>")], "text string, share int, path int, html string")
    assert [tuple(r) for r in page_text.extract_main_text(clashing).collect()] == [(1, 2, "<p>Some words here.</p>", "Some words here.")]
    assert page_text.extract_main_text(clashing.limit(0)).count() == 0
