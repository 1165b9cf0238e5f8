"""The main text of pages whose marks mislead or are missing. All pages are made up."""

from __future__ import annotations

import numpy as np
import pytest

from clicklens.llm import main_text
from clicklens.llm.main_text import extract_main_text

LONG = "A long paragraph of an article that was made up for this test and goes on for quite a while. " * 4
LINKS = "".join(f"<li><a href='/{k}'>Topic {k}</a></li>" for k in range(12))
UNMARKED = f"<body><div><ul>{LINKS}</ul></div><div><h2>Title</h2><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div></body>"


@pytest.mark.parametrize("part", [
    "<div id='comments'><p>{}</p></div>", "<div class='comment'>{}</div>", "<p class='notice'>{}</p>",
    "<div class='promo big'>{}</div>", "<article class='comment'><p>{}</p></article>", "<article><p>{}</p></article>",
    "<section class='comments'><article><p>{}</p></article></section>", "<form><p>{}</p></form>"])
def test_parts_of_an_article_that_are_not_its_text(part):
    html = f"<body><article><h1>Title</h1><p>{LONG}</p>{part.format('Other words. ' * 60)}<p>End.</p></article></body>"
    assert main_text.main_text(html).split("\n\n") == ["Title", LONG.strip(), "End."]


@pytest.mark.parametrize("wrapper", ["<form>{}</form>", "<div class='side-by-side'>{}</div>", "<div class='social'>{}</div>",
                                     "<form><div class='has-sidebar'>{}</div></form>", "<main><form>{}</form></main>"])
@pytest.mark.parametrize("inner", ["<article>{}</article>", "<div>{}</div>"])
def test_a_wrapper_with_a_misleading_name_keeps_its_article(wrapper, inner):
    page = wrapper.format("<nav>Home</nav>" + inner.format(f"<h1>Title</h1><p>{LONG}</p>"))
    assert main_text.main_text(f"<body>{page}<p>Imprint</p></body>").split("\n\n") == ["Title", LONG.strip()]


def test_what_only_surrounds_an_article_gives_no_text():
    html = "<nav>Home</nav><form><label>Name</label><input><button>Go</button></form><div class='top-menu'>All</div>"
    assert main_text.main_text(f"<body>{html}</body>") == ""
    line = f"<p>{LONG}<span class='share-it'>Share</span> and on.</p>"
    assert main_text.main_text(f"<body>{line}</body>") == LONG + "and on."
    teaser = "<div class='related-items'><article>Read this too</article></div>"
    assert main_text.main_text(f"<body><div><p>{LONG}</p></div>{teaser}</body>") == LONG.strip()


def test_the_ratio_of_text_to_tags_tells_an_article_from_links(monkeypatch):
    wanted = ["Title", LONG.strip(), "Yes.", LONG.strip()]
    assert main_text.main_text(UNMARKED).split("\n\n") == wanted
    monkeypatch.setattr(main_text, "SMOOTHING", np.zeros(5))  # all ratios alike
    assert main_text.main_text(UNMARKED).split("\n\n") != wanted


def test_rows_without_html_and_repeated_rows(spark):
    rows = [(1, "u", UNMARKED, "x"), (1, "u", UNMARKED, "x"), (None, None, None, None), (2, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = sorted((r.n_chars, r.page_id or 0, r.text) for r in extract_main_text(pages).collect())
    text = main_text.main_text(UNMARKED)
    assert found == [(0, 0, ""), (0, 2, ""), (len(text), 1, text), (len(text), 1, text)]
    assert extract_main_text(pages.limit(0)).collect() == []
