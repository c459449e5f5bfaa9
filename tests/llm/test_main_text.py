"""Pages where only the text-to-tag ratio tells the article from the rest."""

from __future__ import annotations

import numpy as np

from eventlake.llm import main_text

LONG = "A long sentence that tells what happened on this day in the city and why it matters."


def links(*names):
    return "<ul>" + "".join(f'<li><a href="/{n}">{n}</a></li>' for n in names) + "</ul>"


def test_menus_that_stand_in_the_body():
    page = f"<html><body>{links('Home', 'World')}<h1>Title</h1>{links('Sport', 'Money', 'Weather')}<p>{LONG}</p><p>Short.</p><p>{LONG}</p>{links('More', 'Older')}"
    assert main_text.extract_text(page) == f"Title {LONG} Short. {LONG}"


def test_menus_inside_an_article():
    page = f"<article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p>{links('One', 'Two', 'Three', 'Four')}</article>"
    assert main_text.extract_text(page) == f"Title {LONG} {LONG}"


def test_a_link_between_paragraphs_is_text():
    page = f'<p>{LONG}</p><p><a href="/s">The full report</a></p><p>{LONG}</p><ul><li>one</li><li>two</li><li>three</li></ul>'
    assert main_text.extract_text(page) == f"{LONG} The full report {LONG} one two three"


def test_parts_without_content_lines_go():
    boxes = "".join(f"<div><b>{n}</b><i>{n}</i></div>" for n in range(8))
    assert main_text.extract_text(f"<body><div>{LONG}<p>{LONG}</div>{boxes}") == f"{LONG} {LONG}"


def test_the_ratio_decides(monkeypatch):
    page = f"<body>{links('Home', 'World')}<p>{LONG}</p>"
    assert main_text.extract_text(page) == LONG
    monkeypatch.setattr(main_text, "smoothed", np.ones_like)
    assert "Home World" in main_text.extract_text(page)


def test_pages_of_links_only_and_very_long_pages(spark):
    assert main_text.extract_text(links("Home", "World")) == ""
    assert main_text.extract_text(f"<article>{links('Home')}</article>") == "Home"
    rows = [(1, "u", f"<body>{links('Home')}" + f"<p>{LONG}" * 20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.text for r in main_text.extract_pages(pages).collect()] == [" ".join([LONG] * 20_000)]
    assert main_text.extract_pages(pages.limit(0)).count() == 0
