"""Templates of hosts: repeated text in articles, comments under any name, and broken pages."""

from __future__ import annotations

import time

from shelfwise.llm import page_text

COLUMNS = "page_id long, url string, html string"


def _story(i: int) -> list[str]:
    return [f"Report {i} on the river {i * k} says that the water rose {k} times." for k in range(1, 7)]


def _texts(spark, sources: list[str]) -> list[str]:
    pages = spark.createDataFrame([(i, "http://h.example/x", s) for i, s in enumerate(sources)], COLUMNS)
    return [r["text"] for r in page_text.main_text(pages).orderBy("page_id").collect()]


def test_fixed_text_and_comments_leave_articles_of_a_host(spark):
    # Made-up pages; readers' names and comments are made up too.
    def page(i: int, around: str) -> str:
        story = "".join(f"<p>{x}</p>" for x in _story(i))
        comments = "".join(f"<div class='r r-{k}'><p>Reader {i}{k}</p><p>I say {i * k}</p></div>" for k in range(i % 3 + 1))
        return (f"<body><{around}><h2>Summary</h2>{story}<p>Buy our boats today</p><div class='zone'>{comments}</div>"
                f"</{around.split()[0]}><p>All boats sold here</p></body>")

    for around in ("article", "div id=text"):
        got = _texts(spark, [page(i, around) for i in range(8)])
        heading = ["Summary"] if around == "article" else []
        assert got == ["\n".join(heading + _story(i)) for i in range(8)]


def test_an_article_published_on_most_pages_stays_whole(spark):
    # Made-up pages.
    page = "<body><nav>Menu</nav><article>" + "".join(f"<p>{x}</p>" for x in _story(1)) + "</article></body>"
    assert set(_texts(spark, [f"{page}<!-- {i} -->" for i in range(7)])) == {"\n".join(_story(1))}


def test_chapters_in_named_sections_stay(spark):
    # Made-up pages.
    sources = ["<article><p>Start</p>" + "".join(
        f"<section class=part><h3>Part {k}</h3><p>{x}</p></section>" for k, x in enumerate(_story(i))) + "</article>"
        for i in range(6)]
    for i, text in enumerate(_texts(spark, sources)):
        assert [x for x in text.split("\n") if x in _story(i)] == _story(i)


def test_broken_pages_take_linear_time():
    start = time.process_time()
    for part in ("a <b ", "<!x ", "<div>x", "<a ' ", "<p \"", "</"):
        page_text.text_blocks(part * 30_000)
    assert time.process_time() - start < 30
