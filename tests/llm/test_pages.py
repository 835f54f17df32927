from datetime import datetime

import pytest

from hirelens.llm.html_text import extract_text, train_tree
from hirelens.llm.url_lists import filter_captures

LONG = "A long text that goes on and on and says a lot about the sea and all that lives in it, day and night, summer and winter, near and far."
LINK = "<p><a href='/a'>See there</a></p>"
# Made-up pages. On the last one only the neighbours tell a link in the text from the menu.
PAGES = [
    ("<nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div><article><h1>Rock &amp; sea</h1><p><b>First\n line<br>goes on.</p>"
     "<p>Yes.</p><script>var x = '</p>';</script></article><footer>&copy; me</footer>", "Rock & sea\nFirst line goes on.\nYes."),
    ("<article><p>Text</p><div id='comments'><p>A long comment by some reader who liked it a lot</p></div></article><aside>More</aside>", "Text"),
    ("<article><p>Cut off &am", "Cut off &am"), ("<article><p>Cut <b cla", "Cut"), ("", ""), (None, ""), ("<title>x</title><style>p{}</style>", ""),
    (f"<html><head><title>x</title><body class='no-sidebar'><article class='has-comments wide'><p>{LONG}</p></article>", LONG),
    ("<article><p>One link only</p><p>Two <a href='/x'>links here</a></p><ul><li><a href='/y'>Item</a></li></ul></article>", "One link only\nTwo links here\nItem"),
    (f"<div>{LINK * 5}<p>{LONG}</p>{LINK}<p>{LONG}</p></div>", f"{LONG}\nSee there\n{LONG}"),
]


@pytest.fixture(scope="module")
def tree(spark):
    return train_tree(spark)


def test_main_text(spark, tree):
    pages = spark.createDataFrame([(i, "u", html, 7) for i, (html, _) in enumerate(PAGES)], "page_id long, url string, html string, text int")
    found = sorted(extract_text(pages, tree).collect())
    assert [(r.text, r.n_chars) for r in found] == [(text, len(text)) for _, text in PAGES]
    assert extract_text(pages.limit(0), tree).count() == 0


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = lambda d: datetime(2024, 1, d)
    # Made-up lists and captures.
    entries = spark.createDataFrame([
        ("spam", "bad.example", True, day(5)), ("spam", "bad.example", False, day(10)), ("spam", "bad.example", True, day(20)),
        ("ads", "x.bad.example", True, day(1)), ("ads", None, True, day(1)), ("ads", "both.example", True, day(2)), ("ads", "both.example", False, day(2)),
    ], "list_name string, host string, listed boolean, changed_at timestamp")
    captures = [("http://bad.example/a", day(4), None), ("http://Bad.example/a", day(5), "bad.example"), ("//u@y.bad.example:80", day(9), "bad.example"),
                ("http://bad.example", day(10), None), ("http://bad.example", day(25), "bad.example"), ("http://x.bad.example?q", day(6), "x.bad.example"),
                ("http://notbad.example", day(6), None), ("http://both.example", day(6), None), (None, day(6), None), ("http://bad.example", None, None)]
    table = spark.createDataFrame([(i, u, t) for i, (u, t, _) in enumerate(captures)], "page_id long, url string, fetched_at timestamp")
    found = sorted(filter_captures(table.union(table), entries).collect(), key=lambda r: r.page_id)
    assert [(r.blocked, r.listed_host) for r in found] == [(h is not None, h) for _, _, h in captures for _ in range(2)]
    assert filter_captures(table.limit(0), entries).count() == 0
