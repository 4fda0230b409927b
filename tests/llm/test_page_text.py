"""Main text of pages: exact round trips of made-up articles through made-up layouts."""

from __future__ import annotations

import random
from html import escape

import pytest

from linkrank.llm.page_text import Page, extract_text, main_text

AROUND = """<!DOCTYPE html><html><head><title>T</title><style>p {{}}</style><script>var t = "</p><p>no";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div id="cookie-notice">We use cookies.</div><div class="ad">Buy <b>now</b></div>
{}
<form><label>Mail</label><input name="q"></form><aside>More</aside><div class="comments"><p>First!</p></div>
<div hidden>unseen</div><footer>&copy; 2030</footer></body></html>"""

LAYOUTS = [
    "<article><header><h1>{title}</h1></header>{body}</article>",
    '<main><h1>{title}</h1><div class="text-7">{body}</div></main>',
    '<div class="post-12 wide"><h1>{title}</h1><div class="entry">{body}</div></div>',
    '<table><tr><td>&nbsp;<td><h1>{title}</h1>{body}</table>',
]


def article(rng):
    """Lines of text with characters that markup must escape."""
    word = lambda: rng.choice(["a<b", "R&D", "é", '"x"', "&amp;", "5 > 4", "日本", "word", "it's"])
    return [" ".join(word() for _ in range(rng.randrange(1, 40))) for _ in range(rng.randrange(2, 9))]


def as_html(rng, layout, lines):
    gap = lambda text: escape(text).replace(" ", rng.choice([" ", "\n  ", "&nbsp;", "<br>", "<!-- x > y --> "]))
    body = "".join(rng.choice(["<p>{}</p>", "<p>{}", "<div><b>{}</b></div>", "<ul><li>{}</ul>", "<blockquote><p>{}</blockquote>"]).format(gap(x)) for x in lines[1:])
    return AROUND.format(layout.format(title=gap(lines[0]), body=body))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_articles_come_back_whole(layout):
    rng = random.Random(layout)
    for _ in range(50):
        lines = article(rng)
        assert main_text(as_html(rng, layout, lines), []) == "\n".join(lines)


def test_paths_are_general():
    page = Page('<html><body><div class="post-12 x"><p>Some text</p></div></body></html>')
    assert page.path(page.main_container()) == "html/body/div.post-#"


def test_a_host_agrees_on_its_layout(spark):
    """A short article beside a long unmarked box is found by the layout of the host's other pages."""
    page = '<body><div class="a{}"><p>{}</p></div><div class="b"><p>{}</p></div></body>'
    box = "Read this too. " * 5
    pages = [(i, f"https://Site.example/{i}", page.format(i, f"Article {i} " * 200, box)) for i in range(9)]
    pages += [(9, "http://site.example?x", page.format(9, "Short.", box)), (10, None, page.format(9, "Short.", box))]
    got = dict(extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).select("page_id", "text").collect())
    assert got == {i: ("Article %d " % i * 200).strip() for i in range(9)} | {9: "Short.", 10: box.strip()}


def test_odd_pages(spark):
    deep = "<div>" * 3_000 + "deep" + "</div>" * 10
    long = "<p>word &lt;</p>" * 100_000
    pages = [(1, None, None), (2, "u", ""), (2, "u", ""), (3, "http://h/", "plain < text > &amp; more"), (4, "http://h/", deep), (5, "http://i/", long)]
    pages += [(None, "http://i/", "<p class='x>y\">unclosed</p>"), (6, "http://j/", "<script>var x;"), (7, "http://k/", "</div></p><p>end tags")]
    frame = spark.createDataFrame([(*p, 5, "clash") for p in pages], "page_id long, url string, html string, n_chars int, text string")
    got = extract_text(frame)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    want = ["", "", "", "plain < text > & more", "deep", "\n".join(["word <"] * 100_000)]
    rows = {(r[0], r[1]): r for r in got.collect()}
    assert got.count() == len(pages)
    assert [rows[p[0], p[1]].text for p in pages[:6]] == want
    assert rows[7, "http://k/"].text == "end tags" and rows[6, "http://j/"].text == ""
    assert all(r.n_chars == len(r.text) for r in rows.values())
    assert extract_text(frame.filter("false")).collect() == []
