import random
import re
from html import unescape
from itertools import product

from tremorlake.llm.main_text import TEXT_WEIGHTS, PageBlocks, cheapest_labels, extract_main_text, main_blocks


def main_text(html):
    return " ".join(main_blocks(PageBlocks(html), TEXT_WEIGHTS))


def test_labels_are_the_cheapest_of_all():
    draw = random.Random(5)
    for _ in range(300):
        n = draw.randint(1, 9)
        gains = [float(draw.randint(-4, 4)) for _ in range(n)]
        ties = [(a, b, float(draw.randint(1, 3))) for a in range(n) for b in range(a) if draw.random() < 0.4]
        cost = lambda labels: sum(g * (not l) if g > 0 else -g * l for g, l in zip(gains, labels)) + sum(w for a, b, w in ties if labels[a] != labels[b])
        least = min(map(cost, product((False, True), repeat=n)))
        largest = max((labels for labels in product((False, True), repeat=n) if cost(labels) == least), key=sum)
        assert tuple(cheapest_labels(gains, ties)) == largest


def test_pages_with_an_article_element(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    found = {(r.page_id, r.url): r for r in extract_main_text(pages).collect()}
    for page in pages.collect():
        article = re.search("<article>(.*)</article>", page.html or "", re.S)
        plain = re.sub("[\t-\r ]+", " ", unescape(re.sub("<[^>]+>", " ", article[1] if article else ""))).strip(" ")
        row = found[page.page_id, page.url]
        assert (row.text, row.n_chars) == (plain, len(plain))


# The pages below are made up for the tests.
ARTICLE = "<h1>A quiet harbour</h1><p>The boats came in before dawn, as they always had.</p><ul><li>Herring</li><li>Cod</li></ul><p>Nobody spoke.</p>"
PLAIN = "A quiet harbour The boats came in before dawn, as they always had. Herring Cod Nobody spoke."


def test_layouts_without_semantic_elements():
    menu = "".join(f'<li><a href="/{k}">Section {k}</a></li>' for k in range(6))
    page = f"""<body class="has-sidebar"><div id="header"><a href="/">The Paper</a></div><div class="cookie-notice">We use cookies to improve your visit.</div>
      <div class="main-menu"><ul>{menu}</ul></div>
      <div class="content-sidebar-wrap"><div class="post-content">{ARTICLE}
      <div class="advert">Buy boots today, half price.</div><p>The tide turned.</p>
      <form action="/join"><label>Email</label> <input name="e"> Join our list of readers.</form></div>
      <div id="comments"><div class="comment-body"><p>I loved this story, thank you for writing it.</p></div></div>
      <div class="sidebar"><div class="text">Most read stories of the week are here.</div></div></div>
      <div id="footer">All rights reserved.</div></body>"""
    assert main_text(page) == PLAIN + " The tide turned."


def test_plain_and_wrapped_pages():
    links = "".join(f"<a href='/{k}'>Page {k}</a> " for k in range(9))
    assert main_text(f"<div>{links}</div><div>{ARTICLE}</div><div>{links}</div>") == PLAIN
    assert main_text(f"<form id='page'><nav>{links}</nav><main>{ARTICLE}</main></form>") == PLAIN
    assert main_text("<article><header><h1>Title</h1></header><p>Text.</p><footer>Filed under: sea</footer></article>") == "Title Text."


def test_broken_markup_and_character_references():
    assert main_text("<p>One<p>t<b>w</b>o &amp;amp; 3 &lt; 4 &eacute;<br>five\n\t six<!-- no --><script>var t = '</p>';</script>") == "One two &amp; 3 < 4 é five six"
    assert main_text("<article><p title='a > b'>Kept.</p></div></section><p>Also kept.</p><a hre") == "Kept. Also kept."
    assert main_text("<article>" + "<div>" * 3000 + "Deep." + "<p>Long text." * 20_000).startswith("Deep. Long text. Long")
    assert main_text("") == main_text("<body></body>") == main_text("<script>x") == ""


def test_odd_rows(spark):
    schema = "page_id long, url string, html string, text string, n_chars int"
    rows = [(1, None, None, "x", 1), (2, "u", "", "x", 1), (3, "u", "<p>One.", "x", 1), (3, "u", "<p>One.", "x", 1)]
    found = extract_main_text(spark.createDataFrame(rows, schema)).select("page_id", "url", "text", "n_chars").collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [(1, None, "", 0), (2, "u", "", 0), (3, "u", "One.", 4), (3, "u", "One.", 4)]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0
