"""Article extraction from made-up pages whose text is known."""

import random
import time

import pytest

from quotecast.llm import page_text

WORDS = "river stone morning light carries over quiet hills and rain falls on old roofs while children run home".split()


def layouts():
    """Page frames as sites use them; the article goes where %s stands."""
    return {
        "plain.example": '<html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body><nav><ul><li><a '
                         'href=/a>Start</a></ul></nav><!-- ad --><div class="ad">Buy now and save a lot today.</div><article>%s'
                         "</article><footer>&copy; us</footer></body></html>",
        "blog.example": '<BODY><div id="header"><h3>My site</h3></div><div class="wrap w12"><div class="post post-%d"><header><h1>Title</h1>'
                        '<span>by me</span></header>%s</div><div id="comments"><p>I think that this is wrong in many ways, sorry.</p></div>'
                        '</div><aside><p>About the author of all these pages, who lives here.</p></aside></body>',
        "old.example": "<table><tr><td><a href=/x>One</a> <a href=/y>Two</a><td class=main>%s<tr><td>",
    }


def block(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_articles_of_known_layouts(spark):
    rng = random.Random(4)
    rows, want = [], {}
    for i in range(300):
        host, frame = rng.choice(list(layouts().items()))
        texts = [block(rng, rng.choice([1, 4, 30, 80])) for _ in range(rng.randrange(1, 9))]
        body = "".join(rng.choice([f"<p>{t}</p>", f"<p>{t}", f"<p><b>{t}<br>", f'<p title="a > b">{t.replace(" ", "  &#10; ", 1)}</p>'])
                       for t in texts)
        rows.append((i, f"http://{host}/{i}", frame % ((i, body) if "%d" in frame else body)))
        want[i] = "\n\n".join((["Title"] if "blog" in host else []) + texts)
    rows += [(1000, None, None), (1001, "http://plain.example/", ""), (1002, "x", "a &lt;b&gt; &am"), (1002, "x", "a &lt;b&gt; &am"),
             (1003, None, "<div class=menu>x</div>")]
    want |= {1000: "", 1001: "", 1002: "a <b> &am", 1003: ""}
    pages = spark.createDataFrame([(*r, 5, 6) for r in rows], "page_id long, url string, html string, page_host int, n_chars int")
    got = page_text.extract(pages.repartition(6))
    assert got.columns == ["page_id", "url", "page_host", "text", "n_chars"]
    found = got.collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert {r.page_id: r.text for r in found} == want


def test_host_outvotes_a_misleading_page(spark):
    """Alone, the page would give its long box, which no class marks."""
    box, frame = block(random.Random(1), 90), '<body><div class="box">%s</div><div class="story">%s</div></body>'
    rows = [(f"//a/{i}", frame % ("Short box", block(random.Random(i), 60))) for i in range(9)] + [("//a/x", frame % (box, "Brief news"))]
    texts = {r.url: r.text for r in page_text.extract(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert page_text.article(rows[-1][1], [page_text.vote(rows[-1][1])[0]]) == box
    assert texts["//a/x"] == "Brief news"


@pytest.mark.parametrize("page", ["<div>" * 100000, "<p" * 300000, "</div>" * 200000, '<a b="' * 100000, "<li>x" * 50000, "<!--" * 200000,
                                  "<script>" * 100000, "&" * 1000000, "<a>x" * 50000,
                                  "<div>x" * 50000])
def test_odd_pages_take_linear_time(page):
    start = time.process_time()
    page_text.vote(page)
    page_text.article(page, ["body", "div div"])
    assert time.process_time() - start < 10


def test_empty_table(spark):
    assert page_text.extract(spark.createDataFrame([], "url string, html string")).count() == 0
