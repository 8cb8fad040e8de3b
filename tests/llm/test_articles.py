"""Article extraction on pages made up for the tests."""

import random
from collections import Counter, defaultdict

import pytest

from crewlens.llm import articles

SCHEMA = "page_id long, url string, html string"


def _page(i: int, body: str) -> str:
    return (f'<html><head><title>t{i}</title></head><body><ul class="menu-{i}"><li><a href="/{i}">Home {i}</a></ul>'
            f'<div class="post"><h1>Story {i}</h1>{body}<p>Share this story</p><div id="comments"><p>Nice one, {i}!</p></div></div>'
            f"<p>Weather: {i} degrees</p><footer>&copy; {i}</footer></body></html>")


def test_template_text_and_surroundings_go(spark):
    body = lambda i: f"<p>All about  {i} &amp; <b>more\n</b>than {i * i}.<br>Next</p><p>" + f"word{i} " * 60 + "</p>"
    rows = [(i, f"https://a.example/{i}", _page(i, body(i))) for i in range(40)]
    rows += [(100, "https://b.example/1", _page(1, body(1)))]  # a single page shows no template
    got = {r["page_id"]: r for r in articles.extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in range(40):
        want = f"Story {i}\nAll about {i} & more than {i * i}. Next\n" + " ".join([f"word{i}"] * 60)
        assert (got[i]["text"], got[i]["n_chars"]) == (want, len(want))
    assert got[100]["text"].endswith("word1\nShare this story")


def test_copies_of_one_article_stay(spark):
    html = _page(1, "<p>" + "the same text " * 50 + "</p>")
    rows = [(i, "https://a.example/", html.replace("t1", f"t{i}")) for i in range(30)]
    texts = {r["text"] for r in articles.extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert texts == {"Story 1\n" + " ".join(["the same text"] * 50) + "\nShare this story"}


def test_odd_pages(spark):
    rows = [
        (1, None, None), (1, None, ""), (2, "not a url", "plain & simple"), (3, None, "<p>open <b>bold <p>next<script>if (a<b) '</p>'"),
        (4, "http://x/", "<!-- never closed <p>x"), (5, "http://x/", "<main><header><h1>Title</h1></header>" + "<p>long</p>" * 20_000),
        (6, "http://y/", "a < b &lt; c &copy &#x41;&#xD800; 1<2"),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA + ", text string")
    got = sorted((r["page_id"], r["text"]) for r in articles.extract_articles(df).collect())
    assert got == [(1, ""), (1, ""), (2, "plain & simple"), (3, "open bold\nnext"), (4, ""),
                   (5, "Title" + "\nlong" * 20_000), (6, "a < b < c © A� 1<2")]
    assert articles.extract_articles(df.limit(0)).count() == 0


def test_hashed_vectors_group_like_the_vectors_themselves(spark):
    pick = random.Random(5)
    pages = [(i, "h", "<html><body>" + "".join(f"<{t}>x</{t}>" * pick.choice([0, 1, 1, 2]) for t in ("div", "section", "ul", "table")) + "</body></html>")
             for i in range(12)]
    vectors = defaultdict(Counter)
    for i, _, html in pages:
        for place, n in articles.read_page(html)[1].items():
            vectors[articles.key(place)][i] = n
    tokens = articles.map_batches(spark.createDataFrame(pages, "page_id long, host string, html string"), articles._page_tokens, articles.TOKEN_SCHEMA)
    sums = {r["token"]: r["s"] for r in tokens.where("depth > 0").groupBy("token").agg({"vector_part": "sum"}).withColumnRenamed("sum(vector_part)", "s").collect()}
    for a in vectors:
        for b in vectors:
            assert (sums[a] == sums[b]) == (vectors[a] == vectors[b])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_table(spark, data_root, folder):
    pages = spark.read.parquet(f"{data_root}/{folder}/pages.parquet")
    got = articles.run_extract_articles(spark, f"{data_root}/{folder}").collect()
    assert len(got) == pages.count()
    assert all(bool(r["text"]) == bool(h) for (h,), r in zip(pages.select("html").orderBy("page_id").collect(), sorted(got, key=lambda r: r["page_id"])) if h)
