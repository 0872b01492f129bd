"""Main texts of pages, exact top-k search and the whole pipeline."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm.html_text import extract_main_text, main_text, parse_page
from salesmart.llm.top_k import top_matches

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><div class="menu">menu</div><div class="content c{0}">
<h1>A &amp; B</h1><p>one <i>two</i>\n three<p>four<span class="ad">buy <span>now</span></span> five<script>x="</p>"</script>
<div id="comments">nice</div></div><footer>f</footer></body></html>"""


def test_main_text_follows_the_host(spark):
    rows = [(k, "http://h.example/x", PAGE.format(k)) for k in range(5)]
    # By itself, this page's longest part would be the other container.
    rows.append((5, "http://h.example/y", '<html><body><div class="content c">short</div><div class="x">' + "long " * 50 + "</div></body></html>"))
    rows += [(6, None, "<p>a<p>b"), (7, "http://h.example/z", None), (8, "", "plain  text")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string").withColumn("text", F.lit("clash"))
    got = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert all(got[k].startswith("A & B\none two three\nfour") and "buy" not in got[k] and "nice" not in got[k] for k in range(5))
    assert (got[6], got[7], got[8]) == ("a\nb", "", "plain text")


def own_text(page):
    return main_text(parse_page(page), None)


def test_an_article_is_taken_whole(spark):
    long = "long " * 50
    nested = f"<body><div>logo</div><article><h1>title</h1><p>lead</p><div class=body><p>{long}</p></div></article></body>"
    assert own_text(nested) == f"title\nlead\n{long.strip()}"
    pages = [(k, "http://h.example/x", "<body><div class=a><p>short</p></div></body>") for k in range(3)]
    pages.append((3, "http://h.example/y", f"<body><div class=a><p>short</p></div><div class=b><p>{long}</p></div></body>"))
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {0: "short", 1: "short", 2: "short", 3: f"short\n{long.strip()}"}


def test_wrappers_of_the_article_are_no_asides():
    for wrapper in ("div class='content has-sidebar'", "div id='search-result-article'", "div class='widget'", "form id='search'"):
        tag = wrapper.split()[0]
        page = f"<body><div class='site-header'>top</div><{wrapper}><p>one two three four five six</p><p>seven</p></{tag}></body>"
        assert own_text(page) == "one two three four five six\nseven"
        assert own_text(page.replace("<p>seven</p>", "<article>seven</article>")).endswith("seven")
    assert own_text("<article>text</article><div class='comments'><article>" + "reply " * 90 + "</article></div>") == "text"


def test_top_matches_are_exact(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 16))
    vectors = [(centres[k % 6] + 0.1 * rng.normal(size=16)).tolist() for k in range(900)] + [centres[0].tolist()] * 300
    rows = [*enumerate(vectors), (2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 16)]
    got = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    grid = np.floor(64 * np.array(vectors)).astype(int)
    want = set()
    for q in range(0, len(grid), 20):
        scores = grid @ grid[q]
        best = [k for k in np.lexsort((np.arange(len(grid)), -scores)) if k != q][:5]
        want |= {(q, rank, int(k), int(scores[k])) for rank, k in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_pipeline_drops_copies_and_benchmark_passages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 250")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    planted = spark.createDataFrame([(9001, f"und so {item} weiter", "de", "s", 1), (9002, "?! 12", "de", "s", 5)], docs.schema)
    copy = docs.where("doc_id = 3").withColumn("doc_id", F.lit(9000).cast("long"))
    rows = docs.union(planted).union(copy)
    for _, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, sf001)
        assert rows.columns == docs.columns
    kept = {r.doc_id for r in rows.select("doc_id").collect()}
    assert 3 in kept and not kept & {9000, 9001, 9002} and len(kept) > 150


def test_pipeline_drops_copies_at_a_similarity_of_82_per_cent(spark, sf001):
    words = [f"word{k}" for k in range(104)]  # 100 shingles, of which the other text shares 90: 90 / 110 = 0.82
    texts = [" ".join(words), " ".join([*words[:94], *(f"new{k}" for k in range(10))])]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in enumerate(texts)], schema)
    assert [r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, sf001).collect()] == [0]


def test_pipeline_keeps_texts_if_no_document_is_labelled(spark, sf001):
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame([(1, "some text", None, "s", 9), (2, "?! 12", None, "s", 5), (3, None, None, "s", 0)], schema)
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, sf001).collect()] == [1]


def test_pipeline_judges_rows_that_share_an_id_singly(spark, sf001):
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "only here"), (3, "loaded twice"), (3, "loaded twice")]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], schema)
    kept = sorted((r.doc_id, r.text) for r in corpus_pipeline.one_of_each(spark, docs, sf001).collect())
    assert kept == [(1, "a b c d e f"), (2, "only here"), (3, "loaded twice")]


def test_markup_as_people_write_it():
    assert own_text("<article><p title=it's>One two.</p><p>Don't stop.</p></article>") == "One two.\nDon't stop."
    assert own_text("<article><p title=\"a > b\" lang='>'>One.</p></article>") == "One."
    page = "<header>Site</header><article><header class=post-header><h1>Head</h1></header><p>Text</p><footer>End</footer></article>"
    assert own_text(page) == "Head\nText"
    # Menus around everything, of which only the outer ones hold the article.
    assert own_text("<div class=menu><div class=search><article><p>Text</p></article><nav>Home</nav></div></div><p>by</p>") == "Text\nby"


def test_deep_and_broken_pages_take_little_time():
    started = time.monotonic()
    assert own_text("<div>" * 16_000 + "x") == "x"
    assert own_text("<div>word" * 16_000).count("word") == 16_000
    assert own_text("<div>" * 16_000 + "</section>" * 16_000 + "x") == "x"
    assert own_text("<div class=menu>t" * 5_000)
    assert own_text('<a b="' * 20_000).startswith("<a b=")
    assert time.monotonic() - started < 10


def test_texts_of_odd_tables(spark):
    page = "<html><body><nav>Home</nav><article><p>Long &amp; short</p></article></body></html>"
    rows = [(1, "http://a.example/1", page), (1, "http://a.example/1", page), (2, None, page), (3, "http://a.example/3", None), (4, "", "")]
    frame = spark.createDataFrame([(*row, "clash", "clash") for row in rows], "page_id long, url string, html string, _host string, _path string")
    found = [(r.page_id, r.text) for r in extract_main_text(frame.drop("_host", "_path")).collect()]
    assert sorted(found) == [(1, "Long & short"), (1, "Long & short"), (2, "Long & short"), (3, ""), (4, "")]
    assert extract_main_text(frame.drop("_host", "_path").limit(0)).count() == 0
