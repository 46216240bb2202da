"""Page texts by example, and nearest vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tocoflow.llm import nearest
from tocoflow.llm.main_text import extract_main_text, main_text
from tocoflow.llm.nearest import nearest_vectors

PROSE = "This sentence is long enough to count as the body of an article, and it says so twice."


def test_article_without_page_furniture():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="ad">Buy</div><article><h1>Caf&eacute; &amp; bar</h1><p><b>Bold</b>ly {PROSE}<br><p>Short.<script>var a="<p>"</script>
    <div class="comments"><p>{PROSE}</div></article><aside>{PROSE}</aside><footer>End</footer>"""
    assert main_text(page) == f"Café & bar Boldly {PROSE} Short."


def test_page_without_landmarks_keeps_dense_lines():
    links = "".join(f"<li><a href='{i}'><b>x{i}</b></a></li>" for i in range(12))
    page = f"<body><ul>{links}</ul><div><p>{PROSE}</p><p>{PROSE}</p><p>{PROSE}</p></div><ul>{links}</ul>"
    text = main_text(page)
    assert PROSE in text and text.count(PROSE) == 3 and "x0 x1" not in text


@pytest.mark.parametrize("wrapper", ["<div class='content has-sidebar'>", "<form action='/page'>", "<div id='search-results-page'>",
                                     "<div class='post no-comments'>", "<div class='widget main-column'>"])
@pytest.mark.parametrize("element", ["article", "div"])
def test_wrappers_named_like_furniture_keep_the_article(wrapper, element):
    page = f"""<body><header>Site</header>{wrapper}<{element}><p>{PROSE}</p><p>{PROSE}</p></{element}>
    <div class='comments'><p>{PROSE} I agree.</p></div><div class='newsletter'>Join us</div></{wrapper[1:5].strip()}><footer>End</footer>"""
    assert main_text(page) == f"{PROSE} {PROSE}"


def test_comments_in_article_elements_are_left_out():
    page = f"<article class='post tag-comment'><p>{PROSE}</p></article><article class='comment'><p>{PROSE} So true.</p></article>"
    assert main_text(page) == PROSE


def test_sidebar_longer_than_the_article_stays_out():
    page = f"<div><p>{PROSE}</p></div><div class='sidebar'><p>{PROSE}</p><p>{PROSE}</p></div><form><label>Your name</label></form>"
    assert main_text(page) == PROSE


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p>a<p"), (4, "u", "no tags &amp; text"), (5, "u", "<" * 500)],
                                  "page_id long, url string, html string")
    found = {r["page_id"]: r for r in extract_main_text(pages).collect()}
    assert found[1]["text"] == found[2]["text"] == "" and found[4]["text"] == "no tags & text"
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert extract_main_text(pages.where("page_id < 0")).count() == 0


def _exact(vectors, queries, top):
    ids, rows = np.array(list(vectors)), np.array(list(vectors.values()))
    out = {}
    for q in queries:
        score = (rows * np.array(vectors[q])).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:top]
        out[q] = [int(ids[i]) for i in order]
    return out


def test_nearest_vectors(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(12, 16))
    points = centres[random.integers(0, 12, 3_000)] + 0.4 * random.normal(size=(3_000, 16))
    points[100:400] = points[100]
    vectors = {i: points[i].astype(np.float32).astype(float).tolist() for i in range(3_000)}
    odd = [(5_000, None), (5_020, [0.0] * 16), (5_040, [float("nan")] + [1.0] * 15), (5_060, [None] + [1.0] * 15)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 50 == 0, 10).orderBy("query_id", "rank").toPandas()
    got = found.groupby("query_id")["vec_id"].apply(list).to_dict()
    exact = _exact(vectors, range(0, 3_000, 50), 10)
    assert got.keys() == exact.keys() and got[150] == exact[150]
    assert np.mean([len(set(got[q]) & set(exact[q])) / 10 for q in exact]) >= 0.95
    few = nearest_vectors(table.where("vec_id < 5 or vec_id = 5000"), F.col("vec_id") == 0, 10)
    assert few.count() == 4 and nearest_vectors(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_every_query_finds_as_many_vectors_as_there_are(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_SIZE", 10)
    random = np.random.default_rng(8)
    points = random.normal(size=(600, 8))
    points[:200] = points[0]
    points[200:230] = 50 * np.repeat(random.normal(size=(10, 8)), 3, axis=0)
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.lit(True), 20).groupBy("query_id").count().collect()
    assert len(found) == 600 and {r["count"] for r in found} == {20}
    few = nearest_vectors(table.where("vec_id >= 200 and vec_id < 215"), F.lit(True), 20).groupBy("query_id").count().collect()
    assert len(few) == 15 and {r["count"] for r in few} == {14}


def test_repeated_rows_take_no_places(spark):
    points = np.random.default_rng(10).normal(size=(200, 8))
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    once, thrice = (sorted(map(tuple, nearest_vectors(rows, F.col("vec_id") % 20 == 0).collect()))
                    for rows in (table, table.union(table).union(table)))
    assert len(once) == 200 and thrice == once


def test_a_query_is_sent_to_few_shelves_however_many_lists_it_reads():
    # without clusters, so most lists are in reach
    points = np.random.default_rng(9).normal(size=(4_000, 64))
    graph = nearest.CentroidGraph(nearest.fit_centroids(points[20:], 400, 2))
    graph.sizes[:] = 500
    graph.fill_shelves(graph.sizes)
    assert np.bincount(graph.shelf).max() * 500 <= nearest.SHELF_ROWS
    sent = nearest._asked(graph, points[:20], 21)
    lists = [len(graph.search(row, nearest.SEARCH_RATIO, 21)) for row in points[:20]]
    shelves = [len(first) + len(further) for first, further in zip(sent["first"], sent["further"])]
    assert max(lists) > 100 and max(shelves) <= 20
    assert all(not set(first) & set(further) for first, further in zip(sent["first"], sent["further"]))
