import json
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import crawl
from tests.reference_walk import walk_pages


def _rows(df):
    return [r.asDict() for r in df.select("path", "category", "query_ord", "query_tag", "page", "body").collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_walk_matches_sequential_crawler(spark, data_root, folder):
    pages = spark.read.parquet(os.path.join(data_root, folder, "product_pages.parquet"))
    walk = crawl.crawl_walk(pages)
    got = {(r.category, r.query_tag): (r.last_page, r.reason, r.n_new)
           for r in crawl.stale_page_cutoff(pages, walk).collect()}
    stops, firsts = walk_pages(_rows(pages))
    assert got == stops
    cat = {(r.category, r.nmId): r.seq for r in crawl.build_catalog(pages, walk=walk).collect()}
    assert cat == {k: v[0] for k, v in firsts.items()}


def _page(cat, tag, qord, page, ids):
    body = json.dumps([{"id": i, "name": f"n{i}", "brand": "b", "feedbacks": 1, "priceU": 100 * (i or 0)} for i in ids])
    return (f"{cat}/{tag}/page_{page:03d}.json", cat, tag, qord, page, body)


def test_cut_pages_do_not_count_as_seen(spark):
    # Pages invented for the test.  Query q1 stops after three stale pages,
    # so id 50 on its fifth page is never read and is new again in q2; q2's
    # pages 2-4 are then stale only because of q1's earlier pages, and id 60
    # on q2's unread fifth page is new again in q3.
    rows = [
        _page("c", "q1", 1, 1, [1, 2]),
        _page("c", "q1", 1, 2, [1]),
        _page("c", "q1", 1, 3, [2]),
        _page("c", "q1", 1, 4, [1, 2]),
        _page("c", "q1", 1, 5, [50]),
        _page("c", "q2", 2, 1, [50, 0, None]),
        _page("c", "q2", 2, 2, [1]),
        _page("c", "q2", 2, 3, [2]),
        _page("c", "q2", 2, 4, [50]),
        _page("c", "q2", 2, 5, [60]),
        _page("c", "q3", 3, 1, [60, 61]),
        _page("c", "q3", 3, 2, []),
        _page("c", "q3", 3, 3, [70]),
        ("c/q4/page_001.json", "c", "q4", 4, 1, '[{"id": 80}, {"id": 8'),
        _page("d", "q9", 1, 1, [1]),
    ]
    pages = spark.createDataFrame(rows, "path string, category string, query_tag string, query_ord int, page int, body string")
    walk = crawl.crawl_walk(pages)
    got = {(r.category, r.query_tag): (r.last_page, r.reason, r.n_new)
           for r in crawl.stale_page_cutoff(pages, walk).collect()}
    stops, firsts = walk_pages([dict(zip(["path", "category", "query_tag", "query_ord", "page", "body"], r)) for r in rows])
    assert got == stops
    assert got[("c", "q1")] == (4, "stale", 2)
    assert got[("c", "q2")] == (4, "stale", 1)
    assert got[("c", "q3")] == (2, "empty", 2)
    assert got[("c", "q4")] == (None, "end", 0)
    assert walk.passes >= 2
    cat = {(r.category, r.nmId): r.seq for r in crawl.build_catalog(pages, walk=walk).collect()}
    assert cat == {k: v[0] for k, v in firsts.items()}
    limited = {(r.category, r.nmId) for r in crawl.build_catalog(pages, quota=2, walk=walk).collect()}
    assert limited == {("c", 1), ("c", 2), ("d", 1)}
    status = {r.category: (r.n_products, r.reason, r.complete)
              for r in crawl.crawl_status(pages, crawl.build_catalog(pages, quota=2, walk=walk), 2).collect()}
    assert status == {"c": (2, "target", False), "d": (1, "exhausted", False)}


def test_bodies_are_read_once_for_the_index(spark):
    read = spark.sparkContext.accumulator(0)

    def body(path: str) -> str:
        read.add(1)
        return '[{"id": 7}]'

    pages = spark.range(12).selectExpr("string(id) as path", "'c' as category", "int(id % 3) as query_ord",
                                       "string(id % 3) as query_tag", "int(id) as page")
    index = crawl.page_index(pages.withColumn("body", F.udf(body, "string").asNondeterministic()("path"))).collect()
    assert {(int(r.path), r.qrank, tuple(r.ids)) for r in index} == {(i, i % 3 + 1, (7,)) for i in range(12)}
    assert read.value == 12


def test_first_seen_ignores_cutoff(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "product_pages.parquet"))
    _, firsts = walk_pages(_rows(pages), cutoff=False)
    got = {(r.category, r.nmId): (r.seq, r.path, r.pos) for r in crawl.first_seen_products(pages).collect()}
    assert got == firsts
