"""Crawl-order operators over landed search pages.

The crawler walks each category's queries in order (query_ord, query_tag)
and each query's pages in order.  A query stops at an empty page, at the
page cap, or at the third consecutive page that shows no product unseen so
far in the category; pages after the stop are never read, so their
products do not count as seen for later queries.

That rule is sequential: whether a page adds new products depends on which
earlier pages were read.  ``crawl_walk`` evaluates it as a fixed point
over DataFrames.  Starting from "every readable page is read", each pass
recomputes the first read sighting of every (category, id) with a grouped
min, the number of new ids per page, and each query's stop with a window
over that query's pages only.  The first query of a category depends on
nothing earlier, so it is exact after one pass, the second after two, and
so on; the read set usually stops changing after very few passes, and that
fixed point is the unique sequential answer.

The walk runs on a slim page index (ids only).  Product attributes are
parsed afterwards, and only from the pages that hold catalog rows, whose
number is bounded by the quota.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.once import with_once
from ..sources.pages import PAGE_KEY, catalog_select, json_array, parse_pages
from .joins import join_small, spread
from .ranking import block_rank

DEFAULT_QUOTA = 4000
DEFAULT_MAX_PAGES = 40
DEFAULT_STALE_LIMIT = 3

# Sighting order is packed into one bigint: query rank, page, position.
PAGE_BITS = 20
POS_BITS = 24

ID_SCHEMA = T.StructType([T.StructField("id", T.LongType())])


@dataclass
class CrawlWalk:
    """Result of walking landed pages.

    ``pages``: one row per readable page (category, query_tag, qrank, page,
    pkey) with ``new_ids``, ``is_read`` and ``stop_reason`` (why the query
    ends at this page, if it does).  ``index``: the slim page index.
    ``passes``: fixed-point passes needed.
    """

    pages: DataFrame
    index: DataFrame
    passes: int


def page_index(pages: DataFrame) -> DataFrame:
    """One row per landed page with its ids only, parsed with a narrow schema.

    Adds ``qrank`` (1-based order of the query in its category), ``pkey``
    (packed page order) and ``readable``.  Unreadable bodies (null,
    truncated, not an array) keep their row with ``readable`` false.
    """
    parsed = with_once(spread(pages).select("path", *PAGE_KEY, "body"), "_items", json_array(F.col("body"), ID_SCHEMA))
    idx = parsed.select(
        "path", *PAGE_KEY,
        F.col("_items").isNotNull().alias("readable"),
        F.transform("_items", lambda x: x["id"]).alias("ids"),
    )
    # From the pages as landed: taken from the index, the queries would have every body parsed once more.
    queries = pages.select("category", "query_ord", "query_tag").distinct()
    qorder = Window.partitionBy("category").orderBy("query_ord", "query_tag")
    queries = queries.withColumn("qrank", F.row_number().over(qorder).cast("bigint"))
    idx = idx.join(queries, ["category", "query_ord", "query_tag"])
    return idx.withColumn("pkey", F.shiftleft(F.col("qrank"), PAGE_BITS) + F.col("page"))


def check_index_bounds(index: DataFrame) -> None:
    """Guard the packed order key: page numbers and array sizes must fit."""
    row = index.agg(F.max("page"), F.min("page"), F.max(F.size("ids"))).first()
    if row[0] is not None and (row[0] >= (1 << PAGE_BITS) or row[1] < 0):
        raise ValueError(f"page numbers must lie in [0, {1 << PAGE_BITS}), got {row[1]}..{row[0]}")
    if row[2] is not None and row[2] >= (1 << POS_BITS):
        raise ValueError(f"a page holds {row[2]} entries, more than {1 << POS_BITS}")


def page_sightings(index: DataFrame) -> DataFrame:
    """First position of each non-zero id on each readable page.

    ``array_position`` finds an id's first occurrence within its own page,
    so repeated ids on one page collapse without a shuffle.
    """
    first_on_page = F.array_position(F.col("_ids"), F.col("nmId")) == F.col("pos") + 1
    e = index.filter("readable").select("category", "pkey", F.col("ids").alias("_ids"),
                                        F.posexplode("ids").alias("pos", "nmId"))
    return e.filter(F.col("nmId").isNotNull() & (F.col("nmId") != 0) & first_on_page).select(
        "category", "pkey", "nmId",
        (F.shiftleft(F.col("pkey"), POS_BITS) + F.col("pos")).alias("skey"),
    )


def _walk_pass(page_table: DataFrame, sightings: DataFrame, read: DataFrame,
               max_pages: int, stale_limit: int) -> DataFrame:
    read_keys = read.filter("is_read").select("category", "pkey")
    first = (
        sightings.join(read_keys, ["category", "pkey"], "left_semi")
        .groupBy("category", "nmId")
        .agg(F.min("pkey").alias("pkey"))
    )
    new = first.groupBy("category", "pkey").agg(F.count(F.lit(1)).alias("new_ids"))
    m = page_table.join(new, ["category", "pkey"], "left").withColumn(
        "new_ids", F.coalesce("new_ids", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("category", "qrank").orderBy("page")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        m.withColumn("_idx", F.row_number().over(w))
        .withColumn("_last_new", F.max(F.when(F.col("new_ids") > 0, F.col("_idx"))).over(upto))
        .withColumn("_run", F.col("_idx") - F.coalesce("_last_new", F.lit(0)))
        .withColumn(
            "stop_reason",
            F.when(F.col("is_empty"), "empty")
            .when(F.col("_run") >= stale_limit, "stale")
            .when(F.col("page") >= max_pages, "cap"),
        )
        .withColumn("_end", F.min(F.when(F.col("stop_reason").isNotNull(), F.col("_idx"))).over(whole))
        .withColumn("is_read", F.col("_end").isNull() | (F.col("_idx") <= F.col("_end")))
        .withColumn("stop_reason", F.when(F.col("_idx") == F.col("_end"), F.col("stop_reason")))
        .drop("_idx", "_last_new", "_run", "_end")
    )


def crawl_walk(pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES,
               stale_limit: int = DEFAULT_STALE_LIMIT, max_passes: int | None = None) -> CrawlWalk:
    """Evaluate the sequential crawl stop rule as a fixed point (see module doc).

    The page index and each pass are checkpointed to the session's reliable
    checkpoint folder, which cuts lineage and survives lost executors.
    """
    index = page_index(pages).checkpoint(eager=True)
    check_index_bounds(index)
    page_table = index.filter("readable").select(
        "category", "query_tag", "qrank", "page", "pkey", (F.size("ids") == 0).alias("is_empty"))
    sightings = page_sightings(index).select("category", "pkey", "nmId").persist()
    if max_passes is None:
        most = index.groupBy("category").agg(F.max("qrank").alias("q")).agg(F.max("q")).first()[0]
        max_passes = int(most or 0) + 1
    read = page_table.withColumn("is_read", F.lit(True))
    passes = 0
    while True:
        passes += 1
        nxt = _walk_pass(page_table, sightings, read, max_pages, stale_limit).checkpoint(eager=True)
        changed = (
            nxt.select("category", "pkey", F.col("is_read").alias("_now"))
            .join(read.select("category", "pkey", F.col("is_read").alias("_was")), ["category", "pkey"])
            .filter(F.col("_now") != F.col("_was"))
            .limit(1)
            .count()
        )
        read = nxt
        if changed == 0 or passes >= max_passes:
            break
    sightings.unpersist()
    return CrawlWalk(read, index, passes)


def stale_page_cutoff(pages: DataFrame, walk: CrawlWalk | None = None,
                      max_pages: int = DEFAULT_MAX_PAGES, stale_limit: int = DEFAULT_STALE_LIMIT) -> DataFrame:
    """Per crawled query: last page read, why the walk stopped, new ids found.

    reason is 'empty', 'stale' or 'cap' at the stopping page, or 'end' when
    the query ran out of landed pages.  A query whose pages are all
    unreadable has no last page.
    """
    walk = walk or crawl_walk(pages, max_pages, stale_limit)
    read = walk.pages.filter("is_read")
    per_query = read.groupBy("category", "query_tag").agg(
        F.max("page").cast("int").alias("last_page"),
        F.max("stop_reason").alias("_stop"),
        F.sum("new_ids").cast("bigint").alias("n_new"),
    )
    queries = walk.index.select("category", "query_tag").distinct()
    return queries.join(per_query, ["category", "query_tag"], "left").select(
        "category",
        "query_tag",
        "last_page",
        F.coalesce("_stop", F.lit("end")).alias("reason"),
        F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
    )


def _ranked_firsts(index: DataFrame, read: DataFrame | None, quota: int) -> DataFrame:
    """First (read) sighting per (category, id), ranked in walk order, seq <= quota."""
    s = page_sightings(index)
    if read is not None:
        s = s.join(read.filter("is_read").select("category", "pkey"), ["category", "pkey"], "left_semi")
    first = s.groupBy("category", "nmId").agg(F.min("skey").alias("skey"))
    first = first.withColumn("_q", F.shiftright("skey", PAGE_BITS + POS_BITS))
    ranked = block_rank(first, ["category"], ["_q"], ["skey"], out="seq", limit=quota)
    return ranked.select(
        "category", "nmId", "seq",
        F.shiftright("skey", POS_BITS).alias("pkey"),
        (F.col("skey").bitwiseAND((1 << POS_BITS) - 1)).cast("int").alias("pos"),
    )


def first_seen_products(pages: DataFrame, quota: int = DEFAULT_QUOTA,
                        index: DataFrame | None = None) -> DataFrame:
    """First sighting per (category, id) in crawl order over every readable page.

    No stale cutoff applies.  seq is the 1-based rank in the category's
    walk, kept up to the quota; ranks are computed per query block, so no
    window spans a whole category's products.
    """
    index = index if index is not None else page_index(pages)
    firsts = _ranked_firsts(index, None, quota)
    paths = index.select("category", "pkey", "path")
    return join_small(paths, firsts, ["category", "pkey"]).select("category", "nmId", "seq", "path", "pos")


def build_catalog(pages: DataFrame, quota: int = DEFAULT_QUOTA, walk: CrawlWalk | None = None,
                  max_pages: int = DEFAULT_MAX_PAGES, stale_limit: int = DEFAULT_STALE_LIMIT) -> DataFrame:
    """The product catalog: first read sighting per category, in crawl order, up to the quota.

    Only pages holding catalog rows are parsed with the full product
    schema, joined to the (quota-bounded) catalog keys.
    """
    walk = walk or crawl_walk(pages, max_pages, stale_limit)
    firsts = _ranked_firsts(walk.index, walk.pages, quota).checkpoint(eager=True)
    n = firsts.count()
    page_keys = firsts.select("category", "pkey").distinct()
    keyed = walk.index.select("path", "category", "pkey").join(
        F.broadcast(page_keys) if n <= 1_000_000 else page_keys, ["category", "pkey"], "left_semi")
    body = pages.select("path", "body").join(keyed, "path")
    entries = parse_pages(body).filter("readable").select(
        "category", "pkey", F.posexplode("products").alias("pos", "p"))
    rows = firsts.join(entries, ["category", "pkey", "pos"], "left")
    return rows.select(*catalog_select("p"), "seq")


def crawl_status(pages: DataFrame, catalog: DataFrame, quota: int = DEFAULT_QUOTA) -> DataFrame:
    """Per category with landed pages: products collected and why collection stopped.

    reason is 'target' when the quota was filled, else 'exhausted'; complete
    is true in every row exactly when every category reached the target.
    """
    cats = pages.select("category").distinct()
    counts = catalog.groupBy("category").agg(F.count(F.lit(1)).alias("n_products"))
    status = cats.join(counts, "category", "left").select(
        "category",
        F.coalesce("n_products", F.lit(0)).cast("bigint").alias("n_products"),
    ).withColumn("reason", F.when(F.col("n_products") == quota, "target").otherwise("exhausted"))
    everywhere = Window.partitionBy(F.lit(0))
    return status.withColumn("complete", F.bool_and(F.col("reason") == "target").over(everywhere))


def recrawl_list(index: DataFrame, cutoff: DataFrame, status: DataFrame, max_pages: int = DEFAULT_MAX_PAGES) -> DataFrame:
    """Pages to fetch, or fetch again, before categories below their quota are complete.

    Due are a query's pages up to the one where the crawler stops, or if it
    ran out of landed pages, one more than the highest of them. `why` says
    whether a due page is 'unreadable', comes 'next' or is 'missing'.
    """
    query = ["category", "query_tag"]
    landed = index.groupBy(*query, "page").agg(F.bool_or("readable").alias("readable"))
    highest = landed.groupBy(*query).agg(F.max("page").alias("highest"))
    until = F.when(F.col("reason") == "end", F.least(F.col("highest") + 1, F.lit(max_pages))).otherwise(F.col("last_page"))
    short = status.filter("reason = 'exhausted'").select("category")
    due = (cutoff.join(F.broadcast(short), "category", "left_semi").join(highest, query).withColumn("until", until).filter("until > 0")
           .select(*query, "highest", F.explode(F.sequence(F.lit(1), F.col("until"))).alias("page")))
    why = F.when(F.col("readable").isNotNull(), "unreadable").when(F.col("page") == F.col("highest") + 1, "next").otherwise("missing")
    return due.join(landed, [*query, "page"], "left").filter("readable is not true").select(
        *query, F.col("page").cast("int").alias("page"), why.alias("why"))
