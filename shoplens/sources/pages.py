"""Landed search-result pages.

A landed page is one JSON array of product objects returned by the search
service for one query and page number.  Pages arrive as the
``product_pages`` table (path, category, query_tag, query_ord, page,
fetched_at, body) or as files ``<category>/<query_tag>/page_NNN.json``.
Bodies are parsed with a declared nested schema; a null, truncated or
non-array body marks the page unreadable and is never fatal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.once import with_once
from ..functions.products import product_columns, product_price
from ..operators.joins import join_small
from .paths import path_below

SIZE_PRICE = T.StructType(
    [T.StructField(k, T.LongType()) for k in ("total", "product", "basic")]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("subjectId", T.LongType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("reviewRating", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("feedbacks", T.LongType()),
        T.StructField("pics", T.LongType()),
        T.StructField("salePriceU", T.LongType()),
        T.StructField("priceU", T.LongType()),
        T.StructField(
            "colors",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.LongType())])),
        ),
        T.StructField(
            "sizes",
            T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("price", SIZE_PRICE)])),
        ),
        T.StructField("promoTextCard", T.StringType()),
    ]
)

PAGE_BODY_SCHEMA = T.ArrayType(PRODUCT_SCHEMA)

PAGE_KEY = ["category", "query_ord", "query_tag", "page"]


def json_array(body: Column, item: T.StructType) -> Column:
    """A body that is one whole JSON array, parsed; else null.

    The parser stops at the end of the first value, so the body is parsed as
    a field with the body's hash after it: a cut-off array, or text behind
    it, leaves the hash unread.
    """
    end = F.xxhash64(body)
    schema = T.StructType([T.StructField("items", T.ArrayType(item)), T.StructField("end", T.LongType())])
    whole = F.from_json(F.concat(F.lit('{"items":'), body, F.lit(',"end":'), end.cast("string"), F.lit("}")), schema)
    return F.transform(F.array(whole), lambda w: F.when(body.rlike("^\\s*\\[") & (w["end"] == end), w["items"]))[0]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``products`` (parsed array, null when unreadable) and ``readable``.

    See ``json_array`` for what counts as readable.
    """
    return with_once(pages, "products", json_array(F.col("body"), PRODUCT_SCHEMA)).withColumn(
        "readable", F.col("products").isNotNull())


def read_product_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scan a ``product_pages`` Parquet table and parse its bodies."""
    return parse_pages(spark.read.parquet(path))


def read_landed_files(spark: SparkSession, root: str, query_order: DataFrame) -> DataFrame:
    """Scan landed ``<category>/<query_tag>/page_NNN.json`` files under ``root``, bodies as they are.

    Category, query tag and page number come from the file path.
    ``query_order`` (category, query_tag, query_ord) says when the crawler
    took up each query; pages of other queries are left out.  Empty files
    are not scanned, which is the same as an unreadable page.
    """
    name = path_below(spark, root, F.col("_metadata.file_path"))
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "page_*.json")
        .text(root, wholetext=True)
        .select(F.col("value").alias("body"), name.alias("path"), F.col("_metadata.file_modification_time").alias("fetched_at"))
    )
    parts = F.split("path", "/")
    pages = raw.select(
        "path",
        parts[0].alias("category"),
        parts[1].alias("query_tag"),
        F.regexp_extract("path", "page_([0-9]+)[.]json$", 1).cast("int").alias("page"),
        "fetched_at",
        "body",
    )
    return join_small(pages, query_order.select("category", "query_tag", "query_ord").distinct(), ["category", "query_tag"])


def product_entries(pages: DataFrame) -> DataFrame:
    """One row per array element of every readable page, ``pos`` 0-based."""
    return pages.filter("readable").select(
        "path", *PAGE_KEY, F.posexplode("products").alias("pos", "p")
    ).withColumn("pos", F.col("pos").cast("int"))


def extract_price(pages: DataFrame) -> DataFrame:
    """Price of every product entry, ids as given (including 0 and null)."""
    return product_entries(pages).select(
        "path", "pos", F.col("p.id").alias("id"), product_price("p").alias("price")
    )


CATALOG_COLUMNS = [
    "nmId", "name", "brand", "category", "subject_id", "price", "rating",
    "n_reviews", "n_photos", "colors", "n_colors", "supplier",
]


def catalog_select(p: str, category: str = "category") -> list:
    """Catalog columns, in catalog order, of the product struct column ``p``."""
    cols = product_columns(p)
    return [F.col(category).alias("category") if k == "category" else cols[k].alias(k) for k in CATALOG_COLUMNS]


def flatten_products(pages: DataFrame) -> DataFrame:
    """Every product entry as a flat catalog row; no deduplication."""
    return product_entries(pages).select("path", "pos", *catalog_select("p"))
