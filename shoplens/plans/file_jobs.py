"""Jobs that start from the files which crawler and dump leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import crawl, reviews
from ..sources.dump import read_dump_files
from ..sources.pages import read_landed_files
from .storage import stored


def reviews_from_files(spark: SparkSession, page_dir: str, dump_dir: str, query_order: DataFrame,
                       quota: int = crawl.DEFAULT_QUOTA) -> tuple[DataFrame, DataFrame]:
    """The catalog from folders of landed pages, and the dump's reviews of its products; both are stored as tables.

    Unreadable pages and lines are skipped. ``query_order`` is the crawler's plan (category, query_tag, query_ord).
    """
    catalog = stored(crawl.build_catalog(read_landed_files(spark, page_dir, query_order), quota), "catalog")
    return catalog, stored(reviews.ingest_reviews(read_dump_files(spark, dump_dir), catalog), "reviews")
