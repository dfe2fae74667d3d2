"""Shared stages of the catalog and review jobs, materialised once per data folder.

Like the stage files of a batch workflow, each stage (catalog, matched
reviews, clean tables, splits, features) is computed once and written as
Parquet to the shared stage folder, so later jobs in the same session scan
the columns they need, and a lost executor never forces a recomputation from
the raw dump.  New or changed input files start a new set of stages.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import crawl, features, reviews, sampling, sequence_models, subwords
from ..sources.tables import read_table
from .storage import stored

_STAGES: dict[tuple[str, str, int], "Stages"] = {}


def input_version(spark: SparkSession, data_dir: str) -> int:
    """A hash of the names, times, sizes and file counts of a data folder's tables, asked of the file system alone."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for table in files.listStatus(path):
        held = files.getContentSummary(table.getPath())
        found.append((table.getPath().getName(), table.getModificationTime(), held.getLength(), held.getFileCount()))
    return hash(tuple(sorted(found)))


def stages_for(spark: SparkSession, data_dir: str) -> "Stages":
    """The stage set of ``data_dir`` for this Spark application."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_version(spark, data_dir))
    if key not in _STAGES:
        _STAGES[key] = Stages(spark, data_dir.rstrip("/"))
    return _STAGES[key]


class Stages:
    """Lazily built, stored stage tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, quota: int = crawl.DEFAULT_QUOTA,
                 seed: int = sampling.DEFAULT_SEED):
        self.spark = spark
        self.data_dir = data_dir
        self.quota = quota
        self.seed = seed

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("product_pages")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("review_lines")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.table("aspect_lexicon")

    @cached_property
    def forms(self) -> DataFrame:
        return self.table("word_forms")

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    @cached_property
    def walk(self) -> crawl.CrawlWalk:
        return crawl.crawl_walk(self.pages)

    @cached_property
    def catalog(self) -> DataFrame:
        return stored(crawl.build_catalog(self.pages, self.quota, walk=self.walk), "catalog")

    @cached_property
    def matched(self) -> DataFrame:
        """Parsed dump lines of catalog products, before the mark and text filter."""
        return stored(reviews.match_reviews(self.lines, self.catalog), "matched")

    @cached_property
    def reviews(self) -> DataFrame:
        m = self.matched
        return m.filter(F.col("mark").isNotNull() & F.col("text").isNotNull() & (F.col("text") != "")).select(
            *reviews.REVIEW_COLUMNS)

    @cached_property
    def clean_catalog(self) -> DataFrame:
        return stored(reviews.clean_catalog(self.catalog), "clean_catalog")

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return stored(reviews.clean_reviews(self.reviews, self.lexicon, self.forms), "clean_reviews")

    @cached_property
    def text_marks(self) -> DataFrame:
        """The mark that the supplied network reads from each clean review."""
        coded = subwords.subword_encode(self.clean_reviews.select("file", "line_no", "nmId", "mark", "text_norm"),
                                        self.table("subword_vocab"))
        model = sequence_models.ConvolutionClassifier(sequence_models.read_tensors(self.table("sequence_model")))
        scored = sequence_models.score_sequences(coded, model)
        return stored(scored.select("file", "line_no", "nmId", "mark", "text_mark"), "text_marks")

    @cached_property
    def split_catalog(self) -> DataFrame:
        return stored(sampling.split_random(self.clean_catalog, ["nmId"], self.seed), "split_catalog")

    @cached_property
    def split_reviews(self) -> DataFrame:
        return stored(sampling.split_stratified(self.clean_reviews, "mark", ["file", "line_no"], self.seed), "split_reviews")

    @cached_property
    def tabular(self) -> DataFrame:
        return stored(features.tabular_features(self.split_catalog, self.seed), "tabular")

    @cached_property
    def network_rows(self) -> DataFrame:
        """The tabular features with the brand's index."""
        brands = features.index_category(self.split_catalog).select("nmId", "brand_idx")
        return stored(self.tabular.join(brands, "nmId"), "network_rows")
