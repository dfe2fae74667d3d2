"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

A data folder holds the input tables as ``<name>.parquet``: product_pages,
review_lines, aspect_lexicon, word_forms, stop_words, run_log and
epoch_log.  Shared stages come from ``plans.stages``; jobs that publish
tables write them below a fresh run folder (``plans.storage``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import crawl, features, metrics, models, profile, reviews, runs, sampling
from ..sources import sinks
from ..sources.pages import extract_price as _extract_price
from ..sources.pages import flatten_products as _flatten_products
from ..sources.pages import parse_pages
from .stages import stages_for
from .storage import new_run_dir

NUMERIC_CATALOG = ["price", "rating", "n_reviews", "n_photos", "n_colors", "title_len"]


# ------------------------------------------------------------------ catalog

def extract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of every product entry of every readable landed page."""
    return _extract_price(parse_pages(stages_for(spark, data_dir).pages))


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product entry of every readable page as a flat catalog row."""
    return _flatten_products(parse_pages(stages_for(spark, data_dir).pages))


def first_seen_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sighting per category and id over all readable pages, up to the quota."""
    st = stages_for(spark, data_dir)
    return crawl.first_seen_products(st.pages, st.quota, index=st.walk.index)


def stale_page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last page read per crawled query and why the crawl of it stopped."""
    st = stages_for(spark, data_dir)
    return crawl.stale_page_cutoff(st.pages, st.walk)


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog from landed pages; written as a table."""
    return stages_for(spark, data_dir).catalog


def crawl_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products collected per category and why collection stopped."""
    st = stages_for(spark, data_dir)
    return crawl.crawl_status(st.pages, st.catalog, st.quota)


def recrawl_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search pages still to fetch, or to fetch again, before the catalog is complete."""
    st = stages_for(spark, data_dir)
    return crawl.recrawl_list(st.walk.index, crawl.stale_page_cutoff(st.pages, st.walk), crawl.crawl_status(st.pages, st.catalog, st.quota))


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, mean positive rating and median price of the raw catalog."""
    return profile.catalog_snapshot(stages_for(spark, data_dir).catalog)


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog cleaned for rating models; written as a table."""
    return stages_for(spark, data_dir).clean_catalog


def split_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalog with exact-size seeded train/val/test labels; one folder per split."""
    st = stages_for(spark, data_dir)
    path = sinks.write_splits(st.split_catalog, new_run_dir(spark, "split_catalog"))
    return sinks.read_splits(spark, path).select(*st.split_catalog.columns)


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written split folders read back as one table."""
    return split_catalog(spark, data_dir)


# ------------------------------------------------------------------ reviews

def resolve_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark of every parsable dump line."""
    return reviews.resolve_marks(stages_for(spark, data_dir).lines)


def usable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines with a product id, a valid mark and non-blank text."""
    return reviews.usable_reviews(stages_for(spark, data_dir).lines)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised text of every usable review."""
    return reviews.normalized_reviews(reviews.usable_reviews(stages_for(spark, data_dir).lines))


def lemmatize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter tokens of normalised review text with their lemmas."""
    st = stages_for(spark, data_dir)
    return reviews.lemmatize_tokens(reviews.normalized_reviews(reviews.usable_reviews(st.lines)), st.forms)


def tag_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint aspect flags of every normalised review text."""
    st = stages_for(spark, data_dir)
    return reviews.tag_aspects(reviews.normalized_reviews(reviews.usable_reviews(st.lines)), st.lexicon, st.forms)


def attach_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews of catalog products with the product's category."""
    st = stages_for(spark, data_dir)
    return reviews.attach_category(reviews.usable_reviews(st.lines), st.catalog)


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, mark-resolved, stripped reviews with category; written as a table."""
    st = stages_for(spark, data_dir)
    path = sinks.write_table(st.reviews, new_run_dir(spark, "reviews"))
    return spark.read.parquet(path)


def review_funnel(spark: SparkSession, data_dir: str, cap: int = sampling.DEFAULT_CAP) -> DataFrame:
    """Lines matched by id, usable per mark and sampled per mark."""
    st = stages_for(spark, data_dir)
    return profile.review_funnel(st.matched, st.reviews, cap)


def cap_per_class(spark: SparkSession, data_dir: str, cap: int = sampling.DEFAULT_CAP) -> DataFrame:
    """At most ``cap`` uniformly drawn reviews per mark."""
    st = stages_for(spark, data_dir)
    return sampling.cap_per_class(st.reviews, "mark", cap, st.seed)


def sample_reviews(spark: SparkSession, data_dir: str, cap: int = sampling.DEFAULT_CAP) -> DataFrame:
    """Capped, seeded review sample, published as Parquet and JSON lines with its funnel."""
    st = stages_for(spark, data_dir)
    sample = sampling.cap_per_class(st.reviews, "mark", cap, st.seed)
    root = new_run_dir(spark, "review_sample")
    sinks.write_table(sample, f"{root}/parquet")
    sinks.export_json(sample, f"{root}/jsonl")
    sinks.write_table(profile.review_funnel(st.matched, st.reviews, cap), f"{root}/funnel")
    return spark.read.parquet(f"{root}/parquet")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched reviews with a seeded random position."""
    st = stages_for(spark, data_dir)
    return sampling.shuffle_rows(st.reviews, st.seed)


def export_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched reviews written as UTF-8 JSON lines (nulls kept) and read back."""
    st = stages_for(spark, data_dir)
    root = new_run_dir(spark, "review_export")
    sinks.export_json(st.reviews, f"{root}/jsonl")
    sinks.export_csv(profile.review_snapshot(st.reviews), f"{root}/snapshot_csv")
    return sinks.read_json(spark, f"{root}/jsonl", st.reviews.schema).select(*reviews.REVIEW_COLUMNS)


def review_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched usable review counts overall, per mark and per category."""
    return profile.review_snapshot(stages_for(spark, data_dir).reviews)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, normalised, aspect-tagged reviews; written as a table."""
    return stages_for(spark, data_dir).clean_reviews


def split_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 70/10/20 review split, written per split with train class weights."""
    st = stages_for(spark, data_dir)
    root = new_run_dir(spark, "split_reviews")
    sinks.write_splits(st.split_reviews, f"{root}/splits")
    sinks.write_table(profile.class_weights(st.split_reviews.filter("split = 'train'")), f"{root}/class_weights")
    return sinks.read_splits(spark, f"{root}/splits").select(*st.split_reviews.columns)


def reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalog products with at least one clean review."""
    st = stages_for(spark, data_dir)
    return reviews.reviewed_products(st.clean_catalog, st.clean_reviews)


def balanced_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training reviews downsampled to the rarest mark's count."""
    st = stages_for(spark, data_dir)
    return sampling.balanced_subsample(st.split_reviews.filter("split = 'train'"), "mark", st.seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the mark on the training split."""
    return profile.class_weights(stages_for(spark, data_dir).split_reviews.filter("split = 'train'"))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of each mark per review split."""
    return profile.class_distribution(stages_for(spark, data_dir).split_reviews)


# ------------------------------------------------------------------ profiles

def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_histogram(stages_for(spark, data_dir).clean_catalog)


def price_histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.price_histogram_by_category(stages_for(spark, data_dir).clean_catalog)


def review_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.review_count_histogram(stages_for(spark, data_dir).clean_catalog)


def text_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.text_length_histogram(stages_for(spark, data_dir).clean_reviews)


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_box_stats(stages_for(spark, data_dir).clean_catalog)


def threshold_share(spark: SparkSession, data_dir: str, t: float = 4.5) -> DataFrame:
    return profile.threshold_share(stages_for(spark, data_dir).clean_catalog, t)


def price_median_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.price_median_by_category(stages_for(spark, data_dir).clean_catalog)


def text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.text_length_quantiles(stages_for(spark, data_dir).clean_reviews)


def negative_positive_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.negative_positive_length(stages_for(spark, data_dir).clean_reviews)


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based length percentiles over every usable dump review."""
    u = reviews.usable_reviews(stages_for(spark, data_dir).lines)
    lengths = u.select(F.size(F.split(F.col("text"), "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}"
                                                     "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}"
                                                     "\\x{3000}]+")).cast("bigint").alias("length"))
    return profile.approx_length_quantiles(lengths)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(stages_for(spark, data_dir).clean_catalog, NUMERIC_CATALOG)


def aspect_share_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.aspect_share_by_mark(stages_for(spark, data_dir).clean_reviews)


def aspect_share_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.aspect_share_by_category(stages_for(spark, data_dir).clean_reviews)


def aspect_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.aspect_coverage(stages_for(spark, data_dir).clean_reviews)


def main_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.main_complaint(stages_for(spark, data_dir).clean_reviews)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages_for(spark, data_dir)
    return profile.top_words(st.clean_reviews, st.stop_words)


def aspect_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.aspect_examples(stages_for(spark, data_dir).clean_reviews)


# ------------------------------------------------------------------ features and rating models

def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    z = features.standardize(stages_for(spark, data_dir).split_catalog)
    return z.select("nmId", "split", *[f"z_{c}" for c in features.NUMERIC_COLUMNS])


def one_hot_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.one_hot(stages_for(spark, data_dir).split_catalog).select("nmId", "split", "onehot")


def target_encode_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages_for(spark, data_dir)
    return features.target_encode(st.split_catalog, seed=st.seed).select("nmId", "split", "fold", "brand_enc")


def index_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.index_category(stages_for(spark, data_dir).split_catalog).select("nmId", "split", "brand_idx")


def tabular_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages_for(spark, data_dir).tabular


def _scored(st, model) -> DataFrame:
    t = models.score(st.tabular, model)
    return t.select("nmId", "split", F.col("label").alias("rating"), "pred")


def fit_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fit_mean_baseline(stages_for(spark, data_dir).split_catalog)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages_for(spark, data_dir)
    return models.fit_ridge(st.tabular).coefficients(spark)


def fit_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages_for(spark, data_dir)
    return _scored(st, models.fit_gbt(st.tabular, seed=st.seed))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages_for(spark, data_dir)
    return _scored(st, models.fit_forest(st.tabular, seed=st.seed))


def score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean product scored by saved ridge coefficients."""
    st = stages_for(spark, data_dir)
    return _scored(st, models.fit_ridge(st.tabular))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE per split of the mean baseline."""
    return metrics.regression_metrics(models.fit_mean_baseline(stages_for(spark, data_dir).split_catalog))


# ------------------------------------------------------------------ report

def risk_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k reviewed products with the lowest predicted rating and their main complaint."""
    from .report import risk_report as _risk_report

    st = stages_for(spark, data_dir)
    report = _risk_report(st.split_catalog, st.tabular, st.clean_reviews, k)
    root = new_run_dir(spark, "risk_report")
    written = spark.read.parquet(sinks.write_table(report, f"{root}/table"))
    sinks.export_csv(written, f"{root}/csv")
    return written


# ------------------------------------------------------------------ run log

def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.latest_runs(stages_for(spark, data_dir).table("run_log"))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.leaderboard(runs.latest_runs(stages_for(spark, data_dir).table("run_log")))


def epoch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.epoch_history(stages_for(spark, data_dir).table("epoch_log"))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stages_for(spark, data_dir)
    return runs.best_epoch(runs.epoch_history(st.table("epoch_log")), st.table("run_log"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = runs.latest_runs(stages_for(spark, data_dir).table("run_log"))
    return runs.model_comparison(runs.leaderboard(latest), latest)


# ------------------------------------------------------------------ model studies

RAW_FEATURES = ["price", "n_photos", "brand", "category", "n_reviews", "n_colors", "title_len"]


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 5) -> DataFrame:
    """Rise in test RMSE of the boosted model when one raw column is permuted among test rows.

    Permuted raw columns go through the train-fitted feature transforms
    again (z-scores, one-hot, brand encoding) before rescoring.
    """
    from ..operators.importance import permutations, summarise

    st = stages_for(spark, data_dir)
    model = models.fit_gbt(st.tabular, seed=st.seed)
    split = st.split_catalog
    test = split.filter("split = 'test'")
    perm = permutations(test, RAW_FEATURES, repeats, st.seed)
    orig_rows = test.withColumn("_col", F.lit(None).cast("string")).withColumn("_rep", F.lit(None).cast("int"))
    rest = split.filter("split != 'test'").withColumn("_col", F.lit(None).cast("string")).withColumn(
        "_rep", F.lit(None).cast("int"))
    feats = features.tabular_features(rest.unionByName(orig_rows).unionByName(perm), st.seed,
                                      keep=["_col", "_rep"]).filter("split = 'test'")
    e = F.col("pred") - F.col("label")
    per = models.score(feats, model).groupBy("_col", "_rep").agg(F.sqrt(F.avg(e * e)).alias("value")).cache()
    orig = per.filter(F.col("_col").isNull()).first()["value"]
    return summarise(per.filter(F.col("_col").isNotNull()), orig, False, "feature")


def permutation_importance_encoded(spark: SparkSession, data_dir: str, repeats: int = 10) -> DataFrame:
    """Drop in test R-squared of the forest when one encoded feature position is permuted."""
    from ..operators.importance import permutations, summarise

    st = stages_for(spark, data_dir)
    model = models.fit_forest(st.tabular, seed=st.seed)
    test = st.tabular.filter("split = 'test'")
    d = len(test.select("features").first()[0])
    names = [f"f{i}" for i in range(d)]
    wide = test.select("nmId", "split", "label", *[F.col("features")[i].alias(n) for i, n in enumerate(names)])
    mean_y = test.agg(F.avg("label")).first()[0]
    perm = permutations(wide, names, repeats, st.seed)
    allp = perm.unionByName(wide.withColumn("_col", F.lit(None).cast("string")).withColumn("_rep", F.lit(None).cast("int")))
    allp = allp.withColumn("features", F.array(*[F.col(n) for n in names]))
    s = models.score(allp, model)
    r2 = 1 - F.sum((F.col("pred") - F.col("label")) ** 2) / F.sum((F.col("label") - F.lit(mean_y)) ** 2)
    per = s.groupBy("_col", "_rep").agg(r2.alias("value")).cache()
    orig = per.filter(F.col("_col").isNull()).first()["value"]
    out = summarise(per.filter(F.col("_col").isNotNull()), orig, True, "_name")
    return out.select(F.substring("_name", 2, 10).cast("int").alias("index"), "importance", "sd").orderBy("index")


def explain_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each attribute lifts or lowers every product's predicted rating.

    The errors on test rows of the model and of the train mean are written beside the explanations.
    """
    from ..operators.importance import attribute_parts

    st = stages_for(spark, data_dir)
    explained = attribute_parts(st.split_catalog, models.fit_gbt(st.tabular, seed=st.seed), st.seed)
    root = new_run_dir(spark, "explain_ratings")
    written = spark.read.parquet(sinks.write_table(explained, f"{root}/explanations"))
    rated = written.join(st.split_catalog.select("nmId", "split", "rating"), "nmId").withColumn("run", F.lit("hist_boosting"))
    both = rated.select("run", "split", "rating", F.col("pred_rating").alias("pred")).unionByName(
        models.fit_mean_baseline(st.split_catalog).drop("nmId").withColumn("run", F.lit("mean_baseline")))
    sinks.write_table(metrics.regression_metrics(both.filter("split = 'test'"), by="run"), f"{root}/test_errors")
    return written


def rating_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mean, ridge, boosting, forest and tuned networks; pick on validation RMSE; test the winner; log every run.

    Returns one run-log row per model with val RMSE and MAE; only the winner has test values.
    """
    from ..operators import networks
    from .network_jobs import log_runs, search_networks

    st = stages_for(spark, data_dir)
    scored = {
        "mean_baseline": models.fit_mean_baseline(st.tabular.withColumnRenamed("label", "rating")),
        "ridge": _scored(st, models.fit_ridge(st.tabular)),
        "hist_boosting": _scored(st, models.fit_gbt(st.tabular, seed=st.seed)),
        "random_forest": _scored(st, models.fit_forest(st.tabular, seed=st.seed)),
    }

    def errors(of: DataFrame, split: str) -> tuple[float, float]:
        row = metrics.regression_metrics(of.filter(F.col("split") == split)).first()
        return row["rmse"], row["mae"]

    others = [(name, *errors(of, "val")) for name, of in scored.items()]
    fits = search_networks(st.network_rows, st.seed)
    rows = others + [(f.net.run, f.best[1], f.best[2]) for f in fits]
    best = min(rows, key=lambda r: r[1])[0]
    for fit in fits:
        if fit.net.run == best:
            scored[best] = networks.score_network(st.network_rows, fit).withColumnRenamed("label", "rating")
    test = errors(scored[best], "test")
    log_runs(spark, fits, new_run_dir(spark, "rating_model_selection"), (best, *test), others)
    return spark.createDataFrame([("rating-tabular", n, vr, vm, *(test if n == best else (None, None)), n == best) for n, vr, vm in rows],
                                 "experiment string, run string, val_rmse double, val_mae double, "
                                 "test_rmse double, test_mae double, selected boolean")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the review sample and clean tables, then list each written file with its size."""
    st = stages_for(spark, data_dir)
    root = new_run_dir(spark, "datasets")
    sinks.write_table(st.reviews, f"{root}/reviews")
    sinks.write_table(st.clean_catalog, f"{root}/catalog_clean")
    sinks.write_splits(st.split_reviews, f"{root}/reviews_split")
    return sinks.dataset_manifest(spark, root).select(
        F.regexp_replace("path", f"^.*{root.split('/')[-1]}/", "").alias("dataset_file"), "bytes")


def rescore_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the boosted model, the mean and their features; reload all, recompute the validation RMSE of both
    and show it beside the value that the run log has for the run of that name."""
    from ..operators.boosting import BoostedStumps

    st = stages_for(spark, data_dir)
    root = new_run_dir(spark, "rescore")
    models.fit_gbt(st.tabular, seed=st.seed).save(spark, f"{root}/hist_boosting")
    sinks.write_table(st.tabular.filter("split = 'train'").agg(F.avg("label").alias("pred")), f"{root}/mean_baseline")
    sinks.write_splits(st.tabular, f"{root}/features")
    val = sinks.read_splits(spark, f"{root}/features").filter("split = 'val'")
    columns = [F.col("label").alias("rating"), "pred"]
    boosted = models.score(val, BoostedStumps.load(spark, f"{root}/hist_boosting")).select(
        F.lit("hist_boosting").alias("run"), *columns)
    mean = val.join(F.broadcast(spark.read.parquet(f"{root}/mean_baseline"))).select(
        F.lit("mean_baseline").alias("run"), *columns)
    again = metrics.regression_metrics(boosted.union(mean), by="run")
    logged = runs.latest_runs(st.table("run_log")).filter("experiment = 'rating-tabular'")
    return again.join(logged, "run", "left").select(
        F.lit("rating-tabular").alias("experiment"), "run", again["rmse"].alias("recomputed_val_rmse"),
        F.coalesce("best_val_rmse", "val_rmse").alias("logged_val_rmse"))
