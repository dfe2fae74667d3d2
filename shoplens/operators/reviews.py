"""Review ingestion, matching, cleaning, lemmatisation and aspect tagging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..functions.marks import resolve_mark
from ..functions.once import with_once
from ..functions.text import letter_tokens, normalize_text, strip_unicode, word_count
from ..sources.dump import parse_lines, review_fields
from .joins import join_small

REVIEW_COLUMNS = ["file", "line_no", "nmId", "category", "mark", "color", "text", "answer"]
ASPECTS = ("defect", "size", "delivery", "quality", "price")
ASPECT_COLUMNS = [f"aspect_{a}" for a in ASPECTS]
NEGATIVE_MAX_MARK = 2

# Above this many surface forms and phrases the aspect match runs as a join
# instead of inlined literal sets.
INLINE_FORM_LIMIT = 20_000


def resolve_marks(lines: DataFrame) -> DataFrame:
    """Mark of every line that parses as a JSON object (null when none is valid)."""
    return parse_lines(lines).select("file", "line_no", "mark")


def usable_reviews(lines: DataFrame) -> DataFrame:
    """Lines with an integer product id, a valid mark and non-blank stripped text."""
    r = review_fields(parse_lines(lines))
    return r.filter(F.col("nmId").isNotNull() & F.col("mark").isNotNull()
                    & F.col("text").isNotNull() & (F.col("text") != "")).select(
        "file", "line_no", "nmId", "mark", "color", "text", "answer")


def catalog_categories(catalog: DataFrame) -> DataFrame:
    """One category per catalog product: the alphabetically greatest when listed in several."""
    return catalog.groupBy("nmId").agg(F.max("category").alias("category"))


def match_reviews(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parsed lines whose integer nmId is a catalog product, before any mark or text filter.

    The catalog side is bounded by the quota per category and is broadcast
    after its size is checked, so the dump is never shuffled for the match.
    Marks and texts are taken only from lines that match; ``month`` is the
    one they were written in, null without a proper date.
    """
    known = parse_lines(lines).drop("mark").filter(F.col("nmId").isNotNull())
    found = join_small(known, catalog_categories(catalog), "nmId").withColumn("mark", resolve_mark("v"))
    month = utc_month(F.try_variant_get("v", "$.createdDate", "string"))
    return review_fields(found.withColumn("month", month), keep=["category", "month"])


def ingest_reviews(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched reviews with a valid mark and non-empty stripped text, with category."""
    m = match_reviews(lines, catalog)
    return m.filter(F.col("mark").isNotNull() & F.col("text").isNotNull() & (F.col("text") != "")).select(
        *REVIEW_COLUMNS)


def attach_category(usable: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner match of usable reviews to catalog products, adding the category."""
    return join_small(usable, catalog_categories(catalog), "nmId").select(*REVIEW_COLUMNS)


def normalized_reviews(usable: DataFrame) -> DataFrame:
    """text_norm of every usable review; empty results are kept as ''."""
    return usable.select("file", "line_no", normalize_text("text").alias("text_norm"))


def form_lemmas(forms: DataFrame) -> DataFrame:
    """One lemma per form: the smallest when a form is listed more than once."""
    return forms.groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemmatize_tokens(normalized: DataFrame, forms: DataFrame) -> DataFrame:
    """Letter tokens of text_norm with their lemma; unknown forms are their own lemma."""
    toks = normalized.select("file", "line_no", F.posexplode(letter_tokens("text_norm")).alias("pos", "token"))
    fl = form_lemmas(forms)
    lem = toks.join(F.broadcast(fl) if _small(fl) else fl, toks["token"] == fl["form"], "left")
    return lem.select("file", "line_no", F.col("pos").cast("int").alias("pos"), "token",
                      F.coalesce("lemma", "token").alias("lemma"))


def _small(df: DataFrame, limit: int = 2_000_000) -> bool:
    return df.limit(limit + 1).count() <= limit


def lexicon_terms(lexicon: DataFrame, forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aspect word surface forms and phrases.

    Word terms are lower-cased, trimmed and lemmatised.  A token matches a
    word term when its lemma equals the term's lemma, so the matching
    surface forms are every listed form with such a lemma plus the lemma
    itself when it is not listed as a form.  Returns (forms, phrases) as
    (aspect, term) tables.
    """
    lex = lexicon.select("aspect", "kind", F.btrim(F.lower("term")).alias("term")).distinct()
    fl = form_lemmas(forms)
    words = lex.filter(F.col("kind") == "word").select("aspect", "term")
    lemmas = words.join(fl, words["term"] == fl["form"], "left").select(
        "aspect", F.coalesce(fl["lemma"], words["term"]).alias("lemma")).distinct()
    listed = fl.join(lemmas, "lemma").select("aspect", F.col("form").alias("term"))
    unlisted = lemmas.join(fl.select("form"), lemmas["lemma"] == fl["form"], "left_anti").select(
        "aspect", F.col("lemma").alias("term"))
    surface = listed.unionByName(unlisted).distinct()
    phrases = lex.filter(F.col("kind") == "phrase").select("aspect", "term").distinct()
    return surface, phrases


def with_aspects(df: DataFrame, lexicon: DataFrame, forms: DataFrame, inline_limit: int = INLINE_FORM_LIMIT) -> DataFrame:
    """Add a boolean ``aspect_<name>`` column per aspect to rows with file, line_no and text_norm.

    A lexicon of usual size becomes literal sets, tested in generated code
    without a shuffle.  A larger one is joined instead.
    """
    surface, phrases = lexicon_terms(lexicon, forms)
    phrases = phrases.filter("term != ''")
    terms = surface.withColumn("kind", F.lit("word")).union(phrases.withColumn("kind", F.lit("phrase")))
    rows = terms.limit(inline_limit + 1).collect()
    if len(rows) > inline_limit:
        return _joined_aspects(df, surface, phrases)
    text, tokens = F.col("text_norm"), letter_tokens("text_norm")
    flags = []
    for a in ASPECTS:
        words = sorted(r["term"] for r in rows if (r["aspect"], r["kind"]) == (a, "word"))
        hits = [F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in words]))] if words else []
        hits += [text.contains(r["term"]) for r in rows if (r["aspect"], r["kind"]) == (a, "phrase")]
        flags.append(F.coalesce(reduce(lambda x, y: x | y, hits, F.lit(False)), F.lit(False)).alias(f"aspect_{a}"))
    return df.select("*", *flags)


def _joined_aspects(df: DataFrame, surface: DataFrame, phrases: DataFrame) -> DataFrame:
    """Aspects by joins on tokens and on the substrings that are as long as some phrase."""
    lengths = [r[0] for r in phrases.select(F.length("term")).distinct().collect()]
    text = F.col("text_norm")

    def substrings(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - n + 1)
        return F.when(F.length(text) >= n, F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))).otherwise(
            F.array().cast("array<string>"))

    parts = [substrings(n) for n in lengths]
    key = ["file", "line_no"]
    found = df.select(*key, F.explode(F.array_distinct(letter_tokens("text_norm"))).alias("term")).join(surface, "term")
    if parts:
        found = found.union(df.select(*key, F.explode(F.array_distinct(F.concat(*parts))).alias("term")).join(phrases, "term"))
    flags = found.groupBy(*key).agg(*[F.bool_or(F.col("aspect") == a).alias(f"aspect_{a}") for a in ASPECTS])
    return df.join(flags, key, "left").fillna(False, ASPECT_COLUMNS).select(*df.columns, *ASPECT_COLUMNS)


def tag_aspects(normalized: DataFrame, lexicon: DataFrame, forms: DataFrame) -> DataFrame:
    """Aspect flags of every normalised text."""
    return with_aspects(normalized, lexicon, forms).drop("text_norm")


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the row with the smallest (file, line_no) of each (nmId, text, mark).

    Rows are grouped by a digest of the text, so no full text is a sort key.
    Partial aggregation collapses repeated texts on the map side, so a text
    dumped thousands of times for one popular product never lands whole on
    one task.
    """
    rest = ["file", "line_no", *(c for c in REVIEW_COLUMNS if c not in ("file", "line_no", "nmId", "mark"))]
    g = reviews.groupBy("nmId", "mark", F.sha2("text", 256).alias("_digest")).agg(F.min(F.struct(*rest)).alias("r"))
    return g.select("nmId", "mark", "r.*").select(*REVIEW_COLUMNS)


def clean_reviews(reviews: DataFrame, lexicon: DataFrame, forms: DataFrame) -> DataFrame:
    """Deduplicated, normalised, word-counted and aspect-tagged reviews."""
    d = with_once(dedupe_reviews(reviews), "text_norm", normalize_text("text")).filter(F.col("text_norm") != "")
    return with_aspects(d.withColumn("n_words", word_count("text_norm")), lexicon, forms)


def first_products(catalog: DataFrame) -> DataFrame:
    """First row per product, by category then seq, rated or not.

    brand is trimmed, blank or null becoming 'unknown'; title_len is the
    name's length in characters, 0 when null.
    """
    first = catalog.groupBy("nmId").agg(
        F.min_by(F.struct("name", "brand", "category", "price", "rating", "n_reviews", "n_photos", "n_colors"),
                 F.struct("category", "seq")).alias("r"))
    r = first.select("nmId", "r.*")
    brand = strip_unicode("brand")
    return r.select(
        "nmId", "name",
        F.when(brand.isNull() | (brand == ""), "unknown").otherwise(brand).alias("brand"),
        "category", "price", "rating", "n_reviews", "n_photos", "n_colors",
        F.coalesce(F.length("name"), F.lit(0)).cast("int").alias("title_len"),
    )


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """First row per product, kept only if rating, reviews and price are positive."""
    return first_products(catalog).filter("rating > 0 and n_reviews > 0 and price > 0")


def reviewed_products(clean_cat: DataFrame, clean_rev: DataFrame) -> DataFrame:
    """Clean catalog products with at least one clean review, with their count."""
    counts = clean_rev.groupBy("nmId").agg(F.count(F.lit(1)).alias("n_clean_reviews"))
    return clean_cat.join(counts, "nmId", "inner")
