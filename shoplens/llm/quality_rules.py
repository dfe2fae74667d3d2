"""Quality rules: length and repetition limits, then divergence from what the document's language looks like.

Each text gives two histograms, one of character classes and one of common function words. Summed over all documents
of a language they are that language's reference. A text whose histogram lies far from the reference, by
Jensen-Shannon distance, is markup, a word list, shouting or another language, and is rejected. How far is too far
follows from how the distances of that language's texts of like length spread: short texts vary more, so their limits
are wider. All of it is DataFrame functions that run in the scan, without a shuffle of text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_small
from .common import without, written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: The sum of both distances may exceed its median by so many times what the lowest tenth falls short of it.
MAX_SPREADS = 3
#: Lengths from one power of two of words to the next have a limit of their own if so many texts are in between.
MIN_TEXTS = 30
#: No limit on the sum is above MAX_SUM for texts of FULL_WORDS words or more; below, it grows as chance does.
MAX_SUM, FULL_WORDS = 0.4, 100
#: Texts with so many characters have a limit on the distance of character classes as well.
MAX_CLASS_DISTANCE, MIN_CHARS_FOR_CLASSES = 0.22, 400
#: A language with fewer characters than this in the corpus has no reference.
MIN_REFERENCE_CHARS = 20_000

#: The most frequent function words of English, German, French and Spanish; any other word counts as "other".
COMMON_WORDS = "the of and to in is der die und das den zu le la les et des un el los y que de en".split()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once for each row however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Runs of characters that are no ASCII white space."""
    return F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def _size(a: Column) -> Column:
    return F.size(a).cast("long")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of 8 words which the text holds twice or more."""

    def covered(at: Column) -> Column:
        """Words under windows that start at the ascending places `at`."""
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def places(ranked: Column) -> Column:
        """Places of windows with an equal neighbour in hash order."""
        return F.array_sort(F.transform(F.filter(ranked, lambda x, i: (
            (F.coalesce(F.get(ranked, i - 1)["h"] == x["h"], F.lit(False)))
            | F.coalesce(F.get(ranked, i + 1)["h"] == x["h"], F.lit(False)))), lambda x: x["i"]))

    def count(windows: Column) -> Column:
        ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(ranked, lambda r: let(places(r), covered)))

    def double(hashes: Column, n: int) -> Column:
        """Hashes of 2n words from those of n words: the first half's bits turned by 7n, then combined."""
        return F.zip_with(F.slice(hashes, 1, F.size(hashes) - n), F.slice(hashes, n + 1, F.size(hashes)), lambda a, b: (
            F.shiftleft(a, 7 * n).bitwiseXOR(F.shiftrightunsigned(a, 64 - 7 * n)).bitwiseXOR(b)))

    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda one: let(
            double(one, 1), lambda two: let(double(two, 2), lambda four: let(double(four, 4), count)))))


def _kept_length(text: Column, kind: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{kind}]+", ""))


def class_histogram(text: Column, spaces: Column) -> Column:
    """Characters that are capitals, digits, symbols, sentence marks, white space (given), and all others."""
    counts = F.array(_kept_length(text, r"\p{Lu}"), _kept_length(text, "0-9"), _kept_length(text, SYMBOLS),
                     _kept_length(text, r".,;:!?'\"()\-"), spaces)
    return let(counts, lambda c: F.concat(c, F.array(F.length(text) - F.aggregate(c, F.lit(0), lambda a, b: a + b))))


def common_histogram(words: Column) -> Column:
    """Occurrences of each common word in lower case, and of all other words."""
    def counts(hits: Column) -> Column:
        return F.array(*[F.size(hits) - F.size(F.array_remove(hits, w)) for w in COMMON_WORDS],
                       F.size(words) - F.size(hits))

    return let(F.filter(words, lambda w: w.isin(COMMON_WORDS)), counts)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two histograms of one length; null if either is empty."""
    def share(h: Column) -> Column:
        total = F.aggregate(h, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda t: F.transform(h, lambda x: F.when(t > 0, x / t)))

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).when(a == 0, 0.0)

    terms = F.zip_with(share(p), share(q), lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def measure(text: Column) -> Column:
    """All that the rules need to know of a text, as a struct."""
    def lines(x: Column) -> Column:
        own = F.filter(F.split(x, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
        return let(own, lambda a: _size(a) - _size(F.array_distinct(a)))

    def of_words(words: Column) -> Column:
        return F.struct(_size(words).alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_words(words).alias("n_repeat_words"), common_histogram(words).alias("common"))

    def all_of(m: Column) -> Column:
        classes = class_histogram(text, F.length(text) - m["word_chars"].cast("int"))
        return let(classes, lambda c: F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), F.get(c, F.lit(2)).cast("long").alias("n_symbols"),
            lines(text).alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"), m["common"].alias("common"),
            c.alias("classes")))

    return let(let(words_of(text), of_words), all_of)


def language_references(measured: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Summed histograms of each language over all its documents: one row for each language of some size."""
    m = F.col("__measured")
    total = lambda name, n: F.array(*[F.sum(m[name][i]).cast("double") for i in range(n)])
    return (measured.filter(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("ref_lang"))
            .agg(total("classes", 6).alias("ref_classes"), total("common", len(COMMON_WORDS) + 1).alias("ref_common"))
            .filter(F.aggregate("ref_classes", F.lit(0.0), lambda a, b: a + b) >= MIN_REFERENCE_CHARS))


def _distances(m: Column) -> list[Column]:
    return [js_distance(m["classes"], F.col("ref_classes")).alias("class_distance"),
            js_distance(m["common"], F.col("ref_common")).alias("common_distance")]


def _base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def _band(n_words: Column) -> Column:
    """The power of two that a number of words reaches."""
    return F.floor(F.log2(F.greatest(n_words, F.lit(1)))).cast("int")


def language_limits(measured: DataFrame, references: DataFrame, lang_col: str) -> DataFrame:
    """Each language's `limits` on the sum of distances, by ascending `band` of length."""
    m = F.col("__measured")
    far = (join_small(measured.filter(~_base_failed(m)), references, lang_col)
           .select(lang_col, _band(m["n_words"]).alias("band"), *_distances(m)))
    low, middle = F.col("at")[0], F.col("at")[1]
    return (far.groupBy(lang_col, "band")
            .agg(F.count("*").alias("n"), F.percentile_approx(F.col("class_distance") + F.col("common_distance"), [0.1, 0.5]).alias("at"))
            .filter(F.col("n") >= MIN_TEXTS)
            .groupBy(lang_col).agg(F.array_sort(F.collect_list(F.struct(
                "band", (middle + MAX_SPREADS * (middle - low)).alias("most")))).alias("limits")))


def _most(limits: Column, n_words: Column) -> Column:
    """The limit for a text: that of its length, or else of the nearest shorter one, or the first one widened."""
    band = _band(n_words)
    own = F.try_element_at(F.filter(limits, lambda x: x["band"] <= band), F.lit(-1))["most"]
    first = F.get(limits, F.lit(0))
    widened = first["most"] * F.pow(F.lit(2.0), (first["band"] - band) / 2)
    return F.least(F.coalesce(own, widened), MAX_SUM * F.greatest(F.lit(1.0), F.sqrt(FULL_WORDS / F.greatest(n_words, F.lit(1)))))


def score_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  carry: Sequence[str] | None = None) -> DataFrame:
    """Add the measures and the verdict `kept` to every row.

    `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`, `base_failed` (fewer than 20 words, or over
    30 % of them in repeated windows), `class_distance`, `common_distance` and `kept` lie in the struct `quality`.
    `carry` names the other columns to return, all by default. A null or empty text has no words and fails; a row whose
    language is null or has no reference is judged by the base rules alone; repeated rows are judged alike. A column that
    is named `quality` already is replaced.
    """
    kept = [F.struct(*without(carry or docs.columns, "quality")).alias("__row"), F.col(lang_col).alias("__lang")]
    measured = written(docs.select(*kept, measure(F.coalesce(F.col(text_col), F.lit(""))).alias("__measured")), "quality")
    m, q = F.col("__measured"), F.col("quality")
    references = written(language_references(measured, "__lang").withColumnRenamed("ref_lang", "__lang"), "quality-languages")
    limits = language_limits(measured, references, "__lang")
    out = join_small(measured, references.join(limits, "__lang", "left"), "__lang", "left").withColumn(
        "quality", F.struct(*[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                            *_distances(m)))
    failed = _base_failed(q)
    far = (((m["word_chars"] >= MIN_CHARS_FOR_CLASSES) & (q["class_distance"] > MAX_CLASS_DISTANCE))
           | (q["class_distance"] + q["common_distance"] > _most(F.col("limits"), q["n_words"])))
    verdict = ~failed & ~F.coalesce(far, F.lit(False))
    return out.withColumn("quality", q.withField("base_failed", failed).withField("kept", verdict)).select("__row.*", "quality")
