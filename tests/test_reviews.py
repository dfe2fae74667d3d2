import json
import math
import os

from pyspark.sql import functions as F

from shoplens.operators import reviews
from shoplens.sources.dump import read_dump_files


def _py_mark(rec):
    for k in ("productValuation", "valuation", "mark", "rating"):
        v = rec.get(k)
        if isinstance(v, bool):
            x = int(v)
        elif isinstance(v, (int, float)):
            x = int(v) if math.isfinite(v) else None
        elif isinstance(v, str):
            try:
                x = int(v.strip()) if v.strip().lstrip("+-").isdigit() else None
            except ValueError:
                x = None
        else:
            x = None
        if x is not None and 1 <= x <= 5:
            return x
    return None


def test_usable_reviews_match_python_parse(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "review_lines.parquet"))
    got = {(r.file, r.line_no): (r.nmId, r.mark, r.text) for r in reviews.usable_reviews(lines).collect()}
    exp = {}
    for r in lines.collect():
        try:
            rec = json.loads(r.line)
        except ValueError:
            continue
        if not isinstance(rec, dict):
            continue
        nm = rec.get("nmId")
        if not isinstance(nm, int) or isinstance(nm, bool):
            continue
        mark = _py_mark(rec)
        text = rec.get("text")
        text = text.strip() if isinstance(text, str) else None
        if mark is None or not text:
            continue
        exp[(r.file, r.line_no)] = (nm, mark, text)
    assert got == exp


def test_category_is_greatest_and_matches_are_inner(spark):
    # Catalog and lines invented for the test.
    cat = spark.createDataFrame([(1, "b"), (1, "a"), (2, "c")], "nmId bigint, category string")
    lines = spark.createDataFrame([
        ("f", 0, '{"nmId": 1, "mark": 5, "text": " ok "}'),
        ("f", 1, '{"nmId": 3, "mark": 5, "text": "x"}'),
        ("f", 2, '{"nmId": 2, "mark": 9, "text": "x"}'),
        ("f", 3, '{"nmId": "2", "mark": 4, "text": "x"}'),
        ("f", 4, '{"nmId": 2, "mark": 4, "text": "   "}'),
    ], "file string, line_no bigint, line string")
    got = reviews.ingest_reviews(lines, cat).collect()
    assert [(r.line_no, r.category, r.text) for r in got] == [(0, "b", "ok")]
    assert reviews.match_reviews(lines, cat).count() == 3


def test_clean_reviews_dedupe_and_aspects(spark, sf001):
    lex = spark.read.parquet(os.path.join(sf001, "aspect_lexicon.parquet"))
    forms = spark.read.parquet(os.path.join(sf001, "word_forms.parquet"))
    # Review rows invented for the test.
    rows = [
        ("f", 0, 1, "c", 1, None, "Ок", None),
        ("f", 1, 1, "c", 1, None, "ок", None),
        ("f", 2, 1, "c", 1, None, "Ок", None),
        ("f", 3, 2, "c", 2, None, "😀😀", None),
        ("f", 4, 3, "c", 1, None, "Покупала за свои деньги", None),
        ("f", 5, 3, "c", 1, None, "Вполне работает", None),
        ("f", 6, 3, "c", 1, None, "Сломался и трещины, размеры малы", None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        reviews.REVIEW_COLUMNS, ["string", "bigint", "bigint", "string", "int", "string", "string", "string"])))
    got = {r.line_no: r for r in reviews.clean_reviews(df, lex, forms).collect()}
    assert sorted(got) == [0, 1, 4, 5, 6]
    assert got[4].aspect_price and not any(getattr(got[4], f"aspect_{a}") for a in ("defect", "size", "delivery", "quality"))
    assert got[5].aspect_defect
    assert got[6].aspect_defect and got[6].aspect_size and got[6].n_words == 5


def test_lemmatize_unknown_forms_are_their_own_lemma(spark, sf001):
    forms = spark.read.parquet(os.path.join(sf001, "word_forms.parquet"))
    df = spark.createDataFrame([("f", 0, "сломался abc 12 цены")], "file string, line_no bigint, text_norm string")
    got = [(r.pos, r.token, r.lemma) for r in reviews.lemmatize_tokens(df, forms).orderBy("pos").collect()]
    assert got == [(0, "сломался", "сломаться"), (1, "abc", "abc"), (2, "цены", "цена")]


def test_clean_catalog_first_row_then_filter(spark):
    # Catalog rows invented for the test.
    rows = [
        (1, "a", " B ", "x", 10.0, 0.0, 5, 1, 1, 1),
        (1, "a", "B", "y", 10.0, 4.8, 5, 1, 1, 2),
        (2, None, "  ", "x", 5.0, 4.0, 3, 0, 0, 3),
        (3, "n", None, "x", None, 4.0, 3, 0, 0, 4),
    ]
    df = spark.createDataFrame(rows, "nmId bigint, name string, brand string, category string, price double, "
                                     "rating double, n_reviews bigint, n_photos bigint, n_colors bigint, seq bigint")
    got = [(r.nmId, r.brand, r.title_len) for r in reviews.clean_catalog(df).collect()]
    assert got == [(2, "unknown", 0)]


def test_only_whole_objects_count_and_repeated_keys_keep_the_last(spark):
    # Dump lines invented for the test.
    lines = spark.createDataFrame([
        ("f", 0, '{"nmId": 1, "mark": 5, "text": "a"} junk'),
        ("f", 1, '{"nmId": 1, "mark": 5, "text": "a"}{"nmId": 2}'),
        ("f", 2, '{"nmId": 1, "mark": 5, "text": "a"}], 7'),
        ("f", 3, '{"nmId": 1, "mark": 5, "text": "a"}, 7'),
        ("f", 4, '{"nmId": 1, "mark": 5, "text": "a", "nmId": 2}  '),
        ("f", 5, '[{"nmId": 1, "mark": 5, "text": "a"}]'),
        ("f", 6, None),
    ], "file string, line_no bigint, line string")
    assert [(r.line_no, r.nmId) for r in reviews.usable_reviews(lines).collect()] == [(4, 2)]


def test_each_line_is_parsed_once(spark):
    lines = spark.createDataFrame([("f", 0, "{}")], "file string, line_no bigint, line string")
    plan = reviews.usable_reviews(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.lower().count("parsejson") == 1


def test_a_large_lexicon_gives_the_same_aspects(spark, sf001):
    lexicon, forms = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("aspect_lexicon", "word_forms"))
    lines = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.001", "review_lines.parquet"))
    texts = reviews.normalized_reviews(reviews.usable_reviews(lines)).distinct().checkpoint()
    inline, joined = (reviews.with_aspects(texts, lexicon, forms, limit) for limit in (reviews.INLINE_FORM_LIMIT, 0))
    assert inline.filter("aspect_size or aspect_price").count() > 0
    assert inline.exceptAll(joined).isEmpty() and joined.exceptAll(inline).isEmpty()


def test_dump_files_keep_their_line_numbers(spark, tmp_path):
    # Dump lines invented for the test.
    (tmp_path / "2024-01").mkdir()
    (tmp_path / "2024-01" / "part-000.jsonl").write_text("".join(f'{{"nmId": {i}}}\n' for i in range(500)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_dump_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 500 and all(r.line == f'{{"nmId": {r.line_no}}}' for r in got)
