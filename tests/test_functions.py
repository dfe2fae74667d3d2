from pyspark.sql import functions as F

from shoplens.functions.marks import json_integer, resolve_mark
from shoplens.functions.products import product_price
from shoplens.functions.text import normalize_text, strip_unicode, with_bigrams, word_count
from shoplens.sources.pages import PAGE_BODY_SCHEMA, parse_pages


def _norm(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(normalize_text("t")).collect()]


def test_normalize_examples(spark):
    out = _norm(spark, ["Всё ОК!!! 😀 https://x.y/z", "Да?!?!  50%...", "😀😀", "Café   au lait", None,
                        "www.shop.example/x ПРИВЕТ", "  ёлка　"])
    assert out[0] == "все ок!"
    assert out[1] == "да?!?! 50%."
    assert out[2] == ""
    assert out[3] == "caf au lait"
    assert out[4] is None
    assert out[5] == "привет"
    assert out[6] == "елка"


def test_normalize_idempotent_and_case_free(spark):
    texts = ["Брак!!!,,, ПЛОХО:;;", "a..b!!c", "Ё-моё (тест) 100% + / -", "x\t\ty\n\nz"]
    once = _norm(spark, texts)
    assert _norm(spark, once) == once
    assert _norm(spark, [t.upper() for t in texts]) == _norm(spark, [t.lower() for t in texts])


def test_strip_and_word_count(spark):
    df = spark.createDataFrame([("  текст  ",), ("​ x",)], "t string")
    assert [r[0] for r in df.select(strip_unicode("t")).collect()] == ["текст", "​ x"]
    wc = spark.createDataFrame([("",), ("a b c",)], "t string").select(word_count("t")).collect()
    assert [r[0] for r in wc] == [0, 3]


def test_resolve_mark_rules(spark):
    # Lines invented for the test: each exercises one mark coercion rule.
    lines = [
        '{"productValuation": 9, "mark": "4"}',
        '{"valuation": 4.7}',
        '{"valuation": "4.7"}',
        '{"mark": " 5 ", "rating": 1}',
        '{"rating": true}',
        '{"rating": false}',
        '{"mark": [3], "rating": {"x": 2}}',
        '{"productValuation": -1, "valuation": 0, "mark": null, "rating": "3"}',
        '{"mark": 0.5, "rating": 5.99}',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(resolve_mark(F.try_parse_json("line"))).collect()]
    assert got == [4, 4, None, 5, 1, None, None, 3, 5]


def test_json_integer_id(spark):
    lines = ['{"nmId": 12}', '{"nmId": "12"}', '{"nmId": 12.0}', '{"nmId": null}', '{}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(json_integer(F.try_parse_json("line"), "nmId")).collect()]
    assert got == [12, None, None, None, None]


def test_product_price_edges(spark):
    bodies = [
        '[{"id": 1, "sizes": [{"price": {"total": 0, "product": 12345}}, {"price": {"total": 500}}]}]',
        '[{"id": 2, "salePriceU": 0, "priceU": 9900}]',
        '[{"id": 3, "sizes": [{"price": {}}]}]',
        '[{"id": 4, "sizes": [{"price": {"total": 12345}}]}]',
        '[{"id": 5, "sizes": [], "salePriceU": 1}]',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(F.from_json("body", PAGE_BODY_SCHEMA)[0].alias("p")).select(
        product_price("p")).collect()]
    assert got == [123.45, 99.0, None, 123.45, 0.01]


def test_unreadable_pages(spark):
    df = spark.createDataFrame([('[{"id": 1}',), ('{"id": 1}',), (None,), ("[]",), ('  [{"id": 2}]',)], "body string")
    got = [r["readable"] for r in parse_pages(df).collect()]
    assert got == [False, False, False, True, True]


def test_bigrams_take_the_tokens_once(spark):
    # A new order at each evaluation would show in the pairs.
    words = F.shuffle(F.split(F.concat_ws(" ", F.sequence(F.lit(1), F.col("id") + 40)), " "))
    for row in spark.range(3).select(with_bigrams(words)).collect():
        tokens = [t for t in row[0] if " " not in t]
        assert row[0] == tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]
    short = spark.createDataFrame([([],), (["a"],), (None,)], "t array<string>").select(with_bigrams(F.col("t"))).collect()
    assert [r[0] for r in short] == [[], ["a"], None]
