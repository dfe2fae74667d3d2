"""Jobs over files as they land; all pages and reviews are made up for the tests."""

import gzip
import json

import pytest

from shoplens.functions.dates import utc_month
from shoplens.plans.file_jobs import reviews_from_files
from shoplens.sources.dump import read_dump_files
from shoplens.streaming.complaints import read_complaints_by_month, update_complaints_by_month

LEXICON = [("defect", 1, "word", "брак"), ("size", 2, "phrase", "не тот размер")]


def review(text, mark, date, product=1, **more):
    return json.dumps({"nmId": product, "mark": mark, "text": text, "createdDate": date, **more}, ensure_ascii=False)


LINES = [
    review("Брак и не тот размер", 1, "2024-01-31T23:59:59Z"),
    review("Брак, но терпимо", 5, "2024-01-02T00:00:00Z"),
    review("Плохо", 2, "2024-02-30T00:00:00Z"),
    review("🙂", 1, "2024-03-01T00:00:00Z"),
    review("чужой товар, брак", 1, "2024-01-01T00:00:00Z", product=9),
    '{"nmId": 1, "mark": 1, "text": "обрыв',
    review("Брак и не тот размер", 1, "2024-01-31T23:59:59Z"),  # dumped again
    review("Брак опять", 2, "2024-01-15T10:00:00Z", id="late"),
    "",
]
COUNTS = {("cat", "2024-01", 3, 2, 2, 1, 0, 0, 0), ("cat", None, 1, 1, 0, 0, 0, 0, 0), ("cat", "2024-03", 1, 1, 0, 0, 0, 0, 0)}


def test_months_of_exact_dates_only(spark):
    cases = {"2024-02-29T00:00:00Z": "2024-02", "2023-02-29T00:00:00Z": None, "2024-02-01T24:00:00Z": None, "2024-02-01": None,
             "2024-02-01T00:00:00Z\n": None, "2024-02-01 00:00:00Z": None, None: None}
    rows = spark.createDataFrame([(c,) for c in cases], "c string").select("c", utc_month("c").alias("m")).collect()
    assert {r["c"]: r["m"] for r in rows} == cases


def test_reviews_are_built_from_page_and_dump_folders(spark, tmp_path):
    page = tmp_path / "pages" / "cat" / "aa" / "page_001.json"
    page.parent.mkdir(parents=True)
    page.write_text(json.dumps([{"id": 1, "name": "очки"}, {"id": 2}], indent=1, ensure_ascii=False), encoding="utf-8")
    (page.parent / "page_002.json").write_text('[{"id": 3}', encoding="utf-8")
    (page.parent / "page_003.json").write_text("")
    dump = tmp_path / "dump" / "2024 01" / "a+b"
    dump.mkdir(parents=True)
    with gzip.open(dump / "part-000.jsonl.gz", "wt", encoding="utf-8") as file:
        file.write("\n".join(LINES))
    (tmp_path / "dump" / "part-001.jsonl").write_text("\n\nno json\n" + LINES[0] + "\n", encoding="utf-8")
    order = spark.createDataFrame([("cat", "aa", 1)], "category string, query_tag string, query_ord int")
    catalog, reviews = reviews_from_files(spark, str(tmp_path / "pages"), str(tmp_path / "dump"), order)
    assert sorted(r["nmId"] for r in catalog.collect()) == [1, 2]
    assert sorted((r["file"], r["line_no"], r["mark"]) for r in reviews.collect()) == [
        ("2024 01/a+b/part-000.jsonl.gz", n, m) for n, m in [(0, 1), (1, 5), (2, 2), (3, 1), (6, 1), (7, 2)]] + [("part-001.jsonl", 3, 1)]


def test_line_numbers_of_a_file_read_in_pieces(spark, tmp_path):
    text = "".join(f"line {i}\n" * (i % 3 == 0) or "\n" for i in range(5000))
    (tmp_path / "a.jsonl").write_text(text)
    (tmp_path / "b.jsonl").write_text(text[:300])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = read_dump_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r["line_no"], r["line"]) for r in rows if r["file"] == "a.jsonl") == list(enumerate(text.split("\n")[:-1]))
