"""The corpus pipeline from documents to packed pieces; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = """the of and to in is was for that with as his on be at by had not are but from have this they which one were all
their her she there would when who will more no if out so said what up its about into than them can only other new some
could time these two may then do first any my now such like our over man me even most made after also did many before
must through back years where much your way well down should because each just those people how too little state good
very make world still own see men work long get here between both life being under never day same another know while last
river garden window morning letter market teacher village summer kitchen mountain evening station question island""".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    clean = [prose(rng, rng.randint(120, 300)) for _ in range(40)]
    leak, passage = prose(rng, 40), prose(rng, 60)
    return {"clean": clean, "leak": leak, "passage": passage, "with_leak": prose(rng, 80) + " " + leak + " " + prose(rng, 80),
            "with_passage": [prose(rng, 150) + "\n" + passage + "\n" + prose(rng, 150) for _ in range(2)]}


def write_tables(spark, folder, rows, items):
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_what_it_should(spark, tmp_path, texts):
    clean = texts["clean"]
    rows = list(enumerate(clean))
    rows += [(100, clean[0]), (101, clean[1] + " again"), (102, texts["with_leak"]), (103, None), (104, ""), (105, "too short"),
             (106, "buy now " * 60), (200, texts["with_passage"][0]), (201, texts["with_passage"][1]), (2, clean[2])]
    folder = write_tables(spark, tmp_path, rows, [(1, texts["leak"])])
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {p.doc_id for p in pieces}
    assert kept == set(range(40)) | {200, 201}

    tokens = {}
    for p in pieces:
        tokens[p.doc_id] = tokens.get(p.doc_id, 0) + p.length
    assert all(tokens[p.doc_id] == p.doc_tokens == sum(q.length for q in pieces if q.doc_id == p.doc_id) for p in pieces)
    # the later copy of the passage is gone: far fewer tokens than the same text alone would have
    assert tokens[201] < tokens[200]
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (s, at, n), (t, after, _) in zip(places, places[1:]):
        assert after == (at + n if s == t else 0)
        assert at + n <= 2048


def test_no_documents_give_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
