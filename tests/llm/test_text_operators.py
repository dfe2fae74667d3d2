"""The corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.byte_shards import shard_by_bytes
from shoplens.llm.decontamination import find_leaks
from shoplens.llm.language_id import fit_language_model, held_out, predict_language
from shoplens.llm.line_runs import remove_repeated_runs
from shoplens.llm.ngram_join import NgramJoin, first_of_similar, similar_documents
from shoplens.llm.packing import first_fit, pack_documents
from shoplens.llm.pseudonyms import check_digit, permute, pseudonymise, pseudonymise_text
from shoplens.llm.quality_rules import score_quality
from shoplens.llm.repeated_spans import remove_repeated_spans
from shoplens.llm.token_counts import Lexicon, count_tokens, word_tokens

SCHEMA = "doc_id long, text string, lang string, n long, size int, start string"


def made_up(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeéßñ") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages and odd rows: null, empty, blank, repeated rows, repeated and null ids."""
    rng = random.Random(7)
    texts = [made_up(rng, rng.randint(1, 120)) for _ in range(40)]
    shared = made_up(rng, 45)
    texts += [made_up(rng, 20) + "\n" + shared + "\n" + made_up(rng, 30) for _ in range(4)]
    texts += texts[:5] + [texts[41].replace(" ", "  ", 3), texts[42] + " one", "ab " * 200, "x" * 450, None, "", " \n\t ", "one two"]
    out = [(i, t, rng.choice(["en", "de", None]), 1, 2, "s") for i, t in enumerate(texts)]
    return out + [out[3], (3, texts[6], "en", 1, 2, "s"), (None, texts[7], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_spans_equal_brute_force(docs, empty, rows):
    n = 200
    all_bytes = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(b[i : i + n] for _, b in all_bytes for i in range(len(b) - n + 1))
    want = Counter()
    for i, b in all_bytes:
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - n + 1):
            if seen[b[p : p + n]] > 1:
                gone[p : p + n] = True
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        want[i, len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    got = remove_repeated_spans(docs).drop("kept").collect()
    assert Counter(map(tuple, got)) == want
    assert remove_repeated_spans(empty).count() == 0


def test_quality_measures_equal_brute_force(docs, empty, rows):
    want = Counter()
    for r in rows:
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        under = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(under) > 30 * len(words)
        want[r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
             len(under), failed] += 1
    q = score_quality(docs)
    assert q.columns == docs.columns + ["quality"]
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(map(tuple, q.select("doc_id", *[f"quality.{f}" for f in fields]).collect())) == want
    assert score_quality(empty).count() == 0


def test_quality_rejects_junk_and_keeps_prose(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    prose = docs.filter("length(text) > 1000 and text not like '%|%' and text not like '%!!%' and text not like '%$$%'")
    junk = prose.withColumn("text", F.regexp_replace("text", " ", "### ")).withColumn("doc_id", -F.col("doc_id") - 1)
    q = score_quality(docs.union(junk.limit(50))).select("doc_id", "quality.*").filter("not base_failed")
    assert q.filter("doc_id < 0 and kept").count() == 0
    assert q.join(prose.select("doc_id"), "doc_id").filter("not kept").count() <= 2


def test_quality_rejects_word_tables_of_any_length(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet")).select("doc_id", F.col("quality").alias("good"))
    q = score_quality(docs, carry=["doc_id"]).select("doc_id", "quality.*").join(labels, "doc_id").filter("not base_failed")
    junk, kept_junk, long_junk, good, lost = q.agg(
        F.expr("count_if(good = 0)"), F.expr("count_if(good = 0 and kept)"), F.expr("count_if(good = 0 and kept and n_words >= 100)"),
        F.expr("count_if(good = 1)"), F.expr("count_if(good = 1 and not kept)")).first()
    assert junk > 250 and kept_junk < 0.05 * junk and long_junk <= 2
    assert good > 3000 and lost < 0.005 * good


def test_language_of_held_out_documents(spark, data_root, docs, empty):
    real = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = fit_language_model(real.filter(~held_out()))
    guessed = predict_language(real.filter(held_out()), model)
    right, n = guessed.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98
    odd = predict_language(docs, model)
    assert odd.count() == docs.count()
    assert {(r.lang_pred, r.score) for r in odd.filter("text is null or trim(text) = ''").collect()} == {("und", 0.0)}
    assert predict_language(docs, fit_language_model(empty)).filter("lang_pred <> 'und'").count() == 0


def test_shards_are_near_equal_and_gapless(spark, docs, empty):
    rng = random.Random(3)
    many = spark.createDataFrame([(i, "same " * 40 if i % 3 == 0 else made_up(rng, 30)) for i in range(3000)], "doc_id long, text string")
    out = shard_by_bytes(many, 7).groupBy("shard").agg(F.sum("size"), F.count("*"), F.min("slot"), F.max("slot"), F.countDistinct("slot")).collect()
    assert len(out) == 7 and sum(r[2] for r in out) == 3000
    assert max(r[1] for r in out) < 1.03 * min(r[1] for r in out)
    assert all((r[3], r[4], r[5]) == (0, r[2] - 1, r[2]) for r in out)
    assert shard_by_bytes(docs, 4).count() == docs.count() and shard_by_bytes(empty, 4).count() == 0


def test_similar_documents_equal_brute_force(docs, empty, rows):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return frozenset(tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))) if w else frozenset()

    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = Counter((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, similar_documents(docs).select("doc_id", "n_shingles", "component_id").collect())) == want
    assert similar_documents(empty).count() == 0


def test_edited_copies_are_compared_with_their_source(spark, monkeypatch):
    rng = random.Random(3)
    source = made_up(rng, 200).split(" ")
    copies = [[made_up(rng, 1) if i in edited else w for i, w in enumerate(source)]
              for edited in (set(rng.sample(range(200), 2 + k % 2)) for k in range(150))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([*copies, source])], "doc_id long, text string")
    compared, links = [], NgramJoin.links

    def counted(self, pairs):
        compared.append(pairs.distinct().count())
        return links(self, pairs)

    monkeypatch.setattr(NgramJoin, "links", counted)
    assert similar_documents(docs).select("component_id").distinct().count() == 1
    assert sum(compared) < 2 * len(copies)


def test_one_row_of_each_similar_group_stays(spark, docs, empty):
    rng = random.Random(4)
    a, b, c, d = (made_up(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (2, a + " end"), (None, b), (None, b), (None, b + " end"), (None, c), (5, d), (None, d), (5, made_up(rng, 60)),
            (7, ""), (7, ""), (8, None)]
    got = Counter((r.doc_id, (r.text or "")[:50]) for r in first_of_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == Counter([(1, a[:50]), (None, b[:50]), (None, c[:50]), (5, d[:50]), (5, rows[9][1][:50]), (7, ""), (8, "")])
    assert first_of_similar(docs).columns == docs.columns and first_of_similar(empty).count() == 0


def test_wide_sketches_never_exceed_the_true_difference(spark):
    from shoplens.llm.ngram_join import _differences, _wide_sketch

    draw = np.random.default_rng(1)
    rows = []
    for n in (1, 5, 512, 513, 520, 1025, 4100):
        own = np.unique(draw.integers(0, 1 << 63, n, dtype=np.uint64))
        for gone in (0, n // 20, n // 10):
            other = np.unique(np.r_[own[gone:], draw.integers(0, 1 << 63, gone // 2, dtype=np.uint64)])
            rows.append((len(np.setxor1d(own, other)), _wide_sketch(own).tolist(), _wide_sketch(other).tolist()))
    pairs = spark.createDataFrame(rows, "differ int, x array<long>, y array<long>")
    for true, seen in pairs.select("differ", _differences(F.col("x"), F.col("y"))).collect():
        assert 0.7 * true <= seen <= true


def test_packing_keeps_every_token(docs, empty, rows):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs, length=64).collect()
    texts = Counter((r[0], *coder.encode(r[1] or "", add_special_tokens=False).ids, 1) for r in rows)
    whole, room = {}, {}
    for p in pieces:
        room.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in room.values():
        spans.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:])) and spans[0][0] == 0 and sum(spans[-1]) <= 64
    assert sum(p.length for p in pieces) == sum((len(t) - 1) * n for t, n in texts.items())
    for p in pieces:
        whole.setdefault(p.doc_id, {})[p.start] = p.ids
    assert (45, *[t for s in sorted(whole[45]) for t in whole[45][s]]) in texts
    assert pack_documents(empty).count() == 0


def test_marks_in_a_text_are_single_tokens(spark):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["One text. <|endoftext|> Another one.", "<|endoftext|><|endoftext|>\n", "a<|endoftext|>b <|endoftext", "<|other|>"]
    got = {p.doc_id: p.ids for p in pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {i: [*coder.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    assert got[1].count(50256) == 2


def test_first_fit_takes_the_first_bin_with_room():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 50) for _ in range(300)), reverse=True)
    free, want = [], []
    for n in sizes:
        at = next((i for i, f in enumerate(free) if f >= n), len(free))
        free += [50] if at == len(free) else []
        free[at] -= n
        want.append(at)
    assert first_fit(sizes, 50) == want


def test_pseudonyms_keep_format_and_link_equal_values(spark, docs, empty):
    assert sorted(permute(i, 1000, b"k", "x") for i in range(1000)) == list(range(1000))
    card = "453201511283036"
    card += check_digit(card)
    text = f"card {card}, {card[:4]} {card[4:8]} {card[8:12]} {card[12:]}; born 2001-02-28, 31/12/1999; not 2001-02-30, 1234567890123456"
    new, n = pseudonymise_text(text, b"key")
    a, b = re.search(r"card (\d{16}), ([\d ]{19})", new).groups()
    assert n == 4 and a == b.replace(" ", "") != card and check_digit(a[:-1]) == a[-1]
    assert "2001-02-30, 1234567890123456" in new and "2001-02-28" not in new and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", text)
    # made-up address, number and password
    new, n = pseudonymise_text("mail ann.lee7@example.com or +1 (212) 555-0187 from 10.20.30.40 password=abcdef123456", b"key")
    assert n == 4 and not re.search(r"ann\.lee7|555-0187|10\.20\.30\.40|abcdef123456", new)
    assert pseudonymise(docs, b"key").filter("n_replaced > 0 or text is null").count() == 1
    assert pseudonymise(empty, b"key").count() == 0


@pytest.mark.parametrize("text, values", [  # made-up and published test numbers
    ("+1 (826) 555-4081 190.137.223.204", ["+1 (826) 555-4081", "190.137.223.204"]),
    ("+1 (826) 555-4081 10.20.30.40", ["+1 (826) 555-4081", "10.20.30.40"]),
    ("+1 (826) 555-4081 4111 1111 1111 1111", ["+1 (826) 555-4081", "4111 1111 1111 1111"]),
    ("+1 (826) 555-4081 10.20.300.400", ["+1 (826) 555-4081"]),
    ("+1 826 555 4081 2001-02-28", ["+1 826 555 4081", "2001-02-28"]),
    ("4111 1111 1111 1111 12/27", ["4111 1111 1111 1111"]),
    ("4111 1111 1111 1111 123", ["4111 1111 1111 1111"]),
    ("4111-1111-1111-1111 123", ["4111-1111-1111-1111"]),
    ("4111111111111111 123", ["4111111111111111"]),
    ("3782 822463 10005 1234", ["3782 822463 10005"]),
    ("12 4111 1111 1111 1111", ["4111 1111 1111 1111"]),
    ("4111 1111 1111 1111 5500 0000 0000 0004", ["4111 1111 1111 1111", "5500 0000 0000 0004"]),
])
def test_values_beside_other_numbers_get_the_pseudonyms_they_have_alone(text, values):
    want = text
    for value in values:
        want = want.replace(value, pseudonymise_text(value, b"key")[0])
    assert pseudonymise_text(f"see {text}, ok", b"key") == (f"see {want}, ok", len(values)) and want != text


def test_later_copies_of_line_runs_go(spark, docs, empty):
    run = ["a b c d e f g h i j", "k l m n o p q r s t", "", "u v w x y z 1 2 3 4 5"]
    short = "only a few words"
    rows = [(1, "\n".join(["first", *run, short])), (2, "\n".join([short, *run, "own end"])), (3, "\n".join(run)),
            (4, "\n".join([*run[:2], "other"])), (5, None), (6, ""), (7, "\n".join(["w " * 15] * 6))]
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in remove_repeated_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = dict(rows) | {2: short + "\nown end", 3: "", 7: "\n".join(["w " * 15] * 2)}
    assert {k: v[0] for k, v in got.items()} == want
    assert got[2][1] == 4 and got[4][1] == 0
    assert remove_repeated_runs(docs).count() == docs.count() and remove_repeated_runs(empty).count() == 0


def test_leaks_are_found_after_edits(spark, docs, empty):
    rng = random.Random(5)
    item = made_up(rng, 30)
    words = item.split()
    edited = " ".join([*words[:9], "new", *words[10:20], *words[21:]])
    rows = [(1, f"{made_up(rng, 50)} {item} {made_up(rng, 9)}"), (2, f"{made_up(rng, 50)} {edited}"),
            (3, made_up(rng, 80)), (4, None), (5, " ".join(words[:5]))]
    tests = spark.createDataFrame([(10, item), (11, made_up(rng, 25)), (12, None), (13, "two words")], "item_id long, text string")
    got = {r.doc_id: r.leaked_items for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), tests).collect()}
    assert got == {1: [10], 2: [10], 3: [], 4: [], 5: []}
    assert find_leaks(docs, tests.limit(0)).filter("size(leaked_items) > 0").count() == 0
    assert find_leaks(empty, tests).count() == 0


@pytest.mark.parametrize("exact_copies", [0, 3])
def test_leaks_are_found_when_every_fourth_word_is_edited(spark, exact_copies):
    rng = random.Random(8)
    item = made_up(rng, 30)
    words = item.split()
    replaced = " ".join("new" if i % 4 == 3 else w for i, w in enumerate(words))
    dropped = " ".join(w for i, w in enumerate(words) if i % 4 != 3)
    texts = [f"{made_up(rng, 50)} {t} {made_up(rng, 50)}" for t in [replaced, dropped, *[item] * exact_copies]]
    docs = spark.createDataFrame(list(enumerate([*texts, made_up(rng, 90)])), "doc_id long, text string")
    tests = spark.createDataFrame([(10, item), (11, made_up(rng, 25))], "item_id long, text string")
    got = {r.doc_id: r.leaked_items for r in find_leaks(docs, tests).collect()}
    assert got == {i: [10] for i in range(len(texts))} | {len(texts): []}


def test_token_counts_equal_sequential_segmentation(spark, docs, empty):
    rng = random.Random(2)
    scores = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))).encode(): -rng.random() * 9 for _ in range(60)}
    lexicon = Lexicon.of(scores, -12.0)
    words = ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 12))).encode() for _ in range(200)]

    def count(word):
        best = [0]
        for end in range(1, len(word) + 1):
            best.append(max([best[end - 1] + Lexicon.weight(-12.0)] + [
                best[a] + Lexicon.weight(scores[word[a:end]]) for a in range(end) if word[a:end] in scores]))
        return -best[-1] % (1 << 24)

    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    assert word_tokens(data, ends - [len(w) for w in words], ends, lexicon).tolist() == [count(w) for w in words]
    out = count_tokens(docs, lexicon)
    assert out.count() == docs.count() and out.filter("text is null and n_tokens <> 0").count() == 0
    assert count_tokens(empty, lexicon).count() == 0
