import pytest
from pyspark.sql import functions as F

from shoplens.operators import profile, sampling


def test_split_sizes_match_published_counts():
    assert sampling.split_sizes(10443) == (7309, 1045, 2089)
    assert sampling.split_sizes(35) == (24, 4, 7)


def test_stratified_quotas_total():
    counts = {1: 4000, 2: 1600, 3: 3000, 4: 4600, 5: 19986}
    q = sampling.stratified_quotas(counts)
    assert sum(t for t, _ in q.values()) == 6638
    assert sum(v for _, v in q.values()) == 3319


def test_largest_remainder_ties_to_smaller_label():
    assert sampling.largest_remainder(1, {1: 1, 2: 1}) == {1: 1, 2: 0}


def _frame(spark, n, classes=5):
    return spark.range(n).select(F.col("id").cast("string").alias("file"), F.col("id").alias("line_no"),
                                 ((F.col("id") % 7) % classes + 1).cast("int").alias("mark"))


def test_cap_is_exact_and_stable_under_repartition(spark):
    df = _frame(spark, 5000)
    a = sampling.cap_per_class(df, "mark", 300, seed=7)
    counts = {r[0]: r[1] for r in a.groupBy("mark").count().collect()}
    full = {r[0]: r[1] for r in df.groupBy("mark").count().collect()}
    assert counts == {m: min(300, n) for m, n in full.items()}
    b = sampling.cap_per_class(df.repartition(3), "mark", 300, seed=7)
    assert sorted(a.select("line_no").collect()) == sorted(b.select("line_no").collect())
    c = sampling.cap_per_class(df, "mark", 300, seed=8)
    assert sorted(a.select("line_no").collect()) != sorted(c.select("line_no").collect())


def test_shuffle_is_a_permutation(spark):
    df = _frame(spark, 1000)
    pos = sorted(r[0] for r in sampling.shuffle_rows(df).select("pos").collect())
    assert pos == list(range(1, 1001))


def test_split_random_exact(spark):
    df = spark.range(10443).withColumnRenamed("id", "nmId")
    s = {r[0]: r[1] for r in sampling.split_random(df).groupBy("split").count().collect()}
    assert s == {"train": 7309, "val": 1045, "test": 2089}


def test_split_stratified_and_weights(spark):
    df = _frame(spark, 3000)
    s = sampling.split_stratified(df)
    n = {r[0]: r[1] for r in s.groupBy("split").count().collect()}
    assert n == {"test": 600, "val": 300, "train": 2100}
    assert s.select("file").distinct().count() == 3000
    w = profile.class_weights(s.filter("split = 'train'")).collect()
    assert all(r.weight == round(2100 / (5 * r.n_train), 4) for r in w)


def test_class_weights_published(spark):
    counts = {1: 2909, 2: 1134, 3: 2134, 4: 3310, 5: 13742}
    rows = [(m,) for m, c in counts.items() for _ in range(c)]
    df = spark.createDataFrame(rows, "mark int")
    got = {r.mark: r.weight for r in profile.class_weights(df).collect()}
    assert got == {1: 1.597, 2: 4.0968, 3: 2.177, 4: 1.4036, 5: 0.3381}


def test_balanced_subsample(spark):
    df = _frame(spark, 700)
    b = sampling.balanced_subsample(df)
    counts = {r[0]: r[1] for r in b.groupBy("mark").count().collect()}
    assert len(set(counts.values())) == 1 and counts[1] == min(
        r[1] for r in df.groupBy("mark").count().collect())


def test_folds_near_equal(spark):
    df = spark.range(1003).withColumnRenamed("id", "nmId")
    sizes = sorted(r[1] for r in sampling.fold_ids(df).groupBy("fold").count().collect())
    assert sizes == [200, 200, 201, 201, 201]
