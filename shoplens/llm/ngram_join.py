"""Jaccard similarity join of documents on word n-grams by vertical partitioning.

All n-grams have one global order, rare ones first. A pair that is similar enough shares an n-gram among the first few
of both sets, which gives candidates. The order is cut into fragments; each pair's overlap is counted fragment by
fragment, and the sum decides.

Documents with equal sets are one node of the join. Large groups of near copies would still have a quadratic number of
links, so candidates come in two rounds. First every node meets only one hub among those with the same n-gram: the node
whose n-grams are the most widely shared, since copies are closer to the text they were edited from than to each other.
What these links join needs no further link within, and the second round compares only nodes of different components.
No link between components is lost, so the components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import join_small
from .common import ROW_KEY, row_key, without, written
from .components import connected_components
from .text_arrays import FOLDED, mix, pieces, prefix_hashes, shingles, span_hashes, words

SIZE = 4
PERCENT = 85
ORDER_BUCKETS = 1 << 16
FRAGMENTS = 2
#: Longs of the parity sketch that rules out candidates with too many differences.
SKETCH = 8
#: So many n-grams before each one tell whether a pair has met already.
LOOK_BACK = 4


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of a text column the sorted hashes of its distinct shingles."""
    for row, data, offsets in pieces(texts):
        starts, ends, first = words(data, offsets)
        hashes = span_hashes(prefix_hashes(data, FOLDED), starts, ends)
        runs = shingles(hashes, size)
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            n = b - a
            yield row + i, np.unique(runs[a : b - size + 1]) if n >= size else shingles(hashes[a:b], n) if n else runs[:0]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(ORDER_BUCKETS - 1)).astype(np.int64)


def _node(own: np.ndarray) -> int:
    """One hash for a whole set."""
    return int(mix(np.array([own.sum(dtype=np.uint64) + np.uint64(len(own))]))[0].view(np.int64))


def _sketch(own: np.ndarray, longs: int = SKETCH) -> np.ndarray:
    """For each of 64 * longs classes of n-grams whether the set has an odd number of them."""
    odd = np.bincount(((own >> np.uint64(40)) % np.uint64(64 * longs)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _wide_sketch(own: np.ndarray) -> np.ndarray:
    """A sketch with a class or more for each n-gram; its length is a power of two."""
    return _sketch(own, max(SKETCH, 1 << (max(len(own) - 1, 0) // 64).bit_length()))


def _nodes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, wide = [], []
            for _, s in shingle_sets(batch.column(1), size):
                rows.append((_node(s), len(s), *_sketch(s)) if len(s) else (0,) * (2 + SKETCH))
                wide.append(_wide_sketch(s))
            table = np.array(rows, np.int64).reshape(-1, 2 + SKETCH)
            yield pa.record_batch([batch.column(0), *table.T, pa.array(wide, pa.list_(pa.int64()))],
                                  [ROW_KEY, "node", "n", *(f"s{i}" for i in range(SKETCH)), "wide"])

    return run


def _frequencies(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ORDER_BUCKETS, np.int64)
        for batch in batches:
            held: list[np.ndarray] = []
            for _, own in shingle_sets(batch.column(0), size):
                held.append(own)
                if len(held) == 500:
                    total += np.bincount(_bucket(np.concatenate(held)), minlength=ORDER_BUCKETS)
                    held = []
            if held:
                total += np.bincount(_bucket(np.concatenate(held)), minlength=ORDER_BUCKETS)
        at = np.flatnonzero(total)
        yield pa.record_batch([at, total[at]], ["bucket", "n"])

    return run


def _prefixes(size: int, percent: int, shared):
    """The n-grams among which a similar set must share one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            grams, nodes, seen = [], [], set()
            for _, own in shingle_sets(batch.column(0), size):
                if not len(own) or (node := _node(own)) in seen:
                    continue
                seen.add(node)
                rare = np.argsort(counts[_bucket(own)], kind="stable")
                grams.append(own[rare[: len(own) - -(-percent * len(own) // 100) + 1]])
                nodes.append(np.full(len(grams[-1]), node))
            if grams:
                yield pa.record_batch([np.concatenate(grams).view(np.int64), np.concatenate(nodes)], ["gram", "node"])

    return run


def _fragments(size: int, shared):
    """Each set cut at fixed places of the global order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, cuts = shared.value
        for batch in batches:
            rows = []
            for _, own in shingle_sets(batch.column(0), size):
                if len(own):
                    place = np.searchsorted(cuts, counts[_bucket(own)], "right")
                    node = _node(own)
                    rows += [(node, f, part.view(np.int64)) for f in range(len(cuts) + 1) if len(part := own[place == f])]
                if len(rows) >= 2000:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["node", "fragment", "grams"])
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["node", "fragment", "grams"])

    return run


def _differences(x: Column, y: Column) -> Column:
    """Classes in which two wide sketches differ: at most as many as n-grams that only one set has.

    Sets of similar size have sketches of one length, or one is twice as long and is folded first.
    """
    def folded(own: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half),
                                                     lambda a, b: a.bitwiseXOR(b))).otherwise(own)

    return F.aggregate(F.zip_with(folded(x, y), folded(y, x), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0),
                       lambda total, n: total + n)


class NgramJoin:
    """The join of one table's texts; see `similar_documents`."""

    def __init__(self, docs: DataFrame, text_col: str, size: int, percent: int, key: Column):
        self.size, self.percent = size, percent
        self.texts = docs.select(key.alias(ROW_KEY), F.col(text_col).cast("string").alias("text"))
        sketch = ", ".join(f"s{i} long" for i in range(SKETCH))
        self.rows = written(self.texts.mapInArrow(
            _nodes(size), f"{ROW_KEY} long, node long, n long, {sketch}, wide array<long>"), "ngram-sets")
        self.nodes = self.rows.filter("n > 0").dropDuplicates(["node"])
        context = docs.sparkSession.sparkContext
        counts = np.zeros(ORDER_BUCKETS, np.int64)
        for bucket, n in (self.texts.select("text").mapInArrow(_frequencies(size), "bucket long, n long")
                          .groupBy("bucket").agg(F.sum("n")).collect()):
            counts[bucket] = n
        ranked = np.sort(counts)
        share = np.searchsorted(np.cumsum(ranked), counts.sum() * np.arange(1, FRAGMENTS) / FRAGMENTS)
        self.order = context.broadcast(counts)
        self.cuts = context.broadcast((counts, np.unique(ranked[np.minimum(share, len(ranked) - 1)])))

    def candidates_near(self, a: Column, b: Column) -> Column:
        """Whether sizes and sketches allow two nodes to be similar enough; never false for a link."""
        total = a["n"] + b["n"]
        differ = sum((F.bit_count(a[f"s{i}"].bitwiseXOR(b[f"s{i}"])) for i in range(SKETCH)), F.lit(0))
        return ((100 * F.least(a["n"], b["n"]) >= self.percent * F.greatest(a["n"], b["n"]))
                & ((100 + self.percent) * differ <= (100 - self.percent) * total))

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of the candidate pairs (a, b, total: the sum of their sizes) that are similar enough."""
        wide = self.nodes.select("node", "wide")
        pairs = (pairs.distinct().join(wide.withColumnsRenamed({"node": "a", "wide": "x"}), "a")
                 .join(wide.withColumnsRenamed({"node": "b", "wide": "y"}), "b")
                 .filter((100 + self.percent) * _differences(F.col("x"), F.col("y")) <= (100 - self.percent) * F.col("total"))
                 .select("a", "b", "total").checkpoint())
        touched = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        one = self.nodes.join(touched, "node", "left_semi").select(ROW_KEY).checkpoint()
        parts = written(join_small(self.texts, one, ROW_KEY, "left_semi").select("text").mapInArrow(
            _fragments(self.size, self.cuts), "node long, fragment long, grams array<long>")
            .dropDuplicates(["node", "fragment"]), "ngram-fragments")
        left = pairs.join(parts.withColumnsRenamed({"node": "a", "grams": "own"}), "a")
        overlap = F.size(F.array_intersect("own", "grams"))
        # 100 * common >= percent * (total - common)
        return (left.join(parts.withColumnRenamed("node", "b"), ["b", "fragment"])
                .groupBy("a", "b", "total").agg(F.sum(overlap).alias("common"))
                .filter((100 + self.percent) * F.col("common") >= self.percent * F.col("total")).select("a", "b"))

    def components(self) -> DataFrame:
        """(node, label) of all nodes that have a link."""
        grams = self.texts.select("text").mapInArrow(_prefixes(self.size, self.percent, self.order), "gram long, node long")
        met = (grams.groupBy("gram").agg(F.min("node").alias("least"), F.max("node").alias("last"), F.count("*").alias("rows"))
               .filter("least < last").drop("last"))
        hits = written(grams.join(met, "gram").distinct(), "ngram-hits")
        info = F.struct("n", *(f"s{i}" for i in range(SKETCH)))
        of = self.nodes.select("node", info.alias("info"))
        groups = hits.filter("rows > 2").select("gram", "node", "rows")
        # divided by size, or else the longest text would be the hub of all that share a passage with it
        shared = (groups.groupBy("node").agg(F.sum(F.log("rows")).alias("shared")).join(self.nodes.select("node", "n"), "node")
                  .select("node", (F.col("shared") / F.col("n")).alias("shared")))
        hubs = groups.join(shared, "node").groupBy("gram").agg(F.max(F.struct("shared", "node"))["node"].alias("hub"))
        groups = written(groups.select("gram", "node").join(hubs, "gram"), "ngram-groups")
        met_hub = groups.select("hub", "node").union(hits.filter("rows = 2").select("least", "node")).filter("node <> hub")
        first = (met_hub.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
                 .join(of.select(F.col("node").alias("a"), F.col("info").alias("x")), "a")
                 .join(of.select(F.col("node").alias("b"), F.col("info").alias("y")), "b")
                 .filter(self.candidates_near(F.col("x"), F.col("y"))).select("a", "b", (F.col("x.n") + F.col("y.n")).alias("total")))
        found = self.links(first).checkpoint()
        labels = connected_components(found)
        # the first round has met all pairs of two rows, and all pairs with a hub; the others meet at the first
        # n-gram they share, and again only after a longer stretch without a shared one
        side = (groups.join(of, "node").join(labels, "node", "left")
                .withColumn("label", F.coalesce("label", "node"))
                .withColumn("before", F.collect_list("gram").over(
                    Window.partitionBy("node").orderBy("gram").rowsBetween(-LOOK_BACK, -1)))
                .filter("node <> hub"))
        x, y = side.alias("x"), side.alias("y")
        rest = (x.join(y, (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node"))
                       & (F.col("x.label") != F.col("y.label")) & ~F.arrays_overlap("x.before", "y.before")
                       & self.candidates_near(F.col("x.info"), F.col("y.info")))
                .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), (F.col("x.info.n") + F.col("y.info.n")).alias("total")))
        return connected_components(found.union(self.links(rest)))


def _groups(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """For each row key, `n_shingles` and the `__group` of texts that links join; null for a text without words."""
    join = NgramJoin(docs, text_col, size, percent, row_key(id_col, text_col))
    return (join.rows.dropDuplicates([ROW_KEY]).join(join.components(), "node", "left")
            .select(ROW_KEY, F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("label", "node")).alias("__group")))


def first_of_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE,
                     percent: int = PERCENT) -> DataFrame:
    """Exactly one row of each group that `similar_documents` links: one with the least id, or any if none has an id.

    Of rows that share id and text one stays, also where the text has no words; other such texts all stay.
    """
    groups = _groups(docs, id_col, text_col, size, percent)
    keyed = docs.withColumn(ROW_KEY, row_key(id_col, text_col))
    ids = keyed.select(ROW_KEY, F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(ROW_KEY).alias("key")).alias("first"))
    alone = F.when(F.col("__group").isNull(), F.col(ROW_KEY)).alias("__alone")
    chosen = ids.join(groups, ROW_KEY).groupBy("__group", alone).agg(F.min("first").alias("first")).select(F.col("first.key").alias(ROW_KEY))
    return keyed.join(chosen, ROW_KEY, "left_semi").dropDuplicates([ROW_KEY]).select(*docs.columns)


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE,
                      percent: int = PERCENT) -> DataFrame:
    """Add `n_shingles` and `component_id` to every row.

    Two rows are linked when their sets of `size`-word shingles have a Jaccard similarity of `percent` % or more; words
    are compared without regard to the case of A-Z. `component_id` is the least id that links reach, the row's own
    included. A text with fewer words has them all as its one shingle; a null text or one without words has none and
    is linked with nothing. Repeated rows are linked copies, null ids count only where a component has no other, and
    other columns pass through, except those that have the added names already: they are replaced.
    """
    groups = _groups(docs, id_col, text_col, size, percent)
    carry = without(docs.columns, "n_shingles", "component_id")
    keyed = docs.select(*carry).withColumn(ROW_KEY, row_key(id_col, text_col))
    least = (keyed.select(ROW_KEY, F.col(id_col).alias("component_id")).join(groups, ROW_KEY)
             .groupBy("__group").agg(F.min("component_id").alias("component_id")).filter("__group is not null"))
    of = groups.join(least, "__group", "left").select(ROW_KEY, "n_shingles", "component_id")
    return (keyed.join(of, ROW_KEY).withColumn("component_id", F.coalesce("component_id", id_col))
            .select(*carry, "n_shingles", "component_id"))
