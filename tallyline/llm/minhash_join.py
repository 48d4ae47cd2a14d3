"""Near-duplicate documents by a set similarity join on minwise hashes.

Every document is the set of its word shingles. Under each of several hash functions, documents
with the same smallest shingle share a node; similar sets share one almost surely. Small
nodes compare all their pairs. A large node links its documents to one pivot, so a group of
thousands of copies costs a row per copy and never all pairs.

Documents of a large node that remain in different groups are compared by their rarest
shingles: two similar sets share one of so many that the rest of a set is too small to make them
similar. Texts that only have a template in common differ in exactly these shingles, so
they do not meet, however many they are. Candidates are confirmed on the full shingle sets;
equal sets are folded into one beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.shared import Scratch, linked_groups, mix, rows_with, shingle_set

HASHES = 64
# How often shingles occur is counted by the lowest bits of their hashes, in as many places.
PLACES = 1 << 20
_SEED = np.random.default_rng(11)
_ADD = _SEED.integers(0, 1 << 63, (HASHES, 1), dtype=np.uint64)
_MULTIPLY = _SEED.integers(0, 1 << 63, (HASHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty shingle set."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (((shingles[i:i + 2048] ^ _ADD) * _MULTIPLY)).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, signatures = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                n.append(len(shingles))
                if len(shingles):
                    one.append(int(shingles.sum().view(np.int64)))
                    two.append(int(mix(shingles + np.uint64(1)).sum().view(np.int64)))
                    signatures.append(signature(shingles))
                else:
                    one.append(None), two.append(None), signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(n, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(signatures, pa.list_(pa.int32()))],
                names=["doc_id", "n_shingles", "set_1", "set_2", "sig"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()),
                     pa.array([shingle_set(t.as_py(), words).view(np.int64) for t in part.column(1)],
                              pa.list_(pa.int64())), *part.columns[2:]], names=["id", "shingles", *part.schema.names[2:]])
    return run


def _rarest(seen: np.ndarray, percent: int):
    """The rarest shingles of each document, rarest first: without them, too few are left for
    a similar set. ``rest`` counts the shingles from each one on. Those seen once are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [], [], [], [], []
            for doc, component, shingles in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(1)):
                known = shingles.values.to_numpy()
                often, n = seen[known & (PLACES - 1)], len(known)
                first = np.lexsort((known, often))[:n - -(-percent * n // 100) + 1]
                rest = n - np.flatnonzero(often[first] > 1)
                for column, values in zip(rows, (known[first[n - rest]], np.full(len(rest), doc), np.full(len(rest), component),
                                                 np.full(len(rest), n), rest)):
                    column.append(values)
            if rows[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(column), pa.int64()) for column in rows],
                                                 names=["shingle", "doc", "component", "n", "rest"])
    return run


def _branch(members: DataFrame, scratch: Scratch, small: int) -> tuple[DataFrame, DataFrame]:
    """``members(node, doc)`` lists who is in which node. Returns the pairs (a, b) of nodes with at
    most ``small`` further documents, and the members of all other nodes, each with the ``pivot``
    of its node: the document that shares large nodes with most others, so it is near the
    centre of its group."""
    stats = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
    within = scratch.table(members.join(stats, "node"), "within")
    few = F.col("n") <= small + 1
    ready = within.where(few).select("node", F.col("doc").alias("a"))
    pairs = ready.join(ready.withColumnRenamed("a", "b"), "node").where("a < b").select("a", "b")
    large = within.where(~few)
    company = large.groupBy("doc").agg(F.sum("n").alias("company"))
    pivots = (large.join(company, "doc").groupBy("node")
              .agg(F.max(F.struct("company", F.xxhash64("node", "doc"), "doc"))["doc"].alias("pivot")))
    return pairs, scratch.table(large.join(pivots, "node").select("node", "doc", "pivot"), "large")


def _still_apart(large: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, component) of the documents in nodes that still hold several groups."""
    members = large.join(groups, large.doc == groups.id, "left").select(
        "node", F.col("doc").alias("doc_id"), F.coalesce(groups.component, "doc").alias("component"))
    several = members.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return members.join(several, "node", "left_semi").select("doc_id", "component").distinct()


def _across(apart: DataFrame, texts: DataFrame, scratch: Scratch, similarity: float, words: int) -> DataFrame:
    """Candidate pairs (a, b) among the stored documents ``apart(doc_id, component)`` that are in
    different groups. No similar pair is missing."""
    percent = round(100 * similarity)
    full = scratch.table(rows_with(texts, apart, "doc_id").mapInArrow(
        _sets(words), "id long, shingles array<long>, component long"), "apart_sets")
    place = F.col("shingle").bitwiseAND(PLACES - 1)
    counts = full.select(F.explode("shingles").alias("shingle")).groupBy(place.alias("place")).count().toArrow()
    seen = np.zeros(PLACES, dtype=np.int64)
    seen[counts.column("place").to_numpy()] = counts.column("count").to_numpy()
    rare = scratch.table(full.select("id", "shingles", "component").mapInArrow(
        _rarest(seen, percent), "shingle long, doc long, component long, n long, rest long"), "rarest")
    x, y = rare.alias("x"), rare.alias("y")
    # What both have from here on must suffice for a similar pair.
    enough = (100 + percent) * F.least("x.rest", "y.rest") >= percent * (F.col("x.n") + F.col("y.n"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.doc") < F.col("y.doc"))
                   & (F.col("x.component") != F.col("y.component")) & enough)
            .select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct())


def _confirm(pairs: DataFrame, sets: DataFrame, texts: DataFrame, scratch: Scratch, similarity: float,
             words: int, name: str, many: bool) -> DataFrame:
    """The pairs whose full shingle sets are similar enough. The signatures sort out
    most others first; their bound lies five standard deviations below. ``many``
    says that the pairs are a share of the corpus, so no side is worth broadcasting."""
    bound = max(0.0, similarity - 5 * (similarity * (1 - similarity) / HASHES) ** 0.5)
    sig = lambda side: sets.select(F.col("rep").alias(side), F.col("sig").alias(f"sig_{side}"))
    agree = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda same: same))
    likely = scratch.table(pairs.join(sig("a"), "a").join(sig("b"), "b").where(agree >= bound * HASHES)
                           .select("a", "b"), f"likely{name}")
    ids = scratch.table(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"ids{name}")
    full = scratch.table(rows_with(texts, ids, "doc_id")
                         .mapInArrow(_sets(words), "id long, shingles array<long>"), f"sets{name}")
    side = lambda s: (full.hint("merge") if many else full).select(F.col("id").alias(s), F.col("shingles").alias(f"set_{s}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    percent = round(100 * similarity)
    links = scratch.table(
        likely.join(side("a"), "a").join(side("b"), "b")
        .where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b"), f"links{name}")
    scratch.drop(f"sets{name}", f"likely{name}")
    return links


def near_duplicates(docs: DataFrame, similarity: float = 0.8, words: int = 5, trees: int = 12,
                    small: int = 10) -> DataFrame:
    """Groups documents whose shingle sets have at least the given Jaccard similarity.

    ``docs`` needs ``doc_id`` (integer) and ``text``; further columns are ignored.
    Documents meet under ``trees`` hash functions, which misses a pair just similar enough
    with a chance of ``(1 - similarity) ** trees``; what meets is compared.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (the row is that smallest id).
    A null or wordless text has no shingles and stays alone. Rows without an id
    cannot be linked: their component is null and they are kept. Rows that repeat
    an id share its component.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = scratch.table(
        texts.mapInArrow(_sketch(words), "doc_id long, n_shingles long, set_1 long, set_2 long, sig array<int>"),
        "sketches")
    sets = scratch.table(
        sketched.where("doc_id is not null and set_1 is not null").groupBy("set_1", "set_2", "n_shingles")
        .agg(F.min(F.struct("doc_id", "sig")).alias("least"))
        .select("set_1", "set_2", F.col("least.doc_id").alias("rep"), F.col("least.sig").alias("sig")), "sets")

    nodes = F.explode(F.array(*[F.xxhash64(F.lit(t), F.col("sig")[t]) for t in range(trees)]))
    pairs, large = _branch(sets.select(nodes.alias("node"), F.col("rep").alias("doc")), scratch, small)
    star = large.where("doc <> pivot").select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b"))
    links = _confirm(pairs.unionByName(star).distinct(), sets, texts, scratch, similarity, words, "0", many=True)
    groups = linked_groups(links, scratch, "0")
    apart = scratch.table(_still_apart(large, groups), "apart")
    if not apart.isEmpty():
        more = _confirm(_across(apart, texts, scratch, similarity, words), sets, texts, scratch, similarity, words, "1",
                        many=False)
        if not more.isEmpty():
            groups = linked_groups(links.unionByName(more), scratch, "1")
    named = scratch.table(sets.join(groups, sets.rep == groups.id, "left")
                          .select("set_1", "set_2", F.coalesce("component", "rep").alias("component_id")), "named")
    result = (sketched.select("doc_id", "n_shingles", "set_1", "set_2").join(named, ["set_1", "set_2"], "left")
              .select("doc_id", "n_shingles",
                      F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
