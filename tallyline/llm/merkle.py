"""A Merkle manifest of a document table: one digest that stands for every row.

Each document is a leaf. The leaves of a source, in the order of their ids, are hashed
sixteen at a time until one digest is left, the source's own; the sources' digests are
hashed together likewise. Every level is one self-join: the first node of each run
looks up its siblings by their computed numbers and emits the parent. Proofs then come from
above: a node hands its children the siblings on the way to the root, so a row meets at most
fifteen others on a key, however large its source is. Places within a source come from a
range sort and the number of rows per sorted part, never from one task for a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.shared import Scratch

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 16
PATH = "array<struct<before: string, after: string>>"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The SHA-256 of a row: every field as its length in bytes, a colon and its text, a
    null as a dash."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(part, fields)), 256)


def _numbered(rows: DataFrame, order: list[str], scratch: Scratch, name: str) -> DataFrame:
    """Adds ``place`` (from 0, within ``tree`` by ``order``) and ``n``, the tree's rows."""
    part = F.shiftright("at", 33).alias("part")
    laid = scratch.table(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                         .withColumn("at", F.monotonically_increasing_id()), name)
    tree = Window.partitionBy("tree")
    parts = laid.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return (laid.withColumn("part", part).join(starts, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One level up: the first node of each run joins its siblings, as far as there are any."""
    last = F.least(F.col("place") + WIDTH - 1, F.col("n") - 1)
    runs = (nodes.where((F.col("n") > 1) & (F.col("place") % WIDTH == 0))
            .select("tree", "n", F.explode(F.sequence("place", last)).alias("place")))
    children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
    return (runs.join(nodes.select("tree", "place", "digest"), ["tree", "place"])
            .groupBy("tree", F.floor(F.col("place") / WIDTH).alias("place"), F.ceil(F.col("n") / WIDTH).alias("n"))
            .agg(children.alias("children"))
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256)))


def _climb(nodes: DataFrame, scratch: Scratch, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes``, and the last digest of every tree."""
    levels, tops = [], nodes.where("n = 1").select("tree", "digest")
    while True:
        nodes = scratch.table(_parents(nodes), f"{name}{len(levels)}")
        if nodes.isEmpty():
            return levels, tops
        levels.append(nodes)
        tops = tops.unionByName(nodes.where("n = 1").select("tree", "digest"))


def _with_path(nodes: DataFrame, parents: DataFrame | None, tops: DataFrame) -> DataFrame:
    """Adds the siblings on the way up (``path``) and what the tree leads to."""
    found = nodes.where("n = 1").join(tops, "tree")
    if parents is None:
        return found
    slot = (F.col("place") % WIDTH).cast("int")
    text = lambda start, length: F.array_join(F.slice("children", start, length), "")
    own = F.struct(text(F.lit(1), slot).alias("before"), text(slot + 2, F.lit(WIDTH)).alias("after"))
    above = parents.select("tree", F.col("place").alias("up"), "children", "path", "subroot", "root")
    lower = nodes.where("n > 1").withColumn("up", F.floor(F.col("place") / WIDTH))
    mine = [F.col("below").alias(c) if c == "children" else F.col(c) for c in nodes.columns]
    lower = lower.withColumnRenamed("children", "below")
    joined = lower.join(above, ["tree", "up"]).select(*mine, F.concat(F.array(own), "path").alias("path"), "subroot", "root")
    return joined.unionByName(found.select(*joined.columns))


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    above = None
    for number, level in reversed(list(enumerate(levels))):
        above = scratch.table(_with_path(level, above, tops), f"{name}{number}")
    return _with_path(leaves, above, tops)


def prove(leaves: DataFrame) -> DataFrame:
    """Builds the manifest of ``leaves`` and checks a claimed digest for each of them.

    ``leaves`` needs ``doc_id``, ``source``, ``leaf`` and ``claim`` (the digest that a copy
    of the row has; null if there is none). Returns one row per leaf: ``doc_id``, ``leaf``,
    ``subroot`` (of its source), ``root``, ``proof_sha256`` (the digest of all siblings on
    the way up), ``folded_root`` (the root that the claim leads to with these siblings) and
    ``verified``. A null source is a source of its own and comes first; rows that repeat an
    id are ordered by their digest. An empty table has an empty manifest.
    """
    scratch = Scratch(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    rows = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "claim")
    rows = scratch.table(_numbered(rows, ["doc_id", "digest"], scratch, "leaves"), "places")
    levels, tops = _climb(rows, scratch, "level")
    sources = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"], scratch, "subroots")
    sources = scratch.table(sources, "sources")
    upper, top = _climb(sources, scratch, "upper")
    top = top.select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                     F.array().cast(PATH).alias("path"))
    tops = scratch.table(_descend(sources, upper, top, scratch, "down")
                         .select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root", "path"), "tops")
    proved = _descend(rows, levels, tops, scratch, "paths")
    siblings = F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), "")
    folded = F.aggregate("path", F.col("claim"), lambda h, p: F.sha2(F.concat(p["before"], h, p["after"]), 256))
    return (proved.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                          folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))


def verify(docs: DataFrame, copy: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Checks every row of ``copy`` against the manifest of ``docs``; see ``prove``.

    Both need ``doc_id``, ``source`` and the ``fields``; other columns are ignored. A row
    that the copy lacks is not verified. Where the copy repeats an id, its smallest digest counts.
    """
    claims = (copy.select(F.col("doc_id").alias("claimed"), leaf_digest(fields).alias("claim"))
              .groupBy("claimed").agg(F.min("claim").alias("claim")))
    leaves = docs.select("doc_id", "source", leaf_digest(fields).alias("leaf"))
    return prove(leaves.join(claims, leaves.doc_id.eqNullSafe(claims.claimed), "left").drop("claimed"))
