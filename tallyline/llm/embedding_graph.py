"""Near-duplicate vectors through a flat graph with robustly pruned edges.

Vectors of one label are dealt to the shards of their nearest centres, several each, so
shards overlap. In a shard every vector keeps few edges: its nearest neighbours, less those
that an edge already kept leads to. Greedy search enters at the medoid, comes near the
query and then widens over all vectors within range. Shards tell how many links each vector
has and which connect its group, not every link: a group of near copies has as many as the
square of its size. Audited queries are compared with all vectors; while too many of
their links are missing, vectors are dealt to more shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.shared import Scratch, linked_groups

EDGES = 24
POOL = 64
BEAM = 16
SEARCHED = 1 << 16  # pairs of vectors that a search holds at a time


def prune(near: np.ndarray, cosines: np.ndarray, among: np.ndarray, most: int, alpha: float = 1.2) -> np.ndarray:
    """At most ``most`` of the neighbours ``near`` (closest first, with their ``cosines``), those that no
    closer kept neighbour stands in for; ``among`` holds the cosines between them."""
    kept, open_ = [], np.ones(len(near), dtype=bool)
    away = 1 - cosines
    for i in range(len(near)):
        if open_[i]:
            kept.append(i)
            if len(kept) == most:
                break
            open_ &= alpha * (1 - among[i]) > away
    return near[kept]


def build(x: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges of each row of ``x`` (unit vectors), filled up with the row itself, and the medoid."""
    n, pool = len(x), min(POOL, len(x) - 1)
    edges = np.repeat(np.arange(n)[:, None], 2 * EDGES, axis=1)
    degree = np.zeros(n, dtype=int)
    medoid = int(np.argmax(x @ x.mean(axis=0)))
    # A group larger than the pool would only know itself: some edges lead far away.
    far = np.random.default_rng(n).integers(0, n, (n, POOL // 2))
    for at in range(0, n, 1024):
        cosines = x[at:at + 1024] @ x.T
        cosines[np.arange(len(cosines)), np.arange(at, at + len(cosines))] = -2
        nearest = np.argpartition(-cosines, pool - 1, axis=1)[:, :pool] if pool else np.zeros((len(cosines), 0), int)
        for row, near in enumerate(nearest):
            near = near[np.argsort(-cosines[row, near], kind="stable")]
            kept = prune(near, cosines[row, near], x[near] @ x[near].T, EDGES * 2 // 3)
            away = np.setdiff1d(far[at + row], np.append(kept, at + row))
            away = away[np.argsort(-cosines[row, away], kind="stable")]
            kept = np.concatenate((kept, prune(away, cosines[row, away], x[away] @ x[away].T, EDGES - len(kept))))
            edges[at + row, :len(kept)] = kept
            degree[at + row] = len(kept)
    for i in range(n):  # edges back, while there is room, keep every vector reachable
        for j in edges[i, :min(degree[i], EDGES)]:
            if degree[j] < 2 * EDGES and i not in edges[j, :degree[j]]:
                edges[j, degree[j]] = i
                degree[j] += 1
    return edges, medoid


def _enter(x: np.ndarray, queries: np.ndarray, edges: np.ndarray, medoid: int) -> tuple[np.ndarray, np.ndarray]:
    """The best vectors that a greedy search from the medoid meets for each of the rows ``queries``, with their cosines."""
    n = len(queries)
    rows = np.arange(n)
    seen = np.zeros((n, len(x)), dtype=bool)
    beam, value = np.full((n, BEAM), medoid), np.full((n, BEAM), -2.0)
    value[:, 0], spent = x[queries] @ x[medoid], np.zeros((n, BEAM), dtype=bool)
    seen[:, medoid] = True
    while True:  # open the best vector not yet opened, for all queries at once
        best = np.where(spent | (value < -1.5), -3, value).argmax(axis=1)
        going = rows[~spent[rows, best] & (value[rows, best] > -1.5)]
        if not len(going):
            return beam, value
        spent[going, best[going]] = True
        nodes = edges[beam[going, best[going]]]
        scores = np.einsum("qd,qed->qe", x[queries[going]], x[nodes])
        scores[seen[going[:, None], nodes]] = -2
        seen[going[:, None], nodes] = True
        ids = np.concatenate((beam[going], nodes), axis=1)
        values = np.concatenate((value[going], scores), axis=1)
        done = np.concatenate((spent[going], np.zeros_like(nodes, dtype=bool)), axis=1)
        top = np.argsort(-values, axis=1, kind="stable")[:, :BEAM]
        take = lambda a: np.take_along_axis(a, top, axis=1)
        beam[going], value[going], spent[going] = take(ids), take(values), take(done)


def within_range(x: np.ndarray, edges: np.ndarray, medoid: int, least: float, slack: float = 0.1) -> np.ndarray:
    """For every two rows whether the search meets them and their cosine is at least ``least``.

    A few rows are searched at a time, so a group in which all are near each other takes no
    more memory than any other.
    """
    n = len(x)
    near = np.zeros((n, n), dtype=bool)
    step = max(1, SEARCHED // n)
    for at in range(0, n, step):
        queries = np.arange(at, min(at + step, n))
        beam, value = _enter(x, queries, edges, medoid)
        reached = np.zeros((len(queries), n), dtype=bool)
        q, i = np.nonzero(value >= least - slack)
        node = beam[q, i]
        while len(q):  # widen: follow edges as long as they stay near the range
            reached[q, node] = True
            cosine = np.einsum("id,id->i", x[queries[q]], x[node])
            near[queries[q], node] = cosine >= least
            wide = cosine >= least - slack
            new = np.zeros_like(reached)
            new[q[wide][:, None], edges[node[wide]]] = True
            q, node = np.nonzero(new & ~reached)
    near |= near.T
    np.fill_diagonal(near, False)
    return near


def spanning(near: np.ndarray) -> np.ndarray:
    """For every row one that it is linked with, so that these links alone connect all that
    ``near`` connects; the first row of a group has itself."""
    via, left = np.arange(len(near)), np.ones(len(near), dtype=bool)
    for first in range(len(near)):
        todo = [first] if left[first] else []
        left[first] = False
        while todo:
            at = todo.pop()
            new = np.flatnonzero(near[at] & left)
            via[new], left[new] = at, False
            todo.extend(new)
    return via


def first_meeting(cells: list[np.ndarray], cell: int) -> np.ndarray:
    """For every two rows of ``cell`` whether they share no cell with a smaller number."""
    row, cells = np.repeat(np.arange(len(cells)), [len(c) for c in cells]), np.concatenate(cells)
    earlier = cells < cell
    names, column = np.unique(cells[earlier], return_inverse=True)
    member = np.zeros((len(row) and row[-1] + 1, len(names)), dtype=np.float32)
    member[row[earlier], column] = 1
    return member @ member.T == 0


def _apart(centres: list, least: float) -> np.ndarray:
    """The centres less those that are near copies of another: a group of near copies keeps
    one centre, since more would part its links."""
    c = np.array(sorted(centres))
    kept = np.ones(len(c), dtype=bool)
    for i in range(len(c)):
        if kept[i]:
            kept[i + 1:] &= c[i + 1:] @ c[i] < least
    return c[kept]


def _links(vectors: DataFrame, centres: DataFrame, least: float, overlap: int, shard: int) -> DataFrame:
    """What the shards say about the links of their ``vectors(rep, label, unit, copies)``.

    Per shard and vector: ``via``, a linked vector (itself if none is needed to connect its
    group), and how many links were found, as distinct vectors (``found``) and with copies
    (``others``). Two vectors that share several shards are counted in one of them.
    """
    by_label = {r.label: _apart(r.centres, least) for r in centres.collect()}
    shared = vectors.sparkSession.sparkContext.broadcast(by_label)

    def deal(frames):
        for f in frames:
            cells = []
            for label, unit in zip(f.label, f.unit):
                c = shared.value[label]
                cells.append(np.argsort(-(c @ unit), kind="stable")[:overlap].tolist())
            yield f.assign(cells=cells)

    dealt = (vectors.mapInPandas(deal, "rep long, label string, unit array<double>, copies long, cells array<int>")
             .select("*", F.explode("cells").alias("cell")))
    # A cell too large for one task is cut into blocks, and each pair of blocks is a shard.
    sizes = dealt.groupBy("label", "cell").agg(F.ceil(F.count("*") / (2 * shard)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    cut = (dealt.join(sizes, ["label", "cell"]).select("*", own.alias("own")).select("*", other)
           .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def search(f: pd.DataFrame) -> pd.DataFrame:
        x, ids, copies, own = np.array(f.unit.tolist()), f.rep.to_numpy(), f.copies.to_numpy(), f.own.to_numpy()
        near = within_range(x, *build(x), least) if len(x) > 1 else np.zeros((1, 1), dtype=bool)
        via = ids[spanning(near)]
        near &= first_meeting(list(f.cells), f.cell.iloc[0])
        if f.low.iloc[0] != f.high.iloc[0]:
            near &= own[:, None] != own
        return pd.DataFrame({"rep": ids, "via": via, "found": near.sum(axis=1), "others": [copies[row].sum() for row in near]})

    return (cut.select("rep", "unit", "copies", "cells", "own", "label", "cell", "low", "high")
            .groupBy("label", "cell", "low", "high").applyInPandas(search, "rep long, via long, found long, others long"))


def _recall(vectors: DataFrame, links: DataFrame, least: float, audited: int) -> float:
    """Share of the links of some vectors, chosen by a hash, that were found."""
    some = vectors.orderBy(F.xxhash64("rep"), "rep").limit(audited).toPandas()
    queries = {label: (f.rep.to_numpy(), np.array(f.unit.tolist())) for label, f in some.groupby("label")}
    shared = vectors.sparkSession.sparkContext.broadcast(queries)

    def compare(frames):
        for f in frames:
            for label, g in f.groupby("label"):
                if label in shared.value:
                    ids, x = shared.value[label]
                    near = (x @ np.array(g.unit.tolist()).T >= least) & (ids[:, None] != g.rep.to_numpy())
                    yield pd.DataFrame({"rep": ids, "true": near.sum(axis=1)})

    true = vectors.mapInPandas(compare, "rep long, true long").groupBy("rep").agg(F.sum("true").alias("true"))
    found = links.groupBy("rep").agg(F.sum("found").alias("found"))
    n, hit = true.join(found, "rep", "left").agg(F.sum("true"), F.sum("found")).first()
    return hit / n if n else 1.0


def near_duplicates(vectors: DataFrame, least: float = 0.93, overlap: int = 3, shard: int = 1000,
                    recall: float = 0.99, audited: int = 500) -> DataFrame:
    """Links vectors of one label whose cosine is at least ``least``.

    ``vectors(vec_id, embedding, label)``. Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable)
    and ``kept``. Vectors that are null, zero or hold null or non-finite components, and
    those without a label or id, link with nothing. Equal vectors are searched once.
    """
    scratch = Scratch(vectors.sparkSession)
    cast = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, c: s + c * c))
    finite = (length > 0) & (length < float("inf")) & ~F.isnan(length)
    usable = F.coalesce(finite & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    unit = F.when(usable, F.transform("v", lambda c: c / length))
    rows = scratch.table(cast.select("vec_id", "label", unit.alias("unit"))
                         .withColumn("key", F.when(F.col("unit").isNotNull(), F.sha2(
                             F.concat_ws(",", F.col("label"), F.col("unit").cast("array<string>")), 256))), "rows")
    reps = scratch.table(rows.where("key is not null").groupBy("key")
                         .agg(F.min("vec_id").alias("rep"), F.countDistinct("vec_id").alias("copies")), "reps")
    distinct = scratch.table(rows.join(reps.select("key", F.col("rep").alias("vec_id")), ["key", "vec_id"])
                             .dropDuplicates(["vec_id"]).join(reps.select("key", "copies"), "key")
                             .select(F.col("vec_id").alias("rep"), "label", "unit", "copies"), "distinct")
    while True:
        # Centres are vectors drawn by a hash: about ``shard`` vectors fall to each.
        sizes = distinct.groupBy("label").agg(F.ceil(F.count("*") * overlap / (2 * shard)).alias("k"),
                                              F.count("*").alias("n"))
        drawn = F.pmod(F.xxhash64("rep", F.lit(overlap)), F.lit(1_000_003)) <= 1_000_003 * F.col("k") / F.col("n")
        first = distinct.groupBy("label").agg(F.min_by("unit", F.xxhash64("rep")).alias("unit"))
        centres = (distinct.join(sizes, "label").where(drawn).select("label", "unit").unionByName(first)
                   .groupBy("label").agg(F.collect_set("unit").alias("centres")))
        links = scratch.table(_links(distinct, centres, least, overlap, shard), f"links{overlap}")
        if _recall(distinct, links, least, audited) >= recall or overlap > 24:
            break
        overlap *= 2
    connecting = links.where("rep != via").select(F.col("via").alias("a"), F.col("rep").alias("b")).distinct()
    groups = linked_groups(connecting, scratch, "")
    degree = links.groupBy(F.col("rep").alias("a")).agg(F.sum("others").alias("others"))
    named = scratch.table(
        reps.join(groups, reps.rep == groups.id, "left").join(degree, reps.rep == degree.a, "left")
        .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"),
                F.coalesce("component", "rep").alias("component")), "named")
    result = rows.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
