"""Hard negatives for contrastive training, found with cover trees.

For an anchor and each of its best positives the wanted negatives are the best rows of
other labels whose inner product lies in a window just below the positive's. Candidates get
one more component that brings all of them to the same norm, so a large inner product means
a small distance, and are held in cover trees. The covering radius of a node bounds the inner
products below it from both sides: the search takes nodes with the highest bound first, skips
those outside every window, and computes the exact products only in leaves.

The rows are dealt over shards of bounded size by their ids, each with its own tree, and the
anchors over blocks; every block meets every shard in a task of its own. So neither a common
vector nor a common label gathers in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.shared import Scratch

SHARD_ROWS = 8192
BLOCK_ANCHORS = 4096
QUERIES_AT_ONCE = 256
LEAF = 128
FANOUT = 64
SHRINK = 1.3


@dataclass
class CoverTree:
    """Vectors sorted so that every node is a run of rows; a node without children is a leaf."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    centre: np.ndarray
    children: list[np.ndarray]
    norm: float


def augmented(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with one more component, which makes them all as long as the longest."""
    squares = np.einsum("ij,ij->i", x, x)
    most = float(squares.max(initial=0.0))
    return np.hstack([x, np.sqrt(np.maximum(most - squares, 0.0))[:, None]]), most ** 0.5


def build_tree(x: np.ndarray) -> CoverTree:
    """Covers every node with balls of a radius smaller than its own, level by level. Where
    the fanout is used up, the rest joins the nearest ball; radii are measured afterwards."""
    points, norm = augmented(x)
    order = np.arange(len(points))
    start, end, radius, centre, children = [0], [len(points)], [], [], []
    node = 0
    while node < len(start):
        rows = order[start[node]:end[node]]
        away = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
        radius.append(float(away.max())), centre.append(int(rows[0]))
        below: list[int] = []
        if len(rows) > LEAF and radius[node] > 0:
            most = min(FANOUT, 2 * (len(rows) // LEAF + 1))
            owner, nearest = np.zeros(len(rows), dtype=np.int64), away.copy()
            open_rows = away > radius[node] / SHRINK
            for ball in range(1, most):
                if not open_rows.any():
                    break
                away = np.linalg.norm(points[rows] - points[rows[np.argmax(open_rows)]], axis=1)
                owner[away < nearest] = ball
                nearest = np.minimum(nearest, away)
                open_rows &= away > radius[node] / SHRINK
            sorted_rows = np.argsort(owner, kind="stable")
            order[start[node]:end[node]] = rows[sorted_rows]
            edges = np.flatnonzero(np.diff(owner[sorted_rows])) + 1
            edges = [start[node], *(start[node] + edges).tolist(), end[node]]
            if len(edges) > 2:
                below = list(range(len(start), len(start) + len(edges) - 1))
                start += edges[:-1]
                end += edges[1:]
        children.append(np.array(below, dtype=np.int64))
        node += 1
    return CoverTree(points[order], order, np.array(start), np.array(end), np.array(radius), points[centre], children, norm)


def _bounds(tree: CoverTree, nodes: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the largest inner product of every query with what lies below each node,
    from the radius itself and from the distance to the query brought to the candidates' norm."""
    size, radius, norm = np.linalg.norm(q, axis=1)[:, None], tree.radius[nodes], tree.norm
    middle = q @ tree.centre[nodes, :-1].T
    low, high = middle - size * radius, middle + size * radius
    if norm > 0:
        away = np.sqrt(np.maximum(2 * norm ** 2 - 2 * norm * middle / np.maximum(size, 1e-300), 0.0))
        high = np.minimum(high, size / norm * (norm ** 2 - np.maximum(away - radius, 0.0) ** 2 / 2))
        low = np.maximum(low, size / norm * (norm ** 2 - (away + radius) ** 2 / 2))
    slack = 1e-9 * size * norm + 1e-3
    return low - slack, high + slack


def _reachable_leaves(tree: CoverTree, q: np.ndarray, floors: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Descends for all queries together; a query leaves the way where a node lies outside all
    its windows. Returns the leaves, and per query and leaf the bounds, or none (-inf)."""
    who, leaves, lows, highs = {0: np.arange(len(q))}, [], [], []
    bounds = {0: (np.full(len(q), -np.inf), np.full(len(q), np.inf))}
    for node, kids in enumerate(tree.children):
        here, (low, high) = who.pop(node), bounds.pop(node)
        if not len(kids):
            leaves.append(node)
            for store, bound in ((lows, low), (highs, high)):
                store.append(np.full(len(q), -np.inf))
                store[-1][here] = bound
            continue
        low, high = _bounds(tree, kids, q[here])
        inside = ((high[:, :, None] >= floors[here, None]) & (low[:, :, None] <= tops[here, None])).any(axis=2)
        for at, kid in enumerate(kids.tolist()):
            who[kid] = here[inside[:, at]]
            bounds[kid] = low[inside[:, at], at], high[inside[:, at], at]
    return np.array(leaves), np.array(lows).T, np.array(highs).T


def search(tree: CoverTree, ids: np.ndarray, usable, q: np.ndarray, floors: np.ndarray, tops: np.ndarray,
           k: int) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For every query and each of its windows ``floors <= q . x <= tops`` the ``k`` best usable
    rows, as (scores, ids); higher scores come first, then smaller ids.

    ``ids`` is in the tree's order, and so is ``usable(i)``, which says what query ``i`` may find.
    The leaves with the highest bounds are opened first, then ever more of those that can
    still hold something better than what was found."""
    found = [[(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in row] for row in floors]
    need = floors.astype(np.float64).copy()
    leaves, low, high = _reachable_leaves(tree, q, floors, tops)
    place, wave = np.argsort(np.argsort(-high, axis=1, kind="stable"), axis=1), 4
    while True:
        wanted = ((high[:, :, None] >= need[:, None]) & (low[:, :, None] <= tops[:, None])).any(axis=2) & (high > -np.inf)
        if not wanted.any():
            return found
        now = wanted & (place < wave)
        scores = np.full((len(q), len(ids)), np.nan)
        for at in np.flatnonzero(now.any(axis=0)):
            rows, who = slice(tree.start[leaves[at]], tree.end[leaves[at]]), np.flatnonzero(now[:, at])
            scores[who, rows] = q[who] @ tree.points[rows, :-1].T
        for i in np.flatnonzero(now.any(axis=1)):
            seen = np.flatnonzero(usable(i) & (scores[i] >= need[i].min()))
            values = scores[i, seen]
            for w, (floor, top) in enumerate(zip(need[i], tops[i])):
                take = (values >= floor) & (values <= top)
                s, names = np.append(found[i][w][0], values[take]), np.append(found[i][w][1], ids[seen[take]])
                best = np.lexsort((names, -s))[:k]
                found[i][w] = s[best], names[best]
                if len(best) == k:
                    need[i, w] = s[best[-1]]
        high[now] = -np.inf
        wave *= 8


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row a vector; shorter ones count as ending in zeros."""
    x = np.zeros((len(vectors), width))
    for row, v in zip(x, vectors):
        row[:len(v)] = v
    return x


def _meet(k: int, same_label: bool):
    """What one shard of candidates offers one block of anchors."""
    def run(anchors: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        rows: list[tuple] = []
        if len(anchors) and len(shard):
            width = max(anchors["vector"].map(len).max(), shard["vector"].map(len).max())
            tree = build_tree(_matrix(shard["vector"], width))
            ids, labels = shard["vec_id"].to_numpy()[tree.order], shard["label"].to_numpy()[tree.order]
            for at in range(0, len(anchors), QUERIES_AT_ONCE):
                part = anchors.iloc[at:at + QUERIES_AT_ONCE]
                own, names, windows = part["label"].to_numpy(), part["vec_id"].to_numpy(), part["windows"].tolist()
                most = max(map(len, windows))
                floors, tops = np.full((len(part), most), np.inf), np.full((len(part), most), -np.inf)
                for i, asked in enumerate(windows):
                    floors[i, :len(asked)] = [w["floor"] for w in asked]
                    tops[i, :len(asked)] = [w["top"] for w in asked]
                usable = (lambda i: (labels == own[i]) & (ids != names[i])) if same_label else (lambda i: labels != own[i])
                results = search(tree, ids, usable, _matrix(part["vector"], width), floors, tops, k)
                for anchor, asked, result in zip(names, windows, results):
                    for w, (scores, found) in zip(asked, result):
                        rows += [(anchor, w["positive"], int(s), int(i)) for s, i in zip(scores, found)]
        return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "score", "found_id"]).astype("int64")
    return run


def _best(anchors: DataFrame, candidates: DataFrame, shards: int, blocks: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of every anchor's windows, over all shards, with their ``rank``."""
    deal = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = anchors.withColumn("block", deal(blocks)).withColumn("shard", every(shards))
    right = candidates.withColumn("shard", deal(shards)).withColumn("block", every(blocks))
    offers = (left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))
              .applyInPandas(_meet(k, same_label), "anchor_id long, positive_id long, score long, found_id long"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return offers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
         share: int = 80) -> DataFrame:
    """The hardest negatives for every anchor and each of its best positives.

    ``vectors`` needs ``vec_id`` (integer), ``embedding`` (array of numbers) and ``label``;
    other columns are ignored. ``anchors`` says which rows are anchors. Components are
    rounded down to multiples of ``1 / scale``, so scores are whole numbers; they are exact
    below 2**53. An anchor's positives are its best other rows of the same label, at most
    ``positives``. Negatives have another label and between ``share`` percent and all of the
    positive's score. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; ties go to smaller ids.

    Rows with a null id, label or vector, or with a null or non-finite component, take no
    part. A shorter vector counts as ending in zeros. Of rows that repeat an id the one with
    the smallest label, then vector, counts. A positive below zero has no negatives.
    """
    scratch = Scratch(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("vector"), anchors.alias("is_anchor"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*"))
    rows = scratch.table(rows, "vectors")
    counts = rows.agg(F.count("*").alias("all"), F.count_if("is_anchor").alias("anchors")).first()
    shards, blocks = counts["all"] // SHARD_ROWS + 1, counts["anchors"] // BLOCK_ANCHORS + 1
    candidates = rows.select(*[F.col(c).alias(c) for c in ("vec_id", "label", "vector")])

    window = lambda positive, floor, top: F.struct(positive.alias("positive"), floor.alias("floor"), top.alias("top"))
    endless = window(F.lit(-1).cast("long"), F.lit(float("-inf")), F.lit(float("inf")))
    asked = rows.where("is_anchor").select("vec_id", "label", "vector")
    near = _best(asked.withColumn("windows", F.array(endless)), candidates, shards, blocks, positives, same_label=True)
    near = scratch.table(near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")),
                         "positives")

    least = F.ceil(F.col("positive_score") * share / 100)
    windows = (near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
               .agg(F.collect_list(window(F.col("positive_id"), least.cast("double"), F.col("positive_score").cast("double")))
                    .alias("windows")))
    hard = _best(asked.join(windows, "vec_id"), candidates, shards, blocks, negatives, same_label=False)
    return (hard.join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
