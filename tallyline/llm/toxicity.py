"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents becomes the examples. All their terms span a TF-IDF
space, with document frequencies counted over the whole corpus. A term weighs as much as it
says about the label beyond chance, so rare words count for something and words that are
equally common in all texts for nothing. Each document is compared with the examples by exact
cosine through a block-max inverted index: the blocks of examples that could hold the best
cosines are scored first, and others only if they can still enter the nearest ``k``.
Votes of the nearest examples, weighted by closeness, are calibrated on the examples
themselves, each scored without its own vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
BLOCK_BITS = 6
BLOCK = 1 << BLOCK_BITS
FIRST_BLOCKS = 8


class BlockMaxIndex:
    """Postings of unit-length sparse vectors, with the largest weight of each term in every
    block of vectors."""

    def __init__(self, vectors: list[dict[str, float]]):
        postings: dict[str, list[tuple[int, float]]] = {}
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                postings.setdefault(term, []).append((i, weight))
        self.size, self.blocks = len(vectors), -(-len(vectors) // BLOCK)
        self.rows = {term: row for row, term in enumerate(postings)}
        # all postings by term and vector, so those of a term and block stand together
        self.ids = np.array([i for entries in postings.values() for i, _ in entries], dtype=np.int32)
        self.weights = np.array([w for entries in postings.values() for _, w in entries], dtype=float)
        row = np.repeat(np.arange(len(postings)), [len(entries) for entries in postings.values()])
        cell, shape = row * self.blocks + (self.ids >> BLOCK_BITS), (len(postings), self.blocks)
        count = np.bincount(cell, minlength=len(postings) * self.blocks)
        self.start = (np.cumsum(count) - count).astype(np.int32).reshape(shape)
        self.count = count.astype(np.int32).reshape(shape)
        self.most = np.zeros(len(count))
        np.maximum.at(self.most, cell, self.weights)
        self.most = self.most.reshape(shape)

    def _cosines(self, rows: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Cosines of the vectors in the given blocks, and zeros for all others."""
        start, count = self.start[rows[:, None], blocks], self.count[rows[:, None], blocks]
        n = count.ravel()
        at = np.repeat(start.ravel() - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self.ids[at], self.weights[at] * np.repeat(weights, count.sum(axis=1)), minlength=self.size)

    def nearest(self, query: dict[str, float], k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest vectors that share a term with the
        query; equal cosines are taken in order of position.

        The blocks that could hold the best cosines are scored first; of the others only
        those that could still enter the nearest ``k``."""
        known = [(self.rows[t], w) for t, w in query.items() if t in self.rows]
        best_ids, best = np.zeros(0, dtype=int), np.zeros(0)
        if not known:
            return best_ids, best
        rows, weights = np.array([r for r, _ in known]), np.array([w for _, w in known])
        bound = weights @ self.most[rows]
        first = np.zeros(self.blocks, dtype=bool)
        first[np.argsort(-bound, kind="stable")[:FIRST_BLOCKS]] = True
        for blocks in (first, ~first):
            if len(best) == k:
                blocks = blocks & (bound >= best[-1] - 1e-9)
            if not blocks.any():
                continue
            scores = self._cosines(rows, weights, np.flatnonzero(blocks))
            if without >= 0:
                scores[without] = 0
            at = np.flatnonzero(scores)
            if len(at) > k:
                at = at[scores[at] >= np.partition(scores[at], -k)[-k] - 1e-9]
            best_ids, best = np.concatenate((best_ids, at)), np.concatenate((best, scores[at]))
            order = np.lexsort((best_ids, -best.round(9)))[:k]
            best_ids, best = best_ids[order], best[order]
        return best_ids, best


@dataclass
class ToxicityModel:
    """Everything a task needs to score a text; its size is bounded by the numbers of
    examples and terms."""

    idf: dict[str, float]
    example_ids: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray
    base: float
    k: int
    index: BlockMaxIndex | None = None
    line: tuple[float, float] = (1.0, 0.0)

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        raw = {t: (1 + log(n)) * self.idf[t] for t, n in counts.items()}
        norm = sum(w * w for w in raw.values()) ** 0.5
        return {t: w / norm for t, w in raw.items()} if norm else {}

    def vote(self, vector: dict[str, float], without: int = -1) -> tuple[float, np.ndarray]:
        """Log-odds of the weighted votes, and the voters."""
        if not vector:
            share, voters = self.base, np.zeros(0, dtype=int)
        else:
            voters, cosine = self.index.nearest(vector, self.k, without)
            votes = self.weight[voters] / (1.05 - cosine)
            share = (self.base + votes[self.toxic[voters] == 1].sum()) / (1 + votes.sum())
        share = min(max(share, 1e-4), 1 - 1e-4)
        return float(np.log(share / (1 - share))), voters

    def calibrate(self, vectors: list[dict[str, float]]) -> None:
        """Fits a line from vote log-odds to label log-odds by Newton steps."""
        x = np.array([self.vote(v, i)[0] for i, v in enumerate(vectors)])
        design, beta = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
            slope = design.T @ (self.weight * (self.toxic - p)) - 1e-2 * (beta - [1, 0])
            curve = (design * (self.weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
            beta = beta + np.linalg.solve(curve, slope)
        if beta[0] > 0:
            self.line = float(beta[0]), float(beta[1])

    def score(self, text: str | None) -> tuple[float, list[int]]:
        """Probability that the text is toxic, and the ids of the closest examples."""
        if self.index is None:
            return self.base, []
        counts = Counter(filter(self.idf.__contains__, WORD.findall((text or "").lower())))
        odds, voters = self.vote(self.vector(counts))
        score = 1 / (1 + np.exp(-(self.line[0] * odds + self.line[1])))
        return float(score), self.example_ids[voters[:3]].tolist()


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            counts = Counter(WORD.findall((row["text"] or "").lower()))
            if counts:
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": [row["doc_id"]] * len(counts), "toxic": [row["toxic"]] * len(counts),
                     "term": list(counts), "n": list(counts.values())},
                    schema=pa.schema([("doc_id", pa.int64()), ("toxic", pa.int32()), ("term", pa.string()),
                                      ("n", pa.int32())]))


def fit(docs: DataFrame, labels: DataFrame, examples: int = 4000, k: int = 25,
        caution: float = 1.3) -> ToxicityModel:
    """Learns from ``labels(doc_id, toxic)`` and the texts of ``docs(doc_id, text)``.

    At most ``examples`` labelled documents are used, half of them toxic where there
    are enough; they are weighted back to the labels' own shares. Equal texts count
    once, as toxic if their labels disagree. A term's weight is its log-odds ratio between the
    labels, less ``caution`` standard errors; terms that this leaves nothing of tell nothing. Null labels and ids are passed over; without labels of both kinds
    every score is the share of toxic labels (0 without any).
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).distinct()
    totals = dict(usable.groupBy("toxic").count().collect())
    base = totals.get(1, 0) / max(1, sum(totals.values()))
    empty = ToxicityModel({}, np.zeros(0, dtype=int), np.zeros(0, dtype=int), np.zeros(0), base, k)
    if len(totals) < 2:
        return empty
    pick = lambda toxic: (usable.where(F.col("toxic") == toxic)
                          .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples // 2))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = (texts.join(pick(0).unionByName(pick(1)), "doc_id")
              .groupBy("text").agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")).select("doc_id", "toxic", "text"))
    words = chosen.mapInArrow(_terms, "doc_id long, toxic int, term string, n int").persist()
    sizes = dict(words.groupBy("toxic").agg(F.countDistinct("doc_id")).collect())
    if len(sizes) < 2:
        words.unpersist()
        return empty
    n1, n0 = float(sizes[1]), float(sizes[0])
    a, b = F.sum("toxic").cast("double"), F.sum(1 - F.col("toxic")).cast("double")
    counted = words.groupBy("term").agg(a.alias("a"), b.alias("b"))
    odds = F.log((F.col("a") + 0.5) * (n0 + 1 - F.col("b")) / ((F.col("b") + 0.5) * (n1 + 1 - F.col("a"))))
    error = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    told = {r.term: r.told for r in counted.select("term", (F.abs(odds) - caution * error).alias("told")).where("told > 0").collect()}
    seen = words.groupBy("doc_id", "toxic").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("counts"))
    known = {r.doc_id: (r.toxic, {t: n for t, n in r.counts.items() if t in told}) for r in seen.collect()}
    words.unpersist()
    if not told:
        return empty

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen, rows = frozenset(told), Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                seen.update(wanted.intersection(WORD.findall((text.as_py() or "").lower())))
        yield pa.RecordBatch.from_pydict({"term": [""] + list(seen), "n": [rows] + list(seen.values())})

    df = dict(texts.select("text").mapInArrow(frequencies, "term string, n long")
              .groupBy("term").agg(F.sum("n")).collect())
    total = df.get("", 0)
    # examples with the same strongest term stand together, which keeps block bounds tight
    idf = {t: float((np.log((1 + total) / (1 + df.get(t, 0))) + 1) * weight) for t, weight in told.items()}
    order = sorted(known, key=lambda d: (max(known[d][1], key=lambda t: idf[t], default=""), d))
    toxic = np.array([known[d][0] for d in order])
    weight = np.where(toxic == 1, base / n1, (1 - base) / n0) * len(order)
    model = ToxicityModel(idf, np.array(order), toxic, weight, base, k)
    vectors = [model.vector(known[d][1]) for d in order]
    model.index = BlockMaxIndex(vectors)
    untold = np.array([not v for v in vectors])
    if untold.any():
        model.base = float((weight * toxic)[untold].sum() / weight[untold].sum())
    model.calibrate(vectors)
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``score`` (0 to 1),
    ``predicted`` (1 from a score of 0.5) and ``evidence`` (ids of the closest labelled
    examples). Null and empty texts get the score of texts without a telling term."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [shared.value.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([int(s >= 0.5) for s, _ in scored], pa.int32()),
                 pa.array([e for _, e in scored], pa.list_(pa.int64()))],
                names=["doc_id", "score", "predicted", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, score double, predicted int, evidence array<long>")


def keep_civil(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is not predicted to be toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py())[0] < 0.5 for t in batch.column(place)],
                                        pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of ids whose labels are kept for measuring."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0
