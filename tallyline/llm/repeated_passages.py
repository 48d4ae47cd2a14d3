"""Removal of passages that documents repeat, byte for byte.

A byte goes when some string of ``length`` bytes around it also starts earlier in the
collection. Comparing the string at every place would shuffle the corpus many times
over, so each text is first reduced to anchors: places whose short hash is the smallest
in some stretch, which equal strings always choose alike. Anchors carry a hash of
everything a string around them could hold. Where that is seen again, the whole
surroundings repeat. Only where an anchor returns in other surroundings, at the edges
of repeated passages, are single strings compared.

Every comparison drops repeats inside a task before it shuffles, so a passage in a third
of all documents sends a few rows from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.shared import Scratch, mix, powers, release_shuffles

GRAM = 32
_BYTE = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
ROWS = "kind int, key long, around long, doc_id long, start int, finish int, digest string"


class Hashes:
    """Hashes of any range of a text in constant time."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * up[:-1], out=self.total[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def anchors(hashes: Hashes, n: int, length: int) -> np.ndarray:
    """Places whose gram is the smallest of some string of ``length`` bytes."""
    at = np.arange(n - GRAM + 1)
    grams, width = hashes.of(at, at + GRAM), length - GRAM + 1
    least = _slide(grams, width, np.minimum)
    pad = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero(_slide(np.concatenate((pad, least, pad)), width, np.maximum) == grams)


def merge(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unites ranges that overlap or touch."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1])))
    return start[first], reach[np.concatenate((first[1:] - 1, [len(start) - 1]))]


def _split(key, around, doc, start, end, covers_start, covers_end) -> Iterator[pa.RecordBatch]:
    """Sends on the first row of each (key, around); what the others cover is settled here."""
    order = np.lexsort((start, doc, around, key))
    same = np.concatenate(([False], (key[order][1:] == key[order][:-1]) & (around[order][1:] == around[order][:-1])))
    first, again = order[~same], order[same]
    rows = lambda kind, k, a, d, s, e: pa.RecordBatch.from_pydict(
        {"kind": np.full(len(d), kind, np.int32), "key": k, "around": a, "doc_id": d, "start": s.astype(np.int32),
         "finish": e.astype(np.int32), "digest": pa.nulls(len(d), pa.string())})
    yield rows(0, key[first], around[first], doc[first], start[first], end[first])
    if len(again):
        again = again[np.argsort(doc[again], kind="stable")]
        cuts = np.flatnonzero(np.diff(doc[again])) + 1
        ranges = [(doc[g[0]], *merge(covers_start[g], covers_end[g])) for g in np.split(again, cuts)]
        d = np.concatenate([np.full(len(s), i) for i, s, _ in ranges])
        zero = np.zeros(len(d), dtype=np.int64)
        yield rows(1, zero, zero, d, np.concatenate([s for _, s, _ in ranges]), np.concatenate([e for *_, e in ranges]))


def _anchor_rows(length: int):
    reach = length - GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held, ids, sizes, digests = [], 0, [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                ids.append(doc), sizes.append(len(raw)), digests.append(hashlib.sha256(raw).hexdigest())
                n = len(raw)
                if n >= length and doc is not None:
                    hashes = Hashes(np.frombuffer(raw, dtype=np.uint8))
                    at = anchors(hashes, n, length)
                    low, high = np.maximum(at - reach, 0), np.minimum(at + length, n)
                    around = mix(hashes.of(low, high) + ((at - low) * 1000 + high - at).astype(np.uint64))
                    parts.append((hashes.of(at, at + GRAM).view(np.int64), around.view(np.int64),
                                  np.full(len(at), doc), at, at + GRAM, low, high))
                    held += len(at)
                if held > 1_000_000:
                    yield from _split(*map(np.concatenate, zip(*parts)))
                    parts, held = [], 0
            if parts:
                yield from _split(*map(np.concatenate, zip(*parts)))
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "kind": np.full(len(ids), 2, np.int32), "key": none, "around": none, "doc_id": pa.array(ids, pa.int64()),
                "start": np.zeros(len(ids), np.int32), "finish": np.array(sizes, np.int32), "digest": digests})
    return run


def _string_rows(length: int, part: int, parts_in_all: int):
    """A row for every string of ``length`` bytes that chose one of the given anchors:
    ``key``, ``doc_id``, ``start`` and ``finish``. A string is told once by a task; what repeats it
    there is settled, and comes as runs without a key. Only strings of one part of the anchors
    are told; equal strings choose equal anchors, so they are in the same part."""
    reach, width = length - GRAM, length - GRAM + 1

    def told(key: np.ndarray, doc: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((start, doc, key))
        again = np.concatenate(([False], key[order][1:] == key[order][:-1]))[:len(key)]
        first, known = order[~again], np.sort(order[again])
        # neighbouring strings that are known to repeat become one run
        opens = np.concatenate(([True], (np.diff(doc[known]) != 0) | (np.diff(start[known]) != 1)))[:len(known)]
        last = np.flatnonzero(np.concatenate((opens[1:], [True])))[:opens.sum()]
        keys = np.concatenate((key[first], np.zeros(len(last), dtype=np.int64)))
        return pa.RecordBatch.from_pydict({
            "key": pa.array(keys, mask=np.arange(len(keys)) >= len(first)),
            "doc_id": np.concatenate((doc[first], doc[known][opens])),
            "start": np.concatenate((start[first], start[known][opens])).astype(np.int32),
            "finish": np.concatenate((start[first], start[known][last])).astype(np.int32) + np.int32(length)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held = [], 0
            for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                raw = text.as_py().encode("utf-8", "surrogatepass")
                hashes, at = Hashes(np.frombuffer(raw, dtype=np.uint8)), np.arange(len(raw) - GRAM + 1)
                grams = hashes.of(at, at + GRAM)
                least, chosen = _slide(grams, width, np.minimum), np.zeros(len(raw) - length + 1, dtype=bool)
                for place in places.as_py():
                    near = slice(max(0, place - reach), place + 1)
                    chosen[near] |= least[near] == grams[place]
                start = np.flatnonzero(chosen & (mix(least) % np.uint64(parts_in_all) == part))
                parts.append((hashes.of(start, start + length).view(np.int64), np.full(len(start), doc), start))
                held += len(start)
                if held > 3_000_000:
                    yield told(*map(np.concatenate, zip(*parts)))
                    parts, held = [], 0
            if parts:
                yield told(*map(np.concatenate, zip(*parts)))
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {"doc_id": [], "n_removed": [], "n_spans": [], "sha256": []}
        for doc, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            raw = text.as_py().encode("utf-8", "surrogatepass")
            start, end = merge(ranges.values.field(0).to_numpy(), ranges.values.field(1).to_numpy())
            kept = b"".join(raw[a:b] for a, b in zip([0, *end], [*start, len(raw)]))
            for column, value in zip(out.values(), (doc, len(raw) - len(kept), len(start),
                                                    hashlib.sha256(kept).hexdigest())):
                column.append(value)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
            [("doc_id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("sha256", pa.string())]))


def remove_repeats(docs: DataFrame, length: int = 100, passes: int = 4) -> DataFrame:
    """Removes from ``docs(doc_id, text)`` what repeats an earlier string of ``length`` bytes.

    Earlier means a smaller id, or an earlier place in the same text. Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256`` of the bytes that stay. Null texts are empty. Ids must be unique; rows
    without an id are left whole and repeat nothing. Strings are compared in ``passes`` parts,
    one after the other, which bounds the disk that their exchange takes.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = scratch.table(texts.mapInArrow(_anchor_rows(length), ROWS), "anchors")
    reach = length - GRAM

    group = Window.partitionBy("key")
    returned = (found.where("kind = 0").select("key", "around", "doc_id", "start")
                .withColumn("n", F.count("*").over(group)).where("n > 1")
                .withColumn("before", F.lag("around").over(group.orderBy("around", "doc_id", "start")))
                .withColumn("repeated", F.coalesce(F.col("before") == F.col("around"), F.lit(False)))
                .withColumn("others", F.max("around").over(group) != F.min("around").over(group))
                .where("repeated or others").select("doc_id", "start", "repeated"))
    returned = scratch.table(returned, "returned")
    whole = found.where("kind = 2").select("doc_id", F.col("finish").alias("n_bytes"), "digest")
    whole = scratch.table(whole, "whole")
    local = scratch.table(found.where("kind = 1").select("doc_id", "start", "finish"), "local")
    scratch.drop("anchors")

    sizes = whole.select("doc_id", "n_bytes")
    same = (returned.where("repeated").join(sizes, "doc_id")
            .select("doc_id", F.greatest(F.col("start") - reach, F.lit(0)).alias("start"),
                    F.least(F.col("start") + length, "n_bytes").alias("finish")))
    edges = returned.where("not repeated").groupBy("doc_id").agg(F.collect_list("start").alias("places"))
    edged = scratch.table(texts.join(edges.hint("merge"), "doc_id"), "edged")
    # Rows without a key are settled; a hash of their place spreads them over all tasks.
    settled = F.col("key").isNull()
    first = Window.partitionBy(F.coalesce("key", F.xxhash64("doc_id", "start")), settled).orderBy("doc_id", "start")
    found = local.unionByName(same)
    for part in range(passes):
        release_shuffles(docs.sparkSession)
        strings = edged.mapInArrow(_string_rows(length, part, passes), "key long, doc_id long, start int, finish int")
        again = (strings.withColumn("rank", F.row_number().over(first)).where(settled | (F.col("rank") > 1))
                 .select("doc_id", "start", "finish"))
        found = found.unionByName(scratch.table(again, f"again{part}"))
    scratch.drop("edged")
    ranges = (found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "finish")).alias("ranges")))
    cut = (texts.join(ranges.hint("merge"), "doc_id")
           .mapInArrow(_cut, "doc_id long, n_removed long, n_spans long, sha256 string"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("sha256", "digest").alias("kept_sha256"))
