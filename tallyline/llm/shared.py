"""Helpers the corpus operators share: input tables, run-owned intermediate
tables, and word and shingle hashes computed with numpy inside tasks."""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import session
from tallyline.operators.graph import WorkArea, min_label_components


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Scratch:
    """Intermediate tables of one run, in the folder every executor shares.

    ``table`` writes a DataFrame once and reads it back, which cuts its lineage:
    a lost executor never repeats the steps before it. ``drop`` removes a table
    that this run wrote and no longer needs.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{session.output_root(spark)}/_work/{uuid.uuid4().hex}"
        self._made: dict[str, str] = {}

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{len(self._made)}-{name}"
        df.write.parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        jvm = self.spark.sparkContext._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made[f"dropped {path.getName()}"] = ""


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps now. It does so once their plans are
    garbage collected, which may otherwise take half an hour."""
    spark.sparkContext._jvm.System.gc()


# Ids sent to every task at once: about 100 MB in memory.
BLOCK_IDS = 2_000_000


def _blocks(ids: DataFrame, key: str) -> list[DataFrame]:
    n = -(-ids.count() // BLOCK_IDS) or 1
    return [F.broadcast(ids.where(F.pmod(F.xxhash64(key), F.lit(n)) == i)) for i in range(n)]


def rows_with(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in the stored table ``ids``, with its columns. Keys are unique there.
    The ids go to the rows, a block at a time, so texts are never moved to find a few of them."""
    return reduce(DataFrame.unionByName, [rows.join(block, key) for block in _blocks(ids, key)])


def rows_without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose key is not in the stored table ``ids``, found as ``rows_with`` does."""
    return reduce(lambda left, block: left.join(block, key, "left_anti"), _blocks(ids, key), rows).select(*rows.columns)


def linked_groups(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(id, component) of every id in the pairs ``links(a, b)``; a component is named by its
    smallest id."""
    work = WorkArea(links.sparkSession)
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labelled = min_label_components(edges, nodes.withColumn("label", F.col("node")), work, label_node=lambda c: c)
    groups = scratch.table(labelled.select(F.col("node").alias("id"), F.col("label").alias("component")), f"groups{name}")
    work.close()
    return groups


_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 2 * len(_powers["up"]), 1 << 15)
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text; words are split at ASCII white space
    and A-Z equal a-z."""
    data = np.frombuffer(text, dtype=np.uint8)
    if not len(data):
        return np.zeros(0, dtype=np.uint64)
    edge = np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words. A text with
    fewer words has its whole word sequence as one shingle; a text without words
    has none."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(words):
        return words
    size = min(size, len(words))
    up, _ = powers(size + 1)
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        total += words[i:len(words) - size + 1 + i] * up[i + 1]
    return np.unique(mix(total))
