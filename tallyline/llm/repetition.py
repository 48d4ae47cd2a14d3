"""Quality rules for texts that repeat themselves, from a suffix array.

The suffixes of every text are sorted by their words. The longest common prefixes of
neighbours in that order form intervals, one for each repeated run of words; a word run
repeats as far as the deepest interval it lies in. The union of these runs gives the share
of a text that is said more than once, and the deepest interval its longest repeat. Texts
are sorted many at a time, each on its own, by doubling the compared length; what is
already unique is not sorted again. Nothing is shuffled: a text is judged where it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
WORDS_AT_ONCE = 300_000

MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "covered_words long, longest_repeat long, spans array<struct<start: long, end: long>>")


def longest_matches(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every position, how many words from there on also occur elsewhere in the same text.

    ``words`` holds the word numbers of several texts behind each other, ``text`` the
    ascending number of the text each belongs to.
    """
    n = len(words)
    if not n:
        return np.zeros(0, dtype=np.int64)
    ends = np.searchsorted(text, text, side="right")
    key = text.astype(np.int64) * (int(words.max()) + 1) + words
    active, rank, levels, width = np.arange(n), np.zeros(n, dtype=np.int64), [], 1
    while True:
        # a rank is the place of the first suffix that starts with the same ``width`` words
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        old = rank[active]
        first_old = np.flatnonzero(np.concatenate(([True], old[1:] != old[:-1])))
        first_new = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(first_new, len(key)))
        group = np.repeat(first_old, np.diff(np.append(first_old, len(key))))
        rank[active] = old + np.repeat(first_new, sizes) - group
        levels.append(rank.copy())
        active = active[np.repeat(sizes, sizes) > 1]
        if not len(active):
            break
        after = active + width
        follows = np.where(after < ends[active], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + follows
        width *= 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)

    # common prefix of neighbours: the widest equal runs first, then what follows them
    common = np.zeros(n + 1, dtype=np.int64)
    left, right = suffixes[:-1], suffixes[1:]
    pair = np.flatnonzero(levels[0][left] == levels[0][right])
    a, b, length = left[pair], right[pair], np.zeros(len(pair), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        i, j = a + length, b + length
        inside = (i < ends[a]) & (j < ends[b])
        same = inside & (levels[level][np.minimum(i, n - 1)] == levels[level][np.minimum(j, n - 1)])
        length += same * (1 << level)
    common[pair + 1] = length
    matches = np.empty(n, dtype=np.int64)
    matches[suffixes] = np.maximum(common[:-1], common[1:])
    return matches


def covered(matches: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated run of at least ``least`` words."""
    edges = np.zeros(len(matches) + 1, dtype=np.int64)
    start = np.flatnonzero(matches >= least)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + matches[start], -1)
    return np.cumsum(edges[:-1]) > 0


def _surface(text: str) -> tuple[int, int, int]:
    """Characters in words, symbols, and lines that repeat an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)))


def _judge_group(ids: list, texts: list[str], words: list[list[bytes]], least: int) -> pa.RecordBatch:
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    flat = np.fromiter((numbers.setdefault(w, len(numbers)) for ws in words for w in ws), np.int64, int(sizes.sum()))
    matches = longest_matches(flat, np.repeat(np.arange(len(words)), sizes))
    in_window, in_run = covered(matches, 3), covered(matches, least)
    rows, at = [], 0
    for doc_id, text, size in zip(ids, texts, sizes.tolist()):
        part = slice(at, at + size)
        edge = np.flatnonzero(np.diff(np.concatenate(([0], in_run[part].view(np.int8), [0]))))
        rows.append((doc_id, size, *_surface(text), int(in_window[part].sum()), int(in_run[part].sum()),
                     int(matches[part].max(initial=0)),
                     [{"start": s, "end": e} for s, e in zip(edge[::2].tolist(), edge[1::2].tolist())]))
        at += size
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words",
             "longest_repeat", "spans"]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, span if name == "spans" else pa.int64()) for name, column in zip(names, zip(*rows))], names=names)


def measure(docs: DataFrame, least: int = 10) -> DataFrame:
    """What the rules look at, one row per input row.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Words are
    separated by ASCII white space and compared as written. Returns ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an
    earlier one), ``n_repeat_words`` (words in runs of three that occur twice),
    ``covered_words`` (words in repeated runs of at least ``least``), ``longest_repeat``
    (in words) and ``spans``, the covered runs as word positions, end exclusive. A null
    text counts as empty and measures zero; repeated and null ids give a row each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, words, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                ids.append(doc_id.as_py()), texts.append(text), words.append(text.encode().split())
                held += len(words[-1])
                if held >= WORDS_AT_ONCE or len(ids) >= 5000:
                    yield _judge_group(ids, texts, words, least)
                    ids, texts, words, held = [], [], [], 0
        if ids:
            yield _judge_group(ids, texts, words, least)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, MEASURES)


def judge(docs: DataFrame, least: int = 10, most_covered: float = 0.3, longest: int = 100) -> DataFrame:
    """Says which texts to keep, with the measures behind it.

    A text fails the basic rules (``base_failed``) with fewer than 50 words, or when more
    than half of its words lie in runs of three words that occur twice. Of the others a
    text is ``kept`` unless repeated runs of at least ``least`` words cover more than the
    share ``most_covered`` of its words, or one repeat is longer than ``longest`` words.
    Nulls and odd texts are treated as in ``measure``.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repeats = (F.col("covered_words") > most_covered * F.col("n_words")) | (F.col("longest_repeat") > longest)
    return measure(docs, least).withColumn("base_failed", failed).withColumn("kept", ~failed & ~repeats)
