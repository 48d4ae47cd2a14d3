"""The document manifest, repetition rules and hard negatives against plain versions of
themselves. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyline.llm import hard_negatives, merkle, repetition

rng = random.Random(3)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# ------------------------------------------------------------------ manifest

def leaf(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(digests: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest, and for every leaf the texts before and after it on the way up."""
    paths, members, level = [[] for _ in digests], [[i] for i in range(len(digests))], digests
    while len(level) > 1:
        above, held = [], []
        for at in range(0, len(level), 16):
            run = level[at:at + 16]
            for slot, below in enumerate(members[at:at + 16]):
                for i in below:
                    paths[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
            above.append(digest("".join(run)))
            held.append(sum(members[at:at + 16], []))
        level, members = above, held
    return level[0], paths


def manifest(rows: list[tuple], copy: dict) -> dict:
    by_source: dict = {}
    for row in sorted(rows):
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf(r) for r in by_source[s]]) for s in sources]
    root, upper = climb([t[0] for t in trees])
    want = {}
    for source, (subroot, paths), top in zip(sources, trees, upper):
        for row, path in zip(by_source[source], paths):
            folded = leaf(copy[row[0]]) if row[0] in copy else None
            for before, after in path + top:
                folded = folded and digest(before + folded + after)
            want[row[0]] = (leaf(row), subroot, root, digest("".join(b + a for b, a in path + top)), folded, folded == root)
    return want


@pytest.mark.parametrize("sources", [[("a", 300)], [(None, 17), ("", 1), ("é", 16), ("B", 33)] + [(f"s{i}", 2) for i in range(20)]])
def test_manifest_equals_a_plain_tree(spark, sources):
    names = [name for name, n in sources for _ in range(n)]
    rng.shuffle(names)
    rows = [(i, s, rng.choice([None, "en"]), rng.choice([None, 7]), rng.choice([None, "", "Tüxt", "B" * 5000])) for i, s in enumerate(names)]
    copy = {r[0]: r[:4] + ((r[4] or "").lower(),) if r[0] % 5 == 0 else r for r in rows if r[0] != 3}
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs, other = spark.createDataFrame(rows, schema).repartition(5), spark.createDataFrame(list(copy.values()), schema)
    got = {r[0]: tuple(r)[1:] for r in merkle.verify(docs.selectExpr("*", "1 as leaf", "2 as tree"), other).collect()}
    assert got == manifest(rows, copy)


def test_manifest_of_odd_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "a", "x", 1, "t"), (1, "a", "x", 1, "t"), (1, "a", "y", 1, "t")], schema)
    got = merkle.verify(docs, docs).collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1
    assert [r.verified for r in got if r.doc_id is None] == [True]
    assert merkle.verify(docs.where("false"), docs).count() == 0


# ------------------------------------------------------------------ repetition

def test_longest_matches_equal_brute_force():
    for _ in range(40):
        texts = [[rng.randrange(rng.choice([1, 2, 5, 50])) for _ in range(rng.choice([0, 1, 3, 30, 70]))] for _ in range(4)]
        want = []
        for t in texts:
            for i in range(len(t)):
                same = lambda j: next((k for k in range(len(t) - max(i, j)) if t[i + k] != t[j + k]), len(t) - max(i, j))
                want.append(max((same(j) for j in range(len(t)) if j != i), default=0))
        flat, owner = np.array([w for t in texts for w in t], dtype=np.int64), np.repeat(range(4), [len(t) for t in texts])
        assert repetition.longest_matches(flat, owner).tolist() == want


def test_measures_equal_plain_counts(spark):
    words = [f"w{i}" for i in range(40)] + ["#a$", "é%", "🙂"]
    lines = [" ".join(rng.choices(words, k=rng.randint(0, 9))) for _ in range(30)]
    texts = [None, "", " \n\n ", "a b c a b c", "x " * 20_000] + ["\n".join(rng.choices(lines, k=n)) for n in (1, 5, 9, 40) for _ in range(5)]
    rows = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in repetition.measure(rows.repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        ws = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = Counter(zip(ws, ws[1:], ws[2:]))
        repeated = {at + k for at, w in enumerate(zip(ws, ws[1:], ws[2:])) if windows[w] > 1 for k in range(3)}
        spoken = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(ws), sum(map(len, ws)), sum(c in "#*$%&|<>" for c in t or ""), len(spoken) - len(set(spoken)), len(repeated))
        assert sum(s.end - s.start for s in r.spans) == r.covered_words


def test_texts_that_repeat_themselves_go(spark):
    fresh = lambda n: " ".join(f"u{rng.random()}" for _ in range(n))
    passage, long = fresh(30), fresh(120)
    texts = {"clean": fresh(200), "short": fresh(49), "copied": " ".join([passage, fresh(80), passage]),
             "long": " ".join([long, fresh(1000), long]), "looped": "one two three " * 40, "quoted": " ".join([passage, fresh(300), passage])}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {name: (r.base_failed, r.kept) for name, r in zip(texts, repetition.judge(rows).orderBy("doc_id").collect())}
    assert got == {"clean": (False, True), "short": (True, False), "copied": (False, False), "long": (False, False),
                   "looped": (True, False), "quoted": (False, True)}
    assert repetition.judge(rows.where("false")).count() == 0


# ------------------------------------------------------------------ hard negatives

def plain_negatives(rows: list[tuple], is_anchor) -> set[tuple]:
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, label, q in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, own) for i, own, v in rows)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fit = [(n, i) for n, i, own in scored if own != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    normal = np.random.default_rng(4).normal
    x = normal(size=(700, 8)) * np.random.default_rng(5).uniform(0.2, 3, size=(700, 1))
    x[100:400] = x[0] + normal(scale=0.05, size=(300, 8))
    x[400:500] = x[1]
    rows = [(i, v.tolist(), int(i % 3)) for i, v in enumerate(x)]
    rows += [(700, None, 0), (702, [None] * 8, 0), (704, [float("nan")] * 8, 1), (706, [1.0] * 8, None), (None, [1.0] * 8, 1),
             (708, [0.0] * 8, 1), (710, [2.0, 1.0], 2), (714, [], 2), (721, [float("inf")] * 8, 1)]
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 250)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'x' as vector")
    got = hard_negatives.mine(table, table.vec_id % 7 == 0).collect()
    want = plain_negatives(rows, lambda i: i % 7 == 0)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.mine(table.where("false"), table.vec_id % 7 == 0).count() == 0


def test_search_skips_what_lies_outside_the_window():
    """Far clusters are never opened: their rows hold a value that would break the search."""
    points = np.vstack([np.full((500, 4), c) + np.random.default_rng(c).normal(scale=0.1, size=(500, 4)) for c in (1, 5, 9)])
    tree = hard_negatives.build_tree(points)
    opened = tree.points.copy()
    opened[(tree.points[:, 0] < 3) | (tree.points[:, 0] > 7)] = np.nan
    window = np.array([[18.0]]), np.array([[20.0]])
    whole = hard_negatives.search(tree, tree.order, lambda i: np.ones(len(points), dtype=bool), np.ones((1, 4)), *window, 5)[0][0]
    tree.points = opened
    part = hard_negatives.search(tree, tree.order, lambda i: np.ones(len(points), dtype=bool), np.ones((1, 4)), *window, 5)[0][0]
    assert whole[1].tolist() == part[1].tolist() and len(part[1]) == 5
