"""Vectors, dialogues and URL lists."""

from __future__ import annotations

from datetime import datetime

import numpy as np

from tallyline.llm import embedding_graph, perspectives, url_lists


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 16))
    x[100:190] = x[0] + rng.normal(scale=0.15, size=(90, 16))
    x[200:220] = x[1]
    labels = [int(i % 2) for i in range(300)]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels))]
    rows += [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, [None] * 16, 0), (304, x[0].tolist(), None)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels) & ~np.eye(300, dtype=bool)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_graph.near_duplicates(table).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == near.sum(axis=1).tolist() + [0] * 5
    assert all(got[i].component_id <= i and (got[i].n_links or got[i].kept) for i in range(305))
    assert embedding_graph.near_duplicates(table.where("false")).count() == 0


def test_group_of_near_copies_is_counted_without_listing_its_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 16))
    x[:300] = x[0] + rng.normal(scale=0.12, size=(300, 16))
    x[300:310] = x[5]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & ~np.eye(400, dtype=bool)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = embedding_graph.near_duplicates(table, shard=100).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == near.sum(axis=1).tolist()
    assert {r.component_id for r in got[:310]} == {0}
    centres = spark.createDataFrame([("1", unit[:1].tolist())], "label string, centres array<array<double>>")
    vectors = spark.createDataFrame([(i, "1", v.tolist(), 1) for i, v in enumerate(unit)],
                                    "rep long, label string, unit array<double>, copies long")
    assert embedding_graph._links(vectors, centres, 0.93, overlap=1, shard=1000).count() == 400


def test_each_speaker_becomes_the_assistant(spark):
    # an invented chat of three people
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, "cem", "Yo"), (1, 3, "cem", "Yo"),
             (None, 1, "ann", "?"), (1, 4, None, "?"), (2, 0, "system", "alone")]
    got = perspectives.rotate(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert len(got) == 12
    for r in got:
        if r.perspective == "ann" and r.turn == 1:
            assert r.role == "assistant" and r.rendered[r.mask.start:r.mask.end] == "Hi<|im_end|>"
        if r.perspective == "bob" and r.turn == 1:
            assert (r.role, r.name, r.mask) == ("user", "ann", None)


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda d: datetime(2024, 1, d)
    changes = [("spam", "bad.example", "add", day(5)), ("spam", "bad.example", "remove", day(10)), ("spam", "x.example", None, day(1)),
               ("ads", "www.bad.example", "add", day(8)), (None, None, "add", day(1))]
    captures = [(1, "http://www.bad.example/a", day(4)), (2, "http://www.bad.example/a", day(5)), (3, "HTTPS://u@WWW.bad.example.:8/", day(9)),
                (4, "http://bad.example", day(10)), (5, "http://notbad.example/", day(6)), (6, None, day(6)), (7, "nonsense", None)]
    got = url_lists.judge(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                          spark.createDataFrame(changes, "list string, domain string, action string, changed_at timestamp"))
    want = {1: (False, None, 0), 2: (True, "spam", 1), 3: (True, "ads", 2), 4: (False, None, 0), 5: (False, None, 0),
            6: (False, None, 0), 7: (False, None, 0)}
    assert {r.page_id: (r.blocked, r.list, r.n_entries) for r in got.collect()} == want
