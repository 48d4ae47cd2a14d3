"""Operators on texts against plain versions of themselves. All texts and data are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from tallyline.llm import bpe_automaton, minhash_join, pii_field, repeated_passages, template_match, token_files, toxicity

rng = random.Random(5)
WORDS = [f"w{i}" for i in range(4000)]
ODD = [None, "", " \n\t", "one", "One", "é ü 漢字 🙂", "a" * 30_000]


@pytest.fixture()
def docs(spark):
    """Builds documents from texts (ids count from 0), with a column no operator knows."""
    return lambda texts: spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string").repartition(3)


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def altered(text: str, n: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = "changed"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(docs):
    base = prose(200)
    texts = ODD + [prose(150) for _ in range(40)] + [base] * 5 + [altered(base, rng.randint(1, 8)) for _ in range(60)]
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in minhash_join.near_duplicates(docs(texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_near_duplicates_within_a_large_family_are_found(docs):
    """All texts share a template (similarity 0.78); each two of them are just similar enough (0.81)."""
    texts = []
    for pair in range(100):
        shared = [f"t{i}" for i in range(140)] + [f"p{pair}x{i}" for i in range(3)]
        texts += [" ".join(shared + [f"o{pair}{side}{i}" for i in range(17)]) for side in "ab"]
    got = {r.doc_id: r.component_id for r in minhash_join.near_duplicates(docs(texts), words=1).collect()}
    assert all(got[i] == i for i in range(0, 200, 2))
    assert sum(got[i + 1] == i for i in range(0, 200, 2)) >= 97


def test_no_link_within_a_large_family_is_missed(docs):
    """As above, with more texts: each of 300 pairs is found, not only nearly all of them."""
    texts = []
    for pair in range(300):
        shared = [f"t{i}" for i in range(140)] + [f"p{pair}x{i}" for i in range(3)]
        texts += [" ".join(shared + [f"o{pair}{side}{i}" for i in range(17)]) for side in "ab"]
    got = {r.doc_id: r.component_id for r in minhash_join.near_duplicates(docs(texts), words=1).collect()}
    assert [got[i] for i in range(600)] == [i - i % 2 for i in range(600)]


def test_near_duplicates_of_an_empty_table(docs):
    assert minhash_join.near_duplicates(docs([]).where("false")).count() == 0


def test_repeated_passages_equal_brute_force(docs):
    shared, line = prose(60), prose(12)
    texts = ODD + ["b" * 350, shared, shared] + [f"{prose(20)} {shared} {prose(5)} {line}" for _ in range(12)]
    texts += [altered(shared, 2) for _ in range(5)]
    seen, want = set(), []
    for t in texts:
        raw = (t or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(raw[i:i + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        want.append((len(raw), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.remove_repeats(docs(texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == want


def test_byte_pairs_equal_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = ODD + ["it's  1234 <|endoftext|>?!\n\n x", "unbelievable antidisestablishmentarianism", "\x00\x7f ~~~~~~~"]
    for r in bpe_automaton.round_trip(docs(texts), path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_tokens_become_text_again(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "it's  1234 <|endoftext|>?!\n\n x"]
    got = bpe_automaton.decode(bpe_automaton.encode(docs(texts), path), path).collect()
    assert {r.doc_id: r.text for r in got} == {i: t or "" for i, t in enumerate(texts)}


def test_token_files_read_back(docs, out_dir):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, texts, start = tokenizers.Tokenizer.from_file(path), ODD + [prose(300) for _ in range(9)], 0
    got = token_files.read(token_files.write(docs(texts), path, f"{out_dir}/tokens", length=16)).orderBy("doc_id").collect()
    for r, text in zip(got, texts, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == token_files.zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_remembered_pieces_give_the_ids_of_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        words = token_files.WordEncoder(f.read())
    library = tokenizers.Tokenizer.from_file(path)
    # Deliberately odd text, made up for the test: marks, control characters, rare
    # white space, letters with unusual lower case and the text of special tokens.
    parts = [*"abXY09 .,'#_\n\t\x00\x1c\x7f\x85\xa0\u2003\u3000\u0301\u200d", *"ÀéßıİΣς²Ⅷ漢カ😀ﬁ", "'s", "'LL", "<|endoftext|>"]
    draw = random.Random(5)
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 9)))
        assert words.encode(text, 1).tolist() == library.encode(text, add_special_tokens=False).ids + [1], ascii(text)


def test_benchmark_questions_also_with_other_values(spark, docs):
    ask = "On Monday morning the baker Alice sells 12 loaves and 30 rolls, how much does Alice earn after 5 hours of work"
    items = spark.createDataFrame([(1, ask), (2, None), (3, ""), (4, "two words"), (5, prose(30))], "item_id long, text string")
    other = ask.replace("Alice", "Maria").replace("12", "17").replace("30", "45")
    mixed = ask.replace("Alice sells", "Maria sells")  # one person became two, the rest is word for word
    found = template_match.find_benchmark(docs([*ODD, prose(50), f"{prose(9)} {ask} {prose(9)}", other, mixed]), items)
    got = {(r.doc_id, r.item_id): r.n_changed for r in found.collect()}
    first = len(ODD) + 1
    assert got == {(first, 1): 0, (first + 1, 1): 4, (first + 2, 1): 1}
    assert template_match.find_benchmark(docs(["x"]), items.where("false")).count() == 0


def test_texts_are_not_shuffled_to_drop_those_with_questions(spark, docs):
    items = spark.createDataFrame([(1, prose(20))], "item_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rest = template_match.without_benchmark(docs([prose(30), None]), items)
        plan = rest._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_benchmark_questions_altered_or_full_of_values(spark, docs):
    ask = "On Monday morning the baker Alice sells 12 loaves and 30 rolls, how much does Alice earn after 5 hours of work"
    table = "add 1 2 3 4 5 6 7 8 9 10 11 12"
    items = spark.createDataFrame([(1, ask), (2, table), (3, "How many are there")], "item_id long, text string")
    merged = ask.replace("12", "20").replace("30", "20").replace("Alice", "Maria")
    inserted = merged.replace("rolls, how", "rolls, so how")
    unrelated = ask.replace("Alice sells 12", "Maria sells 17").replace("30", "45").replace("Alice earn after 5", "Peter earn after 6")
    numbers = "add " + " ".join(str(i) for i in range(50, 62))
    texts = [merged, inserted, unrelated, f"so {table} now", numbers, "tell me How many are there"]
    got = {(r.doc_id, r.item_id) for r in template_match.find_benchmark(docs(texts), items).collect()}
    assert got == {(0, 1), (1, 1), (3, 2), (5, 3)}


def test_personal_data_rules_and_their_echoes(docs):
    # none of these people, cards or machines exist
    text = "Mail jane.roe@mail.example.com or +1 (555) 010-4477. Card 4539 1488 0343 6467, host 10.0.0.7, not 300.1.1.1. Again: 5550104477"
    field = pii_field.fit(docs([text, "Call +44 20 7946 0958 1, order 77120345"] * 30))
    found = pii_field.find(docs([*ODD, text]), field)
    rows = {r.doc_id: r for r in found.collect()}
    r = rows[len(ODD)]
    assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (1, 1, 1, 1)
    kinds = [(s.split(":")[0], text[int(s.split(":")[1]):int(s.split(":")[2])]) for s in r.spans.split(",")]
    assert ("phone", "5550104477") in kinds and len(kinds) == 5
    assert all(rows[i].spans == "" for i in range(len(ODD)))
    masked = pii_field.mask(docs([text]), field).first().text
    assert "@" not in masked and "4477" not in masked and "300.1.1.1" in masked


def test_names_and_spaced_numbers_after_a_mention_are_masked(docs):
    # invented people and numbers
    text = "Mail jane.roe@mail.example.com or +1 (555) 010-4477. Later Jane.Roe, not john.doe, rang from 12 555 010 4477 at 9"
    rare = [text] * 12 + [prose(20) for _ in range(6000)]
    field = pii_field.fit(docs(rare))
    masked = pii_field.mask(docs([text]), field).first().text
    assert masked == "Mail <email> or <phone>. Later <email>, not john.doe, rang from 12 <phone> at 9"


def test_toxicity_is_learned_and_scores_every_row(spark, docs):
    insults = ["blockhead", "nitwit"]
    texts = [prose(40) + (f" {rng.choice(insults)}!" if i % 3 == 0 else "") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs(texts), labels)
    got = {r.doc_id: r for r in toxicity.score(docs(texts + ODD), model).collect()}
    assert [got[i].predicted for i in range(240)] == [int(i % 3 == 0) for i in range(240)]
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 240 + len(ODD)
    assert toxicity.keep_civil(docs(texts), model).count() == 160
    assert toxicity.score(docs(texts), toxicity.fit(docs(texts), labels.where("false"))).where("score > 0").count() == 0


def test_block_max_search_is_exact():
    vectors = []
    for _ in range(500):
        raw = {f"t{rng.randrange(30)}": rng.random() for _ in range(4)}
        norm = sum(w * w for w in raw.values()) ** 0.5
        vectors.append({t: w / norm for t, w in raw.items()})
    index = toxicity.BlockMaxIndex(vectors)
    for q in vectors[:50]:
        true = sorted((-round(sum(w * v.get(t, 0) for t, w in q.items()), 9), i) for i, v in enumerate(vectors))[:10]
        assert index.nearest(q, 10)[0].tolist() == [i for _, i in true]


def test_rare_insults_are_learned_together(spark):
    """Sixty made-up insults, each in a handful of the labelled texts only; equal texts with
    different labels give the same model on every run."""
    pick = random.Random(1)
    neutral, insults = [f"w{i}" for i in range(400)], [f"insult{i}" for i in range(60)]
    rows = [(i, " ".join(pick.choices(neutral, k=60) + (pick.choices(insults, k=2) if i % 2 else [])), i % 2) for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = table.where(~toxicity.held_out())
    model, again = toxicity.fit(table, known), toxicity.fit(table.repartition(7), known.repartition(3))
    assert model.idf == again.idf and model.toxic.tolist() == again.toxic.tolist()
    asked = table.where(toxicity.held_out() & (table.doc_id < 1000))
    right = [r.predicted == r.doc_id % 2 for r in toxicity.score(asked, model).collect()]
    assert sum(right) >= 0.8 * len(right)
