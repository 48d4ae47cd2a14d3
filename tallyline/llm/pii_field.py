"""Personal data found by rules and completed by a skip-chain random field.

Rules find e-mail and IP addresses, card and phone numbers. A document often repeats
such data in a shorter or altered form that no rule accepts. The field has one node for each
mention and each other word, or run of digit groups, that could be one. Mentions that follow each other and
repeat or resemble each other share a potential, however far apart they stand; loopy
message passing then settles one kind for all of them. What the rules found stays.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"\S+")
TELLING = re.compile(r"[0-9@]")
DIGITS = re.compile(r"[0-9]+")
BETWEEN = re.compile(r"[\x20().-]{1,3}")
Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the rules find, each kind on its own, in order of start and kind."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, done))
        at = text.find("@", done)
    if DIGIT.search(text):
        if "." in text:
            for m in IP.finditer(text):
                if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                    found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = NO_DIGIT.sub("", m[0])
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def likeness(mention: str) -> list[tuple[str, str]]:
    """Under what a mention resembles others: (relation, value)."""
    name, digits = mention.partition("@")[0].strip(".-_").lower(), NO_DIGIT.sub("", mention)
    keys = [("same text", mention.strip(".,;:()").lower())]
    if len(name) >= 5 and not name.isdigit():
        keys.append(("same name", name))
    if len(digits) >= 7:
        keys += [("same digits", digits), ("same last digits", digits[-7:])]
    return keys


def resembled(text: str, spans: list[Span]) -> set[tuple[str, str]]:
    """Everything under which something can resemble these spans."""
    return {key for s, _, e in spans for key in likeness(text[s:e])}


def _digit_runs(text: str, free: list[tuple[int, int]], known: set[tuple[str, str]]) -> list[tuple[int, int]]:
    """Runs of several digit groups that end like a known number, as far back as they agree with it."""
    numbers: dict[str, list[str]] = {}
    for relation, value in known:
        if relation == "same digits":
            numbers.setdefault(value[-7:], []).append(value)
    runs: list[tuple[int, int]] = []
    for last in range(len(free) if numbers else 0):
        first, digits = last, text[slice(*free[last])]
        groups = [(first, len(digits))]
        while first and len(digits) < 20 and BETWEEN.fullmatch(text, free[first - 1][1], free[first][0]):
            first -= 1
            digits = text[slice(*free[first])] + digits
            groups.append((first, len(digits)))
        agree = 0
        for number in numbers.get(digits[-7:], ()):
            same = 7
            while same < min(len(number), len(digits)) and number[-same - 1] == digits[-same - 1]:
                same += 1
            agree = max(agree, same)
        first = next((g for g, n in groups if n >= agree), last) if agree else last
        if first < last:
            runs.append((free[first][0], free[last][1]))
    return runs


def candidates(text: str, spans: list[Span], known: set[tuple[str, str]]) -> list[tuple[int, int]]:
    """What no rule span touches but could be personal data: words with a digit or an at
    sign, words that are a name in ``known``, and runs of digit groups that form a number in it."""
    ends = sorted((s, e) for s, _, e in spans)

    def untouched(pattern: re.Pattern) -> Iterator[re.Match]:
        i = reach = 0
        for m in pattern.finditer(text):
            while i < len(ends) and ends[i][0] < m.end():
                reach, i = max(reach, ends[i][1]), i + 1
            if reach <= m.start():
                yield m

    runs = _digit_runs(text, [m.span() for m in untouched(DIGITS)], known)
    names = {value for relation, value in known if relation == "same name"}
    words, i = [], 0
    for m in untouched(WORD):
        word = m[0].strip(".,;:()\"'")
        while i < len(runs) and runs[i][1] <= m.start():
            i += 1
        if word and not (i < len(runs) and runs[i][0] < m.end()) and (
                TELLING.search(word) or word.strip(".-_").lower() in names):
            start = m.start() + m[0].index(word)
            words.append((start, start + len(word)))
    return sorted(words + runs)


class SkipChainField:
    """Potentials of the field, learned from how altered mentions and unrelated words
    resemble the mentions that rules find."""

    def __init__(self, counts: dict[str, int]):
        odds = lambda key: float(np.log((counts.get(f"{key} +", 0) + 1) / (counts.get(f"{key} -", 0) + 1)))
        self.bond = {r: min(8.0, max(0.0, odds(r)))
                     for r in ("same text", "same name", "same digits", "same last digits")}
        self.prior = min(-1.0, odds("word"))
        self.follow = 0.1

    def spans(self, text: str, given: list[Span], rounds: int = 10) -> list[Span]:
        """The given spans and those the field adds, in order of start and kind."""
        words = candidates(text, given, resembled(text, given)) if given else []
        if not words:
            return given
        nodes = [(s, e, k) for s, k, e in given] + [(s, e, NONE) for s, e in words]
        last: dict[tuple[str, str], int] = {}
        bonds: dict[tuple[int, int], float] = {}
        for i, (start, end, _) in enumerate(nodes):
            for key in likeness(text[start:end]):
                if key in last:
                    pair = last[key], i
                    bonds[pair] = max(bonds.get(pair, 0.0), self.bond[key[0]])
                last[key] = i
        if not any(b >= len(given) for _, b in bonds):
            return given
        order = sorted(range(len(nodes)), key=lambda i: nodes[i][0])
        for pair in zip(order, order[1:]):
            bonds.setdefault((min(pair), max(pair)), self.follow)
        belief = self._settle(nodes, len(given), bonds, rounds)
        more = [(s, int(k), e) for (s, e, _), k in zip(nodes[len(given):], belief[len(given):]) if k != NONE]
        return sorted(given + more)

    def _settle(self, nodes, fixed: int, bonds: dict[tuple[int, int], float], rounds: int) -> np.ndarray:
        """Loopy sum-product: the likeliest kind of every node."""
        own = np.zeros((len(nodes), NONE + 1))
        own[fixed:, :NONE] = self.prior - np.log(NONE)
        for i in range(fixed):
            own[i] = -50.0
            own[i, nodes[i][2]] = 0.0
        pairs = np.array(list(bonds))
        source, target = np.concatenate((pairs[:, 0], pairs[:, 1])), np.concatenate((pairs[:, 1], pairs[:, 0]))
        agree = np.exp(np.tile(np.array(list(bonds.values())), 2))[:, None]
        message, half = np.zeros((len(source), NONE + 1)), len(pairs)
        for _ in range(rounds):
            total = own.copy()
            np.add.at(total, target, message)
            cavity = total[source] - np.roll(message, half, axis=0)
            p = np.exp(cavity - cavity.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            message = np.log(1 + p * (agree - 1))
            message -= message.max(axis=1, keepdims=True)
        total = own.copy()
        np.add.at(total, target, message)
        return total.argmax(axis=1)


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    elsewhere: set[tuple[str, str]] = set()  # what words of this text resemble by chance only
    for batch in batches:
        for value in batch.column(0):
            text = value.as_py() or ""
            spans = rule_spans(text)
            if not spans:
                continue
            known = resembled(text, spans)
            for s, _, e in spans:  # the same datum as people shorten it
                mention = text[s:e]
                short = mention.partition("@")[0] if "@" in mention else NO_DIGIT.sub("", mention)
                counts.update(f"{r} +" for r, v in likeness(short) if (r, v) in known)
                counts.update(("same text +", "word +"))
            for s, e in candidates(text, spans, known | elsewhere):
                counts.update(f"{r} -" for r, v in likeness(text[s:e]) if (r, v) in elsewhere - known)
                counts["word -"] += 1
            elsewhere = known
    yield pa.RecordBatch.from_pydict({"what": list(counts), "n": list(counts.values())},
                                     schema=pa.schema([("what", pa.string()), ("n", pa.int64())]))


def fit(docs: DataFrame) -> SkipChainField:
    """Learns the potentials from all of ``docs(text)``, as the rules label them. Rare kinds
    of data need every mention there is, and only a few counts leave each task."""
    counted = docs.select("text").mapInArrow(_evidence, "what string, n long").groupBy("what").agg(F.sum("n"))
    return SkipChainField(dict(counted.collect()))


def find(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Personal data in every text of ``docs(doc_id, text)``, a null text being empty.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``base_sha256`` for what the rules find; and ``spans``, which adds what the field
    finds. Spans are ``kind:start:end`` in code points, joined by commas.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    told = lambda spans: ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            base = [rule_spans(t) for t in texts]
            counts = [Counter(k for _, k, _ in spans) for spans in base]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).cast(pa.int64()),
                **{f"n_{kind}": pa.array([c[k] for c in counts], pa.int64()) for k, kind in enumerate(KINDS)},
                "base_sha256": pa.array([hashlib.sha256(told(b).encode()).hexdigest() for b in base], pa.string()),
                "spans": pa.array([told(shared.value.spans(t, b)) for t, b in zip(texts, base)], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def mask(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, as in ``<email>``.
    Overlapping spans become one, named by the first. Other columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    place = docs.columns.index("text")

    def masked(text: str | None) -> str | None:
        spans = shared.value.spans(text, rule_spans(text)) if text else []
        if not spans:
            return text
        parts, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                parts += text[done:start], f"<{KINDS[kind]}>"
            done = max(done, end)
        return "".join(parts) + text[done:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts)

    return docs.mapInArrow(run, docs.schema)
