"""Byte-pair encoding by a token automaton.

The automaton reads tokens; its states are the tokens just read. At first its arcs
are all pairs of single bytes. Each merge ``u + v -> x``, taken in order of rank,
adds a gadget: the arc from ``u`` to ``v`` is cut, and a new token ``x`` enters where
``u`` was entered and leaves where ``v`` was left at that moment. What remains after the last
merge are exactly the token sequences that byte-pair encoding produces, so every
word has one path. An arc depends only on the gadgets of its two ends; it is compiled
when a word first needs it and then kept in the transition table.

Texts are split into words first. Decoding emits the byte labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
KEPT_WORDS = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file: printable
    Latin-1 bytes stand for themselves, the others follow from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenAutomaton(dict):
    """Maps a word to its token ids, as little-endian 32-bit integers; words seen
    before are answered from the mapping itself, which stays bounded."""

    def __init__(self, vocabulary: str):
        super().__init__()
        spec, letters = json.loads(vocabulary), byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.labels = {i: to_bytes(t) for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        self.token = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.longest = max(map(len, self.token))
        self.rank, self.left, self.right, self.born = {}, {}, {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            u, v = to_bytes(u), to_bytes(v)
            pair, x = (self.token[u], self.token[v]), self.token[u + v]
            self.rank[pair] = rank
            if x not in self.born:
                self.born[x], self.left[x], self.right[x] = rank, *pair
        self.arcs: dict[tuple[int, int], bool] = {}
        pattern = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.cut = regex.compile(f"({pattern})") if pattern else None

    def arc(self, u: int, v: int) -> bool:
        """Whether ``v`` may follow ``u`` once all gadgets are in place."""
        known = self.arcs.get((u, v))
        if known is None:
            if len(self.arcs) > 2_000_000:
                self.arcs.clear()
            known = self.arcs[u, v] = self._compile(u, v)
        return known

    def _compile(self, u: int, v: int) -> bool:
        # The arc was copied, gadget by gadget, from an arc between the facing parts of
        # both tokens. Going back in time, it is missing if a merge cut any of these
        # before the next copy was taken. Where one merge made both cut and copy, the
        # pair further left was merged first.
        before = len(self.rank)
        while True:
            if self.rank.get((u, v), before) < before:
                return False
            made_u, made_v = self.born.get(u, -1), self.born.get(v, -1)
            if made_u < 0 and made_v < 0:
                return True
            if made_u > made_v:
                before, u = made_u, self.right[u]
            else:
                before, v = made_v + 1, self.left[v]

    def path(self, word: bytes) -> list[int]:
        """The tokens of the one path that spells the word: longer tokens are tried
        first, and a token that leads nowhere is not entered at the same place again."""
        tokens, starts, dead = [], [], set()
        start, end, get, arc = 0, min(len(word), self.longest), self.token.get, self.arc
        while start < len(word):
            while end > start:
                token = get(word[start:end])
                if token is not None and (not tokens or arc(tokens[-1], token)) and (token, end) not in dead:
                    break
                end -= 1
            if end > start:
                tokens.append(token), starts.append(start)
                start, end = end, min(len(word), end + self.longest)
            else:
                dead.add((tokens.pop(), start))
                start, end = starts.pop(), start - 1
        return tokens

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KEPT_WORDS:
            self.clear()
        ids = array("I", self.path(word.encode("utf-8", "surrogatepass")))
        found = ids.tobytes()
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text; the text of a special token becomes that token."""
        if self.cut is None or not any(t in text for t in self.special):
            return b"".join(map(self.__getitem__, WORDS.findall(text)))
        return b"".join(array("I", [self.special[part]]).tobytes() if part in self.special else
                        b"".join(map(self.__getitem__, WORDS.findall(part))) for part in self.cut.split(text))

    def decode(self, ids: bytes) -> str:
        """The text spelled by the labels; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


_built: dict[int, TokenAutomaton] = {}


def automaton(vocabulary: str) -> TokenAutomaton:
    """The automaton of a vocabulary file's text, built once per process."""
    key = hash(vocabulary)
    if key not in _built:
        _built.clear()
        _built[key] = TokenAutomaton(vocabulary)
    return _built[key]


def encode(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers). A null text counts as empty."""
    return _over_texts(docs, vocabulary_file, False)


def decode(tokens: DataFrame, vocabulary_file: str) -> DataFrame:
    """The texts of ``tokens(doc_id, ids)`` as ``encode`` gives them: ``doc_id`` and ``text``.
    Null ids give a null text."""
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = tokens.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = automaton(shared.value)
        for batch in batches:
            texts = [None if i is None else bpe.decode(i) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0).cast(pa.int64()), "text": pa.array(texts, pa.string())})

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Digests of encoding and decoding every text: ``doc_id``, ``n_tokens``,
    ``ids_sha256`` and ``decoded_sha256``."""
    return _over_texts(docs, vocabulary_file, True)


def _over_texts(docs: DataFrame, vocabulary_file: str, digests: bool) -> DataFrame:
    with open(vocabulary_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = automaton(shared.value)
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [bpe.encode(t.as_py() or "") for t in part.column(1)]
                columns = {"doc_id": part.column(0).cast(pa.int64()),
                           "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64())}
                if digests:
                    columns["ids_sha256"] = pa.array(map(sha, ids), pa.string())
                    columns["decoded_sha256"] = pa.array([sha(bpe.decode(i).encode()) for i in ids], pa.string())
                else:
                    columns["ids"] = pa.array(ids, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    rest = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary"
    return docs.select(F.col("doc_id"), "text").mapInArrow(run, f"doc_id long, n_tokens long, {rest}")
