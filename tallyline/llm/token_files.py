"""Token ids in Arrow files of equal-length sequences.

Documents are encoded in ascending order of their ids and laid end to end. Each shard
is an Arrow IPC file whose record batches hold two fixed-size lists: the ids, and a
mask that is false where the last sequence is filled up. Sequence ``i`` of a shard is
found by arithmetic alone, and a reader may map the file into memory and use the ids
in place. A second Arrow file beside it says where each document starts.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.bpe_automaton import byte_letters

BATCH_SEQUENCES = 256
KEPT_WORDS = 400_000
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class Memo(dict):
    """Results of a function, kept until there are too many."""

    def __init__(self, make: Callable, most: int = KEPT_WORDS):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        found = self[key] = self.make(key)
        return found


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that lower-cases, splits by a pattern and
    for which white space only separates words.

    Texts hold many new words, but these are mostly known pieces with other marks or
    capitals around them. So words and pieces are both remembered, and the tokenizer's
    merges run once for a piece.
    """

    def __init__(self, spec: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model, self.normal = self.tokenizer.model, self.tokenizer.normalizer.normalize_str
        parts = json.loads(spec)
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern).findall
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in parts["added_tokens"]) or "(?!)").search
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.words, self.pieces = Memo(self._word), Memo(self._piece)

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.special(text):
            return self._ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        text = text.lower() if text.isascii() else self.normal(text)
        return self.pieces[text] if text.isalpha() else b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _piece(self, piece: str) -> bytes:
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return self._ids([token.id for token in self.model.tokenize(piece)])

    def _ids(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def encode(self, text: str, end: int) -> np.ndarray:
        """The ids of a text, with ``end`` after them."""
        words = text.encode("utf-8", "surrogatepass").split()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)) + self._ids([end]), dtype=self.dtype)


_encoders: dict[str, WordEncoder] = {}


def encoder(spec: str) -> WordEncoder:
    """The encoder of a tokenizer file's text, kept with its words for later tasks."""
    if spec not in _encoders:
        _encoders.clear()
        _encoders[spec] = WordEncoder(spec)
    return _encoders[spec]


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, dtype: np.dtype):
        self.length, self.dtype, self.waiting, self.n = length, dtype, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.file = ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n += len(ids)
        if self.n >= self.length * BATCH_SEQUENCES:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % (self.length * BATCH_SEQUENCES)
            for at in range(0, whole, self.length * BATCH_SEQUENCES):
                self._write(ids[at:at + self.length * BATCH_SEQUENCES], self.length * BATCH_SEQUENCES)
            self.waiting, self.n = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(values), self.length)
                 for values in (ids, np.arange(len(ids)) < real)]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.n:
            ids = np.concatenate(self.waiting)
            self._write(np.concatenate((ids, np.zeros(-len(ids) % self.length, dtype=self.dtype))), len(ids))
        self.file.close()


def write(docs: DataFrame, tokenizer_file: str, folder: str, end: int = 1, length: int = 2048) -> DataFrame:
    """Writes the tokens of ``docs(doc_id, text)`` below ``folder``, which all executors reach.

    A null text counts as empty; every document ends with the id ``end``. A null id comes
    first, repeated ids stand side by side. Returns one row per shard, in order: ``shard``
    (path without its ending), ``start`` (tokens in earlier shards) and ``n_tokens``. A
    shard is written under another name and then renamed, so a repeated task leaves whole files.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = encoder(spec.value), TaskContext.get().partitionId()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, trial = f"{path}/part-{part:06d}", f"{path}/.{uuid.uuid4().hex}"
        total = 0
        with store.open_output_stream(f"{trial}.tokens") as tokens, store.open_output_stream(f"{trial}.docs") as rows:
            writer, index = SequenceWriter(tokens, length, words.dtype), ipc.new_file(rows, DOCUMENT)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    piece = batch.slice(at, 500)
                    encoded = [words.encode(t.as_py() or "", end) for t in piece.column(1)]
                    sizes = np.array([len(ids) for ids in encoded], dtype=np.int64)
                    starts = total + np.cumsum(sizes) - sizes
                    index.write_batch(pa.RecordBatch.from_arrays(
                        [piece.column(0).cast(pa.int64()), pa.array(starts), pa.array(sizes)], schema=DOCUMENT))
                    for ids in encoded:
                        writer.add(ids)
                    total += int(sizes.sum())
            writer.close()
            index.close()
        for kind in ("tokens", "docs"):
            store.move(f"{trial}.{kind}", f"{name}.{kind}.arrow")
        yield pa.RecordBatch.from_pydict({"part": [part], "n_tokens": [total]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = sorted(ordered.mapInArrow(run, "part long, n_tokens long").collect())
    shards, before = [], 0
    for part, n in written:
        shards.append((f"{folder}/part-{part:06d}", before, n))
        before += n
    return spark.createDataFrame(shards, "shard string, start long, n_tokens long")


def read(shards: DataFrame) -> DataFrame:
    """What the files of ``write`` hold, one row per document: ``doc_id``, ``start``
    (tokens of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(shard["shard"])
            with store.open_input_file(f"{path}.tokens.arrow") as tokens, \
                    store.open_input_file(f"{path}.docs.arrow") as rows:
                file, index = ipc.open_file(tokens), ipc.open_file(rows)
                size = file.schema.field("ids").type.list_size * BATCH_SEQUENCES
                at, ids = -1, None
                for b in range(index.num_record_batches):
                    docs, sums = index.get_batch(b), []
                    for start, n in zip(docs.column(1).to_pylist(), docs.column(2).to_pylist()):
                        crc, place = 0, start
                        while place < start + n:
                            if place // size != at:
                                at = place // size
                                ids = file.get_batch(at).column(0).values.to_numpy()
                            here = ids[place - at * size:start + n - at * size]
                            crc, place = zlib.crc32(here.astype("<u4").tobytes(), crc), place + len(here)
                        sums.append(crc)
                    starts = pa.array(docs.column(1).to_numpy() + shard["start"])
                    yield pa.RecordBatch.from_arrays(
                        [docs.column(0), starts, docs.column(2), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    n = max(1, shards.count())
    return shards.repartition(n).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
