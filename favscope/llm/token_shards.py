"""Token ids of documents in binary shards, with constant-time access by document id.

Documents are laid out in ascending order of their id. A shard block holds the
raw ids of many documents, one after another, and an index over their keys. The
index is a minimal perfect hash: each key gets a slot of its own among as many
slots as there are keys. A slot stores a fingerprint, so that an unknown key is
turned away, and the place of the document in the payload.

Spark writes and reads the blocks as rows, so they can lie in any store, and a
lost task leaves nothing behind. A null or empty text is just the end id.
Documents without an id come first and have no key. Documents that repeat an id
lie side by side; the key leads to the first.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from favscope.llm.words import mix
from favscope.session import checkpoint_root

BLOCK_IDS = 2_000_000
#: White space as the tokenizer sees it, then a word: no token reaches from one unit into the next.
#: Punctuation after a plain word is a unit of its own, so that the word is known with and without it.
_UNITS = re.compile(r"""[^\S\x1c-\x1f]*+(?:[0-9A-Za-zÀ-ÖØ-öø-ʯ]++(?=[.,;:!?)*$#%&"])|[\S\x1c-\x1f]+)|[^\S\x1c-\x1f]+""")
_CACHED = 1_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class KeyIndex:
    """A minimal perfect hash of distinct 64-bit keys.

    Each level gives the keys that are left a place of their own where no other key falls; the rest go on to
    the next level. A key's slot is the number of places taken before its own.
    """

    def __init__(self, sizes: list[int], taken: np.ndarray):
        self.sizes, self.taken = sizes, taken
        self.before = np.cumsum(taken) - taken

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 & 2**64 - 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        sizes, levels, keys = [], [], np.unique(keys)
        while len(keys):
            sizes.append(2 * len(keys))
            place = cls._place(keys, len(sizes), sizes[-1])
            alone = np.bincount(place, minlength=sizes[-1]) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; any slot or -1 for a key that is not in the index."""
        out, base = np.full(len(keys), -1), 0
        for level, size in enumerate(self.sizes, 1):
            place = base + self._place(keys, level, size)
            found = (out < 0) & self.taken[place]
            out[found] = self.before[place[found]]
            base += size
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(~keys) >> np.uint64(32)).astype(np.uint32)


class Block:
    """A stored block: look up documents by key and get their ids."""

    def __init__(self, row: dict):
        self.index = KeyIndex(row["sizes"], np.unpackbits(
            np.frombuffer(row["taken"], np.uint8), count=sum(row["sizes"])).astype(bool))
        self.fingerprints = np.frombuffer(row["fingerprints"], np.uint32)
        self.places = np.frombuffer(row["places"], np.int32)
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.payload = np.frombuffer(row["payload"], f"<u{row['width']}")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's first document in this block, or -1."""
        keys = keys.astype(np.int64).view(np.uint64)
        if not len(self.places):
            return np.full(len(keys), -1)
        slots = self.index.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == _fingerprints(keys))
        return np.where(known, self.places[slots], -1)

    def ids(self, place: int) -> np.ndarray:
        return self.payload[self.bounds[place]:self.bounds[place + 1]]


_BLOCK = ("shard long, start long, n_ids long, doc_ids array<long>, width int, sizes array<long>, taken binary, "
          "fingerprints binary, places binary, bounds binary, payload binary")


def _block(shard: int, start: int, doc_ids: list, coded: list[bytes], width: int) -> pa.RecordBatch:
    bounds = np.cumsum([0, *(len(c) // width for c in coded)])
    keyed = np.array([k for k, d in enumerate(doc_ids) if d is not None], np.int32)
    keys, first = np.unique(np.array([doc_ids[k] for k in keyed], np.int64), return_index=True)
    keys = keys.view(np.uint64)
    index = KeyIndex.build(keys)
    slots = index.slots(keys)
    fingerprints, places = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int32)
    fingerprints[slots], places[slots] = _fingerprints(keys), keyed[first]
    binary = {"taken": np.packbits(index.taken), "fingerprints": fingerprints, "places": places, "bounds": bounds}
    return pa.record_batch({
        "shard": [shard], "start": [start], "n_ids": [int(bounds[-1])], "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
        "width": pa.array([width], pa.int32()), "sizes": pa.array([index.sizes], pa.list_(pa.int64())),
        **{k: pa.array([v.tobytes()], pa.binary()) for k, v in binary.items()}, "payload": pa.array([b"".join(coded)], pa.binary())})


class _Encoder:
    """A tokenizer and the ids of the units it has met, which a worker keeps from task to task."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.definition, self.tokenizer, self.coded = definition, Tokenizer.from_str(definition), {}

    def __reduce__(self):
        return _Encoder, (self.definition,)

    def learn(self, units: set[str], kind: str) -> None:
        if len(self.coded) > _CACHED:
            self.coded.clear()
        new = list(units - self.coded.keys())
        for unit, code in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.coded[unit] = np.array(code.ids, kind).tobytes()


def write_shards(documents: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                 end_id: int = 0) -> None:
    """Tokenize all texts and write them to ``path`` as shard blocks, each document followed by ``end_id``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = _Encoder(file.read())
    width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
    shared = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches):
        encoder = shared.value
        end, kind = np.array([end_id], f"<u{width}").tobytes(), f"<u{width}"
        doc_ids, coded, size, start = [], [], 0, 0
        shard = TaskContext.get().partitionId()
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for first in range(0, len(ids), 500):
                units = [_UNITS.findall(t or "") for t in batch["text"].slice(first, 500).to_pylist()]
                encoder.learn({unit for words in units for unit in words}, kind)
                for key, words in zip(ids[first:first + 500], units):
                    doc_ids.append(key)
                    coded.append(b"".join(map(encoder.coded.__getitem__, words)) + end)
                    size += len(coded[-1]) // width
                    if size >= BLOCK_IDS:
                        yield _block(shard, start, doc_ids, coded, width)
                        start, doc_ids, coded, size = start + size, [], [], 0
        if doc_ids:
            yield _block(shard, start, doc_ids, coded, width)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _BLOCK).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document, looked up by its key: ``start`` (ids of all documents before it), ``n_tokens``, and ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    before, starts = 0, {}
    for shard, n in sorted(blocks.groupBy("shard").agg(F.sum("n_ids")).collect()):  # a row for each partition written
        starts[shard], before = before, before + n

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block, ids = Block(row), row["doc_ids"]
                keys = np.array([d if d is not None else 0 for d in ids], np.int64)
                places = block.find(keys)
                blank = np.array([d is None for d in ids])
                same = np.r_[False, (keys[1:] == keys[:-1]) & ~blank[1:] & ~blank[:-1]]
                run_start = np.maximum.accumulate(np.where(same, 0, np.arange(len(ids))))
                places = np.where(blank, np.arange(len(ids)), places + np.arange(len(ids)) - run_start)
                found = [block.ids(place) for place in places.tolist()]
                yield pa.record_batch({
                    "doc_id": pa.array(ids, pa.int64()), "start": starts[row["shard"]] + row["start"] + block.bounds[places],
                    "n_tokens": pa.array([len(x) for x in found], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in found], pa.int64())})

    return blocks.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def lookup(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The ids of the documents with the given keys, from the blocks that have them."""
    wanted = np.array(sorted(set(keys)), np.int64)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                places = block.find(wanted)
                hits = [(int(k), block.ids(p).tolist()) for k, p in zip(wanted, places) if p >= 0 and row["doc_ids"][p] == k]
                yield pa.record_batch({"doc_id": pa.array([k for k, _ in hits], pa.int64()),
                                       "ids": pa.array([x for _, x in hits], pa.list_(pa.int64()))})

    return spark.read.parquet(path).mapInArrow(run, "doc_id long, ids array<long>")


def stored_documents(spark, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token shards under the shared folder, and read each one back by its key."""
    path = f"{checkpoint_root(spark)}/token-shards-{uuid.uuid4().hex}"
    write_shards(spark.read.parquet(f"{base}/documents.parquet"), path, tokenizer_file or default_tokenizer())
    return read_documents(spark, path)
