"""SentencePiece encoding and decoding of whole columns by suffix-array matching.

The distinct words of a batch are laid end to end and their suffixes sorted.
Binary search then finds, for every piece of the model, the range of suffixes
that begin with it, which gives all its places at once. These places are edges
from one character boundary to another. Sorted by where they end, they are
relaxed in order: each boundary keeps the one piece with which the encoding up
to there can end.

For a model that merges pairs by rank, a piece can follow another exactly when
merging the two pieces' characters gives the same two pieces back. So the
result equals what merging the whole text would give.

A null text encodes to null and decodes to null; an empty one to no ids.
Characters that the model lacks become byte pieces.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: A word with the spaces before it, or a run of spaces or line ends. No piece crosses their bounds.
_UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
_CACHED = 400_000


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """The pieces of a model file with their ranks, and which pieces can stand side by side."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = [b""] * len(ids)
        self.byte_ids = np.zeros(256, np.int32)
        self.ids: dict[str, int] = {}
        self.scores = np.zeros(len(ids))
        for k in ids:
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.bytes[k] = bytes([int(piece[3:5], 16)])
                self.byte_ids[int(piece[3:5], 16)] = k
            elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
                self.bytes[k] = piece.replace(SPACE, " ").encode()
                self.ids[piece], self.scores[k] = k, model.get_score(k)
        if any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", piece) for piece in self.ids):
            raise ValueError("this model has pieces that cross the bounds of words")
        letters = sorted({c for piece in self.ids if len(piece) > 1 for c in piece})
        if not self.ids.keys() >= set(letters):
            raise ValueError("this model lacks pieces for single characters of longer pieces")
        self._record_merges()
        self.bits = len(letters).bit_length()
        self.letters = np.zeros(0x110000, np.uint64)
        self.letters[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.single = np.full(0x110000, -1, np.int32)
        for piece, k in self.ids.items():
            if len(piece) == 1:
                self.single[ord(piece)] = k
        self.longer = sorted((piece for piece in self.ids if len(piece) > 1), key=len)
        self.longer_ids = np.array([self.ids[piece] for piece in self.longer])
        self.sizes = np.array([len(piece) for piece in self.longer])
        # The least and greatest sort key of a suffix that begins with each piece; a key holds ``width`` letters.
        self.width = 64 // self.bits
        self.low, self.high = np.zeros(len(self.longer), np.uint64), np.zeros(len(self.longer), np.uint64)
        for k, piece in enumerate(self.longer):
            code = 0
            for c in piece[:self.width]:
                code = code << self.bits | int(self.letters[ord(c)])
            free = self.bits * (self.width - min(len(piece), self.width))
            self.low[k], self.high[k] = code << free, (code << free) + (1 << free) - 1
        # What a worker has learnt, kept from task to task.
        self.apart: dict[int, bool] = {-1: True}
        self.coded: dict[str, bytes] = {}

    def _record_merges(self) -> None:
        """For each piece, the costs of the merges that build it, and its outermost parts before each of them.

        The pair with the least cost is merged first, the leftmost on ties, until no pair is a piece.
        """
        longest = max(map(len, self.ids), default=1)
        self.cost = np.full((len(self.bytes), longest), np.inf)
        self.head, self.tail = (np.zeros((len(self.bytes), longest), np.int32) for _ in range(2))
        pairs = {}
        for piece, k in self.ids.items():
            parts = list(piece)
            for at in range(1, len(piece)):
                a, b = self.ids.get(piece[:at]), self.ids.get(piece[at:])
                if a is not None and b is not None:
                    pairs[a * len(self.bytes) + b] = -self.scores[k]
            for step in range(len(piece)):
                self.head[k, step], self.tail[k, step] = self.ids[parts[0]], self.ids[parts[-1]]
                options = [(-self.scores[x], at) for at in range(len(parts) - 1)
                           if (x := self.ids.get(parts[at] + parts[at + 1])) is not None]
                if not options:
                    break
                self.cost[k, step], at = min(options)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if len(parts) > 1:
                raise ValueError(f"merging never gives the piece {piece!r}")
        self.pairs = np.array(sorted(pairs), np.int64)
        self.pair_costs = np.array([pairs[code] for code in self.pairs.tolist()])

    def _stay_apart(self, codes: np.ndarray) -> np.ndarray:
        """Replay the merges of two neighbouring pieces in order of cost: does no merge across their border come first?"""
        apart, live = np.ones(len(codes), bool), np.arange(len(codes))
        a, b = np.divmod(codes, len(self.bytes))
        i, j = np.zeros_like(a), np.zeros_like(b)
        while len(live) and len(self.pairs):
            code = self.tail[a, i].astype(np.int64) * len(self.bytes) + self.head[b, j]
            at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            across = np.where(self.pairs[at] == code, self.pair_costs[at], np.inf)
            left, right = self.cost[a, i], self.cost[b, j]
            crossed = (across < left) & (across <= right) & (across < np.inf)
            apart[live[crossed]] = False
            on = ~crossed & (np.minimum(left, right) < np.inf)
            i, j = i + (left <= right), j + (left > right)
            live, a, b, i, j = live[on], a[on], b[on], i[on], j[on]
        return apart

    def can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Do two pieces stay apart when their characters are merged? A character without a piece (-1) always does."""
        codes = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * len(self.bytes) + right)
        codes, which = np.unique(codes, return_inverse=True)
        new = [code for code in codes.tolist() if code not in self.apart]
        if new:
            self.apart.update(zip(new, self._stay_apart(np.array(new)).tolist()))
        return np.array([self.apart[code] for code in codes.tolist()], bool)[which]

    def edges(self, chars: np.ndarray):
        """Start, length and id of every place in ``chars`` where a piece of two or more characters stands."""
        letters = self.letters[chars]
        width, size = self.width, self.sizes
        padded = np.concatenate([letters, np.zeros(width, np.uint64)])
        keys = np.zeros(len(chars), np.uint64)
        for k in range(width):
            keys = (keys << np.uint64(self.bits)) | padded[k:k + len(chars)]
        suffixes = np.argsort(keys)
        ordered = keys[suffixes]
        first, last = np.searchsorted(ordered, self.low, "left"), np.searchsorted(ordered, self.high, "right")
        count = last - first
        at = suffixes[np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)]
        which = np.repeat(np.arange(len(size)), count)
        fits = np.ones(len(at), bool)
        for k in np.flatnonzero((size > width) & (count > 0)).tolist():  # the part beyond what a sort key holds
            rest = self.letters[[ord(c) for c in self.longer[k][width:]]]
            mine = slice(int(np.searchsorted(which, k)), int(np.searchsorted(which, k, "right")))
            for step, letter in enumerate(rest, width):
                fits[mine] &= padded[np.minimum(at[mine] + step, len(padded) - 1)] == letter
        return at[fits], size[which[fits]], self.longer_ids[which[fits]]

    def encode_units(self, units: list[str]) -> list[bytes]:
        """The ids of each unit as little-endian 32-bit integers."""
        sizes = np.array([len(unit) for unit in units]) + 1  # one character of nothing ends each unit
        chars = np.frombuffer(("\0".join(units) + "\0").encode("utf-32-le"), np.uint32)
        begins = np.cumsum(sizes) - sizes
        inner = np.ones(len(chars), bool)
        inner[begins + sizes - 1] = False
        alone = np.flatnonzero(inner)
        at, length, piece = self.edges(np.where(inner, chars, 0))
        start = np.concatenate([alone, at])
        end = np.concatenate([alone + 1, at + length])
        piece = np.concatenate([self.single[chars[alone]], piece])
        offset = end - np.repeat(begins, sizes)[start]
        order = np.argsort(offset, kind="stable")
        start, end, piece, offset = start[order], end[order], piece[order], offset[order]
        last, since = np.full(len(chars) + 1, -1, np.int64), np.full(len(chars) + 1, -1, np.int64)
        heads = np.zeros(len(chars) + 1, bool)
        heads[begins] = True
        cuts = np.searchsorted(offset, np.arange(1, sizes.max() + 1))
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            s, p = start[a:b], piece[a:b]
            ok = heads[s] | self.can_follow(last[s], p)
            last[end[a:b][ok]], since[end[a:b][ok]] = p[ok], s[ok]
        # A unit's end is the next unit's first boundary less one, so no boundary is shared.
        path, here = np.zeros(len(chars) + 1, bool), begins + sizes - 1
        while len(here):
            path[here] = True
            here = since[here]
            here = here[~heads[here]]
        ends = np.flatnonzero(path)
        ids, bounds = last[ends].astype(np.int32), np.searchsorted(ends, np.append(begins, len(chars)), "right")
        out, raw = [], ids.tobytes()
        lacking = set(np.searchsorted(begins, ends[ids < 0], "left").tolist())
        for k, (a, b) in enumerate(zip(bounds.tolist(), bounds[1:].tolist())):
            if k + 1 in lacking or k in lacking:
                out.append(b"".join(
                    ids[x:x + 1].tobytes() if ids[x] >= 0 else
                    self.byte_ids[list(chr(chars[ends[x] - 1]).encode())].tobytes() for x in range(a, b)))
            else:
                out.append(raw[4 * a:4 * b])
        return out


def _with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def _encoder(df: DataFrame, model: PieceModel, text: str, out: str):
    shared, kept = df.sparkSession.sparkContext.broadcast(model), [c for c in df.columns if c != out]

    def run(batches):
        pieces, cache = shared.value, shared.value.coded
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                texts = batch[text].slice(first, 500).to_pylist()
                units = [_UNITS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
                if len(cache) > _CACHED:  # the units met first are the commonest
                    for unit in list(cache)[_CACHED // 2:]:
                        del cache[unit]
                new = list({unit for words in units for unit in words} - cache.keys())
                if new:
                    cache.update(zip(new, pieces.encode_units(new)))
                coded = [b"".join(map(cache.__getitem__, words)) for words in units]
                bounds = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
                mask = pa.array([t is None for t in texts])
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(coded), np.int32)), mask=mask)
                part = batch.slice(first, 500)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), ids], [*kept, out])

    return run


def _texts(ids: pa.ListArray, data: np.ndarray, ends: np.ndarray) -> list[str | None]:
    """The text of each list of ids; piece ``k`` is ``data[ends[k]:ends[k + 1]]``."""
    bounds = ids.offsets.to_numpy()
    flat = ids.values.to_numpy()[bounds[0]:bounds[-1]]
    size = ends[flat + 1] - ends[flat]
    after = np.cumsum(np.r_[0, size])
    text = data[np.arange(after[-1]) + np.repeat(ends[flat] - after[:-1], size)].tobytes()
    cuts = after[bounds - bounds[0]].tolist()
    return [text[a:b].decode("utf-8", "replace")[1:] if known else None
            for a, b, known in zip(cuts, cuts[1:], ids.is_valid().to_pylist())]


def _decoder(df: DataFrame, model: PieceModel, kept: list[str], ids: str, out: str):
    table = np.frombuffer(b"".join(model.bytes), np.uint8), np.cumsum([0, *map(len, model.bytes)])
    shared = df.sparkSession.sparkContext.broadcast(table)

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 100):
                part = batch.slice(first, 100)
                texts = pa.array(_texts(part[ids], *shared.value), pa.string())
                yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), texts], [*kept, out])

    return run


def encode(df: DataFrame, model: PieceModel, text: str = "text", out: str = "ids") -> DataFrame:
    """``df`` with the column ``out``: the piece ids of each text."""
    return df.mapInArrow(_encoder(df, model, text, out), _with(df.drop(out), out, T.ArrayType(T.IntegerType())))


def decode(df: DataFrame, model: PieceModel, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """``df`` with the column ``out``: the text of each row's piece ids."""
    kept = [c for c in df.columns if c != out]
    return df.mapInArrow(_decoder(df, model, kept, ids, out), _with(df.drop(out), out, T.StringType()))


def encode_and_decode(df: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``df`` with ``ids`` and ``decoded``, both made in one pass through Python."""
    coded = _with(df.drop("ids"), "ids", T.ArrayType(T.IntegerType()))
    kept = [c for c in coded.names if c != "decoded"]
    there, back = _encoder(df, model, text, "ids"), _decoder(df, model, kept, "ids", "decoded")
    schema = T.StructType([*(coded[c] for c in kept), T.StructField("decoded", T.StringType())])
    return df.mapInArrow(lambda batches: back(there(batches)), schema)


def encoded_documents(spark, base: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, their number, and whether decoding them gives the text back."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = PieceModel(model_file or default_model())
    decoded = encode_and_decode(documents, model)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))
