"""Encode texts with a byte-level BPE vocabulary and decode the ids again.

A text is first split by a pattern, and each piece is encoded by itself. Pieces form a
monoid: the tokens of two neighbouring stretches of a piece give those of both. So the
bytes of a piece are the leaves of a tree. Each level joins neighbours of equal length,
for all pieces of a batch at once.

A join only looks at the seam. Two tokens that meet are *settled* if encoding their bytes
gives just these two again. A row of tokens is the encoding of its bytes exactly if all
neighbours are settled: no merge can then be the first to cross from one token to the
next. So a window around the seam is encoded anew, and grows by a token on each side,
until the tokens at both of its ends are settled with those outside. The rest stays as it
is, however long the piece.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.common import read_table, slices_by_size

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts are split into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space. Between another character and one of these a piece always ends.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Pieces and chunks between white space that a worker remembers with their ids.
REMEMBERED = 600_000
#: Texts longer than this are not remembered, so that memory stays bounded.
LONG = 100
#: Ids that one decoding step puts together.
DECODED = 1 << 16
#: Settled pairs are looked up in a table of two to this power entries.
SETTLED_BITS = 20
_NONE = np.int64(1) << 40


def stand_ins() -> dict[int, str]:
    """Characters that two regular-expression libraries class differently, each with one they agree on.

    They follow different versions of Unicode. The pieces must be those that the
    ``tiktoken`` library would split off.
    """
    import tiktoken

    every = "".join(map(chr, [*range(128, 0xD800), *range(0xE000, 0x110000)]))
    found = {}
    for kind, example in ((r"[^\s\p{L}\p{N}]", "§"), (r"\p{L}", "é"), (r"\p{N}", "²")):
        one_by_one = tiktoken.Encoding(
            "classes", pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={}
        )
        theirs = set(bytes(one_by_one.encode_ordinary(every)).decode())
        found |= {ord(c): example for c in theirs.difference(regex.findall(kind, every))}
    return found


@lru_cache(1)
def token_table(ranks: bytes) -> list[bytes]:
    """The bytes of each id."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def decode(tokens: list[bytes], ids: np.ndarray) -> bytes:
    """The bytes of all ids, halves first."""
    if len(ids) <= DECODED:
        return b"".join(map(tokens.__getitem__, ids.tolist()))
    middle = len(ids) // 2
    return decode(tokens, ids[:middle]) + decode(tokens, ids[middle:])


class ByteEncoder:
    """The vocabulary with its merges, and the pieces it has seen."""

    def __init__(self, ranks: bytes, odd: dict[int, str]):
        self.tokens = token_table(ranks)
        self.size = size = len(self.tokens)
        self.ids = {token: rank for rank, token in enumerate(self.tokens) if token}
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.of_byte = np.array([self.ids[bytes([i])] for i in range(256)], np.int64)
        # Any two tokens whose bytes together are a token can merge, and the smallest id goes first.
        merges = sorted(
            (self.ids[t[:i]] * size + self.ids[t[i:]], rank)
            for t, rank in self.ids.items() for i in range(1, len(t)) if t[:i] in self.ids and t[i:] in self.ids
        )
        self.merge_keys = np.array([m[0] for m in merges] + [np.iinfo(np.int64).max])
        self.merge_ids = np.array([m[1] for m in merges] + [0])
        self.settled_keys = np.full(1 << SETTLED_BITS, -1, np.int64)
        self.settled_flags = np.zeros(1 << SETTLED_BITS, bool)
        self.odd, self.odd_chars = odd, frozenset(map(chr, odd))
        self.pattern = regex.compile(PATTERN)
        self.chunks = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
        self.seen: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """The pieces of a text."""
        if text.isascii() or self.odd_chars.isdisjoint(text):
            return self.pattern.findall(text)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(text.translate(self.odd))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        split = [self.chunks.findall(t) for t in texts]
        seen = self.seen
        if len(seen) > REMEMBERED:
            seen.clear()
        chunks = {c: self.split(c) for c in set().union(*split) if c not in seen}
        pieces = [p for p in set().union(*chunks.values()) if p not in seen]
        seen.update(zip(pieces, self.encode_pieces([p.encode() for p in pieces])))
        seen.update((c, b"".join(map(seen.__getitem__, p))) for c, p in chunks.items() if len(p) > 1)
        result = [b"".join(map(seen.__getitem__, s)) for s in split]
        for text in {*pieces, *chunks}:
            if len(text) > LONG:
                del seen[text]
        return result

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece; a piece that is a token is that token."""
        rest = [p for p in pieces if p not in self.ids]
        coded = {}
        if rest:
            ids, counts = self.reduce_tree(rest)
            raw, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
            coded = {p: raw[a:b] for p, a, b in zip(rest, [0, *ends], ends)}
        return [coded[p] if p in coded else self.ids[p].to_bytes(4, "little") for p in pieces]

    def reduce_tree(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` in a row, and how many each piece has."""
        sizes = np.array([len(p) for p in pieces])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        # ``token`` has each id at its first byte, and ``start`` leads from a token's end back to its start.
        token = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        raw, start = token.copy(), np.arange(-1, len(token))
        width = 1
        while (longer := sizes > width).any():
            joins = -(-(sizes[longer] - width) // (2 * width))
            nth = np.arange(joins.sum()) - np.repeat(np.cumsum(joins) - joins, joins)
            seam = np.repeat(starts[longer], joins) + (2 * nth + 1) * width
            self._join(raw, token, start, seam, seam - width, np.minimum(seam + width, np.repeat(ends[longer], joins)))
            width *= 2
        at = np.flatnonzero(token >= 0)
        return token[at], np.searchsorted(at, ends) - np.searchsorted(at, starts)

    def _join(self, raw: np.ndarray, token: np.ndarray, start: np.ndarray, seam: np.ndarray, first: np.ndarray, last: np.ndarray) -> None:
        """Make the tokens of ``[first, seam)`` and ``[seam, last)`` those of ``[first, last)``."""
        low, high = seam, seam
        while True:
            open_ = np.zeros(len(low), bool)
            for edge in (low, high):
                inner = np.flatnonzero((edge > first) & (edge < last))
                at = edge[inner]
                open_[inner[~self.settled(token[start[at]], token[at])]] = True
            if not open_.any():
                return
            low, high, first, last = low[open_], high[open_], first[open_], last[open_]
            low = np.where(low > first, start[low], low)
            high = np.where(high < last, high + self.lengths[token[np.minimum(high, len(token) - 1)]], high)
            sizes = high - low
            window = np.repeat(np.arange(len(low)), sizes)
            place = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[window]
            token[place] = -1
            ids, owner = self.merge(raw[place], window)
            lengths = self.lengths[ids]
            inside = np.cumsum(lengths) - lengths
            at = inside - (np.cumsum(sizes) - sizes)[owner] + low[owner]
            token[at] = ids
            start[at + lengths] = at

    def settled(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the bytes of each two tokens are encoded as just these two."""
        keys = left * self.size + right
        slot = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SETTLED_BITS)).astype(np.int64)
        result, known = self.settled_flags[slot], self.settled_keys[slot] == keys
        if not known.all():
            pairs, back = np.unique(keys[~known], return_inverse=True)
            a, b = np.divmod(pairs, self.size)
            text = b"".join(self.tokens[i] + self.tokens[j] for i, j in zip(a.tolist(), b.tolist()))
            sizes = self.lengths[a] + self.lengths[b]
            ids, owner = self.merge(self.of_byte[np.frombuffer(text, np.uint8)], np.repeat(np.arange(len(pairs)), sizes))
            at = np.searchsorted(owner, np.arange(len(pairs)))
            fits = (np.bincount(owner, minlength=len(pairs)) == 2) & (ids[at] == a)
            result[~known] = fits[back]
            self.settled_keys[slot[~known]], self.settled_flags[slot[~known]] = keys[~known], fits[back]
        return result

    def merge(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the ids of each owner, smallest result first and then leftmost, until none fits."""
        done_ids, done_owner = [], []
        while len(ids):
            keys = ids[:-1] * self.size + ids[1:]
            at = np.searchsorted(self.merge_keys, keys)
            fits = (self.merge_keys[at] == keys) & (owner[:-1] == owner[1:])
            result = np.append(np.where(fits, self.merge_ids[at], _NONE), _NONE)
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            count = np.diff(np.append(begin, len(ids)))
            # The place is part of what is compared, so that the leftmost of equal ones wins.
            best = np.minimum.reduceat(result * len(ids) + np.arange(len(ids)), begin)
            active = best < _NONE * len(ids)
            going = np.repeat(active, count)
            done_ids.append(ids[~going]), done_owner.append(owner[~going])
            ids = ids.copy()
            left = best[active] % len(ids)
            ids[left] = best[active] // len(ids)
            going[left + 1] = False
            ids, owner = ids[going], owner[going]
        if not done_ids:
            return ids, owner
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], owner[order]


_encoders: dict[int, ByteEncoder] = {}


def _encoder(shared) -> ByteEncoder:
    """One encoder per worker process and vocabulary, with what it remembers."""
    ranks, odd = shared.value
    key = hash(ranks)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ByteEncoder(ranks, odd)
    return _encoders[key]


def _share(spark: SparkSession, ranks_file: str):
    with open(ranks_file, "rb") as f:
        return spark.sparkContext.broadcast((f.read(), stand_ins()))


def encode_texts(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, ids`` for each row, ``ids`` being little-endian unsigned 32-bit numbers.

    A null text has no ids, like an empty one. Texts in which names of special tokens
    occur are ordinary texts.
    """
    shared = _share(docs.sparkSession, ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for some in slices_by_size(batch, "text"):
                ids = encoder.encode([t or "" for t in some.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([some.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("ids", T.BinaryType())])
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks_file: str, ids_col: str = "ids", digest: bool = False) -> DataFrame:
    """``encoded`` with the column ``decoded``: the bytes that its ids stand for.

    ``digest`` also adds ``n_tokens`` and ``ids_sha256``, the hash of the decimal ids joined by commas.
    """
    with open(ranks_file, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())
    added = [T.StructField("decoded", T.BinaryType())]
    if digest:
        added += [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType())]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_table(ranks.value)
        for batch in batches:
            for some in slices_by_size(batch, ids_col):
                ids = [np.frombuffer(i or b"", "<u4") for i in some.column(ids_col).to_pylist()]
                columns = [pa.array([decode(tokens, i) for i in ids], pa.binary())]
                if digest:
                    hashes = [hashlib.sha256(",".join(map(str, i.tolist())).encode()).hexdigest() for i in ids]
                    columns += [pa.array(map(len, ids), pa.int64()), pa.array(hashes, pa.string())]
                yield pa.RecordBatch.from_arrays([*some.columns, *columns], [*some.schema.names, *[f.name for f in added]])

    return encoded.mapInArrow(rows, T.StructType([*encoded.schema.fields, *added]))


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Check-sums of every document's ids and of the text decoded from them."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), ranks), ranks, digest=True)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
