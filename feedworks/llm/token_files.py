"""Tokenise documents and keep the token ids in compact, independently readable files.

Ids are written with a canonical Huffman code, built from the counts of the whole
corpus and limited in length so that one table lookup decodes an id. A folder holds

- ``codebook``: ``token_id, bits`` - the code follows from the lengths alone;
- ``blocks``: one row per document, in order, with its ``part`` and its ``offset``
  there, ``n_tokens``, the coded ``payload`` and ``checkpoints``, the bit offset of
  every ``CHECKPOINT``-th id, from where decoding can start.

Both are Parquet tables, so Spark's commit protocol covers lost executors.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.common import read_table, slices_by_size, stored
from feedworks.sources.silver import fresh_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
CHECKPOINT = 256
#: Longest code; a decoding table has two to this power entries.
MAX_CODE_BITS = 20
#: Letters that stay one letter each in lower case.
LETTERS = "A-Za-zÀ-ÖØ-öø-įĲ-ňŊ-ſ"
#: Words whose ids a worker remembers, words encoded as one text, texts encoded in one call, and ids coded or
#: decoded in one numpy step.
REMEMBERED = 1_500_000
TOGETHER = 200
AT_ONCE = 100
STEP_IDS = 1 << 17
#: What the last id of a part ends with, and the parts of a plain word that are encoded by themselves.
PART_END = "</w>"
PARTS = f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^0-9{LETTERS}]+"


class WordTokenizer:
    """Encodes texts word by word and remembers the words.

    The tokenizer drops white space and never joins characters across it, so the ids
    of a text are those of its words in a row. New words of plain characters are encoded
    many at a time, and told apart by the ids that end a part.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already has a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        size = max(*vocabulary.values(), end_id) + 1
        self.kind = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.ends_part = np.zeros(size, bool)
        self.ends_part[[i for token, i in vocabulary.items() if token.endswith(PART_END)]] = True
        self.special = "|".join([f"[^!-~{LETTERS}]", *(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())])
        self.end = pa.scalar(np.array([end_id], self.kind).tobytes(), pa.binary())
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        """The ids of each text in ``kind``, then the end id; a null text is empty."""
        # A mark after a letter is a part of its own, so there are fewer words without it.
        apart = pc.replace_substring_regex(pc.fill_null(texts, ""), f"([{LETTERS}])([.,;:!?])", r"\1 \2")
        split = pc.ascii_split_whitespace(apart)
        found = split.flatten().dictionary_encode()
        if len(self.words) > REMEMBERED:
            self.words, self.ids = self.words[:0], self.ids[:0]
        at = pc.fill_null(pc.index_in(found.dictionary, self.words), -1).to_numpy().copy()
        unseen = at < 0
        at[unseen] = len(self.words) + np.arange(unseen.sum())
        new = found.dictionary.filter(pa.array(unseen))
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self.encode_words(new)])
        ids = self.ids.take(pa.array(at)).take(found.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"")
        return pc.binary_join_element_wise(joined, self.end, b"")

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of each word."""
        odd = pc.match_substring_regex(words, self.special)
        plain = words.filter(pc.invert(odd))
        parts = pc.count_substring_regex(plain, PARTS).to_numpy()
        ids = self._encode([" ".join(plain[i : i + TOGETHER].to_pylist()) for i in range(0, len(plain), TOGETHER)])
        ids = np.concatenate([np.empty(0, self.kind), *ids])
        stops = np.append(0, np.flatnonzero(self.ends_part[ids]) + 1)
        if len(stops) != parts.sum() + 1:  # another vocabulary, with other parts
            return pa.array([i.tobytes() for i in self._encode(words.to_pylist())], pa.binary())
        stops = stops[np.append(0, np.cumsum(parts))] * self.kind.itemsize
        coded = pa.Array.from_buffers(pa.binary(), len(plain), [None, pa.py_buffer(stops.astype(np.int32)), pa.py_buffer(ids)])
        rest = pa.array([i.tobytes() for i in self._encode(words.filter(odd).to_pylist())], pa.binary())
        place = np.empty(len(words), np.int64)
        place[np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(words))
        return pa.concat_arrays([coded, rest]).take(pa.array(place))

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # The tokenizer's results take far more room than the ids, so only some are held at a time.
        steps = (texts[i : i + AT_ONCE] for i in range(0, len(texts), AT_ONCE))
        return [np.array(e.ids, self.kind) for step in steps for e in self.tokenizer.encode_batch_fast(step, add_special_tokens=False)]


_tokenizers: dict[tuple[int, int], WordTokenizer] = {}


def _tokenizer(definition: str, end_id: int) -> WordTokenizer:
    """One tokenizer per worker process, with the words it remembers."""
    key = hash(definition), end_id
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition, end_id)
    return _tokenizers[key]


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Bits per symbol of an optimal prefix code of at most ``limit`` bits, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes longer than {limit} bits")
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = np.asarray(counts, np.int64)[order], np.empty(0, np.int64), []
    for _ in range(limit):
        items = np.concatenate([leaves, packages])
        ranked = np.argsort(items, kind="stable")
        levels.append(np.concatenate([[0], np.cumsum(ranked < n)]))
        packages = items[ranked][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    bits, taken = np.zeros(n, np.int64), 2 * n - 2
    for leaf_count in reversed(levels):
        chosen = leaf_count[taken]
        bits[:chosen] += 1
        taken = 2 * (taken - chosen)
    result = np.empty(n, np.int64)
    result[order] = bits
    return result


class Codebook:
    """Canonical codes for ids: shorter codes first, then smaller ids."""

    def __init__(self, ids: np.ndarray, bits: np.ndarray):
        order = np.lexsort((ids, bits))
        self.ids, lengths = ids[order].astype(np.uint32), bits[order].astype(np.int64)
        self.width = int(lengths.max(initial=1))
        span = 1 << (self.width - lengths)
        size = int(ids.max(initial=0)) + 1
        self.codes, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.codes[self.ids] = (np.cumsum(span) - span) >> (self.width - lengths)
        self.bits[self.ids] = lengths
        self.lengths, self.span = lengths, span

    def encode(self, texts: list[np.ndarray]) -> list[tuple[bytes, list[int]]]:
        """Payload and checkpoints of each array of ids; every payload begins at a byte."""
        counts = np.array([len(t) for t in texts])
        ids, first = np.concatenate(texts), np.cumsum(counts) - counts
        bits = self.bits[ids]
        total = np.concatenate([[0], np.cumsum(bits)])
        size = (total[first + counts] - total[first] + 7) // 8
        begin = np.cumsum(size) - size
        inside = total[:-1] - np.repeat(total[first], counts)
        at = inside + 8 * np.repeat(begin, counts)
        placed = self.codes[ids] << (32 - bits - (at & 7)).astype(np.uint64)
        out = np.zeros(int(size.sum()) + 4, np.uint8)
        for k in range(4):
            part = ((placed >> np.uint64(24 - 8 * k)) & np.uint64(255)).astype(np.float64)
            filled = np.bincount((at >> 3) + k, part, len(out))
            out |= filled.astype(np.uint8)
        return [
            (out[b : b + s].tobytes(), inside[f : f + c : CHECKPOINT].tolist()) for b, s, f, c in zip(begin, size, first, counts)
        ]

    def decode(self, payloads: list[bytes], checkpoints: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
        """The ids again; all stretches between checkpoints advance together."""
        if not hasattr(self, "table"):
            self.table, self.steps = np.repeat(self.ids, self.span), np.repeat(self.lengths, self.span)
        raw = np.frombuffer(b"".join(payloads) + b"\0" * 4, np.uint8).astype(np.uint32)
        ahead = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        sizes = np.array([len(p) for p in payloads])
        lanes = np.array([len(c) for c in checkpoints])
        first = np.cumsum(counts) - counts
        nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.concatenate(checkpoints).astype(np.int64) + 8 * np.repeat(np.cumsum(sizes) - sizes, lanes)
        left = np.minimum(np.repeat(counts, lanes) - nth * CHECKPOINT, CHECKPOINT)
        to = np.repeat(first, lanes) + nth * CHECKPOINT
        order = np.argsort(-left, kind="stable")
        at, left, to = at[order], left[order], to[order]
        out = np.empty(int(counts.sum()), np.uint32)
        active = np.searchsorted(-left, -np.arange(CHECKPOINT), side="left")
        for step in range(int(left.max(initial=0))):
            k = active[step]
            peek = ((ahead[at[:k] >> 3] << (at[:k] & 7).astype(np.uint32)) >> np.uint32(32 - self.width)).astype(np.int64)
            out[to[:k] + step] = self.table[peek]
            at[:k] += self.steps[peek]
        return np.split(out, first[1:])


def _slices(counts: list[int]) -> Iterator[slice]:
    """Runs of rows with about ``STEP_IDS`` ids together."""
    start = total = 0
    for i, n in enumerate(counts):
        total += n
        if total >= STEP_IDS:
            yield slice(start, i + 1)
            start, total = i + 1, 0
    if start < len(counts):
        yield slice(start, len(counts))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text", order_by: list | None = None,
) -> None:
    """Encode every text, append ``end_id``, and write the folder described above.

    Documents stand in the order of ``order_by``, by default that of their id with
    missing ids first. A null text is an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    order_by = [F.col(id_col)] if order_by is None else order_by
    keys = [f"_key{i}" for i in range(len(order_by))]
    chosen = docs.select(F.col(id_col).alias("id"), *[c.alias(k) for c, k in zip(order_by, keys)], F.col(text_col).alias("text"))
    ids_schema = T.StructType([f for f in chosen.schema if f.name != "text"] + [T.StructField("ids", T.BinaryType())])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(definition.value, end_id)
        for batch in batches:
            for some in slices_by_size(batch, "text"):
                columns = [encode(some.column("text")) if n == "text" else some.column(n) for n in some.schema.names]
                yield pa.RecordBatch.from_arrays(columns, ids_schema.names)
                pa.default_memory_pool().release_unused()

    kind = WordTokenizer(definition.value, end_id).kind
    tokens = stored(chosen.mapInArrow(tokenise, ids_schema), "token-ids")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, np.int64)
        for frame in frames:
            for part in _slices([len(i) for i in frame["ids"]]):
                more = np.bincount(np.frombuffer(b"".join(frame["ids"][part]), kind), minlength=len(total))
                more[: len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token_id": used, "uses": total[used]})

    counted = tokens.select("ids").mapInPandas(count, "token_id long, uses long").groupBy("token_id").agg(F.sum("uses").alias("uses"))
    rows = sorted(counted.collect())  # at most one per id of the vocabulary
    ids, uses = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int64)
    bits = code_lengths(uses)
    book = docs.sparkSession.sparkContext.broadcast((ids, bits))
    docs.sparkSession.createDataFrame(
        [(int(i), int(b)) for i, b in zip(ids, bits)], "token_id long, bits long"
    ).coalesce(1).write.parquet(f"{path}/codebook")

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, part, offset = Codebook(*book.value), TaskContext.get().partitionId(), 0
        for frame in frames:
            texts = [np.frombuffer(i, kind) for i in frame["ids"]]
            counts = [len(t) for t in texts]
            for some in _slices(counts):
                coded = codes.encode(texts[some])
                n = np.array(counts[some])
                yield pd.DataFrame(
                    {
                        "id": frame["id"][some], "part": part, "offset": offset + np.cumsum(n) - n, "n_tokens": n,
                        "payload": [c[0] for c in coded], "checkpoints": [c[1] for c in coded],
                    }
                )
                offset += int(n.sum())

    schema = T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType)]
        + [T.StructField(n, T.LongType()) for n in ("part", "offset", "n_tokens")]
        + [T.StructField("payload", T.BinaryType()), T.StructField("checkpoints", T.ArrayType(T.LongType()))]
    )
    tokens.orderBy(*keys).mapInPandas(encode, schema).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids`` per document, decoded from the files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit numbers.
    """
    rows = spark.read.parquet(f"{path}/codebook").collect()
    book = spark.sparkContext.broadcast((np.array([r["token_id"] for r in rows], np.int64), np.array([r["bits"] for r in rows], np.int64)))
    blocks = spark.read.parquet(f"{path}/blocks")

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = Codebook(*book.value)
        for frame in frames:
            for some in _slices(frame["n_tokens"].tolist()):
                part = frame[some]
                ids = codes.decode(list(part["payload"]), list(part["checkpoints"]), part["n_tokens"].to_numpy())
                yield part[["id", "part", "offset", "n_tokens"]].assign(ids=[i.astype("<u4").tobytes() for i in ids])

    schema = T.StructType([blocks.schema[n] for n in ("id", "part", "offset", "n_tokens")] + [T.StructField("ids", T.BinaryType())])
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)  # one row per file
    starts = stored(sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")), "token-starts")
    return (
        blocks.mapInPandas(decode, schema)
        .join(F.broadcast(starts), "part")
        .select("id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids")
    )


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None, order_by: list | None = None) -> DataFrame:
    """Write ``docs`` as token files, read them back, and check-sum each document's ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = fresh_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, os.path.join(folder, TOKENIZER), order_by=order_by)
    return read_token_files(docs.sparkSession, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and check-sum of every document in the corpus' token files."""
    return token_digests(read_table(spark, folder, "documents"))
