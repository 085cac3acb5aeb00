"""A hashed maximum-entropy language model with class-factored word probabilities.

A word's probability is that of its class given the words before it, times that of
the word within its class. Classes go by how a word ends. A softmax over hashed
features - the previous words and classes, alone, in pairs and with gaps - gives
the class; add-one counts over the training corpus give the word. Every class keeps
room for one unseen word, so all probabilities add up to one.

Learners start each round from the same weights, follow the gradient over their own
documents, and their weights are averaged. The model's tables have a fixed size. Word
counts grow with the corpus: a task holds those of the most frequent words, and the
rest are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.common import held_out, read_table, stored

CLASSES = 48
#: Hashed rows of weights per feature.
FEATURE_ROWS = 4096
FEATURES = 4
ROUNDS = 2
#: Most learners that work at a time; each one's weights take about 3 MB.
LEARNERS = 256
BATCH = 2048
RATE = 0.3
FREQUENT_WORDS = 1 << 17
STEP_WORDS = 1 << 17
#: The end of a text is a token of its own, with a class of its own.
END_HASH, END_SUFFIX = 0, 1 << 16
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def suffixes(found: list[bytes]) -> np.ndarray:
    """The last two bytes of each word as a number, not counting one closing punctuation mark."""
    raw = np.frombuffer(b"   " + b" ".join(found), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) + 1
    ends -= _PUNCTUATION[raw[ends]] & ~_PUNCTUATION[raw[ends - 1]]
    return raw[ends - 1].astype(np.int64) * 256 + raw[ends]


class Tokens:
    """Hash, suffix and place of every token of some texts, each with its end."""

    def __init__(self, texts: list[list[bytes]]):
        self.sizes = np.array([len(t) + 1 for t in texts])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.place = np.arange(self.sizes.sum()) - np.repeat(self.first, self.sizes)
        words = np.ones(len(self.place), bool)
        words[self.first + self.sizes - 1] = False
        self.hashes, self.suffixes = np.full(len(words), END_HASH, np.uint64), np.full(len(words), END_SUFFIX)
        if found := list(chain.from_iterable(texts)):
            self.hashes[words] = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
            self.suffixes[words] = suffixes(found)

    def before(self, values: np.ndarray, steps: int) -> np.ndarray:
        """What stands ``steps`` tokens earlier in the same text; 1 before its start."""
        return np.where(self.place >= steps, np.roll(values, steps), 1).astype(np.uint64)

    def features(self, classes: np.ndarray) -> np.ndarray:
        """Rows of weights for each token: last word, last two classes, and both again with a gap."""
        kinds = classes.astype(np.uint64) + np.uint64(2)
        pair = lambda a, b: self.before(kinds, a) * np.uint64(64) + self.before(kinds, b)
        values = [self.before(self.hashes, 1), pair(1, 2), self.before(self.hashes, 2), pair(3, 4)]
        rows = [((v * _SPREAD) >> np.uint64(40)).astype(np.int64) % FEATURE_ROWS + i * FEATURE_ROWS for i, v in enumerate(values)]
        return np.stack(rows)


def token_steps(texts: pd.Series) -> Iterator[tuple[int, int, Tokens]]:
    start, size, some = 0, 0, []
    for i, text in enumerate(texts):
        some.append((text or "").encode().lower().split())
        size += len(some[-1])
        if size >= STEP_WORDS or i == len(texts) - 1:
            yield start, i + 1, Tokens(some)
            start, size, some = i + 1, 0, []


def class_logs(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log-probability of every class for each token."""
    scores = weights[rows[0]] + weights[-1]
    for more in rows[1:]:
        scores += weights[more]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def learn(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """Follow the gradient of the log-likelihood over one batch, in place; ``seen`` scales each row's steps."""
    slope = np.exp(class_logs(weights, rows))
    slope[np.arange(len(classes)), classes] -= 1
    for some in [*rows, np.full(len(classes), len(weights) - 1)]:
        order = np.argsort(some, kind="stable")
        used, first = np.unique(some[order], return_index=True)
        total = np.add.reduceat(slope[order], first, axis=0)
        seen[used] += (total * total).mean(axis=1)
        weights[used] -= RATE * total / np.sqrt(seen[used] * CLASSES)[:, None]


def word_counts(docs: DataFrame) -> DataFrame:
    """``hash, suffix, uses`` of every distinct token in ``docs(text)``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hashes, kinds = [], []
            for _, _, tokens in token_steps(frame["text"]):
                hashes.append(tokens.hashes), kinds.append(tokens.suffixes)
            if hashes:
                value, first, uses = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
                yield pd.DataFrame({"hash": value.view(np.int64), "suffix": np.concatenate(kinds)[first], "uses": uses})

    return stored(
        docs.select("text").mapInPandas(count, "hash long, suffix int, uses long").groupBy("hash")
        .agg(F.first("suffix").alias("suffix"), F.sum("uses").alias("uses")),
        "word-counts",
    )


def word_classes(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each suffix, log10 of each class' words plus vocabulary plus one, and log of its words.

    The most frequent suffixes have a class each; the others share one.
    """
    rows = counts.groupBy("suffix").agg(F.sum("uses").alias("uses"), F.count("*").alias("words")).collect()
    rows = sorted(rows, key=lambda r: (r["suffix"] != END_SUFFIX, -r["uses"], r["suffix"]))
    classes, sizes, uses = np.full(END_SUFFIX + 1, CLASSES - 1), np.ones(CLASSES), np.ones(CLASSES)
    for i, r in enumerate(rows):
        classes[r["suffix"]] = min(i, CLASSES - 1)
        sizes[classes[r["suffix"]]] += r["uses"] + r["words"]
        uses[classes[r["suffix"]]] += r["uses"]
    return classes, np.log10(sizes), np.log(uses)


def train(docs: DataFrame, classes: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Weights of the class model after ``ROUNDS`` rounds, each over its own share of ``docs(doc_id, text)``.

    Training starts from ``usual``, the classes' scores without any context.
    """
    context = docs.sparkSession.sparkContext
    weights = np.zeros((FEATURES * FEATURE_ROWS + 1, CLASSES), np.float32)
    weights[-1] = usual
    for number in range(ROUNDS):
        shared = context.broadcast((weights, classes))

        def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            weights, classes = shared.value[0].copy(), shared.value[1]
            seen, words = np.full(len(weights), 1e-2, np.float32), 0
            for frame in frames:
                for _, _, tokens in token_steps(frame["text"]):
                    kinds = classes[tokens.suffixes]
                    rows = tokens.features(kinds)
                    for at in range(0, len(kinds), BATCH):
                        learn(weights, seen, rows[:, at : at + BATCH], kinds[at : at + BATCH])
                    words += len(kinds)
            if words:
                # Blocks of rows, so that averaging is spread over tasks as well.
                parts = np.array_split(weights, 64)
                yield pd.DataFrame({"part": range(64), "words": words, "weights": [p.tobytes() for p in parts]})

        def average(frame: pd.DataFrame) -> pd.DataFrame:
            total = sum(n * np.frombuffer(w, np.float32).astype(np.float64) for n, w in zip(frame["words"], frame["weights"]))
            mean = (total / frame["words"].sum()).astype(np.float32)
            return pd.DataFrame({"part": frame["part"][:1], "weights": [mean.tobytes()]})

        mine = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == number).select("text").coalesce(LEARNERS)
        found = mine.mapInPandas(follow, "part int, words long, weights binary").groupBy("part").applyInPandas(average, "part int, weights binary")
        if rows := sorted(found.collect(), key=lambda r: r["part"]):
            weights = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in rows]).reshape(weights.shape)
    return weights


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from ``training`` and score each row of ``docs``.

    Returns ``id_col, n_tokens, n_known, train_tokens, base_score, score``. Both scores
    are log10 probabilities of the text with its end; the base is an add-one unigram
    model. Null texts consist of their end only. Nothing is known if ``training`` is
    empty.
    """
    known = training.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    counts = word_counts(known)
    total = counts.agg(F.coalesce(F.sum("uses"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    classes, sizes, usual = word_classes(counts)
    top = counts.orderBy(F.desc("uses"), "hash").limit(FREQUENT_WORDS).toPandas().sort_values("hash")
    table = (train(known, classes, usual), classes, sizes, top["hash"].to_numpy(np.int64), np.log10(top["uses"].to_numpy(np.float64) + 1))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, classes, sizes, frequent, logs = shared.value
        frequent, logs = np.append(frequent, np.iinfo(np.int64).max), np.append(logs, 0.0)
        for frame in frames:
            for start, stop, tokens in token_steps(frame["text"]):
                kinds, hashes = classes[tokens.suffixes], tokens.hashes.view(np.int64)
                rows, chosen = tokens.features(kinds), np.empty(len(kinds))
                for at in range(0, len(kinds), BATCH):
                    some = slice(at, at + BATCH)
                    chosen[some] = class_logs(weights, rows[:, some])[np.arange(len(kinds[some])), kinds[some]]
                at = np.searchsorted(frequent, hashes)
                found = frequent[at] == hashes
                add = lambda values: np.add.reduceat(values, tokens.first)
                rare = np.split(hashes[~found], np.cumsum(add((~found).astype(np.int64)))[:-1])
                yield pd.DataFrame(
                    {
                        "id": frame["id"][start:stop], "n_tokens": tokens.sizes, "classes": add(chosen / np.log(10) - sizes[kinds]),
                        "known": add(found.astype(np.int64)), "logs": add(np.where(found, logs[at], 0.0)), "rare": rare,
                    }
                )

    schema = T.StructType(
        [T.StructField("id", docs.schema[id_col].dataType)]
        + [T.StructField(n, t) for n, t in (("n_tokens", T.LongType()), ("classes", T.DoubleType()), ("known", T.LongType()), ("logs", T.DoubleType()))]
        + [T.StructField("rare", T.ArrayType(T.LongType()))]
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = stored(texts.mapInPandas(score, schema).withColumn("row", F.monotonically_increasing_id()), "language-scores")
    rare = (
        scored.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "uses"), "hash")
        .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("uses") + 1)).alias("more_logs"))
    )
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total["tokens"] + total["words"] + 1))).alias("base_score"),
        (logs + F.col("classes")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model that learns from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, docs.where(~held_out("doc_id", 7)))
    return scored.select("doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
