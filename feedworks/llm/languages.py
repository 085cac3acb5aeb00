"""The languages of each document, by a mixture model over character n-grams.

Every learned language is a multinomial over hashed n-grams of bytes. A document
is a mixture of languages, word by word: expectation-maximisation estimates the
share of each language from the words' likelihoods. Languages are then dropped,
smallest share first, as long as that costs less likelihood than the penalty for
one more language; the largest remaining share names the document's language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedworks.llm.common import held_out, read_table

BUCKETS = 1 << 15
ROUNDS = 12
UNKNOWN = "und"
#: Bytes of text handled in one numpy step; a longer text is handled alone.
STEP_BYTES = 1 << 20
#: ASCII characters other than letters separate words; A-Z count as a-z.
_LETTERS = np.frombuffer(bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower(), np.uint8)


def hashed_ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all texts in a row: n-gram buckets, whether a word begins there, and the text's number.

    An n-gram is three bytes within a word and the spaces around it.
    """
    coded = [(t or "").encode() for t in texts]
    sizes = np.array([len(c) + 1 for c in coded])
    raw = _LETTERS[np.frombuffer(b" " + b" ".join(coded) + b"  ", np.uint8)]
    a, b, c = (raw[k : k + int(sizes.sum())].astype(np.uint32) for k in range(3))
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = b != 32
    bucket = ((a * np.uint32(0x9E3779B1)) ^ (b * np.uint32(0x85EBCA77)) ^ (c * np.uint32(0xC2B2AE3D))) * np.uint32(0x27D4EB2F)
    return (bucket >> np.uint32(17))[inside].astype(np.int64), (a == 32)[inside], owner[inside]


def _steps(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= STEP_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names and their log-probabilities per n-gram bucket, from all labelled rows."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, rows in frame.groupby("lang"):
                texts = rows["text"].tolist()
                for start, stop in _steps(texts):
                    found = np.bincount(hashed_ngrams(texts[start:stop])[0], minlength=BUCKETS)
                    totals[lang] = totals.get(lang, 0) + found
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used, "uses": total[used]})

    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counted = rows.mapInPandas(count, "lang string, bucket int, uses long").groupBy("lang", "bucket").agg(F.sum("uses").alias("uses"))
    found = counted.toPandas()  # at most one row per language and bucket
    names = sorted(found["lang"].unique())
    uses = np.full((len(names), BUCKETS), 0.5)
    uses[[names.index(x) for x in found["lang"]], found["bucket"]] += found["uses"]
    return names, np.log(uses / uses.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(texts: list[str | None], table: np.ndarray) -> np.ndarray:
    """Share of each language in each text, from ``table`` with a row per bucket; zero for dropped languages and texts without words."""
    languages = table.shape[1]
    shares = np.zeros((len(texts), languages))
    buckets, begins, owner = hashed_ngrams(texts)
    if not len(buckets):
        return shares
    words = np.flatnonzero(begins)
    likely = np.add.reduceat(table[buckets], words, axis=0).astype(np.float64)
    peak = likely.max(axis=1)
    likely = np.exp(likely - peak[:, None])
    present, first, size = np.unique(owner[words], return_index=True, return_counts=True)
    which = np.repeat(np.arange(len(present)), size)

    def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS):
            joint = likely * share[which]
            joint /= joint.sum(axis=1, keepdims=True) + 1e-300
            share = np.add.reduceat(joint, first, axis=0) / size[:, None]
            share /= share.sum(axis=1, keepdims=True) + 1e-300
        fitted = np.log((likely * share[which]).sum(axis=1) + 1e-300)
        return share, np.add.reduceat(fitted, first)

    allowed = np.ones((len(present), languages))
    share, fitted = fit(allowed)
    penalty = np.log(size + 1)
    for _ in range(languages - 1):
        fewer = allowed.copy()
        fewer[np.arange(len(present)), np.where(allowed > 0, share, np.inf).argmin(axis=1)] = 0
        fewer[fewer.sum(axis=1) == 0] = allowed[fewer.sum(axis=1) == 0]
        new_share, new_fitted = fit(fewer)
        better = (new_fitted + penalty >= fitted) & (fewer.sum(axis=1) < allowed.sum(axis=1))
        if not better.any():
            break
        allowed[better], share[better], fitted[better] = fewer[better], new_share[better], new_fitted[better]
    shares[present] = share
    return shares


def identify_languages(docs: DataFrame, names: list[str], model: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, languages`` for each row.

    ``score`` is the share of the predicted language and ``languages`` maps every
    language of the document to its share. A text that is null or has no letters is
    ``und`` with score 0; the first name in order wins a tie.
    """
    # One row per bucket, so that looking up an n-gram reads one place in memory.
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(model.T))

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [t if known else None for t, known in zip(frame["text"], frame["letters"])]
            for start, stop in _steps(texts):
                shares = mixtures(texts[start:stop], shared.value) if names else np.zeros((stop - start, 0))
                sure = shares.max(axis=1, initial=0.0)
                best = shares.argmax(axis=1) if names else np.zeros(stop - start, int)
                yield pd.DataFrame(
                    {
                        "id": frame["id"][start:stop],
                        "lang_pred": [names[b] if s > 0 else UNKNOWN for b, s in zip(best, sure)],
                        "score": np.minimum(sure, 1.0),
                        "languages": [{n: float(x) for n, x in zip(names, row) if x >= 0.01} for row in shares],
                    }
                )

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()), T.StructField("languages", T.MapType(T.StringType(), T.DoubleType())),
        ]
    )
    letters = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), letters.alias("letters"))
    return rows.mapInPandas(predict, schema).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    names, model = learn_languages(docs.where(~held_out("doc_id", 4)))
    found = identify_languages(docs, names, model)
    return found.select("doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score", "languages")
