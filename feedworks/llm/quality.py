"""Quality rules for documents: counts of odd text, and closeness to trusted text.

The verdict compares two multinomial models over hashed n-grams, the words, the
pairs of neighbouring words and the two characters that end each word: one of trusted
documents, one of the whole corpus. A document's score is the mean log-likelihood ratio per n-gram, so length does not
matter. Every document is judged by the same threshold, the one that best tells good
from bad among the labelled documents outside the trusted ones. Everything is
DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm.common import WHITE_SPACE, held_out, read_table, stored

BUCKETS = 1 << 18
#: Uses at the usual share of trusted text that each bucket has from the start, so rare n-grams say little.
PRIOR = 16
#: Trusted documents used for the target model, chosen by the hash of their id.
TRUSTED_ROWS = 20_000
#: One good document in so many is kept out of the trusted ones to choose the threshold.
FOLDS = 5
#: Lowest score that is kept if there are no good or no bad documents to choose it by.
THRESHOLD = -0.15
MIN_WORDS = 20
#: A document fails if more than this percentage of its words lies in repeated windows.
MAX_REPEAT_PERCENT = 30
WINDOW = 8
#: Weights are kept in single bytes, in tenths; as sums of whole numbers, scores don't depend on the order of work.
ZERO, STEPS = 64, 10
SYMBOLS = "[#*$%&|<>]"


def _hashes(pieces: str) -> list[Column]:
    """``words`` and ``ends``: hashes of the words in an array and of their last two characters."""
    return [
        F.transform(pieces, lambda w: F.xxhash64(w)).alias("words"),
        F.transform(pieces, lambda w: F.xxhash64(F.substring(w, -2, 2), F.lit(1))).alias("ends"),
    ]


def _ngrams() -> Column:
    """All n-grams of a text with ``words`` and ``ends``; three for each word but the first, which has no pair."""
    later = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    return F.concat("words", F.transform(later, lambda w, i: F.xxhash64(F.get(F.col("words"), i), w)), "ends")


def _bucket(ngram: Column) -> Column:
    return ngram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def trusted_ids(labels: DataFrame, limit: int = TRUSTED_ROWS) -> DataFrame:
    """``doc_id`` of at most ``limit`` documents labelled good and not toxic, without the held-out ones."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    good = good.where(~held_out("doc_id", FOLDS))
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def ngram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> bytes:
    """Per bucket, the log of trusted to corpus probability, in ``STEPS`` of one around ``ZERO``.

    ``trusted`` holds at most ``TRUSTED_ROWS`` ids, hence the broadcast. There are
    ``BUCKETS`` bytes whatever the size of the corpus; they are all ``ZERO`` if no trusted document has a word.
    """
    marked = trusted.select(F.col(trusted.columns[0]).alias("_trusted"))
    hashed = (
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
        .join(F.broadcast(marked), F.col("_id") == F.col("_trusted"), "left")
        .select(
            F.col("_trusted").isNotNull().cast("long").alias("trusted"),
            F.filter(F.split("_text", WHITE_SPACE), lambda w: w != "").alias("pieces"),
        )
        .select("trusted", *_hashes("pieces"))
        .select("trusted", F.explode(_ngrams()).alias("ngram"))
        .select("trusted", _bucket(F.col("ngram")).alias("bucket"))
    )
    counted = hashed.groupBy("bucket").agg(F.count("*").alias("corpus"), F.sum("trusted").alias("target"))
    rows = counted.collect()
    corpus, target = sum(r["corpus"] for r in rows), sum(r["target"] for r in rows)
    levels = bytearray([ZERO]) * BUCKETS
    if target:
        usual = target / corpus
        for r in rows:
            ratio = math.log((r["target"] / usual + PRIOR) / (r["corpus"] + PRIOR))
            levels[r["bucket"]] = min(127, max(1, round(ratio * STEPS) + ZERO))
    return bytes(levels)


def _windows(hashes: str, size: int) -> Column:
    """One hash per run of ``size`` neighbours in an array of hashes."""
    h = F.col(hashes)
    one = lambda x, i: F.when(i <= F.size(h) - size, F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]))
    return F.transform(h, one)


def _repeats(array: str) -> Column:
    return F.size(array) - F.size(F.array_distinct(array))


def measure(
    docs: DataFrame, weights: bytes, id_col: str = "doc_id", text_col: str = "text", label_col: str = "doc_id"
) -> DataFrame:
    """Counts and score of every document; one row per row of ``docs``, other columns are not read.

    ``word_chars`` counts the characters in words, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words inside eight-word
    windows that occur more than once in the text. A null text has no words and
    fails. ``label_id`` is the document's id in the table of labels.
    """
    level = lambda w: F.ascii(F.substring(F.lit(weights), _bucket(w) + 1, F.lit(1)))
    has_word = lambda line: line.rlike("[^\\x20\\x09-\\x0D]")
    hashed = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label_id"), F.coalesce(text_col, F.lit("")).alias("text"))
        # Splitting at every single white-space character counts them, too.
        .select("doc_id", "label_id", "text", F.split("text", "[\\x20\\x09-\\x0D]").alias("pieces"))
        .select(
            "doc_id",
            "label_id",
            (F.length("text") - F.size("pieces") + 1).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.filter(F.split("text", "\n"), has_word).alias("lines"),
            F.filter("pieces", lambda w: w != "").alias("pieces"),
        )
        .select(
            "doc_id", "label_id", "word_chars", "n_symbols", "lines",
            *_hashes("pieces"),
        )
        .select(
            "doc_id", "label_id", "word_chars", "n_symbols", "words",
            F.size("words").cast("long").alias("n_words"),
            _repeats("lines").cast("long").alias("n_dup_lines"),
            F.aggregate(_ngrams(), F.lit(0).cast("long"), lambda a, n: a + level(n)).alias("total"),
            _windows("words", 3).alias("triples"),
        )
        # A repeated window of eight words repeats six triples; few texts get past this.
        .withColumn("windows", F.when(_repeats("triples") >= WINDOW - 2, _windows("words", WINDOW)))
        .drop("triples", "words")
    )
    pairs = F.filter(F.transform("windows", lambda x, i: F.struct(x.alias("h"), i.alias("i"))), lambda e: e["h"].isNotNull())
    ordered = hashed.withColumn("pairs", F.when(_repeats("windows") > 0, F.sort_array(pairs))).drop("windows")
    same = lambda e, j, k: F.coalesce(e["h"] == F.get(F.col("pairs"), j + k)["h"], F.lit(False))
    starts = F.transform(F.filter("pairs", lambda e, j: same(e, j, -1) | same(e, j, 1)), lambda e: e["i"])
    found = ordered.withColumn("starts", F.sort_array(starts)).drop("pairs")
    # Each repeated window adds its words up to the start of the next one.
    following = lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("starts"), k + 1) - s, F.lit(WINDOW)))
    covered = F.aggregate(F.transform("starts", following), F.lit(0), lambda a, n: a + n)
    judged = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    score = F.when(F.col("n_words") > 0, (F.col("total") / (3 * F.col("n_words") - 1) - ZERO) / STEPS).otherwise(0.0)
    verdicts = judged.select(
        F.col("doc_id").alias(id_col), "label_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), score.alias("score"),
    )
    # A filter on the result would otherwise be pushed into the array expressions and multiply them.
    return stored(verdicts, "quality")


def choose_threshold(measured: DataFrame, labels: DataFrame) -> float:
    """The score that best tells held-out good documents from those labelled bad.

    Bad ones are never trusted, so none of them need be held out. Good and bad documents count for the same in all, however many there are of each.
    Only counts per hundredth of a score reach the driver.
    """
    marked = labels.where((F.col("quality") == 0) | (F.expr("coalesce(toxic, 0) = 0") & held_out("doc_id", FOLDS)))
    marked = marked.select(F.col("doc_id").alias("label_id"), (F.col("quality") == 1).cast("long").alias("good"))
    rows = (
        measured.where(~F.col("base_failed")).join(marked.where("good is not null").distinct(), "label_id")
        .groupBy(F.floor(F.col("score") * 100).cast("int").alias("level"))
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        .collect()
    )
    good, bad = sum(r["good"] for r in rows), sum(r["bad"] for r in rows)
    if not good or not bad:
        return THRESHOLD
    levels = {r["level"]: r for r in rows}
    gains, gain = {}, 0
    for level in range(min(levels), max(levels) + 1):
        gains[level] = gain
        if level in levels:
            gain += levels[level]["bad"] * good - levels[level]["good"] * bad
    # In the middle of the gap, if several levels do equally well.
    first = max(gains, key=gains.get)
    last = first
    while gains.get(last + 1) == gains[first]:
        last += 1
    return (first + last) / 200


def assess_corpus(docs: DataFrame, labels: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Fit weights and threshold on ``docs`` and their ``labels``, then judge ``docs`` by ``key_col``.

    With no trusted documents all weights are zero and every document that passes the
    counts is kept.
    """
    measured = measure(docs, ngram_weights(docs, trusted_ids(labels)), id_col=key_col)
    kept = ~F.col("base_failed") & (F.col("score") >= choose_threshold(measured, labels))
    return measured.select(
        key_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "score"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of every document by the production rules."""
    return assess_corpus(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
