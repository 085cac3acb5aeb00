"""Find phrases whose words occur together more often than their parts would by chance.

The relation of all occurrences is mined by sorting and merging, one phrase length after
the other. It is stored in blocks, sorted by piece of text and position. Merging a block
with itself at the next position gives every phrase that is one word longer, as a pair of
phrases that overlap. Blocks count their own pairs, the counts are added up over all
blocks, and pairs that stay below the threshold leave the relation before the next length:
no longer phrase can be frequent if a part of it isn't.

To be added up, a block's phrases are dealt over parts by their hash, and each part of a
block is shuffled as one packed row. A row per phrase would take several times the room.

Words and phrases are compared by themselves or by the numbers given to frequent ones, not by
hashes, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedworks.llm.common import arrow_batches, read_table, slices_by_size, stored

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
NO_LANGUAGE = "und"
#: Words of a block. A block is what a task holds at a time, and its distinct phrases are counted once.
BLOCK_WORDS = 1_000_000
#: Texts handed to Python at a time.
BATCH_TEXTS = 500
#: Every mark that ends a piece becomes a full stop of its own, and a tab becomes a space.
_MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"." * 10 + b" ")

#: Blocks whose phrases a task holds at a time to add up their counts, and the least number of parts.
PART_BLOCKS = 8
MIN_PARTS = 64

_WORD_BLOCKS = "block long, codes binary, words binary, uses binary, languages array<string>, totals array<long>"
_WORD_PARTS = "part long, block long, words binary, uses binary"
_DEALT = pa.list_(
    pa.struct([("part", pa.int64()), ("first", pa.binary()), ("second", pa.binary()), ("uses", pa.binary())])
)
_PAIR_BLOCKS = "block long, codes binary, parts array<struct<part: long, first: binary, second: binary, uses: binary>>"


def _squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from -1 up in little room: the lowest bytes of all numbers come first, then the next ones."""
    return _squeezed((numbers.astype("<i8") + 1).view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(_restored(data), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel() - 1


class _Numbers(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[pa.RecordBatch]:
    """Blocks of word numbers, with the word, language and number of uses behind each number.

    Words stand in a row, and -1 stands wherever a piece ends. Each language has its own numbers.
    Numbers follow the hashes of the words, so that any number of parts are slices of them.
    """
    number = TaskContext.get().partitionId() << 32
    languages: dict[str, _Numbers] = {}
    rows: list[tuple[str, np.ndarray]] = []
    size = 0

    def block() -> pa.RecordBatch:
        begin, words = {}, []
        for language, numbers in languages.items():
            begin[language] = len(words)
            # Words have no spaces or line ends, and quoted languages have neither.
            end = b" " + quote(language, safe="").encode()
            words += [None if w == b"." else w + end for w in numbers]
        kept = np.array([i for i, w in enumerate(words) if w is not None], np.int64)
        kept = kept[np.argsort([crc32(words[i]) for i in kept], kind="stable")]
        final = np.full(len(words), -1)
        final[kept] = np.arange(len(kept))
        codes = np.concatenate([final[c + begin[language]] for language, c in rows])
        totals = dict.fromkeys(languages, 0)
        for language, c in rows:
            totals[language] += int(np.count_nonzero(final[c + begin[language]] >= 0))
        return pa.RecordBatch.from_pylist(
            [{
                "block": number, "codes": _packed(codes), "words": b"\n".join(words[i] for i in kept),
                "uses": _packed(np.bincount(codes[codes >= 0], minlength=len(kept))),
                "languages": list(totals), "totals": list(totals.values()),
            }],
            pa.schema([
                ("block", pa.int64()), ("codes", pa.binary()), ("words", pa.binary()), ("uses", pa.binary()),
                ("languages", pa.list_(pa.string())), ("totals", pa.list_(pa.int64())),
            ]),
        )

    for some in (part for batch in batches for part in slices_by_size(batch, "text")):
        for language, text in zip(some.column("lang").to_pylist(), some.column("text").to_pylist()):
            found = (text or "").encode().lower().translate(_MARKS).replace(b".", b" . ").split(b" ")
            found = [w for w in found if w]
            if found:
                numbers = languages.setdefault(language, _Numbers())
                found.append(b".")
                rows.append((language, np.fromiter(map(numbers.__getitem__, found), np.int32, len(found))))
                size += len(found)
            if size >= block_words:
                yield block()
                number, size = number + 1, 0
                languages.clear(), rows.clear()
    if rows:
        yield block()


def _slices(part: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The parts that occur in a sorted array, with their places."""
    begin = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(begin, [*begin[1:], len(part)]):
        yield int(part[a]), slice(a, b)


def _word_parts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The words of each block, dealt over parts."""
    for batch in batches:
        for row in batch.to_pylist():
            if row["words"]:
                words, uses = row["words"].split(b"\n"), _unpacked(row["uses"])
                part = np.fromiter(map(crc32, words), np.int64, len(words)) * parts >> 32
                rows = [
                    (p, row["block"], _squeezed(b"\n".join(words[s])), _packed(uses[s])) for p, s in _slices(part)
                ]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["part", "block", "words", "uses"])

def _pair_blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Merge each block with itself at the next position.

    ``found`` has, part by part, the numbers of the frequent phrases by their code in the block, and -1
    for the others. The new codes stand for pairs of neighbours, dealt over parts.
    """
    for row in (row for batch in batches for row in batch.to_pylist()):
        numbers = np.concatenate([_unpacked(found["numbers"]) for found in row["found"]])
        kept = numbers >= 0
        dense = np.append(np.where(kept, np.cumsum(kept) - 1, -1), -1)
        codes, numbers = dense[_unpacked(row["codes"])], numbers[kept]
        at = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        pairs, back, uses = np.unique(codes[at] * len(numbers) + codes[at + 1], return_inverse=True, return_counts=True)
        left, right = np.divmod(pairs, max(len(numbers), 1))
        first, second = numbers[left], numbers[right]
        mixed = (first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ second.astype(np.uint64)
        part = ((mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((second, first, part))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        merged = np.full(len(codes), -1)
        merged[at] = place[back]
        part, first, second, uses = part[order], first[order], second[order], uses[order]
        dealt = [
            # Steps between sorted numbers are small.
            {"part": p, "first": _packed(np.diff(first[s], prepend=0)), "second": _packed(second[s]), "uses": _packed(uses[s])}
            for p, s in _slices(part)
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row["block"]]), pa.array([_packed(merged)], pa.binary()), pa.array([dealt], _DEALT)], ["block", "codes", "parts"]
        )


def _counted_words(rows: pa.Table) -> tuple[np.ndarray, list[str], list[str]]:
    """The number of each word of a part's rows, and the languages and words behind the numbers."""
    numbers = _Numbers()
    which = [np.array([numbers[w] for w in _restored(words.as_py()).split(b"\n")]) for words in rows["words"]]
    words, languages = zip(*(w.decode().split(" ") for w in numbers))
    return np.concatenate(which), list(map(unquote, languages)), list(words)


def _counted_pairs(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each pair of a part's rows, and the phrases behind the numbers."""
    first = np.concatenate([np.cumsum(_unpacked(v.as_py())) for v in rows["first"]])
    second = np.concatenate([_unpacked(v.as_py()) for v in rows["second"]])
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.append(True, (np.diff(first) != 0) | (np.diff(second) != 0))
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return which, first[new], second[new]


def _frequent(parts: DataFrame, min_count: int, counted: Callable, kind: str, purpose: str) -> tuple[DataFrame, DataFrame]:
    """The phrases used often enough: ``phrase, first, second, f``, and their places ``block, found``."""

    def add_up(rows: pa.Table) -> pa.Table:
        which, first, second = counted(rows)
        uses = [_unpacked(v.as_py()) for v in rows["uses"]]
        totals = np.bincount(which, np.concatenate(uses)).astype(np.int64)
        part, often = rows["part"][0].as_py(), np.flatnonzero(totals >= min_count)
        numbers = np.full(len(totals), -1)
        numbers[often] = (part << 32) + np.arange(len(often))
        found = [_packed(n) for n in np.split(numbers[which], np.cumsum(list(map(len, uses)))[:-1])]
        blocks = rows["block"].to_pylist()
        if kind == "string":
            first, second = pa.array(first), pa.array(second)
        else:
            first, second = pa.array(first, pa.int64()), pa.array(second, pa.int64())
        columns = [numbers[often], first.take(pa.array(often)), second.take(pa.array(often)), totals[often]]
        # A last row has the part's frequent phrases.
        return pa.table(
            [pa.array([part] * (len(blocks) + 1)), pa.array([*blocks, None], pa.int64()), pa.array([*found, None], pa.binary())]
            + [_lists(len(blocks), pa.array(c)) for c in columns],
            ["part", "block", "numbers", "phrase", "first", "second", "f"],
        )

    schema = f"part long, block long, numbers binary, phrase array<long>, first array<{kind}>, second array<{kind}>, f array<long>"
    # Read from the stored table, as a part that is counted again may number its phrases otherwise.
    rows = stored(parts.groupBy("part").applyInArrow(add_up, schema), purpose)
    phrases = rows.where("block is null").select(F.explode(F.arrays_zip("phrase", "first", "second", "f")).alias("row")).select("row.*")
    places = rows.where("block is not null").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "numbers"))).alias("found")
    )
    return phrases, places


def _lists(empty: int, values: pa.Array) -> pa.Array:
    """``empty`` empty lists and one of all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0] * (empty + 1) + [len(values)], pa.int32()), values)


def frequent_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, text_col: str = "text", lang_col: str = "lang",
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words used ``min_count`` times, and the words per language.

    The first has ``lang, words, phrase, f, longest``: ``longest`` is the count of the most used frequent
    phrase that has this one inside and one word more, or null. The second has ``lang, n``.
    """
    chosen = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    spark = docs.sparkSession
    with arrow_batches(spark, BATCH_TEXTS):
        blocks = stored(
            chosen.mapInArrow(
                lambda batches: _word_blocks(batches, block_words), _WORD_BLOCKS
            ),
            "word-blocks",
            group_rows=1,
        )
    totals = blocks.select(F.explode(F.arrays_zip("languages", "totals")).alias("row")).groupBy(F.col("row.languages").alias("lang")).agg(
        F.sum("row.totals").alias("n")
    )
    # The more blocks there are, the more parts, so that a part stays small.
    parts = max(MIN_PARTS, blocks.count() // PART_BLOCKS)
    with arrow_batches(spark, 16):
        dealt = blocks.select("block", "words", "uses").mapInArrow(lambda batches: _word_parts(batches, parts), _WORD_PARTS)
        frequent, places = _frequent(dealt, min_count, _counted_words, "string", "frequent-words")
    # ``last`` is the last word, which a longer phrase adds to the one before.
    level = stored(
        frequent.select("phrase", F.col("first").alias("lang"), F.col("second").alias("text"), F.col("second").alias("last"), "f"),
        "phrases-1",
    )
    levels = [level]
    for words in range(2, max_words + 1):
        merged = blocks.select("block", "codes").join(places, "block").mapInArrow(lambda batches: _pair_blocks(batches, parts), _PAIR_BLOCKS)
        with arrow_batches(spark, 1):
            blocks = stored(merged, "phrase-blocks", group_rows=1)
        dealt = blocks.select("block", F.explode("parts").alias("row")).select("block", "row.*")
        frequent, places = _frequent(dealt, min_count, _counted_pairs, "long", "frequent-phrases")
        left = level.select(F.col("phrase").alias("first"), "lang", F.col("text").alias("begin"))
        right = level.select(F.col("phrase").alias("second"), "last")
        level = stored(
            frequent.join(left, "first").join(right, "second")
            .select("phrase", "lang", F.concat_ws(" ", "begin", "last").alias("text"), "last", "f", "first", "second"),
            f"phrases-{words}",
        )
        levels.append(level)
    result = None
    for words, level in enumerate(levels, 1):
        part = level.select("phrase", "lang", F.lit(words).alias("words"), "text", "f")
        if words < max_words:
            inside = levels[words].select(F.explode(F.array_distinct(F.array("first", "second"))).alias("phrase"), F.col("f").alias("more"))
            part = part.join(inside.groupBy("phrase").agg(F.max("more").alias("longest")), "phrase", "left")
        else:
            part = part.withColumn("longest", F.lit(None).cast("long"))
        part = part.select("lang", "words", F.col("text").alias("phrase"), "f", "longest")
        result = part if result is None else result.unionByName(part)
    return result, totals


def mine_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP, text_col: str = "text", lang_col: str = "lang",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of each language.

    A phrase used ``a`` times is cut in two parts used ``l`` and ``r`` times, among ``n`` words. Its
    score is a thousand times its count over the one expected by chance, at the cut where that is least.
    Phrases inside a longer one with the same count are left out.

    Marks ``.,;:!?`` and line ends end a piece of text, and no phrase goes beyond it. A null or empty
    text has no words, and a null language is ``und``. Repeated rows count each time.
    """
    phrases, totals = frequent_phrases(docs, min_count, max_words, text_col, lang_col, block_words)
    phrases = stored(phrases, "phrases")
    parts = phrases.where(F.col("words") < max_words)
    split = F.split("phrase", " ")
    cuts = (
        phrases.where("words > 1 and (longest is null or longest < f)")
        .select("lang", "phrase", F.col("f").alias("a"), split.alias("split"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
        .select(
            "lang", "phrase", "a", "cut",
            F.array_join(F.slice("split", F.lit(1), F.col("cut")), " ").alias("begin"),
            F.array_join(F.slice("split", F.col("cut") + 1, F.size("split") - F.col("cut")), " ").alias("rest"),
        )
        .join(parts.select("lang", F.col("phrase").alias("begin"), F.col("f").alias("l")), ["lang", "begin"])
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
        .join(F.broadcast(totals), "lang")  # one row per language
    )
    # Products may need more than 64 bits; decimals hold 38 digits.
    score = F.expr(
        "(cast(a * 1000 as decimal(18,0)) * cast(n as decimal(19,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))"
    )
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")
    )
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (
        best.select("lang", "phrase", "best.*")
        .withColumn("rank", place)
        .where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The most telling phrases of every language in the documents."""
    return mine_collocations(read_table(spark, folder, "documents"))
