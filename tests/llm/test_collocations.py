"""Collocations against counting every phrase of small made-up texts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa

from feedworks.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def brute_force(rows: list[tuple], min_count: int, max_words: int, top: int) -> set[tuple]:
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    uses, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = tuple(w for w in re.split("[ \t]+", piece) if w)
            n[lang] += len(words)
            uses.update((lang, words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    frequent = {k: f for k, f in uses.items() if f >= min_count and len(k[1]) > 1}
    inside = {
        (lang, words[i:j])
        for (lang, words), f in frequent.items() for i in range(len(words)) for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and f >= frequent[lang, words[i:j]]
    }
    ranked: dict[str, list] = {}
    for (lang, words), a in frequent.items():
        if (lang, words) not in inside:
            parts = [(uses[lang, words[:k]], uses[lang, words[k:]]) for k in range(1, len(words))]
            score, k = min((1000 * a * n[lang] // (l * r), k) for k, (l, r) in enumerate(parts))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), *parts[k]))
    return {
        (lang, place, phrase.decode(), -a, l, r, n[lang], -score)
        for lang, found in ranked.items() for place, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    }


def test_phrases_and_scores(spark):
    rng = random.Random(3)
    words = ["New", "york", "is", "a", "a", "big", "é", "\x1c", "x\x00y", "ÀB"]
    texts = ["".join(w + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in rng.choices(words, k=rng.randint(0, 40))) for _ in range(150)]
    texts += ["new york is a big city! " * 6, "a " * 300, None, "", " \n ", texts[3], texts[3]]
    rows = [(i, t, ("en", "de", None)[i % 3], "p", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    # Small blocks, so that each language and each phrase is spread over many.
    found = collocations.mine_collocations(docs, min_count=4, max_words=5, top=40, block_words=100)
    assert set(map(tuple, found.collect())) == brute_force(rows, 4, 5, 40)
    assert collocations.mine_collocations(docs.limit(0)).count() == 0


def test_pairs_are_shuffled_in_little_room():
    rng = np.random.default_rng(5)
    codes = rng.zipf(1.3, 200_000) % 20_000
    found = [{"part": p, "numbers": collocations._packed((p << 32) + np.arange(5_000))} for p in range(4)]
    block = pa.RecordBatch.from_pylist([{"block": 7, "codes": collocations._packed(codes), "found": found}])
    (merged,) = collocations._pair_blocks(iter([block]), 8)
    parts = merged.column("parts")[0].as_py()
    pairs = Counter()
    for part in parts:
        first, second, uses = (collocations._unpacked(part[c]) for c in ("first", "second", "uses"))
        pairs.update(dict(zip(zip(np.cumsum(first).tolist(), second.tolist()), uses.tolist())))
    numbers = (codes // 5_000 << 32) + codes % 5_000
    assert pairs == Counter(zip(numbers[:-1].tolist(), numbers[1:].tolist()))
    # A row of five numbers for each pair would take 40 bytes.
    assert sum(len(part[c]) for part in parts for c in ("first", "second", "uses")) < 6 * len(pairs)
