"""The corpus operators on small made-up rows, against plain restatements of their rules."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from feedworks.llm import (
    boilerplate,
    decontamination,
    language_model,
    languages,
    mixing,
    near_duplicates,
    quality,
    repeated_passages,
    token_files,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position string, found string, word string"


def sentence(rng: random.Random, n: int, syllables: str = "ka lo mi ru te sa no") -> list[str]:
    return ["".join(rng.choices(syllables.split(), k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    shared = sentence(rng, 45)
    texts: list[str | None] = []
    for i in range(60):
        own = sentence(rng, rng.randint(5, 160), "ka lo mi ru te sa no" if i % 3 else "wer sch ung ein ich ße")
        texts.append(" ".join(own[:30] + (shared if i % 5 == 0 else []) + own[30:]))
    texts += [texts[7], texts[7], texts[8] + " extra", None, "", " \t\n ", "12 34", "one two", "x " * 80, "a\nb\nshared line\nc"]
    texts.append(" ".join(sentence(rng, 5000)))
    made = [(i, t, "aa" if i % 3 else "bb", None if i % 11 == 0 else f"s{i % 4}", 0, "p", "f", "w") for i, t in enumerate(texts)]
    return [*made, made[3], (None, texts[1], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_url_rules_choose_the_longest_place(spark):
    urls = [
        "http://a.example.com/en/1", "http://www.example.com/en/1?x", "HTTP://WWW.EXAMPLE.COM/EN/", "https://x.net/es/", "https://x.net#/es/",
        "http://notexample.com/en/", "no scheme", None, "", "http://", "http://casino.example.org/", "http://example.com", "https://x.net/es/",
    ]
    pages = spark.createDataFrame([(i, u, "h", "v") for i, u in enumerate(urls)], "page_id long, url string, host string, verdict string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[2] == ("www.example.com", "/EN/", "com/", "allow")
    assert found[3] == found[12] == ("x.net", "/es/", "net/es/", "block")
    assert found[4] == ("x.net", "", None, "allow")
    assert found[5][2] == "com/"
    assert found[6] == found[7] == found[8] == found[9] == ("", "", None, "allow")
    assert found[10] == ("casino.example.org", "/", None, "block")
    assert found[11] == ("example.com", "", None, "allow")
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_url_rules_cover_categories(spark):
    # Made-up addresses; the last three only contain a blocked word inside another one.
    hosts = ["adult-films.example", "best-poker.example", "adserver.example", "viagra.example", "warez.example", "replica-watches.example"]
    fine = ["essex.example", "adulthood.example", "pokery.example"]
    urls = [(h, f"http://www.{h}/en/1") for h in hosts + fine] + [("path", "http://health.example/viagra-facts"), ("edu", "http://lib.example/adult")]
    pages = spark.createDataFrame(urls, "page_id string, url string")
    assert {r["page_id"] for r in url_filter.judge_urls(pages).collect() if r["verdict"] == "block"} == set(hosts)


def test_mixing_stays_within_a_block_of_the_target(spark, docs, empty):
    sizes, weights = {"a": 400, "b": 300, "c": 90, None: 35}, {"a": 3, "b": 2}
    names = [s for s, n in sizes.items() for _ in range(n)]
    mixed = mixing.mix_sources(spark.createDataFrame(list(enumerate(names)), "doc_id long, source string"), weights, 1, block=5)
    order = [r["source"] for r in mixed.orderBy("position").collect()]
    assert sorted(r["position"] for r in mixed.collect()) == list(range(len(names)))
    assert Counter(order) == Counter(names)
    first_end = 35 * 7 - 5 * 7  # before the last frame of the smallest source
    for name, weight in {"a": 3, "b": 2, "c": 1, None: 1}.items():
        seen = np.cumsum([s == name for s in order[:first_end]])
        assert np.abs(seen - np.arange(1, first_end + 1) * weight / 7).max() < 5
    odd = mixing.mix_sources(docs)
    assert sorted(r["position"] for r in odd.collect()) == list(range(docs.count()))
    assert mixing.mix_sources(empty).count() == 0


def test_near_duplicates_link_what_brute_force_links(docs, rows, empty):
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    prints = {}
    for doc_id, text, *_ in rows:
        prints.setdefault(doc_id, near_duplicates.simhash(text))
    ids = [i for i in prints if i is not None]
    component = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            component[a] = min(component[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 4)
    for r in found:
        if r["doc_id"] is not None:
            assert (r["fingerprint"], r["component_id"]) == (f"{prints[r['doc_id']]:016x}", component[r["doc_id"]])
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("split_bit", [None, 63, 62])
def test_trie_links_equal_brute_force(split_bit):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(900)]
    values = np.unique(np.concatenate([base, rng.choice(base, 900) ^ np.array(flips, np.uint64)]))
    split = 0
    if split_bit is not None:
        values = values[(values >> np.uint64(split_bit + 1)) == 0] if split_bit < 63 else values
        split = int((values < np.uint64(1 << split_bit)).sum())
    labels = near_duplicates.trie_links(values, split, 2, 4)
    pairs = [(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 4]
    if split:
        pairs = [(i, j) for i, j in pairs if (i >= split) != (j >= split)]
    for i, j in pairs:
        assert labels[i] == labels[j] or int((values[i] ^ values[j]) >> np.uint64(32)).bit_count() > 2
    # Nothing is joined that true links don't connect.
    reachable = near_duplicates._labels(len(values), *np.array(pairs).T)
    assert np.array_equal(reachable[labels], reachable)


def test_trie_links_of_distant_nodes_are_none():
    near, far = np.arange(40, dtype=np.uint64), np.arange(40, dtype=np.uint64) + np.uint64(0xFFFF << 48)
    labels = near_duplicates.trie_links(np.concatenate([near, far]), 40, 2, 4)
    assert np.array_equal(labels, np.arange(80))


def test_links_across_many_nodes_equal_brute_force(monkeypatch, spark):
    monkeypatch.setattr(near_duplicates, "NODE_SIZE", 16)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 60, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(700)]
    values = np.unique(np.concatenate([base, rng.choice(base, 700) ^ np.array(flips, np.uint64)]))
    pairs = np.array([(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 4])
    expected = near_duplicates._labels(len(values), *pairs.T)
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    frame = spark.createDataFrame([(v,) for v in place], "fp long")
    links = near_duplicates.fingerprint_links(frame, 4).collect()
    found = near_duplicates._labels(len(values), *np.array([(place[r["node"]], place[r["key"]]) for r in links]).T)
    assert np.array_equal(found, expected)


def test_shingle_hash_known_values():
    assert near_duplicates.simhash(None) == near_duplicates.simhash(" \n") == 0
    assert near_duplicates.simhash("A b") == near_duplicates.simhash("a  B")


def test_benchmark_windows(spark, docs, rows, empty):
    words = [decontamination.split_words(t) for _, t, *_ in rows]
    items = [("i1", " ".join(w.decode() for w in words[2][3:25])), ("i2", "One, TWO!"), (None, "34"), ("i3", None), ("i4", "?!"), ("i2", "one two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = Counter((r["doc_id"], r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"])
                  for r in decontamination.find_contamination(docs, benchmark).collect())
    expected = Counter()
    for (doc_id, *_), found in zip(rows, words):
        hit, names = set(), set()
        for name, text in items:
            item = decontamination.split_words(text)
            for window in [item[i : i + 13] for i in range(max(1, len(item) - 12)) if item]:
                for at in range(len(found) - len(window) + 1):
                    if found[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names |= {name} - {None}
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected[(doc_id, len(found), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(found))] += 1
    assert got == expected
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_contamination(empty, benchmark).count() == 0


def test_benchmark_join_is_exact_with_a_full_filter(monkeypatch, spark, docs, rows):
    benchmark = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows[:7])], "item_id long, text string")
    found = sorted(decontamination.find_contamination(docs, benchmark).collect(), key=str)
    # Every document of the benchmark is hit as a whole and lists itself.
    assert all(r["n_hit"] == r["n_words"] and r["n_items"] for r in found if r["doc_id"] in [d[0] for d in rows[:7]])
    build = decontamination.ShingleFilter.__init__

    def let_all_through(self, shingles):
        build(self, shingles)
        self.bits[:] = 255

    monkeypatch.setattr(decontamination.ShingleFilter, "__init__", let_all_through)
    assert sorted(decontamination.find_contamination(docs, benchmark).collect(), key=str) == found


def test_code_lengths_are_a_full_prefix_code():
    rng = np.random.default_rng(1)
    counts = (rng.pareto(0.7, 3000) * 5 + 1).astype(np.int64)
    bits = token_files.code_lengths(counts, 12)
    assert bits.max() <= 12 and sum(2.0 ** -bits) == 1.0
    assert np.array_equal(token_files.code_lengths(np.array([1, 1, 2, 4])), [3, 3, 2, 1])
    assert np.array_equal(token_files.code_lengths(np.array([9])), [1])


def test_token_files_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    got = token_files.token_digests(docs).collect()
    ids = lambda t: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
    expected = Counter((r[0], len(ids(r[1])), zlib.crc32(ids(r[1]).tobytes())) for r in rows)
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == expected
    place = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == place
        place += r["n_tokens"]
    by_place = [r["doc_id"] for r in sorted(got, key=lambda r: r["start"])]
    assert by_place == sorted(by_place, key=lambda i: -1 if i is None else i)
    assert token_files.token_digests(empty).count() == 0


def test_boilerplate_is_what_many_sites_share(spark, docs, empty):
    # Made-up pages: a footer on five sites, one on four, and a popular line on one site only.
    made = [(i, f"own {i}\n Footer \n\n{'four' if i < 4 else 'x' + str(i)}", f"s{i}") for i in range(5)]
    made += [(10 + i, "only here\nown", "s0") for i in range(9)] + [(30, None, "s1"), (None, "Footer", None)]
    found = {r["doc_id"]: r for r in boilerplate.remove_boilerplate(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()}
    assert found[0]["text"] == "own 0\n\nfour" and found[0]["n_removed"] == 1 and found[0]["n_lines"] == 4
    assert found[10]["text"] == "only here\nown" and found[30]["text"] is None and found[None]["text"] == ""
    assert boilerplate.remove_boilerplate(docs).count() == docs.count()
    assert boilerplate.remove_boilerplate(empty).count() == 0


def test_quality_counts_and_verdict(spark, docs, rows, empty):
    # Made-up junk: every word carries the same sign.
    junk = [(1000 + i, " ".join(w + "&&&" for w in sentence(random.Random(i), 60))) for i in range(20)]
    both = docs.select("doc_id", "text").union(spark.createDataFrame(junk, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 50, 2)] + [(None, 1, 0), (1001, 0, 0)], "doc_id long, quality int, toxic int")
    found = quality.assess_corpus(both, labels).collect()
    texts = dict([*[(r[0], r[1]) for r in rows if r[0] is not None], *junk])
    assert len(found) == len(rows) + len(junk)
    for r in found:
        if r["doc_id"] is None:
            continue
        text = texts[r["doc_id"]] or ""
        words = text.encode().split()
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), len("".join(text.split())), len(repeated))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        if r["doc_id"] >= 1000:
            assert not r["kept"] and r["n_symbols"] == 180
        elif not r["base_failed"]:
            assert r["kept"]
    assert quality.assess_corpus(empty, labels.limit(0)).count() == 0


def test_quality_tells_junk_by_its_words(spark):
    # Made-up junk: its words end like those of good text, only the words themselves differ.
    rng = random.Random(8)
    good = [w + "en" for w in sentence(rng, 300, "ka lo mi ru te")]
    junk = [w + "en" for w in sentence(rng, 300, "sa no pi du ve")]
    made = [(i, " ".join(rng.choices(junk if i % 4 == 0 else good, k=80))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    found = quality.assess_corpus(spark.createDataFrame(made, "doc_id long, text string"), labels).collect()
    assert {r["doc_id"] for r in found if r["kept"]} == {i for i in range(400) if i % 4}


def test_repeated_passages_equal_brute_force(docs, rows, empty):
    split = [(r[0], (r[1] or "").encode().split()) for r in rows]
    windows = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, w in split:
        gone = {i + k for i in range(len(w) - 34) if windows[tuple(w[i : i + 35])] > 1 for k in range(35)}
        expected[(doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())] += 1
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert Counter(tuple(r) for r in got) == expected
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, docs, empty):
    names, model = languages.learn_languages(docs)
    rng = random.Random(99)
    first, second = sentence(rng, 80), sentence(rng, 40, "wer sch ung ein ich ße")
    texts = [" ".join(first), " ".join(second), " ".join(first + second), None, "", "12 ½ !"]
    found = languages.identify_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), names, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["aa", "bb", "aa", "und", "und", "und"]
    assert abs(found[2]["languages"]["bb"] - 1 / 3) < 0.1 and set(found[0]["languages"]) == {"aa"}
    assert all(0 <= r["score"] <= 1 for r in found)
    assert languages.identify_languages(docs, *languages.learn_languages(empty)).where("lang_pred != 'und'").count() == 0


def test_language_model_beats_unigrams_and_adds_up(docs, rows, empty):
    training = docs.where("doc_id % 4 != 1")
    found = language_model.score_documents(docs, training).collect()
    counts = Counter(t for r in rows if r[0] is not None and r[0] % 4 != 1 for t in [*(r[1] or "").encode().lower().split(), None])
    total = sum(counts.values())
    texts = {r[0]: r[1] for r in rows if r[0] is not None}
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            tokens = [*(texts[r["doc_id"]] or "").encode().lower().split(), None]
            base = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(t in counts for t in tokens), total)
            assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    held = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 4 == 1]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert language_model.score_documents(docs, empty).where("n_known > 0").count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, docs, tmp_path):
    import corpus_pipeline

    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    current = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = current
        stage(spark, current, folder).write.parquet(f"{folder}/{number}")
        current = spark.read.parquet(f"{folder}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert current.columns == docs.columns
    assert current.count() == before.count() > 30


def test_each_stage_drops_its_bad_document(spark, tmp_path):
    """Made-up documents: plain ones, one too short, a copy with another id, a row twice, and a benchmark passage."""
    import corpus_pipeline

    rng = random.Random(8)
    texts = [" ".join(sentence(rng, 120)) for _ in range(30)]
    passage = " ".join(sentence(rng, 40))
    rows = [(i, t) for i, t in enumerate(texts)] + [(100, "too short"), (101, texts[4]), (5, texts[5]), (102, texts[0][:200] + " " + passage)]
    folder = str(tmp_path)
    made = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    made.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    current, gone = spark.read.parquet(f"{folder}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        before = Counter(r["doc_id"] for r in current.collect())
        stage(spark, current, folder).write.parquet(f"{folder}/{number}")
        current = spark.read.parquet(f"{folder}/{number}")
        gone.append(sorted((before - Counter(r["doc_id"] for r in current.collect())).elements()))
    assert gone == [[100], [5, 101], [102], []]
    assert corpus_pipeline.run(spark, folder).count() == 30
