"""Byte-level encoding against the tokenizer library, and back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from feedworks.llm import byte_bpe

LETTERS = "ab'streveldm  \n\t\x1c\x85 é1²߿՘₏漢字🙂ing　th"


@pytest.fixture(scope="module")
def ranks_file() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, ranks_file):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    rng = random.Random(1)
    texts = [None, "", " ", "<|endoftext|>", "the" * 3000, "a" * 700, "".join(rng.choices("etaoinsr", k=9000)), " " * 99 + "x", "it's"]
    texts += ["".join(rng.choices(LETTERS, k=rng.randint(0, 60))) for _ in range(400)]
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, "made up") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=load_tiktoken_bpe(ranks_file), special_tokens={})
    found = {r["doc_id"]: r for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks_file), ranks_file).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == known.encode_ordinary(text or "")
        assert found[i]["decoded"] == (text or "").encode()
    assert byte_bpe.encode_texts(docs.limit(0), ranks_file).count() == 0


def test_long_decoding_goes_by_halves(ranks_file):
    with open(ranks_file, "rb") as f:
        encoder = byte_bpe.ByteEncoder(f.read(), {})
    ids = np.arange(3 * byte_bpe.DECODED) % 1000
    assert byte_bpe.decode(encoder.tokens, ids) == b"".join(encoder.tokens[i] for i in ids)
