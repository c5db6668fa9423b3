"""The BPE transducer against the reference library, and decoding as an exact round trip."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from channelwise.llm import byte_bpe

NAMES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


@pytest.fixture(scope="module", params=NAMES)
def ranks(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), "rb") as f:
        return byte_bpe.parse_ranks(f.read())


def made_up_texts(ranks):
    """Odd texts, and strings of tokens, of few letters and of random characters."""
    rng = random.Random(3)
    tokens = [t.decode("utf-8", "ignore") for t in ranks]
    texts = ["", " ", "a" * 3000, " \n\n\t  x", "I'll we're 'S", "\x1c\x85   x", "日本語 テキスト 🙂👩‍👩‍👧", "<|endoftext|>", "0123456789 ١٢٣"]
    texts += ["".join(rng.choice(tokens) for _ in range(rng.randrange(1, 30))) for _ in range(500)]
    texts += ["".join(rng.choice("aabeth n") for _ in range(rng.randrange(1, 60))) for _ in range(500)]
    return texts + ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x2FFF), rng.randrange(0x1F300, 0x1FAFF)])) for _ in range(20)) for _ in range(300)]


def test_ids_are_those_of_the_library(ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_bpe.TextEncoder(ranks)
    encoder.transducer.max_states = 20_000  # starts afresh several times
    for text in made_up_texts(ranks):
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode_ordinary(text), text


def test_a_token_leaves_after_bounded_lookahead(ranks):
    """At any place in a long string only a few tokens are still held back."""
    transducer = byte_bpe.Transducer(ranks)
    rng, state = random.Random(5), transducer.start
    for _ in range(8_000):
        _, state = transducer.arc(state, rng.choice(b"aabethn "))
        assert max(len(ids) for ids, _ in transducer.states[state][1]) <= max(map(len, ranks))


def test_decoding_holds_back_unfinished_characters(ranks):
    bytes_of = {i: t for t, i in ranks.items()}
    text = "né 日本 🙂 end"
    single = [ranks[bytes([b])] for b in text.encode()]
    for step in range(1, 9):
        assert "".join(byte_bpe.decoded(single, bytes_of, step)) == text
    assert "".join(byte_bpe.decoded(single[:2], bytes_of, 1)) == "n�"


def test_round_trip_in_spark(spark, ranks):
    path = next(p for n in NAMES if len(byte_bpe.parse_ranks(open(p := os.path.join(os.environ["TOKENIZER_DIR"], n), "rb").read()).keys() ^ ranks.keys()) == 0)
    texts = [*made_up_texts(ranks)[:400], "long text, " * 50_000, None]
    rows = [(None if i == 3 else 2**60 + i, t, "x", [1], "y") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, __other string, token_ids array<int>, decoded string")
    found = byte_bpe.with_text(byte_bpe.with_ids(df, path), path)
    assert sorted(found.columns) == sorted(df.columns)
    assert sorted(((r.doc_id or 0, r.decoded, r.__getitem__("__other")) for r in found.collect())) == sorted((r[0] or 0, r[1] or "", "x") for r in rows)
    assert byte_bpe.with_text(byte_bpe.with_ids(df.limit(0), path), path).collect() == []
    listed = {r.doc_id: r.token_ids for r in byte_bpe.with_ids(df, path).collect()}
    for r in byte_bpe.round_trip(df, path).collect():
        assert r.n_tokens == len(listed[r.doc_id]) and r.ids_sha256 == hashlib.sha256(",".join(map(str, listed[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((rows[3 if r.doc_id is None else r.doc_id - 2**60][1] or "").encode()).hexdigest()
    assert byte_bpe.round_trip(df.limit(0), path).collect() == []
