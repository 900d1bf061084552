import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from dunlin.llm import bpe

# Made-up texts with odd white space, special tokens, symbols and very long words.
ODD = ["", "a", "  two  spaces ", "it's they'll I'D", "x<|endoftext|>y <|endoftext|>", "\x1c\x1d\x1e\x1f \x85  z",
       "tabs\t\t\nlines\r\n\n ", "日本語テキスト １２３ ½ Ⅷ", "é é ß 🙂👩‍👩‍👧", "a" * 5000, "ab" * 3000 + " " + "the" * 2000,
       "...!!!??? ---", "0123456789" * 20, "​﻿\x00\x07", " " * 300]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equals_the_tokenizers_library(path):
    ours, theirs = bpe.vocabulary(path), Tokenizer.from_file(path)
    rng = random.Random(5)
    letters = "abcdeé ßthein  .,'s\n\t0127<|>"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(500)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert memoryview(ours.encode(text)).cast("i").tolist() == ids


def test_short_and_long_merges_agree(path):
    vocab, rng = bpe.vocabulary(path), random.Random(6)
    for _ in range(500):
        ids = [vocab.of_byte[b] for b in bytes(rng.choices(b"thereinaes", k=rng.randrange(1, 90)))]
        assert vocab.merge_short(list(ids)) == vocab.merge_long(list(ids))


def test_round_trip_in_spark(spark, path):
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, None, "a", "a"])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    back = bpe.decode(bpe.encode(df, path), path).collect()
    assert {r.doc_id: r.decoded for r in back} == {i: t or "" for i, t, _ in rows}
    theirs = Tokenizer.from_file(path)
    for r in bpe.token_digests(df, path).collect():
        ids = theirs.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(theirs.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.token_digests(df.limit(0), path).count() == 0
