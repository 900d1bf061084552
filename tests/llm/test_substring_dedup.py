import random

import pytest

from dunlin.llm import substring_dedup


def slow(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = {}
    for ws in words:
        for i in range(len(ws) - window + 1):
            seen[tuple(ws[i:i + window])] = seen.get(tuple(ws[i:i + window]), 0) + 1
    out = []
    for ws in words:
        gone = {i + j for i in range(len(ws) - window + 1) if seen[tuple(ws[i:i + window])] > 1 for j in range(window)}
        out.append((b" ".join(w for i, w in enumerate(ws) if i not in gone).decode(), len(ws), len(gone)))
    return out


@pytest.mark.parametrize("limit", [5000, 3])
def test_matches_brute_force(spark, limit):
    rng = random.Random(12)
    words = [f"w{i}" for i in range(60)] + ["é", "x\x1fy", "a b", "longer-word"]
    shared = [rng.choices(words, k=rng.randrange(5, 60)) for _ in range(6)]
    # Made-up texts with shared passages, periodic text, copies and blanks.
    texts = [None, "", " \n", "a " * 100, "a b c " * 30, "one two\tthree"]
    for _ in range(120):
        text = []
        for _ in range(rng.randrange(4)):
            text += rng.choices(words, k=rng.randrange(40)) + rng.choice(shared)
        texts.append(rng.choice([" ", "\n"]).join(text))
    texts += texts[10:14]
    for window in (12, 35):
        df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
        got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.drop_repeated_passages(df, window, limit).collect()}
        assert got == dict(enumerate(slow(texts, window)))


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(None, text), (None, text), (1, text + " end")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text, r.n_removed) for r in substring_dedup.drop_repeated_passages(df).collect())
    assert got == [(0, "", 50), (0, "", 50), (1, "end", 50)]
    assert substring_dedup.drop_repeated_passages(df.limit(0)).count() == 0
