import math
import random
from collections import Counter

import pytest

from dunlin.llm import language_model


def slow(texts):
    docs = [(t or "").lower().split() for t in texts]
    pairs = [Counter(zip([None, *ws], ws)) for ws in docs]
    total, words = Counter(), Counter()
    for p, ws in zip(pairs, docs):
        total.update(p)
        words.update(ws)
    starts, size, out = sum(map(bool, docs)), sum(words.values()), []
    for p, ws in zip(pairs, docs):
        score = 0.0
        for (a, b), n in p.items():
            others = total[a, b] - n
            score += n * (math.log(others / (words[a] if a else starts)) if others else math.log(0.4 * words[b] / size))
        out.append(score / len(ws) if ws else None)
    return out


@pytest.mark.parametrize("frequent", [1 << 20, 50, 0])
def test_matches_brute_force(spark, frequent):
    rng = random.Random(13)
    texts = [None, "", " ", "Alone", "the the the", "The cat"]
    texts += [" ".join(rng.choices(["the", "cat", "sat", "on", *map(str, range(200))], k=rng.randrange(80))) for _ in range(200)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, lm_score int")
    got = {r.doc_id: r.lm_score for r in language_model.score_texts(df, frequent=frequent).collect()}
    assert len(got) == len(texts)
    for i, want in enumerate(slow(texts)):
        assert got[i] == (None if want is None else pytest.approx(want))


def test_equal_rows_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, None)], "doc_id long, text string")
    assert sorted(r.n_tokens for r in language_model.score_texts(df).collect()) == [0, 3, 3]
    assert language_model.score_texts(df.limit(0)).count() == 0
