import os
import random
import re

import pytest

from dunlin.llm import quality_rules as q

WORD = re.compile("[^\x20\x09-\x0d]+")


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_counts_match_brute_force(spark):
    rng = random.Random(9)
    # Made-up texts with repeats, blank and repeated lines, symbols and unusual white space.
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b a b a b", "x\x1f y z   q\r\n\r\nq", "🙂é|# é|#\né|#"]
    texts += [" ".join(rng.choices(["a", "b", "c", "dd", "e|", "\n", "\n", "\x0b", *"fghijk"], k=rng.randrange(300)))
              for _ in range(300)]
    texts.append("w%d " * 3000 % tuple(range(3000)) * 2)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in q.judge(df).collect()}
    assert got == {i: slow_counts(t) for i, t in enumerate(texts)}
    assert q.judge(df.limit(0)).count() == 0


def test_estimates_the_accuracy_of_rules(spark):
    rng, rows = random.Random(1), []
    for _ in range(4000):
        good = rng.random() < 0.8
        right = [rng.random() < p for p in (0.95, 0.9, 0.8, 0.7)]
        rows.append(tuple(None if rng.random() < 0.2 else int(good == r) for r in right))
    model = q.estimate(spark.createDataFrame(rows, "a int, b int, c int, d int"), list("abcd"))
    assert abs(model.good - 0.8) < 0.06
    assert all(abs(model.on_good[n] - p) < 0.06 for n, p in zip("abcd", (0.95, 0.9, 0.8, 0.7)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_keeps_good_documents_and_drops_bad_ones(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    labels = spark.read.parquet(f"{d}/labels.parquet").select("doc_id", "quality").dropna().distinct()
    rows = q.judge_documents(spark, d).filter("not base_failed").join(labels, "doc_id").toPandas()
    assert rows.kept[rows.quality == 1].mean() > 0.98
    assert rows.kept[rows.quality == 0].mean() < 0.1
