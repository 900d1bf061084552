import os
import re
from collections import Counter

import numpy as np
import pytest

from dunlin.llm import collocations as c

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, max_words=3, least=10, covered=50, top=2000):
    """All collocations of ``(lang, text)`` pairs by counting every phrase in one table."""
    uses, sizes = {}, Counter()
    for lang, text in docs:
        found = uses.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, found in uses.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        gone = {p[i:i + n] for p, around in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * around >= covered * found[p[i:i + n]]}
        rows = []
        for p, a in frequent.items():
            if p not in gone:
                score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_counting_every_phrase(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    got = sorted(map(tuple, c.corpus_collocations(spark, os.path.join(data_root, folder)).collect()))
    assert got == brute_force(docs.select("lang", "text").collect())


@pytest.mark.parametrize(("max_words", "limit"), [(2, 1 << 20), (4, 1 << 20), (4, 50)])
def test_other_lengths_and_tasks_that_count_in_parts(spark, max_words, limit):
    rng = np.random.default_rng(1)
    rows = [("en", " ".join(rng.choice(["Of", "the", "sea,", "a", "é", "it\tis", "x.y"], 200))) for _ in range(30)]
    rows += [(None, None), ("en", ""), ("xx", "one two"), ("und", "hot spot " * 30000), ("und", "hot spot " * 3)]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "lang string, text string, a int, score string")
    counts = {(r.lang, r.phrase): r.uses for r in c.count_phrases(docs, max_words, 5, limit).collect()}
    assert counts["und", "hot spot"] == 30003 and counts["xx", ""] == 2
    got = sorted(map(tuple, c.collocations(docs, max_words, 5, 60, 50).collect()))
    assert got == brute_force(rows, max_words, 5, 60, 50) and got


@pytest.mark.parametrize("small", [1, 4, 1000])
def test_groups_are_all_frequent_beginnings(small):
    rng = np.random.default_rng(2)
    columns = rng.integers(0, 5, (3, 400)).astype(np.uint32)
    columns[2, columns[1] == 0] = 0
    columns, counts = np.unique(columns[:, columns[0] > 0], axis=1, return_counts=True)
    want = Counter()
    for *words, n in zip(*columns.tolist(), counts.tolist()):
        for size in (2, 3):
            if all(words[:size]):
                want[tuple(words[:size])] += n
    got = [(tuple(columns[:n, at].tolist()), weight) for at, n, weight in c.frequent_groups(columns, counts, 4, small)]
    assert sorted(got) == sorted((p, n) for p, n in want.items() if n >= 4)


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
