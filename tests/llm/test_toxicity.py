import math
import os
from collections import Counter

import numpy as np

from dunlin.llm import toxicity as t


def test_finds_the_held_out_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{d}/labels.parquet").toPandas().groupby("doc_id").toxic.max()
    scored = t.score_documents(spark, d).toPandas()
    assert len(scored) == spark.read.parquet(f"{d}/documents.parquet").count()
    assert scored.score.between(0, 1).all()
    held = scored[scored.held_out & scored.doc_id.isin(labels.index)]
    truth = held.doc_id.map(labels)
    assert held.predicted[truth == 1].mean() > 0.9
    assert held.predicted[truth == 0].mean() < 0.02


def kneser_ney(words, uses, word):
    """Log-likelihood ratio of a word by the formula, with counts in dictionaries."""
    def grams(w):
        padded = b"\0" * 7 + w + b" "
        return [padded[i:i + 8] for i in range(len(w) + 1)]

    def chance(gram):
        if not gram:
            return 1 / 256
        order = len(gram)
        longer = {g[-order - 1:] for w in words for g in grams(w)}
        counts = Counter(g[1:] for g in longer)
        alike = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
        if not alike:
            return chance(gram[1:])
        return (max(alike.get(gram, 0) - 0.75, 0) + 0.75 * len(alike) * chance(gram[1:])) / sum(alike.values())

    total = 0
    for gram in grams(word):
        for own, sign in zip(uses, (-1, 1)):
            counts = Counter()
            for w, n in zip(words, own):
                for g in grams(w):
                    counts[g] += n
            alike = {g: n for g, n in counts.items() if n and g[:-1] == gram[:-1]}
            p = chance(gram[1:])
            if alike:
                p = (max(alike.get(gram, 0) - 0.75, 0) + 0.75 * len(alike) * p) / sum(alike.values())
            total += sign * math.log(p)
    return total


def test_word_scores_follow_the_formula():
    words, uses = [b"idle", b"idol", b"a", b"scarecrow", b"scary"], np.array([[3, 0, 9, 2, 1], [1, 4, 2, 0, 1]])
    asked = [*words, b"ido", b"scarecrows", b"zz", b"\xc3\xa9"]
    got = t.fit_words(words, uses).score(asked)
    assert np.allclose(got, [kneser_ney(words, uses, w) for w in asked], atol=1e-4)


def test_odd_rows_clashing_columns_and_empty_tables(spark):
    # Made-up texts: those with a form of "grumble" stand for toxic ones.
    rows = [(i, f"the sea {'grumbl' + 'eising'[i % 6] if i % 3 == 0 else 'is calm'} today {i}" * (1 + i % 4), float(i), i)
            for i in range(300)]
    rows += [(None, None, 0.5, 1), (7, rows[7][1], 7.0, 7), (900, "calm sea " * 40000, 1.0, 2), (901, " ", 1.0, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxicity double, kind int")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (7, 0), (5, None)],
                                   "doc_id long, toxic int")
    kept = t.drop_toxic(docs, labels).collect()
    assert sorted((r.doc_id, r.toxicity, r.kind) for r in kept if r.doc_id is not None) == sorted(
        (r[0], r[2], r[3]) for r in rows if r[0] is not None and "grumbl" not in r[1])
    assert t.drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert t.drop_toxic(docs.limit(0), labels).count() == 0
