import math
import random

from pyspark.sql import functions as F

from dunlin.llm import topk


def slow(rows, k, every):
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (q, a) in enumerate(good):
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for j, (i, b) in enumerate(good) if j != at)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def search(spark, rows, k, every):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    return sorted(map(tuple, topk.top_k(topk.whole_vectors(df), F.col("vec_id") % every == 0, k).collect()))


def test_matches_brute_force_with_ties_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 64)
    rng = random.Random(8)
    rows = [(i, [rng.randrange(-64, 64) / 64 for _ in range(8)]) for i in range(400)]
    common = [0.5] * 8
    rows += [(i, common) for i in range(400, 600)]
    rows += [(600, None), (601, [None] * 8), (602, [math.nan] * 8), (603, [math.inf] * 8), (604, []), (610, [0.25] * 5),
             (None, common), (20, rows[20][1]), (20, rows[20][1]), (30, common), (700, [0.0] * 8), (701, [-1.0] * 8)]
    rng.shuffle(rows)
    assert search(spark, rows, 5, 10) == slow(rows, 5, 10)


def test_fewer_rows_than_k_and_large_components(spark):
    rows = [(0, [1e6, 2.0]), (10, [3e6, -1.0]), (11, [-1e6, 7.0])]
    assert search(spark, rows, 5, 10) == slow(rows, 5, 10)
    assert search(spark, [(0, [1.0])], 5, 10) == []
    assert search(spark, [(1, None)], 5, 10) == []
