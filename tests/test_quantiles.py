import random

import numpy as np

from dunlin.operators import quantiles
from dunlin.operators.quantiles import quantile_table


def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(1)
    rows = []
    for i in range(5000):
        g = rng.choice([None, "a", "b"])
        # Ties (5.0 is frequent), NULL and NaN on purpose.
        v = rng.choice([None, float("nan"), 5.0, 5.0, rng.random() * 100, float(rng.randint(0, 3))])
        rows.append((g, v, float(i)))
    df = spark.createDataFrame(rows, "g string, v double, w double")
    probs = [0.25, 0.5, 0.75, 0.0, 1.0]
    got = {(r.g, r.column_name): (r.n, r.q) for r in quantile_table(df, ["v", "w"], probs, ["g"]).collect()}
    for g in (None, "a", "b"):
        for c, idx in (("v", 1), ("w", 2)):
            vals = np.array([r[idx] for r in rows if r[0] == g and r[idx] is not None and not np.isnan(r[idx])])
            n, q = got[(g, c)]
            assert n == len(vals)
            assert np.allclose(q, np.quantile(vals, probs, method="linear"), rtol=0, atol=1e-9)


def test_small_accuracy_still_exact(spark):
    df = spark.createDataFrame([(float(i % 37),) for i in range(3000)], "x double")
    q = quantile_table(df, ["x"], [0.1, 0.5, 0.9], accuracy=10).first().q
    vals = np.array([float(i % 37) for i in range(3000)])
    assert np.allclose(q, np.quantile(vals, [0.1, 0.5, 0.9]), atol=1e-9)


def test_values_meet_their_brackets_without_a_shuffle(spark):
    df = spark.range(1000).selectExpr("cast(id as double) v", "cast(id % 2 as string) g")
    long = quantiles._long_values(df, ["v"], ["g"])
    brackets = spark.createDataFrame([("0", "v", 0, 0.5, 500, 249.5, 249, 250, 480.0, 520.0)],
                                     "g string, column_name string, i int, prob double, n long, pos double, k_lo long, "
                                     "k_hi long, lo double, hi double")
    found = quantiles._resolve(long, brackets, ["g"])
    assert found.first().value == 499.0
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
