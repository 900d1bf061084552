import os

import numpy as np

from dunlin.llm import quality_model as q


def test_separates_the_held_out_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{d}/labels.parquet").toPandas().groupby("doc_id").quality.max()
    scored = q.score_documents(spark, d).toPandas()
    assert len(scored) == spark.read.parquet(f"{d}/documents.parquet").count()
    assert scored.score.between(0, 1).all()
    held = scored[scored.held_out & scored.doc_id.isin(labels.index)]
    truth = held.doc_id.map(labels)
    assert (held.predicted == truth).mean() > 0.97
    assert held.predicted[truth == 1].mean() > 0.98


def test_score_is_the_ratio_of_shrunk_gaussians(spark):
    rng = np.random.default_rng(2)
    rows = [(list(map(float, rng.normal(label, 1 + label, q.SIZE))), label) for label in (0, 1) for _ in range(60)]
    df = spark.createDataFrame(rows + [([0.0] * q.SIZE, None), ([9.0] * q.SIZE, 7)], "stats array<double>, quality int")
    model = q.fit(df, 0.3)
    x = [np.array([s for s, y in rows if y == label]) for label in (0, 1)]
    pooled = np.diag(np.mean([a.var(axis=0) for a in x], axis=0) + 1e-6)
    point, logs = np.zeros(q.SIZE) + 0.4, []
    for a in x:
        cov = 0.7 * np.cov(a.T, bias=True) + 0.3 * pooled
        d = point - a.mean(axis=0)
        logs.append(np.log(0.5) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * d @ np.linalg.solve(cov, d))
    assert np.isclose(model.score(point[None])[0], 1 / (1 + np.exp(logs[0] - logs[1])))


def test_missing_class_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (None, None, None), (1, "a b", "x"), (4, "long " * 50000, "y")],
                                 "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (4, None)], "doc_id long, quality int")
    kept = q.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 4
    assert q.drop_low_quality(docs.limit(0), labels.limit(0)).count() == 0
