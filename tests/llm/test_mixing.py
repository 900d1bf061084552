import pytest

from dunlin.llm import mixing


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string")


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "3", 1000), ("b", "x", "4", 20), ("b", "x", "5", 30)],
        "domain string, language string, origin string, room long")
    got = {r.origin: r.budget for r in mixing.split_budget(leaves, 200, {("a",): 1, ("b",): 1}).collect()}
    # b can use only 50 of its 100; a gets 150, halved by language; source 2 takes what 1 cannot.
    assert got == pytest.approx({"1": 10, "2": 65, "3": 75, "4": 20, "5": 30})
    got = {r.origin: r.budget for r in mixing.split_budget(leaves, 1e9, {}).collect()}
    assert got == pytest.approx({"1": 10, "2": 1000, "3": 1000, "4": 20, "5": 30})


def test_selection_follows_the_budget(spark):
    rows = [(i, "w " * (1 + i % 7), "en", "src0" if i % 3 else "src11", None) for i in range(3000)]
    df = docs(spark, rows)
    weights = {("web",): 1.0, ("books",): 3.0}
    out = mixing.mix_sources(df, weights, budget_share=0.9, max_epochs=2)
    assert set(df.columns) <= set(out.columns)
    got = out.collect()
    total = sum(len(t.split()) for _, t, *_ in rows)
    supply = {s: sum(len(t.split()) for _, t, _, x, _ in rows if x == s) for s in ("src0", "src11")}
    tokens = {s: sum(r.n_tokens for r in got if r.source == s) for s in supply}
    books = min(0.9 * total * 0.75, 2 * supply["src11"])
    want = {"src11": books, "src0": 0.9 * total - books}
    for s in supply:
        assert want[s] - 8 <= tokens[s] <= want[s] + 1
    assert len({(r.doc_id, r.epoch) for r in got}) == len(got)
    for s in supply:
        whole = int(want[s] // supply[s])
        for epoch in range(whole):
            assert sum(r.source == s and r.epoch == epoch for r in got) == sum(x[3] == s for x in rows)
    again = mixing.mix_sources(df.repartition(7), weights, budget_share=0.9, max_epochs=2).collect()
    assert sorted((r.doc_id, r.epoch) for r in again) == sorted((r.doc_id, r.epoch) for r in got)


def test_nulls_empty_texts_and_empty_table(spark):
    rows = [(1, None, None, None, "x"), (None, "", "de", None, None), (2, "a b", None, "src1", None), (2, "a b", None, "src1", None)]
    got = mixing.mix_sources(docs(spark, rows), {}, 1.0, 1).collect()
    assert sorted((r.doc_id or 0, r.epoch, r.n_tokens) for r in got) == [(0, 0, 0), (1, 0, 0), (2, 0, 2), (2, 0, 2)]
    assert mixing.mix_sources(docs(spark, rows).limit(0)).count() == 0
