import pytest

from dunlin.llm import language_model, line_dedup, mixing, quality_model, simhash, substring_dedup, toxicity

NAMES = ["score", "kept", "gone", "row_a", "row_b", "spans", "marked_text", "epochs", "whole", "root", "stats", "column_3"]
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("step", [
    lambda d, n: quality_model.drop_low_quality(d, n), lambda d, n: toxicity.drop_toxic(d, n),
    lambda d, _: line_dedup.drop_repeated_lines(d), lambda d, _: simhash.drop_near_duplicates(d),
    lambda d, _: substring_dedup.drop_repeated_passages(d), lambda d, _: language_model.score_texts(d),
    lambda d, _: mixing.mix_sources(d)],
    ids=["quality", "toxicity", "lines", "near duplicates", "passages", "scores", "mix"])
def test_columns_of_any_name_come_through(spark, step):
    # Made-up texts that no step has a reason to drop.
    rows = [(i, f"text {i} has its own words: " + " ".join(f"w{i}x{j}" for j in range(30)), "en", "web",
             *[f"{n} {i}" for n in NAMES]) for i in range(12)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", *[f"{c} string" for c in ("text", "lang", "source", *NAMES)]]))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(12)], LABELS)
    out = step(docs, labels)
    assert set(docs.columns) <= set(out.columns) and len(set(out.columns)) == len(out.columns)
    found = {r.doc_id: [r[n] for n in NAMES] for r in out.collect()}
    assert found and all(values == [f"{n} {i}" for n in NAMES] for i, values in found.items())
