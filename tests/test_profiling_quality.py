import pytest
from pyspark.sql import functions as F

from dunlin.functions.checks import amount_in_words, id_card_verdict
from dunlin.operators import profiling as pr


def test_iqr_fences_and_outlier(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "id bigint, x double")
    q = pr.quartiles(df, ["x"])["x"]
    assert q[0] == 1.75 and q[2] == 4.75
    out = {r.id: (r.status, r.outlier_columns) for r in pr.iqr_outliers(df, ["x"]).collect()}
    assert out[3] == ("outlier", ["x"]) and out[0] == ("clean", [])
    box = pr.boxplot_stats(df, ["x"]).first()
    assert box.upper_whisker == 3.0 and box.n_outliers == 1


def test_id_card_verdicts(spark):
    # Made-up identity numbers for the test.
    vals = ["990000200001010012", "990000200001010011", "990000200013010012", "990000200001010", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.x for r in df.select(id_card_verdict(F.col("v")).alias("x")).collect()]
    assert got == ["valid", "bad_check", "bad_format", "bad_length", None]


@pytest.mark.parametrize("amount,words", [
    ("71667572899.576", "柒佰壹拾陆亿陆仟柒佰伍拾柒万贰仟捌佰玖拾玖元伍角捌分"),
    ("100000", "壹拾万元整"), ("0", "零元整"), ("-12.05", "负壹拾贰元伍分"), ("100010000", "壹亿零壹万元整"),
    ("10", "壹拾元整")])
def test_amount_in_words(spark, amount, words):
    df = spark.createDataFrame([(amount,)], "a string")
    assert df.select(amount_in_words(F.col("a").cast("decimal(38,6)")).alias("w")).first().w == words


def test_correlation_is_symmetric_and_null_for_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    out = {(r.col_a, r.col_b): (r.n, r.corr) for r in pr.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "b")] == out[("b", "a")] and out[("a", "b")][0] == 3
    assert out[("a", "c")][1] is None and abs(out[("a", "a")][1] - 1.0) < 1e-12


def test_crosstab_fills_missing_pairs(spark):
    df = spark.createDataFrame([("x", 0), ("x", 1), ("y", 0)], "r string, c bigint")
    out = {(r.row_value, r.col_value): (r.n, r.share) for r in pr.crosstab_normalized(df, "r", "c").collect()}
    assert out[("y", "1")] == (0, 0.0) and out[("x", "0")] == (1, 0.5)


