import os

from pyspark.sql import functions as F
from dunlin.operators import quality as q
from dunlin.sources.files import file_lines, load_delimited
from dunlin.sources.tables import overwrite_month, read_month_table


def test_headerless_tsv_with_schema(spark, scratch):
    path = os.path.join(scratch, "rates.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("1\t0.00100000\t\n2\t\t0.5\n")
    df = load_delimited(spark, path, "age smallint, cl1 decimal(10,8), cl2 decimal(10,8)")
    rows = df.orderBy("age").collect()
    assert [(r.age, r.cl1, r.cl2) for r in rows] == [(1, rows[0].cl1, None), (2, None, rows[1].cl2)]
    assert float(rows[0].cl1) == 0.001 and float(rows[1].cl2) == 0.5


def test_csv_with_header_infers_types_and_keeps_spaces(spark, scratch):
    path = os.path.join(scratch, "leads.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,big,x,flag\n1,3000000000,2.5, Yes\n2,,3.0,"No"\n')
    df = load_delimited(spark, path, sep=",", header=True)
    assert [f.dataType.simpleString() for f in df.schema] == ["int", "bigint", "double", "string"]
    assert [r.flag for r in df.orderBy("id").collect()] == [" Yes", "No"]


def test_lines_are_numbered_in_one_reading(spark, scratch):
    """Files of many splits; blank and repeated lines, no line break at the end, an empty file, a name with a space."""
    texts = {"a b.jsonl": [f"{i % 50}" * (i % 9) for i in range(9000)], "c.jsonl": ["", "", "x"] * 4000 + [""], "d.jsonl": [], "e.jsonl": ["one"]}
    for name, lines in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n" * (name == "c.jsonl"))
    sizes = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in sizes}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        df = file_lines(spark, [os.path.join(scratch, name) for name in texts])
        got = sorted((r.file, r.line_no, r.value) for r in df.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == [(name.replace(" ", "%20"), i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1)]
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan text") == 1 and "ReusedExchange" in final


def test_month_partition_replace(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([("a", "2024-01"), ("b", "2024-02")], "v string, month string")
    overwrite_month(df, path, "2024-01")
    overwrite_month(df, path, "2024-02")
    overwrite_month(df.filter("v = 'zzz'"), path, "2024-01")
    got = sorted((r.v, r.month) for r in read_month_table(spark, path).collect())
    assert got == [("b", "2024-02")]


def test_rekey_modes(spark):
    df = spark.createDataFrame([("a", "b")], "x string, y string")
    keys = {m: q.rekey(df, ["x", "y"], hash_mode=m).first().row_key for m in ("first", "each", "all")}
    assert keys["first"].endswith("_b") and keys["each"].count("_") == 1 and "_" not in keys["all"]
