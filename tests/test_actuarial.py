from decimal import Decimal

from pyspark.sql import functions as F

from dunlin.functions.dates import policy_year
from dunlin.operators import actuarial as act
from dunlin.plans import pricing


def test_grid_has_274_cells_and_19338_rows(spark):
    grid = act.pricing_grid(spark)
    assert grid.select(*act.CELL).distinct().count() == 274
    assert grid.count() == 19338
    pricing.check_grid(grid)


def _rates(spark, rows):
    schema = ("sex string, ppp int, age_buy int, bpp int, policy_year int, age int, ppp_flag int, "
              "qx decimal(17,12), qx_d decimal(17,12), qx_ci decimal(17,12)")
    return spark.createDataFrame(rows, schema)


def test_survivorship_rounds_each_step(spark):
    d = Decimal
    rows = [("M", 10, 18, 3, t, 17 + t, 1, d(q), d("0"), d("0")) for t, q in [(1, "0.1"), (2, "0.2"), (3, "1")]]
    out = act.life_table(_rates(spark, rows)).orderBy("policy_year").collect()
    assert [r.lx for r in out] == [d("1.000000000000"), d("0.900000000000"), d("0.720000000000")]


def test_multiple_decrement_recurrence(spark):
    d = Decimal
    rows = [("F", 10, 18, 2, 1, 18, 1, d("0.5"), d("0.1"), d("0.05")),
            ("F", 10, 18, 2, 2, 19, 1, d("0.5"), d("0.2"), d("0.1"))]
    out = act.life_table(_rates(spark, rows)).orderBy("policy_year").collect()
    assert [r.lx_d for r in out] == [d("1"), d("0.85")]
    assert [r.dx_d for r in out] == [d("0.1"), d("0.17")]
    assert [r.dx_ci for r in out] == [d("0.05"), d("0.085")]


def test_life_table_laws_on_generated_rates(spark):
    grid = act.pricing_grid(spark).filter("age_buy = 30 and ppp = 20")
    ages = spark.range(0, 106).select(F.col("id").cast("smallint").alias("age"))
    mort = ages.select("age", *[(F.lit(0.001) + F.col("age") / 120.0).cast("decimal(10,8)").alias(c)
                                for c in ("cl1", "cl2")])
    mort = mort.select("age", F.when(F.col("age") == 105, F.lit(1)).otherwise(F.col("cl1")).cast("decimal(10,8)").alias("cl1"),
                       F.when(F.col("age") == 105, F.lit(1)).otherwise(F.col("cl2")).cast("decimal(10,8)").alias("cl2"))
    ill = ages.select("age", *[F.lit(0.002).cast("decimal(10,8)").alias(c) for c in ("male", "female")],
                      *[F.lit(0.3).cast("decimal(10,8)").alias(c) for c in ("k_male", "k_female")])
    life = act.life_table(act.decrement_rates(grid, mort, ill)).orderBy("sex", "policy_year").collect()
    for sex in ("M", "F"):
        rows = [r for r in life if r.sex == sex]
        lx = [r.lx for r in rows]
        assert all(a >= b for a, b in zip(lx, lx[1:]))
        exits = Decimal(0)
        for r in rows:
            assert r.lx_d + exits == Decimal(1)
            exits += r.dx_d + r.dx_ci


def test_surrender_ratio_can_exceed_one(spark):
    rows = [("M", 10, 18, t, None, None, None, None, None, None, None, None) for t in (0, 9, 10)]
    pvs = spark.createDataFrame(rows, "sex string, ppp int, age_buy int, policy_year int, np_ double, pvnp double, "
                                      "pvdb1 double, pvdb2 double, pvdb3 double, pvdb4 double, pvdb5 double, db3 double")
    out = act.cash_value_schedule(pvs).orderBy("policy_year").collect()
    assert [round(r.rt, 6) for r in out] == [0.8, 1.52, 1.0]
    assert all(r.cv_1b == 0.0 for r in out)


def test_policy_year_from_purchase_dates(spark):
    df = spark.createDataFrame([("2020-07-31",), ("2020-08-01",), ("2020-08-15",), ("2021-08-15",)], "buy string")
    day = F.to_date(F.lit("2021-08-01"))
    out = [r.y for r in df.select(policy_year(day, F.to_date("buy")).alias("y")).collect()]
    assert out == [2, 1, 1, 0]


def test_premium_is_proportional_to_sum_assured(spark, sf_small):
    comps = spark.createDataFrame([("M", 10, 18, 0.1, 0.2, 0.3, 20.0, 1.0, 0.5, 0.2, 0.01, 0.01)],
                                  "sex string, ppp int, age_buy int, t11 double, v11 double, w11 double, q11 double, "
                                  "s11 double, x11 double, y11 double, t9 double, v9 double")
    a = act.gross_premium(comps, act.Basis(sa=10000.0)).first().prem
    b = act.gross_premium(comps, act.Basis(sa=20000.0)).first().prem
    assert abs(b - 2 * a) < 1e-9 and a > 0


def test_gross_premium_job_end_to_end(spark, sf_small):
    out = pricing.gross_premium_job(spark, sf_small)
    rows = out.collect()
    assert len(rows) == 274
    assert all(r.prem is not None and r.prem > 0 for r in rows)
    assert out.columns == ["sex", "ppp", "age_buy", "bpp", "sa", "interest_rate", "prem"]


def test_cash_value_base_adds_one_year0_row_per_cell(spark, sf_small):
    t = pricing.build_product_tables(spark, sf_small, with_values=False)
    base = act.cash_value_base(t.factors)
    assert base.count() == t.factors.count() + 274
    assert base.filter("policy_year = 0 and age is null").count() == 274


def test_reserve_nulls_at_the_ends(spark, sf_small):
    t = pricing.shared_product_tables(spark, sf_small)
    rsv = t.rsv_schedule
    last = rsv.groupBy(*act.CELL).agg(F.max("policy_year").alias("policy_year"))
    assert rsv.filter("policy_year = 1 and rsv2_re is not null").count() == 0
    assert rsv.join(last, act.KEY).filter("rsv1_re is not null").count() == 0


def test_premiums_need_the_rate_tables_only_and_follow_them(spark, sf_small, scratch):
    for name in pricing.RATE_TABLES:
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = pricing.gross_premium_job(spark, scratch).agg(F.sum("prem")).first()[0]
    rates = spark.read.parquet(f"{sf_small}/illness_rates.parquet")
    rates.withColumn("male", (F.col("male") * 0.5).cast("decimal(10,8)")).write.mode("overwrite").parquet(
        f"{scratch}/illness_rates.parquet")
    assert pricing.gross_premium_job(spark, scratch).agg(F.sum("prem")).first()[0] < before
