"""Pricing, cash values and reserves of a whole-life critical-illness product.

Every series is keyed by a pricing cell ``(sex, ppp, age_buy)`` and a ``policy_year``.
A cell holds at most ``terminal_age - min_age`` years, so every per-cell operation
(window, array fold) works on a bounded group whatever the size of the portfolio.
Windows are all partitioned by the cell, so one shuffle on the cell key serves a whole
stage.  Suffix sums ("over this and later years") are written as running sums over a
descending order, which Spark evaluates in one pass instead of re-scanning a frame that
ends at the partition end for every row.

Notation used in the docstrings: t = policy year, x = attained age = age_buy + t - 1,
u = 1 + interest rate, S(f) = sum of f over years >= t of the cell, S+(f) = sum over
years > t.  Sums skip NULL terms, as SQL sums do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL = ["sex", "ppp", "age_buy"]
KEY = CELL + ["policy_year"]
RATE = "decimal(17,12)"


@dataclass(frozen=True)
class Basis:
    """Product assumptions.  The defaults are the product's own.

    To price many sets of assumptions in one plan, the rates, multipliers, sum assured and care
    age can be columns of a table of scenarios; ``by`` then names the columns of that table.
    They are part of the key of every cell, so all windows and sums keep scenarios apart.
    """

    pricing_rate: float | Column = 0.035
    cash_value_rate: float = 0.055
    sa: float | Column = 10000.0
    terminal_age: int = 106
    mortality_multiplier: int | Column = 1
    disability_multiple: int | Column = 1
    care_ratio: float | Column = 0.1
    care_end_age: int | Column = 75
    terms: tuple[int, ...] = (10, 15, 20, 30)
    sexes: tuple[str, ...] = ("M", "F")
    min_age: int = 18
    max_age: int = 60
    max_end_age: int = 70
    by: tuple[str, ...] = ()

    @property
    def cell(self) -> list[str]:
        """The key of a pricing cell."""
        return [*self.by, *CELL]


DEFAULT_BASIS = Basis()


def _cell_window() -> Window:
    return Window.partitionBy(*CELL)


def _year_window() -> Window:
    return Window.partitionBy(*CELL).orderBy("policy_year")


def _suffix(col: Column, strict: bool = False, cell: list[str] = CELL) -> Column:
    """S(col) (years >= t) or, with ``strict``, S+(col) (years > t) within the cell."""
    w = Window.partitionBy(*cell).orderBy(F.desc("policy_year"))
    w = w.rowsBetween(Window.unboundedPreceding, -1 if strict else Window.currentRow)
    return F.sum(col).over(w)


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def _dbl(name: str) -> Column:
    return F.col(name).cast("double")


# ---------------------------------------------------------------------------------------
# Grid and rates
# ---------------------------------------------------------------------------------------

def pricing_grid(spark: SparkSession, basis: Basis = DEFAULT_BASIS, scenarios: DataFrame | None = None) -> DataFrame:
    """One row per cell and policy year, for each of the ``scenarios`` if given.

    Cells: every sex, every payment term m and purchase age 18 <= age_buy <= min(60, 70 - m).
    Years run from 1 to bpp = terminal_age - age_buy.  ``ppp_flag`` = [t <= m] marks premium
    years and ``bpp_flag`` = [t <= bpp] marks covered years.  The cell list is generated
    from the basis, and years come from a dependent ``sequence``, so no cross product of
    unbounded tables is formed.
    """
    terms = F.array(*[F.lit(int(m)) for m in basis.terms])
    sexes = F.array(*[F.lit(s) for s in basis.sexes])
    cells = (
        (spark.range(1) if scenarios is None else scenarios.select(*basis.by))
        .withColumn("age_buy", F.explode(F.sequence(F.lit(basis.min_age), F.lit(basis.max_age))))
        .withColumn("sex", F.explode(sexes))
        .withColumn("ppp", F.explode(terms))
        .filter(F.col("age_buy") <= F.least(F.lit(basis.max_age), F.lit(basis.max_end_age) - F.col("ppp")))
        .withColumn("bpp", (F.lit(basis.terminal_age) - F.col("age_buy")).cast("int"))
    )
    return (
        cells.withColumn("policy_year", F.explode(F.sequence(F.lit(1), F.col("bpp"))))
        .withColumn("age", (F.col("age_buy") + F.col("policy_year") - 1).cast("int"))
        .withColumn("ppp_flag", (F.col("policy_year") <= F.col("ppp")).cast("int"))
        .withColumn("bpp_flag", (F.col("policy_year") <= F.col("bpp")).cast("int"))
        .select(*basis.cell, "bpp", "policy_year", "age", "ppp_flag", "bpp_flag")
    )


def _r12(c: Column) -> Column:
    """Round half-even to 12 places and store as decimal(17,12)."""
    return F.bround(c, 12).cast(RATE)


def decrement_rates(grid: DataFrame, mortality: DataFrame, illness: DataFrame,
                    basis: Basis = DEFAULT_BASIS) -> DataFrame:
    """Attach death, illness and death-without-illness rates by attained age and sex.

    Men take ``cl1, male, k_male``; women ``cl2, female, k_female``.
    qx = min(rate * multiplier, 1) * bpp_flag; kx = k * bpp_flag; qx_ci = illness * bpp_flag;
    qx_d = (qx - qx_ci at age 105, else qx * (1 - kx)) * bpp_flag.  qx and kx are 0 above
    age 105.  All four are decimal(17,12), rounded half-even.  The rate tables are keyed
    by age, so they are tiny and Spark broadcasts them on its own size check.
    """
    mort = mortality.select(F.col("age").cast("int").alias("age"),
                            F.col("cl1").alias("_q_m"), F.col("cl2").alias("_q_f"))
    ill = illness.select(F.col("age").cast("int").alias("age"),
                         F.col("male").alias("_ci_m"), F.col("female").alias("_ci_f"),
                         F.col("k_male").alias("_k_m"), F.col("k_female").alias("_k_f"))
    male = F.col("sex") == "M"
    flag = F.col("bpp_flag").cast("decimal(1,0)")
    over = F.col("age") > 105
    df = grid.join(mort, "age", "left").join(ill, "age", "left")
    death = F.when(male, F.col("_q_m")).otherwise(F.col("_q_f")) * F.lit(basis.mortality_multiplier)
    qx = F.when(over, F.lit(0)).otherwise(F.when(death > 1, F.lit(1)).otherwise(death) * flag)
    kx = F.when(over, F.lit(0)).otherwise(F.when(male, F.col("_k_m")).otherwise(F.col("_k_f")) * flag)
    qx_ci = F.when(male, F.col("_ci_m")).otherwise(F.col("_ci_f")) * flag
    df = df.withColumns({"qx": _r12(qx), "kx": _r12(kx), "qx_ci": _r12(qx_ci)})
    qx_d = F.when(F.col("age") == 105, F.col("qx") - F.col("qx_ci")).otherwise(
        F.col("qx") * (F.lit(1) - F.col("kx"))) * flag
    df = df.withColumn("qx_d", _r12(qx_d))
    return df.select(*basis.cell, "bpp", "policy_year", "age", "ppp_flag", "bpp_flag",
                     "qx", "kx", "qx_ci", "qx_d")


_LIFE_ROW = (f"struct<policy_year:int,age:int,bpp:int,ppp_flag:int,qx:{RATE},qx_d:{RATE},"
             f"qx_ci:{RATE},lx:{RATE},lx_d:{RATE},dx_d:{RATE},dx_ci:{RATE}>")

# One step of the survivorship and multiple-decrement recurrences.  ``acc`` holds the
# previous year's values; R rounds half-even to 12 places after every multiplication.
#   lx(1) = 1,    lx(t)   = R(lx(t-1) * (1 - qx(t-1)))
#   lx_d(1) = 1,  lx_d(t) = lx_d(t-1) - dx_d(t-1) - dx_ci(t-1)
#   dx_d(t) = R(lx_d(t) * qx_d(t)),   dx_ci(t) = R(lx_d(t) * qx_ci(t))
_LIFE_FOLD = f"""
aggregate(
  rows,
  named_struct('lx', cast(null as {RATE}), 'lxd', cast(null as {RATE}),
               'dxd', cast(null as {RATE}), 'dxci', cast(null as {RATE}),
               'q', cast(null as {RATE}), 'out', cast(array() as array<{_LIFE_ROW}>)),
  (acc, r) -> transform(
      array(named_struct(
        'lx', cast(if(size(acc.out) = 0, 1, bround(acc.lx * (1 - acc.q), 12)) as {RATE}),
        'lxd', cast(if(size(acc.out) = 0, 1, acc.lxd - acc.dxd - acc.dxci) as {RATE}))),
      s -> named_struct(
        'lx', s.lx, 'lxd', s.lxd,
        'dxd', cast(bround(s.lxd * r.qx_d, 12) as {RATE}),
        'dxci', cast(bround(s.lxd * r.qx_ci, 12) as {RATE}),
        'q', r.qx,
        'out', concat(acc.out, array(named_struct(
            'policy_year', r.policy_year, 'age', r.age, 'bpp', r.bpp, 'ppp_flag', r.ppp_flag,
            'qx', r.qx, 'qx_d', r.qx_d, 'qx_ci', r.qx_ci, 'lx', s.lx, 'lx_d', s.lxd,
            'dx_d', cast(bround(s.lxd * r.qx_d, 12) as {RATE}),
            'dx_ci', cast(bround(s.lxd * r.qx_ci, 12) as {RATE}))))))[0]
).out
"""


def life_table(rates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rounded survivorship and multiple-decrement recurrences per cell.

    Each cell's years are gathered into one year-sorted array (bounded by the terminal
    age) and folded with ``aggregate`` in the JVM, rounding at every step exactly as a
    year-by-year calculation does.  ``exp(sum(log))`` or a product aggregate would round
    only once and drift from the stepwise values.
    """
    keys = keys or CELL
    rows = F.struct("policy_year", "age", "bpp", "ppp_flag", "qx", "qx_d", "qx_ci")
    return (
        rates.groupBy(*keys).agg(F.sort_array(F.collect_list(rows)).alias("rows"))
        .select(*keys, F.inline(F.expr(_LIFE_FOLD)))
    )


# ---------------------------------------------------------------------------------------
# Pricing factors and gross premium
# ---------------------------------------------------------------------------------------

def commutation_columns(df: DataFrame, rate: float | Column) -> DataFrame:
    """Discounted exits and survivors at interest ``rate``.

    cx = dx_d / u^(x+1), cx_ = cx * u^0.5, dx = lx / u^x, ci_cx = dx_ci / u^(x+1),
    ci_cx_ = ci_cx * u^0.5, dx_d_ = lx_d / u^x.  (``dx`` and ``dx_d_`` are discounted
    survivors; ``dx_d`` stays the number of deaths.)
    """
    u = 1.0 + rate
    x = F.col("age").cast("double")
    return df.withColumns({
        "cx": F.col("dx_d").cast("double") / F.pow(F.lit(u), x + 1),
        "ci_cx": F.col("dx_ci").cast("double") / F.pow(F.lit(u), x + 1),
        "dx": F.col("lx").cast("double") / F.pow(F.lit(u), x),
        "dx_d_": F.col("lx_d").cast("double") / F.pow(F.lit(u), x),
    }).withColumns({
        "cx_": F.col("cx") * F.lit(u ** 0.5),
        "ci_cx_": F.col("ci_cx") * F.lit(u ** 0.5),
    })


def expense_benefit_factors(life: DataFrame, loadings: DataFrame, basis: Basis = DEFAULT_BASIS,
                            rate: float | None = None) -> DataFrame:
    """Expense loading and the five benefit factors per cell and year.

    expense = loading of the cell's term for year min(t, 6) (r1..r5, then r6_) * ppp_flag;
    db1 = disability multiple * bpp_flag; db2_factor = care ratio if x < care end age;
    db2 = S(dx * db2_factor) / dx (care annuity); db3 = care ratio if x >= care end age;
    db4 = min(ppp, t) (premiums returned on death);
    db5 = coalesce(S+(dx * ppp_flag), 0) / dx * u^0.5 (premium waiver).
    """
    u = 1.0 + (basis.pricing_rate if rate is None else rate)
    load = loadings.select(
        F.col("ppp").cast("int").alias("ppp"),
        F.array(*[F.col(c).cast("double") for c in ("r1", "r2", "r3", "r4", "r5", "r6_")]).alias("_load"))
    df = commutation_columns(life, u - 1.0).join(load, "ppp", "left")
    df = df.withColumn("bpp_flag", (F.col("policy_year") <= F.col("bpp")).cast("int"))
    df = df.withColumns({
        "expense": F.element_at(F.col("_load"), F.least(F.col("policy_year"), F.lit(6)))
        * F.col("ppp_flag"),
        "db1": F.lit(basis.disability_multiple).cast("double") * F.col("bpp_flag"),
        "db2_factor": F.when(F.col("age") < basis.care_end_age, F.lit(basis.care_ratio)).otherwise(F.lit(0.0)),
        "db3": F.when(F.col("age") >= basis.care_end_age, F.lit(basis.care_ratio)).otherwise(F.lit(0.0)),
        "db4": F.least(F.col("ppp"), F.col("policy_year")).cast("double"),
    })
    return df.withColumns({
        "db2": _div(_suffix(F.col("dx") * F.col("db2_factor"), cell=basis.cell), F.col("dx")),
        "db5": _div(F.coalesce(_suffix(F.col("dx") * F.col("ppp_flag"), True, basis.cell), F.lit(0.0)),
                    F.col("dx")) * F.lit(u ** 0.5),
    }).drop("_load")


FACTOR_COLUMNS = ["sex", "ppp", "age_buy", "policy_year", "age", "ppp_flag", "lx", "lx_d", "dx_d",
                  "dx_ci", "cx", "cx_", "dx", "ci_cx", "ci_cx_", "dx_d_", "expense", "db1",
                  "db2_factor", "db2", "db3", "db4", "db5"]

# Stored types of the factor table: rates, lives, discounted columns and factors keep 12
# places, db4 two.
FACTOR_TYPES = {c: RATE for c in ["qx", "qx_d", "qx_ci", "lx", "lx_d", "dx_d", "dx_ci", "cx", "cx_",
                                  "dx", "ci_cx", "ci_cx_", "dx_d_", "expense", "db1", "db2_factor",
                                  "db2", "db3", "db5"]}
FACTOR_TYPES.update({"db4": "decimal(5,2)", "policy_year": "int", "age": "int", "ppp": "int",
                     "age_buy": "int", "bpp": "int", "ppp_flag": "int", "bpp_flag": "int"})


def premium_components(factors: DataFrame, rate: float | Column, min_year: int = 1,
                       cell: list[str] = CELL) -> DataFrame:
    """The nine present-value sums of the gross premium formula, per cell.

    h = 0.5 u^-0.25 in year 1, else 1.  t11 = sum h ci_cx_ db1, v11 = sum h ci_cx_ db2,
    w11 = sum dx db3, q11 = sum dx ppp_flag, s11 = sum dx expense, x11 = sum cx_ db4,
    y11 = sum ci_cx_ db5, t9 = v9 = 0.5 ci_cx_(year 1) u^0.25.  One grouped aggregate with
    partial (map-side) aggregation; the cell key is the grouping key.
    """
    u = 1.0 + rate
    d = _dbl
    h = F.when(F.col("policy_year") == 1, F.lit(0.5 * u ** -0.25)).otherwise(F.lit(1.0))
    first_ci = F.max(F.when(F.col("policy_year") == 1, d("ci_cx_")))
    return (
        factors.filter(F.col("policy_year") >= min_year).groupBy(*cell).agg(
            F.sum(h * d("ci_cx_") * d("db1")).alias("t11"),
            F.sum(h * d("ci_cx_") * d("db2")).alias("v11"),
            F.sum(d("dx") * d("db3")).alias("w11"),
            F.sum(d("dx") * d("ppp_flag")).alias("q11"),
            F.sum(d("dx") * d("expense")).alias("s11"),
            F.sum(d("cx_") * d("db4")).alias("x11"),
            F.sum(d("ci_cx_") * d("db5")).alias("y11"),
            (F.lit(0.5) * first_ci * F.lit(u ** 0.25)).alias("t9"),
        ).withColumn("v9", F.col("t9"))
    )


def gross_premium(components: DataFrame, basis: Basis = DEFAULT_BASIS) -> DataFrame:
    """Level annual gross premium per cell:
    prem = sa (t11 + v11 + w11) / (q11 - t9 - v9 - s11 - x11 - y11), NULL on a zero divisor.
    """
    c = F.col
    prem = _div(F.lit(basis.sa) * (c("t11") + c("v11") + c("w11")),
                c("q11") - c("t9") - c("v9") - c("s11") - c("x11") - c("y11"))
    rate = [] if "interest_rate" in basis.by else [F.lit(basis.pricing_rate).alias("interest_rate")]
    return components.select(
        *basis.cell,
        (F.lit(basis.terminal_age) - c("age_buy")).cast("int").alias("bpp"),
        F.lit(basis.sa).alias("sa"),
        *rate,
        prem.alias("prem"),
    )


# ---------------------------------------------------------------------------------------
# Cash-value basis
# ---------------------------------------------------------------------------------------

CV_BASE_COLUMNS = ["sex", "ppp", "age_buy", "bpp", "policy_year", "age", "ppp_flag", "lx", "lx_d",
                   "dx_d", "dx_ci", "expense", "db1", "db2_factor", "db3", "db4"]


def cash_value_base(factors: DataFrame, basis: Basis = DEFAULT_BASIS) -> DataFrame:
    """The stored factor rows plus one year-0 row per cell whose measures are NULL."""
    rows = factors.select(*[F.col(c) for c in CV_BASE_COLUMNS if c != "bpp"],
                          (F.lit(basis.terminal_age) - F.col("age_buy")).cast("int").alias("bpp"))
    year0 = (factors.select(*CELL).distinct()
             .withColumn("bpp", (F.lit(basis.terminal_age) - F.col("age_buy")).cast("int"))
             .withColumn("policy_year", F.lit(0)))
    return rows.unionByName(year0, allowMissingColumns=True).select(*CV_BASE_COLUMNS)


def cash_value_factors(base: DataFrame, basis: Basis = DEFAULT_BASIS) -> DataFrame:
    """Redo the discounted columns and db2, db5 on the cash-value rate.

    Here db5 = S+(dx ppp_flag) / dx u^0.5 has no coalesce, so it is NULL in the last year.
    Year 0 keeps NULL measures.
    """
    u = 1.0 + basis.cash_value_rate
    df = commutation_columns(base, basis.cash_value_rate)
    return df.withColumns({
        "db2": _div(_suffix(F.col("dx") * F.col("db2_factor")), F.col("dx")),
        "db5": _div(_suffix(F.col("dx") * F.col("ppp_flag"), strict=True), F.col("dx")) * F.lit(u ** 0.5),
    })


def _premiums(premiums: DataFrame, *cols: str) -> DataFrame:
    return premiums.select(F.col("sex"), F.col("ppp").cast("int").alias("ppp"),
                           F.col("age_buy").cast("int").alias("age_buy"), *cols)


def cash_value_premium(cv_factors: DataFrame, premiums: DataFrame,
                       basis: Basis = DEFAULT_BASIS) -> DataFrame:
    """Premium on the cash-value basis, given the gross premium P of the cell:
    prem_cv = (sa (t11 + v11 + w11) + P (t9 + v9 + x11 + y11)) / (q11 - s11).

    Only years >= 1 count.  One row per cell present in both inputs.
    """
    comp = premium_components(cv_factors, basis.cash_value_rate, min_year=1)
    c = F.col
    p = c("prem").cast("double")
    prem_cv = _div(F.lit(basis.sa) * (c("t11") + c("v11") + c("w11")) + p * (c("t9") + c("v9") + c("x11") + c("y11")),
                   c("q11") - c("s11"))
    return (comp.join(_premiums(premiums, "prem"), CELL)
            .select(*CELL, c("prem"), prem_cv.alias("prem_cv")))


def tolerance_reconcile(actual: DataFrame, expected: DataFrame, keys: list[str],
                        actual_col: str, expected_col: str, tol: float = 0.003) -> DataFrame:
    """Rows whose relative difference |actual - expected| / expected exceeds ``tol``.

    Keys present on one side only, a zero or NULL expected value and a NULL actual value
    are left out.
    """
    a = actual.select(*keys, F.col(actual_col).cast("double").alias("actual"))
    e = expected.select(*keys, F.col(expected_col).cast("double").alias("expected"))
    df = a.join(e, keys).withColumn("diff", F.col("actual") - F.col("expected"))
    df = df.withColumn("ratio", _div(F.col("diff"), F.col("expected")))
    return df.filter(F.abs(F.col("ratio")) > tol).select(*keys, "actual", "expected", "diff", "ratio")


def cash_value_present_values(cv_factors: DataFrame, premiums: DataFrame, cv_premiums: DataFrame,
                              basis: Basis = DEFAULT_BASIS) -> DataFrame:
    """Net premium and present values on the cash-value basis (P = supplied premium,
    prem_cv = the cell's cash-value premium).

    np_ = (ppp_flag - expense) prem_cv; pvnp = prem_cv S(dx (ppp_flag - expense)) / dx;
    pvdbk = sa S(ci_cx_ dbk) / dx (k = 1, 2) except in year 1, where it is
    (sa S+(ci_cx_ dbk) + 0.5 ci_cx_ (P u^0.25 + sa dbk u^-0.25)) / dx;
    pvdb3 = sa S(dx db3) / dx; pvdb4 = P S(cx_ db4) / dx; pvdb5 = P S(ci_cx_ db5) / dx.
    Year 0 keeps its row with NULL measures.
    """
    u = 1.0 + basis.cash_value_rate
    sa = F.lit(basis.sa)
    c = F.col
    df = (cv_factors.join(_premiums(premiums, c("prem").cast("double").alias("_P")), CELL)
          .join(_premiums(cv_premiums, c("prem_cv").cast("double").alias("_pcv")), CELL))
    net = c("ppp_flag") - c("expense")

    def pv_ci(k: str) -> Column:
        first = (sa * _suffix(c("ci_cx_") * c(k), strict=True)
                 + F.lit(0.5) * c("ci_cx_") * (c("_P") * F.lit(u ** 0.25) + sa * c(k) * F.lit(u ** -0.25)))
        return _div(F.when(c("policy_year") == 1, first).otherwise(sa * _suffix(c("ci_cx_") * c(k))), c("dx"))

    return df.select(
        *KEY,
        (net * c("_pcv")).alias("np_"),
        (c("_pcv") * _div(_suffix(c("dx") * net), c("dx"))).alias("pvnp"),
        pv_ci("db1").alias("pvdb1"),
        pv_ci("db2").alias("pvdb2"),
        _div(sa * _suffix(c("dx") * c("db3")), c("dx")).alias("pvdb3"),
        _div(c("_P") * _suffix(c("cx_") * c("db4")), c("dx")).alias("pvdb4"),
        _div(c("_P") * _suffix(c("ci_cx_") * c("db5")), c("dx")).alias("pvdb5"),
        c("db3"),
    )


def cash_value_schedule(pvs: DataFrame, basis: Basis = DEFAULT_BASIS, slope: float = 0.8) -> DataFrame:
    """Cash values per cell and year, year 0 included.

    B = pvdb1 + ... + pvdb5; c = min(20, ppp); pvr = NULL in year 0, else lead(B - pvnp);
    rt = 1 if ppp = 1 or t >= c, else 0.8 + slope t / c (it can exceed 1, as the product
    defines it); np = np_ lag(rt); sur_ben = db3 sa; cv_1b = rt greatest(pvr - lead(sur_ben), 0)
    (NULL arguments ignored); cv_1a = cv_1b + lead(sur_ben); cv_2 = (np + lag(cv_1b) + cv_1a) / 2.
    """
    c = F.col
    w = _year_window()
    big_b = c("pvdb1") + c("pvdb2") + c("pvdb3") + c("pvdb4") + c("pvdb5")
    cap = F.least(F.lit(20), c("ppp"))
    df = pvs.withColumns({
        "pvr": F.when(c("policy_year") == 0, F.lit(None).cast("double")).otherwise(F.lead(big_b - c("pvnp")).over(w)),
        "rt": F.when((c("ppp") == 1) | (c("policy_year") >= cap), F.lit(1.0))
        .otherwise(F.lit(0.8) + F.lit(slope) * c("policy_year") / cap),
        "sur_ben": c("db3") * F.lit(basis.sa),
    })
    df = df.withColumns({
        "np": c("np_") * F.lag("rt").over(w),
        "cv_1b": c("rt") * F.greatest(c("pvr") - F.lead("sur_ben").over(w), F.lit(0.0)),
    })
    df = df.withColumn("cv_1a", c("cv_1b") + F.lead("sur_ben").over(w))
    df = df.withColumn("cv_2", (c("np") + F.lag("cv_1b").over(w) + c("cv_1a")) / 2)
    return df.select(*KEY, "pvr", "rt", "np", "sur_ben", "cv_1a", "cv_1b", "cv_2")


# ---------------------------------------------------------------------------------------
# Reserve basis
# ---------------------------------------------------------------------------------------

def reserve_present_values(factors: DataFrame, premiums: DataFrame,
                           basis: Basis = DEFAULT_BASIS) -> DataFrame:
    """Benefits in money and their present values on the pricing rate.

    b1 = sa db1 and b2 = sa db2, except in year 1 where bk = 0.5 (sa dbk u^-0.25 + P u^0.25);
    b3 = sa db3; b4 = P db4; b5 = P db5.  pvdbk = S(ci_cx_ bk) / dx for k = 1, 2, 5;
    pvdb3 = S(dx b3) / dx; pvdb4 = S(cx_ b4) / dx.  Cells without a premium drop.
    """
    u = 1.0 + basis.pricing_rate
    sa = F.lit(basis.sa)
    c = F.col
    d = _dbl
    df = factors.join(_premiums(premiums, c("prem").cast("double").alias("_P")), CELL)

    def year1(k: str) -> Column:
        return F.when(c("policy_year") == 1,
                      F.lit(0.5) * (sa * d(k) * F.lit(u ** -0.25) + c("_P") * F.lit(u ** 0.25))
                      ).otherwise(sa * d(k))

    df = df.withColumns({"b1": year1("db1"), "b2": year1("db2"), "b3": sa * d("db3"),
                         "b4": c("_P") * d("db4"), "b5": c("_P") * d("db5")})
    dx = d("dx")
    return df.withColumns({
        "pvdb1": _div(_suffix(d("ci_cx_") * c("b1")), dx),
        "pvdb2": _div(_suffix(d("ci_cx_") * c("b2")), dx),
        "pvdb3": _div(_suffix(dx * c("b3")), dx),
        "pvdb4": _div(_suffix(d("cx_") * c("b4")), dx),
        "pvdb5": _div(_suffix(d("ci_cx_") * c("b5")), dx),
    })


def modified_net_premium(rpv: DataFrame) -> DataFrame:
    """Modified net premiums on the reserve basis (subscript 1 = the cell's year-1 value).

    B = pvdb1 + ... + pvdb5; prem_rsv = B1 dx1 / sum(dx ppp_flag);
    alpha = prem_rsv if ppp = 1, else ((b1 + b2 + b5) ci_cx_ + b3 dx + b4 cx_) / dx in year 1;
    beta = 0 if ppp = 1, else prem_rsv + (prem_rsv - alpha) dx1 / sum over t >= 2 of dx ppp_flag;
    np_ = (alpha in year 1, else least(P, beta)) ppp_flag; pvnp = S(dx np_) / dx.
    """
    c = F.col
    d = _dbl
    cw = _cell_window()
    year1 = c("policy_year") == 1
    big_b = c("pvdb1") + c("pvdb2") + c("pvdb3") + c("pvdb4") + c("pvdb5")
    alpha1 = _div((c("b1") + c("b2") + c("b5")) * d("ci_cx_") + c("b3") * d("dx") + c("b4") * d("cx_"), d("dx"))
    df = rpv.withColumns({
        "_b1dx1": F.max(F.when(year1, big_b * d("dx"))).over(cw),
        "_dx1": F.max(F.when(year1, d("dx"))).over(cw),
        "_q": F.sum(d("dx") * c("ppp_flag")).over(cw),
        "_q2": F.sum(F.when(c("policy_year") >= 2, d("dx") * c("ppp_flag"))).over(cw),
        "_a1": F.max(F.when(year1, alpha1)).over(cw),
    })
    df = df.withColumn("prem_rsv", _div(c("_b1dx1"), c("_q")))
    df = df.withColumn("alpha", F.when(c("ppp") == 1, c("prem_rsv")).otherwise(c("_a1")))
    df = df.withColumn("beta", F.when(c("ppp") == 1, F.lit(0.0)).otherwise(
        c("prem_rsv") + _div((c("prem_rsv") - c("alpha")) * c("_dx1"), c("_q2"))))
    df = df.withColumn("np_", F.when(year1, c("alpha")).otherwise(F.least(c("_P"), c("beta"))) * c("ppp_flag"))
    df = df.withColumn("pvnp", _div(_suffix(d("dx") * c("np_")), d("dx")))
    return df.drop("_b1dx1", "_dx1", "_q", "_q2", "_a1")


def reserve_schedule(mnp: DataFrame, cv_schedule: DataFrame) -> DataFrame:
    """Year-end and year-start reserves floored at the cash value.

    The inner match on cell and year drops year 0 before any lag.  rsv1 = lead(B - pvnp);
    rsv2 = lag(rsv1); rsv1_re = greatest(rsv1, cv_1a); rsv2_re = greatest(rsv2, lag(cv_1b)).
    """
    c = F.col
    w = _year_window()
    big_b = c("pvdb1") + c("pvdb2") + c("pvdb3") + c("pvdb4") + c("pvdb5")
    df = mnp.select(*KEY, (big_b - c("pvnp")).alias("_res")).join(
        cv_schedule.select(*KEY, "cv_1a", "cv_1b"), KEY)
    df = df.withColumn("rsv1", F.lead("_res").over(w))
    df = df.withColumn("rsv2", F.lag("rsv1").over(w))
    df = df.withColumn("rsv1_re", F.greatest(c("rsv1"), c("cv_1a")))
    df = df.withColumn("rsv2_re", F.greatest(c("rsv2"), F.lag("cv_1b").over(w)))
    return df.select(*KEY, "rsv1", "rsv2", "rsv1_re", "rsv2_re")


PRODUCT_COLUMNS = ["sex", "ppp", "age_buy", "policy_year", "bpp", "sa", "cv_1a", "cv_1b", "sur_ben", "np",
                   "rsv2_re", "rsv1_re", "np_"]


def product_actuarial_table(cv_schedule: DataFrame, rsv_schedule: DataFrame, mnp: DataFrame,
                            basis: Basis = DEFAULT_BASIS) -> DataFrame:
    """The product table: cash values, survival benefit and reserves for years >= 1.

    rsv2_re has NULL replaced by 0; rsv1_re and the reserve-basis np_ are rounded half-up
    to whole units.  Only keys present on every side count, so year 0 drops.
    """
    c = F.col
    return (
        cv_schedule.select(*KEY, "cv_1a", "cv_1b", "sur_ben", "np")
        .join(rsv_schedule.select(*KEY, "rsv1_re", "rsv2_re"), KEY)
        .join(mnp.select(*KEY, c("np_").alias("_np_rsv")), KEY)
        .select(
            *KEY,
            (F.lit(basis.terminal_age) - c("age_buy")).cast("int").alias("bpp"),
            F.lit(basis.sa).alias("sa"),
            "cv_1a", "cv_1b", "sur_ben", "np",
            F.coalesce(c("rsv2_re"), F.lit(0.0)).alias("rsv2_re"),
            F.round(c("rsv1_re"), 0).cast("decimal(17,0)").alias("rsv1_re"),
            F.round(c("_np_rsv"), 0).cast("decimal(12,0)").alias("np_"),
        )
    )


def cell_schedule(product: DataFrame, sex: str = "M", ppp: int = 20, age_buy: int = 25,
                  n: int = 100) -> DataFrame:
    """One cell's first ``n`` policy years in year order, for checking by eye."""
    return (product.filter((F.col("sex") == sex) & (F.col("ppp") == ppp) & (F.col("age_buy") == age_buy))
            .orderBy("policy_year").limit(n)
            .select("policy_year", "cv_1a", "cv_1b", "sur_ben", "rsv1_re", "rsv2_re"))


def rate_basis(mortality: DataFrame, illness: DataFrame) -> DataFrame:
    """The typed rate basis by age, with a validity flag.

    One row per age found in either table (an age missing on one side gets NULLs there).
    ``valid`` holds when all six rates are present and in [0, 1] and, at age 105, both
    death rates equal 1.
    """
    mort = mortality.select("age", F.col("cl1").alias("qx_male"), F.col("cl2").alias("qx_female"))
    ill = illness.select("age", F.col("male").alias("ci_male"), F.col("female").alias("ci_female"),
                         "k_male", "k_female")
    rates = ["qx_male", "qx_female", "ci_male", "ci_female", "k_male", "k_female"]
    df = mort.join(ill, "age", "full")
    ok = F.lit(True)
    for r in rates:
        ok = ok & F.col(r).isNotNull() & (F.col(r) >= 0) & (F.col(r) <= 1)
    end = (F.col("age") != 105) | ((F.col("qx_male") == 1) & (F.col("qx_female") == 1))
    return df.select(F.col("age").cast("smallint").alias("age"), *rates,
                     F.coalesce(ok & end, F.lit(False)).alias("valid"))
