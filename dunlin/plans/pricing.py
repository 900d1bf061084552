"""The product's pricing, cash-value and reserve jobs.

``build_product_tables`` runs the stages in order.  Each stage is written once at full
precision to a stage table that the next stage reads (which cuts the lineage and keeps
plans short), and is published with its declared decimal types for the warehouse.  The
``(spark, data_dir)`` functions below are the jobs a scheduler calls; each returns one
stage's table as a DataFrame.
"""

from __future__ import annotations

import math
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import actuarial as act
from dunlin.operators.actuarial import CELL, DEFAULT_BASIS, KEY, RATE, Basis
from dunlin.session import run_dir
from dunlin.sources.tables import publish_table, read_table, select_typed, stage_table

LIFE_TYPES = {c: RATE for c in ["qx", "qx_d", "qx_ci", "lx", "lx_d", "dx_d", "dx_ci"]}
CV_MEASURES = ["pvr", "rt", "np", "sur_ben", "cv_1a", "cv_1b", "cv_2"]
RSV_MEASURES = ["rsv1", "rsv2", "rsv1_re", "rsv2_re"]
MONEY = "decimal(17,7)"


def expected_grid_size(basis: Basis = DEFAULT_BASIS) -> tuple[int, int]:
    """Number of cells and grid rows the basis defines (274 and 19,338 for the product)."""
    cells = rows = 0
    for m in basis.terms:
        for age in range(basis.min_age, min(basis.max_age, basis.max_end_age - m) + 1):
            cells += len(basis.sexes)
            rows += len(basis.sexes) * (basis.terminal_age - age)
    return cells, rows


def check_grid(grid: DataFrame, basis: Basis = DEFAULT_BASIS) -> None:
    """Fail fast when the grid does not have the cells and rows the basis defines."""
    row = grid.agg(F.count_distinct(*CELL).alias("cells"), F.count(F.lit(1)).alias("rows")).first()
    want = expected_grid_size(basis)
    if (row["cells"], row["rows"]) != want:
        raise ValueError(f"pricing grid has {row['cells']} cells and {row['rows']} rows, expected {want}")


@dataclass
class ProductTables:
    """Published stage tables of one run."""

    rates: DataFrame
    life: DataFrame
    factors: DataFrame | None
    premium: DataFrame | None
    cv_base: DataFrame | None = None
    cv_factors: DataFrame | None = None
    cv_premium: DataFrame | None = None
    cv_pvs: DataFrame | None = None
    cv_schedule: DataFrame | None = None
    rsv_pvs: DataFrame | None = None
    mnp: DataFrame | None = None
    rsv_schedule: DataFrame | None = None
    product: DataFrame | None = None
    pending: list[Future] = field(default_factory=list)

    def wait(self) -> None:
        """Wait for the typed publications still being written; re-raise their errors."""
        for f in self.pending:
            f.result()
        self.pending.clear()


# Typed publications do not feed later stages, so they are written on background threads
# while the chain goes on (Spark runs jobs from several threads side by side).
_PUBLISHER = ThreadPoolExecutor(max_workers=4, thread_name_prefix="publish")


def _publish_later(tables: "ProductTables", df: DataFrame, path: str, types: dict[str, str]) -> None:
    tables.pending.append(_PUBLISHER.submit(publish_table, df, path, types))


def price_product(spark: SparkSession, mortality: DataFrame, illness: DataFrame, loadings: DataFrame,
                  out_dir: str, basis: Basis = DEFAULT_BASIS) -> ProductTables:
    """Grid -> rates -> life table -> factor table -> premium table.

    Each stage is kept at full precision in a stage table under ``out_dir/stage`` and
    published with its declared types as ``life_table``, ``pricing_factors`` and
    ``premium`` under ``out_dir``.
    """
    grid = act.pricing_grid(spark, basis)
    check = _PUBLISHER.submit(check_grid, grid, basis)
    rates = act.decrement_rates(grid, mortality, illness, basis)
    life = stage_table(act.life_table(rates), f"{out_dir}/stage/life_table")
    tables = ProductTables(rates=rates, life=life, factors=None, premium=None)
    tables.pending.append(check)
    _publish_later(tables, life, f"{out_dir}/life_table", LIFE_TYPES)
    factors = act.expense_benefit_factors(life, loadings, basis)
    factors = stage_table(factors.select(*act.FACTOR_COLUMNS, "bpp", "bpp_flag"),
                          f"{out_dir}/stage/pricing_factors")
    _publish_later(tables, factors, f"{out_dir}/pricing_factors", act.FACTOR_TYPES)
    comps = act.premium_components(factors, basis.pricing_rate)
    premium = stage_table(act.gross_premium(comps, basis), f"{out_dir}/stage/premium")
    _publish_later(tables, premium, f"{out_dir}/premium", {"prem": "decimal(14,6)"})
    tables.factors, tables.premium = factors, premium
    return tables


ASSUMPTIONS = ["interest_rate", "sum_assured", "mortality_multiplier", "disability_multiple", "care_ratio", "care_end_age"]
SCENARIO_SPEC = ("scenario_id bigint, sex string, ppp int, age_buy int, bpp int, interest_rate decimal(6,4), "
                 "sum_assured decimal(12,2), prem double")
SCENARIOS_PER_TASK = 8  # on average, with 19,338 policy years each


def price_scenarios(scenarios: DataFrame, mortality: DataFrame, illness: DataFrame, loadings: DataFrame) -> DataFrame:
    """The gross premium of every cell under every row of ``scenarios``, in one plan.

    Each scenario's assumptions take the place of the product's own in the same formulas.
    Scenarios are dealt out before their cells and years are made: every scenario becomes thousands
    of rows, which then stay in its task, and more scenarios give more tasks, not larger ones."""
    basis = Basis(**{name: F.col(column).cast("double") for name, column in (
        ("pricing_rate", "interest_rate"), ("sa", "sum_assured"), ("disability_multiple", "disability_multiple"),
        ("care_ratio", "care_ratio"))}, mortality_multiplier=F.col("mortality_multiplier"),
        care_end_age=F.col("care_end_age"), by=("scenario_id", *ASSUMPTIONS))
    tasks = max(1, math.ceil(scenarios.count() / SCENARIOS_PER_TASK))
    grid = act.pricing_grid(scenarios.sparkSession, basis, scenarios.repartition(tasks, "scenario_id"))
    life = act.life_table(act.decrement_rates(grid, mortality, illness, basis), basis.cell)
    factors = act.expense_benefit_factors(life, loadings, basis)
    return act.gross_premium(act.premium_components(factors, basis.pricing_rate, cell=basis.cell), basis)


def scenario_premiums_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price the product under every set of assumptions and write the premium table."""
    premiums = price_scenarios(*[read_table(spark, data_dir, t) for t in (
        "scenarios", "mortality_rates", "illness_rates", "expense_loadings")])
    return stage_table(select_typed(premiums, SCENARIO_SPEC), out_dir or run_dir(spark, "scenario_premiums"))


def value_product(tables: ProductTables, premiums: DataFrame, out_dir: str,
                  basis: Basis = DEFAULT_BASIS) -> ProductTables:
    """Cash values and reserves from the factor table and a premium table.

    ``premiums`` supplies P per cell (the product team's table, or the computed one).
    Publishes ``cv_premium``, ``cash_value``, ``reserve`` and ``product`` under ``out_dir``.
    """
    base = act.cash_value_base(tables.factors, basis)
    cvf = stage_table(act.cash_value_factors(base, basis), f"{out_dir}/stage/cv_factors")
    cvp = stage_table(act.cash_value_premium(cvf, premiums, basis), f"{out_dir}/stage/cv_premium")
    _publish_later(tables, cvp, f"{out_dir}/cv_premium", {"prem_cv": "decimal(15,7)"})
    pvs = act.cash_value_present_values(cvf, premiums, cvp, basis)
    cvs = stage_table(act.cash_value_schedule(pvs, basis), f"{out_dir}/stage/cash_value")
    _publish_later(tables, cvs, f"{out_dir}/cash_value", {c: MONEY for c in CV_MEASURES})
    rpv = act.reserve_present_values(tables.factors, premiums, basis)
    mnp = stage_table(act.modified_net_premium(rpv), f"{out_dir}/stage/modified_net_premium")
    rsv = stage_table(act.reserve_schedule(mnp, cvs), f"{out_dir}/stage/reserve")
    _publish_later(tables, rsv, f"{out_dir}/reserve", {c: MONEY for c in RSV_MEASURES})
    product = stage_table(act.product_actuarial_table(cvs, rsv, mnp, basis), f"{out_dir}/stage/product")
    _publish_later(tables, product, f"{out_dir}/product",
                   {c: MONEY for c in ["cv_1a", "cv_1b", "sur_ben", "np", "rsv2_re"]})
    tables.cv_base, tables.cv_factors, tables.cv_premium = base, cvf, cvp
    tables.cv_pvs, tables.cv_schedule, tables.rsv_pvs = pvs, cvs, rpv
    tables.mnp, tables.rsv_schedule, tables.product = mnp, rsv, product
    return tables


def build_product_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         basis: Basis = DEFAULT_BASIS, with_values: bool = True) -> ProductTables:
    """Run the product jobs over the rate tables and supplied premiums in ``data_dir``."""
    out_dir = out_dir or run_dir(spark, "product")
    tables = price_product(spark, read_table(spark, data_dir, "mortality_rates"),
                           read_table(spark, data_dir, "illness_rates"),
                           read_table(spark, data_dir, "expense_loadings"), out_dir, basis)
    if with_values:
        value_product(tables, read_table(spark, data_dir, "supplied_premiums"), out_dir, basis)
    tables.wait()
    return tables


_SHARED: dict[tuple, ProductTables] = {}

RATE_TABLES = ("mortality_rates", "illness_rates", "expense_loadings")


def _file_versions(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> tuple:
    """Path, time and size of the files of some input tables, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{data_dir.rstrip('/')}/{name}.parquet" for name in names])
    return tuple(sorted(map(tuple, files.select("path", "modificationTime", "length").collect())))


def shared_priced_tables(spark: SparkSession, data_dir: str, basis: Basis = DEFAULT_BASIS) -> ProductTables:
    """The tables up to the gross premium, which need the rate tables only.

    Kept for the session until a rate file changes.
    """
    key = (spark.sparkContext.applicationId, basis, _file_versions(spark, data_dir, RATE_TABLES))
    if key not in _SHARED:
        _SHARED[key] = build_product_tables(spark, data_dir, basis=basis, with_values=False)
    return _SHARED[key]


def shared_product_tables(spark: SparkSession, data_dir: str, basis: Basis = DEFAULT_BASIS) -> ProductTables:
    """All product tables for ``data_dir``, cash values and reserves included.

    Kept for the session until a rate file or the supplied premiums change.
    """
    key = (spark.sparkContext.applicationId, basis,
           _file_versions(spark, data_dir, (*RATE_TABLES, "supplied_premiums")))
    if key not in _SHARED:
        priced = replace(shared_priced_tables(spark, data_dir, basis), pending=[])
        value_product(priced, read_table(spark, data_dir, "supplied_premiums"), run_dir(spark, "product"), basis)
        priced.wait()
        _SHARED[key] = priced
    return _SHARED[key]


# ---------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------

def rate_basis_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the typed rate basis by age and report the ages that break it."""
    out_dir = out_dir or run_dir(spark, "rate_basis")
    df = act.rate_basis(read_table(spark, data_dir, "mortality_rates"),
                        read_table(spark, data_dir, "illness_rates"))
    published = stage_table(df, f"{out_dir}/rate_basis")
    published.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/rate_basis_failures")
    return published


def decrement_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Death, illness and death-without-illness rates on every grid row."""
    grid = act.pricing_grid(spark)
    df = act.decrement_rates(grid, read_table(spark, data_dir, "mortality_rates"),
                             read_table(spark, data_dir, "illness_rates"))
    return df.select(*KEY, "age", "qx", "kx", "qx_ci", "qx_d")


def life_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored life table: lives, deaths and illness claims by cell and year."""
    t = shared_priced_tables(spark, data_dir)
    return t.life.select(*KEY, "age", "qx", "qx_d", "qx_ci", "lx", "lx_d", "dx_d", "dx_ci")


_FACTOR_SPEC = ("sex string, ppp int, age_buy int, policy_year int, age int, ppp_flag int, lx double, "
                "lx_d double, dx_d double, dx_ci double, cx double, cx_ double, dx double, ci_cx double, "
                "ci_cx_ double, dx_d_ double, expense double, db1 double, db2_factor double, db2 double, "
                "db3 double, db4 double, db5 double")


def pricing_factors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pricing factor table."""
    t = shared_priced_tables(spark, data_dir)
    return select_typed(t.factors, _FACTOR_SPEC)


def premium_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine present-value components of the gross premium per cell."""
    t = shared_priced_tables(spark, data_dir)
    return act.premium_components(t.factors, DEFAULT_BASIS.pricing_rate).select(
        *CELL, "t11", "v11", "w11", "q11", "s11", "x11", "y11", "t9", "v9")


def gross_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the product end to end from the rate tables: one premium per cell."""
    t = shared_priced_tables(spark, data_dir)
    return select_typed(t.premium, "sex string, ppp int, age_buy int, bpp int, sa double, "
                             "interest_rate double, prem double")


def cash_value_base_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor rows plus an empty year-0 row per cell."""
    t = shared_priced_tables(spark, data_dir)
    return select_typed(act.cash_value_base(t.factors),
                  "sex string, ppp int, age_buy int, bpp int, policy_year int, age int, ppp_flag int, "
                  "lx double, lx_d double, dx_d double, dx_ci double, expense double, db1 double, "
                  "db2_factor double, db3 double, db4 double")


def cash_value_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium on the cash-value rate for each cell, given the supplied gross premium."""
    t = shared_product_tables(spark, data_dir)
    return select_typed(t.cv_premium, "sex string, ppp int, age_buy int, prem decimal(14,6), prem_cv double")


def cash_value_premium_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose computed cash-value premium differs from the supplied one by over 0.3%."""
    t = shared_product_tables(spark, data_dir)
    supplied = read_table(spark, data_dir, "supplied_premiums").select(
        "sex", F.col("ppp").cast("int").alias("ppp"), F.col("age_buy").cast("int").alias("age_buy"), "prem_cv")
    return act.tolerance_reconcile(t.cv_premium, supplied, CELL, "prem_cv", "prem_cv", 0.003)


def cash_value_present_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net premium and benefit present values on the cash-value basis."""
    t = shared_product_tables(spark, data_dir)
    return t.cv_pvs.select(*KEY, "np_", "pvnp", "pvdb1", "pvdb2", "pvdb3", "pvdb4", "pvdb5")


def cash_value_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cash-value table, year 0 included."""
    t = shared_product_tables(spark, data_dir)
    return select_typed(t.cv_schedule, "sex string, ppp int, age_buy int, policy_year int, pvr double, rt double, "
                                 "np double, sur_ben double, cv_1a double, cv_1b double, cv_2 double")


def reserve_present_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benefits in money and their present values on the reserve basis."""
    t = shared_product_tables(spark, data_dir)
    return t.rsv_pvs.select(*KEY, "b1", "b2", "b3", "b4", "b5", "pvdb1", "pvdb2", "pvdb3", "pvdb4", "pvdb5")


def modified_net_premium_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, first-year and renewal modified net premiums on the reserve basis."""
    t = shared_product_tables(spark, data_dir)
    return t.mnp.select(*KEY, "prem_rsv", "alpha", "beta", "np_", "pvnp")


def reserve_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reserve table."""
    t = shared_product_tables(spark, data_dir)
    return select_typed(t.rsv_schedule, "sex string, ppp int, age_buy int, policy_year int, rsv1 double, "
                                  "rsv2 double, rsv1_re double, rsv2_re double")


_PRODUCT_SPEC = ("sex string, ppp int, age_buy int, policy_year int, bpp int, sa double, cv_1a double, "
                 "cv_1b double, sur_ben double, np double, rsv2_re double, rsv1_re decimal(17,0), "
                 "np_ decimal(12,0)")


def product_actuarial_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published product table: cash values, survival benefit and reserves by year."""
    t = shared_product_tables(spark, data_dir)
    return select_typed(t.product, _PRODUCT_SPEC)


def cell_schedule_job(spark: SparkSession, data_dir: str, sex: str = "M", ppp: int = 20,
                      age_buy: int = 25, n: int = 100) -> DataFrame:
    """One cell's yearly schedule, in year order."""
    t = shared_product_tables(spark, data_dir)
    return select_typed(act.cell_schedule(t.product, sex, ppp, age_buy, n),
                  "policy_year int, cv_1a double, cv_1b double, sur_ben double, rsv1_re decimal(17,0), "
                  "rsv2_re double")


def _reference_sql(final: str) -> str:
    import os
    with open(os.path.join(os.path.dirname(__file__), "pricing_reference.sql"), encoding="utf-8") as fh:
        return fh.read() + "\n" + final


# Reference SQL (DuckDB) of the pricing chain, used by the tests.
DECREMENT_RATES_SQL = _reference_sql(
    "SELECT sex, ppp, age_buy, policy_year, age, qx, kx, qx_ci, qx_d FROM decrements")
LIFE_TABLE_SQL = _reference_sql(
    "SELECT sex, ppp, age_buy, policy_year, age, qx, qx_d, qx_ci, lx, lx_d, dx_d, dx_ci FROM life")
PRICING_FACTORS_SQL = _reference_sql(
    "SELECT sex, ppp, age_buy, policy_year, age, ppp_flag, lx::DOUBLE AS lx, lx_d::DOUBLE AS lx_d, "
    "dx_d::DOUBLE AS dx_d, dx_ci::DOUBLE AS dx_ci, cx, cx_, dx, ci_cx, ci_cx_, dx_d_, expense, db1, db2_factor, "
    "db2, db3, db4, db5 FROM factors")
PREMIUM_COMPONENTS_SQL = _reference_sql(
    "SELECT sex, ppp, age_buy, t11, v11, w11, q11, s11, x11, y11, t9, t9 AS v9 FROM components")
GROSS_PREMIUM_SQL = _reference_sql(
    "SELECT sex, ppp, age_buy, (106 - age_buy)::INTEGER AS bpp, 10000.0 AS sa, 0.035 AS interest_rate, "
    "10000.0 * (t11 + v11 + w11) / nullif(q11 - t9 - t9 - s11 - x11 - y11, 0) AS prem FROM components")


def _valuation_sql(final: str) -> str:
    import os
    with open(os.path.join(os.path.dirname(__file__), "valuation_reference.sql"), encoding="utf-8") as fh:
        return _reference_sql(fh.read() + "\n" + final)


CASH_VALUE_PREMIUM_SQL = _valuation_sql("SELECT sex, ppp, age_buy, prem, prem_cv FROM cvprem")
CASH_VALUE_PRESENT_VALUES_SQL = _valuation_sql(
    "SELECT sex, ppp, age_buy, policy_year, np_, pvnp, pvdb1, pvdb2, pvdb3, pvdb4, pvdb5 FROM pv")
CASH_VALUE_SCHEDULE_SQL = _valuation_sql(
    "SELECT sex, ppp, age_buy, policy_year, pvr, rt, np, sur_ben, cv_1a, cv_1b, cv_2 FROM cvsched")
RESERVE_PRESENT_VALUES_SQL = _valuation_sql(
    "SELECT sex, ppp, age_buy, policy_year, b1, b2, b3, b4, b5, pvdb1, pvdb2, pvdb3, pvdb4, pvdb5 FROM rpv")
MODIFIED_NET_PREMIUM_SQL = _valuation_sql(
    "SELECT sex, ppp, age_buy, policy_year, prem_rsv, alpha, beta, np_r AS np_, pvnp_r AS pvnp FROM mnp")
RESERVE_SCHEDULE_SQL = _valuation_sql(
    "SELECT sex, ppp, age_buy, policy_year, rsv1, rsv2, rsv1_re, rsv2_re FROM rsched")
PRODUCT_ACTUARIAL_TABLE_SQL = _valuation_sql(
    "SELECT sex, ppp, age_buy, policy_year, (106 - age_buy)::INTEGER AS bpp, 10000.0 AS sa, cv_1a, cv_1b, sur_ben, np, "
    "coalesce(rsv2_re, 0.0) AS rsv2_re, round(rsv1_re)::DECIMAL(17,0) AS rsv1_re, round(np_r)::DECIMAL(12,0) AS np_ "
    "FROM rsched")
CASH_VALUE_BASE_SQL = _valuation_sql(
    "SELECT sex, ppp, age_buy, bpp, policy_year, age, ppp_flag, lx, lx_d, dx_d, dx_ci, expense, db1, db2_factor, db3, "
    "db4 FROM cvbase")
CELL_SCHEDULE_SQL = _valuation_sql(
    "SELECT policy_year, cv_1a, cv_1b, sur_ben, round(rsv1_re)::DECIMAL(17,0) AS rsv1_re, "
    "coalesce(rsv2_re, 0.0) AS rsv2_re FROM rsched WHERE sex = 'M' AND ppp = 20 AND age_buy = 25 "
    "ORDER BY policy_year LIMIT 100")
CASH_VALUE_PREMIUM_CHECK_SQL = _valuation_sql(
    "SELECT c.sex, c.ppp, c.age_buy, c.prem_cv AS actual, s.prem_cv::DOUBLE AS expected, "
    "c.prem_cv - s.prem_cv::DOUBLE AS diff, (c.prem_cv - s.prem_cv::DOUBLE) / s.prem_cv::DOUBLE AS ratio "
    "FROM cvprem c JOIN supplied_premiums s ON s.sex = c.sex AND s.ppp = c.ppp AND s.age_buy = c.age_buy "
    "WHERE s.prem_cv <> 0 AND c.prem_cv IS NOT NULL AND abs((c.prem_cv - s.prem_cv::DOUBLE) / s.prem_cv::DOUBLE) > 0.003")

RATE_BASIS_LOAD_SQL = """
SELECT coalesce(m.age, i.age)::SMALLINT AS age, m.cl1 AS qx_male, m.cl2 AS qx_female, i.male AS ci_male,
       i.female AS ci_female, i.k_male, i.k_female,
       coalesce(m.cl1 BETWEEN 0 AND 1 AND m.cl2 BETWEEN 0 AND 1 AND i.male BETWEEN 0 AND 1
                AND i.female BETWEEN 0 AND 1 AND i.k_male BETWEEN 0 AND 1 AND i.k_female BETWEEN 0 AND 1
                AND (coalesce(m.age, i.age) <> 105 OR (m.cl1 = 1 AND m.cl2 = 1)), false) AS valid
FROM mortality_rates m FULL JOIN illness_rates i ON i.age = m.age
"""
