"""Monthly valuation and KPI jobs.

Every job values the portfolio from the product table (built once per session, see
``shared_product_tables``), publishes its result as that month of its table and returns
it.  Tables of a month change together (see ``MonthlyRelease``), reruns are idempotent, and
other months stay as they are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.functions.dates import month_start, previous_month
from dunlin.operators import portfolio as pf
from dunlin.plans.pricing import shared_product_tables
from dunlin.session import run_dir
from dunlin.sources.tables import (MonthlyRelease, overwrite_month, read_released, read_table, select_typed,
                                   stage_table)

DEFAULT_MONTH = "2024-10"

KPI_SPECS = {
    "premium_growth": "month string, prem_this decimal(24,6), prem_last decimal(24,6), growth double",
    "first_year_premium_share": "month string, first_prem decimal(24,6), total_prem decimal(24,6), share double",
    "new_business_avg_premium": "insur_code string, insur_name string, n_policies bigint, prem_per_pol double",
    "claim_incidence": ("insur_code string, insur_name string, age int, sg_cnt bigint, sc_cnt bigint, "
                        "all_cnt bigint, sg_rate double, sc_rate double"),
    "new_business_margin": "insur_code string, insur_name string, nbev double",
    "high_net_worth_share": "month string, n_rows bigint, n_high bigint, high_net_rate double",
    "regional_summary": ("direction string, sum_users bigint, sum_prem decimal(24,6), sum_cv_1b double, "
                         "sum_sur_ben double, sum_rsv2_re double"),
}


class Portfolio:
    """Inputs of the monthly jobs for one data folder and one warehouse folder."""

    def __init__(self, spark: SparkSession, data_dir: str, warehouse: str | None = None):
        self.spark = spark
        self.holders = read_table(spark, data_dir, "policy_holders")
        self.policies = read_table(spark, data_dir, "policies")
        self.claims = read_table(spark, data_dir, "claims")
        self.premiums = read_table(spark, data_dir, "supplied_premiums")
        self.product = shared_product_tables(spark, data_dir).product
        self.warehouse = warehouse or run_dir(spark, "reporting")

    def table(self, name: str) -> str:
        return f"{self.warehouse}/{name}"

    def value_month(self, month: str, include_new_business: bool = False) -> DataFrame:
        return pf.value_policies(self.holders, self.policies, self.product, self.premiums,
                                 report_day=month_start(month),
                                 include_new_business=include_new_business)

    def value_months(self, months: list[str]) -> DataFrame:
        """Value several months in one pass (one client-policy join) into a stage table."""
        df = pf.value_policies(self.holders, self.policies, self.product, self.premiums,
                               report_days=[month_start(m) for m in months])
        return select_typed(stage_table(df, run_dir(self.spark, "valued_months")), pf.VALUATION_SPEC)

    def publish_valuations(self, months: list[str]) -> DataFrame:
        """Replace exactly these months of the valuation table, together; a month without
        rows is cleared.  Returns the new rows."""
        valued, release = self.value_months(months), MonthlyRelease(self.spark, self.warehouse)
        for m in months:
            release.write("policy_valuation", m, valued.filter(F.col("month") == m))
        release.publish()
        return valued

    def valuation(self, month: str) -> DataFrame:
        return read_released(self.spark, self.warehouse, "policy_valuation", pf.VALUATION_SPEC, month)

    def published(self, name: str, month: str | None = None) -> DataFrame:
        """A KPI table as readers see it; without ``month`` with that column."""
        spec = KPI_SPECS[name]
        if month is None and not spec.startswith("month "):
            spec = f"month string, {spec}"
        return read_released(self.spark, self.warehouse, name, spec, month)

    def kpi(self, name: str, month: str, valued: DataFrame, valued_last: DataFrame | None = None) -> DataFrame:
        """Compute one KPI for ``month`` from the month's valuation."""
        if name == "premium_growth":
            last = previous_month(month)
            return pf.premium_growth(valued.unionByName(valued_last), month, last)
        if name == "first_year_premium_share":
            return pf.first_year_premium_share(valued, self.policies, month)
        if name == "new_business_avg_premium":
            return pf.new_business_avg_premium(self.value_month(month, include_new_business=True), month)
        if name == "claim_incidence":
            return pf.claim_incidence(valued, self.holders, self.claims, month)
        if name == "new_business_margin":
            return pf.new_business_margin(valued, self.premiums, month)
        if name == "high_net_worth_share":
            return pf.high_net_worth_share(valued, self.holders, month)
        if name == "regional_summary":
            return pf.regional_summary(valued, month)
        raise KeyError(name)


def publish_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                  warehouse: str | None = None) -> DataFrame:
    """The monthly reporting job: value the portfolio for ``month`` and publish it with the
    seven KPI tables.  Returns one row per published table with its row count."""
    return publish_portfolio(Portfolio(spark, data_dir, warehouse), month)


def publish_portfolio(p: Portfolio, month: str) -> DataFrame:
    """Replace ``month`` in the valuation and the seven KPI tables, all in one step.

    A table without rows for the month is cleared there.  Other months stay as they are: the
    month before is valued only to compare with it.
    """
    last = previous_month(month)
    both = p.value_months([last, month])
    valued_last, valued = (both.filter(F.col("month") == m) for m in (last, month))
    release = MonthlyRelease(p.spark, p.warehouse)

    def write(name: str) -> tuple[str, str, int]:
        return name, month, release.write(name, month, select_typed(
            p.kpi(name, month, valued, valued_last), KPI_SPECS[name])).count()

    # The seven KPIs read the valuation and not each other, so their jobs run side by side;
    # results keep the table order.
    with ThreadPoolExecutor(max_workers=len(KPI_SPECS), thread_name_prefix="kpi") as pool:
        kpis = list(pool.map(write, KPI_SPECS))
    counts = [("policy_valuation_month", month, release.write("policy_valuation", month, valued).count())] + kpis
    release.publish()
    return p.spark.createDataFrame(counts, "table_name string, month string, n_rows bigint")


def valuation_month_job(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                        warehouse: str | None = None) -> DataFrame:
    """Value every in-scope policy for one report month and publish that month."""
    return Portfolio(spark, data_dir, warehouse).publish_valuations([month])


def valuation_history_job(spark: SparkSession, data_dir: str, first: str = "2015-01", last: str = "2024-12",
                          warehouse: str | None = None) -> DataFrame:
    """Value the whole portfolio for every month from ``first`` to ``last`` in one pass and
    write the history partitioned by month.

    Exactly the months of the range are replaced: one that has no rows any more is cleared,
    and months outside the range stay in the table but not in the result."""
    p = Portfolio(spark, data_dir, warehouse)
    df = pf.value_policies(p.holders, p.policies, p.product, p.premiums, first=first, last=last)
    if first > last:
        return select_typed(df, pf.VALUATION_SPEC)
    path = p.table("policy_valuation_history")
    # Rebalance sizes the write tasks by data volume (a busy month is split, quiet months
    # are merged), so files stay near the target size however the months are filled.
    valued = stage_table(df, run_dir(spark, "valued_history"))
    (valued.hint("rebalance", "month").sortWithinPartitions("month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    stored = spark.read.schema(valued.schema).parquet(path).filter(F.col("month").between(first, last))
    gone = stored.select("month").distinct().join(valued.select("month").distinct(), "month", "left_anti")
    for r in gone.collect():
        overwrite_month(valued.limit(0), path, r.month)
    return select_typed(spark.read.schema(valued.schema).parquet(path).filter(F.col("month").between(first, last)),
                        pf.VALUATION_SPEC)


def policy_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, lapses and claims on the clock of the event streams."""
    return pf.policy_events(read_table(spark, data_dir, "policies"), read_table(spark, data_dir, "claims"))


def persistency_job(spark: SparkSession, data_dir: str, months: int = 13, cut_off: str = "2024-12-31") -> DataFrame:
    """Share of policies in force 13 months after purchase, by product and year of purchase."""
    return pf.persistency(read_table(spark, data_dir, "policies"), months, cut_off)


def kpi_job(name: str):
    """The job that publishes one KPI for a month."""

    def run(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
            warehouse: str | None = None) -> DataFrame:
        p = Portfolio(spark, data_dir, warehouse)
        last = previous_month(month)
        both = p.value_months([last, month] if name == "premium_growth" else [month])
        valued_last, valued = (both.filter(F.col("month") == m) for m in (last, month))
        release = MonthlyRelease(spark, p.warehouse)
        release.write("policy_valuation", month, valued)
        release.write(name, month, select_typed(p.kpi(name, month, valued, valued_last), KPI_SPECS[name]))
        release.publish()
        return p.published(name, month)

    run.__name__ = f"{name}_job"
    run.__doc__ = f"Publish the {name.replace('_', ' ')} KPI for a report month."
    return run


premium_growth_job = kpi_job("premium_growth")
first_year_premium_share_job = kpi_job("first_year_premium_share")
new_business_avg_premium_job = kpi_job("new_business_avg_premium")
claim_incidence_job = kpi_job("claim_incidence")
new_business_margin_job = kpi_job("new_business_margin")
high_net_worth_share_job = kpi_job("high_net_worth_share")
regional_summary_job = kpi_job("regional_summary")


def _portfolio_sql(final: str, month: str = DEFAULT_MONTH) -> str:
    import os

    from dunlin.plans.pricing import _valuation_sql
    with open(os.path.join(os.path.dirname(__file__), "portfolio_reference.sql"), encoding="utf-8") as fh:
        return _valuation_sql(fh.read().replace("{month}", month) + "\n" + final.replace("{month}", month))


# Reference SQL (DuckDB) of the monthly jobs for the default report month, used by the tests.
POLICY_VALUATION_MONTH_SQL = _portfolio_sql(
    "SELECT pol_no, user_id, sex, age_buy, ppp, policy_year, buy_datetime, insur_code, insur_name, direction, "
    "cv_1a, cv_1b, sur_ben, np, rsv1_re, rsv2_re, np_, prem_std, prem_thismonth, month FROM this_month")
PREMIUM_GROWTH_SQL = _portfolio_sql(
    "SELECT '{month}' AS month, "
    "sum(prem_thismonth) FILTER (WHERE month = '{month}')::DECIMAL(24,6) AS prem_this, "
    "sum(prem_thismonth) FILTER (WHERE month <> '{month}')::DECIMAL(24,6) AS prem_last, "
    "(sum(prem_thismonth) FILTER (WHERE month = '{month}') - sum(prem_thismonth) FILTER (WHERE month <> '{month}'))"
    "::DOUBLE / nullif(sum(prem_thismonth) FILTER (WHERE month <> '{month}'), 0)::DOUBLE AS growth FROM valuation")
FIRST_YEAR_PREMIUM_SHARE_SQL = _portfolio_sql(
    "SELECT '{month}' AS month, sum(prem_std)::DECIMAL(24,6) AS first_prem, sum(prem_std * k)::DECIMAL(24,6) AS "
    "total_prem, sum(prem_std)::DOUBLE / nullif(sum(prem_std * k), 0)::DOUBLE AS share FROM paid")
NEW_BUSINESS_AVG_PREMIUM_SQL = _portfolio_sql(
    "SELECT insur_code, insur_name, count(*) AS n_policies, sum(p)::DOUBLE / count(*) AS prem_per_pol "
    "FROM new_business GROUP BY insur_code, insur_name")
CLAIM_INCIDENCE_SQL = _portfolio_sql(
    "SELECT insur_code, insur_name, age, sg_cnt, sc_cnt, sum(cnt) OVER (PARTITION BY insur_code, insur_name) "
    "AS all_cnt, sg_cnt::DOUBLE / nullif(sum(cnt) OVER (PARTITION BY insur_code, insur_name), 0) AS sg_rate, "
    "sc_cnt::DOUBLE / nullif(sum(cnt) OVER (PARTITION BY insur_code, insur_name), 0) AS sc_rate FROM incidence")
NEW_BUSINESS_MARGIN_SQL = _portfolio_sql(
    "SELECT t.insur_code, t.insur_name, sum(t.prem_std * s.nbev)::DOUBLE / nullif(sum(t.prem_std), 0)::DOUBLE AS nbev "
    "FROM this_month t JOIN supplied_premiums s ON s.sex = t.sex AND s.ppp = t.ppp AND s.age_buy = t.age_buy "
    "GROUP BY t.insur_code, t.insur_name")
HIGH_NET_WORTH_SHARE_SQL = _portfolio_sql(
    "SELECT '{month}' AS month, count(*) AS n_rows, count(*) FILTER (WHERE h.income >= 10000000) AS n_high, "
    "count(*) FILTER (WHERE h.income >= 10000000)::DOUBLE / nullif(count(*), 0) AS high_net_rate "
    "FROM this_month t JOIN policy_holders h ON h.user_id = t.user_id")
REGIONAL_SUMMARY_SQL = _portfolio_sql(
    "SELECT direction, count(*) AS sum_users, sum(prem_thismonth)::DECIMAL(24,6) AS sum_prem, sum(cv_1b) AS sum_cv_1b, "
    "sum(sur_ben) AS sum_sur_ben, sum(rsv2_re) AS sum_rsv2_re FROM this_month GROUP BY direction")

POLICY_VALUATION_HISTORY_SQL = _portfolio_sql("""
, hmonths AS (SELECT d::DATE AS day, strftime(d, '%Y-%m') AS month
              FROM generate_series(DATE '2015-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) g(d)),
hvalued AS (
  SELECT m.month, m.day, p.*, h.sex, h.direction,
    ceil((12 * (year(m.day) - year(p.buy)) + (month(m.day) - month(p.buy))
      + CASE WHEN day(m.day) = day(p.buy) OR (m.day = last_day(m.day) AND p.buy = last_day(p.buy)) THEN 0
             ELSE (day(m.day) - day(p.buy)) / 31.0 END) / 12.0)::INTEGER AS y
  FROM hmonths m CROSS JOIN pol p JOIN policy_holders h ON h.user_id = p.user_id)
SELECT v.pol_no, v.user_id, v.sex, v.age_buy, v.ppp, v.y AS policy_year, v.buy_datetime, v.insur_code,
       v.insur_name, v.direction, pr.cv_1a, pr.cv_1b, pr.sur_ben, pr.np, pr.rsv1_re, pr.rsv2_re, pr.np_,
       s.prem::DECIMAL(14,6) AS prem_std,
       CASE WHEN v.y <= v.ppp AND month(v.day) = month(v.buy) THEN s.prem ELSE 0 END::DECIMAL(14,6) AS prem_thismonth,
       v.month
FROM hvalued v
JOIN product pr ON pr.sex = v.sex AND pr.ppp = v.ppp AND pr.age_buy = v.age_buy AND pr.policy_year = v.y
JOIN supplied_premiums s ON s.sex = v.sex AND s.ppp = v.ppp AND s.age_buy = v.age_buy
""")

MONTHLY_KPI_PUBLISH_SQL = _portfolio_sql("""
SELECT 'policy_valuation_month' AS table_name, '{month}' AS month, (SELECT count(*) FROM this_month) AS n_rows
UNION ALL SELECT 'premium_growth', '{month}', 1
UNION ALL SELECT 'first_year_premium_share', '{month}', 1
UNION ALL SELECT 'new_business_avg_premium', '{month}',
  (SELECT count(*) FROM (SELECT DISTINCT insur_code, insur_name FROM new_business))
UNION ALL SELECT 'claim_incidence', '{month}', (SELECT count(*) FROM incidence)
UNION ALL SELECT 'new_business_margin', '{month}',
  (SELECT count(*) FROM (SELECT DISTINCT t.insur_code, t.insur_name FROM this_month t JOIN supplied_premiums s
                         ON s.sex = t.sex AND s.ppp = t.ppp AND s.age_buy = t.age_buy))
UNION ALL SELECT 'high_net_worth_share', '{month}', 1
UNION ALL SELECT 'regional_summary', '{month}', (SELECT count(DISTINCT coalesce(direction, '<null>')) FROM this_month)
""")
