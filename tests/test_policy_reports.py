import calendar
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunlin.operators import portfolio as pf
from dunlin.plans import portfolio, pricing
from dunlin.sources.tables import MonthlyRelease, read_released, read_table


def test_scenarios_share_the_formulas_of_the_product(spark, sf_small):
    got = {(r.scenario_id, r.sex, r.ppp, r.age_buy): r for r in pricing.scenario_premiums_job(spark, sf_small).collect()}
    scenarios = {r.scenario_id: r for r in read_table(spark, sf_small, "scenarios").collect()}
    product = {(r.sex, r.ppp, r.age_buy): r.prem for r in pricing.gross_premium_job(spark, sf_small).collect()}
    assert len(got) == 274 * len(scenarios)
    own = [i for i, r in scenarios.items() if (float(r.interest_rate), r.sum_assured, r.mortality_multiplier, r.disability_multiple,
                                               float(r.care_ratio), r.care_end_age) == (0.035, 10000, 1, 1, 0.1, 75)]
    assert own
    for cell, prem in product.items():
        assert got[own[0], *cell].prem == pytest.approx(prem, rel=1e-12)
    assert all(r.bpp == 106 - r.age_buy and r.sum_assured == scenarios[r.scenario_id].sum_assured for r in got.values())


def test_scenario_premium_by_a_plain_loop(spark, sf_small):
    """One cell under made-up assumptions whose death rates pass 1 at high ages."""
    s = dict(scenario_id=1, interest_rate=0.02, sum_assured=5000.0, mortality_multiplier=3, disability_multiple=2.0,
             care_ratio=0.15, care_end_age=70)
    basis = spark.createDataFrame([s, s | {"scenario_id": 2, "sum_assured": 10000.0, "mortality_multiplier": 3}]).withColumns({
        "mortality_multiplier": F.col("mortality_multiplier").cast("decimal(6,4)"), "care_end_age": F.col("care_end_age").cast("smallint")})
    rates = [read_table(spark, sf_small, t) for t in ("mortality_rates", "illness_rates", "expense_loadings")]
    got = {(r.scenario_id, r.sex, r.ppp, r.age_buy): r.prem for r in pricing.price_scenarios(basis, *rates).collect()}
    death, ill = ({r.age: r for r in t.collect()} for t in rates[:2])
    load = {r.ppp: [float(x or 0) for x in (r.r1, r.r2, r.r3, r.r4, r.r5, r.r6_)] for r in rates[2].collect()}
    m, age, u = 20, 40, 1.02
    lx = lxd = 1.0
    years = []
    for t in range(1, 107 - age):
        x = age + t - 1
        q = min(float(death[x].cl1) * 3, 1)
        ci, k = float(ill[x].male), float(ill[x].k_male)
        qd = q - ci if x == 105 else q * (1 - k)
        years.append((t, x, lx, lxd * qd, lxd * ci))
        lx, lxd = lx * (1 - q), lxd - lxd * qd - lxd * ci
    dx = {t: alive / u ** x for t, x, alive, _, _ in years}
    total = dict.fromkeys(("t", "v", "w", "q", "s", "x", "y"), 0.0)
    for t, x, _, dead, sick in years:
        h = 0.5 * u ** -0.25 if t == 1 else 1
        c, pay = sick / u ** (x + 0.5), t <= m
        total["t"] += h * c * 2
        if dx[t]:
            total["v"] += h * c * sum(dx[s] * 0.15 for s in dx if s >= t and age + s - 1 < 70) / dx[t]
            total["y"] += c * sum(dx[s] for s in dx if t < s <= m) / dx[t] * u ** 0.5
        total["w"] += dx[t] * 0.15 * (x >= 70)
        total["q"] += dx[t] * pay
        total["s"] += dx[t] * load[m][min(t, 6) - 1] * pay
        total["x"] += dead / u ** (x + 0.5) * min(m, t)
    first = 0.5 * years[0][4] / u ** (age + 0.5) * u ** 0.25
    prem = 5000 * (total["t"] + total["v"] + total["w"]) / (total["q"] - 2 * first - total["s"] - total["x"] - total["y"])
    assert got[1, "M", m, age] == pytest.approx(prem, rel=1e-6)
    assert got[2, "M", m, age] == pytest.approx(2 * prem, rel=1e-6)


def test_scenarios_are_dealt_out_before_they_grow(spark, sf_small):
    """Only the scenarios themselves move between tasks, and more of them give more tasks."""
    own = (Decimal("0.0350"), Decimal(10000), Decimal(1), Decimal(1), Decimal("0.1000"), 75)
    spec = ("scenario_id bigint, interest_rate decimal(6,4), sum_assured decimal(12,2), mortality_multiplier decimal(6,4), "
            "disability_multiple decimal(6,4), care_ratio decimal(6,4), care_end_age smallint")
    rates = [read_table(spark, sf_small, t) for t in ("mortality_rates", "illness_rates", "expense_loadings")]

    def priced(rows):
        return pricing.price_scenarios(spark.createDataFrame(rows, spec), *rates)

    many = priced([(i, *own) for i in range(3 * pricing.SCENARIOS_PER_TASK)])
    plan = re.sub(r"#\d+L?", "", many._jdf.queryExecution().executedPlan().toString())
    assert re.findall(r"(?<!Broadcast)Exchange (.*?\))", plan) == ["hashpartitioning(scenario_id, 3)"]

    # An id that comes again with other assumptions is priced apart; a missing rate gives no premium.
    odd = priced([(1, *own), (1, own[0], Decimal(20000), *own[2:]), (2, None, *own[1:]), (None, *own)])
    prem = {(r.scenario_id, r.sa): r.prem for r in odd.filter("sex = 'M' and ppp = 20 and age_buy = 40").collect()}
    assert len(prem) == 4 and odd.count() == 4 * 274 and prem[2, 10000] is None
    assert prem[1, 20000] == pytest.approx(2 * prem[1, 10000]) and prem[None, 10000] == prem[1, 10000]
    assert priced([]).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai", "America/New_York"])
def test_policy_events_on_the_stream_clock(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # The summer of 1988 had daylight saving time in China; a fixed offset ignores it.
        texts = ["2024-06-01", "1988-07-01", "2024-06-01 13:05:09", "2023-02-29", "2024-6-1", " 2024-06-01", "2024-06-01 24:00:00",
                 "2024-06-01\n", "2024-06-01T00:00:00", "1960-01-01", None]
        policies = spark.createDataFrame([("u", f"p{i}", t, None) for i, t in enumerate(texts)],
                                         "user_id string, pol_no string, buy_datetime string, elapse_date string")
        claims = spark.createDataFrame([("u", "gone", "2024-03-10")] * 2, "user_id string, pol_no string, claim_date string")
        got = {(r.pol_no, r.event): r.ts_ms for r in pf.policy_events(policies, claims).collect()}
        assert pf.policy_events(policies, claims).count() == 12
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    china = timezone(timedelta(hours=8))
    times = [datetime(2024, 6, 1), datetime(1988, 7, 1), datetime(2024, 6, 1, 13, 5, 9), *[None] * 6, datetime(1960, 1, 1)]
    want = {(f"p{i}", "purchase"): t and round(t.replace(tzinfo=china).timestamp() * 1000) for i, t in enumerate(times)}
    assert got == want | {("gone", "claim"): 1710000000000}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_persistency(spark, data_root, folder):
    def day(text):
        try:
            return date.fromisoformat((text or "").strip())
        except ValueError:
            return None

    groups = defaultdict(list)
    for r in read_table(spark, f"{data_root}/{folder}", "policies").collect():
        buy, lapse = day(r.buy_datetime), day(r.elapse_date)
        if buy:
            year, month = buy.year + (buy.month + 12) // 12, (buy.month + 12) % 12 + 1
            test = date(year, month, min(buy.day, calendar.monthrange(year, month)[1]))
            if test <= date(2024, 12, 31):
                groups[r.insur_code, r.insur_name, buy.year].append(lapse is None or lapse >= test)
    got = sorted(map(tuple, portfolio.persistency_job(spark, f"{data_root}/{folder}").collect()))
    assert got == sorted((*k, len(v), sum(v), sum(v) / len(v)) for k, v in groups.items())


def test_months_change_in_all_tables_together(spark, scratch):
    spec = "month string, n int"

    def seen():
        return {t: sorted(map(tuple, read_released(spark, scratch, t, spec).collect())) for t in "ab"}

    def write(month, a, b):
        release = MonthlyRelease(spark, scratch)
        release.write("a", month, spark.createDataFrame([(month, n) for n in a], spec))
        yield
        release.write("b", month, spark.createDataFrame([(month, n) for n in b], spec))
        release.publish()

    assert seen() == {"a": [], "b": []}
    for month in ("2024-01", "2024-02"):
        list(write(month, [1], [1, 2]))
    before = seen()
    half = write("2024-02", [7], [])
    next(half)
    assert seen() == before  # written in one table, published in none
    list(half)
    assert seen() == {"a": [("2024-01", 1), ("2024-02", 7)], "b": [("2024-01", 1), ("2024-01", 2)]}


def test_restating_a_month_leaves_the_others(spark, sf_small, scratch):
    p = portfolio.Portfolio(spark, sf_small, scratch)
    for month in ("2024-01", "2024-02"):
        portfolio.publish_portfolio(p, month)

    def rows(month):
        return {t: sorted(map(str, p.published(t, month).collect())) for t in portfolio.KPI_SPECS} | {
            "valuation": sorted(map(str, p.valuation(month).collect()))}

    first, second = rows("2024-01"), rows("2024-02")
    p.policies = p.policies.filter("pol_flag <> 0")
    for _ in range(2):
        portfolio.publish_portfolio(p, "2024-02")
        assert rows("2024-01") == first
        restated = rows("2024-02")
        assert 0 < len(restated["valuation"]) < len(second["valuation"])
    p.policies = p.policies.limit(0)
    portfolio.publish_portfolio(p, "2024-02")
    assert rows("2024-01") == first and rows("2024-02")["regional_summary"] == []
