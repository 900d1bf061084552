import os

from dunlin.plans import portfolio


def _parts(path):
    return sorted(p for p in os.listdir(path) if p.startswith("month="))


def test_publish_replaces_only_its_month(spark, sf_small, scratch):
    wh = f"{scratch}/wh"
    first = {r.table_name: r.n_rows for r in portfolio.publish_month(spark, sf_small, "2024-10", wh).collect()}
    reports = portfolio.Portfolio(spark, sf_small, wh)
    before = reports.published("regional_summary", "2024-10").count()
    portfolio.publish_month(spark, sf_small, "2024-09", wh)
    again = {r.table_name: r.n_rows for r in portfolio.publish_month(spark, sf_small, "2024-10", wh).collect()}
    assert first == again
    assert reports.published("regional_summary", "2024-10").count() == before
    assert reports.published("regional_summary").filter("month = '2024-10'").count() == before
    assert _parts(f"{wh}/regional_summary") == ["month=2024-09", "month=2024-10"]
    assert list(first) == ["policy_valuation_month", "premium_growth", "first_year_premium_share",
                           "new_business_avg_premium", "claim_incidence", "new_business_margin",
                           "high_net_worth_share", "regional_summary"]


def test_empty_month_is_cleared(spark, sf_small, scratch):
    wh = f"{scratch}/wh"
    counts = {r.table_name: r.n_rows for r in portfolio.publish_month(spark, sf_small, "1990-01", wh).collect()}
    assert counts["policy_valuation_month"] == 0 and counts["premium_growth"] == 1
    growth = portfolio.premium_growth_job(spark, sf_small, "1990-01", wh).first()
    assert growth.prem_this is None and growth.prem_last is None and growth.growth is None
    assert portfolio.Portfolio(spark, sf_small, wh).valuation("1990-01").count() == 0


def test_history_restricted_to_a_month_equals_that_month(spark, sf_small, scratch):
    hist = portfolio.valuation_history_job(spark, sf_small, "2024-08", "2024-10", f"{scratch}/h")
    month = portfolio.valuation_month_job(spark, sf_small, "2024-09", f"{scratch}/m")
    a = sorted(tuple(r) for r in hist.filter("month = '2024-09'").collect())
    b = sorted(tuple(r) for r in month.collect())
    assert a == b and len(a) > 0
    assert portfolio.valuation_history_job(spark, sf_small, "2024-10", "2024-08", f"{scratch}/r").count() == 0


def test_months_that_lost_their_policies_are_cleared(spark, sf_small, scratch):
    p = portfolio.Portfolio(spark, sf_small, f"{scratch}/wh")
    p.publish_valuations(["2024-08", "2024-09"])
    assert p.valuation("2024-09").count() > 0
    p.policies = p.policies.limit(0)
    p.publish_valuations(["2024-09"])
    assert p.valuation("2024-09").count() == 0 and p.valuation("2024-08").count() > 0


def test_history_returns_only_its_range(spark, sf_small, scratch):
    portfolio.valuation_history_job(spark, sf_small, "2024-01", "2024-02", scratch)
    later = portfolio.valuation_history_job(spark, sf_small, "2024-05", "2024-06", scratch)
    assert {r.month for r in later.select("month").distinct().collect()} == {"2024-05", "2024-06"}


def test_months_multiply_rows_after_the_client_join(spark, sf_small):
    p = portfolio.Portfolio(spark, sf_small)
    df = portfolio.pf.value_policies(p.holders, p.policies, p.product, p.premiums, first="2015-01", last="2024-12")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    above = plan[:plan.index("Generate explode")]
    assert "user_id" not in "".join(x for x in above.splitlines() if "Join" in x)
