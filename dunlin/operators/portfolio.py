"""Monthly valuation of the policy portfolio and the reporting KPIs built on it.

The valuation joins clients to policies on ``user_id`` (a shuffle join on the large
sides; AQE splits the few holders that own very many policies) and then looks up the
product table and the premium table by pricing cell.  Both lookups are keyed by the cell
and policy year, so they stay small however many policies there are, and Spark
broadcasts them on its own size check.  All KPIs are one grouped aggregate each over
the valued rows of a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunlin.functions.dates import month_text, policy_year, text_date
from dunlin.functions.timex import epoch_ms_at_offset

VALUATION_COLUMNS = ["pol_no", "user_id", "sex", "age_buy", "ppp", "policy_year", "buy_datetime",
                     "insur_code", "insur_name", "direction", "cv_1a", "cv_1b", "sur_ben", "np",
                     "rsv1_re", "rsv2_re", "np_", "prem_std", "prem_thismonth", "month"]

VALUATION_SPEC = ("pol_no string, user_id string, sex string, age_buy bigint, ppp int, policy_year int, "
                  "buy_datetime string, insur_code string, insur_name string, direction string, "
                  "cv_1a double, cv_1b double, sur_ben double, np double, rsv1_re decimal(17,0), "
                  "rsv2_re double, np_ decimal(12,0), prem_std decimal(14,6), "
                  "prem_thismonth decimal(14,6), month string")


def _policies(policies: DataFrame) -> DataFrame:
    return policies.select(
        "pol_no", "user_id", F.trim(F.col("ppp")).try_cast("int").alias("ppp"), "age_buy", "buy_datetime",
        "insur_code", "insur_name", "elapse_date", text_date("buy_datetime").alias("_buy"))


def months_range(first: str, last: str) -> tuple[Column, Column]:
    return F.to_date(F.lit(f"{first}-01")), F.to_date(F.lit(f"{last}-01"))


def value_policies(holders: DataFrame, policies: DataFrame, product: DataFrame, premiums: DataFrame,
                   report_day: Column | None = None, first: str | None = None, last: str | None = None,
                   include_new_business: bool = False, keep_internal: bool = False,
                   report_days: list[Column] | None = None) -> DataFrame:
    """Value policies for one report day, or for every month from ``first`` to ``last``.

    y = ceil(months_between(report day, purchase date) / 12).  A policy bought in the
    report month gets y = 0 and drops, unless ``include_new_business`` values it at y = 1.
    Lapsed policies are valued.  prem_std = P of the cell; prem_thismonth = P when
    y <= ppp and the calendar month of the report day is the purchase month, else 0.

    For a range, each policy gets one row per report month after its purchase month
    (a bounded ``sequence`` per policy, not a join with a month table); ``report_days``
    values a few given days in the same single pass.
    """
    df = holders.select("user_id", "sex", "direction").join(_policies(policies), "user_id")
    # The report months multiply the rows only after the shuffle of the join.
    if report_days is not None:
        df = df.withColumn("_D", F.explode(F.array(*report_days)))
    elif report_day is not None:
        df = df.withColumn("_D", report_day)
    else:
        lo, hi = months_range(first, last)
        start = F.greatest(lo, F.add_months(F.trunc("_buy", "month"), 1))
        months = F.when(start <= hi, F.sequence(start, hi, F.expr("interval 1 month")))
        df = df.withColumn("_D", F.explode(months))
    y = policy_year(F.col("_D"), F.col("_buy"))
    if include_new_business:
        y = F.when(F.trunc("_buy", "month") == F.col("_D"), F.lit(1)).otherwise(y)
    df = df.withColumn("policy_year", y)
    prod = product.select(F.col("sex"), F.col("ppp").cast("int").alias("ppp"),
                          F.col("age_buy").cast("long").alias("_age"), F.col("policy_year").cast("int"),
                          "cv_1a", "cv_1b", "sur_ben", "np", "rsv1_re", "rsv2_re", "np_")
    prem = premiums.select(F.col("sex"), F.col("ppp").cast("int").alias("ppp"),
                           F.col("age_buy").cast("long").alias("_age"),
                           F.col("prem").cast("decimal(14,6)").alias("prem_std"))
    df = (df.withColumn("_age", F.col("age_buy").cast("long"))
          .join(prod, ["sex", "ppp", "_age", "policy_year"])
          .join(prem, ["sex", "ppp", "_age"]))
    due = (F.col("policy_year") <= F.col("ppp")) & (F.month("_D") == F.month("_buy"))
    df = df.withColumn("prem_thismonth",
                       F.when(due, F.col("prem_std")).otherwise(F.lit(0).cast("decimal(14,6)")))
    df = df.withColumn("month", month_text(F.col("_D")))
    if keep_internal:
        return df
    return df.select(*VALUATION_COLUMNS)


def premium_growth(valued: DataFrame, month: str, last_month: str) -> DataFrame:
    """This month's and last month's premium due and the growth rate; always one row.

    A month without valued rows gives a NULL total, and growth is NULL when either total
    is NULL or last month's is 0.
    """
    this = F.sum(F.when(F.col("month") == month, F.col("prem_thismonth"))).cast("decimal(24,6)")
    last = F.sum(F.when(F.col("month") == last_month, F.col("prem_thismonth"))).cast("decimal(24,6)")
    out = valued.filter(F.col("month").isin(month, last_month)).agg(this.alias("prem_this"),
                                                                   last.alias("prem_last"))
    growth = F.try_divide((F.col("prem_this") - F.col("prem_last")).cast("double"),
                          F.col("prem_last").cast("double"))
    return out.select(F.lit(month).alias("month"), "prem_this", "prem_last",
                      F.when(F.col("prem_last") != 0, growth).alias("growth"))


def instalments_paid(y: Column, m: Column, lapse: Column, report_day: Column, buy: Column) -> Column:
    """Premium instalments paid to date; the first matching rule wins.

    y if y <= m and the policy has not lapsed before the report day; m if y > m and it did
    not lapse before the end of the premium term E = purchase + m years;
    ceil(months_between(lapse, purchase) / 12) if it lapsed before E; otherwise NULL.
    """
    end = F.add_months(buy, m * 12)
    return (F.when((y <= m) & (lapse.isNull() | (lapse >= report_day)), y)
            .when((y > m) & (lapse.isNull() | (lapse > end)), m)
            .when(lapse < end, policy_year(lapse, buy)))


def first_year_premium_share(valued: DataFrame, policies: DataFrame, month: str) -> DataFrame:
    """Share of first-year premium in all premium paid to date: sum(prem_std) /
    sum(prem_std * instalments paid), over the valued policies of the month."""
    pol = policies.select("pol_no", text_date("elapse_date").alias("_lapse"),
                          text_date("buy_datetime").alias("_buy"))
    day = F.to_date(F.lit(f"{month}-01"))
    df = valued.filter(F.col("month") == month).join(pol, "pol_no")
    k = instalments_paid(F.col("policy_year"), F.col("ppp"), F.col("_lapse"), day, F.col("_buy"))
    out = df.agg(F.sum("prem_std").cast("decimal(24,6)").alias("first_prem"),
                 F.sum(F.col("prem_std") * k).cast("decimal(24,6)").alias("total_prem"))
    share = F.try_divide(F.col("first_prem").cast("double"), F.col("total_prem").cast("double"))
    return out.select(F.lit(month).alias("month"), "first_prem", "total_prem",
                      F.when(F.col("total_prem") != 0, share).alias("share"))


def new_business_avg_premium(valued_nb: DataFrame, month: str) -> DataFrame:
    """Average premium per policy bought in the month, by product.  ``valued_nb`` is a
    valuation that includes new business at policy year 1."""
    df = valued_nb.filter((F.col("month") == month)
                          & (month_text(text_date("buy_datetime")) == F.lit(month)))
    return (df.groupBy("insur_code", "insur_name")
            .agg(F.count(F.lit(1)).alias("n_policies"), F.sum("prem_thismonth").alias("_p"))
            .select("insur_code", "insur_name", "n_policies",
                    (F.col("_p").cast("double") / F.col("n_policies")).alias("prem_per_pol")))


def claim_incidence(valued: DataFrame, holders: DataFrame, claims: DataFrame, month: str) -> DataFrame:
    """Death and disability claim shares by product and age at claim.

    The valued rows meet the holders again on ``user_id`` (for the birthday) and then
    every matching claim row on ``pol_no``.  Age = ceil(months_between(claim date,
    birthday) / 12).  The shares divide by all the product's claims, not by exposure, and
    policies without claims form the NULL-age group.
    """
    h = holders.select("user_id", text_date("birthday").alias("_birth"))
    c = claims.select("pol_no", "claim_item", text_date("claim_date").alias("_claim"),
                      F.lit(1).alias("_has"))
    df = (valued.filter(F.col("month") == month).select("pol_no", "user_id", "insur_code", "insur_name")
          .join(h, "user_id").join(c, "pol_no", "left"))
    df = df.withColumn("age", policy_year(F.col("_claim"), F.col("_birth")))
    g = df.groupBy("insur_code", "insur_name", "age").agg(
        F.count_if(F.col("claim_item").contains("sgbxj")).alias("sg_cnt"),
        F.count_if(F.col("claim_item").contains("scbxj")).alias("sc_cnt"),
        F.count("_has").alias("_cnt"))
    g = g.withColumn("all_cnt", F.sum("_cnt").over(Window.partitionBy("insur_code", "insur_name")))
    return g.select("insur_code", "insur_name", "age", "sg_cnt", "sc_cnt", "all_cnt",
                    F.try_divide(F.col("sg_cnt").cast("double"), F.col("all_cnt").cast("double")).alias("sg_rate"),
                    F.try_divide(F.col("sc_cnt").cast("double"), F.col("all_cnt").cast("double")).alias("sc_rate"))


def new_business_margin(valued: DataFrame, premiums: DataFrame, month: str) -> DataFrame:
    """Premium-weighted new-business value ratio by product:
    sum(prem_std * nbev) / sum(prem_std)."""
    p = premiums.select("sex", F.col("ppp").cast("int").alias("ppp"),
                        F.col("age_buy").cast("long").alias("age_buy"), "nbev")
    df = valued.filter(F.col("month") == month).join(p, ["sex", "ppp", "age_buy"])
    g = df.groupBy("insur_code", "insur_name").agg(
        F.sum(F.col("prem_std") * F.col("nbev")).alias("_w"), F.sum("prem_std").alias("_p"))
    return g.select("insur_code", "insur_name",
                    F.try_divide(F.col("_w").cast("double"), F.col("_p").cast("double")).alias("nbev"))


def high_net_worth_share(valued: DataFrame, holders: DataFrame, month: str,
                         threshold: int = 10_000_000) -> DataFrame:
    """Share of valued policy rows whose holder earns at least ``threshold`` a year."""
    df = valued.filter(F.col("month") == month).select("user_id").join(
        holders.select("user_id", "income"), "user_id")
    out = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("income") >= threshold).alias("n_high"))
    return out.select(F.lit(month).alias("month"), "n_rows", "n_high",
                      F.try_divide(F.col("n_high").cast("double"), F.col("n_rows").cast("double"))
                      .alias("high_net_rate"))


def regional_summary(valued: DataFrame, month: str) -> DataFrame:
    """Per region: valued policy rows (not people) and totals of premium due, cash value,
    survival benefit and reserve."""
    return (valued.filter(F.col("month") == month).groupBy("direction").agg(
        F.count(F.lit(1)).alias("sum_users"),
        F.sum("prem_thismonth").cast("decimal(24,6)").alias("sum_prem"),
        F.sum("cv_1b").alias("sum_cv_1b"), F.sum("sur_ben").alias("sum_sur_ben"),
        F.sum("rsv2_re").alias("sum_rsv2_re")))


def policy_events(policies: DataFrame, claims: DataFrame, hours: int = 8) -> DataFrame:
    """Purchases, lapses and claims with their time in epoch milliseconds (``ts_ms``).

    Dates are local text at a fixed offset from UTC.  A missing date gives no event, and text
    that is no date an event without time."""
    dates = F.array(*[F.struct(F.lit(e).alias("event"), F.col(c).alias("text"))
                      for e, c in (("purchase", "buy_datetime"), ("lapse", "elapse_date"))])
    own = policies.select("user_id", "pol_no", F.inline(dates))
    events = own.unionByName(claims.select("user_id", "pol_no", F.lit("claim").alias("event"), F.col("claim_date").alias("text")))
    return events.filter("text is not null").select(
        "user_id", "pol_no", "event", epoch_ms_at_offset(F.col("text"), hours).alias("ts_ms"))


def persistency(policies: DataFrame, months: int = 13, cut_off: str = "2024-12-31") -> DataFrame:
    """Share of policies still in force so many months after purchase, by product and year.

    A policy counts if its test day, as many months after purchase or the last day of a shorter
    month, is not after ``cut_off``.  It is kept unless it lapsed before that day."""
    df = policies.select("insur_code", "insur_name", text_date("buy_datetime").alias("buy"),
                         text_date("elapse_date").alias("lapse")).withColumn("test", F.add_months("buy", months))
    kept = F.col("lapse").isNull() | (F.col("lapse") >= F.col("test"))
    return df.filter(F.col("test") <= F.lit(cut_off).cast("date")).groupBy(
        "insur_code", "insur_name", F.year("buy").alias("buy_year")).agg(
        F.count("*").alias("n_policies"), F.count_if(kept).alias("n_kept")).withColumn(
        "persistency", F.col("n_kept") / F.col("n_policies"))
