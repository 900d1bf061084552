"""Profiling jobs over the cross-sell lead table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators import profiling as pr
from dunlin.session import run_dir
from dunlin.sources.tables import read_table

ENCODED = ["gender", "age", "driving_license", "region_code", "previously_insured", "vehicle_age",
           "vehicle_damage", "annual_premium", "policy_sales_channel", "vintage", "response"]


def _leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cross_sell_leads")


def head_tail_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First and last n leads by id."""
    return pr.head_tail(_leads(spark, data_dir), "id", n)


def numeric_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each numeric lead column."""
    return pr.numeric_profile(_leads(spark, data_dir), pr.LEAD_NUMERIC)


def missing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and missing counts of every lead column."""
    return pr.missing_profile(_leads(spark, data_dir))


def categorical_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values and commonest value of the text columns."""
    return pr.categorical_profile(_leads(spark, data_dir), pr.LEAD_TEXT)


def distinct_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value of every lead column except id."""
    return pr.distinct_values(_leads(spark, data_dir))


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and shares of the categorical columns' values."""
    cols = ["gender", "vehicle_age", "vehicle_damage", "driving_license", "previously_insured", "response"]
    return pr.value_counts(_leads(spark, data_dir), cols)


def crosstab_job(spark: SparkSession, data_dir: str, row: str = "vehicle_age", col: str = "response",
                 by: str = "columns") -> DataFrame:
    """Contingency table of two lead columns as shares."""
    return pr.crosstab_normalized(_leads(spark, data_dir), row, col, by)


def class_share_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ages ranked by their share of all positive responses."""
    return pr.class_share_ranking(_leads(spark, data_dir), "age", "response")


def grouped_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median annual premium per response class."""
    return pr.grouped_median(_leads(spark, data_dir), ["response"], "annual_premium").withColumnRenamed(
        "median_annual_premium", "median_premium")


def grouped_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean response by vehicle age and vehicle damage."""
    return pr.grouped_mean(_leads(spark, data_dir), ["vehicle_age", "vehicle_damage"], "response")


def boxplot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of each numeric lead column."""
    return pr.boxplot_stats(_leads(spark, data_dir), [c for c in pr.LEAD_NUMERIC if c != "id"])


def iqr_outlier_job(spark: SparkSession, data_dir: str, k: float = 1.5, out_dir: str | None = None) -> DataFrame:
    """Leads with their outlier status; the clean rows are written as their own table."""
    out_dir = out_dir or run_dir(spark, "clean_leads")
    leads = _leads(spark, data_dir)
    flagged = pr.iqr_outliers(leads, pr.LEAD_NUMERIC, k)
    flagged.filter(F.col("status") == "clean").select(*leads.columns).write.mode("overwrite").parquet(out_dir)
    return flagged.select("id", "status", "outlier_columns")


def encode_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead table with its text categories as integer codes."""
    return pr.encode_categories(_leads(spark, data_dir))


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of encoded lead columns."""
    return pr.correlation_matrix(pr.encode_categories(_leads(spark, data_dir)), ENCODED)


def target_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead features ranked by correlation with the response."""
    corr = pr.correlation_matrix(pr.encode_categories(_leads(spark, data_dir)), ENCODED, ["response"])
    return pr.target_correlation_ranking(corr, "response")


def feature_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling features and the label."""
    return pr.feature_label_split(pr.encode_categories(_leads(spark, data_dir)))


def response_model_job(spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = 7) -> DataFrame:
    """Train a response classifier on leads with id mod 5 != 0 and score the held-out
    leads (id mod 5 = 0) by their chance of buying; the fitted model is saved."""
    from dunlin.operators.modeling import score_holdout

    model_dir = model_dir or run_dir(spark, "response_model")
    leads = _leads(spark, data_dir)
    feats = pr.feature_label_split(pr.encode_categories(leads), drop=("driving_license", "region_code",
                                                                      "policy_sales_channel", "gender", "vintage"))
    return score_holdout(feats, model_dir, seed)


# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
GROUPED_MEAN_SQL = """
SELECT vehicle_age, vehicle_damage, count(response) AS n, avg(response::DOUBLE) AS mean_response
FROM cross_sell_leads GROUP BY vehicle_age, vehicle_damage
"""

GROUPED_MEDIAN_SQL = """
SELECT response, count(annual_premium) FILTER (WHERE NOT isnan(annual_premium)) AS n,
       quantile_cont(annual_premium, 0.5) FILTER (WHERE NOT isnan(annual_premium)) AS median_premium
FROM cross_sell_leads GROUP BY response
"""

VALUE_COUNTS_SQL = """
WITH long AS (
  SELECT 'gender' AS column_name, gender AS value FROM cross_sell_leads
  UNION ALL SELECT 'vehicle_age', vehicle_age FROM cross_sell_leads
  UNION ALL SELECT 'vehicle_damage', vehicle_damage FROM cross_sell_leads
  UNION ALL SELECT 'driving_license', driving_license::VARCHAR FROM cross_sell_leads
  UNION ALL SELECT 'previously_insured', previously_insured::VARCHAR FROM cross_sell_leads
  UNION ALL SELECT 'response', response::VARCHAR FROM cross_sell_leads
), c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n, n::DOUBLE / sum(n) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value)::INTEGER AS rank
FROM c
"""

CATEGORICAL_PROFILE_SQL = """
WITH long AS (
  SELECT 'gender' AS column_name, gender AS value FROM cross_sell_leads
  UNION ALL SELECT 'vehicle_age', vehicle_age FROM cross_sell_leads
  UNION ALL SELECT 'vehicle_damage', vehicle_damage FROM cross_sell_leads
), c AS (SELECT column_name, value, count(*) AS cnt FROM long WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rk FROM c)
SELECT column_name, sum(cnt)::BIGINT AS n, count(*)::BIGINT AS n_distinct,
       max(value) FILTER (WHERE rk = 1) AS top, max(cnt) FILTER (WHERE rk = 1)::BIGINT AS freq
FROM r GROUP BY column_name
"""


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


_NUMS = [c for c in pr.LEAD_NUMERIC]
_BOX = [c for c in pr.LEAD_NUMERIC if c != "id"]


def _present(c: str) -> str:
    return f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)"


NUMERIC_PROFILE_SQL = _union([
    f"SELECT '{c}' AS column_name, count({c}) FILTER (WHERE {_present(c)}) AS n, "
    f"avg({c}::DOUBLE) FILTER (WHERE {_present(c)}) AS mean, stddev_samp({c}::DOUBLE) FILTER (WHERE {_present(c)}) AS std, "
    f"min({c}::DOUBLE) FILTER (WHERE {_present(c)}) AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) FILTER (WHERE {_present(c)}) AS p25, "
    f"quantile_cont({c}::DOUBLE, 0.5) FILTER (WHERE {_present(c)}) AS p50, "
    f"quantile_cont({c}::DOUBLE, 0.75) FILTER (WHERE {_present(c)}) AS p75, "
    f"max({c}::DOUBLE) FILTER (WHERE {_present(c)}) AS max FROM cross_sell_leads" for c in _NUMS])

_LEAD_TYPES = {"id": "bigint", "gender": "string", "age": "bigint", "driving_license": "bigint",
               "region_code": "double", "previously_insured": "bigint", "vehicle_age": "string",
               "vehicle_damage": "string", "annual_premium": "double", "policy_sales_channel": "double",
               "vintage": "bigint", "response": "bigint"}

MISSING_PROFILE_SQL = _union([
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {_present(c) if t == 'double' else c + ' IS NOT NULL'}) AS n_present, "
    f"count(*) - count(*) FILTER (WHERE {_present(c) if t == 'double' else c + ' IS NOT NULL'}) AS n_missing, "
    f"100.0 * (count(*) - count(*) FILTER (WHERE {_present(c) if t == 'double' else c + ' IS NOT NULL'})) "
    f"/ count(*) AS missing_pct FROM cross_sell_leads" for c, t in _LEAD_TYPES.items()])

_FENCES = _union([
    f"SELECT '{c}' AS column_name, quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.5) AS median, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM cross_sell_leads WHERE {_present(c)}" for c in _NUMS])

BOXPLOT_STATS_SQL = f"""
WITH q AS ({_FENCES}),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
v AS ({_union([f"SELECT '{c}' AS column_name, {c}::DOUBLE AS v FROM cross_sell_leads WHERE {_present(c)}" for c in _BOX])})
SELECT f.column_name, q1, median, q3, iqr, min(v) FILTER (WHERE v >= lo) AS lower_whisker,
       max(v) FILTER (WHERE v <= hi) AS upper_whisker, count(*) FILTER (WHERE v < lo OR v > hi) AS n_outliers
FROM f JOIN v USING (column_name) GROUP BY f.column_name, q1, median, q3, iqr
"""

IQR_OUTLIER_FILTER_SQL = f"""
WITH q AS ({_FENCES}),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
flags AS (
  SELECT l.id, [{", ".join(
      f"CASE WHEN (SELECT {c}::DOUBLE < lo OR {c}::DOUBLE > hi FROM f WHERE column_name = '{c}') THEN '{c}' END"
      for c in _NUMS)}] AS raw,
         {" OR ".join(f"NOT ({_present(c)})" for c in _NUMS)} AS any_missing
  FROM cross_sell_leads l)
SELECT id, CASE WHEN len(list_filter(raw, lambda x: x IS NOT NULL)) > 0 THEN 'outlier'
                WHEN any_missing THEN 'incomplete' ELSE 'clean' END AS status,
       list_filter(raw, lambda x: x IS NOT NULL) AS outlier_columns
FROM flags
"""

CROSSTAB_NORMALIZED_SQL = """
WITH b AS (SELECT vehicle_age AS row_value, response::VARCHAR AS col_value FROM cross_sell_leads
           WHERE vehicle_age IS NOT NULL AND response IS NOT NULL),
r AS (SELECT DISTINCT row_value FROM b), c AS (SELECT DISTINCT col_value FROM b),
n AS (SELECT row_value, col_value, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT r.row_value, c.col_value, coalesce(n.n, 0) AS n FROM r CROSS JOIN c
      LEFT JOIN n ON n.row_value = r.row_value AND n.col_value = c.col_value)
SELECT row_value, col_value, n, n::DOUBLE / nullif(sum(n) OVER (PARTITION BY col_value), 0) AS share FROM g
"""

CLASS_SHARE_RANKING_SQL = """
WITH g AS (SELECT age, count(*) FILTER (WHERE response = 1) AS n_yes FROM cross_sell_leads
           WHERE age IS NOT NULL AND response IS NOT NULL GROUP BY age),
s AS (SELECT *, CASE WHEN sum(n_yes) OVER () > 0 THEN n_yes::DOUBLE / sum(n_yes) OVER () ELSE 0.0 END AS share FROM g)
SELECT age, n_yes, share, row_number() OVER (ORDER BY share DESC, age)::INTEGER AS rank FROM s
"""

HEAD_TAIL_SQL = """
SELECT * FROM (SELECT 'head' AS "end", row_number() OVER (ORDER BY id)::INTEGER AS rank, * FROM cross_sell_leads)
WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'tail' AS "end", row_number() OVER (ORDER BY id DESC)::INTEGER AS rank, * FROM cross_sell_leads)
WHERE rank <= 10
"""


def _text_sql(c: str, t: str) -> str:
    if t == "double":
        return (f"CASE WHEN {c} IS NULL THEN NULL WHEN isnan({c}) THEN 'NaN' "
                f"WHEN {c} = floor({c}) AND abs({c}) < 1e15 THEN {c}::BIGINT::VARCHAR || '.0' ELSE {c}::VARCHAR END")
    return f"{c}::VARCHAR"


DISTINCT_VALUES_SQL = _union([
    f"SELECT DISTINCT '{c}' AS column_name, {_text_sql(c, t)} AS value FROM cross_sell_leads"
    for c, t in _LEAD_TYPES.items() if c != "id"])

ENCODE_CATEGORIES_SQL = """
SELECT id, CASE gender WHEN 'Male' THEN 0 WHEN 'Female' THEN 1 END::INTEGER AS gender, age, driving_license,
       region_code, previously_insured,
       CASE vehicle_age WHEN '< 1 Year' THEN 0 WHEN '1-2 Year' THEN 1 WHEN '> 2 Years' THEN 2 END::INTEGER AS vehicle_age,
       CASE vehicle_damage WHEN 'No' THEN 0 WHEN 'Yes' THEN 1 END::INTEGER AS vehicle_damage,
       annual_premium, policy_sales_channel, vintage, response
FROM cross_sell_leads
"""

FEATURE_LABEL_SPLIT_SQL = f"""
SELECT age, previously_insured, vehicle_age, vehicle_damage, annual_premium, response AS label
FROM ({ENCODE_CATEGORIES_SQL})
"""

_PAIRS = [(a, b) for i, a in enumerate(ENCODED) for b in ENCODED[i:]]


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}::DOUBLE) AND NOT isnan({b}::DOUBLE)"
    n = f"count(*) FILTER (WHERE {both})"
    r = (f"covar_samp({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {both}) / nullif(stddev_samp({a}::DOUBLE) "
         f"FILTER (WHERE {both}) * stddev_samp({b}::DOUBLE) FILTER (WHERE {both}), 0)")
    return f"SELECT '{a}' AS col_a, '{b}' AS col_b, {n} AS n, CASE WHEN {n} >= 2 THEN {r} END AS corr FROM enc"


CORRELATION_MATRIX_SQL = f"""
WITH enc AS ({ENCODE_CATEGORIES_SQL}),
half AS ({_union([_corr_sql(a, b) for a, b in _PAIRS])})
SELECT col_a, col_b, n, corr FROM half
UNION ALL SELECT col_b, col_a, n, corr FROM half WHERE col_a <> col_b
"""

TARGET_CORRELATION_RANKING_SQL = f"""
WITH m AS ({CORRELATION_MATRIX_SQL})
SELECT col_a AS feature, corr, row_number() OVER (ORDER BY corr DESC NULLS LAST, col_a)::INTEGER AS rank
FROM m WHERE col_b = 'response' AND col_a <> 'response'
"""
