"""Data-quality jobs over the client and claim tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunlin.operators import quality as q
from dunlin.sources.tables import read_table


def client_text_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank and badly-charactered values of the client text columns."""
    return q.text_column_audit(read_table(spark, data_dir, "policy_holders"), ["name", "province", "city", "direction"])


def client_rekey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store row keys (MD5 of name, birthday, phone) shared by different client ids."""
    keyed = q.rekey(read_table(spark, data_dir, "policy_holders"), ["name", "birthday", "phone"])
    return q.key_collisions(keyed, "user_id")


def id_card_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity-number verdicts per province."""
    return q.id_card_audit(read_table(spark, data_dir, "policy_holders"))


def claim_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim totals per client written in Chinese financial numerals."""
    return q.amount_statements(read_table(spark, data_dir, "claims"), ["user_id"], "claim_mnt")


# Reference SQL (DuckDB) of the re-keying report, used by the tests.
CLIENT_REKEY_COLLISIONS_SQL = """
SELECT md5(coalesce(name, '')) || '_' || coalesce(birthday, '') || '_' || coalesce(phone, '') AS row_key,
       count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM policy_holders GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
"""

ID_CARD_AUDIT_SQL = """
WITH t AS (SELECT province, id_card, trim(id_card, ' ') AS c FROM policy_holders),
v AS (
  SELECT province, CASE
    WHEN id_card IS NULL THEN NULL
    WHEN length(c) <> 18 THEN 'bad_length'
    WHEN NOT regexp_full_match(c, '[1-9][0-9]{5}(18|19|20)[0-9]{2}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])[0-9]{3}[0-9Xx]')
      THEN 'bad_format'
    WHEN substr(c, 18, 1) <> (SELECT CASE WHEN m = 10 THEN 'X' ELSE m::VARCHAR END FROM (
           SELECT (12 - list_sum(list_transform(range(1, 18),
             lambda i: TRY_CAST(substr(c, i, 1) AS INTEGER) * ((2 ** (18 - i))::BIGINT % 11))) % 11) % 11 AS m)) THEN 'bad_check'
    ELSE 'valid' END AS verdict
  FROM t)
SELECT province, verdict, count(*) AS n FROM v GROUP BY ALL
"""

CLIENT_TEXT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS n_empty,
       count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '[ \\t\\n\\r\\f\\v]+')) AS n_blank,
       count(*) FILTER (WHERE {c} <> '' AND NOT regexp_full_match({c}, '[ \\t\\n\\r\\f\\v]+')
         AND NOT regexp_full_match({c}, '[\\x{{4E00}}-\\x{{9FA5}}A-Za-z0-9\\[\\]\\-_+{{}}:：“<>`?!—·~@#$%^&*()、，。；‘【】！￥…（）"]+')) AS n_bad,
       0 AS n_ok
       FROM policy_holders""" for c in ["name", "province", "city", "direction"])
CLIENT_TEXT_AUDIT_SQL = f"""
SELECT column_name, n_rows, n_empty, n_blank, n_bad, n_rows - n_empty - n_blank - n_bad AS n_ok
FROM ({CLIENT_TEXT_AUDIT_SQL})
"""

# Amounts in words, standard wording: per digit (most significant first, place p), a 零
# when the digit above is zero and a non-zero digit came earlier, the digit and its place
# unit, and the group unit at the end of a group that has a non-zero digit.
CLAIM_AMOUNT_STATEMENTS_SQL = """
WITH t AS (SELECT user_id, count(*) AS n_claims, sum(claim_mnt)::DECIMAL(38,6) AS total FROM claims GROUP BY user_id),
r AS (SELECT *, round(total, 2) AS amt FROM t),
d AS (SELECT *, abs(amt) AS a,
        list_transform(string_split(floor(abs(amt))::DECIMAL(38,0)::VARCHAR, ''), lambda x: x::INTEGER) AS dg,
        ((abs(amt) - floor(abs(amt))) * 100)::INTEGER AS cents
      FROM r),
w AS (
  SELECT *, array_to_string(list_transform(range(1, len(dg) + 1), lambda i:
      CASE WHEN dg[i] <> 0 THEN
        CASE WHEN i > 1 AND dg[i - 1] = 0 AND list_max(dg[1:i - 1]) > 0 THEN '零' ELSE '' END
        || ['零','壹','贰','叁','肆','伍','陆','柒','捌','玖'][dg[i] + 1]
        || ['', '拾', '佰', '仟'][((len(dg) - i) % 4) + 1]
      ELSE '' END
      || CASE WHEN (len(dg) - i) % 4 = 0 AND list_max(dg[greatest(1, i - 3):i]) > 0
              THEN ['', '万', '亿', '万'][least((len(dg) - i) // 4, 3) + 1] ELSE '' END), '') AS iw
  FROM d)
SELECT user_id, n_claims, total,
  CASE WHEN total IS NULL THEN NULL ELSE
    CASE WHEN amt < 0 THEN '负' ELSE '' END || CASE WHEN iw = '' THEN '零' ELSE iw END ||
    CASE WHEN cents = 0 THEN '元整' ELSE '元' ||
      CASE WHEN cents // 10 <> 0 THEN ['零','壹','贰','叁','肆','伍','陆','柒','捌','玖'][cents // 10 + 1] || '角' ELSE '' END ||
      CASE WHEN cents % 10 <> 0 THEN ['零','壹','贰','叁','肆','伍','陆','柒','捌','玖'][cents % 10 + 1] || '分' ELSE '' END
    END END AS words
FROM w
"""


def claim_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: claims with missing fields, dated before purchase, negative or repeated."""
    return q.claim_quality(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "policies"))


CLAIM_QUALITY_AUDIT_SQL = """
WITH c AS (SELECT c.*, TRY_CAST(trim(c.claim_date) AS DATE) AS cd, TRY_CAST(trim(p.buy_datetime) AS DATE) AS bd
           FROM claims c LEFT JOIN policies p ON p.pol_no = c.pol_no),
per AS (SELECT insur_code, count(*) AS n_claims, count(*) FILTER (WHERE claim_date IS NULL) AS n_null_date,
               count(*) FILTER (WHERE claim_item IS NULL) AS n_null_item,
               count(*) FILTER (WHERE claim_mnt IS NULL) AS n_null_amount,
               count(*) FILTER (WHERE cd < bd) AS n_before_purchase,
               count(*) FILTER (WHERE claim_mnt < 0) AS n_negative
        FROM c GROUP BY insur_code),
rep AS (SELECT insur_code, sum(k - 1) AS n_repeated FROM (
          SELECT insur_code, count(*) AS k FROM claims
          GROUP BY pol_no, user_id, buy_datetime, insur_code, claim_date, claim_item, claim_mnt) GROUP BY insur_code)
SELECT per.*, coalesce(rep.n_repeated, 0)::BIGINT AS n_repeated FROM per LEFT JOIN rep USING (insur_code)
"""
