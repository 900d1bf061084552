"""Data-quality audits of the client and claim tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.functions.checks import ALLOWED_TEXT, amount_in_words, id_card_verdict
from dunlin.functions.dates import text_date


def text_column_audit(df: DataFrame, cols: list[str], allowed: str = ALLOWED_TEXT) -> DataFrame:
    """Per text column: rows, values that are NULL or empty, blank (only white space) and
    bad (holding a character outside the allowed set), and the rest.  One pass: the
    columns are unpivoted and counted with conditional counts."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
                                         for c in cols])).alias("_kv")).select("_kv.*")
    v = F.col("v")
    empty = v.isNull() | (v == "")
    blank = ~empty & v.rlike(r"^\s+$")
    bad = ~empty & ~blank & ~v.rlike(allowed)
    g = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(empty).alias("n_empty"),
                                        F.count_if(blank).alias("n_blank"), F.count_if(bad).alias("n_bad"))
    return g.withColumn("n_ok", F.col("n_rows") - F.col("n_empty") - F.col("n_blank") - F.col("n_bad"))


def rekey(df: DataFrame, parts: list[str], hash_first: bool = True, sep: str = "_",
          hash_mode: str | None = None) -> DataFrame:
    """Add ``row_key``, the parts joined by ``sep`` (NULL parts as empty text).

    ``hash_mode``: 'first' (the default when ``hash_first``) replaces the first part by the
    lower-case hex MD5 of its UTF-8 text, 'each' hashes every part, 'all' hashes the whole
    joined key, and None keeps the text as it is.
    """
    mode = hash_mode if hash_mode is not None else ("first" if hash_first else None)
    cols = [F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts]
    if mode == "first":
        cols[0] = F.md5(cols[0])
    elif mode == "each":
        cols = [F.md5(c) for c in cols]
    key = F.concat_ws(sep, *cols)
    if mode == "all":
        key = F.md5(key)
    return df.withColumn("row_key", key)


def key_collisions(keyed: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Row keys used by two or more distinct ids, with their row and id counts."""
    g = keyed.groupBy("row_key").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(id_col).alias("n_users"))
    return g.filter(F.col("n_users") >= 2)


def id_card_audit(df: DataFrame, col: str = "id_card", by: str = "province") -> DataFrame:
    """Verdict counts of identity numbers per group (NULLs grouped)."""
    return df.select(F.col(by), id_card_verdict(F.col(col)).alias("verdict")).groupBy(by, "verdict").agg(
        F.count(F.lit(1)).alias("n"))


def amount_statements(df: DataFrame, keys: list[str], amount: str) -> DataFrame:
    """Exact totals per account (NULL amounts skipped) and each total in words."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_claims"),
                              F.sum(F.col(amount).cast("decimal(35,6)")).cast("decimal(38,6)").alias("total"))
    return g.withColumn("words", amount_in_words(F.col("total")))


def claim_quality(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Per product: claims, claims with a NULL date, item or amount, claims dated before
    their policy's purchase, negative amounts (reversals) and rows that repeat an earlier
    identical row.  Exact repeats are counted by one grouped aggregate over whole rows."""
    pol = policies.select("pol_no", text_date("buy_datetime").alias("_buy"))
    c = claims.join(pol.select("pol_no", "_buy"), "pol_no", "left")
    c = c.withColumn("_claim", text_date("claim_date"))
    per = c.groupBy("insur_code").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(F.col("claim_date").isNull()).alias("n_null_date"),
        F.count_if(F.col("claim_item").isNull()).alias("n_null_item"),
        F.count_if(F.col("claim_mnt").isNull()).alias("n_null_amount"),
        F.count_if(F.col("_claim") < F.col("_buy")).alias("n_before_purchase"),
        F.count_if(F.col("claim_mnt") < 0).alias("n_negative"))
    repeats = (claims.groupBy(*claims.columns).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("insur_code").agg(F.sum(F.col("_n") - 1).alias("n_repeated")))
    return per.join(repeats, "insur_code", "left").select(
        "insur_code", "n_claims", "n_null_date", "n_null_item", "n_null_amount", "n_before_purchase", "n_negative",
        F.coalesce(F.col("n_repeated"), F.lit(0)).cast("bigint").alias("n_repeated"))
