"""Table profiling as Spark aggregations.

Each profile is one aggregate pass over the table however many columns it covers: the
per-column statistics are computed side by side in a single ``agg`` and turned into one
row per column afterwards.  Fences and whiskers need the quartiles first, so those
profiles take two passes; the quartiles travel to the second pass as literals (a fixed
handful of numbers per column, never table rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from dunlin.operators.quantiles import quantile_table

LEAD_NUMERIC = ["id", "age", "driving_license", "region_code", "previously_insured", "annual_premium",
                "policy_sales_channel", "vintage", "response"]
LEAD_TEXT = ["gender", "vehicle_age", "vehicle_damage"]

# The integer codes of the lead table's three text categories.
CATEGORY_CODES = {
    "gender": {"Male": 0, "Female": 1},
    "vehicle_damage": {"No": 0, "Yes": 1},
    "vehicle_age": {"< 1 Year": 0, "1-2 Year": 1, "> 2 Years": 2},
}


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (DoubleType, FloatType))


def _present(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) if _is_float(df, c) else col.isNotNull()


def _long(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def numeric_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample standard deviation, min, quartiles (linear interpolation) and
    max of each column over its non-NULL, non-NaN values.  Moments come from one
    aggregate pass; the quartiles are exact and computed without gathering a column."""
    aggs = []
    for c in cols:
        v = F.when(_present(df, c), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__std"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__max").alias("max")) for c in cols]
    moments = one.select(_long(rows))
    q = quantile_table(df, cols, [0.25, 0.5, 0.75]).select("column_name", "q")
    out = moments.join(q, "column_name", "left")
    return out.select("column_name", "n", "mean", "std", "min", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: stored type, present values (not NULL, not NaN), missing values and the
    missing percentage."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(_present(df, c)).alias(f"{c}__p") for c in df.columns]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col(f"{c}__p").alias("n_present"), (F.col("__rows") - F.col(f"{c}__p")).alias("n_missing"),
                     F.try_divide(100.0 * (F.col("__rows") - F.col(f"{c}__p")), F.col("__rows")).alias("missing_pct"))
            for c in df.columns]
    return one.select(_long(rows))


def as_text(df: DataFrame, c: str) -> Column:
    """A value as text: integers in plain digits, doubles in plain decimal notation with at
    least one digit after the point, text as stored."""
    col = F.col(c)
    if _is_float(df, c):
        plain = F.regexp_replace(col.cast("decimal(38,18)").cast("string"), r"0+$", "")
        plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
        return F.when(F.isnan(col), F.lit("NaN")).otherwise(plain)
    return col.cast("string")


def melt(df: DataFrame, cols: list[str]) -> DataFrame:
    """Long form ``(column_name, value)`` of the chosen columns, values as text."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(df, c).alias("value"))
                                         for c in cols])).alias("_kv")).select("_kv.*")


def categorical_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, number of distinct values, commonest value (ties to the smallest in code
    point order) and its frequency, over the non-NULL values of each column."""
    counts = melt(df, cols).filter(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    per = counts.groupBy("column_name").agg(
        F.sum("count").alias("n"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct("value", "count"),
                 F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("_t"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(per, "column_name", "left")
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                      F.col("_t.value").alias("top"), F.col("_t.count").alias("freq"))


def distinct_values(df: DataFrame, exclude: tuple[str, ...] = ("id",)) -> DataFrame:
    """Every distinct value of every column (NULL counts as a value), as text."""
    cols = [c for c in df.columns if c not in exclude]
    return melt(df, cols).distinct()


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Counts and shares of each non-NULL value per column, ranked largest first (ties by
    value text)."""
    counts = melt(df, cols).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name")
    return counts.select(
        "column_name", "value", "n", (F.col("n") / F.sum("n").over(w)).alias("share"),
        F.row_number().over(w.orderBy(F.desc("n"), "value")).alias("rank"))


def value_counts_by(df: DataFrame, col: str, by: str) -> DataFrame:
    """Counts of each value of ``col`` within each value of ``by`` (NULLs left out): the
    data behind a count plot split by a second column."""
    base = df.select(as_text(df, by).alias("by_value"), as_text(df, col).alias("value")).dropna()
    return base.groupBy("by_value", "value").agg(F.count(F.lit(1)).alias("n"))


def crosstab_normalized(df: DataFrame, row: str, col: str, by: str = "columns") -> DataFrame:
    """Contingency table of two columns in long form, with missing pairs as 0 and each
    count as a share of its column value (``by='columns'``) or row value (``'index'``).

    The zero-filled grid comes from ``pivot`` (which learns the distinct column values
    with one small aggregate) rather than from a cross join of the two value sets.
    """
    if by not in ("columns", "index"):
        raise ValueError("by must be 'columns' or 'index'")
    base = df.select(as_text(df, row).alias("row_value"), as_text(df, col).alias("col_value")).dropna()
    wide = base.groupBy("row_value").pivot("col_value").count()
    values = [c for c in wide.columns if c != "row_value"]
    long = wide.select("row_value", F.explode(F.array(*[
        F.struct(F.lit(v).alias("col_value"), F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("bigint").alias("n"))
        for v in values])).alias("_c")).select("row_value", "_c.col_value", "_c.n")
    part = "col_value" if by == "columns" else "row_value"
    return long.withColumn("share", F.try_divide(F.col("n").cast("double"),
                                                 F.sum("n").over(Window.partitionBy(part)).cast("double")))


def class_share_ranking(df: DataFrame, group: str = "age", label: str = "response", positive: int = 1) -> DataFrame:
    """Groups ranked by their share of all positive labels (0 when there are none)."""
    g = df.filter(F.col(group).isNotNull() & F.col(label).isNotNull()).groupBy(group).agg(
        F.count_if(F.col(label) == positive).alias("n_yes"))
    total = F.sum("n_yes").over(Window.partitionBy(F.lit(1)))
    g = g.withColumn("share", F.when(total > 0, F.col("n_yes") / total).otherwise(F.lit(0.0)))
    return g.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc("share"), group)))


def grouped_median(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count), computed
    without gathering a group's values in one place; groups without values get n = 0."""
    v = F.when(_present(df, col), F.col(col).cast("double"))
    counts = df.groupBy(*keys).agg(F.count(v).alias("n"))
    med = quantile_table(df.select(*keys, col), [col], [0.5], keys).select(
        *keys, F.col("q")[0].alias(f"median_{col}"))
    return counts.join(med, [counts[k].eqNullSafe(med[k]) for k in keys], "left").select(
        *[counts[k] for k in keys], "n", f"median_{col}")


def grouped_mean(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Mean of ``col`` per group, with the number of non-NULL values."""
    return df.groupBy(*keys).agg(F.count(col).alias("n"), F.avg(F.col(col).cast("double")).alias(f"mean_{col}"))


def quartiles(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None, float | None]]:
    """Exact q1, median and q3 of each column; a handful of numbers per column come back
    to the driver."""
    rows = quantile_table(df, cols, [0.25, 0.5, 0.75]).collect()
    got = {r.column_name: tuple(r.q) for r in rows}
    return {c: got.get(c, (None, None, None)) for c in cols}


def boxplot_stats(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whisker ends (the furthest values within k IQR of the box) and the number
    of values outside the fences, per column."""
    q = quartiles(df, cols)
    aggs, rows = [], []
    for c in cols:
        q1, med, q3 = q[c]
        v = F.when(_present(df, c), F.col(c).cast("double"))
        if q1 is None:
            lo = hi = F.lit(None).cast("double")
            iqr = None
        else:
            iqr = q3 - q1
            lo, hi = F.lit(q1 - k * iqr), F.lit(q3 + k * iqr)
        aggs += [F.min(F.when(v >= lo, v)).alias(f"{c}__lw"), F.max(F.when(v <= hi, v)).alias(f"{c}__uw"),
                 F.count_if((v < lo) | (v > hi)).alias(f"{c}__out")]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(q1).cast("double").alias("q1"),
                             F.lit(med).cast("double").alias("median"), F.lit(q3).cast("double").alias("q3"),
                             F.lit(iqr).cast("double").alias("iqr"), F.col(f"{c}__lw").alias("lower_whisker"),
                             F.col(f"{c}__uw").alias("upper_whisker"), F.col(f"{c}__out").alias("n_outliers")))
    return df.agg(*aggs).select(_long(rows))


def iqr_outliers(df: DataFrame, cols: list[str], k: float = 1.5, id_col: str = "id") -> DataFrame:
    """Every row with its status against fences taken from the whole table: 'outlier' when
    some present value lies outside its fence, 'incomplete' when none does but a value is
    missing, else 'clean'; ``outlier_columns`` lists the offending columns in order."""
    q = quartiles(df, cols)
    flags, missing = [], []
    for c in cols:
        q1, _, q3 = q[c]
        v = F.when(_present(df, c), F.col(c).cast("double"))
        if q1 is None:
            out = F.lit(False)
        else:
            iqr = q3 - q1
            out = F.coalesce((v < F.lit(q1 - k * iqr)) | (v > F.lit(q3 + k * iqr)), F.lit(False))
        flags.append(F.when(out, F.lit(c)))
        missing.append(v.isNull())
    names = F.filter(F.array(*flags), lambda x: x.isNotNull())
    any_missing = F.lit(False)
    for m in missing:
        any_missing = any_missing | m
    status = (F.when(F.size(names) > 0, F.lit("outlier")).when(any_missing, F.lit("incomplete"))
              .otherwise(F.lit("clean")))
    return df.select("*", status.alias("status"), names.alias("outlier_columns"))


def encode_categories(df: DataFrame, mappings: dict[str, dict[str, int]] = CATEGORY_CODES) -> DataFrame:
    """Replace text categories with integer codes; unmapped text and NULL give NULL."""
    out = []
    for c in df.columns:
        if c in mappings:
            m = F.create_map(*[x for k, v in mappings[c].items() for x in (F.lit(k), F.lit(v))])
            out.append(F.try_element_at(m, F.col(c)).cast("int").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def correlation_matrix(df: DataFrame, cols: list[str], of: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over the rows where both are present.

    Each row gives one row per column of ``of`` (by default all ``cols``), whose aggregate
    has one correlation per other column; partial sums are all that is shuffled.  Pairs
    without a column in ``of`` are left out.  A constant column or fewer than two rows
    gives NULL instead of an error.
    """
    of = of or cols
    value = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols}
    rows = df.select(F.explode(F.array(*[F.struct(F.lit(a).alias("name"), value[a].alias("x")) for a in of])).alias("_of"),
                     *[value[c].alias(c) for c in cols]).filter(F.col("_of.x").isNotNull())
    x = F.col("_of.x")

    def correlation(c: str) -> Column:
        spread = F.stddev_samp(F.when(F.col(c).isNotNull(), x)) * F.stddev_samp(c)
        return F.try_divide(F.covar_samp(x, c), spread)

    pairs = F.array(*[F.struct(F.lit(c).alias("b"), F.count(c).alias("n"), correlation(c).alias("r")) for c in cols])
    sums = rows.groupBy(F.col("_of.name").alias("_name")).agg(pairs.alias("_pairs"))
    g = sums.select(F.col("_name").alias("a"), F.explode("_pairs").alias("q")).select("a", "q.*")
    # One value serves both orders of a pair, so they are equal to the last digit.
    g = g.filter(~F.col("b").isin(of) | (F.col("a") <= F.col("b")))
    sides = F.array_distinct(F.array(F.struct(F.col("a").alias("col_a"), F.col("b").alias("col_b")),
                                     F.struct(F.col("b").alias("col_a"), F.col("a").alias("col_b"))))
    present = g.select(F.explode(sides).alias("k"), "n", F.when(F.col("n") >= 2, F.col("r")).alias(
        "corr")).select("k.*", "n", "corr")
    # Pairs with no row where both are present still get a row (n = 0, NULL corr).
    keys = df.sparkSession.createDataFrame([(a, b) for a in cols for b in cols if a in of or b in of],
                                           "col_a string, col_b string")
    return keys.join(present, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "corr")


def target_correlation_ranking(corr: DataFrame, target: str) -> DataFrame:
    """Features ranked by signed correlation with ``target``, highest first, NULL last."""
    df = corr.filter((F.col("col_b") == target) & (F.col("col_a") != target)).select(
        F.col("col_a").alias("feature"), "corr")
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc_nulls_last("corr"), "feature")
    return df.withColumn("rank", F.row_number().over(w))


def head_tail(df: DataFrame, order: str, n: int = 10) -> DataFrame:
    """The first and last ``n`` rows by ``order``; rank 1 is the smallest (head) or the
    largest (tail)."""
    cols = df.columns
    # Each side is first cut to n rows (a top-n per task, then a merge), so the ranking
    # window sees at most n rows.
    head = df.orderBy(F.asc(order)).limit(n)
    head = head.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.asc(order))))
    tail = df.orderBy(F.desc(order)).limit(n)
    tail = tail.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.desc(order))))
    head, tail = head.withColumn("end", F.lit("head")), tail.withColumn("end", F.lit("tail"))
    return head.unionByName(tail).select("end", "rank", *cols)


def feature_label_split(encoded: DataFrame, label: str = "response",
                        drop: tuple[str, ...] = ("id", "driving_license", "region_code", "policy_sales_channel",
                                                 "gender", "vintage")) -> DataFrame:
    """Features kept for modelling and the label set apart; no row is removed."""
    feats = [c for c in encoded.columns if c not in drop and c != label]
    return encoded.select(*feats, F.col(label).alias("label"))
