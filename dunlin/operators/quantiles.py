"""Exact quantiles without gathering a column in one place.

An exact quantile needs the values at two ranks of the sorted column.  Gathering all
values (or one count per distinct value) of a column or group into one aggregation
buffer does not scale: an id column has as many distinct values as rows.  Here:

1. ``percentile_approx`` gives, per group and column, a narrow value bracket around each
   wanted rank (its rank error is at most n / accuracy, and the bracket is wider than
   that).
2. One pass counts the values below each bracket and builds a histogram (value -> count)
   of the values inside it.  The histogram is bounded by the bracket, not by the column:
   ties collapse into one entry however many rows hold them.
3. A running count over each small histogram finds the values at the two ranks, and
   linear interpolation at position q (n - 1) gives the quantile.

If a bracket misses its rank (possible only if the approximation is worse than its
guarantee), that quantile is recomputed with a wider bracket, ending with the whole
range of that one group and column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunlin.operators.joins import broadcast_if_small

ACCURACY = 10_000


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL (a NULL group is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _long_values(df: DataFrame, cols: list[str], groups: list[str]) -> DataFrame:
    vals = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                               for c in cols]))
    long = df.select(*groups, vals.alias("_p")).select(*groups, "_p.column_name", "_p.v")
    return long.filter(F.col("v").isNotNull() & ~F.isnan("v"))


def _brackets(stats: DataFrame, probs: list[float], widen: float) -> DataFrame:
    """One row per group, column and probability with its ranks and bracket."""
    per = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(p).alias("prob")) for i, p in enumerate(probs)]))
    b = stats.select("*", per.alias("_q")).select("*", "_q.i", "_q.prob").drop("_q")
    pos = F.col("prob") * (F.col("n") - 1)
    b = b.withColumns({"pos": pos, "k_lo": F.floor(pos).cast("long"), "k_hi": F.ceil(pos).cast("long")})
    if widen >= 1:
        return b.withColumns({"lo": F.col("vmin"), "hi": F.col("vmax")})
    return b.withColumns({"lo": F.element_at("lows", F.col("i") + 1), "hi": F.element_at("highs", F.col("i") + 1)})


def exact_quantiles(df: DataFrame, cols: list[str], probs: list[float], groups: list[str] | None = None,
                    accuracy: int = ACCURACY) -> DataFrame:
    """Exact quantiles with linear interpolation (position q (n - 1) from 0) of each column
    over its non-NULL, non-NaN values, per group.  Returns
    ``groups..., column_name, i, prob, n, value`` (``i`` indexes ``probs``; ``value`` is
    NULL when n = 0)."""
    groups = list(groups or [])
    long = _long_values(df, cols, groups)
    result = None
    pending = None
    for widen in (3.0 / accuracy, 30.0 / accuracy, 1.0):
        lows = [max(0.0, p - widen) for p in probs]
        highs = [min(1.0, p + widen) for p in probs]
        stats = long.groupBy(*groups, "column_name").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("vmin"), F.max("v").alias("vmax"),
            F.percentile_approx("v", lows, accuracy).alias("lows"),
            F.percentile_approx("v", highs, accuracy).alias("highs"))
        br = _brackets(stats, probs, widen).select(*groups, "column_name", "i", "prob", "n", "pos", "k_lo", "k_hi",
                                                   "lo", "hi")
        if pending is not None:
            br = _join(br, pending, [*groups, "column_name", "i"], "left_semi")
        # One row per group, column and probability: small, kept for the check and the result.
        br = br.persist()
        found = _resolve(long, br, groups).persist()
        ok = found.filter(F.col("value_ok"))
        part = ok.select(*groups, "column_name", "i", "prob", "n", "value")
        result = part if result is None else result.unionByName(part)
        missed = found.filter(~F.col("value_ok")).select(*groups, "column_name", "i")
        if missed.limit(1).count() == 0:
            return result
        pending = missed
    return result


def _resolve(long: DataFrame, br: DataFrame, groups: list[str]) -> DataFrame:
    keys = [*groups, "column_name"]
    # The brackets are a few numbers per group, so the values stay where they are read.
    j = _join(long, broadcast_if_small(br.select(*keys, "i", "lo", "hi")), keys)
    # One aggregate gives both the count below the bracket and the histogram inside it:
    # each value is marked below (-1), inside (0) or above (1), and only inside values
    # keep their value as a grouping key.
    side = F.when(F.col("v") < F.col("lo"), F.lit(-1)).when(F.col("v") > F.col("hi"), F.lit(1)).otherwise(F.lit(0))
    marked = j.select(*keys, "i", side.alias("side"), F.when(side == 0, F.col("v")).alias("v"))
    counts = marked.groupBy(*keys, "i", "side", "v").agg(F.count(F.lit(1)).alias("c"))
    below = counts.filter(F.col("side") == -1).select(*keys, "i", F.col("c").alias("below"))
    hist = counts.filter(F.col("side") == 0).select(*keys, "i", "v", "c")
    w = Window.partitionBy(*keys, "i").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("upto", F.sum("c").over(w))
    hist = _join(hist, below, [*keys, "i"], "left").withColumn("below", F.coalesce(F.col("below"), F.lit(0)))
    hist = hist.withColumns({"first_rank": F.col("below") + F.col("upto") - F.col("c"),
                             "last_rank": F.col("below") + F.col("upto") - 1})
    b = _join(br, hist, [*keys, "i"], "left")
    at_lo = (F.col("k_lo") >= F.col("first_rank")) & (F.col("k_lo") <= F.col("last_rank"))
    at_hi = (F.col("k_hi") >= F.col("first_rank")) & (F.col("k_hi") <= F.col("last_rank"))
    got = b.groupBy(*keys, "i", "prob", "n", "pos", "k_lo").agg(
        F.max(F.when(at_lo, F.col("v"))).alias("v_lo"), F.max(F.when(at_hi, F.col("v"))).alias("v_hi"))
    value = F.col("v_lo") + (F.col("pos") - F.col("k_lo")) * (F.col("v_hi") - F.col("v_lo"))
    ok = (F.col("n") == 0) | (F.col("v_lo").isNotNull() & F.col("v_hi").isNotNull())
    return got.select(*keys, "i", "prob", "n", F.when(F.col("n") > 0, value).alias("value"), ok.alias("value_ok"))


def quantile_table(df: DataFrame, cols: list[str], probs: list[float], groups: list[str] | None = None,
                   accuracy: int = ACCURACY) -> DataFrame:
    """``groups..., column_name, n, q`` where ``q`` is the array of quantiles in ``probs``
    order."""
    groups = list(groups or [])
    q = exact_quantiles(df, cols, probs, groups, accuracy)
    agg = q.groupBy(*groups, "column_name").agg(
        F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("i", "value"))).alias("_q"))
    return agg.select(*groups, "column_name", "n", F.transform("_q", lambda s: s["value"]).alias("q"))
