"""Mixing sources to target weights under a hierarchical token budget.

The budget flows down a tree of domains, languages and sources.  A node that cannot use
its share, because its documents are exhausted after the allowed epochs, leaves the rest
to its siblings; only what a whole branch cannot use goes back to the branches beside it.
Each source then gives whole epochs of its documents and a prefix of one more, in an order
drawn anew for every epoch from a seed.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.arrow import with_arrow_columns
from dunlin.llm.tables import keeps_columns, read_table, row_key, stage

LEVELS = ("domain", "language", "origin")
SEED = 17
MAX_EPOCHS = 2
#: Weights by path; a node that is not named weighs 1 among its siblings.
WEIGHTS = {("web",): 3.0, ("books",): 2.0, ("web", "en"): 4.0, ("books", "en"): 2.0, ("web", "en", "src0"): 3.0}
#: Places with the same bits above these form a range: 4096 in all, of which one is looked into.
RANGE_BITS = 52


def tree_path(lang: Column, source: Column) -> list[Column]:
    """Domain, language and source of a document; missing names count as empty ones.

    Sources numbered with one digit are web crawls, all others books and reference works.
    """
    origin = F.coalesce(source, F.lit(""))
    return [F.when(origin.rlike(r"^src\d$"), "web").otherwise("books").alias("domain"),
            F.coalesce(lang, F.lit("")).alias("language"), origin.alias("origin")]


def with_token_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the number of words of each whole text."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([len(t.encode().split()) if t else 0 for t in texts.to_pylist()], pa.int64())]

    return with_arrow_columns(docs, "text", compute, "n_tokens long")


def split_budget(leaves: DataFrame, budget: float, weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """Add ``budget`` to every leaf ``(domain, language, origin, room)`` of the tree.

    Siblings share their parent's budget by weight up to the ``room`` each has.  Sorted by
    room per weight, the water level that spends the budget is the highest of the levels
    that result when the siblings before each one are full.
    """
    spark = leaves.sparkSession
    given = leaves.withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(LEVELS) + 1):
        path, parent = list(LEVELS[:depth]), list(LEVELS[:depth - 1])
        named = [(*k, float(w)) for k, w in weights.items() if len(k) == depth]
        table = spark.createDataFrame(named, ", ".join(f"{c} string" for c in path) + ", weight double")
        nodes = given.groupBy(*path).agg(F.sum("room").alias("node_room"), F.first("budget").alias("above")).join(
            table, path, "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        order = Window.partitionBy(*parent).orderBy(F.col("node_room") / F.col("weight"), *path)
        whole = Window.partitionBy(*parent)
        full = F.coalesce(F.sum("node_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("spend", F.least("above", F.sum("node_room").over(whole))).withColumn(
            "level", (F.col("spend") - full) / open_weight)
        nodes = nodes.withColumn("share", F.least(
            F.col("node_room").cast("double"), F.col("weight") * F.max("level").over(whole)))
        given = given.drop("budget").join(nodes.select(*path, F.col("share").alias("budget")), path)
    return given


def _draw(epoch: Column, seed: int) -> Column:
    """The place of a row in the order of one epoch."""
    return F.xxhash64("row_a", "row_b", epoch, F.lit(seed))


def plan_mix(sized: DataFrame, weights: Mapping[tuple[str, ...], float], budget_share: float,
             max_epochs: int, seed: int) -> DataFrame:
    """Per leaf: its ``budget``, the number of ``whole`` epochs and the last place taken
    from the epoch after them (``cut``; NULL when nothing fits).

    A source may hold most of all rows, so its order is never sorted as a whole: token
    sums per range of places find the range where the budget ends, and only the rows of
    that range are looked at one by one.
    """
    leaf = list(LEVELS)
    supply = stage(sized.groupBy(*leaf).agg(F.sum("n_tokens").alias("supply")), "mix-supply")
    total = supply.agg(F.sum("supply")).first()[0] or 0
    given = split_budget(supply.withColumn("room", F.col("supply") * max_epochs), total * budget_share, weights)
    wants = F.floor(F.col("budget") + 1e-6)
    plan = stage(given.withColumn("whole", F.when(F.col("supply") > 0, F.floor(wants / F.col("supply"))).otherwise(1))
                 .withColumn("rest", F.when(F.col("supply") > 0, wants % F.col("supply")).otherwise(0)), "mix-plan")

    placed = sized.join(plan.filter("rest > 0").select(*leaf, "whole", "rest"), leaf).withColumn(
        "place", _draw(F.col("whole"), seed)).withColumn(
        "range", F.shiftright("place", RANGE_BITS))
    before = Window.partitionBy(*leaf).orderBy("range")
    ranges = placed.groupBy(*leaf, "range", "rest").agg(F.sum("n_tokens").alias("n")).withColumn(
        "reached", F.sum("n").over(before))
    split = stage(ranges.filter("reached > rest").groupBy(*leaf).agg(
        F.min("range").alias("range"), F.min_by(F.col("reached") - F.col("n"), "range").alias("spent")), "mix-ranges")
    inside = Window.partitionBy(*leaf).orderBy("place")
    last = placed.join(split, [*leaf, "range"]).withColumn(
        "reached", F.col("spent") + F.sum("n_tokens").over(inside)).filter("reached <= rest").groupBy(*leaf).agg(
        F.max("place").alias("inner"))
    # Without a row of the split range, the prefix ends with the range before it.
    edge = F.shiftleft("range", RANGE_BITS) - 1
    cuts = split.join(last, leaf, "left").select(*leaf, F.coalesce("inner", edge).alias("cut"))
    return plan.join(cuts, leaf, "left").select(*leaf, "supply", "budget", "whole", "cut")


@keeps_columns("doc_id", "text", "lang", "source")
def mix_sources(docs: DataFrame, weights: Mapping[tuple[str, ...], float] = WEIGHTS, budget_share: float = 1.0,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Select and repeat whole documents so that their tokens follow the target weights.

    ``budget_share`` sets the budget as a share of all tokens.  Adds ``n_tokens``, the
    three tree levels and ``epoch`` (from 0); a document appears once for each epoch that
    takes it.  A prefix never exceeds its budget.  Equal rows stand at the same place of
    an order and are taken or left together; documents without words cost nothing and a
    source that has only such gives each once.
    """
    names = ["n_tokens", "epoch", "whole", "cut", "row_a", "row_b", *LEVELS]
    taken = [c for c in docs.columns if c not in names]
    rows = docs.select(*taken, *tree_path(F.col("lang"), F.col("source")), *row_key())
    sized = stage(with_token_counts(rows.select(*LEVELS, "row_a", "row_b", "text")).drop("text"), "mix-sizes")
    plan = stage(plan_mix(sized, weights, budget_share, max_epochs, seed).select(*LEVELS, "whole", "cut"), "mix-cuts")
    epochs = F.col("whole") + F.when(_draw(F.col("whole"), seed) <= F.col("cut"), 1).otherwise(0)
    chosen = rows.join(plan, list(LEVELS)).withColumn("epochs", epochs).filter("epochs > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), (F.col("epochs") - 1).cast("int"))))
    return with_token_counts(chosen.select(*taken, *LEVELS, "epoch"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table mixed to the default target weights."""
    return mix_sources(read_table(spark, data_dir, "documents"))
