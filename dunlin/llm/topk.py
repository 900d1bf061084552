"""Exact top-k inner-product search by a uniform threshold in three phases.

The coordinates are split into segments, and each segment ranks the candidates by its part
of the score.  Phase one gathers the heads of these local lists and scores them in full;
the k-th best is a safe cutoff.  An entry that reaches the cutoff must reach its equal
share in some segment, so phase two collects only such entries.  Phase three scores them
exactly and ranks them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.tables import read_table, stage

SEGMENTS = 2
BLOCK_ROWS = 2048
SCALE = 256
LOWEST = -(1 << 63)

FOUND = "query long, score long, ids array<long>"


def whole_vectors(df: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id, parts``: each component x as floor(scale * x).

    Vectors that are NULL or hold a NULL or non-finite component, and rows without an id,
    take no part.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.filter(F.col(vector).isNotNull() & F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("parts"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, missing components as 0; floats when every product stays exact."""
    lengths, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    largest = np.abs(flat.astype(np.float64)).max(initial=0.0)
    return out.astype(np.float64) if largest ** 2 * max(width, 1) < 2 ** 53 else out


def _blocks(vectors: DataFrame, name: str, width: int, extra: list[str]) -> DataFrame:
    """Pack rows into blocks: a number of the block's task and the rows as lists."""
    columns = ["parts", *extra]
    packed = F.collect_list(F.struct(*columns))
    cut = vectors.withColumn("at", F.monotonically_increasing_id()).withColumn(
        "slot", F.shiftright("at", 33).cast("int")).withColumn("piece", F.floor(F.col("at") % (1 << 33) / BLOCK_ROWS))
    return cut.groupBy("slot", "piece").agg(packed.alias(name))


def _pairs(queries: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Every block of queries beside every block of candidates.

    Candidate blocks are dealt into as many groups as the cluster has slots, and each
    query block visits each group once.
    """
    groups = queries.sparkSession.sparkContext.defaultParallelism
    left = _blocks(queries, "q", width, ["query", "cutoff"]).select(
        "q", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    right = _blocks(candidates, "c", width, ["ids"]).select(
        "c", F.pmod(F.hash("slot", "piece"), F.lit(groups)).alias("group"))
    return right.join(left, "group").select("q", "c")


def _scan(queries: DataFrame, candidates: DataFrame, width: int, k: int, heads: bool) -> DataFrame:
    """Per query and block pair, the best k entries: of the local list heads, or of all
    entries that reach their share of the cutoff in some segment."""
    bounds = [width * s // SEGMENTS for s in range(SEGMENTS + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q, c = batch.column("q")[i].values, batch.column("c")[i].values
                a, b = _matrix(q.field("parts"), width), _matrix(c.field("parts"), width)
                if a.dtype != b.dtype:
                    a, b = a.astype(np.int64), b.astype(np.int64)
                parts = [a[:, s:e] @ b[:, s:e].T for s, e in zip(bounds, bounds[1:])]
                cutoffs = q.field("cutoff").to_numpy()
                if heads:
                    top = min(k, len(b))
                    near = np.hstack([np.argpartition(-p, top - 1, axis=1)[:, :top] for p in parts])
                    chosen = np.zeros(parts[0].shape, bool)
                    np.put_along_axis(chosen, near, True, axis=1)
                else:
                    chosen = np.logical_or.reduce([p * SEGMENTS >= cutoffs[:, None].astype(float) for p in parts])
                rows, cols = np.nonzero(chosen)
                scores = sum(p[rows, cols] for p in parts).astype(np.int64)
                good = scores >= cutoffs[rows]
                rows, cols, scores = rows[good], cols[good], scores[good]
                first = c.field("ids").flatten().to_numpy()[np.concatenate(
                    [[0], np.cumsum(c.field("ids").value_lengths().to_numpy())[:-1]]).astype(int)]
                order = np.lexsort((first[cols], -scores, rows))
                rows, cols, scores = rows[order], cols[order], scores[order]
                place = np.arange(len(rows)) - np.searchsorted(rows, rows)
                kept = place < k
                yield pa.RecordBatch.from_arrays(
                    [q.field("query").take(pa.array(rows[kept])), pa.array(scores[kept]),
                     c.field("ids").take(pa.array(cols[kept]))], names=["query", "score", "ids"])

    return _pairs(queries, candidates, width).mapInArrow(run, FOUND)


def top_k(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """The ``k`` highest integer inner products of each query row with all other rows.

    ``vectors`` has ``vec_id`` and ``parts``.  Ties go to the smaller id.  Equal vectors
    are one candidate that carries its k + 1 smallest ids, and one query however many rows
    ask it; a repeated row is a candidate for its copies.  A shorter vector counts as
    filled up with zeros.  Returns ``query_id, rank, vec_id, score``; fewer than k other
    rows give fewer ranks.
    """
    rows = stage(vectors.withColumn("query", F.xxhash64("parts")), "search-rows")
    width = rows.agg(F.max(F.size("parts"))).first()[0] or 0
    smallest = Window.partitionBy("query", "parts").orderBy("vec_id")
    candidates = stage(
        rows.withColumn("n", F.row_number().over(smallest)).filter(F.col("n") <= k + 1)
        .groupBy("query", "parts").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "search-candidates")
    asked = stage(rows.filter(is_query).select("query", "parts").distinct(), "search-queries")

    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    heads = _scan(asked.withColumn("cutoff", F.lit(LOWEST)), candidates, width, k + 1, heads=True)
    cutoffs = heads.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).groupBy("query").agg(
        F.when(F.count("*") > k, F.min("score")).otherwise(LOWEST).alias("cutoff"))
    found = _scan(asked.join(stage(cutoffs, "search-cutoffs"), "query"), candidates, width, k + 1, heads=False)
    ahead = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    entry = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = ahead.select("query", "score", F.explode("ids").alias("vec_id")).withColumn(
        "n", F.row_number().over(entry)).filter(F.col("n") <= k + 1)
    answers = stage(lists.groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found")), "search-answers")
    own = stage(rows.filter(is_query).select(F.col("vec_id").alias("query_id"), "query", F.aggregate(
        "parts", F.lit(0).cast("long"), lambda s, x: s + x * x).alias("own_score")), "search-asked").join(answers, "query")
    # A query leaves out one entry with its own id and score, or else the last of k + 1.
    mine = F.expr("array_position(transform(found, x -> x.vec_id = query_id and x.score = own_score), true)")
    others = F.filter("found", lambda x: x["n"] != F.when(F.col("mine") > 0, F.col("mine")).otherwise(k + 1))
    return own.withColumn("mine", mine).select("query_id", F.posexplode(others).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest other rows for every 50th vector of ``embeddings``."""
    return top_k(whole_vectors(read_table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0, 5)
