"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class is a Gaussian over a dozen transformed statistics of the text.  Its covariance
is shrunk towards the diagonal of both classes together, so a rare class stays invertible.
The score compares the two log densities through Mahalanobis distances, computed with
Cholesky factors that are prepared once and shipped with the tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.arrow import with_arrow_columns
from dunlin.llm.tables import keeps_columns, read_table, stage

SHRINKAGE = 0.3
#: A score from here on counts as good.
THRESHOLD = 0.3

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
SPACES = b" \t\n\x0b\x0c\r"
HIGH = bytes(range(128, 256))
MARKS = bytes(set(range(33, 127)) - set(UPPER + LOWER + DIGITS + b".,"))


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of one whole text: logarithms of counts, roots of shares."""
    raw = (text or "").encode()
    words, size = raw.split(), max(len(raw), 1)
    n, lines = max(len(words), 1), raw.split(b"\n")

    def share(drop: bytes) -> float:
        return ((len(raw) - len(raw.translate(None, drop))) / size) ** 0.5

    return [
        np.log1p(len(words)),
        np.log1p(len(raw.translate(None, SPACES)) / n),
        (len(set(words)) / n) ** 0.5,
        (sum(map(eq, words, words[1:])) / n) ** 0.5,
        np.log((len(zlib.compress(raw, 1)) + 20) / (len(raw) + 20)),
        (len(set(lines)) / len(lines)) ** 0.5,
        np.log1p(size / len(lines)),
        share(UPPER), share(DIGITS), share(MARKS), share(b".,"), share(HIGH),
    ]


SIZE = len(statistics(""))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``stats``, the transformed statistics of every whole text."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        values = np.array([statistics(t) for t in texts.to_pylist()], np.float64).reshape(-1)
        return [pa.FixedSizeListArray.from_arrays(pa.array(values), SIZE).cast(pa.list_(pa.float64()))]

    return with_arrow_columns(docs, "text", compute, "stats array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors and log weights; empty without both classes."""

    means: tuple[np.ndarray, ...]
    factors: tuple[np.ndarray, ...]
    weights: tuple[float, ...]
    share: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        if not self.means:
            return np.full(len(stats), self.share)
        bad, good = (w - 0.5 * np.square((stats - m) @ f.T).sum(axis=1)
                     for m, f, w in zip(self.means, self.factors, self.weights))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit to all rows of ``stats, quality`` (0 or 1; other labels are left out).

    Tasks add up counts, sums and products; only these totals, whose number depends on the
    statistics and not on the rows, reach the driver.  Without rows of both classes every
    text scores the smoothed share of good rows.
    """
    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 + SIZE + SIZE * SIZE))
        for batch in batches:
            stats = batch.column("stats").flatten().to_numpy().reshape(-1, SIZE)
            labels = batch.column("quality").to_numpy(zero_copy_only=False)
            for label in (0, 1):
                x = stats[labels == label]
                sums[label] += np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([0, 1]), pa.array(list(sums))], names=["quality", "sums"])

    parts = labelled.filter("quality in (0, 1)").select("stats", F.col("quality").cast("int")).mapInArrow(
        totals, "quality long, sums array<double>")
    sums = np.zeros((2, 1 + SIZE + SIZE * SIZE))
    for r in parts.select("quality", F.posexplode("sums")).groupBy("quality", "pos").agg(F.sum("col").alias("v")).collect():
        sums[r.quality, r.pos] = r.v
    counts = sums[:, 0]
    share = (counts[1] + 1) / (counts.sum() + 2)
    if counts.min() < 2:
        return Discriminant((), (), (), share)
    means = sums[:, 1:1 + SIZE] / counts[:, None]
    spreads = sums[:, 1 + SIZE:].reshape(2, SIZE, SIZE) / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.diag(np.average(np.diagonal(spreads, axis1=1, axis2=2), axis=0, weights=counts) + 1e-6)
    factors, weights = [], []
    for count, spread in zip(counts, spreads):
        factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * pooled)
        factors.append(np.linalg.inv(factor))
        weights.append(float(np.log(count / counts.sum()) - np.log(np.diagonal(factor)).sum()))
    return Discriminant(tuple(means), tuple(factors), tuple(weights), share)


def with_scores(rows: DataFrame, model: Discriminant) -> DataFrame:
    """Add ``score``, the probability that the row with these ``stats`` is of good quality."""
    def compute(stats: pa.Array) -> list[pa.Array]:
        return [pa.array(model.score(stats.flatten().to_numpy().reshape(-1, SIZE)))]

    return with_arrow_columns(rows, "stats", compute, "score double")


def held_out() -> F.Column:
    """True for the fifth of the ids that never takes part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_documents(stats: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the labelled documents outside the held-out fifth; an id counts once per row.

    An id with several labels takes the better one.
    """
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return fit(stats.filter(~held_out()).select("doc_id", "stats").join(known, "doc_id"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every row of ``documents``, learnt from ``labels``."""
    stats = stage(with_statistics(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"),
                  "document-statistics")
    model = fit_documents(stats, read_table(spark, data_dir, "labels"))
    return with_scores(stats, model).select("doc_id", held_out().alias("held_out"), "score",
                                            (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


@keeps_columns("doc_id", "text")
def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the threshold.

    The texts are measured twice, once to fit and once to filter, so they never move.
    """
    model = fit_documents(with_statistics(docs.select("doc_id", "text")).drop("text"), labels)
    return with_scores(with_statistics(docs), model).filter(F.col("score") >= THRESHOLD).select(*docs.columns)
