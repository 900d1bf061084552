"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is fitted to the words of toxic texts and one to those of ordinary texts.  Both
predict each character of a word from the seven before it.  Where a class has not seen a
character in its context, it falls back to shorter contexts, whose continuation counts the
classes share; so rare words and new forms of known ones are judged by what they begin with.

Toxic texts are mostly made of ordinary words.  A text is therefore judged by the words that
speak most for toxicity, a fixed share of all its words: their mean difference of the two
log-likelihoods does not depend on the length of the text.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.arrow import pieces, with_arrow_columns
from dunlin.llm.tables import keeps_columns, read_table, stage

#: A score from here on counts as toxic.
THRESHOLD = 0.3
#: Labelled documents that the models are fitted to, at most; chosen by a hash of their ids.
TRAINING_ROWS = 20_000
#: One word in so many is judged, at least one.
JUDGED_SHARE = 50
DISCOUNT = 0.75
#: Characters, here bytes, of a context and the one it predicts; eight fill a 64-bit number.
ORDER = 8

CLEANED = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                          (string.ascii_lowercase + " " * len(string.punctuation)).encode())


def tokens(text: str | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation."""
    return (text or "").encode().translate(CLEANED).split()


def _low(order: int) -> np.uint64:
    return np.uint64((1 << 8 * order) - 1)


def characters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each character of each word, and the blank after it, with its context, and its word.

    The character is the lowest byte of the number; zeros stand for what is before the word.
    """
    text = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = text.copy()
    for back in range(1, ORDER):
        grams[back:] |= np.where(place[back:] >= back, text[:-back] << np.uint64(8 * back), 0).astype(np.uint64)
    return grams, np.repeat(np.arange(len(words)), sizes)


def _shared(grams: np.ndarray) -> np.ndarray:
    """Probability of each gram's last character by the counts that the classes share.

    A short gram counts as often as it has different characters before it.
    """
    shorter, chances = np.zeros(1, np.uint64), np.full(1, 1 / 256)
    for order in range(1, ORDER):
        found, uses = np.unique(np.unique(grams & _low(order + 1)) & _low(order), return_counts=True)
        context = np.unique(found >> np.uint64(8), return_inverse=True)[1]
        total, kinds = np.bincount(context, uses)[context], np.bincount(context)[context]
        below = chances[np.searchsorted(shorter, found & _low(order - 1))]
        shorter, chances = found, (np.maximum(uses - DISCOUNT, 0) + DISCOUNT * kinds * below) / total
    return chances[np.searchsorted(shorter, grams & _low(ORDER - 1))]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class WordModels:
    """How much more likely each character is in toxic words, as a logarithm.

    Characters that neither class has seen in a context differ only by the weight that the
    classes leave to shorter contexts; the shared counts cancel out.
    """

    grams: np.ndarray
    gains: np.ndarray
    contexts: np.ndarray
    context_gains: np.ndarray

    def score(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each word as a toxic one less that as an ordinary one."""
        grams, owner = characters(words)
        at, seen = _find(self.grams, grams)
        gains = np.where(seen, self.gains[at], 0)
        rest = np.flatnonzero(~seen)
        at, seen = _find(self.contexts, grams[rest] >> np.uint64(8))
        gains[rest] = np.where(seen, self.context_gains[at], 0)
        return np.bincount(owner, gains, len(words))


def fit_words(words: list[bytes], uses: np.ndarray) -> WordModels:
    """Fit to words and how often each occurs in ordinary and in toxic texts (two rows)."""
    all_grams, owner = characters(words)
    grams, which = np.unique(all_grams, return_inverse=True)
    contexts, context = np.unique(grams >> np.uint64(8), return_inverse=True)
    shared, logs, weights = _shared(grams), [], []
    for count in uses:
        seen = np.bincount(which, count[owner], len(grams))
        total = np.bincount(context, seen, len(contexts))
        left = np.where(total > 0, DISCOUNT * np.bincount(context, seen > 0, len(contexts)) / np.maximum(total, 1), 1)
        logs.append(np.log(np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[context] + left[context] * shared))
        weights.append(np.log(left))
    return WordModels(grams, (logs[1] - logs[0]).astype(np.float32), contexts,
                      (weights[1] - weights[0]).astype(np.float32))


def judge(models: WordModels, texts: list[str | None]) -> np.ndarray:
    """Two numbers per text: the mean over its most toxic words, and the most toxic word."""
    index: dict[bytes, int] = {}
    numbers = [np.array([index.setdefault(w, len(index)) for w in tokens(t)], np.int64) for t in texts]
    gains, out = models.score(list(index)), np.zeros((len(texts), 2))
    for i, own in enumerate(numbers):
        if len(own):
            judged = max(1, len(own) // JUDGED_SHARE)
            top = np.partition(gains[own], len(own) - judged)[-judged:]
            out[i] = top.mean(), top.max()
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Word models and the weights that turn their verdict into a probability.

    Without texts of both classes there are none, and every text scores ``share``, the share
    of toxic ones among those labelled (0 without any)."""

    words: WordModels | None
    weights: np.ndarray
    share: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        if self.words is None:
            return np.full(len(texts), self.share)
        return 1 / (1 + np.exp(-np.clip(_with_one(judge(self.words, texts)) @ self.weights, -700, 700)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton's method."""
    x, weights = _with_one(x), np.zeros(x.shape[1] + 1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(weights)), slope)
        weights += step * min(1, 5 / np.abs(step).max(initial=1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, kind, n`` of each batch; the kind tells half of the sample and label."""
    for batch in batches:
        for part in pieces(batch, "text"):
            found: dict[int, Counter] = {}
            for kind, text in zip(part.column("kind").to_pylist(), part.column("text").to_pylist()):
                found.setdefault(kind, Counter()).update(tokens(text))
            for kind, words in found.items():
                yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.binary()), pa.array([kind] * len(words), pa.int32()),
                                                  pa.array(words.values(), pa.int64())], names=["word", "kind", "n"])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit to at most ``rows`` labelled documents (``doc_id, text`` and ``doc_id, toxic``).

    Models of one half of them judge the other half, which gives the weights; then all words
    that occur twice or more make the final models.  Only these words with their counts, and
    two numbers per document of a half, reach the driver: both are bounded by ``rows``.  An id
    with several labels counts as toxic if one of them does; other labels than 0 and 1 are
    left out.
    """
    known = labels.filter("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    half = F.pmod(F.hash("doc_id"), F.lit(2))
    sample = stage(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        (half * 2 + F.col("toxic")).alias("kind"), "text"), "labelled-texts")
    sizes = {r.kind: r.n for r in sample.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    unfitted = ToxicityModel(None, np.zeros(0), (sizes.get(1, 0) + sizes.get(3, 0)) / max(sum(sizes.values()), 1))
    if len(sizes) < 4:
        return unfitted

    sums = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"n{k}") for k in range(4)]
    counts = sample.mapInArrow(_count_words, "word binary, kind int, n long").groupBy("word").agg(*sums).filter(
        "n0 + n1 + n2 + n3 > 1").toArrow().sort_by("word")
    words, uses = counts.column("word").to_pylist(), np.array([counts.column(f"n{k}").to_numpy() for k in range(4)])
    first = uses[:2].sum(axis=0) > 0
    if not first.any():
        return unfitted
    models = fit_words([w for w, own in zip(words, first) if own], uses[:2, first])

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                mean, top = judge(models, part.column("text").to_pylist()).T
                yield pa.RecordBatch.from_arrays([part.column("kind"), pa.array(mean), pa.array(top)],
                                                 names=["kind", "mean", "top"])

    seen = sample.filter("kind > 1").mapInArrow(verdicts, "kind int, mean double, top double").toPandas()
    weights = _logistic(seen[["mean", "top"]].to_numpy(), seen["kind"].to_numpy() - 2)
    return ToxicityModel(fit_words(words, uses[:2] + uses[2:]), weights, unfitted.share)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the whole ``text`` is toxic (NULL: as empty).

    A column of that name gives way.
    """
    return with_arrow_columns(docs, "text", lambda texts: [pa.array(model.score(texts.to_pylist()))], "toxicity double")


@keeps_columns("doc_id", "text")
def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns as they are."""
    model = fit(docs, labels)
    return with_toxicity(docs, model).filter(F.col("toxicity") < threshold).select(*docs.columns)


def held_out() -> F.Column:
    """True for the quarter of the ids that never takes part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every row of ``documents``, learnt from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    return with_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                                             (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
