"""Document scores of a word-pair language model with stupid backoff, as joins and sums.

A word is worth the share of its pair among all pairs with the same first word.  A pair
that no other document has tells nothing, so the word then falls back to its own share,
discounted.  Counts come from the whole corpus; a document's own pairs never support it.

In logarithms a score is what all words are worth by themselves, plus a gain for every
pair that other documents support.  Both are looked up by n-gram, so one join of the
documents' n-grams with one count table is enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from dunlin.llm.arrow import pieces
from dunlin.llm.tables import drop_staged, keeps_columns, read_table, row_key, stage

BACKOFF = 0.4
#: Text that a task takes apart at once; its words and pairs take many times as much memory.
PIECE_BYTES = 2 << 20
WORD_BITS = 32
#: The number of the place before the first word.
START = xxh32_intdigest(b"")
#: N-grams with at least this share of all words go to every task.  Counts of words, like
#: those of pairs, add up to the number of words, so there are at most this many of each.
FREQUENT = 1 << 20


def _grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of a text, and its pairs with the number before in the high bits."""
    words = (text or "").encode().lower().split()
    numbers = np.fromiter(map(xxh32_intdigest, words), np.int64, len(words))
    before = np.concatenate([[START], numbers])[:len(words)]
    return numbers, before << WORD_BITS | numbers


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text", PIECE_BYTES):
            texts = [_grams(t) for t in part.column("text").to_pylist()]
            words = np.concatenate([np.zeros(0, np.int64), *(w for w, _ in texts)])
            starts = np.full(sum(len(w) > 0 for w, _ in texts), START)
            found, n = np.unique(np.concatenate([words, starts, *(p for _, p in texts)]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found, 0)), pa.array(np.append(n, len(words)))], names=["gram", "n"])


def count_grams(docs: DataFrame) -> DataFrame:
    """``gram, total``: how often each word and word pair occurs in all texts, capitals A-Z lowered.

    A word is a 32-bit number, a hash, and a pair holds two of them; a word shares its
    number with another one in about one of 2^32 / vocabulary cases.  ``START`` counts the
    texts that have words, and the empty gram 0 counts all words.
    """
    return docs.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("total"))


def with_context(counts: DataFrame) -> DataFrame:
    """Add ``context`` to pairs: the product of the counts of their two words (words: NULL)."""
    is_word = F.shiftrightunsigned("gram", WORD_BITS) == 0
    words = counts.filter(is_word & (F.col("gram") != 0))
    pairs = counts.filter(~is_word).select(
        "gram", "total", F.shiftrightunsigned("gram", WORD_BITS).alias("first"),
        F.col("gram").bitwiseAND(F.lit((1 << WORD_BITS) - 1)).alias("last"))
    both = pairs.join(words.toDF("first", "first_uses"), "first").join(words.toDF("last", "last_uses"), "last")
    return words.withColumn("context", F.lit(None).cast("double")).unionByName(both.select(
        "gram", "total", (F.col("first_uses").cast("double") * F.col("last_uses")).alias("context")))


def _explode(frequent: pa.Table, fallback: float):
    """Each document's n-grams with their counts, frequent ones already summed up.

    Every document has one more row, with that sum and its number of words; its own
    number stands for the n-gram there, to spread these rows, and counts 0 times.
    """
    order = np.argsort(frequent.column("gram").to_numpy())
    known, total, context = (np.append(frequent.column(c).to_numpy()[order], last)
                             for c, last in (("gram", np.iinfo(np.int64).max), ("total", 1), ("context", np.nan)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", PIECE_BYTES):
                sizes, grams, counts, owners = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
                for text in part.column("text").to_pylist():
                    words, pairs = _grams(text)
                    found, n = np.unique(np.concatenate([words, pairs]), return_counts=True)
                    grams.append(found)
                    counts.append(n)
                    sizes.append(len(words))
                    owners.append(len(found))
                gram, n, doc = np.concatenate(grams), np.concatenate(counts), np.repeat(np.arange(len(sizes)), owners)
                at = np.searchsorted(known, gram)
                hit = known[at] == gram
                at, m = at[hit], n[hit]
                others, is_word = total[at] - m, np.isnan(context[at])
                gain = np.where(is_word, np.log(total[at]), np.where(
                    others > 0, np.log(np.maximum(others, 1)) - np.log(context[at]) - fallback, 0))
                summed = np.bincount(doc[hit], m * gain, len(sizes))
                docs, rest = part.column("doc"), ~hit
                none = np.zeros(int(rest.sum()))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([docs.take(pa.array(doc[rest])), docs]),
                     pa.concat_arrays([pa.array(gram[rest]), docs]),
                     pa.array(np.append(n[rest], np.zeros(len(sizes), np.int64))),
                     pa.array(np.append(none, summed)),
                     pa.array(np.append(none.astype(np.int64), np.array(sizes, np.int64)))],
                    names=["doc", "gram", "n", "summed", "n_tokens"])
    return run


@keeps_columns("doc_id", "text")
def score_texts(docs: DataFrame, backoff: float = BACKOFF, frequent: int = FREQUENT) -> DataFrame:
    """Add ``n_tokens`` and ``lm_score``, the mean natural logarithm per word.

    Texts without words, and NULL ones, have no score.  Equal rows count once in the
    corpus for each time they occur, and support each other.
    """
    # What occurs once is worth log 1 as a word and supports nobody as a pair.
    counts = stage(count_grams(docs).filter("total > 1 or gram = 0"), "gram-counts")
    size = (counts.filter("gram = 0").agg(F.sum("total")).first()[0]) or 1
    grams = stage(with_context(counts), "gram-contexts")
    drop_staged(counts)
    fallback = math.log(backoff / size)
    is_frequent = F.col("total") * frequent >= size
    exploded = docs.select(row_key()[0].alias("doc"), "text").mapInArrow(
        _explode(grams.filter(is_frequent).toArrow(), fallback),
        "doc long, gram long, n long, summed double, n_tokens long")

    others = F.col("total") - F.col("n")
    gain = F.when(F.col("context").isNull(), F.log("total")).when(
        others > 0, F.log(others) - F.log("context") - fallback)
    scores = exploded.join(grams.filter(~is_frequent), "gram", "left").groupBy("doc").agg(
        F.sum(F.col("summed") + F.coalesce(F.col("n") * gain, F.lit(0.0))).alias("gained"),
        F.sum("n_tokens").alias("all_tokens"), F.max("n_tokens").alias("n_tokens"))
    kept = [c for c in docs.columns if c not in ("n_tokens", "lm_score")]
    scores = stage(scores.select(F.col("doc").alias("row_a"), "n_tokens", F.when(
        F.col("n_tokens") > 0, F.col("gained") / F.col("all_tokens") + fallback).alias("lm_score")), "language-scores")
    drop_staged(grams)
    return docs.select(*kept, row_key()[0].alias("row_a")).join(scores, "row_a", "left").select(
        *kept, "n_tokens", "lm_score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every row of ``documents``."""
    return score_texts(read_table(spark, data_dir, "documents")).select("doc_id", "n_tokens", "lm_score")
