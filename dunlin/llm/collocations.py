"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted by sorting.  Every word of the corpus starts a suffix, and a three-way
quicksort groups the suffixes by their first word, then by the second, down to the longest
phrase: the size of a group of equal ones is the count of its phrase, and a group that has
become too small to hold a frequent phrase is left alone.  Spark first brings all suffixes
with the same two leading words into one task, so every such group is complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dunlin.llm.arrow import pieces
from dunlin.llm.tables import read_table, stage

MAX_WORDS = 3
LEAST_COUNT = 10
#: A phrase goes when a longer one around it is at least this share (in percent) as frequent.
COVERED_PERCENT = 50
TOP = 2000
SCORE_UNIT = 1_000_000

#: Bytes of text whose suffixes one task sorts.
TASK_BYTES = 32 << 20
#: Suffixes of one language that a task counts at once.
TASK_SUFFIXES = 1 << 24
#: Groups below this size are sorted together at the end, as usual for quicksorts.
SMALL_GROUP = 256

#: Marks that end a piece become full stops, which no word can hold; capitals A-Z are lowered.
BREAK = b"."
CLEANED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9 + b" ")

#: Suffixes of one language on their way to a task: their words, and as numbers how often each
#: suffix occurs and where its words stand in ``words`` (from 1; 0 is the end of a piece).
ROUTED = "task int, lang string, width int, words binary, suffixes binary"
COUNTED = "lang string, phrase string, n_words int, uses long"


def _suffixes(texts: list[str], width: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of some texts, their distinct suffixes cut after ``width`` words, and counts."""
    raw = BREAK.join(t.encode() for t in texts).translate(CLEANED)
    index: dict[bytes, int] = {BREAK: 0}
    numbers = [index.setdefault(w, len(index)) for w in raw.replace(BREAK, b" . ").split()]
    numbers = np.array(numbers + [0] * width, np.int64)
    starts = np.flatnonzero(numbers)
    columns = [numbers[starts]]
    for i in range(1, width):
        columns.append(np.where(columns[-1] == 0, 0, numbers[starts + i]))
    key = columns[0]
    for column in columns[1:]:
        if int(key.max(initial=0)) * len(index) >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(index) + column
    _, at, counts = np.unique(key, return_index=True, return_counts=True)
    return list(index), np.array(columns, np.uint32).reshape(width, -1)[:, at], counts.astype(np.uint32)


def _place_type(n_words: int) -> type:
    return np.uint16 if n_words < 0xFFFF else np.uint32


def _packed(words: list[bytes], columns: np.ndarray, counts: np.ndarray, keys: np.ndarray, tasks: int) -> Iterator[tuple]:
    """One row per task with the suffixes whose key leads there."""
    task = ((keys ^ keys >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64)
    order = np.argsort(task, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(task[order])) + 1) if len(order) else ():
        used, places = np.unique(columns[:, part], return_inverse=True)
        held = [words[i] for i in used.tolist() if i]
        places = places.reshape(len(columns), -1) + (used[0] > 0)
        yield (int(task[part[0]]), len(columns), b" ".join(held),
               counts[part].tobytes() + places.astype(_place_type(len(held))).tobytes())


def _route(width: int, tasks: int):
    """Count the suffixes of each piece of text and send them off by language and first two words.

    Single words are counted too; they go by the word alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                by_lang: dict[str, list[str]] = {}
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                    by_lang.setdefault(lang, []).append(text)
                for lang, texts in by_lang.items():
                    words, columns, counts = _suffixes(texts, width)
                    seed = xxh64_intdigest(lang)
                    keys = np.fromiter((xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
                    single = np.arange(1, len(words), dtype=np.uint32)
                    uses = np.bincount(columns[0], counts, len(words))[1:].astype(np.uint32)
                    longer = columns[1] > 0
                    columns, counts = columns[:, longer], counts[longer]
                    pairs = keys[columns[0]] * np.uint64(0x9E3779B97F4A7C15) ^ keys[columns[1]]
                    rows = [*_packed(words, single[None], uses, keys[1:], tasks),
                            *_packed(words, columns, counts, pairs, tasks)]
                    if rows:
                        task, wide, held, suffixes = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(task, pa.int32()), pa.array([lang] * len(rows)), pa.array(wide, pa.int32()),
                             pa.array(held, pa.binary()), pa.array(suffixes, pa.binary())],
                            names=["task", "lang", "width", "words", "suffixes"])
    return run


def frequent_groups(columns: np.ndarray, counts: np.ndarray, least: int,
                    small: int = SMALL_GROUP) -> Iterator[tuple[int, int, int]]:
    """Groups of suffixes with the same first words, two or more, by three-way quicksort.

    ``columns`` has a row for each word of the suffixes (0: none), ``counts`` how often each
    suffix occurs.  Yields for each group that occurs ``least`` times or more one of its
    suffixes, the number of words that all share, and how often it occurs.
    """
    width = len(columns)
    rest: dict[int, list[np.ndarray]] = {}
    todo = [(np.arange(columns.shape[1]), 0)]
    while todo:
        group, depth = todo.pop()
        if counts[group].sum() < least:
            continue
        if len(group) < small:
            rest.setdefault(depth, []).append(group)
            continue
        word = columns[depth, group]
        pivot = np.sort(word[[0, len(word) // 2, -1]])[1]
        todo += [(group[word < pivot], depth), (group[word > pivot], depth)]
        equal, depth = group[word == pivot], depth + 1
        weight = int(counts[equal].sum())
        if pivot and weight >= least:
            if depth > 1:
                yield int(equal[0]), depth, weight
            if depth < width:
                todo.append((equal, depth))
    for depth, groups in rest.items():
        group = np.concatenate(groups)
        group = group[np.lexsort(columns[::-1, group])]
        new = np.arange(len(group)) == 0
        for level in range(width):
            word = columns[level, group]
            new[1:] |= word[1:] != word[:-1]
            if level >= max(depth, 1):
                starts = np.flatnonzero(new)
                weights = np.add.reduceat(counts[group].astype(np.int64), starts)
                for i in np.flatnonzero((weights >= least) & (word[starts] > 0)).tolist():
                    yield int(group[starts[i]]), level + 1, int(weights[i])


def _phrases(lang: str, words: list[bytes], parts: list[tuple[np.ndarray, np.ndarray]], least: int) -> pa.RecordBatch:
    """The frequent phrases of one language among the suffixes that came to a task."""
    columns, counts = (np.concatenate(c, axis=-1) for c in zip(*parts))
    if len(columns) == 1:
        uses = np.bincount(columns[0], counts, len(words)).astype(np.int64)
        out = [("", 0, int(uses.sum())), *((words[i].decode(), 1, int(uses[i])) for i in np.flatnonzero(uses >= least))]
    else:
        out = [(b" ".join(words[i] for i in columns[:n, at]).decode(), n, weight)
               for at, n, weight in frequent_groups(columns, counts, least)]
    phrases, sizes, uses = zip(*out) if out else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(out), pa.string()), pa.array(phrases, pa.string()), pa.array(sizes, pa.int32()),
         pa.array(uses, pa.int64())], names=["lang", "phrase", "n_words", "uses"])


def _count(least: int, limit: int):
    """Count the suffixes of a task.

    If one language brings more than ``limit``, they are counted in parts, and a phrase that is
    rare in each part may still be frequent: then all phrases of the parts are passed on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes: dict[tuple[str, int], dict[bytes, int]] = {}
        held: dict[tuple[str, int], list[tuple[np.ndarray, np.ndarray]]] = {}
        split = set()
        for batch in batches:
            for _, lang, width, words, suffixes in zip(*(c.to_pylist() for c in batch.columns)):
                kind = lang, width
                index = indexes.setdefault(kind, {b"": 0})
                words = words.split(b" ")
                places = np.array([0, *(index.setdefault(w, len(index)) for w in words)], np.uint32)
                size = np.dtype(_place_type(len(words)))
                n = len(suffixes) // (4 + width * size.itemsize)
                columns = places[np.frombuffer(suffixes, size, n * width, 4 * n).reshape(width, n)]
                parts = held.setdefault(kind, [])
                parts.append((columns, np.frombuffer(suffixes, np.uint32, n)))
                if sum(len(c) for _, c in parts) > limit:
                    split.add(kind)
                    yield _phrases(lang, list(indexes.pop(kind)), held.pop(kind), 1)
        for kind in list(held):
            yield _phrases(kind[0], list(indexes.pop(kind)), held.pop(kind), 1 if kind in split else least)
    return run


def count_phrases(docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST_COUNT,
                  limit: int = TASK_SUFFIXES) -> DataFrame:
    """``lang, phrase, n_words, uses`` of all phrases with at least ``least`` uses in a language.

    The empty phrase has the number of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(math.ceil(size / TASK_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    routed = texts.mapInArrow(_route(max_words, tasks), ROUTED).repartitionById(tasks, F.col("task"))
    counted = routed.mapInArrow(_count(least, limit), COUNTED)
    return counted.groupBy("lang", "phrase", "n_words").agg(F.sum("uses").alias("uses")).filter(
        (F.col("uses") >= least) | (F.col("n_words") == 0))


#: The shorter phrases of two words or more inside a phrase of three words or more.
INNER_PHRASES = """flatten(transform(sequence(2, n_words - 1), n -> transform(sequence(1, n_words - n + 1),
    at -> array_join(slice(split(phrase, ' '), at, n), ' '))))"""


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST_COUNT,
                 covered: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (``lang, text``).

    Returns ``lang, rank, phrase, a, l, r, n, score``: a phrase with ``a`` uses is cut in two
    where its parts, with ``l`` and ``r`` uses, make it least surprising, and scores a million
    times a*a / (l*r), rounded down.  ``n`` is the number of all words.  Phrases that mostly
    occur inside one longer phrase are left out.  Ties go to the more frequent, then to the
    first in byte order.

    Rows without ``lang`` count as ``und`` and NULL texts as empty; repeated rows count each
    time; other columns do not matter.  Languages without frequent phrases have no rows.
    """
    counts = stage(count_phrases(docs, max_words, least), "phrase-counts")
    phrases = counts.filter("n_words > 1").select("lang", "phrase", "n_words", F.col("uses").alias("a"))
    around = phrases.filter("n_words > 2").select("lang", F.explode(F.expr(INNER_PHRASES)).alias(
        "phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = phrases.join(around, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * covered))
    cut = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"), "n_words")
    for name, part in (("l", "substring_index(phrase, ' ', k)"), ("r", "substring_index(phrase, ' ', k - n_words)")):
        cut = cut.withColumn("part", F.expr(part)).join(
            counts.filter("n_words > 0").select("lang", F.col("phrase").alias("part"), F.col("uses").alias(name)),
            ["lang", "part"]).drop("part")
    # Decimals, since the products can pass 64 bits.
    exact = cut.select("lang", "phrase", "k", *[F.col(c).cast("decimal(19,0)") for c in "alr"])
    scored = exact.withColumn("score", F.expr(f"a * a * {SCORE_UNIT} div (l * r)"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("best"))
    best = best.select("lang", "phrase", *[F.col(f"best.{c}").cast("long").alias(c) for c in ("a", "l", "r", "score")])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = counts.filter("n_words = 0").select("lang", F.col("uses").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of every language of ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
