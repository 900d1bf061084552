"""Removal of passages that repeat anywhere in the corpus, by super-k-mer partitioning.

A window is a fixed number of consecutive words.  Its minimiser is the word pair in it
that comes first in a fixed order, so equal windows have equal minimisers, wherever they
stand.  Consecutive windows mostly share the same pair; they travel together as one packed
string to the bucket of that pair, where sorting finds the windows that occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from dunlin.llm.arrow import pieces, with_arrow_columns
from dunlin.llm.tables import keeps_columns, read_table, row_key, stage

WINDOW_WORDS = 35
#: Strings of one bucket that a task sorts at once.
SORTED_STRINGS = 5000

PACKED = "minimiser long, row_a long, row_b long, start int, packed binary"
SPANS = "row_a long, row_b long, start int, words int, window binary"


def super_kmers(words: list[bytes], window: int) -> Iterator[tuple[int, int, int]]:
    """Minimiser, first word and end of each run of windows that share a minimiser.

    Pairs led by a long word come first, since these are rare; among equals the leftmost.
    """
    if len(words) < window:
        return
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    length = np.minimum(np.fromiter(map(len, words), np.uint64, len(words)), 31)
    if window == 1:
        keys = hashes
    else:
        keys = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:]
        length = length[:-1]
    order = (np.uint64(31) - length) << np.uint64(58) | keys >> np.uint64(6)
    width = max(window - 1, 1)
    chosen = np.concatenate([
        start + np.arange(len(part)) + part.argmin(axis=1)
        for start in range(0, len(words) - window + 1, 1 << 16)
        for part in [np.lib.stride_tricks.sliding_window_view(order[start:start + (1 << 16) + width - 1], width)]])
    starts = np.concatenate([[0], np.flatnonzero(np.diff(chosen)) + 1])
    ends = np.append(starts[1:], len(chosen)) + window - 1
    yield from zip(keys[chosen[starts]].view(np.int64).tolist(), starts.tolist(), ends.tolist())


def _pack(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                rows, out = [], []
                for at, text in enumerate(part.column("text").to_pylist()):
                    words = (text or "").encode().split()
                    for key, start, end in super_kmers(words, window):
                        rows.append(at)
                        out.append((key, start, b" ".join(words[start:end])))
                keys, starts, packed = map(list, zip(*out)) if out else ([], [], [])
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), part.column("row_a").take(rows), part.column("row_b").take(rows),
                     pa.array(starts, pa.int32()), pa.array(packed, pa.binary())],
                    names=["minimiser", "row_a", "row_b", "start", "packed"])
    return run


def windows_of(packed: bytes, window: int) -> list[bytes]:
    """The windows of a packed string, in order."""
    sizes = np.fromiter(map(len, packed.split(b" ")), np.int64) + 1
    ends = np.cumsum(sizes)
    return [packed[a:b] for a, b in zip((ends - sizes)[:len(ends) - window + 1].tolist(), (ends[window - 1:] - 1).tolist())]


def sort_windows(strings: list[bytes], window: int) -> tuple[
        dict[bytes, list[tuple[int, int]]], list[tuple[bytes, bytes | None, int]]]:
    """Count the windows of packed strings by sorting.

    Returns the word spans covered by repeated windows, per distinct string, and every
    distinct window once, with the string and place of those that occur only once.
    """
    copies: dict[bytes, int] = {}
    for s in strings:
        copies[s] = copies.get(s, 0) + 1
    placed = sorted((w, s, at) for s in copies for at, w in enumerate(windows_of(s, window)))
    hits: dict[bytes, set[int]] = {}
    distinct: list[tuple[bytes, bytes | None, int]] = []
    for i, (w, s, at) in enumerate(placed):
        again = i > 0 and placed[i - 1][0] == w
        repeated = copies[s] > 1 or again or i + 1 < len(placed) and placed[i + 1][0] == w
        if repeated:
            hits.setdefault(s, set()).add(at)
        if not again:
            distinct.append((w, None if repeated else s, at))
    spans = {}
    for s, found in hits.items():
        merged: list[list[int]] = []
        for at in sorted(found):
            if merged and at <= merged[-1][1]:
                merged[-1][1] = at + window
            else:
                merged.append([at, at + window])
        spans[s] = [(a, b) for a, b in merged]
    return spans, distinct


def _buckets(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[pa.Table, bool]]:
    """The rows of each minimiser that has several, from batches sorted by it.

    A bucket of more than ``limit`` rows comes in parts, marked as such.
    """
    held: list[pa.RecordBatch] = []
    key, large = None, False

    def flush() -> Iterator[tuple[pa.Table, bool]]:
        if large and held or sum(h.num_rows for h in held) > 1:
            yield pa.Table.from_batches(held), large

    for batch in batches:
        keys = batch.column("minimiser").to_numpy()
        if not len(keys):
            continue
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        # A single row inside a batch is alone in its bucket; at an edge it may not be.
        several = np.diff(cuts) > 1
        several[[0, -1]] = True
        for i in np.flatnonzero(several).tolist():
            start, end = int(cuts[i]), int(cuts[i + 1])
            if keys[start] != key:
                yield from flush()
                held, key, large = [], keys[start], False
            held.append(batch.slice(start, end - start))
            if sum(h.num_rows for h in held) > limit:
                large = True
                yield from flush()
                held = []
    yield from flush()


def _repeats(window: int, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def full() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * 5
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                              names=["row_a", "row_b", "start", "words", "window"])

        for bucket, large in _buckets(batches, limit):
            strings = bucket.column("packed").to_pylist()
            places = list(zip(*(bucket.column(c).to_pylist() for c in ("row_a", "row_b", "start"))))
            spans, distinct = sort_windows(strings, window)
            for s, (a, b, start) in zip(strings, places):
                rows += [(a, b, start + i, j - i, None) for i, j in spans.get(s, ())]
            if large:
                # Other parts of the bucket may hold the same windows.
                where = dict(zip(strings, places))
                for w, s, at in distinct:
                    a, b, start = where[s] if s else (None, None, 0)
                    rows.append((a, b, start + at, window, xxh3_128_digest(w)))
            if len(rows) > 20000:
                yield full()
                rows = []
        yield full()
    return run


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, limit: int = SORTED_STRINGS) -> DataFrame:
    """``row_a, row_b, spans``: the word spans of each document row that repeat somewhere.

    The corpus is judged as it is: both places of a repeated window are listed, also when
    they overlap or lie in equal rows.  Up to ``limit`` strings of a bucket are sorted by one
    task; the windows of larger buckets are counted by a shuffle of their own.
    """
    packed = docs.select(*row_key(), "text").mapInArrow(_pack(window), PACKED)
    found = stage(packed.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(
        _repeats(window, limit), SPANS), "passage-spans")
    open_windows = found.filter("window is not null")
    repeated = open_windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1").select("window")
    sure = found.filter("window is null").unionByName(open_windows.filter("row_a is not null").join(repeated, "window"))
    return sure.groupBy("row_a", "row_b").agg(F.collect_set(F.struct("start", "words")).alias("spans"))


@keeps_columns("doc_id", "text")
def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, limit: int = SORTED_STRINGS) -> DataFrame:
    """Remove every word covered by a window whose words also start anywhere else.

    ``text`` becomes the kept words joined by single spaces (NULL: empty); ``n_words`` and
    ``n_removed`` count the words before and the words taken out.
    """
    spans = stage(repeated_passages(docs, window, limit), "repeated-passages")
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    a, b = row_key()

    def compute(rows: pa.Array) -> list[pa.Array]:
        texts, counts, removed = [], [], []
        for text, found in zip(rows.field("text").to_pylist(), rows.field("spans").to_pylist()):
            words = (text or "").encode().split()
            keep = np.ones(len(words), bool)
            for span in found or ():
                keep[span["start"]:span["start"] + span["words"]] = False
            counts.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            texts.append(b" ".join(words if not found else compress(words, keep.tolist())).decode())
        return [pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]

    marked = docs.select(*columns).withColumns({"row_a": a, "row_b": b}).join(spans, ["row_a", "row_b"], "left")
    both = marked.select(*[c for c in columns if c != "text"], F.struct("text", "spans").alias("marked_text"))
    return with_arrow_columns(both, "marked_text", compute, "text string, n_words long, n_removed long").select(
        *columns, "n_words", "n_removed")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and a digest of what stays of every text of ``documents``."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
