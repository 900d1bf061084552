"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

Two fingerprints are linked when at most two of their 64 bits differ.  Cut into three
segments, such a pair has one segment without an error.  The next segment may then hold
up to two errors, which the binary Golay code forgives: it is decoded to the indices of
all codewords within four bits, and any two words at most two bits apart share one of
these.  A key is an exact segment with one such index, so linked fingerprints always meet
in a bucket, where the real distance decides.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dunlin.llm.arrow import with_arrow_columns
from dunlin.llm.components import connected_components
from dunlin.llm.tables import keeps_columns, keep_rows, read_table, row_key, stage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: First bit and width of each segment; the key takes segment i exactly and i + 1 decoded.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23 with 12 data bits.
GENERATOR = 0b101011100011
#: Buckets up to this size compare all their pairs; larger ones link through midpoints.
PAIRED_BUCKET = 32


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; 0 when it has no word.

    ASCII capitals are lowered.  A bit is set when it is set in over half of the hashes
    of all word shingles, repeats included.  A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = (map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words
                else [b" ".join(words)])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.add.reduce(np.unpackbits(part, axis=1, bitorder="little"), axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the ``fingerprint`` of every whole text as a signed 64-bit integer."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        prints = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
        return [pa.array(prints.view(np.int64))]

    return with_arrow_columns(docs, "text", compute, "fingerprint long")


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - 11
    return word


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 data bits, and per remainder its error patterns of up to 4 bits.

    Six columns; a remainder with a single pattern repeats it.
    """
    remainders = np.array([_remainder(data << 11) for data in range(1 << 12)], np.int64)
    single = [_remainder(1 << bit) for bit in range(23)]
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            rest = pattern = 0
            for bit in bits:
                rest ^= single[bit]
                pattern |= 1 << bit
            found[rest].append(pattern)
    return remainders, np.array([(p * 6)[:6] if len(p) == 1 else p for p in found], np.int64)


def golay_indices(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The data bits of the codewords within 4 bits of each 23-bit word, six columns."""
    remainders, patterns = tables
    return (words[:, None] ^ patterns[remainders[words >> 11] ^ (words & 0x7FF)]) >> 11


def bucket_keys(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and bucket key: ``key, fingerprint``."""
    def compute(values: pa.Array) -> list[pa.Array]:
        bits, tables = values.to_numpy(zero_copy_only=False).view(np.uint64), golay_tables()
        parts = [(bits >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        keys = np.hstack([(i << 34 | parts[i][:, None] << 12) | golay_indices(parts[(i + 1) % 3], tables)
                          for i in range(3)])
        return [pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), 18).cast(pa.list_(pa.int64()))]

    keyed = with_arrow_columns(prints.select("fingerprint"), "fingerprint", compute, "keys array<long>")
    return keyed.select(F.explode(F.array_distinct("keys")).alias("key"), "fingerprint")


def _midpoint_links(prints: DataFrame) -> DataFrame:
    """Links among the fingerprints of crowded buckets, without comparing pairs.

    Fingerprints at most two bits apart share a word that is at most one bit from both,
    and all that share such a word are at most two bits apart.  So each fingerprint goes
    to its 65 words, and each word links its fingerprints to the smallest of them.
    """
    near = F.concat(F.array("fingerprint"), F.transform(
        F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("fingerprint").bitwiseXOR(F.call_function(
            "shiftleft", F.lit(1).cast("long"), i))))
    words = prints.select(F.explode(near).alias("word"), "fingerprint")
    centres = words.groupBy("word").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).filter("n > 1")
    return words.join(centres, "word").filter("fingerprint <> a").select("a", F.col("fingerprint").alias("b"))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect all distinct fingerprints at most two bits apart."""
    keys = stage(bucket_keys(prints), "simhash-keys")
    sizes = stage(keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "simhash-buckets")
    few = keys.join(sizes.filter(F.col("n") <= PAIRED_BUCKET).select("key"), "key")
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(
        few.select("key", F.col("fingerprint").alias("b")), "key").filter(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b")
    crowded = keys.join(sizes.filter(F.col("n") > PAIRED_BUCKET).select("key"), "key").select("fingerprint").distinct()
    return pairs.unionByName(_midpoint_links(crowded))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``fingerprint`` and ``component_id`` of every document row, with its ``row_key``.

    ``component_id`` is the smallest id among all documents reachable over links, the
    document itself included; rows without an id can belong to a component but never name
    it.  Equal fingerprints are one node, so copies cost one row however many they are.
    Texts without words share the fingerprint 0 and link like any other.
    """
    rows = stage(with_fingerprints(docs.select("doc_id", "text", *row_key()), shingle_words).drop("text"),
                 "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(nodes)).withColumnRenamed("node", "fingerprint")
    placed = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = stage(placed.join(named, "root").select("fingerprint", "root", "component_id"), "simhash-components")
    return rows.join(labels, "fingerprint")


@keeps_columns("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each component: the one with the smallest id.

    Where that id is repeated or missing, the row key decides among its rows.
    """
    ranked = near_duplicates(docs, shingle_words).groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_a", "row_b")).alias("first"))
    return keep_rows(docs, ranked.select("first.row_a", "first.row_b"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every row of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
