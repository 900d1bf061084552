"""Fuzzy line deduplication by MinHash over character shingles, in SQL functions only.

The shingles of every distinct line are dealt into a few groups by their hashes; the smallest
hashes of two groups form a bucket key, so lines that share most shingles almost surely share
a bucket.  Only ids, keys and a 64-bit signature travel; texts are read again for the few lines
that may have a similar one.
The exact Jaccard similarity decides, union-find joins similar lines, and of each
component only the first line in the corpus stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.components import connected_components
from dunlin.llm.tables import bind, drop_staged, keeps_columns, read_table, row_key, stage

SHINGLE_CHARS = 8
SIMILARITY = 0.8
#: Shorter lines (blank ones, braces, headings) are structure and stay, unless asked otherwise.
MIN_CHARS = 16
#: Bucket keys per line, each made of two groups of shingles.
KEYS = 8
#: Of the ``2 * KEYS`` groups, those whose smallest hashes may differ between two lines that are compared.  Lines at the least similarity
#: differ in more with a probability of 0.0003, and share no bucket with one of 0.0003; more alike ones more rarely.
DIFFERENT_GROUPS = 9
#: Hashes looked at per line: about so many, the smallest ones, six for each group.
SAMPLE = 96
#: With fewer groups that have one among them, all hashes of the line are looked at.
ENOUGH = 14
#: Lines before it in its bucket that a line is compared with first, in order of size.
NEIGHBOURS = 8
#: Central lines of a larger bucket that all its lines are compared with first.
CENTRES = 3
#: Longs in the sketch of a line's shingle set.
SKETCH_WORDS = 16


def shingle_hashes(line: Column) -> Column:
    """A 64-bit hash of every run of ``SHINGLE_CHARS`` characters (UTF-16 units) of a line, or of a shorter line."""
    size = 2 * SHINGLE_CHARS
    return bind(F.encode(line, "UTF-16BE"), lambda b: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(b) - size + 1, F.lit(1)), F.lit(2)), lambda i: F.xxhash64(F.substring(b, i, size))))


def shingles(lines: DataFrame) -> DataFrame:
    """``id, n, at, h``: the hash of every shingle of ``lines(id, line)``, as ``shingle_hashes`` has it, its place, and how many the line has."""
    raw = lines.select("id", F.encode("line", "UTF-16BE").alias("raw")).select(
        "id", "raw", F.greatest(F.length("raw") / 2 - SHINGLE_CHARS + 1, F.lit(1)).cast("int").alias("n"))
    return raw.select("id", "n", "raw", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at")).select(
        "id", "n", "at", F.xxhash64(F.substring("raw", 2 * F.col("at") + 1, F.lit(2 * SHINGLE_CHARS))).alias("h"))


def different_shingles(lines: DataFrame) -> DataFrame:
    """``id, n, h``: as ``shingles`` has them, without the repeats inside a line."""
    hashes = lines.select("id", F.array_distinct(shingle_hashes(F.col("line"))).alias("hashes"))
    return hashes.select("id", F.size("hashes").alias("n"), F.explode("hashes").alias("h"))


def _keys(hashes: DataFrame, *more: Column) -> DataFrame:
    """``id, n, keys, signature, groups`` and ``more`` sums from ``hashes(id, n, h)``.

    These are the bucket keys, four bits of the smallest hash of every group, and the number of groups that have a hash.
    """
    groups = 2 * KEYS
    value, group = F.shiftrightunsigned("h", 4), F.col("h").bitwiseAND(F.lit(groups - 1))
    least = hashes.groupBy("id", "n").agg(
        *(F.min(F.when(group == i, value)).alias(f"g{i}") for i in range(groups)), *more)
    pairs = [(F.col(f"g{i}"), F.col(f"g{i + 1}")) for i in range(0, groups, 2)]
    keys = [F.when(a.isNotNull() | b.isNotNull(), F.xxhash64(F.lit(i), a, b)) for i, (a, b) in enumerate(pairs)]
    bits = [F.shiftleft(F.coalesce(f"g{i}", F.lit(0).cast("long")).bitwiseAND(F.lit(15).cast("long")), 4 * i) for i in range(groups)]
    return least.select("id", "n", F.array(*keys).alias("keys"), reduce(Column.bitwiseOR, bits).alias("signature"),
                        sum((F.col(f"g{i}").isNotNull().cast("int") for i in range(groups)), F.lit(0)).alias("groups"),
                        *least.columns[2 + groups:])


def _different_groups(a: Column, b: Column) -> Column:
    """In how many groups two signatures differ."""
    bits = a.bitwiseXOR(b)
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
    return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))


def _repetitive() -> Column:
    return (F.col("groups") < ENOUGH) & (F.col("n") > SAMPLE)


def bucket_keys(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``id, n, keys, signature, groups`` of every different line of ``lines(id, line)``, in two staged tables.

    A key is NULL where both its groups are empty.  The first table also has the number of
    ``copies`` of each line.  The second has the lines that repeat themselves anew: they have
    few different hashes, so all of them count, each once.
    """
    small = F.shiftrightunsigned("h", 4) < (F.least(F.lit(1.0), SAMPLE / F.col("n")) * float(1 << 60)).cast("long")
    # The first shingle keeps the row of a line that has no small hash.
    some = shingles(lines).filter(small | (F.col("at") == 0)).select("id", "n", "at", F.when(small, F.col("h")).alias("h"))
    every = stage(_keys(some, F.sum((F.col("at") == 0).cast("long")).alias("copies")), "line-keys")
    ids = stage(every.filter(_repetitive()).select("id"), "repetitive-lines")
    repetitive = stage(_keys(different_shingles(_texts(lines, ids))), "line-keys")
    drop_staged(ids)
    return every, repetitive


def _texts(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Those of ``lines(id, line)`` whose id is in ``wanted(id)``, each once."""
    return lines.join(wanted, "id", "left_semi").distinct()


def similarity(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of the shingle sets of two lines."""
    x, y = F.array_distinct(shingle_hashes(a)), F.array_distinct(shingle_hashes(b))
    both = F.size(F.array_intersect(x, y))
    return both / (F.size(x) + F.size(y) - both)


def shingle_sets(lines: DataFrame) -> DataFrame:
    """``id, size, sketch`` of the shingle set of each of ``lines(id, line)``.

    The sketch has the parities of the set's hashes in ``SKETCH_WORDS`` longs.  Two sets
    differ in at least as many members as their sketches differ in bits.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("h").bitwiseAND(F.lit(63).cast("long")).cast("int"))
    word = F.pmod(F.shiftright("h", 6), F.lit(SKETCH_WORDS))
    words = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"w{i}") for i in range(SKETCH_WORDS)]
    return different_shingles(lines).groupBy("id").agg(F.count("*").alias("size"), *words).select(
        "id", "size", F.struct(*(f"w{i}" for i in range(SKETCH_WORDS))).alias("sketch"))


def _may_be_similar(a: str, b: str) -> Column:
    """Whether two sets can be similar by their sizes and sketches; never false for similar ones."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    apart = sum((F.bit_count(F.col(f"{a}.sketch.w{i}").bitwiseXOR(F.col(f"{b}.sketch.w{i}")))
                 for i in range(SKETCH_WORDS)), F.lit(0))
    most = (size_a + size_b) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6
    return (F.abs(size_a - size_b) <= most) & (apart <= most)


def _buckets(keys: DataFrame) -> DataFrame:
    """``key, id, n, signature, size`` for the lines of every bucket that has several."""
    keyed = keys.select(F.explode("keys").alias("key"), "id", "n", "signature").filter("key is not null")
    return keyed.withColumn("size", F.count("*").over(Window.partitionBy("key"))).filter("size > 1")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b, alike`` for the lines ``pairs(a, b)``, staged: whether they are similar."""
    left, right = texts.toDF("a", "line_a"), texts.toDF("b", "line_b")
    return stage(pairs.join(left, "a").join(right, "b").select(
        "a", "b", (similarity(F.col("line_a"), F.col("line_b")) >= SIMILARITY).alias("alike")), "similar-lines")


def near_pairs(shared: DataFrame, crowd: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of lines that stand close to each other in their buckets, in how many groups they are ``different``, and whether they met in a ``crowded`` one.

    In a bucket each line meets the ``NEIGHBOURS`` lines before it, ordered by size and
    then by id, so small buckets compare all pairs.  In a crowded one all lines also meet
    its centres, the lines that have most company in all their buckets: variants of one
    line are closer to it than to each other, so most join through it at a linear cost.
    """
    order = Window.partitionBy("key").orderBy("n", "id").rowsBetween(-NEIGHBOURS, -1)
    met = shared.withColumn("before", F.collect_list(F.struct("id", "signature")).over(order))
    close = met.select("id", "signature", "size", F.explode("before").alias("other")).select(
        "id", "signature", F.col("other.id").alias("b"), F.col("other.signature").alias("signature_b"), "size")

    company = crowd.groupBy("id").agg(F.sum("size").alias("company"))
    centres = crowd.join(company, "id").groupBy("key", F.pmod("id", F.lit(CENTRES)).alias("part")).agg(
        F.max(F.struct("company", "id", "signature")).alias("top")).select(
        "key", F.col("top.id").alias("b"), F.col("top.signature").alias("signature_b"))
    central = crowd.join(centres, "key").filter(F.col("id") != F.col("b")).select(*close.columns)
    return close.unionByName(central).select(
        F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b"),
        _different_groups(F.col("signature"), F.col("signature_b")).alias("different"), "size").filter(
        F.col("different") <= DIFFERENT_GROUPS).groupBy("a", "b", "different").agg((F.max("size") > NEIGHBOURS + 1).alias("crowded"))


def likely_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` that sizes and sketches do not rule out, so that only these need their texts."""
    x, y = sets.alias("x"), sets.alias("y")
    return pairs.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id")).filter(
        _may_be_similar("x", "y")).select("a", "b")


def open_pairs(crowd: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` in crowded buckets that may be similar and are in different components.

    Lines of a bucket's largest component need no comparison with each other, so the
    others meet all lines of the bucket.  Sizes and sketches rule out most pairs in the join.
    """
    placed = sets.join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("root", "id").alias("root"), "size", "sketch")
    members = stage(crowd.select("key", "id").join(placed, "id"), "line-members")
    largest = members.groupBy("key", "root").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "root")).alias("top")).select("key", F.col("top.root").alias("main"))
    marked = stage(members.join(largest, "key").withColumn("outside", F.col("root") != F.col("main")).drop(
        "main"), "line-outsiders")
    a, b = marked.filter("outside").alias("a"), marked.alias("b")
    found = stage(a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.root") != F.col("b.root"))
                  & (~F.col("b.outside") | (F.col("a.id") > F.col("b.id"))) & _may_be_similar("a", "b")).select(
        F.greatest("a.id", "b.id").alias("a"), F.least("a.id", "b.id").alias("b")).distinct(), "open-pairs")
    drop_staged(members, marked)
    return found


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose lines are in different components."""
    return pairs.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left").filter(
        F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def line_components(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, root`` for those of ``lines(id, line)`` that have similar ones, and ``id`` of those that have copies; both staged.

    Each line is first compared with the near one that it differs least from, and with all
    near ones of crowded buckets.  Of the other near pairs, and of all pairs in crowded
    buckets, those that are still in different components are judged then, so no similar
    pair there stays apart.
    """
    first, repetitive = bucket_keys(lines)
    copied = stage(first.filter("copies > 1").select("id"), "copied-lines")
    shared = stage(_buckets(first.filter(~_repetitive()).drop("copies").unionByName(repetitive)), "line-buckets")
    drop_staged(first, repetitive)
    crowd = shared.filter(F.col("size") > NEIGHBOURS + 1)
    pairs = stage(near_pairs(shared, crowd), "line-pairs")
    ids = stage(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(crowd.select("id")).distinct(), "near-lines")
    texts = stage(_texts(lines, ids), "line-texts")
    sets = stage(shingle_sets(texts.join(crowd, "id", "left_semi")), "line-sets")
    few = pairs.filter("not crowded")
    closest = few.groupBy("a").agg(F.min(F.struct("different", "b")).alias("top")).select("a", F.col("top.b").alias("b"))
    likely = stage(closest.union(likely_pairs(pairs.filter("crowded"), sets)), "likely-pairs")
    near = _similar(likely, texts)
    roots = stage(connected_components(near.filter("alike")), "near-components")

    crowded = open_pairs(crowd, roots, sets)
    others = stage(_apart(few, roots).union(crowded).distinct().join(near, ["a", "b"], "left_anti"), "other-pairs")
    links = _similar(others, texts)
    found = stage(connected_components(roots.toDF("a", "b").unionByName(links.filter("alike").select("a", "b"))), "line-components")
    drop_staged(shared, pairs, ids, texts, sets, likely, near, roots, crowded, others, links)
    return found, copied


@keeps_columns("doc_id", "text")
def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep one line of every component of similar lines, the first by document id and place.

    Lines of fewer than ``min_chars`` characters all stay, exact repeats too; with 0 even
    blank lines stay only once.  Rows without an id come last.  Equal rows count as one and keep the same lines.  A
    document that loses its last line goes; one that had no text stays as it is.  Lines
    are identified by a 64-bit hash of their text.
    """
    rows = docs.select("doc_id", "text", *row_key()).select(
        "doc_id", "row_a", "row_b", F.posexplode(F.split("text", "\n")).alias("at", "line")).filter(F.length("line") >= min_chars)
    roots, copied = line_components(rows.select(F.xxhash64("line").alias("id"), "line"))

    # Only lines with a copy or a similar line can go.
    known = roots.withColumnRenamed("node", "id").join(copied, "id", "full").select("id", F.coalesce("root", "id").alias("root"))
    placed = stage(rows.select("doc_id", "row_a", "row_b", "at", F.xxhash64("line").alias("id")).join(
        known, "id").drop("id"), "line-places")
    drop_staged(roots, copied)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_a", "row_b", "at")
    first = placed.groupBy("root").agg(F.min(place).alias("first"))
    gone = placed.join(first, "root").filter(
        (F.col("row_a") != F.col("first.row_a")) | (F.col("row_b") != F.col("first.row_b"))
        | (F.col("at") != F.col("first.at"))).groupBy("row_a", "row_b").agg(F.collect_set("at").alias("gone"))
    gone = stage(gone, "lines-to-drop")
    drop_staged(placed)

    a, b = row_key()
    kept = bind(F.split("text", "\n"), lambda x: F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(x) - 1), "gone"), lambda i: F.get(x, i)))
    marked = docs.withColumns({"row_a": a, "row_b": b}).join(
        gone, ["row_a", "row_b"], "left").withColumn(
        "kept", F.when(F.col("gone").isNotNull(), kept))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    return marked.filter("gone is null or size(kept) > 0").withColumn("text", text).select(*docs.columns)


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table with one line kept of each group of similar lines."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
