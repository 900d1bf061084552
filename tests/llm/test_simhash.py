import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from dunlin.llm import simhash
from dunlin.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    root = {p: p for p in set(prints)}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in root:
        for b in root:
            if (a ^ b).bit_count() <= 2 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in root}


# Made-up texts: copies, small edits, odd white space, capitals outside ASCII.
def made_up_texts():
    rng = random.Random(3)
    words = ["the", "of", "ÄPFEL", "Äpfel", "x\x1fy", "no break"] + [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "ONE two", "One TWO", "one two three"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randrange(40, 900))
        texts += [" ".join(base), "\n".join(base).upper(), " ".join(base[:-1])]
        texts.append(" ".join([*base[:7], "edited", *base[8:]]))
    return texts


def test_golay_indices_of_words_two_bits_apart_meet():
    tables = simhash.golay_tables()
    words = np.random.default_rng(1).integers(0, 1 << 23, 400)
    for a in range(23):
        for b in range(23):
            mine = simhash.golay_indices(words, tables)
            other = simhash.golay_indices(words ^ (1 << a) ^ (1 << b if b != a else 0), tables)
            assert (mine[:, :, None] == other[:, None, :]).any(axis=(1, 2)).all()


def test_documents_match_brute_force(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, root int")
    prints = [slow_fingerprint(t) for t in texts]
    roots = slow_components(prints)
    smallest = {}
    for i, p in enumerate(prints):
        smallest.setdefault(roots[p], i)
    got = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == dict(enumerate(prints))
    assert {i: r.component_id for i, r in got.items()} == {i: smallest[roots[p]] for i, p in enumerate(prints)}
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


def test_links_in_thin_and_crowded_buckets(spark):
    rng = random.Random(4)
    prints = set()
    for size in (2, 40, 300):
        centre = rng.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(size)}
    prints |= {rng.getrandbits(64) for _ in range(300)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.fingerprint_links(df)
    assert links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) > 2).count() == 0
    got = {r.node % (1 << 64): r.root % (1 << 64) for r in connected_components(links).collect()}
    want = slow_components(prints)

    def groups(labels):
        out = {}
        for p in prints:
            out.setdefault(labels.get(p, p), set()).add(p)
        return sorted(map(sorted, out.values()))
    assert groups(got) == groups(want)


def test_repeated_and_missing_ids_and_empty_table(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (5, None), (None, "z " * 50)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, simhash.drop_near_duplicates(df).collect()), key=str)
    assert kept == sorted([(5, "a b c d"), (5, None), (None, "z " * 50)], key=str)
    assert simhash.drop_near_duplicates(df.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_cycle(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 900)] + [(1000, 1001), (1001, 1002), (1002, 1000), (7000, 7000)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(101)}, **{i: 500 for i in range(500, 900)}, 1000: 1000, 1001: 1000, 1002: 1000}
