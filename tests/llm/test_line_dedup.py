import random

from dunlin.llm import line_dedup


def shingles(line):
    raw = line.encode("utf-16-be")
    return {raw[i:i + 16] for i in range(0, len(raw) - 15, 2)}


def slow(rows):
    """Drop all but the first line of each component, comparing every pair of lines."""
    lines = sorted({x for _, t in rows for x in (t or "").split("\n") if len(x) >= 16})
    sets, root = {x: shingles(x) for x in lines}, {x: x for x in lines}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(lines):
        for b in lines[:i]:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    seen, out = set(), {}
    for i, t in rows:
        if t is None:
            out[i] = None
            continue
        kept = []
        for x in t.split("\n"):
            if len(x) < 16:
                kept.append(x)
            elif find(x) not in seen:
                seen.add(find(x))
                kept.append(x)
        if kept:
            out[i] = "\n".join(kept)
    return out


def test_matches_comparing_all_pairs(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéxyz🙂", k=rng.randrange(2, 9))) for _ in range(400)]
    # Made-up lines: copies, one-word edits, and crowds of near copies of one line.
    base = [rng.choices(words, k=rng.randrange(4, 60)) for _ in range(80)]
    crowd, rows = rng.choices(words, k=50), []
    for i in range(150):
        picked = [list(rng.choice(base)) for _ in range(rng.randrange(1, 5))] + [list(crowd)]
        for line in picked:
            if rng.random() < 0.6:
                line[rng.randrange(len(line))] = rng.choice(words)
        rows.append((i, "\n".join([" ".join(x) for x in picked] + rng.choice([[], ["", "short"]]))))
    rows += [(900, None), (901, ""), (902, "a\n\na"), (903, rows[3][1]), (904, "z" * 30000)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == slow(rows)


def test_crowded_bucket_joins_every_similar_pair(spark):
    rng = random.Random(5)
    # Made-up lines: a common half with many different endings, each ending twice with a small edit.
    common, rows = "".join(rng.choices("abcdefgh ", k=300)), []
    for i in range(150):
        end = "".join(rng.choices("ijklmnop ", k=200))
        rows += [(2 * i, common + end), (2 * i + 1, common + end[:100] + "".join(rng.choices("qrstuv", k=20)) + end[120:])]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == slow(rows)


def test_lines_that_repeat_themselves(spark):
    rng = random.Random(3)
    rows = [(0, "-" * 40), (1, "-" * 60), (2, "-" * 400)]
    # Made-up lines: a phrase said many times over, with another last word.
    for i in range(60):
        phrase = " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(12))
        rows += [(10 + 2 * i + j, " ".join([phrase] * times) + " " + end) for j, (times, end) in enumerate([(20, "one"), (40, "two")])]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == slow(rows)


def test_short_lines_can_take_part(spark):
    df = spark.createDataFrame([(1, "{\n\nintro\n}"), (2, "{\n\nIntro\n}")], "doc_id long, text string")
    texts = {n: {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(df, min_chars=n).collect()} for n in (0, 1, 16)}
    assert texts == {0: {1: "{\n\nintro\n}", 2: "Intro"}, 1: {1: "{\n\nintro\n}", 2: "\nIntro"},
                     16: {1: "{\n\nintro\n}", 2: "{\n\nIntro\n}"}}


def test_missing_and_repeated_ids_and_empty_table(spark):
    line = "the same line of text"
    rows = [(None, line, 1), (5, line, 2), (5, line, 2), (5, line + "\n" + line, 3), (None, None, 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, root int")
    got = line_dedup.drop_repeated_lines(df).collect()
    assert {r.text for r in got} == {line, None} and len(got) in (2, 3)
    assert line_dedup.drop_repeated_lines(df.limit(0)).count() == 0


def test_texts_are_fetched_only_for_pairs_that_may_be_similar(spark):
    rng = random.Random(8)
    # Made-up lines: each base line with a slightly and a half changed version.
    lines = []
    for _ in range(40):
        base = "".join(rng.choices("abcdefgh ", k=rng.randrange(60, 900)))
        cut = len(base) // 2
        lines += [base, base[:-3] + "xyz", base[:cut] + "".join(rng.choices("ijklmnop ", k=cut))]
    table = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    pairs = spark.createDataFrame([(b, a) for a in range(0, 120, 3) for b in (a + 1, a + 2)], "a long, b long")
    kept = {(r.a, r.b) for r in line_dedup.likely_pairs(pairs, line_dedup.shingle_sets(table)).collect()}
    assert kept == {(a + 1, a) for a in range(0, 120, 3)}


def test_shingle_rows_have_the_hashes_of_each_line(spark):
    lines = ["", "short", "exactly8", "nine char", "-" * 40, "é🙂" * 12, "a line with other words in it"]
    table = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    want = {r.id: r.h for r in table.select("id", line_dedup.shingle_hashes(table.line).alias("h")).collect()}
    for rows, once in ((line_dedup.shingles(table), False), (line_dedup.different_shingles(table), True)):
        got = {i: [] for i in want}
        for r in rows.collect():
            got[r.id].append(r.h)
            assert r.n == (len(set(want[r.id])) if once else len(want[r.id]))
        assert {i: sorted(h) for i, h in got.items()} == {i: sorted(set(h) if once else h) for i, h in want.items()}


def test_only_lines_with_a_near_one_have_their_text_stored(spark, monkeypatch):
    rng = random.Random(4)
    # Made-up lines: unrelated ones, some of them twice, and one slightly changed.
    lines = ["".join(rng.choices("abcdefgh ", k=200)) for _ in range(60)]
    rows = list(enumerate(lines + lines[:20] + [lines[30][:-3] + "xyz"]))
    stored, stage = [], line_dedup.stage

    def watched(df, label):
        out = stage(df, label)
        if "line" in out.columns:
            stored.append({r.line for r in out.select("line").collect()})
        return out
    monkeypatch.setattr(line_dedup, "stage", watched)
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == slow(rows)
    assert stored == [{lines[30], rows[-1][1]}]
