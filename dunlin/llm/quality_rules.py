"""Quality rules as weak supervision instead of an all-must-pass filter.

Every rule votes good or bad on a document or abstains.  Expectation-maximisation finds,
without labels, how often each rule is right on good and on bad documents, and with that
the probability that a document is good given all votes.  Texts are measured by SQL
functions only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.tables import bind, read_table, stage, words

MIN_WORDS = 50
ROUNDS = 50
#: Documents with at least this probability of being good are kept.
THRESHOLD = 0.5


def repeated_words(text_words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bind(placed, lambda s: F.filter(F.transform(s, lambda x, j: F.when(
            F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)), x["i"])), lambda i: i.isNotNull()))
        return bind(F.array_sort(repeats), lambda p: F.aggregate(
            F.transform(p, lambda i, j: F.least(F.coalesce(F.get(p, j + 1) - i, F.lit(3)), F.lit(3))),
            F.lit(0), lambda total, n: total + n))

    hashes = bind(text_words, lambda w: F.slice(F.transform(w, lambda x, i: F.xxhash64(
        x, F.get(w, i + 1), F.get(w, i + 2))), 1, F.greatest(F.size(w) - 2, F.lit(0))))
    return bind(hashes, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))


def measure(docs: DataFrame) -> DataFrame:
    """The counts that the rules judge, over every whole text (NULL: no word).

    ``word_chars`` counts code points in words; ``n_dup_lines`` lines with a word that
    equal an earlier line; ``n_marked`` words that end with a symbol.  Other columns than
    ``doc_id`` are left out.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\x0b\x0c\r")) != "")
    parts = docs.select("doc_id", text.alias("text"), words(F.col("text")).alias("w"), lines.alias("lines"))
    count = {
        "n_words": F.size("w"),
        "word_chars": F.length(F.array_join("w", "")),
        "n_symbols": F.regexp_count("text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("w")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("w")),
        "n_marked": F.regexp_count("text", F.lit(r"[#*$%&|<>](?=[\x20\x09-\x0D]|\z)")),
        "n_loud": F.regexp_count("text", F.lit("[A-Z!]")),
    }
    return parts.select("doc_id", *[c.cast("long").alias(name) for name, c in count.items()])


def base_failed() -> Column:
    """The fixed minimum: enough words, and at most half of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def votes() -> dict[str, Column]:
    """Each rule's vote: 1 good, 0 bad, NULL where it abstains.

    Every common defect should be seen by two rules or more: only where rules agree can their
    accuracies be told from the votes.
    """
    def rule(good: Column, bad: Column) -> Column:
        return F.when(bad, 0).when(good, 1).cast("int")

    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    symbols, loud = share("n_symbols", "n_words"), share("n_loud", "word_chars")
    marked = share("n_marked", "n_words")
    repeats, lines = share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines")
    size, variety = share("word_chars", "n_words"), share("n_distinct_words", "n_words")
    return {
        "symbols": rule(symbols < 0.05, symbols > 0.2),
        "marked": rule(marked < 0.03, marked > 0.15),
        "loud": rule(loud < 0.15, loud > 0.4),
        "repeats": rule(repeats < 0.1, repeats > 0.3),
        "lines": rule((lines < 0.2) & (F.col("n_lines") > 2), (lines > 0.5) & (F.col("n_lines") > 2)),
        "word_size": rule(size.between(3.5, 9), ~size.between(2.5, 14)),
        "variety": rule(variety > 0.3, variety < 0.12),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and per rule how often it votes good on good and on bad ones."""

    good: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def log_odds(self, vote: dict[str, int | None]) -> float:
        """Evidence for good from one set of votes."""
        total = math.log(self.good / (1 - self.good))
        for name, v in vote.items():
            if v is not None:
                g, b = self.on_good[name], self.on_bad[name]
                total += math.log(g / b) if v else math.log((1 - g) / (1 - b))
        return total

    def probability(self) -> Column:
        """The same evidence as a column over the vote columns, as a probability."""
        total = F.lit(math.log(self.good / (1 - self.good)))
        for name in self.on_good:
            g, b = self.on_good[name], self.on_bad[name]
            total = total + F.when(F.col(name) == 1, math.log(g / b)).when(
                F.col(name) == 0, math.log((1 - g) / (1 - b))).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def estimate(voted: DataFrame, names: list[str], rounds: int = ROUNDS) -> RuleModel:
    """Expectation-maximisation over the counts of all vote patterns.

    With r rules there are at most 3^r patterns, whatever the number of documents, and
    only their counts reach the driver.  The start takes a document for bad if any rule
    does; one pseudo-document per outcome keeps every rate inside (0, 1).
    """
    patterns = [(r.asDict(), r["count"]) for r in voted.groupBy(*names).count().collect()]
    belief = [0.1 if any(p[n] == 0 for n in names) else 0.9 for p, _ in patterns]
    model = RuleModel(0.5, dict.fromkeys(names, 0.5), dict.fromkeys(names, 0.5))
    for _ in range(rounds):
        def rate(name: str, weight: list[float]) -> float:
            said = [(p[name], n * w) for (p, n), w in zip(patterns, weight) if p[name] is not None]
            return (1 + sum(m for v, m in said if v)) / (2 + sum(m for _, m in said))

        doubt = [1 - b for b in belief]
        total = sum(n for _, n in patterns)
        good = (1 + sum(n * b for (_, n), b in zip(patterns, belief))) / (2 + total)
        model = RuleModel(good, {n: rate(n, belief) for n in names}, {n: rate(n, doubt) for n in names})
        belief = [1 / (1 + math.exp(-model.log_odds({n: p[n] for n in names}))) for p, _ in patterns]
    return model


def judge(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``probability`` of being good and ``kept`` per document row.

    Documents below the fixed minimum are never kept and do not take part in the estimate.
    """
    counted = stage(measure(docs), "rule-counts").withColumn("base_failed", base_failed())
    rules = votes()
    voted = counted.withColumns(rules)
    model = estimate(voted.filter(~F.col("base_failed")), list(rules))
    return voted.withColumn("probability", model.probability()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= THRESHOLD)).drop(*rules)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every row of ``documents``."""
    return judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "probability")
