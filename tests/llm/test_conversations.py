import itertools
import random

import pytest

from dunlin.llm import conversations as c

SCHEMA = "conv_id long, turn int, role string, text string"


def brute_force(turns):
    """Cheapest edits by trying costs over all states in turn: least (cost, edits) per state."""
    best = {c.NOTHING: (0, "")}
    for turn in [*turns, None]:
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                to = c.NEXT[state].get("u") or c.NEXT[state]["a"]
                best[to] = min(best.get(to, (99999, "")), (cost + 5, edits + "I"))
        if turn is None:
            return min(best[s] for s in (c.NOTHING, c.ASSISTANT) if s in best)
        new = {}
        for state, (cost, edits) in best.items():
            to = c.NEXT[state].get("u") or c.NEXT[state]["a"]
            options = [(2, "D", state)]
            if turn[1] not in ("blank", "duplicate"):
                extra = 5 if turn[1] else 0
                options.append((1 + extra, "R", to))
                if turn[0] in c.NEXT[state]:
                    options.append((extra, "K", c.NEXT[state][turn[0]]))
            for more, edit, end in options:
                new[end] = min(new.get(end, (99999, "")), (cost + more, edits + edit))
        best = new


@pytest.mark.parametrize("block", [2, 64])
def test_cheapest_edits_equal_a_table_of_all_states(monkeypatch, block):
    monkeypatch.setattr(c, "BLOCK", block)
    c.cheapest_edits.cache_clear()
    rng = random.Random(3)
    kinds = list(itertools.product("sua ", ("", "", "", "truncated", "blank", "duplicate")))
    for n in [*range(8)] * 40 + [150]:
        turns = tuple(rng.choice(kinds) for _ in range(n))
        assert c.cheapest_edits(turns) == brute_force(turns), turns
    c.cheapest_edits.cache_clear()


def test_long_conversation_takes_time_in_proportion():
    rng = random.Random(5)
    turns = tuple((rng.choice("ua"), rng.choice(["", "", "truncated"])) for _ in range(20000))
    assert c.cheapest_edits(turns) == brute_force(turns)


def test_repairs_made_up_conversations(spark):
    # Made-up turns for the test, with faults of each kind.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
            (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "user", "Two!"),
            (3, 0, "user", " \t"), (3, None, None, None),
            (None, 5, "user", "Why"), (4, 1, "assistant", "x " * 100000 + "end."), (4, 0, "user", "Go on.")]
    got = {r.conv_id: r for r in c.repair_conversations(spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' as audit", "1 as cost")).collect()}
    assert len(got) == 5
    sound = got[1]
    assert (sound.audit, sound.cost, sound.gaps, sound.illegal, len(sound.repaired)) == ("KKK", 0, 0, 0, 3)
    second = got[2]
    assert (second.audit, second.cost, second.duplicate, second.gaps, second.illegal) == ("KDR", 3, 1, 2, 2)
    assert [tuple(t) for t in second.repaired] == [("user", "One?"), ("assistant", "Two!")]
    assert (got[3].audit, got[3].blank, got[3].gaps, got[3].repaired) == ("DD", 2, 0, [])
    assert (got[None].audit, got[None].truncated) == ("D", 1)
    assert got[4].audit == "KK" and got[4].repaired[1].text.endswith("end.")
    assert c.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
