"""Conversation repair against a search over all edits, and its result on odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from sensorwatch.llm.conversations import cheapest_edits, repair_report, repaired_turns

SOUND = re.compile(r"(s?(ua)+)?\Z")


def _all_edits(turns):
    """Least (cost, letters) over every choice of edits with up to two inserts in each place."""
    inserts = ["", "u", "a", "ua", "au"]
    best = None
    choices = []
    for initial, fault in turns:
        own = [("D", 2, "")]
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault == "truncated" else 0
            own += [("K", extra, initial), ("R", extra + 1, "u"), ("R", extra + 1, "a")]
        choices.append([("I" * len(i) + letter, cost + 5 * len(i), i + to) for i in inserts for letter, cost, to in own])
    choices.append([("I" * len(i), 5 * len(i), i) for i in inserts])
    for picked in itertools.product(*choices):
        if SOUND.match("".join(p[2] for p in picked)):
            found = (sum(p[1] for p in picked), "".join(p[0] for p in picked))
            best = found if best is None else min(best, found)
    return best


def test_cheapest_edits_equal_a_search_over_all_edits():
    rng = random.Random(5)
    for _ in range(120):
        turns = [(rng.choice("suau "), rng.choice([None, None, None, "blank", "truncated", "duplicate"]))
                 for _ in range(rng.randint(0, 3))]
        cost, edits, last = cheapest_edits(turns)
        letters = "".join("I" * len(added) + letter for added, letter, _ in edits) + "I" * len(last)
        assert (cost, letters) == _all_edits(turns), turns
        assert SOUND.match("".join(added + to for added, _, to in edits) + last)


def test_long_conversation_of_one_speaker():
    cost, edits, last = cheapest_edits([("u", None)] * 200_000)
    assert cost == 100_000 and len(edits) == 200_000 and last == ""


def test_report_of_odd_conversations(spark):
    # Turns made up for this test.
    rows = [
        (1, 1, "user", "Hello there.", 0), (1, 2, "assistant", "Good day!", 0),
        (2, 5, "user", "One?", 0), (2, 5, "user", "One?", 0), (2, 9, "assistant", "Yes.", 0),
        (3, None, None, None, 0), (3, None, "user", " \n", 0),
        (None, 1, "assistant", "Alone.", 0),
        (4, 1, "user", "x" * 500_000 + ".", 0), (4, 2, "assistant", "cut off", 0), (4, 3, "assistant", "Whole.", 0),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit int")
    got = {r["conv_id"]: r for r in repair_report(repaired_turns(turns)).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello there.", "assistant:Good day!"))
    assert tuple(got[2])[1:] == (3, 0, 1, 0, 1, 2, "KDK", sha("user:One?", "assistant:Yes."))
    assert tuple(got[3])[1:] == (0, 2, 0, 0, 1, 4, "DD", sha(""))
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 2, "D", sha(""))
    assert tuple(got[4])[1:7] == (0, 0, 0, 1, 1, 2) and got[4]["audit"] == "KDK"
    assert repair_report(repaired_turns(turns.limit(0))).count() == 0


def test_report_hashes_turns_given_another_role(spark):
    # Turns made up for this test.
    rows = [(1, 1, "user", "Hello."), (1, 2, "user", "Hi."),
            (2, 1, "assistant", "One."), (2, 2, "user", "Two."), (2, 3, "assistant", "Three."), (2, 4, "user", "Four."),
            (3, 1, "system", "Be kind."), (3, 2, "user", "Cut off")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = repaired_turns(turns)
    got = {r["conv_id"]: r for r in repair_report(repaired).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got[1]["audit"] == "KR" and got[1]["repaired_sha256"] == sha("user:Hello.", "assistant:Hi.")
    assert got[2]["audit"] == "DKKD" and got[2]["repaired_sha256"] == sha("user:Two.", "assistant:Three.")
    assert repaired.where("edit IN ('R', 'I') AND role IS NULL").count() == 0
