"""Near-duplicate lines against a plain comparison of every line with all earlier ones."""

from __future__ import annotations

import random

from sensorwatch.llm.lines import without_repeated_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def changed(line: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = rng.choice([line[:at] + line[at + 1:], line[:at] + rng.choice("xyzé") + line[at:], line[:at] + "q" + line[at + 1:]])
    return line


def expected(docs: list[tuple[int, str]]) -> dict[int, str]:
    seen: list[str] = []
    out = {}
    for doc, text in sorted(docs):
        kept = []
        for line in text.split("\n"):
            if len(line) >= 20:
                again = any(abs(len(line) - len(s)) <= 2 and distance(line, s) <= 2 for s in seen)
                seen.append(line)
                if again:
                    continue
            kept.append(line)
        out[doc] = "\n".join(kept)
    return out


def test_same_lines_go_as_in_a_full_comparison(spark):
    rng = random.Random(3)
    base = ["".join(rng.choice("abcdefg é") for _ in range(rng.randrange(18, 60))) for _ in range(25)]
    docs = [(i, "\n".join(changed(rng.choice(base), rng.randrange(5), rng) for _ in range(rng.randrange(1, 6)))) for i in range(80)]
    got = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == expected(docs)


def test_odd_rows(spark):
    line = "a line that is long enough"
    rows = [(1, line, "a", 7), (1, line, "a", 7), (2, None, None, 8), (3, "", "b", 9), (None, line + "\nshort", "c", 1), (4, line * 3000, "d", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, n_lines int")
    got = without_repeated_lines(docs)
    assert sorted(got.columns) == ["doc_id", "id", "n_dropped", "n_lines", "text"]
    found = {(r.doc_id, r.id): (r.text, r.n_lines, r.n_dropped) for r in got.collect()}
    assert got.count() == 6
    # A row without an id sorts first, so its line is the one that stays.
    assert found[None, "c"] == (line + "\nshort", 2, 0)
    assert found[1, "a"] == ("", 1, 1)
    assert found[2, None] == (None, 0, 0)
    assert found[3, "b"] == ("", 1, 0)
    assert found[4, "d"] == (line * 3000, 1, 0)
    assert without_repeated_lines(docs.limit(0)).count() == 0
