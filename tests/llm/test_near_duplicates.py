"""Near-duplicate texts against a plain comparison of all pairs of shingle sets."""

from __future__ import annotations

import random

from sensorwatch.llm.near_duplicates import near_duplicates


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def groups(docs: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, int]:
    sets = {doc: shingles(text, size) for doc, text in docs}
    component = {doc: doc for doc in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != least or component[b] != least
            component[a] = component[b] = least
    return component


def made_up_texts(rng: random.Random, n: int) -> list[tuple[int, str]]:
    """Originals and copies with a few words changed; large groups drift away from their original."""
    words = [f"w{i}" for i in range(400)]
    texts = [[rng.choice(words) for _ in range(rng.randrange(1, 120))] for _ in range(12)]
    for _ in range(n - len(texts)):
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(copy)
    return [(i, " ".join(t)) for i, t in enumerate(texts)]


def test_components_match_all_pairs(spark):
    docs = made_up_texts(random.Random(5), 250)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for size, percent in ((5, 80), (3, 85)):
        got = near_duplicates(frame, size, percent).collect()
        assert {r.doc_id: r.component_id for r in got} == groups(docs, size, percent)
        assert {r.doc_id: r.n_shingles for r in got} == {doc: len(shingles(text, size)) for doc, text in docs}
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60_000))
    rows = [(3, None, 1), (4, "", 1), (5, " \t\n", 1), (6, "One two", 1), (7, "one  TWO", 1), (7, "one  TWO", 1), (8, "one", 1),
            (None, "one two", 1), (9, long, 1), (10, long + " end", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = near_duplicates(docs)
    assert got.count() == len(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()}
    assert found[3] == (0, 3, True) and found[4] == (0, 4, True) and found[5] == (0, 5, True)
    assert found[6] == (1, 6, True) and found[7] == (1, 6, False) and found[8] == (1, 8, True)
    assert found[None] == (1, None, True)
    assert found[9] == (59_996, 9, True) and found[10] == (59_997, 9, False)
    assert near_duplicates(docs.limit(0)).count() == 0
