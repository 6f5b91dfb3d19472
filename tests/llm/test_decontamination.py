"""Benchmark passages in documents: whole, cut up and reordered, and absent. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from sensorwatch.llm.decontamination import contaminated, matches, tiles


def test_tiles_take_the_longest_match_first():
    # Items at 0-9 match the text at 20-29; a shorter match of 3-8 elsewhere overlaps and is left.
    item, text = np.array([0, 1, 2, 3, 4, 5, 3, 4]), np.array([20, 21, 22, 23, 24, 25, 50, 51])
    _, *runs = matches(np.zeros(8, int), item, text)
    assert tiles(*runs, 5) == [(0, 20, 10)]


def _plain_tiles(item, text, size):
    """Longest common stretch of unmarked words, over and over, by trying all places."""
    item, text, found = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for a in range(len(item)):
            for b in range(len(text)):
                n = 0
                while a + n < len(item) and b + n < len(text) and item[a + n] is not None and item[a + n] == text[b + n]:
                    n += 1
                best = max(best, (n, -a, -b))
        if best[0] < size:
            return found
        n, a, b = best[0], -best[1], -best[2]
        found.append((a, b, n))
        item[a:a + n], text[b:b + n] = [None] * n, [None] * n


def test_tilings_equal_trying_all_places():
    rng = random.Random(5)
    for _ in range(200):
        letters = "ab" if rng.random() < 0.5 else "abcde"
        item, text = (rng.choices(letters, k=rng.randint(3, 25)) for _ in range(2))
        seeds = [(a, b) for a in range(len(item) - 2) for b in range(len(text) - 2) if item[a:a + 3] == text[b:b + 3]]
        if seeds:
            item_at, text_at = map(np.array, zip(*seeds))
            _, *runs = matches(np.zeros(len(seeds), int), item_at, text_at)
            assert tiles(*runs, 3) == _plain_tiles(item, text, 3)


def test_text_of_one_repeated_word(spark):
    # 60,000 copies of one word share 18 million seeds with an item of 300 such words.
    docs = spark.createDataFrame([(1, "spam " * 60_000), (2, "spam " * 140), (3, "spam " * 160)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "spam " * 300)], "item_id long, text string")
    got = {r.doc_id: (r.n_tiles, r.longest_tile) for r in contaminated(docs, items).collect()}
    assert got == {1: (1, 300), 3: (1, 160)}


def test_pieces_of_seeds_join_to_the_same_runs():
    rng = np.random.default_rng(3)
    pair, item, text = (rng.integers(0, top, 3000) for top in (3, 20, 40))
    pair, item, text = np.unique(np.stack([pair, item, text]), axis=1)
    order = np.argsort(text, kind="stable")
    parts = [matches(pair[p], item[p], text[p]) for p in np.array_split(order, 7)]
    for joined, whole in zip(matches(*map(np.concatenate, zip(*parts))), matches(pair, item, text)):
        assert joined.tolist() == whole.tolist()


def test_passages_are_found_in_any_order(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(5000)]
    draw = lambda n: [rng.choice(words) for _ in range(n)]
    item, other = draw(40), draw(40)
    noise = lambda: draw(300)
    docs = {
        1: noise() + item + noise(),
        2: noise() + item[20:] + noise() + item[:20] + noise(),
        3: noise(),
        4: noise() + item[:12] + noise(),
        5: [w.upper() for w in other],
    }
    rows = [(i, " ".join(t), 0) for i, t in docs.items()] + [(6, None, 0), (7, "", 0), (None, " ".join(item), 0), (1, " ".join(docs[1]), 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, "")], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.item_id, r.n_tiles, round(r.coverage, 3)) for r in contaminated(frame, benchmark).collect())
    assert got == [(0, 10, 1, 1.0), (1, 10, 1, 1.0), (1, 10, 1, 1.0), (2, 10, 2, 1.0), (5, 11, 1, 1.0)]
    assert contaminated(frame.limit(0), benchmark).count() == 0
    assert contaminated(frame, benchmark.limit(0)).count() == 0
