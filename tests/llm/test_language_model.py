"""Scores of the language model against plain counts; each text is judged by itself."""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sensorwatch.llm import language_model
from sensorwatch.llm.language_model import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text or "")] + [None]


def test_counts_and_base_score_equal_a_plain_count(spark):
    rng = random.Random(8)
    words = [f"Wort{i}" for i in range(300)] + ["É", "é", "x y", " "]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(0, 40))), i % 5 > 0) for i in range(200)]
    rows += [(900, "never seen WORT1\tbefore", False), (901, None, True), (902, None, False), (903, " \n", False), (None, "Wort1", False)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, trains boolean").withColumn("word", F.lit("clash"))
    counts = Counter(w for _, text, trains in rows + rows[:1] if trains for w in _plain(text))
    total = sum(counts.values())
    got = score_texts(docs).collect()
    assert len(got) == len(rows) + 1
    want = {i: (text, len(_plain(text))) for i, text, _ in rows}
    for r in got:
        tokens = _plain(want[r.doc_id][0])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        base = sum(math.log10((counts[w] + 1) / (total + 1 + len(counts))) for w in tokens)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0


def test_a_score_depends_on_its_own_text_only(spark):
    rng = random.Random(9)
    words = "the river runs under old stone bridge where people meet after market day".split()
    train = [(i, " ".join(rng.choice(words) for _ in range(80)), True) for i in range(60)]
    held = [(100 + i, " ".join(rng.choice(words) for _ in range(300)), False) for i in range(20)]
    schema = "doc_id long, text string, trains boolean"

    def scores(rows):
        return {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, schema)).where("not trains").collect()}

    every, few = scores(train + held), scores(held[:3][::-1] + train)
    assert all(math.isclose(every[i], few[i], rel_tol=1e-6) for i in few)


def test_the_bit_model_is_fitted_in_a_task(spark, monkeypatch):
    def fit(counts):
        own = np.array([os.getpid(), counts.sum()])
        return language_model.BitModel(own, own, own, own, own)

    monkeypatch.setattr(language_model, "fit_bits", fit)
    docs = spark.createDataFrame([("two words", True), ("left out", False), (None, True)], "text string, trains boolean")
    model, occurrences = language_model.train_bits(language_model.count_codes(docs, np.zeros(0, np.uint64)))
    assert model.weights[0] != os.getpid()
    assert model.weights[1] == occurrences.sum() == 4      # two words and two ends


def test_phrases_of_any_words_are_learned(spark):
    rng = random.Random(12)
    words = [f"wort{i}" for i in range(3000)]
    known = [rng.sample(words, 4) for _ in range(300)]
    train = [(i, " ".join(w for _ in range(30) for w in [*rng.choice(known), rng.choice(words)]), True) for i in range(300)]
    held = [[w for phrase in rng.sample(known, 30) for w in phrase] for _ in range(20)]
    mixed = [rng.sample(text, len(text)) for text in held]
    rows = train + [(1000 + i, " ".join(text), False) for i, text in enumerate(held + mixed)]
    score = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, trains boolean")).collect()}
    assert all(score[1000 + i] > 0.6 * score[1020 + i] for i in range(20))


def test_followers_equal_a_plain_count_of_other_occurrences():
    rng = random.Random(13)
    texts = [[rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))] for _ in range(60)]
    trains = np.array([i % 4 > 0 for i in range(60)])
    split = language_model.split_words(pa.array([" ".join(t) for t in texts]))
    got = language_model.follow(language_model.phrases(split, trains, np.zeros(0, np.uint64)))
    tokens = [(i, (["", "", *t][j], ["", "", *t][j + 1]), w) for i, t in enumerate(texts) for j, w in enumerate(t)]
    tokens += [(i, tuple(["", "", *t][-2:]), None) for i, t in enumerate(texts)]
    left, added = np.ones(len(tokens)), np.zeros(len(tokens))
    for size in (2, 1):
        every = Counter(c[-size:] for i, c, _ in tokens if trains[i])
        same = Counter((c[-size:], w) for i, c, w in tokens if trains[i])
        others = [(int(every[c[-size:]] - trains[i]), int(same[c[-size:], w] - trains[i])) for i, c, w in tokens]
        seen, right = Counter(), Counter()
        for (i, _, _), (n, k) in zip(tokens, others):
            seen[(n + 1).bit_length()] += int(trains[i])
            right[(n + 1).bit_length()] += int(trains[i] and k > 0)
        for at, (n, k) in enumerate(others):
            level = (n + 1).bit_length()
            trust = min(right[level] / (seen[level] + 2), 0.99) if n else 0
            added[at] += left[at] * trust * k / max(n, 1)
            left[at] *= 1 - trust
    assert np.allclose(got, np.stack([left, added], axis=1), atol=1e-3)


def test_looking_up_phrases_holds_little_more_than_the_keys():
    keys = np.random.default_rng(14).integers(0, 2**64, 2_000_000, dtype=np.uint64)
    tracemalloc.start()
    try:
        language_model.follow(keys)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * keys.nbytes


def test_repeated_rows_with_and_without_ids_are_scored_each(spark):
    rows = [(1, "one two three", True)] * 3 + [(None, "one two four", False)] * 2 + [(None, None, None), (1, "one two", False)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, trains boolean")).collect()
    assert sorted((r.doc_id or 0, r.trains, r.n_tokens, r.n_known, r.train_tokens) for r in got) == (
        [(0, False, 1, 1, 12)] + [(0, False, 4, 3, 12)] * 2 + [(1, False, 3, 3, 12)] + [(1, True, 4, 4, 12)] * 3)
    assert len({(r.doc_id, r.trains, r.n_tokens, round(r.score, 9), round(r.base_score, 9)) for r in got}) == 4
