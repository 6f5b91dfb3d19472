"""Held-out accuracy of the text classifiers and of the language model, on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from sensorwatch.llm import quality
from sensorwatch.llm.language_model import score_texts
from sensorwatch.llm.quality import quality_scores, train_quality
from sensorwatch.llm.toxicity import letter_model, toxicity_scores, train_toxicity

WORDS = "the river runs under old stone bridge where people meet after market day with bread and apples".split()
BAD = ["grubnak", "florzit"]      # invented words that stand for insults
ODD = [(None, "no id"), (9001, None), (9002, ""), (9003, " \n"), (9004, "long " * 200_000)]


def test_quality_tells_prose_from_junk(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(WORDS) for _ in range(60)).capitalize() + "."
    junk = lambda: " ".join(rng.choice(["$$$", "BUY", "now!!!", "###", rng.choice(WORDS)]) for _ in range(60))
    rows = [(i, good() if i % 3 else junk()) for i in range(400)] + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    machine = train_quality(docs, labels, F.col("doc_id") < 300)
    got = quality_scores(docs, machine).select("row.doc_id", F.col("score").alias("s")).collect()
    assert len(got) == len(rows) and all(0 <= r.s <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert sum((r.s >= 0.5) == (r.doc_id % 3 > 0) for r in held) >= 97
    assert train_quality(docs, labels.limit(0), F.lit(True)) is None
    assert {r.score for r in quality_scores(docs, None).select("score").collect()} == {0.5}


def test_toxic_words_are_found_behind_disguise(spark):
    rng = random.Random(2)
    hide = [lambda w: w, lambda w: w.replace("r", "rrrr"), lambda w: w.replace("a", "@").replace("i", "1").replace("o", "0"), lambda w: " ".join(w)]

    def text(i: int) -> str:
        words = [rng.choice(WORDS) for _ in range(40)]
        if i % 4 == 0:
            words.insert(rng.randrange(40), rng.choice(hide if i >= 600 else hide[:1])(rng.choice(BAD)))
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(i)) for i in range(800)] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = letter_model(docs)
    got = toxicity_scores(docs, model, *train_toxicity(docs, labels, F.lit(True), model)).collect()
    assert len(got) == 805 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.doc_id is not None and 600 <= r.doc_id < 800]
    assert not any(r.score >= 0.3 for r in held if r.doc_id % 4)
    assert sum(r.score >= 0.3 for r in held if r.doc_id % 4 == 0) >= 40
    assert toxicity_scores(docs.limit(0), model, *train_toxicity(docs, labels.limit(0), F.lit(True), model)).count() == 0


def test_spaced_out_words_are_found_among_others(spark):
    rng = random.Random(4)
    bad = [*BAD, "brüznok"]       # invented like the others
    prose = lambda n: [rng.choice([*WORDS, "a"]) for _ in range(n)]
    train = [(i, " ".join(prose(20) + ([bad[i % 3]] if i % 4 == 0 else []) + prose(20))) for i in range(600)]
    spaced = lambda *words: " ".join("".join(words))
    hidden = [
        "a " + spaced("grubnak"), spaced("market", "florzit"), spaced("grubnak", "florzit"), spaced("brüznok"), "a " + spaced("brüznok"),
        spaced(*["bridge"] * 10, "florzit"), "grub" + "n" * 60 + "ak", "br" + "ü" * 5 + "znok", "b.r.ü.z.n.o.k",
    ]
    clean = [spaced("market", "bridge"), "a " + spaced("river"), spaced(*["stone"] * 20), "appl" + "e" * 60 + "s"]
    held = [(1000 + i, " ".join([*prose(20), form, "people", *prose(20)])) for i, form in enumerate(hidden + clean)]
    docs = spark.createDataFrame(train + held, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = letter_model(docs)
    got = toxicity_scores(docs, model, *train_toxicity(docs, labels, F.lit(True), model)).where("doc_id >= 1000").collect()
    found = {r.doc_id - 1000 for r in got if r.score >= 0.3}
    assert found == set(range(len(hidden)))


def test_language_model_beats_word_frequencies(spark):
    rng = random.Random(3)

    def text() -> str:
        words, at = [], 0
        for _ in range(80):       # each word mostly picks what follows it
            at = (at * 5 + 3) % len(WORDS) if rng.random() < 0.8 else rng.randrange(len(WORDS))
            words.append(WORDS[at])
        return " ".join(words)

    docs = spark.createDataFrame([(i, text(), i % 7 != 2) for i in range(400)] + [(*r, True) for r in ODD] + [(7, "the the", False)] * 2,
                                 "doc_id long, text string, trains boolean").withColumn("score", F.lit(1))
    got = score_texts(docs).collect()
    assert len(got) == 407
    held = [r for r in got if not r.trains and r.n_tokens == 81]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)
    assert all(r.n_known == 81 for r in held)
    empty = next(r for r in got if r.doc_id == 9001)
    assert (empty.n_tokens, empty.n_known) == (1, 1) and empty.score < 0
    assert score_texts(docs.limit(0)).count() == 0


def test_the_quality_model_is_fitted_in_a_task(spark, monkeypatch):
    def fit(samples, stats, labels):
        return quality.Machine(np.zeros((stats.shape[1], quality.RANGES - 1)), float(os.getpid()), np.zeros(2), np.zeros((2, 3)))

    monkeypatch.setattr(quality, "fit_machine", fit)
    docs = spark.createDataFrame([(1, "some words"), (2, "more words")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")
    machine = train_quality(docs, labels, F.lit(True))
    assert machine.factor.shape == (2, 3)
    assert machine.bias != os.getpid()
