"""Similar vectors against all cosines, and source mixing against its stated targets."""

from __future__ import annotations

import numpy as np

from sensorwatch.llm.mixing import mix_sources
from sensorwatch.llm.similar_vectors import similar_vectors


def test_links_match_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    vectors = centres[rng.integers(0, 40, 600)] + 0.22 * rng.standard_normal((600, 24))
    vectors[500:520] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(600, None, "x"), (601, [0.0] * 24, "x"), (602, [float("nan")] + [1.0] * 23, "x"), (603, [float("inf")] * 24, "x"), (604, [], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n_links string")
    got = {r.vec_id: r for r in similar_vectors(frame).collect()}

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.9) & ~np.eye(600, dtype=bool)
    found = sum(got[i].n_links for i in range(600))
    assert all(got[i].n_links <= linked[i].sum() for i in range(600))
    assert found >= 0.99 * linked.sum()
    component = np.arange(600)
    for _ in range(600):
        component = np.minimum(component, np.where(linked, component[None, :], 600).min(axis=1))
    assert np.mean([got[i].component_id == component[i] for i in range(600)]) >= 0.99
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(600, 605))
    assert similar_vectors(frame.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.standard_normal(24).tolist()) for i in range(300)]
    for first, size in ((1000, 16), (2000, 1), (3000, 40)):     # a vector, a longer copy, a near copy and its opposite
        vector = rng.standard_normal(size)
        rows += [(first, vector.tolist()), (first + 1, (3 * vector).tolist()), (first + 2, (vector * 1.01 + 1e-3 * vector[0]).tolist()), (first + 3, (-vector).tolist())]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    for first in (1000, 2000, 3000):
        assert [got[first + i] for i in range(4)] == [(2, first, True), (2, first, False), (2, first, False), (0, first + 3, True)]


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["word"] * (i % 37)), "big" if i % 3 else f"s{i % 4}", i) for i in range(3000)]
    rows += [(9001, None, "big", 0), (9002, "", None, 0), (9003, "a b c", None, 0), (9003, "a b c", None, 0), (None, "x y", "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    sizes, targets = {}, {}
    for r in got:
        sizes[r.source], targets[r.source] = r.source_size, r.target
        assert r.size == len(next(t for i, t, *_ in rows if i == r.doc_id) .split() if r.doc_id != 9001 else [])
    for source, size in sizes.items():
        taken = sum(r.taken for r in got if r.source == source)
        # Repeated rows at the cut may each give words, so a tiny source can be off by one text.
        assert abs(taken - targets[source]) <= 3
        assert size == sum(r.size for r in got if r.source == source) and targets[source] <= 2 * size + 1e-6
    assert abs(sum(targets.values()) - 1.5 * sum(sizes.values())) < 1e-3
    assert mix_sources(docs.limit(0)).count() == 0
