"""Near-duplicate texts by similarity sketches with guaranteed filling, banding and exact checks.

Each text's distinct word shingles are thrown into a fixed number of bins over several rounds of
hashing; the second half of the rounds visits every bin in turn, so no bin stays empty and equal
coordinates estimate the Jaccard similarity with concentration. Bands of coordinates propose pairs;
each proposal is confirmed on the full shingle sets. Texts with equal sets are handled as one.

A band that many texts share is not compared pair by pair. All are compared with its most central
text; those that this leaves apart can only be linked if they share something that the central text
lacks, or if both hold enough of it, and only such pairs are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorwatch.llm.common import group_bounds, table, whole_groups, written
from sensorwatch.llm.components import components
from sensorwatch.llm.words import mix, shingles, slices, split_words

BINS = 128
MISS = 1e-4          # chance that no band proposes a pair exactly at the threshold
MEMBERS = 64         # texts compared with one leader in one group
MAP_WORDS = 4        # 64-bit words in a map of the hash places that some shingles fall on


def band_plan(percent: int, bins: int = BINS, miss: float = MISS) -> tuple[int, int]:
    """Bands and coordinates per band: the longest bands that still miss at most ``miss``."""
    similarity = percent / 100
    rows = max(r for r in range(1, bins + 1) if r == 1 or (1 - similarity**r) ** (bins // r) <= miss)
    return bins // rows, rows


def sketch(row: np.ndarray, element: np.ndarray, n_rows: int, bins: int = BINS) -> np.ndarray:
    """One array of ``bins`` coordinates per text; texts without elements keep the largest value."""
    empty = np.uint64(2**64 - 1)
    out = np.full(n_rows * bins, empty)
    for i in range(2 * bins):
        if not len(row):
            break
        seed = np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64)
        hashed = mix(element ^ seed)
        at = (hashed >> np.uint64(40)) % np.uint64(bins) if i < bins else np.uint64(i - bins)
        value = np.uint64(i << 40) | (hashed & np.uint64((1 << 40) - 1))
        np.minimum.at(out, row * bins + np.asarray(at, dtype=np.int64), value)
        unfilled = (out.reshape(n_rows, bins) == empty).any(axis=1)[row]
        if not unfilled.all():
            row, element = row[unfilled], element[unfilled]
    return out.reshape(n_rows, bins)


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: set size, a 128-bit print of the set, and one key per band.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``.
    """
    bands, rows = band_plan(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            row, element = shingles(split_words(batch.column("text")), words)
            sizes = np.bincount(row, minlength=n)
            prints = np.zeros((n, 2), dtype=np.uint64)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            for k in range(2):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(element + np.uint64(77 + k)), dtype=np.uint64)])
                prints[:, k] = sums[ends[1:]] - sums[ends[:-1]]
            drawn = sketch(row, element, n)
            coordinates = drawn[:, :bands * rows].reshape(n, bands, rows)
            keys = np.zeros((n, bands), dtype=np.uint64)
            for j in range(rows):
                keys = mix(keys * np.uint64(31) + coordinates[:, :, j])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_shingles": pa.array(sizes.astype(np.int64)),
                "set_print": pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), n, [None, pa.py_buffer(prints.tobytes())]).cast(pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * bands, pa.array(keys.view(np.int64).ravel())),
            })

    return docs.mapInArrow(run, "doc_id long, text_key long, n_shingles long, set_print binary, bands array<long>")


def compared(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the full shingle sets of ``leader`` and ``member``, structs of ``doc_id`` and ``text_key``.

    Returns ``leader``, ``member``, ``size`` of the member's set, ``shared``, ``linked``, and for
    leaders of several texts ``added``: the first shingles, in hash order, that the leader lacks. Two
    members that are similar enough through such shingles have one of these in common. ``lacks`` and
    ``adds`` are bit maps of where the hashes fall that only the leader or only the member has. A leader
    of many texts is compared in groups of about ``MEMBERS``, each with its own copy of the leader.
    """
    sized = pairs.groupBy("leader").agg(F.count("*").alias("members"))
    spread = pairs.join(sized, "leader").select(
        "leader", "member", (F.col("members") > 1).alias("crowd"),
        F.pmod(F.xxhash64("member"), F.ceil(F.col("members") / MEMBERS)).cast("int").alias("part"))
    wanted = spread.select("leader", "crowd", "part", F.col("member").alias("one"), F.lit(1).alias("place")).union(
        spread.select("leader", "crowd", "part", F.col("leader").alias("one"), F.lit(0).alias("place")).distinct())
    rows = wanted.select(
        F.col("leader.doc_id").alias("leader"), F.col("leader.text_key").alias("leader_key"), "crowd", "part", "place",
        F.col("one.doc_id").alias("doc_id"), F.col("one.text_key").alias("text_key")).join(docs, ["doc_id", "text_key"])
    keys = ["leader", "leader_key", "part"]

    def compare(group: pa.Table) -> Iterator[pa.RecordBatch]:
        bounds = group_bounds(*(group.column(k).to_numpy() for k in keys))
        crowd = group.column("crowd").to_numpy()
        sizes, elements = [], []
        for piece in slices(iter(group.select(["text"]).combine_chunks().to_batches()), "text"):
            row, element = shingles(split_words(piece.column("text")), words)
            sizes.append(np.bincount(row, minlength=piece.num_rows))
            elements.append(element)
        size, element = np.concatenate(sizes), np.concatenate(elements)
        ends = np.concatenate([[0], np.cumsum(size)])
        shared, n_added = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        union, added = np.ones(len(size), np.int64), []
        places = 64 * MAP_WORDS
        lacks, adds = np.zeros((2, len(size), places), dtype=bool)
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            first, rest = element[ends[lo]:ends[lo + 1]], element[ends[lo + 1]:ends[hi]]
            if not len(first) or not len(rest):
                continue
            own, owner = size[lo + 1:hi], np.repeat(np.arange(hi - lo - 1), size[lo + 1:hi])
            known = first[np.minimum(np.searchsorted(first, rest), len(first) - 1)] == rest
            shared[lo + 1:hi] = np.bincount(owner[known], minlength=hi - lo - 1)
            union[lo + 1:hi] = len(first) + own - shared[lo + 1:hi]
            if crowd[lo]:
                at = owner * places + (rest % np.uint64(places)).astype(np.int64)
                held, new = (np.bincount(at[which], minlength=(hi - lo - 1) * places).reshape(-1, places) for which in (known, ~known))
                lacks[lo + 1:hi] = held < np.bincount((first % np.uint64(places)).astype(np.int64), minlength=places)
                adds[lo + 1:hi] = new > 0
                owner, fresh = owner[~known], rest[~known]
                place = np.arange(len(fresh)) - np.searchsorted(owner, owner)
                telling = place <= own[owner] - -(-percent * own[owner] // 100)
                n_added[lo + 1:hi] = np.bincount(owner[telling], minlength=hi - lo - 1)
                added.append(fresh[telling])
        lists = pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(n_added)]).astype(np.int32), pa.array(np.concatenate([np.zeros(0, np.uint64), *added]).view(np.int64)))
        maps = {name: pa.ListArray.from_arrays(np.arange(len(size) + 1, dtype=np.int32) * MAP_WORDS, pa.array(np.packbits(bits, axis=1).view(np.int64).ravel()))
                for name, bits in (("lacks", lacks), ("adds", adds))}
        member = pa.array(group.column("place").to_numpy() == 1)
        yield pa.record_batch({
            **{k: group.column(k).combine_chunks() for k in ("leader", "leader_key", "doc_id", "text_key", "crowd")},
            "size": pa.array(size.astype(np.int64)), "shared": pa.array(shared),
            "linked": pa.array(100 * shared >= percent * union), "added": lists, **maps}).filter(member)

    found = (rows.repartition(*keys).sortWithinPartitions(*keys, "place").mapInArrow(
        whole_groups(keys, compare, rows=512),
        "leader long, leader_key long, doc_id long, text_key long, crowd boolean, size long, shared long, linked boolean, added array<long>, "
        "lacks array<long>, adds array<long>"))
    return found.select(F.struct(F.col("leader").alias("doc_id"), F.col("leader_key").alias("text_key")).alias("leader"),
                        F.struct("doc_id", "text_key").alias("member"), "crowd", "size", "shared", "linked", "added", "lacks", "adds")


def left_open(tested: DataFrame, percent: int) -> DataFrame:
    """Pairs of one leader's members that may be linked although the leader has not joined them.

    What two members share lies in the leader's set or outside it. If nothing outside is shared, each
    must hold enough of the leader's set; otherwise they have one of their ``added`` in common. The bit
    maps bound both parts from above, closely where members differ little from their leader.
    """
    known = components(tested.where("linked").select(F.col("leader.doc_id").alias("a"), F.col("member.doc_id").alias("b")))
    unsettled = tested.where("crowd and not linked").select("leader").distinct()
    crowd = written(tested.where("crowd").join(unsettled, "leader", "left_semi").join(
        known, F.col("member.doc_id") == F.col("node"), "left").select(
        "leader", "member", "size", "shared", "linked", "added", "lacks", "adds", F.coalesce("component", "member.doc_id").alias("component")), "crowds")

    def pairs(x: DataFrame, y: DataFrame, keys: list[str], most: str) -> DataFrame:
        """``most`` is the largest number of shingles that x and y can share."""
        same = [F.col(f"x.{k}") == F.col(f"y.{k}") for k in keys]
        return x.where("not linked").alias("x").join(y.alias("y"), [
            *same, F.expr("x.component <> y.component and (y.linked or x.member < y.member)"),
            F.expr(f"{100 + percent} * ({most}) >= {percent} * (x.size + y.size)")]).select(
            F.least("x.member", "y.member").alias("leader"), F.greatest("x.member", "y.member").alias("member"))

    def only(one: str, other: str, bits: str) -> str:
        """Places of one map that the other leaves empty: so many shingles at least are not shared."""
        return " + ".join(f"bit_count({one}.{bits}[{i}] & ~{other}.{bits}[{i}])" for i in range(MAP_WORDS))

    within = f"least(x.shared - ({only('y', 'x', 'lacks')}), y.shared - ({only('x', 'y', 'lacks')}))"
    beyond = f"least(x.size - x.shared - ({only('x', 'y', 'adds')}), y.size - y.shared - ({only('y', 'x', 'adds')}))"
    plain = crowd.drop("added")
    marked = crowd.withColumn("added", F.explode("added"))
    return pairs(plain, plain, ["leader"], within).union(
        pairs(marked, marked, ["leader", "added"], f"{within} + {beyond}")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``kept``.

    Two texts are linked when ``100 * shared >= percent * united`` over their distinct ``words``-word
    shingles; components follow links through any number of texts and carry the smallest id. Null
    and wordless texts have no shingles and link with nothing. Rows with one id are one node, so
    they share a component. A row without an id links with nothing and is kept. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    drawn = written(sketches(docs, words, percent), "sketches")
    filled = drawn.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("set_print", "n_shingles").agg(
        F.min(F.struct("doc_id", "text_key", "bands")).alias("first"))
    banded = classes.select(F.struct("first.doc_id", "first.text_key").alias("one"), F.posexplode("first.bands").alias("band", "key"))
    crowded = banded.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    # The text that meets most others leads, since it is likely to be near most of them.
    company = F.sum("n").over(Window.partitionBy("one")).alias("company")
    members = written(banded.join(crowded, ["band", "key"]).select("band", "key", "one", company), "proposals")
    leaders = members.groupBy("band", "key").agg(F.max(F.struct("company", "one"))["one"].alias("leader"))
    pairs = members.join(leaders, ["band", "key"]).where("one <> leader").select("leader", F.col("one").alias("member")).distinct()
    tested = written(compared(pairs, docs, words, percent), "tested")
    more = written(left_open(tested, percent), "open-pairs")
    links = tested.select("leader", "member", "linked").union(compared(more, docs, words, percent).select("leader", "member", "linked"))
    copies = filled.join(classes.select("set_print", "n_shingles", F.col("first.doc_id").alias("a")), ["set_print", "n_shingles"])
    every = links.where("linked").select(F.col("leader.doc_id").alias("a"), F.col("member.doc_id").alias("b")).union(copies.select("a", F.col("doc_id").alias("b")))
    final = components(every)
    return drawn.join(final, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sharing at least 85% of their three-word shingles, grouped into components."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=85).drop("text_key")
