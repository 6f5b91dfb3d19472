"""Benchmark decontamination by greedy string tiling over words.

Rolling hashes of a few words are the seeds that a document and a benchmark item share. Seeds on one
diagonal make a match; the longest match is marked first, then the longest of what is still
unmarked, and so on. The share of an item's words under its tiles is its coverage, which stays high
when a copied passage was cut up and put in another order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import WORD_PATTERN, table
from sensorwatch.llm.words import Words, mix, slices, split_words

SEED_WORDS = 5
COVERAGE = 0.5
BLOCK_WORDS = 1_000_000     # benchmark words held by a task at a time
SEEDS_AT_ONCE = 1_000_000   # shared seeds that a task expands at a time


def seeds(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``words``) where ``size`` words of one text begin, with their hashes."""
    n = len(words.hash)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    run = np.zeros(n - size + 1, dtype=np.uint64)
    for j in range(size):
        run = run * np.uint64(0xD6E8FEB86659FD93) + words.hash[j:n - size + 1 + j]
    at = np.flatnonzero(words.row[:n - size + 1] == words.row[size - 1:])
    return at, mix(run[at])


def matches(pair: np.ndarray, item_at: np.ndarray, text_at: np.ndarray, length: np.ndarray | int = 1) -> tuple[np.ndarray, ...]:
    """Join seeds, or runs of ``length`` seeds, that follow each other in both texts of a pair.

    Returns pair, item position, text position and number of seeds of every run, ordered by pair.
    """
    order = np.lexsort((text_at, text_at - item_at, pair))
    pair, item_at, text_at = pair[order], item_at[order], text_at[order]
    length = np.broadcast_to(length, len(order))[order]
    follows = (np.diff(pair) == 0) & (np.diff(text_at - item_at) == 0) & (text_at[1:] == (text_at + length)[:-1])
    starts = np.flatnonzero(np.concatenate([[True], ~follows]))[:len(order)]
    return pair[starts], item_at[starts], text_at[starts], np.add.reduceat(length, starts) if len(order) else length


def tiles(item_at: np.ndarray, text_at: np.ndarray, length: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from the runs of one pair: ``(item position, text position, words)``, longest first.

    Ties go to the earlier place in the item, then in the text. Stops once the item has no room left.
    """
    heap = list(zip((-(length + size - 1)).tolist(), item_at.tolist(), text_at.tolist()))
    heapq.heapify(heap)
    room = len(_spots(item_at, length, size))
    used_item: set[int] = set()
    used_text: set[int] = set()
    chosen = []
    while heap and room - len(used_item) >= size:
        length, a, b = heapq.heappop(heap)
        free = [k for k in range(-length) if a + k not in used_item and b + k not in used_text]
        if len(free) == -length:
            chosen.append((a, b, -length))
            used_item.update(range(a, a - length))
            used_text.update(range(b, b - length))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= size:
                    heapq.heappush(heap, (-(k - start), a + free[start], b + free[start]))
                start = k
    return chosen


def _spots(item_at: np.ndarray, length: np.ndarray, size: int) -> np.ndarray:
    """Words of the item that any of the runs covers."""
    change = np.zeros(int((item_at + length).max()) + size, np.int64)
    np.add.at(change, item_at, 1)
    np.add.at(change, item_at + length + size - 1, -1)
    return np.flatnonzero(np.cumsum(change))


def _covered(docs: DataFrame, items: pa.Table, size: int, coverage: float) -> DataFrame:
    words = split_words(items.column("text").combine_chunks())
    at, hashes = seeds(words, size)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], words.row[at[order]]
    firsts = np.concatenate([[0], np.cumsum(words.counts)])
    place = at[order] - firsts[owner]
    lengths = words.counts
    names = items.column("item_id").combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = split_words(batch.column("text"))
            where, seen = seeds(found, size)
            lo = np.searchsorted(hashes, seen, side="left")
            hit = np.flatnonzero(hashes[np.minimum(lo, len(hashes) - 1)] == seen) if len(hashes) else lo[:0]
            if not len(hit):
                continue
            lo, where = lo[hit], where[hit]
            times = np.searchsorted(hashes, seen[hit], side="right") - lo
            # A word repeated in both texts makes very many seeds but few runs, so seeds are joined piece by piece.
            piece = (np.cumsum(times) - times) // SEEDS_AT_ONCE
            runs = []
            for part in np.split(np.arange(len(lo)), np.flatnonzero(np.diff(piece)) + 1):
                n = times[part]
                entry = np.repeat(lo[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
                at = np.repeat(where[part], n)
                runs.append(matches(found.row[at] * len(names) + owner[entry], place[entry], at))
            pair, item_at, text_at, length = matches(*map(np.concatenate, zip(*runs))) if len(runs) > 1 else runs[0]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(pair)) + 1, [len(pair)]])
            out: list[tuple[int, int, float, int, int]] = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                doc, item = divmod(int(pair[a]), len(names))
                if len(_spots(item_at[a:b], length[a:b], size)) < coverage * lengths[item]:
                    continue
                chosen = tiles(item_at[a:b], text_at[a:b], length[a:b], size)
                share = sum(t[2] for t in chosen) / lengths[item]
                if share >= coverage:
                    out.append((doc, item, share, len(chosen), chosen[0][2]))
            if out:
                doc, item, share, count, longest = map(list, zip(*out))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").take(pa.array(doc)), "text_key": batch.column("text_key").take(pa.array(doc)),
                    "item_id": names.take(pa.array(item)), "coverage": pa.array(share),
                    "n_tiles": pa.array(count, pa.int32()), "longest_tile": pa.array(longest, pa.int32())})

    return docs.mapInArrow(run, "doc_id long, text_key long, item_id long, coverage double, n_tiles int, longest_tile int")


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = SEED_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """Documents that repeat benchmark items: one row per pair with at least ``coverage`` tiled.

    Returns ``doc_id``, ``text_key``, ``item_id``, ``coverage``, ``n_tiles``, ``longest_tile`` (in
    words). Tiles have at least ``size`` words, so shorter, empty and null texts match nothing.
    Repeated rows give repeated pairs; null ids are carried along. Other columns are ignored. The
    benchmark is held in blocks of about ``BLOCK_WORDS`` words, with one pass over the documents for
    each block, so it may be of any size.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    words = items.agg(F.sum(F.regexp_count("text", F.lit(WORD_PATTERN)))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        pairs = _covered(docs, part, size, coverage)
        found = pairs if found is None else found.union(pairs)
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("text_key")
