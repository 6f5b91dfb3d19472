"""Text scoring by logistic mixing of bit predictors.

Each word is coded as bits. A known word has a code of its ending and beginning, then its place among
the words sharing that code; an unknown one is spelled out byte by byte. Several predictors, each
counting bits in its own hashed context, guess every bit; their guesses are mixed in the logistic
domain with weights chosen by a gate, and the mix is corrected by what really followed such guesses.
Weights and corrections are fitted to the training counts. Every text starts from them and refines the
weights as it is read, so its score doesn't depend on the texts read before it. The fit leaves out the
occurrence being predicted, so training texts don't flatter the contexts that have seen them.

What the bits say of a word is then mixed with what followed the same one and two words before it
anywhere in the training texts. Each such context has a say as large as it proved right for other
occurrences. Training texts are scored without the occurrence being predicted here too.

Counts of words and of what follows them cover the whole training part and live in tables that grow
with it; only a fixed number of frequent words and the bits' fixed-size tables travel to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import group_bounds, id_fold, sum_arrays, table, whole_groups, written
from sensorwatch.llm.words import Words, flat_bytes, mix, slices, split_words

FREQUENT = 1 << 18       # most frequent words, whose counts the tasks hold
ANCHORS = 63             # most frequent words that serve as contexts for what follows
GROUPS = 8               # groups of anchors with similar company
ENDING, BEGINNING = 8, 7
CODE_BITS = ENDING + BEGINNING
CODES = 1 << CODE_BITS
SPELL_ORDERS = 4
SPELL_SLOTS = 1 << 19
SPELL_PIECE = 1 << 16    # slots sent to the driver at a time
STEP_BITS = 1 << 17      # bits worked on at a time when learning weights
STEP_WORDS = 1 << 12     # words scored at a time
STRETCH = 32             # words after which a text's own weights move
RATE = 0.001            # how far they move
EDGE = 32                # byte that ends a spelled word
BUNDLE_ROWS = 512        # texts that look up their phrases together
PIECE_TOKENS = 1 << 21   # training tokens for each piece of the phrase table
STEP_KEYS = 1 << 17      # keys of that table worked on at a time
WORD_MASK = np.uint64((1 << 18) - 1)
LAST_REST = np.uint64((1 << 38) - 1)     # what a key holds below the previous word


def stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def guess(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Stretched chance of a one after these counts."""
    return np.log((np.maximum(ones, 0) + 0.02) / (np.maximum(zeros, 0) + 0.02))


# Word counts -----------------------------------------------------------------------------------


def _merged(parts: list[tuple[np.ndarray, np.ndarray, pa.Array]]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    hashes, counts = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
    words = pa.concat_arrays([p[2] for p in parts])
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], np.add.reduceat(counts[order], first), words.take(pa.array(order[first]))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its occurrences in training texts; words found only elsewhere have 0.

    ``docs`` has ``text`` and ``trains``. The empty word stands for a text's end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list = []
        held, ends = 0, 0
        for batch in slices(batches, "text"):
            trains = batch.column("trains").to_numpy(zero_copy_only=False).astype(np.int64)
            words = split_words(batch.column("text"))
            ends += int(trains.sum())
            if not len(words.hash):
                continue
            order = np.argsort(words.hash)
            hashes = words.hash[order]
            first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
            parts.append((hashes[first], np.add.reduceat(trains[words.row[order]], first), words.take(order[first])))
            held += len(first)
            if held > 1_000_000:
                parts = [_merged(parts)]
                held = len(parts[0][0])
                if held > 500_000:
                    yield pa.record_batch({"word": parts[0][2], "n": pa.array(parts[0][1])})
                    parts, held = [], 0
        if parts:
            _, counts, names = _merged(parts)
            yield pa.record_batch({"word": names, "n": pa.array(counts)})
        yield pa.record_batch({"word": pa.array([b""], pa.binary()), "n": pa.array([ends], pa.int64())})

    return docs.select("text", "trains").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


# Codes of known words ----------------------------------------------------------------------------


def word_codes(words: Words) -> np.ndarray:
    size = np.minimum(words.length, 2)
    ending = words.hash_of(words.start + words.length - size, size) % np.uint64(1 << ENDING)
    beginning = words.hash_of(words.start, size) % np.uint64(1 << BEGINNING)
    return ((ending << np.uint64(BEGINNING)) | beginning).astype(np.int64)


def contexts(words: Words, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Latest anchor before each word, and before each text's end; 0 where there is none."""
    n = len(words.hash)
    ends = np.cumsum(words.counts)
    starts = ends - words.counts
    order = np.argsort(anchors)
    at = np.minimum(np.searchsorted(anchors[order], words.hash), len(anchors) - 1) if len(anchors) else np.zeros(n, np.int64)
    own = np.where(anchors[order][at] == words.hash, order[at] + 1, 0) if len(anchors) else at
    latest = np.concatenate([[-1], np.maximum.accumulate(np.where(own > 0, np.arange(n), -1))]) if n else np.full(1, -1)
    own = np.append(own, 0)
    before = latest[:n]
    return np.where(before >= starts[words.row], own[before], 0), np.where(latest[ends] >= starts, own[latest[ends]], 0)


def count_codes(docs: DataFrame, anchors: np.ndarray) -> DataFrame:
    """Occurrences of each code in all training texts: one array (``data``) for each anchor before it (``key``)."""
    size = (ANCHORS + 1) * CODES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            context, last = contexts(words, anchors)
            np.add.at(total, context * CODES + word_codes(words), 1)
            np.add.at(total, last * CODES, 1)
        part = int(total.sum() % 64)
        for key, row in enumerate(total.reshape(-1, CODES)):
            if row.any():
                yield pa.record_batch({"key": pa.array([key], pa.int64()), "part": pa.array([part], pa.int32()), "data": pa.array([row.tobytes()], pa.binary())})

    return sum_arrays(docs.where("trains").select("text").mapInArrow(run, "key long, part int, data binary"))


def group_anchors(counts: np.ndarray) -> np.ndarray:
    """Group of each anchor, by the endings that follow it."""
    company = np.sqrt(counts.reshape(len(counts), 1 << ENDING, -1).sum(axis=2) + 1e-9)
    company /= np.linalg.norm(company, axis=1, keepdims=True)
    centres = company[:1]
    while len(centres) < GROUPS:
        centres = np.vstack([centres, company[(company @ centres.T).max(axis=1).argmin()]])
    for _ in range(20):
        group = (company @ centres.T).argmax(axis=1)
        centres = np.stack([company[group == g].sum(axis=0) if (group == g).any() else centres[g] for g in range(GROUPS)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return group


def learn_step(weights: np.ndarray, bits: Iterable[tuple]) -> None:
    """Move the gated mixing weights towards what followed, in place.

    ``bits`` gives blocks of (guesses, gate, bit, occurrences). Each gate takes a Newton step over its own
    bits. Guesses that were nearly certain still count in its curvature, so that a few surprises
    don't throw the weights far off.
    """
    size = weights.shape[1]
    up, down = np.zeros(weights.shape), np.tile(np.eye(size), (len(weights), 1, 1))
    for inputs, gate, bit, mass in bits:
        for at in range(0, len(gate), STEP_BITS):
            x, own = inputs[at:at + STEP_BITS], gate[at:at + STEP_BITS]
            p, m = squash((weights[own] * x).sum(axis=1)), mass[at:at + STEP_BITS]
            slope, bend = (bit[at:at + STEP_BITS] - p) * m, np.maximum(p * (1 - p), 0.02) * m
            for j in range(size):
                up[:, j] += np.bincount(own, weights=slope * x[:, j], minlength=len(weights))
                bent = bend * x[:, j]
                for k in range(j, size):
                    both = np.bincount(own, weights=bent * x[:, k], minlength=len(weights))
                    down[:, j, k] += both
                    if k > j:
                        down[:, k, j] += both
    weights += 0.7 * np.linalg.solve(down, up[:, :, None])[:, :, 0]


@dataclass
class BitModel:
    """Predictors of a code's bits, and how to mix them. Bits are nodes of a binary tree over all codes."""

    guesses: np.ndarray     # (anchors, groups, all together; nodes): stretched chance of a one
    group: np.ndarray       # row of each anchor's group in ``guesses``
    gates: np.ndarray       # (anchors, nodes): how much is known there
    weights: np.ndarray     # (depths, gates, 3)
    corrected: np.ndarray   # (depths, 25): what followed guesses of about this size

    @cached_property
    def fitted(self) -> np.ndarray:
        """Guesses mixed with the fitted weights, for every anchor and node."""
        mixed = np.zeros(self.gates.shape, np.float32)
        for depth in range(CODE_BITS):
            nodes = slice(1 << depth, 2 << depth)
            weights = self.weights[depth, self.gates[:, nodes]]
            views = self.guesses[:len(mixed), nodes], self.guesses[self.group, nodes], self.guesses[-1:, nodes]
            mixed[:, nodes] = sum(weights[..., k] * view for k, view in enumerate(views))
        return mixed

    def read(self, text: np.ndarray, place: np.ndarray, anchor: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Log10 chance of every code, read text by text in order of ``place``.

        Each text starts from the fitted weights and moves them towards what it holds, after every
        ``STRETCH`` words. So its score doesn't depend on other texts, and texts are read side by side.
        """
        chance, turn = np.zeros(len(code)), place // STRETCH
        order = np.argsort(turn, kind="stable")
        moved = np.zeros((int(text.max(initial=0)) + 1, 3), np.float32)
        depth = np.arange(CODE_BITS)[:, None]
        guesses, corrected = self.guesses.ravel(), self.corrected.ravel()
        for stretch_of_all in np.split(order, np.flatnonzero(np.diff(turn[order])) + 1):
            change = np.zeros(moved.shape)
            for start in range(0, len(stretch_of_all), STEP_WORDS):
                at = stretch_of_all[start:start + STEP_WORDS]
                t, a, c = text[at], anchor[at], code[at]
                node, bit = (c | CODES) >> (CODE_BITS - depth), (c >> (CODE_BITS - 1 - depth) & 1).astype(np.float32)
                spot = a * CODES + node
                views = guesses.take(spot), guesses.take(self.group[a] * CODES + node), self.guesses[-1].take(node)
                guessed = self.fitted.take(spot)
                for own, view in zip(moved[t].T, views):
                    guessed += own * view
                p = squash(guessed)
                refined = corrected.take(depth * 25 + np.clip(np.rint(2 * guessed) + 12, 0, 24).astype(np.int64))
                mixed = np.clip(0.9 * p + 0.1 * refined, 1e-6, 1 - 1e-6)
                chance[at] = np.log10(np.abs(1 - bit - mixed).prod(axis=0, dtype=np.float64))
                missed = bit - p
                for k, view in enumerate(views):
                    change[:, k] += np.bincount(t, weights=(missed * view).sum(axis=0), minlength=len(moved))
            moved += RATE * change
        return chance


def fit_bits(counts: np.ndarray) -> BitModel:
    """Fit the mixing weights, depth by depth, to the counts of every code after every anchor."""
    group = group_anchors(counts)
    grouped = np.stack([counts[group == g].sum(axis=0) for g in range(GROUPS)])
    model = BitModel(np.zeros((len(counts) + GROUPS + 1, CODES), np.float32), len(counts) + group, np.zeros(counts.shape, np.int8),
                     np.zeros((CODE_BITS, 20, 3), np.float32), np.zeros((CODE_BITS, 25), np.float32))
    weights = np.full((20, 3), 1 / 3)
    for depth in range(CODE_BITS):
        nodes = slice(1 << depth, 2 << depth)
        split = [c.reshape(len(c), 1 << depth, 2, -1).sum(axis=3) for c in (counts, grouped, counts.sum(axis=0, keepdims=True))]
        views = split[0], split[1][group], np.broadcast_to(split[2], split[0].shape)
        gate = np.minimum(np.log2(split[0].sum(axis=2) + 1).astype(np.int8), 19)
        # Guesses for a zero and for a one that follow an anchor, each leaving out the occurrence itself.
        bits = []
        for anchor in range(len(counts)):
            for b in (0, 1):
                at = np.flatnonzero(split[0][anchor, :, b])
                inputs = np.stack([guess(v[anchor, at, 0] - (1 - b), v[anchor, at, 1] - b) for v in views], axis=1)
                bits.append((inputs.astype(np.float32), gate[anchor, at], np.full(len(at), b, np.int8),
                             split[0][anchor, at, b].astype(np.float32)))
        for _ in range(12):
            learn_step(weights, bits)
        ones, every = np.zeros(25), np.zeros(25)
        for inputs, own, bit, mass in bits:
            step = np.clip(np.round(2 * (weights[own] * inputs).sum(axis=1)) + 12, 0, 24).astype(np.int64)
            ones += np.bincount(step, weights=mass * bit, minlength=25)
            every += np.bincount(step, weights=mass, minlength=25)
        model.guesses[:, nodes] = np.concatenate([guess(c[..., 0], c[..., 1]) for c in split])
        model.gates[:, nodes], model.weights[depth] = gate, weights
        model.corrected[depth] = (ones + 10 * squash((np.arange(25) - 12) / 2)) / (every + 10)
    return model


def train_bits(counts: DataFrame) -> tuple[BitModel, np.ndarray]:
    """The fitted model, and how often each code occurs.

    ``counts`` has a fixed size, whatever the texts. One task fits the model to it, which takes many times
    the memory of the model itself.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((ANCHORS + 1, CODES), dtype=np.int64)
        for batch in batches:
            for key, data in zip(batch.column("key").to_pylist(), batch.column("data")):
                if key is not None:
                    table[key] = np.frombuffer(data.as_buffer(), np.int64)
        for name, value in {**vars(fit_bits(table)), "occurrences": table.sum(axis=0)}.items():
            yield pa.record_batch({"name": pa.array([name]), "type": pa.array([value.dtype.str]), "shape": pa.array([list(value.shape)]),
                                   "data": pa.array([value.tobytes()], pa.binary())})

    # A row without counts lets the fit run without training texts too.
    nothing = counts.sparkSession.range(1).select(F.lit(None).cast("long").alias("key"), F.lit(0).alias("part"), F.lit(b"").alias("data"))
    rows = counts.union(nothing).repartition(1).mapInArrow(fit, "name string, type string, shape array<long>, data binary")
    fitted = {row["name"]: np.frombuffer(row["data"], row["type"]).reshape(row["shape"]) for row in rows.toLocalIterator()}
    occurrences = fitted.pop("occurrences")
    return BitModel(**fitted), occurrences


# What follows one and two words ----------------------------------------------------------------


def phrases(words: Words, trains: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Key of each word, and then of each text's end, in the table of what follows one and two words.

    From the top, a key holds hashes of the previous word (26 bits), the one before it and the word itself
    (18 bits each), and whether the text trains. So all that follows a word lies together. Only what follows
    an anchor is spread by the word before it, which a bit of the key marks.
    """
    counts = words.counts
    starts = np.cumsum(counts) - counts
    hashes = np.concatenate([np.zeros(2, np.uint64), words.hash])
    at = np.concatenate([np.arange(len(words.hash)), starts + counts])
    place = at - np.concatenate([starts[words.row], starts])
    last, before = np.where(place > 0, hashes[at + 1], np.uint64(0)), np.where(place > 1, hashes[at], np.uint64(0))
    known = np.append(np.sort(anchors), np.uint64(0))
    spread = (known[np.searchsorted(known[:-1], last)] == last) & (place > 0)
    last[spread] = mix(last[spread] + before[spread] * np.uint64(3))
    own = np.concatenate([words.hash, np.zeros(len(counts), np.uint64)])
    return (last >> np.uint64(38) << np.uint64(38)) | (spread.astype(np.uint64) << np.uint64(37)) | ((before & WORD_MASK) << np.uint64(19)) | (
        (own & WORD_MASK) << np.uint64(1)) | np.concatenate([trains[words.row], trains]).astype(np.uint64)


def followed(context: np.ndarray, word: np.ndarray, trains: np.ndarray) -> np.ndarray:
    """How often anything else, and the same word elsewhere, followed each context. Rows are sorted by both."""
    def others(*columns: np.ndarray) -> np.ndarray:
        bounds = group_bounds(*columns)
        return np.repeat(np.add.reduceat(trains, bounds[:-1]), np.diff(bounds)) - trains

    return np.stack([others(context), others(context, word)])


def context_level(every: np.ndarray) -> np.ndarray:
    """Contexts seen about equally often are trusted alike; 0 for those never seen elsewhere."""
    return np.log2(every + 1).astype(np.int8)


def follow(keys: np.ndarray) -> np.ndarray:
    """For each key, what is left to the bits' guess and what the previous one and two words add to it.

    Works through the sorted keys in steps that end between two previous words, so that little more than
    the keys and their counts is held at once.
    """
    order = np.argsort(keys, kind="stable").astype(np.uint32)
    key = keys[order]
    steps = [0]
    while steps[-1] < len(key):
        last = key[min(steps[-1] + STEP_KEYS, len(key)) - 1] >> np.uint64(38)
        steps.append(int(np.searchsorted(key, (last << np.uint64(38)) | LAST_REST, side="right")))
    # Of two words and of one: how often anything else, and the same word, followed.
    counts = np.zeros((2, 2, len(key)), np.int32)
    seen, right = np.zeros((2, 64)), np.zeros((2, 64))
    for start, end in zip(steps[:-1], steps[1:]):
        own = key[start:end]
        trains, word = (own & np.uint64(1)).astype(np.int32), own >> np.uint64(1) & WORD_MASK
        counts[0, :, start:end] = followed(own >> np.uint64(19), word, trains)
        # The bits' own contexts count what follows an anchor.
        single = np.flatnonzero(own >> np.uint64(37) & np.uint64(1) == 0)
        if len(single):
            last = own[single] >> np.uint64(38)
            by_word = np.argsort(last << np.uint64(18) | word[single])
            single = single[by_word]
            counts[1, :, start + single] = followed(last[by_word], word[single], trains[single]).T
        for size, rows in enumerate((slice(None), single)):
            every, same = counts[size, :, start:end][:, rows]
            level = context_level(every)
            seen[size] += np.bincount(level, weights=trains[rows], minlength=64)
            right[size] += np.bincount(level, weights=trains[rows] * (same > 0), minlength=64)
    trusts = np.minimum(right / (seen + 2), 0.99)
    trusts[:, 0] = 0
    result = np.empty((len(keys), 2), np.float16)
    for start, end in zip(steps[:-1], steps[1:]):
        left, added = np.ones(end - start), np.zeros(end - start)
        for trust, (every, same) in zip(trusts, counts[:, :, start:end]):
            trust = trust[context_level(every)]
            added += left * trust * (same / np.maximum(every, 1))
            left *= 1 - trust
        result[order[start:end], 0], result[order[start:end], 1] = left, added
    return result


def packed_keys(keys: np.ndarray) -> bytes:
    """Steps between sorted keys, compressed byte by byte position, since most are alike in some of them."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(len(keys), 8).T), codec="zstd", asbytes=True)


def unpacked_keys(data: pa.Scalar, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 8 * n, codec="zstd"), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel())


def packed_answers(answers: np.ndarray) -> bytes:
    """Compressed column by column, since the same few values come again and again."""
    return pa.compress(np.ascontiguousarray(answers.T), codec="zstd", asbytes=True)


def unpacked_answers(data: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data.as_buffer(), 4 * n, codec="zstd"), np.float16).reshape(2, n).T


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one bundle after another, a few megabytes at a time, as compressed Arrow streams."""
    for batch in batches:
        bounds = group_bounds(batch.column("bundle").to_numpy())
        for start, end in zip(bounds[:-1], bounds[1:]):
            for part in slices([batch.slice(start, end - start)], "text"):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as stream:
                    stream.write_batch(part)
                yield pa.record_batch({"bundle": part.column("bundle")[:1], "data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})


def look_up_phrases(docs: DataFrame, anchors: np.ndarray, pieces: int) -> DataFrame:
    """Answers of ``follow`` for each bundle of texts, in order of the keys, from each piece of the table."""
    def ask(bundles: pa.Table) -> Iterator[pa.RecordBatch]:
        bounds = group_bounds(bundles.column("bundle").to_numpy())
        for start, end in zip(bounds[:-1], bounds[1:]):
            rows = bundles.slice(start, end - start)
            key = np.sort(np.concatenate([
                phrases(split_words(part.column("text")), part.column("trains").to_numpy(zero_copy_only=False), anchors)
                for part in slices(rows.combine_chunks().to_batches(), "text")]))
            piece = ((key >> np.uint64(38)) * np.uint64(pieces) >> np.uint64(26)).astype(np.int32)
            cuts = group_bounds(piece)
            yield pa.record_batch({"bundle": pa.array(np.full(len(cuts) - 1, rows.column("bundle")[0].as_py())), "piece": pa.array(piece[cuts[:-1]]), "n": pa.array(np.diff(cuts)),
                                   "data": pa.array([packed_keys(key[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        sizes = asked.column("n").to_pylist()
        keys = np.concatenate([unpacked_keys(data, n) for data, n in zip(asked.column("data"), sizes)])
        answers = np.split(follow(keys), np.cumsum(sizes)[:-1])
        return asked.set_column(3, "data", pa.array([packed_answers(a) for a in answers], pa.binary()))

    schema = "bundle long, piece int, n long, data binary"
    return docs.select("bundle", "text", "trains").mapInArrow(whole_groups(["bundle"], ask, BUNDLE_ROWS), schema).groupBy("piece").applyInArrow(answer, schema)


# Spelling of unknown words -------------------------------------------------------------------------


def spelled_bits(words: pa.Array) -> Iterator[tuple[int, np.ndarray, list[np.ndarray], np.ndarray]]:
    """Bits of all words and their closing edges: position, bit, one slot per order, word."""
    offsets, data = flat_bytes(words)
    length = np.diff(offsets)
    owner = np.repeat(np.arange(len(length)), length + 1)
    line = np.full(len(owner), EDGE, dtype=np.uint64)
    line[np.arange(len(data)) + np.repeat(np.arange(len(length)), length)] = data
    hashes, context = [], np.zeros(len(line), dtype=np.uint64)
    place = np.arange(len(line)) - np.repeat(offsets[:-1] + np.arange(len(length)), length + 1)
    for order in range(1, SPELL_ORDERS + 1):
        back = np.where(place >= order, np.roll(line, order), np.uint64(0))
        context = mix(context * np.uint64(257) + back + np.uint64(order))
        hashes.append(context)
    node = np.ones(len(line), dtype=np.uint64)
    for position in range(8):
        bit = (line >> np.uint64(7 - position)) & np.uint64(1)
        yield position, bit.astype(np.int64), [((h + node * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 19)).astype(np.int64) for h in hashes], owner
        node = node * np.uint64(2) + bit


@dataclass
class Speller:
    counts: np.ndarray      # (orders, 2, slots)
    weights: np.ndarray     # (gates, orders)

    def gate(self, position: int, slots: list[np.ndarray]) -> np.ndarray:
        seen = self.counts[-1, 0].take(slots[-1]) + self.counts[-1, 1].take(slots[-1])
        return position * 8 + np.minimum(np.log2(seen + 1).astype(np.int64), 7)

    def inputs(self, slots: list[np.ndarray], less: np.ndarray | int = 0, bit: np.ndarray | int = 0) -> np.ndarray:
        return np.stack([guess(self.counts[k, 0].take(s) - less * (1 - bit), self.counts[k, 1].take(s) - less * bit) for k, s in enumerate(slots)], axis=1)

    def score(self, words: pa.Array) -> np.ndarray:
        """Log10 chance of each word's spelling."""
        total = np.zeros(len(words))
        for position, bit, slots, owner in spelled_bits(words):
            p = squash((self.weights[self.gate(position, slots)] * self.inputs(slots)).sum(axis=1))
            total += np.bincount(owner, weights=np.log10(np.clip(np.where(bit == 1, p, 1 - p), 1e-6, 1)), minlength=len(words))
        return total


def train_speller(words: DataFrame) -> Speller:
    """Bit counts over all distinct training words, then mixing weights from words seen once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((SPELL_ORDERS, 2 * SPELL_SLOTS), dtype=np.int64)
        for batch in slices(batches, "word"):
            for _, bit, slots, _ in spelled_bits(batch.column("word")):
                for k, slot in enumerate(slots):
                    np.add.at(total[k], bit * SPELL_SLOTS + slot, 1)
        part = int(total.sum() % 64)
        for key, row in enumerate(total.reshape(-1, SPELL_SLOTS)):
            if row.any():
                yield pa.record_batch({"key": pa.array([key], pa.int64()), "part": pa.array([part], pa.int32()), "data": pa.array([row.tobytes()], pa.binary())})

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in zip(batch.column("key"), batch.column("data")):
                row = np.frombuffer(data.as_buffer(), np.int64).astype(np.int32)
                for at in range(0, SPELL_SLOTS, SPELL_PIECE):
                    yield pa.record_batch({"at": pa.array([key.as_py() * SPELL_SLOTS + at]), "data": pa.array([row[at:at + SPELL_PIECE].tobytes()], pa.binary())})

    # Received in pieces, since the driver needs only the table itself.
    counts = np.zeros(2 * SPELL_ORDERS * SPELL_SLOTS, dtype=np.int32)
    summed = sum_arrays(words.select("word").mapInArrow(count, "key long, part int, data binary"))
    for row in summed.mapInArrow(narrow, "at long, data binary").toLocalIterator():
        counts[row["at"]:row["at"] + SPELL_PIECE] = np.frombuffer(row["data"], np.int32)
    speller = Speller(counts.reshape(SPELL_ORDERS, 2, SPELL_SLOTS), np.full((64, SPELL_ORDERS), 1 / SPELL_ORDERS))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = speller.weights.copy(), 0
        for batch in slices(batches, "word"):
            for position, bit, slots, _ in spelled_bits(batch.column("word")):
                learn_step(weights, [(speller.inputs(slots, 1, bit), speller.gate(position, slots), bit, np.ones(len(bit)))])
            seen += batch.num_rows
        if seen:
            yield pa.record_batch({"seen": pa.array([seen]), "place": pa.array([list(range(weights.size))]), "weight": pa.array([weights.ravel()])})

    learned = words.where("n = 1").select("word").mapInArrow(learn, "seen long, place array<long>, weight array<double>").select(
        "seen", F.explode(F.arrays_zip("place", "weight")).alias("w")).groupBy("w.place").agg(
        (F.sum(F.col("seen") * F.col("w.weight")) / F.sum("seen")).alias("weight")).collect()
    for row in learned:
        speller.weights.flat[row["place"]] = row["weight"]
    return speller


# Scoring -------------------------------------------------------------------------------------------


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of whole texts: one row per row of ``docs``, which has ``doc_id``, ``text``, ``trains``.

    Returns ``doc_id``, ``trains``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``,
    ``score`` and ``bits_per_byte``. A text's tokens are its words and one end; null texts have only
    the end. ``base_score`` is the add-one unigram score. Without training texts no token is known.
    Null ids are carried along, repeated rows are repeated, other columns are ignored. ``docs`` is read
    more than once and must give its rows in the same order each time, as a table read from files does.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("trains", F.lit(False)).alias("trains"),
                       F.monotonically_increasing_id().alias("place")).withColumn("bundle", F.floor(F.col("place") / BUNDLE_ROWS))
    words = written(count_words(docs), "words")
    tokens, kinds, singles = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)).first()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            yield pa.record_batch({"hash": pa.array(split_words(batch.column("word")).hash.view(np.int64)), "n": batch.column("n")})

    common = words.where("n > 1 and word <> x''").orderBy(F.desc("n"), "word").limit(FREQUENT).mapInArrow(hashed, "hash long, n long").toArrow()
    common_hash, common_count = common.column("hash").to_numpy().view(np.uint64), common.column("n").to_numpy()
    anchors = common_hash[:ANCHORS]
    ends = words.where("word = x''").agg(F.sum("n")).first()[0] or 0

    model, occurrences = train_bits(count_codes(docs, anchors))
    sharing = np.log10(np.maximum(occurrences, 1)).astype(np.float32)
    novel = (singles + 1) / (tokens + 2)
    known = np.log10(1 - novel)
    speller = train_speller(words.where("n > 0 and word <> x''"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"), "own": pa.array(speller.score(batch.column("word")) + np.log10(novel))})

    order = np.argsort(common_hash)
    sorted_hash, sorted_count = common_hash[order], common_count[order]
    rare = words.where("word <> x''").where(F.col("n") <= int(common_count.min() if len(common_count) == FREQUENT else 1))
    scored = rare.where("n > 0").select("word", "n", F.log10("n").alias("own")).union(
        rare.where("n = 0").mapInArrow(spell, "word binary, n long, own double"))
    floor = np.log10(tokens + kinds + 1)

    pieces = tokens // PIECE_TOKENS + 1

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        parts = [(batch, split_words(batch.column("text"))) for data in texts.column("data") for batch in pa.ipc.open_stream(data.as_buffer())]
        asked = [phrases(words, batch.column("trains").to_numpy(zero_copy_only=False), anchors) for batch, words in parts]
        key = np.concatenate(asked)
        follows = np.empty((len(key), 2))
        answers = answers.sort_by("piece")
        follows[np.argsort(key)] = np.concatenate([
            unpacked_answers(data, n) for data, n in zip(answers.column("data"), answers.column("n").to_pylist())])
        follows = np.split(follows, np.cumsum([len(k) for k in asked])[:-1])
        return pa.Table.from_batches([rows for (batch, words), own in zip(parts, follows) for rows in score(batch, words, own)])

    def score(batch: pa.RecordBatch, words: Words, follows: np.ndarray) -> Iterator[pa.RecordBatch]:
        n = batch.num_rows
        left, added = follows.T
        context, last = contexts(words, anchors)
        # A text's end is the code 0 after its last word.
        firsts = np.cumsum(words.counts) - words.counts
        code = np.append(word_codes(words), np.zeros(n, np.int64))
        chance = model.read(np.append(words.row, np.arange(n)), np.append(np.arange(len(words.row)) - firsts[words.row], words.counts),
                            np.append(context, last), code) - sharing[code] + known
        place, close = chance[:len(words.row)], chance[len(words.row):]
        at = np.minimum(np.searchsorted(sorted_hash, words.hash), max(len(sorted_hash) - 1, 0))
        hit = sorted_hash[at] == words.hash if len(sorted_hash) else np.zeros(len(at), bool)
        count = sorted_count[at[hit]] if len(sorted_hash) else np.zeros(0)
        row = words.row[hit]
        base = np.bincount(row, weights=np.log10(count + 1), minlength=n) + np.log10(ends + 1) - floor * (words.counts + 1)
        inner = np.flatnonzero(hit)
        end = 10 ** close * ends if ends else np.full(n, novel)
        score = np.bincount(row, weights=np.log10(10 ** place[hit] * count * left[inner] + added[inner]), minlength=n) + np.log10(
            end * left[len(hit):] + added[len(hit):])
        yield pa.record_batch({"place": batch.column("place"), "doc_id": batch.column("doc_id"), "trains": batch.column("trains"), "word": pa.nulls(n, pa.binary()),
                               "n_tokens": pa.array(words.counts + 1), "bytes": pa.array(np.diff(flat_bytes(batch.column("text"))[0])),
                               "n_known": pa.array(np.bincount(row, minlength=n) + int(ends > 0)), "base": pa.array(base), "score": pa.array(score),
                               "left": pa.array(np.ones(n)), "added": pa.array(np.zeros(n))})
        # Words to look up name their text by its place alone.
        other = np.flatnonzero(~hit)
        none = pa.array(np.zeros(len(other), np.int64))
        yield pa.record_batch({"place": batch.column("place").take(pa.array(words.row[other])), "doc_id": pa.nulls(len(other), pa.int64()), "trains": pa.nulls(len(other), pa.bool_()),
                               "word": words.take(other), "n_tokens": none, "bytes": none, "n_known": none, "base": pa.array(np.zeros(len(other))),
                               "score": pa.array(place[other].astype(np.float32).astype(np.float64)), "left": pa.array(left[other]), "added": pa.array(added[other])})

    texts = docs.mapInArrow(pack_texts, "bundle long, data binary")
    parts = texts.groupBy("bundle").cogroup(look_up_phrases(docs, anchors, pieces).groupBy("bundle")).applyInArrow(
        run, "place long, doc_id long, trains boolean, word binary, n_tokens long, bytes long, n_known long, base double, score double, left double, added double")
    # A text's own row has no word to look up. A key that no word can have spreads such rows over all tasks.
    unlike = F.concat(F.lit(" "), F.col("place").cast("string")).cast("binary")
    found = F.coalesce("n", F.lit(0))
    joined = parts.withColumn("word", F.coalesce("word", unlike)).join(scored, "word", "left").select(
        "place", "doc_id", "trains", "n_tokens", "bytes",
        (F.col("n_known") + (found > 0).cast("int")).alias("n_known"),
        (F.col("base") + F.log10(found + 1)).alias("base"),
        F.when(F.col("n_tokens") > 0, F.col("score")).otherwise(F.log10(
            F.pow(F.lit(10.0), F.when(F.col("n") == 0, F.col("own")).otherwise(F.col("score") + F.coalesce("own", F.lit(0.0)))) * F.col("left") + F.col("added"))).alias("score"))
    return joined.groupBy("place").agg(*[F.max(c).alias(c) for c in ("doc_id", "trains")], *[F.sum(c).alias(c) for c in ("n_tokens", "bytes", "n_known", "base", "score")]).select(
        "doc_id", "trains", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (id_fold(7) != 2).alias("trains"))
    return score_texts(docs).select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                    "base_score", "score", "bits_per_byte")
