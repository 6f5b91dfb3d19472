"""Toxic texts, found after undoing disguised spelling.

Disguised words are read through a noisy channel: each written character may stand for letters
(``1`` for i or l, ``$`` for s), repeats may be emphasis, and single letters in a row may be
spaced-out words. Viterbi decoding picks the most likely letters under a character trigram model of
all documents. The restored words, beside the plain ones, are then scored by how often labelled
toxic and clean texts hold them or words that begin alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import id_fold, sum_arrays, table, written
from sensorwatch.llm.words import Words, slices, split_words

# Letters that a written character may stand for; an empty reading drops the character.
READINGS = {
    "0": ["o"], "1": ["i", "l"], "3": ["e"], "4": ["a"], "5": ["s"], "6": ["g", "b"], "7": ["t"], "8": ["b"], "9": ["g"],
    "@": ["a"], "$": ["s"], "!": ["i", "l", ""], "|": ["l", "i", ""], "+": ["t", ""], "(": ["c", ""],
}
SYMBOLS = 28                 # a to z, any other letter, and the word's edge
BEGINNINGS = (4, 5, 6)       # bytes
STRONG = 0.7                 # toxic share from which a word explains why a text is toxic
CAUTION = 3.0                # standard errors by which a word's toxic share is marked down
FEWEST = 3                   # toxic texts that must hold a word before it tells anything
KEPT = 40                    # characters up to which a written form is remembered with its reading
JOINED = 3                   # neighbouring pieces of a spaced-out row that are also read as one word
DROP, READ = math.log(0.05), math.log(0.3)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True
_FIRST = np.ones(256, dtype=bool)       # first byte of a character
_FIRST[128:192] = False
_SIGN = np.zeros(256, dtype=bool)
_SIGN[[ord(c) for c in READINGS]] = True


def _code(letter: str) -> int:
    return ord(letter) - 97 if "a" <= letter <= "z" else 27 if letter == " " else 26


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, counted over all words of all texts."""
    codes = np.full(256, 26, dtype=np.int64)
    codes[97:123] = np.arange(26)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            # Anything but a letter is an edge; continuation bytes belong to the letter before them.
            seen = words.lower[(words.lower < 128) | (words.lower >= 192)]
            line = np.where(_LETTER[seen], codes[seen], 27)
            line = np.concatenate([[27, 27], line, [27]])
            total += np.bincount((line[:-2] * SYMBOLS + line[1:-1]) * SYMBOLS + line[2:], minlength=SYMBOLS**3)
        part = int(total.sum() % 64)
        yield pa.record_batch({"key": pa.array([0], pa.int64()), "part": pa.array([part], pa.int32()), "data": pa.array([total.tobytes()], pa.binary())})

    rows = sum_arrays(docs.select("text").mapInArrow(run, "key long, part int, data binary")).collect()
    counts = np.frombuffer(rows[0]["data"], np.int64) if rows else np.zeros(SYMBOLS**3)
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
    # After a first letter only one edge has gone by: its history is (edge or letter before, edge).
    counts[:, 27] = counts[:, 27].sum(axis=0)
    pairs = counts.sum(axis=0) + 0.1
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log((counts + 20 * backed[None]) / (counts.sum(axis=2, keepdims=True) + 20))


def restore(word: str, model: np.ndarray, edges: bool = False) -> str:
    """The likeliest letters behind a written word, or behind several if ``edges`` may lie inside.

    Runs of three or more equal characters may stand for one or two. Characters without a reading
    (dots, dashes) are dropped.
    """
    steps: list[list[tuple[str, float]]] = []
    at = 0
    while at < len(word):
        end = at
        while end < len(word) and word[end] == word[at]:
            end += 1
        char, run = word[at], end - at
        if char.isalpha():
            readings = [(char, 0.0)]
        elif char in READINGS:
            readings = [(r, READ if r else DROP) for r in READINGS[char]]
        else:
            readings = [("", 0.0)]
        between = [[("", 0.0), (" ", 0.0)]] if edges else []
        if run >= 3:
            shapes = ("{0}", "{0}{0}") + (("{0} {0}", "{0}{0} {0}", "{0} {0}{0}") if edges else ())
            steps += [[(shape.format(r), cost) for r, cost in readings for shape in shapes]] + between
        else:
            steps += ([readings] + between) * run
        at = end
    if edges:
        steps.pop()
    # Each state keeps its last letters and a link to what came before, so long words take linear time.
    best = {(27, 27): (0.0, None)}
    for readings in steps:
        found: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, past) in best.items():
            for letters, cost in readings:
                total, x, y = score + cost, a, b
                for letter in letters:
                    z = _code(letter)
                    total += model[x, y, z]
                    x, y = y, z
                if (x, y) not in found or total > found[x, y][0]:
                    found[x, y] = (total, (past, letters))
        best = found
    past = best[max(best, key=lambda state: best[state][0] + model[state[0], state[1], 27])][1]
    text = []
    while past:
        past, letters = past
        text.append(letters)
    return "".join(reversed(text))


def readings_of(form: str, model: np.ndarray) -> str:
    """Words that a written form may stand for, with spaces between.

    A form with spaces is a row of single letters. It is read as one word, and as several: each
    piece by itself and joined with its neighbours, since a rare word may fall into pieces.
    """
    if " " not in form:
        return restore(form, model)
    letters = form.replace(" ", "")
    pieces = restore(letters, model, edges=True).split()
    joined = ["".join(pieces[i:i + n]) for n in range(1, JOINED + 1) for i in range(len(pieces) - n + 1)]
    return " ".join([restore(letters, model), *joined])


def tripled(data: np.ndarray) -> np.ndarray:
    """Marks the last byte of each letter that stands for the third time in a row."""
    same = np.zeros(len(data), dtype=bool)
    if len(data) > 2:
        same[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & _LETTER[data[2:]]
    wide = np.flatnonzero(data >= 194)
    for size, low, high in ((2, 194, 224), (3, 224, 240), (4, 240, 245)):
        at = wide[(data[wide] >= low) & (data[wide] < high) & (wide + 3 * size <= len(data))]
        for byte in range(2 * size):
            at = at[data[at + byte] == data[at + byte + size]]
        same[at + 3 * size - 1] = True
    return same


def disguised(words: Words) -> tuple[np.ndarray, list[str]]:
    """Words that may hide another, and rows of single letters with spaces between: (text, written form)."""
    def inside(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[words.start + words.length] - sums[words.start]

    data = words.lower
    letters, signs, length = inside(_LETTER[data] & _FIRST[data]), inside(_SIGN[data]), inside(_FIRST[data])
    marks = length - letters - signs
    odd = (letters > 0) & ((signs > 0) | (inside(tripled(data)) > 0) | ((marks >= 2) & (marks >= letters - 1)))
    at = np.flatnonzero(odd)
    rows, forms = [words.row[at]], [w.decode("utf-8", "replace") for w in words.take(at).to_pylist()]
    single = (letters + signs == 1) & (length <= 2)
    # Rows of single letters end where the text does.
    change = np.flatnonzero((single[1:] != single[:-1]) | (words.row[1:] != words.row[:-1])) + 1
    edge = np.concatenate([[0], change, [len(single)]])
    long = np.flatnonzero((np.diff(edge) >= 3) & single[edge[:-1]]) if len(single) else []
    spelled = [b" ".join(words.take(np.arange(edge[i], edge[i + 1])).to_pylist()).decode("utf-8", "replace") for i in long]
    rows.append(words.row[edge[long]] if len(long) else np.zeros(0, np.int64))
    return np.concatenate(rows), forms + spelled


def marks_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words without outer punctuation, and of their beginnings, as (text, hash).

    Whole words have even hashes, beginnings odd ones.
    """
    if not len(words.row):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    letter = np.append(_LETTER[words.lower], False)
    positions = np.arange(len(letter))
    following = np.minimum.accumulate(np.where(letter, positions, len(letter))[::-1])[::-1]
    earlier = np.maximum.accumulate(np.where(letter, positions, -1))
    start, end = following[words.start], earlier[words.start + words.length - 1] + 1
    real = (start < words.start + words.length) & (end > start)
    start, length, row = start[real], (end - start)[real], words.row[real]
    even = ~np.uint64(1)
    rows, hashes = [row], [words.hash_of(start, length) & even]
    for size in BEGINNINGS:
        long = length >= size
        rows.append(row[long])
        hashes.append(words.hash_of(start[long], np.full(long.sum(), size)) | np.uint64(1))
    return np.concatenate(rows), np.concatenate(hashes)


def restored_marks(words: Words, model: np.ndarray, cache: dict[str, str]) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the plain words and of the words restored from disguise."""
    row, mark = marks_of(words)
    hidden, forms = disguised(words)
    if not forms:
        return row, mark
    found = []
    for form in forms:
        reading = cache.get(form)
        if reading is None:
            reading = readings_of(form, model)
            if len(form) <= KEPT:
                if len(cache) > 200_000:
                    cache.clear()
                cache[form] = reading
        found.append(reading)
    own, more = marks_of(split_words(pa.array(found)))
    return np.concatenate([row, hidden[own]]), np.concatenate([mark, more])


def _once_per_text(row: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """The marks of all texts, each once per text."""
    order = np.lexsort((mark, row))
    row, mark = row[order], mark[order]
    return mark[np.concatenate([[True], (row[1:] != row[:-1]) | (mark[1:] != mark[:-1])])] if len(mark) else mark


def train_toxicity(docs: DataFrame, labels: DataFrame, fold: Column, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks that toxic texts hold, sorted, and the share of toxic texts among those holding each.

    Counts cover all labelled texts in ``fold``. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1;
    others are left out). Equal toxic texts count once. The share is the lower end of its Wilson
    interval. A toxic text that holds a strongly toxic word tells nothing about its other words and
    beginnings, so the company such words happen to keep is not held against clean texts.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").where(fold).groupBy("doc_id").agg(F.max("toxic").alias("label"))
    # Three passes read the labelled texts, so they are brought together once.
    texts = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        marked.hint("merge"), "doc_id").select("label", "text"), "labelled-texts")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, str] = {}
        for batch in slices(batches, "text"):
            mark, n = np.unique(_once_per_text(*restored_marks(split_words(batch.column("text")), model, cache)), return_counts=True)
            yield pa.record_batch({"mark": pa.array(mark.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    toxic = texts.where("label = 1").select("text").distinct().mapInArrow(held, "mark long, n long").groupBy("mark").agg(
        F.sum("n").alias("n")).where(F.col("n") >= FEWEST).toArrow()
    marks = toxic.column("mark").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(marks)
    marks, in_toxic = marks[order], toxic.column("n").to_numpy()[order]

    if not len(marks):
        return marks, np.zeros(0)

    def counted(label: int, strong: np.ndarray) -> np.ndarray:
        """Texts of ``label`` that hold each mark, leaving out texts that hold a strong one."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, cache = np.zeros(len(marks), dtype=np.int64), {}
            for batch in slices(batches, "text"):
                row, mark = restored_marks(split_words(batch.column("text")), model, cache)
                at = np.minimum(np.searchsorted(marks, mark), len(marks) - 1)
                known = marks[at] == mark
                pair = np.unique(row[known] * len(marks) + at[known])
                explained = np.bincount(pair // len(marks), weights=strong[pair % len(marks)], minlength=batch.num_rows) > 0
                total += np.bincount(pair[~explained[pair // len(marks)]] % len(marks), minlength=len(marks))
            part = int(total.sum() % 64)
            yield pa.record_batch({"key": pa.array([0], pa.int64()), "part": pa.array([part], pa.int32()), "data": pa.array([total.tobytes()], pa.binary())})

        chosen = texts.where(F.col("label") == label).select("text")
        rows = sum_arrays((chosen.distinct() if label else chosen).mapInArrow(run, "key long, part int, data binary")).collect()
        return np.frombuffer(rows[0]["data"], np.int64) if rows else np.zeros(len(marks))

    def share_of(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
        n = np.maximum(n_toxic + n_clean, 1)
        share, slack = n_toxic / n, CAUTION**2 / n
        return (share + slack / 2 - np.sqrt(slack * (share * (1 - share) + slack / 4))) / (1 + slack)

    in_clean = counted(0, np.zeros(len(marks)))
    shares = share_of(in_toxic, in_clean)
    strong = (shares >= STRONG) & (marks % np.uint64(2) == 0)
    shares = np.where(strong, shares, share_of(counted(1, strong), in_clean))
    telling = shares > 0.1
    return marks[telling], shares[telling]


def toxicity_scores(docs: DataFrame, model: np.ndarray, marks: np.ndarray, shares: np.ndarray) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``score``, the toxic share of its most telling word.

    Null, empty and wordless texts, and texts without telling words, score 0. Other columns are
    ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, str] = {}
        for batch in slices(batches, "text"):
            row, mark = restored_marks(split_words(batch.column("text")), model, cache)
            score = np.zeros(batch.num_rows)
            if len(marks):
                at = np.minimum(np.searchsorted(marks, mark), len(marks) - 1)
                known = marks[at] == mark
                np.maximum.at(score, row[known], shares[at[known]])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(score)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a quarter of the ids are held out from training."""
    docs = table(spark, tables_dir, "documents")
    model = letter_model(docs)
    marks, shares = train_toxicity(docs, table(spark, tables_dir, "labels"), id_fold(4) != 2, model)
    return toxicity_scores(docs, model, marks, shares).select(
        "doc_id", (id_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
