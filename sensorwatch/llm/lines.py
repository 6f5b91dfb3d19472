"""Near-duplicate lines across a corpus, by a segment-partition join on edit distance.

A line within ``edits`` changes of another keeps at least one of the other's ``edits + 1`` segments
unchanged, at a place that the two lengths bound. Segments of every distinct line are indexed by
length, number and content; each line probes the lengths at and just below its own. Proposed pairs
are confirmed with a banded edit distance. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.common import table, written

EDITS = 2
MIN_CHARS = 20       # shorter lines are common phrases and are left alone


def _hash(line: Column, start: Column, length: Column) -> Column:
    return F.xxhash64(F.substring(line, start + 1, length))


def _cut(size: Column, i: int, parts: int) -> Column:
    """Where segment ``i`` begins: a whole fraction of the length."""
    return F.call_function("div", size * i, F.lit(parts))


def index_keys(line: Column, size: Column, edits: int) -> list[Column]:
    """Keys of a line's segments: (length, segment, content)."""
    parts = edits + 1
    keys = []
    for i in range(parts):
        start, end = _cut(size, i, parts), _cut(size, i + 1, parts)
        keys.append(F.xxhash64(size, F.lit(i), _hash(line, start, end - start)))
    return keys


def probe_keys(line: Column, size: Column, edits: int) -> list[Column]:
    """Keys under which a line finds every line of its own or a smaller length within ``edits``.

    Segment ``i`` may have moved by the edits before it, and the edits after it must make up the
    rest of the difference in length; starts outside both bounds need no probe.
    """
    parts = edits + 1
    keys = []
    for shorter in range(edits + 1):
        other = size - shorter
        for i in range(parts):
            start, end = _cut(other, i, parts), _cut(other, i + 1, parts)
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + (edits - i)) + 1):
                keys.append(F.when((start + move >= 0) & (end + move <= size), F.xxhash64(
                    other, F.lit(i), _hash(line, start + move, end - start))))
    return keys


def repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Places of lines that repeat an earlier one: ``doc_id``, ``text_key``, ``at`` (from 0).

    ``docs`` has ``doc_id``, ``text_key`` and ``text``. Lines are ordered by document id, text hash
    and place. Of equal lines the first stays; it goes too if an earlier line is within ``edits``
    changes of it. Until candidates are confirmed, lines travel as hashes only.
    """
    lines = docs.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("at", "line")).withColumn(
        "size", F.length("line")).where(F.col("size") >= min_chars).withColumns(
        {"id": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), F.reverse("line"))})
    line, size = F.col("line"), F.col("size")
    distinct = written(lines.groupBy("id", "check").agg(
        F.min(F.struct("doc_id", "text_key", "at")).alias("first"), F.count("*").alias("n")), "lines")
    index = lines.select("id", F.explode(F.array(*index_keys(line, size, edits))).alias("slot")).groupBy("slot").agg(
        F.min("id").alias("lead"), F.max("id").alias("last"))
    probes = lines.select("id", F.explode(F.array(*probe_keys(line, size, edits))).alias("slot")).where("slot is not null")
    # Lines that share a slot with another. A line's own slots are among those it probes.
    meetings = written(probes.join(index, "slot").where("id <> lead or id <> last").distinct(), "meetings")
    wanted = meetings.select("id").union(meetings.select("lead")).distinct().join(distinct, "id")
    texts = written(wanted.join(docs, F.col("first.doc_id").eqNullSafe(docs["doc_id"]) & (F.col("first.text_key") == docs["text_key"])).select(
        "id", "check", "first", F.element_at(F.split("text", "\n"), F.col("first.at") + 1).alias("line")).dropDuplicates(["id", "check"]), "near-lines")
    one = texts.select("id", F.struct("first", "id", "check").alias("one"), F.col("line").alias("written_one"))
    other = one.toDF("lead", "other", "written_other")
    close = F.levenshtein("written_one", "written_other", edits) >= 0

    # Most lines of a large group are near any other, so each is first tried with its slot's leader;
    # only lines that this leaves open look for an earlier one among the others of their slots.
    tried = meetings.where("id <> lead").select("id", "lead").distinct()
    settled = written(tried.join(one, "id").join(other, "lead").where(close).select(
        F.greatest("one", "other").alias("later")).select("later.id", "later.check").distinct(), "settled")
    crowd = meetings.where("lead <> last").select("slot", "id").join(one, "id").drop("id")
    still = crowd.join(settled, (F.col("one.id") == settled["id"]) & (F.col("one.check") == settled["check"]), "left_anti")
    earlier = crowd.toDF("slot", "other", "written_other")
    found = still.join(earlier, (still["slot"] == earlier["slot"]) & (F.col("other.first") < F.col("one.first")) & close, "left_semi")
    gone = settled.union(found.select("one.id", "one.check")).distinct().withColumn("gone", F.lit(True))
    bad = distinct.join(gone, ["id", "check"], "left").where("n > 1 or gone").select(
        "id", "check", F.when(F.col("gone").isNull(), F.col("first")).alias("stays"))
    place = F.struct("doc_id", "text_key", "at")
    return lines.select("id", "check", place.alias("place")).join(bad, ["id", "check"]).where(
        ~F.col("place").eqNullSafe(F.col("stays"))).select("place.*")


def without_repeated_lines(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with lines that repeat an earlier one, exactly or nearly, taken out of ``text``.

    The first line of each group stays. Lines are split at line feeds; those under ``min_chars``
    characters always stay. Columns are those of ``docs``, with ``text`` replaced, and two more:
    ``n_lines`` and ``n_dropped`` (columns of these names in the input are replaced). Null texts
    stay null with 0 lines. Rows with one id and one text count as one document and come out alike.
    """
    docs = docs.drop("n_lines", "n_dropped")
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    dropped = repeated_lines(keys, edits, min_chars).groupBy(
        F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(F.collect_set("at").alias("_drop"))
    split = F.split("row.text", "\n")
    left = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("_drop", i)), "\n")
    whole = docs.select(F.struct("*").alias("row"))         # other columns may have any name
    joined = whole.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("row.text") == F.col("_key")), "left")
    return joined.select(
        *[F.when(F.col("_drop").isNull(), F.col("row.text")).otherwise(left).alias("text") if c == "text"
          else F.col("row").getField(c).alias(c) for c in docs.columns],
        F.when(F.col("row.text").isNull(), 0).otherwise(F.size(split)).alias("n_lines"),
        F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop")).alias("n_dropped"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with lines repeated from earlier documents removed."""
    return without_repeated_lines(table(spark, tables_dir, "documents")).select("doc_id", "text", "n_lines", "n_dropped")
