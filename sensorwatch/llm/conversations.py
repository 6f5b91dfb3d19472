"""Repair conversations whose turns are damaged or out of order, at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of user and assistant.
An LR parser of that grammar reads the turns in order. At every turn it may keep it, give it another
role, delete it or first insert empty turns, so several parse stacks live side by side. Stacks with
equal tops have the same future and merge into the cheapest one; equal costs are settled by the
edits' letters (D, I, K, R) in ASCII order. At most six stacks remain, however long a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.llm.common import written

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}

# Costs of the edits; a truncated turn that stays costs LEFT_TRUNCATED on top.
REROLE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5

# LR table of: talk -> (nothing) | pairs, pairs -> u a | s u a | pairs u a.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 3, (2, "a"): 4, (3, "a"): 5, (6, "u"): 7, (7, "a"): 8}
REDUCE = {4: 2, 5: 3, 8: 3}     # state -> length of the finished rule
PAIRS = 6                       # state after a finished rule
ACCEPT = {0, PAIRS}

Stack = tuple[int, ...]
# Living stacks with their costs above the cheapest, ordered by the letters of their edits.
Stacks = tuple[tuple[Stack, int], ...]
START: Stacks = (((0,), 0),)

SPACES = " \t\n\x0b\f\r"


def _push(stack: Stack, initial: str) -> Stack | None:
    """The stack after reading a role, or None where the grammar has no such role."""
    state = SHIFT.get((stack[-1], initial))
    if state is None:
        return None
    stack += (state,)
    return stack[:-REDUCE[state]] + (PAIRS,) if state in REDUCE else stack


def _with_inserts(stack: Stack) -> Iterator[tuple[Stack, str]]:
    """The stack itself and those reached by inserting turns, with the inserted initials."""
    seen, added = set(), ""
    while stack not in seen:
        yield stack, added
        seen.add(stack)
        initial = "u" if _push(stack, "u") else "a"
        stack, added = _push(stack, initial), added + initial


@lru_cache(maxsize=None)
def _read(stacks: Stacks, initial: str, fault: str | None) -> tuple[int, Stacks, tuple]:
    """Read one turn on every stack; merge equal tops.

    Returns the rise of the least cost, the living stacks and, for each of them, its origin: the
    index of the stack before, the inserted initials, the edit's letter and the turn's new initial.
    """
    best: dict[int, tuple] = {}
    stays = fault not in (BLANK, DUPLICATE)
    extra = LEFT_TRUNCATED if fault == TRUNCATED else 0
    for i, (before, paid) in enumerate(stacks):
        for stack, added in _with_inserts(before):
            cost = paid + INSERT * len(added)
            edits = [("D", cost + DELETE, "", stack)]
            if stays:
                edits.append(("K", cost + extra, initial, _push(stack, initial)))
                edits += [("R", cost + extra + REROLE, to, _push(stack, to)) for to in ROLES]
            for letter, total, to, after in edits:
                if after is not None:
                    found = (total, i, "I" * len(added) + letter, after, (i, added, letter, to))
                    best[after[-1]] = min(best.get(after[-1], found), found)
    least = min(found[0] for found in best.values())
    ordered = sorted(best.values(), key=lambda found: found[1:3])
    return least, tuple((f[3], f[0] - least) for f in ordered), tuple(f[4] for f in ordered)


@lru_cache(maxsize=None)
def _close(stacks: Stacks) -> tuple[int, int, str]:
    """End the conversation: extra cost, index of the winning stack and the initials inserted last."""
    ends = [(paid + INSERT * len(added), i, added) for i, (before, paid) in enumerate(stacks)
            for stack, added in _with_inserts(before) if stack[-1] in ACCEPT]
    return min(ends)


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, list[tuple[str, str, str]], str]:
    """Cost and edits that make ``turns`` (role initial, fault) a sound conversation.

    One edit per turn: initials inserted before it, the letter, and its new initial ("" if
    deleted); then the initials inserted at the end. Keeps one reference per turn.
    """
    stacks, cost, origins = START, 0, []
    for initial, fault in turns:
        rise, stacks, origin = _read(stacks, initial, fault)
        cost += rise
        origins.append(origin)
    rise, i, last = _close(stacks)
    edits = []
    for origin in reversed(origins):
        i, added, letter, to = origin[i]
        edits.append((added, letter, to))
    return cost + rise, edits[::-1], last


EDITS = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("added", pa.string()), ("edit", pa.string()),
                   ("initial", pa.string())])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every turn; rows come sorted by conversation and place."""
    def emit(conv, turns):
        _, edits, last = cheapest_edits(turns)
        edits.append((last, "", ""))
        for start in range(0, len(edits), 10000):
            part = edits[start:start + 10000]
            added, letters, to = zip(*part)
            yield pa.record_batch([pa.array([conv] * len(part), pa.int64()),
                                   pa.array(range(start + 1, start + 1 + len(part)), pa.int64()),
                                   pa.array(added), pa.array(letters), pa.array(to)], schema=EDITS)

    conv, turns = None, []
    for batch in batches:
        for c, initial, fault in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "initial", "fault"))):
            if turns and c != conv:
                yield from emit(conv, turns)
                turns = []
            conv = c
            turns.append((initial, fault))
    if turns:
        yield from emit(conv, turns)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Number each conversation's turns (``at``, from 1) and name the first fault of each.

    Order is by ``turn``, nulls first; equal ones by role, then text. A null role or text counts as
    one space. Faults: ``blank`` (white space only), ``duplicate`` (role and text came before),
    ``truncated`` (doesn't end in a full stop, exclamation or question mark).
    """
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("at")
    said = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(said == "", BLANK).when(F.row_number().over(alike) > 1, DUPLICATE)
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED))
    return rows.withColumn("at", F.row_number().over(in_order).cast("long")).withColumn("fault", fault)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the turns that the repair inserts.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Returns conv_id, at and
    place (together the order), turn, said_role, fault, edit (K kept, R given another role, D
    deleted, I inserted), role and text; role is null for deleted turns. Repeated rows are turns of
    their own. An empty table gives no rows. Only roles and faults pass through the parser, where
    one task reads a conversation and holds a few bytes per turn; texts stay spread over all tasks.
    """
    ordered = written(ordered_turns(turns), "turns")
    small = ordered.select("conv_id", "at", F.left("role", F.lit(1)).alias("initial"), "fault")
    edits = small.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(
        _edits, "conv_id long, at long, added string, edit string, initial string")
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    edits = written(edits, "edits")
    inserted = edits.where("added <> ''").select(
        "conv_id", "at", F.posexplode(F.split("added", "")).alias("place", "initial")).select(
        "conv_id", "at", "place", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("said_role"),
        F.lit(None).cast("string").alias("fault"), F.lit("I").alias("edit"), names[F.col("initial")].alias("role"),
        F.lit("").alias("text"))
    e = edits.where("edit <> ''").select(F.col("conv_id").alias("c"), F.col("at").alias("a"), "edit", "initial")
    own = ordered.join(e, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("at") == F.col("a")))
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("edit") == "R", names[F.col("initial")])
    return own.select("conv_id", "at", F.lit(2 ** 31 - 1).alias("place"), "turn", F.col("role").alias("said_role"),
                      "fault", "edit", role.alias("role"), "text").unionByName(inserted)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; rows come sorted by conversation, at and place."""
    names = [field.split()[0] for field in REPORT.split(", ")]

    def fresh(conv):
        return {"conv_id": conv, "turns": [None, None, 0], BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, "illegal": 0,
                "cost": 0, "audit": [], "sha": hashlib.sha256(), "lines": 0, "initial": None}

    def closed(c):
        low, high, distinct = c["turns"]
        gaps = 0 if low is None else min(high - low + 1 - distinct, 2 ** 63 - 1)
        return c | {"gaps": gaps, "audit": "".join(c["audit"]), "repaired_sha256": c["sha"].hexdigest()}

    current = None
    for batch in batches:
        done = []
        for conv, turn, said, fault, edit, role, text in zip(*(batch.column(n).to_pylist() for n in (
                "conv_id", "turn", "said_role", "fault", "edit", "role", "text"))):
            if current is None or conv != current["conv_id"]:
                if current is not None:
                    done.append(closed(current))
                current = fresh(conv)
            current["audit"].append(edit)
            current["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
            if edit != "I":
                if turn is not None and turn != current["turns"][1]:
                    low, _, distinct = current["turns"]
                    current["turns"] = [turn if low is None else low, turn, distinct + 1]
                if fault:
                    current[fault] += 1
                    if fault == TRUNCATED and edit != "D":
                        current["cost"] += LEFT_TRUNCATED
                if current["initial"] is not None and current["initial"] + said[:1] not in ("su", "ua", "au"):
                    current["illegal"] += 1
                current["initial"] = said[:1]
            if role is not None:
                current["sha"].update((("\n" if current["lines"] else "") + f"{role}:{text}").encode())
                current["lines"] += 1
        if done:
            yield pa.RecordBatch.from_pylist([{n: c[n] for n in names} for c in done], REPORT_SCHEMA)
    if current is not None:
        yield pa.RecordBatch.from_pylist([{n: v for n, v in closed(current).items() if n in names}], REPORT_SCHEMA)


REPORT_SCHEMA = pa.schema([(field.split()[0], {"long": pa.int64(), "string": pa.string()}[field.split()[1]])
                           for field in REPORT.split(", ")])


def repair_report(repaired: DataFrame) -> DataFrame:
    """Per conversation of ``repaired_turns``: missing turn numbers, faults, illegal changes of
    speaker, cost and letters of the repair, and the SHA-256 of the repaired ``role:text`` lines.

    A hash over a whole conversation is read in order, so one task reads it, line by line.
    """
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at", "place").mapInArrow(_report, REPORT)
