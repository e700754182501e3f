"""Conversation repair: find faulty turns, and the cheapest edits that make roles alternate again.

A repaired conversation is empty, or an optional system turn followed by user-assistant pairs. Each turn is
one symbol: its role's initial, and whether it is sound, truncated or has to go. Costs add up along a
conversation, so any run of turns is summed up by one small matrix: for each state of the role pattern before
and after it, the cheapest edits (min-plus algebra). Its cells hold edits as ropes, pairs of shorter ropes.

Runs of symbols recur all over. Re-Pair replaces the most frequent pair of neighbours by a new symbol again
and again; each such rule gets its matrix once, from those of its two parts, for all conversations. A
conversation is cut into blocks of bounded length, so one that holds a third of all turns is spread over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.workspace import stored

#: Turns that one block holds at most, as a power of two.
_BLOCK_BITS = 10

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States of the role pattern: nothing yet, after system, after user, after assistant. Complete in the first and last.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
_STATES = range(4)
_COMPLETE = (0, 3)

#: Text held as itself or as a pair of ropes: joining two takes one step however long they are.
Rope = str | tuple
#: (state before, state after) -> (cost, edits)
Matrix = dict[tuple[int, int], tuple[int, Rope]]

_CELLS = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
_PLAN = pa.schema([("group", pa.int64()), ("start", pa.int64()), ("cost", pa.int64()), ("edits", pa.list_(pa.string())), ("roles", pa.list_(pa.string()))])


def flat(rope: Rope) -> str:
    """The rope's text."""
    parts, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            todo += (part[1], part[0])
    return "".join(parts)


def _better(a: tuple[int, Rope] | None, b: tuple[int, Rope]) -> tuple[int, Rope]:
    """The cheaper edits, of equally cheap ones the first in ASCII order."""
    if a is None or a[0] != b[0]:
        return b if a is None or b[0] < a[0] else a
    return min((a[0], flat(a[1])), (b[0], flat(b[1])))


def then(first: Matrix, second: Matrix) -> Matrix:
    """The matrix of one run after the other."""
    out: Matrix = {}
    for (i, k), (cost, edits) in first.items():
        for j in _STATES:
            if (k, j) in second:
                more, rest = second[k, j]
                out[i, j] = _better(out.get((i, j)), (cost + more, (edits, rest) if edits and rest else edits or rest))
    return out


def _insertions() -> Matrix:
    """Turns put in between, up to two: more never help."""
    none: Matrix = {(i, i): (0, "") for i in _STATES}
    one = none | {(i, j): (INSERT, "I") for (i, role), j in _AFTER.items() if role != "s"}
    return then(one, one)


INSERTIONS = _insertions()


def _one_turn(symbol: str) -> Matrix:
    """Insertions, then one turn: ``s``, ``u``, ``a`` or ``x`` for another role, in capitals if truncated, ``-`` if it has to go."""
    turn: Matrix = {(i, i): (DELETE, "D") for i in _STATES}
    if symbol != "-":
        extra = TRUNCATED * symbol.isupper()
        for (i, role), j in _AFTER.items():
            if role != "s":
                turn[i, j] = (REROLE + extra, "R")
            if role == symbol.lower():
                turn[i, j] = (extra, "K")
    return then(INSERTIONS, turn)


TURNS = {ord(symbol): _one_turn(symbol) for symbol in "suaxSUAX-"}


def compressed(runs: list[str], least: int = 4) -> tuple[list[bytes], dict[int, tuple[int, int]]]:
    """Re-Pair: the runs in bytes, and the rules, each a byte from 128 on that stands for a pair of earlier ones.

    The most frequent pair of neighbours in all runs becomes the next rule, while it occurs ``least`` times and bytes are left.
    """
    text, rules = "\n".join(runs).encode(), {}
    for rule in range(128, 256):
        codes = np.frombuffer(text, np.uint8).astype(np.uint16)
        inside = (codes[:-1] != ord("\n")) & (codes[1:] != ord("\n"))
        counts = np.bincount((codes[:-1] * np.uint16(256) + codes[1:])[inside], minlength=1)
        if counts.max() < least:
            break
        rules[rule] = divmod(int(counts.argmax()), 256)
        text = text.replace(bytes(rules[rule]), bytes([rule]))
    return text.split(b"\n"), rules


def run_matrices(runs: list[str]) -> list[Matrix]:
    """One matrix per run, worked out bottom-up from those of the shared rules."""
    sequences, rules = compressed(runs)
    matrices = dict(TURNS)
    for rule, (left, right) in rules.items():
        matrices[rule] = then(matrices[left], matrices[right])
    return [reduce(then, (matrices[s] for s in sequence)) for sequence in sequences]


def find_faults(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, place, fault`` per row.

    Turns are read by ``turn`` (null first), then role and text, so that repeated rows are neighbours; ``place`` grows
    in that order. ``fault`` is ``blank`` (no visible character), ``duplicate`` (role and text of an earlier turn),
    ``truncated`` (doesn't end in ``.``, ``!`` or ``?``) or null. Null roles and texts count as one space.
    """
    filled = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role", "said"]
    ordered = filled.withColumn("said", F.unhex(F.md5("text"))).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(conversations.sparkSession, ordered.withColumn("place", F.monotonically_increasing_id()), "turns")
    first = ordered.groupBy("conv_id", "role", "said").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    visible = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    fault = F.when(visible == "", "blank").when(F.col("is_first").isNull(), "duplicate").when(~F.substring(visible, -1, 1).isin(*".!?"), "truncated")
    return ordered.join(first, "place", "left").select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def _runs(faults: DataFrame) -> DataFrame:
    """Blocks of turns that follow each other: ``start, group, run, initials`` and the conversation's id.

    ``group`` is the place where the conversation starts; ids may be of any type, or null.
    """
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    turns = F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol"), initial.alias("initial"))))
    blocks = faults.groupBy("conv_id", F.shiftright("place", _BLOCK_BITS).alias("block")).agg(turns.alias("turns"))
    blocks = blocks.select("conv_id", F.col("turns")[0].place.alias("start"), *(F.array_join(f"turns.{c}", "").alias(n) for c, n in (("symbol", "run"), ("initial", "initials"))))
    return blocks.withColumn("group", F.min("start").over(Window.partitionBy("conv_id")))


def _matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs = batch.column("run").to_pylist()
        cells = [[{"before": i, "after": j, "cost": cost, "edits": flat(edits)} for (i, j), (cost, edits) in m.items()] for m in run_matrices(runs)]
        yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(cells, _CELLS)], names=["run", "cells"])


class _Path(NamedTuple):
    """Edits up to a block, the last one first."""

    cost: int
    edits: str
    block: int
    run: str
    state: int
    before: _Path | None


def _cheaper(a: _Path | None, b: _Path) -> _Path:
    """The cheaper path, of equally cheap ones the first in ASCII order; both have the same blocks."""
    if a is None or a.cost != b.cost:
        return b if a is None or b.cost < a.cost else a
    x, y, left, right = a, b, [], []
    while x is not y:
        left.append(x.edits)
        right.append(y.edits)
        x, y = x.before, y.before
    return a if "".join(left[::-1]) <= "".join(right[::-1]) else b


def _edits_by_turn(edits: str, state: int, run: str) -> tuple[list[str], list[str]]:
    """Each turn's edits, insertions before it included, and the initial of the role that each edit leaves."""
    roles, symbols = [], iter(run.lower())
    for edit in edits:
        symbol = next(symbols) if edit != "I" else ""
        role = "-" if edit == "D" else symbol if edit == "K" else "a" if state == 2 else "u"
        state = _AFTER.get((state, role), state)
        roles.append(role)
    ends = [m.end() for m in re.finditer("I*[KRD](?:I+$)?", edits)]
    spans = list(zip([0, *ends], ends))
    return [edits[a:b] for a, b in spans], ["".join(roles[a:b]) for a, b in spans]


def _finished(group: int, paths: dict[int, _Path]) -> pa.RecordBatch:
    """The blocks of a conversation's cheapest path."""
    best = None
    for state, path in paths.items():
        for end in _COMPLETE:
            if (state, end) in INSERTIONS:
                more, last = INSERTIONS[state, end]
                best = _cheaper(best, path._replace(cost=path.cost + more, edits=path.edits + flat(last)))
    rows, path = [], best
    while path.before:
        rows.append({"group": group, "start": path.block, "cost": best.cost, **dict(zip(("edits", "roles"), _edits_by_turn(path.edits, path.state, path.run)))})
        path = path.before
    return pa.RecordBatch.from_pylist(rows, _PLAN)


def _cheapest_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks in order with their matrices: every block's edits on its conversation's cheapest path.

    Held are only the edits that may still be part of it, about one byte a turn.
    """
    group, paths = None, {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["group"] != group:
                if paths:
                    yield _finished(group, paths)
                group, paths = row["group"], {0: _Path(0, "", -1, "", 0, None)}
            reached: dict[int, _Path] = {}
            for cell in row["cells"]:
                if path := paths.get(cell["before"]):
                    step = _Path(path.cost + cell["cost"], cell["edits"], row["start"], row["run"], cell["before"], path)
                    reached[cell["after"]] = _cheaper(reached.get(cell["after"]), step)
            paths = reached
    if paths:
        yield _finished(group, paths)


def plan_repairs(runs: DataFrame) -> DataFrame:
    """``group, start, cost, edits, roles`` per block of turns: the cheapest edits of its conversation, turn by turn.

    An edit is ``K`` keep (free), ``R`` give the role user or assistant, ``D`` delete or ``I`` insert an empty turn. Of equally cheap edits
    the first in ASCII order are taken. ``cost`` is the whole conversation's.
    """
    matrices = runs.select("run").distinct().mapInArrow(_matrix_rows, "run string, cells array<struct<before: int, after: int, cost: long, edits: string>>")
    ordered = runs.join(matrices, "run").select("group", "start", "run", "cells").repartition("group").sortWithinPartitions("group", "start")
    return ordered.mapInArrow(_cheapest_paths, "group long, start long, cost long, edits array<string>, roles array<string>")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, group, place, part, role, text``: the repaired conversations, to be read in the order of ``place`` and ``part``."""
    turns = plans.select("group", "start", F.posexplode(F.arrays_zip("edits", "roles")).alias("i", "turn"))
    turns = turns.select("group", (F.col("start") + F.col("i")).alias("place"), "turn.*")
    parts = faults.select("conv_id", "place", "role", "text").join(turns, "place")
    parts = parts.select("*", F.posexplode(F.split("edits", "")).alias("part", "edit")).where("edit in ('K', 'R', 'I')")
    given = F.when(F.substring("roles", F.col("part") + 1, F.lit(1)) == "a", "assistant").otherwise("user")
    role = F.when(F.col("edit") == "K", F.col("role")).otherwise(given)
    return parts.select("conv_id", "group", "place", "part", role.alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, digest = None, hashlib.sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"group": [group], "sha256": [digest.hexdigest()]})

    for batch in batches:
        for at, role, text in zip(*(batch.column(c) for c in ("group", "role", "text"))):
            if at.as_py() != group:
                if group is not None:
                    yield done()
                group, digest = at.as_py(), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role.as_py()}:{text.as_py()}".encode())
    if group is not None:
        yield done()


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles don't follow each other, ``audit`` is all edits in order, and the
    digest is of the repaired ``role:text`` lines. Rows with a null id form one conversation.
    An empty table gives an empty result.
    """
    spark = conversations.sparkSession
    faults = stored(spark, find_faults(conversations), "faults")
    runs = stored(spark, _runs(faults), "runs")
    plans = stored(spark, plan_repairs(runs), "plans")

    linked = F.concat(F.coalesce(F.lag(F.substring("initials", -1, 1)).over(Window.partitionBy("group").orderBy("start")), F.lit("")), "initials")
    illegal = runs.select("group", "conv_id", linked.alias("linked")).groupBy("group").agg(
        F.first("conv_id").alias("conv_id"), F.sum(F.length("linked") - 1 - F.regexp_count("linked", F.lit("s(?=u)|u(?=a)|a(?=u)"))).alias("illegal")
    )
    audits = plans.groupBy("group").agg(F.first("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("start", F.array_join("edits", "").alias("edits")))).alias("blocks"))
    turns = repaired_turns(faults, plans).select("group", "place", "part", "role", "text")
    digests = turns.repartition("group").sortWithinPartitions("group", "place", "part").mapInArrow(_digests, "group long, sha256 string")
    repaired = illegal.join(audits, "group").join(digests, "group", "left")

    missing = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    found = faults.groupBy("conv_id").agg(missing.alias("gaps"), *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    return found.withColumnRenamed("conv_id", "id").join(repaired, F.col("id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id",
        "gaps",
        *("blank", "duplicate", "truncated"),
        "illegal",
        "cost",
        F.array_join("blocks.edits", "").alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
