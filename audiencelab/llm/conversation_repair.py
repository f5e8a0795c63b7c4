"""Repair of chat conversations whose turns are missing, damaged or out of order.

A sound conversation has an optional system turn, then user and assistant in
turn, and ends with the assistant; one without turns is sound, too. For each
conversation the cheapest edits that make it so are searched, depth first, by
branch and bound. Only the turns' numbers, roles and faults are gathered for
that. The texts stay distributed rows, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
#: What the edits cost. A truncated turn that stays costs ``TRUNCATED`` besides.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# What the turns so far end with, the turns that may follow, by initial, and where they lead.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
#: The role that a new or relabelled turn takes there.
_NEW = ("user", "user", "assistant", "user")

_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_EDIT = T.StructType().add("turn", "long").add("row_key", "long").add("new_role", "string")
_PLAN = T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS]).add("audit", "string").add("repaired", T.ArrayType(_EDIT))
_ARROW_EDIT = pa.struct([("turn", pa.int64()), ("row_key", pa.int64()), ("new_role", pa.string())])
_ARROW_PLAN = pa.struct([*((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("repaired", pa.list_(_ARROW_EDIT))])


def plan_repairs(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for each conversation: what is wrong with it, and the cheapest edits.

    ``turns`` has ``turn``, ``role`` and ``text``; a NULL role or text is read as a
    space. Turns are taken in order, NULL first, equal numbers by role and then
    in a fixed order; rows without an id are one conversation. Columns:

    * ``gaps``: turn numbers that are missing between the first and the last;
    * ``blank``, ``duplicate`` (role and text as before), ``truncated`` (no full
      stop, exclamation or question mark at the end): turns by their first fault;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``: K(eep), R(erole), D(elete) and I(nsert) in order; of
      equally cheap edits those that come first in the alphabet;
    * ``repaired``: the turns that stay or are new, for ``repaired_turns``.
    """
    visible = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    marks = _readable(turns, id_col).select(
        "id",
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.substring("role", 1, 1).alias("initial"),
            "row_key",
            (visible == "").alias("blank"),
            (~F.right(visible, F.lit(1)).isin(*SENTENCE_ENDS)).alias("truncated"),
        ).alias("mark"),
    )
    # Repeated rows are counted first, so that they add one entry only.
    counted = marks.groupBy("id", "mark").agg(F.count("*").alias("copies"))
    gathered = counted.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("mark.*", "copies"))).alias("marks"))
    return gathered.select(F.col("id").alias(id_col), _plan("marks").alias("plan")).select(id_col, "plan.*")


def repaired_turns(turns: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: ``id_col``, ``place`` (from 0), ``role`` and ``text``; new turns have an empty text."""
    rows = _readable(turns, id_col).withColumn("turn", F.col("turn").cast("long")).dropDuplicates(["id", "turn", "row_key"])
    kept = plans.select(F.col(id_col).alias("conversation"), F.posexplode("repaired").alias("place", "edit"))
    same = (
        F.col("conversation").eqNullSafe(F.col("id")) & F.col("edit.turn").eqNullSafe(F.col("turn")) & (F.col("edit.row_key") == F.col("row_key"))
    )
    return kept.join(rows, same, "left").select(
        F.col("conversation").alias(id_col),
        "place",
        F.coalesce("edit.new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def conversation_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col`` and ``sha256`` of the lines ``role:text`` in order of ``place``; texts are read one by one."""

    names = [id_col, "sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            ids, digests = [], []
            for conversation, place, line in zip(*(column.to_pylist() for column in batch.columns)):
                if place:
                    state.update(b"\n")
                else:
                    if state:
                        ids.append(last)
                        digests.append(state.hexdigest())
                    last, state = conversation, hashlib.sha256()
                state.update(line.encode())
            kind = batch.schema.types[0]
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([state.hexdigest()])], names)

    lines = turns.select(id_col, "place", F.concat("role", F.lit(":"), "text").alias("line"))
    schema = T.StructType([lines.schema[id_col], T.StructField("sha256", T.StringType())])
    return lines.repartition(id_col).sortWithinPartitions(id_col, "place").mapInArrow(digest, schema)


def _readable(turns: DataFrame, id_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col(id_col).alias("id"), "turn", role.alias("role"), text.alias("text"), F.xxhash64(role, text).alias("row_key"))


# --- search ----------------------------------------------------------------------


def _edits(turns: list[tuple[str, str | None]], at: int, state: int) -> list[tuple[int, str, int, int]]:
    """(cost, letter, next turn, next state) of each edit that is possible here."""
    new = _FOLLOWS[state][_NEW[state][0]]
    edits = [(INSERT, "I", at, new)]
    if at < len(turns):
        initial, fault = turns[at]
        edits.append((DELETE, "D", at + 1, state))
        if fault not in ("blank", "duplicate"):
            stays = TRUNCATED if fault else 0
            if initial in _FOLLOWS[state]:
                edits.append((KEEP + stays, "K", at + 1, _FOLLOWS[state][initial]))
            edits.append((REROLE + stays, "R", at + 1, new))
    return edits


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits, the alphabetically first of several.

    ``turns`` holds the initial of each role and the fault. What the rest costs at
    least is known from the bounds, which leave out the rule for the last turn.
    """
    bounds = [[0] * 4]
    for at in reversed(range(len(turns))):
        rest = [min(cost + bounds[-1][then] for cost, _, after, then in _edits(turns, at, s) if after > at) for s in range(4)]
        bounds.append([min(rest[s], INSERT + rest[_FOLLOWS[s][_NEW[s][0]]]) for s in range(4)])
    bounds.reverse()

    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {}
    stack = [(0, _NOTHING, 0, "")]
    while stack:
        at, state, cost, audit = stack.pop()
        if best and (cost + bounds[at][state], audit) >= best:
            continue
        if (at, state) in reached and reached[at, state] <= (cost, audit):
            continue  # an earlier way to this point is at least as good, whatever follows
        reached[at, state] = cost, audit
        if at == len(turns) and state in (_NOTHING, _ASSISTANT):
            best = cost, audit
        edits = _edits(turns, at, state)
        edits.sort(key=lambda e: (e[0] + bounds[e[2]][e[3]], e[1]), reverse=True)  # the most promising is taken first
        stack += [(after, then, cost + price, audit + letter) for price, letter, after, then in edits]
    return best


def plan_repair(marks: list[dict]) -> dict:
    """The plan for one conversation, whose ``marks`` are in order."""
    rows, turns, seen = [], [], set()
    for mark in marks:
        for _ in range(mark["copies"]):
            repeated = mark["row_key"] in seen
            fault = "blank" if mark["blank"] else "duplicate" if repeated else "truncated" if mark["truncated"] else None
            seen.add(mark["row_key"])
            rows.append(mark)
            turns.append((mark["initial"], fault))
    cost, audit = cheapest_edits(turns)
    repaired, state, at = [], _NOTHING, 0
    for letter in audit:
        row = None if letter == "I" else rows[at]
        at += letter != "I"
        if letter == "D":
            continue
        new_role = None if letter == "K" else _NEW[state]
        state = _FOLLOWS[state][(new_role or row["initial"])[0]]
        repaired.append({"turn": row and row["turn"], "row_key": row and row["row_key"], "new_role": new_role})
    numbers = {row["turn"] for row in rows} - {None}
    faults = [fault for _, fault in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": repaired,
    }


@F.arrow_udf(_PLAN)
def _plan(marks: pa.Array) -> pa.Array:
    return pa.array([plan_repair(conversation) for conversation in marks.to_pylist()], _ARROW_PLAN)
