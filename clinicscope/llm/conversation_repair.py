"""Repair of the turn structure of conversations at the least cost.

A well-formed conversation has at most one system turn, at the start, and then pairs of
a user's and an assistant's turn. It may also be empty. Four edits lead there: keep a
turn (K, free), give it the role "user" or "assistant" (R, 2), delete it (D, 3), or
insert an empty turn of a user or an assistant (I, 2). Blank turns and repeats of an
earlier turn must be deleted. A turn whose text breaks off costs 1 more if it stays. Of
the cheapest ways, the one whose edits come first in ASCII order is taken.

What may follow depends only on the last role, so there are four states (nothing yet,
system, user, assistant). The edits are found by divide and conquer, as Hirschberg does
for alignments: costs from the start and costs from the end meet at the middle turn, the
best state there splits the conversation, and each half is solved in the same way. Of
states with equal costs, the one reached by the ASCII-least edits wins; to tell, the
forward costs carry the order of their edits. Memory grows with the number of turns, not
with turns times states.

The same costs join conversations that are spread over several tasks. Turns are sorted by
conversation and turn over all partitions, so a conversation of any length is cut into
parts. Every part yields its costs from each state to each state, and these small tables
decide in which state each part begins and ends.

Turns are ordered by number (nulls first), then by role and text. Null roles and texts
count as one space. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from clinicscope.session import stored

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIALS = ["s", "u", "a"]  # of the roles that belong to the states 1 to 3; every other role is invalid
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
LETTERS = "ABCDEFGHIJKLMNOP"  # a turn's fault (in fours) and its role's state, 0 if invalid
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
CLOSING = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
NEVER = 1 << 40
ONLY = {state: tuple(0 if s == state else NEVER for s in range(4)) for state in range(4)}
NO_ORDER = (0, 0, 0, 0)
SPACE = r"\x20\x09-\x0D"


@cache
def ways(turn: str) -> dict[tuple[int, int], tuple[int, str]]:
    """(state before, state after) a turn: the least cost and its edits, insertions before the turn included."""
    fault, role = divmod(LETTERS.index(turn), 4)
    found: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for inserted in range(4):
            edits = [(DELETE_COST, "D", state)]
            if fault < BLANK:
                if role == NEXT[state] or role == SYSTEM and state == NOTHING:
                    edits.append((0, "K", role))
                edits.append((RENAME_COST, "R", NEXT[state]))
            for cost, edit, after in edits:
                cost += inserted * INSERT_COST + (TRUNCATED_COST if fault == TRUNCATED and edit != "D" else 0)
                way = (cost, "I" * inserted + edit)
                found[before, after] = min(way, found.get((before, after), way))
            state = NEXT[state]
    return found


@cache
def _forward(costs: tuple, order: tuple, turn: str) -> tuple[tuple, tuple, int]:
    """Costs of reaching each state after one more turn and the ASCII order of their
    edits. The least cost is taken off and returned, so few different tuples occur."""
    best: dict[int, tuple] = {}
    for (before, after), (cost, edits) in ways(turn).items():
        if costs[before] < NEVER:
            way = (costs[before] + cost, order[before], edits)
            best[after] = min(way, best.get(after, way))
    least = min(way[0] for way in best.values())
    rank = {state: k for k, state in enumerate(sorted(best, key=lambda s: best[s][1:]))}
    return tuple(best[s][0] - least if s in best else NEVER for s in range(4)), tuple(rank.get(s, 0) for s in range(4)), least


@cache
def _backward(costs: tuple, turn: str) -> tuple:
    """Costs from each state before a turn, given those after it, less the least of them."""
    best = [NEVER] * 4
    for (before, after), (cost, _) in ways(turn).items():
        best[before] = min(best[before], costs[after] + cost)
    return tuple(cost - min(best) if cost < NEVER else NEVER for cost in best)


def forward(turns: str, costs: tuple, order: tuple = NO_ORDER) -> tuple[tuple, tuple, int]:
    total = 0
    for turn in turns:
        costs, order, least = _forward(costs, order, turn)
        total += least
    return costs, order, total


def edits_between(turns: str, start: int, end: int) -> str:
    """The best edits of ``turns`` that lead from state ``start`` to state ``end``."""
    if len(turns) < 2:
        return ways(turns[0])[start, end][1] if turns else ""
    middle = len(turns) // 2
    to, order, _ = forward(turns[:middle], ONLY[start])
    back = ONLY[end]
    for turn in reversed(turns[middle:]):
        back = _backward(back, turn)
    crossing = min((to[s] + back[s], order[s], s) for s in range(4) if to[s] < NEVER and back[s] < NEVER)[2]
    return edits_between(turns[:middle], start, crossing) + edits_between(turns[middle:], crossing, end)


def _last_state(costs: tuple, order: tuple) -> int:
    return min((costs[s] + INSERT_COST * len(CLOSING[s]), order[s], s) for s in range(4) if costs[s] < NEVER)[2]


def cheapest_edits(turns: str, start: int = NOTHING, end: int | None = None) -> str:
    """Edits of a conversation's part. Without ``end``, it is the last part and gets closed."""
    if end is not None:
        return edits_between(turns, start, end)
    end = _last_state(*forward(turns, ONLY[start])[:2])
    return edits_between(turns, start, end) + CLOSING[end]


def wrong_pairs(turns: str) -> int:
    """Neighbours whose roles don't follow one another."""
    roles = [LETTERS.index(t) % 4 for t in turns]
    return sum(pair not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)) for pair in zip(roles, roles[1:]))


@F.arrow_udf(StructType([StructField("edits", StringType()), StructField("cost", LongType()), StructField("illegal", LongType())]))
def solve_part(turns: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
    out = []
    for t, s, e in zip(turns.to_pylist(), start.to_pylist(), end.to_pylist()):
        edits = cheapest_edits(t, s, e)
        broken = sum(edit != "D" and LETTERS.index(turn) // 4 == TRUNCATED for edit, turn in zip(edits.replace("I", ""), t))
        cost = edits.count("I") * INSERT_COST + edits.count("R") * RENAME_COST + edits.count("D") * DELETE_COST
        out.append({"edits": edits, "cost": cost + broken * TRUNCATED_COST, "illegal": wrong_pairs(t)})
    return pa.array(out, pa.struct([("edits", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())]))


@F.arrow_udf(ArrayType(LongType()))
def part_costs(turns: pa.Array) -> pa.Array:
    """For each state before the part and each one after it: the cost, and the order of its edits."""
    out = []
    for t in turns.to_pylist():
        row: list[int] = []
        for start in range(4):
            costs, order, total = forward(t, ONLY[start])
            row += [x for cost, rank in zip(costs, order) for x in (min(NEVER, cost + total), rank)]
        out.append(row)
    return pa.array(out, pa.list_(pa.int64()))


JOINTS = [("at", LongType()), ("start", LongType()), ("end", LongType()), ("illegal", LongType()), ("same_turn", LongType()), ("begins", LongType())]


@F.arrow_udf(ArrayType(StructType([StructField(*joint) for joint in JOINTS])))
def join_parts(parts: pa.Array) -> pa.Array:
    """The states in which each part of a conversation begins and ends (the last end is
    null), and what the border before it adds to the counts."""
    out = []
    for conversation in parts.to_pylist():
        costs, order, steps = ONLY[NOTHING], NO_ORDER, []
        for part in conversation:
            best: dict[int, tuple] = {}
            for k in range(16):
                before, after = divmod(k, 4)
                cost, rank = part["costs"][2 * k:2 * k + 2]
                if costs[before] < NEVER and cost < NEVER:
                    way = (costs[before] + cost, order[before], rank, before)
                    best[after] = min(way, best.get(after, way))
            ranks = {state: k for k, state in enumerate(sorted(best, key=lambda s: best[s][1:]))}
            costs, order = tuple(best[s][0] if s in best else NEVER for s in range(4)), tuple(ranks.get(s, 0) for s in range(4))
            steps.append({state: way[3] for state, way in best.items()})
        state, joints = _last_state(costs, order), []
        for k in range(len(steps) - 1, -1, -1):
            part, before = conversation[k], conversation[k - 1] if k else None
            joints.append({
                "at": part["at"], "start": steps[k][state], "end": state if joints else None,
                "illegal": wrong_pairs(before["last"] + part["first"]) if before else 0,
                "same_turn": int(before is not None and part["lowest"] is not None and before["highest"] == part["lowest"]),
                "begins": int(before is None)})
            state = steps[k][state]
        out.append(joints)
    return pa.array(out, pa.list_(pa.struct([(name, pa.int64()) for name, _ in JOINTS])))


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired turns, from sorted rows. The edits of a part come before its turns."""
    talk, edits, at, closing, last, place = None, "", 0, 0, "", 0
    for batch in batches:
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, last, place
            while edits[at:at + 1] == "I":
                at, last = at + 1, "assistant" if last == "user" else "user"
                out.append((talk, place, last, ""))
                place += 1

        for conversation, begins, part, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if part is not None:
                if begins:
                    talk, last, place = conversation, "", 0
                edits, at, closing = part, 0, len(part.rstrip("I"))
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit != "D":
                role = role if edit == "K" else "assistant" if last == "user" else "user"
                out.append((talk, place, role, text))
                last, place = {"u": "user", "a": "assistant"}.get(role[0], role), place + 1
            if at == closing:
                insert()
        columns = list(zip(*out)) or [()] * 4
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conversation", "place", "role", "text"])


def _parts(rows: DataFrame) -> DataFrame:
    """One row for each conversation and partition: its turns as letters, and counts."""
    said = ["said", "said2"]
    role = F.array_position(F.array(*map(F.lit, INITIALS)), F.substring("role", 1, 1))
    turns = rows.select(
        "conversation", "turn", "at", F.shiftright("at", 33).alias("part"), role.alias("role"),
        F.xxhash64("conversation", "role", "text").alias("said"), F.xxhash64(F.lit(1), "conversation", "role", "text").alias("said2"),
        F.col("text").rlike(f"[^{SPACE}]").alias("worded"), F.col("text").rlike(rf"[.!?][{SPACE}]*\z").alias("ended"))
    # the place where a repeated turn was first said: for each part, then among the parts
    everywhere = Window.partitionBy(*said)
    first = turns.groupBy(*said, "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        *said, "part", F.min("first").over(everywhere).alias("first"), F.sum("n").over(everywhere).alias("n")).where("n > 1").drop("n")
    fault = (F.when(~F.col("worded"), BLANK).when(F.col("at") > F.col("first"), DUPLICATE)
             .when(~F.col("ended"), TRUNCATED).otherwise(FINE))
    turns = turns.join(first, [*said, "part"], "left").select("conversation", "part", "turn", "at", "role", fault.alias("fault"))
    letter = F.substring(F.lit(LETTERS), (F.col("fault") * 4 + F.col("role") + 1).cast("int"), F.lit(1))
    in_order = turns.groupBy("conversation", "part").agg(
        F.array_sort(F.collect_list(F.struct("at", "turn", letter.alias("letter")))).alias("list"), F.min("at").alias("at"),
        F.min("turn").alias("lowest"), F.max("turn").alias("highest"), F.count_if(F.col("fault") == BLANK).alias("blank"),
        F.count_if(F.col("fault") == DUPLICATE).alias("duplicate"), F.count_if(F.col("fault") == TRUNCATED).alias("truncated"))
    numbers = F.array_distinct(F.filter(F.transform("list", lambda t: t["turn"]), lambda n: n.isNotNull()))
    return in_order.select("conversation", "at", F.array_join(F.transform("list", lambda t: t["letter"]), "").alias("turns"),
                           F.size(numbers).alias("n_turns"), "lowest", "highest", "blank", "duplicate", "truncated")


def repair_conversations(table: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report with one row per conversation.

    Turns have ``conversation``, ``place`` (from 0), ``role`` and ``text``. Each
    conversation's turns lie in one partition, in this order. The report has
    ``conversation``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose roles
    don't follow one another), ``cost`` and ``audit``, the edits in order.
    """
    def filled(name: str) -> Column:
        return F.coalesce(F.col(f"`{name}`"), F.lit(" "))

    rows = table.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        filled(role).alias("role"), filled(text).alias("text"))
    rows = rows.repartitionByRange("conversation", "turn", "role", F.substring("text", 1, 32))
    rows = rows.sortWithinPartitions("conversation", "turn", "role", "text")
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "turns")
    parts = stored(_parts(rows), "parts")

    # a conversation in several parts lies on a border between partitions, so there are few
    cut = parts.groupBy("conversation").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conversation").alias("of"))
    pieces = parts.join(cut, F.col("conversation").eqNullSafe(F.col("of")), "left_semi").select("conversation", F.struct(
        "at", part_costs("turns").alias("costs"), F.substring("turns", 1, 1).alias("first"), F.substring("turns", -1, 1).alias("last"),
        "lowest", "highest").alias("part"))
    joints = pieces.groupBy("conversation").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        F.inline(join_parts("parts"))).withColumnRenamed("illegal", "illegal_joint")
    solved = parts.join(F.broadcast(joints), "at", "left")
    start = F.when(F.col("start").isNull(), NOTHING).otherwise(F.col("start"))
    solved = stored(solved.withColumn("s", solve_part("turns", start, F.col("end"))).select(
        "conversation", "at", "blank", "duplicate", "truncated", "lowest", "highest",
        (F.col("n_turns") - F.coalesce("same_turn", F.lit(0))).alias("n_turns"),
        (F.col("s.illegal") + F.coalesce("illegal_joint", F.lit(0))).alias("illegal"), "s.cost", "s.edits",
        F.coalesce("begins", F.lit(1)).alias("begins")), "edits")
    report = solved.groupBy("conversation").agg(
        F.coalesce(F.max("highest") - F.min("lowest") + 1 - F.sum("n_turns"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "edits"))), lambda p: p["edits"]), "").alias("audit"))
    edits_first = solved.select("conversation", "at", "begins", "edits", F.lit(None).cast("string").alias("role"),
                                F.lit(None).cast("string").alias("text"))
    both = edits_first.unionByName(rows.select("conversation", "at", "role", "text"), allowMissingColumns=True)
    both = both.repartition("conversation").sortWithinPartitions("conversation", "at", F.col("edits").isNull())
    kind = rows.schema["conversation"].dataType.simpleString()
    repaired = both.select("conversation", "begins", "edits", "role", "text").mapInArrow(
        apply_edits, f"conversation {kind}, place long, role string, text string")
    return repaired, report


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's repaired turns, as lines ``role:text``.

    The digest is taken turn by turn, so a long conversation needs no memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        talk, state = None, None
        for batch in batches:
            done: list[tuple] = []
            for conversation, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if state:
                        done.append((talk, state.hexdigest()))
                    talk, state = conversation, sha256()
                state.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield result(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if state:
            yield result([(talk, state.hexdigest())], kind)

    def result(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                          names=["conversation", "sha256"])

    kind = turns.schema["conversation"].dataType.simpleString()
    return turns.mapInArrow(digest, f"conversation {kind}, sha256 string")
