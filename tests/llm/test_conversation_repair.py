"""Repaired conversations against a plain version that tries all edits. All turns are made up for the test."""

import heapq
import random
import re

from clinicscope.llm import conversation_repair as repair

RIGHT = re.compile("(s?(ua)+)?")


def faults(turns):
    """First fault of each (role, text)."""
    out = []
    for i, (role, text) in enumerate(turns):
        body = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in turns[:i] else "truncated" if body[-1] not in ".!?" else "")
    return out


def plain(turns):
    """(cost, audit, repaired turns) of the cheapest edits: a search in order of cost and audit."""
    wrong = faults(turns)
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, i, kept = heapq.heappop(heap)
        roles = "".join(r[:1] or "-" for r, _ in kept)
        if i == len(turns) and RIGHT.fullmatch(roles):
            return cost, audit, list(kept)
        if (i, roles) in done or not any(RIGHT.fullmatch(roles + rest) for rest in ("", "a", "ua")) or len(roles) > 2 * len(turns) + 2:
            continue
        done.add((i, roles))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, (*kept, (role, ""))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, kept))
            if wrong[i] in ("", "truncated"):
                stays = cost + (wrong[i] == "truncated")
                heapq.heappush(heap, (stays, audit + "K", i + 1, (*kept, turns[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (stays + 2, audit + "R", i + 1, (*kept, (role, turns[i][1]))))
    raise AssertionError


def expected(rows):
    talks = {}
    for conv, turn, role, text in rows:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in talks.items():
        turns.sort()
        numbers = {n for known, n, *_ in turns if known}
        said = [t[2:] for t in turns]
        wrong = faults(said)
        cost, audit, kept = plain(said)
        illegal = sum((a[:1] + b[:1]) not in ("su", "ua", "au") for (a, _), (b, _) in zip(said, said[1:]))
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, wrong.count("blank"), wrong.count("duplicate"),
                     wrong.count("truncated"), illegal, cost, audit, kept)
    return out


def found(table):
    turns, report = repair.repair_conversations(table, "conv id")
    kept = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        kept.setdefault(r.conversation, []).append((r.role, r.text))
    return {r.conversation: (*r[1:], kept.get(r.conversation, [])) for r in report.collect()}


def made_up(rng, convs, most):
    rows = []
    for conv in convs:
        for turn in range(rng.randint(1, most)):
            role = rng.choice(["user", "assistant"] * 3 + ["system", None, "tool", "", "u2"])
            text = rng.choice(["Yes.", "No!", "So?", "and then", "", " \n", None, *(f"{rng.random()}." for _ in range(8))])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 1, None]), role, text, "own"))
    return rows


SCHEMA = "`conv id` long, turn long, role string, text string, conversation string"


def test_repairs_match_a_plain_search(spark):
    rows = made_up(random.Random(3), [*range(120), None], 9)
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(3)) == expected([r[:4] for r in rows])


def test_a_conversation_in_several_partitions(spark):
    rows = made_up(random.Random(8), [7] * 6 + [8, 9], 14)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that 8 partitions share few turns
    try:
        assert found(spark.createDataFrame(rows, SCHEMA)) == expected([r[:4] for r in rows])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_halves_give_the_same_edits_as_the_search():
    rng = random.Random(5)
    for _ in range(300):
        turns = "".join(rng.choice("ABCDEFGHIJ") for _ in range(rng.randint(0, 7)))
        roles = ["tool", "system", "user", "assistant"]
        said = [(roles[k % 4], [f"{i}.", f"{i}", ""][k // 4]) for i, k in enumerate(map(repair.LETTERS.index, turns))]
        assert repair.cheapest_edits(turns) == plain(said)[1], turns


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"{i}.", "x") for i in range(20_000)]
    (result,) = found(spark.createDataFrame(rows, SCHEMA)).values()
    assert result[:7] == (0, 0, 0, 0, 0, 4, "I" + "K" * 20_000 + "I") and len(result[7]) == 20_002
    assert found(spark.createDataFrame([], SCHEMA)) == {}
