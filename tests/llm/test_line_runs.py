"""Removed line runs against a plain version that compares all runs."""

import random

from clinicscope.llm import line_runs


def plain(docs, min_lines, min_chars):
    split = {i: [] if text is None else text.split("\n") for i, text, _ in sorted(docs, key=lambda d: d[0])}
    first, gone = {}, {i: set() for i in split}
    for i, lines in split.items():
        for k in range(len(lines)):
            for n in range(1, min(min_lines, len(lines) - k) + 1):
                run = tuple(lines[k:k + n])
                if n == min_lines or sum(len(x.strip(" ")) for x in run) >= min_chars:
                    at = first.setdefault(run, (i, k))
                    if at[0] < i or at[1] + n <= k:
                        gone[i].update(range(k, k + n))
    return {i: (text if not gone[i] else "\n".join(x for k, x in enumerate(split[i]) if k not in gone[i]), len(gone[i]))
            for i, text, _ in docs}


def removed(table, *limits):
    return {r.doc_id: (r.text, r.lines.n_removed) for r in line_runs.remove_repeated_runs(table, *limits).collect()}


def test_runs_match_a_plain_version(spark):
    rng = random.Random(6)
    docs = [(i, "\n".join(rng.choice(["a", "b", "c", "", "long line", "é"]) for _ in range(rng.randint(0, 14))), "own") for i in range(150)]
    docs += [(200, None, None), (201, "", "own"), (202, docs[0][1], "own"), (203, "z\n" * 5000, "own"), (204, "z\n" * 5000, "own")]
    docs += [(300 + i, "\n".join(rng.choice([f"{k}", f" line {k} ", f"a longer line {k}"]) for k in rng.choices(range(40), k=12)), "own")
             for i in range(60)]
    table = spark.createDataFrame(docs, "doc_id long, text string, id string")
    for limits in ((1, 20), (2, 20), (3, 1000), (3, 20), (3, 9), (5, 12)):
        assert removed(table, *limits) == plain(docs, *limits)


def test_a_lone_long_line_goes_and_a_short_one_stays(spark):
    notice = "Licensed under the Apache License, Version 2.0."
    docs = [(1, f"one\n{notice}\n}}\ntwo"), (2, f"three\n{notice}\nfour\n}}")]
    assert removed(spark.createDataFrame(docs, "doc_id long, text string")) == {1: (docs[0][1], 0), 2: ("three\nfour\n}", 1)}


def test_copies_inside_one_document(spark):
    docs = [(1, "a\nb\nc\nx\na\nb\nc\ny"), (2, "z\nz\nz\nz\nz"), (3, "q\n" * 6 + "end")]
    assert removed(spark.createDataFrame(docs, "doc_id long, text string")) == {
        1: ("a\nb\nc\nx\ny", 3), 2: (docs[1][1], 0), 3: ("q\nq\nq\nend", 3)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert line_runs.remove_repeated_runs(empty).collect() == []
