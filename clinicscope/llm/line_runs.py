"""Removal of line runs that repeat, in other documents or in the same one.

Each document is a sequence of lines, and documents follow one another by id. A
run is ``min_lines`` consecutive lines, or fewer that have ``min_chars`` characters
together, so a lone licence line counts and a lone bracket doesn't. The first copy
of a run stays and every later copy is deleted. A copy that overlaps the first one
isn't a copy of its own: of one line five times over, no run of three is deleted.
The first copy of every line stays in any case.

1. Only lines that occur twice or more can be part of a repeated run. Counting line
   hashes finds them, so all that follows sees only this part of the text.
2. Runs are named by the hashes of their lines. Longer repeated runs are unions of
   these, and so are runs whose first and last lines both belong to shorter runs
   that cover them; neither needs a name.
3. Partial aggregation finds the first copy of each name, however often it occurs.

Everything runs on DataFrame functions. Null texts have no lines and an empty text
has one. Names are 64-bit hashes. Blanks around a line don't count as characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeatable_runs(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Runs (id, at, length, name) of consecutive ``lines`` (id, at, name, chars)."""
    order = Window.partitionBy("id").orderBy("at")
    ahead = [F.struct("at", "name", "chars")] + [F.lead(F.struct("at", "name", "chars"), k).over(order) for k in range(1, min_lines)]
    lines = lines.select("id", *[line.alias(f"line{k}") for k, line in enumerate(ahead)])

    def long_enough(first: int, end: int):
        return sum((F.col(f"line{k}.chars") for k in range(first, end)), F.lit(0)) >= min_chars

    runs = []
    for n in range(1, min_lines + 1):
        unbroken = F.col(f"line{n - 1}.at") == F.col("line0.at") + n - 1
        wanted = unbroken if n == min_lines else unbroken & long_enough(0, n)
        if n > 1:
            wanted = wanted & ~(long_enough(0, n - 1) & long_enough(1, n))
        name = F.xxhash64(*[F.col(f"line{k}.name") for k in range(n)])
        runs.append(F.when(wanted, F.struct(F.lit(n).alias("length"), name.alias("name"))))
    return lines.select("id", F.col("line0.at").alias("at"), F.explode(F.array(*runs)).alias("run")).where(
        "run is not null").select("id", "at", "run.*")


def remove_repeated_runs(docs: DataFrame, min_lines: int = 3, min_chars: int = 20, text: str = "text",
                         id_column: str = "doc_id", output: str = "lines") -> DataFrame:
    """``docs`` without repeated runs in ``text``, and with a struct column
    ``output``: ``n_lines`` before and ``n_removed``. A column of that name is replaced.
    """
    lines = docs.select(F.col(f"`{id_column}`").alias("id"), F.posexplode(F.split(F.col(f"`{text}`"), "\n")).alias("at", "line"))
    lines = lines.select("id", "at", F.xxhash64("line").alias("name"), F.length(F.trim("line")).alias("chars"))
    repeated = lines.groupBy("name").count().where("count > 1")
    runs = repeatable_runs(lines.join(repeated, "name", "left_semi"), min_lines, min_chars)
    first = runs.groupBy("name").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = runs.join(first, "name").where("id > first.id or id = first.id and at >= first.at + length")
    covered = later.select("id", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("line")).groupBy(
        "id").agg(F.collect_set("line").alias("covered"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != output]).alias("doc"))
    own = F.split(F.col(f"doc.`{text}`"), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "covered")
    kept_text = F.when(F.col("covered").isNull(), F.col(f"doc.`{text}`")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(own, i)), "\n"))
    columns = [kept_text.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns if c != output]
    return rows.join(covered, F.col(f"doc.`{id_column}`") == F.col("id"), "left").select(
        *columns, F.struct(F.coalesce(F.size(own), F.lit(0)).cast("long").alias("n_lines"),
                           F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed")).alias(output))
