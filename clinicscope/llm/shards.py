"""Equal-sized shards by histogram sort.

Documents are ordered by a hash of their text, then of their id, so equal texts
lie side by side and every shard is a random sample of the corpus. The borders
between shards come from exact byte counts. Each round counts the bytes below 4,096
candidate borders inside every range that still holds a border, and narrows
that range, until each border is within ``tolerance`` of its place. Only then
do the documents move, once.

A group of equal texts stays in one shard unless the border can only meet the
tolerance inside the group. Null texts count as empty. Rows that share both
text and id have one key and stay together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicscope.session import stored

DIGITS = 3  # hexadecimal digits by which a round narrows a range


def _key(text: Column, doc_id: Column) -> Column:
    """32 hexadecimal digits: a hash of the text, then one of the id."""
    def digits(h: Column) -> Column:
        return F.lpad(F.hex(h), 16, "0")
    return F.lower(F.concat(digits(F.xxhash64(F.coalesce(text, F.lit("")))), digits(F.xxhash64(doc_id))))


def find_borders(keys: DataFrame, shards: int, tolerance: float = 0.01) -> list[str]:
    """Key prefixes at which the shards 1, 2, ... begin. ``keys`` has the columns key and size."""
    borders: dict[int, str] = {}
    open_ranges = {"": (0, list(range(1, shards)))}  # prefix: (bytes below it, borders inside)
    total = length = 0
    while open_ranges:
        inside = keys if not length else keys.where(F.substring("key", 1, length).isin(*open_ranges))
        length += DIGITS
        counted = sorted((r["p"], r["bytes"]) for r in inside.groupBy(F.substring("key", 1, length).alias("p"))
                         .agg(F.sum("size").alias("bytes")).collect())
        total = total or sum(b for _, b in counted)
        narrower: dict[str, tuple[int, list[int]]] = {}
        below = {p: start for p, (start, _) in open_ranges.items()}
        wanted = {p: list(ks) for p, (_, ks) in open_ranges.items()}
        for p, size in counted:
            parent = p[:length - DIGITS]
            start = below[parent]
            below[parent] = end = start + size
            while wanted[parent] and wanted[parent][0] * total / shards <= end:
                k = wanted[parent].pop(0)
                place = k * total / shards
                near = min(place - start, end - place)
                if near <= tolerance * total / shards or length >= 32:
                    borders[k] = p if place - start <= end - place else p + "g"  # "g" sorts after all digits
                else:
                    narrower.setdefault(p, (start, []))[1].append(k)
        open_ranges = narrower
    return [borders[k] for k in sorted(borders)]


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.01, text: str = "text",
                    id_column: str = "doc_id", output: str = "place") -> DataFrame:
    """``docs`` with a struct column ``output``: ``size`` (UTF-8 bytes and a line
    end), ``shard`` from 0, and ``slot``, the gapless position in the shard.

    Shard sizes are within about twice ``tolerance`` of each other, unless one
    document is larger than that. A column named ``output`` is replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != output]).alias("doc"),
                       _key(F.col(f"`{text}`"), F.col(f"`{id_column}`")).alias("key"),
                       (F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)) + 1).cast("long").alias("size"))
    keys = stored(rows.select("key", "size"), "keys")
    borders = find_borders(keys, shards, tolerance)
    shard = F.lit(0)
    for border in borders:
        shard = shard + (F.col("key") >= border).cast("int")
    # slots: rows are numbered inside 4,096 small ranges (by one digit of the text's
    # hash and two of the id's, so that equal texts are spread as well), each after
    # the rows of the shard's earlier ranges
    small = F.concat(F.substring("key", 1, 1), F.substring("key", 17, 2))
    ranges = (keys.groupBy(small.alias("of_range"), shard.alias("of_shard")).count()
              .withColumn("earlier", F.sum("count").over(Window.partitionBy("of_shard").orderBy("of_range")) - F.col("count")))
    placed = rows.withColumn("shard", shard).withColumn("range", small)
    slot = F.row_number().over(Window.partitionBy("range", "shard").orderBy("key"))
    return (placed.withColumn("nth", slot)
            .join(F.broadcast(ranges), (F.col("range") == F.col("of_range")) & (F.col("shard") == F.col("of_shard")))
            .select("doc.*", F.struct("size", "shard", (F.col("earlier") + F.col("nth") - 1).alias("slot")).alias(output)))
