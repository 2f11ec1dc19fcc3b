"""Customer records that belong to one person.

Each clinic keeps its own customer records, so somebody who moves to another clinic looks
like one customer who lapsed and another who is new. ``link_records`` finds such records and
``by_person`` puts one customer key on a person's sales lines.

1. **Candidates.** Two records are compared when they follow one another in time under one
   name (case, accents and word order aside), or as payers for one animal. Every record
   meets at most ``NEIGHBOURS`` later ones of its name, so no group is compared all with all.
2. **Weights.** A pair either belongs to one person or doesn't. Expectation-maximisation
   estimates how often one person's records agree in name, animal and time. How often
   strangers' records do is counted: on pairs drawn by hash for time and similar names, and
   for equal names from how frequent each word of the name is. So a rare name weighs more
   than a common one, and a name alone never proves anything that chance explains as well.
3. **Persons** are the connected components of all pairs that are one person's with a
   probability of at least ``certainty``.

A name that ``COMMON`` or more people are expected to share by chance can't reach that
probability without a shared animal, which the other way of pairing finds. So such names form
no candidates, and no group of one name grows beyond the square root of ``COMMON`` times all
records. An animal with more than ``MOST_PAYERS`` payers is a placeholder, not an animal.

A customer key with several rows has all their names. Records without a name are linked by
nothing. Null and unknown keys in sales lines stay as they are.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicscope.operators.households import connected_components
from clinicscope.session import stored

NEIGHBOURS = 3
COMMON = 32
MOST_PAYERS = 50
ACCENTS = ("àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ", "aaaaaaceeeeiiiinoooooouuuuyy")

# levels of agreement; probabilities of one person's records before anything is learnt
NAME = {"same": 0.85, "similar": 0.1, "other": 0.05}
ANIMAL = {"shared": 0.5, "apart": 0.5}
TIME = {"at once": 0.1, "soon": 0.5, "in a year": 0.2, "later": 0.1, "unknown": 0.1}  # when the second follows the first
FEATURES = {"name": NAME, "animal": ANIMAL, "time": TIME}


def name_words(name: str | Column) -> Column:
    """The distinct words of a name, sorted: lower case, no accents, no punctuation."""
    plain = F.translate(F.lower(name), *ACCENTS)
    return F.array_sort(F.array_distinct(F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda word: word != "")))


def customer_records(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Customer keys with their names and first and last purchase, and
    (customer, animal) pairs with the day of their first line."""
    lines = tables["f_sales"].where("customer_tk is not null").join(
        tables["d_date"].select(F.col("date_tk").alias("invoice_date_tk"), F.to_date("date_field").alias("day")), "invoice_date_tk", "left")
    days = lines.groupBy("customer_tk").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    payers = lines.where("patient_tk is not null").groupBy("patient_tk", "customer_tk").agg(F.min("day").alias("since"))

    named = tables["d_customer"].where("customer_tk is not null").select("customer_tk", name_words("name").alias("words")).distinct()
    total = named.agg(F.count_distinct("customer_tk")).first()[0]
    names = named.where(F.size("words") > 0).groupBy("words").agg(F.count("*").alias("holders"))
    words = named.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    # So many other people have the name if words come together by chance. The holders of the
    # full name may all be one person, so they count as half a record of others with its words.
    share = (F.col("n") - F.col("holders") + 0.5) / max(total, 1)
    expected = names.select("words", "holders", F.explode("words").alias("word")).join(words, "word").groupBy("words").agg(
        (F.exp(F.sum(F.log(share))) * total).alias("expected"))
    records = named.join(expected, "words", "left").groupBy("customer_tk").agg(
        F.collect_list(F.when(F.size("words") > 0, F.struct(F.array_join("words", " ").alias("name"), "expected"))).alias("names"))
    return records.join(days, "customer_tk", "left"), payers


def _followers(rows: DataFrame, key: str, since: str, how_many: int) -> DataFrame:
    """Pairs (a, b) of customers that follow one another under one key."""
    order = Window.partitionBy(key).orderBy(F.col(since).asc_nulls_last(), "customer_tk")
    later = F.array(*[F.lead("customer_tk", k).over(order) for k in range(1, how_many + 1)])
    pairs = rows.withColumn("later", later).select(F.col("customer_tk").alias("a"), F.explode("later").alias("b")).where("a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def candidate_pairs(records: DataFrame, payers: DataFrame) -> DataFrame:
    """Distinct pairs (a, b), with ``animal`` "shared" or "apart"."""
    names = records.select("customer_tk", "first_day", F.inline("names")).where(F.col("expected") < COMMON)
    by_name = _followers(names, "name", "first_day", NEIGHBOURS)
    animals = payers.groupBy("patient_tk").count().where((F.col("count") > 1) & (F.col("count") <= MOST_PAYERS))
    by_animal = _followers(payers.join(animals, "patient_tk", "left_semi"), "patient_tk", "since", 1)
    both = by_name.withColumn("shared", F.lit(0)).unionByName(by_animal.withColumn("shared", F.lit(1)))
    return both.groupBy("a", "b").agg(F.when(F.max("shared") == 1, "shared").otherwise("apart").alias("animal"))


def compared(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """``pairs`` with the agreement in ``name`` and ``time``, and ``rarity``: the
    logarithm (base 2) of how many people are expected to have the common name."""
    for side in ("a", "b"):
        pairs = pairs.join(records.select(F.col("customer_tk").alias(side), F.struct("names", "first_day", "last_day").alias(f"of_{side}")), side)
    common = F.filter("of_a.names", lambda x: F.exists("of_b.names", lambda y: x["name"] == y["name"]))
    close = F.exists("of_a.names", lambda x: F.exists("of_b.names", lambda y: F.levenshtein(x["name"], y["name"]) <= 2))
    rarity = F.round(F.log2(F.array_min(F.transform(common, lambda x: x["expected"])))).cast("int")
    gap = F.datediff(F.greatest("of_a.first_day", "of_b.first_day"), F.least("of_a.last_day", "of_b.last_day"))
    known = F.col("of_a.first_day").isNotNull() & F.col("of_b.first_day").isNotNull()
    time = F.when(~known, "unknown").when(gap <= 0, "at once").when(gap <= 90, "soon").when(gap <= 365, "in a year").otherwise("later")
    return pairs.select(*[c for c in pairs.columns if not c.startswith("of_")], time.alias("time"), rarity.alias("rarity"),
                        F.when(F.size(common) > 0, "same").when(close, "similar").otherwise("other").alias("name"))


def strangers(records: DataFrame, total: int) -> DataFrame:
    """About half as many pairs as records, drawn by a hash of the keys."""
    drawn = records.select("customer_tk", F.pmod(F.xxhash64("customer_tk"), F.lit(max(1, total))).alias("draw"))
    a, b = drawn.withColumnRenamed("customer_tk", "a"), drawn.withColumnRenamed("customer_tk", "b")
    return a.join(b, "draw").where("a < b").select("a", "b")


def fit_weights(patterns: list[dict], by_chance: dict[str, dict[str, float]], total: int, rounds: int = 40) -> list[float]:
    """For each pattern of agreement (with its ``count`` of pairs), the
    probability that such a pair belongs to one person.

    ``by_chance`` has the share of strangers' pairs at each level. ``total`` is the number of
    records. One record in ten is taken to have a second one at first.
    """
    all_pairs = max(1.0, total * (total - 1) / 2)
    by_person = {feature: dict(levels) for feature, levels in FEATURES.items()}
    same_person, chances = total / 10, [0.0] * len(patterns)
    for _ in range(rounds):
        for k, p in enumerate(patterns):
            odds = math.log(max(same_person, 1e-9) / all_pairs)
            for feature in FEATURES:
                level = p[feature]
                strange = 2.0 ** p["rarity"] / total if level == "same" else by_chance[feature][level]
                odds += math.log(by_person[feature][level] / min(1.0, strange))
            chances[k] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        same_person = sum(c * p["count"] for c, p in zip(chances, patterns))
        for feature, start in FEATURES.items():  # what was assumed counts like ten pairs
            for level, share in start.items():
                seen = sum(c * p["count"] for c, p in zip(chances, patterns) if p[feature] == level)
                by_person[feature][level] = (seen + 10 * share) / (same_person + 10)
    return chances


def link_records(tables: Mapping[str, DataFrame], certainty: float = 0.9) -> DataFrame:
    """One row per customer key: ``person_tk`` (the smallest key of the same
    person), ``records`` (how many keys the person has), ``probability`` of the most certain link
    (null without one), and ``first_day`` and ``last_day`` of the key's own purchases."""
    records, payers = customer_records(tables)
    records = stored(records, "customer-records")
    total = records.count()
    pairs = stored(compared(candidate_pairs(records, payers), records), "customer-pairs")
    columns = [*FEATURES, "rarity"]
    # a handful of levels in each column, however many pairs
    patterns = [r.asDict() for r in pairs.groupBy(*columns).count().collect()]
    drawn = compared(strangers(records, total), records).groupBy("name", "time").count().collect()

    def share(feature: str, level: str) -> float:
        return (sum(r["count"] for r in drawn if r[feature] == level) + 0.5) / (sum(r["count"] for r in drawn) + 1)

    sharing = sum(p["count"] for p in patterns if p["animal"] == "shared")
    shared = (sharing + 0.5) / max(1.0, total * (total - 1) / 2)
    by_chance = {"name": {level: share("name", level) for level in NAME}, "time": {level: share("time", level) for level in TIME},
                 "animal": {"shared": min(0.5, shared), "apart": 1 - min(0.5, shared)}}
    chances = fit_weights(patterns, by_chance, total)
    links = [(p["name"], p["animal"], p["time"], p["rarity"], chance) for p, chance in zip(patterns, chances) if chance >= certainty]
    links = pairs.sparkSession.createDataFrame(links, "name string, animal string, time string, rarity int, probability double")
    same = [pairs[c].eqNullSafe(links[c]) for c in columns]
    linked = pairs.join(F.broadcast(links), same).select("a", "b", "probability")  # as few rows as there are patterns
    linked = stored(linked.select(F.col("a").alias("src"), F.col("b").alias("dst"), "probability").unionByName(
        linked.select(F.col("b").alias("src"), F.col("a").alias("dst"), "probability")), "customer-links")
    nodes = linked.groupBy(F.col("src").alias("node")).agg(F.max("probability").alias("probability"))
    persons = connected_components(nodes.select("node"), linked).join(nodes, "node")
    persons = persons.join(persons.groupBy("label").agg(F.count("*").alias("records")), "label")
    return records.join(persons, F.col("customer_tk") == F.col("node"), "left").select(
        "customer_tk", F.coalesce("label", "customer_tk").alias("person_tk"), F.coalesce("records", F.lit(1)).alias("records"),
        "probability", "first_day", "last_day")


def by_person(sales: DataFrame, persons: DataFrame) -> DataFrame:
    """Sales lines with each person's smallest key as ``customer_tk``."""
    changed = persons.where("person_tk != customer_tk").select(F.col("customer_tk").alias("of"), "person_tk")
    columns = [F.coalesce("person_tk", "customer_tk").alias(c) if c == "customer_tk" else F.col(c) for c in sales.columns]
    return sales.join(changed, F.col("customer_tk") == F.col("of"), "left").select(*columns)
