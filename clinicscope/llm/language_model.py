"""Text quality by perplexity under a Kneser-Ney model of the words of trusted text.

The model predicts each word from the one before it, with interpolated modified
Kneser-Ney smoothing. Every trusted document is counted, and the counts of word
pairs stay a table that Spark splits by pair, however large it gets. Four parts
of limited size are broadcast: the words seen most often, the most frequent
pairs, a filter that rules out most pairs never seen, and a model of spelling.
Documents look up all other pairs in the table, so no frequent pair gathers in one task.

Words outside the vocabulary are one class, and are spelled out by a model that
predicts each character from the three before it. Its characters are the 47 most
frequent ones and one class for all others.

Half of the trusted documents train the model. A document is kept when its
perplexity per character is at most ``MARGIN`` times the ``QUANTILE`` of the other half's in its
language (of the whole half where the language has none). Null texts and those of under ``MIN_SCORED``
characters are kept, as their scores say little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clinicscope.session import stored

ORDER, CLASSES = 4, 48
QUANTILE, MARGIN = 0.995, 1.1
MIN_SCORED = 50  # shorter texts have chance scores
VOCABULARY = 1 << 17  # words; number 0 is any other word
LONGEST_WORD = 40  # characters; longer ones are always spelled out
COMMON_PAIRS = 1 << 20  # at most
FILTER_BITS = 27  # 16 MB
BLOCK_BYTES = 1 << 20
BROADCAST_ROWS = 4_000_000  # ids, 8 bytes each


def _blocks(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Consecutive texts in blocks of limited size, and their lengths."""
    texts = pc.fill_null(texts, "")
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(lengths) // BLOCK_BYTES
    for lo in np.flatnonzero(np.diff(part, prepend=-1)):
        hi = lo + int(np.searchsorted(part[lo:], part[lo], "right"))
        yield texts[int(lo):hi], lengths[lo:hi]


def _characters(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of consecutive texts, and where each text begins and ends."""
    for block, lengths in _blocks(texts):
        text = "".join(block.to_pylist())
        yield np.frombuffer(text.encode("utf-32-le"), np.uint32), np.concatenate([[0], np.cumsum(lengths)])


def _grams(points: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of every ORDER characters in a row, and which lie within one text."""
    c = classes[np.minimum(points, len(classes) - 1)]
    n = max(0, len(c) - ORDER + 1)
    gram = np.zeros(n, np.int32)
    for k in range(ORDER):
        gram = gram * CLASSES + c[k:k + n]
    inside = np.ones(len(c) + ORDER, bool)
    for k in range(1, ORDER):
        inside[np.maximum(offsets[1:] - k, 0)] = False
    return gram, inside[:n]


def character_classes(docs: DataFrame) -> np.ndarray:
    """Class of each code point below 65,536; class 0 has all rare ones."""
    def count(batches):
        total = np.zeros(65536, np.int64)
        for batch in batches:
            for points, _ in _characters(batch.column(0)):
                total += np.bincount(np.minimum(points, 65535), minlength=65536)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["item", "n"])

    top = docs.mapInArrow(count, "item long, n long").where("item < 65535").groupBy("item").agg(F.sum("n").alias("n")).orderBy(
        F.col("n").desc(), "item").limit(CLASSES - 1).collect()
    classes = np.zeros(65536, np.int32)
    for k, r in enumerate(top, 1):
        classes[r["item"]] = k
    return classes


def count_grams(docs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each run of ORDER characters occurs in the texts (the only column)."""
    def count(batches):
        total = np.zeros(CLASSES ** ORDER, np.int64)
        for batch in batches:
            for points, offsets in _characters(batch.column(0)):
                gram, inside = _grams(points, offsets, classes)
                total += np.bincount(gram[inside], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["item", "n"])

    counts = np.zeros(CLASSES ** ORDER, np.int64)
    # at most CLASSES ** ORDER rows
    table = docs.mapInArrow(count, "item long, n long").groupBy("item").agg(F.sum("n").alias("n")).toArrow()
    counts[table["item"].to_numpy()] = table["n"].to_numpy()
    return counts


def _discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    n = [max(1, k) for k in n]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, *(k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3))], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


def _smoothed(c: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Probabilities by the counts ``c``, mixed with those of the shorter context, ``p``."""
    taken = _discounts([int((c == k).sum()) for k in range(1, 5)])[np.minimum(c, 3)]
    seen = c.sum(axis=-1, keepdims=True)
    return np.where(seen > 0, (c - taken + taken.sum(axis=-1, keepdims=True) * p) / np.maximum(seen, 1), p)


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Probability of the last character of each run given the others."""
    levels = [counts.reshape((CLASSES,) * ORDER)]
    while levels[-1].ndim > 1:  # shorter runs count the different characters before them
        levels.append((levels[-1] > 0).sum(axis=0))
    p = np.full(CLASSES, 1 / CLASSES)
    for c in reversed(levels):
        p = _smoothed(c, p)
    return p


def perplexity_of(spark, classes: np.ndarray, probabilities: np.ndarray):
    """A function of a text column: (characters scored, perplexity)."""
    shared = spark.sparkContext.broadcast((classes, -np.log2(probabilities.ravel()).astype(np.float32)))

    @F.arrow_udf(StructType([StructField("scored", LongType()), StructField("perplexity", DoubleType())]))
    def score(texts: pa.Array) -> pa.Array:
        classes, bits = shared.value
        scored, total = [np.zeros(0, np.int64)], [np.zeros(0)]
        for points, offsets in _characters(texts):
            gram, inside = _grams(points, offsets, classes)
            sums = np.concatenate([[0], np.cumsum(np.where(inside, bits[gram], 0), dtype=np.float64), np.zeros(ORDER)])
            scored.append(np.maximum(np.diff(offsets) - ORDER + 1, 0))
            total.append(np.where(scored[-1] > 0, sums[offsets[:-1] + scored[-1]] - sums[np.minimum(offsets[:-1], len(gram))], 0))
        n, bits_sum = np.concatenate(scored), np.concatenate(total)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(2 ** (bits_sum / np.maximum(n, 1)), mask=n == 0)], names=["scored", "perplexity"])

    return score


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words and single marks of a block of texts, and where each text begins and ends."""
    apart = pc.replace_substring_regex(texts, r"([^\pL\pM\pN_\s])", r" \1 ")
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(apart))
    return words.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)])


def _pairs(words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each word, of each two words in a row, and which pairs lie within one text."""
    w = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    inside = np.ones(len(w) + 1, bool)
    inside[offsets[1:] - 1] = False
    return w, w[:-1] * VOCABULARY + w[1:], inside[:max(0, len(w) - 1)]


def frequent_words(docs: DataFrame) -> pa.Array:
    """The most frequent words of the texts (the only column). Those seen once show how often new words come."""
    def count(batches):
        for batch in batches:
            for block, _ in _blocks(batch.column(0)):
                found = pc.value_counts(_words(block)[0])
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], names=["word", "n"])

    top = docs.mapInArrow(count, "word string, n long").where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(
        F.sum("n").alias("n")).where("n > 1").orderBy(F.col("n").desc(), "word").limit(VOCABULARY - 1)
    return top.select("word").toArrow()["word"].combine_chunks()  # under VOCABULARY short words


def count_pairs(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """How often each two words follow each other in the texts (the only column): ``before``, ``word``, ``n``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        for batch in batches:
            for block, _ in _blocks(batch.column(0)):
                _, pair, inside = _pairs(*_words(block), shared.value)
                found, n = np.unique(pair[inside], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["pair", "n"])

    counts = docs.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counts.select(F.floor(F.col("pair") / VOCABULARY).alias("before"), (F.col("pair") % VOCABULARY).alias("word"), "n")


def smooth_pairs(counts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Kneser-Ney model of word pairs, in bits: a word w after v costs ``after[v] + own[w]``,
    and the pairs seen in the counts cost ``gain`` less (a table of ``pair``, ``gain``, ``n``).

    ``words`` is the number of words, the class of other words included."""
    steps = counts.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()
    discount = _discounts(list(steps))
    off = F.when(F.col("n") == 1, float(discount[1])).when(F.col("n") == 2, float(discount[2])).otherwise(float(discount[3]))
    # one row for each word of the vocabulary
    contexts = counts.groupBy("before").agg(F.sum("n").alias("n"), F.sum(off).alias("taken")).toArrow()
    endings = counts.groupBy("word").agg(F.count("*").alias("n")).toArrow()
    different = np.zeros(words, np.int64)
    different[endings["word"].to_numpy()] = endings["n"].to_numpy()
    own = -np.log2(_smoothed(different, np.full(words, 1 / words)))
    after, total = np.zeros(words), np.ones(words)
    total[contexts["before"].to_numpy()] = contexts["n"].to_numpy()
    after[contexts["before"].to_numpy()] = -np.log2(contexts["taken"].to_numpy() / contexts["n"].to_numpy())
    shared = counts.sparkSession.sparkContext.broadcast((after, own, total))

    def gains(batches):
        after, own, total = shared.value
        for batch in batches:
            v, w, n = (batch.column(k).to_numpy() for k in range(3))
            unseen = 2 ** -(after[v] + own[w])
            gain = np.log2(((n - discount[np.minimum(n, 3)]) / total[v] + unseen) / unseen)
            yield pa.RecordBatch.from_arrays([pa.array(v * VOCABULARY + w), pa.array(gain.astype(np.float32)), pa.array(n)], names=["pair", "gain", "n"])

    return after, own, counts.select("before", "word", "n").mapInArrow(gains, "pair long, gain float, n long")


def common_pairs(gains: DataFrame) -> pa.Table:
    """``pair`` and ``gain`` of those seen most often, ``COMMON_PAIRS`` at most."""
    least, total = np.iinfo(np.int64).max, 0
    # how many pairs have each count: far fewer rows than pairs, as high counts are rare
    for r in gains.groupBy("n").count().orderBy(F.col("n").desc()).toLocalIterator():
        total += r["count"]
        if total > COMMON_PAIRS:
            break
        least = r["n"]
    return gains.where(F.col("n") >= int(least)).select("pair", "gain").toArrow()


def _filter_places(pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bit of each pair in the filter, as a number of 64 bits and the place in it."""
    place = (pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)
    return (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)


def pair_filter(gains: DataFrame) -> np.ndarray:
    """Bits that are set for every pair of the table, and for few others."""
    def places(batches):
        for batch in batches:
            at, place = _filter_places(batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array((np.uint64(1) << place).view(np.int64))], names=["at", "bits"])

    table = gains.select("pair").mapInArrow(places, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy()
    return bits.view(np.uint64)


def word_costs(spark, vocabulary: pa.Array, after: np.ndarray, own: np.ndarray, common: pa.Table, seen: np.ndarray):
    """A function of a text column: number of characters ``scored`` (all words but the first, and a
    space before each), their ``bits`` but for the gains of the pairs that aren't ``common``, those
    ``other`` pairs that the filter ``seen`` lets pass, and the ``unknown`` words."""
    order = np.argsort(common["pair"].to_numpy())
    # the last entry is above all pairs, so that every search ends at an entry
    pairs = np.append(common["pair"].to_numpy()[order], np.iinfo(np.int64).max)
    shared = spark.sparkContext.broadcast((vocabulary, after, own, pairs, np.append(common["gain"].to_numpy()[order], 0), seen))

    @F.arrow_udf("scored long, bits double, other array<long>, unknown string")
    def cost(texts: pa.Array) -> pa.Array:
        vocabulary, after, own, pairs, gains, seen = shared.value
        parts = []
        for block, _ in _blocks(texts):
            words, offsets = _words(block)
            w, pair, inside = _pairs(words, offsets, vocabulary)
            at = np.searchsorted(pairs, pair)
            known = pairs[at] == pair
            word, place = _filter_places(pair)
            other = inside & ~known & ((seen[word] >> place) & np.uint64(1)).astype(bool)
            bits = np.where(inside, after[w[:-1]] + own[w[1:]] - np.where(known, gains[at], 0), 0)
            sizes = np.where(inside, pc.utf8_length(words).to_numpy(zero_copy_only=False)[1:] + 1, 0)

            def total(values):
                sums = np.concatenate([[0], np.cumsum(values)])
                return pa.array(sums[offsets[1:] - 1] - sums[offsets[:-1]])

            def of_texts(values, chosen):
                """A list for each text, with those of its values that are chosen."""
                bounds = np.concatenate([[0], np.cumsum(chosen)])[np.minimum(offsets, len(chosen))]
                return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values.filter(pa.array(chosen)))

            first = np.zeros(len(w), bool)
            first[offsets[:-1]] = True  # has no word before it, so isn't scored
            parts.append(pa.StructArray.from_arrays(
                [total(sizes), total(bits), of_texts(pa.array(pair), other),
                 pc.binary_join(of_texts(words, (w == 0) & ~first), " ")], names=["scored", "bits", "other", "unknown"]))
        return pa.concat_arrays(parts)

    return cost


def word_perplexity(rows: DataFrame, training: DataFrame) -> DataFrame:
    """``id``, ``language``, ``scored`` and ``perplexity`` of the ``text`` of each row, under a model
    of the ``training`` texts (the only column)."""
    spark = rows.sparkSession
    classes = character_classes(training)
    spelling = perplexity_of(spark, classes, kneser_ney(count_grams(training, classes)))
    vocabulary = frequent_words(training)
    after, own, gains = smooth_pairs(stored(count_pairs(training, vocabulary), "pairs"), len(vocabulary) + 1)
    cost = word_costs(spark, vocabulary, after, own, common_pairs(gains), pair_filter(gains))
    spelled = F.coalesce(F.col("s.scored") * F.log2("s.perplexity"), F.lit(0.0))
    # ids may repeat, so each row gets a number of its own
    costs = stored(rows.select("id", "language", cost("text").alias("c")).select("id", "language", "c.*").withColumn("s", spelling("unknown")).select(
        F.monotonically_increasing_id().alias("row"), "id", "language", "scored", (F.col("bits") + spelled).alias("bits"), "other"), "costs")
    gained = costs.select("row", F.explode("other").alias("pair")).join(gains.select("pair", "gain"), "pair").groupBy("row").agg(F.sum("gain").alias("gained"))
    bits = F.col("bits") - F.coalesce("gained", F.lit(0.0))
    return stored(costs.drop("other").join(gained, "row", "left").select(
        "id", "language", "scored", F.when(F.col("scored") > 0, F.pow(F.lit(2.0), bits / F.col("scored"))).alias("perplexity")), "scores")


def judge_perplexity(docs: DataFrame, trusted: DataFrame, text: str = "text", id_column: str = "doc_id", language: str = "lang") -> DataFrame:
    """One row per document: its id and language, ``scored`` (characters), ``perplexity``,
    ``threshold`` and ``kept``. ``trusted`` has the ids of trusted documents."""
    ids = stored(trusted.select(F.col(f"`{id_column}`").alias("id")).distinct(), "trusted")
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{language}`").alias("language"), F.col(f"`{text}`").alias("text"))
    # one half of the trusted text trains the model, the other shows what unseen good text scores
    learns = F.xxhash64("id") % 2 == 0
    training = rows.where(learns).join(ids, "id", "left_semi").select("text")
    scores = word_perplexity(rows, training)
    good = scores.where(~learns).join(ids, "id", "left_semi").where(F.col("scored") >= MIN_SCORED)
    limit = F.percentile_approx("perplexity", F.lit(QUANTILE), F.lit(10_000))
    by_language = good.groupBy(F.col("language").alias("of")).agg(limit.alias("own"))
    threshold = F.coalesce("own", "overall") * MARGIN
    return (scores.join(by_language, F.col("language").eqNullSafe(F.col("of")), "left").crossJoin(F.broadcast(good.agg(limit.alias("overall"))))
            .select(F.col("id").alias(id_column), F.col("language").alias(language), "scored", "perplexity", threshold.alias("threshold"),
                    ((F.col("scored") < MIN_SCORED) | F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("kept")))
