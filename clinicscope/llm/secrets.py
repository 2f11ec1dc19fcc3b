"""Secrets in documents: known formats, and tokens that look random.

Three patterns find assigned secrets ("token = ..."), cloud access keys and long
hexadecimal strings. On top, a battery of randomness tests looks at every other
long token. Its alphabet (hexadecimal, base32 or base64) is inferred from its
characters. Under the hypothesis that each character was drawn at random from that
alphabet, three tests give p-values: chi-squared for even use of the alphabet,
the number of runs above and below its middle, and the correlation of
neighbours. Words and names fail them. The Benjamini-Hochberg procedure, applied
separately to each alphabet and length class, decides which tokens are rejected
as not random; those that pass are reported.

Everything runs on DataFrame functions; the text is read once. Null texts count
as empty. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicscope.session import stored

# kind: pattern, group to measure, its least length. A shorter match is dropped,
# and the search goes on behind it.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
# A pattern that every text with a long enough match has; it spares the others the full search.
HINTS = {"hex": r"[0-9a-f]{32}", "random": r"[A-Za-z0-9+/_-]{24}"}
TOKEN = r"[A-Za-z0-9+/_-]{24,}"
KINDS = [*PATTERNS, "random"]
ALPHABETS = {
    "0123456789abcdef": r"^([0-9a-f]+|[0-9A-F]+)$",
    "abcdefghijklmnopqrstuvwxyz234567": r"^([a-z2-7]+|[A-Z2-7]+)$",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/": r"",
}
REJECT_RATE = 0.05


def find_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Array of (start, kind's index, end, matched group) of all matches."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    span = "array<struct<start:int,kind:int,end:int,value:string>>"

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(done["spans"], F.array(one)))
                        .otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(HINTS.get(kind, pattern)), spans).otherwise(F.array().cast(span))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution (a logistic approximation)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(700.0))))


def randomness(token: Column) -> Column:
    """(alphabet's size, p-value) of a token under "drawn at random from its alphabet"."""
    out = None
    for alphabet, pattern in reversed(ALPHABETS.items()):
        k = len(alphabet)
        plain = F.lower(token) if k < 64 else F.translate(token, "-_", "+/")
        codes = F.transform(F.split(plain, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
        n = F.length(token).cast("double")
        squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(codes, lambda x: x == c)), F.lit(2)))
        even = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] < k // 2) != (p["b"] < k // 2)))
        runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, spread = (k - 1) / 2, (k * k - 1) / 12
        serial = F.abs(F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))) / (spread * F.sqrt(n - 1))
        p = F.least(F.lit(1.0), 3 * F.least(_tail(even), 2 * _tail(runs), 2 * _tail(serial)))
        result = F.struct(F.lit(k).alias("alphabet"), p.alias("p"))
        out = result if out is None else F.when(token.rlike(pattern), result).otherwise(out)
    return out


def rejection_limits(tests: DataFrame) -> DataFrame:
    """Benjamini-Hochberg limits: one row per (alphabet, length_class) in which
    tokens are rejected, with the largest rejected ``step``.

    p-values count in steps of a tenth of a decade, 0 (p near 1) to 200, so the
    procedure works on a small table of counts however many tokens there are.
    """
    steps = tests.groupBy("alphabet", "length_class", "step").count()
    by_class = Window.partitionBy("alphabet", "length_class")
    upto = F.sum("count").over(by_class.orderBy(F.col("step").desc()))
    share = steps.select("*", upto.alias("upto"), F.sum("count").over(by_class).alias("all"))
    passed = F.pow(F.lit(10.0), -F.col("step") / 10) <= REJECT_RATE * F.col("upto") / F.col("all")
    return share.where(passed).groupBy("alphabet", "length_class").agg(F.min("step").alias("limit"))


def _place(span: Column) -> Column:
    return F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))


def find_secrets(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``base`` and ``spans`` (arrays of start,
    kind and end, in text order). ``base`` has what the patterns find, and
    ``spans`` also the tokens that pass the randomness tests. The secrets
    themselves are neither returned nor written anywhere.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    base = F.array_sort(F.concat(*[find_spans(body, kind, *how) for kind, how in PATTERNS.items()]))
    found = docs.select(F.col(f"`{id_column}`"), base.alias("base"), find_spans(body, "random", TOKEN).alias("tokens"))
    new = F.filter("tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    tested = F.transform(new, lambda t: F.struct(t.alias("span"), randomness(t["value"]).alias("test")))
    # written once: only ids and places are kept of the text
    found = stored(found.select(f"`{id_column}`", F.transform("base", _place).alias("base"), tested.alias("tokens")).select(
        f"`{id_column}`", "base", F.transform("tokens", lambda t: F.struct(
            _place(t["span"]).alias("span"), t["test"]["alphabet"].alias("alphabet"),
            F.floor(F.log2(t["span"]["end"] - t["span"]["start"])).cast("int").alias("length_class"),
            F.least(F.lit(200), F.floor(-10 * F.log10(F.greatest(t["test"]["p"], F.lit(1e-30))))).cast("int").alias("step"))).alias("tokens")), "tokens")
    limits = rejection_limits(found.select(F.inline("tokens")))
    # at most three alphabets and 31 length classes
    limits = limits.agg(F.map_from_entries(F.collect_list(F.struct(F.struct("alphabet", "length_class"), "limit"))).alias("limits"))
    random = F.filter("tokens", lambda t: t["step"] < F.coalesce(
        F.try_element_at("limits", F.struct(t["alphabet"].alias("alphabet"), t["length_class"].alias("length_class"))), F.lit(1000)))
    return found.crossJoin(F.broadcast(limits)).select(
        f"`{id_column}`", "base", F.array_sort(F.concat("base", F.transform(random, lambda t: t["span"]))).alias("spans"))


def spans_text(spans: Column | str) -> Column:
    """kind:start:end of every span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
