"""Data-quality checks on the raw extract: orphan keys, repeated dimension
keys, repeated fact lines, load-rule violations, practice mismatches and
all-null columns.

Checks aggregate before they join: the fact table is first reduced to
distinct key values (or distinct full rows) with partial aggregation, and only
those reduced sets meet the dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicscope.operators.tables import non_null_counts
from clinicscope.operators.warehouse import FACT_COLUMNS
from clinicscope.session import stored

# Fact key column and dimension table of each link, in report order.
FACT_LINKS = [
    ("practice", "practice_tk", "d_practice", "practice_tk"),
    ("clinic", "clinic_tk", "d_clinic", "clinic_tk"),
    ("customer", "customer_tk", "d_customer", "customer_tk"),
    ("product", "product_tk", "d_product", "product_tk"),
    ("user", "user_tk", "d_user", "user_tk"),
    ("patient", "patient_tk", "d_patient", "patient_tk"),
    ("date", "invoice_date_tk", "d_date", "date_tk"),
]


def orphan_dimension_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null fact key values with no row in their dimension, with the
    number of lines carrying each.

    Each link reads one fact column and anti-joins it with the distinct keys
    of its dimension first, so only orphan lines go on to be counted. The
    planner broadcasts small dimensions (a map-side filter, no shuffle of the
    fact column); large ones become a sort-merge anti-join.
    """
    s = tables["f_sales"]
    parts = []
    for name, col, dim, key in FACT_LINKS:
        keys = tables[dim].select(F.col(key).cast("long").alias("_key")).where(F.col("_key").isNotNull()).distinct()
        vals = s.select(F.col(col).cast("long").alias("key_value")).where(F.col("key_value").isNotNull())
        orphans = vals.join(keys, vals.key_value == keys._key, "left_anti")
        parts.append(orphans.groupBy("key_value").agg(F.count(F.lit(1)).alias("n_lines")).select(
            F.lit(name).alias("dimension"), "key_value", "n_lines"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DIMENSION_TABLES = [
    ("d_customer", "customer_tk"), ("d_patient", "patient_tk"), ("d_product", "product_tk"),
    ("d_user", "user_tk"), ("d_clinic", "clinic_tk"), ("d_practice", "practice_tk"), ("d_date", "date_tk"),
]


def dimension_key_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Dimension keys present in two or more rows, with row and distinct-row counts."""
    parts = []
    for dim, key in DIMENSION_TABLES:
        d = tables[dim].where(F.col(key).isNotNull())
        rows = d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = rows.groupBy(F.col(key).cast("long").alias("key_value")).agg(
            F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        parts.append(per_key.where(F.col("n_rows") >= 2).select(
            F.lit(dim).alias("dimension"), "key_value", "n_rows", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _repeated_ids(sales: DataFrame, key: str) -> DataFrame:
    """Key values carried by two or more lines: a narrow (key, count) shuffle
    with partial aggregation, whatever the width of the lines."""
    return (sales.groupBy(key).agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
            .select(F.col(key).alias("_rk")))


def distinct_lines(sales: DataFrame, key: str = "sale_id") -> DataFrame:
    """Distinct full rows of ``sales`` (nulls equal to nulls), exact.

    Identical rows share ``key``, so only rows whose key occurs more than once
    can be copies. The hashes of those keys are found with a narrow shuffle and written
    to the shared work folder, so the planner knows their size before it joins: as long
    as they are few it broadcasts them, and no line with a key of its own is shuffled. The
    others are compared as whole rows.
    """
    hashed = F.xxhash64(sales[key])
    repeated = sales.select(hashed.alias("_rk")).groupBy("_rk").agg(F.count(F.lit(1)).alias("_k")).where("_k > 1").select("_rk")
    repeated = stored(repeated, "repeated-keys")
    unique = sales.join(repeated, hashed == repeated._rk, "left_anti")
    copies = sales.join(repeated, hashed == repeated._rk, "left_semi").dropDuplicates()
    return unique.unionByName(copies)


def sales_deduplicated(sales: DataFrame) -> DataFrame:
    """One row per distinct full fact line (nulls equal to nulls)."""
    return distinct_lines(sales)


def sales_line_validation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per fact line and load rule it breaks.

    Key rules are decided on distinct key values (unknown keys are few), which one
    pass gathers for all dimensions, and applied to every line, so each copy of a line
    reports its rules. Every
    copy after the first of an identical row also reports 'repeated_line';
    copies can only be among lines whose sale id repeats, so only those are
    compared as whole rows.
    """
    s = tables["f_sales"].select(*FACT_COLUMNS)
    links = [
        ("d_customer", "customer_tk", "customer_tk", "_cu"), ("d_product", "product_tk", "product_tk", "_pr"),
        ("d_clinic", "clinic_tk", "clinic_tk", "_cl"), ("d_patient", "patient_tk", "patient_tk", "_pa"),
        ("d_user", "user_tk", "user_tk", "_us"), ("d_date", "date_tk", "invoice_date_tk", "_dt"),
    ]

    def tagged(flag: str, column: str):
        return F.struct(F.lit(flag).alias("_flag"), F.col(column).cast("bigint").alias("_value"))

    used = s.select(F.inline(F.array(*[tagged(flag, col) for _, _, col, flag in links]))).where("_value is not null").distinct()
    known = reduce(DataFrame.union, [tables[dim].select(tagged(flag, key).alias("k")).select("k.*") for dim, key, _, flag in links])
    missing = stored(used.join(known, ["_flag", "_value"], "left_anti"), "unknown-keys")
    checked = s
    for _, _, col, flag in links:  # few keys, so the planner broadcasts them
        own = missing.where(F.col("_flag") == flag).select(F.col("_value").alias(flag), F.lit(True).alias(f"{flag}_missing"))
        checked = checked.join(own, F.col(col) == F.col(flag), "left")

    def unknown(c: str, flag: str):
        return F.coalesce(F.col(f"{flag}_missing"), F.lit(False))

    rules = [
        ("null_customer", F.col("customer_tk").isNull()),
        ("unknown_customer", unknown("customer_tk", "_cu")),
        ("unknown_product", unknown("product_tk", "_pr")),
        ("unknown_clinic", unknown("clinic_tk", "_cl")),
        ("unknown_patient", unknown("patient_tk", "_pa")),
        ("unknown_user", unknown("user_tk", "_us")),
        ("null_date", F.col("invoice_date_tk").isNull()),
        ("unknown_date", unknown("invoice_date_tk", "_dt")),
        ("null_amount", F.col("unit_sale").isNull()),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    per_rule = checked.select("sale_id", F.explode(broken).alias("reason"))
    # every copy after the first of an identical row: only lines whose sale id
    # repeats can be copies, so only those are grouped as whole rows
    repeated = _repeated_ids(s, "sale_id")
    candidates = s.join(repeated, s.sale_id.eqNullSafe(repeated._rk), "left_semi")
    copies = candidates.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    extra = copies.select("sale_id", F.explode(F.sequence(F.lit(2), F.col("_n").cast("int"))).alias("_i")).select(
        "sale_id", F.lit("repeated_line").alias("reason"))
    return per_rule.unionByName(extra)


def practice_mismatch_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Lines whose own practice differs from their clinic's practice (or
    exactly one is null), with both practice names."""
    s = tables["f_sales"].select("sale_id", "clinic_tk", "practice_tk")
    clinic = tables["d_clinic"].select(F.col("clinic_tk").alias("_c"), F.col("practice_tk").alias("clinic_practice_tk"))
    j = s.join(clinic, s.clinic_tk == clinic._c, "inner").where(
        ~F.col("practice_tk").eqNullSafe(F.col("clinic_practice_tk")))
    p = tables["d_practice"].select("practice_tk", "practice_name")
    lp = p.select(F.col("practice_tk").alias("_lp"), F.col("practice_name").alias("line_practice_name"))
    cp = p.select(F.col("practice_tk").alias("_cp"), F.col("practice_name").alias("clinic_practice_name"))
    j = j.join(lp, j.practice_tk == lp._lp, "left").join(cp, j.clinic_practice_tk == cp._cp, "left")
    return j.select("sale_id", "clinic_tk", F.col("practice_tk").alias("line_practice_tk"), "clinic_practice_tk",
                    "line_practice_name", "clinic_practice_name")


def all_null_columns_report(named: Mapping[str, DataFrame]) -> DataFrame:
    """Non-null count of every column of every table and whether it is all null."""
    parts = [
        non_null_counts(df).select(F.lit(name).alias("table_name"), "column_name",
                                   F.col("position").cast("int").alias("position"), "non_null")
        for name, df in named.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("all_null", F.col("non_null") == 0)
