"""The three warehouse extracts, joined on Spark from the star schema.

* ``enriched_sales``: every fact line with practice, clinic, customer, product
  and date attributes and two totals (left joins; nothing is dropped).
* ``customer_directory``: active customers with a creation date key.
* ``sales_detail``: lines that resolve in all seven dimensions (inner joins).

Join strategy: the calendar, practice, clinic, product and staff dimensions are
of fixed size, and Spark's size-checked broadcast (``autoBroadcastJoinThreshold``
from file statistics, and again at run time under adaptive execution) turns
those joins into map-side hash lookups with no shuffle of the fact table.
Customer and patient dimensions grow with the data; they are left to the planner,
which falls back to a sort-merge join whose skewed partitions (the walk-in cash
account holds about a tenth of all lines) adaptive execution splits.

Nothing is de-duplicated: a key repeated in a dimension repeats the line, as a
SQL join does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicscope.sources.warehouse import require_columns

FACT_COLUMNS = [
    "sale_id", "visit_id", "practice_tk", "clinic_tk", "customer_tk", "product_tk",
    "user_tk", "patient_tk", "invoice_date_tk", "unit_cost", "fixed_cost",
    "unit_sale", "fixed_sale",
]

ENRICHED_ADDED = [
    "practice_name", "clinic_name", "customer_id", "name", "invoice_date",
    "total_cost", "total_sale", "year", "month", "month_desc", "month_short_desc",
    "product_name",
]


def _check_no_clash(base: DataFrame, added: list[str], what: str) -> None:
    clash = [c for c in added if c in base.columns]
    if clash:
        raise ValueError(f"{what}: input already has column(s) {clash} that the extract adds")


# The cash account that all walk-in customers share: one key with about a tenth of all lines.
WALK_IN_CUSTOMERS = (1,)
WALK_IN_PARTS = 1 << 16


def join_customers(lines: DataFrame, customers: DataFrame, columns: Sequence[str],
                   walk_in: Sequence[int] = WALK_IN_CUSTOMERS) -> DataFrame:
    """``lines`` with ``columns`` of their customer, and ``_known``: whether the
    customer table has the key. A key with several rows repeats its lines.

    The customer table may be too large to broadcast, and a shuffle by customer would put all
    walk-in lines into one task. So these lines get keys of their own that spread them and
    match nothing, and the few rows of the walk-in accounts are broadcast.
    """
    key = F.col("customer_tk")
    spread = F.when(key.isin(*walk_in), -1 - F.pmod(F.xxhash64("sale_id", "visit_id"), F.lit(WALK_IN_PARTS))).otherwise(key)
    own = customers.where(~key.isin(*walk_in)).select(key.alias("_of"), *[F.col(c).alias(f"_own_{c}") for c in columns])
    cash = customers.where(key.isin(*walk_in)).select(key.alias("_of_cash"), *[F.col(c).alias(f"_cash_{c}") for c in columns])
    joined = lines.withColumn("_at", spread).join(own, (F.col("_at") == F.col("_of")) & (key == F.col("_of")), "left")
    joined = joined.join(F.broadcast(cash), key == F.col("_of_cash"), "left")  # the rows of a handful of keys
    return joined.select(*[lines[c] for c in lines.columns], F.coalesce("_of", "_of_cash").isNotNull().alias("_known"),
                         *[F.coalesce(f"_own_{c}", f"_cash_{c}").alias(c) for c in columns])


def enriched_sales(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Analysis-ready sales lines (all fact columns, then the added attributes).

    Practice comes from the line's own ``practice_tk``; invoice date parts from
    ``invoice_date_tk``. ``total_cost`` and ``total_sale`` are null when either
    part is null.
    """
    s = tables["f_sales"]
    require_columns(s, FACT_COLUMNS, "enriched_sales")
    _check_no_clash(s, ENRICHED_ADDED, "enriched_sales")
    practice = tables["d_practice"].select(
        F.col("practice_tk").alias("_p_tk"), "practice_name")
    clinic = tables["d_clinic"].select(F.col("clinic_tk").alias("_c_tk"), "clinic_name")
    product = tables["d_product"].select(F.col("product_tk").alias("_pr_tk"), "product_name")
    date = tables["d_date"].select(
        F.col("date_tk").alias("_d_tk"), F.col("date_field").alias("invoice_date"),
        "year", "month", "month_desc", "month_short_desc")
    joined = (
        join_customers(s, tables["d_customer"], ["customer_id", "name"])
        .join(practice, s.practice_tk == practice._p_tk, "left")
        .join(clinic, s.clinic_tk == clinic._c_tk, "left")
        .join(product, s.product_tk == product._pr_tk, "left")
        .join(date, s.invoice_date_tk == date._d_tk, "left")
    )
    extra = [c for c in s.columns if c not in FACT_COLUMNS]
    return joined.select(
        *[s[c] for c in FACT_COLUMNS],
        *[s[c] for c in extra],
        "practice_name", "clinic_name", "customer_id", "name", "invoice_date",
        (s.unit_cost + s.fixed_cost).alias("total_cost"),
        (s.unit_sale + s.fixed_sale).alias("total_sale"),
        "year", "month", "month_desc", "month_short_desc", "product_name",
    )


def customer_directory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Customers flagged active (``active = 1``) with a creation date key.

    Dates come from ``created_tk`` (a key absent from the calendar gives null
    dates), practice and clinic names from the customer's own keys.
    """
    cu = tables["d_customer"]
    require_columns(cu, ["customer_tk", "active", "created_tk", "practice_tk", "clinic_tk"],
                    "customer_directory")
    added = ["date_field", "year", "month", "month_desc", "month_short_desc",
             "practice_name", "clinic_name"]
    _check_no_clash(cu, added, "customer_directory")
    kept = cu.where((F.col("active").cast("int") == 1) & F.col("created_tk").isNotNull())
    date = tables["d_date"].select(
        F.col("date_tk").alias("_d_tk"), "date_field", "year", "month", "month_desc",
        "month_short_desc")
    practice = tables["d_practice"].select(F.col("practice_tk").alias("_p_tk"), "practice_name")
    clinic = tables["d_clinic"].select(F.col("clinic_tk").alias("_c_tk"), "clinic_name")
    joined = (
        kept.join(date, kept.created_tk == date._d_tk, "left")
        .join(practice, kept.practice_tk == practice._p_tk, "left")
        .join(clinic, kept.clinic_tk == clinic._c_tk, "left")
    )
    return joined.select(*[kept[c] for c in cu.columns], *added)


def sales_detail(tables: Mapping[str, DataFrame], also: Sequence[str] = ()) -> DataFrame:
    """Sales lines that resolve in all seven dimensions, with twenty named
    columns and those of the line's keys named in ``also``.

    Inner joins on user, customer, clinic, product, date and patient, and the
    clinic's practice (not the line's) to the practice dimension. A line with any
    null or unknown key is dropped.
    """
    s = tables["f_sales"].select(
        "visit_id", "sale_id", "clinic_tk", "customer_tk", "product_tk", "user_tk",
        "patient_tk", "invoice_date_tk", "unit_cost", "fixed_cost", "unit_sale", "fixed_sale")
    user = tables["d_user"].select(F.col("user_tk").alias("_u_tk"), "user_name", "clinician")
    clinic = tables["d_clinic"].select(
        F.col("clinic_tk").alias("_c_tk"), "clinic_name", F.col("practice_tk").alias("_cp_tk"))
    practice = tables["d_practice"].select(F.col("practice_tk").alias("_p_tk"), "practice_name")
    # The clinic-to-practice hop is resolved on the small clinic side first, so
    # the fact table meets one pre-joined clinic table instead of two joins.
    clinic_practice = clinic.join(practice, clinic._cp_tk == practice._p_tk, "inner").select(
        "_c_tk", "clinic_name", "practice_name")
    product = tables["d_product"].select(F.col("product_tk").alias("_pr_tk"), "product_name")
    date = tables["d_date"].select("date_tk", "date_field", "month", "year")
    patient = tables["d_patient"].select(F.col("patient_tk").alias("_pa_tk"), "patient_id")
    joined = (
        # customers and patients may need a shuffle of the lines, so names are added after them
        join_customers(s, tables["d_customer"], ["customer_id", "active"]).where("_known")
        .join(patient, s.patient_tk == patient._pa_tk, "inner")
        .join(user, s.user_tk == user._u_tk, "inner")
        .join(clinic_practice, s.clinic_tk == clinic_practice._c_tk, "inner")
        .join(product, s.product_tk == product._pr_tk, "inner")
        .join(date, s.invoice_date_tk == date.date_tk, "inner")
    )
    return joined.select(
        "visit_id", "sale_id", "clinic_tk", "customer_tk",
        "customer_id", "active", "patient_id", "practice_name", "clinic_name", "user_name",
        "product_name", "unit_cost", "fixed_cost", "unit_sale", "fixed_sale", "date_tk",
        "date_field", "month", "year", "clinician", *also,
    )


def dropped_by_detail(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Fact lines kept by ``enriched_sales`` but dropped by ``sales_detail``,
    with the first failing link (user, customer, clinic, practice, product,
    date, patient; a null key fails its link).

    Each link is a left join against the distinct keys of its dimension (a
    membership test, so repeated dimension keys do not multiply lines).
    """
    s = tables["f_sales"].select(
        "sale_id", "user_tk", "customer_tk", "clinic_tk", "product_tk", "invoice_date_tk",
        "patient_tk")

    def keys(name: str, key: str, alias: str) -> DataFrame:
        return tables[name].select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()

    practices = keys("d_practice", "practice_tk", "_p_ok")
    clinic_ok = (
        tables["d_clinic"].select(F.col("clinic_tk").alias("_c_ok"), F.col("practice_tk").alias("_cp"))
        .join(practices, F.col("_cp") == F.col("_p_ok"), "left")
        .groupBy("_c_ok")
        .agg(F.max(F.col("_p_ok").isNotNull().cast("int")).alias("_cp_ok"))
        .where(F.col("_c_ok").isNotNull())
    )
    j = (
        s.join(keys("d_user", "user_tk", "_u_ok"), s.user_tk == F.col("_u_ok"), "left")
        .join(keys("d_customer", "customer_tk", "_cu_ok"), s.customer_tk == F.col("_cu_ok"), "left")
        .join(clinic_ok, s.clinic_tk == F.col("_c_ok"), "left")
        .join(keys("d_product", "product_tk", "_pr_ok"), s.product_tk == F.col("_pr_ok"), "left")
        .join(keys("d_date", "date_tk", "_d_ok"), s.invoice_date_tk == F.col("_d_ok"), "left")
        .join(keys("d_patient", "patient_tk", "_pa_ok"), s.patient_tk == F.col("_pa_ok"), "left")
    )
    reason = (
        F.when(F.col("_u_ok").isNull(), "user")
        .when(F.col("_cu_ok").isNull(), "customer")
        .when(F.col("_c_ok").isNull(), "clinic")
        .when(F.col("_cp_ok") != 1, "practice")
        .when(F.col("_pr_ok").isNull(), "product")
        .when(F.col("_d_ok").isNull(), "date")
        .when(F.col("_pa_ok").isNull(), "patient")
    )
    return j.select("sale_id", reason.alias("reason")).where(F.col("reason").isNotNull())
