"""Ledger journal reports: balance checks, trial balance, late postings,
repeated sync copies, bank running balances, source summaries and the
reconciliation of warehouse sales with booked revenue.

Ledgers arrive from overlapping syncs, so most reports first reduce each ledger
to its distinct lines. Lines are tagged with their ledger ('a', 'b', ...) so
reports over several ledgers keep them apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicscope.functions.expressions import add_days, line_total, whole_days
from clinicscope.operators.quality import distinct_lines
from clinicscope.operators.reports import dated_lines
from clinicscope.session import stored

DEC28 = "decimal(28,2)"


def tag_ledgers(ledgers: Mapping[str, DataFrame], columns: Sequence[str] | None = None,
                distinct: bool = True) -> DataFrame:
    """Lines of all ledgers with a ``ledger`` column; optionally the distinct
    lines of each ledger. Only ``columns`` (when given) are kept, so each scan
    reads just those columns."""
    parts = []
    for tag, df in ledgers.items():
        d = df if columns is None else df.select(*columns)
        if distinct:
            d = distinct_lines(d, "journal_line_id") if "journal_line_id" in d.columns else d.dropDuplicates()
        parts.append(d.select(F.lit(tag).alias("ledger"), *d.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def journal_balance_check(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Journals whose distinct lines do not net to zero, per ledger."""
    lines = tag_ledgers(ledgers)
    return lines.groupBy("ledger", "journal_id").agg(
        F.min("journal_number").alias("journal_number"),
        F.min("journal_date").alias("journal_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_amount").cast(DEC28).alias("net_total"),
    ).where(F.col("net_total") != 0)


def trial_balance_by_month(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly movement and closing balance per ledger account (code trimmed;
    null is its own account), every month from the account's first to last."""
    # distinct full lines (whole rows compared), then the columns needed
    lines = tag_ledgers(ledgers).select(
        "ledger", F.trim("account_code").alias("account_code"), "account_type", "journal_date", "net_amount")
    m = (F.year("journal_date") * 12 + F.month("journal_date") - 1).alias("_m")
    # a row per account and month, from which the rest follows
    monthly = stored(lines.groupBy("ledger", "account_code", m).agg(
        F.sum("net_amount").alias("_mv"), F.min("account_type").alias("account_type")), "account-months")
    accounts = monthly.groupBy("ledger", "account_code").agg(
        F.min("account_type").alias("account_type"), F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    grid = accounts.select("ledger", "account_code", "account_type",
                           F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    g, mo = grid.alias("g"), monthly.alias("m")
    filled = g.join(
        mo,
        (F.col("g.ledger") == F.col("m.ledger")) & F.col("g.account_code").eqNullSafe(F.col("m.account_code"))
        & (F.col("g._m") == F.col("m._m")),
        "left",
    ).select("g.ledger", "g.account_code", "g.account_type", "g._m",
             F.coalesce(F.col("m._mv"), F.lit(0)).cast(DEC28).alias("movement"))
    w = Window.partitionBy("ledger", "account_code").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "ledger", "account_code", "account_type",
        F.floor(F.col("_m") / 12).cast("int").alias("year"), (F.col("_m") % 12 + 1).cast("int").alias("month"),
        "movement", F.sum("movement").over(w).cast("decimal(38,2)").alias("closing_balance"))


def late_journal_postings(ledgers: Mapping[str, DataFrame], days: int = 30) -> DataFrame:
    """Distinct lines posted more than ``days`` x 24 hours after their journal date."""
    lines = tag_ledgers(ledgers)
    late = lines.where(F.col("created_date_utc") > add_days("journal_date", days))
    return late.select("ledger", "journal_line_id", "journal_id", "journal_date", "created_date_utc",
                       whole_days("created_date_utc", "journal_date").alias("delay_days")).dropDuplicates(
        ["ledger", "journal_line_id"])


def duplicate_journal_lines(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Line ids occurring in two or more rows of their ledger, with copies and
    distinct versions."""
    lines = tag_ledgers(ledgers, distinct=False)
    full = [c for c in lines.columns if c != "ledger"]
    versions = lines.groupBy("ledger", *full).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy("ledger", "journal_line_id").agg(
        F.sum("_n").cast("long").alias("copies"), F.count(F.lit(1)).alias("distinct_versions")
    ).where(F.col("copies") >= 2)


def account_running_balance(ledgers: Mapping[str, DataFrame], account_type: str = "BANK") -> DataFrame:
    """Running balance of each account of ``account_type`` after every line,
    in posting order (journal date, journal number, line id).

    One account, or one of its days, can carry a large share of all lines. So the lines are
    cut into ranges of this order, of about equal size. Each range sums its own lines, and
    starts from what the account's earlier ranges add up to.
    """
    account, posted = ["ledger", "account_code"], ["journal_date", "journal_number", "journal_line_id"]
    lines = tag_ledgers(ledgers).where(F.col("account_type") == account_type).select(*account, *posted, "net_amount")
    # written once, as the ranges depend on a sample of the lines
    lines = stored(lines.repartitionByRange(*account, *posted).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*account).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("_range", *account).agg(F.sum("net_amount").alias("_total")).select(
        F.col("_range").alias("_of"), F.struct(*account).alias("_account"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    so_far = F.sum("net_amount").over(
        Window.partitionBy("_range", *account).orderBy(*posted).rowsBetween(Window.unboundedPreceding, 0))
    # structs compare null account codes as equal
    return lines.withColumn("_sum", so_far).join(
        starts, (F.col("_range") == F.col("_of")) & (F.struct(*account) == F.col("_account"))).select(
        *account, "journal_line_id", "journal_date", "journal_number", "net_amount", (F.col("_start") + F.col("_sum")).cast(DEC28).alias("running_balance"))


def profit_and_loss_by_month(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Profit and loss per ledger and month, and for all ledgers together
    (ledger 'all'), with the net profit of the same month one year earlier.

    One aggregation gives both the ledgers and the group. Credits of revenue accounts
    count as positive income. Months without a line of the four account types have no row.
    """
    kinds = {"income": "REVENUE", "direct_costs": "DIRECTCOSTS", "other_income": "OTHERINCOME", "expenses": "EXPENSE"}
    lines = tag_ledgers(ledgers).where(F.col("account_type").isin(*kinds.values()) & F.col("journal_date").isNotNull()).select(
        "ledger", F.year("journal_date").alias("year"), F.month("journal_date").alias("month"), "account_type", "net_amount")

    def total(name: str):
        amount = F.coalesce(F.sum(F.when(F.col("account_type") == kinds[name], F.col("net_amount"))), F.lit(0))
        return (-amount if name.endswith("income") else amount).cast(DEC28).alias(name)

    groups = lines.groupingSets([["ledger", "year", "month"], ["year", "month"]], "ledger", "year", "month").agg(*map(total, kinds))
    gross = F.col("income") - F.col("direct_costs")
    result = groups.withColumn("ledger", F.coalesce("ledger", F.lit("all"))).withColumn("gross_profit", gross.cast(DEC28)).withColumn(
        "net_profit", (gross + F.col("other_income") - F.col("expenses")).cast(DEC28))
    year_before = Window.partitionBy("ledger").orderBy(F.col("year") * 12 + F.col("month")).rangeBetween(-12, -12)
    return result.select("ledger", "year", "month", "income", "direct_costs", "gross_profit", "other_income", "expenses", "net_profit",
                         F.sum("net_profit").over(year_before).cast(DEC28).alias("previous_net_profit"))


def journal_source_summary(ledgers: Mapping[str, DataFrame], late_days: int = 30) -> DataFrame:
    """Journals, lines, debits, credits and late lines per ledger, source type
    and month of journal date, over distinct lines."""
    lines = tag_ledgers(ledgers)
    late = F.col("created_date_utc") > add_days("journal_date", late_days)
    return lines.groupBy(
        "ledger", "source_type", F.year("journal_date").alias("year"), F.month("journal_date").alias("month")
    ).agg(
        F.countDistinct("journal_id").alias("journals"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("gross_amount") > 0, F.col("gross_amount"))), F.lit(0)).cast(DEC28).alias("debit"),
        F.coalesce(F.sum(F.when(F.col("gross_amount") < 0, F.col("gross_amount"))), F.lit(0)).cast(DEC28).alias("credit"),
        F.count(F.when(late, 1)).alias("late_lines"),
    )


def sales_vs_ledger_revenue(tables: Mapping[str, DataFrame], ledgers: Mapping[str, DataFrame],
                            revenue_type: str = "REVENUE") -> DataFrame:
    """Monthly warehouse sales (distinct fact lines) against revenue booked in
    the ledgers (minus the net amount of distinct revenue lines).

    The two monthly series are stacked and summed per month, which gives every
    month present on either side without an outer join.
    """
    sales = dated_lines(distinct_lines(tables["f_sales"]), tables["d_date"],
                        ["invoice_date_tk", "unit_sale", "fixed_sale"])
    ws = sales.groupBy("year", "month").agg(
        F.sum(line_total("unit_sale", "fixed_sale")).cast("decimal(23,2)").alias("warehouse_sale"))
    rev = tag_ledgers(ledgers).where(F.col("account_type") == revenue_type)
    lr = rev.groupBy(F.year("journal_date").alias("year"), F.month("journal_date").alias("month")).agg(
        (-F.sum("net_amount")).cast(DEC28).alias("ledger_revenue"))
    zero23, zero28 = F.lit(0).cast("decimal(23,2)"), F.lit(0).cast(DEC28)
    both = ws.select("year", "month", "warehouse_sale", zero28.alias("ledger_revenue")).unionByName(
        lr.select("year", "month", zero23.alias("warehouse_sale"), "ledger_revenue"))
    g = both.groupBy("year", "month").agg(
        F.sum("warehouse_sale").cast("decimal(23,2)").alias("warehouse_sale"),
        F.sum("ledger_revenue").cast(DEC28).alias("ledger_revenue"))
    return g.select("year", "month", "warehouse_sale", "ledger_revenue",
                    (F.col("warehouse_sale") - F.col("ledger_revenue")).cast("decimal(29,2)").alias("difference"))
