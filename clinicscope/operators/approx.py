"""Approximate aggregates for dashboards: distinct customers, sale-price
quantiles and frequent products, each in one aggregation pass.

The distinct count uses a mergeable HyperLogLog sketch (Apache DataSketches,
built into Spark), which keeps exact counts while a group is small and a
bounded relative error beyond. Quantiles use Spark's percentile sketch with a
rank error far below one percent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicscope.operators.reports import dated_lines


def approx_distinct_customers_by_month(tables: Mapping[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Approximate distinct buying customers per practice and month.

    ``lg_k`` sets the sketch size (2^lg_k registers); 14 gives about 0.8%
    relative standard error, and sketches of small groups hold their exact
    distinct values.
    """
    lines = dated_lines(tables["f_sales"], tables["d_date"], ["practice_tk", "customer_tk", "invoice_date_tk"])
    return lines.groupBy("practice_tk", "year", "month").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_tk", lg_k)), F.lit(0))
        .cast("long").alias("approx_customers"))


def approx_sale_quantiles_by_product(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product: exact line count and approximate median and 90th
    percentile of the unit sale price (each one of the product's values)."""
    lines = sales.where(F.col("product_tk").isNotNull() & F.col("unit_sale").isNotNull())
    q = lines.groupBy("product_tk").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("unit_sale", [0.5, 0.9], accuracy).alias("_q"))
    return q.select("product_tk", "n_lines", F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p90"))


def approx_top_products(sales: DataFrame, min_share: float = 0.005) -> DataFrame:
    """The most sold products per clinic: all with at least ``min_share`` of the clinic's lines.

    Counts are exact partial aggregates (one shuffle of per-task counts, never
    of lines); the window runs per clinic over at most one row per product,
    bounded by the product catalogue.
    """
    lines = sales.where(F.col("clinic_tk").isNotNull() & F.col("product_tk").isNotNull())
    counts = lines.groupBy("clinic_tk", "product_tk").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = F.sum("approx_lines").over(Window.partitionBy("clinic_tk"))
    return counts.withColumn("_total", total).where(F.col("approx_lines") >= F.lit(min_share) * F.col("_total")).select(
        "clinic_tk", "product_tk", "approx_lines")
