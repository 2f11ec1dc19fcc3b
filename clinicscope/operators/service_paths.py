"""What animals come back for: the services at the next attendance after each service."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicscope.operators.reports import SERVICE_CATEGORIES, category_of, dated_lines


def attendances(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per animal and day with a service: ``services``, the distinct
    service categories of that day, sorted. Repeated lines change nothing."""
    service = category_of(F.col("product_name"))
    products = tables["d_product"].select(F.col("product_tk").alias("_pr"), service.alias("service")).where(
        F.col("service").isin(*[name for name, _ in SERVICE_CATEGORIES]))
    lines = dated_lines(tables["f_sales"].where("patient_tk is not null"), tables["d_date"], ["patient_tk", "product_tk", "invoice_date_tk"])
    return lines.join(products, F.col("product_tk") == F.col("_pr")).groupBy(
        "patient_tk", F.to_date("date_field").alias("day")).agg(F.array_sort(F.collect_set("service")).alias("services"))


def next_service_paths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per service and next service: how many service days it follows on
    (``transitions``), its ``share`` of all days of the service, and the median of days between.

    The next attendance is the animal's next day with any service. All services of that
    day count, so shares can add up to more than 1. ``next_service`` is null where the animal
    hasn't come back.

    The only window runs over an animal's days, which the calendar bounds. Everything after
    it works on numbers of equal (services, next services, days) cases, from which the
    median follows exactly.
    """
    ahead = F.lead(F.struct("day", "services")).over(Window.partitionBy("patient_tk").orderBy("day"))
    cases = attendances(tables).withColumn("ahead", ahead).groupBy(
        "services", F.col("ahead.services").alias("next_services"), F.datediff("ahead.day", "day").alias("days")).count()
    by_service = cases.select(F.explode("services").alias("service"), "next_services", "days", "count")
    totals = by_service.groupBy(F.col("service").alias("_of")).agg(F.sum("count").alias("_all"))
    paths = by_service.select("service", F.explode_outer("next_services").alias("next_service"), "days", "count").groupBy(
        "service", "next_service", "days").agg(F.sum("count").alias("n"))

    one_path = Window.partitionBy("service", "next_service")
    upto = F.sum("n").over(one_path.orderBy("days"))
    counted = paths.select("*", upto.alias("upto"), F.sum("n").over(one_path).alias("transitions"))
    # the middle case, or the middle two
    low = F.min(F.when(F.col("upto") >= F.floor((F.col("transitions") + 1) / 2), F.col("days")))
    high = F.min(F.when(F.col("upto") >= F.floor(F.col("transitions") / 2) + 1, F.col("days")))
    result = counted.groupBy("service", "next_service", "transitions").agg(((low + high) / 2).alias("median_days"))
    return result.join(totals, F.col("service") == F.col("_of")).select(
        "service", "next_service", "transitions", (F.col("transitions") / F.col("_all")).alias("share"), "median_days")
