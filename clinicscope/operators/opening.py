"""Opening days of the clinics, from the list of their closed days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def clinic_opening_weeks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per clinic and week of the calendar (from Monday): ``open_days``,
    ``closed_days`` and ``longest_closure``, the length of the longest run of closed days
    that touches the week.

    A day may be closed for several reasons, and closures may follow one another or cross a
    weekend. They count once and join into one run. Clinics of the clinic table that list no
    closed day are always open. Days outside the calendar are ignored.

    Every table here is bounded by clinics and days.
    """
    days = tables["d_date"].select("date_tk", F.to_date("date_field").alias("day"))
    week = F.trunc("day", "week")
    closed = tables["clinic_closures"].where("clinic_tk is not null").join(days, F.col("closed_tk") == F.col("date_tk")).select("clinic_tk", "day").distinct()
    # days in a row have the same distance to their position
    position = F.row_number().over(Window.partitionBy("clinic_tk").orderBy("day"))
    runs = closed.withColumn("run", F.date_sub("day", position))
    runs = runs.withColumn("length", F.count("*").over(Window.partitionBy("clinic_tk", "run")))
    by_week = runs.groupBy("clinic_tk", week.alias("week_start")).agg(
        F.count("*").alias("closed_days"), F.max("length").alias("longest_closure"))

    clinics = tables["d_clinic"].select("clinic_tk").union(tables["clinic_closures"].select("clinic_tk")).where("clinic_tk is not null").distinct()
    weeks = days.groupBy(week.alias("week_start")).agg(F.count("*").alias("n_days"))
    weeks = weeks.agg(F.collect_list(F.struct("week_start", "n_days")).alias("weeks")).first()[0]  # the fixed calendar
    if not weeks:
        return by_week.select("clinic_tk", "week_start", F.lit(0).alias("open_days"), "closed_days", "longest_closure").limit(0)
    calendar = F.array(*[F.struct(F.lit(w["week_start"]).alias("week_start"), F.lit(w["n_days"]).alias("n_days")) for w in weeks])
    every = clinics.select("clinic_tk", F.inline(calendar))
    shut = F.coalesce("closed_days", F.lit(0))
    return every.join(by_week, ["clinic_tk", "week_start"], "left").select(
        "clinic_tk", "week_start", (F.col("n_days") - shut).cast("int").alias("open_days"), shut.cast("int").alias("closed_days"),
        F.coalesce("longest_closure", F.lit(0)).cast("int").alias("longest_closure"))
