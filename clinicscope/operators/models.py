"""Models over purchase history: customer segments, lapse risk and weekly
visit forecasts.

Features are DataFrame aggregates (one row per customer or per clinic-week)
and the models are Spark MLlib estimators, so training and scoring run on the
executors. Each model reports how well it does on data it did not see:
segments by silhouette, lapse risk by area under the ROC curve on held-out
customers, forecasts by weighted absolute percentage error on the last weeks
before the reporting date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicscope.functions.expressions import as_date, line_total, whole_days
from clinicscope.operators.reports import SERVICE_CATEGORIES, category_of, dated_lines
from clinicscope.session import ensure_checkpoint_dir


def _midnight(d: dt.date):
    return F.lit(dt.datetime.combine(d, dt.time())).cast("timestamp_ntz")


def customer_features(tables: Mapping[str, DataFrame], as_of, walk_in_customer: int | None = 1) -> DataFrame:
    """Purchase-history features per customer from lines on or before ``as_of``.

    recency_days, tenure_days, visits, lines, sale (null parts as 0),
    visits_12m and sale_12m over the twelve months before ``as_of``, and the
    share of lines in each service category. The walk-in cash account is not
    a person and is left out.
    """
    as_of_d = as_date(as_of)
    cutoff = _midnight(as_of_d)
    year_ago = F.add_months(F.lit(as_of_d), -12).cast("timestamp_ntz")
    products = tables["d_product"].select(F.col("product_tk").alias("_pr"),
                                          category_of(F.col("product_name")).alias("_cat"))
    lines = dated_lines(tables["f_sales"].where(F.col("customer_tk").isNotNull()), tables["d_date"],
                        ["customer_tk", "visit_id", "product_tk", "invoice_date_tk", "unit_sale", "fixed_sale"])
    if walk_in_customer is not None:
        lines = lines.where(F.col("customer_tk") != walk_in_customer)
    lines = lines.where(F.col("date_field") <= cutoff).join(products, F.col("product_tk") == F.col("_pr"), "left")
    recent = F.col("date_field") > year_ago
    amount = line_total("unit_sale", "fixed_sale")
    # Visits are counted apart from the totals, so that the many rows per visit stay small:
    # distinct counts beside the totals would expand every line three times.
    visits = lines.groupBy("customer_tk", "visit_id").agg(F.max(recent).alias("_recent")).groupBy("customer_tk").agg(
        F.count("visit_id").alias("visits"), F.count(F.when(F.col("_recent"), F.col("visit_id"))).alias("visits_12m"))
    totals = lines.groupBy("customer_tk").agg(
        F.max("date_field").alias("_last"), F.min("date_field").alias("_first"), F.count(F.lit(1)).alias("lines"),
        F.sum(amount).cast("double").alias("sale"),
        F.coalesce(F.sum(F.when(recent, amount)), F.lit(0)).cast("double").alias("sale_12m"),
        *[F.try_divide(F.count_if(F.col("_cat") == c), F.count("_cat")).alias(f"share_{c}") for c, _ in SERVICE_CATEGORIES])
    g = totals.join(visits, "customer_tk")
    return g.select(
        "customer_tk", whole_days(cutoff, "_last").alias("recency_days"),
        whole_days(cutoff, "_first").alias("tenure_days"), "visits", "lines", "sale", "visits_12m", "sale_12m",
        *[F.coalesce(F.col(f"share_{c}"), F.lit(0.0)).alias(f"share_{c}") for c, _ in SERVICE_CATEGORIES])


def _model_inputs(features: DataFrame) -> DataFrame:
    """Log-scaled numeric features for the estimators (counts and money are
    heavily skewed)."""
    logs = ["recency_days", "tenure_days", "visits", "sale", "visits_12m", "sale_12m"]
    return features.select(
        "*", *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_log_{c}") for c in logs])


def _feature_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_log_") or c.startswith("share_")]


def customer_segments(tables: Mapping[str, DataFrame], as_of, k: int = 5, seed: int = 42,
                      evaluate: bool = True) -> tuple[DataFrame, float | None]:
    """Cluster buying customers into ``k`` segments by spend, visit pattern and
    service mix; returns (one row per customer with its segment and features,
    silhouette of the clustering, or None when ``evaluate`` is off)."""
    # one row per customer, read by many passes of the estimators: written once
    ensure_checkpoint_dir(tables["f_sales"].sparkSession)
    x = _model_inputs(customer_features(tables, as_of)).checkpoint()
    cols = _feature_columns(x)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=20),
    ])
    scored = pipeline.fit(x).transform(x)
    silhouette = (ClusteringEvaluator(featuresCol="_features", predictionCol="segment").evaluate(scored)
                  if evaluate else None)
    out = scored.select("customer_tk", F.col("segment").cast("int").alias("segment"), "recency_days",
                        "tenure_days", "visits", "sale", "visits_12m", "sale_12m",
                        *[f"share_{c}" for c, _ in SERVICE_CATEGORIES])
    return out, silhouette


def _lapse_labels(tables: Mapping[str, DataFrame], cutoff: dt.date, months: int) -> DataFrame:
    """Customers with a purchase in the ``months`` after ``cutoff`` (flag ``_bought``)."""
    start = _midnight(cutoff)
    end = F.add_months(F.lit(cutoff), months).cast("timestamp_ntz")
    lines = dated_lines(tables["f_sales"].where(F.col("customer_tk").isNotNull()), tables["d_date"],
                        ["customer_tk", "invoice_date_tk"])
    bought = lines.where((F.col("date_field") > start) & (F.col("date_field") <= end)).select(
        "customer_tk").distinct().withColumn("_bought", F.lit(1))
    return bought


def lapse_risk(tables: Mapping[str, DataFrame], as_of, months: int = 12, seed: int = 42,
               evaluate: bool = True) -> tuple[DataFrame, float | None]:
    """Probability that each active customer (a purchase in the ``months``
    before ``as_of``) buys nothing in the next ``months``.

    The model learns from the same question asked ``months`` earlier, whose
    answer is known by ``as_of``: features at that cutoff, label from the
    following ``months``. To measure the area under the ROC curve, a second model
    leaves out one customer in five (by key hash); the scores come from all. Returns (scores, held-out AUC, or
    None when ``evaluate`` is off).
    """
    as_of_d = as_date(as_of)
    y, m = divmod(as_of_d.year * 12 + as_of_d.month - 1 - months, 12)
    cutoff = dt.date(y, m + 1, min(as_of_d.day, 28))
    train = _model_inputs(customer_features(tables, cutoff)).where(F.col("visits_12m") > 0)
    ensure_checkpoint_dir(tables["f_sales"].sparkSession)
    train = train.join(_lapse_labels(tables, cutoff, months), "customer_tk", "left").withColumn(
        "label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0)).drop("_bought").checkpoint()
    cols = _feature_columns(train)
    held_out = (F.abs(F.xxhash64("customer_tk")) % 5) == 0
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    auc = (BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        pipeline.fit(train.where(~held_out)).transform(train.where(held_out))) if evaluate else None)
    model = pipeline.fit(train)
    now = _model_inputs(customer_features(tables, as_of_d)).where(F.col("visits_12m") > 0)
    scored = model.transform(now)
    out = scored.select("customer_tk", "recency_days", "tenure_days", "visits_12m", "sale_12m",
                        vector_to_array("probability")[1].alias("lapse_probability"))
    return out, auc


def weekly_visits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct visits per clinic and week (weeks start on Monday)."""
    lines = dated_lines(tables["f_sales"].where(F.col("clinic_tk").isNotNull() & F.col("visit_id").isNotNull()),
                        tables["d_date"], ["clinic_tk", "visit_id", "invoice_date_tk"])
    return lines.groupBy("clinic_tk", F.date_trunc("week", "date_field").cast("timestamp_ntz").alias("week_start")).agg(
        F.countDistinct("visit_id").alias("visits"))


def _forecast(weekly: DataFrame, origin: dt.date, horizon: int, level_weeks: int,
              loaded_until: dt.date, shrink_weeks: float = 52.0) -> DataFrame:
    """Forecast of each clinic's weekly visits for ``horizon`` weeks from the
    week containing ``origin``, from history before that week.

    forecast = recent level (mean of the ``level_weeks`` weeks before
    ``loaded_until``, the end of the last complete week of data) x
    seasonal index of the month of the year. The index is the clinic's mean
    for that month over its overall mean, shrunk toward 1 with the weight of
    ``shrink_weeks`` weeks of evidence, so a month seen in few years moves the
    forecast little. Everything is a grouped aggregate over the clinic-week
    series, which the calendar bounds.
    """
    start = dt.datetime.combine(origin - dt.timedelta(days=origin.weekday()), dt.time())
    start_lit = F.lit(start).cast("timestamp_ntz")
    history = weekly.where(F.col("week_start") < start_lit)
    moy = F.month("week_start")
    overall = history.groupBy("clinic_tk").agg(F.avg("visits").alias("_mean"))
    season = history.groupBy("clinic_tk", moy.alias("_moy")).agg(
        F.sum("visits").alias("_moy_sum"), F.count(F.lit(1)).alias("_moy_n"))
    level_from = F.lit(dt.datetime.combine(loaded_until, dt.time()) - dt.timedelta(weeks=level_weeks)).cast("timestamp_ntz")
    level = history.where(F.col("week_start") >= level_from).groupBy("clinic_tk").agg(
        (F.sum("visits") / F.lit(level_weeks)).alias("_level"))
    weeks = F.sequence(start_lit, F.lit(start + dt.timedelta(weeks=horizon - 1)).cast("timestamp_ntz"),
                       F.expr("INTERVAL 7 DAYS"))
    grid = overall.select("clinic_tk", "_mean", F.explode(weeks).alias("week_start"))
    j = (grid.join(level, "clinic_tk", "left")
         .join(season, (grid.clinic_tk == season.clinic_tk) & (F.month(grid.week_start) == season._moy), "left")
         .select(grid.clinic_tk, grid.week_start, "_mean", "_level", "_moy_sum", "_moy_n"))
    shrunk = (F.coalesce(F.col("_moy_sum"), F.lit(0.0)) + F.lit(shrink_weeks) * F.col("_mean")) / (
        (F.coalesce(F.col("_moy_n"), F.lit(0)) + F.lit(shrink_weeks)) * F.col("_mean"))
    index = F.when(F.col("_mean") > 0, shrunk).otherwise(1.0)
    return j.select("clinic_tk", F.col("week_start").cast("timestamp_ntz").alias("week_start"),
                    (F.coalesce(F.col("_level"), F.lit(0.0)) * index).cast("double").alias("forecast_visits"))


def visit_demand_forecast(tables: Mapping[str, DataFrame], as_of, horizon: int = 13,
                          level_weeks: int = 26) -> tuple[DataFrame, float, float]:
    """Weekly visits per clinic for the ``horizon`` weeks after ``as_of``.

    History ends with the last complete week of data on or before ``as_of``
    (the newest week may be partly loaded). Returns (forecast, back-test WAPE,
    WAPE of each clinic's plain historical mean): the back-test forecasts the
    last ``horizon`` complete weeks from the history before them and compares
    with what happened, counting a week without visits as 0.
    """
    as_of_d = as_date(as_of)
    weekly = weekly_visits(tables).where(F.col("week_start") <= _midnight(as_of_d))
    newest = weekly.agg(F.max("week_start")).first()[0]   # one value
    if newest is None:
        raise ValueError("no dated visits on or before as_of")
    complete_end = newest.date()                          # the newest week may be partial
    weekly = weekly.where(F.col("week_start") < F.lit(newest).cast("timestamp_ntz"))
    forecast = _forecast(weekly, as_of_d + dt.timedelta(days=7), horizon, level_weeks, complete_end)
    test_start = dt.datetime.combine(complete_end - dt.timedelta(weeks=horizon), dt.time())
    test_end = dt.datetime.combine(complete_end, dt.time())
    actual = weekly.where((F.col("week_start") >= F.lit(test_start).cast("timestamp_ntz"))
                          & (F.col("week_start") < F.lit(test_end).cast("timestamp_ntz")))
    back = _forecast(weekly, test_start.date(), horizon, level_weeks, test_start.date())
    # the baseline: each clinic's mean weekly visits over its history, weeks without visits included
    history = weekly.where(F.col("week_start") < F.lit(test_start).cast("timestamp_ntz")).groupBy("clinic_tk").agg(
        (F.sum("visits") / (F.datediff(F.lit(test_start).cast("date"), F.min("week_start").cast("date")) / 7))
        .alias("_mean"))
    # every clinic-week of the test window counts, a week without visits as 0
    cmp = back.join(actual, ["clinic_tk", "week_start"], "left").join(history, "clinic_tk", "left")
    visits = F.coalesce(F.col("visits"), F.lit(0))
    err = cmp.agg(
        F.sum(F.abs(visits - F.col("forecast_visits"))).alias("e"),
        F.sum(F.abs(visits - F.coalesce("_mean", F.lit(0.0)))).alias("b"),
        F.sum(visits).alias("n")).first()
    total = float(err["n"] or 0) or 1.0
    return forecast, float(err["e"] or 0) / total, float(err["b"] or 0) / total
