"""Models are judged on data they did not see."""

import pytest
from pyspark.sql import functions as F

from clinicscope.operators import models
from clinicscope.plans import jobs
from clinicscope.sources.warehouse import read_tables

AS_OF = jobs.REPORT_AS_OF


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return read_tables(spark, f"{data_root}/sf0.01", jobs.MODEL_INPUTS)


def test_segments_cover_every_buyer_once(spark, tables):
    seg, silhouette = models.customer_segments(tables, AS_OF, k=5)
    feats = models.customer_features(tables, AS_OF)
    assert seg.count() == feats.count() == seg.select("customer_tk").distinct().count()
    assert seg.where(F.col("customer_tk") == 1).count() == 0
    assert 1 < seg.select("segment").distinct().count() <= 5
    assert silhouette > 0.1


def test_lapse_risk_beats_chance_on_held_out_customers(spark, tables):
    scores, auc = models.lapse_risk(tables, AS_OF, 12)
    assert auc > 0.6
    probs = scores.select(F.min("lapse_probability"), F.max("lapse_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    assert scores.count() == scores.select("customer_tk").distinct().count() > 0


def test_forecast_beats_the_historical_mean(spark, data_root):
    # weekly counts need some volume to carry a level and a season: the larger sample
    tables = read_tables(spark, f"{data_root}/sf0.1", jobs.MODEL_INPUTS)
    forecast, wape, baseline = models.visit_demand_forecast(tables, AS_OF, 13)
    assert forecast.select("week_start").distinct().count() == 13
    assert forecast.where(F.col("forecast_visits") < 0).count() == 0
    assert wape < baseline


def test_forecast_level_doesnt_depend_on_how_late_it_is_asked_for(spark, data_root):
    tables = read_tables(spark, f"{data_root}/sf0.01", ["f_sales", "d_date"])

    def level(as_of):
        forecast = models.visit_demand_forecast(tables, as_of, horizon=52)[0]
        return forecast.agg(F.sum("forecast_visits")).first()[0]

    assert abs(level("2026-12-12") / level("2026-10-31") - 1) < 0.03
