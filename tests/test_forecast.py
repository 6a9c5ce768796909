"""Held-out accuracy of the traffic forecast against a naive last-hour mean."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logroll.operators import forecast as fc
from logroll.plans import metrics


def _wape(pred_totals, actual):
    j = pred_totals.join(actual, "serverAppId", "left").fillna(0.0)
    r = j.agg((F.sum(F.abs(F.col("p") - F.col("act"))) / F.sum("act"))).collect()[0][0]
    return r


def test_forecast_beats_naive_on_a_held_out_hour(spark, sf001):
    vol = fc.per_minute_volume(metrics.rollup_merge(spark, sf001))
    end = vol.agg(F.max("minute")).collect()[0][0]
    cut = end - dt.timedelta(minutes=360)
    train = vol.filter(F.col("minute") <= cut)
    test = vol.filter((F.col("minute") > cut) & (F.col("minute") <= cut + dt.timedelta(minutes=60)))
    actual = test.groupBy("serverAppId").agg(F.sum("requests").alias("act"))

    pred = fc.forecast(fc.fit(train))
    totals = pred.groupBy("serverAppId").agg(F.sum("forecast").alias("p"))
    last = train.groupBy("serverAppId").agg(F.max("minute").alias("lm"))
    recent = train.join(last, "serverAppId").filter(F.col("minute") > F.col("lm") - F.expr("INTERVAL 60 MINUTES"))
    naive = recent.groupBy("serverAppId").agg(F.sum("requests").alias("p"))

    assert _wape(totals, actual) <= _wape(naive, actual)
    minutes = pred.join(test, ["serverAppId", "minute"], "left").fillna(0.0, ["requests"])
    inside = (F.col("requests") >= F.col("lower")) & (F.col("requests") <= F.col("upper"))
    assert minutes.agg(F.avg(inside.cast("double"))).collect()[0][0] >= 0.9


def test_forecast_shape(spark, sf001):
    out = metrics.traffic_forecast(spark, sf001)
    apps = metrics.rollup_merge(spark, sf001).filter(F.col("serverAppId").isNotNull()).select("serverAppId").distinct().count()
    assert out.count() == 60 * apps
    assert out.filter((F.col("forecast") < 0) | (F.col("lower") > F.col("forecast")) | (F.col("upper") < F.col("forecast"))).count() == 0
