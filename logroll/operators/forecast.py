"""Per-application forecast of per-minute request volume, from merged minute metrics.

All applications are forecast for the same minutes, those after the last minute of the
whole table.  Minutes without rows count as zero requests.  Per application, over all
minutes of the table:

* ``level``: exponentially weighted mean of the volume, recent minutes weighing most;
* ``by_hour``: mean volume at each UTC hour of the day;
* ``sd``: standard deviation of the volume.

The forecast of a minute mixes ``level`` with the mean of its hour of the day and has a band of
``z * sd``.  The statistics come from sums per application and hour, taken in one pass over the
table, and closed forms for the empty minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE_US = 60_000_000


def per_minute_volume(merged: DataFrame) -> DataFrame:
    """Requests per application and minute (window start) from merged metric rows."""
    minute = F.col("date") - F.expr("INTERVAL 60 SECONDS")
    return merged.filter(F.col("serverAppId").isNotNull()).groupBy("serverAppId", minute.alias("minute")).agg(
        F.sum("count").cast("double").alias("requests")
    )


def _minutes_at(hour, before):
    """Minutes since the epoch that lie at an hour of the day and before a minute number."""
    return F.floor(before / 1440) * 60 + F.least(F.greatest(F.pmod(before, F.lit(1440)) - hour * 60, F.lit(0)), F.lit(60))


def fit(volume: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Per application: the table's last minute, level, mean by hour of the day and standard deviation."""
    number = F.floor(F.unix_micros("minute") / MINUTE_US)
    y, hour = F.col("requests"), F.floor(F.col("n") / 60)
    hours = volume.select("serverAppId", "requests", number.alias("n")).groupBy("serverAppId", hour.alias("hour")).agg(
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
        F.sum(y * F.pow(F.lit(1.0 - alpha), (59 - F.col("n") % 60).cast("double"))).alias("swy"),
        F.min("n").alias("first"),
        F.max("n").alias("last"),
    )
    # One row per application and hour is left here.
    everything = Window.partitionBy(F.lit(0))
    hours = hours.withColumn("first", F.min("first").over(everything)).withColumn("last", F.max("last").over(everything))
    age = (F.col("last") - F.col("hour") * 60 - 59).cast("double")
    daily = hours.groupBy("serverAppId", "first", "last", (F.col("hour") % 24).cast("int").alias("at")).agg(
        F.sum("sy").alias("sy"), F.sum("syy").alias("syy"), F.sum(F.col("swy") * F.pow(F.lit(1.0 - alpha), age)).alias("swy")
    )
    seen = _minutes_at(F.col("at"), F.col("last") + 1) - _minutes_at(F.col("at"), F.col("first"))
    n = F.col("last") - F.col("first") + 1
    mean = F.col("sy") / n
    return (
        daily.withColumn("mean", F.col("sy") / seen)
        .groupBy("serverAppId", "first", "last")
        .agg(*(F.sum(c).alias(c) for c in ("sy", "syy", "swy")), F.map_from_entries(F.collect_list(F.struct("at", "mean"))).alias("by_hour"))
        .select(
            "serverAppId",
            F.timestamp_micros(F.col("last") * MINUTE_US).alias("last_minute"),
            (F.col("swy") * alpha / (1 - F.pow(F.lit(1.0 - alpha), n.cast("double")))).alias("level"),
            "by_hour",
            F.sqrt(F.greatest(F.lit(0.0), F.col("syy") / n - mean * mean)).alias("sd"),
        )
    )


def forecast(model: DataFrame, horizon: int = 60, daily: float = 0.5, z: float = 1.96) -> DataFrame:
    """``horizon`` future minutes per application with forecast and band.

    ``daily`` is the weight of the hour-of-day mean; an hour never seen uses the level alone.
    """
    steps = model.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    micros = F.unix_micros("last_minute") + F.col("h").cast("bigint") * F.lit(MINUTE_US)
    at = (F.floor(micros / (60 * MINUTE_US)) % 24).cast("int")
    # An hour inside the table's span without rows of an application has a mean of zero, which its map leaves out.
    usual = F.coalesce(F.try_element_at("by_hour", at), F.when(F.size("by_hour") > 0, F.lit(0.0)), F.col("level"))
    point = F.lit(1 - daily) * F.col("level") + F.lit(daily) * usual
    return steps.select(
        "serverAppId",
        F.timestamp_micros(micros).alias("minute"),
        point.alias("forecast"),
        F.greatest(F.lit(0.0), point - F.lit(z) * F.col("sd")).alias("lower"),
        (point + F.lit(z) * F.col("sd")).alias("upper"),
    )
