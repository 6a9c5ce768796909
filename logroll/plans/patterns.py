"""What an application usually does at each hour of the week, and the hours that depart from it.

The daily tier reaches back half a year and gives robust medians per weekday; the hourly tier covers weeks and gives the
shape of a day.  Times are UTC, and NULL is an application of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.session import use_utc
from logroll.sources.tables import read_table

APP = "serverAppId"
WEEK_HOURS = 168


def hourly_totals(spark: SparkSession, base: str) -> DataFrame:
    """Requests and errors per application and hour, with the hour of the week from Monday 00:00."""
    use_utc(spark)
    totals = read_table(spark, base, "hourly_metrics").groupBy(APP, "hour").agg(F.sum("count").alias("requests"), F.sum("errorCount").alias("errors"))
    return totals.withColumn("hour_of_week", F.weekday("hour") * 24 + F.hour("hour"))


def weekly_pattern(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Usual requests and errors per application and hour of the week.

    They are the median over the dates of a weekday, dealt out by each hour's share of that weekday in ``hourly``
    (see ``hourly_totals``).  Rows of ``daily`` without a real date count in nothing.
    """
    date = F.when(F.col("tableDate").rlike(r"\A[0-9]{8}\z"), F.try_to_date("tableDate", "yyyyMMdd"))
    dated = daily.withColumn("date", date).where("date is not null")
    dates = dated.groupBy(APP, "date").agg(F.sum("count").alias("requests"), F.sum("errorCount").alias("errors"))
    usual = dates.groupBy(APP, F.weekday("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.median("requests").alias("requests"), F.median("errors").alias("errors"))
    slots = usual.withColumn("hour_of_week", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.col("weekday") * 24 + h)))

    weekday = F.floor(F.col("hour_of_week") / 24).alias("weekday")
    by_hour = hourly.groupBy(F.col(APP).alias("app"), F.col("hour_of_week").alias("at")).agg(F.sum("requests").alias("r"), F.sum("errors").alias("e"))
    by_day = hourly.groupBy(F.col(APP).alias("day_app"), weekday.alias("day_at")).agg(F.sum("requests").alias("day_r"), F.sum("errors").alias("day_e"))
    shaped = slots.join(by_hour, F.col(APP).eqNullSafe(F.col("app")) & (F.col("hour_of_week") == F.col("at")), "left").join(
        by_day, F.col(APP).eqNullSafe(F.col("day_app")) & (F.col("weekday") == F.col("day_at")), "left")

    def dealt(total: str, part: str, whole: str):
        return F.col(total) * F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return shaped.select(APP, "hour_of_week", "days", dealt("requests", "r", "day_r").alias("usual_requests"), dealt("errors", "e", "day_e").alias("usual_errors"))


def endpoint_weekly_pattern(spark: SparkSession, base: str) -> DataFrame:
    """The weekly pattern of every application in the daily tier."""
    return weekly_pattern(read_table(spark, base, "daily_metrics"), hourly_totals(spark, base))


def traffic_pattern_alerts(spark: SparkSession, base: str, factor: float = 3.0) -> DataFrame:
    """Hours of the last week with ``factor`` times fewer or more requests, or more errors, than usual.

    Every place in the pattern is one hour of that week, so hours without any traffic are judged as well.
    """
    hourly = hourly_totals(spark, base)
    last = F.broadcast(read_table(spark, base, "hourly_metrics").agg(F.max("hour").alias("last")))
    pattern = weekly_pattern(read_table(spark, base, "daily_metrics"), hourly).crossJoin(last)
    ago = F.pmod(F.weekday("last") * 24 + F.hour("last") - F.col("hour_of_week"), F.lit(WEEK_HOURS))
    expected = pattern.withColumn("hour", F.timestamp_seconds(F.unix_seconds("last") - ago * 3600))
    seen = hourly.select(F.col(APP).alias("app"), F.col("hour").alias("at"), F.col("requests").alias("r"), F.col("errors").alias("e"))
    judged = expected.join(seen, F.col(APP).eqNullSafe(F.col("app")) & (F.col("hour") == F.col("at")), "left").select(
        APP, "hour", F.coalesce("r", F.lit(0)).alias("requests"), "usual_requests", F.coalesce("e", F.lit(0)).alias("errors"), "usual_errors")
    return judged.select(
        "*",
        (F.col("requests") < F.col("usual_requests") / factor).alias("low"),
        (F.col("requests") > F.col("usual_requests") * factor).alias("high"),
        (F.col("errors") > F.col("usual_errors") * factor).alias("faulty"),
    ).where("low or high or faulty")


_PATTERN_SQL = """
WITH dates AS (
  SELECT serverAppId AS app, try_strptime(tableDate, '%Y%m%d')::DATE AS date, sum("count") AS requests, sum(errorCount) AS errors
  FROM daily_metrics WHERE regexp_full_match(tableDate, '[0-9]{8}') AND try_strptime(tableDate, '%Y%m%d') IS NOT NULL GROUP BY ALL
), usual AS (
  SELECT app, isodow(date) - 1 AS weekday, count(*) AS days, median(requests) AS requests, median(errors) AS errors FROM dates GROUP BY ALL
), hours AS (
  SELECT serverAppId AS app, hour, isodow(hour) - 1 AS weekday, hour(hour) AS h, sum("count") AS requests, sum(errorCount) AS errors
  FROM hourly_metrics GROUP BY ALL
), by_hour AS (
  SELECT app, weekday, h, sum(requests) AS r, sum(errors) AS e FROM hours GROUP BY ALL
), shares AS (
  SELECT *, sum(r) OVER day AS day_r, sum(e) OVER day AS day_e FROM by_hour WINDOW day AS (PARTITION BY app, weekday)
), slots AS (
  SELECT *, unnest(range(24)) AS slot FROM usual
), pattern AS (
  SELECT u.app AS serverAppId, (u.weekday * 24 + slot)::INTEGER AS hour_of_week, days,
         (u.requests * coalesce(r / nullif(day_r, 0), 0))::DOUBLE AS usual_requests, (u.errors * coalesce(e / nullif(day_e, 0), 0))::DOUBLE AS usual_errors
  FROM slots u LEFT JOIN shares x ON u.app IS NOT DISTINCT FROM x.app AND u.weekday = x.weekday AND u.slot = x.h
)
"""

ENDPOINT_WEEKLY_PATTERN_SQL = _PATTERN_SQL + "FROM pattern"

TRAFFIC_PATTERN_ALERTS_SQL = _PATTERN_SQL + """
, week AS (
  SELECT unnest(range(168)) AS ago, (SELECT max(hour) FROM hourly_metrics) - ago * INTERVAL 1 HOUR AS hour
), judged AS (
  SELECT p.serverAppId, w.hour, coalesce(h.requests, 0)::BIGINT AS requests, usual_requests, coalesce(h.errors, 0)::BIGINT AS errors, usual_errors
  FROM pattern p JOIN week w ON p.hour_of_week = (isodow(w.hour) - 1) * 24 + hour(w.hour)
  LEFT JOIN hours h ON p.serverAppId IS NOT DISTINCT FROM h.app AND w.hour = h.hour
)
SELECT *, requests < usual_requests / 3 AS low, requests > usual_requests * 3 AS high, errors > usual_errors * 3 AS faulty
FROM judged WHERE low OR high OR faulty
"""
