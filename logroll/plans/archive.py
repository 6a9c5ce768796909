"""Jobs over the typed log archive (``log_archive``), the week before the live topic.

The archive is already decoded to the wire schema, so the rollup runs on it
directly; rows without an event time belong to no window and are left out.
The archive has no record identity, so repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logroll.functions.status import StatusClass, count_status
from logroll.functions.timekeys import minute_start
from logroll.operators.rollup import service_rollup
from logroll.session import use_utc
from logroll.sources.tables import read_table


def archived_lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "log_archive").filter(F.col("rowtime").isNotNull())


def rollup_archive(spark: SparkSession, base: str) -> DataFrame:
    """The per-minute metric rollup over the archived days."""
    return service_rollup(archived_lines(spark, base))


def app_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and application: lines, errors, error ratio and worst processing time."""
    lines = archived_lines(spark, base)
    day = F.convert_timezone(None, F.lit("UTC"), F.col("rowtime")).cast("date")
    per_day = lines.groupBy(day.alias("day"), "serverAppId").agg(
        F.count(F.lit(1)).alias("lines"),
        count_status("status", StatusClass.ERROR).alias("errors"),
        F.max("processTime").alias("max_process_time"),
    )
    return per_day.select(
        "day",
        "serverAppId",
        "lines",
        "errors",
        (F.col("errors") / F.col("lines")).cast("double").alias("error_ratio"),
        "max_process_time",
    )


def error_minutes_zscore(spark: SparkSession, base: str, sigmas: float = 3.0) -> DataFrame:
    """Application minutes whose error count exceeds mean + ``sigmas`` population sd.

    Mean and sd run over every minute from the application's first to its last,
    empty minutes counting as 0.  They come from sums over the non-empty minutes
    and the span length, so no empty minute is ever materialised; only
    non-empty minutes can exceed the threshold.  The per-application window sees
    one row per minute of the span, however busy the application is.
    """
    lines = archived_lines(spark, base).filter(F.col("serverAppId").isNotNull())
    per_minute = lines.groupBy("serverAppId", minute_start("rowtime").alias("minute")).agg(
        count_status("status", StatusClass.ERROR).alias("errors")
    )
    app = Window.partitionBy("serverAppId")
    span = (
        (F.unix_seconds(F.max("minute").over(app)) - F.unix_seconds(F.min("minute").over(app))) / 60 + 1
    ).cast("double")
    total = F.sum("errors").over(app).cast("double")
    total_sq = F.sum(F.col("errors") * F.col("errors")).over(app).cast("double")
    stats = per_minute.select(
        "serverAppId",
        "minute",
        "errors",
        (total / span).alias("mean"),
        F.sqrt(F.greatest(F.lit(0.0), total_sq / span - (total / span) * (total / span))).alias("sd"),
    )
    return stats.filter(F.col("errors") > F.col("mean") + F.lit(sigmas) * F.col("sd"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

ROLLUP_ARCHIVE_SQL = """
WITH src AS (SELECT * FROM log_archive WHERE rowtime IS NOT NULL),
rolled AS (
SELECT to_timestamp((epoch_us(rowtime) - (epoch_us(rowtime) % 60000000 + 60000000) % 60000000 + 60000000) / 1000000.0) AS date,
       requestTime - requestTime % 60000 AS requestTime_,
       strftime(make_timestamp(requestTime * 1000) , '%Y%m%d') AS tableDate,
       log_type AS logType, serverAppId, serverInterface, serverMethod, logSide,
       max(requestLegnth) AS maxRequestLegnth, sum(requestLegnth)::BIGINT AS sumRequestLegnth,
       max(responseLength) AS maxResponseLegnth, sum(responseLength)::BIGINT AS sumResponseLegnth,
       max(processTime) AS maxProcessTime, sum(processTime)::BIGINT AS sumProcessTime,
       count(requestTime) AS count,
       count(*) FILTER (WHERE status BETWEEN 1 AND 9 OR status >= 500) AS errorCount,
       count(*) FILTER (WHERE status BETWEEN 1 AND 9) AS soaErrorCount,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS status3xxcount,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS status4xxcount,
       count(*) FILTER (WHERE status >= 500) AS status5xxcount
FROM src GROUP BY 1, 2, 3, 4, 5, 6, 7, 8)
SELECT date, requestTime_ AS requestTime, tableDate, logType, serverAppId, serverInterface, serverMethod,
       logSide, maxRequestLegnth, sumRequestLegnth, maxResponseLegnth, sumResponseLegnth,
       maxProcessTime, sumProcessTime, count, errorCount, soaErrorCount, status3xxcount,
       status4xxcount, status5xxcount
FROM rolled
"""

APP_DAILY_TOTALS_SQL = """
SELECT CAST(timezone('UTC', rowtime) AS DATE) AS day, serverAppId, count(*) AS lines,
       count(*) FILTER (WHERE status BETWEEN 1 AND 9 OR status >= 500) AS errors,
       (count(*) FILTER (WHERE status BETWEEN 1 AND 9 OR status >= 500))::DOUBLE / count(*) AS error_ratio,
       max(processTime) AS max_process_time
FROM log_archive WHERE rowtime IS NOT NULL GROUP BY 1, 2
"""

ERROR_MINUTES_ZSCORE_SQL = """
WITH lines AS (
  SELECT serverAppId, date_trunc('minute', rowtime) AS minute, status
  FROM log_archive WHERE rowtime IS NOT NULL AND serverAppId IS NOT NULL
), per_minute AS (
  SELECT serverAppId, minute, count(*) FILTER (WHERE status BETWEEN 1 AND 9 OR status >= 500) AS errors
  FROM lines GROUP BY 1, 2
), spans AS (
  SELECT serverAppId, min(minute) AS lo, max(minute) AS hi FROM per_minute GROUP BY 1
), all_minutes AS (
  SELECT s.serverAppId, m.minute
  FROM spans s, LATERAL (SELECT unnest(range(s.lo, s.hi + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS minute) m
), filled AS (
  SELECT a.serverAppId, a.minute, coalesce(p.errors, 0) AS errors
  FROM all_minutes a LEFT JOIN per_minute p USING (serverAppId, minute)
), stats AS (
  SELECT serverAppId, avg(errors) AS mean, stddev_pop(errors) AS sd FROM filled GROUP BY 1
)
SELECT f.serverAppId, f.minute, f.errors, s.mean, s.sd
FROM filled f JOIN stats s USING (serverAppId)
WHERE f.errors > s.mean + 3 * s.sd
"""
