"""Written backfills of the per-minute metrics from the log topic.

The backfill decodes every record once, writes the undecodable ones to a
quarantine table and the metric rows to a table partitioned by request day.
The day job recomputes one request day and replaces only that partition, so
reruns are idempotent.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.functions.timekeys import day_key
from logroll.operators import decode
from logroll.operators.rollup import merge_aggregates, service_rollup
from logroll.plans.logs import ROLLUP_BACKFILL_SQL, raw_logs
from logroll.session import fresh_dir
from logroll.sources.metric_table import PARTITION_COLUMN, read_metrics, replace_day, write_metrics


def backfill(spark: SparkSession, base: str, metrics_path: str, quarantine_path: str) -> None:
    """Decode the topic once, quarantine rejects and write the metric table by day.

    The classified records are kept (memory, spilling to disk) in narrow form:
    the raw text survives only on rejected rows, so the two outputs share one
    parse and the dedupe shuffles no raw values of valid records.
    """
    classified = decode.classify_log_records(raw_logs(spark, base))
    narrow = classified.select(
        *decode.RECORD_KEY,
        "broker_ts",
        *decode.LOG_COLUMNS,
        decode.REASON,
        F.when(F.col(decode.REASON).isNotNull(), F.col("value")).alias("value"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        decode.distinct_records(decode.rejected(narrow)).write.mode("overwrite").parquet(quarantine_path)
        write_metrics(service_rollup(decode.distinct_records(decode.accepted(narrow))), metrics_path)
    finally:
        narrow.unpersist()


def rollup_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Run the backfill into fresh tables and return the written metric rows."""
    out = fresh_dir(spark, "rollup_backfill")
    backfill(spark, base, f"{out}/metrics", f"{out}/quarantine")
    return read_metrics(spark, f"{out}/metrics")


def overwrite_day(spark: SparkSession, base: str, metrics_path: str, day: str) -> None:
    """Recompute request day ``day`` (yyyyMMdd) and replace only that partition, also if the day is empty now.

    Copies of a record are equal, so other days are left out before copies are dropped and
    only the day's records are shuffled.
    """
    if not re.fullmatch("[0-9]{8}", day):
        raise ValueError(f"day must be yyyyMMdd text, got {day!r}")
    messages = decode.accepted(decode.classify_log_records(raw_logs(spark, base))).filter(day_key("requestTime") == day)
    replace_day(service_rollup(decode.distinct_records(messages)), metrics_path, day)


def rollup_day_overwrite(spark: SparkSession, base: str, day: str = "20260315") -> DataFrame:
    """Replace day ``day`` of a fresh metric table and return that day's rows."""
    path = fresh_dir(spark, "rollup_day")
    overwrite_day(spark, base, path, day)
    return read_metrics(spark, path).filter(F.col("tableDate") == day)


# DuckDB statement of ``rollup_day_overwrite`` for its default day.
ROLLUP_DAY_OVERWRITE_SQL = "SELECT * FROM (" + ROLLUP_BACKFILL_SQL + ") WHERE tableDate = '20260315'"


def daily_totals(metrics: DataFrame) -> DataFrame:
    """Per-minute metric rows as totals per request day and endpoint, with the number of minutes that had traffic.

    Rows of one minute are merged first, so minutes are counted without a distinct aggregate.
    """
    endpoint = (PARTITION_COLUMN, "serverAppId", "serverInterface", "serverMethod")
    per_minute = metrics.groupBy(*endpoint, "date").agg(*merge_aggregates())
    return per_minute.groupBy(*endpoint).agg(*merge_aggregates(), F.count(F.lit(1)).alias("minutes"))


def write_daily(spark: SparkSession, metrics_path: str, daily_path: str, day: str | None = None) -> None:
    """Build the daily table from the written per-minute table, for all days or for one day (yyyyMMdd) alone."""
    metrics = read_metrics(spark, metrics_path)
    if day is None:
        write_metrics(daily_totals(metrics), daily_path)
    else:
        replace_day(daily_totals(metrics.filter(F.col(PARTITION_COLUMN) == day)), daily_path, day)


def endpoint_daily_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals per endpoint, the retention tier after the hourly one, by way of a fresh per-minute table."""
    out = fresh_dir(spark, "daily")
    backfill(spark, base, f"{out}/metrics", f"{out}/quarantine")
    write_daily(spark, f"{out}/metrics", f"{out}/daily")
    daily = spark.read.parquet(f"{out}/daily")
    return daily.select(F.col(PARTITION_COLUMN).cast("string").alias(PARTITION_COLUMN), *[c for c in daily.columns if c != PARTITION_COLUMN])


# DuckDB statement of ``endpoint_daily_rollup``.
ENDPOINT_DAILY_ROLLUP_SQL = (
    """
SELECT tableDate, serverAppId, serverInterface, serverMethod,
       max(maxRequestLegnth) AS maxRequestLegnth, sum(sumRequestLegnth)::BIGINT AS sumRequestLegnth,
       max(maxResponseLegnth) AS maxResponseLegnth, sum(sumResponseLegnth)::BIGINT AS sumResponseLegnth,
       max(maxProcessTime) AS maxProcessTime, sum(sumProcessTime)::BIGINT AS sumProcessTime,
       sum("count")::BIGINT AS "count", sum(errorCount)::BIGINT AS errorCount, sum(soaErrorCount)::BIGINT AS soaErrorCount,
       sum(status3xxcount)::BIGINT AS status3xxcount, sum(status4xxcount)::BIGINT AS status4xxcount,
       sum(status5xxcount)::BIGINT AS status5xxcount, count(DISTINCT date) AS minutes
FROM ("""
    + ROLLUP_BACKFILL_SQL
    + ") GROUP BY tableDate, serverAppId, serverInterface, serverMethod"
)
