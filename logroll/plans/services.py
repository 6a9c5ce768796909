"""Reports on services: live traffic against the archive, totals by level, and incidents of errors.

Every job reads the log topic, or already decoded ``messages=`` such as a landed table.  Texts compare exactly, and
NULL is a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logroll.functions.status import StatusClass, count_status, status_is
from logroll.plans.archive import archived_lines
from logroll.plans.logs import ENDPOINT, VALID_MESSAGES_SQL, valid_messages
from logroll.session import checkpoint_root


def endpoint_baseline_comparison(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Lines, error ratio and mean latency of every endpoint, archived week against live topic.

    Both sides go through one aggregation instead of a join: its keys hold NULLs as values, new and vanished endpoints keep
    their row, and busy endpoints are summed up before the shuffle.
    """
    live = valid_messages(spark, base) if messages is None else messages
    sides = {"base": archived_lines(spark, base), "live": live}
    lines = None
    for name, rows in sides.items():
        part = rows.select(*ENDPOINT, "status", "processTime", F.lit(name).alias("side"))
        lines = part if lines is None else lines.unionByName(part)
    of = {name: F.col("side") == name for name in sides}
    counted = lines.groupBy(*ENDPOINT).agg(
        *(F.count_if(of[s]).alias(f"{s}_lines") for s in sides),
        *(F.count_if(of[s] & status_is("status", StatusClass.ERROR)).alias(f"{s}_errors") for s in sides),
        *(F.avg(F.when(of[s], F.col("processTime"))).alias(f"{s}_avg_process_time") for s in sides),
    )
    ratios = [F.try_divide(f"{s}_errors", f"{s}_lines").alias(f"{s}_error_ratio") for s in sides]
    return counted.select(*ENDPOINT, "base_lines", "live_lines", *ratios, "base_avg_process_time", "live_avg_process_time")


ENDPOINT_BASELINE_COMPARISON_SQL = VALID_MESSAGES_SQL + """
, sides AS (
  SELECT 'base' AS side, serverAppId, serverInterface, serverMethod, status, processTime FROM log_archive WHERE rowtime IS NOT NULL
  UNION ALL SELECT 'live', serverAppId, serverInterface, serverMethod, status, processTime FROM valid
), per AS (
  SELECT side, serverAppId AS a, serverInterface AS i, serverMethod AS m, count(*) AS lines,
         count(*) FILTER (WHERE status BETWEEN 1 AND 9 OR status >= 500) / count(*) AS ratio, avg(processTime) AS latency
  FROM sides GROUP BY ALL
)
SELECT coalesce(b.a, l.a) AS serverAppId, coalesce(b.i, l.i) AS serverInterface, coalesce(b.m, l.m) AS serverMethod,
       coalesce(b.lines, 0) AS base_lines, coalesce(l.lines, 0) AS live_lines, b.ratio AS base_error_ratio, l.ratio AS live_error_ratio,
       b.latency AS base_avg_process_time, l.latency AS live_avg_process_time
FROM (FROM per WHERE side = 'base') b FULL JOIN (FROM per WHERE side = 'live') l
  ON b.a IS NOT DISTINCT FROM l.a AND b.i IS NOT DISTINCT FROM l.i AND b.m IS NOT DISTINCT FROM l.m
"""

# The columns of each level; the number is the grouping mark of the columns left out.
LEVELS = {3: "application", 1: "interface", 0: "method"}


def service_totals_by_level(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Messages, errors and worst latency per application, per interface and per method in one report.

    Messages are counted per method first, and grouping sets add up those few rows, not the messages.
    """
    rows = valid_messages(spark, base) if messages is None else messages
    methods = rows.groupBy(*ENDPOINT).agg(
        F.count(F.lit(1)).alias("messages"), count_status("status", StatusClass.ERROR).alias("errors"), F.max("processTime").alias("max_process_time"))
    keys = [F.col(c) for c in ENDPOINT]
    totals = methods.groupingSets([keys[:1], keys[:2], keys], *keys).agg(
        F.grouping_id().alias("left_out"), F.sum("messages").alias("messages"), F.sum("errors").alias("errors"), F.max("max_process_time").alias("max_process_time"))
    level = F.coalesce(*(F.when(F.col("left_out") == mark, name) for mark, name in LEVELS.items()))
    return totals.select(level.alias("level"), *ENDPOINT, "messages", "errors", "max_process_time")


_LEVEL_SQL = """SELECT '{level}' AS level, {keys}, count(*) AS messages,
  count(*) FILTER (WHERE status BETWEEN 1 AND 9 OR status >= 500) AS errors, max(processTime) AS max_process_time FROM valid GROUP BY ALL"""
SERVICE_TOTALS_BY_LEVEL_SQL = VALID_MESSAGES_SQL + "\nUNION ALL\n".join((
    _LEVEL_SQL.format(level="application", keys="serverAppId, NULL::VARCHAR AS serverInterface, NULL::VARCHAR AS serverMethod"),
    _LEVEL_SQL.format(level="interface", keys="serverAppId, serverInterface, NULL::VARCHAR AS serverMethod"),
    _LEVEL_SQL.format(level="method", keys="serverAppId, serverInterface, serverMethod"),
))


def error_incidents(spark: SparkSession, base: str, gap_seconds: int = 60, messages: DataFrame | None = None) -> DataFrame:
    """Chains of an application's errors at most ``gap_seconds`` apart, with all its messages in that time.

    Errors within one slot of ``gap_seconds`` belong together anyway, so they are summed up first.  What is put in order per
    application is one row for each slot with errors, however many errors it has.
    """
    checkpoint_root(spark)
    rows = valid_messages(spark, base) if messages is None else messages
    slot = F.floor(F.unix_micros("rowtime") / F.lit(gap_seconds * 1_000_000)).alias("slot")
    error = status_is("status", StatusClass.ERROR).alias("error")
    # Read twice below; decoding costs more than this narrow copy.
    lines = rows.select("serverAppId", "serverInterface", "serverMethod", "rowtime", slot, error).checkpoint()

    slots = lines.where("error").groupBy("serverAppId", "slot").agg(F.min("rowtime").alias("first"), F.max("rowtime").alias("last"))
    order = Window.partitionBy("serverAppId").orderBy("slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap_seconds * 1_000_000
    chained = slots.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("chain", F.sum("opens").over(order))
    chain = Window.partitionBy("serverAppId", "chain")
    spans = chained.select(
        F.col("serverAppId").alias("app"), F.col("slot").alias("in_slot"), F.min("first").over(chain).alias("first_error"), F.max("last").over(chain).alias("last_error"))

    same = lines["serverAppId"].eqNullSafe(spans["app"]) & (lines["slot"] == spans["in_slot"])
    # The size of a stored copy is guessed from its source and may look small; merged, neither side is ever sent whole to one place.
    within = lines.join(spans.hint("merge"), same).where("rowtime between first_error and last_error")
    # Per endpoint first, so that distinct endpoints are a plain count.
    per_endpoint = within.groupBy("serverAppId", "first_error", "last_error", "serverInterface", "serverMethod").agg(
        F.count_if("error").alias("errors"), F.count(F.lit(1)).alias("messages"))
    return per_endpoint.groupBy("serverAppId", "first_error", "last_error").agg(
        F.sum("errors").alias("errors"), F.count_if(F.col("errors") > 0).alias("endpoints"), F.sum("messages").alias("messages"))


ERROR_INCIDENTS_SQL = VALID_MESSAGES_SQL + """
, errors AS (
  SELECT *, coalesce(rowtime - lag(rowtime) OVER app > INTERVAL 60 SECOND, true)::INT AS opens
  FROM valid WHERE status BETWEEN 1 AND 9 OR status >= 500 WINDOW app AS (PARTITION BY serverAppId ORDER BY rowtime)
), chained AS (
  SELECT *, sum(opens) OVER (PARTITION BY serverAppId ORDER BY rowtime RANGE UNBOUNDED PRECEDING) AS chain FROM errors
), incidents AS (
  SELECT serverAppId, min(rowtime) AS first_error, max(rowtime) AS last_error, count(*) AS errors,
         count(DISTINCT {'i': serverInterface, 'm': serverMethod}) AS endpoints
  FROM chained GROUP BY serverAppId, chain
)
SELECT i.serverAppId, first_error, last_error, errors, endpoints, count(*) AS messages
FROM incidents i JOIN valid v ON i.serverAppId IS NOT DISTINCT FROM v.serverAppId AND v.rowtime BETWEEN first_error AND last_error
GROUP BY ALL
"""
