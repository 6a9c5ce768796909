"""Small mergeable summaries, stored once, that answer later questions without the logs.

A latency summary (a KLL quantile sketch) stands for one endpoint and minute, an endpoint summary (a theta
sketch) for one application and day.  Merging summaries gives the summary of all their rows, within the same error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.functions.timekeys import minute_start
from logroll.plans.archive import archived_lines
from logroll.plans.logs import ENDPOINT, VALID_MESSAGES_SQL, valid_messages
from logroll.session import fresh_dir

# A sketch of this size errs by about 0.3 % of the ranks, and is exact up to as many values.
QUANTILE_SIZE = 1000
# Endpoint sketches are exact up to 2 to this power endpoints and err by about 1.6 % beyond.
ENDPOINT_SIZE = 12
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# A day is slower if its p95 is at least so many times that of the days before, with at least so many timed calls on both sides.
SLOWER, USUAL_DAYS, LEAST_CALLS = 1.5, 7, 20


def _day(time: str) -> Column:
    return F.convert_timezone(None, F.lit("UTC"), F.col(time)).cast("date")


def write_latency_summaries(messages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one latency summary per endpoint and minute, by day; ``overwrite`` replaces the days written only."""
    timed = messages.where("processTime is not null").groupBy(minute_start("rowtime").alias("minute"), *ENDPOINT).agg(
        F.count(F.lit(1)).alias("timed"), F.kll_sketch_agg_bigint("processTime", QUANTILE_SIZE).alias("latency"))
    days = timed.withColumn("day", _day("minute"))
    days.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def latency_percentiles(summaries: DataFrame, period: str) -> DataFrame:
    """Percentiles of every endpoint by ``period`` (hour, day, week and so on), from stored summaries."""
    merged = summaries.groupBy(F.date_trunc(period, "minute").alias("period_start"), *ENDPOINT).agg(
        F.sum("timed").alias("timed"), F.kll_merge_agg_bigint("latency", QUANTILE_SIZE).alias("latency"))
    found = [F.kll_sketch_get_quantile_bigint("latency", F.lit(rank)).alias(name) for name, rank in PERCENTILES.items()]
    return merged.select(F.lit(period).alias("period"), "period_start", *ENDPOINT, "timed", *found)


def latency_percentiles_by_period(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Hourly and daily latency percentiles of every endpoint, served from freshly stored minute summaries."""
    path = fresh_dir(spark, "latency")
    write_latency_summaries(valid_messages(spark, base) if messages is None else messages, path)
    stored = spark.read.parquet(path)
    return latency_percentiles(stored, "hour").unionByName(latency_percentiles(stored, "day"))


def slower_days(summaries: DataFrame, slower: float = SLOWER, usual_days: int = USUAL_DAYS, least_calls: int = LEAST_CALLS) -> DataFrame:
    """Days on which an endpoint's 95th latency percentile rose against the ``usual_days`` before, from stored summaries.

    Returns ``day``, the endpoint, ``timed`` and ``p95`` of the day, ``usual_timed`` and ``usual_p95`` of all calls in the days
    before, and ``ratio``.  Days with fewer than ``least_calls`` timed calls on either side are not judged.
    """
    merge = lambda column: F.kll_merge_agg_bigint(column, QUANTILE_SIZE)
    daily = summaries.groupBy(_day("minute").alias("day"), *ENDPOINT).agg(F.sum("timed").alias("timed"), merge("latency").alias("latency"))
    # Each day's summary serves its own day and, as usual latency, those after it.
    served = daily.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(usual_days)))).withColumn("day", F.date_add("day", F.col("later")))
    own = lambda column: F.when(F.col("later") == 0, F.col(column))
    usual = lambda column: F.when(F.col("later") > 0, F.col(column))
    both = served.groupBy("day", *ENDPOINT).agg(
        F.sum(own("timed")).alias("timed"), merge(own("latency")).alias("now"), F.sum(usual("timed")).alias("usual_timed"), merge(usual("latency")).alias("before"))
    judged = F.expr(f"timed >= {least_calls} and usual_timed >= {least_calls}")
    p95 = lambda sketch: F.when(judged, F.kll_sketch_get_quantile_bigint(sketch, F.lit(PERCENTILES["p95"])))
    found = both.select("day", *ENDPOINT, "timed", p95("now").alias("p95"), "usual_timed", p95("before").alias("usual_p95"))
    return found.where((F.col("p95") > F.col("usual_p95")) & (F.col("p95") >= slower * F.col("usual_p95"))).withColumn("ratio", F.expr("p95 / nullif(usual_p95, 0)"))


def latency_regressions(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Endpoints and days of archive and topic with a latency well above that of the week before, from freshly stored summaries."""
    path = fresh_dir(spark, "latency")
    columns = ("rowtime", *ENDPOINT, "processTime")
    live = valid_messages(spark, base) if messages is None else messages
    lines = archived_lines(spark, base).select(*columns).unionByName(live.select(*columns))
    write_latency_summaries(lines.where("rowtime is not null"), path)
    return slower_days(spark.read.parquet(path))


def write_endpoint_summaries(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one summary of the endpoints seen per application and UTC day; lines without a full endpoint count in nothing."""
    named = lines.where("serverInterface is not null and serverMethod is not null")
    # The length keeps apart pairs whose joined texts are equal.
    endpoint = F.concat_ws(":", F.char_length("serverInterface").cast("string"), "serverInterface", "serverMethod")
    daily = named.groupBy(_day("rowtime").alias("day"), "serverAppId").agg(F.theta_sketch_agg(endpoint, ENDPOINT_SIZE).alias("endpoints"))
    daily.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def endpoint_changes(summaries: DataFrame) -> DataFrame:
    """Per application and day: endpoints, and how many appeared and vanished since the calendar day before.

    A day counts if any application has a summary of it.
    """
    stored = summaries.select(F.col("day").cast("date").alias("day"), "serverAppId", "endpoints")
    none = F.lit(None).cast("binary")
    today = stored.select("day", "serverAppId", F.col("endpoints").alias("now"), none.alias("before"))
    next_day = stored.select(F.date_add("day", 1).alias("day"), "serverAppId", none.alias("now"), F.col("endpoints").alias("before"))
    both = today.unionByName(next_day).groupBy("day", "serverAppId").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    kept = both.join(stored.select("day").distinct(), "day", "left_semi")

    def size(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0))

    def beyond(a: str, b: str) -> Column:
        return size(F.when(F.col(b).isNull(), F.col(a)).otherwise(F.theta_difference(a, b)))

    return kept.select("day", "serverAppId", size(F.col("now")).alias("endpoints"), beyond("now", "before").alias("appeared"), beyond("before", "now").alias("vanished"))


def endpoint_churn(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """New and vanished endpoints per application and day of archive and topic, from freshly stored summaries."""
    path = fresh_dir(spark, "endpoints")
    columns = ("rowtime", *ENDPOINT)
    live = valid_messages(spark, base) if messages is None else messages
    write_endpoint_summaries(archived_lines(spark, base).select(*columns).unionByName(live.select(*columns)), path)
    return endpoint_changes(spark.read.parquet(path))


# Exact counts, which the summaries meet while an application has few endpoints.
ENDPOINT_CHURN_SQL = VALID_MESSAGES_SQL + """
, seen AS (
  SELECT DISTINCT CAST(rowtime AS TIMESTAMP)::DATE AS day, serverAppId AS app, {'i': serverInterface, 'm': serverMethod} AS endpoint
  FROM (SELECT rowtime::TIMESTAMPTZ AS rowtime, serverAppId, serverInterface, serverMethod FROM log_archive WHERE rowtime IS NOT NULL
        UNION ALL SELECT rowtime, serverAppId, serverInterface, serverMethod FROM valid)
  WHERE serverInterface IS NOT NULL AND serverMethod IS NOT NULL
), both_days AS (
  SELECT day, app, endpoint, true AS now, false AS before FROM seen UNION ALL SELECT day + 1, app, endpoint, false, true FROM seen
), states AS (
  SELECT day::DATE AS day, app, endpoint, bool_or(now) AS now, bool_or(before) AS before FROM both_days GROUP BY ALL
)
SELECT day, app AS serverAppId, count(*) FILTER (WHERE now) AS endpoints, count(*) FILTER (WHERE now AND NOT before) AS appeared,
       count(*) FILTER (WHERE before AND NOT now) AS vanished
FROM states WHERE day IN (SELECT day FROM seen) GROUP BY ALL
"""
