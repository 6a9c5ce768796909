"""Jobs over per-minute metric rows: merging collectors, hourly rollup, audits, JSON.

``minute_metrics`` holds the rows each collector emitted (the twenty metric
columns plus ``collector`` and ``emitted_at``); several collectors report the
same group separately and redelivery repeats some rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.operators import forecast as forecasting
from logroll.operators import jsoncols
from logroll.operators.upsert import read_merged, upsert_in_batches
from logroll.operators.rollup import hourly_rollup_from_rows
from logroll.operators.rollup import merge_metrics
from logroll.plans.logs import rollup_backfill_frame
from logroll.schemas import JSON_DATE_PATTERN, METRIC_SCHEMA
from logroll.session import fresh_dir, use_utc
from logroll.sources.tables import read_table


def collector_rows(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "minute_metrics")


def rollup_merge(spark: SparkSession, base: str) -> DataFrame:
    """One global metric row per group across collectors, redelivered copies once."""
    return merge_metrics(collector_rows(spark, base))


def hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Merged per-minute metrics rolled up to UTC hours per endpoint."""
    return hourly_rollup_from_rows(collector_rows(spark, base))


def metric_upsert(spark: SparkSession, base: str, batch_hours: int = 1) -> DataFrame:
    """Apply the collector rows hour by hour (of emit time) to a fresh merged table.

    Each batch updates the table in place by group key; re-applying a batch
    changes nothing, so the final table equals ``rollup_merge`` for any batch size.
    """
    target = fresh_dir(spark, "metric_upsert")
    upsert_in_batches(collector_rows(spark, base), target, batch_hours)
    return read_merged(spark, target)


def traffic_forecast(spark: SparkSession, base: str, horizon: int = 60) -> DataFrame:
    """Per application, forecast requests per minute for the next ``horizon`` minutes.

    Built on the merged per-minute metrics (collector copies once); see
    ``operators.forecast`` for the model.
    """
    volume = forecasting.per_minute_volume(rollup_merge(spark, base))
    return forecasting.forecast(forecasting.fit(volume), horizon)


def collector_emit_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per collector: rows emitted, distinct rows, redeliveries, worst and late emit lag.

    Copies are collapsed first (their count kept), so the per-collector step
    sees each distinct row once.
    """
    rows = collector_rows(spark, base)
    lag_ms = F.unix_millis("emitted_at") - F.unix_millis("date")
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("collector").agg(
        F.sum("copies").alias("emitted"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.max(lag_ms).alias("max_lag_ms"),
        F.count_if(lag_ms > 60_000).alias("late_rows"),
    )


def json_export(spark: SparkSession, base: str) -> DataFrame:
    """Every metric row as one JSON document, NULLs kept, timestamps as yyyy-MM-dd HH:mm:ss UTC."""
    return jsoncols.encode_rows(collector_rows(spark, base), JSON_DATE_PATTERN, "UTC", name="doc")


def encode_metric_messages(metrics: DataFrame, partitions: int = 1) -> DataFrame:
    """Metric rows as topic messages: JSON ``value`` and a fixed sink ``partition``.

    Each writer task sends to one topic partition, ``spark_partition_id mod n``,
    as a fixed sink partitioner does.
    """
    value = jsoncols.to_json_column(METRIC_SCHEMA.names, jsoncols.ISO_INSTANT, "UTC")
    partition = F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int")
    return metrics.select(value.alias("value"), partition.alias("partition"))


def metric_encode(spark: SparkSession, base: str, partitions: int = 1) -> DataFrame:
    """The backfilled metric rows of the log topic, encoded and written as metrics-topic messages.

    Here they go to files; ``streaming.sinks.send_to_kafka`` sends the same rows to the topic.
    """
    out = fresh_dir(spark, "metric_messages")
    encode_metric_messages(rollup_backfill_frame(spark, base), partitions).write.parquet(out)
    return spark.read.parquet(out)


def decode_metric_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Metrics-topic messages back to the typed twenty-column metric table.

    Keys bind by name (unknown keys ignored); ``date`` is ISO-8601 instant text.
    A message that does not decode fails the job.
    """
    return jsoncols.decode_messages(messages, METRIC_SCHEMA, value)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

ROLLUP_MERGE_SQL = """
WITH once AS (SELECT DISTINCT * FROM minute_metrics)
SELECT date, requestTime, tableDate, logType, serverAppId, serverInterface, serverMethod, logSide,
       max(maxRequestLegnth) AS maxRequestLegnth, sum(sumRequestLegnth)::BIGINT AS sumRequestLegnth,
       max(maxResponseLegnth) AS maxResponseLegnth, sum(sumResponseLegnth)::BIGINT AS sumResponseLegnth,
       max(maxProcessTime) AS maxProcessTime, sum(sumProcessTime)::BIGINT AS sumProcessTime,
       sum(count)::BIGINT AS count, sum(errorCount)::BIGINT AS errorCount,
       sum(soaErrorCount)::BIGINT AS soaErrorCount, sum(status3xxcount)::BIGINT AS status3xxcount,
       sum(status4xxcount)::BIGINT AS status4xxcount, sum(status5xxcount)::BIGINT AS status5xxcount,
       count(DISTINCT collector) AS collectors
FROM once
GROUP BY date, requestTime, tableDate, logType, serverAppId, serverInterface, serverMethod, logSide
"""

HOURLY_ROLLUP_SQL = """
WITH merged AS (""" + ROLLUP_MERGE_SQL + """)
SELECT date_trunc('hour', date - INTERVAL 60 SECOND) AS hour, serverAppId, serverInterface, serverMethod,
       max(maxRequestLegnth) AS maxRequestLegnth, sum(sumRequestLegnth)::BIGINT AS sumRequestLegnth,
       max(maxResponseLegnth) AS maxResponseLegnth, sum(sumResponseLegnth)::BIGINT AS sumResponseLegnth,
       max(maxProcessTime) AS maxProcessTime, sum(sumProcessTime)::BIGINT AS sumProcessTime,
       sum(count)::BIGINT AS count, sum(errorCount)::BIGINT AS errorCount,
       sum(soaErrorCount)::BIGINT AS soaErrorCount, sum(status3xxcount)::BIGINT AS status3xxcount,
       sum(status4xxcount)::BIGINT AS status4xxcount, sum(status5xxcount)::BIGINT AS status5xxcount,
       count(DISTINCT date) AS minutes
FROM merged GROUP BY 1, 2, 3, 4
"""

COLLECTOR_EMIT_LAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM minute_metrics)
SELECT m.collector, m.emitted, d2.distinct_rows, m.emitted - d2.distinct_rows AS redelivered,
       m.max_lag_ms, d2.late_rows
FROM (SELECT collector, count(*) AS emitted, max(epoch_ms(emitted_at) - epoch_ms(date)) AS max_lag_ms
      FROM minute_metrics GROUP BY collector) m
JOIN (SELECT collector, count(*) AS distinct_rows,
             count(*) FILTER (WHERE epoch_ms(emitted_at) - epoch_ms(date) > 60000) AS late_rows
      FROM d GROUP BY collector) d2 USING (collector)
"""
