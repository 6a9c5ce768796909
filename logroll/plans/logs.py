"""Batch jobs over the log topic (``log_messages``).

Every job reads the raw topic table, decodes it strictly (one row per record,
redelivered copies once) and aggregates with built-in expressions.  Each
function takes the Spark session and the folder holding the tables; the
analytic jobs also take ``messages=``, already decoded messages such as a
landed table (``plans.landed``), and then skip the decode.

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the test suite runs them as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logroll.functions.status import StatusClass, count_status, register_sql_functions
from logroll.functions.timekeys import DAY_KEY_SQL, day_key, epoch_bucket, minute_start, window_end, window_start
from logroll.operators import decode, lateness
from logroll.operators.rollup import service_rollup
from logroll.schemas import METRIC_SCHEMA, conform
from logroll.session import fresh_dir, use_utc
from logroll.sources.metric_table import read_metrics, write_metrics
from logroll.sources.tables import read_table, spread

ENDPOINT = ("serverAppId", "serverInterface", "serverMethod")
LOG_DECODE_COLUMNS = ("kafka_partition", "kafka_offset") + decode.LOG_COLUMNS


def topic_table(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic records as stored."""
    use_utc(spark)
    return read_table(spark, base, "log_messages")


def raw_logs(spark: SparkSession, base: str) -> DataFrame:
    """The raw topic records, dealt out for the JSON parse if the session asks for it."""
    return spread(topic_table(spark, base))


def valid_messages(spark: SparkSession, base: str) -> DataFrame:
    """Decoded log messages, one per record, with the arrival time ``broker_ts``."""
    return decode.decode_logs(raw_logs(spark, base))


def _messages(spark: SparkSession, base: str, messages: DataFrame | None) -> DataFrame:
    """Valid messages given by the caller (for example a landed table), else decoded now."""
    return messages if messages is not None else valid_messages(spark, base)


def log_decode(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the wire schema for every decodable record."""
    return valid_messages(spark, base).select(*LOG_DECODE_COLUMNS)


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine: undecodable records with their raw text and a reason."""
    return decode.log_rejects(raw_logs(spark, base))


def message_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One row per (kafka_partition, kafka_offset); values are not parsed."""
    raw = topic_table(spark, base)
    return decode.distinct_records(raw).select(
        "kafka_partition", "kafka_offset", "broker_ts", "msg_key", "value"
    )


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: offset range, distinct records, missing and redelivered offsets."""
    raw = topic_table(spark, base).select("kafka_partition", "kafka_offset")
    per_offset = raw.groupBy("kafka_partition", "kafka_offset").agg(F.count(F.lit(1)).alias("copies"))
    per_partition = per_offset.groupBy("kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").alias("rows"),
    )
    return per_partition.select(
        "kafka_partition",
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("redelivered"),
    )


def rollup_backfill_frame(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """The per-minute metric rows of every valid message (not yet written)."""
    return service_rollup(_messages(spark, base, messages))


def time_keys(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """The rollup's time keys of every valid message."""
    return _messages(spark, base, messages).select(
        "kafka_partition",
        "kafka_offset",
        "requestTime",
        epoch_bucket("requestTime").alias("request_minute"),
        day_key("requestTime").alias("day_key"),
        window_end("rowtime").alias("window_end"),
    )


def window_counts(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Messages per 60-second tumbling event-time window."""
    msgs = _messages(spark, base, messages)
    return (
        msgs.groupBy(window_start("rowtime").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count("requestTime").alias("with_request_time"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr("INTERVAL 60 SECONDS")).alias("window_end"),
            "messages",
            "with_request_time",
        )
    )


def status_class_counts(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Per application, messages in each status class, written in SQL with ``status_is``."""
    _messages(spark, base, messages).createOrReplaceTempView("valid_log_messages")
    register_sql_functions(spark)
    return spark.sql(STATUS_CLASS_COUNTS_SPARK_SQL)


# The same query through the SQL function ``status_is``; classes are called by name.
STATUS_CLASS_COUNTS_SPARK_SQL = """
SELECT serverAppId,
       count(*) AS messages,
       count_if(coalesce(status > 0, false)) AS positive,
       count_if(status_is(status, 'OK')) AS ok,
       count_if(status_is(status, 'ERROR')) AS error,
       count_if(status_is(status, 'SOA_ERROR')) AS soa_error,
       count_if(status_is(status, 'STATUS_3XX')) AS status_3xx,
       count_if(status_is(status, 'STATUS_4XX')) AS status_4xx,
       count_if(status_is(status, 'STATUS_5XX')) AS status_5xx
FROM valid_log_messages
GROUP BY serverAppId
"""


def status_count_by_name(spark: SparkSession, base: str, class_name: str = "STATUS_5XX", messages: DataFrame | None = None) -> DataFrame:
    """Per application, messages in one class named at run time; unknown names fail."""
    cls = StatusClass.parse(class_name)
    msgs = _messages(spark, base, messages)
    return msgs.groupBy("serverAppId").agg(
        F.lit(cls.value).alias("class"), count_status("status", cls).alias("matched")
    )


def status_histogram(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Messages per exact status code (NULL is one value)."""
    return _messages(spark, base, messages).groupBy("status").agg(F.count(F.lit(1)).alias("messages"))


def endpoint_inventory(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Every endpoint with its traffic, first and last event time and distinct log sides.

    Grouping first by (endpoint, logSide) turns the distinct count of sides into
    a plain count, avoiding Spark's expand step for distinct aggregates.
    """
    msgs = _messages(spark, base, messages)
    per_side = msgs.groupBy(*ENDPOINT, "logSide").agg(
        F.count(F.lit(1)).alias("n"), F.min("rowtime").alias("lo"), F.max("rowtime").alias("hi")
    )
    return per_side.groupBy(*ENDPOINT).agg(
        F.sum("n").alias("messages"),
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
        F.count("logSide").alias("sides"),
    )


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with ``rank`` 1..k (a top-k report: the limit is the feature)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _endpoint_order() -> list:
    return [F.col(c).asc_nulls_first() for c in ENDPOINT]


def top_error_endpoints(spark: SparkSession, base: str, k: int = 10, messages: DataFrame | None = None) -> DataFrame:
    """The ``k`` endpoints with the most errors, ties by endpoint text."""
    msgs = _messages(spark, base, messages)
    per_endpoint = msgs.groupBy(*ENDPOINT).agg(
        count_status("status", StatusClass.ERROR).alias("errors"), F.count(F.lit(1)).alias("messages")
    )
    ranked = _ranked(per_endpoint.filter("errors > 0"), [F.desc("errors"), *_endpoint_order()], k)
    return ranked.select("rank", *ENDPOINT, "errors", "messages")


def top_slow_endpoints(spark: SparkSession, base: str, k: int = 10, messages: DataFrame | None = None) -> DataFrame:
    """The ``k`` endpoints with the longest single processing time."""
    msgs = _messages(spark, base, messages)
    per_endpoint = msgs.groupBy(*ENDPOINT).agg(
        F.max("processTime").alias("max_process_time"), F.count(F.lit(1)).alias("messages")
    )
    ranked = _ranked(
        per_endpoint.filter(F.col("max_process_time").isNotNull()),
        [F.desc("max_process_time"), *_endpoint_order()],
        k,
    )
    return ranked.select("rank", *ENDPOINT, "max_process_time", "messages")


def largest_responses(spark: SparkSession, base: str, k: int = 10, messages: DataFrame | None = None) -> DataFrame:
    """The ``k`` individual messages with the largest response size."""
    msgs = _messages(spark, base, messages).filter(F.col("responseLength").isNotNull())
    ranked = _ranked(msgs, [F.desc("responseLength"), F.asc("kafka_partition"), F.asc("kafka_offset")], k)
    return ranked.select("rank", "kafka_partition", "kafka_offset", *ENDPOINT, "responseLength")


AUDITED_FIELDS = (
    "requestTime",
    "log_type",
    "serverAppId",
    "serverInterface",
    "serverMethod",
    "logSide",
    "requestLegnth",
    "responseLength",
    "processTime",
    "status",
)


def log_field_null_audit(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """How often each decoded field is absent or null, in one pass over the messages."""
    msgs = _messages(spark, base, messages)
    wide = msgs.agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col(f).isNull()).alias(f) for f in AUDITED_FIELDS],
    )
    long = wide.unpivot("messages", list(AUDITED_FIELDS), "field", "nulls")
    return long.select("field", "nulls", "messages")


def client_server_mismatch(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Endpoint request minutes whose client-side and server-side line counts differ."""
    msgs = _messages(spark, base, messages).filter(F.col("requestTime").isNotNull())
    per_minute = msgs.groupBy(*ENDPOINT, epoch_bucket("requestTime").alias("request_minute")).agg(
        F.count_if(F.col("logSide") == "client").alias("client"),
        F.count_if(F.col("logSide") == "server").alias("server"),
    )
    return per_minute.filter("client > 0 AND server > 0 AND client <> server")


def clock_skew_summary(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Per application, event-time clock minus request-time clock in milliseconds."""
    msgs = _messages(spark, base, messages).filter(F.col("requestTime").isNotNull())
    skew = F.unix_millis("rowtime") - F.col("requestTime")
    return msgs.groupBy("serverAppId").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min(skew).alias("min_skew_ms"),
        F.max(skew).alias("max_skew_ms"),
        F.avg(skew).alias("avg_skew_ms"),
    )


# Rank accuracy of the quantile sketches: 1/1000 of the group size, well inside
# the one-percent error these reports allow, with bounded sketch memory.
QUANTILE_ACCURACY = 1000


def _quantiles(col: F.Column) -> F.Column:
    return F.percentile_approx(col, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("q")


def _quantile_columns() -> list:
    return [F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p95", "p99"))]


def arrival_delay_quantiles(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Per application, approximate 50/95/99th percentiles of arrival delay in ms."""
    msgs = _messages(spark, base, messages)
    delay = F.unix_millis("broker_ts") - F.unix_millis("rowtime")
    per_app = msgs.groupBy("serverAppId").agg(F.count(F.lit(1)).alias("messages"), _quantiles(delay))
    return per_app.select("serverAppId", "messages", *_quantile_columns())


def process_time_quantiles(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Per endpoint, approximate 50/95/99th percentiles of processing time."""
    msgs = _messages(spark, base, messages).filter(F.col("processTime").isNotNull())
    per_endpoint = msgs.groupBy(*ENDPOINT).agg(F.count(F.lit(1)).alias("timed"), _quantiles(F.col("processTime")))
    return per_endpoint.select(*ENDPOINT, "timed", *_quantile_columns())


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_endpoints(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Per application, estimated number of distinct (interface, method) pairs."""
    msgs = _messages(spark, base, messages).filter(
        F.col("serverInterface").isNotNull() & F.col("serverMethod").isNotNull()
    )
    return msgs.groupBy("serverAppId").agg(
        F.approx_count_distinct(F.struct("serverInterface", "serverMethod"), DISTINCT_RSD).alias("estimate")
    )


def traffic_gaps(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Runs of empty minutes between an application's first and last message.

    Messages are first reduced to distinct (application, minute) pairs, so the
    per-application window sees at most one row per minute of the time span,
    however many messages a hot application sends.
    """
    msgs = _messages(spark, base, messages).filter(F.col("serverAppId").isNotNull())
    minutes = msgs.select("serverAppId", minute_start("rowtime").alias("minute")).distinct()
    nxt = F.lead("minute").over(Window.partitionBy("serverAppId").orderBy("minute"))
    steps = minutes.withColumn("next_minute", nxt)
    gap_minutes = ((F.unix_seconds("next_minute") - F.unix_seconds("minute")) / 60).cast("bigint") - 1
    return steps.filter(gap_minutes > 0).select(
        "serverAppId",
        (F.col("minute") + F.expr("INTERVAL 60 SECONDS")).alias("gap_start"),
        F.col("next_minute").alias("gap_end"),
        gap_minutes.alias("minutes"),
    )


def daily_counts(messages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Requests and errors per application and calendar day of ``requestTime`` in ``zone``."""
    timed = messages.filter(F.col("requestTime").isNotNull())
    return timed.groupBy(day_key("requestTime", zone).alias("day_key"), "serverAppId").agg(
        F.count(F.lit(1)).alias("requests"), count_status("status", StatusClass.ERROR).alias("errors")
    )


def daily_counts_by_zone(spark: SparkSession, base: str, zone: str = "Asia/Shanghai", messages: DataFrame | None = None) -> DataFrame:
    """Daily requests and errors per application, days cut in the operators' zone.

    The report runs in Asia/Shanghai unless another IANA zone is given;
    ``daily_counts`` itself defaults to UTC.
    """
    return daily_counts(_messages(spark, base, messages), zone)


def late_messages(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Messages a record-at-a-time stream with a 2-second watermark would drop."""
    return lateness.late_messages(_messages(spark, base, messages))


def late_rows_per_window(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """Per window end, messages that arrived after the window had closed."""
    return lateness.late_rows_per_window(_messages(spark, base, messages))


def rollup_sql(spark: SparkSession, base: str, messages: DataFrame | None = None) -> DataFrame:
    """The rollup as one SQL statement over a view of decoded logs, inserted by position into a metric table."""
    _messages(spark, base, messages).createOrReplaceTempView("global_soa_logs")
    register_sql_functions(spark)
    sink = fresh_dir(spark, "rollup_sql")
    write_metrics(conform(spark.sql(ROLLUP_SPARK_SQL), METRIC_SCHEMA, by_position=True), sink)
    return read_metrics(spark, sink)


# The rollup in Spark SQL.  The request minute is grouped under its own name
# (``request_minute``): grouping by ``requestTime`` would bind the raw column.
ROLLUP_SPARK_SQL = f"""
SELECT window.end AS window_end,
       request_minute,
       {DAY_KEY_SQL},
       log_type, serverAppId, serverInterface, serverMethod, logSide,
       max(requestLegnth), sum(requestLegnth),
       max(responseLength), sum(responseLength),
       max(processTime), sum(processTime),
       count(requestTime),
       count_if(status_is(status, 'ERROR')),
       count_if(status_is(status, 'SOA_ERROR')),
       count_if(status_is(status, 'STATUS_3XX')),
       count_if(status_is(status, 'STATUS_4XX')),
       count_if(status_is(status, 'STATUS_5XX'))
FROM (SELECT *, requestTime - requestTime % 60000 AS request_minute FROM global_soa_logs)
GROUP BY window(rowtime, '60 seconds'), request_minute,
         {DAY_KEY_SQL},
         log_type, serverAppId, serverInterface, serverMethod, logSide
"""


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over the raw tables as views.

# Valid messages: one per record key, decoded by the strict wire rules.
VALID_MESSAGES_SQL = r"""
WITH records AS (
  SELECT * FROM log_messages
  QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY broker_ts) = 1
), objects AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
                 THEN value::JSON END AS j
  FROM records
), checked AS (
  SELECT *,
    json_extract_string(j, '$."@timestamp"') AS ts_text,
    j IS NOT NULL
    AND json_type(j, '$."@timestamp"') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(j, '$."@timestamp"'),
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
    AND try_cast(json_extract_string(j, '$."@timestamp"') AS TIMESTAMPTZ) IS NOT NULL
    AND (coalesce(json_type(j, '$.requestTime'), 'NULL') = 'NULL'
         OR (json_type(j, '$.requestTime') IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(j, '$.requestTime') AS BIGINT) IS NOT NULL))
    AND (coalesce(json_type(j, '$.requestLegnth'), 'NULL') = 'NULL'
         OR (json_type(j, '$.requestLegnth') IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(j, '$.requestLegnth') AS BIGINT) IS NOT NULL))
    AND (coalesce(json_type(j, '$.responseLength'), 'NULL') = 'NULL'
         OR (json_type(j, '$.responseLength') IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(j, '$.responseLength') AS BIGINT) IS NOT NULL))
    AND (coalesce(json_type(j, '$.processTime'), 'NULL') = 'NULL'
         OR (json_type(j, '$.processTime') IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(j, '$.processTime') AS BIGINT) IS NOT NULL))
    AND (coalesce(json_type(j, '$.log_type'), 'NULL') = 'NULL'
         OR (json_type(j, '$.log_type') IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(j, '$.log_type') AS INTEGER) IS NOT NULL))
    AND (coalesce(json_type(j, '$.status'), 'NULL') = 'NULL'
         OR (json_type(j, '$.status') IN ('BIGINT', 'UBIGINT')
             AND try_cast(json_extract_string(j, '$.status') AS INTEGER) IS NOT NULL))
    AND coalesce(json_type(j, '$.serverAppId'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.serverInterface'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.serverMethod'), 'NULL') IN ('NULL', 'VARCHAR')
    AND coalesce(json_type(j, '$.logSide'), 'NULL') IN ('NULL', 'VARCHAR') AS ok
  FROM objects
), valid AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
    CAST(ts_text AS TIMESTAMPTZ) AS rowtime,
    json_extract_string(j, '$.requestTime')::BIGINT AS requestTime,
    json_extract_string(j, '$.log_type')::INTEGER AS log_type,
    json_extract_string(j, '$.serverAppId') AS serverAppId,
    json_extract_string(j, '$.serverInterface') AS serverInterface,
    json_extract_string(j, '$.serverMethod') AS serverMethod,
    json_extract_string(j, '$.logSide') AS logSide,
    json_extract_string(j, '$.requestLegnth')::BIGINT AS requestLegnth,
    json_extract_string(j, '$.responseLength')::BIGINT AS responseLength,
    json_extract_string(j, '$.processTime')::BIGINT AS processTime,
    json_extract_string(j, '$.status')::INTEGER AS status
  FROM checked WHERE ok
)
"""

LOG_DECODE_SQL = VALID_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, rowtime, requestTime, log_type, serverAppId, serverInterface,
       serverMethod, logSide, requestLegnth, responseLength, processTime, status
FROM valid
"""

# Rejects carry a free-text reason; only which records are rejected is fixed.
LOG_REJECTS_SQL = VALID_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, broker_ts, value, 'rejected' AS reason
FROM checked WHERE NOT ok OR ok IS NULL
"""

MESSAGE_DEDUPE_SQL = """
SELECT kafka_partition, kafka_offset, broker_ts, msg_key, value FROM log_messages
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY broker_ts) = 1
"""

OFFSET_GAPS_SQL = """
SELECT kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       count(DISTINCT kafka_offset) AS records,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing,
       count(*) - count(DISTINCT kafka_offset) AS redelivered
FROM log_messages GROUP BY kafka_partition
"""

# The rollup over any relation ``src`` of decoded lines.
_ROLLUP_BODY = """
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
FROM src
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

_ROLLUP_SELECT = """
SELECT date, requestTime_ AS requestTime, tableDate, logType, serverAppId, serverInterface, serverMethod,
       logSide, maxRequestLegnth, sumRequestLegnth, maxResponseLegnth, sumResponseLegnth,
       maxProcessTime, sumProcessTime, count, errorCount, soaErrorCount, status3xxcount,
       status4xxcount, status5xxcount
FROM rolled
"""

ROLLUP_BACKFILL_SQL = (
    VALID_MESSAGES_SQL + ", src AS (SELECT * FROM valid), rolled AS (" + _ROLLUP_BODY + ")" + _ROLLUP_SELECT
)

TIME_KEYS_SQL = VALID_MESSAGES_SQL + """
SELECT kafka_partition, kafka_offset, requestTime,
       requestTime - requestTime % 60000 AS request_minute,
       strftime(make_timestamp(requestTime * 1000), '%Y%m%d') AS day_key,
       to_timestamp((epoch_us(rowtime) - (epoch_us(rowtime) % 60000000 + 60000000) % 60000000 + 60000000) / 1000000.0) AS window_end
FROM valid
"""

WINDOW_COUNTS_SQL = VALID_MESSAGES_SQL + """
SELECT to_timestamp((epoch_us(rowtime) - (epoch_us(rowtime) % 60000000 + 60000000) % 60000000) / 1000000.0) AS window_start,
       to_timestamp((epoch_us(rowtime) - (epoch_us(rowtime) % 60000000 + 60000000) % 60000000 + 60000000) / 1000000.0) AS window_end,
       count(*) AS messages, count(requestTime) AS with_request_time
FROM valid GROUP BY 1, 2
"""

STATUS_CLASS_COUNTS_SQL = VALID_MESSAGES_SQL + """
SELECT serverAppId, count(*) AS messages,
       count(*) FILTER (WHERE status > 0) AS positive,
       count(*) AS ok,
       count(*) FILTER (WHERE status BETWEEN 1 AND 9 OR status >= 500) AS error,
       count(*) FILTER (WHERE status BETWEEN 1 AND 9) AS soa_error,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS status_3xx,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS status_4xx,
       count(*) FILTER (WHERE status >= 500) AS status_5xx
FROM valid GROUP BY serverAppId
"""

STATUS_COUNT_BY_NAME_SQL = VALID_MESSAGES_SQL + """
SELECT serverAppId, 'STATUS_5XX' AS class, count(*) FILTER (WHERE status >= 500) AS matched
FROM valid GROUP BY serverAppId
"""

STATUS_HISTOGRAM_SQL = VALID_MESSAGES_SQL + """
SELECT status, count(*) AS messages FROM valid GROUP BY status
"""

ENDPOINT_INVENTORY_SQL = VALID_MESSAGES_SQL + """
SELECT serverAppId, serverInterface, serverMethod, count(*) AS messages,
       min(rowtime) AS first_seen, max(rowtime) AS last_seen, count(DISTINCT logSide) AS sides
FROM valid GROUP BY serverAppId, serverInterface, serverMethod
"""

TOP_ERROR_ENDPOINTS_SQL = VALID_MESSAGES_SQL + """
, per AS (
  SELECT serverAppId, serverInterface, serverMethod,
         count(*) FILTER (WHERE status BETWEEN 1 AND 9 OR status >= 500) AS errors, count(*) AS messages
  FROM valid GROUP BY serverAppId, serverInterface, serverMethod
)
SELECT CAST(row_number() OVER (ORDER BY errors DESC, serverAppId ASC NULLS FIRST,
              serverInterface ASC NULLS FIRST, serverMethod ASC NULLS FIRST) AS INTEGER) AS rank,
       serverAppId, serverInterface, serverMethod, errors, messages
FROM per WHERE errors > 0
QUALIFY rank <= 10
"""

TOP_SLOW_ENDPOINTS_SQL = VALID_MESSAGES_SQL + """
, per AS (
  SELECT serverAppId, serverInterface, serverMethod, max(processTime) AS max_process_time, count(*) AS messages
  FROM valid GROUP BY serverAppId, serverInterface, serverMethod
)
SELECT CAST(row_number() OVER (ORDER BY max_process_time DESC, serverAppId ASC NULLS FIRST,
              serverInterface ASC NULLS FIRST, serverMethod ASC NULLS FIRST) AS INTEGER) AS rank,
       serverAppId, serverInterface, serverMethod, max_process_time, messages
FROM per WHERE max_process_time IS NOT NULL
QUALIFY rank <= 10
"""

LARGEST_RESPONSES_SQL = VALID_MESSAGES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY responseLength DESC, kafka_partition, kafka_offset) AS INTEGER) AS rank,
       kafka_partition, kafka_offset, serverAppId, serverInterface, serverMethod, responseLength
FROM valid WHERE responseLength IS NOT NULL
QUALIFY rank <= 10
"""

LOG_FIELD_NULL_AUDIT_SQL = VALID_MESSAGES_SQL + """
SELECT field, nulls, (SELECT count(*) FROM valid) AS messages FROM (
  SELECT 'requestTime' AS field, count(*) FILTER (WHERE requestTime IS NULL) AS nulls FROM valid
  UNION ALL SELECT 'log_type', count(*) FILTER (WHERE log_type IS NULL) FROM valid
  UNION ALL SELECT 'serverAppId', count(*) FILTER (WHERE serverAppId IS NULL) FROM valid
  UNION ALL SELECT 'serverInterface', count(*) FILTER (WHERE serverInterface IS NULL) FROM valid
  UNION ALL SELECT 'serverMethod', count(*) FILTER (WHERE serverMethod IS NULL) FROM valid
  UNION ALL SELECT 'logSide', count(*) FILTER (WHERE logSide IS NULL) FROM valid
  UNION ALL SELECT 'requestLegnth', count(*) FILTER (WHERE requestLegnth IS NULL) FROM valid
  UNION ALL SELECT 'responseLength', count(*) FILTER (WHERE responseLength IS NULL) FROM valid
  UNION ALL SELECT 'processTime', count(*) FILTER (WHERE processTime IS NULL) FROM valid
  UNION ALL SELECT 'status', count(*) FILTER (WHERE status IS NULL) FROM valid
)
"""

CLIENT_SERVER_MISMATCH_SQL = VALID_MESSAGES_SQL + """
SELECT * FROM (
  SELECT serverAppId, serverInterface, serverMethod, requestTime - requestTime % 60000 AS request_minute,
         count(*) FILTER (WHERE logSide = 'client') AS client,
         count(*) FILTER (WHERE logSide = 'server') AS server
  FROM valid WHERE requestTime IS NOT NULL
  GROUP BY 1, 2, 3, 4
) WHERE client > 0 AND server > 0 AND client <> server
"""

CLOCK_SKEW_SUMMARY_SQL = VALID_MESSAGES_SQL + """
SELECT serverAppId, count(*) AS pairs,
       min(epoch_ms(rowtime) - requestTime) AS min_skew_ms,
       max(epoch_ms(rowtime) - requestTime) AS max_skew_ms,
       avg(epoch_ms(rowtime) - requestTime)::DOUBLE AS avg_skew_ms
FROM valid WHERE requestTime IS NOT NULL GROUP BY serverAppId
"""

TRAFFIC_GAPS_SQL = VALID_MESSAGES_SQL + """
, minutes AS (
  SELECT DISTINCT serverAppId, date_trunc('minute', rowtime) AS minute FROM valid WHERE serverAppId IS NOT NULL
), steps AS (
  SELECT serverAppId, minute, lead(minute) OVER (PARTITION BY serverAppId ORDER BY minute) AS next_minute
  FROM minutes
)
SELECT serverAppId, minute + INTERVAL 60 SECOND AS gap_start, next_minute AS gap_end,
       ((epoch(next_minute) - epoch(minute)) / 60)::BIGINT - 1 AS minutes
FROM steps WHERE ((epoch(next_minute) - epoch(minute)) / 60)::BIGINT - 1 > 0
"""

DAILY_COUNTS_BY_ZONE_SQL = VALID_MESSAGES_SQL + """
SELECT strftime(timezone('Asia/Shanghai', make_timestamptz(requestTime * 1000)), '%Y%m%d') AS day_key,
       serverAppId, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 1 AND 9 OR status >= 500) AS errors
FROM valid WHERE requestTime IS NOT NULL GROUP BY 1, 2
"""

_LATENESS_SQL = VALID_MESSAGES_SQL + """
, ordered AS (
  SELECT *,
    max(rowtime) OVER (ORDER BY broker_ts, kafka_partition, kafka_offset
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 SECOND AS watermark,
    to_timestamp((epoch_us(rowtime) - (epoch_us(rowtime) % 60000000 + 60000000) % 60000000 + 60000000) / 1000000.0) AS window_end
  FROM valid
), flagged AS (
  SELECT *, coalesce(window_end <= watermark, false) AS late FROM ordered
)
"""

LATE_MESSAGES_SQL = _LATENESS_SQL + """
SELECT kafka_partition, kafka_offset, broker_ts, rowtime, window_end, watermark FROM flagged WHERE late
"""

LATE_ROWS_PER_WINDOW_SQL = _LATENESS_SQL + """
SELECT * FROM (
  SELECT window_end, count(*) FILTER (WHERE late) AS late, count(*) AS messages,
         max(CASE WHEN late THEN epoch_ms(watermark) - epoch_ms(window_end) END) AS max_lateness_ms
  FROM flagged GROUP BY window_end
) WHERE late > 0
"""
