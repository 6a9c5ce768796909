"""Close the metrics every night: take in the day's log records and bring all metric tables up to date.

A store folder holds what the nights have written:

- ``landed``: valid messages, in buckets by topic partition and offset, one partition a night;
- ``quarantine``: records that cannot be decoded;
- ``parts``: per-minute metrics of each night's messages alone;
- ``minutes``, ``hours``, ``days``: the metric tables, partitioned by request day;
- ``balance``: one row a night.

A night decodes its own records only.  A late message may belong to an earlier day; that day's metrics are then merged anew from
the parts.  Every step replaces what the same night wrote before, so a night that failed or ran already can be repeated.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from logroll.operators import decode
from logroll.operators.rollup import hourly_rollup, merge_aggregates, service_rollup
from logroll.plans.backfill import daily_totals
from logroll.plans.landed import LANDED_COLUMNS
from logroll.plans.logs import VALID_MESSAGES_SQL, raw_logs
from logroll.schemas import METRIC_KEYS, METRIC_SCHEMA
from logroll.session import fresh_dir
from logroll.sources.bucketed import open_bucketed, write_run
from logroll.sources.metric_table import PARTITION_COLUMN, read_metrics, write_metrics
from logroll.sources.tables import read_parquet_if_exists

RUN = "run_day"
BUCKETS = 64


def _of_days(days: list[str | None]) -> Column:
    """Rows of the given request days, one of which may be unknown, as a filter that prunes partitions."""
    day = F.col(PARTITION_COLUMN)
    known = day.isin([d for d in days if d is not None])
    return known | day.isNull() if None in days else known


def _taken_before(rows: DataFrame, run_day: date, first_offset: int) -> DataFrame:
    """Keys that earlier nights stored, from the lowest offset on that this night could repeat."""
    return rows.where((F.col(RUN) < F.lit(run_day)) & (F.col("kafka_offset") >= first_offset)).select(*decode.RECORD_KEY)


def take_in(records: DataFrame, store: str, run_day: date, buckets: int = BUCKETS) -> tuple[DataFrame, dict[str, int]]:
    """Land one night's raw ``records``; returns its new messages and how many records, copies, rejects and messages it has.

    Copies are combined before they are shuffled.  A record that an earlier night took in counts as a copy.
    """
    spark = records.sparkSession
    classified = decode.classify_log_records(records)
    fields = [*LANDED_COLUMNS[2:], decode.REASON]
    text = F.when(F.col(decode.REASON).isNotNull(), F.col("value")).alias("value")
    one = F.first(F.struct(*fields, text)).alias("record")
    once = classified.groupBy(*decode.RECORD_KEY).agg(F.count(F.lit(1)).alias("received"), one).select(*decode.RECORD_KEY, "received", "record.*")
    aside = fresh_dir(spark, "night")
    once.write.parquet(f"{aside}/received")
    once = spark.read.parquet(f"{aside}/received")

    read, first_offset = once.agg(F.sum("received"), F.min("kafka_offset")).first()
    schema = StructType([once.schema[c] for c in LANDED_COLUMNS]).add(RUN, DateType())
    landed = open_bucketed(spark, f"{store}/landed", schema, RUN, decode.RECORD_KEY, buckets)
    new = once.join(_taken_before(spark.table(landed), run_day, first_offset or 0), list(decode.RECORD_KEY), "left_anti")
    refused = read_parquet_if_exists(spark, f"{store}/quarantine")
    if refused is not None:
        new = new.join(_taken_before(refused, run_day, first_offset or 0), list(decode.RECORD_KEY), "left_anti")

    # Written aside, since the landed table cannot be read while it is replaced.
    new.write.parquet(f"{aside}/new")
    new = spark.read.parquet(f"{aside}/new")

    messages = new.where(F.col(decode.REASON).isNull()).withColumn(RUN, F.lit(run_day))
    write_run(messages.repartition(buckets, *decode.RECORD_KEY), landed)
    rejects = new.where(F.col(decode.REASON).isNotNull()).select(*decode.RECORD_KEY, "broker_ts", "value", F.col(decode.REASON).alias("reason"))
    rejects.write.mode("overwrite").parquet(f"{store}/quarantine/{RUN}={run_day}")
    messages = spark.table(landed).where(F.col(RUN) == F.lit(run_day))
    counts = {"messages": messages.count(), "rejects": spark.read.schema(rejects.schema).parquet(f"{store}/quarantine/{RUN}={run_day}").count()}
    return messages, {"records": read or 0, "copies": (read or 0) - counts["messages"] - counts["rejects"], **counts}


def update_metrics(messages: DataFrame, store: str, run_day: date) -> dict[str, int]:
    """Merge one night's messages into the metric tables; returns how many groups are new and how many grew."""
    spark = messages.sparkSession
    part = f"{store}/parts/{RUN}={run_day}"
    # The folder is replaced as a whole, so no day stays from an earlier try.
    service_rollup(messages).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(part)
    own = spark.read.schema(METRIC_SCHEMA).parquet(part)
    days = [r[0] for r in own.select(PARTITION_COLUMN).distinct().collect()]
    if not days:
        return {"new_groups": 0, "changed_groups": 0}

    parts = spark.read.schema(StructType([*METRIC_SCHEMA.fields]).add(RUN, DateType())).parquet(f"{store}/parts").where(_of_days(days))
    now, before = F.max(F.col(RUN) == F.lit(run_day)), F.max(F.col(RUN) < F.lit(run_day))
    groups = parts.groupBy(*METRIC_KEYS).agg(now.alias("now"), before.alias("before")).where("now")
    new, changed = groups.agg(F.count_if(~F.col("before")), F.count_if("before")).first()

    write_metrics(parts.groupBy(*METRIC_KEYS).agg(*merge_aggregates()).select(*METRIC_SCHEMA.names), f"{store}/minutes")
    minutes = read_metrics(spark, f"{store}/minutes").where(_of_days(days))
    write_metrics(daily_totals(minutes), f"{store}/days")
    write_metrics(hourly_rollup(minutes, PARTITION_COLUMN), f"{store}/hours")
    return {"new_groups": new, "changed_groups": changed}


BALANCE = "records bigint, copies bigint, rejects bigint, messages bigint, new_groups bigint, changed_groups bigint"


def close_night(spark: SparkSession, records: DataFrame, store: str, run_day: date, buckets: int = BUCKETS) -> None:
    """Take in the records that arrived on the UTC day ``run_day`` and write the night's balance.

    Nights are closed in the order of their days.  Repeating one changes nothing.
    """
    start = datetime.combine(run_day, time(), timezone.utc)
    arrived = (F.col("broker_ts") >= F.lit(start)) & (F.col("broker_ts") < F.lit(start + timedelta(days=1)))
    messages, counts = take_in(records.where(arrived), store, run_day, buckets)
    counts |= update_metrics(messages, store, run_day)
    row = spark.range(1).select(*(F.lit(counts[c.split()[0]]).cast("bigint").alias(c.split()[0]) for c in BALANCE.split(", ")))
    row.write.mode("overwrite").parquet(f"{store}/balance/{RUN}={run_day}")


def read_balance(spark: SparkSession, store: str) -> DataFrame:
    """One row for each night: what arrived, what became of it and which metric groups it touched."""
    names = [c.split()[0] for c in BALANCE.split(", ")]
    return spark.read.schema(f"{BALANCE}, {RUN} date").parquet(f"{store}/balance").select(RUN, *names)


def nightly_metrics_close(spark: SparkSession, base: str) -> DataFrame:
    """Close every night of the log topic in turn, in a fresh store, and return the balance of all nights."""
    records = raw_logs(spark, base)
    nights = sorted(r[0] for r in records.select(F.to_date("broker_ts")).distinct().collect())
    store = fresh_dir(spark, "nightly")
    for night in nights:
        close_night(spark, records, store, night)
    return read_balance(spark, store)


_GROUP_SQL = "date, requestTime, tableDate, logType, serverAppId, serverInterface, serverMethod, logSide"
# DuckDB statement of ``nightly_metrics_close``.
NIGHTLY_METRICS_CLOSE_SQL = (
    VALID_MESSAGES_SQL
    + f""", arrivals AS (
  SELECT broker_ts::DATE AS run_day,
         row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY broker_ts) > 1 AS again
  FROM log_messages
), grouped AS (
  SELECT DISTINCT broker_ts::DATE AS run_day,
         to_timestamp((floor(epoch(rowtime) / 60) + 1) * 60) AS date, requestTime // 60000 AS requestTime,
         strftime(make_timestamp(requestTime * 1000), '%Y%m%d') AS tableDate, log_type AS logType,
         serverAppId, serverInterface, serverMethod, logSide
  FROM valid
), ranked AS (
  SELECT run_day, row_number() OVER (PARTITION BY {_GROUP_SQL} ORDER BY run_day) = 1 AS first_run FROM grouped
)
SELECT a.run_day, a.records, a.copies, a.records - a.copies - coalesce(m.messages, 0) AS rejects, coalesce(m.messages, 0) AS messages,
       coalesce(g.new_groups, 0) AS new_groups, coalesce(g.changed_groups, 0) AS changed_groups
FROM (SELECT run_day, count(*) AS records, count(*) FILTER (WHERE again) AS copies FROM arrivals GROUP BY run_day) a
LEFT JOIN (SELECT broker_ts::DATE AS run_day, count(*) AS messages FROM valid GROUP BY 1) m USING (run_day)
LEFT JOIN (SELECT run_day, count(*) FILTER (WHERE first_run) AS new_groups,
                  count(*) FILTER (WHERE NOT first_run) AS changed_groups FROM ranked GROUP BY run_day) g USING (run_day)
"""
)
