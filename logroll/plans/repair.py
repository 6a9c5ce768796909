"""Correct streamed per-minute metrics that missed late messages.

The continuous rollup drops messages whose window has closed.  This job computes every group that such a message belongs to anew
from all its messages and puts it into the written metric table, which then agrees with a batch rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.operators.decode import LOG_COLUMNS
from logroll.operators.lateness import annotate_lateness
from logroll.operators.rollup import service_rollup
from logroll.operators.upsert import same_key
from logroll.plans.logs import _LATENESS_SQL, ROLLUP_BACKFILL_SQL
from logroll.schemas import METRIC_KEYS, METRIC_SCHEMA
from logroll.session import fresh_dir
from logroll.sources.metric_table import PARTITION_COLUMN, read_metrics, write_metrics


def late_groups(messages: DataFrame, delay_seconds: int = 2) -> DataFrame:
    """Metrics of all groups with late messages, over all their messages, and ``late``, the number of late ones.

    A batch of a stream drops at most the messages that a record-at-a-time stream would, so these groups
    cover whatever the stream lost.
    """
    keep = tuple(c for c in LOG_COLUMNS if c != "rowtime")
    return service_rollup(annotate_lateness(messages, delay_seconds, keep=keep), flag="late").where("late > 0")


def repair_metrics(spark: SparkSession, repairs: DataFrame, metrics_path: str) -> None:
    """Put each row of ``repairs`` in the place of the row with the same eight keys, or add it.

    ``repairs`` is read more than once and should be a stored table.  Only the days it touches are rewritten.  They are
    written aside first, since a day cannot be read while it is replaced; repeating a repair changes nothing.
    """
    days = [r[0] for r in repairs.select(PARTITION_COLUMN).distinct().collect()]
    if not days:
        return
    day = F.col(PARTITION_COLUMN)
    touched = read_metrics(spark, metrics_path).where(day.isin([d for d in days if d is not None]) | (day.isNull() if None in days else F.lit(False)))
    kept = touched.join(repairs, same_key(touched, repairs), "left_anti")
    aside = fresh_dir(spark, "repaired_days")
    write_metrics(kept.unionByName(repairs.select(*METRIC_SCHEMA.names)), aside)
    write_metrics(read_metrics(spark, aside), metrics_path)


def repair_late_metrics(spark: SparkSession, messages: DataFrame, metrics_path: str, repairs_path: str) -> DataFrame:
    """Find the groups with late messages, store them at ``repairs_path`` and correct the metric table."""
    late_groups(messages).write.mode("overwrite").parquet(repairs_path)
    repairs = spark.read.parquet(repairs_path)
    repair_metrics(spark, repairs, metrics_path)
    return repairs


_KEY_SQL = " AND ".join(f"r.{k} IS NOT DISTINCT FROM l.{k}" for k in METRIC_KEYS)
# The rows of ``late_groups``.
LATE_GROUPS_SQL = f"""
SELECT r.*, l.late FROM ({ROLLUP_BACKFILL_SQL}) r JOIN (
  SELECT window_end AS date, requestTime - requestTime % 60000 AS requestTime,
         strftime(make_timestamp(requestTime * 1000), '%Y%m%d') AS tableDate, log_type AS logType,
         serverAppId, serverInterface, serverMethod, logSide, count(*) FILTER (WHERE late) AS late
  FROM ({_LATENESS_SQL} FROM flagged) GROUP BY ALL HAVING count(*) FILTER (WHERE late) > 0
) l ON {_KEY_SQL}
"""
