"""Idempotent upsert of collector metric rows into a globally merged metric table.

The target has two parts, both partitioned by the hour of the window end.  ``rows`` keeps what each
collector reported for a group, once.  ``merged`` holds one row per group of the eight metric keys.  A batch
first appends its new reports and then rebuilds the merged hours it touches from all reports of those hours.

So re-applying a batch (a replayed micro-batch, a rerun) changes nothing, the result does not
depend on how rows were batched, and a job that dies while it replaces an hour loses nothing: the
replayed batch rebuilds that hour from the kept reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logroll.operators.rollup import merge_metrics
from logroll.schemas import MERGED_METRIC_SCHEMA, METRIC_KEYS
from logroll.sources.tables import read_parquet_if_exists

HOUR = "window_hour"


def _hour(col: str = "date"):
    """The UTC hour as a number that Spark also reads back from a folder name; 0 without a time."""
    text = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col(col)), "yyyyMMddHH")
    return F.coalesce(text.cast("bigint"), F.lit(0))


def same_key(left: DataFrame, right: DataFrame, extra: tuple[str, ...] = ()) -> Column:
    """The condition that two frames agree in the eight metric keys and ``extra``; NULL equals NULL."""
    cols = list(METRIC_KEYS) + list(extra)
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def apply_metric_batch(batch: DataFrame, target: str) -> None:
    """Merge the collector rows of ``batch`` into the table at ``target``."""
    spark = batch.sparkSession
    columns = [c for c in MERGED_METRIC_SCHEMA.names if c != "collectors"] + ["collector"]
    rows = batch.select(*columns).dropDuplicates(["collector", *METRIC_KEYS]).withColumn(HOUR, _hour())
    hours = [r[0] for r in rows.select(HOUR).distinct().collect()]
    if not hours:
        return
    kept = read_parquet_if_exists(spark, f"{target}/rows")
    if kept is not None:
        kept = kept.filter(F.col(HOUR).isin(hours))
        rows = rows.join(kept, same_key(rows, kept, ("collector",)), "left_anti")
    rows.write.mode("append").partitionBy(HOUR).parquet(f"{target}/rows")
    touched = spark.read.parquet(f"{target}/rows").filter(F.col(HOUR).isin(hours))
    (
        merge_metrics(touched).withColumn(HOUR, _hour())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(HOUR)
        .parquet(f"{target}/merged")
    )


def read_merged(spark, target: str) -> DataFrame:
    """The merged metric table in its twenty-one output columns."""
    return spark.read.parquet(f"{target}/merged").select(*MERGED_METRIC_SCHEMA.names)


def upsert_in_batches(rows: DataFrame, target: str, batch_hours: int = 1, order: str = "emitted_at") -> int:
    """Apply ``rows`` to ``target`` in consecutive batches of ``batch_hours`` hours of ``order``.

    Returns the number of batches.  Each batch reads its time range by bounds that reach the scan; rows
    without a time come first.
    """
    seconds = 3600 * batch_hours
    found = rows.select(F.floor(F.unix_seconds(order) / seconds).alias("b")).distinct().collect()
    batches = sorted((r["b"] for r in found), key=lambda b: (b is not None, b))
    for b in batches:
        at = F.col(order)
        within = at.isNull() if b is None else (at >= F.timestamp_seconds(F.lit(b * seconds))) & (at < F.timestamp_seconds(F.lit((b + 1) * seconds)))
        apply_metric_batch(rows.filter(within), target)
    return len(batches)
