"""The written per-minute metric table, partitioned by request day ``tableDate``.

Partitioning by day lets a rerun replace exactly one day
(``partitionOverwriteMode=dynamic``) and lets readers prune days.  Rows whose
request time is unknown have a NULL day and land in Spark's default partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logroll.schemas import METRIC_SCHEMA

PARTITION_COLUMN = "tableDate"


def write_metrics(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write metric rows partitioned by ``tableDate``; ``overwrite`` replaces only the days written."""
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def replace_day(df: DataFrame, path: str, day: str) -> None:
    """Make ``df`` the whole content of one day's partition, also when it has no rows."""
    df.drop(PARTITION_COLUMN).write.mode("overwrite").parquet(f"{path}/{PARTITION_COLUMN}={day}")


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the metric table back in sink column order."""
    return spark.read.schema(METRIC_SCHEMA).parquet(path).select(*METRIC_SCHEMA.names)
