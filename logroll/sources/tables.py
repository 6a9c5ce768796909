"""Table access by name.

Tables of the data set are Parquet folders or files named ``<table>.parquet``
below one base directory.  Readers never name a concrete location: callers
pass the base directory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The six tables of the service-log data set.
LOG_TABLES = (
    "log_messages",
    "log_archive",
    "minute_metrics",
    "score_lines",
    "count_requests",
    "api_responses",
)

# Tables shared with other projects that live beside them and may be counted.
SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


SCAN_PARTITIONS = "spark.logroll.scanPartitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows out to ``partitions`` tasks before CPU-heavy work, if the caller asks for it.

    Without a number, or the session setting ``spark.logroll.scanPartitions``, the scan's
    own splits stay and nothing is shuffled.  It helps where a few large files have one row group each.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SCAN_PARTITIONS, "0"))
    return df.repartition(partitions) if partitions else df


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write; a table that cannot be read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
