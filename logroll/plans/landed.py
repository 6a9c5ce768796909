"""Land the log topic once as a typed table, and read it back for the analytics.

Every log job can decode the raw topic itself, but at scale the parse is the
costly part.  ``land_logs`` decodes each record once, removes redelivered
copies (combined map-side first, so even a record repeated very often never
piles up in one task), and writes the valid messages range-partitioned by
(kafka_partition, kafka_offset): files are laid out per topic partition with
tight offset statistics, which later offset-range reads prune on.  Rejects go
to a quarantine table.  ``landed_messages`` hands the table to any log job via
its ``messages=`` argument, so the analytics never parse again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.operators import decode
from logroll.plans.logs import raw_logs

LANDED_COLUMNS = ("kafka_partition", "kafka_offset", "broker_ts") + decode.LOG_COLUMNS


def land_logs(spark: SparkSession, base: str, landed: str, quarantine: str) -> None:
    """Decode the topic once; write valid messages by topic partition and rejects apart."""
    classified = decode.classify_log_records(raw_logs(spark, base))
    narrow = classified.select(
        *LANDED_COLUMNS,
        decode.REASON,
        F.when(F.col(decode.REASON).isNotNull(), F.col("value")).alias("value"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        decode.distinct_records(decode.rejected(narrow)).write.mode("overwrite").parquet(quarantine)
        valid = decode.distinct_records(decode.accepted(narrow)).select(*LANDED_COLUMNS)
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        laid_out = valid.repartitionByRange(n, *decode.RECORD_KEY).sortWithinPartitions(*decode.RECORD_KEY)
        laid_out.write.mode("overwrite").partitionBy("kafka_partition").parquet(landed)
    finally:
        narrow.unpersist()


def landed_messages(spark: SparkSession, landed: str) -> DataFrame:
    """The landed valid messages, in the column order of decoded messages."""
    return spark.read.parquet(landed).select(*LANDED_COLUMNS)
