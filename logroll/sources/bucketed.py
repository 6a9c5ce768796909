"""Tables that keep their rows in buckets by key, so that work on the key needs no shuffle of what is stored.

A table lives in a folder and is registered in the session's catalog under a name made from that folder, so a new session
finds it again.  Its first-level partitions are runs: writing a run replaces that run alone.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logroll.sources.tables import read_parquet_if_exists


def open_bucketed(spark: SparkSession, path: str, schema: StructType, run: str, key: tuple[str, ...], buckets: int) -> str:
    """Register the table at ``path``, which may be empty so far, and return its name.

    ``schema`` includes the partition column ``run``.  A table must always be opened with the ``buckets`` it was written with.
    """
    name = "bucketed_" + hashlib.sha256(path.encode()).hexdigest()[:16]
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != run)
        kind = schema[run].dataType.simpleString()
        keys = ", ".join(f"`{k}`" for k in key)
        location = path.replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}, `{run}` {kind}) USING parquet PARTITIONED BY (`{run}`) "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        if read_parquet_if_exists(spark, path) is not None:
            spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def write_run(rows: DataFrame, name: str) -> None:
    """Make ``rows`` the whole content of the runs they belong to."""
    table = rows.sparkSession.table(name)
    rows.select(*table.columns).write.option("partitionOverwriteMode", "dynamic").insertInto(name, overwrite=True)
