"""Row counts of tables in an external relational database, counted by the database.

The database is registered as a Spark catalog (``JDBCTableCatalog``) with
aggregate pushdown on; ``count(*)`` over one of its tables then appears in the
plan as ``PushedAggregates: [COUNT(*)]`` and no table row is fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.plans.counts import check_identifier

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def register_jdbc_catalog(spark: SparkSession, name: str, url: str, driver: str | None = None, **props: str) -> None:
    """Expose the database at ``url`` as catalog ``name`` with aggregate pushdown."""
    check_identifier(name)
    prefix = f"spark.sql.catalog.{name}"
    spark.conf.set(prefix, JDBC_CATALOG)
    spark.conf.set(f"{prefix}.url", url)
    spark.conf.set(f"{prefix}.pushDownAggregate", "true")
    if driver:
        spark.conf.set(f"{prefix}.driver", driver)
    for k, v in props.items():
        spark.conf.set(f"{prefix}.{k}", v)


def jdbc_row_count(spark: SparkSession, catalog: str, table: str, schema: str | None = None) -> DataFrame:
    """One row: ``table`` and its row count, computed inside the database."""
    parts = [catalog] + ([schema] if schema else []) + [table]
    for p in parts:
        check_identifier(p)
    ident = ".".join(f"`{p}`" for p in parts)
    return spark.table(ident).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count"
    )
