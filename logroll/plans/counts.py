"""Row counts of tables named by callers, resolved as identifiers, never as SQL text.

A caller names a table; the job returns how many rows it holds.  Names are
checked against a strict identifier pattern and the list of available tables
before any table is touched, so text such as ``orders; drop table orders`` is
refused instead of executed.  Counts read no columns: Spark answers them from
Parquet metadata and row-group scans without decoding values.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.sources.tables import LOG_TABLES, SHARED_TABLES, read_table

IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]*"
AVAILABLE_TABLES = LOG_TABLES + SHARED_TABLES


def check_identifier(name: str) -> str:
    """Return ``name`` if it is a plain ASCII identifier, else raise."""
    if name is None or not re.fullmatch(IDENTIFIER, name):
        raise ValueError(f"table name {name!r} is not a plain identifier")
    return name


def count_rows(
    spark: SparkSession,
    base: str,
    name: str,
    available: tuple[str, ...] = AVAILABLE_TABLES,
    where: "Column | None" = None,
) -> DataFrame:
    """One row: ``name`` and its number of rows (NULLs and repeats included).

    ``where`` optionally restricts the rows counted; by default every row
    counts.  It is a Column built by the caller, never text from a request.
    """
    check_identifier(name)
    if name not in available:
        raise ValueError(f"no table named {name!r}")
    table = read_table(spark, base, name)
    if where is not None:
        table = table.where(where)
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")


def table_row_count(spark: SparkSession, base: str, table_name: str = "log_messages") -> DataFrame:
    """The count endpoint as a job: rows of one table named by the caller."""
    return count_rows(spark, base, table_name, LOG_TABLES)


def row_counts(spark: SparkSession, base: str, names: tuple[str, ...]) -> DataFrame:
    """Row counts of several tables in one job (a union of metadata-only counts)."""
    parts = [count_rows(spark, base, n, names) for n in names]
    return reduce(DataFrame.unionByName, parts)


def catalog_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of every table of the log and metrics data set."""
    return row_counts(spark, base, LOG_TABLES)


# A requested name: an ASCII identifier, optionally in one pair of backquotes,
# with leading and trailing spaces and tabs allowed around it.
REQUESTED_NAME = r"\A[ \t]*(?:`([A-Za-z_][A-Za-z0-9_]*)`|([A-Za-z_][A-Za-z0-9_]*))[ \t]*\z"


def classify_requests(requests: DataFrame, available: tuple[str, ...] = AVAILABLE_TABLES) -> DataFrame:
    """Add ``resolved`` (lower-case table name) or ``reason`` ('invalid' / 'unknown') per request."""
    quoted = F.regexp_extract("table_name", REQUESTED_NAME, 1)
    bare = F.regexp_extract("table_name", REQUESTED_NAME, 2)
    name = F.lower(F.coalesce(F.nullif(quoted, F.lit("")), F.nullif(bare, F.lit(""))))
    staged = requests.withColumn("_name", name)
    known = F.col("_name").isin(*available)
    return staged.select(
        *requests.columns,
        F.when(known, F.col("_name")).alias("resolved"),
        F.when(F.col("_name").isNull(), F.lit("invalid")).when(~known, F.lit("unknown")).alias("reason"),
    )


def requested_table_counts(spark: SparkSession, base: str) -> DataFrame:
    """For each available table named validly: how often it was requested and its row count.

    Only tables somebody asked for are counted.  Their names are at most the
    catalog's table list, so that short list is the one value brought to the
    driver before the counts run.
    """
    requests = classify_requests(read_table(spark, base, "count_requests"))
    per_table = requests.filter(F.col("resolved").isNotNull()).groupBy(F.col("resolved").alias("table_name")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    named = tuple(sorted(r[0] for r in per_table.select("table_name").collect()))
    if not named:
        return per_table.withColumn("row_count", F.lit(None).cast("bigint"))
    counts = row_counts(spark, base, named)
    return per_table.join(F.broadcast(counts), "table_name").select("table_name", "requests", "row_count")


def count_request_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Requests that must be refused: malformed or injected names, or unknown tables."""
    requests = classify_requests(read_table(spark, base, "count_requests"))
    return requests.filter(F.col("reason").isNotNull()).select("req_id", "table_name", "reason")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

def _count_union(names: tuple[str, ...]) -> str:
    return "\nUNION ALL ".join(f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in names)


CATALOG_ROW_COUNTS_SQL = _count_union(LOG_TABLES)

TABLE_ROW_COUNT_SQL = "SELECT 'log_messages' AS table_name, count(*) AS row_count FROM log_messages"

_REQUESTS_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(table_name, '^[ \t]+|[ \t]+$', '', 'g') AS tr FROM count_requests
), n AS (
  SELECT *, CASE WHEN regexp_full_match(tr, '`[^`]*`') THEN substr(tr, 2, length(tr) - 2) ELSE tr END AS nm FROM t
), c AS (
  SELECT *, regexp_full_match(nm, '[A-Za-z_][A-Za-z0-9_]*') AS valid,
         lower(nm) IN (""" + ", ".join(f"'{n}'" for n in AVAILABLE_TABLES) + r""") AS known
  FROM n
)
"""

COUNT_REQUEST_REJECTS_SQL = _REQUESTS_SQL + """
SELECT req_id, table_name, CASE WHEN table_name IS NULL OR NOT coalesce(valid, false) THEN 'invalid' ELSE 'unknown' END AS reason
FROM c WHERE table_name IS NULL OR NOT coalesce(valid, false) OR NOT known
"""

REQUESTED_TABLE_COUNTS_SQL = _REQUESTS_SQL + """
, counts AS (""" + _count_union(AVAILABLE_TABLES) + """)
SELECT lower(nm) AS table_name, count(*) AS requests, any_value(counts.row_count) AS row_count
FROM c JOIN counts ON counts.table_name = lower(c.nm)
WHERE valid AND known GROUP BY lower(nm)
"""
