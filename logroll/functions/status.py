"""Status classes of the service-log counter.

A log line's integer ``status`` falls into overlapping classes: 0 and 200 are
success, 1 to 9 are RPC (service-oriented) errors, 3xx/4xx/5xx are HTTP-like,
and every code from 500 up, 600 included, is a server error.  ``OK`` has no
test of its own and matches every line, NULL status included.  Any other NULL
status matches no class.

Class tests are plain Boolean ``Column`` expressions chosen while the plan is
built, so they run inside whole-stage code generation, merge partially before
the shuffle and work in streaming aggregations.  ``register_sql_functions``
exposes the same test to SQL as ``status_is(status, 'CLASS')``.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class StatusClass(str, Enum):
    """The counter's class names; matched exactly and case-sensitively."""

    ERROR = "ERROR"
    SOA_ERROR = "SOA_ERROR"
    STATUS_3XX = "STATUS_3XX"
    STATUS_4XX = "STATUS_4XX"
    STATUS_5XX = "STATUS_5XX"
    OK = "OK"

    @classmethod
    def parse(cls, name: "str | StatusClass") -> "StatusClass":
        """Look a class up by its exact name; any other name is an error."""
        if isinstance(name, StatusClass):
            return name
        try:
            return cls(name)
        except ValueError:
            valid = ", ".join(c.value for c in cls)
            raise ValueError(f"unknown status class {name!r}; expected one of {valid}") from None


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def _raw_test(s: Column, cls: StatusClass) -> Column:
    if cls is StatusClass.ERROR:
        return s.between(1, 9) | (s >= 500)
    if cls is StatusClass.SOA_ERROR:
        return s.between(1, 9)
    if cls is StatusClass.STATUS_3XX:
        return s.between(300, 399)
    if cls is StatusClass.STATUS_4XX:
        return s.between(400, 499)
    if cls is StatusClass.STATUS_5XX:
        return s >= 500
    return F.lit(True)


def status_is(status: "str | Column", cls: "str | StatusClass") -> Column:
    """Boolean test of one class; never NULL (a NULL status matches only OK)."""
    c = StatusClass.parse(cls)
    if c is StatusClass.OK:
        return F.lit(True)
    return F.coalesce(_raw_test(_col(status), c), F.lit(False))


def is_positive(status: "str | Column") -> Column:
    """The counter's one-argument form: status above zero."""
    return F.coalesce(_col(status) > 0, F.lit(False))


def count_status(status: "str | Column", cls: "str | StatusClass | None" = None) -> Column:
    """Aggregate: lines in a class (or with positive status), BIGINT, 0 when none."""
    test = is_positive(status) if cls is None else status_is(status, cls)
    return F.count_if(test)


def status_is_by_name(status: "str | Column", class_name: "str | Column") -> Column:
    """Class test where the class name is itself a column; unknown names raise."""
    s = _col(status)
    name = F.lit(class_name) if isinstance(class_name, str) else class_name
    expr = None
    for c in StatusClass:
        branch = status_is(s, c)
        expr = F.when(name == c.value, branch) if expr is None else expr.when(name == c.value, branch)
    return expr.otherwise(
        F.raise_error(F.concat(F.lit("unknown status class: "), F.coalesce(name, F.lit("NULL"))))
    )


# SQL body of ``status_is(status, class)``; mirrors ``status_is`` above.
STATUS_IS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION status_is(status INT, class STRING)
RETURNS BOOLEAN
RETURN CASE class
  WHEN 'ERROR' THEN coalesce(status BETWEEN 1 AND 9 OR status >= 500, false)
  WHEN 'SOA_ERROR' THEN coalesce(status BETWEEN 1 AND 9, false)
  WHEN 'STATUS_3XX' THEN coalesce(status BETWEEN 300 AND 399, false)
  WHEN 'STATUS_4XX' THEN coalesce(status BETWEEN 400 AND 499, false)
  WHEN 'STATUS_5XX' THEN coalesce(status >= 500, false)
  WHEN 'OK' THEN true
  ELSE raise_error(concat('unknown status class: ', coalesce(class, 'NULL')))
END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``status_is(status, 'CLASS')`` callable from SQL in this session.

    It is a SQL function, inlined by the analyzer, so a query such as
    ``count_if(status_is(status, 'ERROR'))`` plans exactly like the DataFrame form.
    """
    spark.sql(STATUS_IS_SQL)
