"""Time keys of the per-minute rollup.

The rollup keys on two clocks: the 60-second event-time window of ``rowtime``
and the request minute and day of ``requestTime`` (epoch milliseconds).  All
keys are integer arithmetic or built-in date functions, so they stay inside
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
# 0001-01-02 and 9999-12-31 in UTC: days that keep a four-digit year in every zone.
FIRST_DAY_MS, LAST_DAY_MS = -62_135_510_400_000, 253_402_214_399_999
# ``day_key`` of ``requestTime`` in SQL.
DAY_KEY_SQL = f"""date_format(cast(convert_timezone('UTC', timestamp_millis(
           CASE WHEN requestTime BETWEEN {FIRST_DAY_MS} AND {LAST_DAY_MS} THEN requestTime END)) AS date), 'yyyyMMdd')"""
WINDOW = "60 seconds"


def _col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_bucket(millis: "str | Column", width_ms: int = MINUTE_MS) -> Column:
    """Truncate epoch milliseconds toward zero to a multiple of ``width_ms``.

    The remainder keeps the sign of the dividend, so ``m - m % w`` truncates
    toward zero and stays a BIGINT; a plain ``/`` would produce a fraction.
    """
    m = _col(millis).cast("bigint")
    return m - m % F.lit(width_ms)


def day_key(millis: "str | Column", zone: str = "UTC") -> Column:
    """Calendar date of epoch milliseconds in ``zone``, as ``yyyyMMdd`` text.

    The instant is turned into the wall clock of ``zone`` and cut to a date, so
    the key does not depend on the session time zone.  An instant outside the years 1
    to 9999 (a time sent in micro- or nanoseconds, say) has no such key and gives NULL.
    """
    known = F.when(_col(millis).between(FIRST_DAY_MS, LAST_DAY_MS), _col(millis))
    wall = F.convert_timezone(None, F.lit(zone), F.timestamp_millis(known))
    return F.date_format(wall.cast("date"), "yyyyMMdd")


WINDOW_US = 60_000_000


def window_start(rowtime: "str | Column", width_us: int = WINDOW_US) -> Column:
    """Start of the epoch-aligned tumbling window holding ``rowtime``.

    Windows are half-open: an instant on a boundary opens the window starting
    there.  Plain arithmetic, so several window keys can share one projection;
    streaming aggregations use ``F.window`` instead, which carries the watermark.
    """
    us = F.unix_micros(_col(rowtime))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def window_end(rowtime: "str | Column", width_us: int = WINDOW_US) -> Column:
    """End (exclusive) of the epoch-aligned tumbling window holding ``rowtime``."""
    us = F.unix_micros(_col(rowtime))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)) + F.lit(width_us))


def minute_start(ts: "str | Column") -> Column:
    """Timestamp truncated to its minute."""
    return F.date_trunc("minute", _col(ts))


def epoch_millis(ts: "str | Column") -> Column:
    return F.unix_millis(_col(ts))
