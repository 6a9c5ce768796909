"""Event-time lateness of messages taken in arrival order.

A record-at-a-time stream with a bounded-delay watermark sees, before each
message, the largest event time of all earlier messages; the message is late
when its window has already closed, i.e. its window end is at most that
maximum minus the delay.

The running maximum over the whole arrival order is computed as a
distributed prefix scan instead of one global ordered window (which would pull
every row into a single task):

1. range-partition the messages by arrival order into ``n`` slices (Spark
   samples the keys, so even a burst of arrivals in one second is split) and
   checkpoint that narrow frame to the shared checkpoint folder, so both uses
   below read the very same slices (re-sampling could move the bounds);
2. within each slice, a window gives the maximum of the strictly earlier rows;
3. the per-slice maxima (``n`` rows, ``n`` chosen by the caller, never by the
   data) give, by a small prefix, the maximum of all earlier slices, joined
   back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logroll.functions.timekeys import window_end
from logroll.session import checkpoint_root

ARRIVAL_ORDER = ("broker_ts", "kafka_partition", "kafka_offset")
_SLICE = "_arrival_slice"


def running_max_before(
    df: DataFrame,
    value: str,
    order: tuple[str, ...] = ARRIVAL_ORDER,
    slices: int | None = None,
    out: str = "max_before",
) -> DataFrame:
    """Add ``out`` = max of ``value`` over all rows strictly earlier in ``order``.

    ``order`` must be a total order (unique keys).  The first row gets NULL.
    Pass only the columns you need: the range-partitioned frame is checkpointed.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    ranged = (
        df.repartitionByRange(n, *order).withColumn(_SLICE, F.spark_partition_id()).checkpoint(eager=True)
    )
    earlier = Window.partitionBy(_SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_before", F.max(value).over(earlier))
    slice_max = ranged.groupBy(_SLICE).agg(F.max(value).alias("_slice_max"))
    before_slice = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = slice_max.select(_SLICE, F.max("_slice_max").over(before_slice).alias("_carried"))
    joined = local.join(F.broadcast(carried), _SLICE, "left")
    return joined.withColumn(out, F.greatest("_local_before", "_carried")).drop(
        _SLICE, "_local_before", "_carried"
    )


def annotate_lateness(
    messages: DataFrame, delay_seconds: int = 2, slices: int | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``window_end``, ``watermark`` and ``late`` to valid messages in arrival order.

    Only arrival, event time and the columns ``keep`` are left, since the ordered rows are checkpointed.
    """
    narrow = messages.select(*ARRIVAL_ORDER, "rowtime", *keep)
    with_max = running_max_before(narrow, "rowtime", slices=slices, out="_max_before")
    return with_max.select(
        *[c for c in with_max.columns if c != "_max_before"],
        window_end("rowtime").alias("window_end"),
        (F.col("_max_before") - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"),
    ).withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))


def late_messages(messages: DataFrame, delay_seconds: int = 2) -> DataFrame:
    """Messages a stream with a ``delay_seconds`` watermark would drop as late."""
    return annotate_lateness(messages, delay_seconds).filter("late").select(
        "kafka_partition", "kafka_offset", "broker_ts", "rowtime", "window_end", "watermark"
    )


def late_rows_per_window(messages: DataFrame, delay_seconds: int = 2) -> DataFrame:
    """Per window end: late messages, all messages and the largest lateness in ms."""
    annotated = annotate_lateness(messages, delay_seconds)
    lateness_ms = F.unix_millis("watermark") - F.unix_millis("window_end")
    per_window = annotated.groupBy("window_end").agg(
        F.count_if("late").alias("late"),
        F.count(F.lit(1)).alias("messages"),
        F.max(F.when(F.col("late"), lateness_ms)).alias("max_lateness_ms"),
    )
    return per_window.filter(F.col("late") > 0)
