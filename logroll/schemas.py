"""Declared schemas of the wire formats and tables.

Field names keep the wire format's spelling: the log producer writes
``requestLegnth`` (sic) but ``responseLength``, and all four size columns of the
metric table are spelled ``...Legnth``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON keys of one log record and the Spark type each decodes to, in wire order.
# "@timestamp" is the event time; it becomes the column ``rowtime``.
LOG_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("requestTime", T.LongType()),
    ("log_type", T.IntegerType()),
    ("serverAppId", T.StringType()),
    ("serverInterface", T.StringType()),
    ("serverMethod", T.StringType()),
    ("logSide", T.StringType()),
    ("requestLegnth", T.LongType()),
    ("responseLength", T.LongType()),
    ("processTime", T.LongType()),
    ("status", T.IntegerType()),
)
EVENT_TIME_KEY = "@timestamp"

# Decoded log line: the event time followed by the wire fields.
LOG_SCHEMA = T.StructType(
    [T.StructField("rowtime", T.TimestampType())]
    + [T.StructField(name, dtype) for name, dtype in LOG_FIELDS]
)

# The eight grouping keys of the per-minute rollup, in output order.
METRIC_KEYS = (
    "date",
    "requestTime",
    "tableDate",
    "logType",
    "serverAppId",
    "serverInterface",
    "serverMethod",
    "logSide",
)
# Measures of the input, paired with the names of their max and sum columns.
MEASURES = (
    ("requestLegnth", "maxRequestLegnth", "sumRequestLegnth"),
    ("responseLength", "maxResponseLegnth", "sumResponseLegnth"),
    ("processTime", "maxProcessTime", "sumProcessTime"),
)
MAX_COLUMNS = tuple(m[1] for m in MEASURES)
SUM_COLUMNS = tuple(m[2] for m in MEASURES)
COUNT_COLUMNS = (
    "count",
    "errorCount",
    "soaErrorCount",
    "status3xxcount",
    "status4xxcount",
    "status5xxcount",
)

# The twenty-column per-minute metric table, in sink order.
METRIC_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("requestTime", T.LongType()),
        T.StructField("tableDate", T.StringType()),
        T.StructField("logType", T.IntegerType()),
        T.StructField("serverAppId", T.StringType()),
        T.StructField("serverInterface", T.StringType()),
        T.StructField("serverMethod", T.StringType()),
        T.StructField("logSide", T.StringType()),
        T.StructField("maxRequestLegnth", T.LongType()),
        T.StructField("sumRequestLegnth", T.LongType()),
        T.StructField("maxResponseLegnth", T.LongType()),
        T.StructField("sumResponseLegnth", T.LongType()),
        T.StructField("maxProcessTime", T.LongType()),
        T.StructField("sumProcessTime", T.LongType()),
    ]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
)

# Metrics merged across collectors carry the number of collectors that reported.
MERGED_METRIC_SCHEMA = T.StructType(
    METRIC_SCHEMA.fields + [T.StructField("collectors", T.LongType())]
)

# One season line of the scoring files, by position.
SCORE_SCHEMA = T.StructType(
    [
        T.StructField("season", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("play_num", T.StringType()),
        T.StructField("first_court", T.IntegerType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("assists", T.DoubleType()),
        T.StructField("steals", T.DoubleType()),
        T.StructField("blocks", T.DoubleType()),
        T.StructField("scores", T.DoubleType()),
    ]
)

# The user-profile object returned by the profile endpoint.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("userName", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("createdAt", T.TimestampType()),
        T.StructField("lastLogin", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    ]
)

# Pattern of all date-time text in JSON documents (profiles and exports).
JSON_DATE_PATTERN = "yyyy-MM-dd HH:mm:ss"


def conform(df: DataFrame, schema: T.StructType, by_position: bool = True) -> DataFrame:
    """Bind a query's output to a declared sink schema.

    With ``by_position`` the i-th column feeds the i-th sink field, as an
    ``INSERT INTO sink SELECT ...`` without aliases does; otherwise columns bind
    by name.  Column counts must match and each column is cast to the sink type.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"query has {len(df.columns)} columns, sink declares {len(schema.fields)}"
        )
    if by_position:
        df = df.toDF(*schema.names)  # by position, so the query may repeat a name
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
