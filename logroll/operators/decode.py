"""Strict decoding of JSON log records into the declared wire schema.

Each record's ``value`` is read once with ``from_json`` against the declared
keys only.  Integer keys are read as BIGINT or INT: Spark's JSON reader marks
a record corrupt when such a key holds a quoted number, a fraction, an exponent
or a value out of range, which is exactly the strict rule.  Text keys and
``@timestamp`` are read as text, into which the reader also turns other JSON
values.  Where a text could be such a value (``5``, ``true``, ``[1]``), these keys
are read again as VARIANT, so that a number in a text key is rejected.  Unknown keys
(including the correctly spelled ``requestLength`` and multi-kilobyte
``stack`` texts) are never materialised.

A record is accepted when its value is one JSON object whose

* ``@timestamp`` is a string ``yyyy-MM-ddTHH:mm:ss[.fff](Z|+hh:mm|-hh:mm)``,
* ``requestTime``, ``requestLegnth``, ``responseLength``, ``processTime`` are
  JSON integers within 64 bits, ``log_type`` and ``status`` within 32 bits,
* ``serverAppId``, ``serverInterface``, ``serverMethod``, ``logSide`` are JSON
  strings, kept byte for byte,

where an absent key or JSON ``null`` gives NULL (except for ``@timestamp``).
Every other record is rejected with a reason and its raw text.

Redelivered copies share (kafka_partition, kafka_offset) and count once.  The
dedupe is an aggregation on that key placed *after* classification: the parse
runs once per row on the map side and only narrow decoded rows cross the
shuffle; partial aggregation collapses copies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logroll.operators.jsoncols import with_object
from logroll.schemas import EVENT_TIME_KEY, LOG_FIELDS

RECORD_KEY = ("kafka_partition", "kafka_offset")
REASON = "reject_reason"
_PARSED = "_parsed"

# ISO-8601 event time with a zone: the only accepted form of "@timestamp".
EVENT_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})\z"

_TEXT_FIELDS = tuple(name for name, dtype in LOG_FIELDS if isinstance(dtype, T.StringType))
# Read schemas: the declared keys only; and the JSON types of the event time and the text keys.
_READ_SCHEMA = T.StructType([T.StructField(EVENT_TIME_KEY, T.StringType())] + [T.StructField(name, dtype) for name, dtype in LOG_FIELDS])
_TYPE_SCHEMA = T.StructType([T.StructField(name, T.VariantType()) for name in (EVENT_TIME_KEY, *_TEXT_FIELDS)])

LOG_COLUMNS = ("rowtime",) + tuple(name for name, _ in LOG_FIELDS)


def _field(name: str) -> Column:
    return F.col(_PARSED).getField(name)


def _json_type(types: Column, name: str) -> Column:
    """JSON type of a key's value where it was read again: NULL if absent, VOID for null, else BIGINT/STRING/..."""
    found = F.schema_of_variant(types.getField(name))
    return F.coalesce(found, F.when(_field(name).isNotNull(), F.lit("UNREADABLE")))


def _not_surely_text(name: str) -> Column:
    """True for the text of every JSON number, boolean, array and object, and of some strings."""
    text = _field(name)
    # Digits and the minus sign come before the colon.
    return F.coalesce((text < ":") | text.startswith("[") | text.startswith("{") | (text == "true") | (text == "false"), F.lit(False))


def _text_type_error(types: Column, name: str) -> Column:
    """Reason text when a text key holds a JSON value other than a string or null."""
    return F.when(~F.coalesce(_json_type(types, name), F.lit("VOID")).isin("VOID", "STRING"), F.lit(f"{name} is not a JSON string"))


def _reason(value: Column, types: Column) -> Column:
    """Why a record is rejected, or NULL, given the JSON ``types`` of its event time and text keys."""
    ts_kind = _json_type(types, EVENT_TIME_KEY)
    reason = (
        F.when(value.isNull(), F.lit("value is NULL"))
        .when(F.trim(value) == "", F.lit("value is empty"))
        .when(
            F.col(_PARSED).isNull(),
            F.when(
                value.rlike(r"^\s*\{"),
                F.lit("not one well-formed JSON object, or an integer key with a non-integer value"),
            ).otherwise(F.lit("not a JSON object")),
        )
        .when(ts_kind.isNull(), F.lit("@timestamp is missing"))
        .when(ts_kind == "VOID", F.lit("@timestamp is null"))
        .when(ts_kind != "STRING", F.lit("@timestamp is not a string"))
        .when(F.col("rowtime").isNull(), F.lit("@timestamp is not an ISO-8601 date-time with zone"))
    )
    return F.coalesce(reason, *[_text_type_error(types, name) for name in _TEXT_FIELDS])


def classify_log_records(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``rowtime``, the ten wire fields and ``reject_reason`` to raw records.

    ``reject_reason`` is NULL for an accepted record.  The raw columns are kept,
    so callers can route rejects with their original text.
    """
    value = F.col(value_col)
    # The parse is produced by a one-element ``explode`` (a Generate node), not a
    # projection: Catalyst cannot push a filter on the verdict below it, so each
    # value is parsed exactly once even when callers filter right away.
    parsed = with_object(raw, value, _READ_SCHEMA, _PARSED)
    # No other JSON value has a text like an event time.
    time = _field(EVENT_TIME_KEY)
    timed = parsed.withColumn("rowtime", F.when(time.rlike(EVENT_TIME_PATTERN), time.try_cast("timestamp")))
    unsure = F.col("rowtime").isNull()
    for name in _TEXT_FIELDS:
        unsure = unsure | _not_surely_text(name)
    # Few records need a closer look.  The function over the types read again keeps that rare work out of the code compiled for all.
    types = F.array(F.when(F.col(_PARSED).isNotNull(), F.from_json(value, _TYPE_SCHEMA)))
    reason = F.when(F.col(_PARSED).isNull() | unsure, F.get(F.transform(types, lambda t: _reason(value, t)), F.lit(0)))
    judged = timed.select("*", F.explode(F.array(reason)).alias(REASON))

    return judged.select(
        *[F.col(c) for c in raw.columns],
        "rowtime",
        *[_field(name).alias(name) for name, _ in LOG_FIELDS],
        REASON,
    )


def distinct_records(df: DataFrame, key: tuple[str, ...] = RECORD_KEY) -> DataFrame:
    """One row per record key; redelivered copies are identical, so any copy serves."""
    return df.dropDuplicates(list(key))


def classified_records(raw: DataFrame) -> DataFrame:
    """Classified records, one per (kafka_partition, kafka_offset)."""
    return distinct_records(classify_log_records(raw))


def accepted(classified: DataFrame) -> DataFrame:
    """Accepted records of a classified frame, with record key, arrival time and wire fields."""
    keep = [c for c in ("kafka_partition", "kafka_offset", "broker_ts", "msg_key") if c in classified.columns]
    return classified.filter(F.col(REASON).isNull()).select(*keep, *LOG_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected records of a classified frame, raw text and reason."""
    return classified.filter(F.col(REASON).isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_ts", "value", F.col(REASON).alias("reason")
    )


def decode_logs(raw: DataFrame) -> DataFrame:
    """Valid log messages, one per record, as decoded wire rows (plus arrival time).

    Rejects and the raw text are dropped before the dedupe shuffle, so only
    narrow decoded rows move between tasks.
    """
    return distinct_records(accepted(classify_log_records(raw)))


def log_rejects(raw: DataFrame) -> DataFrame:
    """The records that cannot be decoded, one per record key, with a reason."""
    return distinct_records(rejected(classify_log_records(raw)))


def decode_strict(raw: DataFrame) -> DataFrame:
    """Like ``decode_logs`` but fail the job on the first undecodable record."""
    classified = classified_records(raw)
    guard = F.raise_error(
        F.concat(
            F.lit("undecodable log record at partition "),
            F.col("kafka_partition").cast("string"),
            F.lit(" offset "),
            F.col("kafka_offset").cast("string"),
            F.lit(": "),
            F.col(REASON),
        )
    )
    checked = classified.filter(F.when(F.col(REASON).isNotNull(), guard).isNull())
    return accepted(checked)
