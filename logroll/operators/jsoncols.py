"""JSON columns to typed columns and back, with Spark's own JSON expressions.

Encoding keeps NULL fields (``ignoreNullFields=false``) and writes timestamps
in a fixed pattern and zone.  Decoding binds keys by name against a declared
schema, ignores unknown keys, and either fails the job on the first
undecodable document (``on_error="fail"``) or reports a per-row error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 UTC instant, the text form of ``date`` in metric messages.
ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def to_json_column(cols: list[str] | tuple[str, ...], timestamp_format: str, zone: str = "UTC") -> Column:
    """One JSON object per row from ``cols``; NULL values are written as ``null``."""
    return F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in cols]),
        {"ignoreNullFields": "false", "timestampFormat": timestamp_format, "timeZone": zone},
    )


def encode_rows(df: DataFrame, timestamp_format: str, zone: str = "UTC", name: str = "doc") -> DataFrame:
    """Export every row of ``df`` as one JSON document."""
    return df.select(to_json_column(df.columns, timestamp_format, zone).alias(name))


_CORRUPT = "_corrupt_record"
_CHECK = "_checksum_of_text"
_VALUES = "_values_of_text"
_WHOLE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_flat(text: Column) -> Column:
    """Whether the only braces of a text are its first and last characters: if it starts with a JSON object, nothing follows that."""
    others = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(brace), F.lit(""))) == 1 for brace in "{}"]
    return F.coalesce(text.startswith("{") & text.endswith("}") & others[0] & others[1], F.lit(False))


def checksum(text: Column) -> Column:
    """What ``parsed_alone`` puts around a text; NULL for a flat one, which needs nothing."""
    return F.when(~is_flat(text), F.xxhash64(text))


def parsed_alone(text: Column, check: Column, schema: T.StructType, **options: str) -> Column:
    """Parse a text that should be one JSON object and nothing else; see ``one_object``.

    Spark's JSON reader stops after the first value of a text and keeps the last of equal keys.  A flat text is read as it is.  Any
    other stands inside an array between two objects that hold its checksum.  A text that closes the array and opens another
    cannot name its own checksum, so it never looks like one object.
    """
    marked = T.StructType([*schema.fields, T.StructField(_CHECK, T.LongType())])
    whole = T.StructType([*schema.fields, T.StructField(_VALUES, T.ArrayType(marked)), T.StructField(_CORRUPT, T.StringType())])
    mark = F.concat(F.lit(f'{{"{_CHECK}":'), check.cast("string"), F.lit("}"))
    framed = F.concat(F.lit(f'{{"{_VALUES}":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))
    return F.from_json(F.when(check.isNull(), text).otherwise(framed), whole, {**_WHOLE, **options})


def one_object(whole: Column, check: Column, schema: T.StructType) -> Column:
    """The object of ``parsed_alone``, or NULL if the text was not exactly one well-formed JSON object."""
    values = whole.getField(_VALUES)
    marks = [F.get(values, F.lit(i)).getField(_CHECK) == check for i in (0, 2)]
    inner = F.get(values, F.lit(1))

    def fields(found: Column) -> Column:
        return F.struct(*[found.getField(f.name).alias(f.name) for f in schema.fields])

    sound = whole.isNotNull() & whole.getField(_CORRUPT).isNull()
    return F.when(sound & check.isNull(), fields(whole)).when(sound & (F.size(values) == 3) & marks[0] & marks[1] & inner.isNotNull(), fields(inner))


def with_object(df: DataFrame, text: "str | Column", schema: T.StructType, into: str, **options: str) -> DataFrame:
    """Add the JSON object of ``text`` as the column ``into``, NULL if the text is not exactly one well-formed object.

    Checksum, parse and verdict are each made by a one-element ``explode``, which Spark does not merge with what reads the object.
    So each happens once for each row, not once for each field and filter.
    """
    col = F.col(text) if isinstance(text, str) else text
    checked = df.select("*", F.explode(F.array(checksum(col))).alias(_CHECK))
    parsed = checked.select("*", F.explode(F.array(parsed_alone(col, F.col(_CHECK), schema, **options))).alias(into))
    return parsed.select(*[F.col(f"`{c}`") for c in df.columns], F.explode(F.array(one_object(F.col(into), F.col(_CHECK), schema))).alias(into))


def decode_messages(messages: DataFrame, schema: T.StructType, value: str = "value",
                    timestamp_format: str | None = None) -> DataFrame:
    """Decode JSON messages into the columns of ``schema``; an undecodable message fails the job."""
    options = {"timeZone": "UTC"} | ({"timestampFormat": timestamp_format} if timestamp_format else {})
    parsed = with_object(messages.select(F.col(value).alias("text")), "text", schema, "m", **options)
    bad = F.col("m").isNull()
    error = F.raise_error(F.concat(F.lit("undecodable message: "), F.coalesce("text", F.lit("NULL"))))
    # The check sits inside every output column, so it cannot be pruned away.
    return parsed.select(
        *[F.when(bad, error).otherwise(F.col("m").getField(f.name)).alias(f.name) for f in schema.fields]
    )
