"""Decoding of fetched user-profile responses and the latest-profile table.

A fetch with a status other than 200, or with an empty body, carries no
object: its profile columns are NULL.  A 200 body must be one JSON object:
unknown keys are ignored; ``id`` is a JSON integer or a string of decimal
digits; ``userName`` and ``password`` are strings; ``createdAt`` and
``lastLogin`` are strings of the exact form ``yyyy-MM-dd HH:mm:ss`` (UTC).
Anything else rejects the whole body, and the error quotes the body verbatim.

The known keys are read with ``from_json`` as VARIANT values, so each value's
JSON type is checked exactly instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logroll.operators.jsoncols import with_object
from logroll.schemas import JSON_DATE_PATTERN, PROFILE_SCHEMA
from logroll.session import fresh_dir, use_utc
from logroll.sources.tables import read_table, spread

_P = "_profile"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_READ_SCHEMA = T.StructType(
    [T.StructField(f.name, T.VariantType()) for f in PROFILE_SCHEMA.fields if f.name not in ("tags", "attrs")]
)
_COLLECTIONS_SCHEMA = T.StructType([T.StructField("tags", T.VariantType()), T.StructField("attrs", T.VariantType())])

REASON = "decode_error"


def _kind(name: str) -> Column:
    return F.schema_of_variant(F.col(_P).getField(name))


def _absent_or_null(name: str) -> Column:
    k = _kind(name)
    return k.isNull() | (k == "VOID")


def _text(name: str) -> Column:
    return F.try_variant_get(F.col(_P).getField(name), "$", "string")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the decoded profile columns and ``decode_error`` (NULL unless the body is rejected)."""
    has_object = (F.col("http_code") == 200) & F.col("body").isNotNull() & (F.col("body") != "")
    text = F.when(has_object, F.col("body"))
    parsed = with_object(responses, text, _READ_SCHEMA, _P)
    id_kind = _kind("id")
    id_value = (
        F.when(id_kind == "BIGINT", F.try_variant_get(F.col(_P).getField("id"), "$", "bigint"))
        .when((id_kind == "STRING") & _text("id").rlike(r"\A[0-9]+\z"), _text("id").try_cast("bigint"))
    )
    dates = {
        name: F.when(_text(name).rlike(DATE_TEXT), F.try_to_timestamp(_text(name), F.lit(JSON_DATE_PATTERN)))
        for name in ("createdAt", "lastLogin")
    }
    problem = (
        F.when(F.col(_P).isNull(), F.lit("not one well-formed JSON object"))
        .when(~_absent_or_null("id") & id_value.isNull(), F.lit("id is not an integer"))
        .when(~_absent_or_null("userName") & (_kind("userName") != "STRING"), F.lit("userName is not a string"))
        .when(~_absent_or_null("password") & (_kind("password") != "STRING"), F.lit("password is not a string"))
    )
    for name, value in dates.items():
        problem = problem.when(~_absent_or_null(name) & value.isNull(), F.lit(f"{name} is not yyyy-MM-dd HH:mm:ss"))
    error = F.when(
        has_object & problem.isNotNull(),
        F.concat(F.lit("cannot decode user profile ("), problem, F.lit(") from: "), F.col("body")),
    )
    ok = has_object & problem.isNull()
    return parsed.select(
        *responses.columns,
        F.when(ok, id_value).alias("id"),
        F.when(ok, _text("userName")).alias("userName"),
        F.when(ok, _text("password")).alias("password"),
        F.when(ok, dates["createdAt"]).alias("createdAt"),
        F.when(ok, dates["lastLogin"]).alias("lastLogin"),
        error.alias(REASON),
    )


def responses(spark: SparkSession, base: str) -> DataFrame:
    """The fetched responses, dealt out for the JSON parse if the session asks for it."""
    use_utc(spark)
    return spread(read_table(spark, base, "api_responses"))


def api_decode(spark: SparkSession, base: str) -> DataFrame:
    """Decoded profiles of every fetch whose body is not rejected."""
    c = classify_responses(responses(spark, base))
    return c.filter(F.col(REASON).isNull()).select(
        "resp_id", "http_code", "id", "userName", "password", "createdAt", "lastLogin"
    )


def api_decode_strict(spark: SparkSession, base: str) -> DataFrame:
    """Like ``api_decode``, but the first rejected body fails the job."""
    c = classify_responses(responses(spark, base))
    guard = F.when(F.col(REASON).isNotNull(), F.raise_error(F.col(REASON)))
    cols = ["resp_id", "http_code", "id", "userName", "password", "createdAt", "lastLogin"]
    return c.select(*[F.coalesce(guard, F.col(x)).alias(x) if x == "id" else F.col(x) for x in cols])


def api_decode_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Bodies that cannot be decoded into a profile, with an error quoting the body."""
    c = classify_responses(responses(spark, base))
    return c.filter(F.col(REASON).isNotNull()).select("resp_id", "body", F.col(REASON).alias("error"))


def api_decode_collections(spark: SparkSession, base: str) -> DataFrame:
    """The ``tags`` list and ``attrs`` map of every 200 fetch with one well-formed JSON object.

    A key of another JSON type than its column gives NULL there and leaves the other one alone.
    """
    r = responses(spark, base).filter((F.col("http_code") == 200) & F.col("body").isNotNull() & (F.col("body") != ""))
    parsed = with_object(r.select("resp_id", "body"), "body", _COLLECTIONS_SCHEMA, "c").filter("c is not null")
    return parsed.select(
        "resp_id",
        F.try_variant_get("c.tags", "$", "array<string>").alias("tags"),
        F.try_variant_get("c.attrs", "$", "map<string,string>").alias("attrs"),
    )


def latest_profiles(fetches: DataFrame) -> DataFrame:
    """One row per user id: the fetch with the latest ``fetched_at``, ties by larger ``resp_id``."""
    latest = fetches.groupBy("id").agg(
        F.max_by(
            F.struct("userName", "createdAt", "lastLogin", "fetched_at", "resp_id"),
            F.struct("fetched_at", "resp_id"),
        ).alias("p")
    )
    return latest.select("id", "p.userName", "p.createdAt", "p.lastLogin", "p.fetched_at", "p.resp_id")


def merge_profiles(current: DataFrame | None, fetches: DataFrame) -> DataFrame:
    """Merge new fetches into a profile table keyed by id.

    A newer fetch replaces a row, an older one never does, and re-applying the
    same fetches gives the same table: the merge is the latest-per-id of the
    union, which is order-independent and idempotent.
    """
    cols = ["id", "userName", "createdAt", "lastLogin", "fetched_at", "resp_id"]
    incoming = fetches.filter(F.col("id").isNotNull()).select(*cols)
    union = incoming if current is None else current.select(*cols).unionByName(incoming)
    return latest_profiles(union)


def user_profile_upsert(spark: SparkSession, base: str, current: str | None = None) -> DataFrame:
    """Merge the fetched profiles into the profile table at ``current`` (none: an empty one).

    The merged table, one row per user, is written as a new version and returned; the old one stays
    readable until its readers move on.
    """
    c = classify_responses(responses(spark, base))
    decoded = c.filter(F.col(REASON).isNull() & F.col("id").isNotNull())
    table = fresh_dir(spark, "profiles")
    merge_profiles(spark.read.parquet(current) if current else None, decoded).write.parquet(table)
    return spark.read.parquet(table)


def api_fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per HTTP status code: fetches, empty bodies, decoded, NULL objects and rejected bodies."""
    c = classify_responses(responses(spark, base))
    kept = F.col(REASON).isNull()
    return c.groupBy("http_code").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("body").isNull() | (F.col("body") == "")).alias("empty"),
        F.count_if(kept & F.col("id").isNotNull()).alias("decoded"),
        F.count_if(kept & F.col("id").isNull()).alias("null_object"),
        F.count_if(~kept).alias("rejected"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_RESPONSES_SQL = r"""
WITH r AS (
  SELECT *, http_code = 200 AND body IS NOT NULL AND body <> '' AS has_object FROM api_responses
), j AS (
  SELECT *, CASE WHEN has_object AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS j FROM r
), k AS (
  SELECT *,
    json_type(j, '$.id') AS t_id, json_extract_string(j, '$.id') AS v_id,
    json_type(j, '$.userName') AS t_user, json_type(j, '$.password') AS t_pw,
    json_type(j, '$.createdAt') AS t_c, json_extract_string(j, '$.createdAt') AS v_c,
    json_type(j, '$.lastLogin') AS t_l, json_extract_string(j, '$.lastLogin') AS v_l
  FROM j
), c AS (
  SELECT *,
    CASE WHEN t_id IN ('BIGINT', 'UBIGINT') THEN try_cast(v_id AS BIGINT)
         WHEN t_id = 'VARCHAR' AND regexp_full_match(v_id, '[0-9]+') THEN try_cast(v_id AS BIGINT) END AS id_value,
    CASE WHEN regexp_full_match(v_c, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(v_c, '%Y-%m-%d %H:%M:%S') END AS c_value,
    CASE WHEN regexp_full_match(v_l, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(v_l, '%Y-%m-%d %H:%M:%S') END AS l_value
  FROM k
), v AS (
  SELECT *,
    has_object AND NOT (
      j IS NOT NULL
      AND (coalesce(t_id, 'NULL') = 'NULL' OR id_value IS NOT NULL)
      AND coalesce(t_user, 'NULL') IN ('NULL', 'VARCHAR')
      AND coalesce(t_pw, 'NULL') IN ('NULL', 'VARCHAR')
      AND (coalesce(t_c, 'NULL') = 'NULL' OR c_value IS NOT NULL)
      AND (coalesce(t_l, 'NULL') = 'NULL' OR l_value IS NOT NULL)
    ) AS rejected
  FROM c
), decoded AS (
  SELECT resp_id, http_code, fetched_at, body,
    CASE WHEN has_object THEN id_value END AS id,
    CASE WHEN has_object THEN json_extract_string(j, '$.userName') END AS userName,
    CASE WHEN has_object THEN json_extract_string(j, '$.password') END AS password,
    CASE WHEN has_object THEN timezone('UTC', c_value) END AS createdAt,
    CASE WHEN has_object THEN timezone('UTC', l_value) END AS lastLogin
  FROM v WHERE NOT rejected
)
"""

API_DECODE_SQL = _RESPONSES_SQL + """
SELECT resp_id, http_code, id, userName, password, createdAt, lastLogin FROM decoded
"""

API_DECODE_REJECTS_SQL = _RESPONSES_SQL + """
SELECT resp_id, body, 'error' AS error FROM v WHERE rejected
"""

API_FETCH_OUTCOMES_SQL = _RESPONSES_SQL + """
SELECT http_code, count(*) AS fetches,
       count(*) FILTER (WHERE body IS NULL OR body = '') AS empty,
       count(*) FILTER (WHERE NOT rejected AND id_value IS NOT NULL AND has_object) AS decoded,
       count(*) FILTER (WHERE NOT rejected AND NOT (has_object AND id_value IS NOT NULL)) AS null_object,
       count(*) FILTER (WHERE rejected) AS rejected
FROM v GROUP BY http_code
"""

USER_PROFILE_UPSERT_SQL = _RESPONSES_SQL + """
SELECT id, userName, createdAt, lastLogin, fetched_at, resp_id FROM decoded WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, resp_id DESC) = 1
"""

API_DECODE_COLLECTIONS_SQL = """
SELECT resp_id,
       CAST(json_extract(body, '$.tags') AS VARCHAR[]) AS tags,
       CAST(json_extract(body, '$.attrs') AS MAP(VARCHAR, VARCHAR)) AS attrs
FROM api_responses
WHERE http_code = 200 AND body IS NOT NULL AND body <> '' AND json_valid(body) AND json_type(body) = 'OBJECT'
"""
