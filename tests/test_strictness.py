"""Texts that look right at first sight but are not, and values outside the usual range."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from logroll.operators import decode, jsoncols, scoring
from logroll.plans import counts, profiles
from logroll.schemas import METRIC_SCHEMA, conform

GOOD = {"@timestamp": "2024-01-01T00:00:00.000Z", "requestTime": 1704067200000, "serverAppId": "a", "status": 200}
TEXT = json.dumps(GOOD)
# Deliberately corrupted objects; each holds a good one.
NOT_ONE_OBJECT = [TEXT + " trailing", TEXT + '{"a":1}', TEXT + "]", TEXT + "," + TEXT, TEXT.replace('"', "'"), TEXT[:-1] + ', "x": NaN}', "[" + TEXT + "]", "null", "", "x" + TEXT]
# These close the surroundings that a parser may put around the text, and open them again.
NOT_ONE_OBJECT += [TEXT + middle + TEXT for middle in ('],"x":[', '],"v":[', '],"end":1,"z":[', '],"v":[{"n":1},', '],"v":[{"_checksum_of_text":1},')]
NOT_ONE_OBJECT += [TEXT + '],"end":1,"z":[1', TEXT + '],"v":[{"_checksum_of_text":1},' + TEXT + ',{"_checksum_of_text":1}],"x":[1']


def test_metric_message_with_a_tail_fails(spark):
    with pytest.raises(PySparkException):
        jsoncols.decode_messages(spark.createDataFrame([('{"count":5} junk',)], "value string"), METRIC_SCHEMA).collect()


def test_profile_bodies_and_collections(spark):
    bodies = ['{"id": 1, "tags": ["x"], "attrs": {"k": "v"}}', '{"id": "12\\n", "tags": 5, "attrs": {"k": "v"}}', '{"id": 3} {}']
    folder = tempfile.mkdtemp(prefix="bodies-")
    rows = [(i, "u", dt.datetime(2024, 1, 1), 200, None, b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, "resp_id long, url string, fetched_at timestamp, http_code int, content_type string, body string").write.parquet(f"{folder}/api_responses.parquet")
    assert [r.resp_id for r in profiles.api_decode(spark, folder).collect()] == [0]
    got = {r.resp_id: (r.tags, r.attrs) for r in profiles.api_decode_collections(spark, folder).collect()}
    assert got == {0: (["x"], {"k": "v"}), 1: (None, {"k": "v"})}


@pytest.mark.parametrize("end", ["\r", "\n", "\x85", "\u2028"])
def test_line_ends_are_part_of_fields(spark, end):
    lines = [f"s,p,1,12{end},1,1,1,1,1", f"s,p,1,12,1\x85,1,1,1,1"]
    found = scoring.classify_score_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert all(r.reject_reason for r in found)
    names = spark.createDataFrame([("orders" + end,), ("orders\t",)], "table_name string")
    assert [r.resolved for r in counts.classify_requests(names).collect()] == [None, "orders"]
    with pytest.raises(ValueError):
        counts.check_identifier("orders" + end)


def test_positional_sink_takes_repeated_names(spark):
    two = spark.range(1).select(F.lit(1).alias("x"), F.lit("2").alias("x"))
    assert conform(two, T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])).first() == ("1", 2)


def test_accepted_records_are_filtered_by_a_ready_verdict(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/log_messages.parquet")
    plan = decode.accepted(decode.classify_log_records(raw))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line.strip(" +-:") for line in plan.splitlines() if line.strip(" +-:").startswith("Filter")]
    assert len(filters) == 1 and filters[0].startswith(f"Filter isnull({decode.REASON}#")
