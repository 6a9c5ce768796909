"""Physical-plan checks: the jobs plan the way their docstrings say."""

from __future__ import annotations

import contextlib
import io
import os
import re

from logroll.operators import decode
from logroll.plans import counts, logs, scores, services


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain("formatted")
        return buf.getvalue()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)


def _ops(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.M)


def _many_splits(spark, base):
    # Many input splits, as at scale: no spreading shuffle in front of the parse.
    return spark.read.parquet(os.path.join(base, "log_messages.parquet")).repartition(16)


def test_fields_and_filters_share_one_verdict_on_each_record(spark, sf001):
    plan = _plan(decode.decode_logs(_many_splits(spark, sf001)))
    # The two checksums around the text are compared once, not for every field that is read.
    assert len(re.findall(r"\._checksum_of_text = ", plan.split("from_json(")[0] + plan.split("from_json(")[1])) == 2


def test_incidents_never_broadcast_the_messages(spark, sf001):
    ops = _ops(_plan(services.error_incidents(spark, sf001)))
    assert "SortMergeJoin" in ops and not any("Broadcast" in op for op in ops)


def test_log_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(logs.status_histogram(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<kafka_partition:int,kafka_offset:bigint,value:string>"]


def test_leaderboard_is_a_top_k(spark, sf001):
    ops = _ops(_plan(scores.leaderboard(spark, sf001)))
    assert "TakeOrderedAndProject" in ops and "Sort" not in ops


def test_row_counts_read_no_columns(spark, sf001):
    plan = _plan(counts.catalog_row_counts(spark, sf001))
    assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) == {"struct<>"}
