"""Golden cases on small rows built here, including odd and boundary rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from logroll.functions.status import StatusClass, count_status, register_sql_functions, status_is
from logroll.functions.timekeys import day_key, epoch_bucket, window_end
from logroll.operators import decode, jsoncols, scoring
from logroll.plans import metrics
from logroll.schemas import METRIC_SCHEMA
from logroll.sources.textfiles import read_lines

STATUSES = [-1, 0, 1, 9, 10, 200, 299, 300, 399, 400, 499, 500, 600, None]


def test_status_class_boundaries(spark):
    df = spark.createDataFrame([(s,) for s in STATUSES], "status int")
    expected = {None: 11, "ERROR": 4, "SOA_ERROR": 2, "STATUS_3XX": 2, "STATUS_4XX": 2, "STATUS_5XX": 2, "OK": 14}
    row = df.agg(*[count_status("status", c).alias(str(c)) for c in expected]).collect()[0]
    assert [row[str(c)] for c in expected] == list(expected.values())


def test_status_class_names_are_exact(spark):
    with pytest.raises(ValueError):
        status_is("status", "ok")
    with pytest.raises(ValueError):
        StatusClass.parse("Error")
    register_sql_functions(spark)
    spark.createDataFrame([(s,) for s in STATUSES], "status int").createOrReplaceTempView("statuses")
    assert spark.sql("SELECT count_if(status_is(status, 'ERROR')) FROM statuses").collect()[0][0] == 4
    with pytest.raises(PySparkException):
        spark.sql("SELECT count_if(status_is(status, 'ok')) FROM statuses").collect()


def test_time_keys_truncate_toward_zero_and_use_utc(spark):
    df = spark.createDataFrame([(61001,), (-61001,), (1704153599999,), (None,)], "ms long")
    out = df.select(epoch_bucket("ms").alias("m"), day_key("ms").alias("d"), day_key("ms", "Asia/Shanghai").alias("s")).collect()
    assert [r.m for r in out] == [60000, -60000, 1704153540000, None]
    assert [r.d for r in out] == ["19700101", "19691231", "20240101", None]
    assert out[2].s == "20240102"


B = 1704153540000  # 2024-01-01T23:59:00Z in epoch milliseconds


def _lines(spark, rows):
    schema = (
        "rowtime timestamp, requestTime long, log_type int, serverAppId string, serverInterface string, "
        "serverMethod string, logSide string, requestLegnth long, responseLength long, processTime long, status int"
    )
    data = [
        (dt.datetime.fromtimestamp((B + t) / 1000, dt.timezone.utc), None if rq is None else B + rq, 1, "app", "svc", "get", "server", a, b, c, s)
        for t, rq, a, b, c, s in rows
    ]
    return spark.createDataFrame(data, schema)


# The records below are made up for the test: JSON log lines, some deliberately broken.
def _record(ts, **fields):
    obj = {"@timestamp": ts, **fields}
    return json.dumps(obj)


def test_window_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 1, 0),), (dt.datetime(2024, 1, 1, 0, 0, 59, 999000),)], "t timestamp")
    ends = [r[0] for r in df.select(window_end("t")).collect()]
    assert ends == [dt.datetime(2024, 1, 1, 0, 2), dt.datetime(2024, 1, 1, 0, 1)]


# Made-up values that satisfy every rule of a scoring line.
FIELDS = {"season": "s1", "player": "p", "play_num": "4", "first_court": "2", "time": "1.5", "assists": "0", "steals": "0.25", "blocks": "7", "scores": "3"}


@pytest.mark.parametrize(("change", "accepted"), [
    ({}, {"play_num": "4", "first_court": 2, "time": 1.5, "scores": 3.0}),
    ({"season": "", "player": 'quo"te'}, {"season": "", "player": 'quo"te'}),
    ({"play_num": "none"}, {"play_num": "none"}),
    ({"first_court": "+6"}, {"first_court": 6}),
    ({"first_court": "-2147483648"}, {"first_court": -2147483648}),
    ({"assists": " 8e1", "scores": "5\r"}, {"assists": 80.0, "scores": 5.0}),
    ({"scores": "3,and more"}, {"scores": 3.0}),
    *(({"first_court": text}, None) for text in ("", " 6", "6 ", "6.0", "six", "2147483648")),
    *(({name: text}, None) for name, text in (("time", ""), ("assists", "-"), ("steals", "N/A"), ("blocks", "x1"))),
])
def test_one_rule_of_a_scoring_line(spark, change, accepted):
    line = ",".join((FIELDS | change).values())
    found = scoring.classify_score_lines(spark.createDataFrame([("f", 1, line)], "src_file string, line_no int, line string"))
    rows = scoring.accepted_scores(found).collect()
    assert len(rows) + scoring.rejected_scores(found).count() == 1 and bool(rows) == (accepted is not None)
    assert not rows or rows[0].asDict() | accepted == rows[0].asDict()


@pytest.mark.parametrize("fields", [0, 1, 8])
def test_a_line_with_too_few_fields_fails_a_strict_job(spark, fields):
    line = ",".join(list(FIELDS.values())[:fields])
    found = scoring.classify_score_lines(spark.createDataFrame([("f", 1, line)], "src_file string, line_no int, line string"))
    assert scoring.rejected_scores(found).count() == 1
    with pytest.raises(PySparkException, match="f:1"):
        scoring.strict_scores(found).collect()


@pytest.mark.parametrize(("lines", "k", "labels"), [
    ("bbaadcc", 2, ["a:2", "b:2"]),  # three players tie for two places
    ("ab", 3, ["a:1", "b:1"]),  # fewer players than places
    ("", 3, []),
])
def test_leaderboard_places(spark, lines, k, labels):
    rows = spark.createDataFrame([(player, "") for player in lines], "player string, season string")  # an empty season counts
    board = scoring.leaderboard(rows, k=k).orderBy("rank").collect()
    assert [r.label for r in board] == labels and [r["rank"] for r in board] == list(range(1, len(labels) + 1))


def test_text_files_get_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(f"line {i}" for i in range(1, 5001)))
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("x\n\ny\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        lines = read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.line) for r in lines if r.src_file.endswith("a.csv"))
    assert a == [(i, f"line {i}") for i in range(1, 5001)]
    b = sorted((r.line_no, r.line) for r in lines if r.src_file.endswith("b.csv"))
    assert b == [(1, "x"), (2, ""), (3, "y")]


def test_json_export_keeps_nulls_and_date_pattern(spark, sf0001):
    rows = spark.read.parquet(os.path.join(sf0001, "minute_metrics.parquet"))
    docs = metrics.json_export(spark, sf0001).collect()
    assert len(docs) == rows.count()
    first = json.loads(docs[0].doc)
    assert set(first) == set(rows.columns)
    assert dt.datetime.strptime(first["date"], "%Y-%m-%d %H:%M:%S")
    assert any(v is None for d in docs for v in json.loads(d.doc).values())


def test_metric_messages_round_trip(spark, sf0001):
    frame = metrics.rollup_backfill_frame(spark, sf0001)
    encoded = metrics.encode_metric_messages(frame, partitions=3)
    assert encoded.filter((F.col("partition") < 0) | (F.col("partition") > 2)).count() == 0
    sample = json.loads(encoded.first().value)
    assert list(sample) == METRIC_SCHEMA.names and sample["date"].endswith("Z")
    back = metrics.decode_metric_messages(encoded)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, frame.collect()), key=repr)


def test_json_column_decode_fails_on_bad_message(spark):
    bad = spark.createDataFrame([('{"date": "2024-01-01T00:00:00Z"}',), ("{bad",)], "value string")
    with pytest.raises(PySparkException):
        jsoncols.decode_messages(bad, METRIC_SCHEMA, "value").collect()


def test_day_overwrite_corrects_that_day_only(spark, sf0001):
    from logroll.plans.backfill import backfill, overwrite_day
    from logroll.sources.metric_table import read_metrics, write_metrics

    out = tempfile.mkdtemp(prefix="days-")
    backfill(spark, sf0001, f"{out}/m", f"{out}/q")
    rows = lambda: sorted(map(tuple, read_metrics(spark, f"{out}/m").collect()), key=repr)
    before = rows()
    # Wrong rows in the day, in another one, and in a day that the topic has no record of.
    wrong = read_metrics(spark, f"{out}/m").filter("tableDate = '20260315'").limit(3).withColumn("count", F.lit(-1).cast("bigint"))
    days = ("20260315", "20260314", "20300101")
    for day in days:
        write_metrics(wrong.withColumn("tableDate", F.lit(day)), f"{out}/m", mode="append")
    for day in ("20260315", "20300101", "20260315"):
        overwrite_day(spark, sf0001, f"{out}/m", day)
    after = rows()
    assert [r for r in after if r[2] != "20260314"] == [r for r in before if r[2] != "20260314"]
    assert len(after) == len(before) + 3
    with pytest.raises(ValueError):
        overwrite_day(spark, sf0001, f"{out}/m", "2026-03-15")


def test_profile_merge_keeps_latest(spark):
    def t(hour):
        return dt.datetime(2026, 3, 15, hour)

    fetches = spark.createDataFrame(
        [(1, "old", None, None, t(1), 10), (1, "new", None, None, t(2), 11), (1, "tie", None, None, t(2), 12), (2, "b", None, None, t(1), 13)],
        "id long, userName string, createdAt timestamp, lastLogin timestamp, fetched_at timestamp, resp_id long",
    )
    from logroll.plans.profiles import merge_profiles

    once = merge_profiles(None, fetches)
    twice = merge_profiles(once, fetches)
    names = {r.id: r.userName for r in twice.collect()}
    assert names == {1: "tie", 2: "b"}
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_table_names_are_identifiers_only(spark, sf0001):
    from logroll.plans.counts import count_rows

    assert count_rows(spark, sf0001, "nation").collect()[0].row_count == spark.read.parquet(os.path.join(sf0001, "nation.parquet")).count()
    # Injection attempts and unknown names are made up for the test.
    for name in ["nation where 1=0", "orders; drop table orders", "orders--", "lineitem l", "test", "", "`nation`"]:
        with pytest.raises(ValueError):
            count_rows(spark, sf0001, name)


def test_requested_names_are_classified(spark):
    from logroll.plans.counts import classify_requests

    names = [" nation\t", "`ORDERS`", "test", "nation where 1=0", "``nation``", "", None, "nätion", "1nation"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "req_id long, table_name string")
    got = {r.req_id: (r.resolved, r.reason) for r in classify_requests(df).collect()}
    assert got[0] == ("nation", None) and got[1] == ("orders", None)
    assert got[2] == (None, "unknown")
    assert all(got[i] == (None, "invalid") for i in (3, 4, 5, 6, 7, 8))


def test_leaderboard_prints_labels(spark, capsys):
    from logroll.plans.scores import print_leaderboard

    board = spark.createDataFrame([(2, "b", 1, "b:1"), (1, "a", 2, "a:2")], "rank int, player string, num long, label string")
    assert print_leaderboard(board) == ["a:2", "b:1"]
    assert capsys.readouterr().out.splitlines() == ["a:2", "b:1"]


def test_positional_binding_checks_column_count(spark):
    from logroll.schemas import conform

    df = spark.createDataFrame([(1, "x")], "a long, b string")
    with pytest.raises(ValueError):
        conform(df, METRIC_SCHEMA)


def test_class_chosen_by_column_raises_on_unknown_names(spark):
    from logroll.functions.status import status_is_by_name

    df = spark.createDataFrame([(500, "STATUS_5XX"), (1, "SOA_ERROR"), (None, "OK")], "status int, cls string")
    assert [r[0] for r in df.select(status_is_by_name("status", F.col("cls"))).collect()] == [True, True, True]
    bad = spark.createDataFrame([(500, "Error")], "status int, cls string")
    with pytest.raises(PySparkException):
        bad.select(status_is_by_name("status", F.col("cls"))).collect()


def test_score_files_round_trip_through_text(spark, sf0001):
    """Scoring lines written back to text files parse like the table they came from."""
    from logroll.plans import scores

    table = spark.read.parquet(os.path.join(sf0001, "score_lines.parquet")).collect()
    folder = tempfile.mkdtemp(prefix="scores-")
    by_file = {}
    for r in table:
        by_file.setdefault(r.src_file, []).append((r.line_no, r.line))
    for name, lines in by_file.items():
        with open(os.path.join(folder, os.path.basename(name)), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(line for _, line in sorted(lines)))
    from_files = scores.parse_score_files(spark, folder, strict=False).collect()
    from_table = scores.score_parse(spark, sf0001).collect()

    def keyed(rows):
        return sorted((os.path.basename(r.src_file), *r[1:]) for r in rows)

    assert keyed(from_files) == keyed(from_table)


def test_row_count_with_a_filter(spark, sf0001):
    from logroll.plans.counts import count_rows

    nation = spark.read.parquet(os.path.join(sf0001, "nation.parquet"))
    got = count_rows(spark, sf0001, "nation", where=F.col("n_regionkey") == 1).collect()[0].row_count
    assert got == nation.filter("n_regionkey = 1").count()


def test_daily_totals_rebuild_one_day_alone(spark, sf0001):
    from logroll.plans.backfill import backfill, write_daily

    out = tempfile.mkdtemp(prefix="daily-")
    backfill(spark, sf0001, f"{out}/m", f"{out}/q")
    write_daily(spark, f"{out}/m", f"{out}/d")
    rows = lambda: sorted(map(tuple, spark.read.parquet(f"{out}/d").collect()), key=repr)
    before = rows()
    write_daily(spark, f"{out}/m", f"{out}/d", "20260315")
    write_daily(spark, f"{out}/m", f"{out}/d", "20300101")
    assert rows() == before and before
