"""The nightly close: its balance, its tables and what a repeated night does."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logroll.operators.decode import RECORD_KEY
from logroll.plans import backfill, logs, nightly
from logroll.session import fresh_dir
from logroll.sources.bucketed import open_bucketed
from logroll.sources.metric_table import read_metrics
from tests.compare import duck_rows, spark_rows

DAY = dt.date(2026, 3, 20)


def record(offset, arrived, event, request, value=None):
    """A made-up log record; times are minutes from the start of the first day."""
    at = lambda minutes: dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    asked = "null" if request is None else int(at(request).timestamp() * 1000)
    body = f'{{"@timestamp": "{at(event):%Y-%m-%dT%H:%M:%SZ}", "requestTime": {asked}, "serverAppId": "shop", "processTime": 5, "status": 200}}'
    return 0, offset, at(arrived), value or body


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_balance_matches_the_statement(spark, request, tables):
    base = request.getfixturevalue(tables)
    names, want = duck_rows(nightly.NIGHTLY_METRICS_CLOSE_SQL, base)
    got = nightly.nightly_metrics_close(spark, base)
    assert got.columns == names and Counter(spark_rows(got)) == Counter(want)


def test_nights_add_up_and_repeat(spark, tmp_path):
    first = [record(1, 5, 4, 4), record(2, 6, 4, 4), record(2, 6, 4, 4), record(3, 7, 4, 4, "no json"), record(4, 1439, 1438, None)]
    # The next day brings a late message of the first day, a copy of a record of each kind, and new groups.
    second = [record(5, 1445, 4, 4), record(2, 1446, 4, 4), record(3, 1446, 4, 4, "no json"), record(6, 1450, 1449, 1449), record(7, 1451, 1449, None)]
    rows = spark.createDataFrame(first + second, "kafka_partition int, kafka_offset long, broker_ts timestamp, value string")
    rows.write.parquet(f"{tmp_path}/log_messages.parquet")
    records, store = logs.raw_logs(spark, str(tmp_path)), fresh_dir(spark, "nightly-test")
    want = [(DAY, 5, 1, 1, 3, 2, 0), (DAY + dt.timedelta(1), 5, 2, 0, 3, 2, 1)]
    tables = lambda: [Counter(spark_rows(spark.read.parquet(f"{store}/{name}"))) for name in ("minutes", "hours", "days", "quarantine")]

    nightly.close_night(spark, records, store, DAY, buckets=4)
    assert [tuple(r) for r in nightly.read_balance(spark, store).collect()] == want[:1]
    nightly.close_night(spark, records, store, DAY + dt.timedelta(1), buckets=4)
    assert [tuple(r) for r in nightly.read_balance(spark, store).orderBy("run_day").collect()] == want
    minutes = read_metrics(spark, f"{store}/minutes")
    assert Counter(spark_rows(minutes)) == Counter(spark_rows(logs.rollup_backfill_frame(spark, str(tmp_path))))
    days = spark.read.parquet(f"{store}/days").withColumn("tableDate", F.col("tableDate").cast("string"))
    assert Counter(spark_rows(days)) == Counter(spark_rows(backfill.daily_totals(minutes).select(*days.columns)))
    assert spark.read.parquet(f"{store}/hours").agg(F.sum("count")).first() == minutes.agg(F.sum("count")).first()

    before = tables()
    for night in (DAY, DAY + dt.timedelta(1), DAY + dt.timedelta(9)):
        nightly.close_night(spark, records, store, night, buckets=4)
    assert tables() == before
    assert [tuple(r) for r in nightly.read_balance(spark, store).where("records > 0").orderBy("run_day").collect()] == want


def test_landed_table_is_read_by_key_without_a_shuffle(spark, tmp_path, sf0001):
    records, store = logs.raw_logs(spark, sf0001), str(tmp_path)
    night = records.agg(F.to_date(F.min("broker_ts"))).first()[0]
    messages, counts = nightly.take_in(records.where(F.to_date("broker_ts") == F.lit(night)), store, night, buckets=4)
    plan = messages.dropDuplicates(list(RECORD_KEY))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and messages.count() == counts["messages"] > 0
    # A session that does not know the table yet finds its rows in the folder.
    schema = messages.schema
    spark.sql(f"DROP TABLE {open_bucketed(spark, f'{store}/landed', schema, 'run_day', RECORD_KEY, 4)}")
    assert spark.table(open_bucketed(spark, f"{store}/landed", schema, "run_day", RECORD_KEY, 4)).count() == counts["messages"]
