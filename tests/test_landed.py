"""Log jobs run from a landed table give the same answers as decoding the topic."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from logroll.plans import landed, logs
from tests.compare import spark_rows


def test_jobs_from_landed_table_match_direct_decoding(spark, sf001):
    out = tempfile.mkdtemp(prefix="landed-")
    landed.land_logs(spark, sf001, os.path.join(out, "logs"), os.path.join(out, "quarantine"))
    msgs = landed.landed_messages(spark, os.path.join(out, "logs"))
    assert Counter(spark_rows(msgs.select(*logs.LOG_DECODE_COLUMNS))) == Counter(spark_rows(logs.log_decode(spark, sf001)))
    for job in (logs.rollup_backfill_frame, logs.endpoint_inventory, logs.late_rows_per_window, logs.status_class_counts):
        assert Counter(spark_rows(job(spark, sf001, messages=msgs))) == Counter(spark_rows(job(spark, sf001))), job.__name__
    rejects = spark.read.parquet(os.path.join(out, "quarantine")).select("kafka_partition", "kafka_offset", "value")
    want = logs.log_rejects(spark, sf001).select("kafka_partition", "kafka_offset", "value")
    assert Counter(spark_rows(rejects)) == Counter(spark_rows(want))
