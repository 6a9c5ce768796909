"""Late repair and stream monitors on the log topic cut into batches, against batch results and brute force."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from logroll.operators import decode
from logroll.plans import logs, repair
from logroll.plans.metrics import decode_metric_messages
from tests.compare import assert_same

ARRIVAL = ["broker_ts", "kafka_partition", "kafka_offset"]


def write_batches(rows, path, hours, first=0):
    """One file for each span of arrival hours, from the given span on."""
    span = F.floor(F.unix_seconds("broker_ts") / (3600 * hours))
    spans = sorted(r[0] for r in rows.select(span).distinct().collect())
    for i, value in list(enumerate(spans))[first:]:
        rows.where(span == value).coalesce(1).sortWithinPartitions(*ARRIVAL).write.parquet(f"{path}/{i:03d}")
    return len(spans)


def test_late_groups_match_duckdb(spark, sf001):
    assert assert_same(repair.late_groups(logs.valid_messages(spark, sf001)), repair.LATE_GROUPS_SQL, sf001) > 0
