"""Days with a latency above the usual, against percentiles computed from all values."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from logroll.plans import summaries

START = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)


def test_slower_days_match_plain_percentiles(spark, tmp_path):
    # Made-up calls: "a" is slow on day 8 only, "b" has too few calls on its slow day, and a null name is an endpoint too.
    calls = {("a", day): [10 + i % 7 for i in range(30)] for day in range(8)} | {("a", 8): [40 + i for i in range(25)]}
    calls |= {("b", 0): [5] * 40, ("b", 1): [500] * 19, (None, 2): [0] * 20, (None, 9): [3] * 20, (None, 10): [900] * 20}
    rows = [(START + timedelta(days=day, minutes=i % 3), app, "i", "m", value) for (app, day), values in calls.items() for i, value in enumerate(values)]
    rows += [(START, "a", "i", "m", None)]
    lines = spark.createDataFrame(rows, "rowtime timestamp, serverAppId string, serverInterface string, serverMethod string, processTime bigint")
    summaries.write_latency_summaries(lines, str(tmp_path / "latency"))
    found = summaries.slower_days(spark.read.parquet(str(tmp_path / "latency"))).collect()

    p95 = lambda values: sorted(values)[math.ceil(0.95 * len(values)) - 1]
    want = set()
    for (app, day), values in calls.items():
        usual = [v for before in range(day - 7, day) for v in calls.get((app, before), [])]
        if min(len(values), len(usual)) >= 20 and p95(values) > p95(usual) and p95(values) >= 1.5 * p95(usual):
            want.add((START.date() + timedelta(days=day), app, len(values), p95(values), len(usual), p95(usual)))
    assert {(r.day, r.serverAppId, r.timed, r.p95, r.usual_timed, r.usual_p95) for r in found} == want
    assert len(found) == len(want) == 3
