"""Approximate jobs against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

from collections import defaultdict

from logroll.plans import backfill, logs
from tests.compare import assert_same, duck_rows, spark_rows


def _check_quantile(values: list[int], q: float, v: int) -> None:
    n = len(values)
    at_most = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    assert at_most >= (q - 0.01) * n and below <= (q + 0.01) * n, (q, v, n)


def _groups(sql: str, base: str, width: int) -> dict:
    _, rows = duck_rows(sql, base)
    out = defaultdict(list)
    for r in rows:
        out[r[:width]].append(r[width])
    return out


def test_arrival_delay_quantiles_within_one_percent(spark, sf001):
    exact = _groups(
        logs.VALID_MESSAGES_SQL + "SELECT serverAppId, epoch_ms(broker_ts) - epoch_ms(rowtime) FROM valid", sf001, 1
    )
    got = spark_rows(logs.arrival_delay_quantiles(spark, sf001))
    assert len(got) == len(exact)
    for app, n, p50, p95, p99 in got:
        values = exact[(app,)]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.95, p95), (0.99, p99)):
            _check_quantile(values, q, v)


def test_process_time_quantiles_within_one_percent(spark, sf001):
    exact = _groups(
        logs.VALID_MESSAGES_SQL
        + "SELECT serverAppId, serverInterface, serverMethod, processTime FROM valid WHERE processTime IS NOT NULL",
        sf001,
        3,
    )
    got = spark_rows(logs.process_time_quantiles(spark, sf001))
    assert len(got) == len(exact)
    for app, iface, method, n, p50, p95, p99 in got:
        values = exact[(app, iface, method)]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.95, p95), (0.99, p99)):
            _check_quantile(values, q, v)


def test_distinct_endpoint_estimates_within_bounds(spark, sf001):
    _, rows = duck_rows(
        logs.VALID_MESSAGES_SQL
        + """SELECT serverAppId, count(DISTINCT (serverInterface, serverMethod)) FROM valid
             WHERE serverInterface IS NOT NULL AND serverMethod IS NOT NULL GROUP BY serverAppId""",
        sf001,
    )
    exact = dict(rows)
    got = dict(spark_rows(logs.approx_distinct_endpoints(spark, sf001)))
    assert set(got) == set(exact)
    for app, estimate in got.items():
        n = exact[app]
        assert abs(estimate - n) <= (1 if n < 20 else 0.05 * n), (app, estimate, n)


def test_day_overwrite_matches_duckdb(spark, sf001):
    assert assert_same(backfill.rollup_day_overwrite(spark, sf001), backfill.ROLLUP_DAY_OVERWRITE_SQL, sf001) > 0
