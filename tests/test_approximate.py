"""Approximate and sampled jobs checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from spikewatch.plans import alerting, streams, traffic
from tests.oracle import duckdb_rows


def rank_ok(values: list[float], picked: float, q: float, slack: float = 0.01) -> bool:
    """``picked`` is in ``values`` at a rank within ``slack * n`` of ``q * n``."""
    ordered = sorted(values)
    n = len(ordered)
    lo = sum(1 for v in ordered if v < picked)
    hi = sum(1 for v in ordered if v <= picked)
    target = q * n
    return picked in ordered and lo - slack * n - 1 <= target <= hi + slack * n + 1


@pytest.fixture(scope="module")
def history_counts(sf001):
    from spikewatch.plans.baselines import HISTORY_WINDOW_COUNTS_SQL

    _, rows = duckdb_rows(sf001, HISTORY_WINDOW_COUNTS_SQL)
    per_cik = defaultdict(list)
    for _, _, cik, cnt in rows:
        if cik is not None:
            per_cik[cik].append(cnt)
    return per_cik


def test_window_count_quantiles(spark, sf001, history_counts):
    rows = traffic.approx_window_count_quantiles(spark, sf001).collect()
    assert {r.cik for r in rows} == set(history_counts)
    for r in rows:
        values = history_counts[r.cik]
        assert r.windows == len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert rank_ok(values, got, q), (r.cik, q, got)


def test_lag_quantiles(spark, sf001):
    from spikewatch.plans.sql_parts import LIVE, with_ctes

    _, rows = duckdb_rows(
        sf001,
        with_ctes(LIVE) + 'SELECT "partition", (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 FROM live '
        "WHERE event_time IS NOT NULL",
    )
    lags = defaultdict(list)
    for part, lag in rows:
        lags[part].append(lag)
    got = traffic.lag_quantiles(spark, sf001).collect()
    assert {r.partition for r in got} == set(lags)
    for r in got:
        assert r.records == len(lags[r.partition])
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert any(math.isclose(v, x, abs_tol=1e-6) for x in lags[r.partition])
            assert rank_ok(lags[r.partition], min(lags[r.partition], key=lambda x: abs(x - v)), q)


def test_distinct_clients_per_company_day(spark, sf001):
    from spikewatch.plans.sql_parts import HISTORY, LIVE, with_ctes

    _, exact = duckdb_rows(
        sf001,
        with_ctes(HISTORY, LIVE)
        + """, both_ AS (SELECT ip, event_time, cik FROM history UNION ALL SELECT ip, event_time, cik FROM live)
        SELECT CAST(event_time AS DATE), cik, count(DISTINCT ip), count(*) FROM both_
        WHERE event_time IS NOT NULL AND cik IS NOT NULL AND ip IS NOT NULL GROUP BY ALL""",
    )
    truth = {(d, c): (n, r) for d, c, n, r in exact}
    got = traffic.approx_distinct_ips_per_cik_day(spark, sf001).collect()
    assert len(got) == len(truth)
    within = 0
    for r in got:
        n, requests = truth[(r.day, r.cik)]
        assert r.requests == requests
        within += abs(r.ips_estimate - n) <= 0.05 * n
    assert within >= 0.95 * len(got)


def test_stream_distinct_clients(spark, sf001):
    from spikewatch.plans.sql_parts import LIVE, window_start, with_ctes

    _, exact = duckdb_rows(
        sf001,
        with_ctes(LIVE)
        + f"""SELECT {window_start("event_time")} AS s, count(DISTINCT ip), count(*) FROM live
        WHERE event_time IS NOT NULL AND ip IS NOT NULL GROUP BY 1
        HAVING s + INTERVAL 300 SECOND <= (SELECT max(event_time) FROM live) - INTERVAL 30 SECOND""",
    )
    truth = {s: (n, r) for s, n, r in exact}
    got = streams.stream_distinct_ips_approx(spark, sf001).collect()
    assert {r.start for r in got} == set(truth)
    within = sum(abs(r.ips_estimate - truth[r.start][0]) <= 0.05 * truth[r.start][0] for r in got)
    assert all(r.requests == truth[r.start][1] for r in got)
    assert within >= 0.95 * len(got)


def test_sample_is_a_reproducible_sub_multiset(spark, sf001):
    from spikewatch.plans.baselines import PARSE_LOG_LINES_SQL

    cols, rows = duckdb_rows(sf001, PARSE_LOG_LINES_SQL)
    keep = [cols.index(c) for c in ("ip", "event_time", "cik", "accession", "code", "size")]
    population = Counter(tuple(row[i] for i in keep) for row in rows)
    first = [tuple(r) for r in traffic.sample_requests(spark, sf001).collect()]
    again = [tuple(r) for r in traffic.sample_requests(spark, sf001).collect()]
    assert Counter(first) == Counter(again)
    n = len(rows)
    assert abs(len(first) - n / 100) <= 4 * math.sqrt(n / 100)
    assert not Counter(first) - population


def test_heavy_hitters_bounds(spark, sf001):
    from spikewatch.plans.sql_parts import HISTORY, with_ctes

    _, rows = duckdb_rows(sf001, with_ctes(HISTORY) + "SELECT cik, count(*) FROM history GROUP BY cik")
    total = sum(n for _, n in rows)
    got = {r.cik: r.requests_estimate for r in traffic.approx_top_ciks(spark, sf001).collect()}
    for cik, n in rows:
        if cik is not None and n > 0.01 * total:
            assert cik in got and abs(got[cik] - n) <= 0.01 * n
        if n < 0.009 * total:
            assert cik not in got


def test_late_rows_are_those_whose_window_had_closed_in_an_earlier_run(spark, sf001):
    from spikewatch.plans.sql_parts import LIVE, with_ctes

    _, rows = duckdb_rows(
        sf001,
        with_ctes(LIVE) + 'SELECT "partition", "offset", epoch_us("timestamp"), epoch_us(event_time) FROM live '
        "WHERE event_time IS NOT NULL AND cik IS NOT NULL",
    )
    runs = defaultdict(list)
    for part, off, ts, et in rows:
        runs[ts // (6 * 3600 * 1_000_000)].append((part, off, et))
    newest, late = 0, set()
    for run in sorted(runs):
        late |= {(part, off) for part, off, et in runs[run] if (et // 300_000_000 + 1) * 300_000_000 <= newest - 30_000_000}
        newest = max(newest, *(et for _, _, et in runs[run]))
    got = {(r.partition, r.offset) for r in alerting.late_rows_dropped(spark, sf001).collect()}
    assert got == late


def test_stream_and_batch_alerts_reconcile(spark, sf001):
    assert alerting.stream_batch_reconcile(spark, sf001).isEmpty()
