"""Baseline, alert and leaderboard rules on small made-up histories."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spikewatch.operators.alerts import detect_spikes, live_counts, threshold_sweep
from spikewatch.operators.baseline import build_baseline
from spikewatch.operators.parse import parse_logs
from spikewatch.operators.report import comparison, leaderboard

HEADER = "ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler"


def line(cik, day, hh, mm, n):
    field = "n/a" if cik is None else f"{cik}.0"
    acc = f"{0 if cik is None else cik:010d}-24-000001"
    rest = "a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0"
    return [
        f"10.0.0.{i % 250},2024-01-{day:02d},{hh:02d}:{mm:02d}:{(i * 7) % 60:02d},0.0,{field},{acc},{rest}"
        for i in range(n)
    ]


# (cik, window start hh:mm, history Jan 1, history Jan 2, live Jan 3, live Jan 4)
CASES = [
    (1, (10, 0), 1, 3, 9, 12),
    (2, (10, 0), 2, 0, 8, 0),
    (3, (10, 0), 1, 0, 5, 0),
    (4, (10, 0), 0, 0, 100, 0),
    (None, (10, 0), 1, 0, 100, 0),
    (1, (23, 55), 1, 0, 0, 5),
]


@pytest.fixture(scope="module")
def frames(spark):
    history, live = [HEADER], [HEADER]
    for cik, (hh, mm), h1, h2, l3, l4 in CASES:
        history += line(cik, 1, hh, mm, h1) + line(cik, 2, hh, mm, h2)
        live += line(cik, 3, hh, mm, l3) + line(cik, 4, hh, mm, l4)
    h = spark.createDataFrame([(v,) for v in history], "value STRING")
    lv = spark.createDataFrame([(v,) for v in live], "value STRING")
    baseline = build_baseline(h)
    alerts = detect_spikes(parse_logs(lv), baseline)
    tickers = spark.createDataFrame([(1, "AAA", "Alpha"), (2, "BBB", "Beta")], "cik INT, ticker STRING, name STRING")
    return baseline, alerts, tickers, parse_logs(lv)


def test_baseline_averages_active_days_only(frames):
    baseline = {(r.cik, r.start_time): r.avg_cnt for r in frames[0].collect()}
    assert baseline[(1, "10:00:00")] == 2.0
    assert baseline[(2, "10:00:00")] == 2.0
    assert baseline[(3, "10:00:00")] == 1.0
    assert baseline[(None, "10:00:00")] == 1.0
    assert (4, "10:00:00") not in baseline
    assert baseline[(1, "23:55:00")] == 1.0


def test_alerts(frames):
    rows = sorted((r.cik, r.stream_start, r.stream_count, r.big_cnt, r.end_time) for r in frames[1].collect())
    assert rows == [
        (1, dt.datetime(2024, 1, 3, 10, 0), 9, 8.0, "10:05:00"),
        (1, dt.datetime(2024, 1, 4, 10, 0), 12, 8.0, "10:05:00"),
        (1, dt.datetime(2024, 1, 4, 23, 55), 5, 4.0, "00:00:00"),
        (3, dt.datetime(2024, 1, 3, 10, 0), 5, 4.0, "10:05:00"),
    ]


def test_board_by_slot_mixes_days(frames):
    _, alerts, tickers, _ = frames
    board = [(r.ticker, r.stream_count) for r in leaderboard(alerts, tickers, latest_by="slot").collect()]
    assert board == [("AAA", 12), ("AAA", 9)]


def test_board_by_window_takes_the_newest(frames):
    _, alerts, tickers, _ = frames
    board = [(r.ticker, r.stream_count) for r in leaderboard(alerts, tickers, latest_by="window").collect()]
    assert board == [("AAA", 5)]


def test_board_is_empty_when_latest_alert_is_unlisted(frames, spark):
    _, alerts, _, _ = frames
    only_beta = spark.createDataFrame([(2, "BBB", "Beta")], "cik INT, ticker STRING, name STRING")
    assert leaderboard(alerts, only_beta).count() == 0


def test_chart_series(frames):
    _, alerts, tickers, _ = frames
    rows = sorted(tuple(r) for r in comparison(leaderboard(alerts, tickers)).collect())
    assert rows == [("AAA", "avg_cnt", 1.0), ("AAA", "stream_count", 5.0)]


def test_higher_factor_never_adds_alerts(frames):
    baseline, _, _, requests = frames
    rows = threshold_sweep(live_counts(requests), baseline, range(2, 11)).collect()
    sweep = {r.factor: (r.alerts, r.companies) for r in rows}
    assert sorted(sweep) == list(range(2, 11))
    counts = [sweep[f] for f in range(2, 11)]
    assert all(a >= b for a, b in zip([c[0] for c in counts], [c[0] for c in counts[1:]]))
    assert sweep[4][0] == 4


def test_exactly_at_threshold_is_no_alert(frames):
    _, alerts, _, _ = frames
    assert alerts.where(F.col("cik") == 2).count() == 0


def test_baseline_of_another_window_is_rejected(frames):
    from spikewatch.operators.alerts import check_window

    baseline = frames[0]
    check_window(baseline, 300)
    with pytest.raises(ValueError):
        check_window(baseline, 600)
