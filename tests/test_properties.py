"""Properties of window counts and thresholds on generated log lines."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spikewatch.operators.alerts import live_counts, threshold_sweep
from spikewatch.operators.baseline import build_baseline
from spikewatch.operators.parse import parse_logs
from spikewatch.operators.windows import window_counts

BASE = dt.datetime(2024, 1, 1)

# Generated lines: a company id (sometimes garbage), a time offset (sometimes a broken time).
row = st.tuples(
    st.sampled_from(["1000001.0", "1000002.0", "n/a", "99999999999.0"]),
    st.integers(0, 3 * 86400),
    st.booleans(),
)


def lines(rows):
    out = []
    for cik, offset, broken in rows:
        t = BASE + dt.timedelta(seconds=offset)
        clock = "xx:yy" if broken else t.strftime("%H:%M:%S")
        out.append(f"10.0.0.1,{t:%Y-%m-%d},{clock},0.0,{cik},0001000003-24-000001,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0")
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60))
def test_window_counts_sum_to_timed_rows(spark, rows):
    df = spark.createDataFrame([(v,) for v in lines(rows)], "value STRING")
    total = sum(r.cnt for r in window_counts(parse_logs(df)).collect())
    assert total == sum(1 for _, _, broken in rows if not broken)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=60), st.lists(row, min_size=1, max_size=60))
def test_higher_factor_gives_fewer_alerts(spark, history, live):
    h = spark.createDataFrame([(v,) for v in lines(history)], "value STRING")
    lv = spark.createDataFrame([(v,) for v in lines(live)], "value STRING")
    sweep = sorted((r.factor, r.alerts, r.companies) for r in threshold_sweep(
        live_counts(parse_logs(lv)), build_baseline(h), range(2, 11)).collect())
    assert [f for f, _, _ in sweep] == list(range(2, 11))
    assert all(a[1] >= b[1] and a[2] >= b[2] for a, b in zip(sweep, sweep[1:]))
