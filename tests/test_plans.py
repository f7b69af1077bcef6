"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from spikewatch.plans import alerting, baselines, clients, dashboard, quality, traffic


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_parse_runs_once_per_line_and_no_pair_joins(spark, sf0001):
    text = plan(alerting.detect_alerts_batch(spark, sf0001))
    assert "Generate inline" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "partial_count" in text


def test_per_day_top_k_is_limited_before_the_shuffle(spark, sf0001):
    text = plan(traffic.top_ciks_per_day(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_log_check_shuffles_no_text(spark, sf0001):
    text = plan(quality.log_file_validation(spark, sf0001))
    keys = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert keys and not any("value#" in line for line in keys)


def test_board_is_a_bounded_top_k(spark, sf0001):
    text = plan(dashboard.alert_leaderboard(spark, sf0001))
    assert "TakeOrderedAndProject" in text


def test_sessions_order_bucket_summaries_not_requests(spark, sf0001):
    text = plan(clients.ip_sessions(spark, sf0001))
    assert "Window [" in text
    window_part = text.split("Window [", 1)[1]
    assert "HashAggregate" in window_part


@pytest.mark.parametrize(
    "job",
    [
        dashboard.latest_alerts,
        dashboard.alert_leaderboard,
        dashboard.alert_leaderboard_by_slot,
        dashboard.leaderboard_chart_series,
        clients.ip_sessions,
        clients.reading_paths,
        baselines.zero_filled_baseline,
        baselines.ewma_baseline,
        traffic.hourly_traffic_profile,
        traffic.approx_top_ciks,
        traffic.extension_mix,
        traffic.co_read_companies,
        alerting.late_rows_dropped,
        alerting.alert_sources,
        alerting.baseline_comparison,
    ],
)
def test_no_log_is_scanned_twice(spark, sf0001, job):
    df = job(spark, sf0001)
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line]
    assert scans
    for table in ("log_lines.parquet", "log_messages.parquet"):
        assert sum(table in line for line in scans) <= 1
