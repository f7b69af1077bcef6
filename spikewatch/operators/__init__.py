"""DataFrame transforms: parsing, windowing, baselines, alerts and reports.

Each operator takes and returns DataFrames and composes with
``DataFrame.transform``; none of them collects data to the driver.
"""

from spikewatch.operators.alerts import (
    detect_spikes,
    live_counts,
    match_baseline,
    spikes,
    with_lateness,
    with_threshold,
)
from spikewatch.operators.baseline import build_baseline, slot_baseline
from spikewatch.operators.parse import drop_headers, parse_logs, parse_messages
from spikewatch.operators.report import comparison, latest, leaderboard, top_alerts, with_tickers
from spikewatch.operators.windows import window_counts, with_slot

__all__ = [
    "build_baseline",
    "comparison",
    "detect_spikes",
    "drop_headers",
    "latest",
    "leaderboard",
    "live_counts",
    "match_baseline",
    "parse_logs",
    "parse_messages",
    "slot_baseline",
    "spikes",
    "top_alerts",
    "window_counts",
    "with_lateness",
    "with_slot",
    "with_threshold",
    "with_tickers",
]
