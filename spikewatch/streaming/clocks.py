"""Requests whose event time cannot be true.

One event time in the far future would close every open window of a live
job and make all later requests late.  Such requests are told from the
others by their own record alone, set aside and reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.operators.parse import parse_messages

AHEAD_SECONDS = 30
BEHIND_SECONDS = 86400


def skew_seconds() -> Column:
    """Event time minus broker time in seconds, with its fraction; NULL without an event time."""
    return (F.unix_micros("event_time") - F.unix_micros("timestamp")) / F.lit(1e6)


def clock_fault(ahead: float = AHEAD_SECONDS, behind: float = BEHIND_SECONDS) -> Column:
    """'ahead' or 'behind' if the event time is too far from the broker time, else NULL."""
    skew = skew_seconds()
    return F.when(skew > ahead, F.lit("ahead")).when(skew < -behind, F.lit("behind"))


def wrong_clocks(records: DataFrame) -> DataFrame:
    """The requests with a wrong clock, one row per record."""
    requests = parse_messages(records, columns=("ip", "event_time", "cik"))
    marked = requests.select(
        "partition", "offset", "timestamp", "ip", "event_time", "cik", clock_fault().alias("clock"), skew_seconds().alias("skew_seconds")
    )
    return marked.where(F.col("clock").isNotNull())
