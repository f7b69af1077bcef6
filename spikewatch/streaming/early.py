"""Raising alerts while their window is still open.

The stream keeps a running count for each company and open window.  Each
micro-batch emits how that count grew with every arrival time; the sink
looks up the baseline of the slots concerned and stores the moment at which
a count first exceeds its threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spikewatch.config import DEFAULTS, Settings
from spikewatch.operators.alerts import match_baseline
from spikewatch.operators.parse import attributed, parse_messages
from spikewatch.operators.windows import with_slot
from spikewatch.streaming.runner import BatchSink

RUNNING_SCHEMA = "start_us LONG, cik INT, arrived_us LONG, running LONG"


def running_counts(records: DataFrame, settings: Settings = DEFAULTS, spread: int = 4) -> DataFrame:
    """How the request count of every company and open window grows with each arrival time.

    Columns: stream_start, stream_end, cik, arrived_at (broker time) and
    ``running``, the requests that arrived up to then.  Counts that no
    threshold can be below are left out: a baseline is at least 1, so a
    count up to ``settings.factor`` never alerts.

    The companies of a window share ``spread`` states, each a table of
    counts that is updated at once; raise it with the number of companies.
    The requests of a state are read in chunks and only their distinct
    arrival times are held.  The watermark follows the ends of the windows,
    which lead their requests by at most one window, so a window stays open
    for at least ``settings.delay`` seconds past its end before its state is dropped.
    """
    window = settings.window
    start = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / window) * window)
    requests = (
        attributed(parse_messages(records, columns=("event_time", "cik")))
        .select(
            F.unix_micros(start).alias("start_us"), F.pmod(F.hash("cik"), F.lit(spread)).alias("part"), "cik",
            (start + F.expr(f"INTERVAL {window} SECONDS")).alias("stream_end"), F.unix_micros("timestamp").alias("arrived_us"),
        )
        .withWatermark("stream_end", f"{window + settings.delay} seconds")
    )

    def grow(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        arrivals = None
        for chunk in chunks:
            counts = chunk.groupby(["cik", "arrived_us"]).size()
            arrivals = counts if arrivals is None else arrivals.add(counts, fill_value=0)
        if arrivals is None:
            return
        grown = arrivals.astype("int64").sort_index().rename("n").reset_index()
        ciks, totals = state.get if state.exists else ((), ())
        before = pd.Series(totals, index=ciks, dtype="int64")
        grown["running"] = grown.groupby("cik")["n"].cumsum() + before.reindex(grown["cik"], fill_value=0).to_numpy()
        after = grown.groupby("cik")["running"].last().combine_first(before).astype("int64")
        state.update((after.index.tolist(), after.tolist()))
        state.setTimeoutTimestamp(int(key[0]) // 1000 + window * 1000)
        yield grown.loc[grown["running"] > settings.factor, ["cik", "arrived_us", "running"]].assign(start_us=key[0])

    grown = requests.groupBy("start_us", "part").applyInPandasWithState(
        grow, RUNNING_SCHEMA, "ciks ARRAY<INT>, totals ARRAY<LONG>", "append", GroupStateTimeout.EventTimeTimeout
    )
    return grown.select(
        F.timestamp_micros("start_us").alias("stream_start"),
        F.timestamp_micros(F.col("start_us") + window * 1_000_000).alias("stream_end"),
        "cik",
        F.timestamp_micros("arrived_us").alias("arrived_at"),
        "running",
    )


def first_crossings(running: DataFrame, baseline: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The moment each window's count first exceeds ``settings.factor`` times its baseline.

    ``raised_count`` is the count that raises the alert: the smallest whole
    number above the threshold.  ``lead_seconds`` tells how much earlier the
    alert comes than one that waits for the window to close.
    """
    factor = F.lit(float(settings.factor))
    matched = match_baseline(with_slot(running, "stream_start", "stream_end"), baseline)
    crossed = matched.withColumn("big_cnt", F.col("avg_cnt") * factor).where(F.col("running") > F.col("big_cnt"))
    raised = crossed.groupBy("stream_start", "stream_end", "cik").agg(
        F.min("arrived_at").alias("raised_at"), F.first("avg_cnt").alias("avg_cnt"), F.first("big_cnt").alias("big_cnt")
    )
    closes_us = F.unix_micros("stream_end") + settings.delay * 1_000_000
    return raised.select(
        "stream_start", "stream_end", "cik", "raised_at",
        (F.floor("big_cnt") + 1).cast("long").alias("raised_count"),
        "avg_cnt", "big_cnt",
        ((closes_us - F.unix_micros("raised_at")) / F.lit(1e6)).alias("lead_seconds"),
    )


def early_alert_sink(baseline: DataFrame, store: BatchSink, settings: Settings = DEFAULTS) -> BatchSink:
    """A ``foreachBatch`` sink that stores the first crossings among :func:`running_counts`.

    ``store`` must keep the first row of each key, as ``merge_by_key`` does:
    a window goes on growing after its alert.  Only the baseline slots of
    the batch are read, and none if no count is large enough to alert.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            slots = [r.start_time for r in with_slot(batch, "stream_start", "stream_end").select("start_time").distinct().collect()]
            if slots:
                store(first_crossings(batch, baseline.where(F.col("start_time").isin(slots)), settings), batch_id)
        finally:
            batch.unpersist()

    return sink
