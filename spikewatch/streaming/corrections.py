"""Correcting alerts when requests arrive after their window was closed.

Whether a request is late depends on its own record alone, so the counts of
a window can be kept as two sums: requests on time and late ones.  A stored
table holds these sums for as long as late requests may come, which is
longer than a streaming state should.  Every micro-batch appends the new
sums of the windows that it touches, marked with its number; the row of the
greatest number is the current one.  A replayed micro-batch starts from the
sums before it and appends equal rows, so it changes nothing, also if it was
half written before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.config import DEFAULTS, Settings
from spikewatch.operators.alerts import match_baseline
from spikewatch.operators.parse import attributed, parse_messages
from spikewatch.operators.windows import with_slot
from spikewatch.sources.store import read_if_exists
from spikewatch.streaming.runner import BatchSink

KEY = ["stream_start", "stream_end", "cik"]
SUMS = ["first_count", "late_count", "corrected_at"]


def counts_by_lateness(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """On-time and late requests per company and window, and when the last late one arrived.

    A request is late if it reaches the broker more than ``settings.delay``
    seconds after the end of its window.
    """
    window = F.window("event_time", f"{settings.window} seconds").alias("w")
    late = F.col("timestamp") > F.col("w.end") + F.expr(f"INTERVAL {settings.delay} SECONDS")
    rows = attributed(requests).select(window, "cik", "timestamp").select(
        F.col("w.start").alias("stream_start"), F.col("w.end").alias("stream_end"), "cik", F.when(late, F.col("timestamp")).alias("late_at")
    )
    return rows.groupBy(*KEY).agg(
        F.count_if(F.col("late_at").isNull()).alias("first_count"), F.count("late_at").alias("late_count"), F.max("late_at").alias("corrected_at")
    )


def latest(log: DataFrame, *keys: str | Column) -> DataFrame:
    """For each key, its row of the latest micro-batch."""
    rest = [c for c in log.columns if c not in (*keys, "batch", "day")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("row"))
    return newest.select(*keys, "row.*")


def correction_sink(baseline: DataFrame, root: str, settings: Settings = DEFAULTS) -> BatchSink:
    """A ``foreachBatch`` sink for broker records that keeps first alerts and their corrections.

    ``root/windows`` holds the sums, ``root/alerts`` the first alerts
    (``kind`` 'first') and, beside them, the corrections ('changed' for a
    window that had alerted, 'new' for one that had not).  Read them with
    :func:`first_alerts` and :func:`corrections`.  A batch reads only the
    stored days of its own windows.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        added = counts_by_lateness(parse_messages(batch, columns=("event_time", "cik")), settings)
        added = added.withColumn("day", F.to_date("stream_start")).persist()
        try:
            days = [r.day for r in added.select("day").distinct().collect()]
            if not days:
                return
            sums = added
            stored = read_if_exists(spark, f"{root}/windows")
            if stored is not None:
                earlier = stored.where(F.col("day").isin(days) & (F.col("batch") < batch_id)).select(*KEY, *SUMS, "batch")
                earlier = latest(earlier.join(added.select(*KEY), KEY, "left_semi"), *KEY)
                sums = added.unionByName(earlier.withColumn("day", F.to_date("stream_start"))).groupBy(*KEY, "day").agg(
                    F.sum("first_count").alias("first_count"), F.sum("late_count").alias("late_count"), F.max("corrected_at").alias("corrected_at")
                )
            sums = sums.withColumn("batch", F.lit(batch_id).cast("long")).persist()
            try:
                sums.write.mode("append").partitionBy("day").parquet(f"{root}/windows")
                alert_changes(sums, baseline, settings.factor).write.mode("append").partitionBy("day").parquet(f"{root}/alerts")
            finally:
                sums.unpersist()
        finally:
            added.unpersist()

    return sink


def alert_changes(sums: DataFrame, baseline: DataFrame, factor: float) -> DataFrame:
    """First alerts and corrections that follow from the sums of some windows."""
    matched = match_baseline(with_slot(sums, "stream_start", "stream_end"), baseline)
    big, total = F.col("avg_cnt") * F.lit(float(factor)), F.col("first_count") + F.col("late_count")
    first, corrected = F.col("first_count") > big, (F.col("late_count") > 0) & (total > big)
    kinds = F.array_compact(F.array(F.when(first, F.lit("first")), F.when(corrected, F.when(first, F.lit("changed")).otherwise(F.lit("new")))))
    return matched.select(
        *KEY, F.explode(kinds).alias("kind"), "first_count", total.alias("stream_count"), "corrected_at", "avg_cnt", big.alias("big_cnt"), "batch", "day"
    )


def first_alerts(alerts: DataFrame) -> DataFrame:
    """The alerts as they stood when their windows closed, from the stored alerts."""
    first = latest(alerts.where("kind = 'first'"), *KEY)
    return first.select(*KEY, F.col("first_count").alias("stream_count"), "avg_cnt", "big_cnt")


def corrections(alerts: DataFrame) -> DataFrame:
    """The correction of each window that late requests changed, from the stored alerts."""
    return latest(alerts.where("kind != 'first'"), *KEY).select(
        *KEY, "kind", "first_count", "stream_count", "corrected_at", "avg_cnt", "big_cnt"
    )


def corrected_alerts(alerts: DataFrame) -> DataFrame:
    """First alerts with their corrections applied: every window counted in full."""
    changed = corrections(alerts).select(*KEY, "stream_count", "avg_cnt", "big_cnt")
    return first_alerts(alerts).join(changed.select(*KEY), KEY, "left_anti").unionByName(changed)
