"""Event-time windowing of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.fields import slot_label


def window_counts(
    requests: DataFrame,
    seconds: int = 300,
    key: str | None = "cik",
    time_col: str = "event_time",
    count_col: str = "cnt",
) -> DataFrame:
    """Requests per key in epoch-aligned tumbling windows ``[start, end)``.

    Every request counts; one without an event time falls in no window.  A
    NULL key forms its own group.  The aggregation is split into a map-side
    partial count and a final count, so a company that holds a large share
    of the traffic only contributes one partial row per task and window.
    Works unchanged on a streaming DataFrame with a watermark.
    """
    keys = [F.window(time_col, f"{seconds} seconds").alias("window")]
    if key is not None:
        keys.append(F.col(key))
    counts = requests.where(F.col(time_col).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    out = [F.col("window.start").alias("start"), F.col("window.end").alias("end")]
    if key is not None:
        out.append(F.col(key))
    return counts.select(*out, count_col)


def with_slot(counts: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Add the slot of the day of each window as ``start_time``/``end_time``.

    The labels are ``HH:mm:ss``; the last slot of a day ends ``00:00:00``.
    """
    return counts.withColumns({"start_time": slot_label(start), "end_time": slot_label(end)})


def sliding_counts(
    requests: DataFrame,
    length: int = 900,
    step: int = 300,
    key: str = "cik",
    time_col: str = "event_time",
) -> DataFrame:
    """Requests per key in windows of ``length`` seconds starting every ``step``.

    Counts are first taken per ``step``-second bucket, then each bucket is
    added to the ``length / step`` windows that contain it.  Expanding the
    small bucket table instead of every request keeps the shuffle the size
    of the bucket counts.
    """
    if length % step != 0:
        raise ValueError("length must be a multiple of step")
    buckets = window_counts(requests, step, key=key, time_col=time_col)
    offsets = F.sequence(F.lit(0), F.lit(length // step - 1))
    expanded = buckets.select(
        F.explode(offsets).alias("k"), "start", key, "cnt"
    ).select(
        F.timestamp_seconds(F.unix_seconds("start") - F.col("k") * step).alias("start"), key, "cnt"
    )
    return (
        expanded.groupBy("start", key)
        .agg(F.sum("cnt").alias("cnt"))
        .select("start", F.timestamp_seconds(F.unix_seconds("start") + length).alias("end"), key, "cnt")
    )
