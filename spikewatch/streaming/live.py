"""Streaming transforms over live broker records.

Every function takes a streaming DataFrame of broker records (or of parsed
live requests) and returns a streaming DataFrame, ready for
:func:`spikewatch.streaming.runner.start`.  They reuse the batch operators,
so a stream and a backfill compute the same thing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.config import DEFAULTS, Settings
from spikewatch.functions.fields import decoded, event_time, field, is_header, split_line
from spikewatch.operators.alerts import live_counts, match_baseline, spikes, with_lateness, with_threshold
from spikewatch.operators.parse import dated, parse_messages
from spikewatch.operators.sketches import DISTINCT_RSD
from spikewatch.operators.windows import window_counts
from spikewatch.sources.store import read_if_exists
from spikewatch.streaming.clocks import clock_fault
from spikewatch.streaming.runner import BatchSink


def closed_slot_counts(records: DataFrame, settings: Settings = DEFAULTS, check_clocks: bool = False) -> DataFrame:
    """Per-company counts of closed live windows with their slot of the day, ready for :func:`alert_sink`.

    With ``check_clocks`` requests whose event time cannot be true are left
    out before they can move the watermark; report them with
    :func:`spikewatch.streaming.clocks.wrong_clocks`.
    """
    requests = parse_messages(records, columns=("event_time", "cik"))
    if check_clocks:
        requests = requests.where(clock_fault().isNull())
    return live_counts(with_lateness(requests, settings.delay), settings.window)


def followed_counts(records: DataFrame, follow: int = 1800, settings: Settings = DEFAULTS) -> DataFrame:
    """Each company's closed windows with what came in the ``follow`` seconds after them.

    Sliding windows span a count window and its follow-up, so a client's
    requests in both are counted in one streaming aggregation; a second one
    adds up the clients.  A window is emitted once its follow-up has closed,
    and no count is kept for longer.  Columns: stream_start, stream_end, cik,
    stream_count, requests_after, clients_after, new_clients (clients of the
    follow-up without a request in the window itself).
    """
    if follow % settings.window:
        raise ValueError("the follow-up must be a multiple of the window")
    step = f"{settings.window} seconds"
    requests = with_lateness(parse_messages(records, columns=("ip", "event_time", "cik")), settings.delay)
    span = F.window("event_time", f"{settings.window + follow} seconds", step).alias("w")
    after = F.col("event_time") >= F.col("w.start") + F.expr(f"INTERVAL {step}")
    spread = requests.select(span, "cik", "ip", "event_time").withColumn("after", after)
    clients = spread.groupBy("w", "cik", "ip").agg(
        F.count_if(~F.col("after")).alias("during"), F.count_if("after").alias("later")
    )
    # The spans start at every window, so the last window of a span stands for the span.
    companies = clients.groupBy(F.window(F.window_time("w"), step).alias("last"), "cik").agg(
        F.sum("during").alias("stream_count"),
        F.sum("later").alias("requests_after"),
        F.count_if(F.col("later") > 0).alias("clients_after"),
        F.count_if((F.col("later") > 0) & (F.col("during") == 0)).alias("new_clients"),
    )
    end = F.col("last.end") - F.expr(f"INTERVAL {follow} SECONDS")
    return companies.where("stream_count > 0").select(
        (end - F.expr(f"INTERVAL {step}")).alias("stream_start"), end.alias("stream_end"), "cik", "stream_count",
        "requests_after", "clients_after", "new_clients",
    )


def alert_sink(baseline: DataFrame, store: BatchSink, factor: float = DEFAULTS.factor) -> BatchSink:
    """A ``foreachBatch`` sink that compares closed windows with the baseline and stores the alerts.

    Most micro-batches close no window; they never touch the baseline.  The
    others read only the slots that they close (a day has few slots), which
    are next to each other in the stored baseline.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            slots = [row.start_time for row in batch.select("start_time").distinct().collect()]
            if slots:
                usual = baseline.where(F.col("start_time").isin(slots))
                store(spikes(with_threshold(match_baseline(batch, usual), factor)), batch_id)
        finally:
            batch.unpersist()

    return sink


def closed_window_counts(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-company counts of each live window, emitted once the window closes."""
    requests = with_lateness(parse_messages(records, columns=("event_time", "cik")), settings.delay)
    return window_counts(requests, settings.window)


def requests_per_minute(records: DataFrame, delay: int = 30, seconds: int = 60) -> DataFrame:
    """Requests and distinct companies per one-minute window.

    Distinct aggregates are not available on streams, so two windowed
    aggregations are chained: counts per (minute, company), then per minute.
    Each emits a window when the watermark passes its end.
    """
    requests = dated(parse_messages(records, columns=("event_time", "cik"))).withWatermark(
        "event_time", f"{delay} seconds"
    )
    per_company = requests.groupBy(F.window("event_time", f"{seconds} seconds").alias("w"), "cik").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_minute = per_company.groupBy(F.window(F.window_time("w"), f"{seconds} seconds").alias("w")).agg(
        F.sum("n").alias("requests"), F.count("cik").alias("companies")
    )
    return per_minute.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "requests", "companies")


def distinct_clients(records: DataFrame, delay: int = 30, seconds: int = 300) -> DataFrame:
    """Approximate distinct client addresses and exact requests per live window."""
    requests = (
        dated(parse_messages(records, columns=("ip", "event_time")))
        .where(F.col("ip").isNotNull())
        .withWatermark("event_time", f"{delay} seconds")
    )
    agg = requests.groupBy(F.window("event_time", f"{seconds} seconds").alias("w")).agg(
        F.approx_count_distinct("ip", DISTINCT_RSD).alias("ips_estimate"), F.count(F.lit(1)).alias("requests")
    )
    return agg.select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "ips_estimate", "requests")


def client_sessions(records: DataFrame, delay: int = 30, gap: int = 600) -> DataFrame:
    """Live client sessions closed by ``gap`` seconds of silence (session windows).

    Spark joins sessions that touch, so the windows are a millisecond
    shorter: requests exactly ``gap`` seconds apart are in two sessions.
    """
    requests = (
        dated(parse_messages(records, columns=("ip", "event_time")))
        .where(F.col("ip").isNotNull())
        .withWatermark("event_time", f"{delay} seconds")
    )
    agg = requests.groupBy("ip", F.session_window("event_time", f"{1000 * gap - 1} milliseconds").alias("s")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    return agg.select(
        "ip", F.col("s.start").alias("session_start"), (F.col("s.end") + F.expr("INTERVAL 1 MILLISECOND")).alias("session_end"), "requests"
    )


def live_records(records: DataFrame) -> DataFrame:
    """Request records (headers dropped) with their decoded line and event time."""
    lined = records.withColumn("_line", decoded("value")).where(~is_header(split_line("_line")))
    parts = split_line("_line")
    return lined.withColumn("event_time", event_time(field(parts, 1), field(parts, 2)))


def first_delivery_sink(table: str) -> BatchSink:
    """A ``foreachBatch`` sink that stores each distinct record once, at its first offset.

    Within a micro-batch the copies of a record (same key and value bytes)
    are reduced to the one with the smallest (partition, offset), whatever
    order the source delivered them in.  Across batches a record is skipped
    when it is stored already; copies share their event time, so only the
    stored rows of the batch's event-time range (one or two day partitions)
    are looked up.  Records without an event time are compared with the
    stored records without one.  A replayed batch therefore adds nothing.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        firsts = first_of_batch(batch).persist()
        try:
            store(firsts)
        finally:
            firsts.unpersist()

    def first_of_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy("key", "value").agg(
            F.min_by(
                F.struct("partition", "offset", "timestamp", "event_time", "_line"), F.struct("partition", "offset")
            ).alias("first")
        ).select(
            "key",
            F.col("value").alias("raw"),
            F.col("first.partition").alias("partition"),
            F.col("first.offset").alias("offset"),
            F.col("first.timestamp").alias("timestamp"),
            F.col("first.event_time").alias("event_time"),
            F.col("first._line").alias("value"),
        ).withColumn("day", F.to_date("event_time"))

    def store(firsts: DataFrame) -> None:
        stored = read_if_exists(firsts.sparkSession, table)
        if stored is not None:
            # Only the batch's own days are looked up, which prunes the stored table.
            days = [row.day for row in firsts.select(F.col("day").cast("string").alias("day")).distinct().collect()]
            same_day = F.col("day").isin([F.lit(d).cast("date") for d in days if d is not None])
            if None in days:
                same_day = same_day | F.col("day").isNull()
            candidates = stored.where(same_day).select("key", "raw")
            firsts = firsts.join(candidates, ["key", "raw"], "left_anti")
        firsts.write.mode("append").partitionBy("day").parquet(table)

    return sink
