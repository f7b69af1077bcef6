"""Watermark, late rows and restarts of the streaming window count."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from spikewatch.sources.logs import MESSAGE_SCHEMA, stream_messages
from spikewatch.sources.store import BASELINE_SCHEMA, read_baseline, read_if_exists, write_baseline
from spikewatch.streaming.live import alert_sink, closed_slot_counts, closed_window_counts
from spikewatch.streaming.runner import merge_by_key, run_available

# Event times fed one file per step, and the window counts each step emits.
STEPS = [
    (["10:00:10"] * 5 + ["10:05:29"], []),
    (["10:00:20"], []),
    (["10:05:30"], [("10:00:00", 6)]),
    (["10:00:30"], []),
    (["10:00:40"], []),
    (["10:10:30"], [("10:05:00", 2)]),
]


def record(offset: int, clock: str):
    # A made-up live record of one client fetching one company's filing.
    value = f"10.0.0.1,2024-01-01,{clock},0.0,1000001.0,0001000001-24-000001,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0"
    ts = dt.datetime.fromisoformat(f"2024-01-01T{clock}") + dt.timedelta(seconds=1)
    return (b"10.0.0.1", value.encode(), "filing-access-logs", 0, offset, ts, 0)


def test_watermark_timeline_with_restarts(spark):
    root = tempfile.mkdtemp(prefix="timeline-")
    inbox, out, checkpoint = (os.path.join(root, p) for p in ("in", "out", "checkpoint"))
    offset = 0
    seen: dict[str, int] = {}
    for step, (clocks, expected) in enumerate(STEPS):
        rows = []
        for c in clocks:
            rows.append(record(offset, c))
            offset += 1
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"step={step}"))
        # Each step is a fresh run that resumes from the same checkpoint.
        stream = closed_window_counts(stream_messages(spark, "parquet", path=inbox, recursiveFileLookup="true"))
        run_available(stream, out, checkpoint)
        stored = read_if_exists(spark, out)
        now = {} if stored is None else {r.start.strftime("%H:%M:%S"): r.cnt for r in stored.collect()}
        emitted = sorted(set(now.items()) - set(seen.items()))
        assert emitted == expected, f"step {step + 1}"
        seen = now


@pytest.mark.parametrize("time_col", [None, "stream_start"])
def test_replayed_batch_adds_no_rows(spark, time_col):
    table = os.path.join(tempfile.mkdtemp(prefix="alerts-"), "alerts")
    sink = merge_by_key(table, ["stream_start", "stream_cik"], time_col=time_col)
    batch = spark.createDataFrame(
        [(dt.datetime(2024, 1, 3, 10, 0), 1, 9), (dt.datetime(2024, 1, 3, 10, 5), 1, 7)],
        "stream_start TIMESTAMP, stream_cik INT, stream_count BIGINT",
    )
    sink(batch, 0)
    sink(batch, 0)
    sink(batch, 1)
    stored = spark.read.parquet(table).select(*batch.columns)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in batch.collect())


@pytest.mark.parametrize("delay", [30])
def test_far_future_time_closes_every_window(spark, delay):
    root = tempfile.mkdtemp(prefix="future-")
    inbox = os.path.join(root, "in")
    rows = [record(0, "10:00:10"), record(1, "10:00:11"), record(2, "23:59:59")]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(os.path.join(inbox, "a"))
    stream = closed_window_counts(stream_messages(spark, "parquet", path=inbox, recursiveFileLookup="true"))
    run_available(stream, os.path.join(root, "out"), os.path.join(root, "cp"))
    got = {r.start.strftime("%H:%M:%S"): r.cnt for r in spark.read.parquet(os.path.join(root, "out")).collect()}
    assert got == {"10:00:00": 2}


def test_text_log_stream_counts_like_the_batch(spark):
    from spikewatch.operators.parse import parse_logs
    from spikewatch.operators.windows import window_counts
    from spikewatch.sources.logs import stream_logs

    root = tempfile.mkdtemp(prefix="text-stream-")
    inbox = os.path.join(root, "in")
    os.makedirs(inbox)
    # Made-up log file with a header, a repeated line and a broken time.
    lines = [
        "ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler",
        "10.0.0.1,2024-01-01,10:00:05,0.0,1000001.0,0001000001-24-000001,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0",
        "10.0.0.1,2024-01-01,10:00:05,0.0,1000001.0,0001000001-24-000001,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0",
        "10.0.0.2,2024-01-01,10:07:00,0.0,1000002.0,0001000002-24-000001,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0",
        "10.0.0.3,2024-01-01,bad,0.0,1000002.0,0001000002-24-000001,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0",
    ]
    with open(os.path.join(inbox, "a.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    stream = window_counts(parse_logs(stream_logs(spark, inbox)))
    query = stream.writeStream.outputMode("complete").format("memory").queryName("text_counts").trigger(
        availableNow=True
    ).option("checkpointLocation", os.path.join(root, "cp")).start()
    query.awaitTermination()
    got = sorted((r.cik, r.cnt) for r in spark.sql("SELECT * FROM text_counts").collect())
    assert got == [(1000001, 2), (1000002, 1)]


def test_first_delivery_sink_keeps_the_smallest_offset_across_batches(spark):
    from spikewatch.streaming.live import first_delivery_sink, live_records

    table = os.path.join(tempfile.mkdtemp(prefix="dedup-"), "unique")
    sink = first_delivery_sink(table)
    late_copy = record(7, "10:00:10")
    first_batch = [record(5, "10:00:10"), record(3, "10:00:10"), record(4, "10:02:00")]
    undated = (b"10.0.0.9", b"10.0.0.9,2024-01-01,bad,0.0,1.0,x,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0",
               "filing-access-logs", 0, 9, dt.datetime(2024, 1, 1, 10, 3), 0)
    sink(live_records(spark.createDataFrame(first_batch + [undated], MESSAGE_SCHEMA)), 0)
    sink(live_records(spark.createDataFrame([late_copy, undated], MESSAGE_SCHEMA)), 1)
    sink(live_records(spark.createDataFrame(first_batch, MESSAGE_SCHEMA)), 0)
    got = sorted(r.offset for r in spark.read.parquet(table).collect())
    assert got == [3, 4, 9]


def test_alert_job_resumes_without_lost_or_repeated_alerts(spark):
    root = tempfile.mkdtemp(prefix="alert-restart-")
    inbox, table, checkpoint = (os.path.join(root, p) for p in ("in", "alerts", "checkpoint"))
    usual = [("10:00:00", "10:05:00", 1000001, 1.0), ("10:05:00", "10:10:00", 1000001, 1.0)]
    write_baseline(spark.createDataFrame(usual, BASELINE_SCHEMA), os.path.join(root, "baseline"))
    sink = alert_sink(read_baseline(spark, os.path.join(root, "baseline")), merge_by_key(table, ["stream_start", "stream_cik"], "stream_start"))
    # Five requests are more than four times the usual one, three are not.
    steps = [["10:00:10"] * 3, ["10:00:20"] * 2 + ["10:06:00"] * 3, ["10:20:00"]]
    for step, clocks in enumerate(steps):
        rows = [record(10 * step + i, c) for i, c in enumerate(clocks)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"step={step}"))
        stream = stream_messages(spark, "parquet", path=inbox, recursiveFileLookup="true")
        run_available(closed_slot_counts(stream), sink, checkpoint)
    found = [(r.start_time, r.stream_count, r.big_cnt) for r in spark.read.parquet(table).collect()]
    assert found == [("10:00:00", 5, 4.0)]


def test_batch_without_closed_windows_leaves_the_baseline_alone(spark):
    counts = closed_slot_counts(spark.createDataFrame([], MESSAGE_SCHEMA))
    alert_sink(None, lambda batch, number: pytest.fail("nothing to store"))(counts, 0)

