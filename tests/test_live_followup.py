"""Early, corrected and clock-checked alerts over several micro-batches, with restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spikewatch.config import fresh_path
from spikewatch.plans import common, followup
from spikewatch.sources.logs import MESSAGE_SCHEMA, stream_messages
from spikewatch.sources.store import BASELINE_SCHEMA
from spikewatch.streaming import corrections as co
from spikewatch.streaming.early import early_alert_sink, running_counts
from spikewatch.streaming.lateness import dropped_records
from spikewatch.streaming.live import closed_slot_counts
from spikewatch.streaming.runner import merge_by_key, run_available

DAY = "2024-01-01"


def record(offset: int, clock: str, arrived: str | None = None, client: str = "10.0.0.1", day: str = DAY):
    # A made-up live record of one client fetching one company's filing.
    value = f"{client},{day},{clock},0.0,1000001.0,0001000001-24-000001,a.htm,200.0,1.0,0.0,0.0,0.0,1.0,0.0"
    return (client.encode(), value.encode(), "filing-access-logs", 0, offset, dt.datetime.fromisoformat(f"{DAY}T{arrived or clock}"), 0)


@pytest.fixture(scope="module")
def usual(spark):
    slots = [("10:00:00", "10:05:00", 1000001, 1.0), ("10:05:00", "10:10:00", 1000001, 1.0)]
    return spark.createDataFrame(slots, BASELINE_SCHEMA)


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def deliver(spark, inbox: str, step: int, records: list) -> None:
    spark.createDataFrame(records, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"step={step}"))


def test_early_alert_survives_restarts_and_is_stored_once(spark, usual):
    root = tempfile.mkdtemp(prefix="early-")
    inbox, table = os.path.join(root, "in"), os.path.join(root, "alerts")
    sink = early_alert_sink(usual, merge_by_key(table, ["stream_start", "cik"], time_col="stream_start"))
    # The fifth request exceeds four times the usual one.  It comes in the second run; the third run adds more.
    steps = [["10:00:10"] * 3, ["10:01:00", "10:01:07", "10:01:09"], ["10:02:00"] * 4 + ["10:06:00"]]
    for step, clocks in enumerate(steps):
        deliver(spark, inbox, step, [record(10 * step + i, c) for i, c in enumerate(clocks)])
        stream = stream_messages(spark, "parquet", path=inbox, recursiveFileLookup="true")
        run_available(running_counts(stream), sink, os.path.join(root, "checkpoint"))
        found = spark.read.parquet(table).collect() if os.path.exists(table) else []
        assert len(found) == (step > 0)
    raised = found[0]
    assert (raised.raised_at.strftime("%H:%M:%S"), raised.raised_count, raised.lead_seconds) == ("10:01:07", 5, 263.0)


def cut(spark, records, batches: int):
    """The live records dealt over some micro-batches, in no particular order."""
    for number in range(batches):
        yield number, records.where(F.pmod(F.xxhash64("partition", "offset"), F.lit(batches)) == number)


@pytest.mark.parametrize("batches", [1, 4])
def test_corrections_do_not_depend_on_micro_batches(spark, sf001, batches):
    records, baseline = common.tables.log_messages(spark, sf001), common.baseline(spark, sf001).persist()
    root = fresh_path(spark, "test-corrections")
    sink = co.correction_sink(baseline, root)
    for number, batch in cut(spark, records, batches):
        sink(batch, number)
        before = rows(co.corrections(spark.read.parquet(f"{root}/alerts")))
        sink(batch, number)  # a replay changes nothing
        assert rows(co.corrections(spark.read.parquet(f"{root}/alerts"))) == before
    stored = spark.read.parquet(f"{root}/alerts")
    whole = followup.alert_corrections(spark, sf001)
    assert rows(co.corrections(stored)) == rows(whole.select("stream_start", "stream_end", "cik", *whole.columns[3:]))
    every = common.batch_alerts(spark, sf001).select("stream_start", "stream_end", "cik", "stream_count", "avg_cnt", "big_cnt")
    assert rows(co.corrected_alerts(stored)) == rows(every)
    assert rows(co.first_alerts(stored)) != rows(every)


def test_late_request_raises_a_new_alert(spark, usual):
    root = fresh_path(spark, "test-late-alert")
    sink = co.correction_sink(usual, root)
    sink(spark.createDataFrame([record(i, "10:00:10") for i in range(4)], MESSAGE_SCHEMA), 0)
    sink(spark.createDataFrame([record(4, "10:00:10", arrived="11:30:00")], MESSAGE_SCHEMA), 1)
    (new,) = co.corrections(spark.read.parquet(f"{root}/alerts")).collect()
    assert (new.kind, new.first_count, new.stream_count, new.corrected_at.hour) == ("new", 4, 5, 11)


def test_far_future_time_is_set_aside_and_closes_no_window(spark):
    root = tempfile.mkdtemp(prefix="clocks-")
    inbox = os.path.join(root, "in")
    deliver(spark, inbox, 0, [record(0, "10:00:10"), record(1, "10:00:11", day="2031-01-01"), record(2, "10:00:30"), record(3, "10:20:00")])
    got = {}
    for checked in (False, True):
        stream = stream_messages(spark, "parquet", path=inbox, recursiveFileLookup="true")
        run_available(closed_slot_counts(stream, check_clocks=checked), f"{root}/out-{checked}", f"{root}/checkpoint-{checked}")
        got[checked] = {(r.start_time, r.stream_count) for r in spark.read.parquet(f"{root}/out-{checked}").collect()}
    # Without the check the future request also closes the window of 10:20.
    assert got == {False: {("10:00:00", 2), ("10:20:00", 1)}, True: {("10:00:00", 2)}}


def test_alerts_with_clock_check_equal_those_without_the_wrong_clocks(spark, sf001):
    root = fresh_path(spark, "test-clocks")
    alerts = followup.detect_alerts_with_clock_check(spark, sf001, root)
    aside = spark.read.parquet(f"{root}/set-aside").select("partition", "offset")
    records = common.tables.log_messages(spark, sf001).join(aside, ["partition", "offset"], "left_anti")
    live = common.parse_messages(records, columns=("event_time", "cik"))
    closed = live.where("cik IS NOT NULL").select(F.max("event_time")).scalar() - F.expr("INTERVAL 30 SECONDS")
    expected = common.detect_spikes(live, common.baseline(spark, sf001)).where(F.col("stream_end") <= closed)
    assert aside.count() > 0 and rows(alerts) == rows(expected)


def test_only_rows_behind_the_stream_are_dropped(spark):
    kept = [record(0, "01:00:00"), record(1, "07:00:00"), record(2, "06:59:00", arrived="07:10:00"), record(3, "13:00:00")]
    late = record(4, "05:50:00", arrived="13:30:00")
    dropped = dropped_records(spark, spark.createDataFrame([*kept, late], MESSAGE_SCHEMA)).collect()
    assert [(r.offset, r.lag_seconds) for r in dropped] == [(4, 27600.0)]
