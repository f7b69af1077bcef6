"""Results don't depend on the time zone of the machine that starts the job."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from spikewatch.streaming.live import client_sessions, first_delivery_sink
from spikewatch.streaming.runner import merge_by_key, run_available


@pytest.fixture(params=["Asia/Tokyo", "America/Los_Angeles"])
def zone(request):
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield request.param
    os.environ["TZ"] = before or "UTC"
    time.tzset()


def made_up_alerts(spark):
    times = F.timestamp_seconds(F.lit(1711670400) + F.col("id") * 3600)
    return spark.range(30).select(times.alias("stream_start"), F.col("id").cast("int").alias("stream_cik"))


def test_a_replayed_batch_of_alerts_adds_nothing(spark, zone):
    table = os.path.join(tempfile.mkdtemp(prefix="alerts-"), "t")
    sink = merge_by_key(table, ["stream_start", "stream_cik"], time_col="stream_start")
    for batch in range(3):
        sink(made_up_alerts(spark), batch)
    assert spark.read.parquet(table).count() == 30


def test_a_replayed_record_is_stored_once(spark, zone):
    table = os.path.join(tempfile.mkdtemp(prefix="records-"), "t")
    rows = spark.range(30).select(
        F.lit(b"k").alias("key"),
        F.col("id").cast("string").cast("binary").alias("value"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.when(F.col("id") > 3, F.timestamp_seconds(F.lit(1711670400) + F.col("id") * 3600)).alias("event_time"),
        F.lit("line").alias("_line"),
    )
    sink = first_delivery_sink(table)
    sink(rows, 0)
    sink(rows, 1)
    assert spark.read.parquet(table).count() == 30


def test_requests_ten_minutes_apart_are_in_two_sessions(spark):
    # Made-up requests of three clients: 599, 600 and 601 seconds apart, and one that moves the watermark on.
    lines = []
    for client, gap in (("1.1.1.a", 599), ("1.1.1.b", 600), ("1.1.1.c", 601)):
        lines += [(client, 0), (client, gap)]
    lines.append(("1.1.1.d", 80000))
    text = [f"{ip},2024-03-29,{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d},0,1,x,y,200,1,0,0,0,0,0,b" for ip, s in lines]
    folder = tempfile.mkdtemp(prefix="sessions-")
    spark.createDataFrame([(t,) for t in text], "value string").write.parquet(f"{folder}/in")
    stream = spark.readStream.schema("value string").parquet(f"{folder}/in").select(
        F.lit(b"").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    run_available(client_sessions(stream), f"{folder}/out", f"{folder}/checkpoint")
    found = {(r.ip, r.requests): r.n for r in spark.read.parquet(f"{folder}/out").groupBy("ip", "requests").agg(F.count("*").alias("n")).collect()}
    assert found == {("1.1.1.a", 2): 1, ("1.1.1.b", 1): 2, ("1.1.1.c", 1): 2}
    ends = spark.read.parquet(f"{folder}/out").where("ip = '1.1.1.a'").select(F.unix_seconds("session_end") - F.unix_seconds("session_start")).first()
    assert ends[0] == 1199
