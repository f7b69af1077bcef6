"""Parsing rules for single log lines: fields, numbers, times and the id repair."""

from __future__ import annotations

import datetime as dt

from spikewatch.operators.parse import drop_headers, parse_logs

# Made-up log lines covering each parsing rule.
LINES = [
    "ip,date,time,f3,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler",
    "10.0.0.1,2024-01-01,10:00:05,0.0,1000001.0,0001000009-24-000001,a.htm,200.0,5120.0,1.0,0.0,0.0,9.0,0.0,extra",
    "10.0.0.2,2024-01-01,10:00:05,0.0,99999999999.0,0001000002-24-000002,a.htm,200.0,12.9,1.0,0.0,0.0,9.0,0.0",
    "10.0.0.3,2024-01-01,10:00:05,0.0,0000320193,0001000003-24-000003,a.htm,200,,1,0,0,9,0",
    "10.0.0.4,2024-01-01,10:00:05,0.0,n/a,0001000004-24-000004,a.htm,200,2147483648,1,0,0,9,0",
    "10.0.0.5,2024-01-01,10:00:05,0.0,99999999999.0,bad,a.htm,404,0,1,0,0,9,0",
    "10.0.0.6,2024-01-01,junk,0.0,1000006.0,0001000006-24-000006,a.htm,200,1,1,0,0,9,0",
    '10.0.0.7,2024-01-01,10:00:05,0.0,1000007.0,0001000007-24-000007,"a,b.htm",200,1,1,0,0,9,0',
    "10.0.0.8,2024-01-01",
    "",
    "10.0.0.9,2024-02-30,10:00:05,0.0, 42,x,a.htm,+7,-3.5,1,0,0,9,0",
    "10.0.0.10,2024-1-5,1:2:3,0.0,42.,x,a.htm,1e3,.5,1,0,0,9,0",
    "ip,2024-01-01,10:00:05,0.0,1.0,x,a.htm,200,1,1,0,0,9,0",
]

T = dt.datetime(2024, 1, 1, 10, 0, 5)


def parsed(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value STRING")
    rows = parse_logs(lines).collect()
    return {r.ip: r for r in rows}


def test_headers_are_dropped_wherever_they_occur(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value STRING")
    assert drop_headers(lines).count() == len(LINES) - 2
    assert "ip" not in parsed(spark)


def test_expected_fields(spark):
    rows = parsed(spark)
    expect = {
        "10.0.0.1": (T, 1000001, 200, 5120),
        "10.0.0.2": (T, 1000002, 200, 12),
        "10.0.0.3": (T, 1000003, 200, None),
        "10.0.0.4": (T, None, 200, None),
        "10.0.0.5": (T, None, 404, 0),
        "10.0.0.6": (None, 1000006, 200, 1),
        "10.0.0.7": (T, 1000007, None, 200),
        "10.0.0.8": (None, None, None, None),
        "10.0.0.9": (None, 42, 7, -3),
        "10.0.0.10": (None, 42, None, None),
    }
    for ip, (when, cik, code, size) in expect.items():
        r = rows[ip]
        assert (r.event_time, r.cik, r.code, r.size) == (when, cik, code, size), ip


def test_empty_line_is_a_request_with_nulls(spark):
    r = parsed(spark)[""]
    assert r.date is None and r.event_time is None and r.cik is None and r.code is None


def test_text_fields_are_kept_untrimmed(spark):
    r = parsed(spark)["10.0.0.7"]
    assert r.accession == "0001000007-24-000007"
    assert r.extention == '"a'


def test_schema(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value STRING")
    types = {f.name: f.dataType.simpleString() for f in parse_logs(lines).schema}
    assert types["event_time"] == "timestamp"
    assert types["cik"] == "int"
    assert all(types[c] == "int" for c in ("code", "size", "idx", "norefer", "noagent", "find", "crawler"))
    assert all(types[c] == "string" for c in ("ip", "date", "time", "accession", "extention"))
